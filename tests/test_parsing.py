"""The JVM-side CSV tokenizer against a plain-Python parser."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brute import customer_records, parse_csv
from lakeward.sources import landed
from lakeward.zones import CUSTOMER_COLUMNS

RAW = "lake-raw-zone-q7x2"

# Made-up file bodies covering the dialect's corners.
ODD_BODIES = [
    b'a,b\r\n1,"x ""y"", z"\r\n',
    b'a,b\n2,"l1\nl2"\n3,""\n4,\n',
    b"a,b\r5\r6,x,y\r",
    b'\xef\xbb\xbfa,b\n\n\n7,8',
    b'a,b\nab"c,"q"tail\n"unclosed,9',
    b'a;b\n"1;2";3\n',
    b"",
    b"\n\n",
]


def make_objects(spark, bodies, prefix="uploads/day=2026-01-01/f", start=1):
    rows = []
    t0 = dt.datetime(2026, 1, 1, 12, 0, 0)
    for i, body in enumerate(bodies, start):
        key = f"{prefix}{i:03d}.csv"
        rows.append((i, RAW, key, t0 + dt.timedelta(minutes=i), len(body), f"e{i}", bytearray(body)))
    schema = "object_id bigint, bucket string, object_key string, landed_at timestamp, size_bytes bigint, etag string, body binary"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("sep", [",", ";"])
def test_records_and_fields_match_plain_parser(spark, sep):
    objs = make_objects(spark, ODD_BODIES, prefix="partner_feed/f" if sep == ";" else "uploads/f")
    parsed = landed.parse(objs)
    got = {r.object_id: r for r in parsed.select("object_id", "recs", "utf8").collect()}
    recs = landed.records(parsed.withColumn("reject", F.lit(None).cast("string")), ["object_id"])
    fields = {}
    for r in recs.collect():
        fields.setdefault(r.object_id, {})[r.record_no] = list(r.fields)
    for i, body in enumerate(ODD_BODIES, 1):
        text = body.decode("utf-8")
        if text.startswith("﻿"):
            text = text[1:]
        expected = parse_csv(text, sep)
        assert len(got[i].recs) == len(expected)
        for no, rec in enumerate(expected[1:], 1):
            assert fields[i][no] == rec, (body, no)


def test_reject_reasons(spark):
    bodies = [b"x,y\n1,2\n", b"CustomerID\n\xff\n", b"", b"Customer_ID,x\n", b" customerid ,x\n1,2\n"]
    parsed = landed.parse(make_objects(spark, bodies))
    reasons = {r.object_id: r.reject for r in parsed.select("object_id", "reject").collect()}
    assert reasons == {1: "no customerid column", 2: "invalid utf-8", 3: "no header", 4: "no customerid column", 5: None}


def test_columns_taken_by_header_name(spark):
    # Made-up rows: one header reordered, one short of columns, one with a bad record.
    bodies = [
        b"Email,CustomerID,IsActive\r\na@x.com,7,True\r\n",
        b"customerid,firstname\n8,Ann\n9\n10,Bo,extra\n",
    ]
    recs = landed.customer_records(landed.parse(make_objects(spark, bodies)), keep=("object_id",))
    rows = sorted((r.object_id, r.record_no, r.customerid, r.email, r.isactive, r.firstname) for r in recs.collect())
    assert rows == [(1, 1, "7", "a@x.com", "True", None), (2, 1, "8", None, None, "Ann")]


def test_whole_lake_matches_plain_parser(spark, sf01):
    objects = landed.load(spark, sf01)
    got = landed.all_version_customer_records(objects, buckets=landed.BOTH_BUCKETS, keep=("object_id",))
    got_rows = sorted((r.object_id, r.record_no, tuple(r[c] for c in CUSTOMER_COLUMNS)) for r in got.collect())
    expected = []
    csv = landed.csv_objects(objects, landed.BOTH_BUCKETS).select("object_id", "object_key", "body").collect()
    for r in csv:
        _, recs = customer_records(bytes(r.body), r.object_key, CUSTOMER_COLUMNS)
        expected += [(r.object_id, no, vals) for no, vals in recs]
    assert got_rows == sorted(expected)
