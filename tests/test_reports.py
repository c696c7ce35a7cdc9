"""Reports against plain-Python versions written from their definitions (small scale)."""

import collections
import datetime as dt
import re

import duckdb
import pytest

from brute import parse_csv
from lakeward.plans import incremental
from lakeward.zones import CUSTOMER_COLUMNS

RAW = "lake-raw-zone-q7x2"
PARTNER = "partner-drop-zone-q7x2"


@pytest.fixture(scope="module")
def lake(sf001):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    rows = con.sql(
        f"SELECT object_id, bucket, object_key, timezone('UTC', landed_at), size_bytes, etag, body "
        f"FROM read_parquet('{sf001}/landed_objects.parquet')"
    ).fetchall()
    tree = {}
    for o in rows:
        k = (o[1], o[2])
        if k not in tree or (o[3], o[0]) > (tree[k][3], tree[k][0]):
            tree[k] = o
    return rows, tree


def is_csv(key):
    name = key.split("/")[-1]
    return key.endswith(".csv") and not name.startswith("_") and not name.startswith(".")


def parse_obj(body, key):
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid utf-8", None, []
    if text.startswith("﻿"):
        text = text[1:]
    recs = parse_csv(text, ";" if key.startswith("partner_feed/") else ",")
    if not recs:
        return "no header", None, []
    names = [None if f is None else f.strip(" ").lower() for f in recs[0]]
    if "customerid" not in names:
        return "no customerid column", names, []
    return None, names, recs[1:]


def pick(names, rec):
    return tuple(rec[names.index(c)] if c in names else None for c in CUSTOMER_COLUMNS)


def same(got_df, expected):
    assert collections.Counter(tuple(r) for r in got_df.collect()) == collections.Counter(expected)


def keyed(rows):
    out = []
    for o in rows:
        if o[1] != RAW or not is_csv(o[2]):
            continue
        rej, names, recs = parse_obj(o[6], o[2])
        if rej:
            continue
        for no, r in enumerate(recs, 1):
            if len(r) != len(names):
                continue
            c = pick(names, r)
            key = (c[0] or "").strip(" ")
            if re.fullmatch(r"[-+]?[0-9]+", key) and -(2**63) <= int(key) < 2**63:
                out.append(((o[3], o[0], no), int(key), c[1:]))
    return sorted(out)


def test_daily_runs(spark, sf001, lake):
    rows, _ = lake

    def run_date(ts):
        d = ts.date()
        if ts > dt.datetime(d.year, d.month, d.day, 1):
            d += dt.timedelta(days=1)
        return max(d, dt.date(2026, 1, 1))

    runs, audit = collections.defaultdict(set), collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for o in rows:
        if o[1] != RAW or not is_csv(o[2]):
            continue
        a = audit[run_date(o[3])]
        a[0] += 1
        a[1] += o[4]
        rej, names, recs = parse_obj(o[6], o[2])
        if rej:
            a[2] += 1
            continue
        for r in recs:
            if len(r) != len(names):
                a[3] += 1
            else:
                a[4] += 1
                runs[run_date(o[3])].add(pick(names, r))
    same(incremental.curate_incremental_job(spark, sf001), [(d,) + c for d, cs in runs.items() for c in cs])
    end, d, exp = run_date(max(o[3] for o in rows)), dt.date(2026, 1, 1), []
    while d <= end:
        exp.append((d,) + tuple(audit.get(d, [0, 0, 0, 0, 0])) + (len(runs.get(d, ())),))
        d += dt.timedelta(days=1)
    same(incremental.daily_run_audit(spark, sf001), exp)


def test_approximations_within_tolerance(spark, sf01):
    import bisect

    from lakeward.plans import sketches
    from lakeward.sources import landed

    recs = landed.tree_customer_records(landed.load(spark, sf01), keep=("object_key",)).collect()
    counts = collections.Counter()
    for r in recs:
        if r.email and "@" in r.email:
            d = r.email.rsplit("@", 1)[1].strip(" ").lower()
            if d:
                counts[d] += 1
    n = sum(counts.values())
    got = {r.domain: r.estimate for r in sketches.approx_heavy_email_domains(spark, sf01).collect()}
    assert {d for d, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert not {d for d, c in counts.items() if c < 0.009 * n} & set(got)
    assert all(abs(got[d] - counts[d]) <= 0.001 * n for d in got)

    both = landed.tree_customer_records(landed.load(spark, sf01), buckets=landed.BOTH_BUCKETS, columns=("email", "notes")).collect()
    for row in sketches.approx_value_length_quantiles(spark, sf01).where("column_name in ('email', 'notes')").collect():
        lengths = sorted(len(r[row.column_name]) for r in both if r[row.column_name] is not None)
        size = len(lengths)
        assert row.values == size and row.max_len == lengths[-1]
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            lo, hi = bisect.bisect_left(lengths, v), bisect.bisect_right(lengths, v)
            assert lo - 0.01 * size <= q * size <= hi + 0.01 * size
