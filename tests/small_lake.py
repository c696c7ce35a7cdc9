"""A lake of a few made-up files, for tests that state every expected row."""

from __future__ import annotations

import datetime

from lakeward.zones import RAW_BUCKET

SCHEMA = "object_id long, bucket string, object_key string, landed_at timestamp, size_bytes long, etag string, body binary"
HEADER = "CustomerID,FirstName,LastName,Email,Phone,Country,DateJoined,IsActive\n"

FILES = [
    ("uploads/day=2026-01-01/a.csv", "2026-01-01T10:00", HEADER + "1,Ann,Lee,ann@x.org,,USA,2024-02-29,True\n2,Bo,Ray,bo@Y.org,,united states,2023-02-29,False\n"),
    ("uploads/day=2026-01-02/a.csv", "2026-01-02T10:00", HEADER + "1,Ann,Lee,ann@x.org,,USA,2024-02-29,True\n1,Ann,Lee,ann@new.org,,Narnia,2024-02-29,True\n3,Cy\n"),
    ("crm/2026/b.csv", "2026-01-02T11:00", "customerid,score\n7,1.5\n8,2\n"),
    ("crm/2026/bad.csv", "2026-01-03T11:00", "name\nx\n"),
]


def write(spark, tmp_path, files=FILES) -> str:
    """The folder of a ``landed_objects`` table with one version per file."""
    rows = [(k, RAW_BUCKET, key, datetime.datetime.fromisoformat(at), len(text), str(hash(text)), bytearray(text.encode())) for k, (key, at, text) in enumerate(files, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/landed_objects.parquet")
    return str(tmp_path)
