"""Erased customers leave the files and the table; every other byte and row stays."""

from lakeward.plans import erasure

# Made-up files: name, body before, body after (None: untouched).
BOM = b"\xef\xbb\xbf"
FILES = [
    ("uploads/a.csv", b"name,CustomerID\r\n\r\nAnn,1\r\nBo, 0050 \r\n\r\nCy,3", b"name,CustomerID\r\n\r\nAnn,1\r\n\r\nCy,3"),
    ("partner_feed/b.csv", BOM + b'customerid;note\n50;"two\nlines; ""50"""\n50\n51;50\n050;x;y', BOM + b"customerid;note\n51;50\n"),
    ("uploads/only.csv", b"customerid\r50\r", b"customerid\r"),
    ("uploads/none.csv", b'customerid,name\n5,"50\n50,x"\n500,\xc3\xbc\n,50\n', None),
    ("uploads/broken.csv", b"customerid\n50\n\xff\n", None),
    ("uploads/empty.csv", b"", None),
]


def test_only_files_with_requested_customers_change(spark, tmp_path):
    (tmp_path / "files").mkdir()
    paths = [tmp_path / "files" / str(k) for k in range(len(FILES))]
    for path, (_, body, _) in zip(paths, FILES):
        path.write_bytes(body)
    times = [p.stat().st_mtime_ns for p in paths]
    files = spark.createDataFrame([(k, f[0], str(p)) for k, (f, p) in enumerate(zip(FILES, paths))], "object_id long, object_key string, path string")
    requests = spark.createDataFrame([(50,), (50,), (77,), (None,)], "customer_id long")
    got = {tuple(r) for r in erasure.erase_from_files(files, requests, f"{tmp_path}/rejected").select("object_id", "removed", "remaining", "size_after").collect()}
    assert got == {(0, 1, 2, len(FILES[0][2])), (1, 3, 1, len(FILES[1][2])), (2, 1, 0, len(FILES[2][2]))}
    for path, time, (_, before, after) in zip(paths, times, FILES):
        assert path.read_bytes() == (before if after is None else after)
        assert (path.stat().st_mtime_ns == time) == (after is None)
    assert len(list((tmp_path / "files").iterdir())) == len(FILES)
    assert {r.object_id for r in spark.read.parquet(f"{tmp_path}/rejected").collect()} == {4, 5}
    assert erasure.erase_from_files(files, requests, f"{tmp_path}/again").isEmpty()
    assert erasure.erase_from_files(files.limit(0), requests, f"{tmp_path}/empty").isEmpty()


def test_files_and_requests_are_listed_once(spark, tmp_path):
    # Made-up files with three customers, of whom one asks to be erased, twice.
    paths = [tmp_path / f"{k}.csv" for k in range(3)]
    for path in paths:
        path.write_text("customerid\n49\n50\n51\n")
    listed = spark.sparkContext.accumulator(0)

    def counted(rows, schema):
        return spark.createDataFrame(spark.sparkContext.parallelize(rows).map(lambda r: listed.add(1) or r), schema)

    files = counted([(k, f"uploads/{k}.csv", str(p)) for k, p in enumerate(paths)], "object_id long, object_key string, path string")
    requests = counted([(50,), (50,)], "customer_id long")
    assert erasure.erase_from_files(files, requests, f"{tmp_path}/rejected").count() == 3
    assert {p.read_text() for p in paths} == {"customerid\n49\n51\n"}
    assert listed.value == 5
