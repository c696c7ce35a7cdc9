"""Curation of arriving CSV files: restarts, repeats and file sizes."""

import glob

import pytest
from pyspark.sql import functions as F

from lakeward.plans import delivery
from lakeward.session import new_work_path
from lakeward.sinks.writers import write_table
from lakeward.streaming import folders

SCHEMA = "id bigint, note string"


def test_stops_and_batches_never_change_the_rows(spark, tmp_path, monkeypatch):
    # Made-up files: another column order, repeats within and across files and folders, a file without content.
    root = tmp_path / "in coming"

    def land(path, text):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text)

    def take(**options):
        folders.curate_arrivals(spark, str(root), str(tmp_path / "out"), str(tmp_path / "progress"), SCHEMA, **options)

    def rows():
        return sorted(((r.run, r.id, r.note) for r in folders.curated_rows(spark, str(tmp_path / "out"), SCHEMA).collect()), key=str)

    land("d1/a.csv", 'id,note\n1,"x\ny"\n1,"x\ny"\n2,\n')
    land("d1/b.csv", 'Note,extra,ID\n"x\ny",?,1\nz,?,3\n')
    land("d1/empty.csv", "")
    read = folders.read_csv_folder
    with monkeypatch.context() as m:
        # Stopped after part of the batch was written.
        def stop(*args, **options):
            spark.createDataFrame([(9, "half", "d1", 0)], f"{SCHEMA}, run string, batch_id long").write.partitionBy("run", "batch_id").parquet(str(tmp_path / "out"))
            raise RuntimeError("stopped")

        m.setattr(folders, "read_csv_folder", stop)
        with pytest.raises(Exception, match="stopped"):
            take()
    assert folders.read_csv_folder is read
    take(files_per_batch=1)
    first = [("d1", 1, "x\ny"), ("d1", 2, None), ("d1", 3, "z")]
    assert rows() == sorted(first, key=str)
    take()
    assert rows() == sorted(first, key=str)
    land("d1/late.csv", "id,note\n3,z\n4,new\n")
    land("d 2/a.csv", "id,note\n1,\"x\ny\"\nno,\n")
    take()
    assert rows() == sorted([*first, ("d1", 4, "new"), ("d 2", 1, "x\ny"), ("d 2", None, None)], key=str)


def test_partitions_get_few_files(spark, tmp_path):
    df = spark.range(20_000).repartition(16).select("id", (F.col("id") % 5).alias("day"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    write_table(df, str(tmp_path / "small"), partition_keys=["day"])
    assert [len(glob.glob(f"{tmp_path}/small/day={d}/*.parquet")) for d in range(5)] == [1] * 5
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        write_table(df.withColumn("day", F.when(F.col("id") < 19_000, 1).otherwise(2)), str(tmp_path / "large"), partition_keys=["day"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(glob.glob(f"{tmp_path}/large/day=1/*.parquet")) > 3 >= len(glob.glob(f"{tmp_path}/large/day=2/*.parquet"))


def test_a_day_without_valid_rows_is_emptied(spark):
    # Made-up versions: the day's only file is replaced by one without records; another day stays.
    schema = "object_id long, bucket string, object_key string, landed_at timestamp, size_bytes long, etag string, body binary"
    good = b"customerid,firstname\n1,Ann\n"

    def objects(body):
        rows = [(1, delivery.landed.RAW_BUCKET, "uploads/day=2026-01-06/a.csv", None, 1, "", bytearray(body)), (2, delivery.landed.RAW_BUCKET, "uploads/day=2026-01-07/a.csv", None, 1, "", bytearray(good))]
        return spark.createDataFrame(rows, schema).withColumn("landed_at", F.current_timestamp())

    root = new_work_path(spark, "t-by-day")
    for day in ("2026-01-06", "2026-01-07"):
        written = delivery.recurate_day(spark, objects(good), root, day)
    delivery.recurate_day(spark, objects(b"customerid,firstname\n"), root, "2026-01-06")
    assert [str(r.day) for r in spark.read.schema(written).parquet(root).collect()] == ["2026-01-07"]
