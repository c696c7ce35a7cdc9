"""Streams resumed from their checkpoint give the batch answers, nothing lost or repeated."""

import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
from lakeward.session import new_work_path
from lakeward.sources import landed
from lakeward.streaming import jobs


def land_in_pieces(table_file, order, folder, name, pieces):
    """Split a table into files in ``order``; return a function landing the next files."""
    t = pq.read_table(table_file)
    if order:
        t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    size = -(-t.num_rows // pieces)
    chunks = [t.slice(i * size, size) for i in range(pieces)]
    landed_so_far = []

    def land(n):
        for _ in range(n):
            i = len(landed_so_far)
            pq.write_table(chunks[i], os.path.join(folder, f"{name}-{i:03d}.parquet"))
            landed_so_far.append(i)

    return land


def test_folder_alerts_once_per_folder(spark, sf001, tmp_path):
    land = land_in_pieces(os.path.join(sf001, "landed_objects.parquet"), "landed_at", str(tmp_path), "landed_objects", 3)
    out, ckpt = new_work_path(spark, "t-alerts"), new_work_path(spark, "t-alerts-ckpt")
    land(3)
    jobs.folder_alert_stream(jobs.table_stream(spark, str(tmp_path), "landed_objects", 1), out, ckpt)
    rows = spark.read.parquet(out).select("bucket", "folder").collect()
    assert len(rows) == len(set(rows))
    objects = landed.load(spark, sf001)
    folders = {(r.bucket, r.object_key.rsplit("/", 1)[0] + "/" if "/" in r.object_key else "") for r in objects.select("bucket", "object_key").collect()}
    assert {tuple(r) for r in rows} == folders


def test_event_counts_over_batches_count_each_event_once(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    from lakeward.functions.values import utc_hour_start
    from lakeward.plans.inventory import distinct_events

    land = land_in_pieces(os.path.join(sf01, "validate_requests.parquet"), None, str(tmp_path), "validate_requests", 4)
    out, ckpt = new_work_path(spark, "t-counts"), new_work_path(spark, "t-counts-ckpt")
    land(2)
    jobs.count_events(jobs.table_stream(spark, str(tmp_path), "validate_requests", 1), out, ckpt)
    land(2)
    jobs.count_events(jobs.table_stream(spark, str(tmp_path), "validate_requests", 1), out, ckpt)
    got = Counter(tuple(r) for r in jobs.event_counts(spark, out).collect())
    ev = distinct_events(spark, sf01)
    exp = ev.groupBy(utc_hour_start(F.col("event_time")).alias("window_start"), "bucket").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == jobs.PUT).alias("puts"),
        F.count_if(F.col("event_name") == jobs.MULTIPART).alias("multipart"),
    )
    assert got == Counter(tuple(r) for r in exp.collect())


def in_folders(spark, tables, tmp_path, *names):
    """A copy of some tables in which each is a folder of several files."""
    for name in names:
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def same_rows(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(a.columns).collect()))


def test_event_counts_of_a_table_in_a_folder(spark, sf001, tmp_path):
    tables = in_folders(spark, sf001, tmp_path, "validate_requests")
    assert same_rows(jobs.streaming_event_counts(spark, tables), jobs.streaming_event_counts(spark, sf001))


def test_folder_alerts_of_a_table_in_a_folder(spark, sf001, tmp_path):
    tables = in_folders(spark, sf001, tmp_path, "landed_objects")
    assert same_rows(jobs.streaming_new_folder_alerts(spark, tables), jobs.streaming_new_folder_alerts(spark, sf001))


def test_quarantine_of_a_table_in_a_folder(spark, sf001, tmp_path):
    tables = in_folders(spark, sf001, tmp_path, "landed_objects")
    assert same_rows(jobs.streaming_quarantine(spark, tables), jobs.streaming_quarantine(spark, sf001))
