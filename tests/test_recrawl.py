"""Daily new-folder crawls: one-crawl-at-a-time with state equals the batch history."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeward.plans import recrawl
from lakeward.session import new_work_path, read_table
from lakeward.sources import landed


def test_stateful_crawls_match_batch_history(spark, sf001):
    objects = landed.load(spark, sf001)
    targets = read_table(spark, sf001, "crawl_targets")
    history = recrawl.crawl_history(objects, targets)
    days = sorted({r.crawl_date for r in recrawl.scoped_versions(objects, targets).select("crawl_date").distinct().collect()})[:6]
    state = new_work_path(spark, "t-crawl-state")
    for day in days:
        got = {tuple(r) for r in recrawl.crawl_once(spark, objects, targets, state, day.isoformat()).collect()}
        exp = {tuple(r) for r in history.where(F.col("crawl_date") == F.lit(day)).collect()}
        assert got == exp, day
    # Rerunning a crawl that already ran registers nothing new.
    again = recrawl.crawl_once(spark, objects, targets, state, days[-1].isoformat())
    assert again.where(F.col("action") == recrawl.ADDED).count() == 0


def test_new_folders_show_under_the_table_name(spark, monkeypatch):
    # Made-up files: the second day brings a new folder, one more file in the old one, and a folder with another column.
    def version(i, key, day, text):
        return (i, "b", key, f"2026-01-0{day} 00:30:00", len(text), "", bytearray(text.encode()))

    first = [version(1, "people/day=1/a.csv", 1, "customerid,name\n1,Ann\n"), version(2, "people/day=1/a.csv", 1, "customerid,name\n1,Anna\n")]
    later = [version(3, "people/day=1/b.csv", 2, "customerid,name\n2,Bo\n"), version(4, "people/day=2/x/a.csv", 2, "name,customerid\nCy,x3\n"),
             version(5, "people/day=3/a.csv", 2, "customerid,age\n4,5\n")]
    schema = "object_id long, bucket string, object_key string, landed_at string, size_bytes long, etag string, body binary"
    objects = spark.createDataFrame(first + later, schema).withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    targets = spark.createDataFrame(
        [(1, "c", "recrawl_tests", None, None, "b", None, recrawl.NEW_FOLDERS_ONLY, "")],
        "target_id long, crawler_name string, database_name string, database_description string, location_uri string, bucket string, prefix string, recrawl_behavior string, schedule string",
    )
    state = new_work_path(spark, "t-live-crawl")

    def shown():
        return Counter(tuple(r) for r in spark.table("recrawl_tests.people").select("customerid", "name", "day", "folder").collect())

    recrawl.crawl_once(spark, objects, targets, state, "2026-01-01")
    assert shown() == Counter([(1, "Anna", 1, "b/people/day=1/")])
    with monkeypatch.context() as m:
        m.setattr(recrawl, "add_folders", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            recrawl.crawl_once(spark, objects, targets, state, "2026-01-02")
    second = recrawl.crawl_once(spark, objects, targets, state, "2026-01-02")
    assert {(r.folder, r.action) for r in second.collect()} == {("b/people/day=2/x/", "ADDED"), ("b/people/day=3/", "SKIPPED")}
    # A value that does not fit the type fixed at creation is null.
    assert shown() == Counter([(1, "Anna", 1, "b/people/day=1/"), (None, "Cy", 2, "b/people/day=2/x/")])
    whole = recrawl.catch_up(spark, objects, targets, new_work_path(spark, "t-all-crawls"))
    assert whole.where("action = 'ADDED'").count() == 2 and shown().total() == 2
