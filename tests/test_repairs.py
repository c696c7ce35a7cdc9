"""Rows survive split runs, partition folders, spelling groups and late crawls."""

import re

from pyspark.sql import functions as F

import small_lake
from lakeward.plans import curation, incremental, recrawl
from lakeward.session import new_work_path, read_table
from lakeward.sources import landed


def test_a_day_landing_in_two_parts_gives_the_rows_of_one(spark, sf001):
    objects = landed.load(spark, sf001).where("landed_at < '2026-01-12'").cache()
    parts = [new_work_path(spark, f"split-{k}") for k in range(3)]
    whole = [new_work_path(spark, f"whole-{k}") for k in range(3)]
    half = objects.where((F.col("landed_at") < "2026-01-08") | (F.col("object_id") % 2 == 0))
    for run, seen in ((parts, half), (parts, objects), (whole, objects)):
        incremental.curate_incremental(spark, seen, run[0], run[1], quarantine_path=run[2])
    for k in (0, 2):
        a, b = (spark.read.parquet(x[k]) for x in (parts, whole))
        assert a.count() == b.count() > 0
        assert a.select(sorted(a.columns)).exceptAll(b.select(sorted(a.columns))).isEmpty()
    assert incremental.curate_incremental(spark, objects, *parts[:2], quarantine_path=parts[2]) == 0


def test_crawls_examine_files_in_the_table_folder(spark, sf001):
    got = recrawl.crawl_history(landed.load(spark, sf001), read_table(spark, sf001, "crawl_targets"))
    assert {r.folder.rstrip("/").rsplit("/", 1)[-1] for r in got.select("folder").distinct().collect()} >= {"uploads", "backfill"}


def test_curation_cuts_files_into_fields_once(spark, tmp_path, monkeypatch):
    objects, cut = landed.load(spark, small_lake.write(spark, tmp_path)), []
    original = landed.records_outer
    monkeypatch.setattr(landed, "records_outer", lambda *a: cut.append(a) or original(*a))
    curated, held = new_work_path(spark, "once-curated"), new_work_path(spark, "once-held")
    curation.curate(spark, objects, curated, quarantine_path=held)
    assert len(cut) == 1
    assert (spark.read.parquet(curated).count(), spark.read.parquet(held).count()) == (5, 2)
