"""Replay of quarantined files, gated curation and the accounts of runs, against plain restatements."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeward.functions.values import utc_timestamp
from lakeward.plans import curation, incremental, replay, request_audit
from lakeward.plans.delivery import convert_folder
from lakeward.session import new_work_path, read_table
from lakeward.sources import landed
from lakeward.sources.csv_folders import read_csv_folder
from test_parsing import make_objects

# Made-up files: the second has a record of the wrong width, the others have no usable header.
HEAD = b"CustomerID,Email\n"
FILES = [HEAD + b"1,a\n", HEAD + b"2,b\n3,c,x\n", b"Name\nq\n", b"", b"\xff\n"]


def test_replay_recovers_once_and_keeps_the_rest(spark):
    objects = make_objects(spark, FILES)
    fixes = [HEAD + b"9,z\n", HEAD + b"1,a\n2,b\n3,c\n3,c\n", HEAD + b"4,d\n5\n", HEAD]
    corrected = make_objects(spark, fixes).withColumn("landed_at", F.col("landed_at") + F.expr("interval 1 day"))
    corrected = corrected.withColumn("object_id", F.col("object_id") + 100)
    curated, held = new_work_path(spark, "t-curated"), new_work_path(spark, "t-held")
    curation.curate(spark, objects, curated, quarantine_path=held)
    lost = new_work_path(spark, "t-lost")
    got = {r.object_id: r[3:] for r in replay.replay(spark, objects, corrected, curated, held, lost).collect()}
    assert got == {2: (102, "RECOVERED", 1, 0), 3: (103, "FAILED", 1, 1), 4: (104, "FAILED", 0, 0), 5: (None, "OPEN", 0, 0)}
    ids = sorted(r.customerid for r in spark.read.parquet(curated).collect())
    assert ids == ["1", "2", "3", "4"]
    reasons = {r.object_key[-5]: r.reason for r in spark.read.parquet(lost).collect()}
    assert reasons == {"3": "field count", "4": replay.REASON_NO_RECORDS, "5": landed.REJECT_UTF8}
    again = replay.replay(spark, objects, corrected, curated, held, new_work_path(spark, "t-lost"))
    assert again.agg(F.sum("recovered")).first()[0] == 0
    assert spark.read.parquet(curated).count() == 4


def test_a_correction_older_than_the_file_does_not_count(spark):
    objects = make_objects(spark, [b"Name\nq\n"])
    old = make_objects(spark, [HEAD + b"1,a\n"]).withColumn("landed_at", F.col("landed_at") - F.expr("interval 1 second"))
    curated, held = new_work_path(spark, "t-curated"), new_work_path(spark, "t-held")
    curation.curate(spark, objects, curated, quarantine_path=held)
    row = replay.replay(spark, objects, old, curated, held, new_work_path(spark, "t-lost")).first()
    assert (row.corrected_id, row.status) == (None, "OPEN")


def test_request_audit_equals_one_curation_per_time(spark, sf01):
    objects = landed.raw_zone(landed.load(spark, sf01))
    times = ["2025-12-31 00:00:00", "2026-01-20 06:00:00", "2026-02-11 13:30:00", "2026-04-02 00:00:00"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(times)], "request_id long, text string")
    asked = rows.select("request_id", F.to_timestamp("text").alias("requested_at"))
    got = {r.request_id: tuple(r)[1:] for r in request_audit.audit_requests(asked, objects).collect()}
    for k, t in enumerate(times):
        parsed = landed.parse(landed.tree(objects, utc_timestamp(t))).cache()
        records = landed.customer_records(parsed)
        bad = landed.records(parsed).where("bad").count()
        rejected = parsed.where("reject is not null").count()
        written = curation.distinct_records(records).count()
        assert got[k] == (parsed.count(), rejected, bad, records.count(), written), t


def test_freshness_equals_plain_python(spark, sf01):
    parsed = landed.parse(landed.raw_zone(landed.load(spark, sf01)))
    days = {}
    for r in parsed.select("object_key", F.unix_micros("landed_at").alias("us"), "reject").collect():
        at = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r.us)
        run = dt.datetime(at.year, at.month, at.day, 1)
        run = run if run >= at else run + dt.timedelta(days=1)
        ok, failed = days.setdefault((r.object_key.split("/")[0] if "/" in r.object_key else "", at.date()), ([], []))
        (failed if r.reject else ok).append((run - at).total_seconds())
    got = incremental.curation_freshness(spark, sf01).collect()
    assert len(got) == len(days)
    for r in got:
        ok, failed = days[r.dataset, r.landed_date]
        assert (r.curated, r.rejected) == (len(ok), len(failed))
        assert r.max_delay_s == (pytest.approx(max(ok)) if ok else None)
        assert r.mean_delay_s == (pytest.approx(sum(ok) / len(ok)) if ok else None)


@pytest.mark.parametrize("fmt", ["PARQUET", "orc"])
def test_folders_convert_by_header_name(spark, tmp_path, fmt):
    files = {
        "a.csv": 'Id,Name\n1,"x, ""y""\r\nz"\n30, pad \n',
        "n/b.csv": "name,ID\nq,40\n,50\n",
        "n/m/c.csv": "id,name,extra\n60,w,e\n",
        "n/m/empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text, newline="")
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    convert_folder(spark, src, out + "1", fmt)
    everything = spark.read.format(fmt.lower()).load(out + "1").select("id", "name", "extra")
    assert {tuple(r) for r in everything.collect()} == {
        ("1", 'x, "y"\r\nz', None), ("30", " pad ", None), ("40", "q", None), ("50", None, None), ("60", "w", "e"),
    }
    convert_folder(spark, src, out + "2", fmt, ["name"], "try_cast(id as bigint) > 30")
    assert sorted(str(r.name) for r in spark.read.format(fmt.lower()).load(out + "2").collect()) == ["None", "q", "w"]


def test_folder_conversion_refuses_a_format_before_reading(spark, tmp_path):
    with pytest.raises(ValueError, match="parquet"):
        convert_folder(spark, str(tmp_path / "missing"), str(tmp_path / "out"), "csv")


def test_large_files_without_quoted_breaks_are_split(spark, tmp_path):
    (tmp_path / "big.csv").write_text("id,name\n" + "".join(f"{k},n{k}\n" for k in range(20000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        rows = read_csv_folder(spark, str(tmp_path), quoted_breaks=False)
        assert rows.rdd.getNumPartitions() > 3
        assert rows.select("id").distinct().count() == rows.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
