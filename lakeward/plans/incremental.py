"""Daily incremental curation at 01:00 UTC, with durable progress.

Each landed raw-zone CSV version belongs to exactly one run: the first
01:00 UTC run at or after it landed. A run deduplicates its own records
(not across runs) and writes them as the ``run_date=D`` partition of the
output. Consumed version ids are recorded in a state table *after* the data
is written; a stopped job, rerun, recomputes the unrecorded runs and
rewrites exactly their partitions, so input is neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.values import first_folder, next_run_date, utc_at, utc_date, utc_timestamp
from lakeward.operators import quality
from lakeward.plans.curation import distinct_records, publish_runs, quarantine_rows
from lakeward.session import new_work_path, read_table
from lakeward.sinks.swap import exists
from lakeward.sinks.writers import read_back
from lakeward.sources import landed
from lakeward.zones import CURATE_RUN_HOUR, CUSTOMER_COLUMNS

FIRST_RUN = "2026-01-01"
DEFAULT_CONTEXT = "curate-daily"


def with_run_date(versions: DataFrame, first_run: str = FIRST_RUN) -> DataFrame:
    """Add ``run_date``: the daily run that consumes each version."""
    d = next_run_date(F.col("landed_at"), CURATE_RUN_HOUR)
    return versions.withColumn("run_date", F.greatest(d, F.lit(first_run).cast("date")))


def run_calendar(objects: DataFrame, first_run: str = FIRST_RUN) -> DataFrame:
    """Every run date from the first run through the first run after the last landing."""
    last = objects.agg(F.max("landed_at").alias("m"))
    return last.select(
        F.explode(
            F.sequence(F.lit(first_run).cast("date"), F.greatest(next_run_date(F.col("m"), CURATE_RUN_HOUR), F.lit(first_run).cast("date")))
        ).alias("run_date")
    )


def run_versions(objects: DataFrame) -> DataFrame:
    """Raw-zone CSV versions with the run that consumes them (every version on its own)."""
    return with_run_date(landed.raw_zone(objects))


def run_rows(parsed: DataFrame) -> DataFrame:
    """Distinct records per run: (run_date, eight columns)."""
    recs = landed.customer_records(parsed, keep=("run_date",))
    return distinct_records(recs, ["run_date"])


def curate_incremental(
    spark: SparkSession,
    objects: DataFrame,
    dst: str,
    state: str,
    until: str | None = None,
    quarantine_path: str | None = None,
) -> int:
    """Process every pending run whose run time is at or before ``until`` (default now); return runs written.

    ``objects`` is the landed-object store. A run is pending while one of its
    versions is missing from the ``state`` table. It is then written from all
    of its versions, so versions that show up late, or a stop before the state
    was recorded, neither lose nor repeat rows.
    """
    end = utc_timestamp(until) if until is not None else F.current_timestamp()
    versions = run_versions(objects).where(utc_at(F.col("run_date"), CURATE_RUN_HOUR) <= end)
    if exists(spark, state):
        done = spark.read.schema("object_id long, run_date date").parquet(state)
        pending = versions.join(done, "object_id", "left_anti").select("run_date").distinct()
        # One row per day.
        versions = versions.join(F.broadcast(pending), "run_date", "left_semi")
    parsed = landed.parse(versions).drop("body").checkpoint()
    rows = run_rows(parsed)
    runs = parsed.select("run_date").distinct().count()
    if runs:
        (
            rows.hint("rebalance", "run_date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "snappy")
            .partitionBy("run_date")
            .parquet(dst)
        )
        if quarantine_path:
            (
                quarantine_rows(parsed, ["run_date", "object_id", "object_key"])
                .hint("rebalance", "run_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("run_date")
                .parquet(quarantine_path)
            )
        # Progress is recorded only once the data is safely written.
        parsed.select("object_id", "run_date").write.mode("append").parquet(state)
    return runs


def curate_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All daily runs, executed as two invocations (a stop and a restart); rows read back."""
    objects = landed.load(spark, tables_dir)
    dst = new_work_path(spark, "curated-daily")
    state = new_work_path(spark, "curated-daily-state")
    quarantine = new_work_path(spark, "curated-daily-quarantine")
    curate_incremental(spark, objects, dst, state, until="2026-02-01 01:00:00", quarantine_path=quarantine)
    curate_incremental(spark, objects, dst, state, quarantine_path=quarantine)
    schema = "run_date date, " + ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)
    return read_back(schema, spark, dst).select("run_date", *CUSTOMER_COLUMNS)


def daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows per run, computed in one batch."""
    return run_rows(landed.parse(run_versions(landed.load(spark, tables_dir))))


def daily_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily run: versions, bytes, rejects, bad records, records and distinct rows written."""
    objects = landed.load(spark, tables_dir)
    rows = landed.records_outer(landed.parse(run_versions(objects)), ["run_date", "size_bytes"]).select("*", *landed.by_name())
    # Every version has exactly one row without a record number or with the first.
    version = F.coalesce("record_no", F.lit(1)) == 1
    good = F.col("record_no").isNotNull() & ~F.col("bad")
    counts = {
        "versions": F.count_if(version),
        "bytes": F.sum(F.when(version, F.col("size_bytes"))),
        "rejected": F.count_if(F.col("reject").isNotNull()),
        "bad_records": F.count_if("bad"),
        "records": F.count_if(good),
        "written": F.count_distinct(F.when(good, landed.record_key())),
    }
    per_run = rows.groupBy("run_date").agg(*[v.alias(c) for c, v in counts.items()])
    out = run_calendar(objects).join(per_run, "run_date", "left")
    return out.select("run_date", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])


def rules_per_run(spark: SparkSession, tables_dir: str, ruleset: str = "customer_basic") -> DataFrame:
    """A ruleset evaluated on each daily run's distinct rows."""
    rows = daily_runs(spark, tables_dir)
    rules = read_table(spark, tables_dir, "quality_rules").where(F.col("ruleset") == ruleset)
    out = quality.evaluate(rows, rules, CUSTOMER_COLUMNS, keys=["run_date"])
    return out.select("run_date", "rule_id", "observed", "outcome")


def quality_publish(spark: SparkSession, tables_dir: str, context: str = DEFAULT_CONTEXT) -> DataFrame:
    """Default-ruleset outcomes of each daily run, published to a results table by run id."""
    rows = daily_runs(spark, tables_dir)
    rules = read_table(spark, tables_dir, "quality_rules").where(F.col("ruleset") == "default")
    out = quality.evaluate(rows, rules, CUSTOMER_COLUMNS, keys=["run_date"])
    results = out.select(
        F.date_format("run_date", "yyyy-MM-dd").alias("run_id"), "rule_id", "observed", "outcome"
    )
    path = new_work_path(spark, "quality-results")
    publish_runs(results, path, context)
    back = read_back("rule_id bigint, observed double, outcome string, context string, run_id string", spark, path)
    return back.select("context", "run_id", "rule_id", "observed", "outcome")


def curation_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and landing day: how long versions wait for the daily run that curates them."""
    parsed = landed.parse(run_versions(landed.load(spark, tables_dir)))
    waited = F.unix_micros(utc_at(F.col("run_date"), CURATE_RUN_HOUR)) - F.unix_micros("landed_at")
    curated = F.col("reject").isNull()
    versions = parsed.select(
        first_folder(F.col("object_key")).alias("dataset"),
        utc_date(F.col("landed_at")).alias("landed_date"),
        curated.alias("ok"),
        F.when(curated, waited).alias("waited"),
    )
    return versions.groupBy("dataset", "landed_date").agg(
        F.count_if("ok").alias("curated"),
        F.count_if(~F.col("ok")).alias("rejected"),
        (F.avg("waited") / 1e6).alias("mean_delay_s"),
        (F.max("waited") / 1e6).alias("max_delay_s"),
    )
