"""Curation: raw zone to curated zone, in one batch or in daily runs.

The curate job reads every CSV object of the raw zone at every folder depth,
takes columns by header name, drops exact duplicate records, evaluates a
ruleset on the distinct rows (advisory: a failed rule or a failed publish
never drops rows or stops the write) and writes Snappy Parquet. Rejected
objects and bad records go to a quarantine table with their reason.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import quality
from lakeward.session import new_work_path, read_table
from lakeward.sinks.writers import write_table
from lakeward.sources import landed
from lakeward.zones import CUSTOMER_COLUMNS

log = logging.getLogger(__name__)

DEFAULT_CONTEXT = "curate-raw-to-business"


def quarantine_rows(parsed: DataFrame, keep=("bucket", "object_key")) -> DataFrame:
    """Rejected objects (record_no null) and bad records, with the reason.

    Columns: ``keep``, record_no, reason, field_count, expected. One pass:
    a rejected object's own row and bad records come from the same stream.
    """
    return quarantined(landed.records_outer(parsed, keep), keep)


def quarantined(rows: DataFrame, keep=("bucket", "object_key")) -> DataFrame:
    """The rows of :func:`quarantine_rows`, from the stream of :func:`landed.records_outer`."""
    rejected = F.col("reject").isNotNull()
    rows = rows.where(rejected | F.col("bad"))
    return rows.select(
        *keep,
        F.when(~rejected, F.col("record_no")).alias("record_no"),
        F.when(rejected, F.col("reject")).otherwise(F.lit("field count")).alias("reason"),
        F.when(~rejected, F.col("field_count")).alias("field_count"),
        F.when(~rejected, F.col("expected")).alias("expected"),
    )


def distinct_records(records: DataFrame, keys=()) -> DataFrame:
    """Distinct combinations of the eight customer columns (nulls equal), per ``keys``.

    A hash aggregate with map-side partial aggregation: copies of one hot
    record collapse inside each map task before the shuffle.
    """
    return records.select(*keys, *CUSTOMER_COLUMNS).dropDuplicates()


def publish_runs(results: DataFrame, path: str, context: str, best_effort: bool = True) -> str | None:
    """Append rule outcomes (with a ``run_id`` column) under a context name.

    A rerun of a run id replaces that run's rows (dynamic overwrite of the
    ``run_id`` partition) instead of adding them twice. With ``best_effort``
    a failure is logged and returned as text; the caller's data write goes on.
    """
    out = results.withColumn("context", F.lit(context))
    try:
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(path)
        )
        return None
    except Exception as exc:
        if not best_effort:
            raise
        log.warning("publishing quality results failed: %s", exc)
        return str(exc)


def publish(results: DataFrame, path: str, context: str, run_id: str, best_effort: bool = True) -> str | None:
    """Publish one run's rule outcomes under ``run_id`` (see :func:`publish_runs`)."""
    return publish_runs(results.withColumn("run_id", F.lit(run_id)), path, context, best_effort)


def curate(
    spark: SparkSession,
    objects: DataFrame,
    curated_path: str,
    rules: DataFrame | None = None,
    results_path: str | None = None,
    quarantine_path: str | None = None,
    context: str = DEFAULT_CONTEXT,
    run_id: str = "run",
    ruleset: str = "default",
) -> dict:
    """Run the curate job over ``objects`` (landed versions) and write its outputs.

    Returns a small report: the publish error, if any.
    """
    # Cut into fields once; the records are kept for the passes below.
    keep = ["bucket", "object_key"]
    records = landed.records_outer(landed.parse(landed.tree(landed.raw_zone(objects))), keep)
    records = records.select(*keep, "reject", "record_no", "bad", "field_count", "expected", *landed.by_name())
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path:
            write_table(quarantined(records, keep), quarantine_path)
        rows = distinct_records(records.where(F.col("record_no").isNotNull() & ~F.col("bad")))
        error = None
        if rules is not None and results_path:
            # Read again by the write below.
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                outcome = quality.evaluate(rows, rules.where(F.col("ruleset") == ruleset), CUSTOMER_COLUMNS)
                outcome = outcome.select("rule_id", "observed", "outcome")
                error = publish(outcome, results_path, context, run_id)
            except Exception as exc:
                log.warning("quality evaluation failed: %s", exc)
                error = str(exc)
        write_table(rows, curated_path, "parquet", compression="snappy")
        rows.unpersist()
    finally:
        records.unpersist()
    return {"publish_error": error}


def curate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the whole raw zone and return the curated rows read back."""
    objects = landed.load(spark, tables_dir)
    rules = read_table(spark, tables_dir, "quality_rules")
    dst = new_work_path(spark, "curated")
    curate(
        spark,
        objects,
        dst,
        rules,
        results_path=new_work_path(spark, "quality-results"),
        quarantine_path=new_work_path(spark, "quarantine"),
    )
    return spark.read.parquet(dst)
