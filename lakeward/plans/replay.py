"""Replay of quarantined files once their exporters have sent corrected versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.joins import semi_join_checked
from lakeward.plans.curation import curate, quarantined
from lakeward.session import new_work_path, read_table, shared_dir
from lakeward.sinks.writers import write_table
from lakeward.sources import landed
from lakeward.zones import CUSTOMER_COLUMNS

OPEN = "OPEN"
FAILED = "FAILED"
RECOVERED = "RECOVERED"
REASON_NO_RECORDS = "no customer record"


def replay(
    spark: SparkSession, objects: DataFrame, corrected: DataFrame, curated_path: str, quarantine_path: str, remaining_path: str
) -> DataFrame:
    """Curate the corrections of quarantined files and report what each recovered.

    ``quarantine_path`` holds what :func:`lakeward.plans.curation.curate` set
    aside. Records that the curated zone lacks are appended to it, so a rerun
    appends none. What is still lost goes to ``remaining_path`` with its reason:
    the rows of files without a correction, and the faults of failed corrections.
    """
    shared_dir(spark)
    keys = ["bucket", "object_key"]
    quarantine = spark.read.parquet(quarantine_path)
    held = quarantine.groupBy(*keys).agg(F.count("record_no").alias("held_bad"))
    current = landed.latest_versions(landed.raw_zone(objects)).drop("versions")
    latest = landed.latest_versions(corrected).select(
        *keys, F.col("object_id").alias("corrected_id"), F.col("landed_at").alias("corrected_at")
    )
    # A correction older than the quarantined version does not correct it.
    usable = F.col("corrected_at") >= F.col("landed_at")
    cases = (
        held.join(current, keys)
        .join(latest, keys, "left")
        .select(*keys, "object_id", "held_bad", F.when(usable, F.col("corrected_id")).alias("corrected_id"))
        .checkpoint()
    )

    used = cases.where("corrected_id is not null").select(F.col("corrected_id").alias("object_id"))
    fixes = landed.parse(semi_join_checked(corrected, used, "object_id"))
    rows = landed.records_outer(fixes, [*keys, "object_id"]).select("*", *landed.by_name()).drop("names", "fields").checkpoint()
    good = F.col("record_no").isNotNull() & ~F.col("bad")
    facts = rows.groupBy(*keys, F.col("object_id").alias("corrected_id")).agg(
        F.count_if(F.col("reject").isNotNull()).alias("rejects"),
        F.count_if("bad").alias("fix_bad"),
        F.count_if(good).alias("records"),
    )

    short = F.xxhash64(*CUSTOMER_COLUMNS).alias("_hash")
    records = rows.where(good).select("object_id", *CUSTOMER_COLUMNS, landed.record_key().alias("_key"), short)
    records = records.dropDuplicates(["object_id", "_key"])
    # The curated zone is only filtered by the few corrected records, never shuffled for them.
    # Digests are made just for rows whose short hash one of them has.
    curated = spark.read.parquet(curated_path).select(*CUSTOMER_COLUMNS, short)
    known = semi_join_checked(curated, records.select("_hash").distinct(), "_hash").select(landed.record_key().alias("_key"))
    new = records.join(known, "_key", "left_anti").checkpoint()
    recovered = new.groupBy(F.col("object_id").alias("corrected_id")).agg(F.count(F.lit(1)).alias("recovered"))

    failed = (F.col("rejects") > 0) | (F.col("fix_bad") > 0) | (F.col("records") == 0)
    status = F.when(F.col("corrected_id").isNull(), OPEN).when(failed, FAILED).otherwise(RECOVERED)
    report = (
        cases.join(facts.drop(*keys), "corrected_id", "left")
        .join(recovered, "corrected_id", "left")
        .select(
            *keys, "object_id", "corrected_id", status.alias("status"),
            F.coalesce("recovered", F.lit(0)).cast("long").alias("recovered"),
            F.when(F.col("corrected_id").isNull(), F.col("held_bad")).otherwise(F.col("fix_bad")).alias("bad_records"),
        )
        .checkpoint()
    )

    still_open = quarantine.join(report.where(F.col("status") == OPEN), keys, "left_semi")
    empty = facts.where("rejects = 0 and fix_bad = 0 and records = 0").select(*keys, F.lit(REASON_NO_RECORDS).alias("reason"))
    remaining = still_open.unionByName(quarantined(rows, keys)).unionByName(empty, allowMissingColumns=True)
    write_table(remaining, remaining_path, mode="errorifexists")
    write_table(new.select(*CUSTOMER_COLUMNS).dropDuplicates(), curated_path)
    return report


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quarantined raw-zone file, what its correction recovered and what is still lost."""
    objects = landed.load(spark, tables_dir)
    curated, quarantine = new_work_path(spark, "curated"), new_work_path(spark, "quarantine")
    curate(spark, objects, curated, quarantine_path=quarantine)
    report = replay(
        spark, objects, read_table(spark, tables_dir, "corrected_objects"), curated, quarantine, new_work_path(spark, "still-lost")
    )
    return report.drop("bucket")
