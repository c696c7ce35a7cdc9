"""Continuous versions of the lake jobs, on Structured Streaming.

Sources are landing tables read as file streams. Every sink is a
``foreachBatch`` that writes the batch's result under ``batch_id=N`` with
overwrite, so a batch replayed after a restart replaces its own output and
never adds it twice. Where an answer must be given once per key forever
(events, folders), the earlier batches' output is the memory: each batch is
anti-joined with the answers of batches before it, so no streaming state
grows without bound. Checkpoints live under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.values import parent_folder, utc_hour_start
from lakeward.plans import customers as customer_plans
from lakeward.plans.curation import quarantine_rows
from lakeward.plans.validation import validate_events
from lakeward.session import new_work_path
from lakeward.sinks.swap import exists
from lakeward.sources import landed

#: A window keeps counting until a day past its end, one hour after its first event.
LATENESS = "25 hours"
PUT = "ObjectCreated:Put"
MULTIPART = "ObjectCreated:CompleteMultipartUpload"


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table read as a stream: files ``<name>*.parquet`` and the files in folders of such names (new files are new input)."""
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    r = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def run(df: DataFrame, checkpoint: str, handler) -> None:
    """Process everything available through ``handler(batch, batch_id)``, then stop.

    Progress is kept in ``checkpoint``: a later call with the same checkpoint
    resumes after the last committed batch, and a batch that was started but
    not committed is replayed with its own batch id.
    """
    df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler).trigger(
        availableNow=True
    ).start().awaitTermination()


def _earlier(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame | None:
    """Output of the batches before ``batch_id``, or None before the first one.

    With its schema given, a folder whose first batch stopped while writing reads as empty.
    """
    if not exists(spark, path):
        return None
    out = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    return out.where(F.col("batch_id") < batch_id)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- event counts
def count_events(events: DataFrame, out: str, checkpoint: str) -> None:
    """Hourly distinct events per bucket; redeliveries dropped within a day of lateness."""
    ev = events.withWatermark("event_time", LATENESS).dropDuplicatesWithinWatermark(["event_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        agg = batch.groupBy(utc_hour_start(F.col("event_time")).alias("window_start"), "bucket").agg(
            F.count_distinct("event_id").alias("events"),
            F.count_if(F.col("event_name") == PUT).alias("puts"),
            F.count_if(F.col("event_name") == MULTIPART).alias("multipart"),
        )
        agg.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run(ev, checkpoint, handle)


def event_counts(spark: SparkSession, out: str) -> DataFrame:
    """The hourly counts so far: per-batch partial counts summed."""
    parts = _read_or_empty(spark, out, "window_start timestamp, bucket string, events bigint, puts bigint, multipart bigint")
    return parts.groupBy("window_start", "bucket").agg(
        F.sum("events").alias("events"), F.sum("puts").alias("puts"), F.sum("multipart").alias("multipart")
    )


def streaming_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per hour of event time and bucket, from the event stream."""
    out = new_work_path(spark, "event-counts")
    count_events(table_stream(spark, tables_dir, "validate_requests"), out, new_work_path(spark, "event-counts-ckpt"))
    return event_counts(spark, out)


# ---------------------------------------------------------------- header verdicts
def validate_stream(events: DataFrame, objects: DataFrame, out: str, checkpoint: str) -> None:
    """Answer each distinct event once, however late a redelivery comes."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["event_id"])
        earlier = _earlier(spark, out, batch_id, "event_id bigint")
        if earlier is not None:
            fresh = fresh.join(earlier.select("event_id"), "event_id", "left_anti")
        verdicts = validate_events(fresh, objects).select("event_id", "bucket", "object_key", "status", "message")
        verdicts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run(events, checkpoint, handle)


def streaming_header_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header verdicts for each distinct event as events stream in, each answered once."""
    out = new_work_path(spark, "header-verdicts")
    validate_stream(
        table_stream(spark, tables_dir, "validate_requests"), landed.load(spark, tables_dir), out, new_work_path(spark, "header-verdicts-ckpt")
    )
    schema = "event_id bigint, bucket string, object_key string, status string, message string"
    return _read_or_empty(spark, out, schema).select("event_id", "bucket", "object_key", "status", "message")


# ---------------------------------------------------------------- customer upsert
def upsert_stream(versions: DataFrame, table: str, checkpoint: str) -> None:
    """Merge each micro-batch of object versions into the latest-wins customer table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        customer_plans.merge_batch(batch.sparkSession, customer_plans.keyed_records(batch), table)

    run(versions, checkpoint, handle)


def streaming_customer_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-wins customer table, merged one micro-batch of object versions at a time."""
    table = new_work_path(spark, "customers-stream")
    upsert_stream(table_stream(spark, tables_dir, "landed_objects"), table, new_work_path(spark, "customers-stream-ckpt"))
    return customer_plans.read_customer_table(spark, table)


# ---------------------------------------------------------------- quarantine
def quarantine_stream(versions: DataFrame, out: str, good: str, checkpoint: str) -> None:
    """Route rejected versions and bad records to quarantine, good records onward."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = landed.parse(landed.csv_objects(batch)).drop("body")
        quarantine_rows(parsed, ["object_id", "object_key"]).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        landed.customer_records(parsed, keep=("object_id", "object_key")).write.mode("overwrite").parquet(
            f"{good}/batch_id={batch_id}"
        )

    run(versions, checkpoint, handle)


def streaming_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected versions and bad records routed to a quarantine table as versions land."""
    out = new_work_path(spark, "quarantine-stream")
    quarantine_stream(
        table_stream(spark, tables_dir, "landed_objects"), out, new_work_path(spark, "curated-stream"), new_work_path(spark, "quarantine-stream-ckpt")
    )
    return _read_or_empty(spark, out, "object_id bigint, object_key string, record_no int, reason string").select(
        "object_id", "object_key", "record_no", "reason"
    )


# ---------------------------------------------------------------- folder alerts
def folder_alert_stream(versions: DataFrame, out: str, checkpoint: str) -> None:
    """Announce the first version of every leaf folder not announced by an earlier batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("bucket", parent_folder(F.col("object_key")).alias("folder")).agg(
            F.min(F.struct("landed_at", "object_id")).alias("_f")
        ).select("bucket", "folder", F.col("_f.object_id").alias("first_id"), F.col("_f.landed_at").alias("first_landed"))
        earlier = _earlier(batch.sparkSession, out, batch_id, "bucket string, folder string")
        if earlier is not None:
            firsts = firsts.join(earlier.select("bucket", "folder"), ["bucket", "folder"], "left_anti")
        firsts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run(versions.select("object_id", "bucket", "object_key", "landed_at"), checkpoint, handle)


def streaming_new_folder_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first version to land in each leaf folder, announced once."""
    out = new_work_path(spark, "folder-alerts")
    folder_alert_stream(table_stream(spark, tables_dir, "landed_objects"), out, new_work_path(spark, "folder-alerts-ckpt"))
    schema = "bucket string, folder string, first_id bigint, first_landed timestamp"
    return _read_or_empty(spark, out, schema).select("bucket", "folder", "first_id", "first_landed")
