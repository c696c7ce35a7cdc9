"""Delivering records: columnar and CSV sinks, typed casts, partition rewrites, compaction."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.values import first_folder, strict_boolean, strict_date, utc_date
from lakeward.operators.transforms import select_columns
from lakeward.plans.curation import distinct_records
from lakeward.plans.quality import curated_rows
from lakeward.plans.scans import scan_customers
from lakeward.session import new_work_path
from lakeward.sinks import snapshots
from lakeward.sinks.writers import check_format, read_back, write_csv, write_table
from lakeward.sources import landed
from lakeward.sources.csv_folders import read_csv_folder
from lakeward.sources.large_csv import read_large_csv
from lakeward.zones import CUSTOMER_COLUMNS

DEFAULT_PARTITION_DATE = "2026-03-02"
DEFAULT_LATE_DAY = "2026-01-06"
TARGET_FILE_BYTES = 128 * 1024 * 1024


def roundtrip(spark: SparkSession, df: DataFrame, fmt: str) -> DataFrame:
    """Write ``df`` to an empty folder in ``fmt`` and read it back."""
    path = new_work_path(spark, f"{fmt}-sink")
    write_table(df, path, fmt)
    return spark.read.format(fmt).load(path)


def parquet_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scanned customer records written as Parquet and read back."""
    return roundtrip(spark, scan_customers(landed.load(spark, tables_dir)), "parquet")


def orc_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scanned customer records written as ORC and read back."""
    return roundtrip(spark, scan_customers(landed.load(spark, tables_dir)), "orc")


def partitioned_parquet_sink(spark: SparkSession, tables_dir: str, day: str = DEFAULT_PARTITION_DATE) -> DataFrame:
    """Raw-zone records written as Snappy Parquet by landing date; one date read back."""
    recs = landed.tree_customer_records(landed.load(spark, tables_dir), keep=("object_key", "landed_at"))
    recs = recs.select("object_key", "record_no", *CUSTOMER_COLUMNS, utc_date(F.col("landed_at")).alias("landed_date"))
    path = new_work_path(spark, "by-landed-date")
    write_table(recs, path, "parquet", compression="snappy", partition_keys=["landed_date"])
    back = read_back(recs.schema, spark, path).where(F.col("landed_date") == F.lit(day).cast("date"))
    return back.select("object_key", "record_no", *CUSTOMER_COLUMNS)


def read_csv(spark: SparkSession, path: str, columns=CUSTOMER_COLUMNS, multi_line: bool = True) -> DataFrame:
    """Read header-first CSV in Python's default dialect, every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def convert_folder(
    spark: SparkSession,
    src: str,
    dst: str,
    fmt: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
    quoted_breaks: bool = True,
) -> None:
    """Convert the CSV files below ``src`` to Parquet or ORC at ``dst``.

    ``where`` filters the rows (all columns are text) and ``columns`` chooses
    columns; without them everything is kept. Another format is refused
    before anything is read.
    """
    fmt = check_format(fmt)
    rows = read_csv_folder(spark, src, quoted_breaks=quoted_breaks)
    if where is not None:
        rows = rows.where(where)
    write_table(rows.select(*columns) if columns else rows, dst, fmt)


def import_large_file(spark: SparkSession, src: str, dst: str, sep: str = ",") -> None:
    """Write the records of one CSV file, however large, as Parquet with their place in the file."""
    write_table(read_large_csv(spark, src, sep), dst)


def csv_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated rows landed as CSV and read back unchanged."""
    path = new_work_path(spark, "csv-sink")
    write_csv(curated_rows(spark, tables_dir), path)
    return read_csv(spark, path)


def id_over(value: F.Column, floor: int) -> F.Column:
    """Customer id text that is an optional sign and digits, fits 64 bits and exceeds ``floor``."""
    t = F.trim(value)
    n = F.when(t.rlike(r"^[-+]?[0-9]+$"), t.try_cast("bigint"))
    return F.coalesce(n > F.lit(floor), F.lit(False))


def convert_job_filtered(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw-zone records with customer id above 25, eight lower-case columns, written and read back."""
    recs = landed.tree_customer_records(landed.load(spark, tables_dir))
    kept = select_columns(recs.where(id_over(F.col("customerid"), 25)), CUSTOMER_COLUMNS)
    return roundtrip(spark, kept, fmt)


def typed_customers(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast curated text rows strictly: (typed rows, rejected rows with failing column names)."""
    cid = F.trim("customerid")
    typed = rows.select(
        "*",
        F.when(cid.rlike(r"^[0-9]+$"), cid.try_cast("bigint")).alias("customer_id"),
        strict_date(F.col("datejoined")).alias("date_joined"),
        strict_boolean(F.col("isactive")).alias("is_active"),
    )
    failed = F.array_compact(
        F.array(
            F.when(F.col("customerid").isNotNull() & F.col("customer_id").isNull(), F.lit("customerid")),
            F.when(F.col("datejoined").isNotNull() & F.col("date_joined").isNull(), F.lit("datejoined")),
            F.when(F.col("isactive").isNotNull() & F.col("is_active").isNull(), F.lit("isactive")),
        )
    )
    typed = typed.withColumn("failed", failed)
    good = typed.where(F.size("failed") == 0).select(
        "customer_id",
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        F.lower(F.trim("email")).alias("email"),
        "phone",
        F.trim("country").alias("country"),
        "date_joined",
        "is_active",
    )
    rejects = typed.where(F.size("failed") > 0).select(*CUSTOMER_COLUMNS, F.array_join("failed", ",").alias("failed_columns"))
    return good, rejects


def customer_typed_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer rows; rows with a value that fails a cast go to a reject table."""
    good, rejects = typed_customers(curated_rows(spark, tables_dir))
    write_table(rejects, new_work_path(spark, "typed-rejects"))
    return good


def raw_vs_curated_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset folder: rejected objects, bad records, records, duplicates and rows kept.

    One pass over the bodies: rows are first collapsed per (dataset, kind,
    eight columns), then summed per dataset.
    """
    parsed = landed.parse(landed.tree(landed.raw_zone(landed.load(spark, tables_dir))))
    rows = landed.records_outer(parsed, ["object_key"])
    kind = (
        F.when(F.col("reject").isNotNull(), F.lit("rejected"))
        .when(F.col("record_no").isNull(), F.lit("empty"))
        .when(F.col("bad"), F.lit("bad"))
        .otherwise(F.lit("good"))
    )
    good = F.col("kind") == "good"
    keyed = rows.select(
        first_folder(F.col("object_key")).alias("dataset"),
        kind.alias("kind"),
        *[F.when(kind == "good", v).alias(n) for v, n in zip(landed.by_name(), CUSTOMER_COLUMNS)],
    )
    groups = keyed.groupBy("dataset", "kind", *CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    out = groups.groupBy("dataset").agg(
        F.sum(F.when(F.col("kind") == "rejected", F.col("n")).otherwise(0)).alias("rejected_objects"),
        F.sum(F.when(F.col("kind") == "bad", F.col("n")).otherwise(0)).alias("bad_records"),
        F.sum(F.when(good, F.col("n")).otherwise(0)).alias("records"),
        F.count_if(good).alias("distinct"),
    )
    dup = F.col("records") - F.col("distinct")
    return out.select(
        "dataset",
        F.col("rejected_objects").cast("long").alias("rejected_objects"),
        F.col("bad_records").cast("long").alias("bad_records"),
        F.col("records").cast("long").alias("records"),
        dup.cast("long").alias("duplicates"),
        F.col("distinct").cast("long").alias("kept"),
    )


def recurate_day(spark: SparkSession, objects: DataFrame, curated_root: str, day: str):
    """Rewrite only the ``day=D`` partition of a day-partitioned curated output."""
    prefix = f"uploads/day={day}/"
    day_objects = landed.raw_zone(objects).where(F.col("object_key").startswith(prefix))
    recs = landed.tree_customer_records(day_objects)
    rows = distinct_records(recs).withColumn("day", F.lit(day).cast("date"))
    written = Observation()
    (
        rows.observe(written, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("day")
        .parquet(curated_root)
    )
    if not written.get["rows"]:
        # A partitioned write without rows touches no partition, but this day's earlier rows are void.
        rows.drop("day").write.mode("overwrite").parquet(f"{curated_root}/day={day}")
    return rows.schema


def reprocess_late_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_LATE_DAY) -> DataFrame:
    """Re-curate one upload day after late files land; only that day's partition is replaced."""
    root = new_work_path(spark, "curated-by-day")
    schema = recurate_day(spark, landed.load(spark, tables_dir), root, day)
    back = read_back(schema, spark, root).where(F.col("day") == F.lit(day).cast("date"))
    return back.select("day", *CUSTOMER_COLUMNS)


def compact(spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite the newest snapshot under ``root`` into files near ``target_bytes``; return their number.

    The result is a new snapshot, committed last: readers see all old files or
    all new ones, at every moment. Old snapshots are kept for the data's owner
    to expire.
    """
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{snapshots.latest(spark, root)[1]}/rows")
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = max(1, math.ceil(fs.getContentSummary(fs_path).getLength() / target_bytes))
    snapshots.publish(snapshots.read_published(spark, root).repartition(files), root)
    return files


def compact_curated_files(spark: SparkSession, tables_dir: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Curated output spread over many small files, rewritten into few large ones."""
    root = new_work_path(spark, "curated-small-files")
    # Earlier runs left many small files.
    snapshots.publish(curated_rows(spark, tables_dir).repartition(16), root)
    compact(spark, root, target_bytes)
    return snapshots.read_published(spark, root)
