"""The file tree over time: snapshots, version histories, diffs and skew reports.

These reports read only object metadata (bucket, key, time, id, size, etag);
the file bodies are never touched, so the scans prune the ``body`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions.values import first_folder, utc_date, utc_timestamp
from lakeward.operators.ordered import lag_within
from lakeward.session import read_table
from lakeward.sources import landed

# Default times of the parameterized reports: the tree at the start of
# February, and the changes during February.
DEFAULT_SNAPSHOT_AT = "2026-02-01 00:00:00"
DEFAULT_DIFF_FROM = "2026-02-01 00:00:00"
DEFAULT_DIFF_TO = "2026-03-01 00:00:00"
DEFAULT_TOP_KEYS = 20


def _ts(value: str):
    """A UTC wall-clock text as a timestamp, whatever the session time zone."""
    return utc_timestamp(value)


def _meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.load(spark, tables_dir).select(*landed.META_COLUMNS)


def snapshot(objects: DataFrame, at) -> DataFrame:
    """Current version of every key as of ``at``, with size, checksum and version count."""
    meta = objects.select(*landed.META_COLUMNS).where(F.col("landed_at") <= at)
    return meta.groupBy("bucket", "object_key").agg(
        F.max(F.struct("landed_at", "object_id", "size_bytes", "etag")).alias("_v"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "bucket",
        "object_key",
        F.col("_v.object_id").alias("object_id"),
        F.col("_v.landed_at").alias("landed_at"),
        F.col("_v.size_bytes").alias("size_bytes"),
        F.col("_v.etag").alias("etag"),
        "versions",
    )


def landing_tree_snapshot(spark: SparkSession, tables_dir: str, at: str = DEFAULT_SNAPSHOT_AT) -> DataFrame:
    """The files as they stood at a time: the current version of every key."""
    return snapshot(_meta(spark, tables_dir), _ts(at))


def object_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version's place in its key's history: number, previous id, content change, size delta."""
    meta = _meta(spark, tables_dir).select("object_id", "bucket", "object_key", "landed_at", "size_bytes", "etag")
    h = lag_within(meta, ["bucket", "object_key"], ["landed_at", "object_id"], ["object_id", "etag", "size_bytes"])
    return h.select(
        "object_id",
        "bucket",
        "object_key",
        F.col("seq").alias("version_no"),
        F.col("prev_object_id").alias("previous_id"),
        (F.col("prev_object_id").isNull() | (F.col("etag") != F.col("prev_etag"))).alias("changed"),
        (F.col("size_bytes") - F.col("prev_size_bytes")).alias("size_delta"),
    )


def overwritten_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys written more than once: versions, distinct checksums, time span, and whether it grew."""
    meta = _meta(spark, tables_dir)
    per_key = meta.groupBy("bucket", "object_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("etag").alias("distinct_etags"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.max(F.struct("landed_at", "object_id", "size_bytes")).alias("_latest"),
        F.max(F.struct("size_bytes", (-F.unix_micros("landed_at")).alias("before"), -F.col("object_id"), "object_id")).alias("_largest"),
    ).where(F.col("versions") >= 2)
    # The latest version outgrew all others exactly when it is the first of its size and none is larger.
    grew = F.col("_latest.size_bytes").isNull() | (F.col("_latest.object_id") == F.col("_largest.object_id"))
    return per_key.select(
        "bucket", "object_key", "versions", "distinct_etags", "first_landed", "last_landed", grew.alias("grew")
    )


def manifest_diff(
    spark: SparkSession, tables_dir: str, t1: str = DEFAULT_DIFF_FROM, t2: str = DEFAULT_DIFF_TO
) -> DataFrame:
    """Keys added or rewritten between two times; unchanged keys are left out."""
    meta = _meta(spark, tables_dir)
    old = snapshot(meta, _ts(t1)).select("bucket", "object_key", F.col("object_id").alias("old_id"))
    new = snapshot(meta, _ts(t2)).select("bucket", "object_key", F.col("object_id").alias("new_id"))
    d = new.join(old, ["bucket", "object_key"], "left").where(
        F.col("old_id").isNull() | (F.col("old_id") != F.col("new_id"))
    )
    change = F.when(F.col("old_id").isNull(), "ADDED").otherwise("REWRITTEN")
    return d.select("bucket", "object_key", change.alias("change"), "old_id", "new_id")


def distinct_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``validate_requests`` with redelivered copies removed (one row per event_id)."""
    return read_table(spark, tables_dir, "validate_requests").dropDuplicates(["event_id"])


def hot_key_report(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_KEYS) -> DataFrame:
    """The k keys with most versions, with their validation events and share of all versions."""
    meta = _meta(spark, tables_dir)
    per_key = meta.groupBy("bucket", "object_key").agg(F.count(F.lit(1)).alias("versions"))
    top = per_key.orderBy(F.desc("versions"), "bucket", "object_key").limit(k)
    total = meta.select(F.count(F.lit(1)).cast("double")).scalar()
    ev = read_table(spark, tables_dir, "validate_requests").select("event_id", "bucket", "object_key")
    # Only the k top keys are looked up: a broadcast of at most k rows.
    ev_counts = ev.join(F.broadcast(top.select("bucket", "object_key")), ["bucket", "object_key"]).groupBy(
        "bucket", "object_key"
    ).agg(F.count_distinct("event_id").alias("events"))
    out = top.join(F.broadcast(ev_counts), ["bucket", "object_key"], "left")
    w = Window.orderBy(F.desc("versions"), "bucket", "object_key")
    return out.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "bucket",
        "object_key",
        "versions",
        F.coalesce("events", F.lit(0).cast("long")).alias("events"),
        (F.col("versions") / F.lit(total)).alias("share"),
    )


def event_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that no event announced, and events that name no version."""
    meta = _meta(spark, tables_dir).select("object_id", "bucket", "object_key", "landed_at")
    ev = distinct_events(spark, tables_dir).select("event_id", "bucket", "object_key", F.col("event_time").alias("landed_at"))
    on = ["bucket", "object_key", "landed_at"]
    unannounced = meta.join(ev, on, "left_anti").select(
        F.lit("unannounced").alias("kind"), "object_id", F.lit(None).cast("long").alias("event_id"), "bucket", "object_key"
    )
    orphans = ev.join(meta, on, "left_anti").select(
        F.lit("orphan").alias("kind"), F.lit(None).cast("long").alias("object_id"), "event_id", "bucket", "object_key"
    )
    return unannounced.unionByName(orphans)


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that landed after the day named by their day= or ingest_date= folder."""
    meta = _meta(spark, tables_dir)
    day = F.regexp_extract("object_key", r"(?:^|/)(?:day|ingest_date)=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    df = meta.select(
        "object_id", "bucket", "object_key",
        F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd").alias("folder_date"),
        utc_date(F.col("landed_at")).alias("landed_date"),
    )
    df = df.where(F.col("landed_date") > F.col("folder_date"))
    return df.withColumn("days_late", F.datediff("landed_date", "folder_date").cast("int"))


def dataset_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket and dataset folder of the tree: objects, bytes, versions, CSV objects, rejects, records."""
    objects = landed.load(spark, tables_dir)
    latest = landed.latest_versions(objects)
    sizes = objects.select("object_id", "size_bytes")
    tree_meta = latest.join(sizes, "object_id")
    base = tree_meta.groupBy("bucket", first_folder(F.col("object_key")).alias("dataset")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").alias("bytes"),
        F.sum("versions").alias("versions"),
    )
    parsed = landed.parse(landed.tree(landed.csv_objects(objects)))
    # One pass over the bodies: per object first, then per dataset.
    rows = landed.records_outer(parsed, ["bucket", "object_key"])
    per_obj = rows.groupBy("bucket", "object_key").agg(
        F.max(F.col("reject").isNotNull()).alias("is_rejected"),
        F.count_if(F.col("record_no").isNotNull() & ~F.col("bad")).alias("good"),
    )
    counts = per_obj.groupBy("bucket", first_folder(F.col("object_key")).alias("dataset")).agg(
        F.count(F.lit(1)).alias("csv_objects"),
        F.count_if("is_rejected").alias("rejected"),
        F.sum("good").alias("records"),
    )
    out = base.join(counts, ["bucket", "dataset"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "bucket", "dataset", "objects", "bytes", "versions",
        F.coalesce("csv_objects", zero).alias("csv_objects"),
        F.coalesce("rejected", zero).alias("rejected"),
        F.coalesce("records", zero).alias("records"),
    )


# DuckDB statements of what some of these reports return, over a view named
# ``landed_objects`` (used by the tests as an independent oracle).
OBJECT_VERSION_HISTORY_SQL = """
SELECT object_id, bucket, object_key,
       CAST(row_number() OVER w AS INTEGER) AS version_no,
       lag(object_id) OVER w AS previous_id,
       (lag(etag) OVER w IS NULL OR etag <> lag(etag) OVER w) AS changed,
       size_bytes - lag(size_bytes) OVER w AS size_delta
FROM landed_objects
WINDOW w AS (PARTITION BY bucket, object_key ORDER BY landed_at, object_id)
"""

LATE_FILE_REPORT_SQL = """
SELECT object_id, bucket, object_key, folder_date, landed_date,
       CAST(landed_date - folder_date AS INTEGER) AS days_late
FROM (
  SELECT object_id, bucket, object_key,
         TRY_CAST(nullif(regexp_extract(object_key, '(?:^|/)(?:day|ingest_date)=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS folder_date,
         CAST(timezone('UTC', landed_at) AS DATE) AS landed_date
  FROM landed_objects)
WHERE landed_date > folder_date
"""

OVERWRITTEN_OBJECTS_SQL = """
SELECT bucket, object_key, count(*) AS versions, count(DISTINCT etag) AS distinct_etags,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       bool_and(object_id = latest_id OR size_bytes < latest_size) AS grew
FROM (
  SELECT *, arg_max(object_id, (landed_at, object_id)) OVER k AS latest_id,
            arg_max(size_bytes, (landed_at, object_id)) OVER k AS latest_size
  FROM landed_objects WINDOW k AS (PARTITION BY bucket, object_key))
GROUP BY bucket, object_key
HAVING count(*) >= 2
"""

LANDING_TREE_SNAPSHOT_SQL = f"""
SELECT bucket, object_key,
       arg_max(object_id, (landed_at, object_id)) AS object_id,
       max(landed_at) AS landed_at,
       arg_max(size_bytes, (landed_at, object_id)) AS size_bytes,
       arg_max(etag, (landed_at, object_id)) AS etag,
       count(*) AS versions
FROM landed_objects
WHERE landed_at <= TIMESTAMPTZ '{DEFAULT_SNAPSHOT_AT}+00'
GROUP BY bucket, object_key
"""

MANIFEST_DIFF_SQL = f"""
WITH t1 AS (
  SELECT bucket, object_key, arg_max(object_id, (landed_at, object_id)) AS old_id
  FROM landed_objects WHERE landed_at <= TIMESTAMPTZ '{DEFAULT_DIFF_FROM}+00' GROUP BY ALL),
t2 AS (
  SELECT bucket, object_key, arg_max(object_id, (landed_at, object_id)) AS new_id
  FROM landed_objects WHERE landed_at <= TIMESTAMPTZ '{DEFAULT_DIFF_TO}+00' GROUP BY ALL)
SELECT t2.bucket, t2.object_key,
       CASE WHEN old_id IS NULL THEN 'ADDED' ELSE 'REWRITTEN' END AS change, old_id, new_id
FROM t2 LEFT JOIN t1 USING (bucket, object_key)
WHERE old_id IS NULL OR old_id <> new_id
"""

EVENT_COVERAGE_SQL = """
WITH ev AS (SELECT DISTINCT event_id, bucket, object_key, event_time FROM validate_requests)
SELECT 'unannounced' AS kind, o.object_id, CAST(NULL AS BIGINT) AS event_id, o.bucket, o.object_key
FROM landed_objects o
WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.bucket = o.bucket AND ev.object_key = o.object_key AND ev.event_time = o.landed_at)
UNION ALL
SELECT 'orphan', CAST(NULL AS BIGINT), ev.event_id, ev.bucket, ev.object_key
FROM ev
WHERE NOT EXISTS (SELECT 1 FROM landed_objects o WHERE ev.bucket = o.bucket AND ev.object_key = o.object_key AND ev.event_time = o.landed_at)
"""

HOT_KEY_REPORT_SQL = f"""
WITH v AS (SELECT bucket, object_key, count(*) AS versions FROM landed_objects GROUP BY ALL),
top AS (SELECT * FROM v ORDER BY versions DESC, bucket, object_key LIMIT {DEFAULT_TOP_KEYS}),
e AS (SELECT bucket, object_key, count(DISTINCT event_id) AS events FROM validate_requests GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY versions DESC, top.bucket, top.object_key) AS INTEGER) AS rank,
       top.bucket, top.object_key, versions, coalesce(events, 0) AS events,
       versions / (SELECT count(*) FROM landed_objects) AS share
FROM top LEFT JOIN e USING (bucket, object_key)
"""
