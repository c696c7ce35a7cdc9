"""The landed-object store: object versions, the file tree, parsed CSV bodies.

``landed_objects`` holds one row per object version put into a bucket, with
the file's bytes in ``body``. The *tree as of T* is, per (bucket, key), the
version with the greatest ``landed_at`` at or before T, ties to the greater
``object_id``.

Parsing happens per object row on the executors (see
:mod:`lakeward.functions.csvtext`); records are then exploded, so every later
step is an ordinary distributed DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import csvtext
from lakeward.functions.values import is_csv_key, utc_timestamp
from lakeward.operators import joins
from lakeward.operators.joins import checked_broadcast
from lakeward.session import read_table
from lakeward.zones import CUSTOMER_COLUMNS, PARTNER_BUCKET, PARTNER_PREFIX, RAW_BUCKET

META_COLUMNS = ("object_id", "bucket", "object_key", "landed_at", "size_bytes", "etag")

# Reasons an object is rejected, in the order they are checked.
REJECT_UTF8 = "invalid utf-8"
REJECT_NO_HEADER = "no header"
REJECT_NO_ID = "no customerid column"

BOTH_BUCKETS = (RAW_BUCKET, PARTNER_BUCKET)


def load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``landed_objects`` table."""
    return read_table(spark, tables_dir, "landed_objects")


def csv_objects(objects: DataFrame, buckets: Iterable[str] | None = None) -> DataFrame:
    """Versions whose key names a CSV object, optionally in some buckets only."""
    cond = is_csv_key(F.col("object_key"))
    if buckets is not None:
        cond = cond & F.col("bucket").isin(list(buckets))
    return objects.where(cond)


def raw_zone(objects: DataFrame) -> DataFrame:
    """CSV object versions of the raw-zone bucket."""
    return csv_objects(objects, [RAW_BUCKET])


def both_buckets(objects: DataFrame) -> DataFrame:
    """CSV object versions of the raw-zone and partner buckets."""
    return csv_objects(objects, [RAW_BUCKET, PARTNER_BUCKET])


def latest_versions(objects: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Per (bucket, object_key): the current version's id and the version count.

    A grouped ``max`` of a (landed_at, object_id) struct: partial aggregation
    runs before the shuffle, so a key rewritten millions of times costs one
    row per map task, never one oversized group.
    """
    meta = objects.select("bucket", "object_key", "landed_at", "object_id")
    if as_of is not None:
        limit = utc_timestamp(as_of) if isinstance(as_of, str) else as_of
        meta = meta.where(F.col("landed_at") <= limit)
    return meta.groupBy("bucket", "object_key").agg(
        F.max(F.struct("landed_at", "object_id")).alias("_v"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "bucket",
        "object_key",
        F.col("_v.object_id").alias("object_id"),
        F.col("_v.landed_at").alias("landed_at"),
        "versions",
    )


def tree(objects: DataFrame, as_of: Column | str | None = None, current: DataFrame | None = None) -> DataFrame:
    """Rows of ``objects`` that are the current version of their key as of a time.

    Only (bucket, key, time, id) are shuffled to pick current versions. The
    bodies are filtered where they are read, by a broadcast of the current ids or
    of the others, whichever is small enough; only when both exceed the limit
    are bodies shuffled. Every job on the result picks the versions again, unless
    ``current`` has those of :func:`latest_versions`, kept by the caller.
    """
    ids = (latest_versions(objects, as_of) if current is None else current).select("object_id")
    side, small = checked_broadcast(ids, joins.BROADCAST_ROW_LIMIT)
    if not small:
        others = objects.select("object_id").join(ids, "object_id", "left_anti")
        others, small = checked_broadcast(others, joins.BROADCAST_ROW_LIMIT)
        if small:
            return objects.join(others, "object_id", "left_anti")
    return objects.join(side, "object_id", "left_semi")


def _is_partner_key(key: Column) -> Column:
    return key.startswith(PARTNER_PREFIX)


def spread(df: DataFrame) -> DataFrame:
    """Give a narrow scan at least one partition per core before heavy per-row work.

    A lake scan normally yields many splits and is left alone (no shuffle);
    only a scan with fewer partitions than the cluster has cores, such as a
    single small file, is redistributed round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parse(objects: DataFrame) -> DataFrame:
    """Add the parsed view of each object's body.

    Added columns: ``is_partner`` (';' separator), ``utf8``, ``has_bom``,
    ``recs`` (raw records, blank lines skipped, header first), ``names``
    (header names trimmed and lower-cased), ``n_header`` and ``reject``
    (null, or the first failing reason).

    ``recs`` comes out of a generator (a one-element ``inline``), which
    predicates are never pushed beneath: filters on the parsed columns stay
    above it instead of being inlined into the scan, where they would
    re-tokenize every body once per use, before the tree filter and
    before the work is spread over tasks.
    """
    sc = F.col("is_partner")
    body = F.col("body")
    text = csvtext.strip_bom(body).cast("string")
    # Records are cut even from invalid UTF-8 (undecodable bytes become U+FFFD),
    # so a rejected file's header can still be reported; its records never
    # reach customer rows because rejected objects are filtered out.
    recs = csvtext.by_separator(sc, lambda s: csvtext.split_records(text, s))
    parsed = spread(objects).withColumn("is_partner", _is_partner_key(F.col("object_key")))
    parsed = parsed.select("*", F.inline(F.array(F.struct(recs.alias("recs")))))
    parsed = parsed.withColumns(
        {
            "utf8": csvtext.is_utf8(body),
            "has_bom": F.substring(body, 1, 3) == F.lit(csvtext.BOM),
        }
    )
    header = csvtext.by_separator(sc, lambda s: csvtext.split_fields(F.get(F.col("recs"), 0), s))
    parsed = parsed.withColumn("names", F.transform(header, lambda x: F.lower(F.trim(x))))
    parsed = parsed.withColumn(
        "n_header", F.when(F.size(F.col("recs")) > 0, F.size(F.col("names"))).cast("int")
    )
    reject = (
        F.when(~F.col("utf8"), F.lit(REJECT_UTF8))
        .when(F.size(F.col("recs")) == 0, F.lit(REJECT_NO_HEADER))
        .when(F.array_position(F.col("names"), "customerid") == 0, F.lit(REJECT_NO_ID))
    )
    return parsed.withColumn("reject", reject)


def records_outer(parsed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Every data record of every parsed object, plus one row for an object without any.

    Columns: ``keep``, ``reject``, ``names``, ``record_no`` (null on the
    object's own row), ``fields``, ``field_count``, ``expected`` and ``bad``.
    Object-level and record-level facts come out of one pass over the
    bodies, so reports that need both never read and tokenize them twice.
    Rejected objects contribute only their own row.
    """
    keep = list(keep)
    sc = F.col("is_partner")
    data = F.slice(F.col("recs"), 2, F.greatest(F.size(F.col("recs")), F.lit(1)))
    tokenized = F.transform(data, lambda r: csvtext.by_separator(sc, lambda s: csvtext.split_fields(r, s)))
    exploded = parsed.select(
        *keep,
        "reject",
        "names",
        "n_header",
        F.posexplode_outer(F.when(F.col("reject").isNull(), tokenized)).alias("_pos", "fields"),
    )
    out = exploded.select(
        *keep,
        "reject",
        "names",
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        "fields",
        F.col("n_header").alias("expected"),
    ).withColumn("field_count", F.size("fields").cast("int"))
    return out.withColumn("bad", F.col("record_no").isNotNull() & (F.col("field_count") != F.col("expected")))


def records(parsed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per data record of every non-rejected parsed object.

    Columns: ``keep`` (object columns carried along), ``record_no`` (1-based
    among data records), ``fields`` (values), ``field_count``, ``expected``
    (header width) and ``bad`` (field count differs from the header's).

    Records are tokenized inside the exploded array, so ``fields`` is a
    generated column: later filters and projections read it, never redo it.
    """
    keep = list(keep)
    out = records_outer(parsed, keep).where(F.col("record_no").isNotNull())
    return out.select(*keep, "names", "record_no", "fields", "expected", "field_count", "bad")


def by_name(columns: Iterable[str] = CUSTOMER_COLUMNS) -> list[Column]:
    """Pick the named header columns of a record row, null when the header lacks one."""
    return [
        F.get(F.col("fields"), F.array_position(F.col("names"), c) - 1).alias(c) for c in columns
    ]


def customer_records(
    parsed: DataFrame,
    keep: Iterable[str] = ("bucket", "object_key"),
    columns: Iterable[str] = CUSTOMER_COLUMNS,
) -> DataFrame:
    """Customer records: good records of non-rejected objects, columns taken by header name."""
    keep = list(keep)
    recs = records(parsed, keep).where(~F.col("bad"))
    return recs.select(*keep, "record_no", *by_name(columns))


def record_key() -> Column:
    """A digest of the eight customer columns, equal for equal records (nulls equal)."""
    return F.sha2(F.to_json(F.struct(*CUSTOMER_COLUMNS)), 256)


def tree_customer_records(
    objects: DataFrame,
    buckets: Iterable[str] = (RAW_BUCKET,),
    keep: Iterable[str] = ("bucket", "object_key"),
    columns: Iterable[str] = CUSTOMER_COLUMNS,
) -> DataFrame:
    """Customer records of the current CSV objects of some buckets."""
    return customer_records(parse(tree(csv_objects(objects, buckets))), keep, columns)


def all_version_customer_records(
    objects: DataFrame,
    buckets: Iterable[str] = (RAW_BUCKET,),
    keep: Iterable[str] = ("bucket", "object_key", "object_id", "landed_at"),
    columns: Iterable[str] = CUSTOMER_COLUMNS,
) -> DataFrame:
    """Customer records of every landed CSV object version, not only current ones."""
    return customer_records(parse(csv_objects(objects, buckets)), keep, columns)
