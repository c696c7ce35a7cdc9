"""CSV files in a folder tree, read as landed objects.

Spark's ``binaryFile`` source lists and reads the files on the executors;
each file becomes one row shaped like ``landed_objects`` (the folder stands
in for the bucket, the relative path for the key, the modification time for
``landed_at``), so every job in this library runs unchanged on a real lake.
A zero-byte file yields no row in ``binaryFile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_from_files(spark: SparkSession, root: str, bucket: str | None = None, glob: str = "*") -> DataFrame:
    """Files under ``root`` (recursively) as (object_id, bucket, object_key, landed_at, size_bytes, etag, body)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(root)
    )
    prefix = root.rstrip("/") + "/"
    # binaryFile reports fully qualified paths (file:/..., s3a://...).
    key = F.regexp_replace(F.col("path"), r"^.*?" + _quote(prefix.split("://", 1)[-1].lstrip("/")), "")
    return files.select(
        F.xxhash64("path", "modificationTime").alias("object_id"),
        F.lit(bucket or root).alias("bucket"),
        key.alias("object_key"),
        F.col("modificationTime").alias("landed_at"),
        F.col("length").alias("size_bytes"),
        F.md5("content").alias("etag"),
        F.col("content").alias("body"),
    )


def _quote(text: str) -> str:
    """Escape a literal for a Java regular expression."""
    return "".join("\\" + ch if not ch.isalnum() and ch != "/" else ch for ch in text)
