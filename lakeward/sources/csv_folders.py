"""Folder trees of real CSV files, read by path with Spark's own CSV reader.

Files may list their columns in different orders or have different columns:
values are matched by header name, trimmed and in any case. The header lines
are read first; most files share the usual header, and only those that differ
are looked up by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import csvtext
from lakeward.operators.joins import checked_broadcast

#: Paths of files with an unusual header: about 20 MB when broadcast.
BROADCAST_PATHS = 100_000


def file_headers(spark: SparkSession, root: str | list[str], glob: str = "*.csv", sep: str = ",") -> DataFrame:
    """(path, names): the header names of every file below ``root`` that is not blank."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(root)
    lines = lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
        F.ltrim(F.col("value"), F.lit("\ufeff")).alias("value"),
    )
    first = lines.where((F.col("start") == 0) & (F.trim("value") != "")).groupBy("path").agg(F.min_by("value", "line").alias("header"))
    return first.select("path", F.transform(csvtext.split_fields(F.col("header"), sep), lambda n: F.lower(F.trim(n))).alias("names"))


def read_csv_folder(
    spark: SparkSession, root: str | list[str], glob: str = "*.csv", sep: str = ",", quoted_breaks: bool = True, path_column: str | None = None
) -> DataFrame:
    """Every record below ``root`` at any depth: all header columns as text, empty fields null.

    ``root`` may also be a list of folders or files. ``path_column`` names a
    further column for the path of each record's file.

    With ``quoted_breaks`` quoted fields may hold line breaks, and each file is
    streamed by one task. Without it Spark splits large files over many tasks.
    Raises ValueError if no file has a header.
    """
    headers = file_headers(spark, root, glob, sep)
    # One row per distinct header, however many files there are.
    kinds = headers.groupBy("names").agg(F.count(F.lit(1)).alias("files"), F.min("path").alias("path")).collect()
    if not kinds:
        raise ValueError(f"no CSV file with a header below {root}")
    kinds.sort(key=lambda k: (-k.files, k.path))
    usual = F.array(*map(F.lit, kinds[0].names))
    columns = list(dict.fromkeys(n for k in kinds for n in k.names if n))
    width = max(len(k.names) for k in kinds)
    rows = (
        spark.read.schema(", ".join(f"_v{i} string" for i in range(width)))
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("multiLine", quoted_breaks)
        .csv(root)
        .select(F.array(*[f"_v{i}" for i in range(width)]).alias("_values"), F.col("_metadata.file_path").alias("path"))
    )
    names = usual
    if len(kinds) > 1:
        unusual, _ = checked_broadcast(headers.where(F.col("names") != usual), BROADCAST_PATHS)
        rows = rows.join(unusual, "path", "left")
        names = F.coalesce("names", usual)
    own = [F.col("path").alias(path_column)] if path_column else []
    return rows.select(
        *own, *[F.nullif(F.get("_values", F.array_position(names, F.lit(c)) - 1), F.lit("")).alias(c) for c in columns]
    )
