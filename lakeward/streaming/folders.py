"""Curation of real CSV files as they arrive in their landing folders.

A file stream notices new files; each batch reads exactly those, matching
columns by header name. The rows of one landing folder are one run: exact
repeats within it are written once, whichever files or batches bring them, and
a row that arrives again in another folder is written again.

Output lies in ``run=<folder>/batch_id=<n>/``. A batch that was stopped while
writing is repeated with the same files and number and replaces what it wrote.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeward.sinks.swap import exists
from lakeward.sources.csv_folders import read_csv_folder
from lakeward.streaming.jobs import run


def curate_arrivals(spark: SparkSession, root: str, dst: str, checkpoint: str, schema: str, quoted_breaks: bool = True, files_per_batch: int | None = None) -> None:
    """Write the distinct rows of every CSV file that landed below ``root`` since the last call, as Snappy Parquet.

    ``schema`` names the columns to keep and their types. A value that does not
    fit, an empty field and a column that a file lacks are null; files without
    a header have no rows.
    """
    wanted = StructType.fromDDL(schema)
    kinds = {f.name: f.dataType.simpleString() for f in wanted}
    written = f"{schema}, run string, batch_id long"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The names of a batch's files are kept by the driver in any case.
        paths = [unquote(r.path) for r in batch.select("path").collect()]
        try:
            found = read_csv_folder(spark, paths, quoted_breaks=quoted_breaks, path_column="_path")
        except ValueError:
            return
        folder = F.url_decode(F.regexp_replace(F.regexp_extract("_path", "([^/]*)/[^/]*$", 1), r"\+", "%2B"))
        values = [(F.col(f"`{c}`") if c in found.columns else F.lit(None)).try_cast(t).alias(c) for c, t in kinds.items()]
        rows = found.select(*values, folder.alias("run")).distinct()
        if exists(spark, dst):
            runs = F.broadcast(rows.select("run").distinct())
            earlier = spark.read.schema(written).parquet(dst).where(F.col("batch_id") < batch_id).join(runs, "run", "left_semi")
            rows = rows.subtract(earlier.select(*kinds, "run"))
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .hint("rebalance", "run")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "snappy")
            .partitionBy("run", "batch_id")
            .parquet(dst)
        )

    files = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    files = files.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    if files_per_batch:
        files = files.option("maxFilesPerTrigger", files_per_batch)
    # Only the names are used, so the files are not read here.
    run(files.load(root).select(F.col("_metadata.file_path").alias("path")), checkpoint, handle)


def curated_rows(spark: SparkSession, dst: str, schema: str) -> DataFrame:
    """(run, *columns) of everything written to ``dst``."""
    columns = StructType.fromDDL(schema).names
    if not exists(spark, dst):
        return spark.createDataFrame([], f"run string, {schema}")
    return spark.read.schema(f"{schema}, run string, batch_id long").parquet(dst).select("run", *columns)
