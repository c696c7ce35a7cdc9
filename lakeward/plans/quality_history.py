"""How the profile of all curated rows grows from run to run, from stored observations.

Each daily run's rows are observed once. What is stored per run and column can
be merged: counts, least and greatest value, a sketch of the distinct values and
a sketch of the lengths. The profile after any run is the merge of all
observations up to it; no earlier row is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.operators.quality import long_form
from lakeward.plans.incremental import daily_runs, run_calendar
from lakeward.session import new_work_path
from lakeward.sinks.swap import exists
from lakeward.sources import landed
from lakeward.zones import CUSTOMER_COLUMNS

#: Size of the distinct-value sketch as a power of two: a standard error of 0.8%.
DISTINCT_BITS = 14
#: Size of the length sketch: ranks are off by under 0.3%.
LENGTH_ITEMS = 1600
STORED = "column_name string, row_count long, null_count long, min_value string, max_value string, distinct_values binary, lengths binary, run_date date"


def observe_runs(rows: DataFrame, runs: DataFrame, path: str) -> None:
    """Store one observation per run and customer column, once: runs that are stored already stay as they are.

    ``rows`` has run_date and the customer columns. ``runs`` lists the run_date
    of every run to store, those without rows too. All of a run's rows must be
    in ``rows``.
    """
    if exists(runs.sparkSession, path):
        stored = runs.sparkSession.read.schema(STORED).parquet(path).select("run_date").distinct()
        # One row per run.
        runs = runs.join(F.broadcast(stored), "run_date", "left_anti")
        rows = rows.join(F.broadcast(runs), "run_date", "left_semi")
    cells = long_form(rows, CUSTOMER_COLUMNS, ["run_date"])
    value = F.col("value")
    seen = cells.groupBy("run_date", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.hll_sketch_agg("value", DISTINCT_BITS).alias("distinct_values"),
        F.kll_sketch_agg_bigint(F.char_length("value").cast("long"), LENGTH_ITEMS).alias("lengths"),
    )
    every = runs.select("run_date", F.explode(F.array(*map(F.lit, CUSTOMER_COLUMNS))).alias("column_name"))
    out = every.join(seen, ["run_date", "column_name"], "left").fillna(0, ["row_count", "null_count"])
    filled = F.col("row_count") > F.col("null_count")
    out = out.withColumns({c: F.when(filled, F.col(c)) for c in ("distinct_values", "lengths")})
    out.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)


def profile_history(spark: SparkSession, path: str) -> DataFrame:
    """Per run and column, the profile of all rows that this run and the runs before it wrote."""
    stored = spark.read.schema(STORED).parquet(path)
    # One row per run and column.
    until = Window.partitionBy("column_name").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = stored.select(
        "run_date", "column_name", F.sum("row_count").over(until).alias("row_count"), F.sum("null_count").over(until).alias("null_count"),
        F.min("min_value").over(until).alias("min_value"), F.max("max_value").over(until).alias("max_value"),
        F.hll_union_agg("distinct_values").over(until).alias("distinct_values"), F.kll_merge_agg_bigint("lengths").over(until).alias("lengths"),
    )
    filled = F.col("row_count") > F.col("null_count")
    return merged.select(
        "run_date", "column_name", "row_count", "null_count", "min_value", "max_value",
        F.when(filled, F.hll_sketch_estimate("distinct_values").cast("double")).otherwise(0.0).alias("distinct_estimate"),
        F.when(filled, F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.5))).cast("int").alias("median_length"),
    )


def quality_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of all curated rows after every daily run."""
    path = new_work_path(spark, "quality-history")
    observe_runs(daily_runs(spark, tables_dir), run_calendar(landed.load(spark, tables_dir)), path)
    return profile_history(spark, path)
