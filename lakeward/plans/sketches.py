"""Approximate lake-scale statistics: distinct counts, heavy hitters, length quantiles.

HyperLogLog++ and the Greenwald-Khanna quantile summary are Spark's own
aggregates (``approx_count_distinct``, ``percentile_approx``); both merge
partial sketches map-side, so a single pass and a small shuffle suffice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.values import first_folder, utc_month
from lakeward.operators import quality
from lakeward.sources import landed
from lakeward.zones import CUSTOMER_COLUMNS

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customer ids per dataset folder and landing month."""
    recs = landed.tree_customer_records(landed.load(spark, tables_dir), keep=("object_key", "landed_at"))
    key = F.nullif(F.trim("customerid"), F.lit(""))
    return recs.groupBy(
        first_folder(F.col("object_key")).alias("dataset"), utc_month(F.col("landed_at")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(key, DISTINCT_RSD).cast("double").alias("distinct_estimate"),
    )


def approx_heavy_email_domains(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Email domains carrying at least ``share`` of the raw records that have a domain.

    Counts are aggregated map-side per domain (one pass over the records);
    the threshold needs only the total, taken from the small per-domain table.
    """
    recs = landed.tree_customer_records(landed.load(spark, tables_dir))
    dom = F.lower(F.trim(F.substring_index("email", "@", -1)))
    per = recs.where(F.instr("email", "@") > 0).select(F.nullif(dom, F.lit("")).alias("domain")).where(
        F.col("domain").isNotNull()
    ).groupBy("domain").agg(F.count(F.lit(1)).cast("double").alias("estimate"))
    # The total is a scalar subquery over the small per-domain table.
    total = per.select(F.sum("estimate")).scalar()
    return per.where(F.col("estimate") >= F.lit(share) * total)


def approx_value_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95, p99 and exact max of value lengths per customer column and notes."""
    cols = (*CUSTOMER_COLUMNS, "notes")
    recs = landed.tree_customer_records(landed.load(spark, tables_dir), buckets=landed.BOTH_BUCKETS, columns=cols)
    lf = quality.long_form(recs, cols).where(F.col("value").isNotNull())
    lf = lf.select("column_name", F.char_length("value").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    out = lf.groupBy("column_name").agg(F.count(F.lit(1)).alias("values"), q.alias("q"), F.max("len").alias("max_len"))
    return out.select(
        "column_name", "values",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"), F.col("q")[2].cast("int").alias("p99"),
        F.col("max_len").cast("int").alias("max_len"),
    )
