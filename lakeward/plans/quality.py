"""Quality reports: rule outcomes, column profiles, completeness and value formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.values import first_folder, strict_date
from lakeward.operators import quality
from lakeward.plans.curation import distinct_records
from lakeward.session import read_table
from lakeward.sources import landed
from lakeward.zones import CUSTOMER_COLUMNS, STANDARD_COUNTRIES


def curated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the curate job writes: distinct customer records of the raw zone."""
    objects = landed.load(spark, tables_dir)
    return distinct_records(landed.tree_customer_records(objects))


def quality_rules_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule of every ruleset, evaluated on the curated rows."""
    rows = curated_rows(spark, tables_dir)
    rules = read_table(spark, tables_dir, "quality_rules")
    out = quality.evaluate(rows, rules, CUSTOMER_COLUMNS)
    return out.select("rule_id", "ruleset", "observed", "outcome")


def quality_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the curated rows: rows, nulls, exact distinct values, min and max."""
    return quality.profile(curated_rows(spark, tables_dir), CUSTOMER_COLUMNS, exact=True)


def quality_observations_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the observations, with a HyperLogLog++ distinct estimate capped at the row count."""
    p = quality.profile(curated_rows(spark, tables_dir), CUSTOMER_COLUMNS, exact=False)
    return p.withColumn("distinct_estimate", F.least("distinct_estimate", F.col("row_count").cast("double")))


def rules_per_object(spark: SparkSession, tables_dir: str, ruleset: str = "customer_basic") -> DataFrame:
    """A ruleset evaluated separately on the records of every non-rejected raw-zone object."""
    objects = landed.load(spark, tables_dir)
    parsed = landed.parse(landed.tree(landed.raw_zone(objects)))
    rows = landed.records_outer(parsed, ["object_key"]).where(F.col("reject").isNull())
    # An object without good records keeps a row that only names it.
    rows = rows.withColumn("_good", F.col("record_no").isNotNull() & ~F.col("bad"))
    rows = rows.select("object_key", "_good", *[F.when(F.col("_good"), v).alias(c) for c, v in zip(CUSTOMER_COLUMNS, landed.by_name())])
    rules = read_table(spark, tables_dir, "quality_rules").where(F.col("ruleset") == ruleset)
    out = quality.evaluate(rows, rules, CUSTOMER_COLUMNS, keys=["object_key"], present="_good")
    return out.select("object_key", "rule_id", "observed", "outcome")


def completeness_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-null values of each customer column per dataset folder."""
    recs = landed.tree_customer_records(landed.load(spark, tables_dir), buckets=landed.BOTH_BUCKETS)
    lf = quality.long_form(recs.withColumn("dataset", first_folder(F.col("object_key"))), CUSTOMER_COLUMNS, ["dataset"])
    out = lf.groupBy("dataset", "column_name").agg(
        F.count(F.lit(1)).alias("records"), F.count("value").alias("non_null")
    )
    return out.withColumn("completeness", F.col("non_null") / F.col("records"))


def format_failures() -> dict:
    """Per column, an expression that is true when a non-null value breaks its format."""
    v = F.col("value")
    return {
        "customerid": ~v.rlike(r"^(0|[1-9][0-9]*)$"),
        "email": ~v.rlike(r"^[^@ ]+@[^@ ]+$"),
        "datejoined": strict_date(v).isNull(),
        "isactive": ~v.isin("True", "False"),
        "country": ~v.isin(*STANDARD_COUNTRIES),
    }


def value_format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values failing their column's expected format, with record counts."""
    recs = landed.tree_customer_records(landed.load(spark, tables_dir))
    rules = format_failures()
    lf = quality.long_form(recs, list(rules))
    fails = F.lit(False)
    for name, bad in rules.items():
        fails = F.when(F.col("column_name") == name, bad).otherwise(fails)
    return lf.where(F.col("value").isNotNull() & fails).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("records")
    )
