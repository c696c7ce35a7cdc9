"""Sample customer data of any size, generated on the executors.

Each value is a deterministic function of (seed, field, id): the first 32
bits of an MD5 digest, so the output does not depend on partitioning and
any row can be recomputed on its own. The name lists are invented.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import read_table
from lakeward.zones import STANDARD_COUNTRIES

# Invented name parts; names are composed from them.
FIRST_NAMES = ("Ada", "Bram", "Cleo", "Dario", "Esme", "Farid", "Greta", "Hugo", "Ines", "Jonas",
               "Kaia", "Luca", "Mira", "Nils", "Olga", "Pavel", "Quinn", "Rosa", "Sven", "Tara")
LAST_NAMES = ("Alder", "Brook", "Castell", "Dunmore", "Ellery", "Fenwick", "Garrow", "Holloway",
              "Ingram", "Jessup", "Kettering", "Lindqvist", "Marlow", "Norcross", "Oakes", "Pryor")

DEFAULT_SEED = 42
DEFAULT_AS_OF = "2026-01-01"
SPAN_DAYS = 1827


def h(seed: int, field: str, ident: Column) -> Column:
    """A non-negative pseudo-random integer for (seed, field, id)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), ident.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def pick(options, seed: int, field: str, ident: Column) -> Column:
    arr = F.array(*[F.lit(o) for o in options])
    return F.get(arr, (h(seed, field, ident) % len(options)).cast("int"))


def generate_customers(spark: SparkSession, n: int, seed: int = DEFAULT_SEED, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``n`` customer rows with the eight text columns of the landing files."""
    ident = F.col("id")
    first = pick(FIRST_NAMES, seed, "first", ident)
    last = pick(LAST_NAMES, seed, "last", ident)
    phone = F.concat(
        F.lit("555-01"), F.lpad((h(seed, "phone", ident) % 100).cast("string"), 2, "0")
    )
    joined = F.date_sub(F.lit(datetime.date.fromisoformat(as_of)), (h(seed, "joined", ident) % SPAN_DAYS).cast("int"))
    return spark.range(1, n + 1).select(
        ident.cast("string").alias("CustomerID"),
        first.alias("FirstName"),
        last.alias("LastName"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.lit("@example.com")).alias("Email"),
        phone.alias("Phone"),
        pick(STANDARD_COUNTRIES, seed, "country", ident).alias("Country"),
        F.date_format(joined, "yyyy-MM-dd").alias("DateJoined"),
        F.when(h(seed, "active", ident) % 2 == 0, F.lit("True")).otherwise(F.lit("False")).alias("IsActive"),
    )


def generate_customers_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many generated customers as the ``customer`` table has rows."""
    n = read_table(spark, tables_dir, "customer").count()
    return generate_customers(spark, n)


# DuckDB statement of the same rows for n = the customer table's row count,
# over a view named ``customer``.
GENERATE_CUSTOMERS_SQL = f"""
WITH ids AS (SELECT range AS id FROM range(1, (SELECT count(*) FROM customer) + 1)),
hv AS (
  SELECT id,
    CAST(('0x' || substr(md5('{DEFAULT_SEED}:first:' || id), 1, 8)) AS BIGINT) AS hf,
    CAST(('0x' || substr(md5('{DEFAULT_SEED}:last:' || id), 1, 8)) AS BIGINT) AS hl,
    CAST(('0x' || substr(md5('{DEFAULT_SEED}:phone:' || id), 1, 8)) AS BIGINT) AS hp,
    CAST(('0x' || substr(md5('{DEFAULT_SEED}:country:' || id), 1, 8)) AS BIGINT) AS hc,
    CAST(('0x' || substr(md5('{DEFAULT_SEED}:joined:' || id), 1, 8)) AS BIGINT) AS hj,
    CAST(('0x' || substr(md5('{DEFAULT_SEED}:active:' || id), 1, 8)) AS BIGINT) AS ha
  FROM ids)
SELECT CAST(id AS VARCHAR) AS CustomerID,
  {list(FIRST_NAMES)}[hf % {len(FIRST_NAMES)} + 1] AS FirstName,
  {list(LAST_NAMES)}[hl % {len(LAST_NAMES)} + 1] AS LastName,
  lower({list(FIRST_NAMES)}[hf % {len(FIRST_NAMES)} + 1]) || '.' || lower({list(LAST_NAMES)}[hl % {len(LAST_NAMES)} + 1]) || '@example.com' AS Email,
  '555-01' || lpad(CAST(hp % 100 AS VARCHAR), 2, '0') AS Phone,
  {list(STANDARD_COUNTRIES)}[hc % {len(STANDARD_COUNTRIES)} + 1] AS Country,
  strftime(DATE '{DEFAULT_AS_OF}' - CAST(hj % {SPAN_DAYS} AS INTEGER), '%Y-%m-%d') AS DateJoined,
  CASE WHEN ha % 2 = 0 THEN 'True' ELSE 'False' END AS IsActive
FROM hv
"""
