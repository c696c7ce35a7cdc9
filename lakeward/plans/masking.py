"""A copy of the curated customers with personal values masked, for tests and demos.

A mask is a keyed digest (HMAC-SHA-256) of column name and value: equal values
of a column get equal masks, so repeats, distinct counts and joins within the
column stay as they are, and nobody without the secret can compute or test one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.plans.quality import curated_rows
from lakeward.session import new_work_path
from lakeward.sinks.writers import write_table
from lakeward.zones import CUSTOMER_COLUMNS

MASKED = ("customerid", "firstname", "lastname", "email", "phone")
BLOCK = 64
#: Hex digits kept of a digest: 128 bits, so different values practically never share a mask.
DIGITS = 32


def keyed_digest(secret: str, message: Column) -> Column:
    """HMAC-SHA-256 of a text as hex digits; null for null."""
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def masked(customers: DataFrame, secret: str) -> DataFrame:
    """The customers with the columns ``MASKED`` replaced; all others, nulls and repeated rows stay.

    Masked ids are digits and masked emails addresses at example.com. The
    secret must not be empty.
    """
    if not secret:
        raise ValueError("a secret is needed to mask values")

    def mask(column: str) -> Column:
        digest = F.substring(keyed_digest(secret, F.concat(F.lit(f"{column}:"), F.col(column))), 1, DIGITS)
        if column == "customerid":
            # Two decimal digits for each hex digit keep different digests apart.
            return F.array_join(F.transform(F.split(digest, ""), lambda c: F.lpad(F.conv(c, 16, 10), 2, "0")), "")
        return F.concat(digest, F.lit("@example.com")) if column == "email" else digest

    return customers.select(*[mask(c).alias(c) if c in MASKED else F.col(c) for c in customers.columns])


def masked_copy(spark: SparkSession, tables_dir: str, secret: str) -> DataFrame:
    """The curated customers, masked, written as Parquet and read back."""
    path = new_work_path(spark, "masked-customers")
    write_table(masked(curated_rows(spark, tables_dir).select(*CUSTOMER_COLUMNS), secret), path)
    return spark.read.parquet(path)
