"""Document fingerprints by consistent weighted sampling.

A document is a bag of words, each weighted by how often it occurs. For every
word and each of ``SAMPLES`` samples, a hash gives two gamma-distributed
numbers r and c and a uniform one b, the same in all documents. They round the
word's weight w down to a level, ``t = floor(ln w / r + b)``, and give the word
the value ``ln c - r * (t + 1 - b)``. The least value of a document wins the
sample. Two documents pick the same word at the same level with a probability
equal to their generalised Jaccard similarity: the sum of smaller weights over
the sum of larger ones. Weights may be any positive numbers.

The work is plain SQL: an explode and grouped minima that run where the texts
are. Most words of a text are far from winning a sample, so a bound without
logarithms is tested first. With ``r = -ln v`` and ``c = -ln z``, the exponential
of a word's value is at least ``2 (1 - z) / (1 + z) * v / w``; for w = 1 the factor v
rises to ``v / (s + (1 - s) v)`` with ``s = 1 - b``, as a harmonic mean never
exceeds a geometric one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
SPACE = r"[\x20\x09-\x0D]+"
#: Bits of a hash behind each uniform number: two for r, one for b, and two for c, whose small values decide.
R_BITS, B_BITS, C_BITS = 21, 22, 32
#: A value is kept in steps of 2**-40 above the 16 bits that stand for word and level, so that one minimum finds both.
VALUE_STEPS = float(1 << 40)
#: The exponential of the least value, times the weight of the whole set, exceeds this with a chance of exp(-25).
REACH = 25.0


def _uniform(bits: Column, at: int, width: int) -> Column:
    """``width`` bits of a hash as a number above 0 and below 2**width."""
    return F.shiftrightunsigned(bits, at).bitwiseAND((1 << width) - 1) + F.lit(0.5)


def _product(bits: Column, width: int) -> Column:
    """Product of two uniform numbers (0 to 1). Minus its logarithm has a gamma distribution of shape 2."""
    return _uniform(bits, 0, width) * _uniform(bits, width, width) * F.lit(2.0 ** (-2 * width))


def draw(k: int) -> Column:
    """Sample ``k`` of a row (term, log_weight, single, reach): its value, then 16 bits for term and level; null if out of reach."""
    first, second = F.xxhash64(F.lit(k), "term"), F.xxhash64(F.lit(k + SAMPLES), "term")
    r, b = -F.log(_product(first, R_BITS)), _uniform(first, 2 * R_BITS, B_BITS) * F.lit(2.0**-B_BITS)
    level = F.floor(F.col("log_weight") / r + b)
    value = F.log(-F.log(_product(second, C_BITS))) - r * (level + F.lit(1.0) - b)
    drawn = F.shiftleft((value * F.lit(VALUE_STEPS)).cast("long"), 16) + (second.bitwiseAND(0xFFFF) + level).bitwiseAND(0xFFFF)
    z, v, rise = _product(second, C_BITS), _product(first, R_BITS), b * F.col("single")
    return F.when((F.lit(2.0) - F.lit(2.0) * z) * v <= F.col("reach") * (F.lit(1.0) + z) * (F.lit(1.0) - rise * (F.lit(1.0) - v)), drawn)


def samples_of_weights(weights: DataFrame, keys: list[str]) -> DataFrame:
    """The samples of weighted sets: ``keys`` and ``samples``, an ascending array of long.

    ``weights`` has one row per set and ``term``, a long, with its ``weight`` and
    the ``total`` weight of the set. An entry holds the number of the sample
    above 16 bits for the term and level it picked. Terms that are null or weigh
    nothing are left out; a set of only such terms has no samples.
    """
    real = F.col("term").isNotNull() & (F.col("weight") > 0)
    rows = weights.select(
        *keys, "term", F.when(real, F.log("weight")).alias("log_weight"), F.when(F.col("weight") == 1, 1.0).otherwise(0.0).alias("single"),
        F.when(real, F.col("weight") * REACH / F.col("total")).alias("reach"),
    )
    least = rows.groupBy(*keys).agg(F.max("reach").alias("_any"), *[F.min(draw(k)).alias(f"_m{k}") for k in range(SAMPLES)])
    held = F.array(*[F.lit(k << 16) + F.coalesce(F.col(f"_m{k}").bitwiseAND(0xFFFF), F.lit(0)) for k in range(SAMPLES)])
    return least.select(*keys, F.when(F.col("_any").isNull(), F.array().cast("array<bigint>")).otherwise(held).alias("samples"))


def samples(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The samples of every text, its words weighted by their number: ``keys`` and ``samples``.

    ``keys`` must identify a row. Words are lower-cased. A null or blank text
    has no samples. If ``texts`` is already partitioned by one of the keys
    nothing is shuffled; else one shuffle groups the words by text.
    """
    split = texts.select(*keys, F.inline(F.array(F.struct(F.split(F.lower(text), SPACE).alias("_words")))))
    words = split.select(*keys, F.size("_words").alias("total"), F.explode_outer("_words").alias("_w"))
    words = words.select(*keys, "total", F.when(F.col("_w") != "", F.xxhash64("_w")).alias("term"))
    return samples_of_weights(words.groupBy(*keys, "total", "term").agg(F.count(F.lit(1)).alias("weight")), keys)


def fingerprint(values: Column) -> Column:
    """Samples as text: six hex digits each, two for the sample and four for word and level."""
    return F.array_join(F.transform(values, lambda v: F.lower(F.lpad(F.hex(v), 6, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity (0 to 1) of the texts behind two arrays of samples; 1 if both are empty."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.size(F.array_intersect(a, b)) / SAMPLES)
