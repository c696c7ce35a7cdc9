"""Uniform shuffle of a table into shards of exact size.

Sending every row to a random shard gives uneven shards. Here the number of
rows that each block of input sends to each shard is drawn first, from the
multivariate hypergeometric distribution that a perfect shuffle would follow.
Each block then permutes its rows and deals them out by those counts, and
each shard permutes what it received. The result is a uniform random order
with shard sizes that differ by one row at most.

Blocks, permutations and counts depend only on row ids and the seed, so a
task repeated after a lost executor deals the same rows to the same shards.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.session import read_table

BLOCK_ROWS = 250_000
MIN_BLOCKS = 64
SHARDS = 8
SEED = 20260101


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Exact draw: how many of ``draws`` rows taken without return are good. Works beyond 10^9 rows."""
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mean = draws * good / (good + bad)
    spread = 40 * math.sqrt(mean * (1 - good / (good + bad)) + 1) + 40
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread)) + 1, dtype=np.float64)
    step = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[1:]) * (bad - draws + k[1:]))
    weight = np.concatenate([[0.0], np.cumsum(step)])
    odds = np.exp(weight - weight.max()).cumsum()
    return int(k[min(np.searchsorted(odds, rng.random() * odds[-1], "right"), len(k) - 1)])


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows each block sends to each shard; sums match ``blocks`` and ``shards`` exactly."""
    rng, left = np.random.default_rng(seed), list(shards)
    out = np.zeros((len(blocks), len(shards)), np.int64)
    for i, rows in enumerate(blocks):
        for j in range(len(shards)):
            out[i, j] = n = hypergeometric(rng, left[j], sum(left[j + 1 :]), rows)
            rows -= n
        left = [a - int(b) for a, b in zip(left, out[i])]
    return out


def _hash(seed: int, ids: list[str]) -> Column:
    return F.xxhash64(F.lit(seed), *ids)


def shuffle_into_shards(rows: DataFrame, ids: list[str], shards: int = SHARDS, block_rows: int = BLOCK_ROWS, seed: int = SEED) -> DataFrame:
    """Every row with its ``shard`` (from 0) and ``slot``, its place there (from 0, without gaps).

    ``ids`` name the columns that identify a row; rows equal in all of them
    are interchangeable. Existing columns named shard or slot are replaced.
    Rows travel once for dealing and once for placing; only block counts, at
    most one per ``block_rows`` rows, reach the driver.
    """
    spark, columns = rows.sparkSession, [c for c in rows.columns if c not in ("shard", "slot")]
    total = rows.count()
    blocks = max(MIN_BLOCKS, math.ceil(total / block_rows))
    held = rows.select(*columns, F.pmod(_hash(seed, ids), F.lit(blocks)).cast("int").alias("_block"), _hash(seed + 1, ids).alias("_k1"), _hash(seed + 2, ids).alias("_k2"))
    counts = {r["_block"]: r["count"] for r in held.groupBy("_block").count().collect()}
    sizes = [total // shards + (j < total % shards) for j in range(shards)]
    order = sorted(counts)
    ends = communication_matrix([counts[b] for b in order], sizes, seed).cumsum(1)
    plan = spark.createDataFrame([(b, [int(x) for x in e]) for b, e in zip(order, ends)], "_block int, _ends array<long>")
    place = F.row_number().over(Window.partitionBy("_block").orderBy("_k1", *ids))
    dealt = held.withColumn("_at", place).join(F.broadcast(plan), "_block")
    dealt = dealt.withColumn("shard", F.size(F.filter("_ends", lambda e: e < F.col("_at"))))
    # A shard's order is that of its second hash, cut into ranges so that no task sorts a whole shard.
    ranges = max(1, blocks // shards)
    dealt = dealt.withColumn("_range", F.floor(F.shiftrightunsigned("_k2", 32) * F.lit(ranges) / F.lit(1 << 32)).cast("int"))
    sums = dealt.groupBy("shard", "_range").count()
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("shard", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    slot = F.row_number().over(Window.partitionBy("shard", "_range").orderBy("_k2", *ids)) - 1
    placed = dealt.withColumn("_local", slot).join(F.broadcast(offsets), ["shard", "_range"])
    return placed.select(*columns, F.col("shard").cast("int").alias("shard"), (F.col("_first") + F.col("_local")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with row counts per shard at most one apart.

    ``size`` is the text's UTF-8 length plus one, ``law`` names what is kept
    equal, and ``grown_shard`` is null: with more shards a uniform shuffle
    moves every row.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = shuffle_into_shards(rows, ["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
