"""What each document filter removes, in every order the filters could run.

Five filters can run in 120 orders of five steps. What happens to a document
depends only on its mask, the set of filters it fails. Each mask is mapped to
one wide integer with a counter for every outcome of all 600 steps; summing
these integers over the documents of a part counts everything at once. A
counter is as wide as a row count, so no sum can spill into its neighbour.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import new_work_path, read_table

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
#: Counters of one step, each 64 bits wide.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
COUNTER_BITS = 64
MIN_WORDS = 200
SPACE = r"[\x20\x09-\x0D]+"
COPY = 1 << FILTERS.index("E")
RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


@lru_cache(1 << len(FILTERS))
def outcomes(mask: int) -> int:
    """The wide integer of a mask: 1 in the counter of every outcome that a document failing these filters has."""
    wide, at = 0, 0
    for order in ORDERS:
        left = True
        for name in order:
            own = 1 << FILTERS.index(name)
            fails = bool(mask & own)
            happens = (left and not fails, left and fails, fails and not left, mask == own)
            left = left and not fails
            for k, true in enumerate(happens):
                wide |= int(true) << (at + k) * COUNTER_BITS
            at += len(OUTCOMES)
    return wide


def unpack(wide: int) -> np.ndarray:
    """Counters of a sum of wide integers: orders x steps x outcomes."""
    shape = (len(ORDERS), len(FILTERS), len(OUTCOMES))
    return np.frombuffer(wide.to_bytes(int(np.prod(shape)) * COUNTER_BITS // 8, "little"), "<i8").reshape(shape)


def text_mask(text: Column) -> Column:
    """Filters A to D that a text (not null) fails, one bit each."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals.cast("long") > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    bits = [F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def mask_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, docs, good, toxic): how many documents of each part fail exactly the filters of ``mask``.

    Filter E fails every copy of a text but the first. All copies are counted
    as failing it; then the first of each text, found by a grouped minimum, is
    moved to the mask without E. No copies are joined or gathered, so a text
    that a third of all documents share costs one row per task.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text_mask(text).alias("mask"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("content")
    )
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = rows.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Read twice below, without the texts.
    path = new_work_path(documents.sparkSession, "filter-masks")
    rows.write.parquet(path)
    rows = documents.sparkSession.read.parquet(path)
    copies = rows.groupBy("part", (F.col("mask") + COPY).alias("mask")).agg(
        F.count(F.lit(1)).alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "mask", "good", "toxic")
    firsts = rows.groupBy("content").agg(F.min(order).alias("first")).select("first.*")
    moves = [F.struct((F.col("mask") + add).alias("mask"), *[(F.lit(sign) * v).cast("long").alias(n) for n, v in (("docs", F.lit(1)), ("good", F.col("good")), ("toxic", F.col("toxic")))])
             for add, sign in ((0, 1), (COPY, -1))]
    moved = firsts.select("part", F.inline(F.array(*moves)))
    both = copies.unionByName(moved)
    return both.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")]).where("docs > 0")


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per part, order of the filters and step, zeros included.

    Filters: A under 200 words; B fewer than half of the words distinct; C over
    2% capitals; D any of ``#$%&*|``; E the same text as a smaller doc_id.
    Per step: ``kept`` after it, ``removed`` by it, ``redundant`` (fails it but
    was removed earlier), ``unique_fails`` (fails no other filter),
    ``good_lost`` and ``toxic_lost`` (removed by it, with that label) and
    ``shapley`` (removed by its filter over all orders).

    A null text counts as empty, a null source as ''. Documents without an id
    come after all others and have no label; of rows with one id and one text,
    one counts as the first. If a label is repeated, any 1 counts. An empty
    table gives no rows.
    """

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        masks = [outcomes(m) for m in rows["mask"].tolist()]
        docs, good, toxic = (unpack(sum(n * m for n, m in zip(rows[c].tolist(), masks))) for c in ("docs", "good", "toxic"))
        steps = pd.DataFrame({"filter_order": np.repeat(ORDERS, len(FILTERS)), "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS))})
        for k, name in enumerate(OUTCOMES):
            steps[name] = docs[:, :, k].ravel()
        removed = OUTCOMES.index("removed")
        steps["good_lost"], steps["toxic_lost"] = good[:, :, removed].ravel(), toxic[:, :, removed].ravel()
        own = np.array(list("".join(ORDERS)))
        steps["shapley"] = steps.groupby(own)["removed"].transform("sum")
        steps.insert(0, "part", rows["part"].iloc[0])
        return steps

    return mask_counts(documents, labels).groupBy("part").applyInPandas(count, RESULT)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filters' interactions per source of the documents."""
    return audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
