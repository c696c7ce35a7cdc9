"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return (F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds).cast("int")


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, max_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Texts with their 0/1 ``label``, never from the held-out fold: (text, label).

    At most ``max_rows`` rows, those with the smallest hash of their id, so
    reruns take the same rows. Rows without a label or an id are left out; a
    null text counts as empty. The bounded label side is broadcast, so texts
    are filtered where they are scanned and not shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out))
    known = known.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("_h"))
    total = known.count()
    if total > max_rows:
        # Thin out by hash first: the final top-k then sees little more than it keeps.
        known = known.where(F.pmod("_h", F.lit(1 << 20)) < int((1 << 20) * 1.2 * max_rows / total) + 1)
        known = known.orderBy(F.pmod("_h", F.lit(1 << 20)), "_id").limit(max_rows)
    return documents.join(F.broadcast(known), F.col("doc_id") == F.col("_id")).select(
        F.coalesce("text", F.lit("")).alias("text"), "label"
    )
