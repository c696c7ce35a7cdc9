"""Joins whose broadcast side is proven small before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a key set that is broadcast instead of shuffled.
# Eight-byte keys: 4M rows is about 32 MB before hashing overhead.
BROADCAST_ROW_LIMIT = 4_000_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Return ``small`` marked for broadcast when its row count is within bound.

    The count is one extra job over ``small``'s (narrow, pruned) input; above
    the bound the plain DataFrame is returned and Spark shuffles both sides.
    """
    n = small.count()
    if n <= max_rows:
        return F.broadcast(small), True
    return small, False


def semi_join_checked(
    big: DataFrame, keys: DataFrame, on, max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Rows of ``big`` whose key appears in ``keys``; broadcast only a bounded key set.

    With a broadcast key set the big side is filtered where it is scanned and
    never shuffled, which matters when it carries file bodies.
    """
    side, _ = checked_broadcast(keys, max_rows)
    return big.join(side, on, "left_semi")
