"""Ordered operations within groups that stay balanced when one group is huge.

A window partitioned by a key sends the whole key to one task; a key that
holds a third of all rows becomes a straggler. Here rows are cut into
contiguous slices of the (key, order) sequence, so a hot key is spread over
many tasks; each slice is processed on its own and the value that crosses a
slice boundary is carried in from a small per-slice summary.

The number of slices follows the number of rows. Slice boundaries come from a
random sample of about ``SAMPLE_PER_SLICE`` rows per slice, ``MAX_SAMPLE`` at most,
whatever the number of input partitions, and a row's slice is a pure function of its (key, order)
values: every branch of the plan, and every retry after a lost executor,
assigns it the same slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.session import shared_dir

SAMPLE_PER_SLICE = 32
#: The whole sample is sorted in one task.
MAX_SAMPLE = 1_000_000
SAMPLE_SEED = 20260101
ROWS_PER_SLICE = 1_000_000


def with_slices(df: DataFrame, cols: Sequence[str], num_slices: int | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``_slice``: the index of the contiguous range of ``cols`` order holding each row.

    The boundaries are one stored array. A binary search finds a row's place in
    it, so the plan stays the same however many slices there are.

    With ``keys``, the first of ``cols``, also add ``_cut``: whether a boundary of
    the row's slice has the row's key. No other key can lie in two slices.
    """
    spark = df.sparkSession
    rows = df.count()
    n = num_slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_SLICE))
    if n <= 1 or not rows:
        return df.withColumns({"_slice": F.lit(0), **({"_cut": F.lit(False)} if keys else {})})
    row = F.struct(*[F.col(c).alias(f"s{i}") for i, c in enumerate(cols)])
    places = df.select(row.alias("_s"))
    wanted = min(SAMPLE_PER_SLICE * n, MAX_SAMPLE)
    if rows > wanted:
        places = places.sample(wanted / rows, SAMPLE_SEED)
    shared_dir(spark)
    sample = places.agg(F.sort_array(F.collect_list("_s")).alias("_a")).checkpoint()
    cuts = F.transform(F.sequence(F.lit(1), F.lit(n - 1)), lambda i: F.get("_a", F.floor(i.cast("long") * F.size("_a") / n).cast("int")))
    bounds = sample.select(F.array_distinct(F.filter(cuts, lambda b: b.isNotNull())).alias("_b")).checkpoint()
    # The slice is the number of boundaries at or below the row, found from the largest power of two down.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(n.bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(row >= F.get("_bounds", at + step - 1), step).otherwise(0))
    sliced = df.withColumn("_bounds", bounds.scalar()).withColumn("_slice", found).drop("_bounds")
    if not keys:
        return sliced

    def has_key(place: Column) -> Column:
        bound = F.get(bounds.scalar(), place)
        return reduce(Column.__and__, [bound[f"s{i}"] == F.col(k) for i, k in enumerate(keys)])

    cut = has_key(F.col("_slice") - 1) | has_key(F.col("_slice"))
    return sliced.withColumn("_cut", F.coalesce(cut, F.lit(False)))


def with_carry(local: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add to each row what its key carries into its slice; null for keys that no boundary cuts.

    ``summary`` has at most two rows per slice. Rows with a null key are left out.
    """
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    return local.where(known).join(F.broadcast(summary), ["_slice", *keys], "left")


def lag_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``prev_<v>`` (the previous row's value within the key) and ``seq`` (1-based).

    ``keys`` + ``order`` must identify a row. Equivalent to ``lag`` and
    ``row_number`` over ``partitionBy(keys).orderBy(order)``.
    """
    keys, order, values = list(keys), list(order), list(values)
    sliced = with_slices(df, [*keys, *order], num_slices, keys)
    w = Window.partitionBy("_slice", *keys).orderBy(*order)
    local = sliced.withColumns(
        {"_rn": F.row_number().over(w), **{f"_lag_{v}": F.lag(v).over(w) for v in values}}
    )
    last = F.struct(
        *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(v).alias(f"v_{v}") for v in values],
    )
    summary = sliced.where("_cut").groupBy("_slice", *keys).agg(F.max(last).alias("_last"), F.count(F.lit(1)).alias("_n"))
    # At most one summary row per slice and key: the hot key has one per slice.
    ws = Window.partitionBy(*keys).orderBy("_slice")
    summary = summary.select(
        "_slice",
        *keys,
        F.lag("_last").over(ws).alias("_carry"),
        F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    out = with_carry(local, summary, keys)
    first = F.col("_rn") == 1
    return out.select(
        *df.columns,
        *[F.when(first, F.col(f"_carry.v_{v}")).otherwise(F.col(f"_lag_{v}")).alias(f"prev_{v}") for v in values],
        (F.col("_rn") + F.coalesce("_offset", F.lit(0))).cast("int").alias("seq"),
    )


def last_non_null_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``prev_nn_<value>``: the latest non-null ``value`` strictly before each row in its key."""
    keys, order = list(keys), list(order)
    sliced = with_slices(df, [*keys, *order], num_slices, keys)
    w = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    nn = F.when(
        F.col(value).isNotNull(),
        F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.col(value).alias("v")),
    )
    summary = sliced.where("_cut").groupBy("_slice", *keys).agg(F.max(nn).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("_slice", *keys, F.max("_last").over(ws).alias("_carry"))
    out = with_carry(local, summary, keys)
    return out.select(
        *df.columns, F.coalesce(F.col("_local"), F.col("_carry.v")).alias(f"prev_nn_{value}")
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``sum_<v>``: the total of ``v`` over the key's rows up to and including each row.

    ``keys`` + ``order`` must identify a row; without ``keys`` all rows are one
    sequence. Values must not be null. ``df`` is read more than once.
    """
    keys, order, values = list(keys), list(order), list(values)
    sliced = with_slices(df, [*keys, *order], num_slices)
    w = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumns({f"_sum_{v}": F.sum(v).over(w) for v in values})
    summary = sliced.groupBy("_slice", *keys).agg(*[F.sum(v).alias(f"_all_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "_slice", *keys, *[F.coalesce(F.sum(f"_all_{v}").over(before), F.lit(0)).alias(f"_before_{v}") for v in values]
    )
    out = local.join(summary, ["_slice", *keys])
    return out.select(*df.columns, *[(F.col(f"_sum_{v}") + F.col(f"_before_{v}")).alias(f"sum_{v}") for v in values])
