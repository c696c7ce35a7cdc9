"""Data-quality rules and column profiles, evaluated as Spark aggregations.

A rule is a row ``(metric, column_name, op, threshold)``; metrics are
``ColumnCount``, ``RowCount``, ``NullCount <col>`` and ``DistinctCount <col>``,
names matched ignoring case and surrounding spaces. Only the metrics that the
rules name are computed, all in one aggregation, and joined to the rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.operators.joins import checked_broadcast

PASSED = "Passed"
FAILED = "Failed"

_ANY = "*"


def long_form(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: ``keys``, ``column_name``, ``value``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(*keys, F.inline(pairs))


def profile(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True, rsd: float = 0.02) -> DataFrame:
    """Per column: row_count, null_count, distinct count, min_value, max_value.

    ``exact`` chooses ``count(distinct)`` (column ``distinct_count``) or a
    HyperLogLog++ sketch (column ``distinct_estimate``, relative standard
    deviation ``rsd``) for large tables. Min and max compare UTF-8 bytes.
    """
    lf = long_form(df, list(columns or df.columns))
    if exact:
        # Values are counted first, by hash: minima and maxima of texts make Spark sort, so they see each value once.
        values = lf.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        rows = F.sum("n")
        nulls = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
        distinct = F.count("value").alias("distinct_count")
    else:
        values, rows, nulls = lf, F.count(F.lit(1)), F.count_if(F.col("value").isNull())
        distinct = F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate")
    return values.groupBy("column_name").agg(
        rows.alias("row_count"),
        nulls.alias("null_count"),
        distinct,
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def metrics(df: DataFrame, columns: Sequence[str], wanted: Iterable[str], keys: Sequence[str] = (), present: str | None = None) -> DataFrame:
    """The ``wanted`` metrics per group, from one aggregation: ``keys``, ``mkey``, ``observed`` (double).

    Metrics are ``rowcount``, ``columncount``, ``nullcount|<col>``,
    ``distinctcount|<col>`` and ``*``, which is always null. Rows where the
    column ``present`` is false only name a group; their values must be null.
    """
    here = F.col(present) if present else F.lit(True)
    named = {c.lower(): F.col(c) for c in columns}
    counted, observed = {"_rows": F.count_if(here)}, {}
    for n, key in enumerate(sorted(wanted)):
        metric, _, column = key.partition("|")
        if metric == "nullcount":
            counted[f"_m{n}"] = F.count_if(here & named[column].isNull())
        elif metric == "distinctcount":
            counted[f"_m{n}"] = F.count_distinct(named[column])
        fixed = {"rowcount": F.col("_rows"), "columncount": F.lit(len(columns)), _ANY: F.lit(None)}
        observed[key] = fixed[metric] if metric in fixed else F.col(f"_m{n}")
    rows = df.groupBy(*keys).agg(*[c.alias(name) for name, c in counted.items()])
    pairs = [F.struct(F.lit(k).alias("mkey"), v.cast("double").alias("observed")) for k, v in observed.items()]
    return rows.select(*keys, F.inline(F.array(*pairs)))


def rule_key(rules: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``mkey``: the metric a rule reads, or ``*`` when it names none of ours."""
    metric = F.lower(F.trim("metric"))
    col = F.lower(F.trim("column_name"))
    known = [c.lower() for c in columns]
    key = (
        F.when(metric.isin("rowcount", "columncount"), metric)
        .when(metric.isin("nullcount", "distinctcount") & col.isin(known), F.concat(metric, F.lit("|"), col))
        .otherwise(F.lit(_ANY))
    )
    return rules.withColumn("mkey", key)


def compare(observed: Column, op: Column, threshold: Column) -> Column:
    """Outcome of ``observed op threshold``; a null observation fails."""
    o = F.trim(op)
    holds = (
        F.when(o == ">", observed > threshold)
        .when(o == ">=", observed >= threshold)
        .when(o == "<", observed < threshold)
        .when(o == "<=", observed <= threshold)
        .when(o == "=", observed == threshold)
        .when(o.isin("!=", "<>"), observed != threshold)
    )
    return F.when(F.coalesce(holds, F.lit(False)), F.lit(PASSED)).otherwise(F.lit(FAILED))


def evaluate(
    df: DataFrame,
    rules: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = (),
    present: str | None = None,
) -> DataFrame:
    """Evaluate rules per group of ``keys``: ``keys``, rule columns, ``observed``, ``outcome``.

    Without ``keys`` the whole table is one group, even when it is empty. Rows
    where ``present`` is false give a group without data rows its outcomes.
    Advisory only: nothing here filters ``df``.
    """
    columns = list(columns or [c for c in df.columns if c not in keys])
    keyed = rule_key(rules, columns)
    # However many rules there are, they name at most two metrics per column and three more.
    wanted = [r["mkey"] for r in keyed.select("mkey").distinct().collect()]
    measured = metrics(df, columns, wanted or [_ANY], keys, present)
    keyed, _ = checked_broadcast(keyed, 100_000)
    out = measured.join(keyed, "mkey")
    return out.withColumn("outcome", compare(F.col("observed"), F.col("op"), F.col("threshold")))
