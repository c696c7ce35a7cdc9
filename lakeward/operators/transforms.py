"""The convert job's optional row transform: a filter and a projection by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def filter_rows(df: DataFrame, predicate: str) -> DataFrame:
    """Rows matching a SQL predicate; use ``try_cast`` on text columns compared with numbers."""
    return df.where(predicate)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Columns by name, in the given order; names match without case and take the given spelling."""
    return df.select(*[df[n].alias(n) for n in names])
