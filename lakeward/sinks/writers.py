"""Writers for curated tables.

Defaults are explicit: the mode is ``append`` (rerunning a batch job adds
its rows again; jobs that must replace use overwrite modes on purpose), and
both Parquet and ORC use Snappy, since ORC's own default codec differs
between versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

FORMATS = ("parquet", "orc")


def check_format(fmt: str | None) -> str:
    """Lower-case a requested format; raise ``ValueError`` unless it is parquet or orc."""
    if fmt is None or fmt.lower() not in FORMATS:
        raise ValueError("output format must be 'parquet' or 'orc'")
    return fmt.lower()


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "append",
    compression: str = "snappy",
    partition_keys: Sequence[str] = (),
) -> None:
    """Write a table as Parquet or ORC.

    Rows of one partition are brought together first: small partitions get one
    file, large ones as many as their size asks for.
    """
    fmt = check_format(fmt)
    if partition_keys:
        df = df.hint("rebalance", *partition_keys)
    w = df.write.mode(mode).format(fmt).option("compression", compression)
    if partition_keys:
        w = w.partitionBy(*partition_keys)
    w.save(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", quote: str = '"', mode: str = "append") -> None:
    """Land a table as header-first CSV in Python's default dialect.

    Fields holding the separator, a quote or a line break are quoted and
    quotes doubled; leading and trailing spaces are kept; null is an empty
    field. Read it back with ``multiLine`` because values may hold line breaks.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", quote)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("lineSep", "\r\n")
        .csv(path)
    )


def read_back(df_schema, spark, path: str, fmt: str = "parquet"):
    """Read a written table with the schema it was written with.

    Partition values are not re-inferred (a ``run_id`` of '2026-01-01' stays
    text), and a partitioned write of zero rows, which leaves no data files,
    reads back as an empty table instead of failing schema inference.
    """
    from lakeward.sinks.swap import exists

    if not exists(spark, path):
        return spark.createDataFrame([], df_schema)
    return spark.read.schema(df_schema).format(fmt).load(path)
