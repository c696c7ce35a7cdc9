"""Catalog tables over CSV folders where they lie, kept up to date by crawls.

The landed files are the table: nothing is copied. Each leaf folder below the
table's root is a partition, located where its files are. A crawl examines only
folders that no earlier crawl registered:

1. It reads their headers and summarises, per folder and column, which types
   the values fit.
2. The first crawl creates the table. Its columns are the most common header;
   its types come from the summaries of all folders with that header.
3. A folder whose columns and values fit the table is added to it as a
   partition. One that does not fit is reported as skipped, left alone, and
   examined again by the next crawl.
4. Last, the added folders and their summaries are recorded. A crawl that stops
   before that is simply repeated: adding a partition twice changes nothing.

Merged summaries of all registered folders tell the type that each column's
values have by now (:func:`column_types`) without reading a file again. Files
that land later in a registered folder show at once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.values import parent_folder
from lakeward.operators import type_summary
from lakeward.plans.catalog import ident, sql_text
from lakeward.sinks.swap import exists
from lakeward.sources.csv_folders import file_headers

ADDED = "ADDED"
SKIPPED = "SKIPPED"
RESULT = "folder string, action string, reason string"
#: Partitions added by one statement.
STATEMENT_PARTITIONS = 500
#: How the table and the crawl read the files.
DIALECT = {"header": "true", "escape": '"', "enforceSchema": "true"}


def local_part(path: str) -> str:
    """A path without scheme and host, which listings write in several ways."""
    return re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", path).rstrip("/")


def levels(root: str, folder: str, columns: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """(partition column, value) of each folder level between the root and a leaf folder, given as its URL.

    A level ``k=v`` gives column ``k``, any other level ``partition_N``, as
    does a ``k`` that is one of the data ``columns``.
    """
    below = local_part(unquote(folder))[len(local_part(root)) + 1 :]
    out = []
    for n, level in enumerate(below.split("/") if below else []):
        name, found, value = level.partition("=")
        named = found and name.lower() not in dict(columns)
        out.append((name.lower(), unquote(value)) if named else (f"partition_{n}", value if found else level))
    return out


def leaf_folders(spark: SparkSession, root: str) -> DataFrame:
    """(folder): every folder at or below ``root`` that directly holds a CSV file with content. Reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(root)
    return files.select(F.rtrim(parent_folder(F.col("_metadata.file_path")), F.lit("/")).alias("folder")).distinct()


def summaries(spark: SparkSession, folders: list[str], headers: DataFrame, quoted_breaks: bool) -> DataFrame:
    """(folder, position, *type summary) of the values in some folders."""
    width = headers.agg(F.max(F.size("names"))).first()[0] or 1
    rows = spark.read.schema(", ".join(f"_v{i} string" for i in range(width))).options(**DIALECT)
    rows = rows.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("multiLine", quoted_breaks).csv(folders)
    folder = F.rtrim(parent_folder(F.col("_metadata.file_path")), F.lit("/")).alias("folder")
    cells = rows.select(folder, F.posexplode(F.array(*[f"_v{i}" for i in range(width)])).alias("position", "value"))
    return cells.groupBy("folder", "position").agg(*type_summary.summary(F.col("value")))


def read_state(spark: SparkSession, state: str) -> tuple[list[tuple[str, str]], DataFrame]:
    """(name, type) of the table's columns, none before its first crawl, and the registered folders' summaries."""
    columns = []
    if exists(spark, f"{state}/columns/_SUCCESS"):
        columns = [(r.name, r.data_type) for r in spark.read.parquet(f"{state}/columns").orderBy("position").collect()]
    schema = f"folder string, position int, {type_summary.SCHEMA}"
    folders = f"{state}/folders"
    return columns, spark.read.schema(schema).parquet(folders) if exists(spark, folders) else spark.createDataFrame([], schema)


def column_types(spark: SparkSession, state: str) -> DataFrame:
    """(name, registered, found): each column's type in the table, and the type of all its registered values by now."""
    columns, known = read_state(spark, state)
    names = spark.createDataFrame([(k, *c) for k, c in enumerate(columns)], "position int, name string, registered string")
    found = known.groupBy("position").agg(*type_summary.merged())
    found = found.select("position", type_summary.narrowest(F.col("filled"), [F.col(t) for t in type_summary.TESTS]).alias("found"))
    return names.join(F.broadcast(found), "position", "left").select("name", "registered", F.coalesce("found", F.lit("string")).alias("found"))


def create_table(spark: SparkSession, table: str, root: str, columns: list[tuple[str, str]], parts: list[str], quoted_breaks: bool) -> None:
    fields = ", ".join([*(f"{ident(c)} {t}" for c, t in columns), *(f"{ident(p)} string" for p in parts)])
    options = ", ".join(f"{k} {sql_text(v)}" for k, v in (DIALECT | {"multiLine": str(quoted_breaks).lower()}).items())
    by = f" PARTITIONED BY ({', '.join(map(ident, parts))})" if parts else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({fields}) USING csv OPTIONS ({options}){by} LOCATION {sql_text(root)}")


def add_partitions(spark: SparkSession, table: str, root: str, columns: list[tuple[str, str]], folders: list[str]) -> None:
    """Make the files in some leaf folders readable through the table; known partitions stay as they are."""
    specs = []
    for folder in folders:
        values = ", ".join(f"{ident(c)} = {sql_text(v)}" for c, v in levels(root, folder, columns))
        if values:
            specs.append(f"PARTITION ({values}) LOCATION {sql_text(unquote(folder))}")
    for k in range(0, len(specs), STATEMENT_PARTITIONS):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs[k : k + STATEMENT_PARTITIONS])}")
    spark.catalog.refreshTable(table)


def crawl_folders(spark: SparkSession, root: str, database: str, name: str, state: str, quoted_breaks: bool = True) -> DataFrame:
    """One crawl of the CSV folders below ``root``; (folder, action, reason) of every folder examined.

    ``database`` must exist. ``state`` is a folder of this table's own. Leaf
    folders must all lie at one depth. Empty fields are null, and partition
    values are text. A column that a folder lacks is null there if it is one of
    the last. Without ``quoted_breaks``, large files are read by many tasks, but
    no field may hold a line break.
    """
    table = f"{ident(database)}.{ident(name)}"
    columns, known = read_state(spark, state)
    if columns and not spark.catalog.tableExists(table):
        # The catalog was lost or is another one: the state holds all that the table needs.
        registered = [r.folder for r in known.select("folder").distinct().collect()]
        create_table(spark, table, root, columns, [c for c, _ in levels(root, registered[0], columns)] if registered else [], quoted_breaks)
        add_partitions(spark, table, root, columns, registered)
    # Folder names pass through the driver, as partitions are added by statement; files and values do not.
    new = sorted(r.folder for r in leaf_folders(spark, root).join(known.select("folder").distinct(), "folder", "left_anti").collect())
    if columns:
        # Files that landed in registered folders show from now on.
        spark.catalog.refreshTable(table)
    if not new:
        return spark.createDataFrame([], RESULT)
    paths = [unquote(f) for f in new]
    own = F.rtrim(parent_folder(F.col("path")), F.lit("/"))
    headers = file_headers(spark, paths).withColumn("folder", own).where(F.col("folder").isin(new) if len(new) < 1000 else F.lit(True))
    kinds = headers.groupBy("folder", "names").agg(F.count(F.lit(1)).alias("files")).collect()
    seen: dict[str, list[tuple]] = {}
    for r in summaries(spark, paths, headers, quoted_breaks).select("folder", "position", *type_summary.FIELDS).collect():
        seen.setdefault(r.folder, []).append(tuple(r))
    # A folder without records is summarised too, so that it is remembered.
    empty = (0, 0, *[True] * len(type_summary.TESTS))
    reasons = {f: None for f in new}
    if not columns:
        files: dict[tuple, int] = {}
        for k in kinds:
            files[tuple(k.names)] = files.get(tuple(k.names), 0) + k.files
        columns = [(c, "string") for c in max(files, key=lambda names: (files[names], len(names)))]
    first = known.select("folder").first()
    depth = len(levels(root, first.folder if first else new[0], columns))
    for k in kinds:
        lacking = [str(n) for n in k.names if n not in dict(columns)]
        if lacking:
            reasons[k.folder] = f"columns the table lacks: {', '.join(lacking)}"
        elif k.names != [c for c, _ in columns[: len(k.names)]]:
            reasons[k.folder] = "columns in another order"
    for f in new:
        if len(levels(root, f, columns)) != depth:
            reasons[f] = "another folder depth"

    def summary_rows() -> list[tuple]:
        return [row for f in new if reasons[f] is None for row in seen.get(f, [(f, *empty)])]

    if not exists(spark, f"{state}/columns/_SUCCESS"):
        merged = spark.createDataFrame(summary_rows(), known.schema).groupBy("position").agg(*type_summary.merged())
        kind = type_summary.narrowest(F.col("filled"), [F.col(t) for t in type_summary.TESTS])
        types = {r.position: r.kind for r in merged.select("position", kind.alias("kind")).collect()}
        columns = [(c, types.get(k, "string")) for k, (c, _) in enumerate(columns)]
        create_table(spark, table, root, columns, [c for c, _ in levels(root, new[0], columns)], quoted_breaks)
        stored = spark.createDataFrame([(k, *c) for k, c in enumerate(columns)], "position int, name string, data_type string")
        stored.coalesce(1).write.mode("overwrite").parquet(f"{state}/columns")
    for f in new:
        fits = {row[1]: dict(zip(type_summary.FIELDS, row[2:])) for row in seen.get(f, [])}
        wrong = [c for k, (c, t) in enumerate(columns) if t != "string" and k in fits and not fits[k][t]]
        if wrong and reasons[f] is None:
            reasons[f] = f"values of another type: {', '.join(wrong)}"
    add_partitions(spark, table, root, columns, [f for f in new if reasons[f] is None])
    if summary_rows():
        spark.createDataFrame(summary_rows(), known.schema).coalesce(1).write.mode("append").parquet(f"{state}/folders")
    return spark.createDataFrame([(f, ADDED if reasons[f] is None else SKIPPED, reasons[f]) for f in new], RESULT)
