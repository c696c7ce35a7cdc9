"""Daily crawls that add only new folders as partitions and never change a schema.

A crawl at 02:00 UTC sees the tree as of that time. The first crawl that
sees a table creates it with the header columns of what it sees; later
crawls examine every leaf folder (one directly holding a CSV object, below
the table folder) that is not registered yet: the folder is ADDED when every
header name of its non-rejected CSV objects is a column of its table, else
SKIPPED and examined again by the next crawl.

Added folders become partitions of their catalog table, each located where
its typed records were written, so they show under the table's name without
touching what is there already. A folder is recorded as registered only after
that: a crawl that stops earlier examines it again.

Two forms: :func:`crawl_once` runs one crawl, and :func:`catch_up` all crawls
that were due, with every crawl's outcome derived in one batch from the
change points of each folder's state, without a per-day loop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions.values import next_run_date
from lakeward.operators.ordered import lag_within
from lakeward.plans.catalog import ident, inferred_columns, setup_databases, sql_text, table_rows, target_objects
from lakeward.session import new_work_path, read_table
from lakeward.sinks.swap import exists
from lakeward.sources import landed
from lakeward.zones import CRAWL_RUN_HOUR

FIRST_CRAWL = "2026-01-01"
LAST_CRAWL = "2026-04-11"
NEW_FOLDERS_ONLY = "CRAWL_NEW_FOLDERS_ONLY"
ADDED = "ADDED"
SKIPPED = "SKIPPED"
#: Partitions added by one statement.
STATEMENT_PARTITIONS = 500


def scheduled(objects: DataFrame, targets: DataFrame) -> DataFrame:
    """Every CSV version in scope of a new-folders-only target, with the date of the crawl that sees it first."""
    scoped = target_objects(objects, targets.where(F.col("recrawl_behavior") == NEW_FOLDERS_ONLY))
    crawl = F.greatest(next_run_date(F.col("landed_at"), CRAWL_RUN_HOUR), F.lit(FIRST_CRAWL).cast("date"))
    return scoped.withColumn("crawl_date", crawl).where(F.col("crawl_date") <= F.lit(LAST_CRAWL).cast("date"))


def scoped_versions(objects: DataFrame, targets: DataFrame) -> DataFrame:
    """The versions of :func:`scheduled`, parsed, without their bodies."""
    parsed = landed.parse(scheduled(objects, targets)).drop("body")
    return parsed.select(
        "database_name", "table_name", "table_folder", "bucket", "object_key", "object_id", "landed_at", "crawl_date",
        F.col("reject").isNotNull().alias("rejected"), "names", "levels", F.col("leaf").alias("folder"),
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """(database_name, table_name, object_id) of the last of the given versions of every file."""
    keys = ["database_name", "table_name", "bucket", "object_key"]
    last = versions.groupBy(*keys).agg(F.max(F.struct("landed_at", "object_id")).alias("_v"))
    return last.select("database_name", "table_name", F.col("_v.object_id").alias("object_id"))


def table_columns(versions: DataFrame) -> DataFrame:
    """(database_name, table_name, column_name): headers seen by the crawl that creates each table."""
    created = versions.groupBy("database_name", "table_name").agg(F.min("crawl_date").alias("created"))
    first = versions.join(created, ["database_name", "table_name"]).where(F.col("crawl_date") == F.col("created"))
    current = first.groupBy("database_name", "table_name", "bucket", "object_key").agg(
        F.max(F.struct("landed_at", "object_id", "rejected", "names")).alias("v")
    ).where(~F.col("v.rejected"))
    return current.select("database_name", "table_name", F.explode("v.names").alias("column_name")).where(
        F.col("column_name").isNotNull()
    ).distinct()


def with_fit(versions: DataFrame, columns: DataFrame) -> DataFrame:
    """Add ``misfit``: a non-rejected version whose header has a name its table lacks."""
    names = versions.select("object_id", "database_name", "table_name", F.explode_outer("names").alias("column_name"))
    missing = names.join(columns, ["database_name", "table_name", "column_name"], "left_anti").select("object_id").distinct()
    flagged = versions.join(missing.withColumn("_miss", F.lit(True)), "object_id", "left")
    return flagged.withColumn("misfit", ~F.col("rejected") & F.coalesce("_miss", F.lit(False)))


def crawl_history(objects: DataFrame, targets: DataFrame) -> DataFrame:
    """Every crawl's examined folders and actions, derived in one batch."""
    versions = scoped_versions(objects, targets)
    fit = with_fit(versions, table_columns(versions))
    # Per key and crawl date, the state left by the last version of that date.
    per_day = fit.groupBy("database_name", "table_name", "folder", "bucket", "object_key", "crawl_date").agg(
        F.max(F.struct("landed_at", "object_id", "misfit")).alias("v")
    ).select("database_name", "table_name", "folder", "bucket", "object_key", "crawl_date", F.col("v.misfit").cast("int").alias("bad"))
    steps = lag_within(per_day, ["bucket", "object_key"], ["crawl_date"], ["bad"])
    delta = steps.select(
        "database_name", "table_name", "folder", "crawl_date", (F.col("bad") - F.coalesce("prev_bad", F.lit(0))).alias("d")
    )
    changes = delta.groupBy("database_name", "table_name", "folder", "crawl_date").agg(F.sum("d").alias("d"))
    # At most one row per folder and crawl date: a small per-folder window.
    w = Window.partitionBy("database_name", "folder").orderBy("crawl_date").rowsBetween(Window.unboundedPreceding, 0)
    counts = changes.withColumn("bad_files", F.sum("d").over(w))
    per_folder = counts.groupBy("database_name", "table_name", "folder").agg(
        F.min("crawl_date").alias("first_seen"),
        F.min(F.when(F.col("bad_files") == 0, F.col("crawl_date"))).alias("added"),
    )
    skipped_until = F.coalesce(F.date_sub("added", 1), F.lit(LAST_CRAWL).cast("date"))
    skipped = per_folder.where(F.col("first_seen") <= skipped_until).select(
        "database_name", "table_name", "folder",
        F.explode(F.sequence("first_seen", skipped_until)).alias("crawl_date"), F.lit(SKIPPED).alias("action"),
    )
    added = per_folder.where(F.col("added").isNotNull()).select(
        "database_name", "table_name", "folder", F.col("added").alias("crawl_date"), F.lit(ADDED).alias("action")
    )
    return skipped.unionByName(added).select("crawl_date", "database_name", "table_name", "folder", "action")


def definitions(objects: DataFrame, targets: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Catalog columns of every table, from what the crawl that creates it sees; not of tables in ``known``.

    A table whose first files are all rejected has one row without a column.
    """
    files = scheduled(objects, targets)
    keys = ["database_name", "table_name"]
    created = files.groupBy(*keys).agg(F.min("crawl_date").alias("crawl_date"))
    if known is not None:
        created = created.join(known.select(*keys).distinct(), keys, "left_anti")
    # One row per table.
    created = F.broadcast(created)
    first = files.join(current_versions(files.join(created, [*keys, "crawl_date"])), [*keys, "object_id"], "left_semi")
    return created.select(*keys).join(inferred_columns(first), keys, "left")


def add_folders(spark: SparkSession, objects: DataFrame, targets: DataFrame, added: DataFrame, columns: DataFrame, state: str) -> None:
    """Show the records of added folders under their tables' names, then record the folders.

    ``added`` has crawl_date, database_name, table_name and folder; ``columns``
    the tables' :func:`definitions`. A folder shows its files as of its crawl.
    Each table has its data and folder-level columns, and is partitioned by
    ``folder``. A table without any recorded folder is created anew.
    """
    keys = ["database_name", "table_name"]
    spec: dict[tuple, list[dict]] = {}
    for r in columns.where("column_name is not null").orderBy(*keys, "ordinal").collect():
        spec.setdefault((r.database_name, r.table_name), []).append(r.asDict())
    # Folder names pass through the driver, as partitions are added by statement.
    folders: dict[tuple, list[str]] = {}
    for r in added.select(*keys, "folder").collect():
        folders.setdefault((r.database_name, r.table_name), []).append(r.folder)
    folders = {t: f for t, f in folders.items() if t in spec}
    recorded = f"{state}/folders"
    known = {tuple(r) for r in spark.read.parquet(recorded).select(*keys).distinct().collect()} if exists(spark, recorded) else set()
    files = scheduled(objects, targets).withColumn("folder", F.col("leaf"))
    seen = files.join(added.withColumnRenamed("crawl_date", "_added"), [*keys, "folder"]).where("crawl_date <= _added")
    parsed = landed.parse(files.join(current_versions(seen), [*keys, "object_id"], "left_semi"))
    records = landed.records(parsed, [*keys, "levels", "folder"]).where(~F.col("bad")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for (database, name), new in folders.items():
            c = spec[database, name]
            table, path = f"{ident(database)}.{ident(name)}", new_work_path(spark, f"crawled-{database}-{name}")
            own = records.where((F.col("database_name") == database) & (F.col("table_name") == name))
            rows = table_rows(own, c, keep=[F.md5("folder").alias("place")]).hint("rebalance", "place")
            rows.write.partitionBy("place").parquet(path)
            if (database, name) not in known:
                fields = ", ".join(f"{ident(x['column_name'])} {x['data_type']}" for x in c)
                spark.sql(f"DROP TABLE IF EXISTS {table}")
                spark.sql(f"CREATE TABLE {table} ({fields}, folder string) USING parquet PARTITIONED BY (folder) LOCATION {sql_text(path)}")
            places = {r.folder: r.place for r in spark.createDataFrame([(f,) for f in new], "folder string").withColumn("place", F.md5("folder")).collect()}
            parts = [f"PARTITION (folder = {sql_text(f)}) LOCATION {sql_text(f'{path}/place={places[f]}')}" for f in new]
            for k in range(0, len(parts), STATEMENT_PARTITIONS):
                spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(parts[k : k + STATEMENT_PARTITIONS])}")
            spark.catalog.refreshTable(table)
    finally:
        records.unpersist()
    added.select(*keys, "folder").write.mode("append").parquet(recorded)


def catch_up(spark: SparkSession, objects: DataFrame, targets: DataFrame, state: str) -> DataFrame:
    """Run all scheduled crawls against an empty ``state`` folder; every crawl's examined folders and actions."""
    setup_databases(spark, targets.where(F.col("recrawl_behavior") == NEW_FOLDERS_ONLY))
    crawl_history(objects, targets).write.parquet(f"{state}/history")
    history = spark.read.parquet(f"{state}/history")
    definitions(objects, targets).write.parquet(f"{state}/tables")
    added = history.where(F.col("action") == ADDED).drop("action")
    add_folders(spark, objects, targets, added, spark.read.parquet(f"{state}/tables"), state)
    return history


def crawl_new_folders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All daily new-folder crawls from the first through the last scheduled day."""
    objects, targets = landed.load(spark, tables_dir), read_table(spark, tables_dir, "crawl_targets")
    return catch_up(spark, objects, targets, new_work_path(spark, "crawl-state"))


def crawl_once(spark: SparkSession, objects: DataFrame, targets: DataFrame, state: str, crawl_date: str) -> DataFrame:
    """Run one crawl against the state folder; return its examined folders and actions.

    ``state`` holds ``tables`` (columns fixed at creation) and ``folders``
    (registered folders). A folder is recorded only after its records are
    readable, and a table's columns are written once, when it is first seen.
    """
    day = F.lit(crawl_date).cast("date")
    setup_databases(spark, targets.where(F.col("recrawl_behavior") == NEW_FOLDERS_ONLY))
    visible = objects.where(F.greatest(next_run_date(F.col("landed_at"), CRAWL_RUN_HOUR), F.lit(FIRST_CRAWL).cast("date")) <= day)
    versions = scoped_versions(visible, targets)
    seen = versions.join(current_versions(versions), ["database_name", "table_name", "object_id"], "left_semi")
    tables_path, folders_path = f"{state}/tables", f"{state}/folders"
    known = spark.read.parquet(tables_path) if exists(spark, tables_path) else None
    definitions(visible, targets, known).checkpoint().write.mode("append").parquet(tables_path)
    columns = spark.read.parquet(tables_path)
    fit = with_fit(seen, columns.where("not is_partition").select("database_name", "table_name", "column_name"))
    per_folder = fit.groupBy("database_name", "table_name", "folder").agg(F.max(F.col("misfit").cast("int")).alias("bad"))
    if exists(spark, folders_path):
        per_folder = per_folder.join(spark.read.parquet(folders_path), ["database_name", "table_name", "folder"], "left_anti")
    result = per_folder.select(
        day.alias("crawl_date"), "database_name", "table_name", "folder",
        F.when(F.col("bad") == 0, F.lit(ADDED)).otherwise(F.lit(SKIPPED)).alias("action"),
    ).checkpoint()
    added = result.where(F.col("action") == ADDED).drop("action")
    if not added.isEmpty():
        add_folders(spark, visible, targets, added, columns, state)
    return result
