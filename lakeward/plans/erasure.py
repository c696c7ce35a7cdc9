"""Erasing customers from the landed files and from the curated zone.

All files are searched, but only those that hold a requested customer are
rewritten, each in its place and byte for byte the same outside the removed
records. The new contents are written to a table first. A run that stops halfway
can be repeated: what it has already erased is not found again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import csvtext
from lakeward.functions.values import digits_id
from lakeward.operators.joins import checked_broadcast
from lakeward.session import kept, new_work_path
from lakeward.sinks import snapshots
from lakeward.sinks.writers import write_table
from lakeward.sources import landed
from lakeward.sources.byte_ranges import locate
from lakeward.zones import PARTNER_PREFIX

#: Bodies handed from Python to Spark at once.
BATCH_BYTES = 16 << 20


def with_bodies(files: DataFrame) -> DataFrame:
    """``files`` with the bytes of the file at each ``path`` as ``body``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            first, bodies, held = 0, [], 0
            for at, path in enumerate(b["path"], 1):
                system, name = locate(path)
                with system.open_input_stream(name) as f:
                    bodies.append(f.read())
                held += len(bodies[-1])
                if held >= BATCH_BYTES or at == len(b):
                    yield b.iloc[first:at].assign(body=bodies)
                    first, bodies, held = at, [], 0

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema)
    return landed.spread(files).mapInPandas(read, f"{kinds}, body binary")


def replace_files(contents: DataFrame) -> DataFrame:
    """Put each ``body`` in the place of the file at ``path``; returns the other columns.

    A file is replaced in one step, so readers see the old or the new one. The
    files are replaced when the result is computed; a repeated task writes the same bytes.
    """

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, body in zip(b["path"], b["body"]):
                system, name = locate(path)
                # Names with a leading underscore are not read as landed files.
                part = f"{name.rpartition('/')[0]}/_{uuid.uuid4().hex}"
                with system.open_output_stream(part) as f:
                    f.write(bytes(body))
                system.move(part, name)
            yield b.drop(columns=["path", "body"])

    return contents.mapInPandas(replace, contents.drop("path", "body").schema)


def record_ids(objects: DataFrame) -> DataFrame:
    """(object_id, reject, record_no, customer_id) of every record, bad ones included.

    A rejected object has one row with its reason and no record.
    """
    rows = landed.records_outer(landed.parse(objects), ["object_id"])
    return rows.select("object_id", "reject", "record_no", *landed.by_name(["customerid"])).withColumn(
        "customer_id", digits_id(F.col("customerid"))).drop("customerid")


def without_records(bodies: DataFrame) -> DataFrame:
    """Cut the data records numbered in ``record_nos`` (ascending, from 1) out of each ``body``.

    A record goes with the line break that ends it. Adds ``removed`` and
    ``remaining``, the numbers of data records cut and left.
    """
    text = csvtext.strip_bom(F.col("body")).cast("string")
    lines = csvtext.by_separator(F.col("object_key").startswith(PARTNER_PREFIX), lambda s: csvtext.split_lines(text, s))
    # Generated columns are computed once, however often they are used.
    cut = bodies.select("*", F.inline(F.array(F.struct(lines.alias("_lines")))))
    places = F.filter(F.transform("_lines", lambda line, i: F.when(~line.isin("", "\n", "\r", "\r\n"), i)), lambda i: i.isNotNull())
    cut = cut.select("*", F.inline(F.array(F.struct(places.alias("_places")))))
    # The header is the first line with content, so record n is at place n.
    gone = F.transform("record_nos", lambda n: F.get("_places", n))
    cut = cut.select("*", F.inline(F.array(F.struct(gone.alias("_gone")))))
    between = F.zip_with(
        F.concat(F.array(F.lit(-1)), "_gone"), F.concat("_gone", F.array(F.size("_lines"))),
        lambda a, b: F.array_join(F.slice("_lines", a + 2, b - a - 1), ""),
    )
    mark = F.when(F.substring("body", 1, 3) == F.lit(csvtext.BOM), F.lit(csvtext.BOM)).otherwise(F.lit(b""))
    removed = F.size("record_nos").cast("long")
    return cut.withColumns({
        "body": F.concat(mark, F.array_join(between, "").cast("binary")),
        "removed": removed,
        "remaining": F.size("_places") - 1 - removed,
    }).drop("_lines", "_places", "_gone", "record_nos")


def erase_from_files(files: DataFrame, requests: DataFrame, rejected_path: str) -> DataFrame:
    """Erase the customers of ``requests`` (customer_id) from CSV files, each small enough for one row.

    ``files`` has object_id, object_key and path, one row per file; the key
    decides the separator. Files must not change meanwhile. Rejected files cannot be searched: they are
    listed at ``rejected_path`` with their reason. Returns one row per rewritten
    file: (object_id, removed, remaining, size_after).
    """
    spark = files.sparkSession
    ids = requests.select("customer_id").where("customer_id is not null").distinct()
    with kept(files.select("object_id", "object_key", "path")) as files, kept(ids) as ids:
        wanted, _ = checked_broadcast(ids.withColumn("_wanted", F.lit(True)))
        path = new_work_path(spark, "erasure-found")
        record_ids(with_bodies(files)).join(wanted, "customer_id", "left").where("reject is not null or _wanted").select(
            "object_id", "reject", "record_no").write.parquet(path)
        found = spark.read.parquet(path)
        write_table(files.join(found.where("reject is not null").select("object_id", "reject"), "object_id"), rejected_path)

        hits = found.where("reject is null").groupBy("object_id").agg(F.array_sort(F.collect_set("record_no")).alias("record_nos"))
        path = new_work_path(spark, "erasure-contents")
        with kept(files.join(hits, "object_id")) as changed:
            without_records(with_bodies(changed)).drop("object_key").write.parquet(path)
    contents = spark.read.parquet(path).withColumn("size_after", F.octet_length("body").cast("long"))
    path = new_work_path(spark, "erasure-report")
    replace_files(contents).write.parquet(path)
    return spark.read.parquet(path)


def erase_from_table(spark: SparkSession, root: str, requests: DataFrame) -> None:
    """Publish the customer table under ``root`` without the rows of the requested customers.

    Rows whose id is not a number stay. Earlier snapshots still hold the erased
    rows until the data's owner expires them.
    """
    with kept(requests.select(F.col("customer_id").alias("_id")).distinct()) as ids:
        wanted, _ = checked_broadcast(ids)
        rows = snapshots.read_published(spark, root)
        snapshots.publish(rows.join(wanted, digits_id(F.col("customerid")) == F.col("_id"), "left_anti"), root)
