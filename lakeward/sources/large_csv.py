"""One CSV file of any size, whose quoted fields may hold line breaks, read by many tasks.

Whether a line break ends a record depends on all quotes before it. So the file
is read twice in byte ranges:

1. Each range counts its quotes, its line breaks and, for both cases (starting
   inside or outside quotes), the records that begin in it.
2. Running totals over the ranges tell each range whether it starts inside
   quotes and how many records and lines precede it. It then cuts out the
   records that begin in it and reads on to the end of the last one.

Quotes may stand only around whole fields, doubled inside. Records end at LF or
CRLF; blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions import csvtext
from lakeward.sources.byte_ranges import RANGE_BYTES, read_bytes, with_ranges

#: Cut out before rows are handed on, and read at once beyond a range.
PIECE_BYTES = 4 << 20
QUOTE, LF = 34, 10


def breaks(data: bytes, length: int, quoted: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """Line breaks outside quotes in the first ``length`` bytes, which of them a record follows, and whether quotes are open at their end.

    ``data`` holds two more bytes, or ends with the file.
    """
    a = np.frombuffer(data, np.uint8)
    inside = np.bitwise_xor.accumulate((a[:length] == QUOTE).view(np.uint8)) ^ quoted
    at = np.flatnonzero((a[:length] == LF) & (inside == 0))
    after = np.concatenate([a, np.full(2, LF, np.uint8)])
    blank = (after[at + 1] == LF) | ((after[at + 1] == 13) & (after[at + 2] == LF))
    return at, ~blank, bool(inside[-1]) if length else quoted


def count_range(path: str, start: int, end: int) -> tuple[int, int, int, int]:
    """Quotes, line breaks, and records beginning after a line break of the range if it starts outside or inside quotes."""
    data, length = read_bytes(path, start, end + 2), end - start
    quotes, lines = data.count(b'"', 0, length), data.count(b"\n", 0, length)
    opened = [int(breaks(data, length, quoted)[1].sum()) for quoted in (False, True)]
    return quotes, lines, *opened


def range_records(path: str, start: int, end: int, quoted: bool) -> Iterator[tuple[int, int, bytes]]:
    """(byte offset, line breaks of the range before it, record) of each record that begins in the range.

    A record belongs to the range that holds the line break before it; the
    file's first one belongs to the first range.
    """
    data, length = read_bytes(path, start, end + 2), end - start
    at, opens, quoted = breaks(data, length, quoted)
    lines = np.flatnonzero(np.frombuffer(data, np.uint8, length) == LF)
    if start == 0 and data and not data.startswith((b"\n", b"\r\n")):
        at, opens = np.concatenate([[-1], at]), np.concatenate([[True], opens])
    if not opens.any():
        return
    last = int(at[-1])
    if opens[-1]:
        # Read on to the end of the last record.
        data, tail, place = data[:length], [], end
        while more := read_bytes(path, place, place + PIECE_BYTES + 2):
            own = min(PIECE_BYTES, len(more))
            found, _, quoted = breaks(more, own, quoted)
            tail.append(more[: int(found[0]) if len(found) else own])
            place += own
            if len(found):
                break
        data += b"".join(tail)
        at = np.append(at, len(data))
    before = np.searchsorted(lines, at, "right")
    for k in np.flatnonzero(opens).tolist():
        first = int(at[k]) + 1
        record = data[first : int(at[k + 1])] if first <= last + 1 else b""
        yield start + first, int(before[k]), record.removesuffix(b"\r")


def read_large_csv(spark: SparkSession, path: str, sep: str = ",", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of one file: (record_no, byte_offset, line_no, field_count, *header columns as text).

    ``record_no`` counts data records from 1, ``byte_offset`` the bytes before
    the record and ``line_no`` its first line in the file. Names are trimmed and
    lower-cased; empty fields are null, and so are fields that a short record
    lacks. Raises ValueError for a file without a header.
    """
    header = next(range_records(path, 0, min(1, len(read_bytes(path, 0, 1))), False), None)
    if header is None:
        raise ValueError(f"no header in {path}")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [count_range(*r) for r in zip(b["path"], b["start"], b["end"])]
            yield b[["path", "start", "end"]].assign(**{c: [f[k] for f in found] for k, c in enumerate(("quotes", "lines", "outside", "inside"))})

    ranges = with_ranges(spark.createDataFrame([(path,)], "path string"), range_bytes)
    counts = ranges.mapInPandas(counted, "path string, start long, end long, quotes long, lines long, outside long, inside long")
    # One row per range of the file.
    order = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    quoted = F.coalesce(F.sum("quotes").over(order) % 2 == 1, F.lit(False))
    states = counts.withColumn("quoted", quoted).withColumn("opened", F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside")))
    states = states.select(
        "path", "start", "end", "quoted",
        # The header is record 0 and stands before all that follow a line break.
        F.coalesce(F.sum("opened").over(order) + 1, F.lit(0)).alias("records"), F.coalesce(F.sum("lines").over(order), F.lit(0)).alias("before"),
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for file, start, end, open_, records, before in b.itertuples(index=False):
                rows, size = [], 0
                for k, (offset, line, record) in enumerate(range_records(file, start, end, open_)):
                    rows.append((records + k, offset, before + line + 1, record))
                    size += len(record)
                    if size >= PIECE_BYTES:
                        yield pd.DataFrame(rows, columns=["record_no", "byte_offset", "line_no", "record"])
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=["record_no", "byte_offset", "line_no", "record"])

    tasks = ranges.rdd.getNumPartitions()
    records = states.repartition(tasks).mapInPandas(cut, "record_no long, byte_offset long, line_no long, record binary").where("record_no > 0")
    names = spark.range(1).select(F.transform(csvtext.split_fields(F.lit(header[2].decode("utf-8-sig")), sep), lambda n: F.lower(F.trim(n)))).first()[0]
    fields = F.inline(F.array(F.struct(csvtext.split_fields(F.col("record").cast("string"), sep).alias("fields"))))
    records = records.select("record_no", "byte_offset", "line_no", fields)
    return records.select(
        "record_no", "byte_offset", "line_no", F.size("fields").alias("field_count"), *[F.get("fields", F.lit(k)).alias(n) for k, n in enumerate(names) if n]
    )
