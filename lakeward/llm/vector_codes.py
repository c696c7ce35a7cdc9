"""Vectors compressed to one byte per part, with codebooks fitted by exact rounds.

Each vector is cut into parts, and each part is replaced by the nearest entry
of its own codebook. A round assigns all parts and moves every entry to the
mean of its parts.

Most entries need not be compared again. For each part and each group of
``GROUP`` entries, a lower bound remembers how far the nearest entry of the
group was, except the assigned one, and in which round that was measured. All
earlier codebooks are kept, so the bound shrinks by how far an entry really is
from where it was in that round (the norm of the summed moves), not by the sum
of all its moves in between. Only groups whose bound does not exceed the exact
distance to the assigned entry are scanned again, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.joins import checked_broadcast
from lakeward.session import new_work_path, read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Entries that share one bound.
GROUP = 32
#: Distances are sums of products of whole numbers; up to this size float64 holds them exactly in parts of up to 128 components.
LARGEST = 1 << 22
#: Bounds are lowered by this share, far above the rounding errors of a square root.
SLACK = 1e-6
#: Groups by label up to this number are broadcast.
BROADCAST_LABELS = 100_000


def nearest(
    x: np.ndarray, history: list[np.ndarray], code: np.ndarray, bound: np.ndarray, stamp: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of the newest codebook for each row of ``x``, its squared distance, and the distances computed.

    ``history`` holds one part's codebooks, oldest first. ``code`` is the last
    assignment, ``bound`` (rows x groups) and ``stamp`` (the round of each
    bound) are updated in place. Ties go to the lower index.
    """
    book, now = history[-1], len(history) - 1
    moved = np.stack([np.sqrt(((book - old) ** 2).sum(1)) for old in history])
    own = ((x - book[code]) ** 2).sum(1)
    best, winner, work = own.copy(), code.astype(np.int64), len(x)
    squares, sizes = (x * x).sum(1), (book * book).sum(1)
    scanned = []
    for g, at in enumerate(range(0, len(book), GROUP)):
        limit = bound[:, g] - moved[:, at : at + GROUP].max(1)[stamp[:, g]]
        rows = np.flatnonzero(limit * (1 - SLACK) <= np.sqrt(best))
        # The old entry, if it lies in an unscanned group and loses, is again one of the group's others.
        limit = np.minimum(limit, np.sqrt(own))
        part = book[at : at + GROUP]
        away = squares[rows, None] - 2 * (x[rows] @ part.T) + sizes[at : at + GROUP]
        work += away.size
        place = away.argmin(1)
        least = away[np.arange(len(rows)), place]
        away[np.arange(len(rows)), place] = np.inf
        scanned.append((rows, place + at, least, away.min(1), limit))
        closer = (least < best[rows]) | ((least == best[rows]) & (place + at < winner[rows]))
        best[rows[closer]], winner[rows[closer]] = least[closer], place[closer] + at
    lost = winner != code
    for g, (rows, place, least, second, limit) in enumerate(scanned):
        left = lost & (code // GROUP == g)
        bound[left, g], stamp[left, g] = np.maximum(limit[left], 0) * (1 - SLACK), now
        bound[rows, g] = np.sqrt(np.where(winner[rows] == place, second, least)) * (1 - SLACK)
        stamp[rows, g] = now
    return winner, best, work


def whole_parts(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector): components as whole numbers ``floor(SCALE * x)``, packed as int32.

    Vectors that are null or empty, or hold a null or non-finite component, are
    dropped. Components beyond 4096 raise an error, as their distances would
    not be exact.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.values.slice(lists.offsets[0].as_py(), int(sizes.sum()))
            values = flat.to_numpy(zero_copy_only=False).astype(np.float64)
            owner = np.repeat(np.arange(len(b)), sizes)
            broken = np.bincount(owner[~np.isfinite(values)], minlength=len(b))
            valid = np.array(lists.is_valid()) & (broken == 0) & (sizes > 0)
            whole = np.floor(np.where(np.isfinite(values), values, 0) * SCALE)
            if np.abs(whole[valid[owner]]).max(initial=0) > LARGEST:
                raise ValueError(f"a vector holds a component beyond {LARGEST // SCALE}")
            packed, ends = whole.astype("<i4").tobytes(), sizes.cumsum() * 4
            keep = np.flatnonzero(valid)
            rows = b.take(pa.array(keep))
            cut = pa.array([packed[ends[k] - 4 * sizes[k] : ends[k]] for k in keep.tolist()], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), cut], ["vec_id", "label", "vector"])

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(pack, f"vec_id long, label {kind}, vector binary")


def _rows(column: pa.Array, kind: str) -> np.ndarray:
    """Equally long binary values as the rows of one array, which may be changed."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).copy()


def assigned(state: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """One more assignment of every vector: the same columns with new ``codes``, ``error``, ``bounds`` and ``stamps``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            x = _rows(b.column("vector"), "<i4").astype(np.float64).reshape(len(b), PARTS, -1)
            groups = -(-books[0].shape[1] // GROUP)
            if b.column("codes").null_count:
                codes = np.zeros((len(b), PARTS), np.uint8)
                bounds, stamps = np.zeros((len(b), PARTS * groups), np.float32), np.zeros((len(b), PARTS * groups), np.uint8)
            else:
                codes, bounds, stamps = (_rows(b.column(c), kind) for c, kind in (("codes", "u1"), ("bounds", "<f4"), ("stamps", "u1")))
            error = np.zeros(len(b))
            for p in range(PARTS):
                own = slice(p * groups, (p + 1) * groups)
                codes[:, p], away, _ = nearest(x[:, p], [k[p] for k in books], codes[:, p], bounds[:, own], stamps[:, own])
                error += away
            made = [pa.array([r.tobytes() for r in a], pa.binary()) for a in (codes, bounds, stamps)]
            columns = [*(b.column(c) for c in ("vec_id", "label", "vector")), *made, pa.array(error.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector", "codes", "bounds", "stamps", "error"])

    return state.mapInArrow(run, state.schema)


def entry_sums(state: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """The next codebook as a function of the last: each used entry becomes the floor of its parts' mean."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if len(b):
                x = _rows(b.column("vector"), "<i4").astype(np.int64).reshape(len(b) * PARTS, -1)
                slots = (_rows(b.column("codes"), "u1") + np.arange(PARTS) * ENTRIES).ravel()
                if total is None:
                    total = np.zeros((PARTS * ENTRIES, 1 + x.shape[1]), np.int64)
                np.add.at(total, slots, np.column_stack([np.ones(len(x), np.int64), x]))
        if total is not None:
            used = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["slot", "sums"])

    sums = state.select("vector", "codes").mapInArrow(add, "slot int, sums array<long>")

    def moved(book: np.ndarray) -> np.ndarray:
        each = [F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(1 + book.shape[2])]
        # One row per codebook entry.
        new = book.copy()
        for slot, n, *parts in sums.groupBy("slot").agg(*each).collect():
            new[slot // ENTRIES, slot % ENTRIES] = [s // n for s in parts]
        return new

    return moved


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes and errors of all vectors, and the codebooks (parts x entries x components).

    ``vectors`` has vec_id, label and vector (array of numbers). The result has
    vec_id, label, codes (one byte per part) and error (squared distances
    summed over the parts). The codebooks start as the parts of the first
    ``ENTRIES`` vectors by id, or of all if there are fewer; an entry without
    parts stays where it is. Repeated ids are separate vectors; a null id comes
    last. All vectors must have the length of the first one, a multiple of
    ``PARTS``; others are dropped. An empty table gives an empty result.

    Vectors stay on the executors. Each round sends the codebooks out and one
    row per used entry and task back.
    """
    spark = vectors.sparkSession
    whole = whole_parts(vectors)
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    size = len(first[0]["vector"]) if first else 4 * PARTS
    if size % (4 * PARTS):
        raise ValueError(f"vectors of {size // 4} components cannot be cut into {PARTS} equal parts")
    start = np.array([np.frombuffer(r["vector"], "<i4") for r in first if len(r["vector"]) == size], np.float64).reshape(-1, PARTS, size // 4 // PARTS)
    books = [start.transpose(1, 0, 2)]
    none = F.lit(None)
    state = whole.where(F.length("vector") == size).select(
        "*", *[none.cast("binary").alias(c) for c in ("codes", "bounds", "stamps")], none.cast("long").alias("error")
    )
    held = None
    for _ in range(ROUNDS if first else 0):
        # Kept until the next round is done; a lost part is computed again from the table and the codebooks so far.
        state = assigned(state, list(books)).persist(StorageLevel.MEMORY_AND_DISK)
        books.append(entry_sums(state)(books[-1]))
        if held is not None:
            held.unpersist()
        held = state
    path = new_work_path(spark, "vector-codes")
    assigned(state, books).select("vec_id", "label", "codes", "error").write.parquet(path)
    if held is not None:
        held.unpersist()
    return spark.read.parquet(path), books[-1]


def code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    coded, books = compress(read_table(spark, tables_dir, "embeddings").withColumnRenamed("embedding", "vector"))
    digest = hashlib.sha256(",".join(str(int(v)) for v in books.ravel()).encode()).hexdigest()
    per_label, _ = checked_broadcast(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), BROADCAST_LABELS)
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
