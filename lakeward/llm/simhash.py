"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

A fingerprint bit is set when more than half of the hashes of a document's
shingles have it set, so similar texts differ in few bits. Fingerprints at
most ``RADIUS`` bits apart agree on at least two of four 16-bit blocks, so
each is filed under the six pairs of its blocks and compared only there.

Comparison is bit-sliced: plane k of a block of fingerprints holds bit k of
all of them. One exclusive or per plane finds a differing bit in 64
fingerprints at once, carry-save counters add it to all their distances, and
a comparison ends as soon as every distance has passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.components import linked_components
from lakeward.session import read_table, shared_dir

SHINGLE = 3
SEED = 42
#: The block pairs and the counters below are made for a radius of two bits.
RADIUS = 2
BLOCKS = 4
#: Fingerprints compared at once; larger groups are linked through shared neighbours instead.
COMPARED = 4096
PACKED = 512
BATCH_SHINGLES = 1 << 16


def fingerprint(text: str | None) -> int:
    """SimHash of a text's shingles, repeats included; 0 without words.

    Only the letters A to Z are lower-cased. A text shorter than a shingle is
    one shingle as it is.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(SHINGLE))) if len(words) >= SHINGLE else iter([words])
    n, counts = 0, np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    while len(h := np.fromiter((digest(b" ".join(s), SEED) for s in islice(shingles, BATCH_SHINGLES)), ">u8")):
        n += len(h)
        counts += np.unpackbits(h.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes())


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, simhash) for every document; the 64 bits are held in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py()) for t in b.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "simhash"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, simhash long")


def close_pairs(prints: np.ndarray) -> np.ndarray:
    """Matrix of which fingerprints lie within ``RADIUS`` bits of each other."""
    n = len(prints)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(n, 8), axis=1).astype(bool)
    planes = np.ascontiguousarray(np.packbits(np.pad(bits, ((0, -n % 64), (0, 0))).T, axis=1)).view(np.uint64)
    full, width = np.uint64(2**64 - 1), PACKED // 64
    close = np.zeros((n, planes.shape[1]), np.uint64)
    for at in range(0, n, PACKED):
        own = bits[at : at + PACKED]
        masks = np.where(own.T, full, np.uint64(0))[:, :, None]
        for left in range(0, planes.shape[1], width):
            block = planes[:, left : left + width]
            # A fingerprint's distance from itself, and from the padding, must not keep a block going.
            columns = np.arange(64 * left, 64 * (left + block.shape[1]))
            idle = (columns == np.arange(at, at + len(own))[:, None]) | (columns >= n)
            idle = np.packbits(idle, axis=1).view(np.uint64)
            over, ones, twos = idle.copy(), np.zeros_like(idle), np.zeros_like(idle)
            for k in range(64):
                differ = block[k] ^ masks[k]
                over |= differ & twos
                twos |= differ & ones
                ones ^= differ
                ones &= ~twos
                # Counts of three or more are final; give the block up once nobody is within reach.
                if k % 8 == 7 and (over == full).all():
                    break
            close[at : at + PACKED, left : left + width] = ~over | idle
    return np.unpackbits(close.view(np.uint8), axis=1)[:, :n].astype(bool)


def star_links(close: np.ndarray) -> list[tuple[int, int]]:
    """Links (member, first member) that hold each component of a block together."""
    free, out = np.ones(len(close), bool), []
    for first in range(len(close)):
        if free[first]:
            free[first], reached = False, [first]
            while reached:
                near = np.flatnonzero(close[reached.pop()] & free)
                free[near] = False
                reached.extend(near.tolist())
                out.extend((i, first) for i in near.tolist())
    return out


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (src, dst) between ids whose fingerprints are within ``RADIUS`` bits, enough to connect each component.

    ``prints`` has one row (id, simhash) per distinct fingerprint.
    """
    pairs = list(combinations(range(BLOCKS), 2))

    def block(k: int):
        return F.shiftrightunsigned("simhash", 16 * k).bitwiseAND(0xFFFF)

    keys = F.array(*[F.lit(t << 32).cast("long") + F.shiftleft(block(a), 16) + block(b) for t, (a, b) in enumerate(pairs)])
    filed = prints.select(F.explode(keys).alias("key"), "id", "simhash")
    filed = filed.repartition("key").sortWithinPartitions("key", "simhash")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links as (group, id): equal groups are linked. The rows of a key come one after another."""
        ids, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]

        def out(group: np.ndarray, member: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(group.view(np.int64)), pa.array(member)], ["group", "id"])

        def linked() -> Iterator[pa.RecordBatch]:
            i, v = np.concatenate(ids), np.concatenate(values)
            ids[:], values[:] = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            if len(i) > 1 and (links := np.array(star_links(close_pairs(v)))).size:
                # A group is named by a fingerprint that belongs to it.
                yield out(np.repeat(v[links[:, 1]], 2), i[links].ravel())

        def neighbours(i: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
            # Two fingerprints within two bits share one that is at most one bit from both.
            flips = np.concatenate([[0], np.uint64(1) << np.arange(64, dtype=np.uint64)]).astype(np.uint64)
            return out((v[:, None] ^ flips).ravel(), np.repeat(i, 65))

        open_key, dense = None, False
        for b in batches:
            key, i, v = b.column("key").to_numpy(), b.column("id").to_numpy(), b.column("simhash").to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(key)) + 1
            for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(key)]):
                if first == last:
                    continue
                if key[first] != open_key:
                    # Small groups share a block; links found across them are as real.
                    if dense or sum(map(len, ids)) >= PACKED:
                        yield from linked()
                    open_key, dense = key[first], False
                for at in range(first, last, COMPARED // 2):
                    part = slice(at, min(last, at + COMPARED // 2))
                    if not dense and sum(map(len, ids)) + part.stop - at > COMPARED:
                        yield neighbours(np.concatenate(ids), np.concatenate(values))
                        yield from linked()
                        dense = True
                    if dense:
                        yield neighbours(i[part], v[part])
                    else:
                        ids.append(i[part])
                        values.append(v[part])
        yield from linked()

    groups = filed.mapInArrow(compare, "group long, id long").distinct().checkpoint()
    first = groups.groupBy("group").agg(F.min("id").alias("dst"))
    return groups.join(first, "group").where("id != dst").select(F.col("id").alias("src"), "dst").distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Every document with its fingerprint and component: (doc_id, simhash, component_id).

    ``component_id`` is the smallest doc_id reachable over fingerprints at
    most two bits apart, the document itself included. Null and empty texts
    have fingerprint 0, which links like any other. Other columns are left out.
    """
    shared_dir(documents.sparkSession)
    prints = with_fingerprints(documents).checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("id")).checkpoint()
    linked = linked_components(link_fingerprints(distinct))
    reach = distinct.join(linked.withColumnRenamed("node", "id"), "id", "left").select("simhash", F.coalesce("label", "id").alias("component_id"))
    return prints.join(reach, "simhash").select("doc_id", "simhash", "component_id")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint as 16 hex digits and component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
