"""Removal of passages that an earlier document already holds, byte by byte.

Every byte covered by a string of ``LENGTH`` bytes that also starts in a
document with a smaller id goes; the first copy stays. The test for one
position is its longest previous factor: in suffix order, the nearest
neighbours on either side with a smaller document id share the longest match
with any earlier document.

One suffix order of the whole corpus would have to move every suffix. Equal
strings of ``LENGTH`` bytes have equal content, so each string picks an
anchor inside itself by content alone (a mod-minimizer), and neighbouring
strings nearly always agree on it. A segment is a run of neighbouring strings
with one anchor. What is shuffled is one short record per segment:

1. Segments are grouped by anchor. Copies of a whole segment have all their
   suffixes in common, so the first copy settles the later ones.
2. Only segments that share an anchor but differ elsewhere are cut out of
   their texts, put in suffix order and judged by longest previous factors.
   Where one anchor has very many, their strings are spread over all groups by
   content, so that equal strings still meet.
3. The spans found are merged per document and cut from the text.

Records travel packed as arrays, one row per block of records. Copies are
settled among the texts of one block before the shuffle, so a passage that
stands in a third of all documents reaches its group once per block.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import read_table, shared_dir

LENGTH = 50
ANCHOR = 28
#: Anchor positions in one string, and the length of the grams that choose among them.
PLACES = LENGTH - ANCHOR + 1
GRAM = 5
#: Text handled at once, and text whose records are packed together.
PIECE_BYTES = 1 << 20
BLOCK_BYTES = 24 << 20
#: Text per group of the shuffles.
GROUP_BYTES = 16 << 20
#: Differing segments of one anchor that are put in suffix order together; the strings of more are spread.
TOGETHER = 4096

#: One segment: part of the anchor's hash, hash of the whole segment, document, first byte, bytes.
SEGMENT = np.dtype([("anchor", "<u4"), ("content", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("size", "u1")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("size", "<i8")])


def pack(records: np.ndarray) -> bytes:
    """Records as bytes, equal places of all records together, which compresses well."""
    return records.view(np.uint8).reshape(len(records), records.dtype.itemsize).T.tobytes()


def unpack(blocks: list[bytes], kind: np.dtype) -> np.ndarray:
    parts = [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel() for b in blocks if b]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def mix(words: np.ndarray) -> np.ndarray:
    """64-bit hash of each row of 64-bit words."""
    h = np.full(len(words), 0x9E3779B97F4A7C15, np.uint64)
    for k in range(words.shape[1]):
        h = (h ^ words[:, k]) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(31)
    return h


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``width`` bytes from ``starts``, zero from ``sizes`` on, as 64-bit words."""
    offsets = np.arange(width)
    rows = data[np.minimum(starts[:, None] + offsets, len(data) - 1)]
    rows *= offsets < sizes[:, None]
    return rows.view(np.uint64)


def segments(texts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Segments of some pieces of text, given as (document, offset, bytes), and their anchors' full hashes."""
    texts = [t for t in texts if len(t[2]) >= LENGTH]
    if not texts:
        return np.zeros(0, SEGMENT), np.zeros(0, np.uint64)
    data = np.frombuffer(b"".join(t[2] for t in texts), np.uint8)
    lengths = np.array([len(t[2]) for t in texts])
    ends = lengths.cumsum()
    n = len(data) - LENGTH + 1
    gram = np.zeros(len(data) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        gram = (gram << np.uint64(8)) | data[k : k + len(gram)]
    # Hash above position: the smallest value is the leftmost gram of the smallest hash.
    low = ((gram * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    reach = 1
    while reach * 2 <= LENGTH - GRAM + 1:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    low = np.minimum(low[:n], low[LENGTH - GRAM + 1 - reach :][:n])
    at = np.arange(n)
    anchor = at + ((low & np.uint64(0xFFFFFFFF)).astype(np.int64) - at) % PLACES
    over = (ends[:-1, None] - np.arange(1, LENGTH)).ravel()
    anchor[over[over < n]] = -1
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.append(first[1:], n) - 1
    valid = anchor[first] >= 0
    first, last = first[valid], last[valid]
    out = np.zeros(len(first), SEGMENT)
    size = last - first + LENGTH
    hashes = mix(gather(data, anchor[first], np.full(len(first), ANCHOR), 32))
    out["anchor"] = hashes & np.uint64(0xFFFFFFFF)
    out["content"] = mix(np.column_stack([gather(data, first, size, 72), size.astype(np.uint64)]))
    owner = np.searchsorted(ends, first, "right")
    out["doc"] = np.array([t[0] for t in texts])[owner]
    out["start"] = first - (ends - lengths)[owner] + np.array([t[1] for t in texts])[owner]
    out["size"] = size
    return out, hashes


def settle(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments in the order of (anchor, content, document), which of them repeat an earlier document's, and group starts."""
    order = np.lexsort((found["doc"], found["content"], found["anchor"]))
    found = found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found["content"][1:] != found["content"][:-1]) | (found["anchor"][1:] != found["anchor"][:-1])
    first = np.flatnonzero(new)
    earliest = np.repeat(found["doc"][first], np.diff(np.append(first, len(found))))
    return found, found["doc"] > earliest, order


def spans(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Spans merged where they touch or overlap, by document and start."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order].astype(np.int64), starts[order].astype(np.int64)
    ends = starts + sizes[order]
    out = np.zeros(0, SPAN)
    if len(docs):
        # One running maximum for all documents: each begins beyond everything before it.
        place = np.cumsum(np.concatenate([[0], docs[1:] != docs[:-1]])) * (int(ends.max()) + 1)
        reach = np.maximum.accumulate(ends + place)
        new = np.concatenate([[True], (starts + place)[1:] > reach[:-1]])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(docs)) - 1
        out = np.zeros(len(first), SPAN)
        out["doc"], out["start"] = docs[first], starts[first]
        out["size"] = (reach - place)[last] - starts[first]
    return out


def longest_previous(docs: list[int], common: list[int]) -> list[int]:
    """Longest match of each suffix with any suffix of a smaller document.

    ``docs`` are the suffixes' documents in suffix order, ``common[i]`` the
    common prefix of suffixes i - 1 and i. The stack holds the previous
    smaller documents; a second pass from the end holds the next smaller ones.
    """
    best = [0] * len(docs)
    for order, shift in ((range(len(docs)), 0), (range(len(docs) - 1, -1, -1), 1)):
        stack: list[tuple[int, int]] = []
        for i in order:
            doc = docs[i]
            match = common[i + shift] if 0 < i + shift < len(docs) else 0
            while stack and stack[-1][0] >= doc:
                match = min(match, stack.pop()[1])
            # With an empty stack nothing smaller lies on this side.
            if stack and match > best[i]:
                best[i] = match
            stack.append((doc, match))
    return best


def strings(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of ``LENGTH`` bytes in pieces of text, given as (document, offset, bytes): documents, offsets, bytes."""
    data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
    lengths = np.array([len(p[2]) for p in pieces])
    counts = lengths - LENGTH + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    inner = np.arange(len(owner)) - np.repeat(counts.cumsum() - counts, counts)
    at = (lengths.cumsum() - lengths)[owner] + inner
    heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at])
    return np.array([p[0] for p in pieces])[owner], np.array([p[1] for p in pieces])[owner] + inner, heads


def judge(pieces: list[tuple[int, int, bytes]]) -> np.ndarray:
    """Spans of pieces of text, given as (document, offset, bytes), that an earlier document's piece also holds."""
    if not pieces:
        return np.zeros(0, SPAN)
    # Suffixes ordered by their first LENGTH bytes; longer matches make no difference.
    docs, starts, heads = strings(pieces)
    order = np.argsort(heads.view(f"S{LENGTH}").ravel(), kind="stable")
    heads = heads[order]
    differs = heads[1:] != heads[:-1]
    common = np.where(differs.any(1), differs.argmax(1), LENGTH)
    docs, starts = docs[order], starts[order]
    found = np.array(longest_previous(docs.tolist(), [0, *common.tolist()])) >= LENGTH
    return spans(docs[found], starts[found], np.full(found.sum(), LENGTH))


def _split(values: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of each group, given the group of every row."""
    order = np.argsort(values, kind="stable")
    ends = np.searchsorted(values[order], np.arange(groups + 1))
    for g in np.flatnonzero(np.diff(ends)):
        yield int(g), order[ends[g] : ends[g + 1]]


def _doc_group(docs: np.ndarray, groups: int) -> np.ndarray:
    each, place = np.unique(docs, return_inverse=True)
    return np.array([zlib.crc32(str(d).encode()) % groups for d in each.tolist()], np.int64)[place]


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = {"part": pa.int32(), "spans": pa.binary(), "wanted": pa.binary(), "segments": pa.binary(), "texts": pa.binary()}
    return pa.table({c: pa.array([r[k] for r in rows], kinds[c]) for k, c in enumerate(names)})


def _texts(table: pa.Table) -> Iterator[tuple[int, bytes]]:
    for ids, texts in zip(table.column("doc_id").chunks, table.column("text").chunks):
        yield from zip(ids.to_pylist(), (t.as_py() for t in texts))


def repeated_spans(texts: DataFrame, groups: int) -> DataFrame:
    """Packed ``SPAN`` records of everything to remove: (part, spans), ``part`` being the group of the document.

    ``texts`` has doc_id, text (binary, not null) and part.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes, pieces, piece_bytes = [], 0, [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            found = np.concatenate([h[0] for h in held])
            part = np.concatenate([h[1] for h in held])
            found, repeats, order = settle(found)
            done = spans(found["doc"][repeats], found["start"][repeats], found["size"][repeats].astype(np.int64))
            left, part = found[~repeats], part[order][~repeats]
            rows = [(g, pack(left[k]), None) for g, k in _split(part, groups)]
            rows += [(g, None, pack(done[k])) for g, k in _split(_doc_group(done["doc"], groups), groups)]
            yield from _table(rows, ["part", "segments", "spans"]).to_batches()

        def take() -> None:
            found, hashes = segments(pieces)
            held.append((found, ((hashes >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)))

        for b in batches:
            for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                text = text.as_py()
                # Long texts are cut with an overlap, so that no string is lost.
                for at in range(0, max(1, len(text) - LENGTH + 1), PIECE_BYTES):
                    pieces.append((doc, at, text[at : at + PIECE_BYTES + LENGTH - 1]))
                    piece_bytes += len(pieces[-1][2])
                    if piece_bytes >= PIECE_BYTES:
                        take()
                        held_bytes, pieces, piece_bytes = held_bytes + piece_bytes, [], 0
                    if held_bytes >= BLOCK_BYTES:
                        yield from flush()
                        held, held_bytes = [], 0
        take()
        yield from flush()

    def compare(table: pa.Table) -> pa.Table:
        group = table.column("part")[0].as_py()
        found, repeats, _ = settle(unpack(table.column("segments").drop_null().to_pylist(), SEGMENT))
        ready = [b for b in table.column("spans").drop_null().to_pylist()]
        done = spans(found["doc"][repeats], found["start"][repeats], found["size"][repeats].astype(np.int64))
        left = found[~repeats]
        # Anchors that more than one document still holds: their segments differ and need their texts.
        new = np.concatenate([[True], left["anchor"][1:] != left["anchor"][:-1]])[: len(left)]
        first = np.flatnonzero(new)
        if len(first):
            mixed = np.maximum.reduceat(left["doc"], first) != np.minimum.reduceat(left["doc"], first)
            left = left[np.repeat(mixed, np.diff(np.append(first, len(left))))]
        rows = [(group, b, None) for b in ready]
        rows += [(g, pack(done[k]), None) for g, k in _split(_doc_group(done["doc"], groups), groups)]
        # The unused content field carries the anchor's group to the next step, or ``groups`` if its strings are to be spread.
        _, place, sizes = np.unique(left["anchor"], return_inverse=True, return_counts=True)
        left["content"] = np.where(sizes[place] > TOGETHER, groups, group)
        rows += [(g, None, pack(left[k])) for g, k in _split(_doc_group(left["doc"], groups), groups)]
        return _table(rows, ["part", "spans", "wanted"])

    def cut_out(table: pa.Table, wanted: pa.Table) -> pa.Table:
        asked = unpack(wanted.column("wanted").to_pylist(), SEGMENT)
        rows = []
        if len(asked):
            of = dict(_texts(table))

            def pieces(part: np.ndarray) -> list[tuple[int, int, bytes]]:
                return [(d, s, of[d][s : s + n]) for d, s, n in zip(part["doc"].tolist(), part["start"].tolist(), part["size"].tolist())]

            for g, k in _split(asked["content"].astype(np.int64), groups):
                rows.append((g, pack(asked[k]), b"".join(p[2] for p in pieces(asked[k])), None))
            spread = asked[asked["content"] == groups]
            if len(spread):
                docs, starts, heads = strings(pieces(spread))
                # The first document here settles the later ones, so a common string is sent once.
                each, place = np.unique(heads.view(f"S{LENGTH}").ravel(), return_inverse=True)
                earliest = np.full(len(each), np.iinfo(np.int64).max)
                np.minimum.at(earliest, place, docs)
                repeats = docs > earliest[place]
                done = spans(docs[repeats], starts[repeats], np.full(repeats.sum(), LENGTH))
                rows.append((wanted.column("part")[0].as_py(), None, None, pack(done)))
                sent, heads = np.zeros((~repeats).sum(), SEGMENT), heads[~repeats]
                sent["doc"], sent["start"], sent["size"] = docs[~repeats], starts[~repeats], LENGTH
                to = mix(np.pad(heads, ((0, 0), (0, -LENGTH % 8))).view(np.uint64)) >> np.uint64(32)
                rows += [(g, pack(sent[k]), heads[k].tobytes(), None) for g, k in _split((to % np.uint64(groups)).astype(np.int64), groups)]
        return _table(rows, ["part", "segments", "texts", "spans"])

    def order_suffixes(table: pa.Table) -> pa.Table:
        pieces = []
        ready = table.column("spans").drop_null().to_pylist()
        for head, joined in zip(table.column("segments").drop_null().to_pylist(), table.column("texts").drop_null().to_pylist()):
            at = 0
            for _, _, doc, start, size in unpack([head], SEGMENT).tolist():
                pieces.append((doc, start, joined[at : at + size]))
                at += size
        done = judge(pieces)
        rows = [(table.column("part")[0].as_py(), b) for b in ready]
        return _table(rows + [(g, pack(done[k])) for g, k in _split(_doc_group(done["doc"], groups), groups)], ["part", "spans"])

    packed = texts.select("doc_id", "text").mapInArrow(records, "part int, segments binary, spans binary")
    # Read twice below: once for the spans, once for the segments still wanted.
    compared = packed.groupBy("part").applyInArrow(compare, "part int, spans binary, wanted binary").checkpoint()
    wanted = compared.where(F.col("wanted").isNotNull()).select("part", "wanted")
    cut = texts.groupBy("part").cogroup(wanted.groupBy("part")).applyInArrow(cut_out, "part int, segments binary, texts binary, spans binary")
    judged = cut.groupBy("part").applyInArrow(order_suffixes, "part int, spans binary")
    return compared.where(F.col("spans").isNotNull()).select("part", "spans").unionByName(judged)


def remove_repeats(documents: DataFrame, keep: Sequence[str] = (), whole: bool = False) -> DataFrame:
    """Every document without the passages an earlier one holds: (doc_id, n_bytes, n_removed, n_spans, kept, *keep).

    ``doc_id`` must be unique and not null; smaller ids keep their text.
    ``kept`` is the remaining UTF-8 text as binary; a cut may fall inside a
    character, unless ``whole`` asks to remove such characters entirely. A null text counts as empty, and texts under ``LENGTH`` bytes
    are never cut. Of the other columns, those named in ``keep`` stay.
    """
    shared_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    total = documents.select(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(32, math.ceil(total / GROUP_BYTES))

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        gone = unpack(found.column("spans").to_pylist(), SPAN)
        gone = spans(gone["doc"], gone["start"], gone["size"])
        first = np.searchsorted(gone["doc"], table.column("doc_id").to_numpy(), "left").tolist()
        last = np.searchsorted(gone["doc"], table.column("doc_id").to_numpy(), "right").tolist()
        starts, sizes, out = gone["start"].tolist(), gone["size"].tolist(), []
        for (doc, text), a, b in zip(_texts(table), first, last):
            kept, at = [], 0
            for s, n in zip(starts[a:b], sizes[a:b]):
                end = s + n
                if whole:
                    # Bytes 10xxxxxx continue a character.
                    while s > at and text[s] & 0xC0 == 0x80:
                        s -= 1
                    while end < len(text) and text[end] & 0xC0 == 0x80:
                        end += 1
                kept.append(text[at:s])
                at = end
            left = b"".join([*kept, text[at:]]) if b > a else text
            out.append((doc, len(text), len(text) - len(left), b - a, left))
        kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
        made = {c: pa.array([r[k] for r in out], t) for k, (c, t) in enumerate(kinds.items())}
        return pa.table(made | {f"kept_{k}": table.column(f"keep_{k}") for k in range(len(keep))})

    doc_id = F.col("doc_id").cast("long")
    part = (F.crc32(doc_id.cast("string").cast("binary")) % groups).cast("int")
    texts = documents.select(doc_id.alias("doc_id"), text.alias("text"), part.alias("part"), *[F.col(c).alias(f"keep_{k}") for k, c in enumerate(keep)])
    found = repeated_spans(texts, groups)
    extra = [f"kept_{k} {documents.schema[c].dataType.simpleString()}" for k, c in enumerate(keep)]
    schema = ", ".join(["doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", *extra])
    done = texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(cut, schema)
    return done.withColumnsRenamed({f"kept_{k}": c for k, c in enumerate(keep)})


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document, with a digest of what remains."""
    out = remove_repeats(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
