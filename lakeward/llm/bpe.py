"""Byte-pair encoding and decoding with a public word-level vocabulary.

A word starts as single bytes. As long as some neighbouring pair is in the
merge list, the leftmost pair of the lowest rank is merged. A segment tree
over the ranks of neighbouring pairs holds that pair at its root: a merge
changes three pairs, each in logarithmic time, so even a word of a million
letters is encoded quickly.

The vocabulary is read on the driver, whatever file system the corpus uses,
and sent to the executors. Texts are normalised, split and merged exactly as
the vocabulary file prescribes.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from lakeward.session import read_table

VOCABULARY = "word_bpe_49k.json"
#: Memory for remembered words in one Python worker, and what a word takes beside its letters.
REMEMBERED_BYTES = 160 << 20
WORD_BYTES = 350
#: Text encoded before its rows are handed on.
OUTPUT_BYTES = 2 << 20


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


#: Place in a word below this many bits, rank of a pair above them.
PLACE_BITS = 40
NEVER = 1 << 80


class WordTokenizer:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        end: str = model["end_of_word_suffix"] or ""
        letters = byte_letters()
        # A byte that the vocabulary lacks is never merged and gives no token.
        self.inner = [self.ids.get(c, -1) for c in letters]
        self.last = [self.ids.get(c + end, -1) for c in letters]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {self.ids[a] << 32 | self.ids[b]: k << PLACE_BITS for k, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.names = {i: (str(i), t) for i, t in self.tokens.items()}
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def merge(self, word: str) -> list[int]:
        """Token ids of one word.

        ``low`` is the segment tree: leaf ``half + i`` holds rank and place of
        the pair that starts at part i, each inner node the smaller of its two
        children, so the root is the leftmost pair of the lowest rank.
        """
        data = word.encode("utf-8")
        parts = [self.inner[b] for b in data]
        parts[-1] = self.last[data[-1]]
        n, rank = len(parts), self.ranks.get
        if n == 1:
            return [p for p in parts if p >= 0]
        half = 1 << (n - 2).bit_length()
        low = [NEVER] * half + [rank(a << 32 | b, NEVER) + i for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        low += [NEVER] * (2 * half - len(low))
        for i in range(half - 1, 0, -1):
            a, b = low[2 * i], low[2 * i + 1]
            low[i] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (best := low[1]) < NEVER:
            i = best & (1 << PLACE_BITS) - 1
            j = after[i]
            parts[i] = own = self.merged[best >> PLACE_BITS]
            parts[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                changed = [(j, NEVER), (i, rank(own << 32 | parts[k], NEVER) + i)]
            else:
                changed = [(i, NEVER)]
            if (h := before[i]) >= 0:
                changed.append((h, rank(parts[h] << 32 | own, NEVER) + h))
            for at, value in changed:
                at += half
                low[at] = value
                while at > 1:
                    other = low[at ^ 1]
                    if other < value:
                        value = other
                    at >>= 1
                    if low[at] == value:
                        break
                    low[at] = value
        return [p for p in parts if p >= 0]

    def words(self, text: str) -> list[str]:
        """Normalised words in order; special strings of the vocabulary come whole."""
        if any(s in text for s in self.special):
            pieces = self.cut.split(text)
            return [w for k, piece in enumerate(pieces) for w in ([piece] if k % 2 else self.plain_words(piece))]
        return self.plain_words(text)

    def plain_words(self, text: str) -> list[str]:
        # Lower-casing goes letter by letter, without a special final sigma.
        return self.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode_word(self, word: str) -> list[int]:
        if word in self.special:
            return [self.special[word]]
        return self.merge(word)

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; none for a null or empty text."""
        return [i for w in self.words(text or "") for i in self.encode_word(w)]

    def decode(self, ids: list[int]) -> str:
        """The tokens behind ``ids`` with a space between; word ends stay marked, as the vocabulary names no decoder."""
        return " ".join(self.tokens[i] for i in ids if i in self.tokens)


@lru_cache(1)
def load(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


class _Remembered(dict):
    """Ids and decoded text of each word, as text, for one worker."""

    def __init__(self, tokenizer: WordTokenizer):
        self.tokenizer = tokenizer
        self.size = 0

    def __missing__(self, word: str) -> tuple[str, str, int]:
        ids = self.tokenizer.encode_word(word)
        numbers, tokens = zip(*[self.tokenizer.names[i] for i in ids]) if ids else ((), ())
        out = (" ".join(numbers), " ".join(tokens), len(ids))
        size = WORD_BYTES + len(word) + len(out[0]) + len(out[1])
        if self.size + size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        # A word that would fill the memory by itself is encoded anew each time.
        if size <= REMEMBERED_BYTES // 16:
            self[word] = out
            self.size += size
        return out


def with_tokens(documents: DataFrame, vocabulary: str, ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again: (doc_id, n_tokens, ids_sha256, decoded_sha256, ids).

    ``vocabulary`` is the content of a vocabulary file. ``ids`` (array of int)
    is left out when not wanted. Null texts count as empty and give no tokens.
    One pass, no shuffle; memory per worker is bounded by the longest text,
    ``REMEMBERED_BYTES`` and ``OUTPUT_BYTES``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Remembered(WordTokenizer(vocabulary))
        for b in batches:
            size, start = 0, 0
            for k, length in enumerate(pc.binary_length(b.column("text")).to_pylist()):
                size += length or 0
                if size >= OUTPUT_BYTES:
                    yield encoded(b.slice(start, k + 1 - start), known)
                    size, start = 0, k + 1
            yield encoded(b.slice(start), known)

    def encoded(b: pa.RecordBatch, known: _Remembered) -> pa.RecordBatch:
        counts, coded, decoded, lists = [], [], [], []
        for text in b.column("text"):
            got = [x for w in known.tokenizer.words(text.as_py() or "") if (x := known[w])[2]]
            words_ids, words_text, sizes = zip(*got) if got else ((), (), ())
            numbers = " ".join(words_ids)
            counts.append(sum(sizes))
            coded.append(hashlib.sha256(numbers.encode()).hexdigest())
            decoded.append(hashlib.sha256(" ".join(words_text).encode("utf-8")).hexdigest())
            if ids:
                lists.append(np.fromstring(numbers, np.int32, sep=" "))
        columns = [b.column("doc_id"), pa.array(counts, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())]
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        if ids:
            ends = np.cumsum([0, *counts]).astype(np.int32)
            joined = np.concatenate([np.zeros(0, np.int32), *lists])
            columns, names = [*columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(joined))], [*names, "ids"]
        return pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * ids
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return with_tokens(read_table(spark, tables_dir, "documents"), load(os.path.join(folder, VOCABULARY)), ids=False)
