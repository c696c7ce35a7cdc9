"""Document quality from histogram gradient-boosted trees over text statistics.

Every document is reduced to a fixed row of statistics. Boosting works on
their quantile bins: one weighted histogram per tree level gives the best
split of every node at once. Trees are complete and kept as flat arrays
(children of node i are 2i + 1 and 2i + 2), so a batch of documents walks
down one level of a tree with a single vectorised comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.labelled import SAMPLE_ROWS, fold, training_sample
from lakeward.session import read_table

FOLDS, HELD_OUT = 3, 1
STATISTICS = (
    "log_bytes", "log_words", "word_bytes", "upper", "lower", "digits", "spaces", "line_breaks", "sentence_marks",
    "other_marks", "non_ascii", "distinct_words", "upper_words", "marked_words", "log_lines", "repeated_lines",
    "ended_lines", "words_per_line", "most_common_word", "longest_word", "repeated_pairs",
)
#: Share of a text's bytes in each of these classes.
CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n\r", b".,;:?'\"-",
    b"!#$%&()*+/<=>@[\\]^_`{|}~", bytes(range(128, 256)),
)
_CLASS = np.zeros((256, len(CLASSES)))
for _k, _members in enumerate(CLASSES):
    _CLASS[list(_members), _k] = 1


def statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; all zero for a null or blank text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    share = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS / len(raw)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    return [
        np.log(len(raw)), np.log(n), (len(raw) - raw.count(b" ")) / n, *share, len(counts) / n,
        sum(map(bytes.isupper, counts)) / len(counts), sum(not w[-1:].isalnum() and w[-1] < 128 for w in counts) / len(counts),
        np.log(len(lines)), 1 - len(set(lines)) / len(lines), sum(x.rstrip()[-1:] in b".!?" for x in lines) / len(lines),
        n / len(lines), max(counts.values()) / n, max(map(len, counts)), 1 - len(set(zip(words, words[1:]))) / max(1, n - 1),
    ]


@dataclass
class Forest:
    base: float
    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # go right when the statistic exceeds it
    leaf: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        margin, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            margin += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 2.0) -> Forest:
    """Boost ``trees`` complete trees on logistic loss.

    Without rows, or with one class only, the forest is the smoothed base rate.
    """
    inner, width = 2**depth - 1, x.shape[1]
    p = (y.sum() + 0.5) / (len(y) + 1)
    out = Forest(float(np.log(p / (1 - p))), np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if len(np.unique(y)) < 2:
        return out
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins)[1:-1])) for k in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, k], "left") for k, e in enumerate(edges)], 1)
    # Limits past a statistic's last edge never split.
    limits = np.full((width, bins), np.inf)
    for k, e in enumerate(edges):
        limits[k, : len(e)] = e
    cell = binned + np.arange(width) * bins
    margin = np.full(len(y), out.base)
    grown = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * bins + cell).ravel()
            left_g, left_h = (
                np.bincount(at, np.repeat(v, width), n * width * bins).reshape(n, width, bins).cumsum(2) for v in (g, h)
            )
            all_g, all_h = left_g[:, :1, -1:], left_h[:, :1, -1:]
            gain = left_g**2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge) - all_g**2 / (all_h + ridge)
            gain[:, ~np.isfinite(limits)] = 0
            best = gain.reshape(n, -1).argmax(1)
            useful = gain.reshape(n, -1).max(1) > 1e-6
            feature[first : first + n] = np.where(useful, best // bins, 0)
            limit[first : first + n] = np.where(useful, limits.ravel()[best], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > limit[node])
        spot = node - inner
        leaf = -rate * np.bincount(spot, g, inner + 1) / (np.bincount(spot, h, inner + 1) + ridge)
        margin += leaf[spot]
        grown.append((feature, limit, leaf))
    out.feature, out.limit, out.leaf = (np.stack(v) for v in zip(*grown))
    return out


def train(documents: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> Forest:
    """Fit on at most ``max_rows`` labelled texts outside the held-out fold."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "x": [np.array(statistics(t)).tobytes() for t in b["text"]]})

    sample = training_sample(documents, labels, "quality", FOLDS, HELD_OUT, max_rows)
    got = sample.mapInPandas(measure, "label int, x binary").toPandas().sort_values(["label", "x"], ignore_index=True)
    x = np.frombuffer(b"".join(got["x"]), np.float64).reshape(-1, len(STATISTICS))
    return fit(x, got["label"].to_numpy(np.float64))


def with_quality(documents: DataFrame, forest: Forest, score: str = "score") -> DataFrame:
    """Every row of ``documents``, all columns kept, plus its quality ``score`` (0 to 1).

    Only the whole text is looked at; a null or blank text has all statistics
    zero. One pass, no shuffle. ``score`` must not name an existing column.
    """
    if score in documents.columns:
        raise ValueError(f"column {score} already exists")
    schema = documents.select("*", F.lit(0.0).alias(score)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.array([statistics(t.as_py()) for t in b.column("text")], np.float64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(forest.predict(x))], [*b.schema.names, score])

    return documents.mapInArrow(run, schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled documents and score every document: (doc_id, held_out, score, predicted)."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_quality(documents, train(documents, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
