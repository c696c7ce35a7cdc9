"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds one weight per term, so it cannot tell an insult aimed at
a group from either alone. A factorization machine also gives every term a
short vector; the dot product of two vectors is the weight of that pair of
terms occurring together. All pairs of a text cost no more than its terms,
because ``sum_{i<j} <v_i, v_j> = (|sum v_i|^2 - sum |v_i|^2) / 2``.

Terms are the lower-cased words of the whole text and their first few letters,
each counted once, hashed into a fixed number of buckets, which bounds the
model whatever the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.labelled import SAMPLE_ROWS, fold, training_sample
from lakeward.session import read_table

BUCKETS = 1 << 18
FACTORS = 4
STEM_BYTES = (4, 5, 6)
FOLDS, HELD_OUT = 5, 0
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # one per bucket
    vectors: np.ndarray  # buckets x factors

    def margin(self, terms: np.ndarray) -> float:
        """Log-odds of a text given its distinct term buckets."""
        v = self.vectors[terms]
        total = v.sum(0)
        return float(self.bias + self.weights[terms].sum() + 0.5 * (total @ total - (v * v).sum()))


def term_buckets(text: str | None) -> np.ndarray:
    """Distinct buckets of a text's words; empty for a null or empty text."""
    terms = set(WORD.findall((text or "").lower().encode("utf-8", "replace")))
    # Beginnings stand for all inflected forms of a stem.
    terms.update([w[:n] + b"*" for n in STEM_BYTES for w in terms if len(w) >= n])
    return np.unique(np.fromiter((zlib.crc32(w) % BUCKETS for w in terms), np.int32, len(terms)))


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.02,
        shrink: float = 0.01, min_rows: int = 4, min_z: float = 4.0, seed: int = 7) -> FactorizationMachine:
    """Minimise logistic loss by mini-batch Adam.

    Buckets seen in fewer than ``min_rows`` texts, or whose share of label 1 is
    within ``min_z`` standard errors of the overall share, keep weight zero.
    Without rows, or with one class only, the model is the smoothed base rate.
    """
    rng = np.random.default_rng(seed)
    rate_1 = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(rate_1 / (1 - rate_1)))
    model = FactorizationMachine(bias, np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, FACTORS), np.float32))
    if len(np.unique(labels)) < 2:
        return model
    seen, ones = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r, y in zip(rows, labels):
        seen[r] += 1
        ones[r] += y
    z = np.abs(ones - seen * rate_1) / np.sqrt(np.maximum(seen, 1) * rate_1 * (1 - rate_1))
    used = np.flatnonzero((seen >= min_rows) & (z >= min_z))
    place = np.full(BUCKETS, -1, np.int64)
    place[used] = np.arange(len(used))
    rows = [p[p >= 0] for p in (place[r] for r in rows)]
    # Column 0 holds the linear weight, the others the pair vector.
    p = np.zeros((len(used), 1 + FACTORS))
    p[:, 1:] = rng.normal(0, 0.02, (len(used), FACTORS))
    m, s, step = np.zeros_like(p), np.zeros_like(p), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            terms = np.concatenate([rows[i] for i in part])
            owner = np.repeat(np.arange(len(part)), [len(rows[i]) for i in part])
            x = p[terms]
            total = np.stack([np.bincount(owner, x[:, k], len(part)) for k in range(1 + FACTORS)], 1)
            squares = np.bincount(owner, (x[:, 1:] ** 2).sum(1), len(part))
            margin = bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(1) - squares)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part]) / len(part)
            slope = np.empty_like(x)
            slope[:, 0] = error[owner]
            slope[:, 1:] = error[owner, None] * (total[owner, 1:] - x[:, 1:])
            g = np.stack([np.bincount(terms, slope[:, k], len(used)) for k in range(1 + FACTORS)], 1)
            bias -= rate * float(error.sum())
            step += 1
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-6)
            # Soft threshold: terms without steady evidence stay at exactly zero.
            p[:, 0] = np.sign(p[:, 0]) * np.maximum(np.abs(p[:, 0]) - rate * shrink, 0)
            p[:, 1:] *= 1 - rate * shrink
    model.bias = bias
    model.weights[used] = p[:, 0]
    model.vectors[used] = p[:, 1:]
    return model


def train(documents: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled texts outside the held-out fold."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "terms": [term_buckets(t).tobytes() for t in b["text"]]})

    sample = training_sample(documents, labels, "toxic", FOLDS, HELD_OUT, max_rows)
    got = sample.mapInPandas(encode, "label int, terms binary").toPandas()
    got = got.sort_values(["label", "terms"], ignore_index=True)
    return fit([np.frombuffer(t, np.int32) for t in got["terms"]], got["label"].to_numpy(np.float64))


def score(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Toxicity of every document, from its whole text alone: (doc_id, held_out, score, predicted).

    A null or empty text gets the score of a text without known terms. Other
    columns are ignored. One pass, no shuffle.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            margins = np.array([model.margin(term_buckets(t)) for t in b["text"]], np.float64)
            p = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
            yield pd.DataFrame({"doc_id": b["doc_id"], "held_out": b["held_out"], "score": p, "predicted": (p >= 0.5).astype(np.int32)})

    rows = documents.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "text")
    return rows.mapInPandas(run, "doc_id long, held_out boolean, score double, predicted int")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled documents and score every document."""
    documents = read_table(spark, tables_dir, "documents")
    return score(documents, train(documents, read_table(spark, tables_dir, "labels")))
