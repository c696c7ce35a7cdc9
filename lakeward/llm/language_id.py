"""Language of a text from its character n-grams.

A text is seen as the counts of its runs of one to four letters, weighted by
how few documents hold each (TF-IDF) and scaled to length one. A multinomial
logistic regression over these weights is trained online by follow the
regularised leader: every weight has its own step size, the first penalty
keeps weights of uninformative n-grams at exactly zero and the second keeps the
others small. A temperature fitted on texts left out of the training turns its
margins into probabilities that can be taken at face value.

N-grams are hashed into a fixed number of buckets, which bounds the model
whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm.labelled import fold
from lakeward.session import read_table

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
LONGEST_GRAM = 4
FOLDS, HELD_OUT = 3, 1
#: Texts in the training sample, shared evenly among the languages.
SAMPLE_ROWS = 4_000
#: Every so many sampled texts one is left for the temperature.
CALIBRATION = 5
UNKNOWN = "und"
#: Values of the hash that chooses the sample.
HASHES = 1 << 40
OTHER = regex.compile(r"[^\p{L}\p{M}]+")
LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray  # inverse document frequency per bucket
    weights: np.ndarray  # buckets x languages
    bias: np.ndarray
    temperature: float = 1.0

    def margins(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.bias + weigh(buckets, counts, self.rarity) @ self.weights[buckets]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for a text without letters, or if no language was learned."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        p = softmax(self.margins(*grams(text)) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams and how often each occurs; words are lower-cased and parted by one space."""
    letters = f" {OTHER.sub(' ', text.lower())} ".encode("utf-32-le", "replace")
    codes = np.frombuffer(letters, "<u4").astype(np.uint64)
    run, hashed = np.zeros(len(codes), np.uint64), []
    for n in range(LONGEST_GRAM):
        run = run[: len(codes) - n] * np.uint64(0x100000001B3) + codes[n:] + np.uint64(1)
        hashed.append((run * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS))
    counts = np.bincount(np.concatenate(hashed).astype(np.int64), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def weigh(buckets: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF weights of unit length, term frequencies on a logarithmic scale."""
    x = np.log1p(counts) * rarity[buckets]
    return x / max(float(np.sqrt(x @ x)), 1e-12)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    epochs: int = 3, rate: float = 2.0, smooth: float = 1.0, first: float = 0.01, second: float = 0.01, seed: int = 11,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights (buckets x classes) and bias from texts given as buckets and unit-length weights.

    ``first`` and ``second`` are the elastic-net penalties; the bias, kept in
    the last row, has none.
    """
    lead, seen = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def current(at: np.ndarray) -> np.ndarray:
        free = (at == BUCKETS)[:, None]
        z = lead[at]
        short = np.where(free, z, np.sign(z) * np.maximum(np.abs(z) - first, 0))
        return -short / ((smooth + np.sqrt(seen[at])) / rate + np.where(free, 0, second))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, x = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            w = current(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            slope = x[:, None] * error
            more = seen[at] + slope * slope
            lead[at] += slope - (np.sqrt(more) - np.sqrt(seen[at])) / rate * w
            seen[at] = more
    w = current(np.arange(BUCKETS + 1))
    return w[:-1], w[-1]


def fit_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """Divisor of the margins that makes the labels likeliest; 1 without texts to judge by."""
    if not len(labels):
        return 1.0
    tried = np.exp(np.linspace(np.log(0.02), np.log(20), 200))
    loss = [-np.log(np.maximum(softmax(margins / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """How many of the texts hold each bucket; every task sends at most one row per bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(BUCKETS, np.int64)
        for b in batches:
            for text in b["text"]:
                held[grams(text)[0]] += 1
        used = np.flatnonzero(held)
        yield pd.DataFrame({"bucket": used, "n": held[used]})

    out = np.zeros(BUCKETS)
    for r in texts.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def train(documents: DataFrame, max_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on texts with a known language outside the held-out fold.

    Document frequencies and the number of texts per language cover all of
    them; the regression sees a sample of about ``max_rows``, those with the
    smallest hash of their id in each language, so that rare languages are
    represented. Its bias is then corrected to the languages' true shares.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & (fold("doc_id", FOLDS) != HELD_OUT))
    # One row per language.
    totals = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0))
    rarity = np.log((1 + sum(totals.values())) / (1 + document_frequencies(known.select("text")))) + 1
    # Thinned out by hash first: the window sees little more than it keeps, however common a language is.
    share = max(20, max_rows // len(languages))
    limits = [(name, int(min(1.0, (1.5 * share + 20) / n) * HASHES)) for name, n in totals.items()]
    limits = F.broadcast(documents.sparkSession.createDataFrame(limits, "lang string, _limit long"))
    ids = known.select(F.col("doc_id").alias("_id"), "lang", F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)).alias("_hash"))
    order = Window.partitionBy("lang").orderBy("_hash", "_id")
    chosen = ids.join(limits, "lang").where("_hash < _limit").withColumn("_place", F.row_number().over(order))
    chosen = chosen.where(F.col("_place") <= share).select("_id", "_place")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [grams(t) for t in b["text"]]
            yield pd.DataFrame({
                "lang": b["lang"], "place": b["_place"],
                "buckets": [k.astype(np.uint16).tobytes() for k, _ in found],
                "weights": [weigh(k, n, rarity).astype(np.float32).tobytes() for k, n in found],
            })

    sample = known.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("lang", "_place", "text")
    got = sample.mapInPandas(encode, "lang string, place int, buckets binary, weights binary").toPandas()
    got = got.sort_values(["lang", "place", "buckets"], ignore_index=True)
    rows = [(np.frombuffer(k, np.uint16).astype(np.int64), np.frombuffer(w, np.float32)) for k, w in zip(got["buckets"], got["weights"])]
    labels = got["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy(np.int64)
    judge = (got["place"] % CALIBRATION == 0).to_numpy()
    learn = np.flatnonzero(~judge)
    weights, bias = fit([rows[i] for i in learn], labels[learn], len(languages))
    shares = np.array([totals[name] for name in languages]) / np.maximum(np.bincount(labels[learn], minlength=len(languages)), 1)
    margins = np.array([bias + rows[i][1] @ weights[rows[i][0]] for i in np.flatnonzero(judge)])
    temperature = fit_temperature(margins, labels[judge])
    # The correction is in units of log-odds, so it is scaled like the margins that the temperature divides.
    return LanguageModel(languages, rarity, weights, bias + temperature * np.log(shares / shares.sum()), temperature)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every document, from its whole text alone: (doc_id, held_out, lang_pred, score).

    ``lang_pred`` is ``und`` with score 0 for a text that is null or has no
    letter. Equal texts get equal answers; of equally likely languages the first
    by name wins. Other columns are ignored. One pass, no shuffle.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            names, scores = zip(*map(model.predict, b["text"])) if len(b) else ((), ())
            yield pd.DataFrame({"doc_id": b["doc_id"], "held_out": b["held_out"], "lang_pred": list(names), "score": np.array(scores, np.float64)})

    rows = documents.select("doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "text")
    return rows.mapInPandas(run, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the documents whose language is known and name the language of every document."""
    documents = read_table(spark, tables_dir, "documents")
    return identify(documents, train(documents))
