"""Mixing a corpus to target domain weights with soft membership.

A document can belong to several domains, and some have no label. A naive
Bayes model over the frequent words of each domain, learned from the labelled documents, gives
each document a probability per domain. Then every document gets a rate, how
often it should be read, such that the expected tokens per domain meet their
targets. Projected gradient steps on the squared misses fit the rates: each step
sums the domains' tokens at the present rates over all documents, moves every
rate against the misses of its document's domains, and keeps it from falling
below its least value. The memberships are stored once, so a step reads a few
numbers per document. All of it is SQL functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.session import read_table, shared_dir

#: Documents to learn from and words to know, both per domain, so that small domains are known as well as large ones.
SAMPLE_ROWS = 20_000
VOCABULARY = 400
SPACE = r"[\x20\x09-\x0D]+"
#: Targets are the domains' own shares to this power: small domains gain, large ones stay in front.
FLATTEN = 0.7
#: Documents of wanted domains are read at least this often.
LEAST_RATE = 1.0
#: Steps end when no domain misses its target by more than this share, when one lowers the squared misses by less than the gain, or after so many.
TOLERANCE = 1e-3
LEAST_GAIN = 0.02
STEPS = 60
#: Rates are stored after so many steps, which bounds the expression that computes them.
STORED = 10


@dataclass
class DomainModel:
    domains: list[str]
    words: DataFrame  # word, and one log probability per domain: p0, p1, ...; the empty word has the domains' log shares


def _words(text: str = "text") -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE), "")


def _marked(words: Column | str) -> Column:
    """The distinct words of an array and the empty word."""
    return F.array_union(F.array(F.lit("")), words)


def _add(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def train(documents: DataFrame, domain: str, max_rows: int = SAMPLE_ROWS) -> DomainModel:
    """Learn word probabilities per value of ``domain`` from about ``max_rows`` labelled documents of each, chosen by a hash of their id."""
    spark = documents.sparkSession
    known = documents.where(F.col(domain).isNotNull()).select(F.col(domain).cast("string").alias("domain"), "doc_id", "text")
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    domains, total = sorted(sizes), sum(sizes.values())
    limits = {d: int((1 << 40) * max_rows / n) for d, n in sizes.items() if n > max_rows}
    if limits:
        limit = F.broadcast(spark.createDataFrame(list(limits.items()), "domain string, _limit long"))
        chosen = F.col("_limit").isNull() | (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("_limit"))
        known = known.join(limit, "domain", "left").where(chosen)
    seen = known.select("domain", F.explode(_marked(_words())).alias("word"))
    counts = seen.groupBy("domain", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # The empty word stands once in every document: it comes first and counts them.
    rank = F.row_number().over(Window.partitionBy("domain").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("_rank", rank).where(F.col("_rank") <= VOCABULARY + 1).select("word").distinct()
    held: dict[str, dict[str, int]] = {}
    for r in counts.join(F.broadcast(top), "word", "left_semi").collect():
        held.setdefault(r["word"], {})[r["domain"]] = r["n"]
    docs = held.pop("", {})
    words = [("", *[math.log(sizes[d] / total) for d in domains])]
    for word, n in held.items():
        # Each domain gets one more document, which holds the word as often as the domains do on average.
        usual = sum(n[d] / docs[d] for d in n) / len(domains)
        words.append((word, *[math.log((n.get(d, 0) + usual) / (docs[d] + 1)) for d in domains]))
    schema = ", ".join(["word string", *[f"p{k} double" for k in range(len(domains))]])
    return DomainModel(domains, spark.createDataFrame(words, schema))


def memberships(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Words and domain probabilities of every document: (doc_id, n_tokens, p0, p1, ...).

    Texts without a known word, empty and null ones included, get the shares
    of the labelled documents.
    """
    split = documents.select("doc_id", F.inline(F.array(F.struct(_words().alias("words")))))
    held = split.select("doc_id", F.size("words").cast("long").alias("n_tokens"), F.explode(_marked("words")).alias("word"))
    names = [f"p{k}" for k in range(len(model.domains))]
    # The word list has at most VOCABULARY rows per domain. Its empty word keeps every document.
    logs = held.join(F.broadcast(model.words), "word").groupBy("doc_id", "n_tokens").agg(*[F.sum(p).alias(p) for p in names])
    top = F.greatest(*names) if len(names) > 1 else F.col(names[0])
    raised = logs.select("doc_id", "n_tokens", *[F.exp(F.col(p) - top).alias(p) for p in names])
    return raised.select("doc_id", "n_tokens", *[(F.col(p) / _add([F.col(q) for q in names])).alias(p) for p in names])


def fit_rates(members: DataFrame, domains: int, targets: list[float] | None = None, least: float = LEAST_RATE) -> DataFrame:
    """``members`` with a ``rate``, so that expected tokens per domain are in proportion to ``targets``.

    Without targets, domains get their own token shares to the power
    ``FLATTEN``. A rate is never below ``least`` times the document's membership
    in domains whose target is not zero. The total is ``least`` times the
    smallest one for which no wanted domain shrinks, or the present total if
    ``least`` is 0. Targets that no rates can meet are approached as far as
    ``STEPS`` steps lead.
    """
    names = [f"p{k}" for k in range(domains)]

    def tokens(rated: DataFrame) -> list[float]:
        return [x or 0.0 for x in rated.agg(*[F.sum(F.col("n_tokens") * F.col("rate") * F.col(p)) for p in names]).first()]

    rated = members.withColumn("rate", F.lit(1.0))
    now = tokens(rated)
    weights = targets or [x**FLATTEN for x in now]
    # Domains of less than a token cannot meet a target and are left as they are.
    real = [k for k in range(domains) if now[k] >= 1]
    wanted = [k for k in real if weights[k] > 0]
    if not wanted:
        return rated
    unit = least * max(now[k] / weights[k] for k in wanted) if least else sum(now) / sum(weights[k] for k in wanted)
    unwanted = [F.col(names[k]) for k in range(domains) if targets and not targets[k]]
    floor = F.greatest(F.lit(0.0), F.lit(least) * (F.lit(1.0) - _add(unwanted))) if unwanted else F.lit(float(least))
    held, before = now, math.inf
    for step in range(STEPS):
        miss = {k: (held[k] - unit * weights[k]) / now[k] for k in real}
        loss = sum(now[k] * m * m for k, m in miss.items())
        if loss > before * (1 - LEAST_GAIN) or all(abs(m) <= TOLERANCE * max(1.0, unit * weights[k] / now[k]) for k, m in miss.items()):
            break
        before = loss
        rated = rated.withColumn("rate", F.greatest(floor, F.col("rate") - _add([F.col(names[k]) * F.lit(m) for k, m in miss.items()])))
        if step % STORED == STORED - 1:
            rated = rated.checkpoint()
        held = tokens(rated)
    return rated


def mix(documents: DataFrame, domain: str, targets: list[float] | None = None, least: float = LEAST_RATE) -> DataFrame:
    """How often to read each document: (doc_id, n_tokens, domains, rate, copies).

    ``doc_id`` must be unique. ``domains`` maps every value of the column
    ``domain`` to the document's membership, ``targets`` follow the sorted
    values, and ``least`` bounds the rates as in ``fit_rates``. ``copies`` rounds the rate up or down by a hash of the id, so that
    its mean is the rate. Without any labelled document all rates are 1.
    """
    shared_dir(documents.sparkSession)
    if documents.where(F.col(domain).isNotNull()).isEmpty():
        one = documents.select("doc_id", F.size(_words()).cast("long").alias("n_tokens"))
        return one.select("*", F.create_map().cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    model = train(documents, domain)
    members = memberships(documents, model).checkpoint()
    fitted = fit_rates(members, len(model.domains), targets, least)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    pairs = [x for k, d in enumerate(model.domains) for x in (F.lit(d), F.col(f"p{k}"))]
    rated = fitted.select("doc_id", "n_tokens", F.create_map(*pairs).alias("domains"), "rate")
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that lift the smaller languages of the corpus towards the larger ones."""
    return mix(read_table(spark, tables_dir, "documents"), "lang")
