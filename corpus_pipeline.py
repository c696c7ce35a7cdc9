"""From raw documents to encoded training text, one written table per stage.

``STAGES`` run in order. Each takes (spark, docs, tables folder) and sees only
what the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import bpe, mixing, quality_trees, simhash, suffix_dedup
from lakeward.session import new_work_path, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality model, trained on the folder's labels, scores 0.5 or more."""
    forest = quality_trees.train(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return quality_trees.with_quality(docs, forest, "_quality").where("_quality >= 0.5").drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    kept = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; characters cut in half go whole."""
    cut = suffix_dedup.remove_repeats(docs, keep=[c for c in docs.columns if c not in ("doc_id", "text", "n_chars")], whole=True)
    return cut.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents as often as their language's target weight asks for."""
    copies = mixing.mix(docs, "lang").select("doc_id", "copies")
    return docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.with_tokens(docs, bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("mixing to target weights", mix_languages),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, writing each result to the shared folder and reading it back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
