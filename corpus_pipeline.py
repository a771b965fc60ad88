"""From crawled documents to token sequences for training, in five steps.

Each step works on what the one before it kept, written as Parquet and read again,
so a run can be resumed from any step's table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltables.llm import byte_bpe, decontaminate, exact_dedup, similar_texts, toxicity
from crawltables.session import stored, table_path

__all__ = ["STAGES", "run"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labels finds toxic."""
    model = toxicity.train_on_labels(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return toxicity.drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return similar_texts.drop_similar(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text exactly."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = docs.select("doc_id", "lang", "source", byte_bpe.encode_checked(spark, F.col("text"), ranks).alias("tokens"))
    return encoded.select("doc_id", "lang", "source", F.size("tokens.ids").alias("n_tokens"), "tokens.ids", "tokens.round_trip")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmarks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
