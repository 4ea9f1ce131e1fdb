"""From raw documents to token ids, in five stages.

Toxic documents go, then all but one of each group of near-duplicates, then
those that give away benchmark items. What is left is mixed to the sources'
target weights and stored as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.llm.decontaminate import drop_contaminated
from stockroom.llm.mixing import mix_sources
from stockroom.llm.simhash import drop_near_duplicates
from stockroom.llm.text import read_corpus
from stockroom.llm.tokens import tokenize
from stockroom.llm.toxicity import drop_toxic
from stockroom.session import job_dir


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_toxic(docs, read_corpus(spark, base, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Three-word shingles, fingerprints at most two bits apart."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_contaminated(docs, read_corpus(spark, base, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the mix takes more than once are repeated."""
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return tokenize(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("source_mix", mixed),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents below ``base``; the index of the stored token ids.

    Each stage's result is written to a job folder and read by the next one.
    """
    folder = job_dir(spark, "corpus-pipeline")
    docs = read_corpus(spark, base)
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
