"""Prepares a table of documents for training a language model.

Each stage takes what the one before it kept. Its result is written as Parquet
and read again, so a stage can be repeated without repeating earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.llm import decontaminate, exact_dedup, jaccard_join, sentencepiece_codec, toxicity
from pagepulse.llm.tables import read_table, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    return toxicity.without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by 80 % similar five-word shingles."""
    return jaccard_join.one_of_each(docs, width=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no ten words of a benchmark item occur."""
    return decontaminate.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"), width=10)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    return sentencepiece_codec.encoded_and_decoded(docs, sentencepiece_codec.read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
