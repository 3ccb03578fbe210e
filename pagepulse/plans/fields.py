"""Nested-field jobs over the transaction documents of the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import fields as FX
from pagepulse.operators import unpack as U
from pagepulse.plans.common import TOPIC_KEYS, assessed_topic, without_topic, table_path

DOC_KEYS = TOPIC_KEYS + ["pos"]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction as {metadata, extra, processor, logTime, transaction}."""
    return U.event_documents(assessed_topic(spark, tables_dir), TOPIC_KEYS)


def _specs(spark: SparkSession, tables_dir: str) -> list[FX.PathSpec]:
    return FX.load_specs(spark.read.parquet(table_path(tables_dir, "path_specs")))


def extract_subtree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return without_topic(FX.extract_subtree(documents(spark, tables_dir), DOC_KEYS, _specs(spark, tables_dir)))


def extract_typed_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return without_topic(FX.extract_typed_paths(documents(spark, tables_dir), DOC_KEYS, _specs(spark, tables_dir)))


def extract_typed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return without_topic(FX.extract_typed_keys(documents(spark, tables_dir), DOC_KEYS, _specs(spark, tables_dir)))


def coerce_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label values of each good record's metadata in four types."""
    assessed = assessed_topic(spark, tables_dir)
    ctx = assessed.select(*TOPIC_KEYS, F.inline(U.good(F.array(U.env.context(F.col(U.RECORDS))))))
    return without_topic(FX.label_values(ctx, TOPIC_KEYS))


def set_nested_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction document with all edits applied in order."""
    edits = FX.load_edits(spark.read.parquet(table_path(tables_dir, "field_edits")))
    edited = FX.apply_edits(documents(spark, tables_dir), edits)
    return without_topic(edited.select(*DOC_KEYS, F.to_json("doc").alias("event_json")))
