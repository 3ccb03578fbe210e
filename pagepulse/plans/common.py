"""Inputs shared by the jobs: the topic and archive tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import unpack as U
from pagepulse.session import configure, work_dir
from pagepulse.sources.archive import read_archive
from pagepulse.sources.topic import decode_records, read_topic_archive

TOPIC_KEYS = ["topic", "partition", "offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def in_even_parts(rows: DataFrame, keys: list[str], together: int) -> DataFrame:
    """``rows`` shuffled by ``keys``, about ``together`` in a partition however many there are.

    Where the session's number of shuffle partitions is enough for that, it holds.
    """
    parts = -(-rows.count() // together)
    enough = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys) if parts > enough else rows.repartition(*keys)


MESSAGES_TOGETHER = 25_000


def unique_records(scan: DataFrame, keys: list[str]) -> DataFrame:
    """Records of a source with redelivered copies dropped.

    One shuffle by record brings copies together and deals the messages out
    evenly, whatever the size or layout of the input files, so the costly
    parse that follows keeps every core busy and nothing later has to look
    for copies again. A task's share does not grow with the source.
    """
    return in_even_parts(scan, keys, MESSAGES_TOGETHER).dropDuplicates(keys)


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic records, a redelivered copy once."""
    configure(spark)
    scan = read_topic_archive(spark, table_path(tables_dir, "rum_messages"))
    return decode_records(unique_records(scan, TOPIC_KEYS))


def assessed_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.assess(topic_messages(spark, tables_dir))


def flat_topic(spark: SparkSession, tables_dir: str, details: bool = False) -> DataFrame:
    """Flattened transactions of good topic records."""
    return U.flat_transactions(assessed_topic(spark, tables_dir), TOPIC_KEYS, details=details)


def without_topic(df: DataFrame) -> DataFrame:
    """Outputs are keyed by partition and offset; the topic has one value."""
    return df.drop("topic")


def archive_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return unique_records(read_archive(spark, table_path(tables_dir, "rum_archive")), ["archive_file", "record_no"])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return it read back; this also cuts lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def fresh_dir(spark: SparkSession, name: str) -> str:
    return work_dir(spark, name)


def split_rejects(rows: DataFrame, base: str) -> DataFrame:
    """Write unpacked rows and bad messages in one pass; return the rows, read back.

    ``rows`` comes from ``unpack.flat_with_rejects``. The bad messages form
    the quarantine, which ``read_quarantine`` reads.
    """
    rows.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(f"{base}/messages")
    return _unpacked(rows, base).where("NOT rejected").drop("rejected", "reason", "message")


def _unpacked(rows: DataFrame, base: str) -> DataFrame:
    schema = rows.limit(0).withColumn("rejected", F.lit(False)).schema
    return rows.sparkSession.read.schema(schema).parquet(f"{base}/messages")


def read_quarantine(spark: SparkSession, base: str, keys: list[str]) -> DataFrame:
    """Bad messages, with the reason, that a job kept aside under its folder ``base``."""
    return spark.read.parquet(f"{base}/messages").where(F.col("rejected").cast("boolean")).select(*keys, "reason", "message")
