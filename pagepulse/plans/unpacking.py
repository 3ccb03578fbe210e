"""Jobs that unpack topic messages: quarantine, lines, routing, context,
nested events and flat transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import filters
from pagepulse.operators import unpack as U
from pagepulse.plans.common import (
    TOPIC_KEYS,
    assessed_topic,
    flat_topic,
    fresh_dir,
    read_quarantine,
    without_topic,
    topic_messages,
)


# DuckDB SQL over the table registered as rum_messages: each record once,
# key and value decoded as UTF-8 (NULL when not valid UTF-8), broker time in UTC.
TOPIC_RECORDS_SQL = """
SELECT DISTINCT topic,
       "partition",
       "offset",
       timezone('UTC', "timestamp") AS broker_time,
       try(decode("key")) AS message_key,
       try(decode("value")) AS message
FROM rum_messages
"""


def read_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records with coordinates, broker time and decoded key and value;
    a redelivered record (same coordinates) once."""
    return topic_messages(spark, tables_dir)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Split topic records into good ones, passed on unchanged, and a quarantine of bad ones with a reason.

    Both are written in one pass under ``base``; the quarantine is returned
    and ``passed_messages`` reads the good records.
    """
    base = base or fresh_dir(spark, "quarantine")
    records = assessed_topic(spark, tables_dir).drop(U.OBJECTS, U.RECORDS)
    records.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(f"{base}/messages")
    return read_quarantine(spark, base, ["partition", "offset"])


def passed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Good topic records that ``quarantine_bad_messages`` passed on."""
    records = spark.read.parquet(f"{base}/messages").where(~F.col("rejected").cast("boolean"))
    return records.drop("rejected", "reason")


def envelope_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept line of each good message, as JSON text."""
    return without_topic(U.lines(assessed_topic(spark, tables_dir), TOPIC_KEYS))


def envelope_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, spans and errors of good messages by top-level key."""
    return without_topic(U.routed(assessed_topic(spark, tables_dir), TOPIC_KEYS))


def envelope_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last metadata, extra and logTime of each good message."""
    return without_topic(U.contexts(assessed_topic(spark, tables_dir), TOPIC_KEYS))


def explode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested event per transaction with the message context."""
    return without_topic(U.nested_transactions(assessed_topic(spark, tables_dir), TOPIC_KEYS))


def explode_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per span, context merged over the span's own keys."""
    return without_topic(U.exploded_records(assessed_topic(spark, tables_dir), TOPIC_KEYS, "span"))


def explode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per error, context merged over the error's own keys."""
    return without_topic(U.exploded_records(assessed_topic(spark, tables_dir), TOPIC_KEYS, "error"))


def project_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flat rows: type, session, page, URL, duration, log time."""
    return without_topic(flat_topic(spark, tables_dir))


def unpack_messages_to_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack every message into transaction, span and error tables and a
    quarantine table; return all events read back from the three tables.

    Messages are parsed once and written once, partitioned by kind: the
    folders ``kind=transaction``, ``kind=span``, ``kind=error`` and
    ``kind=rejected`` (the quarantine) are the four tables.
    """
    base = fresh_dir(spark, "unpacked")
    rows = without_topic(U.all_events(U.assess(topic_messages(spark, tables_dir)), TOPIC_KEYS, with_rejects=True))
    rows.write.partitionBy("kind").parquet(base)
    return read_unpacked_events(spark, base)


def read_unpacked_events(spark: SparkSession, base: str) -> DataFrame:
    """The transaction, span and error tables of an unpacked folder."""
    events = _unpacked(spark, base).where(F.col("kind").isin("transaction", "span", "error"))
    return events.select(*OUT, "kind", "pos", "event_json")


def read_unpacked_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return _unpacked(spark, base).where("kind = 'rejected'").select(*OUT, "reason", "message")


def _unpacked(spark: SparkSession, base: str) -> DataFrame:
    """All unpacked tables; a kind that never occurred has no folder and no rows."""
    schema = "partition int, offset long, pos int, event_json string, reason string, message string, kind string"
    return spark.read.schema(schema).parquet(base)


OUT = ["partition", "offset"]


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat transactions of type exactly 'user-interaction'."""
    return project_transactions(spark, tables_dir).where(filters.is_interaction())


def filter_slow(spark: SparkSession, tables_dir: str, threshold: int = filters.SLOW_THRESHOLD_MS) -> DataFrame:
    """Interactions with duration above the threshold."""
    return filter_interactions(spark, tables_dir).where(filters.is_slow(threshold))


def filter_normal(spark: SparkSession, tables_dir: str, threshold: int = filters.SLOW_THRESHOLD_MS) -> DataFrame:
    """Interactions with duration at most the threshold (the complement of slow)."""
    return filter_interactions(spark, tables_dir).where(filters.is_normal(threshold))


def create_table_like(spark: SparkSession, source: DataFrame, name: str, location: str) -> str:
    """Create an empty Parquet table ``name`` at ``location`` with the columns
    and types of ``source`` (CREATE TABLE ... LIKE a view of it)."""
    view = f"{name}_source"
    source.createOrReplaceTempView(view)
    spark.sql(f"CREATE TABLE {name} LIKE {view} USING parquet LOCATION '{location}'")
    spark.catalog.dropTempView(view)
    return name


def table_like_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table shaped like the flat transactions and insert the
    interactions into it; return the table read back."""
    source = project_transactions(spark, tables_dir)
    location = fresh_dir(spark, "table_like_insert")
    name = "interactions_" + location.rsplit("/", 1)[-1][:12]
    create_table_like(spark, source, name, location)
    source.where(filters.is_interaction()).write.insertInto(name)
    return spark.table(name)
