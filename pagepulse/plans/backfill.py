"""Backfill from the spool archive: messages that never reached the topic
are unpacked with the topic's records and counted or matched together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import unpack as U
from pagepulse.operators import windows
from pagepulse.plans.alerts import alerts_from_matches, slow_matches, timed_interactions, with_slow_pages_only
from pagepulse.plans.common import (
    TOPIC_KEYS,
    archive_messages,
    assessed_topic,
    fresh_dir,
    split_rejects,
    write_table,
)

ARCHIVE_KEYS = ["archive_file", "record_no"]
SOURCE_KEYS = ["source", "partition", "offset"]
# Topic rows sort before archive rows of equal logTime; archive rows by file,
# then record number, then position.
BACKFILL_ORDER = ["logTime", "_from_archive", "source", "partition", "offset", "pos"]


def read_archive_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct spool rows with the quarantine reason of each message."""
    assessed = U.assess(archive_messages(spark, tables_dir))
    return assessed.select("archive_file", "record_no", "archived_at", "message", "reason")


def _archive_flat(spark: SparkSession, tables_dir: str, **columns: bool) -> DataFrame:
    assessed = U.assess(archive_messages(spark, tables_dir))
    flat = U.flat_with_rejects(assessed, ARCHIVE_KEYS, **columns)
    return (
        flat.withColumn("source", F.col("archive_file"))
        .withColumn("partition", F.lit(-1))
        .withColumn("offset", F.col("record_no"))
        .withColumn("_from_archive", F.lit(1))
        .drop("archive_file", "record_no")
    )


def _topic_flat(spark: SparkSession, tables_dir: str, **columns: bool) -> DataFrame:
    flat = U.flat_with_rejects(assessed_topic(spark, tables_dir), TOPIC_KEYS, **columns)
    return flat.withColumn("source", F.lit("")).withColumn("_from_archive", F.lit(0)).drop("topic")


def backfill_flat(spark: SparkSession, tables_dir: str, **columns: bool) -> DataFrame:
    """Flat transactions and bad messages of topic and archive together.

    Archive rows use partition -1, offset = record number and the spool file
    as ``source``; topic rows have source ''. ``columns`` are the optional
    columns of ``unpack.flat_with_rejects``.
    """
    return _topic_flat(spark, tables_dir, **columns).unionByName(_archive_flat(spark, tables_dir, **columns))


def archive_backfill_page_counts(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Page counts per window over topic and archive messages; bad messages of both go to the quarantine."""
    base = base or fresh_dir(spark, "backfill_counts")
    found = backfill_flat(spark, tables_dir).select(*SOURCE_KEYS, "reason", "message", "pageId", "logTime")
    return write_table(windows.tumble_counts(split_rejects(found, base), ["pageId"]), f"{base}/counts")


def archive_backfill_slow_page_alerts(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """The slow-page rule over topic and archive interactions; bad messages of both go to the quarantine."""
    base = base or fresh_dir(spark, "backfill_alerts")
    found = with_slow_pages_only(backfill_flat(spark, tables_dir, details=True))
    matches = slow_matches(timed_interactions(split_rejects(found, base)), order=BACKFILL_ORDER, distinct=False)
    return write_table(alerts_from_matches(matches, extra=["source"]), f"{base}/alerts")
