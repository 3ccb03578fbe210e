"""Stateless stream jobs replaying the archived topic table.

Each function streams ``rum_messages`` from ``tables_dir`` with an
``availableNow`` trigger into a fresh folder under the checkpoint root,
waits for the input to be consumed and returns the output read back. Run
again with the same folders, a query resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.plans.common import table_path
from pagepulse.plans.unpacking import create_table_like
from pagepulse.session import configure, work_dir
from pagepulse.sources.topic import RECORD_SCHEMA
from pagepulse.streaming import exactly_once as X
from pagepulse.streaming import jobs, lateness
from pagepulse.streaming.source import record_stream


BYTES_AT_ONCE = 256 << 20  # of Parquet files in one trigger


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic in triggers of bounded size, so that a task's share does not grow with the topic."""
    spread = spark.sparkContext.defaultParallelism * 2
    return record_stream(spark, table_path(tables_dir, "rum_messages"), spread=spread, max_bytes_per_trigger=BYTES_AT_ONCE)


def stream_read_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records as they arrive, each coordinate once."""
    base = work_dir(spark, "stream_records")
    jobs.records_to_table(_records(spark, tables_dir), f"{base}/records", f"{base}/checkpoint").awaitTermination()
    return X.read_appended(spark, f"{base}/records")


def stream_quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad records with their reason, appended as they arrive."""
    base = work_dir(spark, "stream_quarantine")
    jobs.quarantine_to_table(_records(spark, tables_dir), f"{base}/quarantine", f"{base}/checkpoint").awaitTermination()
    return X.read_appended(spark, f"{base}/quarantine").drop("topic")


def stream_unpack_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events appended to transactions, spans and errors tables."""
    base = work_dir(spark, "stream_unpack")
    jobs.unpack_to_tables(_records(spark, tables_dir), base, f"{base}/checkpoint").awaitTermination()
    parts = [X.read_appended(spark, f"{base}/{t}") for t in ("transactions", "spans", "errors")]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.drop("topic")


def stream_table_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat transactions streamed into a table created with their schema."""
    from pagepulse.plans.unpacking import project_transactions

    base = work_dir(spark, "stream_table_insert")
    name = "stream_transactions_" + base.rsplit("/", 1)[-1][:12]
    create_table_like(spark, project_transactions(spark, tables_dir).where(F.lit(False)), name, f"{base}/table")
    jobs.flat_to_table(_records(spark, tables_dir), name, f"{base}/checkpoint").awaitTermination()
    return spark.table(name)


BLOCK_HOURS = 6


def _replay_in_blocks(spark: SparkSession, tables_dir: str, block_hours: int) -> str:
    """Run the lateness job over the topic in triggers of ``block_hours`` of broker time; returns its folder.

    The records of one block are added to the replayed folder at a time, and the
    stream goes on from its checkpoint, as it would after a pause in production.
    """
    configure(spark)
    base = work_dir(spark, "lateness")
    records = spark.read.schema(RECORD_SCHEMA).parquet(table_path(tables_dir, "rum_messages"))
    seconds = block_hours * 3600
    block = F.floor(F.unix_seconds("timestamp") / seconds)
    for (start,) in sorted(records.select(block).distinct().collect()):
        since, until = (F.timestamp_seconds(F.lit((start + i) * seconds)) for i in (0, 1))
        records.where((F.col("timestamp") >= since) & (F.col("timestamp") < until)).write.parquet(f"{base}/replay/{start:012d}")
        stream = record_stream(spark, f"{base}/replay/*", spread=spark.sparkContext.defaultParallelism * 2)
        lateness.transactions_with_lateness(stream, base, f"{base}/checkpoint").awaitTermination()
    return base


def stream_late_page_counts(spark: SparkSession, tables_dir: str, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """Page counts of a stream replayed in several triggers, and what each trigger dropped as late."""
    return lateness.late_page_counts(spark, _replay_in_blocks(spark, tables_dir, block_hours))


def late_event_drop(spark: SparkSession, tables_dir: str, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """The transactions that a stream replayed in several triggers dropped as late."""
    return lateness.late_transactions(spark, _replay_in_blocks(spark, tables_dir, block_hours)).drop("topic")


def watermark_bounded(spark: SparkSession, tables_dir: str, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """The watermark of each trigger of the replayed stream, beside the greatest log time it read."""
    return lateness.trigger_log(spark, _replay_in_blocks(spark, tables_dir, block_hours))
