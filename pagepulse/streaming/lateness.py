"""What a stream of transactions drops as late, kept as output.

Spark's windowed counts drop late rows without a trace. This job keeps every
transaction in a table with the trigger that dropped it, 0 if it counts, and logs
each trigger's watermark: the greatest log time of all earlier triggers less the
delay. A transaction is late when its window ended at or before the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators import unpack as U
from pagepulse.operators import windows
from pagepulse.streaming import exactly_once as X
from pagepulse.streaming.jobs import RECORD, start

DEFAULT_DELAY_MS = 10


def _watermark(spark: SparkSession, log: str, batch_id: int, delay_ms: int) -> int | None:
    if not batch_id:
        return None
    earlier = spark.read.parquet(log).where(F.col("batch_id") < batch_id).agg(F.max("max_log_time")).first()[0]
    return None if earlier is None else earlier - delay_ms


def transactions_with_lateness(
    records: DataFrame, base: str, checkpoint: str, delay_ms: int = DEFAULT_DELAY_MS,
    width_ms: int = windows.DEFAULT_WIDTH_MS, available_now: bool = True,
) -> StreamingQuery:
    """Append each record's timed transactions to ``base/transactions`` once, with ``dropped_in``.

    Triggers are numbered from 1. Bad records go to ``base/quarantine``, and each
    trigger adds a row to ``base/triggers``: its number of transactions, greatest
    log time and watermark. A trigger that is run again writes the same rows again.
    """
    found = U.flat_with_rejects(U.assess(records), RECORD)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*RECORD, "pos", "reason", "message", "pageId", "logTime").persist()
        try:
            X.append_batch(rows.where("reason IS NOT NULL").select(*RECORD, "reason", "message"), batch_id, f"{base}/quarantine", RECORD)
            good = rows.where(F.col("reason").isNull() & windows.is_timed(F.col("logTime"))).drop("reason", "message")
            watermark = _watermark(spark, f"{base}/triggers", batch_id, delay_ms)
            ends = windows.window_start_ms(F.col("logTime"), width_ms) + width_ms
            late = F.coalesce(ends <= F.lit(watermark).cast("long"), F.lit(False))
            kept = good.withColumn("dropped_in", F.when(late, batch_id + 1).otherwise(0).cast("int"))
            X.append_batch(kept, batch_id, f"{base}/transactions", RECORD)
            summary = good.distinct().agg(F.count("*").alias("transactions"), F.max("logTime").alias("max_log_time"))
            summary = summary.withColumn("watermark", F.lit(watermark).cast("long"))
            summary.write.mode("overwrite").parquet(f"{base}/triggers/batch_id={batch_id}")
        finally:
            rows.unpersist()

    return start(found.writeStream.foreachBatch(sink), checkpoint, available_now)


def late_page_counts(spark: SparkSession, base: str, width_ms: int = windows.DEFAULT_WIDTH_MS) -> DataFrame:
    """Transactions per page, window and ``dropped_in``."""
    rows = X.read_appended(spark, f"{base}/transactions")
    return windows.tumble_counts(rows, ["pageId", "dropped_in"], width_ms).select("pageId", "window_start", "window_end", "dropped_in", "cnt")


def late_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The transactions that were dropped, with the trigger that dropped them."""
    return X.read_appended(spark, f"{base}/transactions").where("dropped_in > 0")


def trigger_log(spark: SparkSession, base: str) -> DataFrame:
    """One row per trigger: its number, transactions, greatest log time and the watermark it started with."""
    log = spark.read.parquet(f"{base}/triggers")
    return log.select((F.col("batch_id") + 1).cast("int").alias("trigger"), "transactions", "max_log_time", "watermark")
