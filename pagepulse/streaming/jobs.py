"""Streaming jobs over a stream of decoded topic records.

Every function takes a streaming DataFrame of records (see
``pagepulse.streaming.source``) plus output and checkpoint folders, starts
one query and returns it. Outputs are exactly-once: stateless jobs append
through ``exactly_once.append_batch``; stateful jobs write Parquet, CSV or
text through Spark's file sink, whose commit log makes a restarted query
neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators import filters
from pagepulse.operators import unpack as U
from pagepulse.operators import windows
from pagepulse.plans import activity
from pagepulse.plans import alerts as alert_plans
from pagepulse.sinks import files
from pagepulse.streaming import exactly_once as X
from pagepulse.streaming import page_windows

RECORD = ["topic", "partition", "offset"]
DEFAULT_DELAY = "10 milliseconds"
DEFAULT_WIDTH = "10 seconds"


def start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def records_to_table(records: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append decoded records, each coordinate once."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        X.append_batch(batch, batch_id, target, RECORD, row_keys=RECORD)

    return start(records.writeStream.foreachBatch(sink), checkpoint, available_now)


def quarantine_to_table(records: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append bad records with their reason; good records are not written."""
    bad = U.quarantine(U.assess(records), RECORD)

    def sink(batch: DataFrame, batch_id: int) -> None:
        X.append_batch(batch, batch_id, target, RECORD)

    return start(bad.writeStream.foreachBatch(sink), checkpoint, available_now)


UNPACK_TABLES = {"transaction": "transactions", "span": "spans", "error": "errors", "rejected": "quarantine"}


def unpack_to_tables(records: DataFrame, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append events to transactions, spans and errors tables and bad records
    to a quarantine table under ``base``; no watermark, nothing is late."""
    staged = U.all_events(U.assess(records), RECORD, with_rejects=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            for kind, name in UNPACK_TABLES.items():
                part = rows.where(F.col("kind") == kind)
                if kind == "rejected":
                    part = part.select(*RECORD, "reason", "message")
                else:
                    part = part.select(*RECORD, "kind", "pos", "event_json")
                X.append_batch(part, batch_id, f"{base}/{name}", RECORD)
        finally:
            rows.unpersist()

    return start(staged.writeStream.foreachBatch(sink), checkpoint, available_now)


def flat_to_table(records: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append flattened transactions to the catalog table ``table`` (created
    with their schema), each record once.

    The ledger beside the checkpoint tells whether a batch can hold records
    that are in the table already, because they were delivered again or because
    the same batch failed half-way. Only then is the table searched, within the
    batch's offsets, and just the missing rows are added.
    """
    flat = U.flat_transactions(U.assess(records), RECORD)
    ledger = X.ledger_path(checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().persist()
        try:
            overlap = X.overlapping_batches(rows, ledger, ["topic", "partition"])
            X.record_spans(rows, batch_id, ledger, ["topic", "partition"])
            new = rows.drop("topic")
            if overlap is None or overlap:
                held, keys = rows.sparkSession.table(table), ["partition", "offset", "pos"]
                spans = rows.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
                held = held.join(F.broadcast(spans), "partition").where("offset BETWEEN first AND last")
                new = new.join(held.select(*keys), keys, "left_anti")
            new.select(*rows.sparkSession.table(table).columns).write.insertInto(table)
        finally:
            rows.unpersist()

    return start(flat.writeStream.foreachBatch(sink), checkpoint, available_now)


def transaction_table(records: DataFrame, delay: str | None = None) -> DataFrame:
    """The transaction table as a stream: five fields plus eventTime, with
    the bounded watermark on eventTime when ``delay`` is given."""
    rows = activity.transaction_table(U.flat_transactions(U.assess(records), RECORD))
    return rows.withWatermark("eventTime", delay) if delay else rows


def table_to_parquet(rows: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the streamed transaction table, each record once."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        X.append_batch(batch, batch_id, target, RECORD)

    return start(rows.writeStream.foreachBatch(sink), checkpoint, available_now)


def timed_flat(records: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Flat transactions with eventTime and the bounded watermark; untimed
    rows are left out so they never move or trip the watermark."""
    flat = U.flat_transactions(U.assess(records), RECORD)
    return (
        flat.where(windows.is_timed(F.col("logTime")))
        .withColumn("eventTime", F.timestamp_millis("logTime"))
        .withWatermark("eventTime", delay)
    )


def window_counts(records: DataFrame, group: list[str], width: str = DEFAULT_WIDTH,
                  delay: str = DEFAULT_DELAY, count_col: str = "cnt") -> DataFrame:
    """Watermarked tumbling counts, each window emitted once when it closes.

    Copies of a record are dropped by a de-duplication keyed on the window,
    so its state is evicted with the window, and a row that is behind the
    watermark but in an open window still counts.
    """
    rows = timed_flat(records, delay).withColumn("window", F.window("eventTime", width))
    once = rows.dropDuplicates(["window", *group, "topic", "partition", "offset", "pos"])
    counts = once.groupBy("window", *group).agg(F.count(F.lit(1)).alias(count_col))
    return counts.select(
        *group, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), count_col
    )


def counts_to_parquet(counts: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return start(counts.writeStream.outputMode("append").format("parquet").option("path", target), checkpoint, available_now)


def counts_to_csv(counts: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Window counts named sessionId as header-less CSV with UTC millisecond times."""
    out = counts.select("sessionId", "window_start", "window_end")
    writer = out.writeStream.outputMode("append").format("csv").options(**files.CSV_OPTIONS).option("path", target)
    return start(writer, checkpoint, available_now)


def counts_to_text_lines(counts: DataFrame, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each closed page-count row as a ``name : value | `` line.

    A batch writes its rows (with the line) to ``base/rows`` and the lines
    to ``base/text``, each in the batch's own folder, overwritten on re-run.
    """
    rendered = counts.select("pageId", "window_start", files.formatted_line(counts).alias("line"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            rows.write.mode("overwrite").parquet(f"{base}/rows/batch_id={batch_id}")
            rows.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{base}/text/batch_id={batch_id}")
        finally:
            rows.unpersist()

    return start(rendered.writeStream.outputMode("append").foreachBatch(sink), checkpoint, available_now)


def slow_page_alerts(records: DataFrame, delay: str = DEFAULT_DELAY,
                     threshold: int = filters.SLOW_THRESHOLD_MS, within_ms: int = 60_000) -> DataFrame:
    """Streaming slow-page alerts from windows of each page's last interactions (see ``page_windows``).

    Only interactions with a log time move the watermark.
    """
    flat = U.flat_transactions(U.assess(records), RECORD, details=True)
    rows = flat.where(windows.is_timed(F.col("logTime")) & filters.is_interaction())
    return page_windows.slow_runs(rows, delay, threshold, within_ms)


def alerts_to_parquet(alerts: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return start(alerts.writeStream.outputMode("append").format("parquet").option("path", target), checkpoint, available_now)


def alerts_to_bulk_files(alerts: DataFrame, index: str, base: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Alerts as bulk action and document lines, appended as they are found."""
    lines = alert_plans.bulk_lines(alerts, index, ["partition", "offset", "pos"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            rows.write.mode("overwrite").parquet(f"{base}/lines/batch_id={batch_id}")
            files.write_bulk_lines(rows, f"{base}/bulk/batch_id={batch_id}", mode="overwrite")
        finally:
            rows.unpersist()

    return start(lines.writeStream.outputMode("append").foreachBatch(sink), checkpoint, available_now)


def console(df: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Print every new row of each micro-batch to standard output (append mode).

    The batch is worked out on all cores first; only its rows are then fetched one partition at a time.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}: {', '.join(batch.columns)}")
        rows = batch.persist()
        try:
            rows.count()
            for row in rows.toLocalIterator():
                print(*row, sep=" | ")
        finally:
            rows.unpersist()

    return start(df.writeStream.outputMode("append").foreachBatch(show), checkpoint, available_now)
