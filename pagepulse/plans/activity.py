"""Page activity: event time, the transaction table and tumbling counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import filters, windows
from pagepulse.operators import unpack as U
from pagepulse.plans.common import (
    TOPIC_KEYS, assessed_topic, flat_topic, fresh_dir, split_rejects, without_topic, write_table,
)
from pagepulse.sinks import files

TABLE_COLUMNS = ["transactionType", "sessionId", "pageId", "logTime", "duration", "eventTime"]
RECORD_COORDS = ["topic", "partition", "offset", "pos"]


def event_time_rows(flat: DataFrame) -> DataFrame:
    return windows.assign_event_time(flat)


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """eventTime and the timed flag for every flattened transaction."""
    rows = without_topic(flat_topic(spark, tables_dir).select(*RECORD_COORDS, "logTime"))
    return windows.assign_event_time(rows).select("partition", "offset", "pos", "logTime", "eventTime", "timed")


def transaction_table(flat: DataFrame) -> DataFrame:
    """Five fields plus eventTime, the column windows are computed on."""
    return windows.assign_event_time(flat).select(
        *[c for c in RECORD_COORDS if c in flat.columns], *TABLE_COLUMNS
    )


def stream_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction table over all topic records."""
    return without_topic(transaction_table(flat_topic(spark, tables_dir)))


def table_select_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five table columns of the user interactions."""
    table = stream_to_table(spark, tables_dir)
    return table.where(filters.is_interaction()).select(
        "partition", "offset", "pos", "transactionType", "sessionId", "pageId", "duration", "eventTime"
    )


def _flat_for_counts(spark: SparkSession, tables_dir: str, group: list[str]) -> DataFrame:
    return flat_topic(spark, tables_dir).select(*group, "logTime")


def count_by(spark: SparkSession, tables_dir: str, group: list[str], count_col: str = "cnt",
             width_ms: int = windows.DEFAULT_WIDTH_MS) -> DataFrame:
    """Transactions per group and tumbling window."""
    rows = _flat_for_counts(spark, tables_dir, group)
    return windows.tumble_counts(rows, group, width_ms, count_col)


def tumble_count_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by(spark, tables_dir, ["pageId"])


def tumble_count_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by(spark, tables_dir, ["sessionId"])


def tumble_count_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of session ids (never null) per window, with the window bounds."""
    return count_by(spark, tables_dir, [])


def tumble_count_with_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per window; the count column is named sessionId (it holds a count, not an id)."""
    return count_by(spark, tables_dir, [], count_col="sessionId").select("sessionId", "window_start", "window_end")


def page_activity_counts(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """The count job in batch: counts written as a table and read back, bad messages kept in a quarantine.

    ``base`` is the job's new output folder, by default one under the checkpoint folder.
    """
    base = base or fresh_dir(spark, "page_activity_counts")
    found = U.flat_with_rejects(assessed_topic(spark, tables_dir), TOPIC_KEYS)
    rows = split_rejects(found.select(*TOPIC_KEYS, "reason", "message", "pageId", "logTime"), base)
    return write_table(windows.tumble_counts(rows, ["pageId"]), f"{base}/counts")


PAGE_COUNT_SQL = """
SELECT pageId,
       window.start AS window_start,
       window.end AS window_end,
       count(pageId) AS cnt
FROM {view}
WHERE logTime BETWEEN -{max_ms} AND {max_ms}
GROUP BY pageId, window(eventTime, '10 seconds')
"""


def view_sql_scan(spark: SparkSession, tables_dir: str, view: str = "rumTable") -> DataFrame:
    """Register the transaction table as a view and count pages in SQL; ``scan_view`` reads the view by name."""
    stream_to_table(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(PAGE_COUNT_SQL.format(view=view, max_ms=windows.MAX_TIME_MS))


def scan_view(spark: SparkSession, view: str = "rumTable") -> DataFrame:
    """The registered transaction table, scanned by name."""
    return spark.table(view)


def window_counts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-page window counts written as header-less CSV and read back."""
    path = f"{fresh_dir(spark, 'window_counts_csv')}/csv"
    files.write_csv_counts(tumble_count_with_bounds(spark, tables_dir), path)
    return files.read_csv_counts(spark, path)


def formatted_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page counts rendered as ``name : value | `` lines in a text folder."""
    base = fresh_dir(spark, "formatted_text_lines")
    counts = page_activity_counts(spark, tables_dir)
    lines = write_table(
        counts.select("pageId", "window_start", files.formatted_line(counts).alias("line")), f"{base}/lines"
    )
    lines.select(F.col("line").alias("value")).write.text(f"{base}/text")
    return lines
