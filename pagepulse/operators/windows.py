"""Event time and tumbling-window counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH_MS = 10_000
# Largest magnitude of epoch milliseconds that is placed on the time line: what
# a timestamp can hold (microseconds in 64 bits), less a day for window bounds.
MAX_TIME_MS = 9_223_372_036_854_775 - 86_400_000


def is_timed(log_time: Column) -> Column:
    """A log time that can be turned into a timestamp and placed in a window."""
    return F.coalesce(log_time.between(-MAX_TIME_MS, MAX_TIME_MS), F.lit(False))


def assign_event_time(df: DataFrame, log_time: str = "logTime") -> DataFrame:
    """eventTime from epoch-millisecond logTime (UTC); untimed rows get epoch 0
    and ``timed = false`` so windows and patterns can leave them out."""
    timed = is_timed(F.col(log_time))
    return df.withColumn(
        "eventTime", F.timestamp_millis(F.when(timed, F.col(log_time)).otherwise(F.lit(0)))
    ).withColumn("timed", timed)


def window_start_ms(log_time: Column, width_ms: int = DEFAULT_WIDTH_MS) -> Column:
    """Epoch-aligned start of the [start, start + width) window holding log_time."""
    return log_time - F.pmod(log_time, F.lit(width_ms))


def greatest_before(rows: DataFrame, time: str, value: str, name: str) -> DataFrame:
    """For each different ``time``, the greatest ``value`` of all rows strictly before it, as ``name``.

    Times are put in order minute by minute; what came before a minute is
    taken from a summary with one row per minute.
    """
    times = rows.groupBy(time).agg(F.max(value).alias("_value")).withColumn("_minute", F.date_trunc("minute", time))
    before = (Window.unboundedPreceding, -1)
    inside = F.max("_value").over(Window.partitionBy("_minute").orderBy(time).rowsBetween(*before))
    minutes = times.groupBy("_minute").agg(F.max("_value").alias("_value"))
    earlier = F.max("_value").over(Window.orderBy("_minute").rowsBetween(*before))
    met = times.withColumn("_inside", inside).join(minutes.select("_minute", earlier.alias("_earlier")), "_minute")
    return met.select(time, F.greatest("_inside", "_earlier").alias(name))


def with_window_bounds(df: DataFrame, start_ms: str, width_ms: int) -> DataFrame:
    return df.withColumn("window_start", F.timestamp_millis(F.col(start_ms))).withColumn(
        "window_end", F.timestamp_millis(F.col(start_ms) + F.lit(width_ms))
    )


def tumble_counts(
    rows: DataFrame,
    group_cols: list[str],
    width_ms: int = DEFAULT_WIDTH_MS,
    count_col: str = "cnt",
    log_time: str = "logTime",
) -> DataFrame:
    """Count rows per group and tumbling window; untimed rows are left out.

    Rows are counted before and after one exchange by (group, window), and
    windows spread a hot group over many partitions.
    """
    ws = "_ws"
    keyed = rows.where(is_timed(F.col(log_time))).select(
        *group_cols, window_start_ms(F.col(log_time), width_ms).alias(ws)
    )
    counted = keyed.groupBy(*group_cols, ws).agg(F.count(F.lit(1)).alias(count_col))
    out = with_window_bounds(counted, ws, width_ms)
    return out.select(*group_cols, "window_start", "window_end", count_col)
