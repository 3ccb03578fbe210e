"""Streaming slow-page alerts from overlapping windows of each page.

A window spans twice the rule's time bound and a new one starts every bound, so
each run of slow interactions lies wholly in the window whose second half holds its
last event. When the watermark passes a window's end, its interactions are put in
(logTime, partition, offset, pos) order and the rule is tested on neighbours; only
runs that end in the second half are reported, so every alert is emitted once. All
state is kept by Spark's own operators and is evicted with the window.

Interactions at or behind the watermark are dropped as late when they arrive, by the
same step that drops redelivered records. A late one would otherwise still enter an
open window and change an order that alerts depend on.

The watermark runs on a clock that follows log times (``clock_ms``). Spark starts
every watermark at zero, so the clock starts in 1944; it slows down after 2201. Log
times in the wrong unit then neither stop the stream nor lose their order, and two log
times are never further apart on the clock than they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOCK_START_MS = -800_000_000_000  # log time at which the clock shows zero
CLOCK_SLOW_MS = 7_300_000_000_000  # log time from which the clock runs slower
CLOCK_SLOWER = 16_384  # times

ORDER = ["logTime", "partition", "offset", "pos"]
DETAILS = ["browserTime", "sessionId", "page_json"]


def clock_ms(log_time: Column) -> Column:
    """The clock's time for a log time: positive and never falling as log times rise."""
    late = F.greatest(log_time - CLOCK_SLOW_MS, F.lit(0))
    steady = F.least(log_time, F.lit(CLOCK_SLOW_MS)) - CLOCK_START_MS
    return F.greatest(steady + F.floor(late / CLOCK_SLOWER), F.lit(1)).cast("bigint")


def slow_runs(rows: DataFrame, delay: str, threshold: int, within_ms: int, length: int = 3) -> DataFrame:
    """One alert for each ``length`` adjacent slow interactions of a page within ``within_ms``, from the last one.

    ``rows`` are flat interactions with a log time and details, as a stream.
    """
    slow = F.coalesce(F.col("duration") > threshold, F.lit(False))
    rows = rows.withColumn("eventTime", F.timestamp_millis(clock_ms(F.col("logTime")))).withWatermark("eventTime", delay)
    once = rows.dropDuplicates(["topic", "partition", "offset", "pos", "eventTime"])
    window = F.window("eventTime", f"{2 * within_ms} milliseconds", f"{within_ms} milliseconds")
    # Only slow interactions can become alerts, so no others carry details.
    event = F.struct(*ORDER, slow.alias("slow"), "eventTime", *[F.when(slow, F.col(c)).alias(c) for c in DETAILS])
    pages = once.groupBy("pageId", window).agg(F.collect_list(event).alias("events"), F.bool_or(slow).alias("any_slow"))
    middle = F.col("window.start") + F.expr(f"INTERVAL {within_ms / 1000} SECONDS")
    pages = pages.where("any_slow").select("pageId", middle.alias("middle"), F.explode(F.array(F.array_sort("events"))).alias("events"))

    def ends_run(event: Column, place: Column) -> Column:
        run = [F.get("events", place - i) for i in range(1, length)]
        found = event["slow"] & (event["eventTime"] >= F.col("middle")) & (place >= length - 1)
        for earlier in run:
            found = found & F.coalesce(earlier["slow"], F.lit(False))
        return found & F.coalesce(F.try_subtract(event["logTime"], run[-1]["logTime"]) < within_ms, F.lit(False))

    alerts = pages.select("pageId", F.inline(F.filter("events", ends_run)))
    return alerts.select(
        "pageId", "partition", "offset", "pos", "logTime", "browserTime", "sessionId", F.col("page_json").alias("page")
    )
