"""Reports for dashboards: errors, durations, sessions and slow-page incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.operators import patterns, windows
from pagepulse.operators import unpack as U
from pagepulse.operators.filters import is_interaction
from pagepulse.plans.alerts import slow_interaction, slow_matches, timed_interactions
from pagepulse.plans.common import TOPIC_KEYS, assessed_topic, flat_topic, fresh_dir, write_table

# Incidents and the events during them meet in stretches of this length.
MEETING_MS = 10_000
FAILED_STATUS = 400
WATERMARK_DELAYS_MS = (10, 2_000, 60_000, 600_000, 3_600_000)


def _page_records(spark: SparkSession, tables_dir: str, name: str, details: tuple[str, ...] = ()) -> DataFrame:
    """All records with their page and session, parsed once and written for the steps that follow.

    Of the columns that only some reports need, those named in ``details`` are kept.
    """
    unused = {"recordName", "errorType", "errorMessage", "statusCode"} - set(details)
    rows = U.page_records(assessed_topic(spark, tables_dir), TOPIC_KEYS).drop(*unused)
    return write_table(rows, f"{fresh_dir(spark, name)}/records")


def _transactions(records: DataFrame) -> DataFrame:
    return records.where("kind = 'transaction'").withColumnRenamed("recordType", "transactionType")


def error_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exception type and message: occurrences, sessions and pages hit, first and last log time."""
    records = U.page_records(assessed_topic(spark, tables_dir), TOPIC_KEYS)
    return (
        records.where("kind = 'error'")
        .groupBy(F.col("errorType").alias("error_type"), F.col("errorMessage").alias("error_message"))
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.count_distinct("sessionId").alias("sessions"),
            F.count_distinct("pageId").alias("pages"),
            F.min("logTime").alias("first_logTime"),
            F.max("logTime").alias("last_logTime"),
        )
    )


def page_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 75th and 95th percentile of the durations of each page's transactions, by type.

    """
    return _duration_percentiles(flat_topic(spark, tables_dir), ["pageId", "transactionType"], "cnt", (50, 75, 95))


def _duration_percentiles(rows: DataFrame, group: list[str], count: str, percents: tuple[int, ...]) -> DataFrame:
    """Rows and duration percentiles of each group.

    A percentile is the least duration that at least so many percent of the
    group do not exceed. Equal durations are counted before they are put in
    order, so a busy group has one row for each different duration.
    """
    counted = rows.groupBy(*group, "duration").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    up_to = whole.orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("up_to", F.sum("n").over(up_to)).withColumn("cnt", F.sum("n").over(whole))

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("cnt") * p, F.col("duration"))).alias(f"p{p}")

    return ranked.groupBy(*group).agg(F.max("cnt").alias(count), *map(percentile, percents))


def backend_call_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per backend call: how often it is made and fails, how long it takes, and who depends on it.

    A call fails with an HTTP status of 400 or more; one without a status does not.
    """
    records = _page_records(spark, tables_dir, "backend_call_health", ("recordName", "statusCode"))
    calls = records.where("kind = 'span'").withColumnRenamed("recordName", "call")
    reach = calls.groupBy("call").agg(
        F.count_if(F.col("statusCode") >= FAILED_STATUS).alias("failed"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct("pageId").alias("pages"),
    )
    times = _duration_percentiles(calls, ["call"], "calls", (50, 95))
    return times.join(reach, "call").select("call", "calls", "failed", "p50", "p95", "sessions", "pages")


def error_preceding_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every browser error with the last user interaction of its session at or before it.

    Interactions of the error's own message have its log time and count as
    earlier. Errors without a session or log time have no interaction.
    """
    records = _page_records(
        spark, tables_dir, "error_preceding_interactions", ("recordName", "errorType", "errorMessage")
    )
    is_error = F.col("kind") == "error"
    own = ["partition", "offset", "pos"]
    interaction = F.struct(*own, "pageId", "recordName", "logTime")
    events = records.where(is_error | ((F.col("kind") == "transaction") & is_interaction("recordType")))
    events = events.withColumn("is_error", is_error).withColumn("interaction", F.when(~is_error, interaction))
    events = events.select(*own, "sessionId", "logTime", "errorType", "errorMessage", "is_error", "interaction")
    placed = (F.col("sessionId") != "") & F.col("logTime").isNotNull()
    found = patterns.last_known(
        events.where(placed), "interaction", "latest", key="sessionId", order=["logTime", "is_error", *own]
    )
    alone = events.where(~placed).withColumn("latest", F.col("interaction")).where("is_error")
    return found.where("is_error").unionByName(alone).select(
        *own,
        F.col("errorType").alias("error_type"),
        F.col("errorMessage").alias("error_message"),
        "sessionId",
        *[F.col(f"latest.{name}").alias(f"interaction_{name}") for name in [*own, "pageId"]],
        F.col("latest.recordName").alias("interaction_name"),
        F.try_subtract("logTime", "latest.logTime").alias("gap_ms"),
    )


def watermark_delay_costs(spark: SparkSession, tables_dir: str, delays_ms: tuple[int, ...] = WATERMARK_DELAYS_MS,
                          width_ms: int = windows.DEFAULT_WIDTH_MS) -> DataFrame:
    """What each watermark delay would cost the live page counts, were records to arrive one by one.

    A transaction is late by the time between the end of its window and the
    greatest log time that arrived before it, and is dropped by every delay
    up to that. So one count per page and window serves all delays.
    """
    flat = U.flat_transactions(assessed_topic(spark, tables_dir), [*TOPIC_KEYS, "broker_time"])
    start = windows.window_start_ms(F.col("logTime"), width_ms).alias("start")
    rows = flat.where(windows.is_timed(F.col("logTime"))).groupBy("broker_time", "pageId", start)
    rows = rows.agg(F.count(F.lit(1)).alias("n"), F.max("logTime").alias("latest"))
    rows = write_table(rows, f"{fresh_dir(spark, 'watermark_delay_costs')}/arrivals")
    met = windows.greatest_before(rows, "broker_time", "latest", "seen")
    late = rows.join(met, "broker_time").withColumn("late_ms", F.col("seen") - F.col("start") - width_ms)

    def dropped(delay: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("late_ms") >= delay, F.col("n"))), F.lit(0)).alias(f"dropped_{delay}")

    counts = late.groupBy("pageId", "start").agg(F.sum("n").alias("n"), *map(dropped, delays_ms))

    def cost(delay: int) -> Column:
        lost = F.col(f"dropped_{delay}")
        return F.struct(
            F.lit(delay).cast("bigint").alias("delay_ms"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("transactions"),
            F.coalesce(F.sum(lost), F.lit(0)).alias("dropped"),
            F.count_if(lost > 0).alias("wrong_counts"),
            F.count_if(lost == F.col("n")).alias("missing_counts"),
        )

    return counts.agg(F.array(*map(cost, delays_ms)).alias("costs")).select(F.inline("costs"))


def page_session_summary(spark: SparkSession, tables_dir: str, width_ms: int = windows.DEFAULT_WIDTH_MS) -> DataFrame:
    """Active sessions and slow interactions per page and tumbling window."""
    rows = flat_topic(spark, tables_dir).where(windows.is_timed(F.col("logTime")))
    start = windows.window_start_ms(F.col("logTime"), width_ms).alias("start")
    counts = rows.groupBy("pageId", start).agg(
        F.count_distinct("sessionId").alias("sessions"), F.count_if(slow_interaction()).alias("slow_interactions")
    )
    bounded = windows.with_window_bounds(counts, "start", width_ms)
    return bounded.select("pageId", "window_start", "window_end", "sessions", "slow_interactions")


def session_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's time span, pages in the order of its visits, slow interactions and errors.

    Transactions without a log time or session id belong to no journey. Only
    changes of page are gathered per session, not its transactions.
    """
    records = _page_records(spark, tables_dir, "session_journeys").where("sessionId <> ''")
    timed = _transactions(records).where("logTime IS NOT NULL")
    steps = patterns.with_previous(timed, "pageId", "previous", key="sessionId")
    visit = F.when(~F.col("pageId").eqNullSafe(F.col("previous")), F.struct(*patterns.ORDER, "pageId"))
    journeys = steps.groupBy("sessionId").agg(
        F.min("logTime").alias("start_logTime"),
        F.max("logTime").alias("end_logTime"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(slow_interaction()).alias("slow_interactions"),
        F.to_json(F.transform(F.array_sort(F.collect_list(visit)), lambda v: v["pageId"])).alias("page_path"),
    )
    errors = records.where("kind = 'error'").groupBy("sessionId").agg(F.count(F.lit(1)).alias("errors"))
    return journeys.join(errors, "sessionId", "left").withColumn("errors", F.coalesce("errors", F.lit(0).cast("bigint")))


def slow_page_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow-page matches that share interactions, folded into incidents, with errors and calls meanwhile.

    Interactions are numbered along their page; a match is three numbers in a
    row, so it shares one with the match before unless it ends three or more
    numbers later.
    """
    records = _page_records(spark, tables_dir, "slow_page_incidents")
    numbered = patterns.number_rows(timed_interactions(_transactions(records)), {"seq": None})
    numbered = write_table(numbered, f"{fresh_dir(spark, 'slow_page_incidents')}/numbered")
    matches = patterns.with_previous(slow_matches(numbered, distinct=False), "seq", "before")
    starts = F.coalesce(F.col("seq") - F.col("before") > 2, F.lit(True))
    matches = patterns.number_rows(matches, {"incident": starts})
    matches = write_table(matches, f"{fresh_dir(spark, 'slow_page_incidents')}/matches")

    incident = ["pageId", "incident"]
    first = F.min_by(F.struct("first_partition", "first_offset", "first_pos"), "seq").alias("first")
    incidents = matches.groupBy(*incident).agg(
        first,
        F.min("first_logTime").alias("start_logTime"),
        F.max("logTime").alias("end_logTime"),
        F.count(F.lit(1)).alias("alerts"),
        (F.max("seq") - F.min("seq") + 3).alias("interactions"),
    )
    members = matches.select(*incident, F.explode(F.sequence(F.col("seq") - 2, F.col("seq"))).alias("seq"))
    sessions = members.join(numbered.select("pageId", "seq", "sessionId"), ["pageId", "seq"])
    sessions = sessions.groupBy(*incident).agg(F.count_distinct("sessionId").alias("sessions"))
    meanwhile = _during(incidents, records.where("kind <> 'transaction' AND logTime IS NOT NULL"))
    out = incidents.join(sessions, incident).join(meanwhile, incident, "left")
    none = F.lit(0).cast("bigint")
    return out.select(
        "pageId",
        F.col("first.first_partition").alias("partition"),
        F.col("first.first_offset").alias("offset"),
        F.col("first.first_pos").alias("pos"),
        "start_logTime", "end_logTime", "alerts", "interactions", "sessions",
        F.coalesce("errors", none).alias("errors"),
        F.coalesce("calls", none).alias("calls"),
        "slowest_call",
    )


def _during(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Errors and calls on the page of each incident, from its first to its last interaction.

    An incident takes part in every stretch of time that it touches. Its
    interactions follow each other within a minute, so there are at most a few
    stretches for each of them.
    """
    spans = patterns.with_bucket(incidents, MEETING_MS, "start_logTime").withColumnRenamed(patterns.BUCKET, "from")
    spans = patterns.with_bucket(spans, MEETING_MS, "end_logTime")
    spans = spans.select(
        "pageId", "incident", "start_logTime", "end_logTime",
        F.explode(F.sequence(F.col("from"), F.col(patterns.BUCKET))).alias(patterns.BUCKET),
    )
    events = patterns.with_bucket(events.select("pageId", "kind", "logTime", "duration"), MEETING_MS)
    met = spans.join(events, ["pageId", patterns.BUCKET]).where("logTime BETWEEN start_logTime AND end_logTime")
    call = F.col("kind") == "span"
    return met.groupBy("pageId", "incident").agg(
        F.count_if(~call).alias("errors"), F.count_if(call).alias("calls"), F.max(F.when(call, F.col("duration"))).alias("slowest_call")
    )
