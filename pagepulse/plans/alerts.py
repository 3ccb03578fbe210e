"""The slow-page rule: page sequences, matches, alerts and other patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import filters, patterns
from pagepulse.operators import unpack as U
from pagepulse.plans.common import (
    TOPIC_KEYS, assessed_topic, flat_topic, fresh_dir, split_rejects, without_topic, write_table,
)
from pagepulse.sinks import files

ALERT_COLUMNS = ["pageId", "partition", "offset", "pos", "logTime", "browserTime", "sessionId", "page"]


def staged_page_rows(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write the narrow per-page rows once, cutting lineage before the page-ordered work."""
    return write_table(rows, f"{fresh_dir(spark, name)}/rows")


def timed_interactions(flat: DataFrame) -> DataFrame:
    """User interactions with a log time: the events of every page pattern."""
    return flat.where(filters.is_interaction() & F.col("logTime").isNotNull())


def slow_matches(
    interactions: DataFrame,
    threshold: int = filters.SLOW_THRESHOLD_MS,
    length: int = 3,
    within_ms: int = patterns.DEFAULT_WITHIN_MS,
    order: list[str] | None = None,
    distinct: bool = True,
    bucket_ms: int = patterns.DEFAULT_BUCKET_MS,
    key: str = "pageId",
) -> DataFrame:
    """Slow, no normal, slow, no normal, slow within a minute, per page or other ``key``.

    Slow and normal are complements, so this is ``length`` adjacent slow
    interactions in the page order, first to last under ``within_ms``.
    """
    order = order or patterns.ORDER
    return patterns.consecutive_matches(
        interactions,
        filters.is_slow(threshold),
        length=length,
        within_ms=within_ms,
        key=key,
        order=order,
        first_cols=order,
        distinct=distinct,
        bucket_ms=bucket_ms,
    )


def alerts_from_matches(matches: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One alert per match, from its last event."""
    return matches.select(
        "pageId", *(extra or []), "partition", "offset", "pos", "logTime", "browserTime", "sessionId",
        F.col("page_json").alias("page"),
    )


def _topic_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed interactions with alert details; copies still present."""
    return timed_interactions(flat_topic(spark, tables_dir, details=True)).select(
        "topic", "partition", "offset", "pos", "pageId", "logTime", "duration",
        "browserTime", "sessionId", "page_json",
    )


def slow_page_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three adjacent slow interactions per page; last and first events."""
    rows = _topic_interactions(spark, tables_dir).select(
        "topic", "partition", "offset", "pos", "pageId", "logTime", "duration"
    )
    m = slow_matches(staged_page_rows(spark, rows, "slow_page_matches"), distinct=False)
    return m.select(
        "pageId", "partition", "offset", "pos", "logTime",
        "first_partition", "first_offset", "first_pos", F.col("first_logTime"),
    )


def with_slow_pages_only(rows: DataFrame) -> DataFrame:
    """Keep the page's JSON on slow interactions only: no other row can become an alert."""
    return rows.withColumn("page_json", F.when(slow_interaction(), F.col("page_json")))


def slow_page_alerts(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """The alert job in batch: alerts written as a table and read back, bad messages kept in a quarantine.

    ``base`` is the job's new output folder, by default one under the checkpoint folder.
    """
    base = base or fresh_dir(spark, "slow_page_alerts")
    rows = _good_interactions(spark, tables_dir, base)
    return write_table(alerts_from_matches(slow_matches(rows, distinct=False)), f"{base}/alerts")


def slow_page_alerts_by_session(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """The alert job with a sequence per page and session, so that clicks of different users never mix."""
    base = base or fresh_dir(spark, "slow_page_alerts_by_session")
    rows = _good_interactions(spark, tables_dir, base).withColumn("visit", F.struct("pageId", "sessionId"))
    return write_table(alerts_from_matches(slow_matches(rows, distinct=False, key="visit")), f"{base}/alerts")


def _good_interactions(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """Timed interactions with alert details, written under ``base`` together with the quarantine."""
    found = U.flat_with_rejects(assessed_topic(spark, tables_dir), TOPIC_KEYS, details=True)
    return timed_interactions(split_rejects(with_slow_pages_only(found), base))


def key_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's interactions numbered 1.. in the page order."""
    rows = without_topic(
        _topic_interactions(spark, tables_dir).select(
            "topic", "partition", "offset", "pos", "pageId", "logTime", "duration"
        )
    )
    rows = staged_page_rows(spark, rows, "key_by_page")
    numbered = patterns.number_rows(rows, {"seq": None})
    return numbered.select("partition", "offset", "pos", "pageId", "seq", "logTime", "duration")


def pattern_group_repeat(spark: SparkSession, tables_dir: str, length: int = 3,
                         within_ms: int = patterns.DEFAULT_WITHIN_MS) -> DataFrame:
    """Chains of back-to-back slow-page matches within a minute."""
    rows = without_topic(
        _topic_interactions(spark, tables_dir).select(
            "topic", "partition", "offset", "pos", "pageId", "logTime", "duration"
        )
    )
    rows = staged_page_rows(spark, rows, "pattern_group_repeat")
    numbered = patterns.number_rows(rows, {"slow_rank": filters.is_slow()})
    matches = slow_matches(
        numbered, length=length, within_ms=within_ms, distinct=False
    ).withColumn(
        "first_rank", F.col("slow_rank") - F.lit(length - 1)
    )
    chains = patterns.repeat_chains(
        matches,
        rank="first_rank",
        start_time="first_logTime",
        end_time="logTime",
        length=length,
        within_ms=within_ms,
        carry=["first_partition", "first_offset", "first_pos"],
    )
    return chains.select(
        "pageId", "first_partition", "first_offset", "first_pos", "repeats", "start_logTime", "end_logTime"
    )


def _timed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = without_topic(
        flat_topic(spark, tables_dir)
        .where("logTime IS NOT NULL")
        .select("topic", "partition", "offset", "pos", "pageId", "transactionType", "duration", "logTime")
    )
    return staged_page_rows(spark, rows, "page_events")


def of_type(name: str) -> Column:
    """Exact transaction-type test."""
    return F.col("transactionType") == F.lit(name)


PAGE_LOAD = "page-load"
ROUTE_CHANGE = "route-change"


def slow_interaction() -> Column:
    return filters.is_interaction() & filters.is_slow()


def pattern_followed_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A page load followed by the next slow interaction on the page."""
    return patterns.followed_by(
        _timed_events(spark, tables_dir), of_type(PAGE_LOAD), slow_interaction()
    )


def pattern_not_followed_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As followed-by, discarding matches with a route change in between."""
    return patterns.followed_by(
        _timed_events(spark, tables_dir), of_type(PAGE_LOAD), slow_interaction(), forbidden=of_type(ROUTE_CHANGE),
    )


def pattern_within(spark: SparkSession, tables_dir: str, within_ms: int = patterns.DEFAULT_WITHIN_MS) -> DataFrame:
    """Followed-by matches whose B comes less than a minute after A."""
    return patterns.followed_by(
        _timed_events(spark, tables_dir), of_type(PAGE_LOAD), slow_interaction(), within_ms=within_ms,
    )


def slow_page_steps(threshold: int = filters.SLOW_THRESHOLD_MS) -> list[patterns.Step]:
    """The slow-page rule as a pattern over interactions: slow, no normal, slow, no normal, slow."""
    slow, normal = filters.is_slow(threshold), filters.is_normal(threshold)
    return [
        patterns.Step("first", slow),
        patterns.Step("calm1", normal, absent=True),
        patterns.Step("second", slow),
        patterns.Step("calm2", normal, absent=True),
        patterns.Step("last", slow),
    ]


def slow_visit_steps() -> list[patterns.Step]:
    """A page load, two slow interactions in a row and then a navigation, by which the user leaves."""
    navigation = F.col("transactionType").isin(PAGE_LOAD, ROUTE_CHANGE)
    normal = filters.is_interaction() & filters.is_normal()
    return [
        patterns.Step("load", of_type(PAGE_LOAD)),
        patterns.Step("left_early", navigation, absent=True),
        patterns.Step("slow1", slow_interaction()),
        patterns.Step("left_or_recovered", navigation | normal, absent=True),
        patterns.Step("slow2", slow_interaction()),
        patterns.Step("recovered", normal, absent=True),
        patterns.Step("exit", navigation),
    ]


def slow_visit_exits(spark: SparkSession, tables_dir: str, within_ms: int = patterns.DEFAULT_WITHIN_MS) -> DataFrame:
    """Visits cut short after slowness: within a minute of a page load, two slow interactions and a navigation."""
    rows = without_topic(flat_topic(spark, tables_dir)).where("logTime IS NOT NULL AND sessionId <> ''")
    coords = ["partition", "offset", "pos", "pageId", "logTime", "duration"]
    rows = staged_page_rows(spark, rows.select("sessionId", "transactionType", *coords), "session_events")
    found = patterns.match_steps(rows, slow_visit_steps(), within_ms=within_ms, key="sessionId", coords=coords)
    return found.select(
        "sessionId", *[F.col(f"load_{c}").alias(c) for c in coords[:4]], F.col("load_logTime").alias("start_logTime"),
        *[f"exit_{c}" for c in coords[:4]], F.col("exit_logTime").alias("end_logTime"),
        F.greatest("slow1_duration", "slow2_duration").alias("slowest"),
    )


def bulk_lines(alerts: DataFrame, index: str, keys: list[str]) -> DataFrame:
    page = F.try_parse_json(F.col("page"))
    return alerts.select(
        *keys,
        files.action_line(index).alias("action_line"),
        files.alert_document_line(
            {
                "logTime": F.col("logTime"),
                "browserTime": F.col("browserTime"),
                "sessionId": F.col("sessionId"),
                "page": page,
            }
        ).alias("document_line"),
    )


DEFAULT_INDEX = "rum-slow-page"


def alert_index_bulk_files(spark: SparkSession, tables_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Slow-page alerts as search-index bulk files (action, then document)."""
    base = fresh_dir(spark, "alert_bulk")
    alerts = slow_page_alerts(spark, tables_dir)
    lines = write_table(bulk_lines(alerts, index, ["partition", "offset", "pos"]), f"{base}/lines")
    files.write_bulk_lines(lines, f"{base}/bulk")
    return lines
