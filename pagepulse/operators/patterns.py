"""Ordered event patterns per page, computed with windows instead of a
per-key automaton.

Every pattern works on one page's events in the total order ``order``
(by default ``logTime, partition, offset, pos``). A busy page can hold a
large share of all events, so no operator here puts a whole page in one
window partition. Events are split into time buckets of ``bucket_ms``:

* patterns bounded in time (``consecutive_matches``) copy the last
  ``within_ms`` of each bucket into the next one, so every match lies
  wholly inside one (page, bucket) partition;
* running numbers (``number_rows``) and "next event of a kind" searches
  (``next_of_kind``) are computed inside each bucket and completed with a
  small per-(page, bucket) summary carried across buckets.

The summaries hold one row per (page, bucket), so they grow with the number
of pages and the time span, not with the events.

A bucket is a fixed stretch of time, whatever a page's first and last events
are, so a stray log time cannot widen the buckets of a busy page. Buckets are
numbered from the epoch; every integer log time has one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["logTime", "partition", "offset", "pos"]
DEFAULT_BUCKET_MS = 300_000
DEFAULT_WITHIN_MS = 60_000

BUCKET = "_bucket"


def with_bucket(rows: DataFrame, bucket_ms: int, log_time: str = "logTime") -> DataFrame:
    """Number the stretch of ``bucket_ms`` that holds each log time (rounding down before 1970 too)."""
    whole = F.expr(f"`{log_time}` div {bucket_ms}L")
    return rows.withColumn(BUCKET, whole - F.when(F.col(log_time) % bucket_ms < 0, 1).otherwise(0))


def with_parts(rows: DataFrame, within_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS, log_time: str = "logTime") -> DataFrame:
    """Deal rows to parts so that all rows less than ``within_ms`` before a row are in the part of its bucket.

    A row goes to the part ``_part`` of its own bucket, and near the bucket's
    end to the next one as well.
    """
    spills = F.pmod(F.col(log_time), F.lit(bucket_ms)) >= bucket_ms - within_ms
    own = F.col(BUCKET)
    parts = F.when(spills, F.array(own, own + 1)).otherwise(F.array(own))
    return with_bucket(rows, bucket_ms, log_time).withColumn("_part", F.explode(parts))


def consecutive_matches(
    rows: DataFrame,
    predicate: Column,
    length: int = 3,
    within_ms: int = DEFAULT_WITHIN_MS,
    key: str = "pageId",
    order: list[str] | None = None,
    first_cols: list[str] | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    distinct: bool = True,
    log_time: str = "logTime",
) -> DataFrame:
    """Runs of ``length`` adjacent rows that all satisfy ``predicate`` and
    whose last logTime is less than ``within_ms`` after the first.

    Runs overlap: n qualifying rows in a row give n - length + 1 matches.
    A row that fails the predicate breaks every run through it. Returns the
    last row of each match with its columns, plus ``first_<col>`` for each
    of ``first_cols`` taken from the first row. ``distinct`` drops repeated
    copies of a row inside the same single shuffle.
    """
    if bucket_ms < within_ms:
        raise ValueError("bucket_ms must be at least within_ms")
    order = order or ORDER
    first_cols = first_cols or order
    lt = F.col(log_time)
    parts = with_parts(rows.where(lt.isNotNull()), within_ms, bucket_ms, log_time).withColumn(
        "_hit", F.coalesce(predicate, F.lit(False))
    )
    parts = parts.repartition(F.col(key), F.col("_part"))
    if distinct:
        parts = parts.distinct()
    w = Window.partitionBy(key, "_part").orderBy(*order)
    back = length - 1
    cond = F.col("_hit")
    for i in range(1, length):
        cond = cond & F.coalesce(F.lag("_hit", i).over(w), F.lit(False))
    cond = cond & F.coalesce(F.try_subtract(lt, F.lag(log_time, back).over(w)) < within_ms, F.lit(False))
    firsts = [F.lag(c, back).over(w).alias(f"first_{c}") for c in first_cols]
    return (
        parts.select(*rows.columns, "_part", BUCKET, cond.alias("_match"), *firsts)
        .where(F.col("_match") & (F.col("_part") == F.col(BUCKET)))
        .drop("_part", BUCKET, "_match")
    )


def number_rows(
    rows: DataFrame,
    counters: dict[str, Column | None],
    key: str = "pageId",
    order: list[str] | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    log_time: str = "logTime",
) -> DataFrame:
    """Running 1-based counts per key in ``order``, without a per-key sort.

    For each ``name: predicate`` the column ``name`` counts the rows up to
    and including this one that satisfy the predicate (all rows when it is
    None). Counts are local to a (key, bucket) partition, then shifted by the
    totals of the key's earlier buckets.
    """
    order = order or ORDER
    flags = {n: (F.lit(1) if p is None else F.when(p, 1).otherwise(0)) for n, p in counters.items()}
    base = with_bucket(rows, bucket_ms, log_time)
    for n, f in flags.items():
        base = base.withColumn(f"_f_{n}", f)
    base = base.repartition(F.col(key), F.col(BUCKET))
    running = Window.partitionBy(key, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.select(
        *base.columns, *[F.sum(f"_f_{n}").over(running).alias(f"_l_{n}") for n in counters]
    )
    totals = base.groupBy(key, BUCKET).agg(*[F.sum(f"_f_{n}").alias(f"_t_{n}") for n in counters])
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, BUCKET, *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in counters]
    )
    joined = local.join(offsets, [key, BUCKET])
    out = joined.select(
        *rows.columns, *[(F.col(f"_o_{n}") + F.col(f"_l_{n}")).cast("bigint").alias(n) for n in counters]
    )
    return out


def with_previous(
    rows: DataFrame,
    value: str,
    name: str,
    key: str = "pageId",
    order: list[str] | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    log_time: str = "logTime",
) -> DataFrame:
    """Add ``name``, the non-null ``value`` of the key's row before this one in ``order``; null on the first row.

    The first row of each (key, bucket) takes the last value of the key's
    bucket before, from a summary with one row per (key, bucket).
    """
    order = order or ORDER
    base = with_bucket(rows, bucket_ms, log_time).repartition(F.col(key), F.col(BUCKET))
    inside = Window.partitionBy(key, BUCKET).orderBy(*order)
    local = base.withColumn("_inside", F.lag(value).over(inside))
    lasts = base.groupBy(key, BUCKET).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(key).orderBy(BUCKET))
    joined = local.join(lasts.select(key, BUCKET, before.alias("_before")), [key, BUCKET])
    return joined.select(*rows.columns, F.coalesce("_inside", "_before").alias(name))


def last_known(
    rows: DataFrame,
    value: str,
    name: str,
    key: str = "pageId",
    order: list[str] | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    log_time: str = "logTime",
) -> DataFrame:
    """Add ``name``, the last non-null ``value`` of the key up to and including this row in ``order``.

    Where a (key, bucket) has none yet, the value comes from the key's last
    bucket that has one, through a summary with one row per (key, bucket).
    """
    order = order or ORDER
    base = with_bucket(rows, bucket_ms, log_time).repartition(F.col(key), F.col(BUCKET))
    inside = Window.partitionBy(key, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("_inside", F.last(value, ignorenulls=True).over(inside))
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    lasts = base.groupBy(key, BUCKET).agg(F.max_by(value, place).alias("_last"))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = F.last("_last", ignorenulls=True).over(earlier)
    joined = local.join(lasts.select(key, BUCKET, before.alias("_before")), [key, BUCKET])
    return joined.select(*rows.columns, F.coalesce("_inside", "_before").alias(name))


def next_of_kind(
    rows: DataFrame,
    kinds: dict[str, Column],
    fields: list[str],
    key: str = "pageId",
    order: list[str] | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    log_time: str = "logTime",
) -> DataFrame:
    """For every row, the first later row (in ``order``) of each kind.

    ``kinds`` maps an output name to a predicate; each output is a struct of
    ``order`` then ``fields`` of that next row, null when there is none, so
    two outputs compare by their place in the order. Within a bucket a
    descending running ``last(ignorenulls)`` finds it in one pass; across
    buckets the earliest row of each kind per (key, bucket) is carried back
    over the following buckets.
    """
    order = order or ORDER
    cols = order + [f for f in fields if f not in order]
    base = with_bucket(rows, bucket_ms, log_time)
    base = base.repartition(F.col(key), F.col(BUCKET))
    desc = Window.partitionBy(key, BUCKET).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    marked = {n: F.when(p, F.struct(*cols)) for n, p in kinds.items()}
    local = base.select(
        *base.columns, *[F.last(m, ignorenulls=True).over(desc).alias(f"_in_{n}") for n, m in marked.items()]
    )
    firsts = base.groupBy(key, BUCKET).agg(*[F.min(m).alias(f"_first_{n}") for n, m in marked.items()])
    later = Window.partitionBy(key).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = firsts.select(
        key, BUCKET, *[F.last(f"_first_{n}", ignorenulls=True).over(later).alias(f"_after_{n}") for n in kinds]
    )
    joined = local.join(carried, [key, BUCKET])
    return joined.select(
        *rows.columns, *[F.coalesce(f"_in_{n}", f"_after_{n}").alias(n) for n in kinds]
    )


def followed_by(
    events: DataFrame,
    step_a: Column,
    step_b: Column,
    forbidden: Column | None = None,
    within_ms: int | None = None,
    key: str = "pageId",
    order: list[str] | None = None,
    coords: list[str] | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Each A with the first B after it; skipped rows in between are ignored.

    ``forbidden``: the match is discarded (not moved to a later B) when a
    forbidden row lies strictly between A and its B. ``within_ms``: the match
    is discarded when B.logTime - A.logTime is not below it.
    Returns key, a_<coord>, b_<coord> and gap_ms.
    """
    order = order or ORDER
    coords = coords or ["partition", "offset", "pos"]
    kinds = {"_b": step_b}
    if forbidden is not None:
        kinds["_c"] = forbidden
    tagged = events.withColumn("_is_a", F.coalesce(step_a, F.lit(False)))
    found = next_of_kind(tagged, kinds, coords, key=key, order=order, bucket_ms=bucket_ms)
    m = found.where(F.col("_is_a") & F.col("_b").isNotNull())
    if forbidden is not None:
        m = m.where(F.col("_c").isNull() | (F.col("_c") > F.col("_b")))
    m = m.withColumn("gap_ms", F.try_subtract("_b.logTime", "logTime"))
    if within_ms is not None:
        m = m.where(F.col("gap_ms") < F.lit(within_ms))
    return m.select(
        key,
        *[F.col(c).alias(f"a_{c}") for c in coords],
        *[F.col(f"_b.{c}").alias(f"b_{c}") for c in coords],
        "gap_ms",
    )


@dataclass(frozen=True)
class Step:
    """One step of a pattern: a condition that an event meets or, if ``absent``, that no event in between may meet."""

    name: str
    condition: Column
    absent: bool = False


def match_steps(
    events: DataFrame,
    steps: list[Step],
    within_ms: int | None = None,
    key: str = "pageId",
    order: list[str] | None = None,
    coords: list[str] | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    log_time: str = "logTime",
) -> DataFrame:
    """Matches of a pattern of any number of steps on each key's events.

    Every event that meets the first step starts a match. Each later step
    takes the first event after the step before that meets it; others are
    skipped. The match is discarded, not moved on, if an event between two
    steps meets an ``absent`` step listed between them, or if its last event is
    not less than ``within_ms`` after its first. Returns the key and, for each
    step that is not absent, ``<step>_<column>`` for each of ``coords``.

    The search runs from the last step to the first. Once every event knows how
    the rest of the pattern goes on from it, the step before only needs the next
    event that either meets the step or is forbidden. With a time bound this is
    one shuffle and one sort: each bucket also gets the first ``within_ms`` of
    the next one. Without a bound, each step carries one row per key and bucket
    to earlier buckets.
    """
    if not steps or steps[0].absent or steps[-1].absent:
        raise ValueError("a pattern starts and ends with a step that an event meets")
    if within_ms is not None and bucket_ms < within_ms:
        raise ValueError("bucket_ms must be at least within_ms")
    order = order or ORDER
    coords = coords or ["partition", "offset", "pos"]
    captured = list(dict.fromkeys([log_time, *coords]))
    rows = events.where(F.col(log_time).isNotNull())
    if within_ms is not None:
        early = F.pmod(F.col(log_time), F.lit(bucket_ms)) < within_ms
        parts = F.when(early, F.array(BUCKET, F.col(BUCKET) - 1)).otherwise(F.array(BUCKET))
        rows = with_bucket(rows, bucket_ms, log_time).withColumn("_part", F.explode(parts)).repartition(F.col(key), F.col("_part"))

    # _rest: the events that complete the pattern from a row on, one struct per step; null if it cannot be completed.
    itself = F.struct(*captured)
    met = [step for step in steps if not step.absent]
    rows = rows.withColumn("_rest", F.when(met[-1].condition, F.struct(itself.alias(met[-1].name))))
    carried = [met[-1].name]
    forbidden: list[Column] = []
    later = met[-1]
    for step in reversed(steps[:-1]):
        if step.absent:
            forbidden.append(step.condition)
            continue
        decides = reduce(lambda x, y: x | y, [F.coalesce(c, F.lit(False)) for c in [later.condition, *forbidden]])
        if within_ms is None:
            found = next_of_kind(rows, {"_next": decides}, ["_rest"], key=key, order=order, bucket_ms=bucket_ms, log_time=log_time)
        else:
            back = Window.partitionBy(key, "_part").orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
            found = rows.withColumn("_next", F.last(F.when(decides, F.struct("_rest")), ignorenulls=True).over(back))
        rest = F.col("_next._rest")
        together = F.struct(itself.alias(step.name), *[rest[name].alias(name) for name in carried])
        rows = found.withColumn("_rest", F.when(step.condition & rest.isNotNull(), together)).drop("_next")
        carried, forbidden, later = [step.name, *carried], [], step

    matches = rows.where(F.col("_rest").isNotNull())
    if within_ms is not None:
        span = F.try_subtract(F.col(f"_rest.{carried[-1]}.{log_time}"), F.col(log_time))
        matches = matches.where((F.col("_part") == F.col(BUCKET)) & (span < within_ms))
    return matches.select(key, *[F.col(f"_rest.{name}.{c}").alias(f"{name}_{c}") for name in carried for c in coords])


def repeat_chains(
    matches: DataFrame,
    rank: str,
    start_time: str,
    end_time: str,
    length: int = 3,
    within_ms: int = DEFAULT_WITHIN_MS,
    key: str = "pageId",
    carry: list[str] | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Chains of back-to-back repeats of a ``length``-step pattern.

    ``matches`` has one row per match with ``rank``, the running number of
    its first event among qualifying events. The repeat after a match at
    rank r is the match at rank r + length; a chain is one or more repeats
    in a row, and is reported when its last end time is less than
    ``within_ms`` after its first start. Returns each chain's first match
    (``carry`` columns), ``repeats`` and ``end_logTime`` of its last match.

    Matches are bucketed by start time; the first ``within_ms`` of each
    bucket is copied into the previous one, so every chain lies inside the
    bucket where it starts. End times rise along a chain, so the last repeat a
    match reaches follows from one running count of the ends before its time
    limit, and each reported chain is looked up by its last repeat.
    """
    carry = carry or []
    st = F.col(start_time)
    base = with_bucket(matches, bucket_ms, start_time)
    back = F.pmod(st, F.lit(bucket_ms)) < within_ms
    own = F.col(BUCKET)
    parts = base.withColumn("_part", F.explode(F.when(back, F.array(own, own - 1)).otherwise(F.array(own))))
    parts = parts.withColumn("_class", F.pmod(F.col(rank), F.lit(length))).repartition(F.col(key), F.col("_part"), F.col("_class"))
    # Ranks of an unbroken chain rise in step with the rows, so their difference names the chain.
    step = F.row_number().over(Window.partitionBy(key, "_part", "_class").orderBy(rank))
    parts = parts.withColumn("_step", step).withColumn("_chain", F.expr(f"`{rank}` div {length}") - F.col("_step"))
    chain = [key, "_part", "_class", "_chain"]

    end = F.struct(F.col(end_time).alias("_time"), F.lit(1).alias("_is_end"))
    limit = F.struct((st + within_ms).alias("_time"), F.lit(0).alias("_is_end"))
    marks = parts.select(*chain, "_step", start_time, *carry, BUCKET, F.inline(F.array(end, limit)))
    before = Window.partitionBy(*chain).orderBy("_time", "_is_end").rowsBetween(Window.unboundedPreceding, 0)
    first = F.min("_step").over(Window.partitionBy(*chain))
    reached = marks.withColumn("_last", first + F.sum("_is_end").over(before) - 1).where((F.col("_is_end") == 0) & (F.col("_part") == own))
    chains = reached.select(
        *chain, start_time, *carry, F.posexplode(F.sequence(F.col("_step").cast("long"), F.col("_last"))).alias("_i", "_at")
    )
    ends = parts.select(*chain, F.col("_step").cast("long").alias("_at"), F.col(end_time).alias("end_logTime"))
    return chains.join(ends, [*chain, "_at"]).select(
        key, *carry, (F.col("_i") + 1).cast("int").alias("repeats"), F.col(start_time).alias("start_logTime"), "end_logTime"
    )
