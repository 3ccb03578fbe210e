"""Pattern operators: fixed cases and random sequences against brute force.

Buckets are made tiny so matches and searches cross bucket borders often.
"""


import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagepulse.operators import patterns
from pagepulse.plans.alerts import slow_matches, slow_page_steps, slow_visit_steps
from tests.conftest import data_dir

T0 = 1704067200000
SCHEMA = "pageId string, logTime bigint, partition int, offset bigint, pos int, duration bigint, transactionType string"


def _frame(spark, events):
    rows = [(p, T0 + t, 0, i, 0, d, ty) for i, (p, t, d, ty) in enumerate(events)]
    return spark.createDataFrame(rows, SCHEMA)


def _ui(spec):
    """'time:duration' items on one page, all interactions."""
    out = []
    for item in spec.split():
        t, d = item.split(":")
        out.append(("p", int(t), None if d == "null" else int(float(d)), "user-interaction"))
    return out


CASES = [
    ("0:201 1000:300 2000:400", [2000]),
    ("0:300 1000:300", []),
    ("0:300 1:300 2:300 3:300 4:300", [2, 3, 4]),
    ("0:300 1:300 2:200 3:300 4:300 5:300", [5]),
    ("0:300 1:200.9 2:300", []),
    ("0:300 1:null 2:300 3:300", []),
    ("0:300 1:300 59999:300", [59999]),
    ("0:300 1:300 60000:300", []),
    ("0:300 50000:300 70000:300 80000:300", [80000]),
    ("58000:300 59000:300 61000:300", [61000]),
    ("0:300 0:300 0:100 0:300", []),
    ("0:300 0:300 0:300", [0]),
]


@pytest.mark.parametrize("bucket_ms", [60_000, 600_000])
@pytest.mark.parametrize("spec,ends", CASES)
def test_slow_cases(spark, spec, ends, bucket_ms):
    df = _frame(spark, _ui(spec)).withColumn("duration", F.coalesce("duration", F.lit(0)))
    got = sorted(r.logTime - T0 for r in slow_matches(df, bucket_ms=bucket_ms).collect())
    assert got == ends


def _brute_matches(events, within=60000, thr=200):
    pages = {}
    for i, (p, t, d, ty) in enumerate(events):
        pages.setdefault(p, []).append((t, i, d))
    out = set()
    for seq in pages.values():
        seq.sort()
        for j in range(2, len(seq)):
            a, b, c = seq[j - 2], seq[j - 1], seq[j]
            if a[2] > thr and b[2] > thr and c[2] > thr and c[0] - a[0] < within:
                out.add((c[1], a[1]))
    return out


events_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", ""]),
        st.integers(0, 400_000),
        st.sampled_from([0, 100, 200, 201, 500]),
        st.sampled_from(["user-interaction", "page-load", "route-change"]),
    ),
    min_size=0,
    max_size=60,
)


@settings(max_examples=25, deadline=None)
@given(events_strategy)
def test_consecutive_matches_property(spark, events):
    ui = [e for e in events if e[3] == "user-interaction"]
    df = _frame(spark, ui)
    got = {(r.offset, r.first_offset) for r in slow_matches(df, bucket_ms=60_000).collect()}
    assert got == _brute_matches(ui)


def _brute_next(events, a_type, is_b, c_type=None, within=None):
    pages = {}
    for i, e in enumerate(events):
        pages.setdefault(e[0], []).append((e[1], i, e))
    out = {}
    for seq in pages.values():
        seq.sort()
        for k, (t, i, e) in enumerate(seq):
            if e[3] != a_type:
                continue
            b = next(((t2, i2) for t2, i2, e2 in seq[k + 1 :] if is_b(e2)), None)
            if b is None:
                continue
            if c_type is not None:
                bpos = [x[1] for x in seq].index(b[1])
                if any(e2[3] == c_type for _, _, e2 in seq[k + 1 : bpos]):
                    continue
            if within is not None and not (b[0] - t < within):
                continue
            out[i] = (b[1], b[0] - t)
    return out


def _slow_ui(e):
    return e[3] == "user-interaction" and e[2] > 200


@settings(max_examples=25, deadline=None)
@given(events_strategy)
def test_followed_by_property(spark, events):
    df = _frame(spark, events)
    a = F.col("transactionType") == "page-load"
    b = (F.col("transactionType") == "user-interaction") & (F.col("duration") > 200)
    c = F.col("transactionType") == "route-change"
    for kwargs, brute in (
        ({}, _brute_next(events, "page-load", _slow_ui)),
        ({"forbidden": c}, _brute_next(events, "page-load", _slow_ui, c_type="route-change")),
        ({"within_ms": 60000}, _brute_next(events, "page-load", _slow_ui, within=60000)),
    ):
        got = {r.a_offset: (r.b_offset, r.gap_ms) for r in patterns.followed_by(df, a, b, bucket_ms=30_000, **kwargs).collect()}
        assert got == brute


@settings(max_examples=20, deadline=None)
@given(events_strategy)
def test_number_rows_property(spark, events):
    df = _frame(spark, events)
    out = patterns.number_rows(df, {"seq": None, "slow": F.col("duration") > 200}, bucket_ms=50_000).collect()
    pages = {}
    for i, e in enumerate(events):
        pages.setdefault(e[0], []).append((e[1], i, e))
    want = {}
    for seq in pages.values():
        seq.sort()
        slow = 0
        for n, (_, i, e) in enumerate(seq, 1):
            slow += e[2] > 200
            want[i] = (n, slow)
    assert {r.offset: (r.seq, r.slow) for r in out} == want


def _brute_chains(ui, within=60000):
    """Chains of back-to-back 3-slow matches per page, by slow rank."""
    pages = {}
    for i, (p, t, d, ty) in enumerate(ui):
        pages.setdefault(p, []).append((t, i, d))
    out = set()
    for seq in pages.values():
        seq.sort()
        slow = [k for k, x in enumerate(seq) if x[2] > 200]
        rank_of = {k: r for r, k in enumerate(slow, 1)}
        by_rank = {}
        for j in range(2, len(seq)):
            trio = seq[j - 2 : j + 1]
            if all(x[2] > 200 for x in trio) and trio[2][0] - trio[0][0] < within:
                by_rank[rank_of[j - 2]] = (trio[0], trio[2])
        for r, (first, _) in by_rank.items():
            n, rr = 0, r
            while rr in by_rank and by_rank[rr][1][0] - first[0] < within:
                n += 1
                out.add((first[1], n, by_rank[rr][1][0]))
                rr += 3
    return out


def test_group_repeat_example(spark):
    ui = [("p", t, d, "user-interaction") for t, d in [(0, 300), (1, 300), (2, 300), (3, 100), (4, 300), (5, 300), (6, 300)]]
    assert _brute_chains(ui) == {(0, 1, 2), (4, 1, 6), (0, 2, 6)}
    got = _spark_chains(spark, ui)
    assert got == {(0, 1, T0 + 2), (4, 1, T0 + 6), (0, 2, T0 + 6)}


def _spark_chains(spark, ui, bucket_ms=600_000):
    df = _frame(spark, ui)
    numbered = patterns.number_rows(df, {"slow_rank": F.col("duration") > 200}, bucket_ms=bucket_ms)
    m = slow_matches(numbered, distinct=False, bucket_ms=bucket_ms).withColumn("first_rank", F.col("slow_rank") - 2)
    chains = patterns.repeat_chains(m, "first_rank", "first_logTime", "logTime", carry=["first_offset"], bucket_ms=bucket_ms)
    return {(r.first_offset, r.repeats, r.end_logTime) for r in chains.collect()}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.just("p"), st.integers(0, 200_000), st.sampled_from([100, 300, 300, 300]),
                          st.just("user-interaction")), max_size=50))
def test_group_repeat_property(spark, ui):
    want = {(i, n, T0 + e) for i, n, e in _brute_chains(ui)}
    assert _spark_chains(spark, ui, bucket_ms=60_000) == want


@settings(max_examples=15, deadline=None)
@given(events_strategy)
def test_shortest_buckets_property(spark, events):
    """Buckets as short as the pattern's bound."""
    ui = [e for e in events if e[3] == "user-interaction"]
    df = _frame(spark, ui)
    got = {(r.offset, r.first_offset) for r in slow_matches(df, bucket_ms=60_000).collect()}
    assert got == _brute_matches(ui)
    numbered = patterns.number_rows(df, {"seq": None}, bucket_ms=60_000).collect()
    pages = {}
    for i, e in enumerate(ui):
        pages.setdefault(e[0], []).append((e[1], i))
    want = {i: n for seq in pages.values() for n, (_, i) in enumerate(sorted(seq), 1)}
    assert {r.offset: r.seq for r in numbered} == want


LOAD, ROUTE, CLICK = "page-load", "route-change", "user-interaction"


def _brute_steps(events, steps, within):
    """``steps``: (condition, forbidden since the step before) pairs; returns the offsets of each match's events."""
    pages = {}
    for i, e in enumerate(events):
        pages.setdefault(e[0], []).append((e[1], i, e))
    out = set()
    for seq in pages.values():
        seq.sort()
        for start, first in enumerate(seq):
            if not steps[0][0](first[2]):
                continue
            at, match = start, [first]
            for condition, forbidden in steps[1:]:
                later = next((j for j in range(at + 1, len(seq)) if condition(seq[j][2])), None)
                if later is None or any(forbidden(x[2]) for x in seq[at + 1 : later]):
                    break
                at = later
                match.append(seq[at])
            else:
                if within is None or match[-1][0] - first[0] < within:
                    out.add(tuple(x[1] for x in match))
    return out


@settings(max_examples=15, deadline=None)
@given(events_strategy, st.sampled_from([None, 60_000]))
def test_many_steps_property(spark, events, within):
    def leaves(e):
        return e[3] in (LOAD, ROUTE)

    def normal(e):
        return e[3] == CLICK and e[2] <= 200

    steps = [
        (lambda e: e[3] == LOAD, None), (_slow_ui, leaves), (_slow_ui, lambda e: leaves(e) or normal(e)), (leaves, normal),
    ]
    found = patterns.match_steps(_frame(spark, events), slow_visit_steps(), within_ms=within, bucket_ms=60_000)
    got = {(r.load_offset, r.slow1_offset, r.slow2_offset, r.exit_offset) for r in found.collect()}
    assert got == _brute_steps(events, steps, within)


@settings(max_examples=10, deadline=None)
@given(events_strategy)
def test_slow_page_rule_as_steps(spark, events):
    df = _frame(spark, [e for e in events if e[3] == CLICK])
    steps = {(r.last_offset, r.first_offset) for r in patterns.match_steps(df, slow_page_steps(), within_ms=60_000, bucket_ms=60_000).collect()}
    assert steps == {(r.offset, r.first_offset) for r in slow_matches(df, bucket_ms=60_000).collect()}


def test_slow_page_rule_as_steps_on_the_topic(spark):
    from pagepulse.plans import alerts

    folder = data_dir("sf0.01")
    rows = alerts.timed_interactions(alerts.flat_topic(spark, folder))
    found = patterns.match_steps(rows, slow_page_steps(), within_ms=60_000)
    got = {(r.pageId, r.last_partition, r.last_offset, r.last_pos, r.first_partition, r.first_offset, r.first_pos) for r in found.collect()}
    want = alerts.slow_page_matches(spark, folder).collect()
    assert got == {(r.pageId, r.partition, r.offset, r.pos, r.first_partition, r.first_offset, r.first_pos) for r in want} and got


def test_patterns_start_and_end_with_an_event(spark):
    step, gap = patterns.Step("a", F.lit(True)), patterns.Step("b", F.lit(True), absent=True)
    for steps in ([], [gap, step], [step, gap]):
        with pytest.raises(ValueError):
            patterns.match_steps(_frame(spark, _ui("0:1")), steps)
