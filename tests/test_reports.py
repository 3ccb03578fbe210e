"""The dashboard reports against the plain-Python model on small real tables."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pagepulse.plans import alerts, reports
from tests import model
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    """The folder, its flat transactions, and its spans and errors."""
    folder = data_dir(request.param)
    flat, others = [], []
    for r in model.topic_records(pq.read_table(f"{folder}/rum_messages.parquet").to_pylist()):
        reason, objs = model.assess(model.decode(r["value"]))
        if reason:
            continue
        names = [model.as_text(model.at_path(x, ["name"])) for x in model.records(objs, "transaction")]
        place = {"partition": r["partition"], "offset": r["offset"], "arrival": r["timestamp"]}
        flat += [x | place | {"name": name} for x, name in zip(model.flat(objs), names)]
        ctx = model.context(objs)
        for kind in ("span", "error"):
            for pos, body in enumerate(model.records(objs, kind)):
                if body is not None:
                    others.append({
                        "partition": r["partition"], "offset": r["offset"], "pos": pos,
                        "kind": kind, "body": body, "logTime": ctx["logTime"],
                        "sessionId": model.as_text(model.at_path(ctx["extra"], ["session", "id"])),
                        "pageId": model.as_text(model.at_path(ctx["extra"], ["currentPage", "id"])),
                    })
    return folder, flat, others


def _order(x):
    return x["logTime"], x["partition"], x["offset"], x["pos"]


def _slow(x):
    return x["transactionType"] == "user-interaction" and x["duration"] > 200


def _groups(rows, *keys):
    groups = defaultdict(list)
    for x in rows:
        groups[tuple(x[k] for k in keys)].append(x)
    return groups


def test_error_impact(spark, case):
    folder, _, others = case
    want = set()
    errors = [x | {n: model.as_text(model.at_path(x["body"], ["exception", n])) for n in ("type", "message")}
              for x in others if x["kind"] == "error"]
    for key, rows in _groups(errors, "type", "message").items():
        times = [x["logTime"] for x in rows if x["logTime"] is not None]
        want.add((*key, len(rows), len({x["sessionId"] for x in rows}), len({x["pageId"] for x in rows}),
                  min(times, default=None), max(times, default=None)))
    got = reports.error_impact(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_page_duration_percentiles(spark, case):
    folder, flat, _ = case
    want = set()
    for key, rows in _groups(flat, "pageId", "transactionType").items():
        durations = sorted(x["duration"] for x in rows)
        want.add((*key, len(rows), *(durations[-(-p * len(rows) // 100) - 1] for p in (50, 75, 95))))
    assert {tuple(r) for r in reports.page_duration_percentiles(spark, folder).collect()} == want


def test_page_session_summary(spark, case):
    folder, flat, _ = case
    # Log times that a timestamp cannot hold have no window.
    timed = [x | {"start": x["logTime"] // 10_000 * 10_000} for x in flat if x["logTime"] is not None and abs(x["logTime"]) < 9 * 10**15]
    want = {(*key, len({x["sessionId"] for x in rows}), sum(map(_slow, rows))) for key, rows in _groups(timed, "pageId", "start").items()}
    got = reports.page_session_summary(spark, folder).selectExpr("pageId", "unix_millis(window_start)", "sessions", "slow_interactions")
    assert {tuple(r) for r in got.collect()} == want


def test_session_journeys(spark, case):
    folder, flat, others = case
    want = {}
    errors = _groups([x for x in others if x["kind"] == "error"], "sessionId")
    for key, rows in _groups([x for x in flat if x["logTime"] is not None and x["sessionId"]], "sessionId").items():
        rows.sort(key=_order)
        path = [x["pageId"] for i, x in enumerate(rows) if not i or rows[i - 1]["pageId"] != x["pageId"]]
        want[key[0]] = (rows[0]["logTime"], rows[-1]["logTime"], len(rows), sum(map(_slow, rows)), path, len(errors.get(key, [])))
    got = reports.session_journeys(spark, folder).collect()
    assert {r[0]: (*r[1:5], json.loads(r.page_path), r.errors) for r in got} == want


def _interactions(flat):
    return [x for x in flat if x["transactionType"] == "user-interaction" and x["logTime"] is not None]


def test_slow_page_alerts_by_session(spark, case):
    folder, flat, _ = case
    want = set()
    for visit in _groups(_interactions(flat), "pageId", "sessionId").values():
        want |= {(x["partition"], x["offset"], x["pos"], x["browserTime"]) for x, _ in model.slow_alerts(visit, _order)}
    got = alerts.slow_page_alerts_by_session(spark, folder).select("partition", "offset", "pos", "browserTime").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_slow_page_incidents(spark, case):
    folder, flat, others = case
    want = set()
    for (page,), rows in _groups(_interactions(flat), "pageId").items():
        rows.sort(key=_order)
        found = []  # each incident: interactions by number, and its matches
        for i in range(2, len(rows)):
            run = rows[i - 2 : i + 1]
            if all(map(_slow, run)) and run[-1]["logTime"] - run[0]["logTime"] < 60_000:
                if not found or not found[-1][0] & {i - 2, i - 1, i}:
                    found.append([set(), 0])
                found[-1][0].update({i - 2, i - 1, i})
                found[-1][1] += 1
        for numbers, matches in found:
            first, last = rows[min(numbers)], rows[max(numbers)]
            near = [x for x in others if x["pageId"] == page and x["logTime"] is not None and first["logTime"] <= x["logTime"] <= last["logTime"]]
            calls = [model.as_long(model.at_path(x["body"], ["duration"])) for x in near if x["kind"] == "span"]
            want.add((page, first["partition"], first["offset"], first["pos"], first["logTime"], last["logTime"], matches,
                      len(numbers), len({rows[i]["sessionId"] for i in numbers}), len(near) - len(calls), len(calls), max(calls, default=None)))
    got = reports.slow_page_incidents(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_slow_visit_exits(spark, case):
    folder, flat, _ = case
    sessions = defaultdict(list)
    for x in flat:
        if x["logTime"] is not None and x["sessionId"]:
            sessions[x["sessionId"]].append(x)

    def leaves(x):
        return x["transactionType"] in ("page-load", "route-change")

    def normal(x):
        return x["transactionType"] == "user-interaction" and x["duration"] <= 200

    want = []
    for session, rows in sessions.items():
        rows.sort(key=_order)
        for at, load in enumerate(rows):
            if load["transactionType"] != "page-load":
                continue
            match = [load]
            for meets, breaks in ((_slow, leaves), (_slow, lambda x: leaves(x) or normal(x)), (leaves, normal)):
                after = next((i for i in range(at + 1, len(rows)) if meets(rows[i])), None)
                if after is None or any(breaks(x) for x in rows[at + 1 : after]):
                    break
                at = after
                match.append(rows[at])
            if len(match) == 4 and match[3]["logTime"] - load["logTime"] < 60_000:
                place = [[x["partition"], x["offset"], x["pos"], x["pageId"], x["logTime"]] for x in (load, match[3])]
                want.append((session, *place[0], *place[1], max(match[1]["duration"], match[2]["duration"])))
    assert sorted(map(tuple, alerts.slow_visit_exits(spark, folder).collect())) == sorted(want)


def test_backend_call_health(spark, case):
    folder, _, others = case
    want = set()
    calls = [x | {"call": model.as_text(model.at_path(x["body"], ["name"]))} for x in others if x["kind"] == "span"]
    for (call,), rows in _groups(calls, "call").items():
        durations = sorted(model.as_long(model.at_path(x["body"], ["duration"])) for x in rows)
        failed = sum(model.as_long(model.at_path(x["body"], ["context", "http", "status_code"])) >= 400 for x in rows)
        want.add((call, len(rows), failed, *(durations[-(-p * len(rows) // 100) - 1] for p in (50, 95)),
                  len({x["sessionId"] for x in rows}), len({x["pageId"] for x in rows})))
    got = reports.backend_call_health(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_error_preceding_interactions(spark, case):
    folder, flat, others = case
    clicks = _groups(_interactions(flat), "sessionId")
    want = []
    for x in others:
        if x["kind"] != "error":
            continue
        before = []
        if x["sessionId"] and x["logTime"] is not None:
            before = [c for c in clicks.get((x["sessionId"],), []) if c["logTime"] <= x["logTime"]]
        found = [None] * 6
        if before:
            last = max(before, key=_order)
            found = [last[n] for n in ("partition", "offset", "pos", "pageId", "name")] + [x["logTime"] - last["logTime"]]
        kind = [model.as_text(model.at_path(x["body"], ["exception", n])) for n in ("type", "message")]
        want.append((x["partition"], x["offset"], x["pos"], *kind, x["sessionId"], *found))
    got = [tuple(r) for r in reports.error_preceding_interactions(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(r[6] is not None for r in got)


def test_watermark_delay_costs(spark, case):
    folder, flat, _ = case
    rows = [x for x in flat if x["logTime"] is not None and abs(x["logTime"]) < 9 * 10**15]
    arrivals = _groups(rows, "arrival")
    late, seen = [], None
    for key in sorted(arrivals):
        for x in arrivals[key]:
            start = x["logTime"] // 10_000 * 10_000
            late.append(((x["pageId"], start), None if seen is None else seen - start - 10_000))
        seen = max([x["logTime"] for x in arrivals[key]] + ([] if seen is None else [seen]))
    want = set()
    for delay in (10, 2_000, 60_000, 600_000, 3_600_000):
        windows = defaultdict(list)
        for window, by in late:
            windows[window].append(by is not None and by >= delay)
        lost = windows.values()
        want.add((delay, len(late), sum(map(sum, lost)), sum(map(any, lost)), sum(map(all, lost))))
    assert {tuple(r) for r in reports.watermark_delay_costs(spark, folder).collect()} == want


def test_watermark_delays_without_transactions_cost_nothing(spark, tmp_path):
    spark.read.parquet(f"{data_dir('odd')}/rum_messages.parquet").limit(0).write.parquet(f"{tmp_path}/rum_messages.parquet")
    got = reports.watermark_delay_costs(spark, str(tmp_path), delays_ms=(10, 20)).collect()
    assert sorted(map(tuple, got)) == [(10, 0, 0, 0, 0), (20, 0, 0, 0, 0)]
