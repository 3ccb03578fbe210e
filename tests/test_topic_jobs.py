"""The topic jobs against the plain-Python model on small real tables."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from pagepulse.plans import activity, alerts, backfill, fields, unpacking
from tests import model
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def _records(folder):
    rows = pq.read_table(f"{folder}/rum_messages.parquet").to_pylist()
    return model.topic_records(rows)


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    recs = _records(folder)
    assessed = []
    for r in recs:
        msg = model.decode(r["value"])
        reason, objs = model.assess(msg)
        assessed.append((r, msg, reason, objs))
    return folder, assessed


def _canon(v):
    """JSON value with numbers compared by value."""
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon(x) for x in v]
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    d = Decimal(v).normalize()
    return int(d) if d == d.to_integral_value() else d


def _json(text):
    return None if text is None else _canon(json.loads(text, parse_float=Decimal))


def _json_strict(text):
    """As _json, but JSON text 'null' is kept apart from SQL NULL."""
    return "JSON null" if text == "null" else _json(text)


def _dump(v):
    return json.dumps(_canon(v), sort_keys=True, default=str)


def test_quarantine(spark, case):
    folder, assessed = case
    got = {(r.partition, r.offset): (r.reason, r.message) for r in unpacking.quarantine_bad_messages(spark, folder).collect()}
    want = {(r["partition"], r["offset"]): (reason, msg) for r, msg, reason, _ in assessed if reason}
    assert got == want


def test_envelope_parse(spark, case):
    folder, assessed = case
    got = sorted((r.partition, r.offset, r.line_no, _dump(_json(r.record_json)))
                 for r in unpacking.envelope_parse(spark, folder).collect())
    want = sorted((r["partition"], r["offset"], i, _dump(o))
                  for r, _, reason, objs in assessed if not reason for i, o in enumerate(objs))
    assert got == want


def test_envelope_context(spark, case):
    folder, assessed = case
    got = {(r.partition, r.offset): (_json_strict(r.metadata_json), _json_strict(r.extra_json), r.log_time)
           for r in unpacking.envelope_context(spark, folder).collect()}
    want = {}
    for r, _, reason, objs in assessed:
        if reason:
            continue
        c = model.context(objs)
        want[(r["partition"], r["offset"])] = (_canon(c["metadata"]), _canon(c["extra"]), c["logTime"])
    assert got == want


def test_envelope_route(spark, case):
    folder, assessed = case
    got = sorted((r.partition, r.offset, r.kind, r.kind_pos, _dump(_json(r.body_json)))
                 for r in unpacking.envelope_route(spark, folder).collect())
    want = sorted(
        (r["partition"], r["offset"], k, i, _dump(b))
        for r, _, reason, objs in assessed if not reason
        for k in ("transaction", "span", "error") for i, b in enumerate(model.records(objs, k))
    )
    assert got == want


FLAT = ["transactionType", "sessionId", "pageId", "pageUrl", "duration", "logTime"]


def _model_flat(assessed):
    out = {}
    for r, _, reason, objs in assessed:
        if reason:
            continue
        for f in model.flat(objs):
            out[(r["partition"], r["offset"], f["pos"])] = f
    return out


def test_project_transactions(spark, case):
    folder, assessed = case
    want = {k: tuple(v[c] for c in FLAT) for k, v in _model_flat(assessed).items()}
    rows = unpacking.project_transactions(spark, folder).collect()
    got = {(r.partition, r.offset, r.pos): tuple(r[c] for c in FLAT) for r in rows}
    assert len(rows) == len(got)
    assert got == want


def _rows(df, columns):
    return sorted(tuple(r[c] for c in ["partition", "offset", "pos", *columns]) for r in df.collect())


def test_interaction_tables_match_the_model(spark, case):
    """The three filters, the selected table columns and the inserted table hold exactly the model's rows."""
    folder, assessed = case
    clicks = {k: v for k, v in _model_flat(assessed).items() if v["transactionType"] == "user-interaction"}

    def want(columns, keep=lambda v: True):
        return sorted((*k, *[v[c] for c in columns]) for k, v in clicks.items() if keep(v))

    assert _rows(unpacking.filter_interactions(spark, folder), FLAT[:5]) == want(FLAT[:5])
    slow, normal = want(FLAT[:5], lambda v: v["duration"] > 200), want(FLAT[:5], lambda v: v["duration"] <= 200)
    assert _rows(unpacking.filter_slow(spark, folder), FLAT[:5]) == slow and slow
    assert _rows(unpacking.filter_normal(spark, folder), FLAT[:5]) == normal and normal
    assert _rows(unpacking.table_like_insert(spark, folder), FLAT[:5]) == want(FLAT[:5])
    selected = ["transactionType", "sessionId", "pageId", "duration"]
    assert _rows(activity.table_select_where(spark, folder), selected) == want(selected)


def test_page_counts(spark, case):
    folder, assessed = case
    want = {}
    for f in _model_flat(assessed).values():
        if f["logTime"] is None:
            continue
        ws = f["logTime"] - f["logTime"] % 10000
        want[(f["pageId"], ws)] = want.get((f["pageId"], ws), 0) + 1
    got = {(r.pageId, int(r.window_start.timestamp() * 1000)): r.cnt
           for r in activity.page_activity_counts(spark, folder).collect()}
    assert got == want
    sql = {(r.pageId, int(r.window_start.timestamp() * 1000)): r.cnt
           for r in activity.view_sql_scan(spark, folder).collect()}
    assert sql == want


def test_slow_page_alerts(spark, case):
    folder, assessed = case
    rows = [dict(f, partition=k[0], offset=k[1]) for k, f in _model_flat(assessed).items()
            if f["transactionType"] == "user-interaction" and f["logTime"] is not None]
    want = {(last["partition"], last["offset"], last["pos"]): (last["pageId"], last["logTime"], last["browserTime"], last["sessionId"], _canon(last["page"]))
            for last, _ in model.slow_alerts(rows, lambda x: (x["logTime"], x["partition"], x["offset"], x["pos"]))}
    got = {(r.partition, r.offset, r.pos): (r.pageId, r.logTime, r.browserTime, r.sessionId, _json(r.page))
           for r in alerts.slow_page_alerts(spark, folder).collect()}
    assert got == want


def test_key_by_page(spark, case):
    folder, assessed = case
    rows = [dict(f, partition=k[0], offset=k[1]) for k, f in _model_flat(assessed).items()
            if f["transactionType"] == "user-interaction" and f["logTime"] is not None]
    pages = {}
    for r in rows:
        pages.setdefault(r["pageId"], []).append(r)
    want = {}
    for seq in pages.values():
        seq.sort(key=lambda x: (x["logTime"], x["partition"], x["offset"], x["pos"]))
        for i, r in enumerate(seq, 1):
            want[(r["partition"], r["offset"], r["pos"])] = i
    got = {(r.partition, r.offset, r.pos): r.seq for r in alerts.key_by_page(spark, folder).collect()}
    assert got == want


def test_coerce_columns(spark, case):
    folder, assessed = case
    want = {}
    for r, _, reason, objs in assessed:
        if reason:
            continue
        labels = model.context(objs)["metadata"]
        labels = labels.get("labels") if isinstance(labels, dict) else None
        if not isinstance(labels, dict):
            continue
        for k, v in labels.items():
            want[(r["partition"], r["offset"], k)] = (
                model.as_text(v), model.as_int(v), model.as_long(v), model.as_double(v)
            )
    got = {(r.partition, r.offset, r.label): (r.as_string, r.as_int, r.as_long, r.as_double)
           for r in fields.coerce_columns(spark, folder).collect()}
    assert got.keys() == want.keys()
    diffs = [(k, got[k], want[k]) for k in got if got[k][1:] != want[k][1:]]
    assert not diffs, diffs[:5]


def test_archive_reasons(spark, case):
    folder, _ = case
    rows = pq.read_table(f"{folder}/rum_archive.parquet").to_pylist()
    want = {}
    for r in rows:
        want[(r["archive_file"], r["record_no"])] = model.assess(r["message"])[0]
    got = {(r.archive_file, r.record_no): r.reason for r in backfill.read_archive_messages(spark, folder).collect()}
    assert got == want


def _timed_model_events(assessed):
    rows = [dict(f, partition=k[0], offset=k[1]) for k, f in _model_flat(assessed).items() if f["logTime"] is not None]
    pages = {}
    for r in rows:
        pages.setdefault(r["pageId"], []).append(r)
    for seq in pages.values():
        seq.sort(key=lambda x: (x["logTime"], x["partition"], x["offset"], x["pos"]))
    return pages


def _coords(r):
    return (r["partition"], r["offset"], r["pos"])


def test_followed_by_family(spark, case):
    folder, assessed = case
    pages = _timed_model_events(assessed)
    is_b = lambda r: r["transactionType"] == "user-interaction" and r["duration"] > 200
    plain, guarded, bounded = {}, {}, {}
    for seq in pages.values():
        for i, a in enumerate(seq):
            if a["transactionType"] != "page-load":
                continue
            j = next((j for j in range(i + 1, len(seq)) if is_b(seq[j])), None)
            if j is None:
                continue
            b = seq[j]
            row = (_coords(b), b["logTime"] - a["logTime"])
            plain[_coords(a)] = row
            if not any(seq[k]["transactionType"] == "route-change" for k in range(i + 1, j)):
                guarded[_coords(a)] = row
            if row[1] < 60000:
                bounded[_coords(a)] = row

    def got(df):
        return {(r.a_partition, r.a_offset, r.a_pos): ((r.b_partition, r.b_offset, r.b_pos), r.gap_ms) for r in df.collect()}

    assert got(alerts.pattern_followed_by(spark, folder)) == plain
    assert got(alerts.pattern_not_followed_by(spark, folder)) == guarded
    assert got(alerts.pattern_within(spark, folder)) == bounded


def test_group_repeat(spark, case):
    folder, assessed = case
    pages = _timed_model_events(assessed)
    want = set()
    for seq in pages.values():
        ui = [r for r in seq if r["transactionType"] == "user-interaction"]
        slow_rank, rank = {}, 0
        for k, r in enumerate(ui):
            if r["duration"] > 200:
                rank += 1
                slow_rank[k] = rank
        by_rank = {}
        for j in range(2, len(ui)):
            trio = ui[j - 2 : j + 1]
            if all(x["duration"] > 200 for x in trio) and trio[2]["logTime"] - trio[0]["logTime"] < 60000:
                by_rank[slow_rank[j - 2]] = (trio[0], trio[2])
        for r, (first, _) in by_rank.items():
            n, rr = 0, r
            while rr in by_rank and by_rank[rr][1]["logTime"] - first["logTime"] < 60000:
                n += 1
                want.add((_coords(first), n, first["logTime"], by_rank[rr][1]["logTime"]))
                rr += 3
    got = {((r.first_partition, r.first_offset, r.first_pos), r.repeats, r.start_logTime, r.end_logTime)
           for r in alerts.pattern_group_repeat(spark, folder).collect()}
    assert got == want


def test_archive_backfill(spark, case):
    folder, assessed = case
    rows = pq.read_table(f"{folder}/rum_archive.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["archive_file"], r["record_no"]), r)
    flat_rows = [dict(f, source="", partition=k[0], offset=k[1], arch=0) for k, f in _model_flat(assessed).items()]
    for (file, no), r in seen.items():
        reason, objs = model.assess(r["message"])
        if reason:
            continue
        flat_rows += [dict(f, source=file, partition=-1, offset=no, arch=1) for f in model.flat(objs)]
    counts = {}
    for f in flat_rows:
        if f["logTime"] is None:
            continue
        key = (f["pageId"], f["logTime"] - f["logTime"] % 10000)
        counts[key] = counts.get(key, 0) + 1
    got = {(r.pageId, int(r.window_start.timestamp() * 1000)): r.cnt
           for r in backfill.archive_backfill_page_counts(spark, folder).collect()}
    assert got == counts
    inter = [f for f in flat_rows if f["transactionType"] == "user-interaction" and f["logTime"] is not None]
    order = lambda x: (x["logTime"], x["arch"], x["source"], x["partition"], x["offset"], x["pos"])
    want = {(last["source"], last["partition"], last["offset"], last["pos"]) for last, _ in model.slow_alerts(inter, order)}
    got = {(r.source, r.partition, r.offset, r.pos) for r in backfill.archive_backfill_slow_page_alerts(spark, folder).collect()}
    assert got == want
