"""The lasting table of transactions: copies, days, repeated and late loads."""

import datetime

import pyarrow.parquet as pq
import pytest

from pagepulse.plans import history
from tests import model
from tests.conftest import data_dir

DAY = history.DAY_MS


def _rows(spark, *rows):
    """Made-up transactions: source, offset, transactionId, logTime."""
    full = [(source, 0, offset, 0, name, "", "", "", "", 0, time) for source, offset, name, time in rows]
    return spark.createDataFrame(full, history.RECEIVED_SCHEMA)


def _seen(table):
    return sorted((r.source, r.offset, r.transactionId, r.copies, r.event_date and r.event_date.isoformat()) for r in table.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_transaction_is_kept_once(spark, folder):
    folder = data_dir(folder)
    archive = {(r["archive_file"], r["record_no"]): r["message"] for r in pq.read_table(f"{folder}/rum_archive.parquet").to_pylist()}
    messages = [(file, -1, number, text) for (file, number), text in archive.items()]
    for r in model.topic_records(pq.read_table(f"{folder}/rum_messages.parquet").to_pylist()):
        messages.append(("", r["partition"], r["offset"], model.decode(r["value"])))
    groups = {}
    for source, partition, offset, text in messages:
        reason, objs = model.assess(text)
        if reason:
            continue
        for x, body in zip(model.flat(objs), model.records(objs, "transaction")):
            place = (source, partition, offset, x["pos"])
            name = model.as_text(model.at_path(body, ["id"]))
            values = [x[n] for n in ("transactionType", "sessionId", "pageId", "pageUrl", "duration", "logTime")]
            groups.setdefault(name or place, []).append((*place, name, *values))
    want = {(*min(rows, key=lambda r: r[:4]), len(rows)) for rows in groups.values()}
    got = history.transaction_history(spark, folder).drop("event_date").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_loading_again_changes_nothing_and_late_copies_take_their_place(spark, tmp_path):
    base = str(tmp_path)
    first = _rows(spark, ("b", 1, "x", DAY), ("b", 2, "", DAY), ("b", 3, "", None), ("c", 1, "x", 3 * DAY), ("c", 2, "y", 5 * DAY))
    want = [("b", 1, "x", 2, "1970-01-02"), ("b", 2, "", 1, "1970-01-02"), ("b", 3, "", 1, None), ("c", 2, "y", 1, "1970-01-06")]
    assert _seen(history.load(first, base)) == want
    assert _seen(history.load(first, base)) == want
    # The day that only "y" had is left empty once an earlier copy of it comes.
    late = _rows(spark, ("a", 9, "y", 2 * DAY))
    moved = [("a", 9, "y", 2, "1970-01-03"), *want[:3]]
    assert _seen(history.load(late, base)) == moved
    assert _seen(history.load(first, base)) == moved


def test_days_outside_the_calendar_are_null(spark):
    first = int(datetime.datetime(1, 1, 1, tzinfo=datetime.timezone.utc).timestamp()) * 1000
    last = int(datetime.datetime(9999, 12, 31, tzinfo=datetime.timezone.utc).timestamp()) * 1000 + DAY - 1
    times = spark.createDataFrame([(t,) for t in (first - 1, first, -1, 0, last, last + 1, 2**63 - 1, None)], "t long")
    got = [r[0] and r[0].isoformat() for r in times.select(history.event_date(times.t)).collect()]
    assert got == [None, "0001-01-01", "1969-12-31", "1970-01-01", "9999-12-31", None, None, None]
