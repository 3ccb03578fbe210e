"""Streams against batch, lateness, and restarts from a checkpoint.

Topic records are written as small Parquet files, one step at a time; each
run uses an availableNow trigger, so a new run resumes from the checkpoint.
"""

import json
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from pagepulse.plans import activity, alerts, unpacking
from pagepulse.sources.topic import RECORD_SCHEMA
from pagepulse.streaming import exactly_once as X
from pagepulse.streaming import jobs, replay
from pagepulse.streaming.source import record_stream
from tests import model
from tests.conftest import data_dir


def _message(page, log_time, duration=100, kind="user-interaction"):
    # invented telemetry, made up for the test
    return "\n".join([
        json.dumps({"extra": {"session": {"id": "s"}, "currentPage": {"id": page}}}),
        json.dumps({"transaction": {"type": kind, "duration": duration}}),
        json.dumps({"logTime": log_time}),
    ])


class Topic:
    """A folder of record files fed to a stream one file at a time."""

    def __init__(self, spark):
        self.spark = spark
        self.dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.n = 0
        self.offset = 0

    def add(self, messages, partition=0, offsets=None):
        rows = []
        for i, m in enumerate(messages):
            off = offsets[i] if offsets else self.offset
            self.offset += 1
            rows.append((None, bytearray(m.encode()), "rum", partition, off, None, 1, None))
        self.spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{self.dir}/in/f{self.n:04d}")
        self.n += 1

    def stream(self):
        return record_stream(self.spark, f"{self.dir}/in/*")


def test_window_lateness_steps(spark):
    topic = Topic(spark)
    out, chk = f"{topic.dir}/out", f"{topic.dir}/chk"
    steps = [("a", 5000, []), ("a", 1000, []), ("z", 10009, []), ("z", 10010, [("a", 0, 2)]),
             ("a", 2000, []), ("z", 99000, [("z", 10000, 2)])]
    seen = set()
    for page, t, expected in steps:
        topic.add([_message(page, t)])
        jobs.counts_to_parquet(jobs.window_counts(topic.stream(), ["pageId"]), out, chk).awaitTermination()
        rows = {(r.pageId, int(r.window_start.timestamp() * 1000), r.cnt) for r in spark.read.parquet(out).collect()} if os.path.exists(out) else set()
        assert rows - seen == set(expected)
        seen = rows


def _alert_stream_rows(spark, stream, base):
    a = jobs.slow_page_alerts(stream)
    jobs.alerts_to_parquet(a, f"{base}/alerts", f"{base}/chk").awaitTermination()
    return {(r.pageId, r.partition, r.offset, r.pos, r.logTime) for r in spark.read.parquet(f"{base}/alerts").collect()}


def test_alert_state_lateness(spark):
    topic = Topic(spark)
    steps = [
        [_message("p", 1000, 300)],
        [_message("p", 989, 300), _message("p", 990, 300), _message("p", 991, 300)],
        [_message("p", 5000, 300), _message("end", 10**9)],
    ]
    for step in steps:
        topic.add(step)
        got = _alert_stream_rows(spark, topic.stream(), topic.dir)
    # After 1000 the watermark is 990: 989 and 990 are dropped, 991 is kept
    # and sorted before 1000, so the only run of three is 991, 1000, 5000.
    assert {(p, t) for p, _, _, _, t in got} == {("p", 5000)}


def test_alerts_with_odd_log_times(spark):
    """Log times before 1970, across parts of a page, and in microseconds."""
    topic = Topic(spark)
    micros = 1_700_000_000_000_000
    times = [-3000, -2000, -1000, 299_000, 299_500, 300_500, micros, micros + 1, micros + 2]
    topic.add([_message("p", t, 300) for t in times])
    _alert_stream_rows(spark, topic.stream(), topic.dir)
    topic.add([_message("q", 2 * micros)])
    got = _alert_stream_rows(spark, topic.stream(), topic.dir)
    assert sorted(t for *_, t in got) == [-1000, 300_500, micros + 2]


def test_table_insert_completes_a_partial_batch(spark):
    topic = Topic(spark)
    message = "\n".join([json.dumps({"transaction": {"type": "page-load"}})] * 3 + ['{"logTime": 5}'])
    topic.add([message])
    flat = jobs.U.flat_transactions(jobs.U.assess(spark.read.parquet(f"{topic.dir}/in/*").selectExpr(
        "topic", "partition", "offset", "CAST(value AS STRING) AS message")), jobs.RECORD).drop("topic")
    # What an insert that failed half-way can leave behind.
    flat.where("pos = 1").write.option("path", f"{topic.dir}/table").saveAsTable("partly_inserted")
    jobs.flat_to_table(topic.stream(), "partly_inserted", f"{topic.dir}/chk").awaitTermination()
    assert sorted(r.pos for r in spark.table("partly_inserted").collect()) == [0, 1, 2]


def _sentinel():
    # a far-future interaction on a page of its own; it closes every window
    return _message("__end__", 7258118400000, 0)


def test_stream_alerts_equal_batch(spark):
    folder = data_dir("sf0.001")
    topic = Topic(spark)
    rows = pq.read_table(f"{folder}/rum_messages.parquet").to_pylist()
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{topic.dir}/in/all")
    topic.n = 1
    topic.add([_sentinel()], partition=999, offsets=[0])
    got = _alert_stream_rows(spark, topic.stream(), topic.dir)
    want = {(r.pageId, r.partition, r.offset, r.pos, r.logTime) for r in alerts.slow_page_alerts(spark, folder).collect()}
    assert got == want


def test_stateless_streams_restart_exactly_once(spark):
    folder = data_dir("sf0.001")
    rows = sorted(pq.read_table(f"{folder}/rum_messages.parquet").to_pylist(), key=lambda r: (r["partition"], r["offset"]))
    topic = Topic(spark)
    third = len(rows) // 3
    chunks = [rows[:third], rows[third: 2 * third] + rows[third - 3: third], rows[2 * third:] + rows[:2]]
    base = topic.dir

    def run():
        s = topic.stream()
        jobs.quarantine_to_table(s, f"{base}/q", f"{base}/chk_q").awaitTermination()
        jobs.unpack_to_tables(s, f"{base}/u", f"{base}/chk_u").awaitTermination()
        jobs.records_to_table(s, f"{base}/r", f"{base}/chk_r").awaitTermination()

    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, RECORD_SCHEMA).write.parquet(f"{topic.dir}/in/f{i}")
        run()
    run()  # a restart with nothing new writes nothing

    q = X.read_appended(spark, f"{base}/q").drop("topic")
    assert sorted(q.collect()) == sorted(unpacking.quarantine_bad_messages(spark, folder).collect())
    tx = X.read_appended(spark, f"{base}/u/transactions").drop("topic")
    want = unpacking.explode_transactions(spark, folder).count()
    assert tx.count() == want == tx.select("partition", "offset", "pos").distinct().count()
    recs = X.read_appended(spark, f"{base}/r")
    assert recs.count() == unpacking.read_topic_records(spark, folder).count()
    assert recs.count() == recs.select("topic", "partition", "offset").distinct().count()


def test_transaction_table_stream(spark):
    folder = data_dir("sf0.001")
    topic = Topic(spark)
    rows = pq.read_table(f"{folder}/rum_messages.parquet").to_pylist()
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{topic.dir}/in/all")
    table = jobs.transaction_table(topic.stream(), delay="10 milliseconds")
    jobs.table_to_parquet(table, f"{topic.dir}/t", f"{topic.dir}/chk").awaitTermination()
    got = X.read_appended(spark, f"{topic.dir}/t").drop("topic")
    from pagepulse.plans.activity import stream_to_table

    want = stream_to_table(spark, folder)
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_late_page_counts_in_six_hour_triggers(spark):
    folder = data_dir("sf0.001")
    flat = []
    for r in model.topic_records(pq.read_table(f"{folder}/rum_messages.parquet").to_pylist()):
        reason, objs = model.assess(model.decode(r["value"]))
        block = int(r["timestamp"].timestamp()) // 21_600
        flat += [(block, x["pageId"], x["logTime"]) for x in ([] if reason else model.flat(objs)) if x["logTime"] is not None]
    blocks = sorted({int(t.timestamp()) // 21_600 for t in pq.read_table(f"{folder}/rum_messages.parquet")["timestamp"].to_pylist()})
    want, watermarks, greatest = Counter(), {}, None
    for trigger, block in enumerate(blocks, 1):
        watermarks[trigger] = None if greatest is None else greatest - 10
        now = [x for x in flat if x[0] == block]
        for _, page, t in now:
            end = t // 10_000 * 10_000 + 10_000
            want[page, end, trigger if greatest is not None and end <= greatest - 10 else 0] += 1
        greatest = max([t for *_, t in now] + ([] if greatest is None else [greatest]), default=None)
    found = replay.stream_late_page_counts(spark, folder).collect()
    assert {(r.pageId, int(r.window_end.timestamp() * 1000), r.dropped_in): r.cnt for r in found} == want
    assert len({r.dropped_in for r in found}) > 2
    assert {r.trigger: r.watermark for r in replay.watermark_bounded(spark, folder).collect()} == watermarks
    late = Counter(r.dropped_in for r in replay.late_event_drop(spark, folder).collect())
    assert late == Counter({i: n for i in watermarks if (n := sum(c for (*_, d), c in want.items() if d == i))})


def test_one_trigger_drops_nothing(spark):
    folder = data_dir("sf0.001")
    found = replay.stream_late_page_counts(spark, folder, block_hours=24 * 365 * 100)
    want = activity.page_activity_counts(spark, folder)
    assert {r.dropped_in for r in found.collect()} == {0}
    assert sorted(found.select(want.columns).collect()) == sorted(want.collect())


def test_batch_reads_earlier_output_only_for_overlapping_offsets(spark, tmp_path):
    def batch(offsets):
        return spark.createDataFrame([("t", 0, i) for i in offsets], "topic string, partition int, offset long")

    target = f"{tmp_path}/table"
    X.append_batch(batch([1, 2, 5]), 0, target, jobs.RECORD)
    os.rename(f"{target}/batch_id=0", f"{tmp_path}/aside")  # reading it would fail now
    X.append_batch(batch([6, 9]), 1, target, jobs.RECORD)
    os.rename(f"{tmp_path}/aside", f"{target}/batch_id=0")
    X.append_batch(batch([4, 5, 10]), 2, target, jobs.RECORD)
    assert sorted(r.offset for r in X.read_appended(spark, target).collect()) == [1, 2, 4, 5, 6, 9, 10]


def test_replay_takes_a_bounded_part_of_the_topic_at_a_time(spark, monkeypatch):
    topic = Topic(spark)
    topic.add([_message("a", 1000), _message("b", 2000)])
    topic.add([_message("b", 2000), _message("c", 3000)], offsets=[1, 2])
    topic.add(["no JSON"], offsets=[3])
    files = sorted(f for folder, _, names in os.walk(f"{topic.dir}/in") for f in [f"{folder}/{n}" for n in names] if f.endswith(".parquet"))
    spark.read.schema(RECORD_SCHEMA).parquet(*files).repartition(3, "offset").write.parquet(f"{topic.dir}/rum_messages.parquet")
    monkeypatch.setattr(replay, "BYTES_AT_ONCE", 1)
    found = replay.stream_unpack_messages(spark, topic.dir)
    assert sorted(r.offset for r in found.collect()) == [0, 1, 2]
    assert len({path.split("batch_id=")[1].split("/")[0] for path in found.inputFiles()}) > 1
