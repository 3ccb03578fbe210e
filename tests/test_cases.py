"""Message, value and sink cases on small rows built here."""

import glob
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagepulse.functions import values as V
from pagepulse.functions.paths import at_keys, at_path, set_path
from pagepulse.operators import unpack as U
from pagepulse.plans import activity, alerts
from pagepulse.sinks import files
from tests.conftest import data_dir

T0 = 1704067200000
KEYS = ["partition", "offset"]


def _assess(spark, messages):
    rows = [(0, i, m) for i, m in enumerate(messages)]
    return U.assess(spark.createDataFrame(rows, "partition int, offset bigint, message string"))


def _flat(spark, message):
    rows = U.flat_transactions(_assess(spark, [message]), KEYS).orderBy("pos").collect()
    return [(r.transactionType, r.sessionId, r.pageId, r.duration, r.logTime) for r in rows]


# All messages below are invented for the tests.
EXTRA = '{"extra":{"session":{"id":"s1"},"currentPage":{"id":"p1","url":"u"}}}'


def test_message_cases(spark):
    tx = '{"transaction":{"type":"user-interaction","duration":350.7}}'
    assert _flat(spark, "\n".join([tx, tx, '{"transaction":{"type":"page-load","duration":90}}', EXTRA, '{"logTime":1}'])) == [
        ("user-interaction", "s1", "p1", 350, 1), ("user-interaction", "s1", "p1", 350, 1), ("page-load", "s1", "p1", 90, 1)]
    # extra after the records still applies; a later extra without session replaces the first
    assert _flat(spark, "\n".join([tx, EXTRA, '{"extra":{"currentPage":{"id":"p2"}}}'])) == [("user-interaction", "", "p2", 350, None)]
    assert _flat(spark, "\n".join([EXTRA, tx, '{"extra":null}'])) == [("user-interaction", "", "", 350, None)]
    assert _flat(spark, '{"transaction":{"type":"x"},"logTime":7,"other":1}') == [("x", "", "", 0, 7)]
    assert _flat(spark, '{"transaction":null}\n{"logTime":3}') == [("", "", "", 0, 3)]
    assert _flat(spark, "") == [] and _flat(spark, '{"span":{"a":1}}') == []
    assert _flat(spark, tx + "\r\n" + '{"logTime":5}\r\n\n  \n') == [("user-interaction", "", "", 350, 5)]


@pytest.mark.parametrize("message,reason", [
    (None, "no_text"),
    ('{"transaction":{"type":"x"', "bad_json"),
    ('{"a":1} junk', "bad_json"),
    ('{"a":1}]', "bad_json"),
    ('{"a":1},{"b":2}', "bad_json"),
    ("[1]", "bad_json"),
    ('{"transaction":5}', "bad_record"),
    ('{"extra":"x"}', "bad_record"),
    ('{"logTime":"5"}', "bad_log_time"),
    ('{"logTime":5.5}', "bad_log_time"),
    ('{"logTime":5.0}', "bad_log_time"),
    ('{"logTime":5}', None),
    ('{"logTime":null}', None),
    ("", None),
    ('{"a":1,"a":2}', None),
])
def test_reasons(spark, message, reason):
    assert _assess(spark, [message]).select("reason").first().reason == reason


DOC = '{"a":{"n":" 42 ","blank":"","nil":null},"s":3,"k.k":7}'


def test_value_cases(spark):
    d = F.parse_json(F.lit(DOC))
    r = spark.range(1).select(
        V.as_long(at_path(d, "a.n"), -1).alias("n"),
        V.as_long(at_path(d, "a.blank"), -1).alias("blank"),
        V.as_long(at_path(d, "a.nil"), -1).alias("nil"),
        V.as_long(at_path(d, "a.zz"), -1).alias("zz"),
        V.as_long(at_path(d, "zz.y"), -1).alias("zzy"),
        V.as_long(at_path(d, "s.x"), -1).alias("sx"),
        V.as_long(at_keys(d, ["s", "x"]), 0).alias("keys_sx"),
        V.as_long(at_keys(d, ["k.k"]), 0).alias("kk"),
        F.to_json(set_path(d, ["b", "c"], F.parse_json(F.lit("1")))).alias("set_bc"),
        F.to_json(set_path(d, ["a", "n"], F.parse_json(F.lit("5")))).alias("set_an"),
    ).first()
    assert (r.n, r.blank, r.nil, r.zz, r.zzy, r.sx, r.keys_sx, r.kk) == (42, 0, -1, -1, -1, -1, 0, 7)
    assert json.loads(r.set_bc) == {**json.loads(DOC), "b": {"c": 1}}
    assert json.loads(r.set_an)["a"] == {"n": 5, "blank": "", "nil": None}


@pytest.mark.parametrize("text,as_int,as_long,as_double,as_text", [
    ("200.9", 200, 200, 200.9, "200.9"),
    ("-1.9", -1, -1, -1.9, "-1.9"),
    ('" 42 "', 42, 42, 42.0, " 42 "),
    ('""', 0, 0, 0.0, ""),
    ('"12.5"', -7, -7, 12.5, "12.5"),
    ("true", -7, -7, -7.0, "true"),
    ("3000000000", -7, 3000000000, 3e9, "3000000000"),
    ("1e30", 2147483647, 9223372036854775807, 1e30, None),
    ("null", -7, -7, -7.0, "dflt"),
])
def test_coercion_table(spark, text, as_int, as_long, as_double, as_text):
    v = F.parse_json(F.lit(text))
    r = spark.range(1).select(V.as_int(v, -7).alias("i"), V.as_long(v, -7).alias("l"),
                              V.as_double(v, -7.0).alias("d"), V.as_text(v, "dflt").alias("t")).first()
    assert (r.i, r.l, r.d) == (as_int, as_long, as_double)
    if as_text is not None:
        assert r.t == as_text


def test_csv_text_and_bulk_round_trip(spark):
    folder = data_dir("sf0.001")
    counts = activity.tumble_count_with_bounds(spark, folder)
    back = activity.window_counts_csv(spark, folder)
    assert sorted(back.collect()) == sorted(counts.collect())

    lines = activity.formatted_text_lines(spark, folder)
    row = lines.first()
    assert row.line.startswith(f"pageId : {row.pageId} | window_start : ") and row.line.endswith(" | ")
    text_dir = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/pagepulse/formatted_text_lines/*/text")[-1]
    written = sorted(spark.read.text(text_dir).collect())
    assert [r.value for r in written] == sorted(r.line for r in lines.collect())

    bulk = alerts.alert_index_bulk_files(spark, folder, index="rum-alerts")
    pairs = bulk.collect()
    assert pairs and all(json.loads(p.action_line) == {"index": {"_index": "rum-alerts", "_type": "message"}} for p in pairs)
    bulk_dir = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/pagepulse/alert_bulk/*/bulk")[-1]
    file_lines = []
    for path in sorted(glob.glob(f"{bulk_dir}/part-*")):
        file_lines += open(path, encoding="utf-8").read().splitlines()
    assert len(file_lines) == 2 * len(pairs)
    docs = sorted(json.dumps(json.loads(x), sort_keys=True) for x in file_lines[1::2])
    assert all(json.loads(x).get("index") for x in file_lines[0::2])
    assert docs == sorted(json.dumps(json.loads(p.document_line), sort_keys=True) for p in pairs)


def test_empty_page_id_line(spark):
    df = spark.createDataFrame([("", None, 3)], "pageId string, window_start timestamp, cnt bigint")
    assert df.select(files.formatted_line(df).alias("l")).first().l == "pageId :  | window_start : null | cnt : 3 | "


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark):
    folder = data_dir("sf0.001")
    from pagepulse.plans.common import flat_topic

    flat_plan = _plan(flat_topic(spark, folder))
    # the only shuffle deals messages out by record and drops copies
    assert flat_plan.count("Exchange hashpartitioning") <= 1
    assert "BatchEvalPython" not in flat_plan and "ArrowEvalPython" not in flat_plan
    # a filter on unpacked columns must not repeat the message parse
    plan = _plan(flat_topic(spark, folder).where("logTime IS NOT NULL AND transactionType = 'user-interaction'"))
    assert plan.count("parseJson") == 1
    scan = _plan(activity.tumble_count_by_page(spark, folder))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in scan or "value:binary" in scan


def test_out_of_range_log_time_has_order_but_no_window(spark):
    big = 9223372036854775807
    msgs = ['{"transaction":{"type":"user-interaction","duration":300}}\n{"logTime":%d}' % t for t in (big, big, big, 5)]
    flat = U.flat_transactions(_assess(spark, msgs), KEYS).withColumn("pageId", F.lit("p"))
    from pagepulse.operators import windows
    from pagepulse.plans.alerts import slow_matches

    timed = windows.assign_event_time(flat).orderBy("offset").collect()
    assert [r.timed for r in timed] == [False, False, False, True]
    assert windows.tumble_counts(flat, ["pageId"]).count() == 1
    assert slow_matches(flat).count() == 1


def test_a_stray_log_time_does_not_widen_a_busy_pages_buckets(spark):
    from pagepulse.operators import patterns

    busy = spark.range(3000).select(F.lit("home").alias("pageId"), (F.col("id") * 20_000 + 1_772_409_600_000).alias("logTime"))
    rows = busy.union(spark.sql("SELECT 'home', 5L"))
    largest = patterns.with_bucket(rows, patterns.DEFAULT_BUCKET_MS).groupBy("pageId", patterns.BUCKET).count().agg(F.max("count")).first()[0]
    assert largest <= 15


def test_line_with_text_after_its_object_is_rejected(spark):
    msgs = ['{"a":1},0]', '{"a":1},0] junk', '{"a":1} {"b":2}', '{"a":1}']
    assert [r.reason for r in _assess(spark, msgs).orderBy("offset").collect()] == ["bad_json"] * 3 + [None]


def test_large_integers_clamp_and_odd_number_text_is_unreadable(spark):
    from pagepulse.functions.values import as_double, as_long

    values = spark.createDataFrame([(v,) for v in ("-12345678901234567890", '"12d"', '"NaN"', '"Infinity"', '" 1.5e1 "')], "j string")
    v = F.parse_json("j")
    rows = values.select(as_long(v, 7), as_double(v, 7.0)).collect()
    assert rows[0][0] == -9223372036854775808
    assert [r[1] for r in rows[1:]] == [7.0, 7.0, 7.0, 15.0]


def test_long_message_unpacks_every_record_with_its_context(spark):
    message = "\n".join(['{"transaction":{"type":"t%d"}}' % i for i in range(4000)] + ['{"logTime":9}'])
    rows = U.flat_transactions(_assess(spark, [message]), KEYS)
    assert rows.where("logTime = 9 AND transactionType = concat('t', pos)").count() == 4000


def test_batch_jobs_keep_bad_messages_in_a_quarantine(spark, tmp_path):
    from pagepulse.plans import alerts, backfill, unpacking
    from pagepulse.plans.common import read_quarantine

    folder, keys = data_dir("sf0.001"), ["partition", "offset"]
    bad = sorted(map(tuple, unpacking.quarantine_bad_messages(spark, folder, base=f"{tmp_path}/q").collect()), key=repr)
    passed, records = unpacking.passed_messages(spark, f"{tmp_path}/q"), unpacking.read_topic_records(spark, folder)
    assert bad and passed.columns == records.columns
    assert passed.count() == records.count() - len(bad) and passed.exceptAll(records).isEmpty()
    archive = backfill.read_archive_messages(spark, folder).where("reason IS NOT NULL").count()
    jobs = [activity.page_activity_counts, alerts.slow_page_alerts, backfill.archive_backfill_page_counts, backfill.archive_backfill_slow_page_alerts]
    for i, job in enumerate(jobs):
        job(spark, folder, base=f"{tmp_path}/{i}")
        found = read_quarantine(spark, f"{tmp_path}/{i}", keys)
        assert sorted(map(tuple, found.where("partition >= 0").collect()), key=repr) == bad
        assert found.where("partition < 0").count() == (archive if i > 1 else 0)


def test_repeated_records_are_dropped_by_one_plan_for_any_input(spark, tmp_path):
    from pagepulse.plans.common import TOPIC_KEYS, unique_records
    from pagepulse.sources.topic import read_topic_archive

    scan = read_topic_archive(spark, f"{data_dir('odd')}/rum_messages.parquet")
    scan.repartition(40).write.parquet(f"{tmp_path}/many")
    many = read_topic_archive(spark, f"{tmp_path}/many")
    got, plans = [], []
    for source in (scan, many):
        unique = unique_records(source, TOPIC_KEYS)
        got.append(sorted(map(repr, unique.collect())))
        plans.append([line.split("(")[0].split("[")[0].strip(" :+-*") for line in _plan(unique).splitlines()])
    assert got[0] == got[1] == sorted(map(repr, scan.distinct().collect()))
    assert [p for p in plans[0] if "Exchange" in p] == [p for p in plans[1] if "Exchange" in p]


def test_view_scanned_by_name(spark):
    folder = data_dir("sf0.001")
    counts = activity.view_sql_scan(spark, folder, view="rumTable")
    assert sorted(activity.scan_view(spark, "rumTable").collect()) == sorted(activity.stream_to_table(spark, folder).collect())
    assert sorted(counts.collect()) == sorted(activity.tumble_count_by_page(spark, folder).collect())


def test_kafka_options():
    from pagepulse.sources.topic import kafka_stream_options

    opts = kafka_stream_options("broker:9092", "rum", group="rum-alerts", min_partitions=96)
    assert opts["subscribe"] == "rum" and opts["startingOffsets"] == "latest"
    assert opts["kafka.group.id"] == "rum-alerts" and opts["minPartitions"] == "96"





def _random_docs():
    leaf = st.one_of(st.none(), st.integers(-5, 5), st.text("ab", max_size=2), st.booleans())
    tree = st.recursive(leaf, lambda c: st.one_of(st.lists(c, max_size=2), st.dictionaries(st.sampled_from("abc"), c, max_size=3)), max_leaves=8)
    doc = st.dictionaries(st.sampled_from("abc"), tree, max_size=3)
    path = st.lists(st.sampled_from("abcd"), min_size=1, max_size=3)
    return doc, st.lists(st.tuples(path, leaf), min_size=1, max_size=4)


_DOC, _EDITS = _random_docs()



@settings(max_examples=30, deadline=None)
@given(_DOC, _EDITS)
def test_one_pass_edits_equal_sequential(spark, doc, edits):
    from pagepulse.operators.fields import FieldEdit, apply_edits
    from tests import model

    fe = [FieldEdit(i, ".".join(p), json.dumps(v)) for i, (p, v) in enumerate(edits)]
    df = spark.createDataFrame([(json.dumps(doc),)], "j string").select(F.parse_json("j").alias("doc"))
    got = json.loads(apply_edits(df, fe).select(F.to_json("doc").alias("o")).first().o)
    want = json.loads(json.dumps(doc))
    for p, v in edits:
        want = model.set_in(want, p, v)
    assert got == want


def test_partitions_grow_in_number_not_in_size(spark):
    from pagepulse.plans.common import in_even_parts

    few, many = spark.range(100), spark.range(10_000)
    assert in_even_parts(many, ["id"], 100).rdd.getNumPartitions() == 100
    assert in_even_parts(few, ["id"], 100).rdd.getNumPartitions() <= 8
    assert in_even_parts(many, ["id"], 100).distinct().count() == 10_000
