"""Nested-field and event jobs against the plain-Python model."""

import copy
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagepulse.operators import fields as FX
from pagepulse.plans import fields, unpacking
from tests import model
from tests.conftest import data_dir
from tests.test_topic_jobs import _canon, _json


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    recs = model.topic_records(pq.read_table(f"{folder}/rum_messages.parquet").to_pylist())
    good = []
    for r in recs:
        reason, objs = model.assess(model.decode(r["value"]))
        if reason is None:
            good.append((r, objs))
    return folder, good


def _docs(good):
    for r, objs in good:
        ctx = model.context(objs)
        for pos, t in enumerate(model.records(objs, "transaction")):
            yield (r["partition"], r["offset"], pos), model.document(ctx, t)


def _specs(folder):
    return pq.read_table(f"{folder}/path_specs.parquet").to_pylist()


def test_extract_subtree(spark, case):
    folder, good = case
    specs = [s for s in _specs(folder) if s["path"] is not None]
    want = {}
    for k, doc in _docs(good):
        for s in specs:
            want[k + (s["spec_id"],)] = _canon(model.subtree(doc, s["path"].split(".")))
    got = {(r.partition, r.offset, r.pos, r.spec_id): _json(r.value_json) for r in fields.extract_subtree(spark, folder).collect()}
    assert got == want


class JsonText:
    """A non-string value rendered as JSON text: compared as a JSON value."""

    def __init__(self, value):
        self.value = _canon(value)

    def __eq__(self, other):
        if isinstance(other, JsonText):
            return self.value == other.value
        return isinstance(other, str) and _json(other) == self.value

    def __repr__(self):
        return f"JsonText({self.value!r})"


def _typed(value_type, v, default):
    if value_type == "string":
        if v is model.MISSING or v is None or isinstance(v, str):
            return model.as_text(v, default)
        return JsonText(v)
    if value_type == "int":
        return model.as_int(v, default)
    if value_type == "long":
        return model.as_long(v, default)
    return model.as_double(v, default)


ZERO = {"string": "", "int": 0, "long": 0, "double": 0.0}


def test_extract_typed_paths(spark, case):
    folder, good = case
    specs = [s for s in _specs(folder) if s["path"] is not None and s["value_type"] in ZERO]
    want = {}
    for k, doc in _docs(good):
        for s in specs:
            default = json.loads(s["default_json"]) if s["default_json"] is not None else ZERO[s["value_type"]]
            want[k + (s["spec_id"],)] = _typed(s["value_type"], model.at_path(doc, s["path"].split(".")), default)
    got = {}
    for r in fields.extract_typed_paths(spark, folder).collect():
        vals = [v for v in (r.value_string, r.value_int, r.value_long, r.value_double) if v is not None]
        assert len(vals) == 1
        got[(r.partition, r.offset, r.pos, r.spec_id)] = vals[0]
    assert got.keys() == want.keys()
    assert [k for k in want if not want[k] == got[k]] == []


def test_extract_typed_keys(spark, case):
    folder, good = case
    specs = [s for s in _specs(folder) if s["keys"] is not None]
    want = {}
    for k, doc in _docs(good):
        for s in specs:
            want[k + (s["spec_id"],)] = _typed(s["value_type"], model.at_path(doc, s["keys"]), ZERO[s["value_type"]])
    got = {}
    for r in fields.extract_typed_keys(spark, folder).collect():
        vals = [v for v in (r.value_string, r.value_int, r.value_long, r.value_double) if v is not None]
        got[(r.partition, r.offset, r.pos, r.spec_id)] = vals[0]
    assert got.keys() == want.keys()
    assert [k for k in want if not want[k] == got[k]] == []


def test_set_nested_field(spark, case):
    folder, good = case
    edits = sorted(pq.read_table(f"{folder}/field_edits.parquet").to_pylist(), key=lambda e: e["edit_id"])
    want = {}
    for k, doc in _docs(good):
        d = copy.deepcopy(doc)
        for e in edits:
            d = model.set_in(d, e["path"].split("."), json.loads(e["value_json"], parse_float=Decimal))
        want[k] = _canon(d)
    got = {(r.partition, r.offset, r.pos): _json(r.event_json) for r in fields.set_nested_field(spark, folder).collect()}
    assert got == want


def test_explode_and_unpack_tables(spark, case):
    folder, good = case
    want = {}
    for r, objs in good:
        ctx = model.context(objs)
        for kind in ("transaction", "span", "error"):
            for pos, body in enumerate(model.records(objs, kind)):
                if kind == "transaction":
                    want[(r["partition"], r["offset"], kind, pos)] = _canon(model.document(ctx, body))
                elif body is not None:
                    want[(r["partition"], r["offset"], kind, pos)] = _canon(model.merged(ctx, body, kind))
    got = {(r.partition, r.offset, r.kind, r.pos): _json(r.event_json)
           for r in unpacking.unpack_messages_to_tables(spark, folder).collect()}
    assert got == want
    spans = {(r.partition, r.offset, "span", r.pos): _json(r.event_json) for r in unpacking.explode_spans(spark, folder).collect()}
    assert spans == {k: v for k, v in want.items() if k[2] == "span"}
    errors = {(r.partition, r.offset, "error", r.pos): _json(r.event_json) for r in unpacking.explode_errors(spark, folder).collect()}
    assert errors == {k: v for k, v in want.items() if k[2] == "error"}
    tx = {(r.partition, r.offset, "transaction", r.pos): _canon({
        "metadata": _json(r.metadata_json), "extra": _json(r.extra_json), "processor": {"event": r.processor_event},
        "logTime": r.log_time, "transaction": _json(r.transaction_json)})
        for r in unpacking.explode_transactions(spark, folder).collect()}
    assert tx == {k: v for k, v in want.items() if k[2] == "transaction"}


def test_a_deep_edit_reads_each_object_on_the_way_once(spark):
    keys = list("abcdefgh")
    docs = spark.sql("""SELECT parse_json('{"a":{"b":{"c":5,"x":1}}}') AS doc""")
    edited = FX.apply_edits(docs, [FX.FieldEdit(1, ".".join(keys), "7")])
    assert edited._jdf.queryExecution().analyzed().toString().count("variant_get") == len(keys)
    inner = 7
    for key in reversed(keys[2:]):
        inner = {key: inner}
    assert json.loads(edited.select(F.to_json("doc")).first()[0]) == {"a": {"b": {**inner, "x": 1}}}
