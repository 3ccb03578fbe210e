"""Nested-field jobs driven by parameter rows: extract by dotted path or by
literal keys, coerce mixed-type values, and set fields.

Specs and edits are small parameter tables. They are read to the driver
(with a size check) and turned into one JVM expression each, so every
document is visited once and no join with the parameters is needed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.paths import at_keys, at_path, set_paths, split_path
from pagepulse.functions.values import as_double, as_int, as_long, as_subtree_json, as_text

MAX_PARAMETER_ROWS = 10_000

ZERO = {"string": "", "int": 0, "long": 0, "double": 0.0, "subtree": None}
VALUE_COLUMNS = {"string": "value_string", "int": "value_int", "long": "value_long", "double": "value_double"}
VALUE_TYPES = {"value_string": "string", "value_int": "int", "value_long": "bigint", "value_double": "double"}


@dataclass(frozen=True)
class PathSpec:
    spec_id: int
    out_name: str
    path: str | None
    keys: tuple[str, ...] | None
    value_type: str
    default_json: str | None

    @property
    def default(self):
        if self.default_json is None:
            return ZERO.get(self.value_type)
        return json.loads(self.default_json)


def load_parameters(df: DataFrame, order_by: str) -> list:
    """Collect a parameter table, refusing one that is not small."""
    rows = df.orderBy(order_by).limit(MAX_PARAMETER_ROWS + 1).collect()
    if len(rows) > MAX_PARAMETER_ROWS:
        raise ValueError(f"parameter table has more than {MAX_PARAMETER_ROWS} rows")
    return rows


def load_specs(specs: DataFrame) -> list[PathSpec]:
    return [
        PathSpec(r.spec_id, r.out_name, r.path, tuple(r.keys) if r.keys is not None else None, r.value_type, r.default_json)
        for r in load_parameters(specs, "spec_id")
    ]


def coerce(v: Column, value_type: str, default) -> Column:
    if value_type == "string":
        return as_text(v, default)
    if value_type == "int":
        return as_int(v, default)
    if value_type == "long":
        return as_long(v, default)
    if value_type == "double":
        return as_double(v, default)
    if value_type == "subtree":
        return as_subtree_json(v)
    raise ValueError(f"unknown value type {value_type!r}")


def _typed_struct(spec: PathSpec, value: Column) -> Column:
    fields = [F.lit(spec.spec_id).cast("bigint").alias("spec_id")]
    for col_name, sql_type in VALUE_TYPES.items():
        if VALUE_COLUMNS.get(spec.value_type) == col_name:
            fields.append(value.cast(sql_type).alias(col_name))
        else:
            fields.append(F.lit(None).cast(sql_type).alias(col_name))
    return F.struct(*fields)


def _per_spec(docs: DataFrame, keys: list[str], doc: str, items: list[Column]) -> DataFrame:
    return docs.select(*keys, F.inline(F.array(*items)))


def extract_subtree(docs: DataFrame, keys: list[str], specs: list[PathSpec], doc: str = "doc") -> DataFrame:
    """(keys, spec_id, value_json) for every document and dotted-path spec."""
    items = [
        F.struct(F.lit(s.spec_id).cast("bigint").alias("spec_id"), as_subtree_json(at_path(F.col(doc), s.path)).alias("value_json"))
        for s in specs
        if s.path is not None
    ]
    return _per_spec(docs, keys, doc, items)


def extract_typed_paths(docs: DataFrame, keys: list[str], specs: list[PathSpec], doc: str = "doc") -> DataFrame:
    """Typed values by dotted path, with each spec's default for missing values."""
    items = [
        _typed_struct(s, coerce(at_path(F.col(doc), s.path), s.value_type, s.default))
        for s in specs
        if s.path is not None and s.value_type in VALUE_COLUMNS
    ]
    return _per_spec(docs, keys, doc, items)


def extract_typed_keys(docs: DataFrame, keys: list[str], specs: list[PathSpec], doc: str = "doc") -> DataFrame:
    """Typed values by literal key lists; anything unreadable gives the type's zero."""
    items = [
        _typed_struct(s, coerce(at_keys(F.col(doc), list(s.keys)), s.value_type, ZERO[s.value_type]))
        for s in specs
        if s.keys is not None and s.value_type in VALUE_COLUMNS
    ]
    return _per_spec(docs, keys, doc, items)


def label_values(records: DataFrame, keys: list[str], metadata: str = "metadata") -> DataFrame:
    """One row per member of ``metadata.labels`` with four coerced forms."""
    members = F.try_variant_get(F.col(metadata), '$["labels"]', "map<string,variant>")
    exploded = records.select(*keys, F.explode(members).alias("label", "v"))
    v = F.col("v")
    return exploded.select(
        *keys,
        "label",
        as_text(v, "").alias("as_string"),
        as_int(v, 0).alias("as_int"),
        as_long(v, 0).alias("as_long"),
        as_double(v, 0.0).alias("as_double"),
    )


@dataclass(frozen=True)
class FieldEdit:
    edit_id: int
    path: str
    value_json: str


def load_edits(edits: DataFrame) -> list[FieldEdit]:
    return [FieldEdit(r.edit_id, r.path, r.value_json) for r in load_parameters(edits, "edit_id")]


def _independent_runs(edits: list[FieldEdit]) -> list[list[FieldEdit]]:
    """Split edits into consecutive runs in which no path is a prefix of
    another (or equal to it); edits inside a run commute."""
    runs: list[list[FieldEdit]] = []
    current: list[tuple[str, ...]] = []
    for e in edits:
        keys = tuple(split_path(e.path))
        clash = any(k[: len(keys)] == keys or keys[: len(k)] == k for k in current)
        if clash or not runs:
            runs.append([])
            current = []
        runs[-1].append(e)
        current.append(keys)
    return runs


def apply_edits(docs: DataFrame, edits: list[FieldEdit], doc: str = "doc") -> DataFrame:
    """Apply the edits in order, each on the previous result.

    Edits that touch unrelated paths commute, so each run of them rebuilds
    every object on the way once (see ``set_paths``); a run that depends on
    an earlier one gets its own projection.
    """
    out = docs
    for run in _independent_runs(edits):
        assignments = [(split_path(e.path), F.parse_json(F.lit(e.value_json))) for e in run]
        out = out.withColumn(doc, set_paths(F.col(doc), assignments))
    return out
