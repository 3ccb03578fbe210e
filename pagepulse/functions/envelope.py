"""The message envelope: newline-separated JSON objects.

A message is split into lines at LF, a CR ending a line is removed and
lines of only white space are dropped. Each kept line must be exactly one
JSON object. Top-level keys ``transaction``, ``span`` and ``error`` carry
records; ``metadata``, ``extra`` and ``logTime`` carry the context that
applies to every record of the message, the last occurrence winning.

All functions build JVM expressions over one message (higher-order array
functions), so unpacking never shuffles.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagepulse.functions.values import is_integral, is_missing, is_object

RECORD_KINDS = ("transaction", "span", "error")
CONTEXT_KEYS = ("metadata", "extra", "logTime")
OBJECT_KEYS = RECORD_KINDS + ("metadata", "extra")

# Reasons a message is quarantined, in the order they are tested.
REASONS = ("no_text", "bad_json", "bad_record", "bad_log_time")


def message_lines(message: Column) -> Column:
    """Kept lines of a message, in order."""
    parts = F.split(message, "\n", -1)
    no_cr = F.transform(parts, lambda line: F.regexp_replace(line, r"\r\z", ""))
    return F.filter(no_cr, lambda line: ~line.rlike(r"^\s*$"))


def parse_line(line: Column) -> Column:
    """struct<parsed variant, mark string>: the line parsed inside ``[line,"mark"]``.

    The parser accepts text after a complete value, so the line is wrapped
    with a trailing mark, its own hash, which no line can contain: a line is
    exactly one object only when the result is a two-element array of that
    object and the mark.
    """
    mark = F.sha2(line, 256)
    parsed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), mark, F.lit('"]')))
    return F.struct(parsed.alias("parsed"), mark.alias("mark"))


def line_is_object(line: Column) -> Column:
    """Never null: a missing mark must read as false, not unknown."""
    parsed = line["parsed"]
    ok = (
        parsed.isNotNull()
        & (F.try_variant_get(parsed, "$[1]", "string") == line["mark"])
        & (F.size(F.try_variant_get(parsed, "$", "array<struct<>>")) == 2)
        & F.try_variant_get(parsed, "$[0]", "struct<>").isNotNull()
    )
    return F.coalesce(ok, F.lit(False))


def parsed_lines(message: Column) -> Column:
    """Array of wrapped lines (see ``parse_line``)."""
    return F.transform(message_lines(message), parse_line)


def line_objects(parsed: Column) -> Column:
    """array<variant> of the line objects."""
    return F.transform(parsed, lambda p: F.try_variant_get(p["parsed"], "$[0]", "variant"))


def line_records(parsed: Column) -> Column:
    """array<struct> of the records and context of each line: null where a key is absent, else its value.

    One read takes all keys from a line. Looking for them one by one would
    cost more than parsing the line, since most lines have one of them.
    """
    members = ", ".join(f"{key} variant" for key in RECORD_KINDS + CONTEXT_KEYS)
    return F.transform(parsed, lambda p: F.try_variant_get(p["parsed"], "$[0]", f"struct<{members}>"))


def member(obj: Column, key: str) -> Column:
    return F.try_variant_get(obj, f'$["{key}"]', "variant")


def bad_reason(message: Column, parsed: Column, records: Column) -> Column:
    """First reason the message cannot be unpacked, or null when it is good."""
    bad_json = F.exists(parsed, lambda p: ~line_is_object(p))
    bad_record = F.exists(records, lambda r: reduce(or_, [~is_missing(r[k]) & ~is_object(r[k]) for k in OBJECT_KEYS]))
    bad_log_time = F.exists(
        records,
        lambda r: F.coalesce(~is_missing(r["logTime"]) & ~is_integral(r["logTime"]), F.lit(False)),
    )
    return (
        F.when(message.isNull(), F.lit("no_text"))
        .when(bad_json, F.lit("bad_json"))
        .when(bad_record, F.lit("bad_record"))
        .when(bad_log_time, F.lit("bad_log_time"))
    )


def occurrences(records: Column, key: str) -> Column:
    """Values under ``key`` in line order; JSON null kept, absent skipped."""
    return F.filter(records[key], lambda v: v.isNotNull())


def last_occurrence(records: Column, key: str) -> Column:
    """Last value under ``key`` anywhere in the message, or SQL NULL."""
    return F.try_element_at(occurrences(records, key), F.lit(-1))


def context(records: Column) -> Column:
    """struct<metadata variant, extra variant, log_time bigint>.

    metadata and extra default to ``{}`` when the key never occurs and are
    JSON null when the last occurrence is null; log_time is null unless
    the last logTime is an integer.
    """
    empty = F.parse_json(F.lit("{}"))
    lt = last_occurrence(records, "logTime")
    return F.struct(
        F.coalesce(last_occurrence(records, "metadata"), empty).alias("metadata"),
        F.coalesce(last_occurrence(records, "extra"), empty).alias("extra"),
        F.try_variant_get(lt, "$", "bigint").alias("log_time"),
    )
