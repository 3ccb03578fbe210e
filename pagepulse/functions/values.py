"""Typed reads of JSON (variant) values, with the telemetry's coercion rules.

Every function maps a VARIANT column to a typed column and stays inside the
JVM. ``default`` covers only an absent value (SQL NULL) or JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX = 9223372036854775807
LONG_MIN = -9223372036854775808
INT_MAX = 2147483647
INT_MIN = -2147483648

# Variant types that hold a JSON integer within 64 bits.
INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Characters Java's String.trim removes: every code point up to the space.
_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def is_missing(v: Column) -> Column:
    """Absent (SQL NULL) or an explicit JSON null."""
    return v.isNull() | F.is_variant_null(v)


def is_object(v: Column) -> Column:
    """True for a JSON object, without walking its members."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def kind(v: Column) -> Column:
    """Type name of a value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    ARRAY<...>; objects are reported as OBJECT without describing their
    members, so the test stays cheap for large subtrees."""
    return F.when(is_object(v), F.lit("OBJECT")).otherwise(F.schema_of_variant(v))


def is_integral(v: Column) -> Column:
    """A JSON integer that fits in 64 bits (5 yes; 5.0, "5" and 1e30 no)."""
    return F.schema_of_variant(v).isin(INTEGRAL_TYPES)


def trimmed_text(v: Column) -> Column:
    return F.regexp_replace(F.try_variant_get(v, "$", "string"), _TRIM, "")


def as_text(v: Column, default="") -> Column:
    """Strings as they are; other values as their JSON text; default when missing."""
    return F.when(is_missing(v), _lit(default)).otherwise(F.try_variant_get(v, "$", "string"))


def _is_number(k: Column) -> Column:
    return k.isin(INTEGRAL_TYPES) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


def as_long(v: Column, default=0) -> Column:
    """64-bit integer read.

    Numbers truncate toward zero and clamp to the long range. Text is trimmed: blank gives 0, integer
    text its value, other text the default. Booleans, objects and arrays
    give the default.
    """
    k = kind(v)
    d = _lit(default).cast("bigint")
    dbl = F.try_variant_get(v, "$", "double")
    clamped = F.coalesce(
        F.try_variant_get(v, "$", "bigint"),
        F.when(dbl > 0, F.lit(LONG_MAX)).when(dbl < 0, F.lit(LONG_MIN)),
    )
    text = trimmed_text(v)
    from_text = (
        F.when(text == "", F.lit(0).cast("bigint"))
        .when(text.rlike(_INTEGER_TEXT), F.coalesce(text.try_cast("bigint"), d))
        .otherwise(d)
    )
    return (
        F.when(is_missing(v), d)
        .when(_is_number(k), clamped)
        .when(k == "STRING", from_text)
        .otherwise(d)
        .cast("bigint")
    )


def as_int(v: Column, default=0) -> Column:
    """32-bit integer read: as ``as_long``, except that a JSON integer or
    integer text outside 32 bits gives the default while non-integral
    numbers clamp to the int range."""
    k = kind(v)
    d = _lit(default).cast("int")
    lng = F.try_variant_get(v, "$", "bigint")
    dbl = F.try_variant_get(v, "$", "double")
    in_range = lng.between(INT_MIN, INT_MAX)
    integral = F.when(in_range, lng.cast("int")).otherwise(d)
    fractional = F.coalesce(
        F.try_variant_get(v, "$", "int"),
        F.when(dbl > 0, F.lit(INT_MAX)).when(dbl < 0, F.lit(INT_MIN)),
    )
    text = trimmed_text(v)
    text_long = text.try_cast("bigint")
    from_text = (
        F.when(text == "", F.lit(0))
        .when(text.rlike(_INTEGER_TEXT) & text_long.between(INT_MIN, INT_MAX), text_long.cast("int"))
        .otherwise(d)
    )
    return (
        F.when(is_missing(v), d)
        .when(k.isin(INTEGRAL_TYPES), integral)
        .when(k.rlike(r"^DECIMAL\(\d+,0\)$") & lng.isNull(), d)
        .when(_is_number(k), fractional)
        .when(k == "STRING", from_text)
        .otherwise(d)
        .cast("int")
    )


def as_double(v: Column, default=0.0) -> Column:
    """Double read: numbers as doubles, trimmed numeric text parsed, blank
    text 0.0; booleans, objects, arrays and other text give the default."""
    k = kind(v)
    d = _lit(default).cast("double")
    text = trimmed_text(v)
    from_text = F.when(text == "", F.lit(0.0)).otherwise(F.coalesce(F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double")), d))
    return (
        F.when(is_missing(v), d)
        .when(_is_number(k), F.try_variant_get(v, "$", "double"))
        .when(k == "STRING", from_text)
        .otherwise(d)
        .cast("double")
    )


def as_subtree_json(v: Column) -> Column:
    """JSON text of any value; null when missing."""
    return F.when(~is_missing(v), F.to_json(v))


def read_typed(v: Column, value_type: str, default=None) -> Column:
    """Dispatch on a spec's value type: string, int, long, double or subtree."""
    if value_type == "string":
        return as_text(v, "" if default is None else default)
    if value_type == "int":
        return as_int(v, 0 if default is None else default)
    if value_type == "long":
        return as_long(v, 0 if default is None else default)
    if value_type == "double":
        return as_double(v, 0.0 if default is None else default)
    if value_type == "subtree":
        return as_subtree_json(v)
    raise ValueError(f"unknown value type {value_type!r}")
