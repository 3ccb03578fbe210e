"""File sinks for window counts and alerts, usable on batch and in foreachBatch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MILLIS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

CSV_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("sessionId", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
)

CSV_OPTIONS = {"header": "false", "timestampFormat": MILLIS_FORMAT}


def read_csv_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder of window-count CSV files (no header, UTC millis)."""
    return spark.read.schema(CSV_COUNT_SCHEMA).options(**CSV_OPTIONS).csv(path)


def write_csv_counts(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.select("sessionId", "window_start", "window_end").write.mode(mode).options(**CSV_OPTIONS).csv(path)


def _field_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        text = F.date_format(c, MILLIS_FORMAT)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def formatted_line(df: DataFrame, columns: list[str] | None = None) -> Column:
    """``name : value | `` for each column, concatenated; null as ``null``."""
    columns = columns or df.columns
    parts = []
    for name in columns:
        parts += [F.lit(f"{name} : "), _field_text(df, name), F.lit(" | ")]
    return F.concat(*parts)


def action_line(index: str, doc_type: str = "message") -> Column:
    """Bulk action for one document, without a document id."""
    return F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.lit(doc_type).alias("_type")).alias("index")))


def alert_document_line(alert_cols: dict[str, Column]) -> Column:
    """{"data": {...}}: the alert's fields under ``data``; nulls kept."""
    return F.to_json(
        F.struct(F.struct(*[c.alias(n) for n, c in alert_cols.items()]).alias("data")),
        {"ignoreNullFields": "false"},
    )


def write_bulk_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Newline-delimited bulk files: each action line followed by its document."""
    df.select(F.concat_ws("\n", "action_line", "document_line").alias("value")).write.mode(mode).text(path)
