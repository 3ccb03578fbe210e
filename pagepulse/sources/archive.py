"""Messages recovered from collector spool files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("archive_file", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("archived_at", T.TimestampType()),
    ]
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Spool rows with the declared schema (rows of a file uploaded twice
    appear twice; see ``operators.dedupe``)."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
