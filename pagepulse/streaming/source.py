"""Streaming topic input."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pagepulse.session import configure
from pagepulse.sources.topic import decode_records, stream_topic_files


def stream_path(path: str) -> str:
    """A file-stream path for ``path``.

    File streams list a folder or a glob. A single file is turned into a
    glob matching only itself (its last character as a one-letter class).
    """
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  spread: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Decoded topic records replayed from Parquet files as a stream.

    ``spread`` round-robins each micro-batch over that many partitions; use
    it when the replayed files are few and large, since unpacking runs where
    a split is read. (A Kafka source gets the same from ``minPartitions``
    without a shuffle.) A limit per trigger bounds what one of them reads.
    """
    configure(spark)
    records = decode_records(stream_topic_files(spark, stream_path(path), max_files_per_trigger, max_bytes_per_trigger))
    return records.repartition(spread) if spread else records
