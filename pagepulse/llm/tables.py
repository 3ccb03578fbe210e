"""Reading tables and writing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.session import work_dir

BROADCAST_IDS = 4_000_000  # up to so many ids (32 MB) are sent to all executors; more are joined by shuffle
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    Several later steps can then read it without repeating the work, and a
    lost executor costs no more than the tasks it was running. Spark removes
    what it shuffled for the table once that is written, not at some later time.
    """
    path, conf = work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES, None)
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.unset(REMOVE_SHUFFLES) if before is None else conf.set(REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_address(path: str) -> str:
    """``path`` as Arrow names it: Hadoop's names for an S3 store are unknown there."""
    return re.sub(r"^s3[an]://", "s3://", path)


def in_pieces(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what a Python worker holds for a batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def in_texts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` has about ``size`` bytes; a longer text has a batch of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        at = before = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, end - at)
            at, before = end, int(ends[end - 1])


def id_list(ids: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """``ids`` written out, counted, and marked for broadcast if there are at most ``most``."""
    ids = staged(ids, "id_list")
    return F.broadcast(ids) if ids.count() <= most else ids


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose doc_id is not in the one column of ``ids``."""
    ids = id_list(ids.toDF("__without_id"))
    return docs.join(ids, docs.doc_id == F.col("__without_id"), "left_anti")


def remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id as text modulo ``divisor``: splits documents alike in every run."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % divisor
