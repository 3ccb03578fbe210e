"""Exactly-once appends from ``foreachBatch``.

Each micro-batch writes its own folder ``batch_id=N`` with overwrite, so a
batch that is re-run after a failure replaces its own output instead of
adding to it. A ledger beside the table keeps the range of offsets that each
batch wrote per topic partition. Only if a batch overlaps the ranges of earlier
ones can it hold records that were delivered before; then, and only then, the
output of just those batches is read to drop them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ledger_path(target: str) -> str:
    return f"{target.rstrip('/')}.ledger"


def _spans(batch: DataFrame, range_keys: list[str], range_col: str) -> DataFrame:
    return batch.groupBy(*range_keys).agg(F.min(range_col).alias("first"), F.max(range_col).alias("last"))


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def overlapping_batches(batch: DataFrame, ledger: str, range_keys: list[str], range_col: str = "offset") -> list[int] | None:
    """Numbers of the batches in the ledger whose offsets overlap this batch's; None without a ledger."""
    entries = _read_if_written(batch.sparkSession, ledger)
    if entries is None:
        return None
    now = _spans(batch, range_keys, range_col).withColumnsRenamed({"first": "from", "last": "to"})
    met = entries.join(now, range_keys).where("first <= to AND last >= from")
    return [row.batch_id for row in met.select("batch_id").distinct().collect()]


def record_spans(batch: DataFrame, batch_id: int, ledger: str, range_keys: list[str], range_col: str = "offset") -> None:
    """Enter the batch's ranges of offsets, one row per topic partition."""
    _spans(batch, range_keys, range_col).coalesce(1).write.mode("overwrite").parquet(f"{ledger}/batch_id={batch_id}")


def append_batch(
    batch: DataFrame,
    batch_id: int,
    target: str,
    record_keys: list[str],
    row_keys: list[str] | None = None,
    range_col: str = "offset",
) -> None:
    """Append one micro-batch to the Parquet table at ``target`` exactly once.

    ``record_keys`` identify a source record (its copies are dropped);
    ``row_keys`` identify an output row within this batch (defaults to all
    columns, i.e. identical rows collapse).
    """
    range_keys = [key for key in record_keys if key != range_col]
    rows = (batch.dropDuplicates(row_keys) if row_keys else batch.distinct()).persist()
    try:
        overlap = overlapping_batches(rows, ledger_path(target), range_keys, range_col) if batch_id else []
        earlier = [f"{target}/batch_id={i}" for i in overlap or [] if i < batch_id]
        out = rows
        if earlier:
            held = batch.sparkSession.read.parquet(*earlier).select(*record_keys).distinct()
            out = rows.join(held, record_keys, "left_anti")
        out.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        record_spans(rows, batch_id, ledger_path(target), range_keys, range_col)
    finally:
        rows.unpersist()


def read_appended(spark, target: str) -> DataFrame:
    """The rows of an exactly-once table, without the batch column."""
    return spark.read.parquet(target).drop("batch_id")
