"""Placement of rows on shards with a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. Shards take turns, each claiming the first slot of its order that is
still free, until the table is full. Shards thus own almost equally many
slots, and when one is added or removed, few of the other shards' slots move.
A row's key is hashed to a slot, and the table tells the shard.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.tables import read_table

SLOTS = 65_537  # a prime; at least a hundred times the number of shards keeps them even


def _preferences(shard: str, slots: int) -> tuple[int, int]:
    """First slot and step of a shard's order; with a prime table size every step visits all slots."""
    digest = hashlib.sha256(shard.encode()).digest()
    return int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that owns it."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    order = sorted(range(len(shards)), key=lambda i: shards[i])  # the turn order does not depend on the list's
    at, step = zip(*(_preferences(name, slots) for name in shards))
    at, owner, free = list(at), [-1] * slots, slots
    while free:
        for shard in order[:free]:
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
    return owner


def place(df: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with a ``shard`` column, the name of the shard that each row belongs to.

    Rows with equal keys share a shard; a null key is a key like any other,
    so give several columns if one of them is often null or dominated by one
    value. An existing column ``shard`` is replaced. Repeated rows stay
    together, and an empty table stays empty. The broadcast table has
    ``slots`` rows, whatever the size of ``df``.
    """
    table = pa.table({"__slot": pa.array(range(slots), pa.int32()), "__shard": [shards[i] for i in lookup_table(shards, slots)]})
    owners = df.sparkSession.createDataFrame(table)
    slot = F.pmod(F.xxhash64(*[df[key] for key in keys]), F.lit(slots)).cast("int")
    placed = df.withColumn("__slot", slot).join(F.broadcast(owners), "__slot")
    kept = [placed[f"`{c}`"] for c in df.columns if c != "shard"]
    return placed.select(*kept, F.col("__shard").alias("shard"))


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write placed rows to one folder per shard, in files of bounded length, without a shuffle."""
    placed.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str, n_shards: int = 256) -> DataFrame:
    """All documents with the training shard that each belongs to."""
    shards = [f"shard-{i:04d}" for i in range(n_shards)]
    return place(read_table(spark, tables_dir, "documents"), ["doc_id"], shards)
