"""Exact de-duplication as a stateful stream.

A stream of text digests keeps one state row per digest, without expiry, in
RocksDB on disk: the number of texts seen, and the identifier and place of the
best one so far. New texts can be added by running the stream again on the
same checkpoint. Texts that share a digest are compared in full, so two
different texts are never taken for copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.tables import read_table, staged
from pagepulse.session import work_dir

ASCII_SPACE = " \t\n\x0b\f\r"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else each partition's store reserves several megabytes of disk however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def compared_text(text: Column) -> Column:
    """The part of a text that counts when texts are compared: all but ASCII white space."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _best(length: str, doc_id: str, row: str) -> Column:
    """Orders equal texts: most code points first, then smallest doc_id; nulls last."""
    return F.struct(F.col(length), (-F.col(doc_id)).alias("id"), (-F.col(row)).alias("row"), F.col("file"))


def digest_state(digests: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Run the stream over all digest files in ``path`` that ``checkpoint`` has not seen; return its state."""
    spark = digests.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        seen = spark.readStream.schema(digests.schema).parquet(path)
        state = seen.groupBy("digest").agg(F.count("*").alias("n"), F.max(_best("length", "doc_id", "row")).alias("best"))
        query = state.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
        query.trigger(availableNow=True).start().awaitTermination()
        stored = spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return stored.toDF("digest", "group_size", "best")


def copy_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each document, which of the documents with an equal text stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row
    per input row: doc_id, keep_id, group_size, kept, digest and keep_file
    (the file that holds the text that stays). A null text equals an empty
    one. Of repeated rows exactly one is kept. A row without a doc_id stays
    only if no equal text has one. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    digests = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(F.coalesce("text", F.lit(""))).alias("length"),
        digest(compared_text(F.col("text"))).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
        F.input_file_name().alias("file"),
    )
    path = work_dir(spark, "text_digests")
    digests.write.option("compression", "zstd").parquet(path)
    digests = spark.read.schema(digests.schema).parquet(path)
    state = digest_state(digests, path, work_dir(spark, "digest_state"))

    groups = digests.join(state, "digest")
    groups = groups.select(
        "doc_id",
        (-F.col("best.id")).alias("keep_id"),
        "group_size",
        (F.col("row") == -F.col("best.row")).alias("kept"),
        "digest",
        F.col("best.file").alias("keep_file"),
    )
    groups = staged(groups, "copy_groups")
    hits = groups.where("group_size > 1").select("doc_id", "digest")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.input_file_name().alias("file"))
    texts = texts.join(hits.select("doc_id").distinct(), texts.doc_id.eqNullSafe(hits.doc_id), "left_semi")
    texts = texts.withColumn("same", compared_text(F.col("text")))
    different = texts.groupBy(digest(F.col("same")).alias("digest"), "same").agg(F.count("*").alias("n"))
    clashes = staged(different.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1"), "digest_clashes")
    if clashes.isEmpty():
        return groups
    return groups.join(clashes, "digest", "left_anti").unionByName(_by_full_text(texts, clashes, digest))


def _by_full_text(texts: DataFrame, clashes: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Groups of the texts whose digest stands for several different texts."""
    rows = texts.select(
        "doc_id", "same", "file", F.length(F.coalesce("text", F.lit(""))).alias("length"),
        digest(F.col("same")).alias("digest"), F.monotonically_increasing_id().alias("row"),
    )
    rows = staged(rows.join(clashes, "digest", "left_semi"), "clashing_texts")
    best = rows.groupBy("same").agg(F.count("*").alias("group_size"), F.max(_best("length", "doc_id", "row")).alias("best"))
    return rows.join(best, "same").select(
        "doc_id", (-F.col("best.id")).alias("keep_id"), "group_size", (F.col("row") == -F.col("best.row")).alias("kept"),
        "digest", F.col("best.file").alias("keep_file"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that stay when equal texts are reduced to one."""
    kept = copy_groups(docs).where("kept").select("doc_id", "digest").toDF("__kept_id", "__kept_digest")
    text_digest = sha256(compared_text(F.col("text")))
    rows = docs.join(kept, docs.doc_id.eqNullSafe(kept["__kept_id"]) & (text_digest == kept["__kept_digest"]))
    return rows.dropDuplicates(["__kept_id", "__kept_digest"]).select(*[docs[c] for c in docs.columns])


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy groups of all documents, with the SHA-256 of each compared text."""
    groups = copy_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file")
