"""Finds benchmark passages in documents with a positional inverted index.

The index stores postings (term, document, position) of the documents. A
phrase is looked up from its rarest term, so only terms that are the rarest of
some phrase need postings. Each posting keeps the words around it: matching
the phrase's other terms there, each at its own offset, intersects their
offset-adjusted lists without storing the long lists of frequent words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.llm.tables import read_table, staged, without_ids

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOCUMENT_END = ""  # a posting of this term gives a document's length
TERMS_PER_SCAN = 500_000  # terms broadcast at once; more terms take further scans


def words(text: Column) -> Column:
    """Words of a text: runs of ASCII digits, letters (A-Z lower-cased) and non-ASCII characters."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def phrases(items: DataFrame, width: int) -> DataFrame:
    """Distinct runs of ``width`` words with the items they come from; a shorter item is one run."""
    split = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - width, F.lit(0)) + 1
    runs = split.withColumn("at", F.explode(F.sequence(F.lit(1), last)))
    return runs.select("item_id", F.slice("words", F.col("at"), width).alias("phrase")).distinct()


def _among(tokens: DataFrame, terms: DataFrame) -> list[DataFrame]:
    """Tokens that are among ``terms``, in scans that each broadcast a bounded number of terms."""
    scans = -(-terms.count() // TERMS_PER_SCAN) or 1
    part = F.pmod(F.xxhash64("term"), F.lit(scans))
    return [tokens.join(F.broadcast(terms.where(part == i)), "term") for i in range(scans)]


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def rarest_terms(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each phrase that can occur, its rarest term in the documents and the term's offset."""
    terms = staged(wanted.select(F.explode("phrase").alias("term")).distinct(), "phrase_terms")
    tokens = docs.select(F.explode(words(F.col("text"))).alias("term"))
    counts = _union([part.groupBy("term").agg(F.count("*").alias("n")) for part in _among(tokens, terms)])
    places = wanted.select("phrase").distinct().select("phrase", F.posexplode("phrase").alias("offset", "term"))
    places = places.join(counts, "term", "left").groupBy("phrase")
    rarest = places.agg(F.min(F.struct("n", "term", "offset")).alias("rarest"), F.count("n").alias("known"))
    return rarest.where(F.col("known") == F.size("phrase")).select("phrase", "rarest.term", "rarest.offset")


def positional_index(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings of ``terms`` and of each document's end, with up to ``reach`` words on either side."""
    end = docs.sparkSession.range(1).select(F.lit(DOCUMENT_END).alias("term"))
    terms = staged(terms.select("term").distinct().union(end), "index_terms")
    split = docs.select("doc_id", F.array_append(words(F.col("text")), DOCUMENT_END).alias("words"))
    tokens = split.select("doc_id", "words", F.posexplode("words").alias("position", "term"))
    before = F.least("position", F.lit(reach))
    around = F.slice("words", F.col("position") - before + 1, before + reach + 1)
    around = F.when(F.col("term") != DOCUMENT_END, around)
    return _union([part.select("term", "doc_id", "position", around.alias("around")) for part in _among(tokens, terms)])


def phrase_matches(index: DataFrame, wanted: DataFrame, reach: int) -> DataFrame:
    """Places where a phrase occurs, word for word (``exact``) or with its words near each other in any order.

    ``wanted`` has phrase, term and offset. The result has doc_id, phrase,
    exact, and start, the position of the first word if the match is exact.
    """
    found = index.where(F.col("term") != DOCUMENT_END).join(wanted, "term")
    start = F.least("position", F.lit(reach)) - F.col("offset")
    here = F.slice("around", F.greatest(start, F.lit(0)) + 1, F.size("phrase"))
    exact = (start >= 0) & (here == F.col("phrase"))
    near = F.size(F.array_except("phrase", "around")) == 0
    found = found.select("doc_id", "phrase", exact.alias("exact"), near.alias("near"), (F.col("position") - F.col("offset")).alias("start"))
    return found.where("near").drop("near")


def contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """How much of each document consists of benchmark passages of ``width`` words.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored. One row per document row: doc_id, n_words, n_hit (words
    inside any occurrence), n_items and items (ids of items with occurrences,
    sorted as text), contaminated. Null and empty texts have no words and
    never match. Items without an id mark words but are not listed. Rows
    without a doc_id are counted together. Empty tables give no rows or no
    matches.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wanted = staged(phrases(items, width), "phrases")
    anchors = staged(rarest_terms(docs, wanted), "phrase_anchors")
    index = staged(positional_index(docs, anchors, width - 1), "positional_index")
    matches = staged(phrase_matches(index, anchors, width - 1).where("exact").drop("exact"), "phrase_matches")

    runs = matches.groupBy("doc_id", "start").agg(F.max(F.size("phrase")).alias("n"))
    end = F.col("start") + F.col("n")
    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    hits = runs.select("doc_id", F.greatest(new, F.lit(0)).alias("new")).groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    found = matches.select("doc_id", "phrase").distinct().join(wanted, "phrase")
    found = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    hits = hits.join(found, hits.doc_id.eqNullSafe(found.doc_id)).select(hits.doc_id.alias("hit_id"), "n_hit", "items")

    lengths = index.where(F.col("term") == DOCUMENT_END).select("doc_id", F.col("position").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return lengths.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"), listed.alias("items"),
        (n_hit > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs``, all columns, in which no benchmark passage occurs."""
    return without_ids(docs, contamination(docs, items, width).where("contaminated").select("doc_id"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words in all documents."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.sha2(F.concat_ws(",", "items").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated")
