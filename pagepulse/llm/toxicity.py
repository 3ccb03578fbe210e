"""Toxicity scores from gradient-boosted trees over a few dense text features.

A lexicon of word beginnings is learnt from labelled texts. Each text then has
the density of lexicon words, how many of them stand near a second-person
pronoun, and its rates of capitals, punctuation and obfuscated spelling. Trees
turn these into a raw score, and isotonic regression on labelled texts that
the trees have not seen turns that into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.tables import read_table, remainder, staged, without_ids

LABELLED_ROWS = 20_000  # most labelled rows that are learnt from
LEXICON_ENTRIES = 4_000  # most entries of the lexicon
SURE = 25.0  # least log-likelihood ratio at which an entry is taken for toxic
STEMS = (4, 5, 6)  # letters in an entry
NEAR = 5  # words
THRESHOLD = 0.7

WORDS = re.compile(r"[^\W\d_]+")
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split()
)
OTHER, LETTER, CAPITAL, DISGUISE, PUNCTUATION, SPACE = range(6)
_KIND = np.full(256, LETTER, np.uint8)  # bytes of non-ASCII characters count as letters
_KIND[:128] = [
    CAPITAL if "A" <= c <= "Z" else LETTER if c.isalpha() else SPACE if c.isspace() else DISGUISE if c in "0123456789@$*"
    else PUNCTUATION if c.isprintable() else OTHER
    for c in map(chr, range(128))
]
FEATURES = ["density", "hits", "different", "near_second_person", "capitals", "punctuation", "exclamations", "obfuscated", "length"]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of the partition each word beginning occurs."""
    texts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(WORDS.findall((text or "").lower()))
            texts[toxic].update({word[:n] for word in words for n in STEMS if len(word) >= n})
    stems = list(texts[0].keys() | texts[1].keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(stems, pa.string()), *(pa.array([found[s] for s in stems], pa.int64()) for found in reversed(texts))],
        ["stem", "toxic", "other"],
    )


def learn_lexicon(texts: DataFrame, n_toxic: int, n_other: int) -> frozenset[str]:
    """Word beginnings far more frequent in toxic texts; ``texts`` has text and toxic (0 or 1)."""
    stems = texts.mapInArrow(_count_stems, "stem string, toxic long, other long")
    stems = stems.groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    base = n_toxic / (n_toxic + n_other)
    share = F.col("a") / (F.col("a") + F.col("b"))
    surprise = F.when(share > 3 * base, 2 * (F.col("a") * F.log(share / base) + F.when(F.col("b") > 0, F.col("b") * F.log((1 - share) / (1 - base))).otherwise(0)))
    best = stems.withColumn("surprise", surprise).where(F.col("surprise") >= SURE).orderBy(F.desc("surprise"), "stem").limit(LEXICON_ENTRIES)
    return frozenset(row.stem for row in best.select("stem").collect())


def text_features(text: str | None, lexicon: frozenset[str], roots: frozenset[str]) -> list[float]:
    text = text or ""
    words = WORDS.findall(text.lower())
    hits = [i for i, word in enumerate(words) if word[: STEMS[0]] in roots and any(word[:n] in lexicon for n in STEMS)]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    kind = _KIND[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    counts = np.bincount(kind, minlength=6)
    letter = (kind == LETTER) | (kind == CAPITAL)
    obfuscated = np.count_nonzero(letter[:-2] & (kind[1:-1] == DISGUISE) & letter[2:])
    n_words, n_bytes = max(1, len(words)), max(1, len(kind))
    return [
        len(hits) / n_words, np.log1p(len(hits)), np.log1p(len({words[i] for i in hits})), near / n_words,
        counts[CAPITAL] / n_bytes, counts[PUNCTUATION] / n_bytes, text.count("!") / n_words, obfuscated / n_words, np.log1p(len(words)),
    ]


def _features(lexicon: frozenset[str]):
    roots = frozenset(stem[: STEMS[0]] for stem in lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py(), lexicon, roots) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "values"])

    return run


def toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """A probability of being toxic for each document.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1);
    other columns are ignored. One row per input row: doc_id, held_out, score
    and predicted (1 from a score of 0.7). Held-out documents, a third of all
    by the CRC-32 of their id, are never learnt from, and of the other labelled
    ones at most ``labelled_rows``. Null texts score like empty ones. Unless
    there are labels of both kinds, all scores are the share of toxic labels
    (0 without labels). Repeated rows score alike; an empty table stays empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(remainder("doc_id", 3) != 1)
    known = known.groupBy(F.col("doc_id").cast("long").alias("label_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = staged(known.orderBy(F.xxhash64("label_id"), "label_id").limit(labelled_rows), "toxic_labels")
    texts = docs.join(F.broadcast(known), docs.doc_id == known.label_id)
    counts = {row.toxic: row.n for row in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    held_out = remainder("doc_id", 3) == 1
    if len(counts) < 2:
        scored = docs.select("doc_id", F.lit(float(1 in counts)).alias("score"))
    else:
        lexicon = learn_lexicon(texts.select("text", "toxic"), counts[1], counts[0])
        features = staged(docs.mapInArrow(_features(lexicon), "doc_id long, values array<double>"), "toxicity_features")
        features = features.select("doc_id", array_to_vector("values").alias("features"))
        scored = _calibrated(features, known)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def _calibrated(features: DataFrame, known: DataFrame) -> DataFrame:
    train = features.join(F.broadcast(known), features.doc_id == known.label_id).withColumn("label", F.col("toxic").cast("double"))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4))
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(train.where(fold > 0).coalesce(4))
    raw = vector_to_array("probability")[1]
    unseen = trees.transform(train.where(fold == 0)).select(raw.alias("raw"), "label")
    if unseen.isEmpty():
        return trees.transform(features).select("doc_id", raw.alias("score"))
    steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(unseen)
    scored = steps.transform(trees.transform(features).select("doc_id", raw.alias("raw")))
    return scored.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that are not predicted to be toxic."""
    return without_ids(docs, toxicity(docs, labels).where("predicted = 1").select("doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
