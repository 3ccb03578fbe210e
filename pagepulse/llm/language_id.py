"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. The weights are
trained with follow-the-regularised-leader, whose elastic-net penalty leaves
most of them at zero, and a temperature fitted on held-back texts turns the
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.tables import read_table, remainder

BUCKETS = 1 << 15  # hashed n-grams
LENGTHS = 3  # n-grams of one to so many characters
LABELLED_ROWS = 6_000  # about so many labelled texts are learnt from, shared evenly among languages
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.001
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of a whole text's hashed n-grams; None if it has no letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.r_[np.uint32(32), _letters()[codes], np.uint32(32)].astype(np.uint64)
    space = codes == 32
    codes = codes[~(space & np.r_[False, space[:-1]])]
    if len(codes) < 2:
        return None
    grams, found = np.zeros(len(codes) + 1, np.uint64), []
    for n in range(1, LENGTHS + 1):
        grams = grams[: len(codes) - n + 1] * np.uint64(0x110000) + codes[n - 1 :]
        found.append(((grams + np.uint64(n << 60)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49))
    return np.bincount(np.concatenate(found).astype(np.int64), minlength=BUCKETS)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # one row per n-gram bucket, the last one for the bias; one column per language
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and values of a text's TF-IDF vector of length one, and the bias."""
        places = np.flatnonzero(counts)
        values = np.log1p(counts[places]) * self.idf[places]
        values = np.r_[values / max(np.linalg.norm(values), 1e-12), 1.0]
        return np.r_[places, BUCKETS].astype(np.int32), values.astype(np.float32)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        places, values = self.vector(counts)
        return values @ self.weights[places]

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0
        chances = _softmax(self.scores(counts) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            counts = ngram_counts(text.as_py())
            if counts is not None:
                total += counts > 0
    places = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(total[places])], ["bucket", "n"])


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """IDF of every n-gram bucket over all ``texts``; at most ``BUCKETS`` rows reach the driver."""
    found = texts.select("text").mapInArrow(_document_frequencies, "bucket int, n long")
    found = found.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    frequency = np.zeros(BUCKETS)
    frequency[found["bucket"]] = found["n"]
    return np.log((1 + frequency.max()) / (1 + frequency)) + 1


def fit(texts: list[str], languages: list[str], idf: np.ndarray, seed: int = 7) -> LanguageModel:
    """Train on labelled texts, a fifth of which only set the temperature."""
    names = sorted(set(languages))
    model = LanguageModel(names, idf, np.zeros((BUCKETS + 1, len(names))))
    rows = [
        (*model.vector(counts), names.index(name))
        for text, name in zip(texts, languages)
        if (counts := ngram_counts(text)) is not None
    ]
    random = np.random.default_rng(seed)
    random.shuffle(rows)
    held_back, rows = rows[: len(rows) // 5], rows[len(rows) // 5 :]
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            places, values, label = rows[i]
            z_here, n_here = z[places], n[places]
            weights = _leader(z_here, n_here)
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error
            rate = (np.sqrt(n_here + gradient**2) - np.sqrt(n_here)) / ALPHA
            z[places] = z_here + gradient - rate * weights
            n[places] = n_here + gradient**2
    model.weights = _leader(z, n)
    if held_back:
        scores = np.array([values @ model.weights[places] for places, values, _ in held_back])
        labels = [label for *_, label in held_back]
        loss = lambda t: -np.log(_softmax(scores / t)[range(len(labels)), labels] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def _leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights that minimise the regularised sum of all gradients so far."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def train(labelled: DataFrame, labelled_rows: int = LABELLED_ROWS) -> LanguageModel:
    """Fit a model to texts with a ``lang``.

    IDF counts every text; the weights are fitted to about ``labelled_rows``
    of them, chosen by a hash of doc_id, as many for each language.
    """
    sizes = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((BUCKETS + 1, 0)))
    idf = inverse_document_frequencies(labelled)
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, labelled_rows / len(sizes) / size).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(place < share).select("doc_id", "text", "lang").toArrow().sort_by("doc_id").to_pydict()
    return fit(sample["text"], sample["lang"], idf)


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("text")]
            names, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names, scores], ["doc_id", "lang_pred", "score"])

    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (its probability) of each row; ``und`` with 0 for texts without letters."""
    return docs.select("doc_id", "text").mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")


def languages(docs: DataFrame) -> DataFrame:
    """Learn from two thirds of ``docs`` and predict the language of all.

    ``docs`` needs doc_id, text and lang; other columns are ignored. One row
    per input row: doc_id, held_out, lang_pred and score. Held-out documents,
    a third by the CRC-32 of their id, are never learnt from, nor are rows with
    a null lang or text. Without any labelled text every language is ``und``.
    Repeated rows get equal predictions; an empty table stays empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    model = train(docs.where("lang IS NOT NULL AND text IS NOT NULL").where(remainder("doc_id", 3) != 1))
    found = identify(docs, model)
    return found.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents."""
    return languages(read_table(spark, tables_dir, "documents"))
