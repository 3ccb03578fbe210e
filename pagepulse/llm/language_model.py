"""Language-model scores from an interpolated modified Kneser-Ney bigram model.

Spark counts words and bigrams of all training texts. The counts are stored as
sorted arrays in the cluster's shared folder, cut into pieces of bounded size;
workers map the pieces into memory and search them, so the model can be larger
than any worker's memory.

A word's number is its rank among the sorted word hashes. A bigram is stored
under ``previous << 32 | word``.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.tables import read_table, remainder, staged
from pagepulse.llm.wordhash import mix, word_hashes
from pagepulse.session import work_dir

# White space cannot occur in words, so these hashes belong to no word.
START, END = (np.uint64(xxhash.xxh3_64_intdigest(name)) for name in (b" start", b" end"))
WORDS_AT_ONCE = 1_000_000
BYTES_PER_PIECE = 25_000_000  # text behind one piece of the model
WORD = np.dtype([("hash", "<u8"), ("count", "<u8")])
BIGRAM = np.dtype([("key", "<u8"), ("count", "<u4")])
CONTEXT = np.dtype([("lower", "<f4"), ("backoff", "<f4"), ("total", "<f8")])


@dataclass
class Files:
    """Arrays named by kind and piece in one folder of the shared store."""

    folder: str
    pieces: int
    opened: dict = field(default_factory=dict)

    def write(self, kind: str, piece: int, rows: np.ndarray) -> None:
        """Write under a name of this attempt's own, then move: a repeated task replaces equal content."""
        store, root = fs.FileSystem.from_uri(self.folder)
        content = io.BytesIO()
        np.save(content, rows)
        own = f"{root}/{uuid.uuid4().hex}"
        with store.open_output_stream(own, compression=None) as out:
            out.write(content.getbuffer())
        store.move(own, f"{root}/{kind}-{piece:06d}")

    def read(self, kind: str, piece: int, dtype: np.dtype) -> np.ndarray:
        if (kind, piece) not in self.opened:
            store, root = fs.FileSystem.from_uri(self.folder)
            path = f"{root}/{kind}-{piece:06d}"
            if store.get_file_info(path).type == fs.FileType.NotFound:
                rows = np.empty(0, dtype)
            elif isinstance(store, fs.LocalFileSystem):
                rows = np.load(path, mmap_mode="r")
            else:
                with store.open_input_file(path) as source:
                    rows = np.load(io.BytesIO(source.read()))
            self.opened[kind, piece] = rows
        return self.opened[kind, piece]


def _piece_edges(pieces: int) -> np.ndarray:
    """First word hash of each piece but the first."""
    return np.array([(i << 64) // pieces for i in range(1, pieces)], np.uint64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _token_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Runs of rows with the tokens of each whole text, start and end included."""
    for batch in batches:
        first, size, tokens = 0, 0, []
        for i, text in enumerate(batch.column("text")):
            tokens.append(np.r_[START, word_hashes(text.as_py()), END])
            size += len(tokens[-1])
            if size >= WORDS_AT_ONCE or i == batch.num_rows - 1:
                yield batch.slice(first, i + 1 - first), tokens
                first, size, tokens = i + 1, 0, []


def _packed(piece: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row per piece with its keys and counts; ``piece`` is sorted."""
    starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]][: len(piece)])
    ends = np.r_[starts[1:], len(piece)]
    columns = [
        pa.array(piece[starts], pa.int32()),
        pa.array([keys[a:b].astype("<u8").tobytes() for a, b in zip(starts, ends)], pa.binary()),
        pa.array([counts[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["piece", "keys", "counts"])


def _unpacked(group: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(group["keys"].to_pylist()), "<u8")
    counts = np.frombuffer(b"".join(group["counts"].to_pylist()), "<u4").astype(np.uint64)
    return group["piece"][0].as_py(), *_summed(keys, counts)


PACKED = "piece int, keys binary, counts binary"


def _count_words(pieces: int):
    edges = _piece_edges(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _token_groups(batches):
            words, counts = np.unique(np.concatenate(tokens), return_counts=True)
            counts[words == START] = 0  # a context, but no token
            yield _packed(np.searchsorted(edges, words, side="right"), words, counts)

    return run


def _store_words(files: Files):
    def run(group: pa.Table) -> pa.Table:
        piece, words, counts = _unpacked(group)
        rows = np.empty(len(words), WORD)
        rows["hash"], rows["count"] = words, counts
        files.write("words", piece, rows)
        return pa.table({"piece": [piece], "words": [len(words)], "known": [int((counts > 0).sum())], "tokens": [int(counts.sum())]})

    return run


@dataclass
class Vocabulary:
    """Numbers and counts of the training words."""

    files: Files
    first: np.ndarray  # number of the first word of each piece, and the number of all words
    tokens: int
    distinct: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unknown) and count of each of the sorted ``hashes``."""
        numbers, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        cuts = np.r_[0, np.searchsorted(hashes, _piece_edges(self.files.pieces)), len(hashes)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            rows = self.files.read("words", piece, WORD)
            if a < b and len(rows):
                at = np.minimum(np.searchsorted(rows["hash"], hashes[a:b]), len(rows) - 1)
                known = rows["hash"][at] == hashes[a:b]
                numbers[a:b] = np.where(known, at + self.first[piece], -1)
                counts[a:b] = np.where(known, rows["count"][at], 0)
        return numbers, counts

    def bigram_piece(self, before: np.ndarray, after: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The piece that holds each bigram: that of its first word, unless that word is frequent enough to fill one."""
        pieces = self.files.pieces
        spread = mix(before.astype(np.uint64) << np.uint64(32) | after.astype(np.uint64)) % np.uint64(pieces)
        return np.where(count * 4 * pieces > self.tokens, spread.astype(np.int64), before % pieces)


def _bigrams(vocabulary: Vocabulary, tokens: list[np.ndarray]):
    """For every token: number and count of the one before it and of itself; and where texts begin."""
    words, where = np.unique(np.concatenate(tokens), return_inverse=True)
    numbers, counts = vocabulary.look_up(words)
    number, count = numbers[where], counts[where]
    count = np.where(words[where] == START, vocabulary.tokens, count)
    starts = np.cumsum([0] + [len(t) for t in tokens])[:-1]
    inner = np.ones(len(where), bool)
    inner[starts] = False
    after = np.flatnonzero(inner)
    return number[after - 1], count[after - 1], number[after], count[after], starts - np.arange(len(starts))


def _count_bigrams(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _token_groups(batches):
            before, count, after, _, _ = _bigrams(vocabulary, tokens)
            piece = vocabulary.bigram_piece(before, after, count)
            keys = before.astype(np.uint64) << np.uint64(32) | after.astype(np.uint64)
            order = np.lexsort((keys, piece))
            keys, piece = keys[order], piece[order]
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            yield _packed(piece[starts], keys[starts], np.diff(np.r_[starts, len(keys)]))

    return run


STATISTICS = ["total", "once", "twice", "thrice", "four", "more", "preceding"]


def _store_bigrams(files: Files):
    """Write a piece; return for each word its followers by count, and how many different words precede it."""

    def run(group: pa.Table) -> pa.Table:
        piece, keys, counts = _unpacked(group)
        rows = np.empty(len(keys), BIGRAM)
        rows["key"], rows["count"] = keys, counts
        files.write("bigrams", piece, rows)
        before, after = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        context = {"word": before[starts], "total": np.add.reduceat(counts, starts).astype(np.int64)}
        for n, name in enumerate(STATISTICS[1:6], 1):
            context[name] = np.add.reduceat((counts == n if n < 5 else counts >= n).astype(np.int64), starts)
        words, preceding = np.unique(after, return_counts=True)
        nothing = np.zeros(len(words), np.int64)
        columns = {name: np.r_[context[name], words if name == "word" else nothing] for name in ["word", *STATISTICS[:6]]}
        return pa.table(columns | {"preceding": np.r_[np.zeros(len(starts), np.int64), preceding]})

    return run


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    if not (n1 and n2):
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 2.0
    return tuple(min(max(d, 0.1), i + 0.9) for i, d in enumerate(found))


def _discount(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *by])[np.minimum(counts, 3).astype(np.int64)]


def _store_contexts(files: Files, high: tuple, low: tuple, pairs: int, spared: float, distinct: int):
    """Write each word's probability without context, and its weight as a context."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("word")
        n = {name: group[name].to_numpy().astype(np.float64) for name in STATISTICS}
        rows = np.empty(group.num_rows, CONTEXT)
        rows["lower"] = (n["preceding"] - _discount(n["preceding"], low)) / pairs + spared / (distinct + 1)
        left = high[0] * n["once"] + high[1] * n["twice"] + high[2] * (n["thrice"] + n["four"] + n["more"])
        rows["backoff"] = np.where(n["total"] > 0, left / np.maximum(n["total"], 1), 1.0)
        rows["total"] = n["total"]
        piece = group["piece"][0].as_py()
        files.write("contexts", piece, rows)
        return pa.table({"piece": pa.array([piece], pa.int32())})

    return run


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    discounts: tuple[float, float, float]
    unknown: float  # probability of a word that training texts lack

    def _contexts(self, numbers: np.ndarray) -> np.ndarray:
        rows = np.zeros(len(numbers), CONTEXT)
        rows["lower"], rows["backoff"] = self.unknown, 1.0
        piece = np.searchsorted(self.vocabulary.first, numbers, side="right") - 1
        for p in np.unique(piece[numbers >= 0]):
            here = (piece == p) & (numbers >= 0)
            rows[here] = self.vocabulary.files.read("contexts", int(p), CONTEXT)[numbers[here] - self.vocabulary.first[p]]
        return rows

    def _bigram_counts(self, before: np.ndarray, count: np.ndarray, after: np.ndarray) -> np.ndarray:
        found = np.zeros(len(before), np.int64)
        known = np.flatnonzero((before >= 0) & (after >= 0))
        keys = before[known].astype(np.uint64) << np.uint64(32) | after[known].astype(np.uint64)
        piece = self.vocabulary.bigram_piece(before[known], after[known], count[known])
        order = np.lexsort((keys, piece))
        cuts = np.searchsorted(piece[order], np.arange(self.vocabulary.files.pieces + 1))
        for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
            rows = self.vocabulary.files.read("bigrams", p, BIGRAM)
            if a < b and len(rows):
                wanted = keys[order[a:b]]
                at = np.minimum(np.searchsorted(rows["key"], wanted), len(rows) - 1)
                found[known[order[a:b]]] = np.where(rows["key"][at] == wanted, rows["count"][at], 0)
        return found

    def score(self, tokens: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Sums over the tokens of each text."""
        before, count_before, after, count, starts = _bigrams(self.vocabulary, tokens)
        v = self.vocabulary
        base = np.log10((count + 0.5) / (v.tokens + 0.5 * (v.distinct + 1)))
        numbers, where = np.unique(np.r_[before, after], return_inverse=True)
        contexts = self._contexts(numbers)
        context, word = contexts[where[: len(before)]], contexts[where[len(before) :]]
        seen = self._bigram_counts(before, count_before, after)
        direct = (seen - _discount(seen, self.discounts)) / np.maximum(context["total"], 1)
        chance = np.log10(direct + context["backoff"].astype(np.float64) * word["lower"])
        sums = {"n_known": (count > 0).astype(np.int64), "base_score": base, "score": chance}
        return {"n_tokens": np.diff(np.r_[starts, len(after)])} | {k: np.add.reduceat(x, starts) for k, x in sums.items()}


def train(texts: DataFrame) -> LanguageModel:
    """Count all words and bigrams of ``texts`` and store the model in the shared folder."""
    spark = texts.sparkSession
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = Files(work_dir(spark, "language_model"), 1 + size // BYTES_PER_PIECE)
    store, root = fs.FileSystem.from_uri(files.folder)
    store.create_dir(root)

    words = texts.mapInArrow(_count_words(files.pieces), PACKED).groupBy("piece")
    sizes = {r.piece: r for r in words.applyInArrow(_store_words(files), "piece long, words long, known long, tokens long").collect()}
    each = [sizes[p].words if p in sizes else 0 for p in range(files.pieces)]
    first = np.cumsum([0, *each])
    vocabulary = Vocabulary(files, first, sum(r.tokens for r in sizes.values()), sum(r.known for r in sizes.values()))
    if first[-1] >> 32:
        raise ValueError("more than 2**32 different words")
    if not vocabulary.tokens:
        return LanguageModel(vocabulary, (0.5, 0.5, 0.5), 1.0)

    schema = ", ".join(f"{name} long" for name in ["word", *STATISTICS])
    found = texts.mapInArrow(_count_bigrams(vocabulary), PACKED).groupBy("piece").applyInArrow(_store_bigrams(files), schema)
    found = staged(found.groupBy("word").agg(*[F.sum(name).alias(name) for name in STATISTICS]), "language_model_words")
    preceded = [F.count_if(F.col("preceding") == n).alias(f"p{n}") for n in (1, 2, 3, 4)]
    n = found.agg(*[F.sum(name).alias(name) for name in STATISTICS], *preceded, F.count_if(F.col("preceding") > 2).alias("often")).first()
    high, low = discounts(n.once, n.twice, n.thrice, n.four), discounts(n.p1, n.p2, n.p3, n.p4)
    spared = (low[0] * n.p1 + low[1] * n.p2 + low[2] * n.often) / n.preceding

    edges = F.array(*[F.lit(int(x)) for x in first[1:-1]]) if files.pieces > 1 else None
    piece = F.lit(0) if edges is None else F.size(F.filter(edges, lambda edge: edge <= F.col("word")))
    contexts = found.withColumn("piece", piece.cast("int")).groupBy("piece")
    contexts.applyInArrow(_store_contexts(files, high, low, n.preceding, spared, vocabulary.distinct), "piece int").count()
    return LanguageModel(vocabulary, high, spared / (vocabulary.distinct + 1))


def _score(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens in _token_groups(batches):
            sums = model.score(tokens)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, sums.values())], ["doc_id", *sums])

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on four fifths of ``docs`` and score all of them.

    ``docs`` needs doc_id and text; other columns are ignored. One row per
    input row: doc_id, held_out, n_tokens (words and an end), n_known (tokens
    that training texts hold), train_tokens, base_score (log10 probability by
    smoothed word counts), score (log10 probability by the model) and
    perplexity. Held-out documents, a fifth by the CRC-32 of their id, are not
    counted. A null text is an empty one and has only an end. Repeated rows
    count repeatedly; an empty table stays empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = train(docs.where(remainder("doc_id", 5) != 1))
    found = docs.mapInArrow(_score(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return found.select(
        "doc_id", (remainder("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read_table(spark, tables_dir, "documents"))
