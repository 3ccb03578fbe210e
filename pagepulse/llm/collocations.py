"""Phrases whose words occur together far more often than by chance, for each language.

Words are counted first, then pairs of frequent words. The frequent ones set bits
of filters of fixed size, which every task gets; other words and pairs end a phrase,
since no frequent phrase can hold them. Tasks then count the runs of up to five words
that start at each word. A run covers all phrases that start there, so each place in a
text is counted once.

Runs are counted in a shallow trie over word ids whose leaves are hash tables. A
table that grows too large bursts into tables for the next word. When a trie is
full, the subtrees of its first words with most runs are passed on as sorted runs.
These are merged by partitions of their first three words, so that phrases around a
very frequent word or pair are spread over many tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.llm.tables import in_texts, read_table, staged
from pagepulse.llm.wordhash import mix

LONGEST = 5  # words in a phrase
FILTER_BITS = 1 << 27  # 16 MB, whatever the number of words
BLOCK_BITS = 1 << 20
PAIR_GROUPS = 1 << 10  # pairs are counted in so many groups
PAIRS_HELD = 4_000_000  # pairs in a row that a task counts together
TEXT_AT_ONCE = 4_000_000  # bytes
WORDS_HELD = 500_000  # different words that a task remembers
RUNS_HELD = 1_000_000  # different runs in a task's trie
BURST = 20_000  # different runs in a hash table
MERGED_AT_ONCE = 1_000_000  # runs of a partition whose phrases are counted together

STOP = b"."
# Lower-cases A-Z, turns a tab into a space and every mark or line end that separates phrases into a full stop.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + STOP * 9)


def _words(texts: list[str | None]) -> list[bytes]:
    """Words of all texts in order, with a stop wherever no phrase can continue."""
    joined = STOP.join([(text or "").encode().translate(_LETTERS) for text in texts])
    return [word for word in joined.replace(STOP, b" . ").split(b" ") if word] + [STOP]


def _by_language(rows: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    texts: dict[str, list[str | None]] = {}
    for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
        texts.setdefault(lang, []).append(text)
    return ((lang, _words(some)) for lang, some in texts.items())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of each word; the number of all words of a language stands under a null word."""
    counts: dict[str, Counter] = {}

    def found() -> Iterator[pa.RecordBatch]:
        for lang, some in counts.items():
            total = some.total() - some.pop(STOP, 0)
            words = pa.array([None, *some], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words)), words, pa.array([total, *some.values()], pa.int64())], ["lang", "word", "n"])
        counts.clear()

    for rows in in_texts(batches, TEXT_AT_ONCE):
        for lang, words in _by_language(rows):
            counts.setdefault(lang, Counter()).update(words)
        if sum(map(len, counts.values())) > WORDS_HELD:
            yield from found()
    yield from found()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _filter_bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FILTER_BITS)).astype(np.int64)


def _filter_rows(bit: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(bit // BLOCK_BITS), pa.array(bit % BLOCK_BITS)], ["block", "bit"])


def _word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        yield _filter_rows(np.unique(_filter_bit(_hashes([word.encode() for word in rows.column("word").to_pylist()]))))


def _filter_block(group: pa.Table) -> pa.Table:
    bits = np.zeros(BLOCK_BITS, bool)
    bits[group["bit"].to_numpy()] = True
    return pa.table({"block": group["block"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _filter(places: DataFrame) -> bytes:
    """A bitmap of the given places; its size does not depend on their number."""
    blocks = {row.block: row.bits for row in places.distinct().groupBy("block").applyInArrow(_filter_block, "block long, bits binary").toLocalIterator()}
    return b"".join(bytes(blocks.get(i, bytes(BLOCK_BITS // 8))) for i in range(FILTER_BITS // BLOCK_BITS))


def _holds(bitmap: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (bitmap[bit // 8] >> (7 - bit % 8)) & 1 == 1


class PhraseTrie:
    """Counts rows of ``LONGEST`` ids. The first id leads to a hash table, or after a burst to one more level of ids."""

    def __init__(self):
        self.root: dict[bytes, Counter | dict] = {}

    def add(self, runs: np.ndarray) -> None:
        self._add(self.root, runs[np.argsort(runs[:, 0], kind="stable")])

    def _add(self, node: dict, runs: np.ndarray) -> None:
        """``runs`` is sorted by its first column."""
        first = runs[:, 0]
        starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]][: len(first)])
        names = first[starts].astype("<u4").view("S4").tolist()
        rest = np.ascontiguousarray(runs[:, 1:], "<u4")
        keys = rest.view(f"S{4 * rest.shape[1]}").ravel()
        for name, start, end in zip(names, starts.tolist(), [*starts[1:].tolist(), len(first)]):
            child = node.get(name)
            if isinstance(child, Counter) or child is None:
                child = node.setdefault(name, Counter())
                child.update(keys[start:end].tolist())
                if len(child) > BURST and rest.shape[1] > 1:
                    node[name] = self._burst(child)
            else:
                some = rest[start:end]
                self._add(child, some[np.argsort(some[:, 0], kind="stable")])

    @staticmethod
    def _burst(table: Counter) -> dict[bytes, Counter]:
        node: dict[bytes, Counter] = {}
        for key, n in table.items():
            node.setdefault(key[:4].rstrip(b"\0"), Counter())[key[4:]] = n
        return node

    def _size(self, node: Counter | dict) -> int:
        return len(node) if isinstance(node, Counter) else sum(map(self._size, node.values()))

    def _tables(self, node: Counter | dict, before: bytes) -> Iterator[tuple[bytes, Counter]]:
        if isinstance(node, Counter):
            yield before, node
        else:
            for name, child in node.items():
                yield from self._tables(child, before + name.ljust(4, b"\0"))

    def spill(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Takes out whole subtrees, largest first, until at most ``keep`` runs are left; returns runs and their numbers."""
        sizes = {name: self._size(child) for name, child in self.root.items()}
        left, keys, counts = sum(sizes.values()), [np.empty(0, f"S{4 * LONGEST}")], [np.empty(0, np.int64)]
        for name in sorted(sizes, key=sizes.get, reverse=True):
            if left <= keep:
                break
            left -= sizes[name]
            for before, table in self._tables(self.root.pop(name), name.ljust(4, b"\0")):
                keys.append(np.array([before + key for key in table], f"S{4 * LONGEST}"))
                counts.append(np.fromiter(table.values(), np.int64, len(table)))
        return np.concatenate(keys).view("<u4").reshape(-1, LONGEST), np.concatenate(counts)

    def full(self) -> bool:
        return self._size(self.root) > RUNS_HELD


def _runs(ids: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """The words from each place on, as long as each is ``joined`` to the next; single words are left out."""
    padded = np.r_[ids, np.zeros(LONGEST, ids.dtype)]
    on = np.r_[joined, np.zeros(LONGEST, bool)]
    begin = np.flatnonzero(joined)
    runs = np.zeros((len(begin), LONGEST), ids.dtype)
    runs[:, 0] = ids[begin]
    going = np.ones(len(begin), bool)
    for i in range(1, LONGEST):
        going &= on[begin + i - 1]
        runs[going, i] = padded[begin[going] + i]
    return runs


class _Words:
    """Numbers the frequent words that a task meets; 0 stands for stops and all other words."""

    def __init__(self, frequent: np.ndarray):
        self.frequent = frequent
        self.clear()

    def clear(self) -> None:
        self.number = {STOP: 0}
        self.hashes = np.zeros(1, np.uint64)

    def ids(self, words: list[bytes]) -> np.ndarray:
        new = list(set(words) - self.number.keys())
        hashes = _hashes(new)
        known = _holds(self.frequent, _filter_bit(hashes))
        ids = np.where(known, len(self.hashes) + np.cumsum(known) - 1, 0)
        self.number.update(zip(new, ids.tolist()))
        self.hashes = np.r_[self.hashes, hashes[known]]
        return np.fromiter(map(self.number.__getitem__, words), np.uint32, len(words))

    def pairs(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where a frequent word follows another, and a hash of both words."""
        at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        return at, mix(self.hashes[ids[at]] + mix(self.hashes[ids[at + 1]])) % np.uint64(PAIR_GROUPS << 32)


def _pair_blocks(pairs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Number of each pair: the upper bits of its hash are its group, the next 32 tell it from others there."""
    keys, counts = np.unique(np.concatenate(pairs), return_counts=True)
    edges = np.searchsorted(keys >> np.uint64(32), np.arange(PAIR_GROUPS + 1)).tolist()
    blocks = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    steps = np.diff(keys.astype(np.uint32), prepend=np.uint32(0))  # small numbers, as the keys are sorted
    steps[[a for _, a, _ in blocks]] = keys[[a for _, a, _ in blocks]].astype(np.uint32)
    columns = [(i, b - a, _squeezed(steps[a:b]), _squeezed(counts[a:b])) for i, a, b in blocks]
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*columns), kinds)], ["part", "size", "steps", "counts"])


def _count_pairs(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words(np.frombuffer(frequent.value, np.uint8))
        pairs, held = [], 0
        for rows in in_texts(batches, TEXT_AT_ONCE):
            for _, words in _by_language(rows):
                pairs.append(known.pairs(known.ids(words))[1])
                held += len(pairs[-1])
            if len(known.number) > WORDS_HELD:
                known.clear()
            if held > PAIRS_HELD:
                yield from _pair_blocks(pairs)
                pairs, held = [], 0
        if held:
            yield from _pair_blocks(pairs)

    return run


def _pair_places(least: int):
    """Places in the filter of the pairs of one group that occur at least ``least`` times, in all languages together."""

    def run(group: pa.Table) -> pa.Table:
        blocks = list(zip(group["size"].to_pylist(), group["steps"], group["counts"]))
        keys = np.concatenate([np.cumsum(_unsqueezed(steps.as_py(), size, np.uint32), dtype=np.uint32) for size, steps, _ in blocks])
        counts = np.concatenate([_unsqueezed(numbers.as_py(), size, np.int64) for size, _, numbers in blocks])
        keys, place = np.unique(keys, return_inverse=True)
        frequent = keys[np.bincount(place, counts) >= least].astype(np.uint64)
        return pa.Table.from_batches([_filter_rows(np.unique(_filter_bit(frequent)))])

    return run


class _Counting:
    """One language's words and runs in one task."""

    def __init__(self, frequent: np.ndarray, joined: np.ndarray):
        self.words = _Words(frequent)
        self.joined = joined
        self.trie = PhraseTrie()

    def add(self, words: list[bytes]) -> None:
        ids = self.words.ids(words)
        at, pairs = self.words.pairs(ids)
        joined = np.zeros(len(ids), bool)
        joined[at] = _holds(self.joined, _filter_bit(pairs))
        self.trie.add(_runs(ids, joined))

    def spilled(self, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of word numbers, how often each occurred, and the hash of every word number."""
        return *self.trie.spill(keep), self.words.hashes


def _packed(lang: str, runs: np.ndarray, counts: np.ndarray, hashes: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of each partition of their first three words, and pairs as runs of their own.

    So each phrase is counted whole in one partition, even a pair with many words after it.
    A block names each of its words once, by hash. Its runs are small numbers of
    those words, equal bytes side by side, which takes a fraction of the space.
    """
    pairs, place = np.unique(runs[:, :2].astype(np.uint64) @ np.uint64([1 << 32, 1]), return_inverse=True)
    short = np.zeros((len(pairs), LONGEST), runs.dtype)
    short[:, 0], short[:, 1] = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
    longer = runs[:, 2] > 0
    counts = np.r_[np.bincount(place, counts, len(pairs)).astype(np.int64), counts[longer]]
    runs = np.concatenate([short, runs[longer]])
    part = (mix(hashes[runs[:, 0]] + mix(hashes[runs[:, 1]] + mix(hashes[runs[:, 2]]))) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort([*runs.T[::-1], part])
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for i, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())):
        if b > a:
            words, block = np.unique(runs[order[a:b]].T, return_inverse=True)
            numbers = [_squeezed(block.ravel().astype(np.uint32)), _squeezed(counts[order[a:b]])]
            columns = [[lang], [i], [b - a], [hashes[words].tobytes()], *([n] for n in numbers)]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _BLOCK.values())], list(_BLOCK))


_BLOCK = {"lang": pa.string(), "part": pa.int32(), "size": pa.int64(), "words": pa.binary(), "runs": pa.binary(), "counts": pa.binary()}
_BLOCK_ROWS = "lang string, part int, size long, words binary, runs binary, counts binary"


def _squeezed(numbers: np.ndarray) -> bytes:
    planes = numbers.view(np.uint8).reshape(len(numbers), -1).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unsqueezed(packed: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, size * width, codec="zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _count_runs(frequent, joined, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [np.frombuffer(bits.value, np.uint8) for bits in (frequent, joined)]
        languages: dict[str, _Counting] = {}
        for rows in in_texts(batches, TEXT_AT_ONCE):
            for lang, words in _by_language(rows):
                if lang not in languages:
                    languages[lang] = _Counting(*filters)
                language = languages[lang]
                language.add(words)
                if len(language.words.number) > WORDS_HELD:
                    yield from _packed(lang, *language.spilled(0), parts)
                    language.words.clear()
                elif language.trie.full():
                    yield from _packed(lang, *language.spilled(RUNS_HELD // 2), parts)
        for lang, language in languages.items():
            yield from _packed(lang, *language.spilled(0), parts)

    return run


def _frequent_phrases(ids: np.ndarray, counts: np.ndarray, words: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases at the beginning of runs of ids below ``words``, by length, and their numbers.

    Pairs are only counted in runs of two words, which hold all of them.
    """
    prefix = ids[0].astype(np.int64)
    for length in range(2, LONGEST + 1):
        longer = ids[length - 1] > 0
        ids, prefix, counts = ids[:, longer], prefix[longer], counts[longer]
        _, first, prefix = np.unique(prefix * words + ids[length - 1], return_index=True, return_inverse=True)
        total = np.bincount(prefix, counts * (ids[2] == 0) if length == 2 else counts, len(first)).astype(np.int64)
        enough = total >= least
        yield ids[:length, first[enough]], total[enough]
        if length > 2:
            kept = enough[prefix]
            ids, prefix, counts = ids[:, kept], prefix[kept], counts[kept]


def _merge_runs(least: int):
    """Counts the phrases of one partition; none of them occurs in another."""

    def run(group: pa.Table) -> pa.Table:
        named = [np.frombuffer(words, np.uint64) for words in group["words"].to_pylist()]
        hashes = np.unique(np.concatenate([np.zeros(1, np.uint64), *named]))  # 0, the end of a run, comes first
        sizes = group["size"].to_pylist()
        ids = np.empty((LONGEST, sum(sizes)), np.uint32)
        counts, at = np.empty(sum(sizes), np.int64), 0
        for words, size, runs, numbers in zip(named, sizes, group["runs"], group["counts"]):
            block = _unsqueezed(runs.as_py(), size * LONGEST, np.uint32).reshape(LONGEST, size)
            ids[:, at : at + size] = np.searchsorted(hashes, words)[block]
            counts[at : at + size] = _unsqueezed(numbers.as_py(), size, np.int64)
            at += size
        found = []
        slices = -(-len(counts) // MERGED_AT_ONCE)
        for i in range(slices):
            some = ids[0] % slices == i
            for phrases, total in _frequent_phrases(ids[:, some], counts[some], len(hashes), least):
                ends = np.arange(len(total) + 1, dtype=np.int32) * len(phrases)
                found.append((pa.ListArray.from_arrays(ends, hashes[phrases].T.ravel().view(np.int64)), pa.array(total)))
        phrases, numbers = (pa.chunked_array(column) for column in zip(*found))
        lang = pa.array([group["lang"][0].as_py()] * len(phrases), pa.string())
        return pa.table({"lang": lang, "hashes": phrases, "a": numbers})

    return run


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        hashes = _hashes([word.encode() for word in rows.column("word").to_pylist()]).view(np.int64)
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(hashes)], [*rows.schema.names, "hash"])


def phrase_counts(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words that occur at least ``least`` times (lang, words, a), and each language's words (lang, n)."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = docs.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = staged(words.where(F.col("word").isNull() | (F.col("n") >= least)), "frequent_words")
    totals = words.where("word IS NULL").select("lang", "n")
    words = words.where("word IS NOT NULL")
    frequent = spark.sparkContext.broadcast(_filter(words.mapInArrow(_word_places, "block long, bit long")))
    pairs = docs.mapInArrow(_count_pairs(frequent), "part int, size long, steps binary, counts binary")
    joined = spark.sparkContext.broadcast(_filter(pairs.groupBy("part").applyInArrow(_pair_places(least), "block long, bit long")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = docs.mapInArrow(_count_runs(frequent, joined, parts), _BLOCK_ROWS)
    found = runs.groupBy("lang", "part").applyInArrow(_merge_runs(least), "lang string, hashes array<long>, a long")
    found = staged(found, "phrase_hashes")
    names = words.mapInArrow(_hashed, "lang string, word string, n long, hash long").select("lang", "hash", "word")
    single = found.select("lang", "hashes", "a", F.posexplode("hashes").alias("place", "hash")).join(names, ["lang", "hash"])
    named = single.groupBy("lang", "hashes").agg(F.first("a").alias("a"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("w"))
    # A word that only passed the filter by chance has no name, and no phrase with it is frequent.
    named = named.select("lang", F.col("w.word").alias("words"), "a")
    return staged(named.union(words.select("lang", F.array("word"), "n")), "phrases"), totals


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, least: int = 100, covered_percent: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to five words of each language, from ``docs`` with lang and text.

    A phrase can be cut in two after any word. Its score compares its number a
    with what chance would give the two parts: 1000 * a * n / (l * r), rounded
    down, for the parts' numbers l and r among n words; the cut with the lowest
    score counts. Phrases inside a longer one that has at least
    ``covered_percent`` % of their number are left out. Returned are lang, rank,
    phrase, a, l, r, n and score.

    Phrases do not cross the marks ``.,;:!?`` or line ends; A-Z are lower-cased.
    Null texts have no words, and a null lang is ``und``. Other columns are
    ignored, repeated rows count as often as they occur, ties are broken by a
    and then the phrase, and an empty table gives an empty result.
    """
    phrases, totals = phrase_counts(docs, least)
    sizes = phrases.select("lang", _text(F.col("words")).alias("phrase"), "a")
    long = phrases.where(F.size("words") > 1)
    inner = F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))
    covers = long.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("part"))
    covers = covers.groupBy("lang", _text(F.col("part")).alias("phrase")).agg(F.max("a").alias("longer"))
    cuts = long.select("lang", "words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "a", "k", _text(F.col("words")).alias("phrase"),
        _text(F.expr("slice(words, 1, k)")).alias("left"), _text(F.expr("slice(words, k + 1, size(words))")).alias("right"),
    )
    cuts = cuts.join(sizes.toDF("lang", "left", "l"), ["lang", "left"]).join(sizes.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    whole = "CAST({} AS DECIMAL(18, 0))"
    score = F.expr(f"(1000BD * {whole.format('a')} * {whole.format('n')}) DIV ({whole.format('l')} * {whole.format('r')})")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = best.join(covers, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {covered_percent} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
