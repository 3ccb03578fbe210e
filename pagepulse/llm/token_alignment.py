"""Alignment of two tokenizers' ids over a corpus, with the number of documents behind each pair of ids.

Both tokenizers encode the same bytes. Wherever tokens of both end together, a
group ends; all pairs of tokens within a group are linked. A first pass over the
documents finds the linked id pairs. Each distinct pair gets a slot of a minimal
perfect hash, and the documents that hold it are counted in dense vectors indexed
by slot, which are summed in two steps. A second pass aligns the documents again
and looks up their links' counts.

Pairs are dealt to shards by their first id, so a shard knows the highest count of
each of its ids. Shards are files in the cluster's shared folder; a worker maps one
at a time into memory and checks every key it finds.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pagepulse.llm.language_model import Files
from pagepulse.llm.sentencepiece_codec import SPACE, read_model
from pagepulse.llm.tables import in_texts, read_table, staged, store_address
from pagepulse.llm.perfect_hash import PerfectHash
from pagepulse.llm.wordhash import mix
from pagepulse.session import work_dir

TEXT_AT_ONCE = 8_000_000  # bytes of text that are aligned together
PARTS_PER_TEXT = 500  # parts of texts that are encoded as one
LINKS_LISTED = 10_000  # links of a group that are listed one by one
PAIRS_HELD = 1_000_000  # distinct pairs that a task counts before it passes them on
PAIR = np.dtype([("key", "<u8"), ("documents", "<i8"), ("best", "?")])
PACKED = "shard int, keys binary, counts binary"

# How byte-level vocabularies of this kind split a text.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A part starts with one space or line break; others only where more white space meets.
PARTS = re.compile(r"[ \n][^ \n]+")
CUT = re.compile(r"(?<=\S)(?=[ \n])")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


@dataclass
class Parts:
    """Aligned tokens of the different parts of some texts, one part after the other."""

    a: np.ndarray  # ids of the first tokenizer
    b: np.ndarray
    group_a: np.ndarray  # group of each token
    group_b: np.ndarray
    part: np.ndarray  # part of each group
    changed: np.ndarray  # whether a tokenizer changes the bytes of a part; it has no tokens then

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Part, key (first id << 32 | second id) and number of every link; a large group's equal links are counted as one."""
        n_a, n_b = (np.bincount(group, minlength=len(self.part)) for group in (self.group_a, self.group_b))
        small = n_a * n_b <= LINKS_LISTED
        first_b = np.cumsum(np.r_[0, n_b])
        chosen = np.flatnonzero(small[self.group_a])
        group = self.group_a[chosen]
        partner = _ranges(first_b[group], n_b[group])
        parts, keys = [np.repeat(self.part[group], n_b[group])], [np.repeat(self.a[chosen], n_b[group]) << 32 | self.b[partner]]
        times = [np.ones(len(partner), np.int64)]
        for group in np.flatnonzero(~small):
            (some_a, times_a), (some_b, times_b) = (
                np.unique(ids[slice(*np.searchsorted(groups, [group, group + 1]))], return_counts=True)
                for ids, groups in ((self.a, self.group_a), (self.b, self.group_b))
            )
            keys.append((some_a[:, None] << 32 | some_b).ravel())
            times.append(np.outer(times_a, times_b).ravel())
            parts.append(np.full(len(keys[-1]), self.part[group]))
        return np.concatenate(parts), np.concatenate(keys), np.concatenate(times)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order; for many values sorting is faster than the hashing of ``np.unique``."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


class Aligner:
    """Encodes texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B) and aligns the tokens.

    A text is encoded with a space before it. It is cut where a space or line
    break follows other text: tokens of neither vocabulary reach across, so
    each different part of a batch of texts is encoded and aligned only once.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        letters = _byte_letters()
        spec = json.loads(tokenizer_json)
        special = {token["content"] for token in spec["added_tokens"]}
        vocabulary = {token: i for token, i in spec["model"]["vocab"].items() if token not in special}
        merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level vocabulary must number its tokens in the order of their merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)
        ]
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_a[list(ranks.values())] = [len(token) for token in ranks]
        self.size_b = np.array([len(piece) for piece in self.bytes_b])
        self.whole_texts = any(re.search(f".[{SPACE}\n]", piece.lstrip(SPACE), re.S) for piece in pieces)

    def _cut(self, text: str | None) -> list[str]:
        if not text:
            return []
        text = " " + text
        if self.whole_texts:
            return [text]
        parts = PARTS.findall(text)
        return parts if sum(map(len, parts)) == len(text) else CUT.split(text)

    def cut(self, texts: list[str | None]) -> list[list[str]]:
        """Parts of each text, which make up the text with a space before it; no cut is made within white space."""
        parts = [self._cut(text) for text in texts]
        open_ended = set() if self.whole_texts else {part for part in set().union(*parts) if part[-1].isspace()}
        if open_ended:
            parts = [some if open_ended.isdisjoint(some) else CUT.split(" " + text) for some, text in zip(parts, texts)]
        return parts

    def _encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of both tokenizers, unless one of them changes the text's bytes."""
        # The model puts a space before every text: the text's own one, or else one to be taken off again.
        b = self.b.encode(text[1:] if text[0] == " " else text) if text != " " else [self.b.piece_to_id(SPACE)]
        b = b if text[0] == " " else b[1:]
        return (self.a.encode_ordinary(text), b) if b"".join(map(self.bytes_b.__getitem__, b)) == text.encode() else None

    def align(self, parts: list[str]) -> Parts:
        """Aligns different parts of texts; many are encoded as one text, which is faster."""
        a, b, changed = [], [], np.zeros(len(parts), bool)
        for at in range(0, len(parts), PARTS_PER_TEXT):
            some = parts[at : at + PARTS_PER_TEXT]
            found = self._encode("".join(some))
            one_by_one = [found] if found else [self._encode(part) for part in some]
            if not found:
                changed[at : at + len(some)] = [one is None for one in one_by_one]
            for ids in filter(None, one_by_one):
                a.append(np.array(ids[0], np.int64))
                b.append(np.array(ids[1], np.int64))
        a, b = (np.concatenate([*ids, np.empty(0, np.int64)]) for ids in (a, b))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        part_ends = np.cumsum([0 if bad else len(part.encode()) for part, bad in zip(parts, changed)])
        return Parts(a, b, np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b), np.searchsorted(part_ends, shared), changed)


@cache
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """Tasks in one worker process share an aligner."""
    return Aligner(tokenizer_json, model)


@dataclass
class Batch:
    """Some texts as sequences of aligned parts; text i has the places from ``edges[i]`` to ``edges[i + 1]``."""

    parts: Parts
    n_parts: int
    places: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, aligner: Aligner, texts: list[str | None]) -> Batch:
        cut = aligner.cut(texts)
        number = {part: i for i, part in enumerate(set().union(*cut))}
        parts = aligner.align(list(number))
        edges = np.cumsum([0] + [len(some) for some in cut])
        places = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64, edges[-1])
        if parts.changed.any():
            bad = np.add.reduceat(np.r_[parts.changed[places], 0], edges[:-1]) * (np.diff(edges) > 0) > 0
            places = places[~np.repeat(bad, np.diff(edges))]
            edges = np.cumsum(np.r_[0, np.where(bad, 0, np.diff(edges))])
        return cls(parts, len(number), places, edges)

    def sums(self, of_parts: np.ndarray) -> np.ndarray:
        """Sum over each text's parts."""
        return np.diff(np.cumsum(np.r_[0, of_parts[self.places]])[self.edges])

    def document_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct links and in how many texts each occurs."""
        part, keys, _ = self.parts.links()
        distinct, pair = np.unique(keys, return_inverse=True)
        order = np.argsort(part, kind="stable")
        sizes = np.bincount(part, minlength=self.n_parts)
        starts = np.cumsum(sizes) - sizes
        text = np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))
        text, place = np.divmod(_distinct(text * self.n_parts + self.places), max(self.n_parts, 1))
        held = np.repeat(text, sizes[place]) * len(distinct) + pair[order[_ranges(starts[place], sizes[place])]]
        return distinct.view(np.uint64), np.bincount(_distinct(held) % max(len(distinct), 1), minlength=len(distinct))


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mix(keys >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(where, counts, len(distinct)).astype(np.int64)


def _by_shard(keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    shard = _shard_of(keys, shards)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    chosen = np.flatnonzero(np.diff(edges))
    blocks = [order[edges[s] : edges[s + 1]] for s in chosen]
    return pa.RecordBatch.from_arrays(
        [pa.array(chosen, pa.int32()),
         pa.array([keys[rows].tobytes() for rows in blocks], pa.binary()),
         pa.array([counts[rows].astype("<i8").tobytes() for rows in blocks], pa.binary())],
        ["shard", "keys", "counts"],
    )


def _find_pairs(tokenizer_json: str, model: bytes, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, model)
        held, size = [], 0
        for rows in in_texts(batches, TEXT_AT_ONCE):
            held.append(Batch.of(aligner, rows.column("text").to_pylist()).document_counts())
            size += len(held[-1][0])
            if size > PAIRS_HELD:
                held = [_summed(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
            if size > PAIRS_HELD:
                yield _by_shard(*held[0], shards)
                held, size = [], 0
        if size:
            yield _by_shard(*_summed(*map(np.concatenate, zip(*held))), shards)

    return run


def _values(group: pa.Table, column: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(group[column].to_pylist()), dtype)


def _merge_keys(group: pa.Table) -> pa.Table:
    keys = np.unique(_values(group, "keys", "<u8"))
    return pa.table({"shard": group["shard"][:1], "keys": pa.array([keys.tobytes()], pa.binary())})


def _store_hash(files: Files):
    def run(group: pa.Table) -> pa.Table:
        shard, keys = group["shard"][0].as_py(), np.unique(_values(group, "keys", "<u8"))
        files.write("hash", shard, PerfectHash.of(keys).packed())
        return pa.table({"shard": group["shard"][:1], "pairs": [len(keys)]})

    return run


def _hash(files: Files, shard: int) -> PerfectHash:
    return PerfectHash.unpacked(files.read("hash", shard, np.dtype("<u8")))


def _count_vector(files: Files):
    """Adds up one part of a shard's counts in a vector with a place for each pair."""

    def run(group: pa.Table) -> pa.Table:
        shard, keys = group["shard"][0].as_py(), _values(group, "keys", "<u8")
        slots, size = _hash(files, shard).slots(keys), group["pairs"][0].as_py()
        counts = np.zeros(size, np.int64)
        np.add.at(counts, slots, _values(group, "counts", "<i8"))
        known = np.zeros(size, np.uint64)
        known[slots] = keys
        return pa.table({"shard": group["shard"][:1], "keys": pa.array([known.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})

    return run


def _store_counts(files: Files):
    def run(group: pa.Table) -> pa.Table:
        vectors = zip(group["keys"], group["counts"])
        rows = None
        for keys, counts in ([np.frombuffer(value.as_buffer(), kind) for value, kind in zip(pair, ("<u8", "<i8"))] for pair in vectors):
            rows = np.zeros(len(keys), PAIR) if rows is None else rows
            rows["key"] |= keys  # a vector without a pair has 0 in its place
            rows["documents"] += counts
        _, first_id = np.unique(rows["key"] >> np.uint64(32), return_inverse=True)
        highest = np.zeros(first_id.max() + 1, np.int64)
        np.maximum.at(highest, first_id, rows["documents"])
        rows["best"] = rows["documents"] == highest[first_id]
        shard = group["shard"][0].as_py()
        files.write("pairs", shard, rows)
        return pa.table({"shard": group["shard"][:1], "pairs": [len(rows)]})

    return run


def count_pairs(docs: DataFrame, tokenizer_json: str, model: bytes) -> Files:
    """Stores how many documents hold each linked pair of ids, for ``aligned`` to look up."""
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = Files(store_address(work_dir(spark, "token_pairs")), shards)
    store, root = fs.FileSystem.from_uri(files.folder)
    store.create_dir(root)
    found = docs.select("text").mapInArrow(_find_pairs(tokenizer_json, model, shards), PACKED)
    # A shard gets rows from every task; they are merged in groups of tasks first.
    found = staged(found.withColumn("part", F.spark_partition_id() % 256), "token_pair_counts")
    merged = found.groupBy("shard", "part").applyInArrow(_merge_keys, "shard int, keys binary")
    sizes = staged(merged.groupBy("shard").applyInArrow(_store_hash(files), "shard int, pairs long"), "token_pair_sizes")
    vectors = found.join(sizes, "shard").groupBy("shard", "part").applyInArrow(_count_vector(files), "shard int, keys binary, counts binary")
    staged(vectors.groupBy("shard").applyInArrow(_store_counts(files), "shard int, pairs long"), "token_pair_totals")
    return files


def _looked_up(files: Files, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of documents of each pair, and whether its first id has no pair with more."""
    documents, best = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    shard = _shard_of(keys, files.pieces)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(files.pieces + 1))
    for s in np.flatnonzero(np.diff(edges)).tolist():
        chosen = order[edges[s] : edges[s + 1]]
        rows = files.read("pairs", s, PAIR)[_hash(files, s).slots(keys[chosen])]
        if (rows["key"] != keys[chosen]).any():
            raise KeyError("a linked pair was not counted: the documents have changed since")
        documents[chosen], best[chosen] = rows["documents"], rows["best"]
        files.opened.clear()  # one shard at a time
    return documents, best


COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@cache
def _written(ids: int) -> list[str]:
    """Each id with the mark after it: two for the ids below ``ids``, inside a group and at its end."""
    return [f"{i}{mark}" for mark in ",|,;" for i in range(ids)]


def _group_texts(batch: Batch, ids: int) -> list[str]:
    """The groups of each text, as in ``a1,a2|b1;a3|b2,b3``."""
    parts = batch.parts
    n_a, n_b = (np.cumsum(np.bincount(group, minlength=len(parts.part))) for group in (parts.group_a, parts.group_b))
    written = np.empty(len(parts.a) + len(parts.b), np.int64)
    # A group's first ids come before its second ones.
    last_a, last_b = (np.diff(np.r_[group, -1]) != 0 for group in (parts.group_a, parts.group_b))
    written[np.arange(len(parts.a)) + np.r_[0, n_b][parts.group_a]] = parts.a + ids * last_a
    written[np.arange(len(parts.b)) + n_a[parts.group_b]] = parts.b + ids * (2 + last_b)
    texts = list(map(_written(ids).__getitem__, written.tolist()))
    groups = np.searchsorted(parts.part, np.arange(batch.n_parts + 1))
    edges = np.r_[0, n_a + n_b][groups].tolist()
    texts = ["".join(texts[start:end]) for start, end in zip(edges, edges[1:])]
    found, edges = list(map(texts.__getitem__, batch.places.tolist())), batch.edges.tolist()
    return ["".join(found[start:end])[:-1] for start, end in zip(edges, edges[1:])]


COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _with_counts(tokenizer_json: str, model: bytes, files: Files):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, model)
        for rows in in_texts(batches, TEXT_AT_ONCE):
            batch = Batch.of(aligner, rows.column("text").to_pylist())
            parts = batch.parts
            part, keys, times = parts.links()
            distinct, pair = np.unique(keys, return_inverse=True)
            documents, best = (values[pair] for values in _looked_up(files, distinct.view(np.uint64)))
            of_tokens = [parts.part[parts.group_a], parts.part[parts.group_b], parts.part]
            of_parts = [np.bincount(some, minlength=batch.n_parts) for some in of_tokens]
            for values in (times, times * best, times * documents):
                sums = np.zeros(batch.n_parts, np.int64)
                np.add.at(sums, part, values)
                of_parts.append(sums)
            counts = [pa.array(batch.sums(values), pa.int64()) for values in of_parts]
            groups = pa.array(_group_texts(batch, max(len(aligner.size_a), len(aligner.size_b))), pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *counts, groups], ["doc_id", *COUNTS, "groups"])

    return run


def aligned(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Each document's aligned tokens and how common its links are among all documents.

    ``docs`` needs doc_id and text; other columns are ignored. Returned are
    doc_id, the numbers of tokens (n_a, n_b), groups and links, n_best (links
    whose count is the highest of their first id), count_sum (the sum of all
    links' counts) and ``groups``, the ids as in ``a1,a2|b1;a3|b2,b3``. Null
    and empty texts, and texts whose bytes a tokenizer does not keep, have zeros
    and no groups, and count nowhere. Repeated rows count as often as they
    occur; rows without a doc_id are kept. An empty table stays empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    files = count_pairs(docs, tokenizer_json, model)
    return docs.mapInArrow(_with_counts(tokenizer_json, model, files), f"doc_id long, {', '.join(f'{name} long' for name in COUNTS)}, groups string")


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of all documents between a byte-level and a SentencePiece vocabulary, groups as a digest."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        tokenizer_json = file.read()
    found = aligned(read_table(spark, tables_dir, "documents"), tokenizer_json, read_model(tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", *COUNTS, digest.alias("groups_sha256"))
