"""BPE encoding in which long runs of text without a split are encoded in parts and joined.

A tokenizer first splits a text into words and then merges pairs inside each
word. A word can be very long: scripts without spaces, encoded data, junk.
Such a word is halved until its parts are short, all parts are encoded in one
parallel batch, and the halves are joined again level by level.

Parts were encoded without their neighbours, so the tokens around a join can
be wrong. The last tokens on its left and the first ones on its right are
therefore encoded again as one piece, and the piece grows until it begins with
the token that the left half has there and ends with the one that the right
half has. Everything outside is then right as well: byte pairs are merged by
rank, so a sequence of tokens is the encoding of its text exactly if every two
neighbours are the encoding of theirs.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagepulse.llm.tables import in_pieces, read_table
from pagepulse.llm.word_encoder import CachedEncoder, word_encoder

LEAF = 64  # the most characters of a word that are encoded without a cut
WINDOW = 2  # tokens on either side of a join that are encoded again at first
TEXTS_AT_ONCE = 256

Tokens = list[tuple[int, str]]  # ids, each with the text it stands for


class TreeEncoder(CachedEncoder):
    """Encodes and decodes texts exactly like the tokenizers library, for any BPE tokenizer file.

    Words are remembered with their ids. Words that hold the text of a special
    token are left to the library.
    """

    def __init__(self, tokenizer_json: str, leaf: int = LEAF):
        by_word = word_encoder(tokenizer_json)
        super().__init__(by_word.tokenizer, by_word.cut, by_word.ends, by_word.between)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf = leaf
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.tokens = pa.array(map({i: token for token, i in names.items()}.get, range(max(names.values()) + 1)), pa.string())
        spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE":
            raise ValueError("only BPE tokenizers are supported")
        special = [re.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        # Merges alone, for text that is normalised and split already: at the end of a word, and inside one.
        spec |= {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": [], "truncation": None, "padding": None}
        self.ending = Tokenizer.from_str(json.dumps(spec))
        spec["model"]["end_of_word_suffix"] = None
        self.inside = Tokenizer.from_str(json.dumps(spec))

    def _learn(self, new: set[str]) -> None:
        long = {part for part in new if len(part) > self.leaf and not (self.special and self.special.search(part))}
        super()._learn(new - long)
        for part in long:
            self.known[part] = array("I", self._encode_long(part)).tobytes()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; without a decoder of its own, a tokenizer puts spaces between its tokens."""
        if self.tokenizer.decoder:
            return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")

    def _encode_long(self, part: str) -> list[int]:
        if self.tokenizer.normalizer:
            part = self.tokenizer.normalizer.normalize_str(part)
        words = [part]
        if self.tokenizer.pre_tokenizer:
            words = [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
        short = [word for word in words if len(word) <= self.leaf]
        ids = iter([e.ids for e in self.ending.encode_batch_fast(short, add_special_tokens=False)])
        return [i for word in words for i in (next(ids) if len(word) <= self.leaf else self.encode_word(word))]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one normalised word, by halves."""
        count = 1
        while count * self.leaf < len(word):
            count *= 2
        edges = [len(word) * i // count for i in range(count + 1)]
        level = self._merge([word[a:b] for a, b in zip(edges, edges[1:])])
        while len(level) > 1:
            level = self._joined(level)
        return [i for i, _ in level[0]]

    def _merge(self, pieces: list[str], ends: bool = True) -> list[Tokens]:
        """Tokens of pieces of one word; if ``ends``, the word ends with the last piece."""
        encodings = self.inside.encode_batch(pieces[:-1] if ends else pieces, add_special_tokens=False)
        if ends:
            encodings.append(self.ending.encode(pieces[-1], add_special_tokens=False))
        return [[(i, piece[a:b]) for i, (a, b) in zip(e.ids, e.offsets)] for piece, e in zip(pieces, encodings)]

    def _joined(self, level: list[Tokens]) -> list[Tokens]:
        """Every two neighbours as one; the windows of all open joins are encoded as one batch."""
        pairs = list(zip(level[::2], level[1::2]))
        done: dict[int, Tokens] = {}
        size = WINDOW
        while len(done) < len(pairs):
            open_pairs = [i for i in range(len(pairs)) if i not in done]
            texts = ["".join(text for _, text in pairs[i][0][-size:] + pairs[i][1][:size]) for i in open_pairs]
            last = open_pairs[-1] == len(pairs) - 1 and size >= len(pairs[-1][1])
            for i, window in zip(open_pairs, self._merge(texts, ends=last)):
                left, right = pairs[i]
                agrees_left = size >= len(left) or window[0] == left[-size]
                agrees_right = size >= len(right) or window[-1] == right[size - 1]
                if agrees_left and agrees_right:
                    done[i] = left[:-size] + window + right[size:]
            size *= 2
        return [done[i] for i in range(len(pairs))]


@cache
def tree_encoder(tokenizer_json: str) -> TreeEncoder:
    """Tasks in one worker process share an encoder and what it remembers."""
    return TreeEncoder(tokenizer_json)


def _encode_and_decode(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tree_encoder(tokenizer_json)
        for rows in in_pieces(batches, TEXTS_AT_ONCE):
            ids = encoder.encode(rows.column("text").to_pylist())
            ends = np.cumsum([0] + [len(some) // 4 for some in ids])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists, encoder.decode(lists)], ["doc_id", "ids", "decoded"])

    return run


def encoded_and_decoded(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, ``ids`` of each whole text and ``decoded``, the text that these ids stand for.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty
    texts have no ids and decode to an empty text. Each row is encoded on its
    own, so repeated rows and rows without a doc_id stay as they are, and an
    empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_encode_and_decode(tokenizer_json), "doc_id long, ids array<int>, decoded string")


def document_word_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of all documents' token ids and of the texts they decode to."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        tokenizer_json = file.read()
    coded = encoded_and_decoded(read_table(spark, tables_dir, "documents"), tokenizer_json)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
