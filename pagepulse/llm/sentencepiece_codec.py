"""SentencePiece models run by the tokenizers library.

The model's protobuf gives the pieces with their scores, the normalisation
rules and the treatment of spaces and unknown characters; from these an equal
tokenizer is built, which encodes and decodes batches on several threads.
``check_parity`` compares it with the SentencePiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from pagepulse.llm.tables import read_table
from pagepulse.llm.word_encoder import CachedEncoder

SPACE = "▁"  # stands for a space inside pieces
TEXTS_AT_ONCE = 256
PROBES = [
    "Hello world", " two  spaces   and\ttabs\n\nlines ", "1234.5 km²", "naïve café, Straße", "日本語 とemoji 🙂🙂",
    "á é", "▁literal ▁▁ marks▁ ", "<s> </s> <unk> <0x41>", "\x00\x7f", "x" * 300, "", " ",
]


def _parse(model: bytes) -> model_pb2.ModelProto:
    parsed = model_pb2.ModelProto()
    parsed.ParseFromString(model)
    return parsed


def _merges(pieces: list) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a piece, best score first."""
    kind = model_pb2.ModelProto.SentencePiece
    rank = {p.piece: i for i, p in enumerate(pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)}
    pairs = []
    for whole, i in rank.items():
        for cut in range(1, len(whole)):
            left, right = whole[:cut], whole[cut:]
            if left in rank and right in rank:
                pairs.append((-pieces[i].score, rank[left], rank[right], left, right))
    return [(left, right) for *_, left, right in sorted(pairs)]


def _normalizer(spec) -> normalizers.Normalizer:
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    steps.append(normalizers.Replace(" ", SPACE))
    return normalizers.Sequence(steps)


@cache
def build_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizers-library tokenizer equal to a serialised SentencePiece model (unigram or BPE)."""
    parsed = _parse(model)
    pieces, trainer = list(parsed.pieces), parsed.trainer_spec
    if trainer.model_type == trainer.UNIGRAM:
        scored = [(p.piece, p.score) for p in pieces]
        core = models.Unigram(scored, unk_id=trainer.unk_id, byte_fallback=trainer.byte_fallback)
    elif trainer.model_type == trainer.BPE:
        vocabulary = {p.piece: i for i, p in enumerate(pieces)}
        unknown = pieces[trainer.unk_id].piece
        core = models.BPE(vocabulary, _merges(pieces), unk_token=unknown, fuse_unk=True, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = _normalizer(parsed.normalizer_spec)
    own = [p.piece for p in pieces if p.type == p.USER_DEFINED]
    tokenizer.add_tokens([AddedToken(piece, normalized=True) for piece in own])
    steps = [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
    if parsed.normalizer_spec.add_dummy_prefix:
        steps.append(decoders.Strip(" ", 1, 0))
    tokenizer.decoder = decoders.Sequence(steps)
    return tokenizer


def check_parity(tokenizer: Tokenizer, model: bytes, texts: list[str]) -> None:
    """Raise an error unless the SentencePiece library encodes every text to the same ids."""
    library = SentencePieceProcessor(model_proto=model)
    for text, encoding in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        if library.encode(text) != encoding.ids:
            raise ValueError(f"the rebuilt tokenizer differs from the model on {text[:80]!r}")


@cache
def text_encoder(model: bytes) -> CachedEncoder:
    """An encoder that works word by word where no piece of the model reaches across words."""
    parsed = _parse(model)
    tokenizer = build_tokenizer(model)
    check_parity(tokenizer, model, PROBES)
    spec = parsed.normalizer_spec
    joined = any(SPACE in p.piece.lstrip(SPACE) or "\n" in p.piece for p in parsed.pieces)
    if joined or spec.precompiled_charsmap or spec.remove_extra_whitespaces or any(p.type == p.USER_DEFINED for p in parsed.pieces):
        return CachedEncoder(tokenizer, lambda text: [text])
    tokenizer = Tokenizer.from_str(tokenizer.to_str())
    tokenizer.normalizer = normalizers.Replace(" ", SPACE)
    words = re.compile(f"\n+|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
    prefix = SPACE if spec.add_dummy_prefix else ""
    # No piece holds a line break, so it keeps the words on either side apart.
    return CachedEncoder(tokenizer, lambda text: words.findall(prefix + text.replace(" ", SPACE)) if text else [], between="\n" if parsed.trainer_spec.byte_fallback else "")


def _id_lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(x) // 4 for x in ids])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _texts(model: bytes, ids: pa.Array) -> pa.Array:
    lists = [some or [] for some in ids.to_pylist()]
    return pa.array(build_tokenizer(model).decode_batch(lists, skip_special_tokens=False), pa.string())


def _append(make: Callable[[pa.RecordBatch], dict[str, pa.Array]]):
    """Adds the columns that ``make`` returns, a bounded number of rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                new = make(rows)
                yield pa.RecordBatch.from_arrays([*rows.columns, *new.values()], [*rows.schema.names, *new])

    return run


def _with(df: DataFrame, column: str, kind: str) -> str:
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]
    return ", ".join([*fields, f"{column} {kind}"])


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, text and ``ids``, the token ids of each whole text.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty
    texts have no ids. Every row is encoded on its own, so repeated rows and
    rows without a doc_id stay as they are, and an empty table stays empty.
    """
    docs = docs.select("doc_id", "text")
    ids = lambda rows: {"ids": _id_lists(text_encoder(model).encode(rows.column("text").to_pylist()))}
    return docs.mapInArrow(_append(ids), _with(docs, "ids", "array<int>"))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """The columns of ``encoded`` and ``decoded``, the text of its ``ids``; without ids an empty text."""
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_append(lambda rows: {"decoded": _texts(model, rows.column("ids"))}), _with(encoded, "decoded", "string"))


def read_model(tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _round_trip(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                texts = pc.fill_null(rows.column("text"), "")
                ids = _id_lists(text_encoder(model).encode(texts.to_pylist()))
                columns = [rows.column("doc_id"), ids, pc.list_value_length(ids).cast(pa.int64()), pc.equal(_texts(model, ids), texts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "round_trip"])

    return run


def encoded_and_decoded(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, n_tokens and round_trip, whether the ids decode to the text again (null as an empty one)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_round_trip(model), "doc_id long, ids array<int>, n_tokens long, round_trip boolean")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents with their round trip."""
    return encoded_and_decoded(read_table(spark, tables_dir, "documents"), read_model(tokenizer_dir))
