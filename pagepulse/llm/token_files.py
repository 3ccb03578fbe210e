"""Token-id files made of independent Zstandard frames, one per document.

The layout is the Zstandard seekable format: frames, then a skippable frame
with each frame's sizes and checksum. A second skippable frame before it holds
the document ids. Any Zstandard reader can decompress a whole file; a reader
that wants one document finds its frame in the seek table and decompresses
only that.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.llm.tables import read_table, staged, store_address
from pagepulse.llm.word_encoder import word_encoder
from pagepulse.session import work_dir

SKIPPABLE_INDEX, SKIPPABLE_SEEK_TABLE = 0x184D2A50, 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80  # descriptor bit: entries end with a checksum
ENTRY = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])
NO_ID = np.iinfo(np.int64).min  # stands for a missing doc_id
TEXTS_AT_ONCE = 1000


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to an open binary file; ``close`` writes the index and the seek table."""

    def __init__(self, out):
        self.out = out
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.out.write(frame)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(ids), _checksum(ids)))

    def close(self) -> None:
        index = self.packer.compress(np.array(self.doc_ids, "<i8").tobytes())
        self.out.write(struct.pack("<II", SKIPPABLE_INDEX, len(index)) + index)
        table = np.array(self.entries, ENTRY).tobytes()
        table += struct.pack("<IBI", len(self.entries), WITH_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table)) + table)


class TokenFileReader:
    """Reads documents of a token file that supports ``seek`` and ``read``."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, os.SEEK_END)
        source.seek(end - 9)
        frames, descriptor, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or descriptor != WITH_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        source.seek(end - 9 - frames * ENTRY.itemsize)
        self.entries = np.frombuffer(source.read(frames * ENTRY.itemsize), ENTRY)
        self.offsets = np.r_[0, np.cumsum(self.entries["packed"], dtype=np.int64)]
        source.seek(int(self.offsets[-1]))
        _, size = struct.unpack("<II", source.read(8))
        self.unpacker = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self.unpacker.decompress(source.read(size)), "<i8")

    def frame(self, i: int) -> bytes:
        """Token ids of the i-th document as little-endian unsigned 32-bit integers."""
        self.source.seek(int(self.offsets[i]))
        packed = self.source.read(int(self.entries["packed"][i]))
        ids = self.unpacker.decompress(packed, max_output_size=int(self.entries["unpacked"][i]))
        if _checksum(ids) != self.entries["checksum"][i]:
            raise ValueError(f"frame {i} is damaged: its checksum does not match")
        return ids

    def document(self, doc_id: int) -> np.ndarray:
        """Token ids of one document; only its frame is read."""
        i = int(np.searchsorted(self.doc_ids, doc_id))
        if i == len(self.doc_ids) or self.doc_ids[i] != doc_id:
            raise KeyError(doc_id)
        return np.frombuffer(self.frame(i), "<u4")


def _write_partition(folder: str, tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
        encoder = word_encoder(tokenizer_json)
        end = end_id.to_bytes(4, "little")
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        # A name of its own for each attempt: a repeated task never touches a file that another one wrote.
        path = f"{root}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        writer = n_tokens = None
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                if writer is None:
                    out, n_tokens = store.open_output_stream(path, compression=None), 0
                    writer = TokenFileWriter(out)
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text").to_pylist())):
                    writer.add(doc_id, ids + end)
                    n_tokens += len(ids) // 4 + 1
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": len(writer.entries), "n_tokens": n_tokens}])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode ``docs`` into token files under ``folder``, in ascending doc_id order.

    ``docs`` needs doc_id and text; other columns are ignored. Each document's
    ids are followed by ``end_id``, so null and empty texts have one id. Rows
    without a doc_id come first; repeated rows are stored repeatedly. The
    result lists the files: part (their order), path, n_docs and n_tokens. An
    empty table gives no file. Files of failed task attempts are not listed.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(_write_partition(folder, tokenizer_json, end_id), "part long, path string, n_docs long, n_tokens long")
    return staged(files, "token_file_list")


def _read_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for file in (file for batch in batches for file in batch.to_pylist()):
            with store.open_input_file(file["path"]) as source:
                reader = TokenFileReader(source)
                start, rows = file["start"], []
                for i, doc_id in enumerate(reader.doc_ids.tolist()):
                    ids = reader.frame(i)
                    rows.append((None if doc_id == NO_ID else doc_id, start, len(ids) // 4, zlib.crc32(ids)))
                    start += len(ids) // 4
                    if len(rows) == 10_000 or i == len(reader.doc_ids) - 1:
                        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])
                        rows = []

    return run


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed token files: doc_id, start (ids before it), n_tokens and ids_crc32."""
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", "path", F.coalesce(before, F.lit(0)).alias("start"))
    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(_read_files(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents encoded into token files, and the files read back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        tokenizer_json = file.read()
    folder = store_address(work_dir(spark, "token_files"))
    files = write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_json, end_id=2)
    return read_token_files(files, folder)
