"""Alignment of two tokenizers, compared with a plain version that encodes whole texts. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagepulse.llm import token_alignment
from pagepulse.llm.perfect_hash import PerfectHash


def test_perfect_hash_gives_every_key_its_own_slot():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 1000, 50_000):
        keys = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        found = PerfectHash.unpacked(PerfectHash.of(keys).packed()).slots(keys)
        assert sorted(found.tolist()) == list(range(len(keys)))


def _token_ends(pieces, text):
    ends = np.cumsum([len(piece) for piece in pieces]).tolist()
    return ends if b"".join(pieces) == text else None


def _brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = token_alignment._byte_letters()
    found = []
    for text in texts:
        if not text:
            found.append([])
            continue
        whole = (" " + text).encode()
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        ends_a, ends_b = _token_ends(bytes_a, whole), _token_ends(bytes_b, whole)
        if ends_a is None or ends_b is None:
            found.append([])
            continue
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(tuple([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
            start = end
        found.append(groups)
    links = [Counter((x, y) for some_a, some_b in groups for x in some_a for y in some_b) for groups in found]
    documents = Counter(pair for some in links for pair in some)
    best = {}
    for (x, _), n in documents.items():
        best[x] = max(n, best.get(x, 0))
    rows = []
    for groups, some in zip(found, links):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        rows.append((
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(some.values()),
            sum(n for pair, n in some.items() if documents[pair] == best[pair[0]]), sum(n * documents[pair] for pair, n in some.items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return rows


def test_alignment_matches_whole_texts(spark, tmp_path):
    rng = random.Random(2)
    words = "the Running unbelievable, naïve 漢字かな 12345 don't \n \n\n \t \r\n  　 \xa0 \x1c <|endoftext|> <s> ▁ x▁ 🙂 {\r }\r antidisestablishmentarianism".split(" ")
    plain = [word for word in words if word and "▁" not in word]
    texts = ["".join(rng.choices(plain + [" ", " ", " "], k=rng.randint(1, 60))) for _ in range(300)]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " ", "  ", "\n", "\n\n a", "a ", "a  ", " a", "\x00", "x" * 3000, "🙂" * 500, "a", "a", "word\tword \t word"]
    rows = [(i, text, "x", i) for i, text in enumerate(texts)] + [(None, "no id", None, 0), (7, texts[7], None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, n_a long")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(row) for row in token_alignment.document_alignments(spark, str(tmp_path)).collect()]
    expected = [(row[0], *values) for row, values in zip(rows, _brute_force([row[1] for row in rows]))]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_tables_without_links(spark, tmp_path):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = token_alignment.document_alignments(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]
    assert found.where(F.lit(False)).isEmpty()
    docs.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert token_alignment.document_alignments(spark, f"{tmp_path}/empty").isEmpty()
