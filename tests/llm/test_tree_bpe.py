"""BPE encoding by halves, compared with the tokenizers library. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pagepulse.llm.tree_bpe import TreeEncoder, document_word_pieces, encoded_and_decoded
from pagepulse.llm.word_encoder import LETTERS, word_encoder


def _file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name)) as file:
        return file.read()


ODD = [None, "", " ", "a" * 5000, "<|endoftext|>", "x<|startoftext|>y" * 30, "́" * 100, "the" * 3000, "no　break\xa0 \x1cspace"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("leaf", [3, 8, 64])
def test_halves_join_to_the_same_ids(name, leaf):
    rng = random.Random(leaf)
    alphabets = ["ab", "aab", "theinandAND", "abcdefghijklmnopqrstuvwxyz ", "漢字かなéİकक़", "a1.,'s<|endoftext|>  ", "</w>"]
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 400))) for letters in alphabets for _ in range(40)] + ODD
    encoder, library = TreeEncoder(_file(name), leaf), Tokenizer.from_str(_file(name))
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_every_letter_before_a_stop_or_comma():
    texts = [f"a{letter}{end}" for letter in map(chr, range(0x110000)) if letter.isalnum() for end in ".,"]
    library = Tokenizer.from_str(_file("word_bpe_49k.json"))
    expected = library.encode_batch(texts, add_special_tokens=False)
    found = word_encoder(_file("word_bpe_49k.json")).encode(texts)
    assert all(ids == np.array(one.ids, "<u4").tobytes() for ids, one in zip(found, expected, strict=True))


def test_words_of_letters_need_the_model_alone():
    words = [a + b for a in LETTERS for b in LETTERS]
    words += ["".join(random.Random(i).choices(LETTERS, k=i % 40 + 1)) for i in range(5000)]
    letters = word_encoder(_file("word_bpe_49k.json")).letters
    library = Tokenizer.from_str(_file("word_bpe_49k.json")).encode_batch(words, add_special_tokens=False)
    assert letters.fits
    assert letters.encode(words) == {word: np.array(one.ids, "<u4").tobytes() for word, one in zip(words, library, strict=True)}
    assert not word_encoder(_file("byte_bpe_50k.json")).letters.fits


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_lists_of_ids_are_decoded_as_columns(name):
    library = Tokenizer.from_str(_file(name))
    ids = [library.encode(text or "", add_special_tokens=False).ids for text in ODD]
    decoded = TreeEncoder(_file(name)).decode(pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode_batch(ids, skip_special_tokens=False)


def test_table_of_texts(spark, tmp_path):
    library = Tokenizer.from_str(_file("word_bpe_49k.json"))
    rows = [(i, text, "en", i) for i, text in enumerate([*ODD, "Two  words.", "Two  words."])] + [(None, "no id", None, 0), (3, ODD[3], "en", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), *[hashlib.sha256(text.encode()).hexdigest() for text in texts]))
    found = [tuple(row) for row in document_word_pieces(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert encoded_and_decoded(docs.limit(0), _file("word_bpe_49k.json")).isEmpty()
