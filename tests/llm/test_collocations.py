"""Phrase mining compared with plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from pagepulse.llm import collocations as C


def _brute_force(rows, least, percent, most):
    count, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                count[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            p[i : i + k] for p, b in chosen.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * b >= percent * f[p[i : i + k]]
        }
        scored = []
        for p, a in chosen.items():
            if p not in covered:
                cuts = [(1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = "the The of new york city é 漢字 a\x1cb x\xa0y rare".split(" ") + [f"w{i}" for i in range(30)]
    texts = []
    for i in range(600):
        some = rng.choices(words, weights=[30, 5, 20] + [8] * 8 + [1] * 30, k=rng.randint(0, 60))
        text = "".join(word + rng.choice([" ", " ", " ", "\t", "  ", ", ", ". ", "\n", "\r\n", "!"]) for word in some)
        texts.append((text + rng.choice(["", "New York City is the best", "buy now buy now buy now buy now"]), rng.choice(["en", "de", None, "und"])))
    return texts + [(None, "en"), ("", None), (" \n", "fr"), ("word " * 3000, "en"), texts[0], texts[0]]


def test_phrases_match_plain_counting(spark, rows):
    docs = spark.createDataFrame([(text, lang, 1, "x") for text, lang in rows], "text string, lang string, rank int, phrase string")
    found = sorted(map(tuple, C.collocations(docs.repartition(4), least=20, most=50).collect()))
    assert found == _brute_force(rows, 20, 100, 50) and len(found) > 60
    found = sorted(map(tuple, C.collocations(docs, least=20, covered_percent=60, most=50).collect()))
    assert found == _brute_force(rows, 20, 60, 50)
    assert C.collocations(docs.limit(0)).isEmpty()


def test_trie_bursts_and_spills_whole_subtrees(monkeypatch):
    monkeypatch.setattr(C, "BURST", 5)
    rng = np.random.default_rng(2)
    runs = rng.integers(1, 6, (5000, 5), np.uint32) * np.uint32(256)
    runs[rng.random(5000) < 0.3, 3:] = 0
    trie, total = C.PhraseTrie(), Counter()
    for some in np.array_split(runs, 7):
        trie.add(some)
    assert any(isinstance(child, dict) and not isinstance(child, Counter) for child in trie.root.values())
    firsts = []
    for keep in (1000, 0):
        found, counts = trie.spill(keep)
        firsts.append(set(found[:, 0].tolist()))
        for run, n in zip(found.tolist(), counts.tolist()):
            total[tuple(run)] += n
    assert total == Counter(map(tuple, runs.tolist())) and not firsts[0] & firsts[1]


def test_rare_pairs_of_frequent_words_are_not_written(monkeypatch):
    """Every word is frequent here, but only one pair is, so hardly any run of words has to be shuffled."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=100)) + " new york" for _ in range(1000)]
    rows = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    frequent = SimpleNamespace(value=b"\xff" * (C.FILTER_BITS // 8))
    bits = np.zeros(C.FILTER_BITS, bool)
    pairs = pa.Table.from_batches(C._count_pairs(frequent)([rows]))
    for group in pairs["part"].unique():
        places = C._pair_places(100)(pairs.filter(pc.equal(pairs["part"], group)))
        bits[places["block"].to_numpy() * C.BLOCK_BITS + places["bit"].to_numpy()] = True
    assert bits.sum() == 1
    joined = SimpleNamespace(value=np.packbits(bits).tobytes())
    written = pa.Table.from_batches(C._count_runs(frequent, joined, 8)([rows]))
    assert written["size"].to_pylist() == [1] and pairs.nbytes + written.nbytes < 6 * 100 * len(texts)
    monkeypatch.setattr(C, "MERGED_AT_ONCE", 1)
    # A pair comes out of one partition, however many words follow it.
    runs = np.array([[1, 2, 3 + i % 50, 0, 0] for i in range(200)], np.uint32)
    blocks = pa.Table.from_batches(C._packed("en", runs, np.ones(200, np.int64), np.arange(60, dtype=np.uint64), 8))
    merged = [C._merge_runs(100)(blocks.filter(pc.equal(blocks["part"], part))) for part in blocks["part"].unique()]
    assert [row for table in merged for row in table.to_pylist()] == [{"lang": "en", "hashes": [1, 2], "a": 200}]
    found = C._merge_runs(100)(written).to_pydict()
    assert found["a"] == [1000] and np.array(found["hashes"][0]).view(np.uint64).tolist() == C._hashes([b"new", b"york"]).tolist()
