"""Corpus operators on small tables, against brute-force versions and exact round trips.

All texts here are made up for the tests.
"""

import hashlib
import io
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagepulse.llm import (
    decontaminate, exact_dedup, jaccard_join, language_id, language_model, sentencepiece_codec, sharding, tables,
    token_files, toxicity,
)
from pagepulse.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, shard int, component string"


def _text(rng, n, words="ab cd ef gh ij kl mn op qr st uv wx yz".split()):
    return " ".join("".join(rng.choices(words, k=2)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages and odd rows; two columns have names that operators use."""
    rng = random.Random(3)
    texts = [_text(rng, rng.randint(1, 400)) for _ in range(60)]
    for i in range(0, 30, 2):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), texts[i].replace(" ", "\n ", 3)]
    passage = _text(rng, 60)
    texts += [f"{_text(rng, 30)} {passage} {_text(rng, 40)}" for _ in range(4)]
    texts += [None, None, "", " \n", "one", "One", "x" * 5000, "word " * 3000]
    found = [(i, text, "en" if i % 2 else None, i, "c") for i, text in enumerate(texts)]
    return found + [found[5], (None, "no id here", "en", 0, "c"), (None, None, None, 0, "c")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return tables.staged(spark.createDataFrame(rows, SCHEMA).repartition(5), "docs")


def _words(text):
    return (text or "").encode().lower().split()


def test_sharding_is_even_and_moves_few_rows(spark, docs):
    names = [f"s{i}" for i in range(20)]
    table, fewer = sharding.lookup_table(names, 2003), sharding.lookup_table(names[:-1], 2003)
    sizes = Counter(table).values()
    assert max(sizes) - min(sizes) <= 1 and sum(a != b for a, b in zip(table, fewer)) < 2003 * 0.12
    placed = sharding.place(docs, ["doc_id"], names, 2003)
    assert placed.columns == ["doc_id", "text", "lang", "component", "shard"]
    assert placed.count() == docs.count() and placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").isEmpty()
    assert sharding.place(docs.limit(0), ["doc_id"], names, 2003).isEmpty()
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 2000)


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_jaccard_components_match_brute_force(docs, rows, width, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = _words(text)
        if doc_id is not None:
            sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    found = jaccard_join.similar_components(docs, width, percent).collect()
    assert len(found) == len(rows)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root(r.doc_id)) for r in found if r.doc_id is not None)
    assert [r.component_id for r in found if r.doc_id is None] == [None, None]


def test_any_two_similar_sets_share_a_block():
    rng = np.random.default_rng(5)
    for _ in range(3000):
        size = int(rng.integers(1, 120))
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        b = np.unique(np.r_[a[rng.random(len(a)) > 0.08], rng.integers(0, 2**63, int(rng.integers(0, 1 + size // 9))).astype(np.uint64)])
        if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)) and len(b):
            assert len(np.intersect1d(jaccard_join.block_keys(a, 85), jaccard_join.block_keys(b, 85)))


def test_components_of_a_long_path(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.sql("SELECT 500L, 501L"))
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 0) for i in range(200)} | {(500, 500), (501, 500)}
    assert connected_components(links.limit(0)).isEmpty()


def test_writing_a_table_leaves_no_shuffled_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    tables.staged(spark.range(1000).repartition(7, "id"), "dealt")
    for _ in range(50):  # executors remove the files a moment later
        if disk.getAllFiles().size() <= before:
            break
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= before


def test_exact_copies_match_brute_force(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), math.inf if doc_id is None else doc_id))
    want = {doc_id: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, doc_id in g}
    found = exact_dedup.copy_groups(docs).collect()
    assert all((r.keep_id, r.group_size, r.digest) == want[r.doc_id] for r in found if r.doc_id is not None)
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.without_copies(docs)
    assert kept.count() == len(groups) and kept.columns == docs.columns


def test_different_texts_with_one_digest_stay_apart(docs):
    short = lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1)
    weak, strong = (exact_dedup.copy_groups(docs, *digest).where("kept").count() for digest in ([short], []))
    assert weak == strong


def test_digest_state_takes_later_texts(spark, docs):
    from pagepulse.session import work_dir

    path, checkpoint = work_dir(spark, "digests"), work_dir(spark, "digest_state")
    for i in range(2):
        some = spark.sql(f"SELECT {i}L AS doc_id, 3 AS length, 'd' AS digest, {i}L AS row, '' AS file")
        some.write.mode("append").parquet(path)
        state = exact_dedup.digest_state(some, path, checkpoint).collect()
    assert [(r.digest, r.group_size, -r.best.id) for r in state] == [("d", 2, 0)]


def test_benchmark_passages_match_brute_force(spark, docs, rows):
    texts = {i: t for i, t, *_ in rows if t}
    items = [(1, " ".join(texts[3].split()[:30])), (2, "ONE"), (3, None), (4, "!!"), (None, " ".join(texts[8].split()[-12:])), (5, "never seen words")]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = defaultdict(set)
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            runs[tuple(words[i : i + 10])].add(item)
    want = {}
    for doc_id, text, *_ in rows:
        words, hit, found = split(text), set(), set()
        for n in {len(run) for run in runs}:
            for i in range(len(words) - n + 1):
                if (run := tuple(words[i : i + n])) in runs:
                    hit |= set(range(i, i + n))
                    found |= runs[run] - {None}
        want[doc_id] = (len(words), len(hit), sorted(map(str, found)))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(docs, table).collect()
    assert len(got) == len(rows) and any(r.contaminated for r in got)
    assert all((r.n_words, r.n_hit, r["items"]) == want[r.doc_id] for r in got if r.doc_id is not None)
    assert not any(r.contaminated for r in decontaminate.contamination(docs, table.limit(0)).collect())
    assert decontaminate.contamination(docs.limit(0), table).isEmpty()


def test_near_matches_take_words_in_any_order(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "d x c b a")], "doc_id long, text string")
    wanted = spark.sql("SELECT array('b', 'c', 'd') AS phrase, 'd' AS term, 2 AS offset")
    index = decontaminate.positional_index(docs, wanted, reach=4)
    assert {(r.doc_id, r.exact) for r in decontaminate.phrase_matches(index, wanted, reach=4).collect()} == {(1, True), (2, False)}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"xx": "the and ing tion".split(), "yy": "der und ung sch".split()}
    rows = [(i, _text(rng, 20, kinds[lang]), lang) for i, lang in enumerate(["xx", "yy"] * 150)]
    odd = [(1000, None, "xx"), (1001, "123 ...", "xx"), (None, "the and", None)]
    found = language_id.languages(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()
    truth = {i: lang for i, _, lang in rows}
    assert all(r.lang_pred == truth[r.doc_id] and 0 <= r.score <= 1 for r in found if r.doc_id in truth)
    assert {r.lang_pred for r in found if r.doc_id in (1000, 1001)} == {"und"} and len(found) == len(rows) + 3
    unlabelled = spark.createDataFrame([(1, "the", None)], "doc_id long, text string, lang string")
    assert language_id.languages(unlabelled).first().lang_pred == "und"


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, 40) + (" you blorgish zorkel" if i % 5 == 0 else " you are kind")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (9999, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows] + [(9999, None)], "doc_id long, toxic int")
    found = toxicity.toxicity(docs, labels).collect()
    held_out = [r for r in found if r.held_out and r.doc_id != 9999]
    assert len(found) == 602 and len(held_out) > 100 and all(r.predicted == (r.doc_id % 5 == 0) for r in held_out)
    assert {r.score for r in toxicity.toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_language_model_matches_a_plain_count(docs, rows):
    train, pairs, tokens = Counter(), Counter(), []
    for doc_id, text, *_ in rows:
        words = [b" start", *_words(text), b" end"]
        tokens.append((doc_id, words))
        if zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 5 != 1:
            train.update(words[1:])
            pairs.update(zip(words, words[1:]))
    total, after, before = Counter(), defaultdict(Counter), Counter()
    for (v, w), n in pairs.items():
        total[v] += n
        after[v][min(n, 3)] += 1
        before[w] += 1
    counts, kinds = Counter(pairs.values()), Counter(before.values())
    high, low = ((0, *language_model.discounts(c[1], c[2], c[3], c[4])) for c in (counts, kinds))
    spared = sum(low[min(n, 3)] for n in before.values()) / len(pairs)
    size, distinct = sum(train.values()), len(train)
    want = {}
    for doc_id, words in tokens:
        base = score = 0.0
        for v, w in zip(words, words[1:]):
            base += math.log10((train[w] + 0.5) / (size + 0.5 * (distinct + 1)))
            chance = (before[w] - low[min(before[w], 3)]) / len(pairs) + spared / (distinct + 1)
            if v in total:
                chance = (pairs[v, w] - high[min(pairs[v, w], 3)] + sum(high[k] * n for k, n in after[v].items()) * chance) / total[v]
            score += math.log10(chance)
        want[doc_id] = (len(words) - 1, base, score)
    found = language_model.score_texts(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_tokens, r.train_tokens) == (want[r.doc_id][0], size)
            assert (r.base_score, r.score) == pytest.approx(want[r.doc_id][1:], rel=1e-5)
    assert language_model.score_texts(docs.limit(0)).isEmpty()


def test_token_files_hold_every_document_in_order(spark, docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    folder = tables.work_dir(spark, "token_files")
    files = token_files.write_token_files(docs, folder, tokenizer.to_str(), end_id=2)
    found = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    start = 0
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in rows if i is not None}
    assert len(found) == len(rows) and [r.doc_id for r in found if r.doc_id is not None] == sorted(i for i, *_ in rows if i is not None)
    for r in found:
        assert r.start == start
        start += r.n_tokens
        if r.doc_id is not None:
            assert (r.n_tokens, r.ids_crc32) == (len(ids[r.doc_id]), zlib.crc32(np.array(ids[r.doc_id], "<u4").tobytes()))


def test_token_file_reader_finds_single_documents_and_damage():
    file = io.BytesIO()
    writer = token_files.TokenFileWriter(file)
    for i in range(5):
        writer.add(i * 10, np.arange(i, dtype="<u4").tobytes())
    writer.close()
    reader = token_files.TokenFileReader(file)
    assert reader.document(30).tolist() == [0, 1, 2] and len(reader.document(0)) == 0
    with pytest.raises(KeyError):
        reader.document(31)
    reader.entries = reader.entries.copy()
    reader.entries["checksum"] += 1
    with pytest.raises(ValueError):
        reader.document(30)


def test_sentencepiece_ids_equal_the_library_and_decode_again(docs, rows):
    from sentencepiece import SentencePieceProcessor

    model = sentencepiece_codec.read_model()
    sentencepiece_codec.check_parity(sentencepiece_codec.build_tokenizer(model), model, sentencepiece_codec.PROBES)
    library = SentencePieceProcessor(model_proto=model)
    found = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model).collect()
    assert len(found) == len(rows)
    assert all(r.ids == library.encode(r.text or "") and r.decoded == (r.text or "") for r in found)
    assert sentencepiece_codec.encoded_and_decoded(docs, model).where("NOT round_trip").isEmpty()


def test_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    import corpus_pipeline

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "words that no text here has")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    components = jaccard_join.similar_components(exact_dedup.without_copies(docs), 5, 80)
    assert kept.count() == components.where("doc_id <=> component_id").count() and kept.where("NOT round_trip").isEmpty()


def test_groups_just_under_the_threshold_return_no_pairs(spark, monkeypatch):
    """Texts that all differ from each other a little too much: doubling them must not multiply what is written."""
    written = {}
    real = jaccard_join.staged

    def counted(df, name):
        table = real(df, name)
        written[name] = written.get(name, 0) + table.count()
        return table

    monkeypatch.setattr(jaccard_join, "staged", counted)

    def rows_written(texts):
        written.clear()
        docs = []
        for doc_id in range(texts):
            words = [f"w{i}" for i in range(15 * 17 * 5 + 10)]
            # 15 changed words, at most one in the same place as in any other text: 79 % similar.
            for k in range(15):
                words[(k * 17 + (doc_id // 17 + doc_id * k) % 17) * 5 + 5] = f"x{doc_id}-{k}"
            docs.append((doc_id, " ".join(words)))
        found = jaccard_join.similar_components(spark.createDataFrame(docs, "doc_id long, text string"), 5, 80).collect()
        assert all(r.doc_id == r.component_id for r in found) and len(found) == texts
        assert written["jaccard_links"] == 0, written
        return sum(written.values())

    few, many = rows_written(100), rows_written(200)
    assert many <= 2.5 * few, (few, many)


def test_sets_of_a_bucket_are_named_once_however_many_leaves_meet():
    leaves = [{"sets": [b"%d" % leaf], "components": [b"%d" % leaf], "points": [[1] * jaccard_join.GROUPS]} for leaf in range(12)]
    pairs = [(a, b) for i, a in enumerate(leaves) for b in leaves[i:]]
    rows = [{"bucket": bucket} | {f"{k}_{x}": leaf[k] for x, leaf in zip("ab", pair) for k in leaf} for bucket in (1, 2) for pair in pairs]
    binaries, points = pa.list_(pa.binary()), pa.list_(pa.list_(pa.int32()))
    kinds = {"sets": binaries, "components": binaries, "points": points}
    schema = pa.schema([("bucket", pa.int64())] + [(f"{k}_{x}", kind) for k, kind in kinds.items() for x in "ab"])
    batches = pa.Table.from_pylist(rows, schema).to_batches(max_chunksize=7)
    found = [(row["bucket"], name) for out in jaccard_join._near_points(80)(batches) for row in out.to_pylist() for name in row["sets"]]
    assert sorted(found) == sorted((bucket, leaf["sets"][0]) for bucket in (1, 2) for leaf in leaves)


def test_each_leaf_meets_itself_and_the_later_ones_of_its_group(spark):
    rows = [(1, 0, "x", True), (2, 0, "a", False), (2, 1, "b", False), (2, 2, "c", False)]
    leaves = spark.createDataFrame(rows, "met long, leaf long, sets string, alone boolean")
    pairs = jaccard_join._leaf_pairs(leaves, "met", ["sets"], lambda pairs: pairs.where("sets_b <> 'c'"))
    assert sorted(map(tuple, pairs.collect())) == [(1, "x", "x"), (2, "a", "a"), (2, "a", "b"), (2, "b", "b")]
