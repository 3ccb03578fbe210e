"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Each document is a set of shingle hashes. Hashing the shingles into a fixed
number of groups and counting them gives the document a point, and the sum of
the coordinate-wise minima of two points bounds the overlap of the two sets.
Points are indexed by an R-tree whose top level is a set of buckets and whose
lower level is leaves of similar points with a bounding corner each; sets
that no bound rules out are verified on their shingles.

Counts of random groups hardly differ between unrelated documents of one
length, so bounding boxes alone would leave nearly all pairs of leaves. The
buckets therefore come from the pigeonhole principle: two sets that differ in
at most ``d`` shingles, cut into more than ``d`` blocks by hash, agree on a
whole block. Documents that agree on a block share a bucket, and no link is
lost.

Links only matter up to connectivity. Every member of a bucket is first
compared with one other member, and again with another one; only buckets that are still split into several
components afterwards are searched for further pairs. That search compares
whole sets leaf by leaf and returns only links that join two components, so a
large group of texts that are almost similar enough returns no pairs at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.llm.components import connected_components
from pagepulse.llm.tables import id_list, in_pieces, read_table, staged, without_ids
from pagepulse.llm.wordhash import mix, shingle_hashes, word_hashes

GROUPS = 128  # coordinates of a point
LEAF_POINTS = 64  # points in a leaf of the index
LEAF_SHINGLES = 32_768  # shingles in a leaf of whole sets; a larger set has a leaf of its own
LEAF_SETS = 128  # most sets in such a leaf
SHARED_COLUMNS = 8_192  # shingles compared at a time
SETS_NAMED = 500_000  # sets of a bucket that a task remembers to have named
TEXTS_FOR_BUCKETS = 2_000  # texts whose bucket memberships are worked out together
TEXTS_DESCRIBED = 500  # texts whose points or shingles are passed on together

_BUCKET_ROWS = "bucket long, doc_id long, peer_id long, n_shingles long, set_id binary"


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text."""
    return np.unique(shingle_hashes(word_hashes(text), width))


def _most_different(size: int, partner: int, percent: int) -> int:
    """The most shingles in which two linked sets of these sizes can differ."""
    return (100 - percent) * (size + partner) // (100 + percent)


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two linked sets share at least one.

    Sets are cut into a number of blocks that depends on a size class, each
    class reaching to twice its smallest size. A set takes part in its own
    class and, when it can link to sets there, in the next one. If two sets
    differ in at most ``d`` blocks, the first block on which they agree is
    among the first ``d + 1`` filled blocks of either, so no more are used.
    """
    size = len(shingles)
    if not size:
        return shingles
    keys = []
    own = size.bit_length() - 1
    for level in (own, own + 1):
        smallest, largest = 1 << level, (2 << level) - 1
        if 100 * size < percent * smallest:
            continue
        blocks = (_most_different(largest, largest, percent) + 3) * 21 // 20
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        label = np.uint64(level << 40) + block[starts]
        needed = _most_different(size, min(largest, 100 * size // percent), percent) + 1
        keys.append(mix(np.add.reduceat(mix(shingles), starts) + mix(label))[:needed])
        if len(starts) < needed:
            # All agreeing blocks could be empty: share one of the first shingles instead.
            first = size - -(-percent * size // 100) + 1
            keys.append(mix(shingles[:first] ^ np.uint64(level)))
    return np.concatenate(keys)


def _bucket_rows(width: int, percent: int):
    """One row per document, and its bucket memberships.

    Within a batch, a repeated set joins its buckets once, and later members
    of a bucket point to the first one, so that a bucket shared by very many
    documents is met elsewhere by one row per batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, TEXTS_FOR_BUCKETS):
            ids = batch.column("doc_id").to_numpy()
            sizes, set_ids, keys, owners = [], [], [], []
            seen: set[bytes] = set()
            for doc_id, text in zip(ids, batch.column("text")):
                shingles = shingle_set(text.as_py(), width)
                set_id = xxhash.xxh3_128_digest(shingles.tobytes())
                sizes.append(len(shingles))
                set_ids.append(set_id)
                if set_id not in seen:
                    seen.add(set_id)
                    keys.append(block_keys(shingles, percent))
                    owners.append(np.full(len(keys[-1]), doc_id))
            none = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, pa.array(ids), none, pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary())],
                ["bucket", "doc_id", "peer_id", "n_shingles", "set_id"],
            )
            if not keys:
                continue
            bucket, owner = np.concatenate(keys), np.concatenate(owners)
            _, first, where = np.unique(bucket, return_index=True, return_inverse=True)
            peer = owner[first][where]
            for at in range(0, len(bucket), 200_000):
                part = slice(at, at + 200_000)
                rows = len(bucket[part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[part].view(np.int64)), pa.array(owner[part]), pa.array(peer[part]),
                     pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.binary())],
                    ["bucket", "doc_id", "peer_id", "n_shingles", "set_id"],
                )

    return run


def _described(width: int, kind: str):
    """The point or the shingles of each text, with the id of its set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, TEXTS_DESCRIBED):
            set_ids, values = [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                set_ids.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                if kind == "point":
                    shingles = np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
                values.append(shingles.view(np.int64))
            item = pa.int32() if kind == "point" else pa.int64()
            values = pa.array(values, pa.list_(pa.int64())).cast(pa.list_(item))
            yield pa.RecordBatch.from_arrays([pa.array(set_ids, pa.binary()), values], ["set_id", kind])

    return run


def _sizes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(shingle_set(text.as_py(), width)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_shingles"])

    return run


def _summed_minima(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)


def _similar(overlap: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (size_a + size_b - overlap)


def _total(point: str) -> Column:
    return F.aggregate(point, F.lit(0), lambda total, x: total + x)


class _Sets:
    """Looks up points and shingles of sets in the texts that hold them."""

    def __init__(self, docs: DataFrame, holders: DataFrame, width: int):
        self.docs, self.holders, self.width = docs, holders, width

    def describe(self, set_ids: DataFrame, kind: str) -> DataFrame:
        ids = id_list(self.holders.join(set_ids.distinct(), "set_id").select("doc_id"))
        item = "int" if kind == "point" else "long"
        return self.docs.join(ids, "doc_id").select("text").mapInArrow(_described(self.width, kind), f"set_id binary, {kind} array<{item}>")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set_id")).union(pairs.select("b"))


def _verified(pairs: DataFrame, points: DataFrame, sets: _Sets, percent: int) -> DataFrame:
    """Pairs of sets (a, b) that are similar: first by the bound, then by their shingles."""
    side = {x: points.select("set_id", "point", _total("point").alias("size")).toDF(x, f"point_{x}", f"size_{x}") for x in "ab"}
    overlap = _summed_minima(F.col("point_a"), F.col("point_b"))
    bounded = pairs.join(side["a"], "a").join(side["b"], "b").where(_similar(overlap, F.col("size_a"), F.col("size_b"), percent))
    bounded = staged(bounded.select("a", "b"), "jaccard_bounded")
    shingles = staged(sets.describe(_ends(bounded), "shingles"), "jaccard_shingles")
    full = bounded.join(shingles.toDF("a", "set_a"), "a").join(shingles.toDF("b", "set_b"), "b")
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    return staged(full.where(_similar(overlap, F.size("set_a"), F.size("set_b"), percent)).select("a", "b"), "jaccard_links")


def _still_apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members, with their component, of buckets that links have not joined into one."""
    members = members.select("bucket", "set_id").join(found.toDF("set_id", "component"), "set_id", "left")
    members = members.withColumn("component", F.coalesce("component", "set_id"))
    split = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
    # The two members of a bucket of two have been compared.
    return staged(members.join(split.where("n > 2 AND x <> y").select("bucket"), "bucket"), "jaccard_apart")


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Each member with one of its bucket, another one in each bucket, if they are in different components."""
    order = F.struct(F.xxhash64("bucket", "set_id"), "set_id", "component")
    pivots = members.groupBy("bucket").agg(F.min(order).alias("pivot"))
    pairs = members.join(pivots, "bucket").where(F.col("component") != F.col("pivot.component"))
    return pairs.select("set_id", F.col("pivot.set_id").alias("pivot")).select(*_ordered("set_id", "pivot")).distinct()


def _leaf_pairs(leaves: DataFrame, group: str, values: list[str], near: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pairs of leaves of each group that ``near`` keeps, with their ``values``; each leaf also meets itself.

    Most groups have one leaf, marked ``alone``, which is paired where it is
    read. Only leaves that have others to meet are shuffled, and only once
    where ``near`` reads the same columns of both sides.
    """
    pair = [group, *[f"{name}_{x}" for name in values for x in "ab"]]
    own = leaves.where("alone").select(group, *[F.col(name).alias(f"{name}_{x}") for name in values for x in "ab"])
    rest = leaves.where("NOT alone").drop("alone").repartition(group)
    a, b = (rest.toDF(*[name if name == group else f"{name}_{x}" for name in rest.columns]) for x in "ab")
    return own.union(near(a.join(b, group).where("leaf_a <= leaf_b")).select(pair))


def _near_points(percent: int):
    """Sets of two leaves whose points allow them to be similar to a set of another component.

    One row per pair of leaves, without the sets named for an earlier pair of the bucket: pairs grow with the
    square of a bucket's leaves, and what comes out only with its sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, named = None, set()
        for batch in batches:
            buckets, found = [], []
            for row in range(batch.num_rows):
                leaf = {name: batch.column(name)[row].values for name in batch.schema.names if name != "bucket"}
                a, b = (leaf[f"points_{x}"].flatten().to_numpy().reshape(-1, GROUPS) for x in "ab")
                overlap = np.stack([np.minimum(point, b).sum(axis=1) for point in a])
                union = a.sum(axis=1)[:, None] + b.sum(axis=1)[None, :] - overlap
                names = {x: np.array(leaf[f"components_{x}"].to_pylist(), object) for x in "ab"}
                near = (100 * overlap >= percent * union) & (names["a"][:, None] != names["b"][None, :])
                if near.any():
                    sets = {x: leaf[f"sets_{x}"].filter(pa.array(near.any(axis=axis))) for x, axis in (("a", 1), ("b", 0))}
                    bucket = batch.column("bucket")[row].as_py()
                    if bucket != last or len(named) > SETS_NAMED:
                        last, named = bucket, set()
                    new = set(sets["a"].to_pylist() + sets["b"].to_pylist()) - named
                    named |= new
                    if new:
                        buckets.append(bucket)
                        found.append(sorted(new))
            yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(found, pa.list_(pa.binary()))], ["bucket", "sets"])

    return run


def _close_members(members: DataFrame, percent: int) -> DataFrame:
    """Members (bucket, set_id) that the index cannot rule out to be similar to one of another component in the bucket.

    ``members`` has bucket, set_id, component and point. Points of a bucket
    are packed into leaves by size; a leaf's corner holds the greatest count
    of each group, which bounds every overlap with its points.
    """
    members = members.withColumn("size", _total("point"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("size", "set_id"))
    members = members.withColumn("leaf", F.floor((rank - 1) / LEAF_POINTS))
    row = F.collect_list(F.struct("set_id", "component", "point"))
    corner = F.array(*[F.max(F.col("point")[i]) for i in range(GROUPS)])
    leaves = members.groupBy("bucket", "leaf").agg(row.alias("rows"), corner.alias("corner"), F.min("size").alias("least"))
    # Leaves are filled in order, so after one with room left there is no other.
    alone = (F.col("leaf") == 0) & (F.size("rows") < LEAF_POINTS)
    leaves = leaves.select("bucket", "leaf", "corner", "least", "rows.set_id", "rows.component", "rows.point", alone)
    leaves = staged(leaves.toDF("bucket", "leaf", "corner", "least", "sets", "components", "points", "alone"), "jaccard_leaves")
    overlap = _summed_minima(F.col("corner_a"), F.col("corner_b"))
    bound = _similar(overlap, F.col("least_a"), F.col("least_b"), percent)
    near = _leaf_pairs(leaves, "bucket", ["sets", "components", "points"], lambda pairs: pairs.where(bound))
    found = near.mapInArrow(_near_points(percent), "bucket long, sets array<binary>")
    return staged(found.select("bucket", F.explode("sets").alias("set_id")).distinct(), "jaccard_close")


def _overlaps(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """Sizes of the intersections of each set of ``a`` with each of ``b``.

    Sets become rows of zeros and ones with a column for each shingle that both
    sides have, some thousand columns at a time; their product is the answer.
    """
    values = [x.flatten().to_numpy() for x in (a, b)]
    owners = [np.repeat(np.arange(len(x)), x.value_lengths().to_numpy()) for x in (a, b)]
    shared = np.intersect1d(*values)
    total = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, len(shared), SHARED_COLUMNS):
        columns = shared[at : at + SHARED_COLUMNS]
        sides = []
        for value, owner, sets in zip(values, owners, (a, b)):
            place = np.minimum(np.searchsorted(columns, value), len(columns) - 1)
            held = columns[place] == value
            side = np.zeros((len(sets), len(columns)), np.float32)
            side[owner[held], place[held]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total.astype(np.int64)


def _joining_links(percent: int):
    """Links between similar sets of two leaves, leaving out those whose components a task has joined before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[bytes, bytes] = {}

        def root(name: bytes) -> bytes:
            while (above := joined.get(name, name)) != name:
                joined[name] = joined.get(above, above)
                name = above
            return name

        for batch in batches:
            links = []
            for row in range(batch.num_rows):
                leaf = {name: batch.column(name)[row].values for name in batch.schema.names}
                overlap = _overlaps(leaf["shingles_a"], leaf["shingles_b"])
                sizes = [leaf[f"shingles_{x}"].value_lengths().to_numpy().astype(np.int64) for x in "ab"]
                similar = 100 * overlap >= percent * (sizes[0][:, None] + sizes[1][None, :] - overlap)
                names = {x: leaf[f"components_{x}"].to_pylist() for x in "ab"}
                for i, j in zip(*np.nonzero(similar)):
                    one, other = root(names["a"][i]), root(names["b"][j])
                    if one != other:
                        joined[max(one, other)] = min(one, other)
                        links.append((leaf["sets_a"][i].as_py(), leaf["sets_b"][j].as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.binary()) for i in (0, 1)], ["a", "b"])

    return run


def _links_within(members: DataFrame, sets: _Sets, percent: int) -> DataFrame:
    """Links (a, b) that join the components of similar members of a bucket.

    ``members`` has bucket, set_id and component. Similar texts meet in dozens
    of buckets with slightly different members, many of which have the same
    smallest member. Such buckets are searched together, so that few pairs are
    compared twice. Whole sets are packed into leaves of a bounded number of
    shingles and compared leaf by leaf, so what comes out grows with the
    components joined, not with the pairs compared.
    """
    smallest = members.groupBy("bucket").agg(F.min("set_id").alias("met"))
    members = staged(members.join(smallest, "bucket").select("met", "set_id", "component").distinct(), "jaccard_groups")
    shingles = staged(sets.describe(members.select("set_id"), "shingles"), "jaccard_shingles").dropDuplicates(["set_id"])
    sizes = shingles.select("set_id", F.size("shingles").alias("size"))
    before = Window.partitionBy("met").orderBy("size", "set_id").rowsBetween(Window.unboundedPreceding, 0)
    room = F.greatest("size", F.lit(LEAF_SHINGLES // LEAF_SETS)).cast("long")
    placed = members.join(sizes, "set_id").withColumn("leaf", F.floor(F.sum(room).over(before) / LEAF_SHINGLES))
    placed = placed.withColumn("alone", F.max("leaf").over(Window.partitionBy("met")) == 0)
    row = F.collect_list(F.struct("set_id", "component", "shingles"))
    leaves = placed.join(shingles, "set_id").groupBy("met", "leaf", "alone")
    leaves = leaves.agg(row.alias("rows"), F.min("size").alias("least"), F.max("size").alias("most"))
    leaves = leaves.select("met", "leaf", "least", "most", "rows.set_id", "rows.component", "rows.shingles", "alone")
    leaves = staged(leaves.toDF("met", "leaf", "least", "most", "sets", "components", "shingles", "alone"), "jaccard_set_leaves")
    # Leaves are in order of size, and a set cannot be similar to one much larger.
    bound = f"100 * most_a >= {percent} * least_b AND 100 * most_b >= {percent} * least_a"
    near = _leaf_pairs(leaves, "met", ["sets", "components", "shingles"], lambda pairs: pairs.where(bound)).drop("met")
    return staged(near.mapInArrow(_joining_links(percent), "a binary, b binary"), "jaccard_links")


def similar_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by shingle sets of at least ``percent`` % Jaccard similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row
    per input row is returned: doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links. Texts without words (null included)
    have no shingles and are a component of their own. Rows without a doc_id
    come back with a null component. Repeated rows link like any two copies.
    An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = docs.where("doc_id IS NOT NULL").mapInArrow(_bucket_rows(width, percent), _BUCKET_ROWS)
    # The first member in each batch meets the others' first members; the rest already have a peer.
    meet = F.when(F.col("doc_id") == F.col("peer_id"), F.col("bucket")).otherwise(F.xxhash64("bucket", "doc_id", "set_id"))
    least = F.min("doc_id").over(Window.partitionBy("meet"))
    rows = rows.withColumn("meet", meet).withColumn("least", least)
    rows = rows.withColumn("peer_id", F.when(F.col("doc_id") == F.col("peer_id"), F.col("least")).otherwise(F.col("peer_id")))
    rows = staged(rows.where("bucket IS NULL OR doc_id <> peer_id").drop("meet", "least"), "jaccard_buckets")

    sets = rows.where("bucket IS NULL").select("doc_id", "n_shingles", "set_id")
    id_sets = sets.select("doc_id", "set_id").distinct()
    met = rows.where("bucket IS NOT NULL").select("bucket", "doc_id", "peer_id")
    met = met.join(id_sets.withColumnRenamed("set_id", "a"), "doc_id").join(id_sets.toDF("peer_id", "b"), "peer_id")
    met = staged(met.where("a <> b").select("bucket", *_ordered("a", "b")), "jaccard_met")
    members = met.select("bucket", F.col("a").alias("set_id")).union(met.select("bucket", "b")).distinct()

    texts = _Sets(docs, sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), width)
    points = staged(texts.describe(_ends(met), "point"), "jaccard_points")
    links = _verified(met.select("a", "b").distinct(), points, texts, percent)
    found = connected_components(links)
    apart = _still_apart(members, found)
    more = _verified(_pivot_pairs(apart), points, texts, percent)
    if not more.isEmpty():
        links = links.union(more)
        found = connected_components(links)
        apart = _still_apart(apart, found)
    close = _close_members(apart.join(points, "set_id"), percent)
    more = _links_within(apart.join(close, ["bucket", "set_id"]), texts, percent)
    if not more.isEmpty():
        found = connected_components(links.union(more))

    whole = sets.join(found.toDF("set_id", "component"), "set_id", "left")
    whole = whole.withColumn("component", F.coalesce("component", "set_id"))
    names = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = F.col("n_shingles") == 0
    linked = whole.join(names, "component").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
    nameless = docs.where("doc_id IS NULL").mapInArrow(_sizes(width), "n_shingles long")
    return linked.union(nameless.select(F.lit(None).cast("long"), "n_shingles", F.lit(None).cast("long")))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, that name their component: one document of each group of near copies."""
    components = similar_components(docs, width, percent)
    return without_ids(docs, components.where("doc_id <> component_id").select("doc_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy components of all documents: 4-word shingles, at least 85 % Jaccard similarity."""
    return similar_components(read_table(spark, tables_dir, "documents"), width=4, percent=85)
