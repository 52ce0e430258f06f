"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function maps each document's set of five-word shingles to numbers;
the k smallest form its sketch. Documents that retain a common value meet in
that value's inverted list. There the overlap of the sketches estimates the
similarity of each pair, and pairs that may be similar enough are compared on
their full sets.

Sizes: two documents at the threshold share none of their KEYS smallest values
with a probability of 0.25 ** KEYS, about one in a million. Copies with equal
sets are one node, and lists with equal members are one list. A value retained
by more than HOT documents (a passage that many share) says little about
similarity, so documents are listed under their other values, and under hot
ones only where those make up much of their sketch. Lists longer than
TILE / 2 are cut into parts that meet pairwise in bounded tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktrail.llm.arrays import blocks, mix, word_shingles
from booktrail.operators.components import connected_components
from booktrail.session import checkpoint_dir

SKETCH = 64
KEYS = 10
HOT = 256
TILE = 1024
WIDTH = 5
PERCENT = 75
# Share of the smaller sketch that two sketches must have in common to be
# compared in full. At the threshold three quarters are expected; falling
# below this takes more than five standard deviations.
LIKELY = 0.42


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def set_digest(values: np.ndarray) -> np.uint64:
    """One number for a whole set of hashes."""
    return mix(np.array([values.sum() + np.uint64(len(values))], dtype=np.uint64))[0]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, kept, words = [], [], [], []
        for block in blocks(batch.column(1)):
            values, at, n_words = word_shingles(block, WIDTH)
            words.append(n_words)
            for i in range(len(block)):
                own = values[at[i]:at[i + 1]]
                sizes.append(len(own))
                digests.append(set_digest(own))
                kept.append(own[:SKETCH])
        if not sizes:
            continue
        lengths = np.fromiter((len(x) for x in kept), np.int32, len(kept))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        sizes = np.array(sizes, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(2), pa.array(sizes),
            pa.array(_signed(np.array(digests, dtype=np.uint64)), mask=sizes == 0),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(_signed(np.concatenate(kept))))],
            names=["doc_id", "text_hash", "n_shingles", "node", "sketch"])


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles, node (digest of the set, null if empty), sketch."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.xxhash64("text").alias("text_hash")).mapInArrow(
        _sketches, "doc_id long, text_hash long, n_shingles long, node long, sketch array<long>")


def _inverted_lists(nodes: DataFrame) -> DataFrame:
    """(value, node) of every retained value that two or more nodes are listed under."""
    retained = nodes.select("node", F.explode(F.slice("sketch", 1, KEYS)).alias("value"))
    hot = retained.groupBy("value").count().where(F.col("count") > HOT).select("value")
    own_hot = (nodes.select("node", F.explode("sketch").alias("value")).join(hot, "value")
               .groupBy("node").agg(F.collect_set("value").alias("hot")))
    cold = F.array_except("sketch", "hot")
    keys = (F.when(F.col("hot").isNull(), F.slice("sketch", 1, KEYS))
            .when(F.size("hot") * 4 > F.size("sketch"),
                  F.concat(F.slice(cold, 1, KEYS), F.slice(F.array_intersect("sketch", "hot"), 1, KEYS)))
            .otherwise(F.slice(cold, 1, KEYS)))
    return nodes.join(own_hot, "node", "left").select("node", F.explode(keys).alias("value"))


def _tiles(listed: DataFrame) -> DataFrame:
    """(tile, node): the members that have to be compared with each other."""
    lists = (listed.groupBy("value").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
             .where("n > 1").groupBy("n", "members").agg(F.min("value").alias("value")).select("value", "n"))
    parts = F.ceil(F.col("n") * 2 / TILE).cast("int")
    own = F.pmod(F.xxhash64("node", "value"), F.col("parts")).cast("int")
    return (listed.join(lists, "value").withColumn("parts", parts).withColumn("own", own)
            .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0)))
                                           .otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1),
                                                                     F.col("own")))))
            .select(F.xxhash64("value", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "node"))


class _Forest:
    """Links of a tile that join members not joined before."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = self.up[self.up[x]]
            x = self.up[x]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.root(x), self.root(y)
        self.up[max(x, y)] = min(x, y)
        return x != y


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share."""
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = count > 1
    column = np.cumsum(shared) - 1
    keep = shared[place]
    member, place = member[keep], column[place[keep]]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(place, kind="stable")
    member, place = member[order], place[order]
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(place, [low, low + 4096])
        table = np.zeros((len(sets), 4096), dtype=np.float32)
        table[member[a:b], place[a:b] - low] = 1
        out += table @ table.T
    return out


def similar_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect what all pairs of at least the given similarity connect."""
    if len(sets) == 2:
        a, b = sets
        both = len(np.intersect1d(a, b, assume_unique=True))
        return [(0, 1)] if 100 * both >= percent * (len(a) + len(b) - both) else []
    size = np.array([len(x) for x in sets])
    short = np.minimum(size, SKETCH)
    likely = np.triu(_common([x[:SKETCH] for x in sets]) >= LIKELY * np.minimum.outer(short, short), 1)
    some = np.flatnonzero(likely.any(axis=0) | likely.any(axis=1))
    if not len(some):
        return []
    both = _common([sets[i] for i in some])
    size = size[some]
    linked = np.triu(100 * both >= percent * (np.add.outer(size, size) - both), 1)
    forest = _Forest(len(some))
    return [(int(some[x]), int(some[y])) for x, y in zip(*np.nonzero(linked), strict=True) if forest.join(int(x), int(y))]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each tile; a tile's rows follow each other."""
    tile, members = None, {}

    def done() -> Iterator[tuple[int, int]]:
        if len(members) > 1:
            nodes = list(members)
            for x, y in similar_links(list(members.values())):
                yield nodes[x], nodes[y]

    for batch in batches:
        links = []
        tiles, nodes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for block in blocks(batch.column(2)):
            values, at, _ = word_shingles(block, WIDTH)
            for i in range(len(block)):
                row = block.first + i
                if tiles[row] != tile:
                    links += done()
                    tile, members = tiles[row], {}
                own = values[at[i]:at[i + 1]]
                if int(_signed(np.array([set_digest(own)]))[0]) == nodes[row]:
                    members[nodes[row]] = own.copy()
        yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in links], pa.int64()),
                                          "b": pa.array([y for _, y in links], pa.int64())})
    links = list(done())
    yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in links], pa.int64()),
                                      "b": pa.array([y for _, y in links], pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's group of near-duplicates.

    Words are runs of characters other than space, tab and line breaks, with
    A-Z lower-cased. Documents whose sets of five-word shingles have a
    similarity of at least 0.75 are linked; a text of fewer words counts as one
    shingle, and a text without words, or null, is linked with nothing.
    Returns a row for each row of `docs`: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (whether it is that one).
    Repeated rows each come back. Other columns of `docs` are not read.
    """
    checkpoint_dir(docs.sparkSession)
    found = sketch_documents(docs).checkpoint()
    nodes = (found.where("node is not null").groupBy("node")
             .agg(F.min(F.struct("doc_id", "text_hash")).alias("of"), F.first("sketch").alias("sketch")))
    tiles = _tiles(_inverted_lists(nodes)).join(nodes.select("node", "of"), "node")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        F.col("text").cast("string").alias("text"))
    links = (tiles.join(texts, F.col("of.doc_id").eqNullSafe(F.col("doc_id"))
                        & (F.col("of.text_hash") == F.col("text_hash")))
             .select("tile", "node", "text").repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(_compare, "a long, b long"))
    group = connected_components(links)
    placed = (found.select("doc_id", "n_shingles", "node").join(group, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    first = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return (placed.join(first, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def keep_first_of_groups(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each group of near-duplicates: that of the smallest doc_id.

    Texts without words are in no group and stay. Rows that repeat in doc_id and
    text come back once. A row without a doc_id takes part under a hash of its text.
    """
    own = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    kept = near_duplicates(own.select(F.col("_id").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_id"))
    # the join leaves rows of one _id together, so dropping repeats moves nothing
    return (own.withColumn("_text", F.xxhash64("text")).join(kept, "_id", "left_semi")
            .dropDuplicates(["_id", "_text"]).select(*docs.columns))
