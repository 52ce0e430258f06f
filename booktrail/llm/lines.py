"""Near-equal lines across a corpus, of which only the first is kept.

A line's set of character shingles gets a MinHash signature. Lines whose
signatures agree on a whole band are candidates, and links between them are
confirmed on their full shingle sets. Linked lines form components, of which the
line of the smallest doc_id stays.

Equal lines are one node, and bands with equal lines are one group. Each line is
first compared with its groups' leaders only. This joins most near-equal lines
at a cost that grows with their number, not with its square. What remains are
lines of one group that lie in different components: these are compared with
each other, long groups in parts that meet pairwise in bounded tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from booktrail.llm.arrays import IS_SPACE, LOWER_VALUES, Block, Hasher, blocks, mix
from booktrail.llm.near_duplicates import similar_links
from booktrail.operators.components import connected_components
from booktrail.session import checkpoint_dir, release_shuffles, scratch_path

SHINGLE = 8
PERCENT = 80
BANDS = 12
BAND_ROWS = 4
SLOTS = BANDS * BAND_ROWS
TILE = 1024
PAIR_BYTES = 1 << 21
_NONE = np.uint64(2**64 - 1)


def _lines(block: Block, least: int) -> tuple[np.ndarray, ...]:
    """Text, number, start and end of each line that is not blank and has `least` characters or more.

    Then where its characters begin and end among all characters, and these characters' places.
    """
    breaks = np.flatnonzero(block.data == 10)
    edge = np.zeros(len(block.data) + 1, dtype=bool)
    edge[block.at[:-1]] = True
    edge[breaks + 1] = True
    # a line break that ends a text begins no line of the next
    starts = np.flatnonzero(edge[:-1])
    text = np.searchsorted(block.at, starts, side="right") - 1
    ends = np.append(starts[1:], len(block.data))[:len(starts)]
    ends = ends - (block.data[ends - 1] == 10) if len(ends) else ends
    first = np.searchsorted(starts, block.at[:-1])
    number = np.arange(len(starts)) - first[text]
    points = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
    a, b = np.searchsorted(points, starts), np.searchsorted(points, ends)
    filled = np.append(0, np.cumsum(~IS_SPACE[block.data]))
    kept = np.flatnonzero((filled[ends] > filled[starts]) & (b - a >= least))
    return text[kept], number[kept], starts[kept], ends[kept], a[kept], b[kept], points


def _line_places(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each line that is long enough for a shingle."""
    _, _, starts, ends, *_ = _lines(block, SHINGLE)
    return Hasher(LOWER_VALUES[block.data])(starts, ends), starts, ends


def _line_shingles(block: Block, shingles: bool = True) -> tuple[np.ndarray, ...]:
    """For each line that is not blank: its text, its number there, and its hash.

    If asked for, the shingles' hashes follow as one array, after the line each
    belongs to; then lines too short for a shingle are left out.
    """
    text, number, starts, ends, a, b, points = _lines(block, SHINGLE if shingles else 1)
    hashes = Hasher(LOWER_VALUES[block.data])
    own = text, number, hashes(starts, ends)
    if not shingles:
        return own
    n = b - a - SHINGLE + 1
    line = np.repeat(np.arange(len(text)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + a[line]
    return *own, line, hashes(points[at], points[at + SHINGLE])


def signatures(line: np.ndarray, shingles: np.ndarray, lines: int) -> np.ndarray:
    """A MinHash signature for each line: the least hash in each slot of one permutation.

    An empty slot borrows from the next that has a value.
    """
    out = np.full(lines * SLOTS, _NONE, dtype=np.uint64)
    np.minimum.at(out, line * SLOTS + ((shingles >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)).astype(np.int64), shingles)
    out = out.reshape(lines, SLOTS)
    for step in range(1, SLOTS):
        empty = out == _NONE
        if not empty.any():
            break
        lent = np.roll(out, -1, axis=1)
        out = np.where(empty & (lent != _NONE), mix(lent + np.uint64(step)), out)
    return out


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(band, line) of each different line in a batch."""
    for batch in batches:
        for block in blocks(batch.column(0)):
            _, _, key, line, shingles = _line_shingles(block)
            _, once = np.unique(key, return_index=True)
            slots = signatures(line, shingles, len(key))[once].reshape(len(once), BANDS, BAND_ROWS)
            bands = np.zeros((len(once), BANDS), dtype=np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(31) + slots[:, :, k])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(bands.reshape(-1).view(np.int64)), pa.array(np.repeat(key[once], BANDS).view(np.int64))],
                                             names=["band", "line"])


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of ordered rows, cut only where the first column changes."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not len(batch):
            continue
        cols = [c.to_numpy() for c in batch.columns]
        last = int(np.searchsorted(cols[0], cols[0][-1]))
        if last:  # the last run may go on in the next batch
            yield [np.concatenate(c) for c in zip(*held, [c[:last] for c in cols], strict=True)]
            held = []
        held.append([c[last:] for c in cols])
    if held:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(group, leader, line) of bands with two lines or more; rows come ordered by band, then line.

    A group is named by its lines, so that bands with equal lines give equal rows.
    The leader is the least by hash: similar groups mostly have the same.
    """
    for bands, lines in _whole_runs(batches):
        once = np.append(True, (bands[1:] != bands[:-1]) | (lines[1:] != lines[:-1]))
        bands, lines = bands[once], lines[once]
        first = np.flatnonzero(np.append(True, bands[1:] != bands[:-1]))
        n = np.diff(np.append(first, len(bands)))
        order = mix(lines.view(np.uint64))
        group = mix(np.add.reduceat(order, first))
        at_least = np.flatnonzero(order == np.repeat(np.minimum.reduceat(order, first), n))
        shared = np.repeat(n > 1, n)
        cols = np.repeat(group.view(np.int64), n), np.repeat(lines[at_least], n), lines
        yield pa.RecordBatch.from_arrays([pa.array(c[shared]) for c in cols], names=["group", "leader", "line"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(tile, line): lines to compare with each other; rows (group, component, line) come ordered.

    Long groups are cut into parts. Two parts meet unless all their lines are in one component.
    """
    for groups, components, lines in _whole_runs(batches):
        first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        n = np.diff(np.append(first, len(groups)))
        parts = -(-2 * n // TILE)
        short = np.repeat(parts == 1, n)
        yield _tile_rows(groups[short], lines[short])
        for k in np.flatnonzero(parts > 1):
            cuts = first[k] + np.arange(parts[k] + 1) * n[k] // parts[k]
            low, high = components[cuts[:-1]], components[cuts[1:] - 1]
            for i in range(parts[k]):
                own = lines[cuts[i]:cuts[i + 1]]
                for j in np.flatnonzero((np.minimum(low, low[i]) != np.maximum(high, high[i])) & (np.arange(parts[k]) != i)):
                    pair = np.array([min(i, j) * parts[k] + max(i, j) + 1], dtype=np.uint64)
                    tile = mix(groups[first[k]:first[k] + 1].view(np.uint64) + mix(pair)).view(np.int64)
                    yield _tile_rows(np.repeat(tile, len(own)), own)


def _tile_rows(tile: np.ndarray, line: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(tile), pa.array(line)], names=["tile", "line"])


def _shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a column of lines: the sets' members as hashes that differ from row to row, their rows, and the sets' sizes."""
    keys, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in blocks(column):
        text, _, _, line, shingles = _line_shingles(block)
        row = (text + block.first)[line]
        keys.append(mix(shingles + mix(row.astype(np.uint64) + np.uint64(1))))
        rows.append(row)
    keys, at = np.unique(np.concatenate(keys), return_index=True)
    rows = np.concatenate(rows)[at]
    return keys, rows, np.bincount(rows, minlength=len(column))


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links among rows of (a, b, text of a, text of b)."""
    for batch in batches:
        size = np.cumsum([pc.binary_length(batch.column(k)).to_numpy(zero_copy_only=False) for k in (2, 3)], axis=1).sum(axis=0)
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + PAIR_BYTES)))
            part = batch.slice(start, end - start)
            (keys, rows, n), (others, _, m) = (_shingle_sets(part.column(k)) for k in (2, 3))
            both = np.bincount(rows[np.isin(keys, others, assume_unique=True)], minlength=len(part))
            linked = pa.array(100 * both >= PERCENT * (n + m - both))
            yield pa.RecordBatch.from_arrays([part.column(k).filter(linked) for k in (0, 1)], names=["a", "b"])
            start = end


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line, text) of each different line in a block that is long enough for a shingle."""
    for batch in batches:
        for block in blocks(batch.column(0)):
            key, starts, ends = _line_places(block)
            _, once = np.unique(key, return_index=True)
            once = np.sort(once)
            key, starts, ends = key[once], starts[once], ends[once]
            edge = np.zeros(len(block.data) + 1, dtype=np.int8)
            np.add.at(edge, starts, 1)
            np.add.at(edge, ends, -1)
            offsets = np.append(0, np.cumsum(ends - starts))
            data = block.data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
            text = pa.LargeStringArray.from_buffers(len(key), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), text.cast(pa.string())], names=["line", "text"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all similar lines of each tile; a tile's rows follow each other."""
    tile, members = None, {}

    def done() -> list[tuple[int, int]]:
        nodes = list(members)
        return [(nodes[x], nodes[y]) for x, y in similar_links(list(members.values()), PERCENT)] if len(nodes) > 1 else []

    def rows(links: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    for batch in batches:
        links = []
        tiles, nodes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for block in blocks(batch.column(2)):
            text, _, _, line, shingles = _line_shingles(block)
            cuts = np.searchsorted(line, np.arange(len(text) + 1)).tolist()
            for k, row in enumerate((text + block.first).tolist()):
                if tiles[row] != tile:
                    links += done()
                    tile, members = tiles[row], {}
                members[nodes[row]] = np.unique(shingles[cuts[k]:cuts[k + 1]])
        yield rows(links)
    yield rows(done())


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            text, number, key, *_ = _line_shingles(block, shingles=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text + block.first)), pa.array(number.astype(np.int32)), pa.array(key.view(np.int64))],
                names=["_row", "line_no", "line"])


@F.pandas_udf(StringType())
def _without(text: pd.Series, dropped: pd.Series) -> pd.Series:
    out = []
    for t, gone in zip(text, dropped, strict=True):
        if t is None:  # computed for every row, whether its result is used or not
            out.append(None)
            continue
        gone = set(gone)
        out.append("\n".join(line for k, line in enumerate(t.split("\n")) if k not in gone))
    return pd.Series(out, dtype=object)


def _similar_lines(texts: DataFrame) -> DataFrame:
    """(node, component) of all lines that are linked with another."""
    spark = texts.sparkSession
    shared = (texts.mapInArrow(_bands, "band long, line long").repartition("band").sortWithinPartitions("band", "line")
              .mapInArrow(_groups, "group long, leader long, line long").distinct().checkpoint())
    release_shuffles(spark)
    path = scratch_path(spark, "line-texts")
    (texts.mapInArrow(_texts, "line long, text string").join(shared.select("line").distinct(), "line", "left_semi")
     .groupBy("line").agg(F.first("text").alias("text")).write.parquet(path))
    release_shuffles(spark)
    wording = spark.read.parquet(path)
    led = shared.where("leader <> line").select(F.col("leader").alias("a"), F.col("line").alias("b")).distinct()
    links = (led.join(wording.select(F.col("line").alias("b"), F.col("text").alias("text_b")), "b")
             .join(wording.select(F.col("line").alias("a"), F.col("text").alias("text_a")), "a")
             .select("a", "b", "text_a", "text_b").mapInArrow(_similar_pairs, "a long, b long"))
    joined = connected_components(links).checkpoint()
    release_shuffles(spark)
    # lines of a group that are still apart; all have met the leader
    placed = (shared.where("leader <> line").join(joined.withColumnRenamed("node", "line"), "line", "left")
              .select("group", F.coalesce("component", "line").alias("component"), "line"))
    apart = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("group")
    tiles = (placed.join(apart, "group").repartition("group").sortWithinPartitions("group", "component", "line")
             .mapInArrow(_tiles, "tile long, line long"))
    more = (tiles.join(wording, "line").select("tile", "line", "text").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(_links, "a long, b long").checkpoint())
    return connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """`docs` with near-equal lines left only where they come first.

    Lines end at a line feed. They are linked if their sets of 8-character
    shingles have a similarity of at least 0.8, shorter ones if they are equal
    but for the case of A-Z; of a component, the line of the smallest doc_id
    (then the earliest) stays. Blank lines part paragraphs and all stay. `text`
    holds the remaining lines; n_removed, the number of lines taken out, is
    added and replaces a column of that name. Null and empty texts stay as they
    are. Rows with equal doc_id and text count as one and come back alike.
    """
    checkpoint_dir(docs.sparkSession)
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash"))
    texts = docs.where("text is not null").select(row.alias("_row"), F.col("text").cast("string").alias("text"))
    kind = "_row struct<doc_id:bigint,hash:bigint>, line_no int, line long"
    lines = (texts.mapInArrow(_keys, kind).groupBy("line")
             .agg(F.min(F.struct("_row", "line_no")).alias("first"), F.max(F.struct("_row", "line_no")).alias("last")).checkpoint())
    group = _similar_lines(texts.select("text")).withColumnRenamed("node", "line")
    # where each line that occurs again, or has near-equals, is kept
    placed = lines.select("line", "first", "last").join(group, "line", "left")
    keeper = placed.where("component is not null").groupBy("component").agg(F.min("first").alias("keeper"))
    decided = (placed.where("component is not null or first <> last").join(keeper, "component", "left")
               .select("line", F.coalesce("keeper", "first").alias("keeper")))
    dropped = (texts.mapInArrow(_keys, kind).join(decided, "line")
               .where(F.struct("_row", "line_no") != F.col("keeper"))
               .groupBy("_row").agg(F.collect_set("line_no").alias("_dropped")))
    out = docs.drop("n_removed").withColumn("_row", row).join(dropped, "_row", "left")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(_without("text", F.coalesce("_dropped", F.array().cast("array<int>"))))
    return out.select(*(text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_removed"),
                      F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_removed"))
