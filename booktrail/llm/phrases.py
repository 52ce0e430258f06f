"""Collocations: phrases of two or three words that occur more often than their parts suggest.

Counting goes in two passes. The first counts hashes of all phrases and notes the
frequent ones in a filter of fixed size, which tells phrases that are certainly
rare from the others. The second counts the others exactly, each task in a trie of word ids: its
containers are hash tables that hold phrases of neighbouring words and burst as
they fill. A full trie is spilled, subtree by subtree, as a sorted run, and Spark
merges the runs of all tasks by the phrases' first two words.

The filter only saves work. On a corpus far beyond its size it lets more rare
phrases through, and the result stays the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booktrail.llm.arrays import BYTE_VALUES, Block, Hasher, blocks, mix
from booktrail.session import checkpoint_dir

LONGEST = 3
MIN_COUNT = 10
TOP = 2_000
# A phrase stays out if a longer one accounts for this percentage of it.
INSIDE_PERCENT = 50
UNKNOWN = "und"

# The first pass counts hashes in 2**SLICE_BITS slices of 2**CELL_BITS cells each.
SLICE_BITS = 12
CELL_BITS = 24
# Its filter has 2**FILTER_BITS bits for a slice, 32 MB in all, and sets two for a frequent cell.
FILTER_BITS = 16
# Phrases in a container of the trie before it bursts, and in a trie before it is spilled.
CONTAINER = 1 << 14
TRIE = 1 << 20
_ID_BITS = 21

_SPACE, _BREAK = 0x20, 0x0A
# Each byte as itself in lower case, except that white space and the ends of a piece are one byte each.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[0x09, 0x20]] = _SPACE
_PLAIN[[0x2E, 0x2C, 0x3B, 0x3A, 0x21, 0x3F, *range(0x0A, 0x0E)]] = _BREAK


class _Words:
    """The words of a block: where they stand, a hash of each with its language, and how many follow in its piece.

    `langs` holds a value for the language of each row of the batch.
    """

    def __init__(self, block: Block, langs: np.ndarray):
        self.data = _PLAIN[block.data]
        self.starts, self.ends, at = Block(self.data, block.at, block.first).words()
        text = np.repeat(np.arange(len(block)), np.diff(at))
        self.row = text + block.first
        self.hash = mix(Hasher(BYTE_VALUES[self.data])(self.starts, self.ends) ^ langs[self.row])
        breaks = np.cumsum(self.data == _BREAK)[self.starts] if len(self.starts) else self.starts
        piece = np.flatnonzero(np.append(True, (np.diff(breaks) > 0) | (np.diff(text) > 0))) if len(text) else text
        last = np.repeat(np.append(piece[1:], len(text)), np.diff(np.append(piece, len(text))))
        self.follow = last - np.arange(len(text)) - 1

    def phrases(self, length: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts of those phrases that go on for `length` words, and their hashes."""
        starts = starts[self.follow[starts] >= length - 1]
        value = self.hash[starts]
        for k in range(1, length):
            value = mix(value * np.uint64(0x9E3779B97F4A7C15) + self.hash[starts + k])
        return starts, value


def _languages(column: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """For each row, the number of its language; the languages; and for each row a hash that is the same in every task."""
    names = pc.fill_null(column, UNKNOWN).dictionary_encode()
    codes, languages = names.indices.to_numpy(zero_copy_only=False), names.dictionary.to_pylist()
    values = [Hasher(BYTE_VALUES[np.frombuffer(f"{n} ".encode(), np.uint8)])(np.array([0]), np.array([len(n.encode()) + 1])) for n in languages]
    return codes, languages, np.concatenate([*values, np.zeros(0, np.uint64)])[codes]


def _cell(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(64 - SLICE_BITS - CELL_BITS)).astype(np.int64)


def _filter_bits(cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each cell within its slice's part of the filter."""
    value = mix(cell.astype(np.uint64)).astype(np.int64)
    return value & ((1 << FILTER_BITS) - 1), value >> 24 & ((1 << FILTER_BITS) - 1)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(slice, cells, counts): a task's phrases of every length counted by cell, three bytes for a cell and one for its count."""
    held: list[np.ndarray] = []
    counted: list[tuple[np.ndarray, np.ndarray]] = []

    def fold() -> None:
        cells, n = np.unique(np.concatenate(held), return_counts=True)
        counted.append((cells, np.minimum(n, MIN_COUNT).astype(np.uint8)))
        held.clear()

    def rows() -> pa.RecordBatch:
        cells, n = (np.concatenate(x) for x in zip(*counted, strict=True))
        counted.clear()
        order = np.argsort(cells, kind="stable")
        cells, n = cells[order], n[order].astype(np.int64)
        first = np.flatnonzero(np.append(True, np.diff(cells) > 0))
        cells, n = cells[first], np.minimum(np.add.reduceat(n, first), MIN_COUNT).astype(np.uint8)
        slices, start = np.unique(cells >> CELL_BITS, return_index=True)
        ends = np.append(start[1:], len(cells))
        low = cells.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
        return pa.RecordBatch.from_arrays(
            [pa.array(slices.astype(np.int32)), *(pa.array([x[a:b].tobytes() for a, b in zip(start, ends, strict=True)], pa.binary()) for x in (low, n))],
            names=["slice", "cells", "counts"])

    for batch in batches:
        langs = _languages(batch.column(1))[2]
        for block in blocks(batch.column(0)):
            words = _Words(block, langs)
            every = np.arange(len(words.starts))
            held += [_cell(words.phrases(length, every)[1]) for length in range(1, LONGEST + 1)]
            if sum(map(len, held)) > 1 << 21:
                fold()
                if sum(len(c) for c, _ in counted) > 1 << 22:
                    yield rows()
    if held:
        fold()
    if counted:
        yield rows()


def _frequent_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(slice, bits): the filter of the cells that were counted MIN_COUNT times or more; a slice's rows follow each other."""
    now, total, touched = None, np.zeros(1 << CELL_BITS, np.uint8), []

    def row() -> pa.RecordBatch:
        own = np.zeros(1 << FILTER_BITS, bool)
        cells = np.concatenate(touched)
        for bit in _filter_bits(cells[total[cells] >= MIN_COUNT]):
            own[bit] = True
        total[cells] = 0
        touched.clear()
        return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(own).tobytes()], pa.binary())], names=["slice", "bits"])

    for batch in batches:
        for k, cells, counts in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if k != now:
                if now is not None:
                    yield row()
                now = k
            parts = np.frombuffer(cells, np.uint8).reshape(-1, 3).astype(np.int64)
            where = parts[:, 0] | parts[:, 1] << 8 | parts[:, 2] << 16
            touched.append(where[total[where] == 0])
            total[where] = np.minimum(total[where] + np.frombuffer(counts, np.uint8), MIN_COUNT)
    if now is not None:
        yield row()


class PhraseTrie:
    """Counts phrases given as keys: up to three word ids, the first in the highest bits.

    The trie is shallow, since a key has few words, and its leaves are hash
    tables. Each holds the phrases of a range of neighbouring ids; a table with
    more than CONTAINER phrases bursts into two, between two first words if it
    has several, else between two second words, and so on.
    """

    def __init__(self) -> None:
        self.lows = np.zeros(1, np.int64)
        self.containers: list[Counter] = [Counter()]
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        cuts = np.append(np.searchsorted(keys, self.lows), len(keys)).tolist()
        full = []
        for k, container in enumerate(self.containers):
            if cuts[k + 1] > cuts[k]:
                before = len(container)
                container.update(keys[cuts[k]:cuts[k + 1]].tolist())
                self.size += len(container) - before
                if len(container) > CONTAINER:
                    full.append(k)
        for k in reversed(full):
            self._burst(k)

    def _burst(self, k: int) -> None:
        keys = np.sort(np.fromiter(self.containers[k], np.int64, len(self.containers[k])))
        middle = int(keys[len(keys) // 2])
        for level in range(LONGEST - 1, -1, -1):
            cut = middle >> level * _ID_BITS << level * _ID_BITS
            if cut > keys[0]:
                break
            after = cut + (1 << level * _ID_BITS)
            if after <= keys[-1]:
                cut = after
                break
        low, high = Counter(), Counter()
        for key, n in self.containers[k].items():
            (high if key >= cut else low)[key] = n
        self.containers[k:k + 1] = [low, high]
        self.lows = np.insert(self.lows, k + 1, cut)
        if max(len(low), len(high)) > CONTAINER:
            for own in (k + 1, k):
                if len(self.containers[own]) > CONTAINER:
                    self._burst(own)

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The phrases of each container in order, with their counts."""
        for container in self.containers:
            if container:
                keys = np.fromiter(container, np.int64, len(container))
                counts = np.fromiter(container.values(), np.int64, len(container))
                order = np.argsort(keys)
                yield keys[order], counts[order]


_RUN = "lang string, head string, tail string, n long"


class _Counting:
    """A task's trie with the words that its ids stand for; languages have ids of their own for a word."""

    def __init__(self, frequent: np.ndarray):
        self.frequent = frequent
        self.reset()

    def reset(self) -> None:
        self.trie, self.ids = PhraseTrie(), {}
        self.langs: list[str | None] = [None]
        self.words: list[bytes | None] = [None]
        self.total: Counter = Counter()

    def _passes(self, value: np.ndarray) -> np.ndarray:
        cell = _cell(value)
        slices, out = cell >> CELL_BITS << FILTER_BITS, np.ones(len(cell), bool)
        for bit in _filter_bits(cell & ((1 << CELL_BITS) - 1)):
            at = slices | bit
            out &= (self.frequent[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
        return out

    def add(self, block: Block, codes: np.ndarray, names: list[str], langs: np.ndarray) -> None:
        words = _Words(block, langs)
        own = codes[words.row]
        for code, n in enumerate(np.bincount(own, minlength=len(names)).tolist()):
            if n:
                self.total[names[code]] += n
        starts = np.flatnonzero(self._passes(words.hash))
        _, first, back = np.unique(words.hash[starts], return_index=True, return_inverse=True)
        ids = np.zeros(len(words.starts), np.int64)
        data, known = words.data.tobytes(), []
        for i in starts[first].tolist():
            key = names[own[i]], data[words.starts[i]:words.ends[i]]
            k = self.ids.get(key)
            if k is None:
                k = self.ids[key] = len(self.words)
                self.langs.append(key[0])
                self.words.append(key[1])
            known.append(k)
        ids[starts] = np.array(known, np.int64)[back] if known else 0
        keys = ids[starts] << 2 * _ID_BITS
        self.trie.add(keys)
        for length in range(2, LONGEST + 1):
            starts, value = words.phrases(length, starts)
            starts = starts[self._passes(value) & (ids[starts + length - 1] > 0)]
            keys = sum((ids[starts + k] << (2 - k) * _ID_BITS for k in range(length)), np.zeros(len(starts), np.int64))
            self.trie.add(keys)

    def full(self) -> bool:
        return self.trie.size > TRIE or len(self.words) > (1 << _ID_BITS) - (1 << 19)

    def spill(self) -> Iterator[pa.RecordBatch]:
        words, langs = pa.array(self.words, pa.binary()).cast(pa.string()), pa.array(self.langs, pa.string())
        mask = (1 << _ID_BITS) - 1
        for keys, counts in self.trie.runs():
            one, two, three = (pa.array(keys >> k * _ID_BITS & mask) for k in (2, 1, 0))
            head = pc.binary_join_element_wise(words.take(one), words.take(two), " ", null_handling="skip")
            yield pa.RecordBatch.from_arrays([langs.take(one), head, words.take(three), pa.array(counts)], names=["lang", "head", "tail", "n"])
        # the root of the trie is the phrase without words
        yield pa.RecordBatch.from_arrays([pa.array(list(self.total), pa.string()), pa.array([""] * len(self.total), pa.string()),
                                          pa.nulls(len(self.total), pa.string()), pa.array(list(self.total.values()), pa.int64())],
                                         names=["lang", "head", "tail", "n"])
        self.reset()


def count_phrases(docs: DataFrame) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of up to three words that occurs MIN_COUNT times or more.

    The phrase without words stands for all word occurrences of its language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    cells = texts.mapInArrow(_cells, "slice int, cells binary, counts binary")
    found = cells.repartition("slice").sortWithinPartitions("slice").mapInArrow(_frequent_cells, "slice int, bits binary").collect()
    frequent = np.zeros((1 << SLICE_BITS, 1 << FILTER_BITS - 3), np.uint8)
    for r in found:
        frequent[r.slice] = np.frombuffer(r.bits, np.uint8)
    shared = spark.sparkContext.broadcast(frequent.reshape(-1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counting = _Counting(shared.value)
        for batch in batches:
            languages = _languages(batch.column(1))
            for block in blocks(batch.column(0)):
                counting.add(block, *languages)
                if counting.full():
                    yield from counting.spill()
        yield from counting.spill()

    runs = texts.mapInArrow(count, _RUN)
    merged = runs.repartition("lang", "head").groupBy("lang", "head", "tail").agg(F.sum("n").alias("n"))
    phrase = F.concat_ws(" ", "head", "tail")
    words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    return merged.where((F.col("n") >= MIN_COUNT) | (F.col("head") == "")).select("lang", phrase.alias("phrase"), words.alias("words"), "n")


def find_collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """Each language's `top` phrases of two or three words by how much they belong together.

    Texts count in lower case (A to Z), and phrases do not cross .,;:!? or line
    ends. A phrase of count a is cut into two parts with counts l and r, at the
    place where a * a / (l * r), in whole millionths, is lowest; that is its
    score. Phrases that mostly occur inside a longer one stay out. Returns lang,
    rank, phrase, a, l, r, n (all words of the language) and score. A null
    language is `und`, a null text is empty; repeated rows all count. Other
    columns of `docs` do not matter. Without texts there are no rows.
    """
    checkpoint_dir(docs.sparkSession)
    counts = count_phrases(docs).checkpoint()
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice("w", F.lit(1), k), " ").alias("first"),
        F.array_join(F.slice("w", k + 1, F.col("words") - k), " ").alias("rest")))
    parts = found.select("lang", "phrase", "words", "a", F.explode(cuts).alias("cut")).select("lang", "phrase", "words", "a", "cut.*")
    for name, part in (("l", "first"), ("r", "rest")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    a, left, right = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r"))
    parts = parts.select("*", (a * a * 1_000_000).alias("square"), (left * right).alias("product")).withColumn("score", F.expr("square div product"))
    lowest = parts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = (found.where("words = 3").select("lang", "a", F.explode(F.array(*(F.array_join(F.slice("w", k, 2), " ") for k in (1, 2)))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (lowest.join(inside, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < INSIDE_PERCENT * F.col("a"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    n = counts.where("words = 0").select("lang", "n")
    return ranked.join(n, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))
