"""Benchmark passages inside documents, found in spite of small changes.

An item of n characters may occur with up to ERRORS * n edits. Cut into one
piece more than that, at least one piece must occur unchanged. All pieces are
searched at once; around each hit, Myers' bit-parallel distance decides.
Letter case and the width of white space do not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERRORS = 0.05
# Items shorter than this count only between word boundaries.
SHORT = 20
# Characters of items searched in one pass over the documents.
PASS_CHARS = 8_000_000


def normalize(text: str) -> str:
    return " ".join(text.lower().split())


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of the pattern from any substring of the text, and that substring's end."""
    m = len(pattern)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best, end = m, 0
    for j, c in enumerate(text, 1):
        eq = where.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        plus = down | ~(diagonal | up) & full
        minus = up & diagonal
        if plus & top:
            distance += 1
        elif minus & top:
            distance -= 1
        plus, minus = plus << 1 & full, minus << 1 & full
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        if distance < best:
            best, end = distance, j
    return best, end


class _Search:
    """All items of one pass: their pieces in an automaton."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self.budget = [int(len(text) * ERRORS) for _, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(items):
            parts = self.budget[k] + 1
            cuts = [len(text) * i // parts for i in range(parts + 1)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                places.setdefault(text[a:b], []).append((k, a))
        self.pieces = ahocorasick.Automaton()
        for piece, at in places.items():
            self.pieces.add_word(piece, (len(piece), at))
        self.pieces.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item_id, distance, end) of the best occurrence of each item in a normalized text."""
        starts: dict[int, set[int]] = {}
        for last, (length, at) in self.pieces.iter(text):
            for k, offset in at:
                starts.setdefault(k, set()).add(last + 1 - length - offset)
        for k, found in starts.items():
            item, pattern = self.items[k]
            budget, best = self.budget[k], None
            covered = -1
            for start in sorted(found):
                if start <= covered:  # the last window holds this one's occurrence too
                    continue
                covered = start + budget
                low = max(start - budget, 0)
                distance, end = best_match(pattern, text[low:start + len(pattern) + 2 * budget])
                end += low
                if distance <= budget and (len(pattern) >= SHORT or _alone(text, end - len(pattern), end)):
                    best = min(best or (distance, end), (distance, end))
            if best:
                yield item, *best


def _alone(text: str, start: int, end: int) -> bool:
    return not (start > 0 and text[start - 1].isalnum()) and not (end < len(text) and text[end].isalnum())


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items, as many at a time as one pass takes."""
    now: list[tuple[int, str]] = []
    size = 0
    for item, text in (benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
                       .distinct().toLocalIterator()):
        if text := normalize(text):
            now.append((item, text))
            size += len(text)
        if size >= PASS_CHARS:
            yield now
            now, size = [], 0
    if now:
        yield now


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each document and benchmark item that occurs in it.

    Columns: `key`, item_id, distance (edits of the best occurrence) and
    match_end (its end in the lower-cased text with single spaces). An item may
    differ in one character in twenty. A null or empty text or item matches
    nothing; repeated rows of `docs` each come back. A benchmark too large for
    one pass is searched in several passes over the documents.
    """
    spark = docs.sparkSession
    schema = f"`{key}` long, item_id long, distance int, match_end int"
    texts = docs.where("text is not null").select(F.col(key).cast("long"), F.col("text").cast("string"))
    found = spark.createDataFrame([], schema)
    for items in _passes(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            pieces = _Search(shared.value)
            for batch in batches:
                rows = [(doc.as_py(), *hit) for doc, text in zip(batch.column(0), batch.column(1), strict=True)
                        for hit in pieces.matches(normalize(text.as_py()))]
                cols = list(zip(*rows, strict=True)) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(cols, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)],
                    names=[key, "item_id", "distance", "match_end"])

        found = found.union(texts.mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item occurs; rows without a doc_id stay if their text is clean."""
    row = docs.withColumn("_text", F.xxhash64("text"))
    bad = benchmark_matches(row.select("_text", "text"), benchmark, "_text").select("_text").distinct()
    return row.join(bad, "_text", "left_anti").select(*docs.columns)
