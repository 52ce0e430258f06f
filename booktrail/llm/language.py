"""Language identification with Bloom filters of character n-grams, one bit a language.

All languages' filters lie bit by bit in one table: entry i holds bit i of every
filter, in as many 64-bit words as the languages need. Looking an n-gram up in a few entries and taking the AND of what they
hold gives the set of languages that have it. A text's language is the one that
has most of its n-grams, after taking off what the filter's false positives add.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from booktrail.llm.arrays import mix

# The filters learn from this many different labelled texts of a language at most.
LEARNED_TEXTS = 3_000
# ... and hold so many of its most frequent n-grams.
LEARNED_NGRAMS = 8_000
NGRAM = 4
SLOTS = 1 << 18
PROBES = 3
WORD_BITS = 64
UNKNOWN = "und"
_CHUNK = 1 << 19
_SPACE = 32
_FOLD: list[np.ndarray] = []


def _fold() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    if not _FOLD:
        table = np.full(0x110000, _SPACE, dtype=np.uint32)
        for i in range(0x110000):
            c = chr(i)
            if c.isalpha():
                low = c.lower()
                table[i] = ord(low) if len(low) == 1 else i
        _FOLD.append(table)
    return _FOLD[0]


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' n-grams, the text each belongs to, and which texts have a letter.

    Texts count in lower case with a space for every run of other characters.
    """
    points = np.frombuffer("\0".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.array([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)[:len(points)]
    letters = _fold()[points]
    blank = letters == _SPACE
    lettered = np.bincount(owner[~blank], minlength=len(texts)) > 0
    start = np.append(True, owner[1:] != owner[:-1])[:len(points)]
    # one space before each word and one at each text's end
    keep = ~blank | ~np.append(True, blank[:-1])[:len(points)] | start
    letters, owner = letters[keep].astype(np.uint64), owner[keep]
    n = len(letters) - NGRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), lettered
    packed = np.zeros(n, dtype=np.uint64)
    for k in range(NGRAM):
        packed = packed * np.uint64(0x1F35_2EC1) + letters[k:k + n]
    within = owner[:n] == owner[NGRAM - 1:]
    return mix(packed)[within], owner[:n][within], lettered


def chunks(column: pa.Array) -> Iterator[list[str]]:
    """Texts (a null is empty) in lists of bounded length; a text is never cut."""
    now: list[str] = []
    size = 0
    for text in column:
        now.append(text.as_py() or "")
        size += len(now[-1])
        if size >= _CHUNK:
            yield now
            now, size = [], 0
    if now:
        yield now


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = np.array(batch.column(0).to_pylist(), dtype=object)
        at = 0
        for texts in chunks(batch.column(1)):
            grams, owner, _ = ngrams(texts)
            own = lang[at:at + len(texts)][owner]
            at += len(texts)
            for k in sorted(set(own)):
                values, counts = np.unique(grams[own == k], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([k] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts)],
                                                 names=["lang", "ngram", "n"])


@dataclass
class LanguageFilters:
    """languages[i] owns bit i % 64 of word i // 64 in each entry of `table`; `chance` is its rate of false positives."""

    languages: list[str]
    table: np.ndarray
    chance: np.ndarray

    @staticmethod
    def build(known: dict[str, np.ndarray]) -> LanguageFilters:
        names = sorted(known)
        table = np.zeros((-(-len(names) // WORD_BITS), SLOTS), dtype=np.uint64)
        filled = np.zeros(len(names))
        for i, name in enumerate(names):
            word, bit = table[i // WORD_BITS], np.uint64(1 << i % WORD_BITS)
            for slots in _slots(known[name]):
                word[slots] |= bit
            filled[i] = np.count_nonzero(word & bit) / SLOTS
        return LanguageFilters(names, table, filled ** PROBES)

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language, the share of n-grams that the language has; and which texts have a letter."""
        grams, owner, lettered = ngrams(texts)
        total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        out = np.zeros((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            if i % WORD_BITS == 0:
                found = np.full(len(grams), 2**64 - 1, dtype=np.uint64)
                for slots in _slots(grams):
                    found &= self.table[i // WORD_BITS][slots]
            own = np.bincount(owner[(found >> np.uint64(i % WORD_BITS) & np.uint64(1)).astype(bool)], minlength=len(texts)) / total
            out[:, i] = np.clip((own - self.chance[i]) / (1 - self.chance[i]), 0, 1)
        return out, lettered


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(PROBES):
        yield (grams >> np.uint64(18 * k) & np.uint64(SLOTS - 1)).astype(np.int64)


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Filters from rows of (lang, text).

    Each language is learned from its different texts, all of them or an even
    choice. What the driver receives is bounded by LEARNED_NGRAMS a language.
    """
    labelled = (labelled.where("lang is not null and text is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
                .withColumn("hash", F.xxhash64("text", F.lit(7))))
    sizes = labelled.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    # an even choice by content, a little under the bound
    share = F.when(F.col("n") > LEARNED_TEXTS, 0.95 * LEARNED_TEXTS / F.col("n")).otherwise(1.0)
    chosen = (labelled.join(F.broadcast(sizes), "lang").where(F.pmod("hash", F.lit(2**53)) < share * 2**53)
              .dropDuplicates(["lang", "hash"]).select("lang", "text"))
    counts = chosen.mapInArrow(_count_ngrams, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top = counts.withColumn("place", place).where(F.col("place") <= LEARNED_NGRAMS).select("lang", "ngram").toPandas()
    known = {lang: own.to_numpy(dtype=np.int64).view(np.uint64) for lang, own in top.groupby("lang")["ngram"]}
    return LanguageFilters.build(known)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """`docs` with lang_pred and score, from the text alone.

    A text without a letter, or null, is `und` with a score of 0; so is every
    text if no language was learned. The score is the share of the text's
    n-grams that the language has. Columns of `docs` with these names are
    replaced. `docs` must not have a column named `text` of another meaning.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    kept = docs.drop("lang_pred", "score")

    columns = kept.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            pred, score = [], []
            for texts in chunks(batch.column("text")):
                scores, lettered = shared.value.scores(texts)
                scores = np.append(scores, np.zeros((len(texts), 1)), axis=1)
                best = np.where(lettered, scores[:, :max(len(names) - 1, 1)].argmax(axis=1), len(names) - 1)
                pred += names[best].tolist()
                score += np.where(lettered, scores[np.arange(len(texts)), best], 0.0).tolist()
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(pred, pa.string()), pa.array(score, pa.float64())],
                                             names=[*columns, "lang_pred", "score"])

    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(predict, schema)
