"""Quality rules: fixed counts, and how far a text is from its language's usual make-up.

A text has two histograms: its characters by class, and its words by the common
words of a language (all others together). Each is compared with the language's
own by Jensen-Shannon distance (base 2, from 0 for equal to 1 for disjoint).
The references are counted over all documents with a stated language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booktrail.llm.arrays import BYTE_VALUES, Block, Hasher, blocks

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WIDTH = 5
# Histograms of fewer words say too little to reject a text by.
JUDGED_WORDS = 40
COMMON_WORDS = 60
MAX_CLASS_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.50

SYMBOLS = b"#*$%&|<>"
_CLASS = np.full(256, 8, dtype=np.int64)  # 8: any other character below 128
for _k, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                               b" \t", b"\n\r\x0b\x0c", b".,;:'\"()-", b"!?", SYMBOLS)):
    _CLASS[list(_members)] = _k
_CLASS[0x80:0xC0] = 10  # inner bytes of a character, not counted
_CLASS[0xC0:] = 9
CLASSES = 10


def word_hashes(block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Hasher(BYTE_VALUES[block.data])(starts, ends)


def _class_counts(block: Block) -> np.ndarray:
    text = np.repeat(np.arange(len(block)), np.diff(block.at))
    return np.bincount(text * 11 + _CLASS[block.data], minlength=11 * len(block)).reshape(-1, 11)[:, :CLASSES]


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's counts, summed over its texts."""
    for batch in batches:
        names, lang = np.unique(np.array(batch.column(1).to_pylist(), dtype=object).astype(str), return_inverse=True)
        classes = np.zeros((len(names), CLASSES), dtype=np.int64)
        words: list[Counter] = [Counter() for _ in names]
        for block in blocks(batch.column(0)):
            own = lang[block.first:block.first + len(block)]
            np.add.at(classes, own, _class_counts(block))
            starts, ends, at = block.words()
            hashes, word_lang = word_hashes(block, starts, ends).view(np.int64), np.repeat(own, np.diff(at))
            for k in np.unique(own):
                keys, counts = np.unique(hashes[word_lang == k], return_counts=True)
                words[k].update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
        for k, name in enumerate(names):
            for kind, counts in (("class", dict(enumerate(classes[k].tolist()))), ("word", words[k])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(name)] * len(counts), pa.string()), pa.array([kind] * len(counts), pa.string()),
                     pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], names=["lang", "kind", "key", "n"])


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language: class shares, its common words as sorted hashes, and their shares.

    The last share is that of all other words. The result has COMMON_WORDS
    words a language, however large the corpus is.
    """
    counts = (docs.where("lang is not null and text is not null")
              .select(F.col("text").cast("string"), F.col("lang").cast("string"))
              .mapInArrow(_language_counts, "lang string, kind string, key long, n long")
              .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "key"))
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    common = (counts.withColumn("place", place)
              .where(F.col("place") <= COMMON_WORDS).join(totals, ["lang", "kind"]))
    out: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    found: dict[str, dict[str, list]] = {}
    for r in common.collect():
        found.setdefault(r.lang, {"class": [], "word": []})[r.kind].append((r.key, r.n / r.total))
    for lang, kinds in found.items():
        classes = np.zeros(CLASSES)
        for k, share in kinds["class"]:
            classes[k] = share
        words = sorted(kinds["word"])
        shares = np.array([s for _, s in words])
        out[lang] = classes, np.array([w for w, _ in words], dtype=np.int64), np.append(shares, 1 - shares.sum())
    return out


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance of each row of p from q; rows and q sum to 1."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _repeated_words(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text, the words in five-word windows found twice or more in it."""
    out = np.zeros(len(at) - 1, dtype=np.int64)
    run = Hasher(words, 0xD1B54A32D192ED03)
    first = np.arange(max(len(words) - REPEAT_WIDTH + 1, 0))
    windows = run(first, first + REPEAT_WIDTH)
    for i in np.flatnonzero(np.diff(at) > REPEAT_WIDTH):
        own = windows[at[i]:at[i + 1] - REPEAT_WIDTH + 1]
        order = np.sort(own)
        again = order[1:][order[1:] == order[:-1]]
        if len(again):
            hit = np.flatnonzero(np.isin(own, again))
            edge = np.zeros(at[i + 1] - at[i] + 1, dtype=np.int64)
            np.add.at(edge, hit, 1)
            np.add.at(edge, hit + REPEAT_WIDTH, -1)
            out[i] = np.count_nonzero(np.cumsum(edge) > 0)
    return out


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _judge(batches: Iterator[pa.RecordBatch], references: dict) -> Iterator[pa.RecordBatch]:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for batch in batches:
        found: dict[str, list] = {k: [] for k in (*names, "class_distance", "word_distance")}
        for block in blocks(batch.column(1)):
            starts, ends, at = block.words()
            n_words = np.diff(at)
            hashes = word_hashes(block, starts, ends)
            points = block.code_point_counts()
            chars = np.concatenate([[0], np.cumsum(points[ends] - points[starts])])
            classes = _class_counts(block)
            raw = block.data.tobytes()
            found["n_words"].append(n_words)
            found["word_chars"].append(chars[at[1:]] - chars[at[:-1]])
            found["n_symbols"].append(classes[:, 7])
            found["n_dup_lines"].append([_repeated_lines(raw[a:b]) for a, b in zip(block.at[:-1], block.at[1:], strict=True)])
            found["n_repeat_words"].append(_repeated_words(hashes, at))
            best = np.full((3, len(block)), np.inf)
            words = hashes.view(np.int64)
            text = np.repeat(np.arange(len(block)), n_words)
            shares = classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)
            for class_ref, keys, word_ref in references.values():
                place = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
                place = np.where(keys[place] == words, place, len(keys)) if len(keys) else np.zeros(len(words), np.int64)
                width = len(keys) + 1
                counts = np.bincount(text * width + place, minlength=width * len(block)).reshape(-1, width)
                by_word = jensen_shannon(counts / np.maximum(n_words, 1)[:, None], word_ref)
                by_class = jensen_shannon(shares, class_ref)
                nearer = by_word + by_class < best[0]
                best[:, nearer] = np.stack([by_word + by_class, by_class, by_word])[:, nearer]
            found["class_distance"].append(best[1])
            found["word_distance"].append(best[2])
        if not found["n_words"]:
            continue
        cols = {k: np.concatenate(v) for k, v in found.items()}
        failed = (cols["n_words"] < MIN_WORDS) | (100 * cols["n_repeat_words"] > MAX_REPEAT_PERCENT * cols["n_words"])
        judged = (cols["n_words"] >= JUDGED_WORDS) & np.isfinite(cols["class_distance"])
        far = judged & ((cols["class_distance"] > MAX_CLASS_DISTANCE) | (cols["word_distance"] > MAX_WORD_DISTANCE))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(cols[k].astype(np.int64)) for k in names), pa.array(failed), pa.array(~failed & ~far),
             *(pa.array(np.where(np.isfinite(cols[k]), cols[k], 0.0)) for k in ("class_distance", "word_distance"))],
            names=["doc_id", *names, "base_failed", "kept", "class_distance", "word_distance"])


def judge_quality(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts, distances and verdict for each row of `docs`.

    A word is a run of characters other than space, tab and line breaks.
    Columns: `key`, n_words, word_chars (code points in words), n_symbols (of
    #*$%&|<>), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in five-word windows that the text has twice or more),
    base_failed (under 10 words, or over 20 % of them repeated), kept,
    class_distance and word_distance (from the nearest language). A text is kept
    if it passes the counts and, from 40 words on, lies near some language. A
    null text counts as empty. Without any document of a stated language, only
    the counts decide.
    """
    references = language_references(docs)
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _judge(batches, references),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, class_distance double, word_distance double").withColumnRenamed("doc_id", key)
