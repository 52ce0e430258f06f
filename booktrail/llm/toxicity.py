"""Toxicity of a text, judged by the labelled examples that are most like it.

Texts are compared by the cosine of their TF-IDF vectors over the word stems
that are more frequent in toxic examples than in others. The examples lie in an inverted index of
blocks that knows each stem's highest weight in every block. A search looks into
the blocks of the highest possible cosine first and ends when no other block can
hold a nearer example, so it finds exactly the nearest ones. Their votes, weighted
by cosine, become a probability by what the same votes say about the examples.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

# The index holds this many different labelled texts at most, an even choice by content.
EXAMPLES = 16_384
# Stems that make up the vectors, those that tell most, and in how many examples one must occur.
STEMS = 1_000
MIN_EXAMPLES = 5
# Least chi-squared value of a stem; chance alone exceeds it once in a thousand times.
TELLING = 10.83
# Weight of each word with another stem. All of these are one term, which tells how much else a text says.
OTHER_WORD = 0.05
NEAREST = 20
EVIDENCE = 3
BLOCK = 64
# Blocks that a search looks into at first; it doubles them from step to step.
AT_ONCE = 16
# A word counts by its first five letters, whatever its ending.
_STEM = re.compile(r"([^\W\d_]{1,5})[^\W\d_]*")


def stem_counts(text: str | None) -> Counter:
    return Counter(_STEM.findall((text or "").lower()))


@dataclass
class ExampleIndex:
    """Labelled examples by stem and block.

    The postings of stem t in block b are at[t * blocks + b] to at[t * blocks + b + 1].
    """

    stems: dict[str, int]
    idf: np.ndarray
    ids: list[int | None] = field(init=False)
    toxic: np.ndarray = field(init=False)
    at: np.ndarray = field(init=False)
    example: np.ndarray = field(init=False)
    weight: np.ndarray = field(init=False)
    highest: np.ndarray = field(init=False)
    # steps of the share of toxic votes with their probabilities, and that of a text without known stems
    shares: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    chances: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    blank: float = 0.0

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """The stems of a text and their weights, of length one together; empty if the index knows none of them."""
        known = sorted((self.stems[s], n) for s, n in counts.items() if s in self.stems)
        if not known:
            return np.zeros(0, np.int64), np.zeros(0)
        rest = sum(counts.values()) - sum(n for _, n in known)
        stems = np.array([t for t, _ in known] + [len(self.stems)], np.int64)
        weights = np.array([n * self.idf[t] for t, n in known] + [rest * OTHER_WORD])
        return stems, weights / np.linalg.norm(weights)

    def fill(self, vectors: list[tuple[np.ndarray, np.ndarray]], ids: list[int | None], toxic: list[int]) -> None:
        self.ids, self.toxic = ids, np.array(toxic, np.int64)
        blocks = -(-len(vectors) // BLOCK)
        example = np.repeat(np.arange(len(vectors)), [len(s) for s, _ in vectors])
        stem, weight = (np.concatenate([v[k] for v in vectors] or [np.zeros(0)]) for k in (0, 1))
        cell = stem.astype(np.int64) * blocks + example // BLOCK
        order = np.lexsort((example, cell))
        self.example, self.weight = example[order], weight[order]
        self.at = np.searchsorted(cell[order], np.arange((len(self.stems) + 1) * blocks + 1))
        highest = np.zeros((len(self.stems) + 1) * blocks)
        np.maximum.at(highest, cell, weight)
        self.highest = highest.reshape(len(self.stems) + 1, blocks)

    def nearest(self, stems: np.ndarray, weights: np.ndarray, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The NEAREST examples with a common stem and their cosines, nearest first; all that tie with the last count."""
        blocks = self.highest.shape[1]
        limit = weights @ self.highest[stems]
        order = np.argsort(-limit, kind="stable")
        order = order[:np.count_nonzero(limit > 0)]
        found, cosines, least, done, step = np.zeros(0, np.int64), np.zeros(0), 0.0, 0, AT_ONCE
        while done < len(order) and limit[order[done]] >= least - 1e-9:
            chosen = order[done:done + step]
            cells = (stems[:, None] * blocks + chosen[limit[chosen] >= least - 1e-9]).reshape(-1)
            start, n = self.at[cells], self.at[cells + 1] - self.at[cells]
            ends = np.cumsum(n)
            place = np.arange(ends[-1]) + np.repeat(start - ends + n, n)
            total = np.bincount(self.example[place], self.weight[place] * np.repeat(np.repeat(weights, len(cells) // len(stems)), n))
            if leave_out >= 0:
                total[leave_out:leave_out + 1] = 0
            some = np.flatnonzero(total > max(least - 1e-12, 0))
            found, cosines = np.append(found, some), np.append(cosines, total[some])
            if len(found) > NEAREST:
                least = np.partition(cosines, -NEAREST)[-NEAREST]
                kept = cosines >= least - 1e-12
                found, cosines = found[kept], cosines[kept]
            done += step
            step *= 2
        order = np.lexsort((found, -cosines))
        return found[order], cosines[order]

    def share(self, found: np.ndarray, cosines: np.ndarray) -> float | None:
        """The toxic part of the votes, or None if there are none."""
        return float((cosines * self.toxic[found]).sum() / cosines.sum()) if len(found) else None

    def calibrate(self, shares: list[float | None], toxic: list[int]) -> None:
        """Fit a rising step function from the share of votes to how often such examples are toxic."""
        voted = sorted((s, y) for s, y in zip(shares, toxic, strict=True) if s is not None)
        silent = [y for s, y in zip(shares, toxic, strict=True) if s is None]
        rate = (sum(toxic) + 0.5) / (len(toxic) + 1)
        self.blank = (sum(silent) + rate) / (len(silent) + 1)
        steps: list[list[float]] = []
        for part in np.array_split(np.array(voted, float).reshape(-1, 2), min(max(len(voted) // NEAREST, 1), 50)):
            if len(part):
                steps.append([part[:, 0].sum(), part[:, 1].sum(), len(part)])
            while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
                last = steps.pop()
                steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
        if steps:
            self.shares = np.array([s / n for s, _, n in steps])
            self.chances = np.array([(y + rate) / (n + 1) for _, y, n in steps])

    def score(self, share: float | None) -> float:
        return self.blank if share is None else float(np.interp(share, self.shares, self.chances))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """An index from documents (doc_id, text) and labels (doc_id, toxic) with toxic 0 or 1; others are left out.

    A text that occurs more than once is one example, that of its smallest doc_id.
    Only ids and hashes are joined with the labels; texts are read for the
    chosen examples, whose number is bounded.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("toxic"))
    chosen = (docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("hash")).join(known, "doc_id")
              .groupBy("hash").agg(F.min(F.struct("doc_id", "toxic")).alias("one")).orderBy("hash").limit(EXAMPLES).select("hash", "one.*"))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text")).join(F.broadcast(chosen), "doc_id").where(F.xxhash64("text") == F.col("hash"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [stem_counts(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), batch.column("doc_id"), batch.column("toxic"), pa.array([list(c) for c in counts], pa.list_(pa.string())),
                 pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))], names=["hash", "doc_id", "toxic", "stems", "counts"])

    examples = (texts.select("hash", "doc_id", "toxic", "text").mapInArrow(count, "hash long, doc_id long, toxic int, stems array<string>, counts array<int>")
                .dropDuplicates(["hash"]).persist())
    total = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    usual = F.col("n") * (total.toxic + 0.5) / (total.n + 1)
    telling = F.pow(F.col("toxic") - usual, 2) / usual
    stems = (examples.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
             .where((F.col("n") >= MIN_EXAMPLES) & (F.col("toxic") > usual) & (telling >= TELLING))
             .orderBy(telling.desc(), "stem").limit(STEMS).select("stem", "n").collect())
    place = {r.stem: k for k, r in enumerate(stems)}
    index = ExampleIndex(place, np.log((total.n + 1) / np.array([r.n for r in stems], float)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [index.vector(dict(zip(*row, strict=True))) for row in zip(batch.column("stems").to_pylist(), batch.column("counts").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("hash", "doc_id", "toxic")), pa.array([s.tolist() for s, _ in vectors], pa.list_(pa.int64())),
                 pa.array([w.tolist() for _, w in vectors], pa.list_(pa.float64()))], names=["hash", "doc_id", "toxic", "stems", "weights"])

    rows = examples.mapInArrow(weigh, "hash long, doc_id long, toxic int, stems array<long>, weights array<double>").collect()
    examples.unpersist()
    # examples with the same heaviest stems share blocks, so that few blocks have a high limit for a text
    rows.sort(key=lambda r: ([r.stems[k] for k in np.argsort([-w for w in r.weights], kind="stable")], r["hash"]))
    vectors = [(np.array(r.stems, np.int64), np.array(r.weights)) for r in rows]
    index.fill(vectors, [r.doc_id for r in rows], [r.toxic for r in rows])
    shared = spark.sparkContext.broadcast((index, vectors))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = shared.value
        for batch in batches:
            at = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([known.share(*known.nearest(*own[k], leave_out=k)) for k in at], pa.float64())],
                                             names=["id", "share"])

    votes = spark.range(len(rows)).mapInArrow(vote, "id long, share double").collect()
    index.calibrate([r.share for r in votes], [int(index.toxic[r.id]) for r in votes])
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """`docs` with score, the probability that the text is toxic, predicted and evidence.

    predicted is 1 for a score of at least 0.5. evidence lists the EVIDENCE
    nearest examples with doc_id, cosine and label. A text without any stem of
    the index, such as a null or empty one, has no evidence and gets the rate of
    toxic ones among such examples; so does every text if nothing was learned.
    Columns of `docs` with these names are replaced; every row comes back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kept = docs.drop("score", "predicted", "evidence")
    columns = kept.columns
    near = StructType([StructField("doc_id", LongType()), StructField("cosine", DoubleType()), StructField("toxic", IntegerType())])
    arrow = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores, evidence = [], []
            for text in batch.column("text"):
                found, cosines = known.nearest(*known.vector(stem_counts(text.as_py())))
                scores.append(known.score(known.share(found, cosines)))
                evidence.append([{"doc_id": known.ids[i], "cosine": float(c), "toxic": int(known.toxic[i])}
                                 for i, c in zip(found[:EVIDENCE], cosines[:EVIDENCE], strict=True)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                 pa.array(evidence, arrow)], names=[*columns, "score", "predicted", "evidence"])

    schema = StructType([*kept.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType()),
                         StructField("evidence", ArrayType(near))])
    return kept.mapInArrow(judge, schema)
