"""Whitening of embedding vectors: uncorrelated components of variance one.

Sums and the covariance come from Spark, pre-aggregated in each task. What
remains is one small matrix of the size of a vector squared. Its eigenvectors
are first found in single precision, which is fast, and then corrected by a few
matrix products in extended precision (Ogita and Aishima's iteration). Where
eigenvalues lie too close together for a correction to tell them apart, their
part of the space is solved again as a small problem of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
REFINEMENTS = 20


@dataclass(frozen=True)
class Whitening:
    """`axes` holds a unit eigenvector of the covariance in each column, by falling variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def is_usable(vector: str) -> Column:
    """True for a vector with entries, none of them null, infinite or not a number."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(length, n, sums): a task's vectors of each length, counted and added up."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        column = batch.column(0)
        lengths = pc.list_value_length(column)
        for length in pc.unique(lengths).to_pylist():
            own = _matrix(column.filter(pc.equal(lengths, length)))
            n, total = found.get(length, (0, np.zeros(length)))
            found[length] = n + len(own), total + own.sum(axis=0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.int32()), pa.array([n for n, _ in found.values()], pa.int64()),
         pa.array([total.tolist() for _, total in found.values()], pa.list_(pa.float64()))], names=["length", "n", "sums"])


def _usual_length(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Number and sums of the vectors that have the most frequent length, the longer of two."""
    parts = vectors.select(column).mapInArrow(_sums, "length int, n long, sums array<double>")
    totals = parts.select("length", "n", F.posexplode("sums").alias("at", "part")).groupBy("length", "at").agg(
        F.sum("n").alias("n"), F.sum("part").alias("total"))
    usual = totals.where("at = 0").orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None:
        return 0, np.zeros(0)
    rows = totals.where(F.col("length") == usual["length"]).select("at", "total").collect()
    return usual["n"], np.array([r.total for r in sorted(rows)])


def _scatter(vectors: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """Sum over all vectors of the products of their entries, taken from `centre`."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if len(batch):
                own = _matrix(batch.column(0)) - centre
                total += own.T @ own
        yield rows(dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)), strict=True):
                total[at] = total[at] + part if at in total else part
        yield rows(total)

    def rows(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tolist() for t in total.values()], pa.list_(pa.float64()))],
                                          names=["at", "part"])

    kind = "at int, part array<double>"
    found = vectors.select(column).mapInArrow(multiply, kind).repartition("at").mapInArrow(add, kind).collect()
    return np.array([r.part for r in sorted(found)])


def refine_eigenvectors(matrix: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors of a symmetric matrix, from approximate eigenvectors.

    Each step measures how far the vectors are from being orthogonal and from
    making the matrix diagonal, and corrects both with matrix products alone;
    the error squares from step to step. It ends when the error no longer falls.
    """
    a, x = matrix.astype(np.longdouble), start.astype(np.longdouble)
    best = x
    error = np.inf
    for _ in range(REFINEMENTS):
        skew = np.eye(len(a)) - x.T @ x
        image = x.T @ (a @ x)
        values = np.diag(image) / (1 - np.diag(skew))
        size = np.linalg.norm((image - np.diag(values)).astype(float)) + np.abs(values).max() * np.linalg.norm(skew.astype(float))
        if size < error:
            best = x
        if not size < error / 2:
            break
        error = size
        width = 100 * size  # corrections beyond a hundredth would spoil each other
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= width
        x = x + x @ np.where(near, skew / 2, (image + values * skew) / np.where(near, 1, gap))
        x = _solve_clusters(a, x, values, width)
    x = best @ (3 * np.eye(len(a)) - best.T @ best) / 2
    values = np.diag(x.T @ (a @ x)) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    return values[order].astype(float), (x / np.sqrt((x * x).sum(axis=0))).astype(float)


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, width: float) -> np.ndarray:
    """`x` with the vectors of each run of close eigenvalues turned so that they part them."""
    order = np.argsort(values, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(values[order]) > width) + 1):
        if len(own) > 1:
            part = x[:, own]
            # taken from their mean, even tiny differences keep all their digits
            small = part.T @ (a @ part) - values[own].mean() * (part.T @ part)
            x[:, own] = part @ np.linalg.eigh(((small + small.T) / 2).astype(float))[1]
    return x


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """Mean, covariance (divisor n) and leading components of all usable vectors of the usual length.

    Whole-numbered vectors are summed without any rounding while the sums stay
    below 2**53. Components without variance are left out, so there may be fewer
    than asked for, and none if all vectors are equal or there are none.
    """
    vectors = vectors.where(is_usable(column))
    n, sums = _usual_length(vectors, column)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    centre = np.rint(sums / n)
    scatter = _scatter(vectors.where(F.size(column) == len(sums)), column, centre).astype(np.longdouble)
    off = (sums - n * centre).astype(np.longdouble) / n
    covariance = scatter / n - np.outer(off, off)
    total = float(np.trace(covariance))
    if not total > 0:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0))
    single = (covariance / total).astype(np.float32)
    values, axes = refine_eigenvectors(covariance / total, np.linalg.eigh(single)[1])
    kept = np.flatnonzero(values > len(sums) * np.finfo(float).eps)[:components]
    return Whitening(n, sums, axes[:, kept], values[kept] * total, values[kept])


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """`vectors` once for each component of `model`, with the component's value there.

    Adds component (from 1, by falling variance), whitened, explained (the
    component's share of the variance) and identity_error, the largest distance
    of an entry of the whitened values' covariance, measured over these rows,
    from the identity matrix. Columns with these names are replaced. Rows whose
    vector is null, empty, of another length than the model's, or has a null or
    non-finite entry are left out. Repeated rows all count and all come back.
    """
    mean, scaled = model.sums / max(model.n, 1), model.axes / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.list_(pa.float64()))
        return pa.array(list((_matrix(column) - mean) @ scaled), pa.list_(pa.float64()))

    new = ["component", "whitened", "explained", "identity_error"]
    kept = [F.col(c) for c in vectors.columns if c not in new]
    size = len(model.variances)
    fits = is_usable(column) & (F.size(column) == len(model.sums)) & F.lit(size > 0)
    values = vectors.where(fits).select(*kept, project(column).alias("whitened"))
    names = [f"w{k}" for k in range(size)]
    split = values.select(*(F.col("whitened")[k].alias(w) for k, w in enumerate(names)))
    apart = [F.abs(F.covar_pop(a, b) - float(i == j)) for i, a in enumerate(names) for j, b in enumerate(names[:i + 1])]
    error = split.agg(F.array_max(F.array(*apart)).alias("e")).first().e if size else None
    shares = F.array(*map(F.lit, model.explained.tolist())) if size else F.array().cast("array<double>")
    return (values.select(*kept, F.posexplode("whitened").alias("component", "whitened"))
            .withColumn("component", F.col("component") + 1)
            .withColumn("explained", F.element_at(shares, F.col("component")))
            .withColumn("identity_error", F.lit(error).cast("double")))
