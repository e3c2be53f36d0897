"""Whiten embeddings: project them on their principal components, each with variance one.

The components come from an eigendecomposition that grows with the data:

1. every task keeps the spectrum of the vectors it has seen. A block of vectors, taken
   about its own mean and reduced to as many rows as there are dimensions, enters by one rank-one
   update for each row and one for the distance between the means. An update solves the secular
   equation for the new eigenvalues; eigenvalues it doesn't touch are deflated;
2. spectra of tasks are merged by the same updates, in levels of a tree;
3. a Rayleigh-Ritz step measures the covariance of all vectors in the merged basis, turns
   the basis so that it is diagonal there, and repeats until it is.

Vectors are whole numbers (see ``as_steps``), so sums are exact and don't depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
EPSILON = np.finfo(float).eps
SPECTRUM = "n bigint, sums array<bigint>, eigenvalues array<double>, eigenvectors array<double>"
MERGE_TASKS = (128, 8, 1)
PRECISION = 1e-10  # how far the whitened covariance may be from the identity before the basis is turned again
MOST_TURNS = 5
LEAST_SHARE = 1e-13  # components below this share of the largest eigenvalue are rounding, not variance


def as_steps(vector: Column, steps: int = 64, base: int = 1_000_000) -> Column:
    """Entries as whole numbers: floor(steps * entry) + base. Null if the vector or an entry is null or not finite."""
    value = vector.cast("array<double>")
    usable = ~F.exists(value, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(usable, F.transform(value, lambda c: F.floor(c * steps) + base))


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(d) + z zᵀ, for rising distinct d and z without zeros.

    Each root lies between two of the d. It is found by bisection as a distance from the nearer
    one, which keeps small distances exact. The vectors use the z that has exactly these roots, so they are orthogonal.
    """
    n = len(d)
    gap = np.append(np.diff(d), z @ z)
    middle = d + gap / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        right = 1 + (z[:, None] ** 2 / (d[:, None] - middle)).sum(axis=0) < 0
        right[-1] = False
        origin = np.where(right, np.append(d[1:], d[-1]), d)
        away = d[:, None] - origin
        low, high = np.where(right, -gap / 2, 0.0), np.where(right, 0.0, gap / 2)
        high[-1] = gap[-1]
        for _ in range(64):
            at = (low + high) / 2
            below = 1 + (z[:, None] ** 2 / (away - at)).sum(axis=0) < 0
            low, high = np.where(below, at, low), np.where(below, high, at)
        distance = (low + high) / 2
        offset = distance - away  # root k minus d i
        others = d - d[:, None]
        np.fill_diagonal(others, 1.0)
        exact = np.copysign(np.sqrt(np.abs(np.prod(offset / others, axis=1))), z)
        vectors = exact[:, None] / -offset
    return origin + distance, vectors / np.sqrt((vectors ** 2).sum(axis=0))


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of A + row rowᵀ from that of A: rising eigenvalues, and eigenvectors as columns.

    Deflation: the vectors of equal eigenvalues are turned so that only one of them meets the row, and
    vectors that the row doesn't meet keep their eigenvalue.
    """
    z = row @ vectors
    size = float(np.sqrt(z @ z))
    noise = 8 * EPSILON * max(abs(values[-1]), size * size)
    if size * size <= noise:
        return values, vectors
    vectors = vectors.copy()
    edges = np.flatnonzero(np.append(np.diff(values) > noise, True)) + 1
    for begin, end in zip(np.append(0, edges[:-1]), edges):
        part = z[begin:end].copy()
        length = float(np.sqrt(part @ part))
        if end - begin > 1 and length > 0:
            mirror = part + np.append(np.zeros(end - begin - 1), np.copysign(length, part[-1]))
            group = vectors[:, begin:end]
            vectors[:, begin:end] = group - np.outer(group @ mirror, mirror * (2 / (mirror @ mirror)))
            z[begin:end] = 0.0
            z[end - 1] = -np.copysign(length, part[-1])
    met = np.abs(z) * size > noise
    values = values.copy()
    values[met], turn = secular_roots(values[met], z[met])
    vectors[:, met] = vectors[:, met] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Vectors seen so far: their number, sums, and the eigendecomposition of their scatter about the mean."""
    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of_nothing(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))

    def absorb(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors, given their sums and rows whose outer products add up to their scatter."""
        if self.n:
            apart = sums / n - self.sums / self.n
            rows = np.vstack([rows, apart * np.sqrt(self.n * n / (self.n + n))])
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([self.n]), pa.array([self.sums.tolist()]), pa.array([self.values.tolist()]),
             pa.array([self.vectors.ravel().tolist()])], ["n", "sums", "eigenvalues", "eigenvectors"])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _grow(size: int):
    """A spectrum of every task's vectors."""
    def run(batches):
        seen = Spectrum.of_nothing(size)
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            for at in range(0, len(rows), BLOCK_ROWS):
                block = rows[at:at + BLOCK_ROWS]
                sums = block.sum(axis=0)
                centred = block - sums / len(block)
                seen.absorb(len(block), sums, np.linalg.qr(centred, mode="r") if len(block) > size else centred)
        if seen.n:
            yield seen.batch()
    return run


def _merge(size: int):
    """One spectrum of all that a task gets."""
    def run(batches):
        seen = Spectrum.of_nothing(size)
        for batch in batches:
            for row in batch.to_pylist():
                values, vectors = np.array(row["eigenvalues"]), np.array(row["eigenvectors"]).reshape(size, size)
                if seen.n:
                    seen.absorb(row["n"], np.array(row["sums"]), (vectors * np.sqrt(np.maximum(values, 0.0))).T)
                else:
                    seen = Spectrum(row["n"], np.array(row["sums"]), values, vectors)
        if seen.n:
            yield seen.batch()
    return run


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of all vectors in the coordinates of a basis, centred before multiplying."""
    size, width = basis.shape
    upper = np.triu_indices(width)

    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            for at in range(0, len(rows), BLOCK_ROWS):
                turned = (rows[at:at + BLOCK_ROWS] - mean) @ basis
                total += turned.T @ turned
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "total"])

    cells = vectors.mapInArrow(run, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros((width, width))
    at = cells["cell"].to_numpy()
    out[upper[0][at], upper[1][at]] = cells["total"].to_numpy() / n
    return out + np.triu(out, 1).T


@dataclass
class Whitening:
    """A fitted transform: n vectors with their ``sums``, components as columns, and each one's variance.

    ``explained`` is each component's share of the whole variance. ``error`` is the largest entry by which the
    covariance of the whitened vectors was measured to differ from the identity.
    """
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    error: float


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening | None:
    """Fit the first ``components`` principal components to all vectors of an array<bigint> column.

    Null vectors don't count, nor do vectors of another length than most have. Repeated vectors count as often as
    they occur. Components without any variance are left out. None if there are no vectors.
    Only one spectrum and one covariance matrix reach the driver.
    """
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    size = most["size"]
    rows = vectors.where(F.size(column) == size).select(column)
    merged = rows.mapInArrow(_grow(size), SPECTRUM)
    for tasks in MERGE_TASKS:
        merged = merged.repartition(tasks).mapInArrow(_merge(size), SPECTRUM)
    grown = merged.first()
    n, sums = grown["n"], np.array(grown["sums"])
    basis = np.linalg.qr(np.array(grown["eigenvectors"]).reshape(size, size)[:, ::-1])[0]
    covariance, error = _covariance(rows, n, sums / n, basis), np.inf
    for _ in range(MOST_TURNS):
        values, turn = np.linalg.eigh(covariance)
        basis = np.linalg.qr(basis @ turn[:, ::-1])[0]
        covariance = _covariance(rows, n, sums / n, basis)
        variances = np.diag(covariance)
        kept = np.flatnonzero(variances > LEAST_SHARE * variances.max())[:components]
        spread = np.sqrt(variances[kept])
        error = float(np.abs(covariance[np.ix_(kept, kept)] / np.outer(spread, spread) - np.eye(len(kept))).max(initial=0.0))
        if error <= PRECISION:
            break
    return Whitening(n, sums, basis[:, kept], variances[kept], variances[kept] / max(variances.sum(), EPSILON), error)


def whitened(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Columns of the vectors that the model fits, with ``_whitened`` and ``_deviation`` added.

    ``_whitened`` has one entry per component. ``_deviation`` is the exact squared distance from the mean, times n².
    """
    size = len(model.sums)
    names = [f"c{i}" for i in range(len(vectors.columns))]
    at = vectors.columns.index(column)
    scaled, mean = model.components / np.sqrt(model.variances), model.sums / model.n

    def run(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(begin, BLOCK_ROWS)
                rows = _matrix(part.column(at), size)
                apart = model.n * rows - model.sums
                if np.abs(apart).max(initial=0) ** 2.0 * size >= 2.0 ** 63:
                    raise OverflowError("the vectors are too many, or too far apart, for an exact deviation in 64 bits")
                white = (rows - mean) @ scaled
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array((apart * apart).sum(axis=1))],
                                                 [*names, "_whitened", "_deviation"])

    fitting = vectors.where(F.size(column) == size).toDF(*names)
    outer = ", ".join(f"{name} {f.dataType.simpleString()}" for name, f in zip(names, vectors.schema))
    return fitting.mapInArrow(run, f"{outer}, _whitened array<double>, _deviation bigint").toDF(
        *vectors.columns, "_whitened", "_deviation")


def whitening_report(embeddings: DataFrame) -> DataFrame:
    """Every usable vector's first 32 whitened coordinates, one row each, with its deviation and the fit's figures."""
    steps = embeddings.select("vec_id", as_steps(F.col("embedding")).alias("steps")).where("steps is not null")
    model = fit_whitening(steps, "steps")
    if model is None:
        return steps.sparkSession.createDataFrame(
            [], f"vec_id {steps.schema['vec_id'].dataType.simpleString()}, component int, n bigint, deviation bigint, "
                "whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    rows = whitened(steps, "steps", model).select("vec_id", "_deviation", F.posexplode("_whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                       F.col("_deviation").alias("deviation"), "whitened",
                       F.get(explained, F.col("at")).alias("explained"), F.lit(model.error).alias("identity_error"))
