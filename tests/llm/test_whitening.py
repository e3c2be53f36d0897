"""Whitened embeddings against a dense eigendecomposition. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tastemap.llm import whitening


@pytest.mark.parametrize("size,kinds", [(1, 2), (3, 1), (12, 3), (40, 2)])
def test_updates_follow_the_scatter_matrix(size, kinds):
    """Also with equal eigenvalues, dimensions that never vary, and repeated vectors."""
    rng = np.random.default_rng(size)
    rows = rng.integers(-20, 20, (80, size)) * rng.integers(0, kinds, size)
    rows[40:60] = rows[40]
    seen = whitening.Spectrum.of_nothing(size)
    for row in rows:
        seen.absorb(1, row, np.zeros((0, size)))
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    assert np.abs(seen.vectors * seen.values @ seen.vectors.T - scatter).max() <= 1e-10 * max(1.0, np.abs(scatter).max())
    assert np.abs(seen.vectors.T @ seen.vectors - np.eye(size)).max() < 1e-12


def made_up(rows: int, size: int) -> np.ndarray:
    rng = np.random.default_rng(7)
    return (rng.normal(size=(rows, size)) @ rng.normal(size=(size, size)) * 0.2).astype(np.float32)


def test_report_equals_dense_eigendecomposition(spark):
    vectors = made_up(600, 40)
    vectors[100:300] = vectors[100]
    odd = [(9001, None), (9002, [None] * 40), (9003, [float("nan")] * 40), (9004, [float("inf")] + [0.0] * 39), (9005, [1.0]), (9006, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(7)
    got = whitening.whitening_report(table).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    values, components = values[::-1], components[:, ::-1]
    want = (x - sums / n) @ components[:, :32] / np.sqrt(values[:32])
    white = got.whitened.to_numpy().reshape(-1, 32)
    assert got.vec_id.tolist() == np.repeat(np.arange(n), 32).tolist() and got.component.tolist() == list(range(1, 33)) * n
    assert np.abs(np.abs(white) - np.abs(want)).max() < 1e-8
    assert np.abs(white.T @ white / n - np.eye(32)).max() < 1e-9 and got.identity_error.max() < 1e-9
    assert (got.deviation.to_numpy()[::32] == ((n * x - sums) ** 2).sum(axis=1)).all() and set(got.n) == {n}
    assert np.allclose(got.explained[:32], values[:32] / values.sum(), rtol=1e-9)


def test_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whitening.whitening_report(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitening_report(spark.createDataFrame([(1, [1.0, 2.0])], schema)).count() == 0  # nothing varies
    two = whitening.whitening_report(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in two) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
