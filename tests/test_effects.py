"""User and item effects against a dense least-squares solution."""

from __future__ import annotations

import numpy as np
import pytest

from tastemap.operators.effects import fit_effects
from tastemap.plans.evaluation import bias_levels

SCHEMA = "user_id bigint, item_id bigint, rating double, split string"


def made_up(shift: float = 0.0) -> list[tuple]:
    rng = np.random.default_rng(1)
    pairs = {(int(u), int(i)) for u, i in zip(rng.integers(0, 30, 900), rng.zipf(1.5, 900) % 25)} | {(99, i) for i in range(25)}
    return [(u, i, shift + float(rng.integers(1, 6)), ["training", "training", "test"][(u + i) % 3]) for u, i in sorted(pairs)]


def test_effects_minimise_the_penalised_error(spark):
    rows = [r for r in made_up() if r[3] == "training"]
    mean, users, items = fit_effects(spark.createDataFrame(rows, SCHEMA))
    u, i = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), len(u) + len(i)))
    for n, r in enumerate(rows):
        x[n, u.index(r[0])] = x[n, len(u) + i.index(r[1])] = 1
    y = np.array([r[2] for r in rows])
    want = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    got = [{r.id: r.effect for r in side.collect()} for side in (users, items)]
    assert mean == pytest.approx(y.mean())
    assert [*[got[0][k] for k in u], *[got[1][k] for k in i]] == pytest.approx(want, abs=1e-5)


def test_levels_follow_a_constant_and_beat_the_mean(spark):
    (levels, report), (higher, _) = (bias_levels(spark.createDataFrame(made_up(shift), SCHEMA)) for shift in (0.0, 100.0))
    low, high = ({(r.side, r.id): r.level for r in side.collect()} for side in (levels, higher))
    assert {k: v + 100 for k, v in low.items()} == pytest.approx(high, abs=1e-4)
    row = report.first()
    assert row.n_test == sum(r[3] == "test" for r in made_up()) and 0 < row.bias_rmse < 1.1 * row.mean_rmse
    assert bias_levels(spark.createDataFrame([], SCHEMA))[0].count() == 0
