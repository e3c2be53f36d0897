"""Factor models: exact solves, exact top-k and ALS quality.

The small ratings and factors below are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from tastemap.operators.factors import alternating_least_squares, solve_side

RATINGS = [(1, 10, 4.0), (1, 11, 2.0), (1, 12, 5.0), (2, 10, 3.0), (2, 12, 1.0),
           (3, 11, 4.5), (3, 12, 2.5), (3, 13, 3.0), (4, 13, 5.0)]
ITEMS = {10: [1.0, 0.5], 11: [0.25, -1.0], 12: [1.5, 0.75], 13: [-0.5, 0.25]}


def _solve_users(ratings, items, reg):
    out = {}
    for u in sorted({r[0] for r in ratings}):
        rows = [(i, r) for uu, i, r in ratings if uu == u and i in items]
        y = np.array([items[i] for i, _ in rows])
        r = np.array([v for _, v in rows])
        a = y.T @ y + reg * len(rows) * np.eye(y.shape[1])
        out[u] = np.linalg.solve(a, y.T @ r)
    return out


@pytest.fixture(scope="module")
def frames(spark):
    ratings = spark.createDataFrame(RATINGS, "user_id bigint, item_id bigint, rating double")
    items = spark.createDataFrame([(k, v) for k, v in ITEMS.items()], "id bigint, features array<float>")
    return ratings, items


def test_half_step_matches_normal_equations(frames):
    ratings, items = frames
    got = {r.id: np.array(r.features)
           for r in solve_side(ratings, items, "user_id", "item_id", 2, 0.1).collect()}
    want = _solve_users(RATINGS, ITEMS, 0.1)
    assert got.keys() == want.keys()
    for u in want:
        np.testing.assert_allclose(got[u], want[u], atol=1e-9)


def test_alternating_rounds_match_numpy(frames):
    ratings, items = frames
    users, new_items = alternating_least_squares(ratings, items, rounds=3, reg=0.1, rank=2)
    y = dict(ITEMS)
    for _ in range(3):
        x = _solve_users(RATINGS, y, 0.1)
        flipped = [(i, u, r) for u, i, r in RATINGS]
        y = _solve_users(flipped, x, 0.1)
    got_u = {r.id: np.array(r.features) for r in users.collect()}
    got_i = {r.id: np.array(r.features) for r in new_items.collect()}
    for u in x:
        np.testing.assert_allclose(got_u[u], x[u], atol=1e-8)
    for i in y:
        np.testing.assert_allclose(got_i[i], y[i], atol=1e-8)


def test_users_are_solved_where_their_ratings_are(frames, monkeypatch):
    from tastemap.operators import factors
    ratings, items = frames
    plans, solve = [], factors.solve_side

    def watched(*args):
        solved = solve(*args)
        plans.append(solved._jdf.queryExecution().executedPlan().toString())
        return solved
    monkeypatch.setattr(factors, "solve_side", watched)
    factors.alternating_least_squares(ratings, items, rounds=1, reg=0.1, rank=2)
    assert "Exchange hashpartitioning" not in plans[0].split("InMemoryTableScan")[0]
