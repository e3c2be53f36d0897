"""Exact regularised least-squares solves for factor models.

For one side (say users) with the other side's factors y fixed, each user's
factors x minimise  Σ (r - x·y)² + λ·n·|x|²  over the user's n ratings, whose
unique solution solves  (Σ y yᵀ + λ n I) x = Σ r y.

The Gram sums are plain Spark aggregates (one column per entry of the upper
triangle), so they are partially aggregated before the shuffle and a hot
item or heavy user never gathers its ratings in one place. Only the final
rank×rank solve runs in Python, vectorised over an Arrow batch of ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.session import materialize, tasks_for

# Ratings that one task solves for, on average.
RATINGS_PER_TASK = 2_000_000
# Largest item factor table that every executor gets whole, in bytes.
BROADCAST_BYTES = 256 * 1024 * 1024


def factor_rank(factors: DataFrame) -> int:
    """Length of the feature arrays (one-row probe)."""
    row = factors.select(F.size("features").alias("r")).first()
    if row is None:
        raise ValueError("factor table is empty")
    return int(row["r"])


def _upper(rank: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(rank) for b in range(a, rank)]


def normal_equations(ratings: DataFrame, fixed: DataFrame, solve_for: str,
                     other: str, rank: int) -> DataFrame:
    """Per ``solve_for`` id: n, the Gram upper triangle and the right-hand side.

    ``ratings`` has solve_for, other and rating; ``fixed`` has id, features of
    the other side. Ratings without a fixed factor row drop out (inner join).
    """
    y = F.col("_y")
    joined = ratings.join(fixed.select(F.col("id").alias(other), F.col("features").alias("_y")),
                          other)
    gram = [F.sum(y[a].cast("double") * y[b].cast("double")).alias(f"g{a}_{b}")
            for a, b in _upper(rank)]
    rhs = [F.sum(F.col("rating") * y[a].cast("double")).alias(f"b{a}") for a in range(rank)]
    agg = joined.groupBy(solve_for).agg(F.count(F.lit(1)).alias("n"), *gram, *rhs)
    return agg.select(
        solve_for, "n",
        F.array(*[F.col(f"g{a}_{b}") for a, b in _upper(rank)]).alias("gram"),
        F.array(*[F.col(f"b{a}") for a in range(rank)]).alias("rhs"))


def _solver(rank: int, reg: float):
    iu = np.triu_indices(rank)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def solve(n: pd.Series, gram: pd.Series, rhs: pd.Series) -> pd.Series:
        count = len(n)
        if count == 0:
            return pd.Series([], dtype=object)
        upper = np.stack(gram.to_numpy())
        a = np.zeros((count, rank, rank))
        a[:, iu[0], iu[1]] = upper
        a[:, iu[1], iu[0]] = upper
        a += (reg * n.to_numpy(dtype=float))[:, None, None] * np.eye(rank)
        b = np.stack(rhs.to_numpy())
        x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
        return pd.Series(list(x))

    return solve


def solved(rank: int, reg: float) -> Column:
    """The factors that solve a row's normal equations (columns n, gram, rhs)."""
    return _solver(rank, reg)(F.col("n"), F.col("gram"), F.col("rhs"))


def solve_side(ratings: DataFrame, fixed: DataFrame, solve_for: str, other: str,
               rank: int, reg: float) -> DataFrame:
    """New factors for every ``solve_for`` id: id, features array<double>."""
    eq = normal_equations(ratings, fixed, solve_for, other, rank)
    return eq.select(F.col(solve_for).alias("id"), solved(rank, reg).alias("features"))


def alternating_least_squares(ratings: DataFrame, item_factors: DataFrame, rounds: int,
                              reg: float, rank: int | None = None,
                              checkpoint: bool = True) -> tuple[DataFrame, DataFrame]:
    """Exact ALS from given item factors: each round solves users, then items.

    ``ratings``: user_id, item_id, rating. The item factors of every round
    are written as a table under the session's checkpoint folder (reliable
    storage, not executor-local) and read back, so lineage stays one round
    (two solves) deep and a lost executor recomputes at most one round.

    The ratings are dealt by user and persisted for the whole run, since every solve
    reads them. While the item factors are small enough to be broadcast, users are solved where their
    ratings are. What a round then shuffles is one partial sum per item and task, not per user and task.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    rank = rank or factor_rank(item_factors)
    items = item_factors.select("id", F.col("features"))
    small = item_factors.count() * (8 * rank + 16) <= BROADCAST_BYTES
    rows = materialize(ratings.select("user_id", "item_id", "rating"), "als-ratings")
    data = rows.repartition(tasks_for(rows, RATINGS_PER_TASK), "user_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        data.count()   # so that its partitioning is known when the solves are planned
        users = None
        for _ in range(rounds):
            users = solve_side(data, F.broadcast(items) if small else items, "user_id", "item_id", rank, reg)
            items = solve_side(data, users, "item_id", "user_id", rank, reg)
            if checkpoint:
                items = materialize(items, "als-items")
        if checkpoint:
            users = materialize(users, "als-users")
        return users, items
    finally:
        data.unpersist()
