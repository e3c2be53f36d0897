"""Separate generous users from good items: one additive effect for each user and each item.

A rating is explained as mean + user effect + item effect. The effects minimise the squared error plus a penalty on
their squares, which has one solution. Users' effects are solved exactly given the items', then the other
way round. Moving a constant from one side to the other changes no prediction and is what such
rounds are slow at, so each round also takes the best such step, which has a closed form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import materialize

USER, ITEM = "user_id", "item_id"


def _solve(residuals: DataFrame, others: DataFrame, side: str, other: str, penalty: float) -> DataFrame:
    """Each ``side`` id's best effect given the ``other`` side's: id, n, effect."""
    return (residuals.join(others.select(F.col("id").alias(other), F.col("effect").alias("_other")), other)
            .groupBy(F.col(side).alias("id")).agg(F.count("*").alias("n"), F.sum(F.col("residual") - F.col("_other")).alias("_sum"))
            .select("id", "n", (F.col("_sum") / (F.col("n") + penalty)).alias("effect")))


def fit_effects(ratings: DataFrame, penalty: float = 10.0, precision: float = 1e-6,
                most_rounds: int = 500) -> tuple[float | None, DataFrame, DataFrame]:
    """The mean rating, and the users' and the items' effects (id, n, effect), each to within ``precision``.

    ``ratings`` has one row per user and item. Rounds go on until the changes, which shrink by a steady factor, can't add
    up to more than the precision. Every round is written under the checkpoint folder. Without ratings the mean is None.
    """
    mean = ratings.agg(F.avg("rating")).first()[0]
    residuals = materialize(ratings.select(USER, ITEM, (F.col("rating") - F.lit(mean)).alias("residual")), "residuals")
    items = residuals.groupBy(F.col(ITEM).alias("id")).agg(F.count("*").alias("n"), F.lit(0.0).alias("effect"))
    users, last = _solve(residuals, items, USER, ITEM, penalty), None
    if mean is None:
        return None, users, items
    for _ in range(most_rounds):
        users = materialize(_solve(residuals, items, USER, ITEM, penalty), "user-effects")
        fresh = materialize(_solve(residuals, users, ITEM, USER, penalty)
                            .join(items.select("id", F.col("effect").alias("before")), "id"), "item-effects")
        of_users = users.agg(F.sum("effect").alias("sum"), F.count("*").alias("n")).first()
        of_items = fresh.agg(F.sum("effect").alias("sum"), F.count("*").alias("n"), F.min(F.col("effect") - F.col("before")).alias("down"),
                             F.max(F.col("effect") - F.col("before")).alias("up")).first()
        step = (of_items["sum"] - of_users["sum"]) / (of_items["n"] + of_users["n"])
        users = users.withColumn("effect", F.col("effect") + step)
        items = fresh.select("id", "n", (F.col("effect") - step).alias("effect"))
        change = max(abs(of_items["down"] - step), abs(of_items["up"] - step))
        shrinks = change / last if last else 1.0
        if change == 0 or shrinks < 1 and change * max(1.0, shrinks / (1 - shrinks)) < precision:
            break
        last = change
    return mean, users, items


def predict_effects(pairs: DataFrame, mean: float, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``prediction``: the mean plus both effects, an unknown user's or item's being 0."""
    of = [side.select(F.col("id").alias(name), F.col("effect").alias(f"_{name}")) for name, side in ((USER, users), (ITEM, items))]
    joined = pairs.join(of[0], USER, "left").join(of[1], ITEM, "left")
    return joined.select(*pairs.columns, (F.lit(mean) + F.coalesce(f"_{USER}", F.lit(0.0)) + F.coalesce(f"_{ITEM}", F.lit(0.0))).alias("prediction"))
