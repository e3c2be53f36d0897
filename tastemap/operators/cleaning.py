"""Cleaning the rating log into one current rating per user and item.

The log repeats rows, re-rates pairs later and carries null or non-finite
values. Collaborative filtering and evaluation need unique (user, item) keys,
so every job starts from the clean view defined here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.text import is_finite_double


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a timestamp and a finite rating; out-of-range stars are kept."""
    return ratings.where(F.col("ts").isNotNull() & is_finite_double(F.col("rating")))


def current_ratings(ratings: DataFrame, user_tasks: int | None = None) -> DataFrame:
    """One row per (user_id, item_id): the latest usable row, ties by higher rating.

    ``n_rows`` counts the pair's usable rows, exact repeats included. One
    shuffle on the pair key; the pair key is fine-grained, so a hot item or a
    heavy user spreads over many tasks. Only a few percent of rows repeat a
    pair, so rows are shuffled as they are and aggregated once after the
    shuffle, rather than sorted for a map-side partial aggregate that would
    barely reduce them. Given ``user_tasks``, rows are dealt by user to so many
    tasks, so that what follows per user needs no further shuffle.
    """
    dealt = (user_tasks, "user_id") if user_tasks else ("user_id", "item_id")
    latest = F.max(F.struct("ts", "rating"))
    return (usable_ratings(ratings).repartition(*dealt)
            .groupBy("user_id", "item_id")
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("n_rows"))
            .select("user_id", "item_id", F.col("_latest.rating").alias("rating"),
                    F.col("_latest.ts").alias("ts"), "n_rows"))


def clean_ratings(ratings: DataFrame, user_tasks: int | None = None) -> DataFrame:
    """The clean view used by every job: user_id, item_id, rating, ts."""
    return current_ratings(ratings, user_tasks).drop("n_rows")
