"""Per-user ranking of scored candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators.scoring import with_marks


def exclude_rated(candidates: DataFrame, rated: DataFrame, tasks: int | None = None) -> DataFrame:
    """Drop candidates the user already rated (anti-join on user and item).

    Candidates that were dealt by user to ``tasks`` tasks stay there, and the ratings come to them.
    """
    rated = rated.select("user_id", "item_id")
    if tasks:
        return with_marks(candidates, rated.withColumn("_rated", F.lit(True)), tasks).where("_rated is null").drop("_rated")
    return candidates.join(rated, ["user_id", "item_id"], "left_anti")


def top_n_per_user(scored: DataFrame, n: int, score: str = "score",
                   item: str = "item_id") -> DataFrame:
    """Ranks 1..n per user by ``score`` descending, then item id descending.

    Columns: user_id, rank, item_id, <score>. Users without candidates get no
    rows. The filter on row_number is planned as a partial top-n ahead of
    the shuffle when ``n`` is within Spark's window group limit threshold.
    """
    order = Window.partitionBy("user_id").orderBy(F.col(score).desc(), F.col(item).desc())
    return (scored.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("user_id", "rank", item, score))


def as_lists(ranked: DataFrame, item: str = "item_id") -> DataFrame:
    """Each user's ranked items as one ordered array (the list output shape).

    Lists are bounded by the ranking's ``n``.
    """
    return (ranked.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", item))).alias("_r"))
            .select("user_id", F.transform("_r", lambda r: r[item]).alias("items")))
