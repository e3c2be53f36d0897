"""Neighbourhood scoring: similarity-weighted mean ratings.

Scores are computed with integer weights (similarity * 10^6, see
``tastemap.functions.keys.weight_of``): sum(w * r) / sum(w) equals the
weighted mean over the rounded similarities exactly, whatever order the
partial sums arrive in.

A user reaches far more items than they rated. So what a user's task gets is whole lists, one per rated item or
neighbour, and the items reached are listed, summed up and ranked there. They are never shuffled one by one.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.functions.keys import weight_of
from tastemap.functions.packing import packed_ids, packed_value, unpacked_id, with_packed_values
from tastemap.session import materialize

# Reached items, repeats included, that one task sums up: their sums fit in its memory.
REACHED_PER_TASK = 4_000_000
# Longest list of a user's ratings that travels as one row.
LIST_LENGTH = 1000


def scoring_tasks(ratings: DataFrame, k: int = 50) -> int:
    """Tasks that scoring the users of ``ratings`` by ``k`` neighbours takes; repeated ratings count too."""
    return max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(ratings.count() * k / REACHED_PER_TASK))


def with_marks(rows: DataFrame, marks: DataFrame, tasks: int) -> DataFrame:
    """Add the other columns of ``marks`` to the rows of the same user and item; null where there is no mark.

    The rows were dealt by user to ``tasks`` tasks. They stay there, and the far fewer marks come to them, which a
    join would not do. If a pair has several marks, each column's highest value counts.
    """
    pair = Window.partitionBy("user_id", "item_id")
    dealt = marks.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()).repartition(tasks, "user_id")
    both = rows.withColumn("_row", F.lit(True)).unionByName(dealt, allowMissingColumns=True)
    added = {c: F.max(c).over(pair) for c in marks.columns if c not in ("user_id", "item_id")}
    return both.withColumns(added).where("_row").drop("_row")


def _listed(rows: DataFrame, keys: list[str], item: str, carried: list[str]) -> DataFrame:
    """Rows of each key as one row: the items in ascending order (_items, packed), and each carried column packed too."""
    columns = F.sort_array(F.collect_list(F.struct(item, *carried))).alias("_l")
    lists = (rows.groupBy(*keys).agg(columns)
             .select(keys[0], packed_ids(F.col(f"_l.{item}"), rows.schema[item].dataType).alias("_items"),
                     *[F.col(f"_l.{c}").alias(c) for c in carried]))
    return reduce(with_packed_values, carried, lists)


def _unlisted(dealt: DataFrame, kind: T.DataType, carried: list[str]) -> DataFrame:
    own = [c for c in dealt.columns if c not in (*carried, "_items")]
    return (dealt.select("*", F.posexplode("_items.low").alias("_j", "_low"))
            .select(*own, unpacked_id(F.col("_items"), kind, F.col("_low"), F.col("_j")).alias("item_id"),
                    *[packed_value(F.col(c), F.col("_j")).alias(c) for c in carried]))


def reached_items(ratings: DataFrame, neighbors: DataFrame, carried: list[str], tasks: int) -> DataFrame:
    """Every neighbour of every rated item, dealt by user: user_id, because_item_id, rating, item_id and ``carried``.

    ``ratings``: user_id, item_id, rating; ``neighbors``: item_id, neighbor_id and the ``carried`` columns. Each item's
    neighbours are written as one list, so a hot item's ratings can be joined by several tasks.
    """
    lists = materialize(_listed(neighbors, ["item_id"], "neighbor_id", carried), "neighbor-lists")
    dealt = (ratings.select("user_id", "item_id", "rating").join(lists, "item_id")
             .withColumnRenamed("item_id", "because_item_id"))
    return _unlisted(dealt.repartition(tasks, "user_id"), neighbors.schema["neighbor_id"].dataType, carried)


def _weighted_mean(joined: DataFrame, keys: list[str], count_name: str, wanted: DataFrame | None,
                   tasks: int) -> DataFrame:
    agg = (joined.groupBy(*keys)
           .agg(F.sum(F.col("w") * F.col("rating")).alias("_s"),
                F.sum("w").alias("_w"), F.count(F.lit(1)).alias(count_name)))
    if wanted is not None:
        agg = with_marks(agg, wanted.select(*keys, F.lit(True).alias("_wanted")), tasks).where("_wanted")
    return (agg.where(F.col("_w") != 0)
            .select(*keys, (F.col("_s") / F.col("_w")).alias("score"), count_name))


def user_cf_scores(neighbors: DataFrame, ratings: DataFrame, wanted: DataFrame | None = None,
                   tasks: int | None = None) -> DataFrame:
    """score(u, i) over neighbours v of u that rated i: Σ sim·r(v, i) / Σ sim.

    ``neighbors``: user_id, neighbor_id, sim; ``ratings``: the uncapped clean
    ratings, which are written as lists of bounded length. A neighbour that is everyone's neighbour makes its join key hot;
    adaptive execution splits that partition (skew join).
    Columns: user_id, item_id, score, n_neighbors. Zero weight sums drop.
    Given ``wanted`` (user_id, item_id), only these pairs are scored. Scores are dealt by user to ``tasks`` tasks.
    """
    edges = neighbors.select("user_id", F.col("neighbor_id").alias("_v"),
                             weight_of(F.col("sim")).alias("w"))
    place = F.row_number().over(Window.partitionBy("_v").orderBy("item_id"))
    rated = (ratings.select(F.col("user_id").alias("_v"), "item_id", "rating")
             .withColumn("_chunk", F.floor((place - 1) / LIST_LENGTH)))
    lists = materialize(_listed(rated, ["_v", "_chunk"], "item_id", ["rating"]), "rated-lists")
    tasks = tasks or scoring_tasks(ratings)
    dealt = edges.join(lists, "_v").drop("_v").repartition(tasks, "user_id")
    reached = _unlisted(dealt, ratings.schema["item_id"].dataType, ["rating"])
    return _weighted_mean(reached, ["user_id", "item_id"], "n_neighbors", wanted, tasks)


def item_cf_scores(ratings: DataFrame, neighbors: DataFrame, wanted: DataFrame | None = None,
                   tasks: int | None = None) -> DataFrame:
    """score(u, j) over items i that u rated with j among i's neighbours.

    ``ratings``: the capped clean ratings; ``neighbors``: item_id,
    neighbor_id, sim, read in the direction of the rated item.
    Columns: user_id, item_id, score, n_sources. Zero weight sums drop.
    Given ``wanted`` (user_id, item_id), only these pairs are scored. Scores are dealt by user to ``tasks`` tasks.
    """
    edges = neighbors.select("item_id", "neighbor_id", weight_of(F.col("sim")).alias("w"))
    tasks = tasks or scoring_tasks(ratings)
    return _weighted_mean(reached_items(ratings, edges, ["w"], tasks), ["user_id", "item_id"], "n_sources", wanted, tasks)
