"""Nearest neighbours from a pairwise similarity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.keys import weight_of


def mirror_pairs(pairs: DataFrame, a: str, b: str, score: str) -> DataFrame:
    """Both directions of every pair as rows ``id, neighbor_id, <score>, n_common``.

    Built with one ``inline`` over a two-element array, so the similarity
    plan is computed once rather than twice as a union would.
    """
    both = F.array(
        F.struct(F.col(a).alias("id"), F.col(b).alias("neighbor_id"),
                 F.col(score).alias(score), F.col("n_common").alias("n_common")),
        F.struct(F.col(b).alias("id"), F.col(a).alias("neighbor_id"),
                 F.col(score).alias(score), F.col("n_common").alias("n_common")))
    return pairs.select(F.inline(both))


def top_neighbors(pairs: DataFrame, a: str, b: str, id_name: str,
                  score: str = "sim", k: int = 50, both_ways: bool = False) -> DataFrame:
    """Per id, its ``k`` partners of highest score, then n_common, then lowest id.

    Columns: ``<id_name>, rank, neighbor_id, <score>, n_common``. The
    row_number filter becomes a partial top-k before the shuffle, so an id
    with a huge number of partners ships at most ``k`` rows per map task. Pairs
    that come ``both_ways`` already are ranked as they are.
    """
    edges = (pairs.select(F.col(a).alias("id"), F.col(b).alias("neighbor_id"), score, "n_common") if both_ways
             else mirror_pairs(pairs, a, b, score))
    order = Window.partitionBy("id").orderBy(F.col(score).desc(), F.col("n_common").desc(),
                                             F.col("neighbor_id").asc())
    return (edges.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(F.col("id").alias(id_name), "rank", "neighbor_id", score, "n_common"))


def with_weight(neighbors: DataFrame, score: str = "sim") -> DataFrame:
    """Add the integer weight of each neighbour's rounded similarity."""
    return neighbors.withColumn("w", weight_of(F.col(score)))
