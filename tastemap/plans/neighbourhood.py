"""User-based and item-based collaborative filtering pipelines.

Pipeline (item-based; user-based swaps the roles of users and items):

1. clean ratings - one current rating per (user, item)
2. cap each user to 500 pseudo-random ratings (bounds pair volume per user)
3. send each user's list once to every group of items that it touches
4. per item, the 50 nearest items, found in the task of its group
5. score every neighbour of each rated item by the weighted mean rating
6. rank per user, optionally dropping items already rated

Pairs are formed and ranked with numpy, a block of lists at a time. The plans contain no row-by-row
Python evaluation and no Cartesian product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.functions.keys import DEFAULT_SEED, weight_of
from tastemap.operators.cleaning import clean_ratings
from tastemap.operators.interactions import (
    cap_interactions, filter_min_support, item_rater_chunks, item_raters, user_histories)
from tastemap.operators.partners import nearest_partners, partner_tasks
from tastemap.operators.ranking import as_lists, exclude_rated, top_n_per_user
from tastemap.operators.scoring import (
    item_cf_scores, reached_items, scoring_tasks, user_cf_scores, with_marks)
from tastemap.operators.similarity import (
    co_ratings, cosine_similarity, pair_tasks, pearson_similarity)
from tastemap.session import materialize
from tastemap.sources.tables import read_ratings, read_titles

CAP = 500
NEIGHBORS = 50
USER_TOP_N = 100
ITEM_TOP_N = 500


# ---------------------------------------------------------------- pipelines

def _neighbors(capped: DataFrame, log: DataFrame, entity: str, via: str, cap: int, k: int, measure: str) -> DataFrame:
    return nearest_partners(capped, entity, via, k, measure, partner_tasks(log, via, cap)).drop("min_common")


def item_neighbor_graph(clean: DataFrame, cap: int = CAP, k: int = NEIGHBORS,
                        seed: int = DEFAULT_SEED, measure: str = "cosine",
                        log: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Capped ratings and the item neighbour table (item_id, rank, neighbor_id, sim, ...).

    Capped ratings are written once, since both the neighbours and the scores read them. The volume
    of pairs is counted in ``log``, the ratings before cleaning, where given.
    """
    capped = materialize(cap_interactions(clean, by="user_id", n=cap, seed=seed), "capped")
    return capped, _neighbors(capped, capped if log is None else log, "item_id", "user_id", cap, k, measure)


def user_neighbor_graph(clean: DataFrame, cap: int = CAP, k: int = NEIGHBORS,
                        seed: int = DEFAULT_SEED, measure: str = "cosine",
                        log: DataFrame | None = None) -> DataFrame:
    """The user neighbour table from ratings capped per item."""
    capped = cap_interactions(clean, by="item_id", n=cap, seed=seed)
    return _neighbors(capped, clean if log is None else log, "user_id", "item_id", cap, k, measure)


def item_cf_candidates(clean: DataFrame, cap: int = CAP, k: int = NEIGHBORS,
                       seed: int = DEFAULT_SEED, measure: str = "cosine", log: DataFrame | None = None,
                       tasks: int | None = None) -> DataFrame:
    """Item-based scores of every reached (user, item), dealt by user to ``tasks`` tasks.

    With ``measure="pearson"``, only neighbours of positive correlation count.
    """
    capped, neighbors = item_neighbor_graph(clean, cap, k, seed, measure, log)
    if measure == "pearson":
        neighbors = neighbors.where(F.col("pearson") > 0).withColumnRenamed("pearson", "sim")
    return item_cf_scores(capped, neighbors, tasks=tasks or scoring_tasks(clean if log is None else log, k))


def user_cf_candidates(clean: DataFrame, cap: int = CAP, k: int = NEIGHBORS,
                       seed: int = DEFAULT_SEED, log: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    return user_cf_scores(user_neighbor_graph(clean, cap, k, seed, log=log), clean,
                          tasks=tasks or scoring_tasks(clean if log is None else log, k))


def item_cf_recommend_from(clean: DataFrame, cap: int = CAP, k: int = NEIGHBORS,
                           n: int = ITEM_TOP_N, exclude_seen: bool = False,
                           seed: int = DEFAULT_SEED, measure: str = "cosine",
                           log: DataFrame | None = None) -> DataFrame:
    """Top ``n`` item-based recommendations per user: user_id, rank, item_id, score."""
    tasks = scoring_tasks(clean if log is None else log, k)
    scores = item_cf_candidates(clean, cap, k, seed, measure, log, tasks)
    if exclude_seen:
        scores = exclude_rated(scores, clean, tasks)
    return top_n_per_user(scores, n)


def explain_item_cf(clean: DataFrame, titles: DataFrame, n: int = 10, cap: int = CAP,
                    k: int = NEIGHBORS, seed: int = DEFAULT_SEED) -> DataFrame:
    """The rated items behind each user's ``n`` best unrated items, with titles.

    One row per recommendation and rated item that led to it. The
    contributions of a recommendation add up to its score. Neighbours are
    written once, since both the ranking and its explanation read them.
    """
    capped, neighbors = item_neighbor_graph(clean, cap, k, seed)
    neighbors = materialize(neighbors, "item-neighbors")
    tasks = scoring_tasks(capped, k)
    ranked = top_n_per_user(exclude_rated(item_cf_scores(capped, neighbors, tasks=tasks), clean, tasks), n)
    behind = with_marks(reached_items(capped, neighbors.where(F.col("sim") != 0), ["sim"], tasks),
                        ranked.select("user_id", "item_id", "rank"), tasks).where(F.col("rank").isNotNull())
    total = F.sum(weight_of(F.col("sim"))).over(Window.partitionBy("user_id", "item_id"))
    because = titles.select(F.col("item_id").alias("because_item_id"), F.col("title").alias("because_title"))
    return (behind.withColumn("contribution", weight_of(F.col("sim")) * F.col("rating") / total)
            .join(titles.select("item_id", "title"), "item_id", "left").join(because, "because_item_id", "left")
            .select("user_id", "rank", "item_id", "title", "because_item_id", "because_title",
                    "rating", "sim", "contribution"))


def user_cf_recommend_from(clean: DataFrame, cap: int = CAP, k: int = NEIGHBORS,
                           n: int = USER_TOP_N, exclude_seen: bool = False,
                           seed: int = DEFAULT_SEED, log: DataFrame | None = None) -> DataFrame:
    """Top ``n`` user-based recommendations per user: user_id, rank, item_id, score."""
    tasks = scoring_tasks(clean if log is None else log, k)
    scores = user_cf_candidates(clean, cap, k, seed, log, tasks)
    if exclude_seen:
        scores = exclude_rated(scores, clean, tasks)
    return top_n_per_user(scores, n)


# ------------------------------------------------- queries over a data folder

def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(read_ratings(spark, data_dir))


def clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings without ts: user_id, item_id, rating."""
    return _clean(spark, data_dir).select("user_id", "item_id", "rating")


def user_histories_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clean (item_id, rating) list sorted by item id, with its length."""
    return user_histories(clean_view(spark, data_dir))


def item_raters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's clean (user_id, rating) list sorted by user id, with its length."""
    return item_raters(clean_view(spark, data_dir))


def item_rater_chunks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's clean (user_id, rating) list in chunks of 500, however many users rated it."""
    return item_rater_chunks(clean_view(spark, data_dir))


def capped_item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 500 pseudo-random clean ratings per item."""
    return cap_interactions(clean_view(spark, data_dir), by="item_id", n=CAP)


def capped_user_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 500 pseudo-random clean ratings per user."""
    return cap_interactions(clean_view(spark, data_dir), by="user_id", n=CAP)


def supported_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings of items with at least two clean ratings."""
    return filter_min_support(clean_view(spark, data_dir), by="item_id", min_count=2)


def user_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users co-rating a capped item: user_a, user_b, item_id, rating_a, rating_b."""
    return co_ratings(capped_item_raters(spark, data_dir), "user_id", "item_id")


def item_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items co-rated in a capped history: item_a, item_b, user_id, rating_a, rating_b."""
    return co_ratings(capped_user_items(spark, data_dir), "item_id", "user_id")


def user_cosine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cosine_similarity(capped_item_raters(spark, data_dir), "user_id", "item_id",
                             pair_tasks(read_ratings(spark, data_dir), "item_id", CAP))


def item_cosine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cosine_similarity(capped_user_items(spark, data_dir), "item_id", "user_id",
                             pair_tasks(read_ratings(spark, data_dir), "user_id", CAP))


def user_pearson_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pearson_similarity(capped_item_raters(spark, data_dir), "user_id", "item_id",
                              pair_tasks(read_ratings(spark, data_dir), "item_id", CAP))


def item_pearson_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pearson_similarity(capped_user_items(spark, data_dir), "item_id", "user_id",
                              pair_tasks(read_ratings(spark, data_dir), "user_id", CAP))


def user_neighbors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_neighbor_graph(clean_view(spark, data_dir), log=read_ratings(spark, data_dir))


def item_neighbors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_neighbor_graph(clean_view(spark, data_dir), log=read_ratings(spark, data_dir))[1]


def item_pearson_neighbors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_neighbor_graph(clean_view(spark, data_dir), log=read_ratings(spark, data_dir), measure="pearson")[1]


def user_pearson_neighbors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, the 50 most correlated users by Pearson over capped co-rated items."""
    return user_neighbor_graph(clean_view(spark, data_dir), log=read_ratings(spark, data_dir), measure="pearson")


def user_cf_scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_cf_candidates(clean_view(spark, data_dir), log=read_ratings(spark, data_dir))


def item_cf_scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_cf_candidates(clean_view(spark, data_dir), log=read_ratings(spark, data_dir))


def user_cf_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 user-based items per user, rated items included."""
    return user_cf_recommend_from(clean_view(spark, data_dir), n=USER_TOP_N, log=read_ratings(spark, data_dir))


def item_cf_top500(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 500 item-based items per user, rated items included."""
    return item_cf_recommend_from(clean_view(spark, data_dir), n=ITEM_TOP_N, log=read_ratings(spark, data_dir))


def user_cf_top100_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_lists(user_cf_top100(spark, data_dir))


def item_cf_top500_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_lists(item_cf_top500(spark, data_dir))


def user_cf_top10_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best user-based items per user among items the user has not rated."""
    return user_cf_recommend_from(clean_view(spark, data_dir), n=10, exclude_seen=True,
                                  log=read_ratings(spark, data_dir))


def item_cf_top10_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best item-based items per user among items the user has not rated."""
    return item_cf_recommend_from(clean_view(spark, data_dir), n=10, exclude_seen=True,
                                  log=read_ratings(spark, data_dir))


def item_cf_top10_unseen_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best unrated items per user, with neighbours weighted by positive Pearson correlation."""
    return item_cf_recommend_from(clean_view(spark, data_dir), n=10, exclude_seen=True,
                                  measure="pearson", log=read_ratings(spark, data_dir))


def item_cf_top10_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user's own rated items behind each of the ten best item-based recommendations."""
    return explain_item_cf(clean_view(spark, data_dir), read_titles(spark, data_dir))
