"""Per-user and per-item views of clean ratings, caps and support filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.keys import DEFAULT_SEED, sample_key
from tastemap.session import materialize

USER = "user_id"
ITEM = "item_id"


def other_axis(by: str) -> str:
    return ITEM if by == USER else USER


def user_histories(ratings: DataFrame) -> DataFrame:
    """One row per user: items as (item_id, rating) sorted by item_id, and n_items.

    Sorting structs sorts by their first field, the item id, which is unique
    within a user's clean ratings.
    """
    return (ratings.groupBy(USER)
            .agg(F.sort_array(F.collect_list(F.struct(ITEM, "rating"))).alias("items"))
            .withColumn("n_items", F.size("items").cast("bigint")))


def item_raters(ratings: DataFrame) -> DataFrame:
    """One row per item: users as (user_id, rating) sorted by user_id, and n_users."""
    return (ratings.groupBy(ITEM)
            .agg(F.sort_array(F.collect_list(F.struct(USER, "rating"))).alias("users"))
            .withColumn("n_users", F.size("users").cast("bigint")))


def item_rater_chunks(ratings: DataFrame, length: int = 500) -> DataFrame:
    """Each item's raters in order of user_id, in lists of at most ``length``: item_id, chunk, users, n_users.

    Ratings are range-partitioned by item and user. A rating's number is its
    place among its item's ratings in the partition plus those of earlier
    partitions, so an item of any popularity is numbered by many tasks.
    """
    placed = materialize(ratings.select(ITEM, USER, "rating").repartitionByRange(ITEM, USER)
                         .withColumn("_part", F.spark_partition_id()), "item-raters")
    before = Window.partitionBy(ITEM).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(ITEM, "_part").count().select(
        ITEM, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(ITEM, "_part").orderBy(USER))
    number = F.col("_start") + F.col("_place") - 1
    return (placed.withColumn("_place", place).join(starts, [ITEM, "_part"])
            .groupBy(ITEM, (F.floor(number / length) + 1).alias("chunk"))
            .agg(F.sort_array(F.collect_list(F.struct(USER, "rating"))).alias("users"))
            .withColumn("n_users", F.size("users").cast("bigint")))


# Number of salt groups in the first stage of the two-stage cap.
CAP_SALTS = 32


def cap_interactions(ratings: DataFrame, by: str, n: int = 500,
                     seed: int = DEFAULT_SEED, salts: int = CAP_SALTS) -> DataFrame:
    """Keep at most ``n`` pseudo-random ratings per ``by`` key (user or item).

    The ratings kept are those with the smallest MD5 of 'seed:user:item', ties
    by the other id, so the cap is repeatable.

    A key may hold a large share of all ratings, so the cap is a two-stage
    top-n. Stage one keeps the best ``n`` per (key, salt), the salt being the
    map partition the row comes from (mod ``salts``); stage two keeps the
    best ``n`` per key. Spark plans each ``row_number`` filter as a partial
    top-n before its shuffle, so a hot key sends at most ``n`` rows per map
    task into stage one, and at most ``salts * n`` rows into its final task,
    whatever the number of map tasks. The best n of the stage-one winners
    are the best n overall, so the result does not depend on the salt.
    ``salts=0`` runs a single stage.
    """
    key = F.unhex(sample_key(F.col(USER), F.col(ITEM), seed))   # same order as the hex digits, in half the bytes
    tie = F.col(other_axis(by))
    work = ratings.withColumn("_k", key)
    if salts:
        work = work.withColumn("_salt", F.spark_partition_id() % F.lit(salts))
        first = Window.partitionBy(by, "_salt").orderBy("_k", tie)
        work = (work.withColumn("_rn", F.row_number().over(first))
                .where(F.col("_rn") <= n).drop("_rn", "_salt"))
    final = Window.partitionBy(by).orderBy("_k", tie)
    return (work.withColumn("_rn", F.row_number().over(final))
            .where(F.col("_rn") <= n).drop("_rn", "_k"))


def filter_min_support(ratings: DataFrame, by: str = ITEM, min_count: int = 2) -> DataFrame:
    """Keep ratings whose ``by`` key has at least ``min_count`` ratings.

    Counts are aggregated per key and joined back, which shuffles counts
    instead of sorting every key's whole group.
    """
    counts = (ratings.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= min_count).select(by))
    return ratings.join(counts, by, "left_semi").select(*ratings.columns)
