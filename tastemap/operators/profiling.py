"""Profiles of the rating log: exact and approximate counts, dirt report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import tasks_for

# Relative standard deviation asked of the HyperLogLog++ sketches; a 5%
# error bound is then five standard deviations away.
APPROX_RSD = 0.01
# Rows of the log that one task groups, on average: they fit in its memory.
ROWS_PER_TASK = 500_000


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct items over the log as stored."""
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.count_distinct("user_id").alias("n_users"),
                       F.count_distinct("item_id").alias("n_items"))


def approx_rating_stats(ratings: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact row count and sketch-based distinct users and items.

    Only fixed-size sketches are shuffled, so the cost is one scan whatever
    the number of distinct ids.
    """
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_approx"),
        F.approx_count_distinct("item_id", rsd).cast("double").alias("n_items_approx"))


def rating_quality_report(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """One-row dirt profile: repeats, conflicting pairs, bad values, unknown items.

    Rows are dealt once, by pair, to tasks whose number grows with the log. There they
    are collapsed to distinct rows (nulls equal, NaN equal), then to pairs, then
    to sums per item. So only these sums meet the catalogue.
    """
    rating = F.col("rating")
    bad_value = F.isnan(rating) | (F.abs(rating) == F.lit(float("inf")))
    rows = (ratings.repartition(tasks_for(ratings, ROWS_PER_TASK), "user_id", "item_id")
            .groupBy("user_id", "item_id", "rating", "ts")
            .agg(F.count(F.lit(1)).alias("c"))
            .select("user_id", "item_id", "c",
                    F.when(rating.isNull(), F.col("c")).otherwise(0).alias("c_null_rating"),
                    F.when(bad_value, F.col("c")).otherwise(0).alias("c_nan_rating"),
                    F.when(F.col("ts").isNull(), F.col("c")).otherwise(0).alias("c_null_ts")))
    pairs = (rows.groupBy("user_id", "item_id")
             .agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("variants"),
                  F.sum("c_null_rating").alias("null_rating"),
                  F.sum("c_nan_rating").alias("nan_rating"),
                  F.sum("c_null_ts").alias("null_ts")))
    items = pairs.groupBy("item_id").agg(
        F.sum("rows").alias("n_rows"), F.sum("variants").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(F.col("rows") > 1, 1)).alias("n_repeated_pairs"),
        F.count(F.when(F.col("variants") > 1, 1)).alias("n_conflicting_pairs"),
        F.sum("null_rating").alias("n_null_rating"), F.sum("nan_rating").alias("n_nan_rating"),
        F.sum("null_ts").alias("n_null_ts"))
    known = titles.select("item_id", F.lit(True).alias("_known")).distinct()
    flagged = items.join(known, "item_id", "left").withColumn(
        "n_unknown_item", F.when(F.col("_known").isNull(), F.col("n_rows")))
    names = [c for c in flagged.columns if c.startswith("n_")]
    return flagged.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def pair_volume(capped: DataFrame, entity: str = "item_id", via: str = "user_id",
                rsd: float = APPROX_RSD) -> DataFrame:
    """Co-rating rows (exact) and distinct pairs (sketch) of a capped rating set.

    Each ``via`` id's entities are gathered into one list, bounded by the cap. Its
    pairs are counted and hashed into a HyperLogLog sketch right where they are
    formed, so pairs are never shuffled, only sketches.
    """
    lists = capped.groupBy(via).agg(F.sort_array(F.collect_list(F.struct(F.col(entity).alias("id")))).alias("_ids"))
    first = lists.select("_ids", F.posexplode("_ids").alias("_i", "_first"))
    pairs = first.select(F.col("_first.id").alias("_a"),
                         F.explode(F.slice("_ids", F.col("_i") + 2, F.size("_ids"))["id"]).alias("_b"))
    return pairs.agg(F.count(F.lit(1)).alias("n_corating_rows"),
                     F.approx_count_distinct(F.when(F.col("_a") < F.col("_b"), F.xxhash64("_a", "_b")), rsd)
                     .cast("double").alias("n_distinct_pairs_approx"))


def rating_activity_by_month(ratings: DataFrame) -> DataFrame:
    """Usable ratings, distinct users and distinct items per calendar month of ts (UTC).

    Months are taken from ts as epoch seconds; rows without a timestamp or
    with a non-finite rating are left out. A shared count of months and one
    two-key distinct aggregation keep it to a single scan.
    """
    usable = ratings.where(F.col("ts").isNotNull() & ~F.isnan("rating")
                           & F.col("rating").isNotNull()
                           & (F.abs("rating") != F.lit(float("inf"))))
    # Counting days from the epoch gives UTC months whatever the session's time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / 86400).cast("int"))
    month = F.date_format(day, "yyyy-MM")
    return (usable.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("item_id").alias("n_items")))
