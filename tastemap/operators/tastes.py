"""Recommend titles that no model knows yet, by each user's taste in genres."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators.ranking import top_n_per_user

BLANKS = " \t\r"
NO_GENRE = "(unknown)"
# Scores that one task ranks: they fit in its memory.
SCORES_PER_TASK = 2_000_000


def genres_of(genres: F.Column) -> F.Column:
    """The distinct genres between '|' in sorted order; blanks around them, empty parts and '(unknown)' don't count."""
    parts = F.transform(F.split(F.coalesce(genres, F.lit("")), r"\|"), lambda g: F.btrim(g, F.lit(BLANKS)))
    return F.array_sort(F.array_distinct(F.filter(parts, lambda g: (g != "") & (g != NO_GENRE))))


def new_titles_by_taste(clean: DataFrame, titles: DataFrame, known: DataFrame, rated: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` best titles that aren't among the ``known`` items (item_id) nor ``rated`` (user_id, item_id).

    A user's taste in a genre is the mean of their clean ratings of items with it; a title scores the mean taste over its
    genres that the user has a taste for, to 9 decimals. Ties go to the higher id. Columns: user_id, rank, item_id, title, score.

    Titles with the same genres score alike, so users are scored against sets of genres, not titles. A user needs only their
    best n sets, and one more for each new title they rated, since each of these can take one title away.

    A user's tastes are one row, and the sets are broadcast: scores, which far outnumber the ratings, are ranked
    where they are made.
    """
    listed = titles.select("item_id", "title", genres_of(F.col("genres")).alias("genres"))
    tastes = (clean.join(listed.select("item_id", F.explode("genres").alias("genre")), "item_id")
              .groupBy("user_id", "genre").agg(F.avg("rating").alias("taste"))
              .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("genre", "taste"))).alias("tastes")))
    new = listed.where(F.size("genres") > 0).join(known.select("item_id"), "item_id", "left_anti")
    placed = new.withColumn("place", F.row_number().over(Window.partitionBy("genres").orderBy(F.desc("item_id"))))
    sets = placed.where("place = 1").select("genres", F.col("item_id").alias("highest"))
    taken = rated.select("user_id", "item_id").distinct().join(new.select("item_id"), "item_id", "left_semi")
    room = taken.groupBy("user_id").agg((F.count("*") + n).alias("room"))
    felt = F.filter(F.transform("genres", lambda g: F.try_element_at("tastes", g)), lambda t: t.isNotNull())
    mean = F.try_divide(F.aggregate(felt, F.lit(0.0), lambda total, t: total + t), F.size(felt))
    users = rated.agg(F.approx_count_distinct("user_id")).first()[0]
    tasks = max(clean.sparkSession.sparkContext.defaultParallelism, math.ceil(users * sets.count() / SCORES_PER_TASK))
    scored = (tastes.join(room, "user_id", "left").repartition(tasks, "user_id").crossJoin(F.broadcast(sets))
              .select("user_id", "room", "highest", F.round(mean, 9).alias("score")).where("score IS NOT NULL"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("highest"))
    best = (scored.withColumn("at", F.row_number().over(order))
            .withColumn("room", F.coalesce("room", F.lit(n))).where("at <= room")
            .join(F.broadcast(sets), "highest"))
    candidates = best.join(placed, "genres").where("place <= room").select("user_id", "item_id", "score")
    ranked = top_n_per_user(candidates.join(taken, ["user_id", "item_id"], "left_anti"), n)
    return ranked.join(titles.select("item_id", "title"), "item_id").select("user_id", "rank", "item_id", "title", "score")
