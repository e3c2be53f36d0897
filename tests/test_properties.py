"""Properties of queries whose values are not fixed: rankings from trained
models, approximate counts and estimates."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from tastemap.plans import evaluation
from tastemap.sources.tables import read_ratings


def _assert_ranked(df, score: str) -> None:
    """Ranks run 1..n per user without gaps and scores never increase with rank."""
    per_user = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("mx"),
                                         F.min("rank").alias("mn"))
    assert per_user.where((F.col("mx") != F.col("n")) | (F.col("mn") != 1)).count() == 0
    prev = F.lag(score).over(Window.partitionBy("user_id").orderBy("rank"))
    assert df.withColumn("_p", prev).where(F.col("_p") < F.col(score)).count() == 0


def test_approx_counts_within_five_percent(spark, sf_odd):
    ratings = read_ratings(spark, sf_odd)
    exact = ratings.agg(F.count_distinct("user_id").alias("u"),
                        F.count_distinct("item_id").alias("i")).first()
    approx = evaluation.approx_rating_stats(spark, sf_odd).first()
    assert abs(approx.n_users_approx - exact.u) <= 0.05 * exact.u
    assert abs(approx.n_items_approx - exact.i) <= 0.05 * exact.i


def test_an_empty_log_has_zeros_and_months_are_utc(spark):
    from tastemap.operators import profiling
    empty = spark.createDataFrame([], "user_id long, item_id long, rating double, ts long")
    report = profiling.rating_quality_report(empty, spark.createDataFrame([], "item_id long, title string")).first()
    assert set(report.asDict().values()) == {0}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = spark.createDataFrame([(1, 1, 3.0, 0)], empty.schema)
        assert profiling.rating_activity_by_month(first).first().month == "1970-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_the_log_is_dealt_to_more_tasks_as_it_grows(spark, sf_small, monkeypatch):
    monkeypatch.setattr("tastemap.operators.profiling.ROWS_PER_TASK", 100)
    tasks = -(-read_ratings(spark, sf_small).count() // 100)
    report = evaluation.rating_quality_report(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert f", {tasks}), REPARTITION_BY_NUM" in report


def test_pair_volume_shuffles_ratings_once_to_more_tasks_as_they_grow(spark, sf_small, monkeypatch):
    monkeypatch.setattr("tastemap.operators.profiling.ROWS_PER_TASK", 100)
    tasks = -(-read_ratings(spark, sf_small).count() // 100)
    plan = evaluation.item_pair_volume(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and f", {tasks}), REPARTITION_BY_NUM" in plan
