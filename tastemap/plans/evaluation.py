"""Profiling, splitting and saved-model evaluation queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import effects, evaluation, profiling, splits
from tastemap.operators.cleaning import clean_ratings
from tastemap.operators.interactions import cap_interactions
from tastemap.session import materialize, tasks_for
from tastemap.sources.rating_lines import profile_ratings
from tastemap.sources.tables import read_factors, read_lines, read_ratings, read_titles


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.label_splits(clean_ratings(read_ratings(spark, data_dir)))


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_ratings(read_lines(spark, data_dir, "personal_lines"))


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rating_stats(read_ratings(spark, data_dir))


def approx_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_rating_stats(read_ratings(spark, data_dir))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rating_quality_report(read_ratings(spark, data_dir),
                                           read_titles(spark, data_dir))


def rating_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, users and items per calendar month of the rating time."""
    return profiling.rating_activity_by_month(read_ratings(spark, data_dir))


def item_pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact co-rating rows and estimated distinct item pairs after the user cap."""
    log = read_ratings(spark, data_dir)
    clean = clean_ratings(log, user_tasks=tasks_for(log, profiling.ROWS_PER_TASK))
    return profiling.pair_volume(cap_interactions(clean, by="user_id", n=500))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_counts(_labelled(spark, data_dir), _profile(spark, data_dir))


def training_with_personal(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.training_with_personal(_labelled(spark, data_dir), _profile(spark, data_dir))


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.mean_baseline(_labelled(spark, data_dir), _profile(spark, data_dir))


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cold_start_counts(_labelled(spark, data_dir),
                                        read_factors(spark, data_dir, "user"),
                                        read_factors(spark, data_dir, "item"))


def saved_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with the saved model's prediction; cold starts get no row."""
    clean = clean_ratings(read_ratings(spark, data_dir)).select("user_id", "item_id", "rating")
    return evaluation.predict_with_factors(
        clean, read_factors(spark, data_dir, "user"), read_factors(spark, data_dir, "item")
    ).select("user_id", "item_id", "rating", "prediction")


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = evaluation.predict_with_factors(
        _labelled(spark, data_dir), read_factors(spark, data_dir, "user"),
        read_factors(spark, data_dir, "item"), how="left")
    return evaluation.rmse_by_split(scored)


def saved_model_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the saved model against the mean baseline, as a percentage gain."""
    labelled = _labelled(spark, data_dir)
    rmse = saved_model_rmse(spark, data_dir).where(F.col("split") == splits.TEST)
    base = evaluation.mean_baseline(labelled, _profile(spark, data_dir))
    joined = rmse.crossJoin(base)
    return joined.select(
        F.col("rmse").alias("model_rmse"), "baseline_rmse",
        evaluation.improvement_pct("rmse", "baseline_rmse").alias("improvement_pct"),
        "n_scored", "n_total")


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training user's and item's fair level: side, id, n, level.

    The model's error on the test ratings, and that of always predicting the training mean, are written under the
    checkpoint folder as ``bias-evaluation`` (bias_rmse, mean_rmse, n_test).
    """
    labelled = materialize(_labelled(spark, data_dir), "labelled")
    return bias_levels(labelled)[0]


def bias_levels(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Levels fitted to the training ratings, and the recorded one-row evaluation on the test ratings."""
    mean, users, items = effects.fit_effects(labelled.where(F.col("split") == splits.TRAINING))
    test = effects.predict_effects(labelled.where(F.col("split") == splits.TEST), mean, users, items)
    error = {"bias_rmse": F.col("prediction"), "mean_rmse": F.lit(mean)}
    report = materialize(test.agg(*[F.sqrt(F.avg(F.pow(guess - F.col("rating"), 2))).alias(name) for name, guess in error.items()],
                                  F.count("*").alias("n_test")), "bias-evaluation")
    levels = [side.select(F.lit(name).alias("side"), "id", "n", (F.lit(mean) + F.col("effect")).alias("level"))
              for name, side in (("user", users), ("item", items))]
    return levels[0].unionByName(levels[1]), report
