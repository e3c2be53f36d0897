"""Queries over the raw text inputs and the rating log as landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.cleaning import current_ratings
from tastemap.session import scratch_path
from tastemap.sources import pipe_lines, rating_lines, title_lines
from tastemap.sources.tables import read_lines, read_ratings


def current_rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and item, with the count of usable rows."""
    return current_ratings(read_ratings(spark, data_dir))


def quarantine(rejects: DataFrame, name: str, path: str | None = None) -> None:
    """Write rejected lines with their reasons to ``path``, or else to a fresh folder under the checkpoint folder."""
    rejects.write.parquet(path or scratch_path(rejects.sparkSession, name))


def feed_ratings(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed ratings parsed from the landed rating log; invalid lines are quarantined."""
    lines = read_lines(spark, data_dir, "rating_feed")
    quarantine(rating_lines.feed_rejects(lines), "feed-rejects", rejects_path)
    return rating_lines.feed_ratings(lines)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-log lines that fail validation, with the first failing check."""
    return rating_lines.feed_rejects(read_lines(spark, data_dir, "rating_feed"))


def pipe_ratings(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed ratings with text ids parsed from the pipe-delimited input; invalid lines are quarantined."""
    lines = read_lines(spark, data_dir, "pipe_lines")
    quarantine(pipe_lines.pipe_rejects(lines), "pipe-rejects", rejects_path)
    return pipe_lines.pipe_ratings(lines)


def pipe_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipe_lines.pipe_rejects(read_lines(spark, data_dir, "pipe_lines"))


def pipe_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipe_lines.pipe_current_ratings(read_lines(spark, data_dir, "pipe_lines"))


def pipe_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipe_lines.pipe_rating_stats(read_lines(spark, data_dir, "pipe_lines"))


def catalog_titles(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """One title per item id from the catalogue export; invalid lines and conflicting titles are quarantined."""
    lines = read_lines(spark, data_dir, "title_lines")
    quarantine(title_lines.title_rejects(lines), "title-rejects", rejects_path)
    return title_lines.catalog_titles(lines)


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_lines.title_rejects(read_lines(spark, data_dir, "title_lines"))


def personal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive personal-profile ratings; fails when none remain."""
    return rating_lines.read_personal_ratings(read_lines(spark, data_dir, "personal_lines"))
