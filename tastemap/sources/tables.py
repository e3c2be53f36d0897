"""Parquet tables of a data folder, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log: user_id, item_id, rating, ts."""
    return read_table(spark, data_dir, "ratings").select(
        "user_id", "item_id", "rating", "ts")


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item catalogue: item_id, title (genres are not used)."""
    return read_table(spark, data_dir, "titles").select("item_id", "title")


def read_factors(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    """A saved factor table, ``side`` being 'user' or 'item': id, features."""
    return read_table(spark, data_dir, f"{side}_factors").select("id", "features")


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of raw text lines (column ``value``), as landed."""
    return read_table(spark, data_dir, name)
