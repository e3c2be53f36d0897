"""Lines of the ``item::title[::genres]`` catalogue export.

Valid when, trimmed of space, tab and CR around the line and each field and
split on '::', it has at least two fields and the first is a 64-bit integer.
Repeated (item_id, title) lines collapse; an item_id given more than one
distinct title is rejected whole, since line order says nothing about which
title is right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.text import as_int64, field, split_trimmed


def parse_title_line(value: Column) -> Column:
    fields = split_trimmed(value, "::")
    item = as_int64(field(fields, 0))
    reason = (F.when(F.size(fields) < 2, F.lit("fields"))
              .when(item.isNull(), F.lit("id")))
    return F.struct(item.alias("item_id"), field(fields, 1).alias("title"),
                    reason.alias("reason"))


def classify_title_lines(lines: DataFrame) -> DataFrame:
    return (lines.withColumn("_p", parse_title_line(F.col("value")))
            .select("*", "_p.*").drop("_p"))


def _title_per_id(parsed: DataFrame) -> DataFrame:
    """Per valid item_id: its title, and whether its lines disagree."""
    return (parsed.where(F.col("reason").isNull()).groupBy("item_id")
            .agg(F.min("title").alias("title"),
                 (F.min("title") != F.max("title")).alias("conflict")))


def catalog_titles(lines: DataFrame) -> DataFrame:
    """One title per item_id, dropping ids with conflicting titles."""
    per_id = _title_per_id(classify_title_lines(lines))
    return per_id.where(~F.col("conflict")).select("item_id", "title")


def title_rejects(lines: DataFrame) -> DataFrame:
    """Unused catalogue lines with reason 'fields', 'id' or 'conflict', repeats kept."""
    parsed = classify_title_lines(lines)
    conflicting = (_title_per_id(parsed).where(F.col("conflict"))
                   .select("item_id", F.lit("conflict").alias("_conflict")))
    flagged = parsed.join(conflicting, "item_id", "left")
    reason = F.coalesce(F.col("reason"), F.col("_conflict"))
    return flagged.where(reason.isNotNull()).select("value", reason.alias("reason"))
