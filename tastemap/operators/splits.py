"""The fixed hold-out split on the last digit of the timestamp.

Bucket b = ts mod 10 (0-9, also for negative ts): 0-5 training, 6-7
validation, 8-9 test. Being a function of each row alone, the split needs no
shuffle and is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING, VALIDATION, TEST = "training", "validation", "test"
SPLITS = (TRAINING, VALIDATION, TEST)


def split_of(ts: Column, bounds: tuple[int, int] = (6, 8)) -> Column:
    bucket = F.pmod(ts, F.lit(10))
    return (F.when(bucket < bounds[0], F.lit(TRAINING))
            .when(bucket < bounds[1], F.lit(VALIDATION))
            .otherwise(F.lit(TEST)))


def label_splits(clean: DataFrame) -> DataFrame:
    """Add ``split`` to clean ratings (user_id, item_id, rating, ts)."""
    return clean.withColumn("split", split_of(F.col("ts")))


def one_row_per_split(per_split: DataFrame, columns: list[str]) -> DataFrame:
    """Turn a one-row aggregate with ``<split>_<col>`` columns into three rows."""
    parts = []
    for s in SPLITS:
        parts.append(f"'{s}'")
        parts.extend(f"`{s}_{c}`" for c in columns)
    return per_split.selectExpr(
        f"stack({len(SPLITS)}, {', '.join(parts)}) AS (split, {', '.join(columns)})")


def split_counts(labelled: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Rows per split, profile ratings added to training; three rows always."""
    labels = labelled.select("split")
    if profile is not None:
        labels = labels.unionByName(profile.select(F.lit(TRAINING).alias("split")))
    agg = labels.agg(*[F.count(F.when(F.col("split") == s, 1)).alias(f"{s}_n")
                       for s in SPLITS])
    return one_row_per_split(agg, ["n"])


def training_with_personal(labelled: DataFrame, profile: DataFrame) -> DataFrame:
    """Training split plus every profile rating, tagged by source; nothing deduplicated."""
    base = (labelled.where(F.col("split") == TRAINING)
            .select("user_id", "item_id", "rating", F.lit("ratings").alias("source")))
    extra = profile.select("user_id", "item_id", "rating", F.lit("personal").alias("source"))
    return base.unionByName(extra)
