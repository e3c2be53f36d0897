"""Metric and split edge cases, on rows made up for the tests."""

from __future__ import annotations

import math

from tastemap.operators import splits


def test_split_buckets_use_non_negative_remainder(spark):
    df = spark.createDataFrame([(1, i, 1.0, ts) for i, ts in enumerate([5, 6, 7, 8, 10, -3])],
                               "user_id bigint, item_id bigint, rating double, ts bigint")
    got = [r.split for r in splits.label_splits(df).orderBy("item_id").collect()]
    assert got == ["training", "validation", "validation", "test", "training", "validation"]


def test_split_counts_have_three_rows_even_when_empty(spark):
    empty = spark.createDataFrame([], "user_id bigint, item_id bigint, rating double, ts bigint")
    got = dict(splits.split_counts(splits.label_splits(empty)).collect())
    assert got == {"training": 0, "validation": 0, "test": 0}
