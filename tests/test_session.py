"""Storage helpers: the checkpoint folder, materialised tables and stream paths."""

from __future__ import annotations

import os

from tastemap.session import checkpoint_root, materialize, scratch_path
from tastemap.streaming.feed import stream_path


def test_checkpoint_root_uses_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second and first.startswith(root.rstrip("/"))


def test_materialize_round_trips_and_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id", "id * id AS sq")
    back = materialize(df, "roundtrip")
    assert sorted(back.collect()) == sorted(df.collect())
    plan = back._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan


def test_stream_path_globs_single_files_only(tmp_path):
    folder = str(tmp_path)
    assert stream_path(folder) == folder
    assert stream_path(os.path.join(folder, "feed.parquet")) == os.path.join(folder, "feed.parque[t]")
    assert stream_path(os.path.join(folder, "*.parquet")) == os.path.join(folder, "*.parquet")
