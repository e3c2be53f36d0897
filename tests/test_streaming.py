"""Streaming jobs: several epochs and a restart give the same tables as one batch run."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tastemap.operators.factors import normal_equations, solved
from tastemap.sources.tables import read_factors
from tastemap.streaming import counts, current, drift, factors, ingest, similarity, streams_sql
from tastemap.streaming.feed import run_to_end
from tests.conftest import assert_same_rows, duck


def _land(feed_file: str, folder: str, parts: list[tuple[int, int]]) -> None:
    """Copy offset ranges of the feed into separate files, as landings would arrive."""
    table = pq.read_table(feed_file)
    offsets = table.column("offset").to_pylist()
    for n, (lo, hi) in enumerate(parts):
        mask = [lo <= o < hi for o in offsets]
        pq.write_table(table.filter(mask), os.path.join(folder, f"part-{n:03d}.parquet"))


@pytest.fixture()
def landing(sf_odd):
    feed = os.path.join(sf_odd, "rating_feed.parquet")
    n = pq.read_metadata(feed).num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n + 1]
    root = tempfile.mkdtemp(prefix="tastemap-landing-")
    return feed, root, [(cuts[i], cuts[i + 1]) for i in range(4)]


def _oracle(sf_odd, sql):
    return duck(sf_odd).execute(sql).fetchall()


def test_ingest_survives_restart(spark, sf_odd, landing):
    feed, root, parts = landing
    land, out, ckpt = (os.path.join(root, x) for x in ("land", "out", "ckpt"))
    os.makedirs(land)
    _land(feed, land, parts[:2])
    ingest.ingest_feed(spark, land, out, ckpt, max_files_per_trigger=1)
    _land(feed, land, parts)               # the rest lands; the job restarts
    table = ingest.ingest_feed(spark, land, out, ckpt, max_files_per_trigger=1)
    assert_same_rows(table.collect(), _oracle(sf_odd, streams_sql.INGEST_RATING_FEED_STREAM_SQL))
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    rejected = sum(n for reason, n in _oracle(sf_odd, streams_sql.STREAM_REJECT_COUNTS_SQL)
                   if reason != "valid")
    assert quarantined == rejected


def test_upsert_over_epochs_and_restart(spark, sf_odd, landing):
    feed, root, parts = landing
    land, out, ckpt = (os.path.join(root, x) for x in ("land", "out", "ckpt"))
    os.makedirs(land)
    _land(feed, land, parts[:1])
    run_to_end(current.start_current_ratings(spark, land, out, ckpt, max_files_per_trigger=1,
                                             compact_every=2))
    _land(feed, land, parts)
    run_to_end(current.start_current_ratings(spark, land, out, ckpt, max_files_per_trigger=1,
                                             compact_every=2))
    assert os.path.isdir(os.path.join(out, "snapshots", "commits", "batch_id=3"))
    assert_same_rows(current.read_current_ratings(spark, out).collect(),
                     _oracle(sf_odd, streams_sql.UPSERT_CURRENT_RATINGS_SQL))


@pytest.mark.parametrize("start,read,sql", [
    (counts.start_split_counts, counts.read_split_counts, streams_sql.STREAM_SPLIT_COUNTS_SQL),
    (counts.start_reject_counts, counts.read_reject_counts, streams_sql.STREAM_REJECT_COUNTS_SQL),
    (counts.start_rating_stats, counts.read_rating_stats, streams_sql.STREAM_RATING_STATS_SQL),
])
def test_running_counts_over_epochs_and_restart(spark, sf_odd, landing, start, read, sql):
    feed, root, parts = landing
    land, out, ckpt = (os.path.join(root, x) for x in ("land", "out", "ckpt"))
    os.makedirs(land)
    for upto in (2, 4):
        _land(feed, land, parts[:upto])
        queries = start(spark, land, out, ckpt, max_files_per_trigger=1)
        for q in queries if isinstance(queries, list) else [queries]:
            run_to_end(q)
    assert_same_rows(read(spark, out).collect(), _oracle(sf_odd, sql))


@pytest.mark.parametrize("compact_every", [2, 0])
def test_incremental_cosine_and_lists_equal_batch_results(spark, sf_odd, landing, compact_every):
    feed, root, parts = landing
    land, state, ckpt = (os.path.join(root, x) for x in ("land", "state", "ckpt"))
    os.makedirs(land)
    _land(feed, land, parts[:3])
    run_to_end(similarity.start_incremental(spark, land, state, ckpt, with_lists=True,
                                            max_files_per_trigger=1,
                                            compact_every=compact_every))
    _land(feed, land, parts)
    run_to_end(similarity.start_incremental(spark, land, state, ckpt, with_lists=True,
                                            max_files_per_trigger=1,
                                            compact_every=compact_every))
    if compact_every:
        assert os.path.isdir(os.path.join(state, "snapshots", "commits", "batch_id=3"))
    assert_same_rows(similarity.read_similarities(spark, state).collect(),
                     _oracle(sf_odd, streams_sql.INCREMENTAL_ITEM_COSINE_SQL), "cosine")
    assert_same_rows(similarity.read_lists(spark, state).collect(),
                     _oracle(sf_odd, streams_sql.STREAM_ITEM_CF_TOP10_UNSEEN_SQL), "lists")


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_replaying_a_compacted_epoch_changes_nothing(spark, tmp_path, adaptive):
    """The process may stop after a snapshot is committed, before its epoch is logged."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        lines = spark.createDataFrame([(u, i, float(1 + (u * i + e) % 5), 100 * e + i, e) for e in range(2) for u in range(3)
                                       for i in range(3)], "user_id long, item_id long, rating double, ts long, epoch int") \
            .withColumn("offset", F.col("ts") * 10 + F.col("user_id"))
        table, state = str(tmp_path / "table"), str(tmp_path / "state")
        upsert, process = current.upsert_writer(table, 2), similarity.epoch_processor(state, compact_every=2)

        def run(epoch):
            so_far = lines.where(F.col("epoch") <= epoch).drop("epoch")
            upsert(current.current_updates(so_far), epoch)
            process(lines.where(F.col("epoch") == epoch).drop("epoch"), epoch)

        def results():
            return [sorted(map(tuple, df.collect())) for df in (
                current.read_current_ratings(spark, table), similarity.read_similarities(spark, state))]

        for epoch in range(2):
            run(epoch)
        once = results()
        run(1)
        assert results() == once and len(once[0]) == 9 and once[1]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_drift_over_epochs_and_restart(spark, sf_odd, landing):
    feed, root, parts = landing
    land, out, ckpt = (os.path.join(root, x) for x in ("land", "out", "ckpt"))
    os.makedirs(land)
    saved = [read_factors(spark, sf_odd, side) for side in ("user", "item")]
    for upto in (2, 4):
        _land(feed, land, parts[:upto])
        run_to_end(drift.start_model_drift(spark, land, out, ckpt, *saved, max_files_per_trigger=1))
    assert_same_rows(drift.read_model_drift(spark, out).collect(), _oracle(sf_odd, streams_sql.STREAM_MODEL_DRIFT_SQL))


def test_current_factors_over_epochs_equal_exact_solves(spark, sf_odd, landing):
    """Over several epochs, landed out of order, with a restart and a replayed epoch."""
    feed, root, parts = landing
    land, state, ckpt = (os.path.join(root, x) for x in ("land", "state", "ckpt"))
    os.makedirs(land)
    saved = {side: read_factors(spark, sf_odd, side) for side in ("user", "item")}
    for upto in (2, 4):
        _land(feed, land, parts[::-1][:upto])
        run_to_end(factors.start_current_factors(spark, land, state, ckpt, saved["user"], saved["item"], max_files_per_trigger=1))
    valid = factors.valid_stream(spark.read.parquet(feed))
    factors.epoch_processor(state, saved["user"], saved["item"])(valid.limit(50), 4)  # the same lines once more change nothing
    rows = {(r.side, r.id): r for r in factors.read_current_factors(spark, state).collect()}
    ratings = (current.current_updates(valid).select("user_id", "item_id", "latest.rating"))
    seen = 0
    for side, other in (("user", "item"), ("item", "user")):
        exact = normal_equations(ratings, saved[other], f"{side}_id", f"{other}_id", 8)
        for r in exact.select(F.col(f"{side}_id").alias("id"), "n", solved(8, 0.1).alias("features")).collect():
            seen += 1
            assert rows[side, r.id].n == r.n and rows[side, r.id].features == pytest.approx(r.features, abs=1e-8)
    assert seen == len(rows)
