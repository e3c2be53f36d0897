"""Source mixing against its definition. All texts are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from tastemap.llm import source_mixing

SCHEMA = "doc_id bigint, source string, text string, size int, place string"


def corpus() -> list[tuple]:
    rng = np.random.default_rng(2)
    rows = [(i, [None, "a", "b", "é", "B"][min(4, int(rng.geometric(0.5)) - 1)], "  w\t".join(["x"] * int(rng.integers(0, 900))) + " ", i, "p")
            for i in range(400)]
    return rows + [rows[5]] * 3 + [(None, "a", "no key", 0, "p"), (1001, "b", None, 0, "p"), (1002, "b", "y " * 70_000, 0, "p"), (1003, "empty", "", 0, "p")]


def test_turns_take_exactly_the_target():
    rng = np.random.default_rng(3)
    for _ in range(2_000):
        size, length = int(rng.integers(1, 200)), int(rng.integers(1, 40))
        target = int(rng.integers(0, 3 * size + 1))
        turns, drawn, last = source_mixing._turns(size, target, length, rng)
        blocks, taken, turn = -(-size // length), 0, 0
        for count, factor, shift in turns:
            own = [(factor * t + shift) % blocks for t in range(count)]
            assert len(set(own)) == count  # no block twice in a permutation
            for block in own:
                turn += 1
                taken += min(size - block * length, last if turn == drawn else length)
        assert (taken, turn) == (target, drawn)


def test_splitting_tree_deals_every_block_once():
    blocks = np.array([1000, 10, 0, 333])
    quotas = source_mixing.splitting_tree(blocks, 7, np.random.default_rng(1))
    assert (quotas.sum(axis=0) == blocks).all() and quotas.min() >= 0 and np.ptp(quotas.sum(axis=1)) <= 1
    assert abs(quotas[:, 0] - 1000 / 7).max() < 10  # hypergeometric: a standard deviation of about two


def test_targets_stop_at_three_copies():
    assert source_mixing.target_words([100, 10, 90], [1, 1, 1]) == [85.0, 30.0, 85.0]
    assert source_mixing.target_words([1000, 1, 10], [1, 5, 5]) == [978.0, 3.0, 30.0]
    assert source_mixing.target_words([], []) == [] and source_mixing.target_words([0, 0], [1, 2]) == [0.0, 0.0]


def test_report_keeps_to_the_targets(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = source_mixing.mixing_report(docs).toPandas()
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[2] or "")) for r in rows}
    source = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    got["source"] = [source[None if np.isnan(i) else int(i)] for i in got.doc_id]
    assert all(s == size[None if np.isnan(i) else int(i)] for i, s in zip(got.doc_id, got["size"]))
    assert (got.taken <= 3 * got["size"]).all()
    sums = got.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (sums["size"] == sums.source_size).all() and (abs(sums.taken - sums.target) <= 0.5).all()
    assert abs(sums.target.sum() - sums["size"].sum()) < 1e-6
    again = source_mixing.mixing_report(docs.repartition(3)).toPandas()
    assert sorted(again.taken) == sorted(got.taken)


def test_mixed_texts_are_whole_or_cut_between_words(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    mixed = source_mixing.mix_sources(docs, (1,), 4)
    assert mixed.columns == ["shard", *docs.columns]
    got = mixed.toPandas()
    assert set(got.shard) <= {0, 1, 2, 3}
    # With equal weights the source with the long document is cut somewhere, and no word of any text is changed.
    report = source_mixing.mixing_report(docs, (1,), 4)
    assert sum(len(t.split()) for t in got.text) == report.agg(F.sum("taken")).first()[0]
    assert set(got.text[got.doc_id == 1002].str.strip().str.replace(r"(y )*y", "y", regex=True)) <= {"y"}
    whole = {r[2] for r in corpus()}
    draws = report.agg(F.sum("taken")).first()[0] / source_mixing.BLOCK_WORDS + 5 * 3  # and a part for each source and copy
    assert sum(t not in whole for t in got.text) <= 2 * draws
    assert source_mixing.mix_sources(docs.limit(0), (1,), 4).count() == 0
    assert source_mixing.mixing_report(docs.limit(0)).count() == 0
