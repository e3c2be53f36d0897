"""Physical plan shape of the neighbourhood pipelines."""

from __future__ import annotations

import pytest

from tastemap.plans import neighbourhood


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [neighbourhood.item_cf_top10_unseen,
                                   neighbourhood.user_cf_top10_unseen,
                                   neighbourhood.item_cosine_table,
                                   neighbourhood.user_neighbors_table])
def test_no_python_and_no_cartesian_product(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_caps_and_top_k_limit_before_the_shuffle(spark, sf_small):
    plan = _plan(neighbourhood.item_cf_top10_unseen(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(neighbourhood.item_cosine_table(spark, sf_small))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double,ts:bigint>" in plan


@pytest.mark.parametrize("query", [neighbourhood.item_cosine_table, neighbourhood.user_pearson_table,
                                   neighbourhood.item_neighbors_table, neighbourhood.user_neighbors_table])
def test_pairs_are_summed_up_and_ranked_without_a_shuffle(spark, sf_small, query):
    above, dealt, _ = _plan(query(spark, sf_small)).partition("REPARTITION_BY_NUM")
    assert dealt and above.count("Exchange") == 1


def test_lists_are_dealt_anew_before_they_are_copied(spark, sf_small):
    plan = _plan(neighbourhood.item_neighbors_table(spark, sf_small))
    assert plan.count("REPARTITION_BY_NUM") == 2
