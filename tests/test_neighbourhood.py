"""Golden values and properties of the neighbourhood operators.

The 11-rating matrix below is made up for the tests and small enough to
check by hand: users 1-5, items 10-50.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemap.operators.interactions import cap_interactions, filter_min_support
from tastemap.operators import partners
from tastemap.plans.neighbourhood import item_cf_recommend_from, user_cf_recommend_from

GOLDEN = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 2.0), (2, 40, 5.0),
          (3, 20, 5.0), (3, 30, 1.0), (3, 40, 2.0), (4, 10, 2.0), (5, 50, 3.0)]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, "user_id bigint, item_id bigint, rating double")


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_item_based_unseen_recommendations(golden):
    recs = _rows(item_cf_recommend_from(golden, k=50, n=10, exclude_seen=True),
                 "user_id", "rank", "item_id", "score")
    got = [(u, r, i, round(s, 6)) for u, r, i, s in recs]
    assert got == [(1, 1, 40, 4.115385), (2, 1, 30, 3.84699), (3, 1, 10, 2.663739),
                   (4, 1, 40, 2.0), (4, 2, 30, 2.0), (4, 3, 20, 2.0)]


def test_user_based_unseen_recommendations(golden):
    recs = _rows(user_cf_recommend_from(golden, k=50, n=10, exclude_seen=True),
                 "user_id", "rank", "item_id", "score")
    got = [(u, r, i, round(s, 6)) for u, r, i, s in recs]
    assert got == [(1, 1, 40, 3.716794), (2, 1, 30, 2.773372), (3, 1, 10, 4.519369),
                   (4, 1, 40, 5.0), (4, 2, 30, 4.0), (4, 3, 20, 2.5)]


def test_cap_keeps_exactly_n_and_is_repeatable(spark):
    rows = [(u, 7, 1.0) for u in range(1, 13)] + [(u, 8, 1.0) for u in range(1, 4)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    capped = cap_interactions(df, by="item_id", n=3)
    per_item = dict(capped.groupBy("item_id").count().collect())
    assert per_item == {7: 3, 8: 3}
    again = cap_interactions(df.repartition(5), by="item_id", n=3)
    assert sorted(capped.collect()) == sorted(again.collect())


def test_filter_min_support_drops_singletons(golden):
    kept = _rows(filter_min_support(golden, "item_id", 2), "item_id")
    assert (50,) not in kept and len(kept) == 10


def test_scores_stay_within_rating_range_for_positive_weights(spark, sf_small):
    from tastemap.plans.neighbourhood import item_cf_scores_table
    scores = item_cf_scores_table(spark, sf_small)
    bounds = scores.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= bounds[0] and bounds[1] <= 5.0 + 1e-9


def test_result_does_not_depend_on_partitioning(spark, sf_small):
    from tastemap.plans.neighbourhood import clean_view
    clean = clean_view(spark, sf_small)
    one = item_cf_recommend_from(clean, n=10, exclude_seen=True).collect()
    many = item_cf_recommend_from(clean.repartition(7), n=10, exclude_seen=True).collect()
    assert sorted(one) == sorted(many)


@pytest.mark.parametrize("recommend", [item_cf_recommend_from, user_cf_recommend_from])
def test_reached_items_are_ranked_where_they_are_listed(golden, recommend):
    plan = recommend(golden, n=10, exclude_seen=True)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Exchange" not in plan.split("Generate")[0]


def test_long_histories_are_scored_in_several_lists(spark, monkeypatch):
    df = spark.createDataFrame(GOLDEN, "user_id bigint, item_id bigint, rating double")
    whole = sorted(user_cf_recommend_from(df).collect())
    monkeypatch.setattr("tastemap.operators.scoring.LIST_LENGTH", 2)
    assert sorted(user_cf_recommend_from(df).collect()) == whole


def test_partners_do_not_depend_on_how_many_pairs_are_in_memory(monkeypatch):
    lists = [[i for i in range(20) if (u + i) % 3] for u in range(12)]
    batch = pa.RecordBatch.from_pydict({"_ids": lists, "_ratings": [[float((u * i) % 5) for i in ids] for u, ids in enumerate(lists)],
                                        "_groups": [[i % 2 for i in ids] for ids in lists]})
    blocks = list(partners._blocks(iter([batch])))
    assert len(blocks) == 2   # one for each group, however many of its items a list has

    def nearest() -> list[dict]:
        names = ["item_id", "rank", "neighbor_id", "sim", "n_common", "min_common"]
        return [r for b in blocks for found in partners._nearest(iter([b]), "cosine", 4, (1,), names) for r in found.to_pylist()]

    whole = nearest()
    monkeypatch.setattr(partners, "PAIRS_AT_ONCE", 20)
    assert len(whole) == 80 and nearest() == whole


def test_half_millionths_round_up():
    assert partners._rounded(np.array([0.1234565, -0.1234565, 0.12345649, 1.0, 0.0])).tolist() == [0.123457, -0.123457, 0.123456, 1.0, 0.0]


def test_lists_are_not_copied_for_each_rating(spark, sf_small):
    from tastemap.plans.neighbourhood import item_pearson_neighbors_table
    assert "posexplode" not in item_pearson_neighbors_table(spark, sf_small)._jdf.queryExecution().toString()


def test_capped_ratings_are_ranked_once_for_neighbours_and_scores(spark, sf_small):
    from tastemap.plans.neighbourhood import clean_view, item_neighbor_graph
    for df in item_neighbor_graph(clean_view(spark, sf_small)):
        assert "Window" not in df._jdf.queryExecution().toString()
