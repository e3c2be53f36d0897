"""Reference SQL (DuckDB dialect) for the queries in ``tastemap.plans.backtests``."""

from tastemap.plans.evaluation_sql import DOT, LABELLED_CTE
from tastemap.plans.inputs_sql import PERSONAL_CTE
from tastemap.plans.neighbourhood_sql import (
    CAP_PER_USER_CTE, COSINE_EXPR, ITEM_SCORES_CTE, USER_SCORES_CTE, item_graph, moments_cte, user_graph)

TRAINING_CTE = "clean AS (SELECT user_id, item_id, rating FROM all_labelled WHERE split = 'training')"


def _method(name: str, with_scores: str, predicted: str = "scores", listed: str = "scores") -> str:
    """One row for a method, given CTEs of its predictions and of the scores behind its lists."""
    return f"""(
{with_scores},
lists AS (
  SELECT s.user_id, s.item_id FROM {listed} s
  WHERE s.user_id IN (SELECT user_id FROM clean)
    AND NOT EXISTS (SELECT 1 FROM clean r WHERE r.user_id = s.user_id AND r.item_id = s.item_id)
  QUALIFY row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC, s.item_id DESC) <= 10),
test AS (SELECT * FROM all_labelled WHERE split = 'test')
SELECT '{name}' AS method, (SELECT count(*) FROM test) AS n_test,
       (SELECT count(*) FROM test t JOIN {predicted} s USING (user_id, item_id)) AS n_scored,
       (SELECT sqrt(avg(pow(s.score - t.rating, 2))) FROM test t JOIN {predicted} s USING (user_id, item_id)) AS rmse,
       (SELECT count(*) FROM test t JOIN lists USING (user_id, item_id)) AS n_hits,
       (SELECT count(DISTINCT item_id) FROM lists) AS n_items)"""


RECOMMENDER_BACKTEST_SQL = (
    "WITH " + LABELLED_CTE.replace("labelled AS", "all_labelled AS") + "," + PERSONAL_CTE + "\n" + " UNION ALL ".join([
        "SELECT * FROM " + _method("item_cf", item_graph(TRAINING_CTE) + ITEM_SCORES_CTE),
        "SELECT * FROM " + _method("user_cf", user_graph(TRAINING_CTE) + USER_SCORES_CTE),
        "SELECT * FROM " + _method("factors", f"""WITH {TRAINING_CTE}, scores AS (
  SELECT u.id AS user_id, i.id AS item_id, {DOT} AS score FROM user_factors u, item_factors i)"""),
        "SELECT * FROM " + _method("baseline", f"""WITH {TRAINING_CTE}, popular AS (
  SELECT u.user_id, i.item_id, i.n AS score FROM (SELECT DISTINCT user_id FROM clean) u,
         (SELECT item_id, count(*) AS n FROM clean GROUP BY item_id) i),
mean AS (SELECT avg(rating) AS score FROM (
  SELECT rating FROM all_labelled WHERE split <> 'test' UNION ALL SELECT rating FROM profile)),
guesses AS (SELECT user_id, item_id, mean.score FROM all_labelled, mean)""", "guesses", "popular")]))


def _year(year: int) -> str:
    latest = """SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating FROM ratings
  WHERE ts IS NOT NULL AND rating IS NOT NULL AND isfinite(rating) AND {} GROUP BY user_id, item_id"""
    begins, ends = (f"epoch(TIMESTAMP '{y}-01-01')" for y in (year, year + 1))
    return f"""SELECT * FROM (
{item_graph(f"clean AS ({latest.format(f'ts < {begins}')})")}{ITEM_SCORES_CTE},
test AS (SELECT * FROM ({latest.format(f'ts >= {begins} AND ts < {ends}')}) t ANTI JOIN clean USING (user_id, item_id))
SELECT {year} AS year, (SELECT count(*) FROM clean) AS n_train, (SELECT count(*) FROM test) AS n_test,
       (SELECT sqrt(avg(pow(rating - (SELECT avg(rating) FROM clean), 2))) FROM test) AS mean_rmse,
       (SELECT sqrt(avg(pow(s.score - t.rating, 2))) FROM test t JOIN scores s USING (user_id, item_id)) AS item_cf_rmse,
       (SELECT count(*) FROM test JOIN scores USING (user_id, item_id)) AS item_cf_scored,
       (SELECT count(*) FROM test WHERE user_id IN (SELECT user_id FROM clean)
                                    AND item_id IN (SELECT item_id FROM clean)) AS factor_scored)"""


# Without the factor model's error, which no SQL can state.
ROLLING_BACKTEST_SQL = "\nUNION ALL ".join(_year(y) for y in range(2020, 2025))


def _trial(k: int, least: int) -> str:
    return f"""
SELECT {k} AS k, {least} AS min_common, h.split, count(s.score) AS n_scored,
       round(sqrt(avg(pow(coalesce(s.score, (SELECT avg(rating) FROM clean)) - h.rating, 2))), 6) AS rmse
FROM all_labelled h LEFT JOIN (
  SELECT c.user_id, n.neighbor_id AS item_id, sum(n.w * c.rating) / sum(n.w) AS score
  FROM capped c JOIN (
    SELECT *, CAST(round(sim * 1000000) AS BIGINT) AS w FROM edges WHERE n_common >= {least}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sim DESC, n_common DESC, neighbor_id) <= {k}) n ON c.item_id = n.id
  GROUP BY c.user_id, n.neighbor_id HAVING sum(n.w) <> 0) s USING (user_id, item_id)
WHERE h.split <> 'training' GROUP BY h.split"""


ITEM_CF_GRID_SEARCH_SQL = (
    "WITH " + LABELLED_CTE.replace("labelled AS", "all_labelled AS") + f""",
trials AS (
WITH {TRAINING_CTE},""" + CAP_PER_USER_CTE + "," + moments_cte("item_id", "user_id") + f""",
sims AS (SELECT item_a, item_b, {COSINE_EXPR} AS sim, n_common FROM moments),
edges AS (SELECT item_a AS id, item_b AS neighbor_id, sim, n_common FROM sims
          UNION ALL SELECT item_b, item_a, sim, n_common FROM sims)
""" + " UNION ALL ".join(_trial(k, m) for k in (20, 50) for m in (1, 2, 5, 10)) + """),
ranked AS (SELECT *, row_number() OVER (ORDER BY rmse, k, min_common) = 1 AS chosen FROM trials WHERE split = 'validation')
SELECT r.k, r.min_common, r.n_scored, r.rmse AS validation_rmse, r.chosen, CASE WHEN r.chosen THEN t.rmse END AS test_rmse
FROM ranked r LEFT JOIN (SELECT * FROM trials WHERE split = 'test') t USING (k, min_common)""")
