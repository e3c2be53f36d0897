"""Reference SQL (DuckDB dialect) for the queries in ``tastemap.plans.evaluation``."""

from tastemap.plans.inputs_sql import PERSONAL_CTE
from tastemap.plans.neighbourhood_sql import CAP_PER_USER_CTE, CLEAN_CTE

LABELLED_CTE = CLEAN_CTE + """,
labelled AS (
  SELECT *, CASE WHEN ((ts % 10) + 10) % 10 < 6 THEN 'training'
                 WHEN ((ts % 10) + 10) % 10 < 8 THEN 'validation'
                 ELSE 'test' END AS split
  FROM clean)"""

SPLIT_NAMES = """
names AS (SELECT * FROM (VALUES ('training'), ('validation'), ('test')) v(split))"""

DOT = "list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[]))"

RATING_STATS_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items FROM ratings"""

RATING_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM ratings),
pairs AS (SELECT user_id, item_id, count(*) AS c,
                 count(DISTINCT (rating, ts)) + max(CASE WHEN rating IS NULL AND ts IS NULL THEN 1 ELSE 0 END) AS v
          FROM r GROUP BY user_id, item_id)
SELECT (SELECT count(*) FROM r) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM r)) AS n_distinct_rows,
       (SELECT count(*) FROM pairs) AS n_pairs,
       (SELECT count(*) FROM pairs WHERE c > 1) AS n_repeated_pairs,
       (SELECT count(*) FROM (SELECT user_id, item_id FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM r)
                              GROUP BY user_id, item_id HAVING count(*) > 1)) AS n_conflicting_pairs,
       (SELECT count(*) FROM r WHERE rating IS NULL) AS n_null_rating,
       (SELECT count(*) FROM r WHERE rating IS NOT NULL AND NOT isfinite(rating)) AS n_nan_rating,
       (SELECT count(*) FROM r WHERE ts IS NULL) AS n_null_ts,
       (SELECT count(*) FROM r WHERE item_id NOT IN (SELECT item_id FROM titles)) AS n_unknown_item"""

APPROX_PAIR_VOLUME_EXACT_SQL = "WITH " + CLEAN_CTE + "," + CAP_PER_USER_CTE + """
SELECT sum(k * (k - 1) / 2)::BIGINT AS n_corating_rows
FROM (SELECT user_id, count(*) AS k FROM capped GROUP BY user_id)"""

SPLIT_RATINGS_SQL = "WITH " + LABELLED_CTE + """
SELECT user_id, item_id, rating, ts, split FROM labelled"""

SPLIT_COUNTS_SQL = "WITH " + LABELLED_CTE + "," + PERSONAL_CTE + "," + SPLIT_NAMES + """,
lab AS (SELECT split FROM labelled UNION ALL SELECT 'training' FROM profile)
SELECT n.split, count(lab.split) AS n FROM names n LEFT JOIN lab USING (split) GROUP BY n.split"""

TRAINING_WITH_PERSONAL_SQL = "WITH " + LABELLED_CTE + "," + PERSONAL_CTE + """
SELECT user_id, item_id, rating, 'ratings' AS source FROM labelled WHERE split = 'training'
UNION ALL
SELECT user_id, item_id, rating, 'personal' AS source FROM profile"""

_MEAN_CTE = """,
m AS (SELECT avg(rating) AS mean_rating FROM (
        SELECT rating FROM labelled WHERE split IN ('training', 'validation')
        UNION ALL SELECT rating FROM profile))"""

MEAN_BASELINE_RMSE_SQL = "WITH " + LABELLED_CTE + "," + PERSONAL_CTE + _MEAN_CTE + """
SELECT m.mean_rating,
       (SELECT sqrt(avg(pow(m.mean_rating - rating, 2))) FROM labelled WHERE split = 'test') AS baseline_rmse,
       (SELECT count(*) FROM labelled WHERE split = 'test') AS n_test
FROM m"""

COLD_START_REPORT_SQL = "WITH " + LABELLED_CTE + "," + SPLIT_NAMES + """,
f AS (SELECT l.split, u.id IS NULL AS no_u, i.id IS NULL AS no_i
      FROM labelled l LEFT JOIN user_factors u ON l.user_id = u.id
      LEFT JOIN item_factors i ON l.item_id = i.id)
SELECT n.split, count(f.split) AS n_total,
       count(f.split) FILTER (WHERE no_u) AS n_no_user,
       count(f.split) FILTER (WHERE no_i) AS n_no_item,
       count(f.split) FILTER (WHERE no_u OR no_i) AS n_cold
FROM names n LEFT JOIN f USING (split) GROUP BY n.split"""

ALS_PREDICT_SAVED_SQL = "WITH " + CLEAN_CTE + f"""
SELECT c.user_id, c.item_id, c.rating, {DOT} AS prediction
FROM clean c JOIN user_factors u ON c.user_id = u.id JOIN item_factors i ON c.item_id = i.id"""

_SCORED_CTE = f""",
scored AS (
  SELECT l.split, l.rating, {DOT} AS prediction
  FROM labelled l LEFT JOIN user_factors u ON l.user_id = u.id
  LEFT JOIN item_factors i ON l.item_id = i.id),
per_split AS (
  SELECT n.split, sum(pow(prediction - rating, 2)) AS sse,
         count(prediction) AS n_scored, count(scored.split) AS n_total
  FROM names n LEFT JOIN scored USING (split) GROUP BY n.split)"""

RMSE_SAVED_SQL = "WITH " + LABELLED_CTE + "," + SPLIT_NAMES + _SCORED_CTE + """
SELECT split,
       CASE WHEN n_scored > 0 THEN sqrt(sse / n_scored) END AS rmse,
       CASE WHEN n_total > 0 THEN sqrt(coalesce(sse, 0) / n_total) END AS rmse_all_rows,
       n_scored, n_total
FROM per_split"""

BASELINE_IMPROVEMENT_SAVED_SQL = ("WITH " + LABELLED_CTE + "," + SPLIT_NAMES + "," + PERSONAL_CTE
                                  + _SCORED_CTE + _MEAN_CTE + """,
t AS (SELECT CASE WHEN n_scored > 0 THEN sqrt(sse / n_scored) END AS model_rmse, n_scored, n_total
      FROM per_split WHERE split = 'test'),
b AS (SELECT sqrt(avg(pow(m.mean_rating - rating, 2))) AS baseline_rmse
      FROM labelled, m WHERE split = 'test')
SELECT model_rmse, baseline_rmse,
       CASE WHEN baseline_rmse <> 0 THEN (baseline_rmse - model_rmse) / baseline_rmse * 100 END
         AS improvement_pct,
       n_scored, n_total
FROM t, b""")

RATING_ACTIVITY_BY_MONTH_SQL = """
SELECT strftime(to_timestamp(ts), '%Y-%m') AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM ratings WHERE ts IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
GROUP BY 1"""
