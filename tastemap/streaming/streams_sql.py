"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from tastemap.plans.evaluation_sql import DOT
from tastemap.plans.inputs_sql import rating_lines_cte
from tastemap.plans.neighbourhood_sql import (
    CAP_PER_USER_CTE, ITEM_SCORES_CTE, item_graph, moments_cte, sims_cte, top_per_user)

FEED_CTE = rating_lines_cte("rating_feed")
VALID_CTE = FEED_CTE + """,
valid AS (SELECT "offset", arrived, uid AS user_id, iid AS item_id, r AS rating, t AS ts
          FROM parsed WHERE reason IS NULL)"""
FEED_CLEAN_CTE = VALID_CTE + """,
clean AS (SELECT user_id, item_id, arg_max(rating, (ts, "offset")) AS rating
          FROM valid GROUP BY user_id, item_id)"""

INGEST_RATING_FEED_STREAM_SQL = "WITH " + VALID_CTE + """
SELECT "offset", user_id, item_id, rating, ts, CAST(arrived AS TIMESTAMP) AS arrived FROM valid"""

UPSERT_CURRENT_RATINGS_SQL = "WITH " + VALID_CTE + """
SELECT user_id, item_id, arg_max(rating, (ts, "offset")) AS rating, max(ts) AS ts,
       arg_max("offset", (ts, "offset")) AS updated_offset, count(*) AS n_lines
FROM valid GROUP BY user_id, item_id"""

STREAM_RATING_STATS_SQL = "WITH " + VALID_CTE + """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items FROM valid"""

STREAM_SPLIT_COUNTS_SQL = "WITH " + VALID_CTE + """,
names AS (SELECT * FROM (VALUES ('training'), ('validation'), ('test')) v(split)),
lab AS (SELECT CASE WHEN ((ts % 10) + 10) % 10 < 6 THEN 'training'
                    WHEN ((ts % 10) + 10) % 10 < 8 THEN 'validation' ELSE 'test' END AS split
        FROM valid)
SELECT n.split, count(lab.split) AS n FROM names n LEFT JOIN lab USING (split) GROUP BY n.split"""

STREAM_REJECT_COUNTS_SQL = "WITH " + FEED_CTE + """
SELECT coalesce(reason, 'valid') AS reason, count(*) AS n FROM parsed GROUP BY 1"""

INCREMENTAL_ITEM_COSINE_SQL = ("WITH " + FEED_CLEAN_CTE + "," + CAP_PER_USER_CTE + ","
                               + moments_cte("item_id", "user_id") + "," + sims_cte("item_id")
                               + "\nSELECT item_a, item_b, sim, n_common FROM sims")

STREAM_ITEM_CF_TOP10_UNSEEN_SQL = item_graph(FEED_CLEAN_CTE) + ITEM_SCORES_CTE + top_per_user(10, True)

STREAM_MODEL_DRIFT_SQL = "WITH " + VALID_CTE + f""",
counted AS (SELECT user_id, item_id, rating, arg_min(CAST(arrived AS TIMESTAMP), "offset") AS arrived
            FROM valid GROUP BY user_id, item_id, rating, ts),
scored AS (SELECT CAST(date_trunc('month', c.arrived) AS DATE) AS month, c.rating, {DOT} AS prediction,
                  CASE WHEN prediction IS NOT NULL THEN c.rating END AS own
           FROM counted c LEFT JOIN user_factors u ON c.user_id = u.id LEFT JOIN item_factors i ON c.item_id = i.id)
SELECT month, count(*) AS n_ratings, count(prediction) AS n_scored,
       round(sqrt(avg(pow(prediction - rating, 2))), 6) AS model_rmse, round(sqrt(var_pop(own)), 6) AS mean_rmse
FROM scored GROUP BY month"""
