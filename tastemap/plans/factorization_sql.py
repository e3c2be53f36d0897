"""Reference SQL (DuckDB dialect) for the exact queries in ``tastemap.plans.factorization``."""

from tastemap.plans.evaluation_sql import DOT
from tastemap.plans.inputs_sql import PERSONAL_CTE
from tastemap.plans.neighbourhood_sql import CLEAN_CTE

UNRATED_CANDIDATES_SQL = "WITH " + PERSONAL_CTE + """
SELECT u.user_id, t.item_id
FROM (SELECT DISTINCT user_id FROM profile) u CROSS JOIN titles t
WHERE NOT EXISTS (SELECT 1 FROM profile p WHERE p.user_id = u.user_id AND p.item_id = t.item_id)"""

ALS_BATCH_RECOMMEND_SAVED_SQL = f"""
SELECT user_id, rank, item_id, prediction FROM (
  SELECT u.id AS user_id, i.id AS item_id, {DOT} AS prediction,
         CAST(row_number() OVER (PARTITION BY u.id ORDER BY {DOT} DESC, i.id DESC) AS INTEGER) AS rank
  FROM user_factors u CROSS JOIN item_factors i
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.id AND r.item_id = i.id)) t
WHERE rank <= 10"""

ALS_PERSONAL_RECOMMEND_SAVED_SQL = "WITH " + PERSONAL_CTE + f"""
SELECT user_id, rank, item_id, title, prediction FROM (
  SELECT u.id AS user_id, i.id AS item_id, t.title, {DOT} AS prediction,
         CAST(row_number() OVER (PARTITION BY u.id ORDER BY {DOT} DESC, i.id DESC) AS INTEGER) AS rank
  FROM (SELECT * FROM user_factors WHERE id IN (SELECT user_id FROM profile)) u
  CROSS JOIN item_factors i JOIN titles t ON t.item_id = i.id
  WHERE NOT EXISTS (SELECT 1 FROM profile p WHERE p.user_id = u.id AND p.item_id = i.id)) q
WHERE rank <= 50"""

SIMILAR_ITEMS_SAVED_SQL = """
WITH sized AS (
  SELECT id, CAST(features AS DOUBLE[]) AS f,
         sqrt(list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[]))) AS size
  FROM item_factors),
pairs AS (
  SELECT a.id AS item_id, b.id AS neighbor_id,
         round(CASE WHEN a.size * b.size = 0 THEN 0 ELSE list_dot_product(a.f, b.f) / (a.size * b.size) END, 9) AS cosine
  FROM sized a JOIN sized b ON a.id <> b.id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY cosine DESC, neighbor_id) AS INTEGER) AS rank,
       neighbor_id, cosine
FROM pairs QUALIFY rank <= 50"""

NEW_TITLES_TOP10_SQL = "WITH " + CLEAN_CTE + """,
genre AS (SELECT DISTINCT item_id, g FROM (
  SELECT item_id, trim(unnest(string_split(genres, '|')), chr(32) || chr(9) || chr(13)) AS g FROM titles) t WHERE g NOT IN ('', '(unknown)')),
taste AS (SELECT user_id, g, avg(rating) AS taste FROM clean JOIN genre USING (item_id) GROUP BY user_id, g),
scores AS (
  SELECT user_id, item_id, round(avg(taste), 9) AS score FROM taste JOIN genre USING (g)
  WHERE item_id NOT IN (SELECT id FROM item_factors) GROUP BY user_id, item_id)
SELECT s.user_id, CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC, s.item_id DESC) AS INTEGER) AS rank,
       s.item_id, t.title, s.score
FROM scores s JOIN titles t USING (item_id)
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = s.user_id AND r.item_id = s.item_id) QUALIFY rank <= 10"""
