"""Reference SQL (DuckDB dialect) for the neighbourhood queries.

Each constant states in plain SQL what the matching query in
``tastemap.plans.neighbourhood`` returns, over views named after the tables
(``ratings``). The tests run both and compare rows.
"""

# Clean ratings: usable rows, one per (user, item), latest ts then highest rating.
CLEAN_CTE = """
clean AS (
  SELECT user_id, item_id, rating, ts FROM (
    SELECT user_id, item_id, rating, ts,
           row_number() OVER (PARTITION BY user_id, item_id
                              ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings
    WHERE ts IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)) t
  WHERE rn = 1)"""


def _cap_cte(name: str, by: str, other: str) -> str:
    return f"""
{name} AS (
  SELECT user_id, item_id, rating FROM (
    SELECT user_id, item_id, rating,
           row_number() OVER (PARTITION BY {by}
             ORDER BY md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)),
                      {other}) AS rn
    FROM clean) t
  WHERE rn <= 500)"""


CAP_PER_USER_CTE = _cap_cte("capped", "user_id", "item_id")
CAP_PER_ITEM_CTE = _cap_cte("capped", "item_id", "user_id")


def moments_cte(entity: str, via: str) -> str:
    p = entity[:-3]
    return f"""
pairs AS (
  SELECT a.{entity} AS {p}_a, b.{entity} AS {p}_b, a.{via}, a.rating AS x, b.rating AS y
  FROM capped a JOIN capped b ON a.{via} = b.{via} AND a.{entity} < b.{entity}),
moments AS (
  SELECT {p}_a, {p}_b, count(*) AS n_common, sum(x) AS sx, sum(y) AS sy,
         sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy
  FROM pairs GROUP BY {p}_a, {p}_b)"""


COSINE_EXPR = ("round(CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 "
               "ELSE sxy / (sqrt(sxx) * sqrt(syy)) END, 6)")
PEARSON_EXPR = """round(CASE
  WHEN sqrt(greatest(n_common * sxx - sx * sx, 0.0)) * sqrt(greatest(n_common * syy - sy * sy, 0.0)) = 0
  THEN 0.0
  ELSE (n_common * sxy - sx * sy)
       / (sqrt(greatest(n_common * sxx - sx * sx, 0.0)) * sqrt(greatest(n_common * syy - sy * sy, 0.0)))
  END, 6)"""


def sims_cte(entity: str) -> str:
    p = entity[:-3]
    return f"""
sims AS (SELECT {p}_a, {p}_b, {COSINE_EXPR} AS sim, n_common FROM moments)"""


def _neighbors_cte(entity: str, score: str = "sim") -> str:
    p = entity[:-3]
    return f"""
edges AS (
  SELECT {p}_a AS id, {p}_b AS neighbor_id, {score}, n_common FROM sims
  UNION ALL
  SELECT {p}_b AS id, {p}_a AS neighbor_id, {score}, n_common FROM sims),
nbrs AS (
  SELECT id AS {entity}, neighbor_id, {score}, n_common,
         CAST(round({score} * 1000000) AS BIGINT) AS w,
         CAST(row_number() OVER (PARTITION BY id
              ORDER BY {score} DESC, n_common DESC, neighbor_id ASC) AS INTEGER) AS rank
  FROM edges QUALIFY rank <= 50)"""


def item_graph(clean_cte: str) -> str:
    """CTEs up to the item neighbour table ``nbrs`` over a ``clean`` CTE."""
    return ("WITH " + clean_cte + "," + CAP_PER_USER_CTE + ","
            + moments_cte("item_id", "user_id") + "," + sims_cte("item_id") + ","
            + _neighbors_cte("item_id"))


def user_graph(clean_cte: str) -> str:
    """CTEs up to the user neighbour table ``nbrs`` over a ``clean`` CTE."""
    return ("WITH " + clean_cte + "," + CAP_PER_ITEM_CTE + ","
            + moments_cte("user_id", "item_id") + "," + sims_cte("user_id") + ","
            + _neighbors_cte("user_id"))


ITEM_GRAPH = item_graph(CLEAN_CTE)
USER_GRAPH = user_graph(CLEAN_CTE)

ITEM_SCORES_CTE = """,
scores AS (
  SELECT c.user_id, n.neighbor_id AS item_id,
         sum(n.w * c.rating) / sum(n.w) AS score, count(*) AS n_sources
  FROM capped c JOIN nbrs n ON c.item_id = n.item_id
  GROUP BY c.user_id, n.neighbor_id
  HAVING sum(n.w) <> 0)"""

USER_SCORES_CTE = """,
scores AS (
  SELECT n.user_id, c.item_id,
         sum(n.w * c.rating) / sum(n.w) AS score, count(*) AS n_neighbors
  FROM nbrs n JOIN clean c ON n.neighbor_id = c.user_id
  GROUP BY n.user_id, c.item_id
  HAVING sum(n.w) <> 0)"""


def top_per_user(n: int, unseen: bool) -> str:
    anti = ("WHERE NOT EXISTS (SELECT 1 FROM clean r "
            "WHERE r.user_id = s.user_id AND r.item_id = s.item_id)") if unseen else ""
    return f"""
SELECT user_id, rank, item_id, score FROM (
  SELECT s.user_id, s.item_id, s.score,
         CAST(row_number() OVER (PARTITION BY s.user_id
              ORDER BY s.score DESC, s.item_id DESC) AS INTEGER) AS rank
  FROM scores s {anti}) t
WHERE rank <= {n}"""


def _lists(n: int) -> str:
    return f"""
SELECT user_id, list(item_id ORDER BY rank) AS items FROM ({top_per_user(n, False)}) r
GROUP BY user_id"""


USER_HISTORIES_SQL = "WITH " + CLEAN_CTE + """
SELECT user_id, list({'item_id': item_id, 'rating': rating} ORDER BY item_id) AS items,
       count(*) AS n_items
FROM clean GROUP BY user_id"""

ITEM_RATERS_SQL = "WITH " + CLEAN_CTE + """
SELECT item_id, list({'user_id': user_id, 'rating': rating} ORDER BY user_id) AS users,
       count(*) AS n_users
FROM clean GROUP BY item_id"""

ITEM_RATER_CHUNKS_SQL = "WITH " + CLEAN_CTE + """, numbered AS (
SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY user_id) AS n FROM clean)
SELECT item_id, (n - 1) // 500 + 1 AS chunk,
       list({'user_id': user_id, 'rating': rating} ORDER BY user_id) AS users, count(*) AS n_users
FROM numbered GROUP BY item_id, chunk"""

CAP_ITEM_RATERS_SQL = "WITH " + CLEAN_CTE + "," + CAP_PER_ITEM_CTE + \
    "\nSELECT user_id, item_id, rating FROM capped"
CAP_USER_ITEMS_SQL = "WITH " + CLEAN_CTE + "," + CAP_PER_USER_CTE + \
    "\nSELECT user_id, item_id, rating FROM capped"

FILTER_MIN_SUPPORT_SQL = "WITH " + CLEAN_CTE + """
SELECT user_id, item_id, rating FROM clean
WHERE item_id IN (SELECT item_id FROM clean GROUP BY item_id HAVING count(*) >= 2)"""

USER_PAIRS_SQL = "WITH " + CLEAN_CTE + "," + CAP_PER_ITEM_CTE + """
SELECT a.user_id AS user_a, b.user_id AS user_b, a.item_id,
       a.rating AS rating_a, b.rating AS rating_b
FROM capped a JOIN capped b ON a.item_id = b.item_id AND a.user_id < b.user_id"""

ITEM_PAIRS_SQL = "WITH " + CLEAN_CTE + "," + CAP_PER_USER_CTE + """
SELECT a.item_id AS item_a, b.item_id AS item_b, a.user_id,
       a.rating AS rating_a, b.rating AS rating_b
FROM capped a JOIN capped b ON a.user_id = b.user_id AND a.item_id < b.item_id"""

USER_COSINE_SQL = ("WITH " + CLEAN_CTE + "," + CAP_PER_ITEM_CTE + ","
                   + moments_cte("user_id", "item_id") + "," + sims_cte("user_id")
                   + "\nSELECT user_a, user_b, sim, n_common FROM sims")
ITEM_COSINE_SQL = ("WITH " + CLEAN_CTE + "," + CAP_PER_USER_CTE + ","
                   + moments_cte("item_id", "user_id") + "," + sims_cte("item_id")
                   + "\nSELECT item_a, item_b, sim, n_common FROM sims")
USER_PEARSON_SQL = ("WITH " + CLEAN_CTE + "," + CAP_PER_ITEM_CTE + ","
                    + moments_cte("user_id", "item_id")
                    + f"\nSELECT user_a, user_b, {PEARSON_EXPR} AS pearson, n_common FROM moments")
ITEM_PEARSON_SQL = ("WITH " + CLEAN_CTE + "," + CAP_PER_USER_CTE + ","
                    + moments_cte("item_id", "user_id")
                    + f"\nSELECT item_a, item_b, {PEARSON_EXPR} AS pearson, n_common FROM moments")

USER_NEIGHBORS_SQL = USER_GRAPH + \
    "\nSELECT user_id, rank, neighbor_id, sim, n_common FROM nbrs"
ITEM_NEIGHBORS_SQL = ITEM_GRAPH + \
    "\nSELECT item_id, rank, neighbor_id, sim, n_common FROM nbrs"
ITEM_PEARSON_GRAPH = (
    "WITH " + CLEAN_CTE + "," + CAP_PER_USER_CTE + "," + moments_cte("item_id", "user_id")
    + f",\nsims AS (SELECT item_a, item_b, {PEARSON_EXPR} AS pearson, n_common FROM moments),"
    + _neighbors_cte("item_id", "pearson"))
ITEM_PEARSON_NEIGHBORS_SQL = (
    ITEM_PEARSON_GRAPH + "\nSELECT item_id, rank, neighbor_id, pearson, n_common FROM nbrs")

USER_CF_SCORES_SQL = USER_GRAPH + USER_SCORES_CTE + \
    "\nSELECT user_id, item_id, score, n_neighbors FROM scores"
ITEM_CF_SCORES_SQL = ITEM_GRAPH + ITEM_SCORES_CTE + \
    "\nSELECT user_id, item_id, score, n_sources FROM scores"

USER_CF_RECOMMEND_SQL = USER_GRAPH + USER_SCORES_CTE + top_per_user(100, False)
ITEM_CF_RECOMMEND_SQL = ITEM_GRAPH + ITEM_SCORES_CTE + top_per_user(500, False)
USER_CF_RECOMMEND_LISTS_SQL = USER_GRAPH + USER_SCORES_CTE + _lists(100)
ITEM_CF_RECOMMEND_LISTS_SQL = ITEM_GRAPH + ITEM_SCORES_CTE + _lists(500)
USER_CF_TOP10_UNSEEN_SQL = USER_GRAPH + USER_SCORES_CTE + top_per_user(10, True)
ITEM_CF_TOP10_UNSEEN_SQL = ITEM_GRAPH + ITEM_SCORES_CTE + top_per_user(10, True)

USER_PEARSON_NEIGHBORS_SQL = (
    "WITH " + CLEAN_CTE + "," + CAP_PER_ITEM_CTE + "," + moments_cte("user_id", "item_id")
    + f",\nsims AS (SELECT user_a, user_b, {PEARSON_EXPR} AS pearson, n_common FROM moments),"
    + _neighbors_cte("user_id", "pearson")
    + "\nSELECT user_id, rank, neighbor_id, pearson, n_common FROM nbrs")

ITEM_CF_TOP10_UNSEEN_PEARSON_SQL = ITEM_PEARSON_GRAPH + """,
scores AS (
  SELECT c.user_id, n.neighbor_id AS item_id, sum(n.w * c.rating) / sum(n.w) AS score
  FROM capped c JOIN nbrs n ON c.item_id = n.item_id WHERE n.pearson > 0
  GROUP BY c.user_id, n.neighbor_id)""" + top_per_user(10, True)

ITEM_CF_TOP10_EXPLAINED_SQL = ITEM_GRAPH + ITEM_SCORES_CTE + ", best AS (" + top_per_user(10, True) + """)
SELECT b.user_id, b.rank, b.item_id, t.title, c.item_id AS because_item_id, s.title AS because_title,
       c.rating, n.sim, n.w * c.rating / sum(n.w) OVER (PARTITION BY b.user_id, b.item_id) AS contribution
FROM best b JOIN capped c ON c.user_id = b.user_id
JOIN nbrs n ON n.item_id = c.item_id AND n.neighbor_id = b.item_id AND n.sim <> 0
LEFT JOIN titles t ON t.item_id = b.item_id LEFT JOIN titles s ON s.item_id = c.item_id"""
