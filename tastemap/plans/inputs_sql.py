"""Reference SQL (DuckDB dialect) for the queries in ``tastemap.plans.inputs``."""


# Trim space, tab and CR around a string.
_WS = "chr(32) || chr(9) || chr(13)"
INT_RE = "^[+-]?[0-9]+$"
DEC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _int(f: str) -> str:
    return f"CASE WHEN regexp_matches({f}, '{INT_RE}') THEN TRY_CAST({f} AS BIGINT) END"


def _dec(f: str) -> str:
    return (f"CASE WHEN regexp_matches({f}, '{DEC_RE}') AND isfinite(TRY_CAST({f} AS DOUBLE)) "
            f"THEN TRY_CAST({f} AS DOUBLE) END")


def _fields(sep: str) -> str:
    return (f"list_transform(string_split(trim(value, {_WS}), '{sep}'), "
            f"lambda x: trim(x, {_WS}))")


def rating_lines_cte(table: str, name: str = "parsed") -> str:
    """Parsed ``user::item::rating::ts`` lines with the first failing check."""
    return f"""
{name}_f AS (SELECT *, {_fields('::')} AS f FROM {table}),
{name} AS (
  SELECT *,
    CASE WHEN len(f) < 4 THEN 'fields'
         WHEN uid IS NULL OR iid IS NULL THEN 'id'
         WHEN r IS NULL THEN 'rating'
         WHEN t IS NULL THEN 'ts' END AS reason
  FROM (SELECT *, {_int('f[1]')} AS uid, {_int('f[2]')} AS iid,
               {_dec('f[3]')} AS r, {_int('f[4]')} AS t FROM {name}_f) q)"""


PIPE_CTE = f"""
pf AS (SELECT *, {_fields('|')} AS f FROM pipe_lines),
pipe AS (
  SELECT *,
    CASE WHEN len(f) < 3 THEN 'fields'
         WHEN length(f[1]) = 0 OR length(f[2]) = 0 THEN 'id'
         WHEN r IS NULL THEN 'rating' END AS reason
  FROM (SELECT *, f[1] AS uid, f[2] AS iid, {_dec('f[3]')} AS r FROM pf) q)"""

TITLE_CTE = f"""
tf AS (SELECT *, {_fields('::')} AS f FROM title_lines),
tl AS (
  SELECT *, CASE WHEN len(f) < 2 THEN 'fields' WHEN iid IS NULL THEN 'id' END AS reason
  FROM (SELECT *, {_int('f[1]')} AS iid, f[2] AS title FROM tf) q),
per_id AS (
  SELECT iid, min(title) AS title, count(DISTINCT title) > 1 AS conflict
  FROM tl WHERE reason IS NULL GROUP BY iid)"""

PERSONAL_CTE = rating_lines_cte("personal_lines", "pl") + """,
profile AS (
  SELECT uid AS user_id, iid AS item_id, r AS rating, t AS ts
  FROM pl WHERE reason IS NULL AND r > 0)"""

CURRENT_RATINGS_SQL = """
SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts,
       count(*) AS n_rows
FROM ratings WHERE ts IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
GROUP BY user_id, item_id"""

READ_FEED_RATINGS_SQL = "WITH " + rating_lines_cte("rating_feed") + """
SELECT "offset", uid AS user_id, iid AS item_id, r AS rating, t AS ts
FROM parsed WHERE reason IS NULL"""

FEED_LINE_REJECTS_SQL = "WITH " + rating_lines_cte("rating_feed") + """
SELECT "offset", value, reason FROM parsed WHERE reason IS NOT NULL"""

READ_PIPE_RATINGS_SQL = "WITH " + PIPE_CTE + """
SELECT uid AS user_id, iid AS item_id, r AS rating FROM pipe WHERE reason IS NULL"""

PIPE_LINE_REJECTS_SQL = "WITH " + PIPE_CTE + """
SELECT value, reason FROM pipe WHERE reason IS NOT NULL"""

PIPE_CURRENT_RATINGS_SQL = "WITH " + PIPE_CTE + """
SELECT uid AS user_id, iid AS item_id, max(r) AS rating, count(*) AS n_lines
FROM pipe WHERE reason IS NULL GROUP BY uid, iid"""

PIPE_RATING_STATS_SQL = "WITH " + PIPE_CTE + """
SELECT count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(DISTINCT CASE WHEN reason IS NULL THEN (uid, iid) END) AS n_pairs,
       count(DISTINCT CASE WHEN reason IS NULL THEN uid END) AS n_users,
       count(DISTINCT CASE WHEN reason IS NULL THEN iid END) AS n_items
FROM pipe"""

READ_TITLE_LINES_SQL = "WITH " + TITLE_CTE + """
SELECT iid AS item_id, title FROM per_id WHERE NOT conflict"""

TITLE_LINE_REJECTS_SQL = "WITH " + TITLE_CTE + """
SELECT value, coalesce(reason, CASE WHEN p.conflict THEN 'conflict' END) AS reason
FROM tl LEFT JOIN per_id p USING (iid)
WHERE reason IS NOT NULL OR p.conflict"""

READ_PERSONAL_RATINGS_SQL = "WITH " + PERSONAL_CTE + """
SELECT user_id, item_id, rating, ts FROM profile"""
