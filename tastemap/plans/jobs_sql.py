"""Reference SQL (DuckDB dialect) for the neighbourhood jobs in ``tastemap.plans.jobs``."""

from tastemap.plans.inputs_sql import PIPE_CTE
from tastemap.plans.neighbourhood_sql import (
    ITEM_SCORES_CTE, USER_SCORES_CTE, item_graph, top_per_user, user_graph)

# Clean input of the jobs: valid pipe lines, highest rating per (user, item).
PIPE_CLEAN_CTE = PIPE_CTE + """,
clean AS (SELECT uid AS user_id, iid AS item_id, max(r) AS rating
          FROM pipe WHERE reason IS NULL GROUP BY uid, iid)"""

USER_CF_JOB_SQL = user_graph(PIPE_CLEAN_CTE) + USER_SCORES_CTE + top_per_user(100, False)
ITEM_CF_JOB_SQL = item_graph(PIPE_CLEAN_CTE) + ITEM_SCORES_CTE + top_per_user(500, False)
