"""DuckDB reference SQL for the storage jobs."""

from crawlkit.plans.reports_sql import COMMENTS_CTE
from crawlkit.plans.sql_views import AS_OF_SQL

_ENC = "url_encode({x})"

CLAIM_DUE_REQUESTS_SQL = f"""
WITH q AS (
  SELECT *, CASE WHEN json_valid(params) AND json_type(params) = 'OBJECT' THEN json_keys(params) END AS keys
  FROM object_queue
  WHERE state = 'unprocessed' AND uuid IS NULL
    AND execute_at >= {AS_OF_SQL} - INTERVAL 100 MILLISECOND
    AND execute_at < {AS_OF_SQL} + INTERVAL 100 MILLISECOND
    AND token_id IN (SELECT id FROM api_tokens))
SELECT id, token_id, execute_at, 'claim-1705276800000' AS batch_id,
       url || CASE WHEN coalesce(len(keys), 0) > 0 THEN '?' || array_to_string(list_transform(keys,
                lambda k: {_ENC.format(x='k')} || '=' || {_ENC.format(x="coalesce(json_extract_string(params, '$.\"' || k || '\"'), '')")}),
                '&') ELSE '' END AS request_url
FROM q
"""

EXPIRE_STALE_ROWS_SQL = f"""
SELECT id, token_id, url, state, retry_count, execute_at FROM object_queue
WHERE NOT coalesce(execute_at < {AS_OF_SQL} - INTERVAL 120 SECOND, false)
"""

LOAD_COMMENTS_SQL = f"""
WITH {COMMENTS_CTE.strip()}
SELECT comment_id, issue_url, user_login, user_id, user_type, author_association, created_at, updated_at, body
FROM c
"""
