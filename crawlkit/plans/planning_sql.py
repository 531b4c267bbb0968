"""DuckDB reference SQL for the planning jobs."""

from crawlkit.plans.sql_views import AS_OF_SQL

TOKEN_CAPACITY_SQL = f"""
SELECT t.id AS token_id, coalesce(q.n, 0) AS depth,
       coalesce(q.tail, {AS_OF_SQL} + INTERVAL 3 SECOND) AS last_execute
FROM api_tokens t
LEFT JOIN (SELECT token_id, count(*) AS n, max(execute_at) AS tail FROM object_queue GROUP BY token_id) q
  ON q.token_id = t.id
WHERE t.is_enable = true AND coalesce(q.n, 0) <= 50
"""

PENDING_BACKLOG_SQL = """
SELECT DISTINCT url FROM issue_backlog
WHERE comment_state = 'TO_DO'
  AND url NOT IN (SELECT base_object_url FROM object_queue)
"""

QUEUE_TAILS_SQL = """
SELECT token_id, max(execute_at) AS tail, count(*) AS rows FROM object_queue GROUP BY token_id
"""


def _plan_sql(queue_cte: str, threshold_clause: str) -> str:
    return f"""
WITH q AS ({queue_cte}),
cap AS (
  SELECT t.id AS token_id,
         coalesce(a.tail, {AS_OF_SQL} + INTERVAL 3 SECOND) AS last_execute,
         row_number() OVER (ORDER BY t.id) AS token_no
  FROM api_tokens t
  LEFT JOIN (SELECT token_id, count(*) AS n, max(execute_at) AS tail FROM q GROUP BY token_id) a
    ON a.token_id = t.id
  WHERE t.is_enable = true {threshold_clause}),
pending AS (
  SELECT url, row_number() OVER (ORDER BY url) AS rn FROM (
    SELECT DISTINCT url FROM issue_backlog WHERE comment_state = 'TO_DO'
      AND url NOT IN (SELECT base_object_url FROM q))),
kept AS (SELECT * FROM pending WHERE rn <= (SELECT count(*) FROM cap) * 150)
SELECT k.url AS base_object_url, c.token_id, k.url || '/comments' AS url, 'comments' AS object_type,
       0 AS retry_count, 'unprocessed' AS state, '{{"per_page": 100, "page": 1}}' AS params, '{{}}' AS headers,
       c.last_execute + to_milliseconds(((k.rn - 1) % 150 + 1) * 720) AS execute_at
FROM kept k JOIN cap c ON c.token_no = (k.rn - 1) // 150 + 1
"""


PLAN_REQUESTS_SQL = _plan_sql(
    "SELECT * FROM object_queue", "AND coalesce(a.n, 0) <= 50")

RESTART_QUEUE_SQL = f"""
SELECT base_object_url, token_id, url, retry_count, state, execute_at FROM ({_plan_sql(
    "SELECT * FROM object_queue WHERE false", "")})
"""

REBALANCE_ORPHANS_SQL = f"""
WITH cap AS (
  SELECT t.id AS token_id, coalesce(a.tail, {AS_OF_SQL} + INTERVAL 3 SECOND) AS last_execute,
         row_number() OVER (ORDER BY t.id) AS token_no
  FROM api_tokens t
  LEFT JOIN (SELECT token_id, count(*) AS n, max(execute_at) AS tail FROM object_queue GROUP BY token_id) a
    ON a.token_id = t.id
  WHERE t.is_enable = true AND coalesce(a.n, 0) <= 50),
orphans AS (
  SELECT id, token_id AS old_token_id, row_number() OVER (ORDER BY id) AS rn FROM object_queue
  WHERE state = 'unprocessed' AND uuid IS NULL
    AND token_id NOT IN (SELECT id FROM api_tokens WHERE is_enable = true))
SELECT o.id, o.old_token_id, c.token_id,
       c.last_execute + to_milliseconds(((o.rn - 1) % 150 + 1) * 720) AS execute_at
FROM orphans o JOIN cap c ON c.token_no = (o.rn - 1) // 150 + 1
WHERE o.rn <= (SELECT count(*) FROM cap) * 150
"""
