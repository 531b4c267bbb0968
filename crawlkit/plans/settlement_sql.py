"""DuckDB reference SQL for the settlement jobs."""

from crawlkit.plans.sql_views import AS_OF_SQL, BATCH_CTE


def strip_auth_sql(col: str) -> str:
    """Headers object without keys equal to 'authorization' ignoring case."""
    keys = f"(CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' THEN json_keys({col}) END)"
    has = f"coalesce(len(list_filter({keys}, lambda k: lower(k) = 'authorization')) > 0, false)"
    kept = (f"list_transform(list_filter({keys}, lambda k: lower(k) <> 'authorization'), "
            f"lambda k: '\"' || replace(k, '\"', '\\\"') || '\":' || json_extract({col}, '$.\"' || k || '\"')::VARCHAR)")
    return f"(CASE WHEN {has} THEN '{{' || array_to_string({kept}, ',') || '}}' ELSE {col} END)"


_WITH = f"WITH {BATCH_CTE.strip()},\n"
_DEAD = "(NOT ok AND retry_count + 1 >= 10)"

APPLY_RETRY_POLICY_SQL = f"""{_WITH}
x AS (SELECT 1)
SELECT id, token_id, resp_status,
       CASE WHEN ok THEN 'ok' WHEN retry_count + 1 >= 10 THEN 'dead' ELSE 'retry' END AS outcome,
       CASE WHEN ok THEN retry_count ELSE retry_count + 1 END AS retry_count
FROM batch
"""

ATTEMPT_HISTORY_SQL = f"""{_WITH}
x AS (SELECT 1)
SELECT id, base_object_url, url AS object_url, object_type, created_at, updated_at, token_id, params,
       {strip_auth_sql('headers')} AS headers,
       retry_count + 1 AS retry_count,
       CASE WHEN ok THEN 'processed' ELSE 'unprocessed' END AS state,
       CASE WHEN ok OR retry_count + 1 >= 10 THEN {AS_OF_SQL} END AS closed_at,
       CASE WHEN resp_error IS NULL OR resp_error = '' THEN NULL ELSE left(resp_error, 4096) END AS error
FROM batch
"""

MARK_DONE_SQL = f"""{_WITH}
fin AS (SELECT DISTINCT base_object_url AS url FROM batch
        WHERE (ok AND item_count < per_page) OR {_DEAD})
SELECT i.url, CASE WHEN f.url IS NOT NULL THEN 'DONE' ELSE i.comment_state END AS comment_state
FROM issue_backlog i LEFT JOIN fin f ON f.url = i.url
"""

REMOVE_SETTLED_SQL = f"""{_WITH}
settled AS (SELECT id FROM batch WHERE ok OR {_DEAD})
SELECT id, token_id, url, retry_count, execute_at, state FROM object_queue
WHERE id NOT IN (SELECT id FROM settled)
"""

SHIFT_THROTTLED_SQL = f"""{_WITH}
k AS (SELECT token_id, count(*) AS k FROM batch WHERE throttled GROUP BY token_id)
SELECT q.id, q.token_id, q.execute_at + to_milliseconds(coalesce(k.k, 0) * 7000) AS execute_at
FROM object_queue q LEFT JOIN k ON k.token_id = q.token_id
"""

REQUEUE_FAILED_SQL = f"""{_WITH}
tails AS (SELECT token_id, max(execute_at) AS tail FROM object_queue GROUP BY token_id),
moved AS (
  SELECT b.id, coalesce(t.tail, {AS_OF_SQL})
           + to_milliseconds(720 * row_number() OVER (PARTITION BY b.token_id ORDER BY b.id)) AS slot,
         b.retry_count + 1 AS attempt
  FROM batch b LEFT JOIN tails t ON t.token_id = b.token_id
  WHERE NOT b.ok AND b.retry_count + 1 < 10)
SELECT q.id, q.token_id,
       CASE WHEN m.id IS NULL THEN q.execute_at ELSE m.slot END AS execute_at,
       CASE WHEN m.id IS NULL THEN q.uuid END AS uuid,
       CASE WHEN m.id IS NULL THEN q.state ELSE 'unprocessed' END AS state,
       CASE WHEN m.id IS NULL THEN q.retry_count ELSE m.attempt END AS retry_count,
       q.updated_at
FROM object_queue q LEFT JOIN moved m ON m.id = q.id
"""

APPEND_NEXT_PAGES_SQL = f"""{_WITH}
tails AS (SELECT token_id, max(execute_at) AS tail FROM object_queue GROUP BY token_id)
SELECT b.id AS parent_id, b.token_id, b.url, b.base_object_url, b.page + 1 AS page, b.per_page,
       0 AS retry_count, 'unprocessed' AS state,
       coalesce(t.tail, {AS_OF_SQL})
         + to_milliseconds(720 * row_number() OVER (PARTITION BY b.token_id ORDER BY b.id)) AS execute_at
FROM batch b LEFT JOIN tails t ON t.token_id = b.token_id
WHERE b.ok AND b.item_count >= b.per_page
"""
