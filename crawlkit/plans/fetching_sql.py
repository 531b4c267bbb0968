"""DuckDB reference SQL for the fetch jobs, answered by the recorded responses."""

from crawlkit.plans.sql_views import AS_OF_SQL, OK_SQL, PAGE_SQL, PER_PAGE_SQL

# Latest recorded answer per (url, page, per_page).
RECORDED_CTE = f"""
rec AS (
  SELECT url, page, per_page, resp_status, resp_text, ok, n FROM (
    SELECT url, {PAGE_SQL} AS page, {PER_PAGE_SQL} AS per_page, resp_status, resp_text,
           {OK_SQL} AS ok, CASE WHEN {OK_SQL} THEN json_array_length(resp_text) END AS n,
           row_number() OVER (PARTITION BY url, {PAGE_SQL}, {PER_PAGE_SQL}
                              ORDER BY begin_timestamp DESC, resp_status DESC,
                                       resp_text DESC NULLS LAST) AS rk
    FROM fetch_responses)
  WHERE rk = 1)"""

FETCH_PAGES_SQL = f"""
WITH {RECORDED_CTE.strip()},
q AS (SELECT id, token_id, url, {PAGE_SQL} AS page, {PER_PAGE_SQL} AS per_page FROM object_queue
      WHERE token_id IN (SELECT id FROM api_tokens))
SELECT q.id, q.token_id, q.url, q.page, coalesce(r.resp_status, 404) AS resp_status,
       CASE WHEN r.url IS NULL THEN '{{"message": "Not Found"}}' ELSE r.resp_text END AS resp_text,
       NULL::VARCHAR AS error
FROM q LEFT JOIN rec r ON r.url = q.url AND r.page = q.page AND r.per_page = q.per_page
"""

WALK_CTE = f"""{RECORDED_CTE.strip()},
seeds AS (SELECT DISTINCT url || '/comments' AS url FROM issue_backlog WHERE comment_state = 'TO_DO'),
ans AS (SELECT url, page, resp_status, ok, n FROM rec
        WHERE per_page = 100 AND page >= 1 AND url IN (SELECT url FROM seeds)),
run AS (SELECT url, max(page) AS last_full FROM (
          SELECT url, page, row_number() OVER (PARTITION BY url ORDER BY page) AS rn
          FROM ans WHERE n = 100)
        WHERE page = rn GROUP BY url),
stop AS (SELECT s.url, coalesce(r.last_full, 0) + 1 AS last_page FROM seeds s LEFT JOIN run r ON r.url = s.url),
pages AS (SELECT url, unnest(range(1, last_page + 1)) AS page, last_page FROM stop),
walk AS (
  SELECT p.url, p.page::INTEGER AS page, coalesce(a.resp_status, 404) AS resp_status,
         coalesce(a.ok, false) AS ok, coalesce(a.n, 0)::INTEGER AS item_count, p.page = p.last_page AS is_last
  FROM pages p LEFT JOIN ans a ON a.url = p.url AND a.page = p.page)"""

FETCH_ALL_PAGES_SQL = f"""
WITH {WALK_CTE}
SELECT url, page, resp_status, item_count, is_last FROM walk
"""

CRAWL_UNTIL_DONE_SQL = f"""
WITH {WALK_CTE}
SELECT regexp_replace(url, '/comments$', '') AS url,
       CASE WHEN bool_or(is_last AND ok) THEN 'complete' ELSE 'dead' END AS outcome,
       count(*) FILTER (WHERE ok) AS pages_ok, coalesce(sum(item_count) FILTER (WHERE ok), 0)::BIGINT AS items
FROM walk GROUP BY 1
"""

# A queued request ends at the first page from its own on that is not a full one: an ok page
# ends it at once, a failing one after its last retry.
DRAIN_QUEUE_SQL = f"""
WITH {RECORDED_CTE.strip()},
q AS (SELECT id, url, {PAGE_SQL} AS page, {PER_PAGE_SQL} AS per_page, retry_count,
             CASE WHEN execute_at < {AS_OF_SQL} - INTERVAL 120 SECOND THEN 'expired'
                  WHEN state <> 'unprocessed' OR uuid IS NOT NULL OR execute_at IS NULL
                       OR token_id NOT IN (SELECT id FROM api_tokens) THEN 'left' END AS unserved
      FROM object_queue),
ends AS (
  SELECT url, per_page, page FROM rec WHERE NOT coalesce(n >= per_page, false)
  UNION SELECT url, per_page, page + 1 FROM rec r WHERE n >= per_page
    AND NOT EXISTS (SELECT 1 FROM rec x WHERE x.url = r.url AND x.per_page = r.per_page AND x.page = r.page + 1)
  UNION SELECT url, per_page, page FROM q
    WHERE NOT EXISTS (SELECT 1 FROM rec x WHERE x.url = q.url AND x.per_page = q.per_page AND x.page = q.page)),
last AS (SELECT q.id, min(e.page) AS stop FROM q JOIN ends e ON e.url = q.url AND e.per_page = q.per_page AND e.page >= q.page GROUP BY q.id),
served AS (
  SELECT q.id, l.stop - q.page AS full_pages, coalesce(e.ok, false) AS ok,
         greatest(1, 10 - CASE WHEN l.stop = q.page THEN q.retry_count ELSE 0 END) AS failures,
         (SELECT coalesce(sum(r.n), 0) FROM rec r WHERE r.url = q.url AND r.per_page = q.per_page AND r.page BETWEEN q.page AND l.stop) AS items
  FROM q JOIN last l USING (id) LEFT JOIN rec e ON e.url = q.url AND e.per_page = q.per_page AND e.page = l.stop
  WHERE q.unserved IS NULL)
SELECT q.id, coalesce(q.unserved, CASE WHEN s.ok THEN 'complete' ELSE 'dead' END) AS outcome,
       coalesce(s.full_pages + CASE WHEN s.ok THEN 1 ELSE 0 END, 0)::BIGINT AS pages_ok, coalesce(s.items, 0)::BIGINT AS items,
       coalesce(s.full_pages + CASE WHEN s.ok THEN 1 ELSE s.failures END, 0)::BIGINT AS attempts
FROM q LEFT JOIN served s USING (id)
"""
