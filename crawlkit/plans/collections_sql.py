"""DuckDB reference SQL for the jobs in ``plans.collections``."""

from crawlkit.plans.sql_views import DISTINCT_RESPONSES, ITEMS_SQL, OK_SQL, PAGE_SQL, PER_PAGE_SQL, int_param_sql

PAGES_CTE = f"""
pages AS (
  SELECT url, per_page, page, max(items) AS items FROM (
    SELECT url, {PER_PAGE_SQL} AS per_page, {PAGE_SQL} AS page, {ITEMS_SQL} AS items FROM fetch_responses WHERE {OK_SQL})
  GROUP BY ALL)"""

ELEMENTS_CTE = f"""
elements AS (
  SELECT url, begin_timestamp, unnest(CAST(resp_text AS JSON[])) AS e FROM fetch_responses
  WHERE {OK_SQL} AND url LIKE '%/comments'),
comments AS (
  SELECT regexp_replace(url, '/comments$', '') AS issue_url, CAST(e->'id' AS BIGINT) AS id, e->>'body' AS body, json_type(e->'body') AS body_type
  FROM elements WHERE json_type(e) = 'OBJECT' AND json_type(e->'id') IN ('BIGINT', 'UBIGINT'))"""

# The pages to ask for; which token asks, and when, is left open.
RESUMED_PAGES_SQL = f"""
WITH {PAGES_CTE.strip()},
wanted AS (
  SELECT url, per_page, (SELECT min(n) FROM range(1, 100000) r(n)
                         WHERE n NOT IN (SELECT page FROM pages q WHERE q.url = k.url AND q.per_page = k.per_page)) AS page
  FROM (SELECT DISTINCT url, per_page FROM pages) k),
ended AS (SELECT p.url FROM pages p JOIN wanted w USING (url, per_page) WHERE p.page BETWEEN 1 AND w.page - 1 AND p.items < p.per_page)
SELECT url, per_page::INTEGER AS per_page, page::INTEGER AS page FROM wanted w
WHERE url NOT IN (SELECT url FROM ended)
  AND NOT EXISTS (SELECT 1 FROM object_queue q WHERE q.url = w.url AND {int_param_sql('page', 1, 'q.params')} = w.page
                  AND {int_param_sql('per_page', 100, 'q.params')} = w.per_page)
"""

COLLECTION_SIZE_ESTIMATE_SQL = f"""
WITH {PAGES_CTE.strip()}, {ELEMENTS_CTE.strip()},
known AS (SELECT issue_url, count(DISTINCT id) AS n FROM comments GROUP BY 1),
reach AS (SELECT url, max(CASE WHEN items > 0 THEN (page - 1) * per_page + items END) AS n, bool_or(items < per_page) AS ended FROM pages GROUP BY 1)
SELECT i.url AS issue_url, coalesce(k.n, 0) AS comments_known, coalesce(r.n, 0)::BIGINT AS size_at_least, coalesce(r.ended, false) AS last_page_seen
FROM (SELECT DISTINCT url FROM issue_backlog) i
LEFT JOIN known k ON k.issue_url = i.url LEFT JOIN reach r ON r.url = i.url || '/comments'
"""

DISCOVER_ISSUES_SQL = f"""
WITH {ELEMENTS_CTE.strip()},
-- A mention is followed by a separator or the end; doubling separators lets neighbours share one.
named AS (
  SELECT id, issue_url, unnest(regexp_extract_all(regexp_replace(' ' || body || ' ', '([^0-9A-Za-z_])', '\\1\\1', 'g'),
                                                  '[^0-9A-Za-z_]##([1-9][0-9]*)[^0-9A-Za-z_]', 1)) AS number
  FROM comments WHERE body_type = 'VARCHAR'),
urls AS (SELECT id, issue_url, regexp_replace(issue_url, '[^/]*$', '') || number AS url FROM named)
SELECT url, 'TO_DO' AS comment_state, count(DISTINCT id) AS mentions, count(DISTINCT issue_url) AS mentioned_by
FROM urls WHERE url NOT IN (SELECT url FROM issue_backlog) GROUP BY url
"""

STORE_BODIES_ONCE_SQL = """
SELECT resp_text, sha256(resp_text) AS body_id, count(*) AS attempts, min(begin_timestamp) AS first_seen, max(begin_timestamp) AS last_seen
FROM fetch_responses WHERE resp_text IS NOT NULL GROUP BY resp_text
"""

# One step per day: rows that a day's answers leave go on with their failures counted.
QUEUE_VERSIONS_SQL = f"""
WITH RECURSIVE answers AS (
  SELECT id, CAST(begin_timestamp AS DATE) AS day, bool_or({OK_SQL}) AS ok, count(*) FILTER (NOT {OK_SQL}) AS failures
  FROM {DISTINCT_RESPONSES} WHERE id IN (SELECT id FROM object_queue) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY day) AS n FROM answers),
steps AS (
  SELECT id, 0 AS n, CAST(NULL AS DATE) AS day, retry_count::BIGINT AS retries, false AS gone FROM object_queue
  UNION ALL
  SELECT a.id, a.n, a.day, s.retries + a.failures, a.ok OR s.retries + a.failures >= 10
  FROM steps s JOIN ranked a ON a.id = s.id AND a.n = s.n + 1 WHERE NOT s.gone)
SELECT day AS version, id, CASE WHEN gone THEN 'delete' ELSE 'update' END AS change, CASE WHEN NOT gone THEN retries::INTEGER END AS retry_count
FROM steps WHERE n > 0
"""

# Labels spread along the links until none changes.
LINKED_ISSUE_GROUPS_SQL = f"""
WITH RECURSIVE {ELEMENTS_CTE.strip()},
named AS (
  SELECT issue_url, unnest(regexp_extract_all(regexp_replace(' ' || body || ' ', '([^0-9A-Za-z_])', '\\1\\1', 'g'),
                                              '[^0-9A-Za-z_]##([1-9][0-9]*)[^0-9A-Za-z_]', 1)) AS number
  FROM comments WHERE body_type = 'VARCHAR'),
links AS (SELECT DISTINCT issue_url AS a, regexp_replace(issue_url, '[^/]*$', '') || number AS b FROM named),
sides AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
reached AS (SELECT a, a AS b FROM sides UNION SELECT r.a, s.b FROM reached r JOIN sides s ON r.b = s.a)
SELECT a AS issue_url, min(b) AS group_url, count(*) AS issues FROM reached GROUP BY a
"""
