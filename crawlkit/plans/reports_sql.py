"""DuckDB reference SQL for the report jobs.

Times are bucketed from epoch microseconds, so the SQL does not depend on the
session time zone.
"""

from crawlkit.plans.sql_views import (
    AS_OF_SQL, DISTINCT_RESPONSES, ITEMS_SQL, OK_SQL, PER_PAGE_SQL, PAGE_SQL, REMAINING_SQL,
)
from crawlkit.plans.settlement_sql import strip_auth_sql

HOUR = "to_timestamp(epoch_us(begin_timestamp) // 3600000000 * 3600)"


def day_of(col: str) -> str:
    return f"CAST(make_timestamp(epoch_us({col})) AS DATE)"


LATENCY = "(epoch_us(end_timestamp) - epoch_us(begin_timestamp)) / 1000.0"
REPO = "nullif(regexp_extract({u}, '/repos/(.*?)/issues/', 1), '')"
THROTTLED = "coalesce(resp_status IN (403, 429), false)"

TOKEN_USAGE_HOURLY_SQL = f"""
SELECT token_id, {HOUR} AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE {OK_SQL}) AS ok_count,
       count(*) FILTER (WHERE {THROTTLED}) AS throttled,
       count(*) FILTER (WHERE NOT {OK_SQL}) AS failures,
       sum({ITEMS_SQL})::BIGINT AS items
FROM {DISTINCT_RESPONSES} GROUP BY ALL
"""

STATUS_BREAKDOWN_DAILY_SQL = f"""
SELECT day, resp_status, attempts, attempts / sum(attempts) OVER (PARTITION BY day) AS share
FROM (SELECT {day_of('begin_timestamp')} AS day, resp_status, count(*) AS attempts
      FROM {DISTINCT_RESPONSES} GROUP BY ALL)
"""

LATENCY_PERCENTILES_SQL = f"""
WITH l AS (SELECT token_id, {LATENCY} AS v FROM {DISTINCT_RESPONSES} WHERE end_timestamp IS NOT NULL),
r AS (SELECT token_id, v, row_number() OVER (PARTITION BY token_id ORDER BY v) AS rn,
             count(*) OVER (PARTITION BY token_id) AS n FROM l)
SELECT token_id, any_value(n) AS n,
       max(v) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50,
       max(v) FILTER (WHERE rn = (90 * n + 99) // 100) AS p90,
       max(v) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99,
       max(v) AS max_ms
FROM r GROUP BY token_id
"""

QUOTA_LAST_KNOWN_SQL = f"""
WITH s AS (SELECT token_id, begin_timestamp, {REMAINING_SQL} AS remaining FROM fetch_responses),
b AS (SELECT token_id, arg_min(remaining, [-epoch_us(begin_timestamp), remaining]) AS remaining,
             max(begin_timestamp) AS seen_at
      FROM s WHERE remaining IS NOT NULL GROUP BY token_id)
SELECT t.id AS token_id, t.is_enable, b.seen_at, b.remaining, coalesce(b.remaining <= 0, false) AS exhausted
FROM api_tokens t LEFT JOIN b ON b.token_id = t.id
"""

TOKEN_HEALTH_SQL = f"""
WITH w AS (SELECT token_id, count(*) AS attempts,
                  count(*) FILTER (WHERE NOT {OK_SQL}) AS failures,
                  count(*) FILTER (WHERE {THROTTLED}) AS thr
           FROM {DISTINCT_RESPONSES}
           WHERE begin_timestamp >= {AS_OF_SQL} - INTERVAL 24 HOUR AND begin_timestamp < {AS_OF_SQL}
           GROUP BY token_id),
l AS (SELECT token_id, max(begin_timestamp) AS last_seen FROM fetch_responses GROUP BY token_id)
SELECT t.id AS token_id, t.is_enable, coalesce(w.attempts, 0) AS attempts,
       w.failures / w.attempts AS failure_rate, w.thr / w.attempts AS throttle_rate, l.last_seen
FROM api_tokens t LEFT JOIN w ON w.token_id = t.id LEFT JOIN l ON l.token_id = t.id
"""

RATE_LIMIT_VIOLATIONS_SQL = f"""
WITH a AS (SELECT token_id, id, begin_timestamp FROM {DISTINCT_RESPONSES}),
p AS (SELECT *, lag(id) OVER w AS prev_id, lag(begin_timestamp) OVER w AS prev_begin
      FROM a WINDOW w AS (PARTITION BY token_id ORDER BY begin_timestamp, id))
SELECT token_id, id, begin_timestamp, prev_id, prev_begin,
       (epoch_us(begin_timestamp) - epoch_us(prev_begin)) / 1000.0 AS gap_ms
FROM p WHERE prev_begin IS NOT NULL AND (epoch_us(begin_timestamp) - epoch_us(prev_begin)) / 1000.0 < 720
"""

TOKEN_ACTIVITY_SESSIONS_SQL = f"""
WITH a AS (SELECT token_id, begin_timestamp, {THROTTLED} AS thr FROM {DISTINCT_RESPONSES}),
g AS (SELECT *, CASE WHEN lag(begin_timestamp) OVER w IS NULL
                      OR epoch_us(begin_timestamp) - epoch_us(lag(begin_timestamp) OVER w) > 300000000
                     THEN 1 ELSE 0 END AS st
      FROM a WINDOW w AS (PARTITION BY token_id ORDER BY begin_timestamp)),
s AS (SELECT *, sum(st) OVER (PARTITION BY token_id ORDER BY begin_timestamp, st DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT token_id, min(begin_timestamp) AS session_start, max(begin_timestamp) AS session_end,
       count(*) AS attempts, count(*) FILTER (WHERE thr) AS throttled
FROM s GROUP BY token_id, sid
"""

ERROR_SIGNATURES_SQL = f"""
WITH f AS (SELECT *, CASE WHEN resp_status = 0 THEN
                        CASE WHEN error IS NULL OR error = '' THEN 'unknown' ELSE split_part(error, ':', 1) END
                      ELSE 'HTTP ' || resp_status::VARCHAR
                           || CASE WHEN resp_status BETWEEN 1 AND 399 THEN ' bad body' ELSE '' END END AS signature
           FROM {DISTINCT_RESPONSES} WHERE NOT {OK_SQL})
SELECT signature, count(*) AS attempts, count(DISTINCT id) AS ids, count(DISTINCT token_id) AS tokens,
       min(begin_timestamp) AS first_seen, max(begin_timestamp) AS last_seen
FROM f GROUP BY signature
"""

CRAWL_COST_BY_REPO_SQL = f"""
SELECT repo, attempts, ok_count, throttled, items, tokens,
       CASE WHEN items > 0 THEN attempts / items END AS attempts_per_item
FROM (SELECT {REPO.format(u="regexp_replace(url, '/(comments|events)$', '')")} AS repo,
             count(*) AS attempts, count(*) FILTER (WHERE {OK_SQL}) AS ok_count,
             count(*) FILTER (WHERE {THROTTLED}) AS throttled, sum({ITEMS_SQL})::BIGINT AS items,
             count(DISTINCT token_id) AS tokens
      FROM {DISTINCT_RESPONSES} GROUP BY 1)
"""

_DEAD_HISTORY = "(SELECT DISTINCT * FROM object_history WHERE state = 'unprocessed' AND closed_at IS NOT NULL)"

DEAD_LETTER_REPORT_SQL = f"""
SELECT object_url, params, base_object_url, token_id, closed_at, retry_count, error, dead_rows
FROM (SELECT *, count(*) OVER (PARTITION BY object_url, params) AS dead_rows,
             row_number() OVER (PARTITION BY object_url, params ORDER BY closed_at DESC, retry_count DESC,
                                token_id ASC, base_object_url DESC, error DESC NULLS LAST) AS rk
      FROM {_DEAD_HISTORY})
WHERE rk = 1
"""

RETRY_DISTRIBUTION_SQL = f"""
SELECT {day_of('updated_at')} AS day,
       CASE WHEN state = 'processed' THEN 'ok'
            WHEN state = 'unprocessed' AND closed_at IS NOT NULL THEN 'dead' ELSE 'retry' END AS outcome,
       retry_count, count(*) AS rows
FROM (SELECT DISTINCT * FROM object_history) GROUP BY ALL
"""

_ITEM_TYPE = ('[{"id":"BIGINT","user":{"login":"VARCHAR","id":"BIGINT","type":"VARCHAR"},'
              '"author_association":"VARCHAR","created_at":"VARCHAR","updated_at":"VARCHAR","body":"VARCHAR"}]')

VERSIONS_CTE = f"""
v AS (
  SELECT e.id AS comment_id, regexp_replace(url, '/comments$', '') AS issue_url,
         e.user.login AS user_login, e.user.id AS user_id, e.user.type AS user_type,
         e.author_association AS author_association,
         TRY_CAST(e.created_at AS TIMESTAMPTZ) AS created_at,
         TRY_CAST(e.updated_at AS TIMESTAMPTZ) AS updated_at, e.body AS body, seen_at
  FROM (SELECT url, begin_timestamp AS seen_at, unnest(json_transform(resp_text, '{_ITEM_TYPE}')) AS e
        FROM fetch_responses WHERE {OK_SQL})
  WHERE e.id IS NOT NULL)"""

COMMENTS_CTE = f"""{VERSIONS_CTE},
c AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY updated_at DESC NULLS LAST,
             seen_at DESC, issue_url DESC, user_login DESC, user_id DESC, user_type DESC,
             author_association DESC, created_at DESC, body DESC) AS rk FROM v)
  WHERE rk = 1)"""

_C_REPO = REPO.format(u="issue_url")

COMMENTS_PER_REPO_DAILY_SQL = f"""
WITH {COMMENTS_CTE.strip()}
SELECT {_C_REPO} AS repo, {day_of('created_at')} AS day, count(*) AS comments,
       count(DISTINCT user_login) AS authors, count(*) FILTER (WHERE user_type = 'Bot') AS bot_comments
FROM c GROUP BY ALL
"""

TOP_COMMENTERS_SQL = f"""
WITH {COMMENTS_CTE.strip()},
n AS (SELECT {_C_REPO} AS repo, user_login, count(*) AS comments FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY comments DESC, user_login ASC NULLS FIRST) AS rank FROM n)
SELECT repo, rank::INTEGER AS rank, user_login, comments FROM r WHERE rank <= 10
"""

LATEST_COMMENT_PER_ISSUE_SQL = f"""
WITH {COMMENTS_CTE.strip()}
SELECT issue_url,
       arg_max(comment_id, [epoch_us(created_at), comment_id]) AS comment_id,
       arg_max(user_login, [epoch_us(created_at), comment_id]) AS user_login,
       max(created_at) AS created_at, count(*) AS comments
FROM c GROUP BY issue_url
"""

COMMENT_EDITS_SQL = f"""
WITH {VERSIONS_CTE.strip()},
p AS (SELECT comment_id, updated_at, body, max(seen_at) AS seen, min(issue_url) AS issue_url
      FROM v GROUP BY comment_id, updated_at, body)
SELECT comment_id, min(issue_url) AS issue_url, count(*) AS versions, min(updated_at) AS first_updated,
       max(updated_at) AS last_updated,
       arg_max(seen, [coalesce(epoch_us(updated_at), -9223372036854775807), epoch_us(seen)]) AS last_seen
FROM p GROUP BY comment_id HAVING count(*) >= 2
"""

BOT_COMMENT_SHARE_SQL = f"""
WITH {COMMENTS_CTE.strip()}
SELECT repo, comments, bot_comments, bot_comments / comments AS bot_share
FROM (SELECT {_C_REPO} AS repo, count(*) AS comments,
             count(*) FILTER (WHERE user_type = 'Bot') AS bot_comments FROM c GROUP BY 1)
"""

FIRST_MAINTAINER_REPLY_SQL = f"""
WITH {COMMENTS_CTE.strip()},
f AS (SELECT issue_url, min(created_at) AS first_comment_at FROM c GROUP BY issue_url),
m AS (SELECT f.issue_url, min(c.created_at) AS first_reply_at FROM f JOIN c ON c.issue_url = f.issue_url
      WHERE c.author_association IN ('OWNER', 'MEMBER', 'COLLABORATOR') AND c.created_at > f.first_comment_at
      GROUP BY f.issue_url)
SELECT f.issue_url, f.first_comment_at, m.first_reply_at,
       (epoch_us(m.first_reply_at) - epoch_us(f.first_comment_at)) / 3600000000.0 AS reply_hours
FROM f LEFT JOIN m ON m.issue_url = f.issue_url
"""

THREAD_PAGE_COVERAGE_SQL = f"""
WITH ok AS (SELECT url, {PER_PAGE_SQL} AS per_page, {PAGE_SQL} AS page, begin_timestamp, {ITEMS_SQL} AS items
            FROM fetch_responses WHERE {OK_SQL}),
pg AS (SELECT url, per_page, page, arg_max(items, [epoch_us(begin_timestamp), items]) AS items,
              min(items) AS min_items FROM ok GROUP BY ALL),
a AS (SELECT url, per_page, count(*) AS pages_ok, max(page) AS max_page,
             count(*) FILTER (WHERE page >= 1) AS in_range,
             coalesce(bool_or(min_items < per_page), false) AS has_last,
             min(page) FILTER (WHERE min_items < per_page) AS first_short,
             sum(items)::BIGINT AS items
      FROM pg GROUP BY url, per_page)
SELECT url, per_page, pages_ok, max_page, greatest(max_page, 0) - in_range AS missing, has_last,
       coalesce(has_last AND greatest(max_page, 0) - in_range = 0 AND max_page <= first_short, false) AS complete,
       items
FROM a
"""

QUEUE_DEPTH_BY_TOKEN_SQL = f"""
WITH l AS (SELECT token_id, count(*) AS rows, count(*) FILTER (WHERE state = 'unprocessed') AS unprocessed,
                  count(*) FILTER (WHERE state = 'to_process') AS claimed,
                  count(*) FILTER (WHERE state = 'unprocessed' AND execute_at < {AS_OF_SQL}) AS overdue,
                  max(execute_at) AS tail
           FROM object_queue GROUP BY token_id)
SELECT coalesce(t.id, l.token_id) AS token_id, t.id IS NOT NULL AS known, t.is_enable,
       coalesce(l.rows, 0) AS rows, coalesce(l.unprocessed, 0) AS unprocessed,
       coalesce(l.claimed, 0) AS claimed, coalesce(l.overdue, 0) AS overdue, l.tail
FROM api_tokens t FULL OUTER JOIN l ON l.token_id = t.id
"""

ORPHAN_QUEUE_ROWS_SQL = """
SELECT id, 'unknown_token' AS reason FROM object_queue WHERE token_id NOT IN (SELECT id FROM api_tokens)
UNION ALL
SELECT id, 'unknown_issue' FROM object_queue WHERE base_object_url NOT IN (SELECT url FROM issue_backlog)
UNION ALL
SELECT id, 'issue_done' FROM object_queue
WHERE base_object_url IN (SELECT url FROM issue_backlog)
  AND base_object_url NOT IN (SELECT url FROM issue_backlog WHERE comment_state = 'TO_DO')
"""

BACKLOG_PROGRESS_BY_REPO_SQL = f"""
WITH u AS (SELECT url, bool_or(coalesce(comment_state = 'TO_DO', false)) AS todo,
                  bool_or(coalesce(comment_state = 'DONE', false)) AS done
           FROM issue_backlog GROUP BY url),
f AS (SELECT DISTINCT regexp_replace(url, '/comments$', '') AS url FROM fetch_responses
      WHERE {OK_SQL} AND url LIKE '%/comments')
SELECT {REPO.format(u="u.url")} AS repo, count(*) AS issues,
       count(*) FILTER (WHERE todo) AS todo, count(*) FILTER (WHERE done) AS done,
       count(*) FILTER (WHERE u.url IN (SELECT base_object_url FROM object_queue)) AS queued,
       count(*) FILTER (WHERE u.url IN (SELECT url FROM f)) AS fetched
FROM u GROUP BY 1
"""

DUPLICATE_TOKEN_VALUES_SQL = """
SELECT min(id) AS group_id, list_sort(list(id)) AS ids, count(*) FILTER (WHERE is_enable) AS enabled
FROM api_tokens GROUP BY value HAVING count(DISTINCT id) >= 2
"""

FIND_LEAKED_CREDENTIALS_SQL = """
WITH t AS (SELECT id, value FROM api_tokens WHERE value IS NOT NULL AND value <> ''),
q AS (SELECT concat_ws(chr(0), url, base_object_url, object_type, state, uuid, headers, params) AS s FROM object_queue),
r AS (SELECT concat_ws(chr(0), url, params, headers, resp_headers, resp_text, error) AS s FROM fetch_responses),
h AS (SELECT concat_ws(chr(0), base_object_url, object_url, object_type, state, headers, params, error) AS s FROM object_history)
SELECT 'object_queue' AS table_name, t.id AS token_id, count(*) AS leaking_rows FROM q JOIN t ON contains(q.s, t.value) GROUP BY 1, 2
UNION ALL
SELECT 'fetch_responses', t.id, count(*) FROM r JOIN t ON contains(r.s, t.value) GROUP BY 1, 2
UNION ALL
SELECT 'object_history', t.id, count(*) FROM h JOIN t ON contains(h.s, t.value) GROUP BY 1, 2
"""

NORMALIZE_BACKLOG_SQL = """
SELECT url, CASE WHEN d THEN 'DONE' WHEN td THEN 'TO_DO' END AS comment_state, rows, d AND td AS conflicting
FROM (SELECT url, count(*) AS rows,
             coalesce(bool_or(upper(trim(comment_state)) = 'DONE'), false) AS d,
             coalesce(bool_or(upper(trim(comment_state)) = 'TO_DO'), false) AS td
      FROM issue_backlog GROUP BY url)
"""

_BAD_INT = ("(CASE WHEN json_valid(params) THEN json_extract_string(params, '$.{k}') END IS NOT NULL AND NOT "
            "coalesce(regexp_matches(json_extract_string(params, '$.{k}'), '^\\s*-?[0-9]+\\s*$'), false))")
_AUTH_KEY = ("coalesce(len(list_filter(CASE WHEN json_valid({c}) AND json_type({c}) = 'OBJECT' THEN json_keys({c}) END, "
             "lambda k: lower(k) = 'authorization')) > 0, false)")

VALIDATE_QUEUE_SQL = f"""
SELECT id, reason FROM (
  SELECT id, unnest([
    CASE WHEN token_id NOT IN (SELECT id FROM api_tokens) THEN 'unknown_token' END,
    CASE WHEN execute_at IS NULL THEN 'null_execute_at' END,
    CASE WHEN NOT coalesce(json_valid(params) AND json_type(params) = 'OBJECT', false)
              OR {_BAD_INT.format(k='page')} OR {_BAD_INT.format(k='per_page')} THEN 'bad_params' END,
    CASE WHEN NOT coalesce(state IN ('unprocessed', 'to_process', 'processed'), false) THEN 'bad_state' END,
    CASE WHEN (state = 'to_process' AND uuid IS NULL)
              OR (NOT coalesce(state = 'to_process', false) AND uuid IS NOT NULL) THEN 'claim_mismatch' END,
    CASE WHEN retry_count >= 10 THEN 'retry_exceeded' END,
    CASE WHEN {_AUTH_KEY.format(c='headers')} THEN 'leaked_credential' END,
    CASE WHEN closed_at IS NOT NULL THEN 'closed_in_queue' END]) AS reason
  FROM object_queue)
WHERE reason IS NOT NULL
"""

VALIDATE_RESPONSES_SQL = f"""
SELECT id, begin_timestamp, reason FROM (
  SELECT id, begin_timestamp, unnest([
    CASE WHEN resp_status = 0 THEN 'network_error' END,
    CASE WHEN resp_status BETWEEN 1 AND 399 AND (resp_text IS NULL OR resp_text = ''
              OR NOT coalesce(json_valid(resp_text), false)) THEN 'broken_body' END,
    CASE WHEN resp_status BETWEEN 1 AND 399 AND coalesce(json_valid(resp_text), false)
              AND json_type(resp_text) <> 'ARRAY' THEN 'not_array' END,
    CASE WHEN {_AUTH_KEY.format(c='headers')} THEN 'leaked_credential' END,
    CASE WHEN resp_status <> 0 AND {REMAINING_SQL} IS NULL THEN 'missing_quota' END]) AS reason
  FROM {DISTINCT_RESPONSES})
WHERE reason IS NOT NULL
"""

DEDUPE_RESPONSES_SQL = """
SELECT id, token_id, begin_timestamp, resp_status, count(*) AS copies
FROM fetch_responses
GROUP BY id, token_id, url, params, headers, resp_status, resp_headers, resp_text, error,
         begin_timestamp, end_timestamp
"""

REBUILD_ISSUE_STATE_SQL = f"""
WITH fin AS (
  SELECT regexp_replace(url, '/comments$', '') AS url FROM fetch_responses
  WHERE {OK_SQL} AND {ITEMS_SQL} < {PER_PAGE_SQL} AND url LIKE '%/comments'
  UNION
  SELECT base_object_url FROM object_history WHERE state = 'unprocessed' AND closed_at IS NOT NULL)
SELECT DISTINCT i.url, CASE WHEN i.url IN (SELECT url FROM fin) THEN 'DONE' ELSE 'TO_DO' END AS comment_state
FROM issue_backlog i
"""

REDACT_STORED_HEADERS_SQL = f"""
SELECT id, {strip_auth_sql('headers')} AS headers FROM object_queue
"""

CRAWL_FRESHNESS_SQL = f"""
WITH f AS (SELECT regexp_replace(url, '/comments$', '') AS url, count(*) AS ok_fetches,
                  max(begin_timestamp) AS last_ok_at
           FROM {DISTINCT_RESPONSES} WHERE {OK_SQL} AND url LIKE '%/comments' GROUP BY 1)
SELECT u.url, coalesce(f.ok_fetches, 0) AS ok_fetches, f.last_ok_at,
       (epoch_us({AS_OF_SQL}) - epoch_us(f.last_ok_at)) / 3600000000.0 AS age_hours
FROM (SELECT DISTINCT url FROM issue_backlog) u LEFT JOIN f ON f.url = u.url
"""
