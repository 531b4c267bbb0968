"""DuckDB reference SQL for the streaming jobs: each equals its batch form."""

from crawlkit.plans.reports_sql import COMMENTS_CTE
from crawlkit.plans.settlement_sql import strip_auth_sql
from crawlkit.plans.sql_views import DISTINCT_RESPONSES, OK_SQL, REMAINING_SQL

STREAM_REQUEST_LOG_SQL = f"""
SELECT id AS queue_id, url, {strip_auth_sql('headers')} AS req_headers, begin_timestamp, resp_status,
       CASE WHEN resp_headers IS NULL OR resp_headers = ''
                 OR (json_valid(resp_headers) AND json_type(resp_headers) = 'OBJECT'
                     AND len(json_keys(resp_headers)) = 0) THEN NULL ELSE resp_headers END AS resp_headers,
       nullif(resp_text, '') AS resp_text, end_timestamp,
       CASE WHEN error IS NULL OR error = '' THEN NULL ELSE left(error, 4096) END AS error
FROM {DISTINCT_RESPONSES}
"""

QUOTA_EXHAUSTION_STREAM_SQL = f"""
SELECT token_id, id, begin_timestamp, resp_status, {REMAINING_SQL} AS remaining
FROM {DISTINCT_RESPONSES} WHERE {REMAINING_SQL} <= 0
"""

TOKEN_MINUTE_COUNTS_STREAM_SQL = f"""
SELECT token_id, to_timestamp(epoch_us(begin_timestamp) // 60000000 * 60) AS window_start,
       count(*) AS attempts, count(*) FILTER (WHERE coalesce(resp_status IN (403, 429), false)) AS throttled,
       count(*) FILTER (WHERE NOT {OK_SQL}) AS failures, count(*) FILTER (WHERE {OK_SQL}) AS ok_count
FROM {DISTINCT_RESPONSES} GROUP BY ALL
"""

STREAM_COMMENT_UPSERT_SQL = f"""
WITH {COMMENTS_CTE.strip()}
SELECT comment_id, issue_url, user_login, updated_at, body FROM c
"""

# Failures since the last success restart the count; every tenth is dead.
RETRY_STATE_STREAM_SQL = f"""
WITH a AS (SELECT id, begin_timestamp, end_timestamp, resp_status, {OK_SQL} AS ok FROM {DISTINCT_RESPONSES}),
s AS (SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (
                  PARTITION BY id ORDER BY begin_timestamp, end_timestamp NULLS LAST, ok, resp_status
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM a),
c AS (SELECT *, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (
                  PARTITION BY id, seg ORDER BY begin_timestamp, end_timestamp NULLS LAST, ok, resp_status
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM s)
SELECT id, begin_timestamp, resp_status,
       CASE WHEN ok THEN 'ok' WHEN n % 10 = 0 THEN 'dead' ELSE 'retry' END AS outcome,
       (CASE WHEN ok THEN 0 WHEN n % 10 = 0 THEN 10 ELSE n % 10 END)::INTEGER AS failures
FROM c
"""
