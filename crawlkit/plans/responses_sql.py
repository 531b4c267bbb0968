"""DuckDB reference SQL for the response jobs."""

from crawlkit.plans.sql_views import (
    DISTINCT_RESPONSES, ITEMS_SQL, OK_SQL, PAGE_SQL, PER_PAGE_SQL, REMAINING_SQL,
)

CLASSIFY_RESPONSES_SQL = f"""
SELECT id, begin_timestamp, resp_status, ok, throttled, item_count, page, per_page,
       (ok AND item_count < per_page) OR coalesce(resp_status = 404, false) AS is_last_page
FROM (SELECT id, begin_timestamp, resp_status, {OK_SQL} AS ok,
             coalesce(resp_status IN (403, 429), false) AS throttled,
             {ITEMS_SQL} AS item_count, {PAGE_SQL} AS page, {PER_PAGE_SQL} AS per_page
      FROM {DISTINCT_RESPONSES})
"""

RESPONSE_SUMMARY_SQL = f"""
SELECT id, begin_timestamp, token_id, url, regexp_extract(url, '[^/]*$') AS object_type,
       resp_status, {PAGE_SQL} AS page, {ITEMS_SQL} AS item_count,
       {REMAINING_SQL} AS remaining, coalesce({REMAINING_SQL} <= 0, false) AS exhausted
FROM {DISTINCT_RESPONSES}
"""

NEXT_PAGE_REQUESTS_SQL = f"""
SELECT id AS parent_id, begin_timestamp AS parent_begin, token_id, url,
       regexp_replace(url, '/[^/]*$', '') AS base_object_url,
       regexp_extract(url, '[^/]*$') AS object_type,
       {PAGE_SQL} + 1 AS page, {PER_PAGE_SQL} AS per_page, 0 AS retry_count, 'unprocessed' AS state
FROM {DISTINCT_RESPONSES}
WHERE {OK_SQL} AND {ITEMS_SQL} >= {PER_PAGE_SQL}
"""
