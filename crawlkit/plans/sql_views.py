"""Shared fragments of the DuckDB reference SQL that tests compare the jobs with.

The SQL runs over views named like the stored tables (``api_tokens``,
``issue_backlog``, ``object_queue``, ``fetch_responses``, ``object_history``).
"""

# Snapshot time used by the reference SQL.
AS_OF_SQL = "TIMESTAMPTZ '2024-01-15 00:00:00+00'"

# A response is usable when its status is 1 to 399 and its body is a JSON array.
OK_SQL = ("(resp_status BETWEEN 1 AND 399 AND coalesce(json_valid(resp_text), false) "
          "AND CASE WHEN json_valid(resp_text) THEN json_type(resp_text) = 'ARRAY' ELSE false END)")

ITEMS_SQL = f"(CASE WHEN {OK_SQL} THEN json_array_length(resp_text) ELSE 0 END)"


def int_param_sql(key: str, default: int, col: str = "params") -> str:
    """Integer under ``key`` of a params object (number or integer text), else ``default``."""
    raw = (f"(CASE WHEN coalesce(json_valid({col}), false) "
           f"THEN json_extract_string({col}, '$.{key}') END)")
    return (f"coalesce(CASE WHEN regexp_matches({raw}, '^\\s*-?[0-9]+\\s*$') "
            f"THEN TRY_CAST(trim({raw}) AS INTEGER) END, {default})")


PAGE_SQL = int_param_sql("page", 1)
PER_PAGE_SQL = int_param_sql("per_page", 100)

# Distinct response rows.
DISTINCT_RESPONSES = "(SELECT DISTINCT * FROM fetch_responses)"


def header_ci_sql(col: str, key: str) -> str:
    """Value of the first header whose name equals ``key`` ignoring case."""
    keys = f"(CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' THEN json_keys({col}) END)"
    hit = f"list_filter({keys}, lambda k: lower(k) = '{key.lower()}')[1]"
    return f"json_extract_string({col}, '$.\"' || {hit} || '\"')"


REMAINING_SQL = (
    f"(CASE WHEN regexp_matches({header_ci_sql('resp_headers', 'x-ratelimit-remaining')}, '^\\s*-?[0-9]+\\s*$') "
    f"THEN TRY_CAST(trim({header_ci_sql('resp_headers', 'x-ratelimit-remaining')}) AS BIGINT) END)")

# Latest response per queue id ("the batch"), with its usable flag and counts.
BATCH_CTE = f"""
latest AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY begin_timestamp DESC,
             end_timestamp DESC NULLS LAST, resp_status DESC, error DESC NULLS LAST,
             resp_text DESC NULLS LAST, params DESC NULLS LAST) AS rk
    FROM {DISTINCT_RESPONSES} r) WHERE rk = 1),
batch AS (
  SELECT q.*, l.resp_status, l.error AS resp_error, {OK_SQL.replace('resp_', 'l.resp_')} AS ok,
         l.resp_status IN (403, 429) AS throttled,
         CASE WHEN {OK_SQL.replace('resp_', 'l.resp_')} THEN json_array_length(l.resp_text) ELSE 0 END AS item_count,
         {int_param_sql('page', 1, 'l.params')} AS page,
         {int_param_sql('per_page', 100, 'l.params')} AS per_page
  FROM object_queue q JOIN latest l ON q.id = l.id)
"""
