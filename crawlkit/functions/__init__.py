"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation and never call Python per row.
"""

from crawlkit.functions.core import (
    add_ms,
    cut,
    fingerprint,
    millis_between,
    null_if_empty,
    timestamp_of,
    to_millis,
    utc_day,
    utc_trunc,
)
from crawlkit.functions.json import (
    body_is_array,
    has_authorization,
    header_value_ci,
    is_json,
    item_count,
    json_int,
    page_of,
    per_page_of,
    query_string,
    remaining_quota,
    response_ok,
    strip_authorization,
)
from crawlkit.functions.urls import (
    collection_base,
    issue_url_of,
    object_type_of,
    repo_of,
)

__all__ = [
    "add_ms", "cut", "fingerprint", "null_if_empty", "timestamp_of", "to_millis", "utc_day", "utc_trunc", "millis_between",
    "body_is_array", "has_authorization", "header_value_ci", "is_json", "item_count", "json_int",
    "page_of", "per_page_of", "query_string", "remaining_quota", "response_ok",
    "strip_authorization", "collection_base", "issue_url_of", "object_type_of", "repo_of",
]
