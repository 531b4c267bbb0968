"""Declared schemas of the crawler's tables."""

from pyspark.sql import types as T

TOKENS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("is_enable", T.BooleanType()),
])

ISSUES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("comment_state", T.StringType()),
])

QUEUE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("token_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("base_object_url", T.StringType()),
    T.StructField("object_type", T.StringType()),
    T.StructField("retry_count", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("execute_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("headers", T.StringType()),
    T.StructField("params", T.StringType()),
])

RESPONSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("token_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("headers", T.StringType()),
    T.StructField("resp_status", T.IntegerType()),
    T.StructField("resp_headers", T.StringType()),
    T.StructField("resp_text", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("begin_timestamp", T.TimestampType()),
    T.StructField("end_timestamp", T.TimestampType()),
])

HISTORY = T.StructType([
    T.StructField("base_object_url", T.StringType()),
    T.StructField("object_url", T.StringType()),
    T.StructField("object_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("retry_count", T.IntegerType()),
    T.StructField("headers", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("token_id", T.LongType()),
    T.StructField("error", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("queue_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("req_params", T.StringType()),
    T.StructField("req_headers", T.StringType()),
    T.StructField("begin_timestamp", T.TimestampType()),
    T.StructField("resp_status", T.IntegerType()),
    T.StructField("resp_headers", T.StringType()),
    T.StructField("resp_text", T.StringType()),
    T.StructField("end_timestamp", T.TimestampType()),
    T.StructField("error", T.StringType()),
])

# One element of a comments page, as the API sends it.
COMMENT_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user", T.StructType([
        T.StructField("login", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
    ])),
    T.StructField("author_association", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("body", T.StringType()),
])

COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("issue_url", T.StringType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("author_association", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "api_tokens": TOKENS,
    "issue_backlog": ISSUES,
    "object_queue": QUEUE,
    "fetch_responses": RESPONSES,
    "object_history": HISTORY,
}
