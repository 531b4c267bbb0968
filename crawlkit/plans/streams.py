"""Streaming jobs over the response files of a folder.

Each job runs its stream with ``availableNow`` over the files present, with a
checkpoint under the session's work folder, and returns its result table. Running a
job again resumes from the checkpoint: files already processed are not read again and
no row is written twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from crawlkit import settings
from crawlkit.schemas import COMMENTS
from crawlkit.sources import TableStore
from crawlkit.streaming import responses as sr


def _store(spark: SparkSession, job: str, folder: str) -> TableStore:
    label = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return TableStore.default(spark, "streams", job, label)


def stream_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """The request log written by the streaming audit job."""
    store = _store(spark, "request_log", folder)
    sink = f"{store.root}/request_log"
    sr.stream_request_log(sr.response_stream(spark, folder), sink, f"{store.root}/_checkpoint")
    return spark.read.parquet(sink).select(
        "queue_id", "url", "req_headers", "begin_timestamp", "resp_status", "resp_headers",
        "resp_text", "end_timestamp", "error")


def quota_exhaustion_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for every attempt whose token reported no remaining quota."""
    store = _store(spark, "quota_alerts", folder)
    sink = f"{store.root}/alerts"
    sr.quota_exhaustion_stream(sr.response_stream(spark, folder), sink, f"{store.root}/_checkpoint")
    return spark.read.parquet(sink).drop("batch")


def token_minute_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-token, per-minute attempt counts over the response stream."""
    store = _store(spark, "minute_counts", folder)
    sr.token_minute_counts_stream(sr.response_stream(spark, folder), store,
                                  f"{store.root}/_checkpoint")
    return sr.read_minute_counts(store)


def stream_comment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The comment table kept by the streaming upsert."""
    store = _store(spark, "comments", folder)
    sr.stream_comment_upsert(sr.response_stream(spark, folder), store, f"{store.root}/_checkpoint")
    return sr.read_comment_table(store).select("comment_id", "issue_url", "user_login",
                                               "updated_at", "body")


def retry_state_stream(spark: SparkSession, folder: str,
                       max_retries: int = settings.MAX_RETRIES) -> DataFrame:
    """Each distinct attempt labelled ok, retry or dead by the streaming retry counter."""
    store = _store(spark, "retry_state", folder)
    sr.retry_state_stream(sr.response_stream(spark, folder), store, f"{store.root}/_checkpoint",
                          max_retries)
    return sr.read_retry_labels(store)


COMMENT_COLUMNS = [f.name for f in COMMENTS.fields]
