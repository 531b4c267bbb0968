"""Streams over several arriving files, with a restart, equal their batch results."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, data_dir, duck
from crawlkit.plans import streams_sql
from crawlkit.sources import TableStore
from crawlkit.streaming import responses as sr


@pytest.fixture(scope="module")
def arriving(spark):
    """The sf0.01 responses split in stored (arrival) order into three files."""
    source = os.path.join(data_dir("sf0.01"), "fetch_responses.parquet")
    table = pq.read_table(source)
    folder = tempfile.mkdtemp(prefix="crawlkit-stream-")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]),
                       os.path.join(folder, f"part{i}.parquet"))
    return folder, source


def _feed(folder, names):
    """A folder holding hard links to the given part files, named as responses."""
    target = tempfile.mkdtemp(prefix="crawlkit-feed-")
    for i, name in enumerate(names):
        os.link(os.path.join(folder, name), os.path.join(target, f"fetch_responses_{i}.parquet"))
    return target


def _run_twice(spark, folder, start):
    """Run ``start(stream)`` over two files, then again after the third arrives."""
    feed = _feed(folder, ["part0.parquet", "part1.parquet"])
    start(sr.response_stream(spark, feed, max_files_per_trigger=1))
    os.link(os.path.join(folder, "part2.parquet"), os.path.join(feed, "fetch_responses_2.parquet"))
    start(sr.response_stream(spark, feed, max_files_per_trigger=1))


def test_retry_labels_survive_restart(spark, arriving):
    folder, _ = arriving
    store = TableStore(spark, tempfile.mkdtemp(prefix="crawlkit-retry-"))
    _run_twice(spark, folder, lambda s: sr.retry_state_stream(s, store, store.root + "/_ck"))
    assert_same_rows(sr.read_retry_labels(store),
                     duck(data_dir("sf0.01"), streams_sql.RETRY_STATE_STREAM_SQL))


def test_request_log_writes_each_attempt_once(spark, arriving):
    folder, _ = arriving
    root = tempfile.mkdtemp(prefix="crawlkit-log-")
    _run_twice(spark, folder, lambda s: sr.stream_request_log(s, root + "/log", root + "/_ck"))
    got = spark.read.parquet(root + "/log").select(
        "queue_id", "url", "req_headers", "begin_timestamp", "resp_status", "resp_headers",
        "resp_text", "end_timestamp", "error")
    assert_same_rows(got, duck(data_dir("sf0.01"), streams_sql.STREAM_REQUEST_LOG_SQL))


def test_minute_counts_and_comments_after_restart(spark, arriving):
    folder, _ = arriving
    counts = TableStore(spark, tempfile.mkdtemp(prefix="crawlkit-counts-"))
    comments = TableStore(spark, tempfile.mkdtemp(prefix="crawlkit-comments-"))

    def start(stream):
        sr.token_minute_counts_stream(stream, counts, counts.root + "/_ck")

    _run_twice(spark, folder, start)
    assert_same_rows(sr.read_minute_counts(counts),
                     duck(data_dir("sf0.01"), streams_sql.TOKEN_MINUTE_COUNTS_STREAM_SQL))
    _run_twice(spark, folder,
               lambda s: sr.stream_comment_upsert(s, comments, comments.root + "/_ck"))
    table = sr.read_comment_table(comments).select("comment_id", "issue_url", "user_login",
                                                   "updated_at", "body")
    assert_same_rows(table, duck(data_dir("sf0.01"), streams_sql.STREAM_COMMENT_UPSERT_SQL))
