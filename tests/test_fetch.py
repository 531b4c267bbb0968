"""Fetching through injected transports and a virtual clock: no network, no sleeping."""

import datetime
import sys
import time

from pyspark import cloudpickle
from pyspark.sql import functions as F

from crawlkit import schemas
from crawlkit.operators import fetch
from crawlkit.plans import fetching
from crawlkit.sources import TableStore
from crawlkit.sources.transport import Answer, RecordedApi, RealClock

cloudpickle.register_pickle_by_value(sys.modules[__name__])

START_US = 1_705_276_800_000_000


class FlakyTransport:
    """Made-up API for the test: fails on odd ids, answers a short page otherwise."""

    def prepare(self, requests):
        return requests

    def executor(self):
        return self

    def call(self, row):
        if row["id"] % 2:
            raise TimeoutError("read timed out")
        return Answer(200, '{"x-ratelimit-remaining": "10"}', '[{"id": 1}]')


class PagedTransport:
    """Made-up API for the test: a collection of 250 items in pages of 100, each after a moment."""

    def __init__(self, seconds=0.0):
        self.seconds = seconds

    def prepare(self, requests):
        return requests

    def executor(self):
        return self

    def call(self, row):
        time.sleep(self.seconds)
        left = max(0, 250 - (row["page"] - 1) * 100)
        return Answer(200, "{}", "[" + ",".join("{}" for _ in range(min(100, left))) + "]")


def test_collection_pages_table_function(spark):
    spark.udtf.register("collection_pages", fetch.collection_pages_udtf(PagedTransport()))
    spark.createDataFrame([("u/1/comments",)], "url string").createOrReplaceTempView("seeds")
    got = spark.sql("SELECT s.url, p.* FROM seeds s, LATERAL collection_pages(s.url) p").collect()
    assert [(r.page, r.item_count, r.is_last) for r in got] == [(1, 100, False), (2, 100, False), (3, 50, True)]


def test_live_walks_end_with_the_first_short_page(spark):
    seeds = spark.createDataFrame([(i, i % 3, f"u/{i}/comments", "{}", {"Authorization": "x"}) for i in range(9)],
                                  "id long, token_id long, url string, headers string, request_headers map<string,string>")
    seeds = seeds.withColumn("execute_at", F.lit(None).cast("timestamp"))
    got = fetch.walk_collections(seeds, PagedTransport(0.05), clock=RealClock(), spacing_ms=20, partitions=1).collect()
    want = [(i, p, n, last) for i in range(9) for p, n, last in [(1, 100, False), (2, 100, False), (3, 50, True)]]
    assert sorted((r.id, r.page, r.item_count, r.is_last) for r in got) == want


def test_a_crawl_looks_for_the_recorded_answers_once(spark, monkeypatch, tmp_path):
    """Two rounds for the two pages of a made-up collection."""
    url, at = "https://api.example.test/repos/a/b/issues/1", datetime.datetime(2024, 1, 1)
    pages = [(i, 1, f"{url}/comments", f'{{"per_page": 100, "page": {i}}}', "{}", 200, "{}", f"[{', '.join(['{}'] * n)}]", None, at, at)
             for i, n in ((1, 100), (2, 3))]
    spark.createDataFrame(pages, schemas.RESPONSES).write.parquet(f"{tmp_path}/fetch_responses.parquet")
    spark.createDataFrame([(url, "TO_DO")], "url string, comment_state string").write.parquet(f"{tmp_path}/issue_backlog.parquet")
    spark.createDataFrame([(1, "made-up", True)], "id long, value string, is_enable boolean").write.parquet(f"{tmp_path}/api_tokens.parquet")
    searched, latest = [], RecordedApi.latest
    monkeypatch.setattr(RecordedApi, "latest", lambda api: searched.append(1) or latest(api))
    store = TableStore(spark, f"{tmp_path}/store")
    assert [tuple(r) for r in fetching.crawl_until_done(spark, str(tmp_path), store=store).collect()] == [(url, "complete", 2, 103)]
    assert len(searched) == 1
