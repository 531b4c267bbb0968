"""Transports: how a fetch task gets an answer for one request.

A transport has two sides. ``prepare(requests)`` runs on Spark before the fetch and
may add columns to the requests (the recorded stand-in joins its recordings here, so
the lookup is a distributed join and no task holds the recordings). ``call(row)`` runs
inside the fetch task for one request and returns an ``Answer``; an exception it
raises is recorded as a network failure (status 0) with the exception text.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.functions import page_of, per_page_of

NOT_FOUND_BODY = '{"message": "Not Found"}'


@dataclass
class Answer:
    status: int
    headers: str | None
    text: str | None


class HttpTransport:
    """Live HTTP GET with urllib and a timeout; HTTP errors are answers, not exceptions."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests

    def executor(self) -> "HttpTransport":
        return self

    def call(self, row: dict) -> Answer:
        import urllib.error
        import urllib.request
        req = urllib.request.Request(row["request_url"], headers=dict(row.get("request_headers") or {}))
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return Answer(resp.status, json.dumps(dict(resp.headers.items())), body)
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace")
            return Answer(err.code, json.dumps(dict(err.headers.items())), body)


class RecordedApi:
    """Stand-in API answering from a table of recorded responses.

    A request for ``(url, page, per_page)`` gets the recorded row with the same URL,
    page and page size and the latest ``begin_timestamp``; with none it gets a 404
    and ``{"message": "Not Found"}``. Page and page size are read from the params.
    """

    def __init__(self, recorded: DataFrame):
        self.recorded = recorded

    def latest(self) -> DataFrame:
        """The answer to each recorded ``(url, page, per_page)``."""
        rec = self.recorded.select(
            "url", page_of(F.col("params")).alias("page"),
            per_page_of(F.col("params")).alias("per_page"),
            F.struct("begin_timestamp", "resp_status", "resp_text", "resp_headers").alias("a"))
        return (rec.groupBy("url", "page", "per_page").agg(F.max("a").alias("a"))
                .select("url", "page", "per_page",
                        F.col("a.resp_status").alias("_rec_status"),
                        F.col("a.resp_headers").alias("_rec_headers"),
                        F.col("a.resp_text").alias("_rec_text"),
                        F.lit(True).alias("_rec_found")))

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.join(self.latest(), ["url", "page", "per_page"], "left")

    def executor(self) -> "RecordedAnswers":
        return RecordedAnswers()


class StoredAnswers(RecordedApi):
    """``RecordedApi`` for a crawl that asks many times: the answers are found once and stored by page.

    Each ``prepare`` reads only the range of pages that its requests ask for.
    """

    def __init__(self, recorded: DataFrame, store, version):
        super().__init__(recorded)
        by_page = super().latest().repartitionByRange("page", "url").sortWithinPartitions("page", "url")
        self.answers = store.write_version(by_page, "recorded_answers", version, record=False)

    def latest(self) -> DataFrame:
        return self.answers

    def prepare(self, requests: DataFrame) -> DataFrame:
        first, last = requests.agg(F.min("page"), F.max("page")).first()
        asked = self.answers.filter(F.col("page").between(F.lit(first), F.lit(last)))
        return requests.join(asked, ["url", "page", "per_page"], "left")


class RecordedAnswers:
    """Task side of ``RecordedApi``: answers from the columns ``prepare`` attached."""

    def call(self, row: dict) -> Answer:
        if not row.get("_rec_found"):
            return Answer(404, "{}", NOT_FOUND_BODY)
        return Answer(int(row["_rec_status"]), row.get("_rec_headers"), row.get("_rec_text"))


class RealClock:
    """Wall-clock time in epoch microseconds; waiting sleeps and calls overlap."""

    live = True

    def now_us(self) -> int:
        return time.time_ns() // 1000

    def wait_until(self, t_us: int) -> None:
        delay = (t_us - self.now_us()) / 1e6
        if delay > 0:
            time.sleep(delay)

    def end_of(self, begin_us: int) -> int:
        """When a call that began at ``begin_us`` ends, asked right after it."""
        return self.now_us()


class VirtualClock:
    """Time of a replay: nothing waits, and each call takes ``call_us``."""

    live = False

    def __init__(self, start_us: int = 0, call_us: int = 250_000):
        self.t = start_us
        self.call_us = call_us

    def now_us(self) -> int:
        return self.t

    def end_of(self, begin_us: int) -> int:
        return begin_us + self.call_us
