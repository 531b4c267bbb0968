"""The service streams agree with their batch forms."""

import os
import shutil
import sys
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from conftest import data_dir
from crawlkit.operators import settlement
from crawlkit.plans import service
from crawlkit.sources import TableStore, read_table
from crawlkit.sources.transport import Answer, RecordedAnswers, RecordedApi, VirtualClock

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _folder_with(names):
    """A folder holding copies of the sf0.01 tables ``names``."""
    folder = tempfile.mkdtemp(prefix="crawlkit-service-")
    for name in names:
        shutil.copy(os.path.join(data_dir("sf0.01"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_settle_stream_equals_batch_settlement(spark):
    folder = _folder_with(["issue_backlog", "object_queue", "fetch_responses", "api_tokens"])
    streamed = service.settle_stream(spark, folder)
    responses = read_table(spark, "fetch_responses", folder)
    last = pq.read_table(os.path.join(folder, "fetch_responses.parquet")).column("begin_timestamp").to_pylist()
    as_of = max(t for t in last if t is not None)
    batch = settlement.settle_responses(read_table(spark, "issue_backlog", folder),
                                        read_table(spark, "object_queue", folder), responses, as_of)
    expected = batch["queue"]
    assert streamed.count() == expected.count()
    assert streamed.select(*expected.columns).exceptAll(expected).count() == 0


def test_ingest_stream_logs_each_request_once(spark):
    folder = _folder_with(["object_queue", "api_tokens", "fetch_responses"])
    log = service.ingest_stream(spark, folder)
    queue = read_table(spark, "object_queue", folder)
    tokens = read_table(spark, "api_tokens", folder)
    served = queue.join(tokens.selectExpr("id AS token_id"), "token_id", "left_semi").count()
    assert log.count() == served
    assert log.select("queue_id").distinct().count() == served
    text = " ".join(str(v) for r in log.select("req_headers").collect() for v in r)
    assert "token tkn_" not in text


def test_the_cycle_ends_when_every_issue_is_done(spark):
    """Two issues a token and pass: several passes over the same tables, each attempt logged once."""
    folder, store = data_dir("sf0.001"), TableStore(spark, tempfile.mkdtemp(prefix="crawlkit-cycle-"))
    passes = service.run_cycle(spark, folder, store=store).collect()
    crawl = service.Crawl(spark, folder, store)
    assert crawl.issues().filter("comment_state = 'TO_DO'").count() == 0 == crawl.queue.read().count()
    attempts = sum(p.attempts for p in passes)
    assert attempts == store.read_batches("request_log").count() == store.read_batches("object_history").count() > 0
    log = " ".join(str(r.req_headers) for r in store.read_batches("request_log").collect())
    assert "token" not in log


def test_a_drain_goes_on_after_a_stop_between_two_writes(spark, monkeypatch):
    folder, store = data_dir("sf0.001"), TableStore(spark, tempfile.mkdtemp(prefix="crawlkit-drain-"))
    write = TableStore.write_batch

    def fail_at_history(self, df, name, batch):
        if name == "object_history":
            raise InterruptedError
        write(self, df, name, batch)

    monkeypatch.setattr(TableStore, "write_batch", fail_at_history)
    with pytest.raises(InterruptedError):
        service.drain_queue(spark, folder, store=store)
    before = store.read_batches("attempts").count()
    monkeypatch.setattr(TableStore, "write_batch", write)
    got = service.drain_queue(spark, folder, store=store)
    assert store.read_batches("attempts").count() == before == sum(r.attempts for r in got.collect())
    assert store.read_batches("request_log").count() == store.read_batches("object_history").count() == before
    left = {r.id for r in got.collect() if r.outcome == "left"}
    assert {r.id for r in service.Crawl(spark, folder, store).queue.read().collect()} == left


class ShortPages:
    """Made-up API for the test: throttles each page's first call, then answers one item."""

    def prepare(self, requests):
        return requests

    def executor(self):
        self.asked = set()
        return self

    def call(self, row):
        again = row["id"] in self.asked
        self.asked.add(row["id"])
        return Answer(200, "{}", "[1]") if again else Answer(429, "{}", "{}")


def test_a_drain_through_a_live_transport(spark):
    folder, store = data_dir("sf0.001"), TableStore(spark, tempfile.mkdtemp(prefix="crawlkit-live-"))
    got = service.drain_queue(spark, folder, store=store, transport=ShortPages(), clock=VirtualClock(0)).collect()
    served = [r for r in got if r.outcome == "complete"]
    assert served and all((r.attempts, r.pages_ok, r.items) == (2, 1, 1) for r in served)
    assert {r.outcome for r in got} <= {"complete", "left", "expired", "dead"}


class WithoutBodies(RecordedApi):
    """Recorded answers whose calls fail if their task was sent a body."""

    def executor(self):
        return BodyRefused()


class BodyRefused(RecordedAnswers):
    def call(self, row):
        assert row.get("_rec_text") is None
        return super().call(row)


def test_recorded_bodies_stay_out_of_the_tasks_of_tokens(spark):
    folder, store = data_dir("sf0.01"), TableStore(spark, tempfile.mkdtemp(prefix="crawlkit-bodies-"))
    recorded = WithoutBodies(read_table(spark, "fetch_responses", folder))
    service.drain_queue(spark, folder, store=store, transport=recorded, clock=VirtualClock(0))
    attempts = store.read_batches("attempts")
    assert attempts.filter("error IS NOT NULL").count() == 0
    bodies = recorded.latest().select("url", "page", "per_page", "_rec_status", "_rec_headers", "_rec_text")
    found = attempts.filter("resp_status <> 404").select("url", "page", "per_page", "resp_status", "resp_headers", "resp_text")
    assert found.filter("length(resp_text) > 2").count() > 0
    assert found.exceptAll(found.join(bodies.distinct(), ["url", "page", "per_page"]).select(
        "url", "page", "per_page", "_rec_status", "_rec_headers", "_rec_text")).count() == 0
