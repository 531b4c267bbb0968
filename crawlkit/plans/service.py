"""The crawler as a service: ingestion and settlement streams, and passes over one set of tables.

``Crawl`` holds the tables of a crawl; each of its steps reads what the step before stored.
``run_cycle`` repeats refill and service until nothing is pending, ``drain_queue`` only works
off what is queued. Both replay stored responses unless they are given a live transport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit import settings
from crawlkit.functions import add_ms, timestamp_of, to_millis
from crawlkit.operators import comments as com
from crawlkit.operators import planning as plan_ops
from crawlkit.operators import queue as qops
from crawlkit.operators import settlement as settle_ops
from crawlkit.operators.common import broadcast_if_small
from crawlkit.operators.fetch import FETCHED, SERVED, fetch_pages, serve_requests
from crawlkit.operators.quality import request_log_rows
from crawlkit.plans.maintenance import append_request_log
from crawlkit.schemas import QUEUE
from crawlkit.sources import TableStore, read_table, source_label
from crawlkit.sources.keyed import KeyedTable
from crawlkit.sources.transport import RealClock, RecordedApi, VirtualClock
from crawlkit.streaming.responses import _run, new_attempts, response_stream


FINISHED = T.StructType([T.StructField("url", T.StringType()), T.StructField("finished_at", T.TimestampType())])


def _store(spark, job, folder):
    return TableStore.default(spark, "service", job, source_label(folder))


def ingest_stream(spark: SparkSession, folder: str, available_now: bool = True) -> DataFrame:
    """Fetch queue rows as their files arrive; append log, history and comment rows.

    Each micro-batch of request rows is joined to the token table, fetched (here from
    the recorded API), and its attempts stored once under the batch id; the request
    log, the history rows and the comment changelog are derived from the stored copy.
    Returns the request log.
    """
    store = _store(spark, "ingest", folder)
    tokens = read_table(spark, "api_tokens", folder)
    api = RecordedApi(read_table(spark, "fetch_responses", folder))
    requests = spark.readStream.schema(QUEUE).parquet(f"{folder.rstrip('/')}/object_queue*.parquet")

    def process(batch: DataFrame, epoch: int):
        built = qops.build_requests(qops.attach_credentials(batch, tokens))
        start = batch.agg(F.min("execute_at")).first()[0]
        clock = VirtualClock(0 if start is None else to_millis(start) * 1000)
        store.write_batch(fetch_pages(built, api, clock=clock), "fetched", epoch)
        fetched = store.read_batches("fetched", FETCHED).filter(F.col("batch") == str(epoch)).drop("batch")
        append_request_log(store, request_log_rows(fetched), epoch)
        answered = settle_ops.latest_batch(batch, fetched)
        store.write_batch(settle_ops.attempt_history(answered, settings.AS_OF), "history", epoch)
        store.write_batch(com.latest_comments(fetched), "comment_changes", epoch)

    _run(requests.writeStream.foreachBatch(process), f"{store.root}/_checkpoint", available_now)
    return store.read_batches("request_log").drop("batch")


def settle_stream(spark: SparkSession, folder: str, available_now: bool = True) -> DataFrame:
    """Settle each micro-batch of arriving responses into new issue, queue and history tables.

    Batch ``n`` reads the tables of batch ``n - 1`` (the stored tables for the first) and
    writes versions labelled ``n``, so a replayed batch rewrites the same versions. An
    attempt that arrives again in a later file changes nothing.
    Returns the queue after the last batch (the stored queue when no file has arrived).
    """
    store = _store(spark, "settle", folder)
    issues0 = read_table(spark, "issue_backlog", folder)
    queue0 = read_table(spark, "object_queue", folder)

    def process(batch: DataFrame, epoch: int):
        issues = issues0 if epoch == 0 else store.read_version("issue_backlog", epoch - 1)
        queue = queue0 if epoch == 0 else store.read_version("object_queue", epoch - 1)
        batch = new_attempts(batch, store, epoch)
        last = batch.agg(F.max("begin_timestamp")).first()[0]
        as_of = settings.AS_OF if last is None else last
        out = settle_ops.settle_responses(issues, queue, batch, as_of)
        store.write_batch(out["history"], "object_history", epoch)
        store.write_version(out["queue"], "object_queue", epoch)
        store.write_version(out["issues"], "issue_backlog", epoch)
        out["batch"].unpersist()
        batch.unpersist()

    _run(response_stream(spark, folder).writeStream.foreachBatch(process),
         f"{store.root}/_checkpoint", available_now)
    last = store.latest_version("object_queue")
    return queue0 if last is None else store.read_version("object_queue", last)


class Crawl:
    """The tables of one crawl in one store, and the steps that work on them in turn.

    The queue is kept as change files: a refill writes its new rows, a claim the claimed ones,
    a settlement the ended ones. Every step is named after its time and looks for what it has
    already stored, so a pass that stopped between two writes goes on where it was.
    """

    def __init__(self, spark: SparkSession, folder: str, store: TableStore, transport=None, clock=None):
        self.spark, self.folder, self.store, self.transport, self.clock = spark, folder, store, transport, clock
        self.queue = KeyedTable(store, "object_queue", "id", QUEUE)
        self.finished = KeyedTable(store, "finished_issues", "url", FINISHED)
        self.tokens = read_table(spark, "api_tokens", folder)

    def issues(self) -> DataFrame:
        """The backlog with the issues that this crawl has finished."""
        done = self.finished.read().withColumn("_done", F.lit(True))
        issues = read_table(self.spark, "issue_backlog", self.folder).join(done.drop("finished_at"), "url", "left")
        return issues.withColumn("comment_state", F.when(F.col("_done"), settings.ISSUE_DONE).otherwise(F.col("comment_state"))).drop("_done")

    def refill(self, now: int) -> int:
        """Queues requests for pending issues; returns how many rows the queue has then."""
        if 4 * now + 1 not in self.queue.versions():
            queue = self.queue.read()
            planned = plan_ops.plan_requests(self.issues(), self.tokens, queue, now)
            self.queue.change(plan_ops.as_queue_rows(planned, plan_ops.next_free_id(queue), now), 4 * now + 1)
        return self.queue.read().count()

    def serve(self, now: int, every_slot: bool = False) -> DataFrame:
        """Claims the unclaimed rows, works them off, and stores what came of them; drops overdue rows.

        Rows more than two minutes overdue are dropped unless ``every_slot`` is set. Returns
        all attempts.
        """
        batch, versions = f"pass-{now}", self.queue.versions()
        if 4 * now + 2 not in versions:
            queue = self.queue.read()
            overdue = F.coalesce(F.col("execute_at") < add_ms(timestamp_of(now), -settings.EXPIRY_DEPTH_SECS * 1000), F.lit(False)) & (not every_slot)
            known = queue.join(broadcast_if_small(self.tokens.select(F.col("id").alias("token_id"), F.lit(True).alias("_known")).distinct()), "token_id", "left")
            free = (F.col("state") == settings.STATE_UNPROCESSED) & F.col("uuid").isNull() & F.col("execute_at").isNotNull() & F.col("_known")
            self.queue.change(known.withColumn("_gone", overdue).filter(F.col("_gone") | free).withColumns(
                {"uuid": F.lit(batch), "state": F.lit(settings.STATE_TO_PROCESS), "updated_at": timestamp_of(now)}), 4 * now + 2)
        claimed = self.queue.read(4 * now + 2).filter(F.col("uuid") == batch)
        if not self.store.has_batch("attempts", batch):
            requests = qops.build_requests(qops.attach_credentials(claimed, self.tokens))
            transport = self.transport or RecordedApi(read_table(self.spark, "fetch_responses", self.folder))
            clock = self.clock or (RealClock() if self.transport else VirtualClock(now * 1000))
            self.store.write_batch(serve_requests(requests, transport, clock), "attempts", batch)
        attempts = self.store.read_batches("attempts", SERVED).filter(F.col("batch") == batch).drop("batch")
        if 4 * now + 3 not in versions:
            self._settle(claimed, attempts, now, batch)
        return attempts

    def _settle(self, claimed: DataFrame, attempts: DataFrame, now: int, batch: str) -> None:
        """Log, history, finished issues and, last, the queue without the rows that have ended."""
        self.store.write_batch(request_log_rows(attempts, dedupe=False), "request_log", batch)
        answered = claimed.drop("params", "url").join(attempts.select(
            "id", "url", "params", "attempt", "resp_status", F.col("error").alias("resp_error"), "outcome",
            F.col("outcome").isin("next", "complete").alias("ok")), "id")
        self.store.write_batch(settle_ops.attempt_history(answered, now), "object_history", batch)
        ended = claimed.join(attempts.filter(F.col("outcome").isin("complete", "dead")).select("id"), "id", "left_semi")
        self.finished.change(ended.select(F.col("base_object_url").alias("url"), timestamp_of(now).alias("finished_at")).distinct(), now)
        self.queue.change(ended.withColumn("_gone", F.lit(True)), 4 * now + 3)


def drain_queue(spark: SparkSession, folder: str, as_of=settings.AS_OF, store: TableStore | None = None,
                transport=None, clock=None) -> DataFrame:
    """Works off the stored queue without planning new issues, and reports what came of each row.

    A row is followed to the end of its collection. Rows more than two minutes overdue are
    dropped; claimed rows and rows that no token can serve are left.
    """
    now = to_millis(as_of)
    crawl = Crawl(spark, folder, store or _store(spark, "drain", folder), transport, clock)
    if not crawl.queue.versions():
        crawl.queue.start(read_table(spark, "object_queue", folder), 0)
    attempts = crawl.serve(now)
    before, left = crawl.queue.read(4 * now + 1), crawl.queue.read(4 * now + 2).select("id", F.lit(True).alias("_left"))
    ok = F.col("outcome").isin("next", "complete")
    served = attempts.groupBy("id").agg(
        F.max(F.when(F.col("outcome").isin("complete", "dead"), F.col("outcome"))).alias("_end"), F.count_if(ok).alias("pages_ok"),
        F.sum("item_count").alias("items"), F.count(F.lit(1)).alias("attempts"))
    none = F.lit(0).cast("long")
    return before.select("id").join(left, "id", "left").join(served, "id", "left").select(
        "id", F.when(F.col("_left").isNull(), "expired").otherwise(F.coalesce("_end", F.lit("left"))).alias("outcome"),
        *[F.coalesce(c, none).alias(c) for c in ("pages_ok", "items", "attempts")])


def run_cycle(spark: SparkSession, folder: str, as_of=settings.AS_OF, refill_secs: int = 30, store: TableStore | None = None,
              transport=None, clock=None) -> DataFrame:
    """The service: refills the queue and works it off, again and again, until no issue is pending.

    It starts with an empty queue. All passes share the tables of one store, and a service that
    was stopped goes on with the pass it was in. Returns one summary row per pass.
    """
    crawl = Crawl(spark, folder, store or _store(spark, "cycle", folder), transport, clock)
    now, passes = to_millis(as_of), []
    while queued := crawl.refill(now):
        attempts = crawl.serve(now, every_slot=True)
        ends = attempts.agg(F.count(F.lit(1)), F.count_if(F.col("outcome") == "complete"), F.count_if(F.col("outcome") == "dead")).first()
        passes.append((len(passes), now, queued, *ends))
        if not ends[0]:
            break  # no token can serve what is left
        now += refill_secs * 1000
    schema = "pass int, at_ms long, queued long, attempts long, complete long, dead long"
    return spark.createDataFrame(passes, schema).withColumn("at", F.timestamp_millis("at_ms")).drop("at_ms")
