"""Planning jobs: refill the queue, restart it, and the reads they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlkit import settings
from crawlkit.functions import to_millis
from crawlkit.operators import planning as ops
from crawlkit.operators.queue import write_queue
from crawlkit.sources import TableStore, read_table

PLAN_COLUMNS = ["base_object_url", "token_id", "url", "object_type", "retry_count",
                "state", "params", "headers", "execute_at"]


def token_capacity(spark: SparkSession, folder: str, as_of=settings.AS_OF,
                   threshold: int = settings.QUEUE_THRESHOLD) -> DataFrame:
    """Enabled tokens that can take more work, with their last planned slot."""
    return ops.token_capacity(read_table(spark, "api_tokens", folder),
                              read_table(spark, "object_queue", folder), as_of, threshold)


def pending_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """TO_DO issue URLs with no queued request."""
    return ops.pending_backlog(read_table(spark, "issue_backlog", folder),
                               read_table(spark, "object_queue", folder))


def queue_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Latest slot and row count of every token present in the queue."""
    return ops.queue_tails(read_table(spark, "object_queue", folder))


def plan_requests(spark: SparkSession, folder: str, as_of=settings.AS_OF,
                  threshold: int = settings.QUEUE_THRESHOLD,
                  per_token: int = settings.PER_TOKEN) -> DataFrame:
    """New queue rows for pending issues, in contiguous token blocks, paced 720 ms apart."""
    planned = ops.plan_requests(
        read_table(spark, "issue_backlog", folder), read_table(spark, "api_tokens", folder),
        read_table(spark, "object_queue", folder), as_of, threshold, per_token)
    return planned.select(*PLAN_COLUMNS)


def refill_queue(spark: SparkSession, folder: str, as_of=settings.AS_OF,
                 threshold: int = settings.QUEUE_THRESHOLD, per_token: int = settings.PER_TOKEN,
                 store: TableStore | None = None, queue: DataFrame | None = None) -> DataFrame:
    """The periodic refill: plan new requests and store the queue with them appended.

    New rows get ids above every existing id. The new queue is written as the version
    labelled by ``as_of``, so a rerun for the same time replaces its own output; it is
    stored sorted by slot so that time-range reads prune row groups.
    """
    store = store or TableStore.default(spark, "refill")
    issues = read_table(spark, "issue_backlog", folder)
    tokens = read_table(spark, "api_tokens", folder)
    old = queue if queue is not None else read_table(spark, "object_queue", folder)
    planned = ops.plan_requests(issues, tokens, old, as_of, threshold, per_token)
    new_rows = ops.as_queue_rows(planned, ops.next_free_id(old), as_of)
    return write_queue(store, old, new_rows, to_millis(as_of))


def restart_queue(spark: SparkSession, folder: str, as_of=settings.AS_OF,
                  per_token: int = settings.PER_TOKEN,
                  store: TableStore | None = None) -> DataFrame:
    """Recovery after a stop: discard the queue and plan every pending issue afresh."""
    store = store or TableStore.default(spark, "restart")
    issues = read_table(spark, "issue_backlog", folder)
    tokens = read_table(spark, "api_tokens", folder)
    planned = ops.plan_requests(issues, tokens, None, as_of,
                                threshold=2 ** 31 - 1, per_token=per_token)
    stored = write_queue(store, None, ops.as_queue_rows(planned, 1, as_of), to_millis(as_of),
                         reset=True)
    return stored.select("base_object_url", "token_id", "url", "retry_count", "state",
                         "execute_at")


def refill_summary(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    """The refilled queue, projected to the columns the refill job reports."""
    return refill_queue(spark, folder, **kwargs).select(
        "id", "token_id", "url", "base_object_url", "retry_count", "state", "execute_at",
        "created_at")



def rebalance_orphans(spark: SparkSession, folder: str, as_of=settings.AS_OF,
                      threshold: int = settings.QUEUE_THRESHOLD,
                      per_token: int = settings.PER_TOKEN) -> DataFrame:
    """Unclaimed rows of disabled or unknown tokens, moved to tokens with spare capacity."""
    return ops.rebalance_orphans(read_table(spark, "object_queue", folder),
                                 read_table(spark, "api_tokens", folder), as_of, threshold, per_token)
