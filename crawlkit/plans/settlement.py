"""Settlement jobs: decide, record and apply the latest answer of each queued request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit import settings
from crawlkit.functions import to_millis
from crawlkit.operators import settlement as ops
from crawlkit.sources import TableStore, read_table, source_label


def _batch(spark, folder, max_retries=settings.MAX_RETRIES):
    queue = read_table(spark, "object_queue", folder)
    responses = read_table(spark, "fetch_responses", folder)
    return queue, ops.latest_batch(queue, responses, max_retries)


def apply_retry_policy(spark: SparkSession, folder: str,
                       max_retries: int = settings.MAX_RETRIES) -> DataFrame:
    """Per answered queue row: ok, retry, or given up after ``max_retries`` failures."""
    return ops.apply_retry_policy(_batch(spark, folder, max_retries)[1])


def attempt_history(spark: SparkSession, folder: str, as_of=settings.AS_OF,
                    max_retries: int = settings.MAX_RETRIES,
                    store: TableStore | None = None) -> DataFrame:
    """History rows of the batch, appended to the history table.

    The batch is named after ``as_of`` and its source folder, so other sources keep theirs.
    """
    store = store or TableStore.default(spark, "settle")
    history = ops.attempt_history(_batch(spark, folder, max_retries)[1], as_of)
    batch = f"{to_millis(as_of)}-{source_label(folder)}"
    store.write_batch(history, "object_history", batch)
    return store.read_batches("object_history").filter(F.col("batch") == batch).drop("batch")


def mark_done(spark: SparkSession, folder: str, as_of=settings.AS_OF,
              store: TableStore | None = None) -> DataFrame:
    """Issues whose collection ended in the batch set to DONE, stored as a new version."""
    store = store or TableStore.default(spark, "settle")
    issues = read_table(spark, "issue_backlog", folder)
    marked = ops.mark_done(issues, _batch(spark, folder)[1])
    return store.write_version(marked, "issue_backlog", to_millis(as_of))


def remove_settled(spark: SparkSession, folder: str) -> DataFrame:
    """The queue without rows settled by their latest answer."""
    queue, batch = _batch(spark, folder)
    return ops.remove_settled(queue, batch).select(
        "id", "token_id", "url", "retry_count", "execute_at", "state")


def shift_throttled(spark: SparkSession, folder: str,
                    shift_secs: int = settings.THROTTLE_SHIFT_SECS) -> DataFrame:
    """Every queue row delayed by seven seconds per throttled answer of its token."""
    queue, batch = _batch(spark, folder)
    return ops.shift_throttled(queue, batch, shift_secs).select("id", "token_id", "execute_at")


def requeue_failed(spark: SparkSession, folder: str, as_of=settings.AS_OF) -> DataFrame:
    """Every queue row, with retried rows moved to their token's tail."""
    queue, batch = _batch(spark, folder)
    return ops.requeue_failed(queue, batch, as_of).select(
        "id", "token_id", "execute_at", "uuid", "state", "retry_count", "updated_at")


def append_next_pages(spark: SparkSession, folder: str, as_of=settings.AS_OF,
                      store: TableStore | None = None) -> DataFrame:
    """Next pages of full pages, stored appended to the queue with fresh ids."""
    store = store or TableStore.default(spark, "settle")
    queue, batch = _batch(spark, folder)
    pages = ops.append_next_pages(queue, batch, as_of).persist()
    top = queue.agg(F.max("id")).first()[0]
    rows = ops.next_page_queue_rows(pages, 1 if top is None else int(top) + 1)
    store.write_version(queue.unionByName(rows), "object_queue_next_pages", to_millis(as_of))
    return pages.select("parent_id", "token_id", "url", "base_object_url", "page", "per_page",
                        "retry_count", "state", "execute_at")


def settle_responses(spark: SparkSession, folder: str, as_of=settings.AS_OF,
                     store: TableStore | None = None) -> DataFrame:
    """Apply the latest answers: store new issue and queue versions and append history.

    Returns the new queue.
    """
    store = store or TableStore.default(spark, "settle_all")
    label = to_millis(as_of)
    out = ops.settle_responses(read_table(spark, "issue_backlog", folder),
                               read_table(spark, "object_queue", folder),
                               read_table(spark, "fetch_responses", folder), as_of)
    store.write_version(out["issues"], "issue_backlog", label)
    store.write_batch(out["history"], "object_history", f"{label}-{source_label(folder)}")
    stored = store.write_version(out["queue"], "object_queue", label)
    out["batch"].unpersist()
    return stored
