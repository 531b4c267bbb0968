"""Settlement: apply a batch of answers to the queue, issue and history tables.

"The batch" is, for each queue id, its latest answer by ``begin_timestamp`` (ties go in turn
to the later ``end_timestamp`` and the larger status, error, body and params). It is found with one partial ``max`` aggregate over a
struct, so an id with many attempts is combined map-side, then joined to the queue on
``id``. Per-token numbering windows run over queue rows only, whose depth per token is
bounded by planning (threshold plus one block).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkit import settings
from crawlkit.functions import add_ms, cut, page_of, per_page_of, strip_authorization, timestamp_of
from crawlkit.operators.common import number_rows
from crawlkit.operators.responses import items_col, ok_col, throttled_col


def latest_batch(queue: DataFrame, responses: DataFrame,
                 max_retries: int = settings.MAX_RETRIES) -> DataFrame:
    """Queue rows joined to their latest answer, with the retry decision.

    Adds ``resp_status``, ``resp_error``, ``ok``, ``throttled``, ``item_count``,
    ``page``, ``per_page``, ``attempt`` (earlier failures + 1) and ``outcome``
    (``ok``, ``retry`` or ``dead``).
    """
    answer = F.struct("begin_timestamp", "end_timestamp", "resp_status", "error", "resp_text", "params")
    # Only answers to queued rows leave their task, and only the latest body is parsed.
    latest = (responses.join(queue.select("id"), "id", "left_semi").groupBy("id").agg(F.max(answer).alias("a")).select("id", "a.*")
              .select("id", "resp_status", F.col("error").alias("resp_error"), ok_col().alias("ok"), throttled_col().alias("throttled"),
                      items_col().alias("item_count"), page_of(F.col("params")).alias("page"), per_page_of(F.col("params")).alias("per_page")))
    joined = queue.join(latest, "id", "inner")
    attempt = F.col("retry_count") + 1
    return (joined.withColumn("attempt", attempt)
            .withColumn("outcome",
                        F.when(F.col("ok"), F.lit("ok"))
                        .when(attempt >= max_retries, F.lit("dead"))
                        .otherwise(F.lit("retry"))))


def apply_retry_policy(batch: DataFrame) -> DataFrame:
    """Per answered queue row: its outcome and the retry count to store."""
    return batch.select(
        "id", "token_id", "resp_status", "outcome",
        F.when(F.col("ok"), F.col("retry_count")).otherwise(F.col("attempt")).alias("retry_count"))


def attempt_history(batch: DataFrame, as_of=settings.AS_OF,
                    error_limit: int = settings.ERROR_LIMIT) -> DataFrame:
    """One history row per settled attempt, without credentials.

    ``retry_count`` is the attempt number; ``closed_at`` is set for a success and for
    the final failure only.
    """
    closed = F.col("ok") | (F.col("outcome") == F.lit("dead"))
    return batch.select(
        "id", "base_object_url",
        F.col("url").alias("object_url"),
        "object_type", "created_at", "updated_at", "token_id", "params",
        strip_authorization(F.col("headers")).alias("headers"),
        F.col("attempt").alias("retry_count"),
        F.when(F.col("ok"), F.lit(settings.STATE_PROCESSED))
        .otherwise(F.lit(settings.STATE_UNPROCESSED)).alias("state"),
        F.when(closed, timestamp_of(as_of)).alias("closed_at"),
        cut(F.col("resp_error"), error_limit).alias("error"),
    )


def finished_urls(batch: DataFrame) -> DataFrame:
    """Issue URLs whose collection ended: a short successful page, or a dead request."""
    done = ((F.col("ok") & (F.col("item_count") < F.col("per_page")))
            | (F.col("outcome") == F.lit("dead")))
    return batch.filter(done).select(F.col("base_object_url").alias("url")).distinct()


def mark_done(issues: DataFrame, batch: DataFrame) -> DataFrame:
    """Every issue row, with ``DONE`` where its URL finished in the batch."""
    finished = finished_urls(batch).withColumn("_finished", F.lit(True))
    return (issues.join(finished, "url", "left")
            .select("url", F.when(F.col("_finished"), F.lit(settings.ISSUE_DONE))
                    .otherwise(F.col("comment_state")).alias("comment_state")))


def remove_settled(queue: DataFrame, batch: DataFrame) -> DataFrame:
    """The queue without rows whose latest answer settled them (success or final failure)."""
    settled = batch.filter(F.col("outcome").isin("ok", "dead")).select("id")
    return queue.join(settled, "id", "left_anti")


def shift_throttled(queue: DataFrame, batch: DataFrame,
                    shift_secs: int = settings.THROTTLE_SHIFT_SECS) -> DataFrame:
    """Every queue row, delayed ``shift_secs`` per throttled answer its token received.

    The per-token counts have at most one row per token; adaptive execution broadcasts
    them when their measured size is below the broadcast threshold.
    """
    counts = (batch.filter(F.col("throttled")).groupBy("token_id")
              .agg(F.count(F.lit(1)).alias("_k")))
    shifted = queue.join(counts, "token_id", "left")
    delay = F.coalesce(F.col("_k"), F.lit(0)) * F.lit(shift_secs * 1000)
    return shifted.select(*[add_ms(F.col("execute_at"), delay).alias("execute_at")
                            if c == "execute_at" else F.col(c) for c in queue.columns])


def _tails(queue: DataFrame, as_of) -> DataFrame:
    return (queue.groupBy("token_id").agg(F.max("execute_at").alias("_tail"))
            .select("token_id", F.coalesce("_tail", timestamp_of(as_of)).alias("_tail")))


def requeue_failed(queue: DataFrame, batch: DataFrame, as_of=settings.AS_OF,
                   spacing_ms: int = settings.SPACING_MS) -> DataFrame:
    """Every queue row; retried rows move to their token's tail, unclaimed, failure counted.

    The tail is the token's latest slot before the move (``as_of`` when none), and the
    retried rows follow it ``spacing_ms`` apart in id order. ``updated_at`` is unchanged.
    """
    retry = batch.filter(F.col("outcome") == F.lit("retry")).select("id", "token_id", "attempt")
    numbered = retry.withColumn(
        "_n", F.row_number().over(Window.partitionBy("token_id").orderBy("id")))
    moved = (numbered.join(_tails(queue, as_of), "token_id", "left")
             .select("id", add_ms(F.coalesce("_tail", timestamp_of(as_of)),
                                  F.col("_n") * F.lit(spacing_ms)).alias("_slot"),
                     F.col("attempt").alias("_attempt")))
    joined = queue.join(moved, "id", "left")
    hit = F.col("_slot").isNotNull()
    replace = {
        "execute_at": F.when(hit, F.col("_slot")).otherwise(F.col("execute_at")),
        "uuid": F.when(hit, F.lit(None).cast("string")).otherwise(F.col("uuid")),
        "state": F.when(hit, F.lit(settings.STATE_UNPROCESSED)).otherwise(F.col("state")),
        "retry_count": F.when(hit, F.col("_attempt")).otherwise(F.col("retry_count")),
    }
    return joined.select(*[replace[c].alias(c) if c in replace else F.col(c)
                           for c in queue.columns])


def next_pages(batch: DataFrame) -> DataFrame:
    """For each full successful page of the batch, the parent row's next page."""
    return (batch.filter(F.col("ok") & (F.col("item_count") >= F.col("per_page")))
            .select(F.col("id").alias("parent_id"), "token_id", "url", "base_object_url",
                    "object_type", (F.col("page") + 1).alias("page"), "per_page"))


def append_next_pages(queue: DataFrame, batch: DataFrame, as_of=settings.AS_OF,
                      spacing_ms: int = settings.SPACING_MS) -> DataFrame:
    """New queue rows for next pages, placed after their token's last slot in parent order."""
    now = timestamp_of(as_of)
    pages = next_pages(batch).withColumn(
        "_n", F.row_number().over(Window.partitionBy("token_id").orderBy("parent_id")))
    placed = pages.join(_tails(queue, as_of), "token_id", "left")
    return placed.select(
        "parent_id", "token_id", "url", "base_object_url", "object_type", "page", "per_page",
        F.lit(0).alias("retry_count"),
        F.lit(settings.STATE_UNPROCESSED).alias("state"),
        add_ms(F.coalesce("_tail", now), F.col("_n") * F.lit(spacing_ms)).alias("execute_at"),
        now.alias("created_at"), now.alias("updated_at"),
    )


def params_text(per_page, page):
    """Stored params JSON of a page request."""
    return F.concat(F.lit('{"per_page": '), per_page.cast("string"),
                    F.lit(', "page": '), page.cast("string"), F.lit("}"))


def next_page_queue_rows(new_pages: DataFrame, first_id) -> DataFrame:
    """Next-page requests as full queue rows, numbered from ``first_id`` in parent order."""
    numbered = number_rows(new_pages, "parent_id", rank_col="_new")
    return numbered.select(
        (F.lit(first_id).cast("long") + F.col("_new") - F.lit(1)).alias("id"),
        "token_id", "url", "base_object_url", "object_type",
        F.col("retry_count").cast("int"), "created_at", "updated_at",
        F.lit(None).cast("timestamp").alias("closed_at"), "execute_at", "state",
        F.lit(None).cast("string").alias("uuid"), F.lit("{}").alias("headers"),
        params_text(F.col("per_page"), F.col("page")).alias("params"),
    )


def settle_responses(issues: DataFrame, queue: DataFrame, responses: DataFrame,
                     as_of=settings.AS_OF, first_new_id=None,
                     max_retries: int = settings.MAX_RETRIES) -> dict[str, DataFrame]:
    """Apply one batch of answers; returns new ``issues``, ``queue`` and ``history``.

    The order is fixed: remove settled rows, requeue retries by id at their token's
    tail, append next pages by parent id after that, and shift throttled tokens last,
    so each token's slots are the same as applying the answers one at a time.
    """
    batch = latest_batch(queue, responses, max_retries).persist()
    remaining = remove_settled(queue, batch)
    requeued = requeue_failed(remaining, batch, as_of)
    new_pages = append_next_pages(requeued, batch, as_of)
    top = queue.agg(F.max("id")).first()[0]
    if first_new_id is None:
        first_new_id = 1 if top is None else int(top) + 1
    grown = requeued.unionByName(next_page_queue_rows(new_pages, first_new_id))
    return {
        "issues": mark_done(issues, batch),
        "queue": shift_throttled(grown, batch),
        "history": attempt_history(batch, as_of),
        "batch": batch,
    }
