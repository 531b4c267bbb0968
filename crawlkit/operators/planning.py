"""Planning: which pending issues each token fetches next, and when.

A refill gives every enabled token with spare capacity a contiguous block of pending
issues in URL order, lowest token id first, and paces each block 720 ms apart after
the token's last planned slot. The plan is one lazy DataFrame; the only action is the
count of eligible tokens that sets the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit import settings
from crawlkit.functions import add_ms, timestamp_of
from crawlkit.operators.common import broadcast_if_small, number_rows
from crawlkit.schemas import QUEUE

FIRST_PAGE_PARAMS = '{"per_page": 100, "page": 1}'
EMPTY_HEADERS = "{}"


def queue_tails(queue: DataFrame) -> DataFrame:
    """Per token present in the queue: its latest non-NULL slot and its row count.

    One partial aggregate, so a token holding many rows is combined map-side.
    """
    return queue.groupBy("token_id").agg(
        F.max("execute_at").alias("tail"),
        F.count(F.lit(1)).alias("rows"),
    )


def token_capacity(tokens: DataFrame, queue: DataFrame, as_of=settings.AS_OF,
                   threshold: int = settings.QUEUE_THRESHOLD,
                   idle_lead_ms: int = settings.IDLE_LEAD_MS) -> DataFrame:
    """Enabled tokens whose queue depth, in any state, is at most ``threshold``.

    ``last_execute`` is the token's latest slot, or ``as_of`` plus the idle lead when it
    has no slot. A NULL ``is_enable`` is not enabled.
    """
    tails = queue_tails(queue)
    enabled = (tokens.filter(F.col("is_enable") == F.lit(True))
               .select(F.col("id").alias("token_id")))
    joined = enabled.join(tails, "token_id", "left")
    return (joined.select(
                "token_id",
                F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("depth"),
                F.coalesce(F.col("tail"), add_ms(timestamp_of(as_of), idle_lead_ms)).alias("last_execute"))
            .filter(F.col("depth") <= threshold))


def pending_backlog(issues: DataFrame, queue: DataFrame) -> DataFrame:
    """Distinct issue URLs with a ``TO_DO`` row and no queue row, compared as exact text.

    Both sides are made distinct before the anti join, which collapses an issue with
    many queue rows map-side before it is shuffled.
    """
    todo = (issues.filter(F.col("comment_state") == F.lit(settings.ISSUE_TODO))
            .select("url").distinct())
    queued = queue.select(F.col("base_object_url").alias("url")).distinct()
    return todo.join(queued, "url", "left_anti")


def empty_queue(spark) -> DataFrame:
    return spark.createDataFrame([], QUEUE)


def assign_tokens(ranked_requests: DataFrame, ranked_tokens: DataFrame, per_token: int) -> DataFrame:
    """Gives token number ``t`` the contiguous block of requests ranked
    ``(t - 1) x per_token + 1`` to ``t x per_token``: an equi-join on the computed block.

    ``ranked_requests`` has a rank ``rn`` from 1, ``ranked_tokens`` a ``token_no`` from 1;
    each request also gets ``n``, its position inside its token's block.
    """
    block = F.expr(f"(rn - 1) div {int(per_token)} + 1")
    position = F.expr(f"(rn - 1) % {int(per_token)} + 1")
    return (ranked_requests.withColumn("token_no", block).withColumn("n", position)
            .join(ranked_tokens, "token_no", "inner"))


def pace_requests(assigned: DataFrame, spacing_ms: int = settings.SPACING_MS) -> DataFrame:
    """``execute_at = last_execute + n x spacing``: each token's requests follow its last slot."""
    return assigned.withColumn(
        "execute_at", add_ms(F.col("last_execute"), F.col("n") * F.lit(spacing_ms)))


def derive_requests(paced: DataFrame, suffix: str = settings.COMMENTS_SUFFIX) -> DataFrame:
    """First-page request rows for issue URLs: collection URL, type, retry count, state,
    the first-page params and empty headers."""
    return paced.select(
        F.col("url").alias("base_object_url"),
        "token_id",
        F.concat(F.col("url"), F.lit(suffix)).alias("url"),
        F.lit(suffix.strip("/")).alias("object_type"),
        F.lit(0).alias("retry_count"),
        F.lit(settings.STATE_UNPROCESSED).alias("state"),
        F.lit(FIRST_PAGE_PARAMS).alias("params"),
        F.lit(EMPTY_HEADERS).alias("headers"),
        "execute_at",
        "rn",
    )


def plan_requests(issues: DataFrame, tokens: DataFrame, queue: DataFrame | None,
                  as_of=settings.AS_OF, threshold: int = settings.QUEUE_THRESHOLD,
                  per_token: int = settings.PER_TOKEN,
                  spacing_ms: int = settings.SPACING_MS,
                  suffix: str = settings.COMMENTS_SUFFIX) -> DataFrame:
    """New queue rows for pending issues, with a token and a slot each.

    Eligible tokens are numbered by id and pending URLs by binary order, both from 1.
    The first ``eligible x per_token`` URLs are kept; URL ``r`` goes to token
    ``(r - 1) div per_token + 1`` and is the ``((r - 1) mod per_token + 1)``-th of its
    block, so its slot is that many spacings after the token's last slot. With
    ``queue=None`` the queue is taken as empty.

    The output keeps the global rank ``rn``, which callers use to mint row ids.
    """
    if queue is None:
        queue = empty_queue(issues.sparkSession)
    capacity = token_capacity(tokens, queue, as_of, threshold)
    eligible = capacity.count()
    ranked_tokens = broadcast_if_small(
        number_rows(capacity, "token_id", limit=eligible, rank_col="token_no"), known_rows=eligible)
    ranked = number_rows(pending_backlog(issues, queue), "url", limit=eligible * per_token)
    return derive_requests(pace_requests(assign_tokens(ranked, ranked_tokens, per_token),
                                         spacing_ms), suffix)


def as_queue_rows(planned: DataFrame, first_id, as_of=settings.AS_OF) -> DataFrame:
    """Planned rows as full queue rows with ids ``first_id + rn - 1``."""
    now = timestamp_of(as_of)
    return planned.select(
        (F.lit(first_id).cast("long") + F.col("rn") - 1).alias("id"),
        "token_id", "url", "base_object_url", "object_type",
        F.col("retry_count").cast("int").alias("retry_count"),
        now.alias("created_at"), now.alias("updated_at"),
        F.lit(None).cast("timestamp").alias("closed_at"),
        "execute_at", "state",
        F.lit(None).cast("string").alias("uuid"),
        "headers", "params",
    )


def next_free_id(queue: DataFrame):
    """One more than the largest queue id (1 for an empty queue)."""
    top = queue.agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


def rebalance_orphans(queue: DataFrame, tokens: DataFrame, as_of=settings.AS_OF,
                      threshold: int = settings.QUEUE_THRESHOLD,
                      per_token: int = settings.PER_TOKEN,
                      spacing_ms: int = settings.SPACING_MS) -> DataFrame:
    """Moves unclaimed queue rows of disabled or unknown tokens to tokens that can serve them.

    Such rows are never fetched. They are numbered by id and dealt to the enabled tokens
    with spare capacity in contiguous blocks, exactly as planning deals new issues, each
    paced after its new token's last slot. Returns ``id``, ``old_token_id``, ``token_id``
    and the new ``execute_at``; rows beyond the tokens' capacity wait for the next run.
    """
    enabled = (tokens.filter(F.col("is_enable") == F.lit(True))
               .select(F.col("id").alias("token_id")))
    orphans = (queue.filter((F.col("state") == F.lit(settings.STATE_UNPROCESSED))
                            & F.col("uuid").isNull())
               .join(enabled, "token_id", "left_anti")
               .select("id", F.col("token_id").alias("old_token_id")))
    capacity = token_capacity(tokens, queue, as_of, threshold)
    eligible = capacity.count()
    ranked_tokens = broadcast_if_small(
        number_rows(capacity, "token_id", limit=eligible, rank_col="token_no"), known_rows=eligible)
    ranked = number_rows(orphans, "id", limit=eligible * per_token)
    moved = pace_requests(assign_tokens(ranked, ranked_tokens, per_token), spacing_ms)
    return moved.select("id", "old_token_id", "token_id", "execute_at")
