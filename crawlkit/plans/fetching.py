"""Fetch jobs: fetch queued requests, walk whole collections, crawl until done.

Fetched attempts are written once to the response store and everything returned is
read back from it, so the API is called once per stored attempt even when Spark
re-runs a stage. The jobs here replay the stored responses through ``RecordedApi``
with a ``VirtualClock``; every job takes another ``transport`` for a live crawl, such as
``HttpTransport()``, and then runs on the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit import settings
from crawlkit.functions import timestamp_of, to_millis
from crawlkit.operators import fetch as fops
from crawlkit.operators import planning as plan_ops
from crawlkit.operators import settlement as settle_ops
from crawlkit.operators.common import broadcast_if_small, number_rows
from crawlkit.operators.queue import attach_credentials, build_requests
from crawlkit.schemas import HISTORY
from crawlkit.sources import TableStore, read_table, source_label
from crawlkit.sources.transport import RealClock, RecordedApi, StoredAnswers, VirtualClock


def _live(transport, clock, spark: SparkSession, folder: str, now_ms: int):
    """The given transport and clock, or the stored responses replayed from ``now_ms`` on."""
    if transport is not None:
        return transport, clock or RealClock()
    return RecordedApi(read_table(spark, "fetch_responses", folder)), clock or VirtualClock(now_ms * 1000)


def queued_requests(queue: DataFrame, tokens: DataFrame, token_rows: int | None = None) -> DataFrame:
    """Queue rows with a known token, with their full URL and authorization header."""
    return build_requests(attach_credentials(queue, tokens, token_rows))


def fetch_and_store(requests: DataFrame, transport, clock, store: TableStore, batch_id, **hooks) -> DataFrame:
    """Fetch ``requests`` once, append the attempts to the response store, read them back."""
    fetched = fops.fetch_pages(requests, transport, clock=clock, **hooks)
    store.write_batch(fetched, "fetched", batch_id)
    return store.read_batches("fetched", fops.FETCHED).filter(
        F.col("batch") == str(batch_id)).drop("batch")


def fetch_pages(spark: SparkSession, folder: str, as_of=settings.AS_OF,
                store: TableStore | None = None, transport=None, clock=None) -> DataFrame:
    """One fetch per queue row with a known token, answered by the recorded API."""
    store = store or TableStore.default(spark, "fetch", source_label(folder))
    requests = queued_requests(read_table(spark, "object_queue", folder),
                               read_table(spark, "api_tokens", folder))
    api, clock = _live(transport, clock, spark, folder, to_millis(as_of))
    got = fetch_and_store(requests, api, clock, store, to_millis(as_of))
    return got.select("id", "token_id", "url", "page", "resp_status", "resp_text", "error")


def _note_body(row, answer):
    """After-hook of the hooked fetch: a one-word note on the body."""
    import json
    try:
        body = json.loads(answer.text) if answer.text else None
    except ValueError:
        return "unparsable"
    return "array" if isinstance(body, list) else "other"


def _note_error(row, exc):
    return f"failed: {type(exc).__name__}"


def _tag_request(row):
    """Before-hook of the hooked fetch: a request id header for tracing."""
    headers = dict(row.get("request_headers") or {})
    headers["X-Request-Id"] = f"{row['id']}-{row.get('page')}"
    row["request_headers"] = headers
    return row


def fetch_with_hooks(spark: SparkSession, folder: str, as_of=settings.AS_OF,
                     store: TableStore | None = None, transport=None, clock=None) -> DataFrame:
    """The queue fetch with caller code before and after each call and on errors.

    The before-hook tags each request, the after-hook records whether the body is a
    JSON array, and the error hook records the failure; every attempt is stored.
    """
    store = store or TableStore.default(spark, "fetch_hooks", source_label(folder))
    requests = queued_requests(read_table(spark, "object_queue", folder),
                               read_table(spark, "api_tokens", folder))
    api, clock = _live(transport, clock, spark, folder, to_millis(as_of))
    got = fetch_and_store(requests, api, clock, store, to_millis(as_of), before=_tag_request, after=_note_body, on_error=_note_error)
    return got.select("id", "token_id", "url", "page", "resp_status", "error", "note",
                      "begin_timestamp")


def seed_collections(issues: DataFrame, tokens: DataFrame, as_of=settings.AS_OF,
                     suffix: str = settings.COMMENTS_SUFFIX) -> DataFrame:
    """One seed per distinct TO_DO issue: its collection URL and a token by URL hash.

    Enabled tokens are numbered by id (a small, counted table broadcast to the join). Without
    one, the collections are asked for without a token.
    """
    enabled = tokens.filter(F.col("is_enable") == F.lit(True)).select(
        F.col("id").alias("token_id"), F.col("value").alias("token_value")).persist()
    n = enabled.count()
    numbered = broadcast_if_small(number_rows(enabled, "token_id", limit=n, rank_col="_t"))
    seeds = (issues.filter(F.col("comment_state") == F.lit(settings.ISSUE_TODO))
             .select(F.concat(F.col("url"), F.lit(suffix)).alias("url")).distinct()
             .withColumn("_t", F.pmod(F.xxhash64("url"), F.lit(max(n, 1))) + 1))
    return (seeds.join(numbered, "_t", "left").drop("_t").withColumns({
        "id": F.xxhash64("url"),
        "headers": F.lit("{}"),
        "execute_at": timestamp_of(as_of),
        "request_headers": F.when(F.col("token_value").isNotNull(), F.create_map(
            F.lit("Authorization"), F.concat(F.lit("token "), F.col("token_value")))),
    }).drop("token_value"))


def fetch_all_pages(spark: SparkSession, folder: str, as_of=settings.AS_OF,
                    store: TableStore | None = None, transport=None, clock=None) -> DataFrame:
    """Every page of each pending issue's comments until a short page or a failure."""
    store = store or TableStore.default(spark, "walk", source_label(folder))
    seeds = seed_collections(read_table(spark, "issue_backlog", folder),
                             read_table(spark, "api_tokens", folder), as_of)
    api, clock = _live(transport, clock, spark, folder, to_millis(as_of))
    walked = fops.walk_collections(seeds, api, clock=clock)
    store.write_batch(walked, "walked", to_millis(as_of))
    got = store.read_batches("walked", fops.WALKED).filter(
        F.col("batch") == str(to_millis(as_of)))
    return got.select("url", "page", "resp_status", "item_count", "is_last")


def crawl_until_done(spark: SparkSession, folder: str, as_of=settings.AS_OF,
                     threshold: int = settings.QUEUE_THRESHOLD,
                     per_token: int = settings.PER_TOKEN, round_secs: int = 600,
                     store: TableStore | None = None, transport=None, clock=None) -> DataFrame:
    """Plan, fetch and settle in rounds until no issue is left to do or queued.

    Each round plans new requests, fetches every queued row once against the recorded
    API, settles the answers, and stores the issue, queue and history tables of the
    round. A run that finds stored rounds resumes after the last one, with the issues that the
    backlog has gained since. Returns one row
    per TO_DO issue: ``complete``, ``dead``, or ``pending`` if no token was enabled to fetch it;
    its successful pages and items.
    """
    store = store or TableStore.default(spark, "crawl", source_label(folder))
    tokens = read_table(spark, "api_tokens", folder).persist()
    token_rows = tokens.count()
    backlog = read_table(spark, "issue_backlog", folder)
    start = to_millis(as_of)
    last = store.latest_version("round_issues")
    if last is None:
        k = 0
        issues = backlog
        queue = plan_ops.empty_queue(spark)
    else:
        k = int(last)
        stored = store.read_version("round_issues", last)
        issues = stored.unionByName(backlog.select(*stored.columns).join(stored.select("url"), "url", "left_anti").select(*stored.columns))
        queue = store.read_version("round_queue", last)
    replayed = None
    while True:
        todo = issues.filter(F.col("comment_state") == F.lit(settings.ISSUE_TODO)).limit(1).count()
        if todo == 0 and queue.limit(1).count() == 0:
            break
        now = start + k * round_secs * 1000
        planned = plan_ops.plan_requests(issues, tokens, queue, now, threshold, per_token)
        first_id = plan_ops.next_free_id(queue)
        queue = queue.unionByName(plan_ops.as_queue_rows(planned, first_id, now))
        if queue.limit(1).count() == 0:
            break
        k += 1
        requests = queued_requests(queue, tokens, token_rows)
        if transport is None and replayed is None:
            replayed = StoredAnswers(read_table(spark, "fetch_responses", folder), store, k)
        waits = clock or (RealClock() if transport is not None else VirtualClock(now * 1000))
        answers = fetch_and_store(requests, transport or replayed, waits, store, k)
        out = settle_ops.settle_responses(issues, queue, answers, now + 1)
        store.write_batch(out["history"], "round_history", k)
        queue = store.write_version(out["queue"], "round_queue", k, record=False)
        issues = store.write_version(out["issues"], "round_issues", k)
        out["batch"].unpersist()
    return crawl_outcomes(spark, store, backlog)


def crawl_outcomes(spark: SparkSession, store: TableStore, backlog: DataFrame) -> DataFrame:
    """Per TO_DO issue: how its crawl ended, from the stored answers and history."""
    from crawlkit.operators.responses import items_col, ok_col
    answers = store.read_batches("fetched", fops.FETCHED)
    ok_pages = (answers.filter(ok_col())
                .select(F.regexp_replace("url", "/comments$", "").alias("url"), "page",
                        items_col().alias("items"))
                .groupBy("url", "page").agg(F.max("items").alias("items"))
                .groupBy("url").agg(F.count(F.lit(1)).alias("pages_ok"),
                                    F.sum("items").cast("long").alias("items")))
    asked = answers.select(F.regexp_replace("url", "/comments$", "").alias("url")).distinct().withColumn("_asked", F.lit(True))
    history = store.read_batches("round_history", HISTORY)
    dead = (history.filter((F.col("state") == F.lit(settings.STATE_UNPROCESSED))
                           & F.col("closed_at").isNotNull())
            .select(F.col("base_object_url").alias("url")).distinct()
            .withColumn("_dead", F.lit(True)))
    urls = (backlog.filter(F.col("comment_state") == F.lit(settings.ISSUE_TODO))
            .select("url").distinct())
    return (urls.join(ok_pages, "url", "left").join(dead, "url", "left").join(asked, "url", "left")
            .select("url",
                    F.when(F.col("_dead"), F.lit("dead")).when(F.col("_asked"), F.lit("complete")).otherwise(F.lit("pending")).alias("outcome"),
                    F.coalesce("pages_ok", F.lit(0).cast("long")).alias("pages_ok"),
                    F.coalesce("items", F.lit(0).cast("long")).alias("items")))
