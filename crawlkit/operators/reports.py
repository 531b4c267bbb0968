"""Reports over response attempts and the history table.

Counts run on distinct attempts (exact repeats once) and aggregate with partial,
map-side combination, so a hot token or repository does not land whole in one task.
Sequence reports (pacing violations, sessions) order each token's attempts inside UTC
hours and stitch hours together with a small per-hour aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkit import settings
from crawlkit.functions import (
    add_ms, issue_url_of, millis_between, remaining_quota, repo_of, timestamp_of, utc_day,
    utc_trunc,
)
from crawlkit.operators.common import (
    distinct_attempts, distinct_rows, exact_quantiles, with_previous,
)
from crawlkit.operators.responses import items_col, ok_col, throttled_col
from crawlkit.schemas import HISTORY


def _count_if(cond):
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def token_usage_hourly(responses: DataFrame) -> DataFrame:
    """Per token and UTC hour: attempts, successes, throttled, failures and items."""
    facts = distinct_attempts(
        responses, "token_id",
        utc_trunc(F.col("begin_timestamp"), "hour").alias("hour"),
        ok_col().alias("ok"), throttled_col().alias("throttled"), items_col().alias("items"))
    return facts.groupBy("token_id", "hour").agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("ok")).alias("ok_count"),
        _count_if(F.col("throttled")).alias("throttled"),
        _count_if(~F.col("ok")).alias("failures"),
        F.sum(F.when(F.col("ok"), F.col("items")).otherwise(F.lit(0))).cast("long").alias("items"),
    )


def status_breakdown_daily(responses: DataFrame) -> DataFrame:
    """Per UTC day and status: attempts and their share of the day's attempts."""
    facts = distinct_attempts(responses, utc_day(F.col("begin_timestamp")).alias("day"),
                              "resp_status")
    counts = facts.groupBy("day", "resp_status").agg(F.count(F.lit(1)).alias("attempts"))
    day_total = F.sum("attempts").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("attempts") / day_total)


def _latencies(responses: DataFrame, *extra) -> DataFrame:
    return distinct_attempts(
        responses, "token_id", *extra,
        millis_between(F.col("end_timestamp"), F.col("begin_timestamp")).alias("latency_ms"),
    ).filter(F.col("latency_ms").isNotNull())


def latency_percentiles(responses: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 response times per token, in milliseconds."""
    q = exact_quantiles(_latencies(responses), ["token_id"], "latency_ms",
                        {"p50": (50, 100), "p90": (90, 100), "p99": (99, 100)})
    return q.select("token_id", "n", "p50", "p90", "p99", F.col("max_value").alias("max_ms"))


def approx_latency_percentiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 response times per token and UTC day.

    ``percentile_approx`` keeps a bounded summary per group, so the cost does not grow
    with the group; its rank error is at most ``n / accuracy``.
    """
    lat = _latencies(responses, utc_day(F.col("begin_timestamp")).alias("day"))
    qs = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (lat.groupBy("token_id", "day")
            .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select("token_id", "day", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def quota_last_known(responses: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each token's latest reported remaining quota (ties: the smallest)."""
    rem = remaining_quota(F.col("resp_headers"))
    seen = (responses.select("token_id", "begin_timestamp", rem.alias("remaining"))
            .filter(F.col("remaining").isNotNull())
            .groupBy("token_id")
            .agg(F.max(F.struct(F.col("begin_timestamp"), (-F.col("remaining")).alias("neg"))).alias("m")))
    joined = tokens.select(F.col("id").alias("token_id"), "is_enable").join(seen, "token_id", "left")
    remaining = -F.col("m.neg")
    return joined.select(
        "token_id", "is_enable",
        F.col("m.begin_timestamp").alias("seen_at"),
        remaining.alias("remaining"),
        F.coalesce(remaining <= 0, F.lit(False)).alias("exhausted"))


def token_health(responses: DataFrame, tokens: DataFrame, as_of=settings.AS_OF) -> DataFrame:
    """Last-day traffic, failure and throttle rates of every token, and when it was last used."""
    end = timestamp_of(as_of)
    start = add_ms(end, -24 * 3600 * 1000)
    in_window = (F.col("begin_timestamp") >= start) & (F.col("begin_timestamp") < end)
    facts = distinct_attempts(
        responses.filter(in_window), "token_id",
        ok_col().alias("ok"), throttled_col().alias("throttled"))
    day = facts.groupBy("token_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(~F.col("ok")).alias("failures"),
        _count_if(F.col("throttled")).alias("thr"))
    last = responses.groupBy("token_id").agg(F.max("begin_timestamp").alias("last_seen"))
    joined = (tokens.select(F.col("id").alias("token_id"), "is_enable")
              .join(day, "token_id", "left").join(last, "token_id", "left"))
    attempts = F.coalesce(F.col("attempts"), F.lit(0).cast("long"))
    return joined.select(
        "token_id", "is_enable", attempts.alias("attempts"),
        F.when(attempts > 0, F.col("failures") / attempts).alias("failure_rate"),
        F.when(attempts > 0, F.col("thr") / attempts).alias("throttle_rate"),
        "last_seen")


def rate_limit_violations(responses: DataFrame, spacing_ms: int = settings.SPACING_MS) -> DataFrame:
    """Consecutive attempts of one token that started less than ``spacing_ms`` apart."""
    attempts = distinct_attempts(responses, "token_id", "id", "begin_timestamp",
                                 F.xxhash64(*responses.columns).alias("_row"))
    paired = with_previous(attempts, "token_id", "begin_timestamp",
                           ["begin_timestamp", "id", "_row"],
                           {"id": "id", "begin": "begin_timestamp"})
    gap = millis_between(F.col("begin_timestamp"), F.col("prev_begin"))
    return (paired.filter(F.col("prev_begin").isNotNull() & (gap < spacing_ms))
            .select("token_id", "id", "begin_timestamp", "prev_id", "prev_begin",
                    gap.alias("gap_ms")))


def token_activity_sessions(responses: DataFrame,
                            gap_secs: int = settings.SESSION_GAP_SECS) -> DataFrame:
    """Runs of a token's attempts with no pause longer than ``gap_secs``.

    A row starts a session when it has no predecessor or follows it by more than the
    gap. Each row's session start is the latest start at or before it: a running max
    within the row's hour, else the latest start of the token's earlier hours.
    """
    from crawlkit.functions import utc_trunc as _trunc
    attempts = distinct_attempts(responses, "token_id", "id", "begin_timestamp",
                                 throttled_col().alias("throttled"),
                                 F.xxhash64(*responses.columns).alias("_row"))
    paired = with_previous(attempts, "token_id", "begin_timestamp",
                           ["begin_timestamp", "id", "_row"], {"begin": "begin_timestamp"})
    starts = paired.withColumn(
        "_start", F.when(F.col("prev_begin").isNull()
                         | (millis_between(F.col("begin_timestamp"), F.col("prev_begin"))
                            > gap_secs * 1000), F.col("begin_timestamp")))
    starts = starts.withColumn("_bucket", _trunc(F.col("begin_timestamp"), "hour"))
    local = F.max("_start").over(
        Window.partitionBy("token_id", "_bucket").orderBy("begin_timestamp", "id", "_row")
        .rowsBetween(Window.unboundedPreceding, 0))
    starts = starts.withColumn("_local", local)
    per_bucket = starts.groupBy("token_id", "_bucket").agg(F.max("_start").alias("_bmax"))
    carry = per_bucket.withColumn("_carry", F.max("_bmax").over(
        Window.partitionBy("token_id").orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1))).select("token_id", "_bucket", "_carry")
    tagged = starts.join(carry, ["token_id", "_bucket"], "left").withColumn(
        "session_start", F.coalesce("_local", "_carry"))
    return tagged.groupBy("token_id", "session_start").agg(
        F.max("begin_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("throttled")).alias("throttled"))


def error_signatures(responses: DataFrame) -> DataFrame:
    """Failed attempts grouped by error signature, with counts and first and last sightings."""
    status = F.col("resp_status")
    network = F.when(F.col("error").isNull() | (F.col("error") == ""), F.lit("unknown")) \
        .otherwise(F.substring_index(F.col("error"), ":", 1))
    signature = F.when(status == 0, network).otherwise(
        F.concat(F.lit("HTTP "), status.cast("string"),
                 F.when(status.between(1, 399), F.lit(" bad body")).otherwise(F.lit(""))))
    failed = distinct_attempts(responses.filter(~ok_col()), signature.alias("signature"),
                               "id", "token_id", "begin_timestamp")
    return failed.groupBy("signature").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("id").alias("ids"),
        F.countDistinct("token_id").alias("tokens"),
        F.min("begin_timestamp").alias("first_seen"),
        F.max("begin_timestamp").alias("last_seen"))


def crawl_cost_by_repo(responses: DataFrame) -> DataFrame:
    """Requests spent per repository and per item fetched."""
    repo = repo_of(issue_url_of(F.col("url"), ("comments", "events")))
    facts = distinct_attempts(responses, repo.alias("repo"), "token_id",
                              ok_col().alias("ok"), throttled_col().alias("throttled"),
                              items_col().alias("items"))
    agg = facts.groupBy("repo").agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("ok")).alias("ok_count"),
        _count_if(F.col("throttled")).alias("throttled"),
        F.sum(F.when(F.col("ok"), F.col("items")).otherwise(F.lit(0))).cast("long").alias("items"),
        F.countDistinct("token_id").alias("tokens"))
    return agg.withColumn("attempts_per_item",
                          F.when(F.col("items") > 0, F.col("attempts") / F.col("items")))


def _history_outcome():
    return (F.when(F.col("state") == F.lit(settings.STATE_PROCESSED), F.lit("ok"))
            .when((F.col("state") == F.lit(settings.STATE_UNPROCESSED)) & F.col("closed_at").isNotNull(),
                  F.lit("dead"))
            .otherwise(F.lit("retry")))


def dead_letter_report(history: DataFrame) -> DataFrame:
    """Requests given up after their final failure, with the last error, per URL and params."""
    dead = history.filter((F.col("state") == F.lit(settings.STATE_UNPROCESSED))
                          & F.col("closed_at").isNotNull())
    rows = distinct_rows(dead, HISTORY, *[f.name for f in HISTORY.fields])
    pick = F.struct("closed_at", "retry_count", (-F.col("token_id")).alias("neg_token"),
                    "token_id", "base_object_url", "error")
    agg = rows.groupBy("object_url", "params").agg(F.max(pick).alias("m"),
                                                   F.count(F.lit(1)).alias("dead_rows"))
    return agg.select("object_url", "params", "m.base_object_url", "m.token_id", "m.closed_at",
                      "m.retry_count", "m.error", "dead_rows")


def retry_distribution(history: DataFrame) -> DataFrame:
    """Attempts needed per UTC day, outcome and attempt number, from the history table."""
    rows = distinct_rows(history, HISTORY, utc_day(F.col("updated_at")).alias("day"),
                         _history_outcome().alias("outcome"), "retry_count")
    return rows.groupBy("day", "outcome", "retry_count").agg(F.count(F.lit(1)).alias("rows"))
