"""Data quality: validation, deduplication, normalisation, credential scans, queue health."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit import settings
from crawlkit.functions import (
    body_is_array, cut, has_authorization, is_json, issue_url_of, json_int, null_if_empty,
    per_page_of, remaining_quota, repo_of, strip_authorization, timestamp_of,
)
from crawlkit.operators.common import broadcast_if_small, distinct_attempts, response_fingerprint
from crawlkit.operators.responses import items_col, ok_col
from crawlkit.schemas import HISTORY, QUEUE, RESPONSES

QUEUE_STATES = (settings.STATE_UNPROCESSED, settings.STATE_TO_PROCESS, settings.STATE_PROCESSED)


def _reasons(df: DataFrame, keys: list[str], checks: dict) -> DataFrame:
    """One row per key and failed check: ``checks`` maps a reason to a boolean column."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                      for name, cond in checks.items()])
    return (df.select(*keys, F.explode(F.filter(flags, lambda r: r.isNotNull())).alias("reason")))


def _bad_int_param(params, key):
    raw = F.get_json_object(params, f"$.{key}")
    return raw.isNotNull() & json_int(params, key).isNull()


def validate_queue(queue: DataFrame, tokens: DataFrame) -> DataFrame:
    """One row per queue id and broken queue rule."""
    known = tokens.select(F.col("id").alias("token_id"), F.lit(True).alias("_known")).distinct()
    flagged = queue.join(known, "token_id", "left")
    params = F.col("params")
    is_object = F.from_json(params, "map<string,string>").isNotNull()
    state = F.col("state")
    return _reasons(flagged, ["id"], {
        "unknown_token": F.col("_known").isNull(),
        "null_execute_at": F.col("execute_at").isNull(),
        "bad_params": ~is_object | _bad_int_param(params, "page") | _bad_int_param(params, "per_page"),
        "bad_state": ~F.coalesce(state.isin(*QUEUE_STATES), F.lit(False)),
        "claim_mismatch": ((state == F.lit(settings.STATE_TO_PROCESS)) & F.col("uuid").isNull())
        | (~F.coalesce(state == F.lit(settings.STATE_TO_PROCESS), F.lit(False)) & F.col("uuid").isNotNull()),
        "retry_exceeded": F.col("retry_count") >= settings.MAX_RETRIES,
        "leaked_credential": has_authorization(F.col("headers")),
        "closed_in_queue": F.col("closed_at").isNotNull(),
    })


def response_checks() -> dict:
    status = F.col("resp_status")
    text = F.col("resp_text")
    parses = is_json(text)
    answered = status.between(1, 399)
    return {
        "network_error": status == 0,
        "broken_body": answered & (text.isNull() | (text == "") | ~parses),
        "not_array": answered & parses & ~body_is_array(text),
        "leaked_credential": has_authorization(F.col("headers")),
        "missing_quota": (status != 0) & remaining_quota(F.col("resp_headers")).isNull(),
    }


def validate_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct attempt and broken rule."""
    checks = response_checks()
    tagged = distinct_attempts(responses, "id", "begin_timestamp",
                               *[c.alias("_" + n) for n, c in checks.items()])
    return _reasons(tagged, ["id", "begin_timestamp"],
                    {n: F.col("_" + n) for n in checks})


def split_clean_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(quarantine, clean)``: distinct rows breaking a rule, with their reasons, and the rest."""
    checks = response_checks()
    flags = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                               for n, c in checks.items()]), lambda r: r.isNotNull())
    rows = distinct_full_responses(responses).withColumn("reasons", flags)
    quarantine = rows.filter(F.size("reasons") > 0)
    clean = rows.filter(F.size("reasons") == 0).drop("reasons")
    return quarantine, clean


def distinct_full_responses(responses: DataFrame) -> DataFrame:
    """The distinct response rows with every column."""
    cols = [f.name for f in RESPONSES.fields]
    return (responses.withColumn("_fp", response_fingerprint(responses))
            .dropDuplicates(["_fp", "id", "begin_timestamp"]).select(*cols))


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct response row with how many times it was stored."""
    return (responses.select("id", "token_id", "begin_timestamp", "resp_status",
                             response_fingerprint(responses).alias("_fp"))
            .groupBy("id", "token_id", "begin_timestamp", "resp_status", "_fp")
            .agg(F.count(F.lit(1)).alias("copies"))
            .drop("_fp"))


def normalize_backlog(issues: DataFrame) -> DataFrame:
    """One row per exact issue URL with a single valid state and whether states conflicted."""
    state = F.upper(F.trim(F.col("comment_state")))
    agg = issues.groupBy("url").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.coalesce(state == F.lit(settings.ISSUE_DONE), F.lit(False))).alias("_done"),
        F.max(F.coalesce(state == F.lit(settings.ISSUE_TODO), F.lit(False))).alias("_todo"))
    return agg.select(
        "url",
        F.when(F.col("_done"), F.lit(settings.ISSUE_DONE))
        .when(F.col("_todo"), F.lit(settings.ISSUE_TODO)).alias("comment_state"),
        "rows",
        (F.col("_done") & F.col("_todo")).alias("conflicting"))


def queue_depth_by_token(queue: DataFrame, tokens: DataFrame, as_of=settings.AS_OF) -> DataFrame:
    """Queue load per token id found in the token table or the queue."""
    now = timestamp_of(as_of)
    state = F.col("state")
    unprocessed = state == F.lit(settings.STATE_UNPROCESSED)
    load = queue.groupBy("token_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(unprocessed, 1)).alias("unprocessed"),
        F.count(F.when(state == F.lit(settings.STATE_TO_PROCESS), 1)).alias("claimed"),
        F.count(F.when(unprocessed & (F.col("execute_at") < now), 1)).alias("overdue"),
        F.max("execute_at").alias("tail"))
    known = tokens.select(F.col("id").alias("token_id"), "is_enable", F.lit(True).alias("known"))
    joined = known.join(load, "token_id", "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select(
        "token_id", F.coalesce("known", F.lit(False)).alias("known"), "is_enable",
        *[F.coalesce(c, zero).alias(c) for c in ("rows", "unprocessed", "claimed", "overdue")],
        "tail")


def orphan_queue_rows(queue: DataFrame, tokens: DataFrame, issues: DataFrame) -> DataFrame:
    """Queue rows with an unknown token, an unknown issue, or an issue already done."""
    known = tokens.select(F.col("id").alias("token_id"), F.lit(True).alias("_known")).distinct()
    states = issues.groupBy(F.col("url").alias("base_object_url")).agg(
        F.max(F.coalesce(F.col("comment_state") == F.lit(settings.ISSUE_TODO), F.lit(False))).alias("_todo"))
    flagged = (queue.select("id", "token_id", "base_object_url")
               .join(known, "token_id", "left").join(states, "base_object_url", "left"))
    return _reasons(flagged, ["id"], {
        "unknown_token": F.col("_known").isNull(),
        "unknown_issue": F.col("_todo").isNull(),
        "issue_done": F.col("_todo").isNotNull() & ~F.col("_todo"),
    })


def backlog_progress_by_repo(issues: DataFrame, queue: DataFrame, responses: DataFrame) -> DataFrame:
    """Per repository: distinct issues, and how many are to do, done, queued and fetched."""
    per_url = issues.groupBy("url").agg(
        F.max(F.coalesce(F.col("comment_state") == F.lit(settings.ISSUE_TODO), F.lit(False))).alias("todo"),
        F.max(F.coalesce(F.col("comment_state") == F.lit(settings.ISSUE_DONE), F.lit(False))).alias("done"))
    queued = queue.select(F.col("base_object_url").alias("url")).distinct().withColumn("queued", F.lit(True))
    fetched = (responses.filter(ok_col() & F.col("url").endswith(settings.COMMENTS_SUFFIX))
               .select(issue_url_of(F.col("url")).alias("url")).distinct()
               .withColumn("fetched", F.lit(True)))
    flags = per_url.join(queued, "url", "left").join(fetched, "url", "left")

    def n(c):
        return F.count(F.when(F.coalesce(F.col(c), F.lit(False)), 1))
    return (flags.groupBy(repo_of(F.col("url")).alias("repo"))
            .agg(F.count(F.lit(1)).alias("issues"), n("todo").alias("todo"), n("done").alias("done"),
                 n("queued").alias("queued"), n("fetched").alias("fetched")))


def rebuild_issue_state(issues: DataFrame, responses: DataFrame, history: DataFrame) -> DataFrame:
    """Each issue's state recomputed from stored responses and history, without the queue."""
    ended = (responses.filter(ok_col() & (items_col() < per_page_of(F.col("params")))
                              & F.col("url").endswith(settings.COMMENTS_SUFFIX))
             .select(issue_url_of(F.col("url")).alias("url")))
    dead = (history.filter((F.col("state") == F.lit(settings.STATE_UNPROCESSED))
                           & F.col("closed_at").isNotNull())
            .select(F.col("base_object_url").alias("url")))
    finished = ended.unionByName(dead).distinct().withColumn("_fin", F.lit(True))
    urls = issues.select("url").distinct()
    return urls.join(finished, "url", "left").select(
        "url", F.when(F.col("_fin"), F.lit(settings.ISSUE_DONE))
        .otherwise(F.lit(settings.ISSUE_TODO)).alias("comment_state"))


def duplicate_token_values(tokens: DataFrame) -> DataFrame:
    """Secrets held by two or more token ids; the secret itself is not returned."""
    return (tokens.groupBy("value")
            .agg(F.min("id").alias("group_id"),
                 F.array_sort(F.collect_set("id")).alias("ids"),
                 F.count(F.when(F.col("is_enable") == F.lit(True), 1)).alias("enabled"))
            .filter(F.size("ids") >= 2)
            .select("group_id", "ids", "enabled"))


def request_log_rows(responses: DataFrame, error_limit: int = settings.ERROR_LIMIT,
                     dedupe: bool = True) -> DataFrame:
    """Audit rows of distinct attempts: credentials removed, empty values NULL, errors cut.

    ``log_id`` is a 64-bit hash of the whole attempt, so a rerun gives each attempt the
    same id and a sink can skip attempts it already holds. ``dedupe=False`` is for input
    that is already distinct, such as a deduplicated stream.
    """
    resp_headers = F.col("resp_headers")
    empty_object = F.coalesce(F.size(F.from_json(resp_headers, "map<string,string>")) == 0, F.lit(False))
    rows = distinct_full_responses(responses) if dedupe else responses
    return rows.select(
        F.xxhash64(*[F.col(f.name) for f in RESPONSES.fields]).alias("log_id"),
        F.col("id").alias("queue_id"),
        "url",
        F.col("params").alias("req_params"),
        strip_authorization(F.col("headers")).alias("req_headers"),
        "begin_timestamp", "resp_status",
        F.when(null_if_empty(resp_headers).isNull() | empty_object, F.lit(None).cast("string"))
        .otherwise(resp_headers).alias("resp_headers"),
        null_if_empty(F.col("resp_text")).alias("resp_text"),
        "end_timestamp",
        cut(F.col("error"), error_limit).alias("error"),
    )


def redact_table(df: DataFrame) -> DataFrame:
    """The table with authorization keys removed from ``headers`` and a ``_changed`` flag."""
    return df.withColumn("_changed", has_authorization(F.col("headers"))).withColumn(
        "headers", strip_authorization(F.col("headers")))


_STRING_COLUMNS = {
    "object_queue": [f.name for f in QUEUE.fields if isinstance(f.dataType, T.StringType)],
    "fetch_responses": [f.name for f in RESPONSES.fields if isinstance(f.dataType, T.StringType)],
    "object_history": [f.name for f in HISTORY.fields if isinstance(f.dataType, T.StringType)],
}


def _secret_patterns(tokens: DataFrame) -> list[str]:
    """A pattern per length of secret: so many characters in a row that secrets of this length have.

    Only lengths and single characters reach the driver, never a secret.
    """
    letters = F.explode(F.split("value", "")).alias("letter")
    found = (tokens.filter(F.length("value") > 0).select(F.length("value").alias("n"), letters).filter("letter != ''")
             .groupBy("n").agg(F.sort_array(F.collect_set("letter")).alias("letters")).orderBy("n").collect())
    patterns = []
    for length, characters in found:
        one = "".join(rf"\x{{{ord(c):x}}}" for c in characters)
        patterns.append(f"(?=([{one}]{{{length}}}))")  # a lookahead also finds stretches that overlap
    return patterns


def find_leaked_credentials(tables: dict[str, DataFrame], tokens: DataFrame) -> DataFrame:
    """Per table and token id: rows whose text holds the token's value (repeats counted).

    Each row yields the different stretches of its text that could be a secret by length and
    characters; an equality join with the secrets then decides. Ordinary words are too short
    to yield any, so few stretches leave a row, whatever the number of secrets.
    """
    patterns = _secret_patterns(tokens)
    secrets = tokens.select(F.col("id").alias("token_id"), "value")

    def leaks(name: str, df: DataFrame) -> DataFrame:
        stretches = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(p), F.lit(1)) for c in _STRING_COLUMNS[name] for p in patterns]
        value = F.explode(F.array_distinct(F.flatten(F.array(F.array().cast("array<string>"), *stretches)))).alias("value")
        return df.select(F.lit(name).alias("table_name"), value)

    found = functools.reduce(DataFrame.unionByName, [leaks(name, df) for name, df in tables.items()])
    return (found.join(broadcast_if_small(secrets), "value")
            .groupBy("table_name", "token_id").agg(F.count(F.lit(1)).alias("leaking_rows")))


__all__ = [
    "validate_queue", "validate_responses", "split_clean_responses", "dedupe_responses",
    "normalize_backlog", "queue_depth_by_token", "orphan_queue_rows", "backlog_progress_by_repo",
    "rebuild_issue_state", "duplicate_token_values", "request_log_rows", "redact_table",
    "find_leaked_credentials",
]


def crawl_freshness(issues: DataFrame, responses: DataFrame, as_of=settings.AS_OF) -> DataFrame:
    """Per distinct issue URL: when its comments were last fetched successfully, and how long ago.

    ``ok_fetches`` counts distinct successful attempts on the issue's comment collection;
    ``age_hours`` is the time from the last one to ``as_of`` (NULL when never fetched).
    Issues are split by exact URL text, like the backlog.
    """
    now = timestamp_of(as_of)
    ok = distinct_attempts(
        responses.filter(ok_col() & F.col("url").endswith(settings.COMMENTS_SUFFIX)),
        issue_url_of(F.col("url")).alias("url"), "begin_timestamp")
    fetched = ok.groupBy("url").agg(F.count(F.lit(1)).alias("ok_fetches"),
                                    F.max("begin_timestamp").alias("last_ok_at"))
    urls = issues.select("url").distinct()
    joined = urls.join(fetched, "url", "left")
    return joined.select(
        "url", F.coalesce("ok_fetches", F.lit(0).cast("long")).alias("ok_fetches"), "last_ok_at",
        ((F.unix_micros(now) - F.unix_micros("last_ok_at")) / F.lit(3.6e9)).alias("age_hours"))
