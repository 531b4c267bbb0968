"""Fetching pages on executors.

Requests are hash-partitioned by token and sorted by slot inside each partition, so a
token's calls all run in one task, each starting at least ``spacing_ms`` after the token's
previous call. Tokens sharing a task don't wait for each other (see ``pacing``). The fetch is
a side effect inside a lazy plan: callers write its output once (see ``plans.fetching``)
and derive everything else from the stored copy, so a retried task or a second action
never calls the API twice for the same stored attempt.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit import settings
from crawlkit.functions import page_of, per_page_of, strip_authorization
from crawlkit.operators.pacing import run_walks
from crawlkit.sources.transport import RealClock

FETCHED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("token_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("headers", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("resp_status", T.IntegerType()),
    T.StructField("resp_headers", T.StringType()),
    T.StructField("resp_text", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("begin_timestamp", T.TimestampType()),
    T.StructField("end_timestamp", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

WALKED = T.StructType(list(FETCHED.fields) + [
    T.StructField("item_count", T.IntegerType()),
    T.StructField("is_last", T.BooleanType()),
])


def _no_json(constant: str):
    raise ValueError(f"{constant} is no JSON")


SERVED = T.StructType(list(FETCHED.fields) + [
    T.StructField("item_count", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
])


def _json_array_length(text) -> int | None:
    """Length of a body that is one JSON array, else None."""
    if not isinstance(text, str) or not text:
        return None
    try:
        value = json.loads(text, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return None
    return len(value) if isinstance(value, list) else None


def _maybe(value):
    """``None`` for a missing value (pandas turns NULL numbers into NaN)."""
    if value is None or (isinstance(value, float) and value != value):
        return None
    return value


def _attempt(transport, row: dict, begin: int, clock, before, after, on_error) -> dict:
    """One call with its hooks; every outcome becomes a response row."""
    import pandas as pd
    status, resp_headers, text, error, note, answered = 0, None, None, None, None, False
    try:
        if before is not None:
            row = before(dict(row)) or row
        answer = transport.call(row)
        status, resp_headers, text = answer.status, answer.headers, answer.text
        answered = True
        if after is not None:
            note = after(row, answer)
    except Exception as exc:
        if not answered:
            status, resp_headers, text = 0, None, None
        error = f"{type(exc).__name__}: {exc}"
        if on_error is not None:
            try:
                note = on_error(row, exc)
            except Exception as hook_exc:
                note = f"{type(hook_exc).__name__}: {hook_exc}"
    return {
        "id": row["id"], "token_id": row["token_id"], "url": row["url"],
        "params": row.get("params"), "headers": row.get("stored_headers"),
        "page": None if row.get("page") is None else int(row["page"]),
        "per_page": None if row.get("per_page") is None else int(row["per_page"]),
        "resp_status": int(status), "resp_headers": resp_headers, "resp_text": text,
        "error": error,
        "begin_timestamp": pd.Timestamp(begin, unit="us", tz="UTC"),
        "end_timestamp": pd.Timestamp(clock.end_of(begin), unit="us", tz="UTC"),
        "note": None if note is None else str(note),
    }


def _rows(batches) -> Iterator[dict]:
    for pdf in batches:
        for rec in pdf.to_dict("records"):
            yield {k: _maybe(v) for k, v in rec.items()}


def _frames(records: Iterator[dict], schema, batch_rows: int):
    """Frames of up to ``batch_rows`` records each."""
    import pandas as pd
    while chunk := list(islice(records, batch_rows)):
        yield pd.DataFrame(chunk, columns=[f.name for f in schema.fields])


def _single(row: dict):
    """A walk of one request."""
    yield row


def _pages(rows: Iterator[dict], per_page: int):
    """A walk of a collection from page 1 to the first page that is not a full one.

    ``rows`` holds the collection's request and may go on with its recorded pages in order;
    a page without a row is asked for all the same. Notes items and the end in each record.
    """
    first = row = next(rows)
    page, going_on = 1, True
    while going_on:
        while row is not None and row["page"] < page:
            row = next(rows, None)
        found = row is not None and row["page"] == page and row.get("_rec_found") is not None
        record = yield dict(row if found else first) | {
            "page": page, "params": json.dumps({"per_page": per_page, "page": page}), "_rec_found": found,
            "request_url": f"{first['url']}?per_page={per_page}&page={page}"}
        items = _json_array_length(record["resp_text"]) if 1 <= record["resp_status"] <= 399 else None
        going_on = items == per_page
        record["item_count"], record["is_last"] = items or 0, not going_on
        page += 1


def _to_the_end(rows: Iterator[dict], max_retries: int):
    """A walk from a queued request to the end of its collection, with retries of each page.

    ``rows`` holds the request, once per recorded page from its own on, with the page's number of
    items. Notes in each record how often the page has been tried and what follows: ``next``,
    ``complete``, ``retry`` or ``dead``.
    """
    first = row = next(rows)
    page, per_page, failures, outcome, request = first["page"], first["per_page"], first["retry_count"], "next", dict(first)
    while outcome in ("next", "retry"):
        while row is not None and row["_rec_page"] is not None and row["_rec_page"] < page:
            row = next(rows, None)
        found = row is not None and row["_rec_page"] == page
        record = yield request | {k: v for k, v in (row if found else first).items() if k.startswith("_rec_")} | {"_rec_found": found}
        items = row["_rec_items"] if found and "_rec_items" in row else _json_array_length(record["resp_text"])
        items = int(items) if items is not None and 1 <= record["resp_status"] <= 399 else None
        record["item_count"], record["attempt"] = items or 0, failures + 1
        if items is None:
            failures += 1
            outcome = "dead" if failures >= max_retries else "retry"
        else:
            failures, outcome = 0, "next" if items >= per_page else "complete"
            page += 1
            request |= {"page": page, "params": json.dumps({"per_page": per_page, "page": page}),
                        "request_url": f"{first['url']}?per_page={per_page}&page={page}"}
        record["outcome"] = outcome
        if record["resp_status"] in settings.THROTTLE_STATUSES:
            record["pause_us"] = settings.THROTTLE_SHIFT_SECS * 1_000_000


def request_rows(requests: DataFrame) -> DataFrame:
    """Adds page, page size, slot and the redacted stored headers to a request table."""
    return requests.withColumns({
        "page": page_of(F.col("params")),
        "per_page": per_page_of(F.col("params")),
        "_slot_us": F.unix_micros(F.col("execute_at")),
        "stored_headers": strip_authorization(F.col("headers")),
    })


def fetch_pages(requests: DataFrame, transport, clock=None, spacing_ms: int = settings.SPACING_MS,
                before: Callable | None = None, after: Callable | None = None,
                on_error: Callable | None = None, partitions: int | None = None,
                batch_rows: int = 256, in_flight: int = 32) -> DataFrame:
    """One paced GET per request row; returns one ``FETCHED`` row per attempt.

    ``requests`` needs ``id``, ``token_id``, ``url``, ``params``, ``headers``,
    ``execute_at``, ``request_url`` and ``request_headers``. ``clock`` defaults to the
    wall clock; a ``VirtualClock`` replays without sleeping. ``before(row)`` may
    return a changed row, ``after(row, answer)`` and ``on_error(row, exc)`` return a
    note stored with the attempt. An exception in the call or a hook is logged as a
    status-0 attempt.
    """
    from crawlkit.workers import ship
    ship()
    clock = clock or RealClock()
    prepared = transport.prepare(request_rows(requests))
    parts = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = prepared.repartition(parts, "token_id").sortWithinPartitions("_slot_us", "id")
    caller = transport.executor()

    def run(batches):
        walks = ((row["token_id"], row["_slot_us"], _single(row)) for row in _rows(batches))
        call = partial(_attempt, caller, clock=clock, before=before, after=after, on_error=on_error)
        yield from _frames(run_walks(walks, call, clock, spacing_ms * 1000, in_flight), FETCHED, batch_rows)

    return ordered.mapInPandas(run, FETCHED)


def walk_collections(seeds: DataFrame, transport, clock=None,
                     spacing_ms: int = settings.SPACING_MS, per_page: int = settings.PER_PAGE,
                     partitions: int | None = None, batch_rows: int = 256, in_flight: int = 32) -> DataFrame:
    """Every page of each seed collection, up to the first short page or failure.

    ``seeds`` has ``id``, ``token_id``, ``url`` (the collection), ``headers``,
    ``request_headers`` and ``execute_at``. The transport's ``prepare`` receives one
    row per seed and page it can answer without a call (for the recorded stand-in: its
    recorded pages); a live transport gets only the page-1 rows. Rows reach the task
    sorted by collection and page, so the walk streams through them in page order and
    holds one answer at a time.
    """
    from crawlkit.workers import ship
    ship()
    clock = clock or RealClock()
    base = seeds.withColumns({
        "params": F.lit(None).cast("string"),
        "page": F.lit(1), "per_page": F.lit(per_page),
        "_slot_us": F.unix_micros(F.col("execute_at")),
        "stored_headers": strip_authorization(F.col("headers")),
    })
    if hasattr(transport, "latest"):
        recorded = transport.latest().filter(F.col("per_page") == per_page).drop("per_page")
        pages = base.drop("page").join(recorded, "url", "left").withColumn(
            "page", F.coalesce(F.col("page"), F.lit(1)))
    else:
        pages = base
    parts = partitions or int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = pages.repartition(parts, "token_id").sortWithinPartitions("_slot_us", "url", "page")
    caller = transport.executor()

    def run(batches):
        # Walks that wait beside each other must hold their recorded pages themselves.
        collections = (list(rows) if clock.live else rows for _, rows in groupby(_rows(batches), key=lambda r: r["url"]))
        walks = ((row["token_id"], row["_slot_us"], _pages(chain([row], rows), per_page)) for rows in map(iter, collections) for row in [next(rows)])
        call = partial(_attempt, caller, clock=clock, before=None, after=None, on_error=None)
        yield from _frames(run_walks(walks, call, clock, spacing_ms * 1000, in_flight), WALKED, batch_rows)

    return ordered.mapInPandas(run, WALKED)


def serve_requests(requests: DataFrame, transport, clock=None, spacing_ms: int = settings.SPACING_MS,
                   max_retries: int = settings.MAX_RETRIES, partitions: int | None = None,
                   batch_rows: int = 256, in_flight: int = 32) -> DataFrame:
    """Works off queued requests: every attempt at each of their pages, until the last page or the last retry.

    ``requests`` is what ``fetch_pages`` takes, with ``retry_count``. A failed page is asked for
    again when its token is free; a throttled token pauses. Recorded bodies stay out of the
    token's task, which would get a collection's pages once for each request that leads through
    them; they are joined to the attempts afterwards.
    """
    from crawlkit.workers import ship
    ship()
    clock = clock or RealClock()
    rows = request_rows(requests)
    if hasattr(transport, "latest"):
        answers = transport.latest().withColumnsRenamed({"url": "_rec_url", "page": "_rec_page", "per_page": "_rec_size"})
        recorded = answers.withColumn("_rec_items", F.udf(_json_array_length, "int", useArrow=False)("_rec_text")).drop("_rec_text", "_rec_headers")
        rows = rows.join(recorded, (F.col("url") == F.col("_rec_url")) & (F.col("per_page") == F.col("_rec_size")) & (F.col("page") <= F.col("_rec_page")), "left")
    else:
        answers = None
        rows = transport.prepare(rows).withColumn("_rec_page", F.lit(None).cast("int"))
    parts = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(parts, "token_id").sortWithinPartitions("_slot_us", "id", "_rec_page")
    caller = transport.executor()

    def run(batches):
        queued = (list(rows) if clock.live else rows for _, rows in groupby(_rows(batches), key=lambda r: r["id"]))
        walks = ((row["token_id"], row["_slot_us"], _to_the_end(chain([row], rows), max_retries)) for rows in map(iter, queued) for row in [next(rows)])
        call = partial(_attempt, caller, clock=clock, before=None, after=None, on_error=None)
        yield from _frames(run_walks(walks, call, clock, spacing_ms * 1000, in_flight), SERVED, batch_rows)

    served = ordered.mapInPandas(run, SERVED)
    if answers is None:
        return served
    same_page = (F.col("url") == F.col("_rec_url")) & (F.col("page") == F.col("_rec_page")) & (F.col("per_page") == F.col("_rec_size"))
    bodies = {"resp_headers": "_rec_headers", "resp_text": "_rec_text"}
    return served.join(answers, same_page, "left").select(
        *[F.when(F.col("_rec_found"), F.col(bodies[c])).otherwise(F.col(c)).alias(c) if c in bodies else c for c in SERVED.names])


def collection_pages_udtf(transport, token_value: str | None = None,
                          per_page: int = settings.PER_PAGE, max_pages: int | None = None):
    """A table function walking one collection's pages, for ``LATERAL`` use in SQL.

    ``transport`` must answer a request row on its own (``executor().call(row)``), as
    the live ``HttpTransport`` does. For each input ``url`` the function yields
    ``(page, resp_status, item_count, is_last)`` for page 1 and each following page
    while the previous one was a full successful page; ``max_pages`` optionally stops
    a walk early. Register it with ``spark.udtf.register(name, collection_pages_udtf(...))``.
    """
    from pyspark.sql.functions import udtf
    from crawlkit.workers import ship
    ship()
    caller = transport.executor()
    headers = {} if token_value is None else {"Authorization": f"token {token_value}"}

    @udtf(returnType="page int, resp_status int, item_count int, is_last boolean")
    class CollectionPages:
        def eval(self, url: str):
            page = 1
            while True:
                row = {"id": 0, "token_id": 0, "url": url, "page": page, "per_page": per_page,
                       "params": json.dumps({"per_page": per_page, "page": page}),
                       "request_url": f"{url}?per_page={per_page}&page={page}",
                       "request_headers": headers}
                try:
                    answer = caller.call(row)
                    status, text = answer.status, answer.text
                except Exception:
                    status, text = 0, None
                n = _json_array_length(text) if 1 <= status <= 399 else None
                going_on = n is not None and n == per_page and (max_pages is None or page < max_pages)
                yield page, status, n or 0, not going_on
                if not going_on:
                    return
                page += 1

    return CollectionPages
