"""Operators over stored response attempts: classification, progress lines, next pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit import settings
from crawlkit.functions import (
    collection_base, item_count, object_type_of, page_of, per_page_of,
    remaining_quota, response_ok,
)
from crawlkit.functions.arrays import split_batches
from crawlkit.operators.common import distinct_attempts
from crawlkit.workers import ship

def ok_col():
    """Usable answer of a response row: status 1 to 399 and a JSON-array body."""
    return response_ok(F.col("resp_status"), F.col("resp_text"))


def throttled_col():
    """Throttled answer of a response row: status 403 or 429."""
    return F.coalesce(F.col("resp_status").isin(*settings.THROTTLE_STATUSES), F.lit(False))


def items_col():
    """Items of a response row's body when usable, else 0."""
    return item_count(F.col("resp_status"), F.col("resp_text"))


def classify_responses(responses: DataFrame, per_page: int = settings.PER_PAGE) -> DataFrame:
    """Tag each distinct attempt: ok, throttled, item count, page, page size, last page.

    An attempt is ok when its status is 1 to 399 and its body is a JSON array. It ends
    its collection when it is ok and shorter than its page size, or when it is a 404
    (which still counts as a failure).
    """
    tagged = distinct_attempts(
        responses,
        "id", "begin_timestamp", "resp_status",
        ok_col().alias("ok"),
        throttled_col().alias("throttled"),
        items_col().alias("item_count"),
        page_of(F.col("params")).alias("page"),
        per_page_of(F.col("params"), per_page).alias("per_page"),
    )
    return tagged.withColumn(
        "is_last_page",
        (F.col("ok") & (F.col("item_count") < F.col("per_page")))
        | F.coalesce(F.col("resp_status") == 404, F.lit(False)))


def response_summary(responses: DataFrame, per_page: int = settings.PER_PAGE) -> DataFrame:
    """The per-request progress line as a table, with the remaining quota of the token.

    A missing or unreadable quota header gives NULL, which is not exhaustion.
    """
    remaining = remaining_quota(F.col("resp_headers"))
    return distinct_attempts(
        responses,
        "id", "begin_timestamp", "token_id", "url",
        object_type_of(F.col("url")).alias("object_type"),
        "resp_status",
        page_of(F.col("params")).alias("page"),
        items_col().alias("item_count"),
        remaining.alias("remaining"),
        F.coalesce(remaining <= 0, F.lit(False)).alias("exhausted"),
    )


def next_page_requests(responses: DataFrame, per_page: int = settings.PER_PAGE) -> DataFrame:
    """For each distinct full page, the request for the following page.

    A collection whose size is a multiple of the page size therefore asks for one empty
    page, which ends it. Failures yield nothing and keep their page.
    """
    facts = distinct_attempts(
        responses,
        "id", "begin_timestamp", "token_id", "url",
        ok_col().alias("ok"), items_col().alias("item_count"),
        page_of(F.col("params")).alias("page"),
        per_page_of(F.col("params"), per_page).alias("per_page"),
    )
    return (facts.filter(F.col("ok") & (F.col("item_count") >= F.col("per_page")))
            .select(
                F.col("id").alias("parent_id"),
                F.col("begin_timestamp").alias("parent_begin"),
                "token_id", "url",
                collection_base(F.col("url")).alias("base_object_url"),
                object_type_of(F.col("url")).alias("object_type"),
                (F.col("page") + 1).alias("page"),
                "per_page",
                F.lit(0).alias("retry_count"),
                F.lit(settings.STATE_UNPROCESSED).alias("state"),
            ))


def explode_payload(responses: DataFrame, schema=None) -> DataFrame:
    """One row per element of the body of each distinct usable response.

    ``item`` is the element's text as the API wrote it, so numbers keep all digits; with
    ``schema`` (a DDL string or ``StructType``) it is parsed into that. ``item_id`` is the
    integer under ``id`` of an object. Elements of every type give a row, ``null`` too. The
    tasks that hold the bodies cut them, without parsing an element.
    """
    ship()
    bodies = distinct_attempts(responses.filter(ok_col()), "id", "begin_timestamp", "url", page_of(F.col("params")).alias("page"), "resp_text")
    items = bodies.mapInArrow(split_batches, "id long, begin_timestamp timestamp, url string, page int, position int, item string")
    item_id = F.when(F.col("item").startswith("{"), F.from_json("item", "id bigint")["id"])
    item = F.col("item") if schema is None else F.from_json("item", schema).alias("item")
    return items.select("id", "begin_timestamp", "url", "page", "position", item_id.alias("item_id"), item)
