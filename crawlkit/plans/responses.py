"""Jobs over stored response attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlkit import settings
from crawlkit.operators import responses as ops
from crawlkit.sources import read_table


def classify_responses(spark: SparkSession, folder: str,
                       per_page: int = settings.PER_PAGE) -> DataFrame:
    """Each distinct attempt tagged ok, throttled, item count, page and last page."""
    return ops.classify_responses(read_table(spark, "fetch_responses", folder), per_page)


def response_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The per-request progress line as a table, with the token's remaining quota."""
    return ops.response_summary(read_table(spark, "fetch_responses", folder))


def next_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request for the following page of each distinct full page."""
    return ops.next_page_requests(read_table(spark, "fetch_responses", folder))


def explode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every usable body with its request, page and position, as the API wrote it."""
    return ops.explode_payload(read_table(spark, "fetch_responses", folder))
