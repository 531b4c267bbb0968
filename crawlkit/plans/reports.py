"""Report jobs over responses, history, comments and the queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlkit import settings
from crawlkit.operators import comments as com
from crawlkit.operators import quality as qual
from crawlkit.operators import reports as rep
from crawlkit.sources import read_table


def _responses(spark, folder):
    return read_table(spark, "fetch_responses", folder)


def token_usage_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per token and hour: requests made, succeeded, throttled, failed, and items returned."""
    return rep.token_usage_hourly(_responses(spark, folder))


def status_breakdown_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distribution of response statuses with each status's share of the day."""
    return rep.status_breakdown_daily(_responses(spark, folder))


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank response-time percentiles per token."""
    return rep.latency_percentiles(_responses(spark, folder))


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate response-time percentiles per token and day."""
    return rep.approx_latency_percentiles(_responses(spark, folder))


def quota_last_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each token's most recently reported remaining quota and whether it is exhausted."""
    return rep.quota_last_known(_responses(spark, folder), read_table(spark, "api_tokens", folder))


def token_health(spark: SparkSession, folder: str, as_of=settings.AS_OF) -> DataFrame:
    """Last-day health of every token."""
    return rep.token_health(_responses(spark, folder), read_table(spark, "api_tokens", folder), as_of)


def rate_limit_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive requests of one token closer together than the pacing allows."""
    return rep.rate_limit_violations(_responses(spark, folder))


def token_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of activity per token, split by pauses longer than five minutes."""
    return rep.token_activity_sessions(_responses(spark, folder))


def error_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed attempts grouped by error signature."""
    return rep.error_signatures(_responses(spark, folder))


def crawl_cost_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Requests spent per repository and per item fetched."""
    return rep.crawl_cost_by_repo(_responses(spark, folder))


def dead_letter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests given up after their final failure, with their last error."""
    return rep.dead_letter_report(read_table(spark, "object_history", folder))


def retry_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts needed per day and outcome, from the history table."""
    return rep.retry_distribution(read_table(spark, "object_history", folder))


def _comments(spark, folder):
    return com.latest_comments(_responses(spark, folder))


def comments_per_repo_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Comments written per repository and day, and by how many people."""
    return com.comments_per_repo_daily(_comments(spark, folder))


def top_commenters(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most active commenters of each repository."""
    return com.top_commenters(_comments(spark, folder), k)


def approx_distinct_commenters(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct commenters per repository."""
    return com.approx_distinct_commenters(_responses(spark, folder))


def latest_comment_per_issue(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent comment of each issue whose comments were fetched."""
    return com.latest_comment_per_issue(_comments(spark, folder))


def comment_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Comments seen in more than one version across fetches."""
    return com.comment_edits(com.comment_versions(_responses(spark, folder)))


def thread_page_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection: pages fetched, pages missing, and completeness."""
    return com.thread_page_coverage(_responses(spark, folder))


def bot_comment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each repository's comments written by bots."""
    return com.bot_comment_share(_comments(spark, folder))


def first_maintainer_reply(spark: SparkSession, folder: str) -> DataFrame:
    """Per issue, how long after its first comment a maintainer first replied."""
    return com.first_maintainer_reply(_comments(spark, folder))


def queue_depth_by_token(spark: SparkSession, folder: str, as_of=settings.AS_OF) -> DataFrame:
    """Queue load per token, including tokens unknown to the token table."""
    return qual.queue_depth_by_token(read_table(spark, "object_queue", folder),
                                     read_table(spark, "api_tokens", folder), as_of)


def orphan_queue_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Queue rows that can never be served or are no longer needed."""
    return qual.orphan_queue_rows(read_table(spark, "object_queue", folder),
                                  read_table(spark, "api_tokens", folder),
                                  read_table(spark, "issue_backlog", folder))


def backlog_progress_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl progress per repository."""
    return qual.backlog_progress_by_repo(read_table(spark, "issue_backlog", folder),
                                         read_table(spark, "object_queue", folder),
                                         _responses(spark, folder))


def duplicate_token_values(spark: SparkSession, folder: str) -> DataFrame:
    """Token secrets registered under more than one id."""
    return qual.duplicate_token_values(read_table(spark, "api_tokens", folder))


def find_leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose text contains a token secret, per table and token."""
    tables = {n: read_table(spark, n, folder)
              for n in ("object_queue", "fetch_responses", "object_history")}
    return qual.find_leaked_credentials(tables, read_table(spark, "api_tokens", folder))


def normalize_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """The issue backlog as one row per URL with a single valid state."""
    return qual.normalize_backlog(read_table(spark, "issue_backlog", folder))


def validate_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Every queue row breaking a queue rule, one row per broken rule."""
    return qual.validate_queue(read_table(spark, "object_queue", folder),
                               read_table(spark, "api_tokens", folder))


def throttle_risk_model(spark: SparkSession, folder: str, as_of=settings.AS_OF) -> DataFrame:
    """Risk of throttling for each attempt of the last day, learnt from earlier attempts."""
    from crawlkit.operators.model import throttle_risk
    return throttle_risk(_responses(spark, folder), as_of)


def crawl_freshness(spark: SparkSession, folder: str, as_of=settings.AS_OF) -> DataFrame:
    """Per issue: its last successful comment fetch and its age, to plan re-crawls."""
    return qual.crawl_freshness(read_table(spark, "issue_backlog", folder), _responses(spark, folder), as_of)
