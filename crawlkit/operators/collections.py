"""Whole collections: which pages are missing, how large they are, and which issues they name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit import settings
from crawlkit.functions import add_ms, collection_base, issue_url_of, object_type_of, page_of, per_page_of, timestamp_of
from crawlkit.operators.comments import comment_objects, comment_versions
from crawlkit.operators.common import broadcast_if_small, number_rows
from crawlkit.operators.graph import connected_groups
from crawlkit.operators.responses import items_col, ok_col

#: A comment of which only the id and the kind of its body matter.
MENTIONING = T.StructType([T.StructField("id", T.LongType()), T.StructField("body", T.VariantType())])
#: ``#`` and an issue number that stand alone.
MENTION = r"(?<![0-9A-Za-z_])#([1-9][0-9]*+)(?![A-Za-z_])"


def fetched_pages(responses: DataFrame) -> DataFrame:
    """One row per page of which a usable answer is stored, with the most items that it had."""
    return (responses.filter(ok_col())
            .select("url", per_page_of(F.col("params")).alias("per_page"), page_of(F.col("params")).alias("page"), items_col().alias("items"))
            .groupBy("url", "per_page", "page").agg(F.max("items").alias("items")))


def unbroken_pages(responses: DataFrame) -> DataFrame:
    """Per collection and page size: how many pages from 1 on are there without a gap, and whether one of them is the end.

    The end is a page that never was a full one.
    """
    counted = F.col("page") >= 1
    order = Window.partitionBy("url", "per_page", counted).orderBy("page")
    # Pages are numbered from 1 without a gap exactly as long as each equals its rank.
    pages = fetched_pages(responses).withColumn("_unbroken", counted & (F.col("page") == F.row_number().over(order)))
    return pages.groupBy("url", "per_page").agg(F.count_if("_unbroken").cast("int").alias("pages"),
                                                F.max(F.col("_unbroken") & (F.col("items") < F.col("per_page"))).alias("ended"))


def first_gaps(responses: DataFrame) -> DataFrame:
    """Per collection and page size, the first missing ``page``, for collections whose end isn't known by any page size."""
    sizes = unbroken_pages(responses)
    ended = sizes.filter("ended").select("url").distinct()
    return sizes.join(ended, "url", "left_anti").select("url", "per_page", (F.col("pages") + 1).alias("page"))


def assemble_threads(responses: DataFrame) -> DataFrame:
    """One row per issue whose comments were fetched, with the whole thread in reading order.

    Each comment appears once, in its latest version. ``complete`` says whether all pages up to
    the last one are there.
    """
    answers = responses.filter(F.col("url").endswith(settings.COMMENTS_SUFFIX))
    versions = comment_versions(answers).groupBy("issue_url", "comment_id").agg(
        F.max(F.struct("updated_at", "seen_at", "body", "user_login", "created_at")).alias("v"))
    entry = F.struct(F.col("v.created_at").isNull().alias("late"), F.col("v.created_at").alias("created_at"), F.col("comment_id").alias("id"),
                     F.col("v.user_login").alias("login"), F.col("v.body").alias("body"))
    threads = versions.groupBy("issue_url").agg(F.sort_array(F.collect_list(entry)).alias("thread"))
    ends = unbroken_pages(answers).groupBy(issue_url_of(F.col("url")).alias("issue_url")).agg(F.max("ended").alias("complete"))
    in_order = F.transform("thread", lambda c: F.struct(c["id"].alias("id"), c["login"].alias("login"), c["created_at"].alias("created_at"), c["body"].alias("body")))
    return ends.join(threads, "issue_url", "left").select(
        "issue_url", F.coalesce(F.size("thread"), F.lit(0)).cast("long").alias("comments"), "complete",
        F.coalesce(in_order, F.array().cast("array<struct<id:bigint,login:string,created_at:timestamp,body:string>>")).alias("thread"))


def linked_issue_groups(responses: DataFrame) -> DataFrame:
    """Issues that name each other, directly or through others: each with its group's first URL and size."""
    links = issue_mentions(responses).select(F.col("issue_url").alias("a"), F.col("url").alias("b")).filter("a <> b").distinct()
    members = connected_groups(links)
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("issues"))
    return members.join(sizes, "group").select(F.col("node").alias("issue_url"), F.col("group").alias("group_url"), "issues")


def resume_collections(responses: DataFrame, queue: DataFrame, tokens: DataFrame, as_of=settings.AS_OF,
                       spacing_ms: int = settings.SPACING_MS) -> DataFrame:
    """Requests for the first missing page of every unfinished collection, unless it is queued.

    They are dealt to the enabled tokens and follow each token's last slot in even steps.
    """
    queued = queue.select("url", per_page_of(F.col("params")).alias("per_page"), page_of(F.col("params")).alias("page")).distinct()
    gaps = first_gaps(responses).join(queued, ["url", "per_page", "page"], "left_anti")
    enabled = tokens.filter("is_enable").select(F.col("id").alias("token_id")).distinct()
    count = enabled.count()
    dealt = (gaps.withColumn("_t", F.pmod(F.xxhash64("url", "per_page"), F.lit(max(count, 1))) + 1)
             .join(broadcast_if_small(number_rows(enabled, "token_id", limit=count, rank_col="_t"), known_rows=count), "_t"))
    tails = queue.groupBy("token_id").agg(F.max("execute_at").alias("_tail"))
    place = F.row_number().over(Window.partitionBy("token_id").orderBy("url", "per_page"))
    return dealt.withColumn("_n", place).join(tails, "token_id", "left").select(
        "url", "per_page", "page", collection_base(F.col("url")).alias("base_object_url"), object_type_of(F.col("url")).alias("object_type"),
        F.lit(0).alias("retry_count"), F.lit(settings.STATE_UNPROCESSED).alias("state"), "token_id",
        add_ms(F.coalesce("_tail", timestamp_of(as_of)), F.col("_n") * spacing_ms).alias("execute_at"))


def collection_sizes(issues: DataFrame, responses: DataFrame) -> DataFrame:
    """Per issue: comments known, the least size that the fetched pages imply, and whether the end was seen."""
    suffix = settings.COMMENTS_SUFFIX
    answers = responses.filter(F.col("url").endswith(suffix) & ok_col())
    ids = F.transform(comment_objects(F.col("resp_text"), MENTIONING), lambda c: c["id"])
    known = (answers.select("url", F.explode(ids).alias("id")).filter("id IS NOT NULL").distinct()
             .groupBy("url").agg(F.count(F.lit(1)).alias("comments_known")))
    reach = F.when(F.col("items") > 0, (F.col("page").cast("long") - 1) * F.col("per_page") + F.col("items"))
    pages = fetched_pages(answers).groupBy("url").agg(F.max(reach).alias("reach"), F.max(F.col("items") < F.col("per_page")).alias("ended"))
    none = F.lit(0).cast("long")
    return (issues.select("url").distinct().withColumnRenamed("url", "issue_url").withColumn("url", F.concat("issue_url", F.lit(suffix)))
            .join(pages, "url", "left").join(known, "url", "left")
            .select("issue_url", F.coalesce("comments_known", none).alias("comments_known"), F.coalesce("reach", none).alias("size_at_least"),
                    F.coalesce("ended", F.lit(False)).alias("last_page_seen")))


def issue_mentions(responses: DataFrame) -> DataFrame:
    """Each comment's mentions of issues of its own repository: ``comment_id``, ``issue_url`` and the named ``url``."""
    comments = (responses.filter(F.col("url").endswith(settings.COMMENTS_SUFFIX) & ok_col())
                .select(issue_url_of(F.col("url")).alias("issue_url"), F.explode(comment_objects(F.col("resp_text"), MENTIONING)).alias("c"))
                .filter(F.col("c.id").isNotNull()))
    numbers = F.regexp_extract_all(F.try_variant_get("c.body", "$", "string"), F.lit(MENTION), 1)
    written = F.when(F.schema_of_variant("c.body") == "STRING", numbers)
    return (comments.select(F.col("c.id").alias("comment_id"), "issue_url", F.explode(F.array_distinct(written)).alias("number"))
            .select("comment_id", "issue_url", F.concat(collection_base(F.col("issue_url")), F.lit("/"), "number").alias("url")))


def discover_issues(responses: DataFrame, issues: DataFrame) -> DataFrame:
    """Issues that comments mention and ``issues`` lacks, to be crawled, with how often and from where they are named."""
    named = issue_mentions(responses).groupBy("url").agg(
        F.countDistinct("comment_id").alias("mentions"), F.countDistinct("issue_url").alias("mentioned_by"))
    return named.join(issues.select("url"), "url", "left_anti").select(
        "url", F.lit(settings.ISSUE_TODO).alias("comment_state"), "mentions", "mentioned_by")
