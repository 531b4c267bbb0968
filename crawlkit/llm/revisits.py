"""Resolution of not-modified revisits in web archives.

A crawler that asks for a page again and is told "not modified" stores a revisit record
without a body. Such a record stands for the latest earlier full response of the same
canonical URL, if its validators agree; headers that the new answer may change replace the
stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.llm.text import stored
from crawlkit.operators.common import broadcast_if_small

#: Headers that describe the stored body or one connection; a not-modified answer never changes them.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "transfer-encoding", "upgrade")
#: Query parameters that only track where a visitor came from.
TRACKING = r"(utm_[a-z]+|gclid|fbclid)"


def canonical_url(url: Column) -> Column:
    """``url`` without fragment, user, default port, tracking parameters and final slash, host in lower case, query sorted."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    scheme = F.lower(F.regexp_extract(plain, r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1))
    host = F.lower(F.regexp_extract(plain, r"^[^:/?]+://(?:[^/?@]*@)?([^/?]*)", 1))
    site = F.regexp_replace(F.concat(scheme, F.lit("://"), host), r"(?<=^http:..{1,999}):80$|(?<=^https:..{1,999}):443$|:$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^:/?]+://[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(f"(?i)^{TRACKING}=")))
    whole = F.concat(site, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))
    return F.when(host != "", whole).otherwise(plain)


def header(headers: Column, name: str) -> Column:
    """Value of the first header called ``name``, in any case; null without one."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored_headers: Column, new: Column) -> Column:
    """The stored headers with those replaced that the new answer has and may change."""
    new = F.filter(F.coalesce(new, F.array().cast("array<struct<name:string,value:string>>")), lambda h: ~F.lower(h["name"]).isin(*FIXED_HEADERS))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored_headers, lambda h: ~F.array_contains(names, F.lower(h["name"]))), new)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The revisit records (status 304) of ``records`` with the response each stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``status``, ``headers`` (array of
    name and value) and ``digest`` of the body; other columns are ignored. Full responses have
    status 200. Adds ``canonical_url``, ``original_id``, ``original_digest``, the merged
    ``headers`` and ``outcome``:

    * ``resolved``: the entity tags are equal (weak or strong), or without a tag in the
      revisit the modification dates, or the revisit has neither;
    * ``changed``: the latest earlier full response has other validators; it is not used;
    * ``missing``: there is no earlier full response, or the record has no URL or time.

    Of full responses at one time the largest ``record_id`` counts; one at the revisit's own
    time is not earlier. Repeated revisit rows stay. The rows are ordered by URL and time
    over all tasks and each stretch passes its last response on, so that a URL with any
    share of the records is spread.
    """
    full = F.when((F.col("status") == 200) & F.col("captured_at").isNotNull(), F.struct("captured_at", "record_id", "digest", F.coalesce(
        "headers", F.array().cast("array<struct<name:string,value:string>>")).alias("headers")))
    rows = (records.filter("status IN (200, 304)")
            .select("record_id", "url", canonical_url(F.col("url")).alias("canonical_url"), "captured_at", "status", "headers", full.alias("full")))
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.repartitionByRange(parts, "canonical_url", "captured_at").withColumn("stretch", F.spark_partition_id()))

    # Times are whole microseconds, so the frame ends just before the row's own time.
    moment = F.unix_micros(F.col("captured_at").cast("timestamp"))
    before = Window.partitionBy("canonical_url", "stretch").orderBy(moment).rangeBetween(Window.unboundedPreceding, -1)
    known = ranged.withColumn("known", F.max("full").over(before)).filter("status = 304").drop("full", "status")

    # At most one URL crosses each border between stretches; only those pass a response on.
    crossing = ranged.groupBy("canonical_url").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b")).filter("a < b").select("canonical_url")
    ends = ranged.join(broadcast_if_small(crossing), "canonical_url", "left_semi").groupBy("canonical_url", "stretch").agg(F.max("full").alias("full"))
    stretches = Window.partitionBy("canonical_url").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    passed = stored(ends.select("canonical_url", "stretch", F.max("full").over(stretches).alias("passed")))
    found = (known.join(broadcast_if_small(passed), ["canonical_url", "stretch"], "left")
             .withColumn("original", F.when(F.col("captured_at").isNotNull(), F.coalesce("known", "passed"))))

    tag, old_tag = (F.regexp_replace(header(h, "etag"), "^W/", "") for h in (F.col("headers"), F.col("original.headers")))
    date, old_date = header(F.col("headers"), "last-modified"), header(F.col("original.headers"), "last-modified")
    agrees = F.when(tag.isNotNull(), tag.eqNullSafe(old_tag)).when(date.isNotNull(), date.eqNullSafe(old_date)).otherwise(True)
    outcome = F.when(F.col("original").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    used = F.when(F.col("outcome") == "resolved", F.col("original"))
    return (found.withColumn("outcome", outcome)
            .select("record_id", "url", "canonical_url", "captured_at", "outcome", used["record_id"].alias("original_id"), used["digest"].alias("original_digest"),
                    F.when(F.col("outcome") == "resolved", merged_headers(F.col("original.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers")))
