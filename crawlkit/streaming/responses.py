"""Structured Streaming over arriving response files.

Responses arrive as Parquet files or tables in a folder. Every batch is compared with the
stored keys of the attempts seen before, within its own time range, so exact repeats count
once and a row counts however late it comes.

Results are written by ``foreachBatch``, one folder per batch id: a replayed batch overwrites
its own folder. Readers merge results that are updated over time (counts per window, latest
comment versions, retry labels) with the ``read_*`` functions below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit import settings
from crawlkit.functions import remaining_quota, utc_trunc
from crawlkit.operators import comments as com
from crawlkit.operators.common import response_fingerprint
from crawlkit.operators.quality import request_log_rows
from crawlkit.operators.responses import ok_col, throttled_col
from crawlkit.schemas import RESPONSES
from crawlkit.sources.store import TableStore

SEEN = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("begin_timestamp", T.TimestampType()),
    T.StructField("_h64", T.LongType()),
    T.StructField("_h32", T.IntegerType()),
])


def response_stream(spark: SparkSession, folder: str, pattern: str = "fetch_responses*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of response rows from the Parquet files or tables in ``folder`` matching ``pattern``.

    A table stored as a folder of part files is read like a single file.
    """
    reader = spark.readStream.schema(RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def new_attempts(batch: DataFrame, store: TableStore, epoch: int) -> DataFrame:
    """The distinct rows of a batch that no earlier batch held, however late they are.

    The keys of every batch are stored; only those within the batch's time range are read.
    The result is persisted and the caller releases it.
    """
    fp = response_fingerprint(batch)
    keys = [f.name for f in SEEN.fields]
    rows = batch.withColumn("_h64", fp["h64"]).withColumn("_h32", fp["h32"]).dropDuplicates(keys)
    low, high = batch.agg(F.min("begin_timestamp"), F.max("begin_timestamp")).first()
    if low is not None and store.has_batches("seen"):
        held = store.read_batches("seen", SEEN).filter(
            (F.col("batch") != str(epoch)) & F.col("begin_timestamp").between(F.lit(low), F.lit(high)))
        rows = rows.join(held.select(*keys), keys, "left_anti")
    rows = rows.persist()
    store.write_batch(rows.select(*keys).sortWithinPartitions("begin_timestamp"), "seen", epoch)
    return rows.drop("_h64", "_h32")


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _append_new(stream: DataFrame, sink: str, checkpoint: str, rows_of, available_now: bool):
    """Writes ``rows_of(new attempts)`` of each batch to its own folder below ``sink``."""
    store = TableStore(stream.sparkSession, f"{checkpoint}_seen")

    def write(batch: DataFrame, epoch: int):
        fresh = new_attempts(batch, store, epoch)
        rows_of(fresh).write.mode("overwrite").parquet(f"{sink}/batch={epoch}")
        fresh.unpersist()

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def stream_request_log(stream: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True):
    """Append request-log rows for distinct attempts to the Parquet folder ``sink``."""
    return _append_new(stream, sink, checkpoint, lambda rows: request_log_rows(rows, dedupe=False).drop("log_id"), available_now)


def quota_exhaustion_stream(stream: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = True):
    """Append an alert per distinct attempt reporting no remaining quota."""
    def alerts(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("remaining", remaining_quota(F.col("resp_headers"))).filter(F.col("remaining") <= 0)
                .select("token_id", "id", "begin_timestamp", "resp_status", "remaining"))

    return _append_new(stream, sink, checkpoint, alerts, available_now)


def token_minute_counts_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                               available_now: bool = True):
    """Per token and UTC minute: attempts, throttled, failures and successes.

    Each batch's partial counts go to the changelog ``minute_counts``;
    ``read_minute_counts`` sums them.
    """
    def write(batch: DataFrame, epoch: int):
        fresh = new_attempts(batch, store, epoch)
        facts = fresh.select(
            "token_id", utc_trunc(F.col("begin_timestamp"), "minute").alias("window_start"),
            ok_col().alias("ok"), throttled_col().alias("throttled"))
        counts = facts.groupBy("token_id", "window_start").agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(F.col("throttled"), 1)).alias("throttled"),
            F.count(F.when(~F.col("ok"), 1)).alias("failures"),
            F.count(F.when(F.col("ok"), 1)).alias("ok_count"))
        store.write_batch(counts, "minute_counts", epoch)
        fresh.unpersist()

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_minute_counts(store: TableStore) -> DataFrame:
    """The minute counts so far: the sum of every batch's partial counts."""
    changes = store.read_batches("minute_counts")
    return changes.groupBy("token_id", "window_start").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("attempts", "throttled", "failures", "ok_count")])


def stream_comment_upsert(stream: DataFrame, store: TableStore, checkpoint: str,
                          available_now: bool = True):
    """Parse usable bodies as they arrive and upsert the latest version of each comment.

    Each batch appends its latest versions to the changelog ``comment_changes``;
    ``read_comment_table`` keeps the latest version per comment id, whatever the
    arrival order, so a late older version never replaces a newer one.
    """
    def write(batch: DataFrame, epoch: int):
        store.write_batch(com.latest_comments(batch), "comment_changes", epoch)

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_comment_table(store: TableStore) -> DataFrame:
    """The comment table: latest version per comment id over all batches."""
    changes = store.read_batches("comment_changes").drop("batch")
    return com.latest_versions(changes)


ATTEMPT = ["id", "begin_timestamp", "end_timestamp", "h64", "resp_status", "ok"]
LABELS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("begin_timestamp", T.TimestampType()),
    T.StructField("end_timestamp", T.TimestampType()),
    T.StructField("h64", T.LongType()),
    T.StructField("resp_status", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("failures", T.IntegerType()),
    T.StructField("_epoch", T.LongType()),
])


def label_attempts(attempts: DataFrame, max_retries: int) -> DataFrame:
    """Adds ``outcome`` and ``failures`` to each id's attempts, in time order.

    A success resets the count; every ``max_retries``-th failure since the last reset is
    dead and resets it too.
    """
    order = [F.col("begin_timestamp"), F.col("end_timestamp").asc_nulls_last(), F.col("ok"), F.col("resp_status"), F.col("h64")]
    running = Window.partitionBy("id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    since = Window.partitionBy("id", "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = (attempts.withColumn("_run", F.sum(F.col("ok").cast("int")).over(running))
               .withColumn("_n", F.sum((~F.col("ok")).cast("int")).over(since)))
    dead = ~F.col("ok") & (F.col("_n") % max_retries == 0)
    return counted.select(
        *ATTEMPT,
        F.when(F.col("ok"), F.lit("ok")).when(dead, F.lit("dead")).otherwise(F.lit("retry")).alias("outcome"),
        F.when(F.col("ok"), F.lit(0)).when(dead, F.lit(max_retries))
        .otherwise(F.col("_n") % max_retries).cast("int").alias("failures"))


def retry_state_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                       max_retries: int = settings.MAX_RETRIES, available_now: bool = True):
    """Label each attempt ok, retry or dead, keeping a failure count per request id.

    The labels written so far are the state. A batch reads the earlier attempts of its own
    ids only, adds its new ones and labels them anew in time order, so an attempt that comes
    late by any time corrects the labels after it, and one that comes twice counts once.
    Labels go to the changelog ``retry_labels``; ``read_retry_labels`` keeps the last one per
    attempt. A replayed batch rewrites its own labels.
    """
    attempts = stream.select("id", "begin_timestamp", "end_timestamp", response_fingerprint(stream)["h64"].alias("h64"),
                             "resp_status", ok_col().alias("ok"))

    def process(batch: DataFrame, epoch: int):
        work = batch
        if store.has_batches("retry_labels"):
            earlier = (store.read_batches("retry_labels", LABELS).filter(F.col("batch") != str(epoch))
                       .join(batch.select("id").distinct(), "id", "left_semi").withColumn("ok", F.col("outcome") == "ok"))
            work = batch.unionByName(earlier.select(*ATTEMPT))
        labelled = label_attempts(work.dropDuplicates(["id", "begin_timestamp", "end_timestamp", "h64"]), max_retries)
        store.write_batch(labelled.drop("ok").withColumn("_epoch", F.lit(epoch).cast("long")), "retry_labels", epoch)

    return _run(attempts.writeStream.foreachBatch(process), checkpoint, available_now)


def read_retry_labels(store: TableStore) -> DataFrame:
    """The latest label of each distinct attempt over all batches."""
    changes = store.read_batches("retry_labels")
    latest = changes.groupBy("id", "begin_timestamp", "end_timestamp", "h64").agg(
        F.max(F.struct("_epoch", "resp_status", "outcome", "failures")).alias("l"))
    return latest.select("id", "begin_timestamp", "l.resp_status", "l.outcome",
                         F.col("l.failures").cast("int").alias("failures"))
