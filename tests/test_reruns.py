"""Jobs that run again on what they stored, and rows that arrive late, twice or as a table."""

import datetime
import tempfile

from pyspark.sql import functions as F
from crawlkit.functions import body_is_array
from crawlkit.operators import settlement
from crawlkit.plans import fetching, planning
from crawlkit.sources import TableStore, read_table
from crawlkit.streaming import responses as streams


def _folder(**tables):
    folder = tempfile.mkdtemp(prefix="crawlkit-rerun-")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_refill_on_its_own_result_adds_nothing(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="crawlkit-refill-"))
    first = planning.refill_queue(spark, sf0001, store=store)
    ids = {r.id for r in first.collect()}
    again = planning.refill_queue(spark, sf0001, store=store, queue=first)
    assert {r.id for r in again.collect()} == ids == {r.id for r in first.collect()}


def test_new_page_ids_grow_by_the_number_of_pages(spark):
    pages = spark.createDataFrame([(900_000, 1), (5, 1), (70, 2)], "parent_id long, token_id long").withColumns({
        "url": F.lit("u"), "base_object_url": F.lit("b"), "object_type": F.lit("comments"), "page": F.lit(2), "per_page": F.lit(100),
        "retry_count": F.lit(0), "state": F.lit("unprocessed"), "execute_at": F.current_timestamp(), "created_at": F.current_timestamp(),
        "updated_at": F.current_timestamp()})
    assert sorted(r.id for r in settlement.next_page_queue_rows(pages, 1_000_000).collect()) == [1_000_000, 1_000_001, 1_000_002]


def test_streams_read_tables_late_rows_and_repeats_once(spark, sf0001):
    rows = read_table(spark, "fetch_responses", sf0001)
    feed = _folder(fetch_responses=rows)
    late = rows.limit(30).withColumn("begin_timestamp", F.expr("begin_timestamp - INTERVAL 8 DAYS")).withColumn("end_timestamp", F.lit(None).cast("timestamp"))
    everything = rows.unionByName(late)
    root = tempfile.mkdtemp(prefix="crawlkit-late-")
    counts, labels = TableStore(spark, f"{root}/counts"), TableStore(spark, f"{root}/labels")

    def run():
        streams.token_minute_counts_stream(streams.response_stream(spark, feed), counts, f"{root}/ck1")
        streams.retry_state_stream(streams.response_stream(spark, feed), labels, f"{root}/ck2")

    run()
    late.unionByName(rows.limit(20)).coalesce(1).write.parquet(f"{feed}/fetch_responses_2.parquet")
    run()
    late.coalesce(1).write.parquet(f"{feed}/fetch_responses_3.parquet")
    run()
    distinct = everything.distinct().count()
    assert streams.read_minute_counts(counts).agg(F.sum("attempts")).first()[0] == distinct
    batch = _folder(fetch_responses=everything)
    once = TableStore(spark, f"{root}/once")
    streams.retry_state_stream(streams.response_stream(spark, batch), once, f"{root}/ck3")
    want = sorted(map(str, streams.read_retry_labels(once).collect()))
    assert sorted(map(str, streams.read_retry_labels(labels).collect())) == want and len(want) == distinct


def test_broken_bodies_are_not_arrays(spark):
    bodies = {"[]": True, "[1]]": False, "[1] [2]": False, '[{"a":1}] x]': False, "['a']": False, '["a\tb"]': False, '[{"b":"]"}]\n': True, "[1],[2]": False}
    got = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", body_is_array(F.col("body")).alias("ok")).collect()
    assert {r.body: r.ok for r in got} == bodies


def test_crawl_without_an_enabled_token(spark, sf0001):
    """Nothing can be planned, so every issue stays pending; a walk needs no token."""
    names = ["issue_backlog", "fetch_responses", "api_tokens"]
    tables = {n: read_table(spark, n, sf0001) for n in names}
    folder = _folder(**tables | {"api_tokens": tables["api_tokens"].withColumn("is_enable", F.lit(False))})
    store = lambda: TableStore(spark, tempfile.mkdtemp(prefix="crawlkit-disabled-"))
    got = fetching.crawl_until_done(spark, folder, store=store())
    todo = tables["issue_backlog"].filter("comment_state = 'TO_DO'").select("url").distinct()
    assert {(r.url, r.outcome, r.pages_ok, r.items) for r in got.collect()} == {(r.url, "pending", 0, 0) for r in todo.collect()}
    pages = [fetching.fetch_all_pages(spark, f, store=store()).collect() for f in (folder, sf0001)]
    assert sorted(pages[0]) == sorted(pages[1])


def test_the_larger_body_and_params_win_a_tie(spark, sf0001):
    queue = read_table(spark, "object_queue", sf0001).limit(1).withColumn("retry_count", F.lit(0))
    row = read_table(spark, "fetch_responses", sf0001).filter("resp_status = 200").limit(1).drop("id").crossJoin(queue.select("id"))
    short, broken = (row.withColumn("resp_text", F.lit(t)).select(*row.columns) for t in ("[]", "[{"))
    assert settlement.latest_batch(queue, short.unionByName(broken)).first().outcome == "retry"
