"""Hand-worked planning, settlement and boundary cases on small tables."""

import datetime as dt

from pyspark.sql import functions as F

from crawlkit import schemas
from crawlkit.operators import planning, quality, responses, settlement

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ms(n):
    return None if n is None else EPOCH + dt.timedelta(milliseconds=n)


def to_ms(ts):
    return None if ts is None else round((ts.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds() * 1000)


def queue_row(id_, token, base, execute_at, retry=0, state="unprocessed", uuid=None,
              params='{"per_page": 100, "page": 1}', headers="{}"):
    return (id_, token, base + "/comments", base, "comments", retry, ms(0), ms(0), None,
            ms(execute_at), state, uuid, headers, params)


def make_queue(spark, rows):
    return spark.createDataFrame(rows, schemas.QUEUE)


def response_row(id_, token, status, text, params='{"per_page": 100, "page": 1}', error=None,
                 begin=100, headers="{}", resp_headers="{}"):
    return (id_, token, "u/1/comments", params, headers, status, resp_headers, text, error,
            ms(begin), ms(begin + 50))


def page(n):
    return "[" + ",".join('{"id": %d}' % i for i in range(n)) + "]"


def test_planning_gives_contiguous_blocks(spark):
    issues = spark.createDataFrame(
        [("u/0", "DONE")] + [(f"u/{i}", "TO_DO") for i in range(1, 10)] + [("u/3", "TO_DO")],
        schemas.ISSUES)
    tokens = spark.createDataFrame([(1, "a", True), (2, "b", True), (3, "c", False), (4, "d", True)],
                                   schemas.TOKENS)
    queue = make_queue(spark, [queue_row(1, 2, "u/1", 10000)]
                       + [queue_row(10 + i, 4, f"x/{i}", 0) for i in range(3)])
    got = planning.plan_requests(issues, tokens, queue, as_of=0, threshold=2, per_token=3)
    rows = sorted((r.token_id, to_ms(r.execute_at), r.base_object_url) for r in got.collect())
    assert rows == [(1, 3720, "u/2"), (1, 4440, "u/3"), (1, 5160, "u/4"),
                    (2, 10720, "u/5"), (2, 11440, "u/6"), (2, 12160, "u/7")]


def test_planning_without_eligible_tokens_is_empty(spark):
    issues = spark.createDataFrame([("u/1", "TO_DO")], schemas.ISSUES)
    tokens = spark.createDataFrame([(1, "a", None), (2, "b", False)], schemas.TOKENS)
    got = planning.plan_requests(issues, tokens, None, as_of=0)
    assert got.count() == 0


def _settle(spark, status, text, retry=0, params='{"per_page": 100, "page": 1}', error=None):
    issues = spark.createDataFrame([("u/1", "TO_DO")], schemas.ISSUES)
    queue = make_queue(spark, [queue_row(1, 7, "u/1", 0, retry=retry, params=params),
                               queue_row(2, 7, "u/2", 720)])
    answers = spark.createDataFrame([response_row(1, 7, status, text, params=params, error=error)],
                                    schemas.RESPONSES)
    out = settlement.settle_responses(issues, queue, answers, as_of=100)
    q = {r.id if r.id in (1, 2) else "new": (to_ms(r.execute_at), r.retry_count, r.params)
         for r in out["queue"].collect()}
    issue = out["issues"].collect()[0].comment_state
    h = out["history"].collect()[0]
    return q, issue, (h.state, h.retry_count, h.closed_at is not None)


def test_short_page_finishes_issue(spark):
    q, issue, hist = _settle(spark, 200, page(2))
    assert 1 not in q and issue == "DONE" and hist == ("processed", 1, True)


def test_full_page_queues_next_page(spark):
    q, issue, hist = _settle(spark, 200, page(100))
    assert 1 not in q and q["new"][0] == 1440 and '"page": 2' in q["new"][2]
    assert issue == "TO_DO" and hist == ("processed", 1, True)


def test_full_second_page_asks_for_third(spark):
    q, _, _ = _settle(spark, 200, page(100), params='{"per_page": 100, "page": 2}')
    assert q["new"][0] == 1440 and '"page": 3' in q["new"][2]


def test_server_error_moves_row_to_tail(spark):
    for status in (500, 404):
        q, issue, hist = _settle(spark, status, '{"message": "x"}')
        assert q[1][:2] == (1440, 1) and q[2][0] == 720
        assert issue == "TO_DO" and hist == ("unprocessed", 1, False)


def test_throttle_shifts_whole_token(spark):
    for status in (403, 429):
        q, issue, hist = _settle(spark, status, '{"message": "slow down"}')
        assert q[1][:2] == (8440, 1) and q[2][0] == 7720
        assert issue == "TO_DO" and hist == ("unprocessed", 1, False)


def test_tenth_failure_gives_up(spark):
    q, issue, hist = _settle(spark, 500, '{"message": "x"}', retry=9)
    assert 1 not in q and issue == "DONE" and hist == ("unprocessed", 10, True)


def test_network_error_and_broken_json_are_failures(spark):
    for status, text in ((0, None), (200, '[{"id": 1')):
        q, issue, hist = _settle(spark, status, text, error="boom" if status == 0 else None)
        assert q[1][:2] == (1440, 1) and issue == "TO_DO" and hist == ("unprocessed", 1, False)


def test_capacity_threshold_is_inclusive(spark):
    tokens = spark.createDataFrame([(1, "a", True), (2, "b", True)], schemas.TOKENS)
    rows = [queue_row(i, 1, f"a/{i}", i) for i in range(50)] + \
           [queue_row(100 + i, 2, f"b/{i}", i) for i in range(51)]
    cap = planning.token_capacity(tokens, make_queue(spark, rows), as_of=0, threshold=50)
    assert [r.token_id for r in cap.collect()] == [1]


def test_short_page_is_last(spark):
    rows = [response_row(1, 1, 200, page(99)), response_row(2, 1, 200, page(100)),
            response_row(3, 1, 404, '{"message": "Not Found"}'),
            response_row(4, 1, 200, '{"message": "Moved"}')]
    got = {r.id: (r.ok, r.is_last_page, r.item_count) for r in
           responses.classify_responses(spark.createDataFrame(rows, schemas.RESPONSES)).collect()}
    assert got == {1: (True, True, 99), 2: (True, False, 100), 3: (False, True, 0),
                   4: (False, False, 0)}


def test_request_log_cuts_errors_and_nulls_empty_values(spark):
    rows = [response_row(1, 1, 0, None, error="e" * 4800, resp_headers=None),
            response_row(2, 1, 500, "", resp_headers="{}"),
            response_row(2, 1, 500, "", resp_headers="{}")]
    log = quality.request_log_rows(spark.createDataFrame(rows, schemas.RESPONSES)).collect()
    by_id = {r.queue_id: r for r in log}
    assert len(log) == 2
    assert len(by_id[1].error) == 4096 and by_id[1].resp_headers is None
    assert by_id[2].resp_text is None and by_id[2].resp_headers is None


def test_secrets_are_found_inside_longer_words_and_once_a_row(spark):
    # Made-up secrets for the test; two overlap, one has pattern characters, two ids share one.
    tokens = spark.createDataFrame([(1, "abab", True), (2, "baba", True), (3, "a.*]\\ é", True), (4, "abab", True), (5, "", True), (6, None, True), (7, "zzzz", True)], schemas.TOKENS)
    queue = spark.createDataFrame([("xababay", "abab"), ("ABAB", None), ("aba", "b"), ("_a.*]\\ é_", None), (None, None)], "url string, params string")
    others = [c for c in ("base_object_url", "object_type", "state", "uuid", "headers")]
    queue = queue.withColumns({c: F.lit(None).cast("string") for c in others})
    found = quality.find_leaked_credentials({"object_queue": queue}, tokens).collect()
    assert {(r.token_id, r.leaking_rows) for r in found} == {(1, 1), (2, 1), (3, 1), (4, 1)} and len(found) == 4
    assert quality.find_leaked_credentials({"object_queue": queue}, tokens.limit(0)).count() == 0


def test_leaked_header_is_removed_ignoring_case(spark):
    # Made-up secret for the test.
    rows = [queue_row(1, 1, "u/1", 0, headers='{"AUTHORIZATION": "token t", "a": 1}')]
    out = quality.redact_table(make_queue(spark, rows)).select("headers", "_changed").collect()[0]
    assert out.headers == '{"a":1}' and out._changed
    assert responses is not None and F is not None


def test_explode_payload_round_trip(spark):
    rows = [response_row(1, 1, 200, page(3)), response_row(2, 1, 200, "[]"),
            response_row(3, 1, 200, '[{"id": 1'), response_row(4, 1, 500, page(2)),
            response_row(5, 1, 200, '[{"id": 7, "body": "a\\tb"}, 1.10, "{\\"id\\": 5}", null, [1e2, []]]')]
    df = spark.createDataFrame(rows, schemas.RESPONSES)
    items = responses.explode_payload(df).collect()
    by_id = {}
    for r in items:
        by_id.setdefault(r.id, []).append((r.position, r.item))
    assert sorted(by_id) == [1, 5]
    assert [p for p, _ in sorted(by_id[1])] == [0, 1, 2]
    assert [i for _, i in sorted(by_id[5])] == ['{"id": 7, "body": "a\\tb"}', "1.10", '"{\\"id\\": 5}"', "null", "[1e2, []]"]
    assert {r.item_id for r in items if r.id == 5} == {7, None}
    typed = (responses.explode_payload(df, "id bigint, body string")
             .filter((F.col("id") == 5) & (F.col("position") == 0)).collect())
    assert typed[0].item.body == "a\tb" and typed[0].item.id == 7


def test_refill_appends_once(spark):
    import tempfile

    from conftest import data_dir
    from crawlkit.plans import planning as plans
    from crawlkit.sources import TableStore, read_table
    folder = data_dir("sf0.01")
    old = read_table(spark, "object_queue", folder)
    first = plans.refill_queue(spark, folder, store=TableStore(spark, tempfile.mkdtemp(prefix="crawlkit-refill-")))
    planned = plans.plan_requests(spark, folder).count()
    assert first.count() == old.count() + planned
    assert first.select("id").distinct().count() == first.count()
    assert old.exceptAll(first.select(*old.columns)).count() == 0
    top = old.agg(F.max("id")).first()[0]
    assert first.filter(F.col("id") > top).count() == planned
    again = plans.refill_queue(spark, folder, queue=first,
                               store=TableStore(spark, tempfile.mkdtemp(prefix="crawlkit-refill-")))
    assert again.count() == first.count()
