"""Planning properties on generated backlogs, queues and token pools."""

import datetime as dt

from hypothesis import given, settings as hsettings, strategies as st

from crawlkit import schemas
from crawlkit.operators import planning

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ms(ts):
    return round((ts.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds() * 1000)


@hsettings(max_examples=6, deadline=None)
@given(
    urls=st.lists(st.sampled_from([f"u/{i}" for i in range(40)] + ["u/1 ", "U/1"]), min_size=1, max_size=60),
    states=st.lists(st.sampled_from(["TO_DO", "DONE", None, " TO_DO"]), min_size=60, max_size=60),
    enabled=st.lists(st.sampled_from([True, False, None]), min_size=1, max_size=6),
    queued=st.lists(st.tuples(st.integers(1, 6), st.integers(0, 39), st.integers(0, 50_000)), max_size=25),
    per_token=st.integers(1, 5),
)
def test_plan_properties(spark, urls, states, enabled, queued, per_token):
    issues = spark.createDataFrame(list(zip(urls, states)), schemas.ISSUES)
    tokens = spark.createDataFrame([(i + 1, f"t{i}", e) for i, e in enumerate(enabled)], schemas.TOKENS)
    rows = [(100 + n, tok, f"u/{u}/comments", f"u/{u}", "comments", 0, None, None, None,
             EPOCH + dt.timedelta(milliseconds=slot), "unprocessed", None, "{}", "{}")
            for n, (tok, u, slot) in enumerate(queued)]
    queue = spark.createDataFrame(rows, schemas.QUEUE)
    got = planning.plan_requests(issues, tokens, queue, as_of=0, threshold=3, per_token=per_token).collect()

    planned = [r.base_object_url for r in got]
    assert len(planned) == len(set(planned))
    todo = {u for u, s in zip(urls, states) if s == "TO_DO"}
    queued_urls = {f"u/{u}" for _, u, _ in queued}
    assert set(planned) <= todo - queued_urls
    depth = {}
    for tok, _, _ in queued:
        depth[tok] = depth.get(tok, 0) + 1
    eligible = [i + 1 for i, e in enumerate(enabled) if e is True and depth.get(i + 1, 0) <= 3]
    assert len(planned) == min(len(todo - queued_urls), len(eligible) * per_token)
    by_token = {}
    for r in got:
        by_token.setdefault(r.token_id, []).append((r.base_object_url, ms(r.execute_at)))
    for tok, items in by_token.items():
        assert tok in eligible and len(items) <= per_token
        slots = [s for _, s in sorted(items)]
        assert all(b - a == 720 for a, b in zip(slots, slots[1:]))
    firsts = sorted((min(u for u, _ in items), tok) for tok, items in by_token.items())
    assert [tok for _, tok in firsts] == sorted(by_token)
