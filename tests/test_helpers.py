"""Scale helpers compared with brute force on small generated rows."""

import datetime as dt
import math
import random

from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from crawlkit.operators.common import (
    exact_quantiles, number_rows, top_k_per_group, up_to_cut_off, with_previous,
)

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def nearest_rank(values, num, den):
    values = sorted(values)
    k = (num * len(values) + den - 1) // den
    return values[k - 1]


@hsettings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.floats(0, 50, allow_nan=False)), min_size=1, max_size=60))
def test_exact_quantiles_match_nearest_rank(spark, rows):
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", {"p50": (50, 100), "p99": (99, 100)},
                                           bucket_width=3.0).collect()}
    for k in {r[0] for r in rows}:
        vals = [v for kk, v in rows if kk == k]
        assert got[k].n == len(vals)
        assert got[k].p50 == nearest_rank(vals, 50, 100)
        assert got[k].p99 == nearest_rank(vals, 99, 100)
        assert got[k].max_value == max(vals)


def test_with_previous_crosses_hours(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        token = rnd.choice([1, 2])
        t = BASE + dt.timedelta(seconds=rnd.randint(0, 6 * 3600))
        rows.append((token, i, t))
    df = spark.createDataFrame(rows, "token_id long, id long, begin_timestamp timestamp")
    got = {(r.token_id, r.id): r.prev_id for r in
           with_previous(df, "token_id", "begin_timestamp", ["begin_timestamp", "id"],
                         {"id": "id"}).collect()}
    for token in (1, 2):
        ordered = sorted((t, i) for tk, i, t in rows if tk == token)
        prev = None
        for t, i in ordered:
            assert got[(token, i)] == prev
            prev = i


def test_top_k_per_group_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), f"user{i}", rnd.randint(1, 5)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, login string, n long")
    got = top_k_per_group(df, "g", [F.col("n").desc(), F.col("login").asc()], 5,
                          salt_cols=["g", "login"], salts=8)
    got = sorted((r.g, r["rank"], r.login) for r in got.collect())
    want = []
    for g in "abc":
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_number_rows_large_path_matches_small_path(spark):
    urls = [f"https://example.test/{i:05d}/{'x' * (i % 7)}" for i in range(2000)]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    small = {r.url: r.rn for r in number_rows(df, "url", limit=1500).collect()}
    large = {r.url: r.rn for r in number_rows(df, "url", limit=1500, local_max=10).collect()}
    assert small == large
    assert sorted(small.values()) == list(range(1, 1501))
    assert math.isclose(len(large), 1500)


def test_cut_off_keeps_the_first_rows_and_few_others(spark):
    rows = [(f"https://a.example/{'é' if i % 3 else 'z'}/{i * 7919 % 50_000}",) for i in range(50_000)] + [(None,)]
    df = spark.createDataFrame(rows, "url string")
    first = sorted((r[0] or "" for r in rows), key=str.encode)[:2_000]
    kept = [r.url or "" for r in up_to_cut_off(df, "url", 2_000, few=10).collect()]
    assert set(first) <= set(kept) and len(kept) < 4_000
    assert sorted(kept, key=str.encode)[:2_000] == first


def test_cut_off_keeps_all_rows_when_one_value_is_most_of_them(spark):
    df = spark.range(30_000).select(F.when(F.col("id") < 29_990, 5).otherwise(F.col("id")).alias("v"))
    assert up_to_cut_off(df, "v", 2_000, few=10).count() >= 2_000
    assert up_to_cut_off(df.limit(0), "v", 2_000, few=10).count() == 0
    assert up_to_cut_off(df, "v", 20_000, few=10).count() == 30_000
