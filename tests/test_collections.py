"""Gaps in collections, bodies stored once, and tables kept as change files."""

import tempfile

import pytest
from pyspark.sql import functions as F
from crawlkit import schemas
from crawlkit.operators.collections import assemble_threads, discover_issues, first_gaps
from crawlkit.operators.graph import connected_groups
from crawlkit.sources import TableStore, read_table
from crawlkit.sources.keyed import KeyedTable


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="crawlkit-collections-"))


def answers(spark, *pages):
    """Stored answers, one per (url, page, body); made up for the test."""
    rows = [(i, 1, url, '{"per_page": 2, "page": %s}' % page, "{}", 200, "{}", body, None, None, None) for i, (url, page, body) in enumerate(pages)]
    return spark.createDataFrame(rows, schemas.RESPONSES).withColumn("begin_timestamp", F.current_timestamp())


def test_the_first_gap_of_each_collection(spark):
    full, short = "[1, 2]", "[1]"
    got = first_gaps(answers(spark, ("lost", 1, full), ("lost", 3, full), ("late", 2, full), ("ended", 1, full), ("ended", '"2"', short),
                             ("grown", 1, short), ("grown", 1, full), ("after", 1, full), ("after", 4, short), ("broken", 1, "[1")))
    assert {(r.url, r.page) for r in got.collect()} == {("lost", 2), ("late", 1), ("grown", 2), ("after", 2)}


def test_mentions_stand_alone_and_in_text_only(spark):
    body = '[{"id": 1, "body": "#2, #3#4 a#5 #6_ #07 #8."}, {"id": 2, "body": ["#9"]}, {"id": "3", "body": "#10"}, "#11", {"id": 4, "body": "see (#2)"}]'
    known = spark.createDataFrame([("https://x/r/8", "DONE")], schemas.ISSUES)
    got = discover_issues(answers(spark, ("https://x/r/1/comments", 1, body), ("https://x/r/1/comments", 1, body), ("https://x/r/1/events", 1, body)), known)
    assert {tuple(r) for r in got.collect()} == {("https://x/r/2", "TO_DO", 2, 1), ("https://x/r/3", "TO_DO", 1, 1)}


def test_versions_hold_changes_only_and_stay_readable(spark):
    store = new_store(spark)
    schema = "id long, name string"
    table = KeyedTable(store, "things", "id", spark.createDataFrame([], schema).schema)
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    read = lambda v=None: {tuple(r) for r in table.read(v).collect()}
    assert read() == set() and table.versions() == []
    table.start(rows((1, "a"), (2, "b"), (3, None)), 0)
    table.change(rows((2, "B"), (4, "d")), 5)
    table.change(rows((1, "a")).withColumn("_gone", F.lit(True)), 7)
    versions = {0: {(1, "a"), (2, "b"), (3, None)}, 5: {(1, "a"), (2, "B"), (3, None), (4, "d")}, 7: {(2, "B"), (3, None), (4, "d")}}
    for compacted in (None, 5, None):
        if compacted:
            table.compact(compacted)
        assert {v: read(v) for v in versions} == versions and read() == versions[7] and read(-1) == set()
    table.change(rows((2, "again")), 5)  # a rerun replaces its version, also in the copy made of it
    assert read(5) == {(1, "a"), (2, "again"), (3, None)} and read() == {(2, "again"), (3, None)}
    assert table.versions() == [0, 5, 7]


def test_groups_of_a_long_path_and_a_star(spark):
    path = [(f"p{i:03}", f"p{i + 1:03}") for i in range(200)]
    star = [("s0", f"s{i}") for i in range(1, 300)]
    links = [(b, a) if i % 3 else (a, b) for i, (a, b) in enumerate(path + star + [("x", "x")])]
    got = {r.node: r.group for r in connected_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {n: "p000" for link in path for n in link} | {n: "s0" for link in star for n in link}


def test_threads_hold_the_latest_version_in_reading_order(spark):
    first = '[{"id": 2, "created_at": "2024-01-01T00:00:00Z", "updated_at": "2024-01-02T00:00:00Z", "body": " new\\n", "user": {"login": "a"}}, {"id": 3}]'
    again = '[{"id": 2, "created_at": "2024-01-01T00:00:00Z", "updated_at": "2024-01-01T00:00:00Z", "body": "old"}, {"id": 1, "created_at": "2024-01-01T00:00:00Z"}]'
    got = {r.issue_url: r for r in assemble_threads(answers(spark, ("u/1/comments", 1, first), ("u/1/comments", 1, again), ("u/1/comments", 2, "[]"),
                                                            ("u/2/comments", 2, "[]"), ("u/3/events", 1, "[]"))).collect()}
    assert [(c.id, c.login, c.body) for c in got["u/1"].thread] == [(1, None, None), (2, "a", " new\n"), (3, None, None)]
    assert {u: (r.comments, r.complete) for u, r in got.items()} == {"u/1": (3, True), "u/2": (0, False)}
