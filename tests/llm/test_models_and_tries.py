"""Conversation tries against a direct construction, quality scores by held-out accuracy, whitening by dense algebra."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir
from crawlkit.llm.classifier import Discriminant, quality_scores, score_quality
from crawlkit.llm.conversations import prefix_trie
from crawlkit.llm.whitening import leading_eigenpairs, whiten

TURNS = "conv_id long, turn long, role string, text string"


def trie_of(conversations: dict[int, tuple]) -> set[tuple]:
    """The nodes of the trie, from every prefix of every conversation."""
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for prefix in members:
        if prefix:
            below[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = sum(leaves[b] for b in below[prefix]) or 1
        saved[prefix] = sum(saved[b] for b in below[prefix]) + (len(members[prefix]) - 1) * (len(prefix[-1][1]) if prefix else 0)
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(below[p]), leaves[p], saved[p],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest())
            for p, m in members.items()}


def nodes(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_direct_construction(spark, seed):
    rng = random.Random(seed)
    made = {c: tuple((rng.choice(["user", "assistant"]), rng.choice(["a", "bb", ""])) for _ in range(rng.choice([0, 1, 2, 3, 9])))
            for c in range(-20, 60)}
    rows = [(c, t, *turn) for c, turns in made.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    got = nodes(prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in made], "conv_id long")))
    assert len(got) == len(set(got)) and set(got) == trie_of(made)


def test_trie_of_odd_turns(spark):
    """Null turns come first, null roles and texts are empty, repeated rows are turns of their own."""
    rows = [(1, None, None, None), (1, 5, "user", "x"), (1, 5, "user", "x"), (2, 1, "", ""), (2, 2, "user", "x" * 100_000)]
    extra = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], TURNS + ", depth long")
    made = {1: (("", ""), ("user", "x"), ("user", "x")), 2: (("", ""), ("user", "x" * 100_000))}
    assert set(nodes(prefix_trie(extra))) == trie_of(made)
    assert nodes(prefix_trie(spark.createDataFrame([], TURNS))) == []


def test_scores_of_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in quality_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    bad, good = ([r for r in rows if labels[r.doc_id] == k] for k in (0, 1))
    assert bad and good and max(r.score for r in bad) < min(r.score for r in good)
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.97


def test_scores_of_odd_documents(spark):
    documents = spark.createDataFrame([(1, None, 9.0), (2, "", 9.0), (3, "word " * 200_000, 9.0), (3, "a", 9.0), (4, "%%%", 9.0)],
                                      "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0), (2, None), (3, 1), (4, 1)], "doc_id long, quality int")
    scores = score_quality(documents, labels).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    assert {r.score for r in score_quality(documents, labels.filter("quality = 1")).collect()} == {1.0}
    assert {r.score for r in score_quality(documents, labels.limit(0)).collect()} == {0.5}
    assert score_quality(documents.limit(0), labels).count() == 0


def test_discriminant_finds_classes_that_differ_in_spread_only():
    rng = np.random.default_rng(1)
    labels = np.repeat([0, 1], 2000)
    rows = rng.standard_normal((4000, 3)) * np.where(labels, 1, 4)[:, None]
    model = Discriminant.fit(rows[::2], labels[::2], shrinkage=0.1)
    assert np.mean((model.scores(rows[1::2]) > 0.5) == labels[1::2]) > 0.85


def dense(vectors: np.ndarray, components: int):
    """Deviations, whitened values and shares of variance by an eigendecomposition of the whole covariance."""
    x = np.floor(vectors.astype(float) * 64).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    spread = (n * fitted - sums) / n
    values, axes = np.linalg.eigh(spread.T @ spread / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return ((n * x - sums) ** 2).sum(1), (n * x - sums) / n @ axes / np.sqrt(values), values / (spread ** 2).sum() * n


def test_whitening_equals_dense_algebra(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 24)) * np.geomspace(3, 0.3, 24)).astype(np.float32)
    vectors[200:] = vectors[0]  # a hot vector counts once in the fit
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = sorted(whiten(df, components=5).collect())
    deviation, whitened, explained = dense(vectors, 5)
    assert [r.deviation for r in got] == np.repeat(deviation, 5).tolist()
    found = np.array([r.whitened for r in got]).reshape(300, 5)
    assert np.abs(found * np.sign((found * whitened).sum(0)) - whitened).max() < 1e-9
    assert np.allclose([r.explained for r in got[:5]], explained) and got[0].identity_error < 1e-9


def test_whitening_of_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, x string"
    rows = [(1, [1.0, 0.0], "x"), (2, [0.0, 0.0], "x"), (2, [0.0, 0.0], "x"), (3, None, "x"), (4, [None, 1.0], "x"), (5, [float("nan"), 1.0], "x"),
            (6, [float("-inf"), 1.0], "x"), (7, [], "x"), (8, [1.0], "x")]
    got = whiten(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id, r.component, r.n, abs(r.whitened)) for r in got) == [(1, 1, 2, 1.0), (2, 1, 2, 1.0), (2, 1, 2, 1.0)]
    assert whiten(spark.createDataFrame(rows[:0], schema)).count() == 0
    assert whiten(spark.createDataFrame(rows[1:3], schema)).count() == 0


@pytest.mark.parametrize("values", [[1e6, 1e3] + [1.0] * 70, np.geomspace(1e8, 1e-3, 80), np.linspace(1, 2, 120)], ids=["steep", "wide", "flat"])
def test_eigenpairs_of_hard_spectra(values):
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = basis * values @ basis.T
    found, vectors = leading_eigenpairs(lambda q: matrix @ q, len(values), 8)
    assert np.allclose(found, np.sort(values)[::-1][:8], rtol=1e-9, atol=1e-12 * max(values))
    assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-11 * max(values)
