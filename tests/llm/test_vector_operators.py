"""Vector searches against brute force."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkeda.llm import hard_negatives, top_k, vectors
from sparkeda.llm.vector_tree import VectorTree


def clustered(n, width, seed=0):
    """Vectors around a few centres, with ties, copies and one very common vector."""
    rng = np.random.default_rng(seed)
    v = rng.normal(size=(7, width))[rng.integers(0, 7, n)] * 0.3 + rng.normal(size=(n, width)) * 0.2
    v[n // 2:] = np.round(v[n // 2:], 1)
    v[rng.integers(0, n, n // 4)] = v[0]
    return v


def nearest_by_hand(ids, x, asks, k):
    out = set()
    for i, q in zip(ids, x):
        if asks(i):
            best = sorted((-int(q @ y), j) for j, y in zip(ids, x) if j != i)[:k]
            out |= {(i, r + 1, j, -s) for r, (s, j) in enumerate(best)}
    return out


@pytest.mark.parametrize("n,k", [(1, 4), (3, 5), (1500, 20)])
def test_nearest(spark, n, k):
    v = clustered(n, 12)
    table = spark.createDataFrame([(i, [float(c) for c in row]) for i, row in enumerate(v)], "vec_id long, embedding array<double>")
    got = top_k.nearest(vectors.integer_vectors(table, "embedding", 64), F.col("vec_id") % 5 == 0, k)
    want = nearest_by_hand(range(n), np.floor(v * 64).astype(int), lambda i: i % 5 == 0, k)
    assert {tuple(r) for r in got.collect()} == want


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [nan, 1.0]), (3, [None, 1.0]), (4, [inf, 0.0]), (5, [1.5]), (6, []), (7, [-3.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = vectors.integer_vectors(table, "embedding", 2)
    assert {r[0]: r[1] for r in whole.collect()} == {0: [2, 4], 5: [3], 6: [], 7: [-6, 2]}
    got = top_k.nearest(whole, F.col("vec_id") == 0, 3).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 5, 6), (0, 2, 6, 0), (0, 3, 7, -4)]
    assert top_k.nearest(whole, F.lit(False), 3).count() == 0
    assert top_k.nearest(whole.where("false"), F.lit(True), 3).count() == 0


def test_tree_finds_all_rows_in_the_window():
    x = np.floor(clustered(3000, 6, seed=3) * 100)
    tree = VectorTree(x[:500], 20)
    tree.widen(tree.ranges(x[:1700]))
    tree.widen(tree.ranges(x[1700:]))
    leaf, queries = tree.leaf_of(x), x[::10]
    rng = np.random.default_rng(1)
    scores = queries @ x.T
    low = rng.choice(scores.ravel(), len(queries))
    high = low + rng.integers(0, 3000, len(queries))
    visits = set(zip(*(v.tolist() for v in tree.search(queries, low, high))))
    a, b = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    assert set(zip(a.tolist(), leaf[b].tolist())) <= visits
    nearest = tree.search(queries, np.sort(scores)[:, -20], np.full(len(queries), np.inf))
    assert len(nearest[0]) < 0.5 * len(queries) * tree.leaves


def negatives_by_hand(rows, x, positives, negatives):
    out = set()
    for i, label in rows:
        if i % 7 or label is None:
            continue
        score = {j: int(x[i] @ x[j]) for j, other in rows if j != i and other is not None}
        order = sorted(score, key=lambda j: (-score[j], j))
        for p in [j for j in order if rows[j][1] == label][:positives]:
            fits = [j for j in order if rows[j][1] != label and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out |= {(i, p, r + 1, j, score[p], score[j]) for r, j in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("n", [1, 30, 2500])
def test_hard_negatives(spark, n):
    v = clustered(n, 10, seed=5)
    rng = np.random.default_rng(2)
    rows = [(i, None if i % 13 == 5 else int(rng.integers(0, 4))) for i in range(n)]
    table = spark.createDataFrame([(i, [float(c) for c in v[i]], label) for i, label in rows],
                                  "vec_id long, embedding array<double>, label int")
    got = hard_negatives.hard_negatives(vectors.integer_vectors(table, "embedding", 256), F.col("vec_id") % 7 == 0, 3, 4)
    assert {tuple(r) for r in got.collect()} == negatives_by_hand(rows, np.floor(v * 256).astype(int), 3, 4)


def test_hard_negatives_keep_few_queries_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "HELD", 40)
    v = clustered(700, 10, seed=6)
    rows = [(i, i % 3) for i in range(700)]
    table = spark.createDataFrame([(i, [float(c) for c in v[i]], label) for i, label in rows],
                                  "vec_id long, embedding array<double>, label int")
    whole = vectors.integer_vectors(table, "embedding", 256)
    got = hard_negatives.hard_negatives(whole, F.col("vec_id") % 7 == 0, 3, 4)
    assert {tuple(r) for r in got.collect()} == negatives_by_hand(rows, np.floor(v * 256).astype(int), 3, 4)


def test_hard_negatives_of_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<long>, label int")
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0
