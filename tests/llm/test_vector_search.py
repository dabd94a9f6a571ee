"""Nearest neighbours against exact search."""

import numpy as np

from shelfcast.llm import vector_search
from shelfcast.llm.vector_search import nearest_neighbours


def test_recall_and_order(spark, sf_dir):
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect()
    rows = vectors.collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        score = x @ x[ids == query][0]
        score[ids == query] = -np.inf
        best = set(ids[np.lexsort((ids, -score))[:10]])
        found = [r for r in got if r.query_id == query]
        assert [r.rank for r in found] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        hits += len(best & {r.vec_id for r in found})
        total += 10
    assert hits >= 0.9 * total


def test_odd_vectors(spark):
    nan, rows = float("nan"), [(i, [1.0, 0.0]) for i in range(30)]
    rows += [(50, [0.0, 0.0]), (51, None), (52, [nan, 1.0]), (53, [None, 1.0]), (54, []), (None, [1.0, 1.0]), (55, [2.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, vectors, k=3).collect()
    assert {r.query_id for r in got} == {*range(30), 55}
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0] == [55, 1, 2]
    assert nearest_neighbours(vectors.limit(0), vectors, k=3).count() == 0


def test_small_leaves_do_not_shorten_the_answer(spark):
    # Made up for the test: five groups of equal vectors, and vectors 38 and 39 alone in a leaf.
    x = np.eye(8)[np.arange(420) % 5]
    x[38:40] = np.eye(8)[6]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors, k=20).groupBy("query_id").count().collect()
    assert len(found) == len(x) and {r["count"] for r in found} == {20}


def test_rows_to_merge_do_not_grow_with_the_leaves_visited(spark, monkeypatch):
    x = np.random.default_rng(3).normal(size=(5000, 32))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    merged, top = [], vector_search._top
    monkeypatch.setattr(vector_search, "_top", lambda found, k: merged.append(found) or top(found, k))
    monkeypatch.setattr(vector_search, "GROUP_VALUES", 2000)  # several groups of queries
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20).collect()
    assert merged[-1].count() <= 250 * 20 * vector_search.SECTIONS
    near = {(r.query_id, r.vec_id) for r in found}
    score = x[::20] @ x.T
    score[np.arange(250), np.arange(0, 5000, 20)] = -np.inf
    exact = {(20 * q, v) for q, row in enumerate(np.argsort(-score, axis=1)[:, :20].tolist()) for v in row}
    assert len(found) == len(near) == 5000 and len(near & exact) >= 0.9 * 5000
