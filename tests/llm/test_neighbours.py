from __future__ import annotations

import numpy as np

from nogood.llm.neighbours import Index, nearest


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id bigint, embedding array<float>, vector string")


def test_nearest_against_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[100:600] = x[100]  # equal vectors
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (2004, [1.0] * 3)]
    vectors = table(spark, [*((i, v.tolist()) for i, v in enumerate(x)), *odd])
    found: dict = {}
    for r in nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect():
        found.setdefault(r.query_id, []).append(r)
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for q, got in found.items():
        scores = x.astype(np.float64) @ x[q].astype(np.float64)
        scores[q] = -np.inf
        got.sort(key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, 11)) and len({r.vec_id for r in got}) == 10
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in got)
        assert [(-r.score, r.vec_id) for r in got] == sorted((-r.score, r.vec_id) for r in got)
        hits += len({r.vec_id for r in got} & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_few_vectors_are_all_returned(spark):
    vectors = table(spark, [(i, [float(i), 1.0, 2.0, 3.0]) for i in range(4)])
    got = nearest(vectors, vectors.where("vec_id = 1"), k=20).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank)] == [3, 2, 0]
    assert nearest(vectors.where("vec_id < 0"), vectors).count() == 0


def test_cells_come_by_falling_sum():
    rng = np.random.default_rng(2)
    index = Index([rng.normal(size=(7, 3)), rng.normal(size=(5, 3))], rows=np.ones(35, dtype=int))
    q = rng.normal(size=6)
    sums = (index.halves[0] @ q[:3])[:, None] + (index.halves[1] @ q[3:])[None, :]
    assert list(index.traverse(q)) == np.argsort(-sums.ravel(), kind="stable").tolist()
