"""Nearest neighbours against comparing all pairs."""

import numpy as np
import pytest

from gridfare.llm import neighbours


def plain(rows, queries, k):
    held = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    return {q: sorted(((-(held[q] * v).sum(), i) for i, v in held.items() if i != q))[:k] for q in queries if q in held}


def recall(got, want):
    found = {(r.query_id, r.vec_id) for r in got}
    return sum((q, i) in found for q, best in want.items() for _, i in best) / sum(map(len, want.values()))


def test_made_up_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 300)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    draw = np.random.default_rng(5)
    rows = [(i, draw.standard_normal(16).astype(np.float32).tolist()) for i in range(1000)]
    rows += [(i, rows[3][1]) for i in range(1000, 1100)]  # one vector many times
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS rank", "2 AS score")
    got = neighbours.nearest_neighbours(df.where("vec_id % 20 = 0"), df, 7).collect()
    want = plain(rows, range(0, 2001, 20), 7)
    assert recall(got, want) > 0.99
    assert {r.query_id for r in got} == set(want)
    by = {(r.query_id, r.rank): r for r in got}
    assert [by[1000, n].vec_id for n in range(1, 8)] == [i for _, i in want[1000]]
    assert by[1000, 1].score == pytest.approx(-want[1000][0][0], rel=1e-12)


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0]), (1, [3.0, 4.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest_neighbours(df.where("vec_id = 0"), df).collect()] == [(0, 1, 1, 11.0)]
    assert neighbours.nearest_neighbours(df.limit(0), df).count() == 0


def test_very_large_and_small_vectors(spark):
    rows = [(i, [size * x for x in (1.0, 2.0 + i, -1.0)]) for i, size in enumerate([1e30, 3e30, 2e30, 1e30, 1e-30])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(df, df, 3).collect()
    held = [(r.vec_id, r.embedding) for r in df.collect()]
    want = plain(held, range(5), 3)
    assert {(r.query_id, r.rank): r.vec_id for r in got} == {(q, n): i for q, best in want.items() for n, (_, i) in enumerate(best, 1)}


def test_estimates_stay_within_their_bounds():
    draw = np.random.default_rng(3)
    vectors, queries = (x / np.linalg.norm(x, axis=1)[:, None] for x in (draw.standard_normal((5000, 100)), draw.standard_normal((20, 100))))
    turn = neighbours.rotation(100)
    codes, correction, spread = neighbours.encode(vectors, turn)
    guess, rounding = neighbours.estimate(queries, codes, correction, turn)
    off = np.abs(guess - queries @ vectors.T) / np.hypot(spread, rounding * correction)
    assert codes.nbytes == 5000 * 16
    assert (off < neighbours.CONFIDENCE).mean() > 0.995


def test_embeddings(spark, data_root):
    df = spark.read.parquet(str(data_root / "sf0.1" / "embeddings.parquet"))
    got = neighbours.nearest_neighbours(df.where("vec_id % 20 = 0"), df).collect()
    assert recall(got, plain([(r.vec_id, r.embedding) for r in df.collect()], range(0, 10**6, 20), 20)) > 0.99
