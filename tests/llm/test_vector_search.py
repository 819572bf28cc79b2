"""Vector search against brute force, with copies, ties and vectors that cannot be compared."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from crowdsift.llm import exact_search, graph_search, vectors

NOT_COMPARABLE = [None, [], [0.5, None], [float("nan"), 1.0], [float("inf"), 0.0], [1.0] * 3]


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 3) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, score int")


def _rows():
    random = np.random.default_rng(2)
    vectors = random.normal(size=(1200, 8)).astype(np.float32)
    vectors[100:400] = vectors[100]
    return vectors


def _search(spark, find, rows, **options):
    found = find(_table(spark, rows), F.col("vec_id") % 50 == 0, **options).orderBy("query_id", "rank").collect()
    out = {}
    for r in found:
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 500)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 10)
    rows = _rows()
    whole = np.floor(rows.astype(np.float64) * 256).astype(np.int64)
    got = _search(spark, exact_search.top_k, [*rows.tolist(), *([None] * 49 + NOT_COMPARABLE)])
    for q in range(0, 1200, 50):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        assert got.pop(q) == [(i, -s) for s, i in best]
    assert not got


def test_graph_search_recalls_neighbours_and_all_ties(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 600)
    rows = _rows()
    unit = rows.astype(np.float64)
    unit /= np.sqrt((unit**2).sum(axis=1, keepdims=True))
    got = _search(spark, graph_search.nearest, [*rows.tolist(), [0.0] * 8, *NOT_COMPARABLE])
    hits = 0
    for q in range(0, 1200, 50):
        scores = np.round(unit @ unit[q], 12)
        best = [i for _, i in sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]]
        hits += len({i for i, _ in got[q]} & set(best))
        assert all(abs(s - scores[i]) < 1e-9 for i, s in got[q])
    assert hits >= 0.9 * 5 * 24
    assert [i for i, _ in got[150]] == [100, 101, 102, 103, 104]


def test_too_few_candidates_and_empty_tables(spark):
    for find in (exact_search.top_k, graph_search.nearest):
        assert {q: [i for i, _ in f] for q, f in _search(spark, find, [[1.0, 0.0], [0.5, 0.5]]).items()} == {0: [1]}
        assert _search(spark, find, [[1.0, 0.0]]) == {} == _search(spark, find, [])
