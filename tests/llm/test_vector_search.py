"""Nearest vectors against all inner products in plain whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from floodwatch.llm import vector_search
from floodwatch.llm.vector_search import nearest_vectors, segment_statistics


def all_scores(rows, k):
    rows = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = set()
    for n, (query, q) in enumerate(rows):
        if query % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for m, (i, v) in enumerate(rows) if m != n)
            want.update((query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k]))
    return want


@pytest.mark.parametrize("block", [16, 2048])
def test_results_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rng = random.Random(block)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in centres[i % 4]]) for i in range(300)]
    rows += [(i, rows[10][1]) for i in range(300, 420)]
    rows += [(420, None), (425, [1.0, None]), (430, [math.nan] * 12), (435, [math.inf]), (None, [1.0] * 12), (440, []), (445, [2.5, -1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "'x' as score", "1 as number")
    found = nearest_vectors(table, "vec_id % 5 = 0", k=7).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == all_scores(rows, 7)
    assert nearest_vectors(table.limit(0), "vec_id % 5 = 0").count() == 0
    assert nearest_vectors(table.limit(3), "vec_id % 5 = 0", k=7).count() == 2


def test_large_components_stay_exact(spark):
    rows = [(0, [1e9, 3.0]), (1, [1e9, 1.0]), (2, [1e9, 2.0]), (3, [-1e30, 0.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id = 0").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 2**63 - 1), (2, 2**63 - 1), (3, -(2**63))]
    rows = [(0, [1e7, 3.0]), (1, [1e7, 1.0]), (2, [1e7, 2.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id = 0").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(2, 64**2 * (10**14 + 6)), (1, 64**2 * (10**14 + 3))]


def test_segments_bound_inner_products():
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(50, 10)), rng.normal(size=(60, 10))
    bounds = [segment_statistics(a, r) @ segment_statistics(b, r).T for r in (1, 3, 10)]
    assert all((bound >= a @ b.T - 1e-9).all() for bound in bounds)
    assert np.allclose(bounds[-1], a @ b.T)
