"""Clustering against a plain restatement on small rows, all made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from tidemark.llm import centroids


def _plain(rows, k, dims, rounds):
    kept = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows if i is not None and v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]

    def assign():
        found = []
        for i, v in kept:
            away = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centres]
            found.append((i, away.index(min(away)), min(away)))
        return found

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for (_, c, _), (_, v) in zip(assign(), kept, strict=True):
            groups[c].append(v)
        centres = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centres, strict=True)]
    return sorted(assign()), centres


def _table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id BIGINT, embedding ARRAY<DOUBLE>, block STRING, cluster INT")


def test_clusters_equal_the_plain_method(spark):
    random = np.random.default_rng(5)
    dims = 19
    vectors = np.concatenate([random.standard_normal((150, dims)) + shift for shift in (0, 3, -4)])
    vectors[40:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0]), (903, [float("nan")] * dims), (904, [None] * dims), (905, [float("inf")] * dims), (None, [0.0] * dims), (3, [0.5] * dims)]
    for rounds in (0, 1, 10):
        expected, centres = _plain(rows + odd, 4, dims, rounds)
        found, got = centroids.cluster_vectors(_table(spark, rows + odd).repartition(5), k=4, dims=dims, rounds=rounds)
        assert sorted(map(tuple, found.collect())) == expected
        assert got.tolist() == centres


def test_few_or_no_vectors(spark):
    found, centres = centroids.cluster_vectors(_table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)]), dims=2)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 0, 0)] and len(centres) == 2
    found, centres = centroids.cluster_vectors(_table(spark, [(1, None)]), dims=2)
    assert found.count() == len(centres) == 0
    found, centres = centroids.cluster_vectors(_table(spark, []), dims=2)
    assert found.count() == len(centres) == 0
