"""Centroid clustering against a plain computation, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from incomelens.llm import centroids

SCHEMA = "vec_id long, cluster string, embedding array<float>"


def _plain(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, _, v in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    middles = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middles))

    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in kept]
        middles = [[sum(x) // of.count(c) for x in zip(*(v for (_, v), k in zip(kept, of) if k == c))] if c in of else m for c, m in enumerate(middles)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), middles


def test_clusters_match_a_plain_computation(spark):
    """With ties, repeated ids and vectors, and rows that cannot take part."""
    draw = np.random.default_rng(4)
    x = np.round(draw.standard_normal((700, 8)) * 2) / 16
    x[100:300] = x[100]
    rows = [(i, "x", v.tolist()) for i, v in enumerate(x)]
    rows += [(5, "x", rows[5][2]), (6, "x", rows[9][2]), (700, "x", None), (701, "x", [1.0] * 7), (702, "x", [math.nan] * 8), (703, "x", [None] * 8), (704, "x", []), (705, "x", [0.0] * 8), (706, "x", [3e38] * 8)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want, middles = _plain(rows[:-1], 6, 3)
    assigned, found = centroids.cluster_vectors(table.where("vec_id < 706"), 6, 3, 8)
    assert sorted(map(tuple, assigned.collect())) == want
    found = found.orderBy("cluster").collect()
    assert [r.centroid for r in found] == middles
    assert [r.cluster_inertia for r in found] == [sum(d for _, k, d in want if k == c) for c in range(6)]
    assert found[0].inertia == sum(d for *_, d in want)
    assert centroids.cluster_vectors(table, 6, 3, 8)[0].where("vec_id = 706").count() == 1


def test_search_stops_early_and_keeps_ties(spark):
    middles = np.array([[10, 0], [0, 0], [0, 0], [-10, 0], [5, 5]])
    found, distance = centroids.nearest_centroids(np.array([[5, 0], [0, 0], [0, 99], [-5, 0]]), middles)
    plain = ((np.array([[5, 0], [0, 0], [0, 99], [-5, 0]])[:, None] - middles) ** 2).sum(2)
    assert found.tolist() == plain.argmin(1).tolist()
    assert distance.tolist() == plain.min(1).tolist()


def test_few_or_no_vectors(spark):
    rows = [(1, "x", [1.0, 2.0]), (2, "x", [1.5, 2.0])]
    assigned, found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), 16, 3, 2)
    assert sorted(r.distance for r in assigned.collect()) == [0, 0]
    assert found.count() == 2
    assigned, found = centroids.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert assigned.count() == found.count() == 0
