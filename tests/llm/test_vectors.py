"""Operators on embeddings against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from incomelens.llm import near_vectors, neighbours

SCHEMA = "vec_id long, label int, embedding array<float>"


@pytest.fixture(scope="module")
def rows():
    """A dense group, exact copies, plain vectors, and rows that no operator can use."""
    draw = np.random.default_rng(3)
    x = draw.standard_normal((500, 16)).astype(np.float32)
    x[100:220] = x[100] + 0.12 * draw.standard_normal((120, 16))
    x[300:340] = x[300]
    found = [(i, int(i % 3 == 0), v.tolist()) for i, v in enumerate(x)]
    return [*found, (500, 1, None), (501, 1, [0.0] * 16), (502, 1, [float("nan")] * 16), (503, None, x[0].tolist()), (504, 1, [None] * 16)]


def _unit(rows):
    x = np.array([r[2] for r in rows], np.float32).astype(float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_links_and_components_match_brute_force(spark, rows):
    want = {r[0]: [0, r[0]] for r in rows}
    for label in (0, 1):
        own = [r for r in rows[:500] if r[1] == label]
        ids, close = np.array([r[0] for r in own]), _unit(own) @ _unit(own).T >= 0.98
        component = ids.copy()
        for _ in ids:
            component = np.array([component[row].min() for row in close])
        for i, n, c in zip(ids.tolist(), close.sum(1) - 1, component):
            want[i] = [n, c]
    found = near_vectors.near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: [r.n_links, r.component_id] for r in found} == want
    assert sum(n for n, _ in want.values()) > 1000


def test_nearest_vectors_reach_recall(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    found = neighbours.nearest_vectors(table, table.where("vec_id % 10 = 0")).collect()
    x, hits = _unit([*rows[:500], rows[503]]), 0
    ids = np.array([*range(500), 503])
    for q in range(0, 500, 10):
        score = x @ x[q]
        score[q] = -2
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        hits += sum(r.score >= np.sort(score)[-5] - 1e-9 for r in own)
        assert all(abs(r.score - score[np.flatnonzero(ids == r.vec_id)[0]]) < 1e-9 for r in own)
    assert hits >= 0.95 * 250


def test_searches_open_the_best_first_and_compare_a_pair_once():
    draw = np.random.default_rng(5)
    x = draw.standard_normal((300, 8)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph, entry = neighbours.build_graph(x, 6, 20, 1.2)
    close, compared = x[:40] @ x.T, []

    def closeness(query, node):
        query, node = np.broadcast_arrays(query, node)
        compared.extend(zip(query.ravel().tolist(), node.ravel().tolist()))
        return close[query, node]

    found, seen_by_all = neighbours.beam_search(closeness, graph, entry, 40, 10), 0
    for q in range(40):
        seen, opened = set(entry.tolist()), set()
        while waiting := [v for v in sorted(seen, key=lambda v: -close[q, v])[:10] if v not in opened]:
            opened.add(waiting[0])
            seen |= set(graph[waiting[0]].tolist()) - {300}
        assert found[q].tolist() == sorted(seen, key=lambda v: -close[q, v])[:10]
        seen_by_all += len(seen)
    assert len(compared) == len(set(compared)) == seen_by_all < 40 * 300


def test_graphs_of_very_few_and_of_equally_close_vectors():
    assert (neighbours.build_graph(np.ones((1, 1), np.float32), 4, 8, 1.2)[0] == 1).all()
    x = np.eye(6, dtype=np.float32)
    graph, entry = neighbours.build_graph(x, 8, 16, 1.2)
    assert [set(row.tolist()) - {6} for row in graph] == [set(range(6)) - {i} for i in range(6)]
    found = neighbours.beam_search(lambda query, node: (x @ x)[query, node], graph, entry, 6, 16)
    assert found[:, 0].tolist() == [*range(6)] and (np.sort(found, 1) == np.arange(6)).all()


def test_few_vectors_give_all_of_them(spark):
    table = spark.createDataFrame([(1, 0, [1.0, 0.0]), (2, 0, [0.0, 1.0]), (3, 0, [1.0, 1.0])], SCHEMA)
    assert [r.vec_id for r in neighbours.nearest_vectors(table, table.where("vec_id = 1")).orderBy("rank").collect()] == [3, 2]
    assert neighbours.nearest_vectors(table.where("false"), table.where("false")).count() == 0
    assert near_vectors.near_vector_groups(table.where("false")).count() == 0
