"""Approximate nearest neighbours by robust-pruned graphs.

Vectors are dealt at random to shards of bounded size. In each shard every
vector points to a few others: a greedy search over the graph so far proposes
them, and pruning drops a proposal that is much closer to one already taken, so
the edges left lead in different directions. A query walks the graph of every
shard with a beam of best candidates; the best of all shards are its result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incomelens.llm.vectors import is_usable, unit
from incomelens.session import checkpoint_dir
from incomelens.sources.tables import read_table

NEAREST = 5
DEGREE, BEAM, SLACK = 32, 160, 1.2
_SHARD = 2000
_QUERY_BLOCK = 10_000


def beam_search(closeness: Callable[[np.ndarray, np.ndarray], np.ndarray], graph: np.ndarray, entry: np.ndarray, count: int, beam: int) -> np.ndarray:
    """Best ``beam`` vectors found for each of ``count`` queries, nearest first; -1 fills up.

    ``closeness`` compares queries with vectors, both given by place. All queries
    walk at once: in each step every query opens the nearest vector seen but not
    opened yet, until ``beam`` opened ones are nearer than that.
    """
    rows = np.arange(count)
    seen = np.zeros((count, len(graph) + 1), bool)
    waiting = np.full((count, len(graph)), -np.inf, np.float32)
    seen[:, entry] = seen[:, -1] = True
    waiting[:, entry] = closeness(rows[:, None], entry)
    opened, near = [], []
    while True:
        best = waiting.argmax(1)
        value = waiting[rows, best]
        if len(near) >= beam:
            value[(np.stack(near, 1) > value[:, None]).sum(1) >= beam] = -np.inf
        live = np.flatnonzero(value > -np.inf)
        if not len(live):
            break
        opened.append(np.where(value > -np.inf, best, -1))
        near.append(value)
        waiting[live, best[live]] = -np.inf
        nodes = graph[best[live]]
        at, nth = np.nonzero(~seen[live[:, None], nodes])
        query, node = live[at], nodes[at, nth]
        seen[query, node] = True
        waiting[query, node] = closeness(query, node)
    order = np.argsort(-np.stack(near, 1), axis=1, kind="stable")[:, :beam]
    return np.stack(opened, 1)[rows[:, None], order]


def robust_prune(close: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each node, nearest first; ``len(close)`` fills up.

    The nearest proposal left is taken, and those that are more than ``slack``
    times closer to it than to the node are dropped. ``close`` has the cosine of
    every two vectors.
    """
    kept = np.full((len(nodes), degree), len(close))
    valid = (proposed >= 0) & (proposed < len(close)) & (proposed != nodes[:, None])
    own = np.where(valid, proposed, 0)
    far = np.where(valid, 2 - 2 * close[nodes[:, None], own], np.inf)
    rows = np.arange(len(nodes))
    for k in range(degree):
        best = far.argmin(1)
        some = far[rows, best] < np.inf
        if not some.any():
            break
        taken = own[rows, best]
        kept[some, k] = taken[some]
        between = 2 - 2 * close[taken[:, None], own]
        far[slack * between <= far] = np.inf
        far[rows, best] = np.inf
    return kept


def build_graph(x: np.ndarray, degree: int, beam: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of every vector, ``len(x)`` filling up, and the vectors where searches start.

    Searches and pruning meet the same pairs again and again, so every two
    vectors are compared once. A shard's bounded size keeps that table small.
    """
    n, draw = len(x), np.random.default_rng(len(x))
    close = np.einsum("id,jd->ij", x, x)
    graph = draw.integers(0, n, (n, degree))
    entry = np.unique(np.append(np.argmax(x @ x.mean(0)), draw.integers(0, n, 7)))
    for turn in (1.0, slack):
        for batch in np.array_split(draw.permutation(n), -(-n // 400)):
            found = beam_search(lambda query, node: close[batch[query], node], graph, entry, len(batch), beam)
            graph[batch] = robust_prune(close, batch, np.concatenate([found, graph[batch]], 1), degree, turn)
            source, target = np.repeat(batch, degree), graph[batch].ravel()
            source, target = source[target < n], target[target < n]
            order = np.lexsort((-close[source, target], target))
            source, target = source[order], target[order]
            nodes, first, count = np.unique(target, return_index=True, return_counts=True)
            nth = np.arange(len(target)) - np.repeat(first, count)
            back = np.full((len(nodes), 2 * degree), -1)
            take = nth < 2 * degree
            back[np.repeat(np.arange(len(nodes)), count)[take], nth[take]] = source[take]
            # Nodes with about as many new edges are pruned together, as most have few.
            for some in np.array_split(np.argsort(count), min(8, len(nodes)) or 1):
                proposed = np.concatenate([graph[nodes[some]], back[some, : count[some].max(initial=0)]], 1)
                graph[nodes[some]] = robust_prune(close, nodes[some], proposed, degree, turn)
    return graph, entry


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    """Add to every vector of a shard its place there, its neighbours' places, and whether searches start at it."""
    shard = shard.sort_values("first").reset_index(drop=True)
    graph, entry = build_graph(unit(shard["embedding"]).astype(np.float32), DEGREE, BEAM // 2, SLACK)
    return shard.assign(place=np.arange(len(shard)), edges=[row[row < len(shard)] for row in graph], entry=np.isin(np.arange(len(shard)), entry))


def _search(nearest: int, beam: int):
    """Walk one shard's graph with one block of queries."""

    def run(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(queries):
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        shard = shard.sort_values("place")
        exact = unit(shard["embedding"])
        graph = np.full((len(shard), DEGREE), len(shard))
        for i, row in enumerate(shard["edges"]):
            graph[i, : len(row)] = row
        x, entry, found = exact.astype(np.float32), np.flatnonzero(shard["entry"]), []
        for part in np.array_split(np.arange(len(queries)), -(-len(queries) // 500)):
            own = unit(queries["embedding"].iloc[part])
            asked = own.astype(np.float32)
            hits = beam_search(lambda query, node: np.einsum("...d,...d->...", asked[query], x[node]), graph, entry, len(own), beam)[:, : 2 * nearest + 2]
            query, at = np.nonzero(hits >= 0)
            hit = hits[query, at]
            found.append(pd.DataFrame({"query_id": queries["vec_id"].to_numpy()[part][query], "ids": shard["ids"].to_numpy()[hit], "score": np.einsum("nd,nd->n", exact[hit], own[query])}))
        return pd.concat(found)

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, beam: int = BEAM) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` for every row of ``queries`` by cosine.

    Both have vec_id and embedding, of one length. A query's own id is never its
    neighbour. Returns query_id, rank from 1, vec_id and score, the larger score
    first and equal scores by vec_id. Vectors that are null, zero or not finite
    throughout take no part. Equal vectors are one node of the graph, which
    lists as many of their smallest ids as a result can show.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = [t.where(is_usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding") for t in (vectors, queries)]
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = usable[0].withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= nearest + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    shards = max(1, -(-nodes.count() // _SHARD))
    blocks = max(1, -(-usable[1].count() // _QUERY_BLOCK))
    dealt = nodes.withColumn("first", F.col("ids")[0]).withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)))
    index = dealt.groupBy("shard").applyInPandas(_index, "embedding array<float>, ids array<long>, first long, shard long, place long, edges array<long>, entry boolean").checkpoint()
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = usable[1].withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("shard", every(shards))
    found = index.withColumn("block", every(blocks)).groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(_search(nearest, beam), "query_id long, ids array<long>, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    each = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    return each.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
