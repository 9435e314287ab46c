"""Centroid clustering with a threshold search for the nearest centroid.

In every dimension the centroids are sorted. From a vector's own value a search
walks outward through these lists, one centroid a step and dimension, and measures
the whole distance of each centroid that it meets for the first time. A centroid
not met yet is at least as far, in every dimension, as the last one met there. So
the search ends as soon as the squares of these frontier distances add up to more
than the best distance found; at an equal sum it goes on, since a centroid with a
smaller number could still tie.

Components are whole numbers, so sums are exact and the result does not depend on
how Spark deals out the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.sources.tables import read_table

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
_LIMIT = 1 << 27
_BLOCK = 4096


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each row of ``x``; of equally near ones the first."""
    count, width = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, 0).T
    order = order.T
    above = np.stack([np.searchsorted(lists[d], x[:, d]) for d in range(width)], 1)
    below = above - 1
    best = np.full(len(x), np.iinfo(np.int64).max)
    found = np.full(len(x), count)
    seen = np.zeros((len(x), count), bool)
    rows, dims = np.arange(len(x)), np.arange(width)
    for _ in range(count):
        at, low, high = x[rows], below[rows], above[rows]
        down = np.where(low >= 0, at - lists[dims, np.maximum(low, 0)], np.iinfo(np.int64).max)
        up = np.where(high < count, lists[dims, np.minimum(high, count - 1)] - at, np.iinfo(np.int64).max)
        lower = down <= up
        met = order[dims, np.where(lower, low, high)]
        below[rows] -= lower
        above[rows] += ~lower
        fresh = np.zeros((len(rows), count), bool)
        np.put_along_axis(fresh, met, True, 1)
        fresh &= ~seen[rows]
        seen[rows] |= fresh
        for c in np.flatnonzero(fresh.any(0)):
            of = rows[fresh[:, c]]
            distance = ((x[of] - centroids[c]) ** 2).sum(1)
            nearer = (distance < best[of]) | (distance == best[of]) & (c < found[of])
            best[of[nearer]], found[of[nearer]] = distance[nearer], c
        rows = rows[(np.minimum(down, up) ** 2).sum(1) <= best[rows]]
        if not len(rows):
            break
    return found, best


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Vectors of the given length without null or non-finite components, as whole numbers: (vec_id, x).

    A component is ``scale`` times the given one, rounded down. It is held within
    2^27 on either side, so that squared distances fit in a long. Vectors without
    an id are left out.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") == dimensions) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform("embedding", lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(float(_LIMIT))), F.lit(float(-_LIMIT)))))
    return vectors.where(usable).select(F.col("vec_id").cast("long"), whole.alias("x"))


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The nearest centroid of every row of ``points`` (vec_id, x): (vec_id, cluster, distance)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, _BLOCK) for at in range(0, batch.num_rows, _BLOCK)):
                cluster, distance = nearest_centroids(part.column(1).flatten().to_numpy().reshape(part.num_rows, -1), centroids)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(run, "vec_id long, cluster int, distance long")


def _totals(points: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Vectors, summed distance and componentwise sum of every cluster; each batch sends one row a cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                x = batch.column(1).slice(at, _BLOCK).flatten().to_numpy().reshape(-1, centroids.shape[1])
                cluster, distance = nearest_centroids(x, centroids)
                held = np.unique(cluster)
                rows = [[int(c), np.append([np.sum(cluster == c)], x[cluster == c].sum(0)), sum(distance[cluster == c].tolist())] for c in held]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows], pa.decimal128(38))], ["cluster", "sums", "distance"])

    parts = points.mapInArrow(run, "cluster int, sums array<long>, distance decimal(38,0)")
    sums = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1] + 1)]
    rows = parts.groupBy("cluster").agg(F.sum("distance").alias("distance"), F.array(*sums).alias("sums")).collect()
    return {r.cluster: (int(r.sums[0]), int(r.distance), [int(x) for x in r.sums[1:]]) for r in rows}


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE) -> tuple[DataFrame, DataFrame]:
    """Cluster the usable ``vectors`` (vec_id, embedding), see :func:`whole_vectors`.

    Returns the vectors (vec_id, cluster, distance) and the clusters (cluster,
    cluster_inertia, inertia, centroid). The first centroids are the vectors with
    the smallest hash of their id, fewer if there are not as many; of rows that
    share an id the smaller vector comes first. A centroid without vectors stays.
    Only the centroids and their sums are ever held outside the tasks.
    """
    points = whole_vectors(vectors, dimensions, scale)
    first = points.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256), "x").limit(clusters).collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(len(first), dimensions)
    for _ in range(rounds):
        centroids = centroids.copy()
        for c, (count, _, sums) in _totals(points, centroids).items():
            centroids[c] = [x // count for x in sums]
    totals = _totals(points, centroids)
    inertia = sum(x[1] for x in totals.values())
    rows = [(c, totals[c][1] if c in totals else 0, inertia, centroids[c].tolist()) for c in range(len(centroids))]
    return assign(points, centroids), vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable embedding, with the cluster's and the whole inertia and a digest of its centroid."""
    assigned, clusters = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    known = clusters.select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
