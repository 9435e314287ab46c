"""Near-duplicate embeddings by sorted projection passes.

In every pass a vector gets a row of random hash bits, the signs of random
projections. Sorting by them brings vectors of small angle close together, and
each vector is compared with its next neighbours in that order. Pairs that are
close enough are united across passes. Links are then counted exactly, block by
block, among the members of each component, so a dense group loses none of its
links to the width of the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.llm.components import connected_components
from incomelens.llm.vectors import is_usable, unit
from incomelens.session import checkpoint_dir
from incomelens.sources.tables import read_table

COSINE = 0.98
PASSES = 16
WINDOW = 48
_BITS = 60
_BLOCK = 1024


def _hash(passes: int):
    """One row per vector and pass, with the hash bits as one sortable integer."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["embedding"].str.len()):
                x = unit(same["embedding"])
                for p in range(passes):
                    planes = np.random.default_rng([p, size]).standard_normal((size, _BITS))
                    yield same.assign(turn=p, size=size, place=(x @ planes > 0) @ (1 << np.arange(_BITS)))

    return run


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index connected to each of ``n`` items by the links (a, b)."""
    root = np.arange(n)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def _neighbours(cosine: float, window: int):
    """Compare sorted vectors with their next neighbours; link each to the first that it is connected to."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            for _, same in rest.groupby(["turn", "label", "size"], sort=False):
                x, ids = unit(same["embedding"]), same["rep"].to_numpy()
                a, b = [], []
                for step in range(1, min(window, len(x) - 1) + 1):
                    close = np.flatnonzero(np.einsum("ij,ij->i", x[:-step], x[step:]) >= cosine)
                    a.append(close)
                    b.append(close + step)
                if sum(map(len, a)):
                    root = roots(len(x), np.concatenate(a), np.concatenate(b))
                    linked = np.flatnonzero(root != np.arange(len(x)))
                    yield pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})
            rest = rest.tail(window)

    return run


def _count(cosine: float):
    """Links of the vectors of two blocks of a component, each copy counting once."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        i, j = group["i"].iloc[0], group["j"].iloc[0]
        one, two = group[group["block"] == i], group[group["block"] == j]
        if not len(one) or not len(two):
            return pd.DataFrame({"rep": [], "n": []})
        close = unit(one["embedding"]) @ unit(two["embedding"]).T >= cosine
        found = [pd.DataFrame({"rep": one["rep"], "n": close @ two["copies"].to_numpy()})]
        if i == j:
            found[0]["n"] -= np.where(np.diag(close), one["copies"], 0)
        else:
            found.append(pd.DataFrame({"rep": two["rep"], "n": one["copies"].to_numpy() @ close}))
        return pd.concat(found)

    return run


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Takes vec_id, label and embedding and returns, for every row, vec_id,
    n_links (how many other vectors are that close), component_id (the smallest
    vec_id reachable by links) and kept (vec_id = component_id). Equal vectors
    are links too. Rows without a label, and vectors that are null, zero or
    not finite throughout, link with nothing.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    usable = vectors.where(is_usable("embedding") & F.col("label").isNotNull())
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).checkpoint()
    turns = distinct.select("label", "embedding", "rep").mapInPandas(_hash(passes), "label string, embedding array<float>, rep long, turn int, size int, place long")
    order = ["turn", "label", "size", "place", "rep"]
    links = turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_neighbours(cosine, window), "a long, b long")
    components = connected_components(links)
    members = distinct.join(components, F.col("rep") == F.col("id")).select("component", "rep", "embedding", "copies").checkpoint()
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks")).checkpoint()
    pairs = (
        members.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    )
    counted = pairs.groupBy("component", "i", "j").applyInPandas(_count(cosine), "rep long, n long").groupBy("rep").agg(F.sum("n").alias("n"))
    named = (
        distinct.join(counted, "rep", "left").join(components.withColumnRenamed("id", "rep"), "rep", "left")
        .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")).checkpoint()
    )
    found = usable.join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and choice of the kept one for all embeddings."""
    return near_vector_groups(read_table(spark, tables_dir, "embeddings"))
