"""Connected components of a table of links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incomelens.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (a, b): rows (id, component).

    Alternates two steps until nothing changes: every id passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    steps grows with the logarithm of the number of ids. The smallest
    neighbours are checkpointed before the join, so that both of its sides are
    plain shuffles and adaptive execution can split an id with very many links.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).checkpoint()
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.groupBy("b").agg(F.min("b").alias("component")))
