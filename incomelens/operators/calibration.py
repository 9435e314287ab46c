"""Calibration of scores by isotonic regression, for groups of any size.

The regression pools neighbouring scores while the higher one comes true less
often than the lower one. Pooling can be done in any order, so each range of
scores is first solved on its own. Ranges whose borders still fall are then
solved in pairs, with their neighbour on one side and on the other in turn, until
no border falls. What is left of a range are its pools, seldom many.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incomelens.operators.evaluation import score_stats
from incomelens.session import checkpoint_dir


def pool_falling(low: list[float], high: list[float], n: list[int], pos: list[int]) -> list[tuple[float, float, int, int]]:
    """Pools (low, high, n, pos) in order of score, whose rates pos / n rise from one to the next."""
    pools: list[tuple[float, float, int, int]] = []
    for pool in zip(low, high, n, pos):
        while pools and pools[-1][3] * pool[2] >= pool[3] * pools[-1][2]:
            before = pools.pop()
            pool = (before[0], pool[1], before[2] + pool[2], before[3] + pool[3])
        pools.append(pool)
    return pools


def isotonic_pools(scored: DataFrame, group_cols: Sequence[str], score_col: str = "score", label_col: str = "label", ranges: int | None = None) -> DataFrame:
    """Isotonic regression of a 0/1 label on the score within each group: group columns, low, high, rate.

    Rows with scores from ``low`` to ``high`` have the fitted ``rate``. ``ranges``
    sets how many score ranges are solved apart; by default Spark decides.
    """
    checkpoint_dir(scored.sparkSession)
    g = list(group_cols)
    stats = score_stats(scored, g, score_col, label_col).select(*g, F.col("score").alias("low"), F.col("score").alias("high"), (F.col("pos") + F.col("neg")).alias("n"), "pos")
    order = [*g, "low"]
    dealt = (stats.repartitionByRange(ranges, *order) if ranges else stats.repartitionByRange(*order)).withColumn("range", F.spark_partition_id().cast("long")).checkpoint()
    schema = ", ".join(f"`{c}` {t}" for c, t in dealt.dtypes)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("low")
        pools = pd.DataFrame(pool_falling(*(rows[c].tolist() for c in ("low", "high", "n", "pos"))), columns=["low", "high", "n", "pos"])
        own = rows[[*g, "range", "low"]].merge(pools, on="low")
        return own[rows.columns]

    pools, side = dealt.groupBy(*g, "range").applyInPandas(solve, schema).checkpoint(), 0
    rate = F.col("pos") / F.col("n")
    while True:
        # One row for each range of a group, numbered anew since a range can lose all its pools.
        ends = pools.groupBy(*g, "range").agg(F.min_by(rate, "low").alias("first"), F.max_by(rate, "low").alias("last"))
        by_range = Window.partitionBy(*g).orderBy("range")
        ends = ends.select(*g, "range", (F.row_number().over(by_range) - 1).alias("at"), (F.lead("first").over(by_range) <= F.col("last")).alias("falls")).checkpoint()
        if ends.where("falls").isEmpty():
            return pools.select(*g, "low", "high", rate.alias("rate"))
        paired = pools.join(ends.select(*g, "range", F.floor((F.col("at") + side) / 2).alias("pair")), [*g, "range"])
        pools, side = paired.groupBy(*g, "pair").applyInPandas(lambda rows: solve(rows.drop(columns="pair")), schema).checkpoint(), 1 - side


def calibrated_scores(scores: DataFrame, pools: DataFrame, group_cols: Sequence[str], score_col: str = "score") -> DataFrame:
    """The fitted rate of every distinct score of ``scores``: group columns, score, calibrated.

    Between two pools the rate runs in a straight line; below the first and above
    the last it keeps theirs. Groups without pools are left out. Scores and pools
    are put in order together, range by range, and a range looks beyond its
    borders only through one row for each range.
    """
    checkpoint_dir(scores.sparkSession)
    g = list(group_cols)
    wanted = scores.select(*g, F.col(score_col).alias("score")).where("score IS NOT NULL").distinct()
    edge = F.struct("low", "high", "rate")
    mixed = wanted.withColumn("pool", F.lit(None).cast("struct<low: double, high: double, rate: double>")).unionByName(pools.select(*g, F.col("low").alias("score"), edge.alias("pool")))
    ranged = mixed.repartitionByRange(*g, "score").withColumn("range", F.spark_partition_id()).checkpoint()
    ends = ranged.where("pool IS NOT NULL").groupBy(*g, "range").agg(F.max("pool").alias("last"), F.min("pool").alias("first"))
    ends = ranged.select(*g, "range").distinct().join(ends, [*g, "range"], "left")
    outer = Window.partitionBy(*g).orderBy("range")
    ends = ends.select(
        *g, "range", F.last("last", True).over(outer.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first", True).over(outer.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    inner = Window.partitionBy(*g, "range").orderBy("score")
    near = ranged.select(
        *g, "range", "score", "pool", F.last("pool", True).over(inner.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("below"),
        F.first("pool", True).over(inner.rangeBetween(Window.currentRow, Window.unboundedFollowing)).alias("above"))
    found = near.where("pool IS NULL").join(ends, [*g, "range"]).select(*g, "score", F.coalesce("below", "earlier").alias("a"), F.coalesce("above", "later").alias("b"))
    between = F.col("a.rate") + (F.col("score") - F.col("a.high")) / (F.col("b.low") - F.col("a.high")) * (F.col("b.rate") - F.col("a.rate"))
    rate = F.when(F.col("a").isNull(), F.col("b.rate")).when(F.col("b").isNull() | (F.col("score") <= F.col("a.high")), F.col("a.rate")).otherwise(between)
    return found.select(*g, "score", rate.alias("calibrated")).where("calibrated IS NOT NULL")
