"""Keyed de-duplication and latest-version selection.

``latest_per_key`` keeps, per key, the row that is greatest under an order
(e.g. arrival time, then message id). It is one ``max_by`` aggregation, which
combines map-side, so a hot key ships one candidate per task, and the merge
is associative, commutative and idempotent: merging batches in any order or
grouping, or merging the same rows twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order_cols`` (compared in order)."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order_cols])).alias("_best")
    )
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                 order_cols: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``current``: the latest version of every key of either."""
    both = batch if current is None else current.unionByName(batch)
    return latest_per_key(both, keys, order_cols)
