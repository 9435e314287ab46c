"""Profiling operators: counts, summary statistics, contingency tables, top-k.

Every report is a DataFrame. Multi-column reports unpivot to long form
(``column, value``) first, so one aggregation with map-side partial
combining covers all columns; nothing is collected except where noted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incomelens.operators.evaluation import prefix_sums

_STATS = ("n", "mean", "stddev", "min", "max")


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n``: the number of rows (repeated rows each time)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def preview(df: DataFrame, n: int = 50, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows; ordered first when a key is given, for a repeatable result."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by name, in the order given."""
    return df.select(*columns)


def _stat_aggs(cols: Sequence[str]) -> list:
    aggs = []
    for c in cols:
        v = F.col(c).cast(T.DoubleType())
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    return aggs


def describe_long(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group, column): n, mean, sample stddev, min, max as doubles; NULLs ignored.

    One aggregation pass computes every statistic of every column; the result
    is then unpivoted (a narrow stack) to one row per column.
    """
    wide = df.groupBy(*group_cols).agg(*_stat_aggs(cols)) if group_cols else df.agg(*_stat_aggs(cols))
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__n").alias("n"),
            *[F.col(f"{c}__{s}").alias(s) for s in _STATS[1:]],
        )
        for c in cols
    ]
    return wide.select(*group_cols, F.inline(F.array(*structs)))


def describe_wide(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``DataFrame.describe`` with typed cells: rows count, mean, stddev, min, max.

    Columns are doubles (count included). With no rows count is 0 and the
    other cells are NULL; stddev is the sample form, NULL for a single row.
    """
    wide = df.agg(*_stat_aggs(cols))
    labels = {"n": "count", "mean": "mean", "stddev": "stddev", "min": "min", "max": "max"}
    structs = [
        F.struct(
            F.lit(labels[s]).alias("summary"),
            *[F.col(f"{c}__{s}").cast(T.DoubleType()).alias(c) for c in cols],
        )
        for s in _STATS
    ]
    return wide.select(F.inline(F.array(*structs)))


def to_long(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = (), cast: str = "string") -> DataFrame:
    """Unpivot ``cols`` into (``column``, ``value``) rows, keeping ``id_cols``."""
    return df.select(*id_cols, *[F.col(c).cast(cast).alias(c) for c in cols]).unpivot(
        list(id_cols), list(cols), "column", "value"
    )


def value_counts(
    df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = (), drop_null: bool = True
) -> DataFrame:
    """Rows per (id columns, column, stored value): long form, one shuffle."""
    long = to_long(df, cols, id_cols)
    if drop_null:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy(*id_cols, "column", "value").agg(F.count(F.lit(1)).alias("n"))


def frequency_rank(counts: DataFrame, group_cols: Sequence[str], value_col: str = "value",
                   count_col: str = "n", rank_col: str = "idx", start: int = 0) -> DataFrame:
    """Rank values within each group by count descending, then value ascending.

    This is the order of a frequency-sorted vocabulary. Ranks come from prefix sums
    over ranges, so a column with very many values is not one task.
    """
    order = F.struct((-F.col(count_col)).alias("less"), F.col(value_col).alias("value"))
    ranked = prefix_sums(counts.select("*", order.alias("_order"), F.lit(1).alias("_one")), group_cols, "_order", ["_one"])
    return ranked.select(*counts.columns, (F.col("_one_before") + start).cast(T.IntegerType()).alias(rank_col))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    k: int,
    rank_col: str = "rank",
    spread_col: str | None = None,
    spread: int = 64,
) -> DataFrame:
    """The ``k`` first rows of every group under ``order_cols``, numbered from 1.

    Two stages keep one large group from landing in a single task: rows are
    first cut to their top ``k`` within (group, hash bucket of ``spread_col``),
    then the survivors (at most ``k * spread`` per group) are ranked per group.
    """
    if spread_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spread))
        w1 = Window.partitionBy(*group_cols, bucket).orderBy(*order_cols)
        df = df.withColumn("_pre", F.row_number().over(w1)).where(F.col("_pre") <= k).drop("_pre")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def _as_text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def crosstab_long(df: DataFrame, row_col: str, col_col: str, count_col: str = "n") -> DataFrame:
    """Contingency table of two columns in long form, zero cells included.

    Values compare as stored; NULL becomes the text "null" (as ``crosstab``
    does). Counts come from one grouped aggregation. Every value of one column
    is then paired with every value of the other, which are the cells of the
    table and so no more than the result. Output: row value, column value, count.
    """
    cells = df.select(_as_text(row_col).alias(row_col), _as_text(col_col).alias(col_col))
    counts = cells.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias(count_col))
    pairs = counts.select(row_col).distinct().crossJoin(counts.select(col_col).distinct())
    return pairs.join(counts, [row_col, col_col], "left").select(
        row_col, col_col, F.coalesce(count_col, F.lit(0)).cast("bigint").alias(count_col))
