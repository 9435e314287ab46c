"""Binary-classifier evaluation over scored rows, grouped by any key.

Exact ROC AUC and ROC curves need, for every distinct score of a group, the
number of negatives (and positives) scoring below it: a prefix sum in score
order. A window partitioned by the group alone would put one large group
(one model run can hold half of a score log) into a single task, so the
prefix sum is computed in two levels instead:

1. rows collapse to one row per (group, score) with positive and negative
   counts (map-side combined aggregation);
2. those rows are range-partitioned on (group, score), so a large group is
   spread over many partitions in score order, and the partitioning is pinned
   with a reliable checkpoint so every later step sees the same partition ids;
3. per (partition, group) totals (at most partitions + groups rows) give each
   partition's offset within its group through a small window;
4. a window over (partition, group) adds the within-partition prefix; each of
   those windows holds at most one range partition.

The approximate AUC replaces distinct scores by a fixed number of bins between
quantiles, which bounds every group to at most that many rows after one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incomelens.session import checkpoint_dir


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def _join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of a group, one row each in ``groups``, to its rows; NULL keys match."""
    names = {k: f"_key{i}" for i, k in enumerate(keys)}
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()], F.lit(True))
    return rows.join(groups.withColumnsRenamed(names), on).drop(*names.values())


def score_stats(scored: DataFrame, group_cols: Sequence[str], score_col: str = "score",
                label_col: str = "label") -> DataFrame:
    """One row per (group, score): pos and neg counts."""
    y = F.col(label_col).cast("double")
    return scored.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        F.sum(F.when(y == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(y == 1.0, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


def prefix_sums(stats: DataFrame, group_cols: Sequence[str], order_col: str,
                value_cols: Sequence[str]) -> DataFrame:
    """For rows unique in (group, order): add ``<v>_before`` (sum of ``v`` over the
    group's rows with a smaller order value) and ``<v>_total`` (the group's sum).

    Distributed two-level prefix sum; see the module docstring.
    """
    checkpoint_dir(stats.sparkSession)
    g = list(group_cols)
    # No fixed partition count: adaptive execution may merge adjacent small
    # ranges, which keeps every partition a contiguous range in order.
    ranged = (
        stats.repartitionByRange(*[F.col(c).asc_nulls_first() for c in g], F.col(order_col).asc())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    part_totals = ranged.groupBy("_part", *g).agg(*[F.sum(v).alias(f"_p_{v}") for v in value_cols])
    w_parts = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    w_group = Window.partitionBy(*g)
    offsets = part_totals.select(
        "_part", *g,
        *[F.coalesce(F.sum(f"_p_{v}").over(w_parts), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
        *[F.sum(f"_p_{v}").over(w_group).alias(f"{v}_total") for v in value_cols],
    )
    w_in = Window.partitionBy("_part", *g).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(w_in), F.lit(0)).alias(f"_i_{v}") for v in value_cols]
    )
    o = offsets.alias("o")
    joined = within.join(o, _null_safe_on(within, o, ["_part", *g]), "inner")
    return joined.select(
        *[within[c] for c in stats.columns],
        *[(within[f"_i_{v}"] + o[f"_o_{v}"]).alias(f"{v}_before") for v in value_cols],
        *[o[f"{v}_total"] for v in value_cols],
    )


def _auc_from(p: Column, n: Column, u: Column) -> Column:
    """Share of positive-negative pairs ranked right, ties half; one class gives 1.0 or 0.0."""
    return (
        F.when(n == 0, F.lit(1.0))
        .when(p == 0, F.lit(0.0))
        .otherwise(u / (p.cast("double") * n.cast("double")))
    )


def grouped_auc(scored: DataFrame, group_cols: Sequence[str], score_col: str = "score",
                label_col: str = "label") -> DataFrame:
    """Exact ROC AUC per group: group columns, n_rows, n_positive, auc.

    AUC = sum over distinct scores of pos * (negatives below + neg / 2) / (P * N),
    the Mann-Whitney statistic with ties counted half.
    """
    g = list(group_cols)
    stats = score_stats(scored, g, score_col, label_col)
    ranked = prefix_sums(stats, g, "score", ["neg"])
    pairs = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.col("neg").cast("double") / 2.0)
    agg = ranked.groupBy(*g).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(pairs).alias("U")
    )
    return agg.select(
        *g,
        (F.col("P") + F.col("N")).cast("bigint").alias("n_rows"),
        F.col("P").cast("bigint").alias("n_positive"),
        _auc_from(F.col("P"), F.col("N"), F.col("U")).alias("auc"),
    )


def auc_intervals(scored: DataFrame, group_cols: Sequence[str], score_col: str = "score",
                  label_col: str = "label", z: float = 1.959964) -> DataFrame:
    """ROC AUC per group with DeLong's standard error and interval.

    For each positive, a is the share of negatives below it, and for each
    negative, b the share of positives above it, ties counting half; both have
    the AUC as their mean. The error is sqrt(var(a) / P + var(b) / N), NULL with
    under two positives or negatives. Rows that share a score share a and b, so
    counts for each distinct score suffice. Output: group columns, n_positive,
    n_negative, auc, std_error, lower, upper (auc -+ ``z`` errors, not clipped).
    """
    g = list(group_cols)
    ranked = prefix_sums(score_stats(scored, g, score_col, label_col), g, "score", ["pos", "neg"])
    shares = ranked.select(
        *g, "pos", "neg",
        ((F.col("neg_before") + F.col("neg") / 2) / F.nullif(F.col("neg_total"), F.lit(0))).alias("a"),
        ((F.col("pos_total") - F.col("pos_before") - F.col("pos") / 2) / F.nullif(F.col("pos_total"), F.lit(0))).alias("b"))
    means = shares.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(F.col("pos") * F.col("a")).alias("U"))
    means = means.withColumn("auc", _auc_from(F.col("P"), F.col("N"), F.col("U") * F.col("N")))
    spread = _join_groups(shares, means, g).groupBy(*g, "P", "N", "auc").agg(
        F.sum(F.col("pos") * (F.col("a") - F.col("auc")) ** 2).alias("var_a"),
        F.sum(F.col("neg") * (F.col("b") - F.col("auc")) ** 2).alias("var_b"))
    p, n = F.col("P"), F.col("N")
    error = F.when((p > 1) & (n > 1), F.sqrt(F.try_divide("var_a", (p - 1) * p.cast("double")) + F.try_divide("var_b", (n - 1) * n.cast("double"))))
    return spread.select(
        *g, p.cast("bigint").alias("n_positive"), n.cast("bigint").alias("n_negative"), "auc", error.alias("std_error"),
        (F.col("auc") - z * error).alias("lower"), (F.col("auc") + z * error).alias("upper"))


def approx_grouped_auc(scored: DataFrame, group_cols: Sequence[str], score_col: str = "score",
                       label_col: str = "label", bins: int = 1024) -> DataFrame:
    """ROC AUC per group from score bins cut at the group's own quantiles.

    A KLL sketch finds ``bins`` - 1 cuts (``bins`` a power of two), wherever the
    scores lie. A score equal to a cut has a bin of its own, so only scores
    between two cuts, about one in ``bins``, count as tied; the error is at most
    about 1 / ``bins``. Each group has at most 2 * ``bins`` rows after one
    combining aggregation, whatever the data size.
    """
    g = list(group_cols)
    rows = scored.select(*g, F.col(score_col).cast("double").alias("_s"), (F.col(label_col).cast("double") == 1.0).cast("bigint").alias("_y"))
    ranks = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    cuts = rows.groupBy(*g).agg(F.kll_sketch_agg_double("_s", F.lit(4096)).alias("_k")).select(*g, F.kll_sketch_get_quantile_double("_k", ranks).alias("_cuts"))
    # A binary search: the number of cuts at or below the score.
    steps = F.array(*[F.lit(bins >> i) for i in range(1, bins.bit_length())])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("_cuts", at + step - 1) <= F.col("_s"), at + step).otherwise(at))
    per_bin = (
        _join_groups(rows, cuts, g).withColumn("_at", below)
        .withColumn("bin", F.col("_at") * 2 + F.coalesce((F.get("_cuts", F.col("_at") - 1) < F.col("_s")).cast("int"), F.lit(0)))
        .groupBy(*g, "bin").agg(F.sum("_y").alias("pos"), F.sum(1 - F.col("_y")).alias("neg")))
    w = Window.partitionBy(*g).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    with_before = per_bin.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    pairs = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.col("neg").cast("double") / 2.0)
    agg = with_before.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(pairs).alias("U"))
    return agg.select(
        *g,
        (F.col("P") + F.col("N")).cast("bigint").alias("n_rows"),
        _auc_from(F.col("P"), F.col("N"), F.col("U")).alias("auc_approx"),
    )


def roc_points(scored: DataFrame, group_cols: Sequence[str], score_col: str = "score",
               label_col: str = "label") -> DataFrame:
    """ROC curve per group: at each distinct score s, tpr and fpr of "score >= s"
    (NULL when the group has no positives or negatives) and n_at rows at s."""
    g = list(group_cols)
    stats = score_stats(scored, g, score_col, label_col)
    ranked = prefix_sums(stats, g, "score", ["pos", "neg"])
    pos_ge = F.col("pos_total") - F.col("pos_before")
    neg_ge = F.col("neg_total") - F.col("neg_before")
    return ranked.select(
        *g,
        F.col("score").alias("threshold"),
        F.try_divide(pos_ge.cast("double"), F.col("pos_total").cast("double")).alias("tpr"),
        F.try_divide(neg_ge.cast("double"), F.col("neg_total").cast("double")).alias("fpr"),
        (F.col("pos") + F.col("neg")).cast("bigint").alias("n_at"),
    )


def confusion_counts(scored: DataFrame, group_cols: Sequence[str], prob_col: str = "score",
                     label_col: str = "label", threshold: float = 0.5) -> DataFrame:
    """tp, fp, tn, fn per group, predicting positive when prob > threshold."""
    pred = F.col(prob_col) > F.lit(threshold)
    y = F.col(label_col).cast("double") == 1.0

    def n(c: Column) -> Column:
        return F.count(F.when(c, F.lit(1)))
    return scored.groupBy(*group_cols).agg(
        n(pred & y).alias("tp"), n(pred & ~y).alias("fp"), n(~pred & ~y).alias("tn"), n(~pred & y).alias("fn")
    )


def with_precision_recall(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "precision", F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    ).withColumn("recall", F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")))


def calibration_bins(scored: DataFrame, group_cols: Sequence[str], prob_col: str = "score",
                     label_col: str = "label", n_bins: int = 10) -> DataFrame:
    """Mean predicted probability and observed positive rate per equal-width bin."""
    b = F.least(F.floor(F.col(prob_col) * n_bins), F.lit(n_bins - 1)).cast(T.IntegerType())
    return scored.groupBy(*group_cols, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(prob_col).alias("mean_score"),
        F.avg(F.col(label_col).cast("double")).alias("positive_rate"),
    )


def mean_log_loss(scored: DataFrame, group_cols: Sequence[str], prob_col: str = "score",
                  label_col: str = "label", eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col(prob_col), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label_col).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(loss).alias("log_loss"))
