"""Jobs over the log of scores that earlier model runs produced.

The log is large (every scoring of every record by every run), one run holds
almost half of it, and many scores tie. Each job first reduces the log to
usable rows (one row per score_id, a score, a 0/1 label, a normalised
split), then aggregates per model run and split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.functions import salary_label, score_split
from incomelens.operators import calibration, evaluation
from incomelens.plans.sql_fragments import LABEL_EXPR
from incomelens.sources.tables import CENSUS_TEST, CENSUS_TRAIN, SCORED_RECORDS, read_table


def usable_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score-log rows once per score_id, with a score and a 0/1 label; split normalised."""
    log = read_table(spark, tables_dir, SCORED_RECORDS)
    return (
        log.where(F.col("score").isNotNull())
        .withColumn("label", salary_label("salary"))
        .where(F.col("label").isNotNull())
        .dropDuplicates(["score_id"])
        .withColumn("split", score_split("split"))
    )


USABLE_SCORES_SQL = f"""
SELECT DISTINCT ON (score_id) score_id, model_name, record_id, lower(trim(split, ' ')) AS split, score,
       {LABEL_EXPR} AS label
FROM scored_records WHERE score IS NOT NULL AND ({LABEL_EXPR}) IS NOT NULL
"""


def auc_by_model_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of every logged model run on each split."""
    return evaluation.grouped_auc(usable_scores(spark, tables_dir), ["model_name", "split"])


def _auc_sql(group: str, source: str) -> str:
    return f"""
WITH s AS ({source}),
stats AS (
  SELECT {group}, score, sum(label)::BIGINT AS pos, sum(1 - label)::BIGINT AS neg FROM s GROUP BY ALL
),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {group} ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
  FROM stats
),
agg AS (
  SELECT {group}, sum(pos) AS p, sum(neg) AS n, sum(pos * (neg_before + neg / 2.0)) AS u FROM ranked GROUP BY ALL
)
SELECT {group}, (p + n)::BIGINT AS n_rows, p::BIGINT AS n_positive,
       CASE WHEN n = 0 THEN 1.0 WHEN p = 0 THEN 0.0 ELSE u / (p * n) END AS auc
FROM agg
"""


AUC_BY_MODEL_SPLIT_SQL = _auc_sql("model_name, split", USABLE_SCORES_SQL)


def approx_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC per model run and split from bins between score quantiles, within 0.005."""
    return evaluation.approx_grouped_auc(usable_scores(spark, tables_dir), ["model_name", "split"])


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout ROC curve of every model run at each distinct score threshold."""
    test = usable_scores(spark, tables_dir).where(F.col("split") == "test")
    return evaluation.roc_points(test, ["model_name"])


ROC_CURVE_POINTS_SQL = f"""
WITH s AS ({USABLE_SCORES_SQL}),
stats AS (
  SELECT model_name, score, sum(label)::BIGINT AS pos, sum(1 - label)::BIGINT AS neg
  FROM s WHERE split = 'test' GROUP BY ALL
),
cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS pos_ge,
            sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS neg_ge,
            sum(pos) OVER (PARTITION BY model_name) AS p, sum(neg) OVER (PARTITION BY model_name) AS n
  FROM stats
)
SELECT model_name, score AS threshold,
       CASE WHEN p > 0 THEN pos_ge / p END AS tpr, CASE WHEN n > 0 THEN neg_ge / n END AS fpr,
       (pos + neg)::BIGINT AS n_at
FROM cum
"""


def confusion_matrix_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, fp, tn, fn, precision and recall per model run and split at 0.5."""
    counts = evaluation.confusion_counts(usable_scores(spark, tables_dir), ["model_name", "split"])
    return evaluation.with_precision_recall(counts)


CONFUSION_MATRIX_BY_MODEL_SQL = f"""
WITH s AS ({USABLE_SCORES_SQL}),
c AS (
  SELECT model_name, split,
         count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
         count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn,
         count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn
  FROM s GROUP BY ALL
)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
          CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout calibration per model run in ten equal-width probability bins."""
    test = usable_scores(spark, tables_dir).where(F.col("split") == "test")
    return evaluation.calibration_bins(test, ["model_name"])


CALIBRATION_BY_DECILE_SQL = f"""
WITH s AS ({USABLE_SCORES_SQL})
SELECT model_name, least(floor(score * 10), 9)::INT AS bin, count(*) AS n_rows,
       avg(score) AS mean_score, avg(label) AS positive_rate
FROM s WHERE split = 'test' GROUP BY ALL
"""


def log_loss_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log loss per model run and split, probabilities clipped to [1e-15, 1 - 1e-15]."""
    return evaluation.mean_log_loss(usable_scores(spark, tables_dir), ["model_name", "split"])


LOG_LOSS_BY_MODEL_SQL = f"""
WITH s AS ({USABLE_SCORES_SQL}),
p AS (SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS q FROM s)
SELECT model_name, split, count(*) AS n_rows, avg(-(label * ln(q) + (1 - label) * ln(1 - q))) AS log_loss
FROM p GROUP BY ALL
"""


def census_records(spark: SparkSession, tables_dir: str, cols: tuple[str, ...]) -> DataFrame:
    """One row per record_id of the training and holdout tables (copies collapse)."""
    both = read_table(spark, tables_dir, CENSUS_TRAIN).select("record_id", *cols).unionByName(
        read_table(spark, tables_dir, CENSUS_TEST).select("record_id", *cols)
    )
    return both.dropDuplicates(["record_id"])


def _holdout_scores_with(spark: SparkSession, tables_dir: str, col: str) -> DataFrame:
    test = usable_scores(spark, tables_dir).where(F.col("split") == "test")
    return test.join(census_records(spark, tables_dir, (col,)), on="record_id", how="inner")


def auc_by_sex_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout AUC per model run within each sex group (sex from the census record)."""
    auc = evaluation.grouped_auc(_holdout_scores_with(spark, tables_dir, "sex"), ["model_name", "sex"])
    return auc.select("model_name", "sex", "n_rows", "auc")


_RECORDS_SQL = """
SELECT DISTINCT ON (record_id) record_id, sex, area_code FROM (
  SELECT record_id, sex, area_code FROM census_train UNION ALL SELECT record_id, sex, area_code FROM census_test
)
"""

AUC_BY_SEX_FROM_LOGS_SQL = (
    "SELECT model_name, sex, n_rows, auc FROM ("
    + _auc_sql(
        "model_name, sex",
        f"SELECT s.*, r.sex FROM ({USABLE_SCORES_SQL}) s JOIN ({_RECORDS_SQL}) r USING (record_id) "
        "WHERE s.split = 'test'",
    )
    + ")"
)


def auc_by_area_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout AUC per model run and survey area; the hot area is spread by score range."""
    return evaluation.grouped_auc(_holdout_scores_with(spark, tables_dir, "area_code"), ["model_name", "area_code"])


AUC_BY_AREA_FROM_LOGS_SQL = _auc_sql(
    "model_name, area_code",
    f"SELECT s.*, r.area_code FROM ({USABLE_SCORES_SQL}) s JOIN ({_RECORDS_SQL}) r USING (record_id) "
    "WHERE s.split = 'test'",
)


def latest_score_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (model run, record) the most recently logged score, ties to the larger score_id.

    ``max_by`` over (scored_at, score_id) is a combining aggregate, so the
    shuffle carries one candidate per key per task.
    """
    log = read_table(spark, tables_dir, SCORED_RECORDS)
    order = F.struct("scored_at", "score_id")
    best = log.groupBy("model_name", "record_id").agg(
        F.max_by(F.struct("score_id", "score", "scored_at"), order).alias("b")
    )
    return best.select("model_name", "record_id", "b.score_id", "b.score", "b.scored_at")


LATEST_SCORE_PER_RECORD_SQL = """
SELECT model_name, record_id, score_id, score, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, record_id ORDER BY scored_at DESC, score_id DESC) AS r
  FROM scored_records
) WHERE r = 1
"""


def score_log_auc_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of every model run and split with its 95% confidence interval, to tell runs apart from chance."""
    return evaluation.auc_intervals(usable_scores(spark, tables_dir), ["model_name", "split"])


SCORE_LOG_AUC_CI_SQL = f"""
WITH s AS ({USABLE_SCORES_SQL}),
pos AS (
  SELECT p.model_name, p.split, p.score_id,
         avg(CASE WHEN n.score < p.score THEN 1.0 WHEN n.score = p.score THEN 0.5 ELSE 0.0 END) AS share
  FROM s p JOIN s n ON p.model_name = n.model_name AND p.split = n.split AND p.label = 1 AND n.label = 0 GROUP BY ALL
),
neg AS (
  SELECT n.model_name, n.split, n.score_id,
         avg(CASE WHEN n.score < p.score THEN 1.0 WHEN n.score = p.score THEN 0.5 ELSE 0.0 END) AS share
  FROM s n JOIN s p ON p.model_name = n.model_name AND p.split = n.split AND p.label = 1 AND n.label = 0 GROUP BY ALL
),
a AS (SELECT model_name, split, avg(share) AS auc, var_samp(share) / count(*) AS v, count(*) AS k FROM pos GROUP BY ALL),
b AS (SELECT model_name, split, var_samp(share) / count(*) AS v, count(*) AS k FROM neg GROUP BY ALL),
size AS (SELECT model_name, split, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative FROM s GROUP BY ALL),
found AS (
  SELECT size.*, CASE WHEN n_negative = 0 THEN 1.0 WHEN n_positive = 0 THEN 0.0 ELSE a.auc END AS auc,
         CASE WHEN n_positive > 1 AND n_negative > 1 THEN sqrt(a.v + b.v) END AS std_error
  FROM size LEFT JOIN a USING (model_name, split) LEFT JOIN b USING (model_name, split)
)
SELECT *, auc - 1.959964 * std_error AS lower, auc + 1.959964 * std_error AS upper FROM found
"""


def recalibrate_logged_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct every holdout score by how often such scores came true on the run's training rows.

    Output: score_id, model_name, score, calibrated; runs without labelled
    training scores are left out. Holdout labels play no part.
    """
    train = usable_scores(spark, tables_dir).where("split = 'train'")
    pools = calibration.isotonic_pools(train, ["model_name"])
    log = read_table(spark, tables_dir, SCORED_RECORDS).where(F.col("score").isNotNull() & (score_split("split") == "test"))
    test = log.select("score_id", "model_name", "score").dropDuplicates(["score_id"])
    found = calibration.calibrated_scores(test, pools, ["model_name"])
    return test.join(found, ["model_name", "score"]).select("score_id", "model_name", "score", "calibrated")


def choose_score_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision threshold with the best F1 on each run's training scores, and its F1 on holdout scores beside that of 0.5."""
    scores = usable_scores(spark, tables_dir)
    stats = evaluation.score_stats(scores.where("split = 'train'"), ["model_name"])
    ranked = evaluation.prefix_sums(stats, ["model_name"], "score", ["pos", "neg"]).where("pos_total > 0")
    f1 = 2 * (F.col("pos_total") - F.col("pos_before")) / (2 * F.col("pos_total") - F.col("pos_before") + F.col("neg_total") - F.col("neg_before"))
    best = ranked.groupBy("model_name").agg(F.max(F.struct(f1.alias("train_f1"), F.col("score").alias("threshold"))).alias("b")).select("model_name", "b.threshold", "b.train_f1")
    test = scores.where("split = 'test'").join(best, "model_name")

    def test_f1(predicted: Column) -> Column:
        hits = F.count_if(predicted & (F.col("label") == 1))
        return F.try_divide(2 * hits, F.count_if(predicted) + F.count_if(F.col("label") == 1))

    tested = test.groupBy("model_name").agg(
        F.count("*").alias("n_test"), test_f1(F.col("score") >= F.col("threshold")).alias("test_f1"), test_f1(F.col("score") > 0.5).alias("test_f1_default"))
    return best.join(tested, "model_name", "left").select("model_name", "threshold", "train_f1", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"), "test_f1", "test_f1_default")


CHOOSE_SCORE_THRESHOLD_SQL = f"""
WITH s AS ({USABLE_SCORES_SQL}),
cuts AS (
  SELECT model_name, score AS threshold, 2 * sum(sum(label)) OVER up / (sum(count(*)) OVER up + sum(sum(label)) OVER (PARTITION BY model_name)) AS train_f1,
         sum(sum(label)) OVER (PARTITION BY model_name) AS p
  FROM s WHERE split = 'train' GROUP BY model_name, score
  WINDOW up AS (PARTITION BY model_name ORDER BY score DESC)
),
best AS (SELECT DISTINCT ON (model_name) model_name, threshold, train_f1 FROM cuts WHERE p > 0 ORDER BY model_name, train_f1 DESC, threshold DESC),
t AS (SELECT s.*, threshold FROM s JOIN best USING (model_name) WHERE split = 'test'),
tested AS (
  SELECT model_name, count(*) AS n_test,
         2 * count(*) FILTER (score >= threshold AND label = 1) / nullif(count(*) FILTER (score >= threshold) + sum(label), 0) AS test_f1,
         2 * count(*) FILTER (score > 0.5 AND label = 1) / nullif(count(*) FILTER (score > 0.5) + sum(label), 0) AS test_f1_default
  FROM t GROUP BY ALL
)
SELECT model_name, threshold, train_f1, coalesce(n_test, 0) AS n_test, test_f1, test_f1_default FROM best LEFT JOIN tested USING (model_name)
"""
