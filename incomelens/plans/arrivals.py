"""Batch jobs over arriving respondent messages.

Messages are redelivered (same arrival_id, identical rows) and corrected
(new arrival_id, same record_id, later arrived_at). The current version of a
record is its latest message by (arrived_at, arrival_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incomelens.functions import FEATURE_CATEGORY_COLUMNS
from incomelens.operators import cleaning, dedup, models, profiling
from incomelens.plans import census_model
from incomelens.plans.census_profile import clean_train
from incomelens.plans.sql_fragments import CLEAN_WHERE
from incomelens.session import scratch_path
from incomelens.sources import snapshots
from incomelens.sources.tables import CENSUS_ARRIVALS, read_table

LATEST_ORDER = ("arrived_at", "arrival_id")


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CENSUS_ARRIVALS)


def distinct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per arrival_id (redelivered copies are identical)."""
    return arrivals(spark, tables_dir).dropDuplicates(["arrival_id"])


def current_versions(df: DataFrame) -> DataFrame:
    """The latest message of every record_id."""
    return dedup.latest_per_key(df, ["record_id"], LATEST_ORDER)


def current_arrivals(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the arriving messages into the table of current record versions.

    The messages are merged into what ``table_dir`` already holds, the latest
    version of a record by arrived_at, then arrival_id, winning. The result is a
    new version of the table beside the old one and counts once it is complete,
    so a run that fails changes nothing. Order and batching of the messages do
    not matter, and merging them again changes nothing.
    """
    table_dir = table_dir or scratch_path(spark, "current-arrivals")
    merged = dedup.merge_latest(snapshots.latest_snapshot(spark, table_dir), arrivals(spark, tables_dir), ["record_id"], LATEST_ORDER)
    snapshots.write_snapshot(merged, table_dir, max(snapshots.committed_batches(spark, table_dir), default=-1) + 1)
    return snapshots.latest_snapshot(spark, table_dir)


CURRENT_ARRIVALS_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY arrived_at DESC, arrival_id DESC) AS r
  FROM census_arrivals
) WHERE r = 1
"""


def score_new_arrivals(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Score the current version of every clean arriving record; written as a table
    keyed by record_id: record_id, arrival_id, probability, prediction."""
    model = census_model.trained_or_saved(spark, tables_dir, model_path)
    current = cleaning.clean_rows(current_versions(arrivals(spark, tables_dir)))
    scored = models.score(model, current, keep=("record_id", "arrival_id")).select(
        "record_id", "arrival_id", "probability", "prediction")
    out_dir = out_dir or scratch_path(spark, "arrival-scores")
    scored.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey area: messages, messages more than a day late, worst delay in seconds."""
    msgs = distinct_messages(spark, tables_dir)
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    return msgs.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(delay_us > F.lit(86_400_000_000), F.lit(1))).alias("n_late"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


LATE_ARRIVALS_REPORT_SQL = """
WITH m AS (SELECT DISTINCT ON (arrival_id) * FROM census_arrivals),
d AS (SELECT area_code, epoch_us(arrived_at) - epoch_us(event_time) AS us FROM m)
SELECT area_code, count(*) AS n_messages, count(*) FILTER (WHERE us > 86400000000) AS n_late,
       floor(max(us) / 1000000)::BIGINT AS max_delay_seconds
FROM d GROUP BY area_code
"""


def arrival_correction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with two or more versions: count, first and last arrival, and whether
    age or hours_per_week differ between the first and the latest version."""
    msgs = distinct_messages(spark, tables_dir)
    order = F.struct("arrived_at", "arrival_id")
    vals = F.struct("age", "hours_per_week")
    agg = msgs.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.min_by(vals, order).alias("_first"),
        F.max_by(vals, order).alias("_last"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "record_id", "n_versions", "first_arrived_at", "last_arrived_at",
        (~F.col("_first.age").eqNullSafe(F.col("_last.age"))).alias("age_changed"),
        (~F.col("_first.hours_per_week").eqNullSafe(F.col("_last.hours_per_week"))).alias("hours_changed"),
    )


ARRIVAL_CORRECTION_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT ON (arrival_id) * FROM census_arrivals),
r AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, arrival_id) AS a,
            row_number() OVER (PARTITION BY record_id ORDER BY arrived_at DESC, arrival_id DESC) AS z,
            count(*) OVER (PARTITION BY record_id) AS n
  FROM m
)
SELECT f.record_id, f.n AS n_versions, f.arrived_at AS first_arrived_at, l.arrived_at AS last_arrived_at,
       f.age IS DISTINCT FROM l.age AS age_changed, f.hours_per_week IS DISTINCT FROM l.hours_per_week AS hours_changed
FROM r f JOIN r l ON f.record_id = l.record_id AND f.a = 1 AND l.z = 1
WHERE f.n >= 2
"""


def arrival_category_drift(spark: SparkSession, tables_dir: str, floor: float = 1e-6) -> DataFrame:
    """Population stability index per feature category column, clean training rows
    against clean current arrivals: sum over values of (a - t) * ln(a / t)."""
    def shares(df: DataFrame, side: str) -> DataFrame:
        counts = profiling.value_counts(df, FEATURE_CATEGORY_COLUMNS)
        totals = counts.groupBy("column").agg(F.sum("n").alias("_total"))
        return counts.join(totals, on="column").select(
            "column", "value", (F.col("n") / F.col("_total")).alias(side))
    train = shares(clean_train(spark, tables_dir), "t")
    arr = shares(cleaning.clean_rows(current_versions(arrivals(spark, tables_dir))), "a")
    both = train.join(arr, on=["column", "value"], how="full_outer")
    t = F.greatest(F.coalesce("t", F.lit(0.0)), F.lit(floor))
    a = F.greatest(F.coalesce("a", F.lit(0.0)), F.lit(floor))
    return both.groupBy("column").agg(F.sum((a - t) * F.log(a / t)).alias("psi"))


def _psi_side(source: str, name: str) -> str:
    cols = ", ".join(FEATURE_CATEGORY_COLUMNS)
    return f"""
{name} AS (
  SELECT "column", value, n / sum(n) OVER (PARTITION BY "column") AS share FROM (
    SELECT "column", value, count(*) AS n
    FROM (UNPIVOT (SELECT {cols} FROM {source}) ON {cols} INTO NAME "column" VALUE value)
    GROUP BY ALL
  )
)"""


ARRIVAL_CATEGORY_DRIFT_SQL = (
    "WITH cur AS (SELECT * FROM (" + CURRENT_ARRIVALS_SQL + f") WHERE {CLEAN_WHERE}),"
    + _psi_side(f"census_train WHERE {CLEAN_WHERE}", "tr") + ","
    + _psi_side("cur", "ar")
    + """
SELECT coalesce(tr."column", ar."column") AS "column",
       sum((greatest(coalesce(ar.share, 0), 1e-6) - greatest(coalesce(tr.share, 0), 1e-6))
           * ln(greatest(coalesce(ar.share, 0), 1e-6) / greatest(coalesce(tr.share, 0), 1e-6))) AS psi
FROM tr FULL OUTER JOIN ar ON tr."column" = ar."column" AND tr.value = ar.value
GROUP BY 1
"""
)



def arrival_score_drift(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                        n_bins: int = 10, floor: float = 1e-6) -> DataFrame:
    """Population stability index of the classifier's predicted probability,
    clean training rows against clean current arrivals, over ``n_bins``
    equal-width probability bins. One row per bin with both shares, and the
    index summed over bins in ``psi`` (same on every row).
    """
    model = census_model.trained_or_saved(spark, tables_dir, model_path)
    b = F.least(F.floor(F.col("probability") * n_bins), F.lit(n_bins - 1)).cast("int")

    def shares(df: DataFrame, name: str) -> DataFrame:
        counts = models.score(model, df, keep=()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
        total = counts.agg(F.sum("n")).scalar()
        return counts.select("bin", (F.col("n") / total).alias(name))

    train = shares(clean_train(spark, tables_dir), "train_share")
    arr = shares(cleaning.clean_rows(current_versions(arrivals(spark, tables_dir))), "arrival_share")
    both = train.join(arr, on="bin", how="full_outer").fillna(0.0, subset=["train_share", "arrival_share"])
    t = F.greatest("train_share", F.lit(floor))
    a = F.greatest("arrival_share", F.lit(floor))
    term = (a - t) * F.log(a / t)
    return both.select("bin", "train_share", "arrival_share", term.alias("psi_term"),
                       F.sum(term).over(Window.partitionBy()).alias("psi"))
