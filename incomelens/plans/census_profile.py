"""Cleaning and profiling jobs over the census survey tables.

These answer "what is in the data" before any model is fitted: how many rows
survive cleaning, what the columns look like, where the dirt is. All are
single-pass aggregations (map-side partial combine, one shuffle of
per-partition partial results), so a hot key such as one survey area holding
a tenth of the rows costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incomelens.functions import (
    CATEGORY_COLUMNS,
    FEATURE_CATEGORY_COLUMNS,
    MISSING_MARKER,
    canonical_text,
    is_clean,
    salary_label,
    trim_spaces,
)
from incomelens.operators import cleaning, profiling
from incomelens.plans.sql_fragments import CLEAN_WHERE, LABEL_EXPR
from incomelens.session import scratch_path
from incomelens.sources.tables import (
    CENSUS_ARRIVALS,
    CENSUS_TEST,
    CENSUS_TRAIN,
    SCORED_RECORDS,
    read_table,
)

NUMERIC_SUMMARY_COLUMNS = ("age", "education_num", "hours_per_week")
NUMERIC_PROFILE_COLUMNS = ("age", "education_num", "hours_per_week", "fnlwgt", "capital_gain", "capital_loss")
STRING_PROFILE_COLUMNS = (
    "area_code", "workclass", "education", "marital_status", "occupation",
    "relationship", "sex", "native_country", "salary",
)
ATTRIBUTE_COLUMNS = (
    "age", "workclass", "education", "education_num", "marital_status",
    "occupation", "relationship", "sex", "hours_per_week", "native_country",
)


def clean_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_rows(read_table(spark, tables_dir, CENSUS_TRAIN))


def clean_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_rows(read_table(spark, tables_dir, CENSUS_TEST))


def labelled(df: DataFrame) -> DataFrame:
    """Attach the 0/1 label and drop rows whose salary is not a class name."""
    return df.withColumn("label", salary_label("salary")).where(F.col("label").isNotNull())


# ---------------------------------------------------------------- cleaning

def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean training row, all columns unchanged, repeated rows kept."""
    return clean_train(spark, tables_dir)


CLEAN_ROWS_SQL = f"SELECT * FROM census_train WHERE {CLEAN_WHERE}"


def filter_marker(spark: SparkSession, tables_dir: str, column: str = "native_country",
                  marker: str = MISSING_MARKER) -> DataFrame:
    """Holdout rows whose ``column`` is not the marker: record_id and that column."""
    test = read_table(spark, tables_dir, CENSUS_TEST)
    return cleaning.filter_marker(test, column, marker).select("record_id", column)


FILTER_MARKER_SQL = """
SELECT record_id, native_country FROM census_test
WHERE native_country IS NOT NULL AND trim(native_country, ' ') <> '?'
"""


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and clean row counts of the training ("train") and holdout ("test") tables."""
    def counts(name: str, source: str) -> DataFrame:
        df = read_table(spark, tables_dir, name)
        return df.agg(
            F.lit(source).alias("source"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.count(F.when(is_clean(), F.lit(1))).alias("clean_rows"),
        )
    return counts(CENSUS_TRAIN, "train").unionByName(counts(CENSUS_TEST, "test"))


ROW_COUNT_SQL = f"""
SELECT 'train' AS source, count(*) AS raw_rows, count(*) FILTER (WHERE {CLEAN_WHERE}) AS clean_rows
FROM census_train
UNION ALL
SELECT 'test', count(*), count(*) FILTER (WHERE {CLEAN_WHERE}) FROM census_test
"""


def quarantine_marker_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split both tables into clean and quarantined rows, written side by side.

    One pass per table tags each row with its failing columns and writes it
    under ``<out_dir>/source=<s>/status=<clean|quarantined>``. The returned
    DataFrame reads the quarantine back: source, record_id, bad_columns.
    """
    out_dir = out_dir or scratch_path(spark, "cleaning")
    tagged = [
        cleaning.with_status(read_table(spark, tables_dir, name)).withColumn("source", F.lit(source))
        for name, source in ((CENSUS_TRAIN, "train"), (CENSUS_TEST, "test"))
    ]
    both = tagged[0].unionByName(tagged[1])
    both.write.partitionBy("source", "status").parquet(out_dir)
    back = spark.read.schema(both.schema).parquet(out_dir)
    return back.where(F.col("status") == "quarantined").select("source", "record_id", "bad_columns")


QUARANTINE_MARKER_ROWS_SQL = """
WITH t AS (
  SELECT 'train' AS source, * FROM census_train UNION ALL SELECT 'test', * FROM census_test
), f AS (
  SELECT source, record_id,
    list_filter([
      CASE WHEN workclass IS NULL OR trim(workclass, ' ') = '?' THEN 'workclass' END,
      CASE WHEN occupation IS NULL OR trim(occupation, ' ') = '?' THEN 'occupation' END,
      CASE WHEN native_country IS NULL OR trim(native_country, ' ') = '?' THEN 'native_country' END
    ], lambda x: x IS NOT NULL) AS bad_columns
  FROM t
)
SELECT * FROM f WHERE len(bad_columns) > 0
"""


# ---------------------------------------------------------------- profiling

def project_columns(spark: SparkSession, tables_dir: str,
                    columns: tuple[str, ...] = ("record_id", "sex", "salary")) -> DataFrame:
    """The named training columns, in the order given, for every row."""
    return profiling.project(read_table(spark, tables_dir, CENSUS_TRAIN), columns)


PROJECT_COLUMNS_SQL = "SELECT record_id, sex, salary FROM census_train"


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` clean training rows by record_id (copies adjacent)."""
    return profiling.preview(clean_train(spark, tables_dir), n, order_by=("record_id",))


PREVIEW_ROWS_SQL = f"SELECT * FROM census_train WHERE {CLEAN_WHERE} ORDER BY record_id LIMIT 50"


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, sample stddev, min, max of the numeric columns of clean training rows."""
    return profiling.describe_long(clean_train(spark, tables_dir), NUMERIC_PROFILE_COLUMNS)


def _describe_sql(col: str) -> str:
    return (
        f"SELECT '{col}' AS \"column\", count({col}) AS n, avg({col})::DOUBLE AS mean, "
        f"stddev_samp({col})::DOUBLE AS stddev, min({col})::DOUBLE AS min, max({col})::DOUBLE AS max "
        f"FROM clean"
    )


DESCRIBE_NUMERIC_SQL = (
    f"WITH clean AS (SELECT * FROM census_train WHERE {CLEAN_WHERE})\n"
    + "\nUNION ALL\n".join(_describe_sql(c) for c in NUMERIC_PROFILE_COLUMNS)
)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean training rows per stored salary value."""
    return clean_train(spark, tables_dir).groupBy("salary").agg(F.count(F.lit(1)).alias("n"))


CLASS_COUNTS_SQL = f"SELECT salary, count(*) AS n FROM census_train WHERE {CLEAN_WHERE} GROUP BY salary"


def crosstab_sex_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sex by salary counts over clean training rows, zero cells included."""
    return profiling.crosstab_long(clean_train(spark, tables_dir), "sex", "salary")


CROSSTAB_SEX_SALARY_SQL = f"""
WITH c AS (
  SELECT coalesce(sex, 'null') AS sex, coalesce(salary, 'null') AS salary
  FROM census_train WHERE {CLEAN_WHERE}
)
SELECT s.sex, v.salary, count(c.sex) AS n
FROM (SELECT DISTINCT sex FROM c) s, (SELECT DISTINCT salary FROM c) v
LEFT JOIN c ON c.sex = s.sex AND c.salary = v.salary
GROUP BY s.sex, v.salary
"""


class ExploreReport:
    """The profile of the clean training table: count, preview, statistics,
    sex-by-salary table and class counts, each a DataFrame.

    Count, contingency table and class counts all derive from one small
    table of (sex, salary) pair counts, so the source is scanned three times
    in all: pair counts, the ordered preview (a per-task top-n) and the
    summary statistics.
    """

    def __init__(self, clean: DataFrame, preview_n: int = 50):
        self.pairs = profiling.crosstab_long(clean, "sex", "salary").cache()
        self.count = self.pairs.agg(F.sum("n").cast("bigint").alias("n"))
        self.preview = profiling.preview(clean, preview_n, order_by=("record_id",))
        self.summary = profiling.describe_wide(clean, NUMERIC_SUMMARY_COLUMNS)
        self.crosstab = self.pairs
        self.class_counts = self.pairs.groupBy("salary").agg(F.sum("n").cast("bigint").alias("n")).where(
            F.col("n") > 0)

    def release(self) -> None:
        self.pairs.unpersist()


def explore_census(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Profile clean training rows; returns the five-row summary statistics.

    The other parts of the profile are written as Parquet below ``report_dir``
    (default: a new folder under the checkpoint folder): count, preview,
    crosstab and class_counts.
    """
    report_dir = report_dir or scratch_path(spark, "census-profile")
    report = ExploreReport(clean_train(spark, tables_dir))
    for part in ("count", "preview", "crosstab", "class_counts"):
        getattr(report, part).write.parquet(f"{report_dir}/{part}")
    report.release()
    return report.summary


EXPLORE_CENSUS_SQL = f"""
WITH c AS (SELECT * FROM census_train WHERE {CLEAN_WHERE})
SELECT 'count' AS summary, count(age)::DOUBLE AS age, count(education_num)::DOUBLE AS education_num,
       count(hours_per_week)::DOUBLE AS hours_per_week FROM c
UNION ALL SELECT 'mean', avg(age), avg(education_num), avg(hours_per_week) FROM c
UNION ALL SELECT 'stddev', stddev_samp(age), stddev_samp(education_num), stddev_samp(hours_per_week) FROM c
UNION ALL SELECT 'min', min(age), min(education_num), min(hours_per_week) FROM c
UNION ALL SELECT 'max', max(age), max(education_num), max(hours_per_week) FROM c
"""


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and string column: rows, NULLs, markers and distinct stored values."""
    parts = []
    for name, source in ((CENSUS_TRAIN, "train"), (CENSUS_TEST, "test")):
        long = profiling.to_long(read_table(spark, tables_dir, name), STRING_PROFILE_COLUMNS)
        parts.append(long.withColumn("source", F.lit(source)))
    long = parts[0].unionByName(parts[1])
    # First collapse to one row per distinct (source, column, value); the
    # second aggregation then sees only distinct values.
    per_value = long.groupBy("source", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    found = per_value.groupBy("source", "column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(trim_spaces("value") == MISSING_MARKER, F.col("n")).otherwise(0)).alias("markers"),
        F.count("value").alias("distinct_values"),
    )
    # An empty table still has a row for each column.
    listed = spark.createDataFrame([(s, c) for s in ("train", "test") for c in STRING_PROFILE_COLUMNS], "source string, column string")
    return listed.join(found, ["source", "column"], "left").fillna(0)


def _quality_sql(table: str, source: str, col: str) -> str:
    return (
        f"SELECT '{source}' AS source, '{col}' AS \"column\", count(*) AS rows, "
        f"count(*) FILTER (WHERE {col} IS NULL) AS nulls, "
        f"count(*) FILTER (WHERE trim({col}, ' ') = '?') AS markers, "
        f"count(DISTINCT {col}) AS distinct_values FROM {table}"
    )


COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _quality_sql(t, s, c)
    for t, s in (("census_train", "train"), ("census_test", "test"))
    for c in STRING_PROFILE_COLUMNS
)


def duplicate_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by more than one row in each table, with copy count and whether copies agree.

    Rows are compared through a 64-bit hash of every column plus a NULL flag
    per column, so (x, NULL) and (NULL, x) differ; one aggregation per table,
    no row is shipped whole.
    """
    specs = (
        (CENSUS_TRAIN, "record_id"),
        (CENSUS_TEST, "record_id"),
        (CENSUS_ARRIVALS, "arrival_id"),
        (SCORED_RECORDS, "score_id"),
    )
    parts = []
    for name, id_col in specs:
        df = read_table(spark, tables_dir, name)
        row_hash = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
        parts.append(
            df.groupBy(F.col(id_col).alias("id"))
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row_hash).alias("h0"), F.max(row_hash).alias("h1"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("source"), "id", "copies", (F.col("h0") == F.col("h1")).alias("identical"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_RECORDS_REPORT_SQL = """
SELECT 'census_train' AS source, record_id AS id, count(*) AS copies, count(DISTINCT t) = 1 AS identical
FROM (SELECT record_id, t FROM census_train t) GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'census_test', record_id, count(*), count(DISTINCT t) = 1
FROM (SELECT record_id, t FROM census_test t) GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'census_arrivals', arrival_id, count(*), count(DISTINCT t) = 1
FROM (SELECT arrival_id, t FROM census_arrivals t) GROUP BY arrival_id HAVING count(*) > 1
UNION ALL
SELECT 'scored_records', score_id, count(*), count(DISTINCT t) = 1
FROM (SELECT score_id, t FROM scored_records t) GROUP BY score_id HAVING count(*) > 1
"""


def spelling_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored spellings that collapse to one canonical form (trim, NFC, case fold).

    Counting happens on the full table; the Python canonicaliser only ever
    sees distinct (column, value) pairs.
    """
    train = read_table(spark, tables_dir, CENSUS_TRAIN)
    counts = profiling.value_counts(train, CATEGORY_COLUMNS)
    canon = counts.withColumn("canonical", canonical_text("value"))
    w = Window.partitionBy("column", "canonical")
    return (
        canon.withColumn("_spellings", F.count(F.lit(1)).over(w))
        .where(F.col("_spellings") >= 2)
        .select("column", "canonical", "value", "n")
    )


def education_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean training rows whose education_num differs from their education's usual level.

    The usual level is the most frequent education_num per education value,
    ties to the smaller (``mode`` with deterministic tie-breaking, partially
    aggregated map-side). The levels are written first, so that their size is
    known: while they are few, Spark broadcasts them and the rows stay in place.
    """
    clean = clean_train(spark, tables_dir)
    expected = clean.groupBy("education").agg(
        F.mode("education_num", deterministic=True).alias("expected_num")
    )
    levels = scratch_path(spark, "education-levels")
    expected.write.parquet(levels)
    return (
        clean.join(spark.read.schema(expected.schema).parquet(levels), on="education", how="inner")
        .where(F.col("education_num") != F.col("expected_num"))
        .select("record_id", "education", "education_num", "expected_num")
    )


EDUCATION_MISMATCH_ROWS_SQL = f"""
WITH c AS (SELECT * FROM census_train WHERE {CLEAN_WHERE}),
counts AS (SELECT education, education_num, count(*) AS n FROM c GROUP BY ALL),
ranked AS (
  SELECT education, education_num AS expected_num,
         row_number() OVER (PARTITION BY education ORDER BY n DESC, education_num) AS r
  FROM counts
)
SELECT c.record_id, c.education, c.education_num, r.expected_num
FROM c JOIN ranked r ON c.education = r.education AND r.r = 1
WHERE c.education_num <> r.expected_num
"""


def label_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of ">50K" per value of each feature category column (clean, labelled rows)."""
    rows = labelled(clean_train(spark, tables_dir))
    long = profiling.to_long(rows, FEATURE_CATEGORY_COLUMNS, id_cols=("label",))
    return (
        long.groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("bigint")).alias("n_positive"))
        .withColumn("positive_rate", F.col("n_positive") / F.col("n"))
    )


def _rate_sql(col: str) -> str:
    return (
        f"SELECT '{col}' AS \"column\", {col} AS value, count(*) AS n, "
        f"sum(label)::BIGINT AS n_positive, sum(label) / count(*) AS positive_rate FROM l GROUP BY {col}"
    )


LABEL_RATE_BY_CATEGORY_SQL = (
    f"WITH l AS (SELECT *, {LABEL_EXPR} AS label FROM census_train WHERE {CLEAN_WHERE}"
    f" AND ({LABEL_EXPR}) IS NOT NULL)\n"
    + "\nUNION ALL\n".join(_rate_sql(c) for c in FEATURE_CATEGORY_COLUMNS)
)


def label_rate_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of ">50K" per survey area (clean, labelled rows).

    The hot area is harmless: the aggregation combines map-side, so each task
    ships one partial row per area it saw.
    """
    rows = labelled(clean_train(spark, tables_dir))
    return (
        rows.groupBy("area_code")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("bigint")).alias("n_positive"))
        .withColumn("positive_rate", F.col("n_positive") / F.col("n"))
    )


LABEL_RATE_BY_AREA_SQL = f"""
WITH l AS (SELECT area_code, {LABEL_EXPR} AS label FROM census_train WHERE {CLEAN_WHERE})
SELECT area_code, count(*) AS n, sum(label)::BIGINT AS n_positive, sum(label) / count(*) AS positive_rate
FROM l WHERE label IS NOT NULL GROUP BY area_code
"""


def describe_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the numeric features per class of clean training rows."""
    rows = labelled(clean_train(spark, tables_dir)).withColumn("label", F.col("label").cast(T.IntegerType()))
    return profiling.describe_long(rows, ("age", "education_num", "hours_per_week", "capital_gain"),
                                   group_cols=("label",))


DESCRIBE_BY_LABEL_SQL = f"""
WITH l AS (SELECT *, ({LABEL_EXPR})::INT AS label FROM census_train WHERE {CLEAN_WHERE})
""" + "\nUNION ALL\n".join(
    f"SELECT label, '{c}' AS \"column\", count({c}) AS n, avg({c})::DOUBLE AS mean, "
    f"stddev_samp({c})::DOUBLE AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
    f"FROM l WHERE label IS NOT NULL GROUP BY label"
    for c in ("age", "education_num", "hours_per_week", "capital_gain")
)


def top_categories(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent stored values of each category column (clean rows)."""
    counts = profiling.value_counts(clean_train(spark, tables_dir), CATEGORY_COLUMNS)
    top = profiling.top_k_per_group(
        counts, ["column"], [F.col("n").desc(), F.col("value").asc()], k, spread_col="value"
    )
    return top.select("column", F.col("rank").cast(T.IntegerType()), "value", "n")


TOP_CATEGORIES_SQL = f"""
WITH c AS (SELECT * FROM census_train WHERE {CLEAN_WHERE}),
long AS (
  UNPIVOT (SELECT {", ".join(CATEGORY_COLUMNS)} FROM c)
  ON {", ".join(CATEGORY_COLUMNS)} INTO NAME "column" VALUE value
),
counts AS (SELECT "column", value, count(*) AS n FROM long GROUP BY ALL),
ranked AS (
  SELECT "column", (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value))::INT AS rank, value, n
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 5
"""


def category_drift_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency rank of each feature category value in clean train versus clean test."""
    def ranked(df: DataFrame, side: str) -> DataFrame:
        counts = profiling.value_counts(df, FEATURE_CATEGORY_COLUMNS)
        return profiling.frequency_rank(counts, ["column"]).select(
            "column", "value", F.col("n").alias(f"{side}_n"), F.col("idx").alias(f"{side}_idx")
        )
    train = ranked(clean_train(spark, tables_dir), "train")
    test = ranked(clean_test(spark, tables_dir), "test")
    return train.join(test, on=["column", "value"], how="full_outer").select(
        "column", "value",
        F.coalesce("train_n", F.lit(0)).alias("train_n"), "train_idx",
        F.coalesce("test_n", F.lit(0)).alias("test_n"), "test_idx",
    )


def _drift_side(table: str, side: str) -> str:
    cols = ", ".join(FEATURE_CATEGORY_COLUMNS)
    return f"""
{side} AS (
  SELECT "column", value, n AS {side}_n,
         (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1)::INT AS {side}_idx
  FROM (
    SELECT "column", value, count(*) AS n FROM (
      UNPIVOT (SELECT {cols} FROM {table} WHERE {CLEAN_WHERE})
      ON {cols} INTO NAME "column" VALUE value
    ) GROUP BY ALL
  )
)"""


CATEGORY_DRIFT_TRAIN_TEST_SQL = (
    "WITH" + _drift_side("census_train", "train") + "," + _drift_side("census_test", "test") + """
SELECT coalesce(train."column", test."column") AS "column", coalesce(train.value, test.value) AS value,
       coalesce(train_n, 0) AS train_n, train_idx, coalesce(test_n, 0) AS test_n, test_idx
FROM train FULL OUTER JOIN test ON train."column" = test."column" AND train.value = test.value
"""
)


def dedupe_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record_id; copies of a record are identical, so any copy stands for it."""
    return read_table(spark, tables_dir, CENSUS_TRAIN).dropDuplicates(["record_id"])


DEDUPE_TRAINING_ROWS_SQL = "SELECT DISTINCT ON (record_id) * FROM census_train"


def train_test_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout respondents whose attributes (NULL equal to NULL) match some training row.

    Holdout rows are first reduced to one row per attribute tuple with its
    number of distinct record_ids (combining aggregations, so a tuple shared by
    a large share of respondents is never gathered in one task); only those
    distinct tuples are then semi-joined with the distinct training tuples.
    A record's copies are identical, so each record_id has one tuple.
    """
    train = read_table(spark, tables_dir, CENSUS_TRAIN).select(*ATTRIBUTE_COLUMNS).distinct()
    test = read_table(spark, tables_dir, CENSUS_TEST)
    per_tuple = (
        test.select("record_id", *ATTRIBUTE_COLUMNS).distinct()
        .groupBy(*ATTRIBUTE_COLUMNS).agg(F.count(F.lit(1)).alias("_records"))
    )
    cond = [per_tuple[c].eqNullSafe(train[c]) for c in ATTRIBUTE_COLUMNS]
    shared = per_tuple.join(train, on=cond, how="left_semi")
    both = F.struct(
        F.coalesce(F.sum("_records"), F.lit(0)).cast("bigint").alias("matched_records"),
        F.count(F.lit(1)).alias("distinct_shared"),
    )
    return test.agg(
        F.count_distinct("record_id").alias("test_records"), shared.agg(both).scalar().alias("shared")
    ).select("test_records", "shared.*")


TRAIN_TEST_OVERLAP_SQL = f"""
WITH shared AS (
  SELECT {", ".join(ATTRIBUTE_COLUMNS)} FROM census_train
  INTERSECT SELECT {", ".join(ATTRIBUTE_COLUMNS)} FROM census_test
)
SELECT (SELECT count(DISTINCT record_id) FROM census_test) AS test_records,
       (SELECT count(DISTINCT record_id) FROM census_test t WHERE EXISTS (
          SELECT 1 FROM shared s WHERE {" AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in ATTRIBUTE_COLUMNS)}
       )) AS matched_records,
       (SELECT count(*) FROM shared) AS distinct_shared
"""


def label_normalization_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored salary spelling per table, its 0/1 label (NULL if dropped) and row count."""
    parts = [
        read_table(spark, tables_dir, name).select(F.lit(name).alias("source"), "salary")
        for name in (CENSUS_TRAIN, CENSUS_TEST, SCORED_RECORDS)
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return both.groupBy("source", "salary").agg(F.count(F.lit(1)).alias("n")).select(
        "source", "salary", salary_label("salary").cast(T.IntegerType()).alias("label"), "n"
    )


LABEL_NORMALIZATION_REPORT_SQL = f"""
SELECT source, salary, ({LABEL_EXPR})::INT AS label, count(*) AS n FROM (
  SELECT 'census_train' AS source, salary FROM census_train
  UNION ALL SELECT 'census_test', salary FROM census_test
  UNION ALL SELECT 'scored_records', salary FROM scored_records
) GROUP BY source, salary
"""


# ---------------------------------------------------------------- schema check

REQUIRED_COLUMNS = (
    "age", "workclass", "education", "education_num", "marital_status", "occupation",
    "relationship", "sex", "hours_per_week", "native_country", "salary",
)
NUMERIC_REQUIRED = ("age", "education_num", "hours_per_week")
_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def schema_checks(schema: T.StructType) -> list[tuple[str, bool, str | None, bool]]:
    """(column, present, type name, ok) for every required column of a schema."""
    fields = {f.name: f for f in schema.fields}
    out = []
    for c in REQUIRED_COLUMNS:
        f = fields.get(c)
        if f is None:
            out.append((c, False, None, False))
            continue
        numeric = isinstance(f.dataType, _NUMERIC_TYPES)
        ok = numeric if c in NUMERIC_REQUIRED else isinstance(f.dataType, T.StringType)
        out.append((c, True, f.dataType.simpleString().lower(), ok))
    return out


def require_census_schema(df: DataFrame, source: str = "input") -> DataFrame:
    """Fail fast, before any training job runs, when a required column is not usable."""
    bad = [c for c, _, _, ok in schema_checks(df.schema) if not ok]
    if bad:
        raise ValueError(f"{source}: required columns missing or of unusable type: {', '.join(bad)}")
    return df


def validate_census_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and required column: present, type name, ok. Reads schemas only."""
    rows = []
    for name in (CENSUS_TRAIN, CENSUS_TEST):
        schema = read_table(spark, tables_dir, name).schema
        rows += [(name, c, present, dtype, ok) for c, present, dtype, ok in schema_checks(schema)]
    return spark.createDataFrame(
        rows, "source string, column string, present boolean, data_type string, ok boolean"
    )


VALIDATE_CENSUS_SCHEMA_SQL = """
WITH req(col, numeric) AS (VALUES
  ('age', true), ('workclass', false), ('education', false), ('education_num', true),
  ('marital_status', false), ('occupation', false), ('relationship', false), ('sex', false),
  ('hours_per_week', true), ('native_country', false), ('salary', false)),
cols AS (
  SELECT table_name AS source, column_name, lower(data_type) AS dt FROM information_schema.columns
  WHERE table_name IN ('census_train', 'census_test')
),
typed AS (
  SELECT source, column_name,
         CASE dt WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string' WHEN 'bigint' THEN 'bigint'
                 WHEN 'double' THEN 'double' WHEN 'float' THEN 'float' ELSE dt END AS data_type
  FROM cols
)
SELECT s.source, r.col AS "column", t.column_name IS NOT NULL AS present, t.data_type,
       coalesce(CASE WHEN r.numeric THEN t.data_type IN ('int','bigint','double','float','smallint','tinyint')
                     ELSE t.data_type = 'string' END, false) AS ok
FROM (VALUES ('census_train'), ('census_test')) s(source) CROSS JOIN req r
LEFT JOIN typed t ON t.source = s.source AND t.column_name = r.col
"""


# ---------------------------------------------------------------- approximate

def approx_numeric_quantiles(spark: SparkSession, tables_dir: str,
                             qs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9),
                             accuracy: int = 10_000) -> DataFrame:
    """Quantiles of numeric columns of clean training rows within rank error 1/accuracy.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per task and
    merges sketches, so memory does not grow with the table.
    """
    cols = ("age", "hours_per_week", "capital_gain", "fnlwgt")
    clean = clean_train(spark, tables_dir)
    wide = clean.agg(*[
        F.percentile_approx(F.col(c).cast("double"), list(qs), accuracy).alias(c) for c in cols
    ])
    structs = [
        F.struct(F.lit(c).alias("column"), F.lit(q).alias("q"), F.col(c)[i].alias("value"))
        for c in cols for i, q in enumerate(qs)
    ]
    return wide.select(F.inline(F.array(*structs)))


def approx_distinct_values(spark: SparkSession, tables_dir: str, lg_entries: int = 14) -> DataFrame:
    """Distinct counts of every string column of three tables, from one theta sketch per column.

    A sketch of 2^14 entries is exact up to about that many values and within
    about 1% beyond. Values get a prefix because sketches ignore empty strings.
    """
    parts = []
    for name in (CENSUS_TRAIN, CENSUS_TEST, CENSUS_ARRIVALS):
        df = read_table(spark, tables_dir, name)
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        sketches = df.agg(*[F.theta_sketch_agg(F.concat(F.lit("="), c), lg_entries).alias(c) for c in cols])
        counts = [
            F.struct(F.lit(name).alias("source"), F.lit(c).alias("column"),
                     F.coalesce(F.theta_sketch_estimate(c), F.lit(0)).cast("bigint").alias("approx_distinct"))
            for c in cols
        ]
        parts.append(sketches.select(F.inline(F.array(*counts))))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_heavy_hitter_countries(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Native countries holding at least ``share`` of all train and test rows.

    Per-country counts combine map-side, so the shuffle carries one partial
    row per country per task; the counts are exact, which is within any error
    bound.
    """
    both = read_table(spark, tables_dir, CENSUS_TRAIN).select("native_country").unionByName(
        read_table(spark, tables_dir, CENSUS_TEST).select("native_country")
    )
    counts = both.groupBy("native_country").agg(F.count(F.lit(1)).alias("approx_n"))
    total = counts.agg(F.sum("approx_n")).scalar()
    return counts.where(
        F.col("native_country").isNotNull() & (F.col("approx_n") >= total * F.lit(share))
    ).select("native_country", "approx_n")
