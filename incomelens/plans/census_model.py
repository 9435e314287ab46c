"""Feature preparation, training, persistence, scoring and evaluation jobs.

The classifier answers one question: how well do the survey attributes
predict whether a respondent earns more than 50K, on respondents it has not
seen? Preparation (vocabularies and one-hot blocks) is always fitted on the
clean training rows only and applied unchanged to every other table; holdout
rows with a category the training rows never had are left out of scoring and
can be listed with ``unseen_category_rows``.
"""

from __future__ import annotations

from collections import Counter

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incomelens.functions import ENCODED_COLUMNS, FEATURE_CATEGORY_COLUMNS
from incomelens.operators import evaluation, features, models, profiling
from incomelens.operators.features import SALARY_FEATURES, as_array, index_col, onehot_col
from incomelens.operators.models import TrainParams
from incomelens.plans.census_profile import clean_test, clean_train, labelled, require_census_schema
from incomelens.plans.sql_fragments import CLEAN_WHERE
from incomelens.session import scratch_path

# Penalty of the salary classifier.
REG_PARAM = 0.01


def _train_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    clean = require_census_schema(clean_train(spark, tables_dir), "census_train")
    return clean, labelled(clean)


def train_model(spark: SparkSession, tables_dir: str, params: TrainParams = TrainParams()):
    """Fitted preparation + classifier on the clean training rows."""
    clean, rows = _train_inputs(spark, tables_dir)
    return models.fit_classifier(clean, rows, params)


def trained_or_saved(spark: SparkSession, tables_dir: str, model_path: str | None = None):
    """The classifier saved at ``model_path``, or a fresh fit when none is given."""
    if model_path:
        return models.load_model(model_path)
    return train_model(spark, tables_dir, TrainParams(REG_PARAM))


# ---------------------------------------------------------------- labels and vocabularies

def index_salary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target's stored classes, most frequent first, and the index each maps to.

    A ``StringIndexer`` on the exact stored salary text appends the class
    number to every clean row; the report counts rows per (class, number).
    """
    clean = clean_train(spark, tables_dir)
    model = StringIndexer(inputCol="salary", outputCol="salary_index", stringOrderType="frequencyDesc").fit(clean)
    indexed = model.transform(clean)
    return indexed.groupBy("salary", "salary_index").agg(F.count(F.lit(1)).alias("n"))


INDEX_SALARY_LABELS_SQL = f"""
SELECT salary, (row_number() OVER (ORDER BY n DESC, salary) - 1)::DOUBLE AS salary_index, n
FROM (SELECT salary, count(*) AS n FROM census_train WHERE {CLEAN_WHERE} GROUP BY salary)
"""


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ordered vocabulary of each encoded category column: column, value, idx, n."""
    counts = profiling.value_counts(clean_train(spark, tables_dir), ENCODED_COLUMNS)
    return profiling.frequency_rank(counts, ["column"]).select("column", "value", "idx", "n")


def _vocab_sql(cols: tuple[str, ...], table_where: str) -> str:
    c = ", ".join(cols)
    return f"""
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1)::INT AS idx, n
FROM (
  SELECT "column", value, count(*) AS n
  FROM (UNPIVOT (SELECT {c} FROM {table_where}) ON {c} INTO NAME "column" VALUE value)
  GROUP BY ALL
)
"""


CATEGORY_VOCABULARY_SQL = _vocab_sql(ENCODED_COLUMNS, f"census_train WHERE {CLEAN_WHERE}")


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean row's six category values with their vocabulary positions (long form)."""
    clean = clean_train(spark, tables_dir)
    cols = list(ENCODED_COLUMNS)
    indexed = features.fit_indexer(clean, cols).transform(clean)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), F.col(index_col(c)).alias("idx")) for c in cols
    ])
    return indexed.select("record_id", F.inline(pairs))


CATEGORY_INDEX_SQL = f"""
WITH c AS (SELECT * FROM census_train WHERE {CLEAN_WHERE}),
v AS ({_vocab_sql(ENCODED_COLUMNS, f"census_train WHERE {CLEAN_WHERE}")}),
long AS (
  UNPIVOT (SELECT record_id, {", ".join(ENCODED_COLUMNS)} FROM c)
  ON {", ".join(ENCODED_COLUMNS)} INTO NAME "column" VALUE value
)
SELECT long.record_id, long."column", long.value, v.idx::DOUBLE AS idx
FROM long JOIN v ON long."column" = v."column" AND long.value = v.value
"""


def encode_workclass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """workclass indexed by frequency and one-hot encoded (n - 1 slots) per clean row."""
    clean = clean_train(spark, tables_dir)
    indexer = features.fit_indexer(clean, ["workclass"])
    indexed = indexer.transform(clean)
    encoded = features.fit_encoder(indexed, ["workclass"]).transform(indexed)
    return encoded.select(
        "record_id", "workclass",
        F.col(index_col("workclass")).alias("workclass_index"),
        as_array(onehot_col("workclass")).alias("workclass_onehot"),
    )


def _onehot_sql(col: str) -> str:
    return f"""
WITH c AS (SELECT * FROM census_train WHERE {CLEAN_WHERE}),
v AS (
  SELECT value, (row_number() OVER (ORDER BY n DESC, value) - 1) AS idx, count(*) OVER () AS k
  FROM (SELECT {col} AS value, count(*) AS n FROM c GROUP BY ALL)
)
SELECT c.record_id, c.{col}, v.idx::DOUBLE AS {col}_index,
       list_transform(range(v.k - 1), lambda i: CASE WHEN i = v.idx THEN 1.0 ELSE 0.0 END) AS {col}_onehot
FROM c JOIN v ON c.{col} = v.value
"""


ENCODE_WORKCLASS_SQL = _onehot_sql("workclass")


def encode_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot blocks of the six encoded columns per clean row (long form).

    A column with a single category has no valid block and fails the job.
    """
    clean = clean_train(spark, tables_dir)
    cols = list(ENCODED_COLUMNS)
    indexer = features.fit_indexer(clean, cols)
    for c, labels in zip(cols, indexer.labelsArray):
        if len(labels) < 2:
            raise ValueError(f"{c} has a single category; its one-hot block would be empty")
    indexed = indexer.transform(clean)
    encoded = features.fit_encoder(indexed, cols).transform(indexed)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), as_array(onehot_col(c)).alias("onehot")) for c in cols
    ])
    return encoded.select("record_id", F.inline(pairs))


# ---------------------------------------------------------------- assembled features

def _prepared(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        "record_id", as_array(SALARY_FEATURES.features_col).alias("features"), "label"
    )


def assemble_salary_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vector and 0/1 label of every clean, labelled training row."""
    clean, rows = _train_inputs(spark, tables_dir)
    prep = features.fit_preparation(clean)
    return _prepared(prep, rows)


def feature_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name every slot of the assembled vector fitted on clean training rows."""
    clean, _ = _train_inputs(spark, tables_dir)
    return features.layout_frame(spark, features.fit_preparation(clean))


def _layout_sql() -> str:
    blocks = []
    for c in FEATURE_CATEGORY_COLUMNS:
        blocks.append(
            f"SELECT '{c}' AS source, value, idx, k FROM ("
            f"SELECT value, (row_number() OVER (ORDER BY n DESC, value) - 1) AS idx, count(*) OVER () AS k "
            f"FROM (SELECT {c} AS value, count(*) AS n FROM c GROUP BY ALL))"
        )
    order = ", ".join(f"('{c}', {i})" for i, c in enumerate(FEATURE_CATEGORY_COLUMNS))
    nums = ", ".join(f"('{c}', {i})" for i, c in enumerate(SALARY_FEATURES.numeric_cols))
    return f"""
WITH c AS (SELECT * FROM census_train WHERE {CLEAN_WHERE}),
v AS ({" UNION ALL ".join(blocks)}),
ord(source, pos) AS (VALUES {order}),
widths AS (SELECT DISTINCT v.source, ord.pos, v.k - 1 AS w FROM v JOIN ord USING (source)),
offs AS (SELECT source, pos, coalesce(sum(w) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o,
                sum(w) OVER () AS total FROM widths),
cat AS (SELECT (offs.o + v.idx)::INT AS slot, v.source, v.value FROM v JOIN offs USING (source) WHERE v.idx < v.k - 1),
num(source, i) AS (VALUES {nums})
SELECT * FROM cat
UNION ALL
SELECT (SELECT max(total) FROM offs)::INT + i, source, NULL FROM num
"""


FEATURE_LAYOUT_SQL = _layout_sql()


def prepare_holdout_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, labelled holdout rows prepared with the training preparation, unchanged."""
    clean, _ = _train_inputs(spark, tables_dir)
    prep = features.fit_preparation(clean)
    return _prepared(prep, labelled(clean_test(spark, tables_dir)))


def unseen_category_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean holdout rows the training preparation cannot encode, with the culprit columns."""
    clean, _ = _train_inputs(spark, tables_dir)
    prep = features.fit_preparation(clean)
    test = clean_test(spark, tables_dir)
    flagged = features.unseen_flags(test, prep, FEATURE_CATEGORY_COLUMNS)
    return flagged.where(F.size("unseen_columns") > 0).select("record_id", "unseen_columns")


UNSEEN_CATEGORY_ROWS_SQL = f"""
WITH tr AS (SELECT * FROM census_train WHERE {CLEAN_WHERE}),
te AS (SELECT * FROM census_test WHERE {CLEAN_WHERE}),
f AS (
  SELECT record_id, list_filter([
  {", ".join(f"CASE WHEN {c} NOT IN (SELECT {c} FROM tr) THEN '{c}' END" for c in FEATURE_CATEGORY_COLUMNS)}
  ], lambda x: x IS NOT NULL) AS unseen_columns FROM te
)
SELECT * FROM f WHERE len(unseen_columns) > 0
"""


# ---------------------------------------------------------------- training

def train_salary_model(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                       overwrite: bool = False, params: TrainParams = TrainParams(REG_PARAM)) -> DataFrame:
    """Fit the penalised logistic regression, save it with its preparation, report weights.

    Output: slot (-1 for the intercept), feature ("column=value" or the numeric
    column), weight. The model is written to ``model_path`` (a fresh folder
    under the checkpoint location when not given); an existing path is an
    error unless ``overwrite``.
    """
    model = train_model(spark, tables_dir, params)
    models.save_model(model, model_path or scratch_path(spark, "salary-model"), overwrite=overwrite)
    return models.coefficient_frame(spark, model)


def fit_converged_model(spark: SparkSession, tables_dir: str, reg_param: float = REG_PARAM) -> DataFrame:
    """Weights of the classifier solved until they stop changing: slot, weight."""
    model = train_model(spark, tables_dir, TrainParams.converged(reg_param))
    return models.coefficient_frame(spark, model).select("slot", "weight")


def regularization_path(spark: SparkSession, tables_dir: str,
                        reg_params: tuple[float, ...] = (0.01, 0.1, 1.0)) -> DataFrame:
    """Converged weights at each penalty, on one shared preparation and cached rows."""
    clean, rows = _train_inputs(spark, tables_dir)
    prep = features.fit_preparation(clean)
    data, scaler = models.solver_input(models.prepare_training(prep, rows, TrainParams()))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = []
        for r in reg_params:
            lr = models.fit_solver_input(data, TrainParams.converged(r))
            out.append((r, -1, float(lr.intercept)))
            out += [(r, i, w) for i, w in enumerate(models.unscaled_weights(scaler, lr))]
    finally:
        data.unpersist()
    return spark.createDataFrame(out, "reg_param double, slot int, weight double")


# ---------------------------------------------------------------- scoring and evaluation

def score_holdout_rows(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Margin, probability and predicted class of every encodable clean holdout row."""
    model = trained_or_saved(spark, tables_dir, model_path)
    return models.score(model, clean_test(spark, tables_dir))


def _scored_labelled(model, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return models.score(model, labelled(rows), keep=("record_id", "label", *keep))


def evaluate_saved_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Load the saved classifier, score clean train and test rows, ROC AUC per split.

    Both splits are prepared with the training vocabularies carried by the
    saved model; the score is the margin b + w.x.
    """
    if model_path is None:
        model_path = scratch_path(spark, "salary-model")
        models.save_model(train_model(spark, tables_dir, TrainParams(REG_PARAM)), model_path)
    model = models.load_model(model_path)
    train = _scored_labelled(model, clean_train(spark, tables_dir)).withColumn("split", F.lit("train"))
    test = _scored_labelled(model, clean_test(spark, tables_dir)).withColumn("split", F.lit("test"))
    auc = evaluation.grouped_auc(train.unionByName(test), ["split"], score_col="margin")
    return auc.select("split", "n_rows", "auc")


def evaluate_refit_on_test(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """ROC AUC per split when each table is encoded with vocabularies of its own.

    A value takes the saved model's weight at its position in its column's
    block, whichever value had that position in training; positions beyond the
    block and the last value of a vocabulary weigh 0. So every clean row is
    scored, whatever the widths. Output: split, n_rows, auc.
    """
    if model_path is None:
        model_path = scratch_path(spark, "salary-model")
        models.save_model(train_model(spark, tables_dir, TrainParams(REG_PARAM)), model_path)
    model = models.load_model(model_path)
    spec = features.SALARY_FEATURES
    widths = Counter(column for _, column, _ in features.layout(models.preparation_of(model)))
    blocks = features.blocks_of_width(spark, {c: widths[c] for c in spec.category_cols}, spec)
    classifier = PipelineModel(stages=[x for x in (models.scaler_of(model), models.classifier_of(model)) if x])

    def scored(rows: DataFrame, split: str) -> DataFrame:
        indexer = features.fit_indexer(rows, spec.category_cols)
        # The last value of a vocabulary has no slot; nor has any position past the block.
        places = [F.when(F.col(index_col(c)) < len(values) - 1, F.col(index_col(c))).otherwise(float(widths[c])).alias(features.position_col(c))
                  for c, values in zip(spec.category_cols, indexer.labelsArray)]
        prepared = blocks.transform(indexer.transform(labelled(rows)).select("label", *spec.numeric_cols, *places))
        return classifier.transform(prepared).select("label", as_array("rawPrediction")[1].alias("margin"), F.lit(split).alias("split"))

    both = scored(clean_train(spark, tables_dir), "train").unionByName(scored(clean_test(spark, tables_dir), "test"))
    return evaluation.grouped_auc(both, ["split"], score_col="margin").select("split", "n_rows", "auc")


def model_roundtrip(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the fitted classifier with its preparation, load it back, and score the
    clean holdout rows with both: record_id, probability_saved, probability_loaded."""
    model = train_model(spark, tables_dir, TrainParams(REG_PARAM))
    path = model_path or scratch_path(spark, "salary-model")
    models.save_model(model, path)
    loaded = models.load_model(path)
    if loaded.stages[-1].coefficients != model.stages[-1].coefficients:
        raise AssertionError("coefficients changed across save and load")
    test = clean_test(spark, tables_dir)
    # Both models score the same rows in one pass: the first model's working
    # columns are dropped before the second model recreates them.
    first = model.transform(test).select(
        *test.columns, vector_to_array(F.col("probability"))[1].alias("probability_saved"))
    both = loaded.transform(first)
    return both.select("record_id", "probability_saved",
                       vector_to_array(F.col("probability"))[1].alias("probability_loaded"))


def confusion_matrix_holdout(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """tp, fp, tn, fn of the classifier on encodable clean holdout rows at 0.5."""
    model = trained_or_saved(spark, tables_dir, model_path)
    scored = _scored_labelled(model, clean_test(spark, tables_dir))
    counts = evaluation.confusion_counts(scored, [], prob_col="probability")
    return counts.select((F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("n_rows"),
                         "tp", "fp", "tn", "fn")


def holdout_auc_by_sex(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Holdout ROC AUC of the classifier within each stored sex value."""
    model = trained_or_saved(spark, tables_dir, model_path)
    scored = _scored_labelled(model, clean_test(spark, tables_dir), keep=("sex",))
    return evaluation.grouped_auc(scored, ["sex"], score_col="margin").select("sex", "n_rows", "auc")


# ---------------------------------------------------------------- model reports

def holdout_gains_by_decile(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Cumulative gains of the classifier on clean holdout rows by score decile.

    Decile 1 holds the highest probabilities. Decile edges are approximate
    quantiles of the probability (rank error 1e-4), computed by one bounded
    sketch aggregation and applied as a scalar subquery, so no global sort
    or window over rows is needed. Output: decile, n_rows, n_positive,
    mean_probability, positive_rate, cumulative_capture (share of all
    positives in this and higher deciles), lift (positive_rate over the
    overall rate).
    """
    model = trained_or_saved(spark, tables_dir, model_path)
    scored = _scored_labelled(model, clean_test(spark, tables_dir))
    edges = scored.agg(
        F.percentile_approx("probability", [i / 10 for i in range(1, 10)], 10_000)).scalar()
    above = sum(F.when(F.element_at(edges, i) < F.col("probability"), 1).otherwise(0) for i in range(1, 10))
    per = scored.withColumn("decile", (F.lit(10) - above).cast("int")).groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("label").cast("bigint")).alias("n_positive"),
        F.avg("probability").alias("mean_probability"),
    )
    top_down = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    return per.select(
        "decile", "n_rows", "n_positive", "mean_probability",
        (F.col("n_positive") / F.col("n_rows")).alias("positive_rate"),
        F.try_divide(F.sum("n_positive").over(top_down).cast("double"),
                     F.sum("n_positive").over(everything).cast("double")).alias("cumulative_capture"),
        F.try_divide(F.col("n_positive") / F.col("n_rows"),
                     F.sum("n_positive").over(everything) / F.sum("n_rows").over(everything)).alias("lift"),
    )


def standardized_weights(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Which inputs move the score most: each slot's weight times its feature's
    standard deviation over the clean, labelled training rows, ranked by size.

    The standard deviations come from one ``Summarizer`` aggregation over the
    assembled vectors. Output: rank, slot, feature, weight, feature_stddev,
    standardized_weight.
    """
    from pyspark.ml.stat import Summarizer

    model = trained_or_saved(spark, tables_dir, model_path)
    _, rows = _train_inputs(spark, tables_dir)
    assembled = models.preparation_of(model).transform(rows)
    std = assembled.select(Summarizer.std(F.col(SALARY_FEATURES.features_col)).alias("s")).first()["s"].toArray()
    out = [
        (slot, name, weight, float(std[slot]), weight * float(std[slot]))
        for slot, name, weight in models.coefficients(model) if slot >= 0
    ]
    ranked = sorted(out, key=lambda r: (-abs(r[4]), r[0]))
    return spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(ranked)],
        "rank int, slot int, feature string, weight double, feature_stddev double, standardized_weight double",
    )
