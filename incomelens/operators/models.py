"""Logistic-regression classifier: fit, coefficients, scoring and persistence.

The classifier minimises

    mean(log(1 + exp(m)) - y * m) + reg_param / 2 * sum_j (s_j * w_j)^2

with margin m = b + w.x and s_j the sample standard deviation of feature j
over the training rows; the intercept is not penalised. ``pyspark.ml``
``LogisticRegression`` with ``standardization=True`` minimises exactly this;
L-BFGS runs on the driver with one distributed ``treeAggregate`` per loss
evaluation over the prepared rows, which the solver caches.

For tables much larger than their distinct content, ``TrainParams(compress=
True)`` first collapses rows to distinct (model inputs, label) with a count
(one combining aggregation) and trains on the weighted distinct rows, so each
iteration passes over the distinct rows only. Spark's weighted
standardisation would then use a reliability-weighted variance, so in that
mode the features are divided by their exact sample standard deviation
(count-weighted moments) in an ``ElementwiseProduct`` stage and the
regression penalises the scaled weights v_j = s_j * w_j without
re-standardising: the same objective. The fitted model is one
``PipelineModel`` (indexer, encoder, assembler, [scaler,] classifier), saved
and loaded as a unit, so vocabularies and scale travel with the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.operators.features import SALARY_FEATURES, FeatureSpec, fit_preparation, layout

WEIGHT_COL = "row_count"
SCALED_COL = "scaled_features"


@dataclass(frozen=True)
class TrainParams:
    """Solver settings. The defaults solve until the weights stop moving, so the
    reported weights are the minimiser's; ``early_stop()`` stops after 10
    iterations, which can leave weights a few percent short of it. ``compress`` trains on weighted distinct rows."""

    reg_param: float = 0.01
    max_iter: int = 500
    tol: float = 1e-10
    compress: bool = False

    @staticmethod
    def converged(reg_param: float = 0.01, compress: bool = False) -> "TrainParams":
        return TrainParams(reg_param=reg_param, max_iter=1000, tol=1e-12, compress=compress)

    @staticmethod
    def early_stop(reg_param: float = 0.01) -> "TrainParams":
        return TrainParams(reg_param=reg_param, max_iter=10, tol=1e-6)


def logistic(params: TrainParams, features_col: str = "features", label_col: str = "label",
             weight_col: str | None = None) -> LogisticRegression:
    """The estimator: native standardisation, or pre-scaled weighted rows."""
    lr = LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        elasticNetParam=0.0,
        tol=params.tol,
        fitIntercept=True,
        standardization=weight_col is None,
        family="binomial",
    )
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def compress_rows(rows: DataFrame, spec: FeatureSpec = SALARY_FEATURES, label_col: str = "label") -> DataFrame:
    """Distinct (model inputs, label) with the number of rows holding them."""
    cols = [*spec.category_cols, *spec.numeric_cols, label_col]
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT_COL))


def fit_scaler(prepared: DataFrame, features_col: str = "features") -> ElementwiseProduct:
    """Divide each feature by its sample standard deviation over all rows.

    ``prepared`` holds weighted distinct rows; the moments are weighted by the
    row counts, so s_j is the plain sample standard deviation of the rows
    before they were collapsed. A constant feature gets factor 0 (its weight is 0).
    """
    row = prepared.select(
        Summarizer.metrics("sum", "normL2").summary(F.col(features_col), F.col(WEIGHT_COL)).alias("s"),
        F.sum(WEIGHT_COL).alias("w"),
    ).first()
    stats, total = row["s"], float(row["w"])
    sums = stats["sum"].toArray()
    squares = stats["normL2"].toArray() ** 2
    factors = []
    for sx, sxx in zip(sums, squares):
        var = (sxx - sx * sx / total) / (total - 1.0) if total > 1 else 0.0
        factors.append(1.0 / var ** 0.5 if var > 0 else 0.0)
    return ElementwiseProduct(scalingVec=Vectors.dense(factors), inputCol=features_col, outputCol=SCALED_COL)


def solver_input(prepared: DataFrame, features_col: str = "features", label_col: str = "label",
                 scaler: ElementwiseProduct | None = None) -> tuple[DataFrame, ElementwiseProduct | None]:
    """The rows the solver reads: scaled weighted distinct rows, or plain rows.

    Rows with a ``row_count`` column are weighted distinct rows and are
    pre-scaled (the scaler is fitted when not given); plain rows are left
    for Spark to standardise.
    """
    if WEIGHT_COL in prepared.columns:
        scaler = scaler or fit_scaler(prepared, features_col)
        data = scaler.transform(prepared.select(features_col, label_col, WEIGHT_COL)).select(
            SCALED_COL, label_col, WEIGHT_COL)
        return data, scaler
    return prepared.select(features_col, label_col), None


def fit_solver_input(data: DataFrame, params: TrainParams, label_col: str = "label",
                     features_col: str = "features") -> LogisticRegressionModel:
    """Fit on rows from ``solver_input`` (the caller decides their caching)."""
    if WEIGHT_COL in data.columns:
        return logistic(params, SCALED_COL, label_col, WEIGHT_COL).fit(data)
    return logistic(params, features_col, label_col).fit(data)


def fit_logistic(prepared: DataFrame, params: TrainParams = TrainParams(),
                 features_col: str = "features", label_col: str = "label",
                 scaler: ElementwiseProduct | None = None
                 ) -> tuple[ElementwiseProduct | None, LogisticRegressionModel]:
    """Fit on prepared rows; returns the scaling stage (None when Spark
    standardises) and the classifier. The solver itself caches its rows for
    the iterations."""
    data, scaler = solver_input(prepared, features_col, label_col, scaler)
    return scaler, fit_solver_input(data, params, label_col, features_col)


def prepare_compressed(prep: PipelineModel, labelled_rows: DataFrame,
                       spec: FeatureSpec = SALARY_FEATURES) -> DataFrame:
    """Weighted distinct training rows with their feature vectors."""
    return prep.transform(compress_rows(labelled_rows, spec)).select(spec.features_col, "label", WEIGHT_COL)


def prepare_training(prep: PipelineModel, labelled_rows: DataFrame, params: TrainParams,
                     spec: FeatureSpec = SALARY_FEATURES) -> DataFrame:
    """Training rows for ``fit_logistic``: weighted distinct rows when compressing."""
    if params.compress:
        return prepare_compressed(prep, labelled_rows, spec)
    return prep.transform(labelled_rows).select(spec.features_col, "label")


def fit_classifier(clean_rows: DataFrame, labelled_rows: DataFrame, params: TrainParams = TrainParams(),
                   spec: FeatureSpec = SALARY_FEATURES, prep: PipelineModel | None = None) -> PipelineModel:
    """Fit the preparation on ``clean_rows`` (unless a fitted ``prep`` is given)
    and the classifier on ``labelled_rows``.

    Returns one ``PipelineModel`` that scores raw rows. ``labelled_rows``
    carries a double ``label``.
    """
    prep = prep or fit_preparation(clean_rows, spec)
    scaler, lr = fit_logistic(prepare_training(prep, labelled_rows, params, spec), params, spec.features_col)
    return PipelineModel(stages=[*prep.stages, *([scaler] if scaler else []), lr])


def unscaled_weights(scaler: ElementwiseProduct | None, lr: LogisticRegressionModel) -> list[float]:
    """Weights on the unscaled features: w_j = v_j / s_j."""
    v = lr.coefficients.toArray()
    if scaler is None:
        return v.tolist()
    return (v * scaler.getScalingVec().toArray()).tolist()


def classifier_of(model: PipelineModel) -> LogisticRegressionModel:
    last = model.stages[-1]
    if not isinstance(last, LogisticRegressionModel):
        raise ValueError("the pipeline does not end in a logistic-regression model")
    return last


def scaler_of(model: PipelineModel) -> ElementwiseProduct | None:
    for st in model.stages:
        if isinstance(st, ElementwiseProduct):
            return st
    return None


def preparation_of(model: PipelineModel) -> PipelineModel:
    return PipelineModel(stages=[s for s in model.stages
                                 if not isinstance(s, (LogisticRegressionModel, ElementwiseProduct))])


def coefficients(model: PipelineModel, spec: FeatureSpec = SALARY_FEATURES) -> list[tuple[int, str, float]]:
    """(slot, feature name, weight) with slot -1 the intercept; names are
    "column=value" for category slots and the column name for numerics."""
    lr = classifier_of(model)
    weights = unscaled_weights(scaler_of(model), lr)
    rows = [(-1, "intercept", float(lr.intercept))]
    for (slot, source, value), w in zip(layout(preparation_of(model), spec), weights):
        rows.append((slot, f"{source}={value}" if value is not None else source, float(w)))
    return rows


def coefficient_frame(spark: SparkSession, model: PipelineModel, spec: FeatureSpec = SALARY_FEATURES) -> DataFrame:
    return spark.createDataFrame(coefficients(model, spec), "slot int, feature string, weight double")


def score(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Margin b + w.x, probability of the positive class and the 0/1 prediction.

    Rows whose categories the vocabularies lack are left out (the indexer
    skips them). Everything runs as JVM expressions inside the scan's stage.
    """
    out = model.transform(rows)
    return out.select(
        *keep,
        vector_to_array(F.col("rawPrediction"))[1].alias("margin"),
        vector_to_array(F.col("probability"))[1].alias("probability"),
        F.col("prediction"),
    )


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Persist preparation and classifier together; an existing path is an
    error unless ``overwrite`` is set."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
