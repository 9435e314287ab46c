"""Feature preparation: category vocabularies, indexing, one-hot blocks, assembly.

Preparation is a fitted ``pyspark.ml`` pipeline: one multi-column
``StringIndexer`` (a single scan learns every vocabulary), one multi-column
``OneHotEncoder`` and a ``VectorAssembler``. Vocabularies are
ordered by frequency, ties by value, and the last (rarest) value of each
column is the all-zero block. Transforms are JVM expressions; no row data is
collected; only the vocabularies themselves reach the driver.

An encoder names its slots after the category values that the index column's
metadata lists, and it refuses an empty name. A stage between indexer and encoder
therefore passes the plain numbers on without that list, so that an empty string
is a category like any other. :func:`layout` names the slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.functions import FEATURE_CATEGORY_COLUMNS, FEATURE_NUMERIC_COLUMNS


def index_col(c: str) -> str:
    return f"{c}_index"


def onehot_col(c: str) -> str:
    return f"{c}_onehot"


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns become features, in which order, and how unseen values behave.

    ``handle_invalid`` applies to categories absent from the fitted
    vocabulary (and NULLs): "skip" leaves the row out, "error" fails the job,
    "keep" maps it to an extra all-zero slot.
    """

    category_cols: tuple[str, ...] = FEATURE_CATEGORY_COLUMNS
    numeric_cols: tuple[str, ...] = FEATURE_NUMERIC_COLUMNS
    handle_invalid: str = "skip"
    features_col: str = "features"


SALARY_FEATURES = FeatureSpec()


def fit_indexer(df: DataFrame, cols: Sequence[str], handle_invalid: str = "error") -> StringIndexerModel:
    """Frequency-ordered vocabularies of ``cols`` in one pass over ``df``."""
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[index_col(c) for c in cols],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    ).fit(df)


def position_col(c: str) -> str:
    return f"{c}_position"


def fit_encoder(indexed: DataFrame, cols: Sequence[str], handle_invalid: str = "error") -> PipelineModel:
    """One-hot blocks of n - 1 slots for the indexed ``cols`` (last value all zeros).

    The number of categories comes from the indexer's metadata, so no row is read.
    A column with a single category is an error.
    """
    sizes = {c: len(indexed.schema[index_col(c)].metadata["ml_attr"].get("vals", [])) for c in cols}
    single = [c for c, n in sizes.items() if n < 2]
    if single:
        raise ValueError(f"{', '.join(single)}: a single category has no one-hot block")
    numbers = ", ".join(f"`{index_col(c)}` + 0D AS `{position_col(c)}`" for c in cols)
    last = indexed.sparkSession.createDataFrame([[n - 1.0 for n in sizes.values()]], ", ".join(f"`{position_col(c)}` double" for c in cols))
    encoder = OneHotEncoder(
        inputCols=[position_col(c) for c in cols],
        outputCols=[onehot_col(c) for c in cols],
        dropLast=True,
        handleInvalid=handle_invalid,
    ).fit(last)
    return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, {numbers} FROM __THIS__"), encoder])


def fit_preparation(df: DataFrame, spec: FeatureSpec = SALARY_FEATURES) -> PipelineModel:
    """Fit vocabularies and blocks on ``df`` and assemble ``spec.features_col``."""
    indexer = fit_indexer(df, spec.category_cols, spec.handle_invalid)
    return with_assembler([indexer], df, spec)


def with_assembler(indexers: list[StringIndexerModel], df: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """The whole preparation from fitted indexers; ``df`` gives the columns, its rows are not read."""
    encoder = fit_encoder(PipelineModel(stages=indexers).transform(df), spec.category_cols, "keep" if spec.handle_invalid == "keep" else "error")
    assembler = VectorAssembler(
        inputCols=[onehot_col(c) for c in spec.category_cols] + list(spec.numeric_cols),
        outputCol=spec.features_col,
        handleInvalid="error",
    )
    return PipelineModel(stages=[*indexers, *encoder.stages, assembler])


def blocks_of_width(spark: SparkSession, widths: dict[str, int], spec: FeatureSpec) -> PipelineModel:
    """One-hot blocks of given widths, assembled with the numeric columns; a position past its block is all zeros."""
    last = spark.createDataFrame([[n - 1.0 for n in widths.values()]], ", ".join(f"`{position_col(c)}` double" for c in widths))
    encoder = OneHotEncoder(inputCols=[position_col(c) for c in widths], outputCols=[onehot_col(c) for c in widths], handleInvalid="keep").fit(last)
    assembler = VectorAssembler(inputCols=[onehot_col(c) for c in widths] + list(spec.numeric_cols), outputCol=spec.features_col)
    return PipelineModel(stages=[encoder, assembler])


def vocabularies(model: PipelineModel | StringIndexerModel) -> dict[str, list[str]]:
    """Column -> ordered vocabulary of a fitted preparation (one or several indexers)."""
    stages = [model] if isinstance(model, StringIndexerModel) else [
        s for s in model.stages if isinstance(s, StringIndexerModel)]
    out: dict[str, list[str]] = {}
    for idx in stages:
        cols = idx.getInputCols() if idx.isSet("inputCols") else [idx.getInputCol()]
        out.update(zip(cols, [list(v) for v in idx.labelsArray]))
    return out


def layout(model: PipelineModel, spec: FeatureSpec = SALARY_FEATURES) -> list[tuple[int, str, str | None]]:
    """(slot, source column, category value or None) for every assembled slot."""
    vocab = vocabularies(model)
    slots: list[tuple[int, str, str | None]] = []
    for c in spec.category_cols:
        values = vocab[c]
        width = len(values) - 1 + (1 if spec.handle_invalid == "keep" else 0)
        for i in range(width):
            slots.append((len(slots), c, values[i] if i < len(values) else None))
    for c in spec.numeric_cols:
        slots.append((len(slots), c, None))
    return slots


def layout_frame(spark: SparkSession, model: PipelineModel, spec: FeatureSpec = SALARY_FEATURES) -> DataFrame:
    """The slot layout as a DataFrame: slot, source, value."""
    return spark.createDataFrame(layout(model, spec), "slot int, source string, value string")


def as_array(c: str):
    """A vector column as array<double> (JVM-side conversion)."""
    return vector_to_array(F.col(c), "float64")


def unseen_flags(df: DataFrame, model: PipelineModel | StringIndexerModel, cols: Sequence[str],
                 out_col: str = "unseen_columns") -> DataFrame:
    """Add array<string> of the ``cols`` whose value the fitted vocabularies lack.

    The check uses the fitted indexer itself with "keep", under which a value
    outside the vocabulary gets index len(vocabulary); the vocabularies travel
    inside the model, as they do for scoring.
    """
    vocab = vocabularies(model)
    probe_cols = [f"_probe_{c}" for c in cols]
    probe = StringIndexerModel.from_arrays_of_labels(
        [list(vocab[c]) for c in cols], inputCols=list(cols), outputCols=probe_cols, handleInvalid="keep"
    )
    flagged = probe.transform(df)
    arr = F.filter(
        F.array(*[F.when(F.col(p) >= F.lit(float(len(vocab[c]))), F.lit(c)) for c, p in zip(cols, probe_cols)]),
        lambda x: x.isNotNull(),
    )
    return flagged.withColumn(out_col, arr).drop(*probe_cols)
