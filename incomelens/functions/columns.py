"""Column expressions: missing markers, the salary label and text canon.

All of these are built-in Spark expressions (JVM side, whole-stage codegen)
except ``canonical_text``, which needs Unicode normalisation that Spark SQL
lacks and therefore runs as an Arrow-batched pandas UDF; callers apply it to
distinct values only.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The missing-value marker of the survey exports.
MISSING_MARKER = "?"

# Columns whose missing marker (or NULL) removes a row during cleaning.
CLEANED_COLUMNS = ("workclass", "occupation", "native_country")

# Category columns the preparation indexes and one-hot encodes; education is
# encoded but never assembled into the features.
ENCODED_COLUMNS = ("workclass", "education", "occupation", "marital_status", "relationship", "sex")

# Assembled feature layout: one-hot blocks in this order, then raw numerics.
FEATURE_CATEGORY_COLUMNS = ("workclass", "occupation", "relationship", "marital_status", "sex")
FEATURE_NUMERIC_COLUMNS = ("age", "education_num", "hours_per_week")

# Category columns of the survey tables (profiling reports).
CATEGORY_COLUMNS = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "sex",
    "native_country",
)

# Class names of the target after normalisation.
POSITIVE_CLASS = ">50K"
NEGATIVE_CLASS = "<=50K"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(_col(c))


def is_missing(c: str | Column, marker: str = MISSING_MARKER) -> Column:
    """True when the value is NULL or equals the marker after trimming spaces."""
    v = _col(c)
    return v.isNull() | (trim_spaces(v) == F.lit(marker))


def is_clean(columns: Sequence[str] = CLEANED_COLUMNS, marker: str = MISSING_MARKER) -> Column:
    """True when none of the columns is missing; one predicate for the whole row."""
    pred = F.lit(True)
    for c in columns:
        pred = pred & ~is_missing(c, marker)
    return pred


def bad_columns(columns: Sequence[str] = CLEANED_COLUMNS, marker: str = MISSING_MARKER) -> Column:
    """array<string> of the columns that are missing, in the given order."""
    flagged = F.array(*[F.when(is_missing(c, marker), F.lit(c)) for c in columns])
    return F.filter(flagged, lambda x: x.isNotNull())


def salary_label(c: str | Column = "salary") -> Column:
    """1.0 for ">50K", 0.0 for "<=50K", NULL otherwise.

    The stored value is trimmed of spaces and may end in one ".", so
    " >50K.", ">50K" and " >50K " all mean the positive class.
    """
    name = trim_spaces(c)
    return (
        F.when(name.isin(POSITIVE_CLASS, f"{POSITIVE_CLASS}."), F.lit(1.0))
        .when(name.isin(NEGATIVE_CLASS, f"{NEGATIVE_CLASS}."), F.lit(0.0))
        .otherwise(F.lit(None).cast(T.DoubleType()))
    )


def score_split(c: str | Column = "split") -> Column:
    """Score-log split name trimmed of spaces and lower-cased ("Test" is "test")."""
    return F.lower(trim_spaces(c))


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(micros_per_day)).cast("int"))


def _canonical_text_udf():
    # Built inside a factory so the UDF pickles by value: Python workers need
    # nothing from this package to run it.
    @F.pandas_udf(T.StringType())
    def canon(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda s: None if s is None else ud.normalize("NFC", s.strip()).casefold())

    return canon


def canonical_text(c: str | Column) -> Column:
    """Trim white space, apply Unicode NFC, then case-fold (pandas UDF)."""
    return _canonical_text_udf()(_col(c))
