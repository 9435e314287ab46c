"""Row cleaning: the missing-marker filter and its quarantine.

A row is clean when none of the checked columns is NULL or equal to the
marker after trimming spaces. Cleaning is a single narrow ``where`` that
fuses into the scan's codegen stage; it never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incomelens.functions import CLEANED_COLUMNS, MISSING_MARKER, bad_columns, is_clean, is_missing


def filter_marker(df: DataFrame, column: str, marker: str = MISSING_MARKER) -> DataFrame:
    """Keep rows whose column is non-NULL and not the marker once spaces are trimmed."""
    return df.where(~is_missing(column, marker))


def clean_rows(
    df: DataFrame, columns: Sequence[str] = CLEANED_COLUMNS, marker: str = MISSING_MARKER
) -> DataFrame:
    """Drop rows where any of the columns is missing; surviving values stay untrimmed."""
    return df.where(is_clean(columns, marker))


def quarantine_rows(
    df: DataFrame,
    columns: Sequence[str] = CLEANED_COLUMNS,
    marker: str = MISSING_MARKER,
    reason_col: str = "bad_columns",
) -> DataFrame:
    """The rows ``clean_rows`` removes, with the failing columns as an array."""
    return df.where(~is_clean(columns, marker)).withColumn(reason_col, bad_columns(columns, marker))


def with_status(
    df: DataFrame,
    columns: Sequence[str] = CLEANED_COLUMNS,
    marker: str = MISSING_MARKER,
) -> DataFrame:
    """Tag every row "clean" or "quarantined" with its failing columns (empty when clean)."""
    bad: Column = bad_columns(columns, marker)
    return df.withColumn("bad_columns", bad).withColumn(
        "status", F.when(F.size("bad_columns") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
    )
