"""Column expressions shared by the operators and jobs."""

from incomelens.functions.columns import (
    CLEANED_COLUMNS,
    CATEGORY_COLUMNS,
    ENCODED_COLUMNS,
    FEATURE_CATEGORY_COLUMNS,
    FEATURE_NUMERIC_COLUMNS,
    MISSING_MARKER,
    bad_columns,
    canonical_text,
    is_clean,
    is_missing,
    salary_label,
    score_split,
    trim_spaces,
    utc_day,
)

__all__ = [
    "CLEANED_COLUMNS",
    "CATEGORY_COLUMNS",
    "ENCODED_COLUMNS",
    "FEATURE_CATEGORY_COLUMNS",
    "FEATURE_NUMERIC_COLUMNS",
    "MISSING_MARKER",
    "bad_columns",
    "canonical_text",
    "is_clean",
    "is_missing",
    "salary_label",
    "score_split",
    "trim_spaces",
    "utc_day",
]
