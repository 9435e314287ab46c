"""Line-level parsing of delimited exports.

A line is blank when empty, junk when it starts with "|", and the first
other line of a file is its header. Fields split at commas; a double quote
opens a quoted field only as the field's first character, and the field then
runs to the closing quote (commas inside are data) and on to the next comma.
The tokenizer is one regular expression evaluated by Spark
(``regexp_extract_all``) over the line with a comma prepended, so parsing
stays inside whole-stage codegen:

    ,("[^"]*(?:"|$)[^,]*|[^,]*)

Every field is a match that starts at its separating comma, so empty fields
count, matches are never empty, and commas inside a quoted field are
consumed by the quoted alternative before they can start a field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incomelens.session import scratch_path

FIELD_PATTERN = r',("[^"]*(?:"|$)[^,]*|[^,]*)'

# Columns of a census export, in file order, with their types.
EXPORT_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("age", T.IntegerType()),
    ("workclass", T.StringType()),
    ("fnlwgt", T.LongType()),
    ("education", T.StringType()),
    ("education_num", T.IntegerType()),
    ("marital_status", T.StringType()),
    ("occupation", T.StringType()),
    ("relationship", T.StringType()),
    ("sex", T.StringType()),
    ("capital_gain", T.IntegerType()),
    ("capital_loss", T.IntegerType()),
    ("hours_per_week", T.IntegerType()),
    ("native_country", T.StringType()),
    ("salary", T.StringType()),
)


def split_fields(line: str | Column) -> Column:
    """array<string> of the raw fields of a line (quotes still on quoted fields)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Drop the quotes of a quoted field; other fields pass unchanged."""
    return F.regexp_replace(field, r'^"([^"]*)"?', "$1")


def classify_lines(lines: DataFrame, n_columns: int = len(EXPORT_COLUMNS)) -> DataFrame:
    """Tag each line blank, junk, header, data or malformed; add n_fields.

    Repeated (file_name, line_no) rows count once and one final carriage
    return is dropped. The header of each file is found through a per-file
    minimum. These positions, one row per file, are written first: Spark then
    knows their size and, while they are few, broadcasts them, so that a large
    file's lines need not meet in one place.
    """
    spark = lines.sparkSession
    base = lines.dropDuplicates(["file_name", "line_no"]).withColumn(
        "line", F.regexp_replace("line", "\r\\z", "")
    )
    blank = F.col("line") == ""
    junk = F.col("line").startswith("|")
    headers = (
        base.where(~blank & ~junk).groupBy("file_name").agg(F.min("line_no").alias("_header_no"))
    )
    path = scratch_path(spark, "export-headers")
    headers.write.parquet(path)
    tagged = base.join(spark.read.schema(headers.schema).parquet(path), on="file_name", how="left").withColumn("fields", split_fields("line"))
    n_fields = F.size("fields")
    kind = (
        F.when(blank, F.lit("blank"))
        .when(junk, F.lit("junk"))
        .when(F.col("line_no") == F.col("_header_no"), F.lit("header"))
        .when(n_fields == n_columns, F.lit("data"))
        .otherwise(F.lit("malformed"))
    )
    return tagged.withColumn("kind", kind).withColumn("n_fields", n_fields.cast("int")).drop("_header_no")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: n_lines and the count of each kind."""
    def n(k: str) -> Column:
        return F.count(F.when(F.col("kind") == k, F.lit(1))).alias(k)
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), n("blank"), n("junk"), n("header"), n("data"), n("malformed")
    )


def parse_fields(data_lines: DataFrame, columns: Sequence[tuple[str, T.DataType]] = EXPORT_COLUMNS) -> DataFrame:
    """Typed columns from the fields of well-formed data lines.

    An empty field is NULL; string fields keep their padding; numeric fields
    are read without surrounding spaces as whole numbers, else NULL.
    """
    out = []
    for i, (name, dtype) in enumerate(columns):
        raw = unquote(F.col("fields")[i])
        value = F.when(raw == "", F.lit(None)).otherwise(raw)
        if isinstance(dtype, T.StringType):
            out.append(value.alias(name))
        else:
            out.append(F.when(F.trim(value, F.lit(" ")).rlike(r"^[+-]?[0-9]+$"),
                              F.trim(value, F.lit(" ")).try_cast(dtype)).alias(name))
    return data_lines.select("file_name", "line_no", *out)
