"""Jobs over the delimited survey exports: file health, quarantine of malformed
lines, loading clean typed rows, and the schema a header-and-inference read gives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.operators import cleaning, csv_lines
from incomelens.plans.sql_fragments import CLEAN_WHERE
from incomelens.session import scratch_path
from incomelens.sources.exports import read_export_lines, write_export_files
from incomelens.sources.tables import CENSUS_CSV_LINES, read_table


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.classify_lines(read_table(spark, tables_dir, CENSUS_CSV_LINES))


def csv_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines that are blank, junk, header, well-formed data or malformed."""
    return csv_lines.file_summary(_classified(spark, tables_dir))


# Lines once per (file_name, line_no), one final carriage return dropped,
# classified as blank, junk, header, data (14 fields) or malformed.
CLASSIFIED_LINES_SQL = """
WITH l AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, regexp_replace(line, '\\r$', '') AS line
  FROM census_csv_lines
),
h AS (
  SELECT file_name, min(line_no) AS header_no FROM l
  WHERE line <> '' AND NOT starts_with(line, '|') GROUP BY file_name
),
f AS (
  SELECT l.*, h.header_no, regexp_extract_all(',' || line, ',("[^"]*(?:"|$)[^,]*|[^,]*)', 1) AS fields
  FROM l LEFT JOIN h USING (file_name)
)
SELECT file_name, line_no, line, fields, len(fields)::INT AS n_fields,
  CASE WHEN line = '' THEN 'blank' WHEN starts_with(line, '|') THEN 'junk'
       WHEN line_no = header_no THEN 'header' WHEN len(fields) = 14 THEN 'data' ELSE 'malformed' END AS kind
FROM f
"""

CSV_FILE_SUMMARY_SQL = f"""
SELECT file_name, count(*) AS n_lines,
  count(*) FILTER (WHERE kind = 'blank') AS blank, count(*) FILTER (WHERE kind = 'junk') AS junk,
  count(*) FILTER (WHERE kind = 'header') AS header, count(*) FILTER (WHERE kind = 'data') AS data,
  count(*) FILTER (WHERE kind = 'malformed') AS malformed
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY file_name
"""

CSV_MALFORMED_LINES_SQL = f"""
SELECT file_name, line_no, n_fields, line FROM ({CLASSIFIED_LINES_SQL}) WHERE kind = 'malformed'
"""


def _field_sql(i: int, name: str, numeric: str | None) -> str:
    raw = f"regexp_replace(fields[{i + 1}], '^\"([^\"]*)\"?', '\\1')"
    value = f"CASE WHEN {raw} = '' THEN NULL ELSE {raw} END"
    if numeric is None:
        return f"{value} AS {name}"
    t = f"trim({value}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {numeric}) END AS {name}"


_NUMERIC_SQL_TYPES = {"age": "INTEGER", "fnlwgt": "BIGINT", "education_num": "INTEGER", "capital_gain": "INTEGER",
                      "capital_loss": "INTEGER", "hours_per_week": "INTEGER"}

LOAD_CENSUS_EXPORTS_SQL = f"""
WITH rows AS (
  SELECT file_name, line_no,
  {", ".join(_field_sql(i, n, _NUMERIC_SQL_TYPES.get(n)) for i, (n, _) in enumerate(csv_lines.EXPORT_COLUMNS))}
  FROM ({CLASSIFIED_LINES_SQL}) WHERE kind = 'data'
)
SELECT * FROM rows WHERE {CLEAN_WHERE}
"""


def csv_malformed_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export lines that do not split into the 14 columns, written to a quarantine
    table and returned: file_name, line_no, n_fields, line."""
    malformed = _classified(spark, tables_dir).where(F.col("kind") == "malformed").select(
        "file_name", "line_no", "n_fields", "line")
    out_dir = out_dir or scratch_path(spark, "export-quarantine")
    malformed.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def load_census_exports(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Materialise the export files, read them back with their headers, quarantine
    malformed lines and return the clean typed rows with file_name and line_no.

    Under ``work_dir``: ``files/`` holds one text file per export,
    ``quarantine/`` the malformed lines and ``rows/`` the clean rows.
    """
    work_dir = work_dir or scratch_path(spark, "exports")
    files = write_export_files(read_table(spark, tables_dir, CENSUS_CSV_LINES), f"{work_dir}/files",
                               single_file=False)
    classified = csv_lines.classify_lines(read_export_lines(spark, files)).persist()
    try:
        classified.where(F.col("kind") == "malformed").select(
            "file_name", "line_no", "n_fields", "line").write.parquet(f"{work_dir}/quarantine")
        rows = csv_lines.parse_fields(classified.where(F.col("kind") == "data"))
        cleaning.clean_rows(rows).write.parquet(f"{work_dir}/rows")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{work_dir}/rows")


def census_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and nullability of the columns of the training exports.

    The training exports are the "survey_*" files. Blank and junk lines are
    skipped and the first other line of a file is its header. A column is "int"
    when all its non-empty fields are unpadded whole numbers in int range,
    "double" when all are decimal numbers, padded or not, and else "string".
    Lines with too few or too many fields count for the columns that they have.
    """
    lines = read_table(spark, tables_dir, CENSUS_CSV_LINES).where(F.col("file_name").startswith("survey_"))
    fields = csv_lines.classify_lines(lines).where("kind IN ('header', 'data', 'malformed')").select(
        "file_name", "kind", F.posexplode("fields").alias("at", "field"))
    value = csv_lines.unquote(F.col("field"))
    columns = fields.where("kind = 'header'").groupBy("at").agg(
        F.min_by(F.regexp_replace(value, "^\ufeff", ""), "file_name").alias("column"))
    whole = value.rlike("^[+-]?[0-9]+$") & value.try_cast("int").isNotNull()
    decimal = value.rlike(r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$")
    types = fields.where((F.col("kind") != "header") & (value != "")).groupBy("at").agg(
        F.when(F.every(whole), "int").when(F.every(decimal), "double").otherwise("string").alias("data_type"))
    return columns.join(types, "at", "left").select(
        (F.col("at") + 1).alias("position"), "column", F.coalesce("data_type", F.lit("string")).alias("data_type"),
        F.lit(True).alias("nullable"))

