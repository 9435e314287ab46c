"""CSV scans: a header line and type inference, as a delimited export is read.

No whitespace option is set, so padded values stay as stored (" x" and "x"
are different categories) and a padded number may infer as double. Give
``schema`` to skip the two inference jobs on large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from incomelens.operators.cleaning import clean_rows


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None) -> DataFrame:
    """Scan CSV files with a header line; infer column types unless ``schema`` is given."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def load_census_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None) -> DataFrame:
    """A census export scanned with header and inference, missing-marker rows dropped."""
    return clean_rows(read_csv(spark, path, schema))
