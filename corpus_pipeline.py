"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.llm import languages, near_copies, packing, secrets, substrings, tokens
from incomelens.session import scratch_path
from incomelens.sources.tables import read_table


def in_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the main language found; drop texts that no learned language explains, and keep those that several share."""
    found = languages.predict_languages(docs, *languages.fit_languages(docs))
    return found.where("explained").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return docs.join(near_copies.near_copy_groups(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds; drop documents of which nothing is left."""
    left = substrings.remove_repeats(docs)
    return left.where("n_removed = 0 OR n_removed < n_words").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents, cut and placed in sequences."""
    return packing.pack(tokens.token_pieces(docs, tokens.vocabulary(), packing.SEQUENCE, packing.END), docs.count())


STAGES = [
    ("language", in_known_languages),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below the session's checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
