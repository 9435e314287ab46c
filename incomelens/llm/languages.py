"""Language of documents, seen as mixtures of languages.

Each language has a distribution over three-byte n-grams of lower-case text.
Expectation-maximisation finds the proportions in which languages explain the
n-grams of a text. The set of languages is then chosen by likelihood less a
penalty for each language, and the text is said to be in the set's largest one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType

from incomelens.sources.tables import read_table

UNKNOWN = "und"
_SLOTS = 1 << 16
#: ASCII characters that are not letters become spaces; bytes of other characters stay.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the n-grams of a text and how often each occurs."""
    raw = np.frombuffer(b" " + b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    codes = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    return np.unique(codes, return_counts=True)


def mixture(likelihood: np.ndarray, counts: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Proportions of languages (columns) that explain n-grams (rows) best, and their log-likelihood."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(rounds if len(share) > 1 else 0):
        joint = likelihood * share
        share = (counts / joint.sum(1)) @ joint / counts.sum()
    return share, float(counts @ np.log(likelihood @ share))


def language_set(likelihood: np.ndarray, counts: np.ndarray, penalty: float) -> tuple[list[int], np.ndarray, float]:
    """Languages chosen for a text, largest first, the proportions of all languages, and the set's log-likelihood.

    A further language is taken while it raises the log-likelihood by more than
    ``penalty`` for each n-gram of the text.
    """
    share, _ = mixture(likelihood, counts)
    order = np.argsort(-share, kind="stable")
    chosen, best = 1, mixture(likelihood[:, order[:1]], counts)[1]
    while chosen < len(order) and share[order[chosen]] > penalty:
        more = mixture(likelihood[:, order[: chosen + 1]], counts)[1]
        if more - best <= penalty * counts.sum():
            break
        chosen, best = chosen + 1, more
    return order[:chosen].tolist(), share, best


def fit_languages(docs: DataFrame, most: int = 4000) -> tuple[list[str], np.ndarray]:
    """Learn n-gram probabilities of every ``lang`` from (doc_id, text, lang).

    About ``most`` documents of each language serve, drawn by a hash of their
    id, or all where there are fewer. Returns the languages and a matrix of
    n-gram slots by languages.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.empty((_SLOTS, 0))
    chance = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most / n))])
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chance[F.col("lang")] * (1 << 20))
    names = sorted(sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_SLOTS, len(names)), np.int64)
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                slots, n = ngrams(text)
                total[slots, names.index(lang)] += n
        slot, lang = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(lang), pa.array(total[slot, lang])], ["slot", "lang", "n"])

    rows = drawn.select("text", "lang").mapInArrow(count, "slot long, lang long, n long").groupBy("slot", "lang").agg(F.sum("n").alias("n")).toPandas()
    total = np.full((_SLOTS, len(names)), 0.1)
    total[rows["slot"], rows["lang"]] += rows["n"]
    return names, total / total.sum(0)


def predict_languages(docs: DataFrame, names: list[str], model: np.ndarray, penalty: float = 0.05) -> DataFrame:
    """Predict the language of every text, from the text alone.

    Returns all columns of ``docs`` with lang_pred, score, languages and
    explained, which replace columns of that name. ``languages`` lists the chosen
    set, ``lang_pred`` is its largest member and ``score`` that one's share of the
    text. ``explained`` tells whether the set makes the text likelier than equal
    chances for all n-grams do, so that a text in none of the languages is told
    from one that several share. A text that is null or has no letter is "und"
    with score 0 and not explained.
    """
    docs, model = docs.drop("lang_pred", "score", "languages", "explained"), model.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, sets, explained = [], [], [], []
            for text in batch.column("text").to_pylist():
                chosen, share, likely = [], np.zeros(1), False
                if names and text and any(map(str.isalpha, text)):
                    slots, n = ngrams(text)
                    chosen, share, best = language_set(model[slots].astype(float), n, penalty)
                    likely = bool(best > -math.log(_SLOTS) * n.sum())
                langs.append(names[chosen[0]] if chosen else UNKNOWN)
                scores.append(min(1.0, float(share[chosen[0]])) if chosen else 0.0)
                sets.append([names[i] for i in chosen])
                explained.append(likely)
            found = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, pa.list_(pa.string())), pa.array(explained, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *added.names])

    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("languages", ArrayType(StringType())), StructField("explained", BooleanType())])
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four documents; the fourth is marked as held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    names, model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", "text"), names, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
