"""Near-duplicate documents by weighted MinHash with darts.

A document is a bag of five-word shingles; a shingle that occurs c times owns a
region of weight c. Darts fall on weight and rank at a rate of one per unit of
area, at places that depend on the shingle alone, and every dart belongs to one
coordinate of the signature. A document keeps the earliest dart of each
coordinate among those that hit its regions. Only about k ln k darts are looked
at, however long the document is. Two documents agree in a coordinate with
the probability of their weighted Jaccard similarity.

Bands of the signature propose groups; within a group, similarity is computed
exactly on the shingles. Groups that hold the same documents are looked at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.llm.components import connected_components
from incomelens.llm.text import mix, plain, portions, rolling, word_hashes
from incomelens.session import checkpoint_dir, discard, scratch_path
from incomelens.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
_BLOCK = 4_000_000
_SALT = mix(np.arange(1, 1 << 16, dtype=np.uint64))
#: Chance that a unit of area holds at most 0, 1, ... darts.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])


def regions(words: np.ndarray) -> np.ndarray:
    """Unit regions of a document: one hash for each occurrence of each shingle."""
    if not len(words):
        return words
    shingles = np.sort(rolling(words, min(SHINGLE, len(words))))
    fresh = np.diff(shingles, prepend=shingles[:1] ^ np.uint64(1)) != 0
    at = np.arange(len(shingles))
    nth = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return np.where(nth == 0, shingles, mix(shingles + nth.astype(np.uint64)))


def signature(cells: np.ndarray, k: int = BANDS * ROWS) -> np.ndarray:
    """Earliest dart of each of ``k`` coordinates among the darts that hit ``cells``."""
    limit = (k * math.log(k) + 2 * k) / len(cells)
    while True:
        thrown = mix(cells[:, None] ^ _SALT[None, : math.ceil(limit)])
        darts = np.searchsorted(_POISSON, (thrown >> np.uint64(11)).ravel() * 2.0**-53)
        of = np.repeat(np.arange(thrown.size), darts)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(thrown.ravel()[of] + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        rank = ((of % thrown.shape[1]).astype(np.uint64) << np.uint64(40)) | (dart >> np.uint64(24))
        place = (dart & np.uint64(0xFFFFFF)) * np.uint64(k) >> np.uint64(24)
        hit = rank < np.uint64(limit * 2**40)
        found = np.sort(place[hit] << np.uint64(56) | rank[hit])
        first = np.flatnonzero(np.diff(found >> np.uint64(56), prepend=np.uint64(k)))
        if len(first) == k:
            return found[first]
        limit *= 2


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [plain(x and x.lower()) for x in batch.column(1).to_pylist()]
        for a, b in portions([len(x) for x in texts], 1 << 22):
            ids, bands, cells = [], [], []
            some = [i for i in range(a, b) if texts[i]]
            if not some:
                continue
            hashes = word_hashes(b" ".join(texts[i] for i in some))[2]
            cuts = np.cumsum([texts[i].count(b" ") + 1 for i in some])[:-1]
            for i, words in zip(some, np.split(hashes, cuts)):
                own = regions(words)
                ids.append(batch.column(0)[i].as_py())
                bands.append(rolling(signature(own), ROWS)[::ROWS].view(np.int64))
                cells.append(np.sort((own >> np.uint64(32)).astype("<u4")).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * BANDS, np.concatenate(bands)), pa.array(cells, pa.binary())],
                ["doc_id", "bands", "cells"],
            )


def similar_to(one: np.ndarray, values: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of ``one`` with every document that owns some of ``values``."""
    at = np.minimum(np.searchsorted(one, values), len(one) - 1)
    shared = np.bincount(owner, one[at] == values, len(sizes))
    return shared / (len(one) + sizes - shared)


def _link(similarity: float):
    """Join the documents of a group by as many links as connect them, comparing only what is not connected yet."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["rep"].to_numpy()
        cells = [np.frombuffer(x, "<u4") for x in group["cells"]]
        left, links = np.arange(len(ids)), []
        while len(left):
            queue, left = [left[0]], left[1:]
            root = queue[0]
            while queue and len(left):
                one = queue.pop()
                sizes = np.array([len(cells[i]) for i in left])
                close = (np.minimum(sizes, len(cells[one])) >= similarity * np.maximum(sizes, len(cells[one])))
                if not close.any():
                    continue
                near = left[close]
                values = np.concatenate([cells[i] for i in near])
                hit = near[similar_to(cells[one], values, np.repeat(np.arange(len(near)), sizes[close]), sizes[close]) >= similarity]
                links += [(ids[root], ids[i]) for i in hit]
                queue += hit.tolist()
                left = left[~np.isin(left, hit)]
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def near_copy_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents that a chain of near copies connects: rows (doc_id, group_id, kept).

    ``group_id`` is the smallest ``doc_id`` of the group and ``kept`` marks that
    document. Texts compare in lower case, by white-space separated words. A
    text of under five words is one shingle. Null texts and texts without words
    are near copies of nothing. The groups are found, and written, before this
    returns; the signatures, which take most space, are deleted again.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    signatures, result = scratch_path(spark, "signatures"), scratch_path(spark, "near-copies")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_sign, "doc_id long, bands array<long>, cells binary").withColumn("same", F.xxhash64("cells")).write.parquet(signatures)
    signed = spark.read.parquet(signatures)
    # Documents with the same shingles are one text as far as similarity goes; one of them stands for all.
    reps = signed.groupBy("bands", "same").agg(F.min("doc_id").alias("rep")).checkpoint()
    keys = reps.select("rep", F.posexplode("bands").alias("band", "value")).select("rep", F.xxhash64("band", "value").alias("key"))
    shared = (
        keys.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("rep").cast("decimal(20,0)")).alias("members"))
        .where("n > 1").groupBy("n", "members").agg(F.min("key").alias("key")).select("key").checkpoint()
    )
    members = keys.join(shared, "key").checkpoint()
    sized = members.join(signed.select(F.col("doc_id").alias("rep"), "cells"), "rep")
    # A large group is dealt out in blocks, every pair of blocks to a task of its own.
    blocks = members.join(signed.select(F.col("doc_id").alias("rep"), F.octet_length("cells").alias("size")), "rep").groupBy("key").agg(F.ceil(F.sum("size") / (4 * _BLOCK)).cast("int").alias("blocks")).checkpoint()
    pairs = (
        sized.join(blocks, "key")
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "rep", "cells")
    )
    links = pairs.groupBy("key", "i", "j").applyInPandas(_link(similarity), "a long, b long")
    groups = connected_components(links).withColumnRenamed("id", "rep")
    named = reps.join(groups, "rep", "left").select("bands", "same", F.coalesce("component", "rep").alias("group_id")).checkpoint()
    signed.select("doc_id", "bands", "same").join(named, ["bands", "same"]).select("doc_id", "group_id").write.parquet(result)
    discard(spark, signatures)
    found = spark.read.parquet(result)
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(found, "doc_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "doc_id")).withColumn("kept", F.col("doc_id") == F.col("group_id"))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near copies among all documents and mark the one to keep of each group."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))
