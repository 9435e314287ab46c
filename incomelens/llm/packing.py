"""Packing of token pieces into training sequences by first-fit decreasing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.llm.tokens import token_pieces, vocabulary
from incomelens.sources.tables import read_table

SEQUENCE = 2048
END = 1
_GROUP = 4000


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, longest first, each into the first bin with room.

    A tournament tree over the bins holds the most room below each node, so the
    first bin with room is found by walking down from the root.
    """
    leaves = 1 << max(1, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, node = sizes[i], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack(pieces: DataFrame, expected: int, capacity: int = SEQUENCE) -> DataFrame:
    """Place every piece, a row with its ``length``, in a sequence of ``capacity``.

    Adds sequence_id and offset to the columns of ``pieces``. Pieces are dealt
    at random, but repeatably, to groups of a few thousand that are packed
    each on its own; ``expected`` is about how many pieces there are and sets
    only the number of groups. A piece longer than ``capacity`` is an error.
    """
    groups = max(1, expected // _GROUP)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"])
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(group["pack_group"].to_numpy() << 32) | bins, offset=offsets).drop(columns="pack_group")

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(run, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: where every piece of a document lies."""
    docs = read_table(spark, tables_dir, "documents")
    placed = pack(token_pieces(docs, vocabulary(tokenizer_dir), SEQUENCE, END, digest=True), docs.count())
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
