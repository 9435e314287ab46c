"""Which tokens of two tokenizers end together, in texts and in a whole corpus.

A portion of texts becomes two Arrow tables, one for each tokenizer: the lists of
ids flattened, the parent of every id, its length in bytes, and from a running sum
the place where it ends in its text. A hash join on (text, end) finds the places
where tokens of both end. They cut the texts into groups, and each links two
tokens. Batches count the pairs of linked ids, and Spark adds the counts up.

The pairs of the whole corpus fit in every task: linked tokens end at the same
byte, so the shorter one is the end of the longer. An entry of a vocabulary has no
more ends than bytes, so there are at most as many pairs as both vocabularies have
bytes, some hundred thousand.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incomelens.llm.pieces import encode_inside, piece_model, processor
from incomelens.llm.text import portions
from incomelens.llm.tokens import encoder, vocabulary
from incomelens.llm.word_tokens import token_table
from incomelens.session import scratch_path
from incomelens.sources.tables import read_table

_PORTION = 1 << 18
_LONG = 1 << 16


@functools.lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> pa.Array:
    """Bytes that every piece stands for; none for pieces that stand for no text."""
    sp = processor(model)
    found = []
    for i in range(sp.get_piece_size()):
        piece = sp.id_to_piece(i)
        silent = sp.is_control(i) or sp.is_unknown(i)
        found.append(b"" if silent else bytes([int(piece[3:5], 16)]) if sp.is_byte(i) else piece.replace("▁", " ").encode())
    return pa.array(found, pa.binary())


@functools.lru_cache(maxsize=2)
def _labels(count: int) -> pa.Array:
    """Every id in decimal, followed by each of the four signs that can come after it."""
    return pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(count)], pa.binary())


def piece_ids(model: bytes, texts: list[str]) -> list[list[int]]:
    """Ids of whole texts. Long ones are encoded in parts, cut where a word starts, which no piece reaches over."""
    found = processor(model).encode([x if len(x) <= _LONG else "" for x in texts], num_threads=1)
    for k, text in enumerate(texts):
        if len(text) > _LONG:
            cuts, at = [0], _LONG
            while (at := text.find(" ", at)) > 0:
                if text[at - 1] in " ▁":
                    at += 1
                else:
                    cuts.append(at)
                    at += _LONG
            parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
            found[k] = list(chain(processor(model).encode(parts[0]), *(encode_inside(model, [x])[0] for x in parts[1:])))
    return found


def _placed(ids: np.ndarray, sizes: np.ndarray, entries: pa.Array, expected: list[bytes]) -> tuple[pa.Table, np.ndarray]:
    """Tokens with their parent, their end in it and their number; and which texts their bytes give back."""
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids, pa.int32()))
    flat, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    data = entries.take(flat)
    ends = pc.cumulative_sum(pc.binary_length(data).cast(pa.int64())).to_numpy()
    stops = np.append(0, ends)[lists.offsets.to_numpy()]
    joined = memoryview(data.buffers()[2] or b"").cast("B")
    same = np.array([joined[a:b] == x for a, b, x in zip(stops[:-1].tolist(), stops[1:].tolist(), expected)], bool)
    return pa.table({"parent": parent, "end": ends - stops[parent], "at": np.arange(len(parent)), "id": flat}), same


def _aligned(texts: list[str], ranks: bytes, model: bytes, digest: bool) -> dict[str, pa.Array]:
    expected = [(" " + x).encode() for x in texts]
    coder = encoder(ranks)
    first = [coder.encode_to_numpy(" " + x, disallowed_special=()) for x in texts]
    second = piece_ids(model, texts)
    sizes = [np.array([len(x) for x in side]) for side in (first, second)]
    ids = np.concatenate(first).astype(np.int32), np.fromiter(chain.from_iterable(second), np.int32, int(sizes[1].sum()))
    (a, same), (b, too) = (_placed(x, n, entries, expected) for x, n, entries in zip(ids, sizes, (token_table(ranks), piece_tokens(model))))
    usable = same & too & np.array([bool(x) for x in texts])
    a, b = (side.filter(pa.array(usable[side["parent"].to_numpy()])) for side in (a, b))
    a, b = (side.set_column(2, "at", pa.array(np.arange(side.num_rows))) for side in (a, b))
    links = a.join(b, ["parent", "end"], join_type="inner", right_suffix="_b", use_threads=False)

    places = np.zeros(a.num_rows, bool), np.zeros(b.num_rows, bool)
    for mark, column in zip(places, ("at", "at_b")):
        mark[links[column].to_numpy()] = True
    stops = [np.flatnonzero(mark) + 1 for mark in places]
    groups = [np.cumsum(mark) - mark for mark in places]
    n_a, n_b, n_links = (np.bincount(x, minlength=len(texts)) for x in (a["parent"].to_numpy(), b["parent"].to_numpy(), links["parent"].to_numpy()))

    count = max(len(token_table(ranks)), len(piece_tokens(model)))
    labels = np.empty(a.num_rows + b.num_rows, np.int64)
    labels[np.arange(a.num_rows) + np.append(0, stops[1])[groups[0]]] = a["id"].to_numpy() + count * places[0]
    closing = 2 * places[1].astype(np.int64)
    closing[np.cumsum(n_b)[usable] - 1] = 3
    labels[np.arange(b.num_rows) + stops[0][groups[1]]] = b["id"].to_numpy() + count * closing
    written = _labels(count).take(pa.array(labels))
    at = np.append(0, np.cumsum(pc.binary_length(written).to_numpy()))[np.append(0, np.cumsum(n_a + n_b))].tolist()
    data = memoryview(written.buffers()[2] or b"")
    shown = [hashlib.sha256(data[x:y]).hexdigest() if digest and x < y else str(data[x:y], "ascii") for x, y in zip(at[:-1], at[1:])]
    offsets = pa.array(np.append(0, np.cumsum(n_links)), pa.int32())
    pairs = {f"links_{x}": pa.ListArray.from_arrays(offsets, pa.array(side["id"].to_numpy()[mark])) for x, side, mark in zip("ab", (a, b), places)}
    return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_links), "groups": pa.array(shown, pa.string()), **pairs}


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, digest: bool = False) -> DataFrame:
    """Align the tokens of every whole text, read with a space before it.

    Returns doc_id, n_a and n_b (tokens of the byte-level and of the piece
    vocabulary), n_groups, groups, and the linked ids links_a and links_b in order.
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``, or is its SHA-256 with ``digest``. Texts
    that are null or empty, or that a tokenizer doesn't give back exactly, have no
    tokens, groups or links. Every row gives a row, also where ids repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop in portions(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist(), _PORTION):
                part = batch.slice(first, stop - first)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), **_aligned([x or "" for x in part.column(1).to_pylist()], ranks, model, digest)})
                pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links_a array<int>, links_b array<int>")


def _flat_links(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.Table]]:
    """Some rows at a time, from the first to before the last: the links of each row."""
    for first, stop in portions(pc.list_value_length(batch.column("links_a")).to_pylist(), _PORTION):
        a, b = (batch.column(x).slice(first, stop - first) for x in ("links_a", "links_b"))
        yield first, stop, pa.table({"row": pc.list_parent_indices(a).cast(pa.int64()), "a": pc.list_flatten(a), "b": pc.list_flatten(b)})


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: (a, b, n, best); ``best`` marks the highest count of a piece, ties included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, links in _flat_links(batch):
                counts = links.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
                yield from counts.rename_columns(["a", "b", "n"]).to_batches()

    counts = aligned.select("links_a", "links_b").mapInArrow(run, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counts.withColumn("best", (F.col("n") == F.max("n").over(Window.partitionBy("b"))).cast("long"))


def with_support(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add to every text how many of its links are the best of their piece, and the summed counts of its links."""
    known = pairs.select("a", "b", "n", "best").toArrow()
    kept = [c for c in aligned.columns if c not in ("links_a", "links_b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, links in _flat_links(batch):
                joined = links.join(known, ["a", "b"], join_type="inner", use_threads=False)
                sums = joined.group_by("row", use_threads=False).aggregate([("best", "sum"), ("n", "sum")])
                found = np.zeros((2, stop - first), np.int64)
                found[:, sums["row"].to_numpy()] = sums["best_sum"].to_numpy(), sums["n_sum"].to_numpy()
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(first, stop - first) for c in kept), *map(pa.array, found)], [*kept, "n_best", "count_sum"])

    schema = ", ".join(f"`{c}` {t}" for c, t in aligned.dtypes if c in kept)
    return aligned.mapInArrow(run, f"{schema}, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public tokenizers cut every document, and how usual its links are in the corpus."""
    path = scratch_path(spark, "aligned-tokens")
    docs = read_table(spark, tables_dir, "documents")
    align_tokens(docs, vocabulary(tokenizer_dir), piece_model(tokenizer_dir), digest=True).write.parquet(path)
    aligned = spark.read.parquet(path)
    found = with_support(aligned, count_pairs(aligned))
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
