"""SentencePiece ids of whole documents, giant ones encoded in parallel parts.

A piece can lie across the place where a giant document is cut, and which one
does depends on the text before it. So each part first says, for every piece
that may lie across its beginning and every one that may lie across its end,
whether an encoding of the part joins the two: a matrix of scores, 0 for yes and
minus infinity for no. Max-plus products of these matrices, which may be grouped
in any way, follow the encoding through the document and leave one piece for
each cut. The parts are then encoded on their own between those pieces, and
their ids put together are those of the whole document.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.sources.tables import read_table

PART = 65_536
_REACH = 16


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Read a model file on the driver; its content, half a megabyte, travels with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@functools.lru_cache(maxsize=2)
def inventory(model: bytes) -> frozenset[str]:
    """Texts of all pieces, with spaces as spaces."""
    sp = processor(model)
    return frozenset(sp.id_to_piece(i).replace("▁", " ") for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i)))


def encode_texts(model: bytes, texts: list[str]) -> list[list[int]]:
    """Ids of whole texts, on the calling thread: Spark has a task for every core already."""
    return processor(model).encode(texts, num_threads=1)


def decode_texts(model: bytes, ids: list[list[int]]) -> list[str]:
    return processor(model).decode(ids, num_threads=1)


def encode_inside(model: bytes, texts: list[str]) -> list[list[int]]:
    """Ids of texts that go on from other text: no space is put before them.

    A line break never joins its neighbours, so the two ids that it takes with
    the space before it can be cut off.
    """
    return [ids[2:] for ids in encode_texts(model, ["\n" + x for x in texts])]


def across(model: bytes, text: str, cut: int) -> list[tuple[int, int]]:
    """Start and end of every piece that may hold the last character before ``cut``."""
    known = inventory(model)
    return [(i, j) for i in range(max(0, cut - _REACH), cut) for j in range(cut, min(len(text), i + _REACH) + 1) if j - i == 1 or text[i:j] in known]


def outer_pieces(model: bytes, text: str, start: int, stop: int) -> tuple[int, int]:
    """Where the first piece of an encoding of ``text[start:stop]`` ends and where the last one starts."""
    sp = processor(model)
    ids = encode_inside(model, [text[start:stop]])[0] if start else encode_texts(model, [text[:stop]])[0]
    size = lambda i: 1 if sp.is_byte(i) else len(sp.id_to_piece(i))
    return start + size(ids[0]), stop - size(ids[-1])


def transfer(model: bytes, text: str, begin: int | None, end: int | None) -> tuple[list, list, np.ndarray]:
    """Pieces across ``begin``, pieces across ``end``, and the scores of encodings that join them.

    None stands for the beginning or end of the document. Between two places an
    encoding is unique, so it shows which first piece goes with which last one.
    Pieces never reach over the start of a word; where the part has one, the two
    ends do not depend on each other.
    """
    text = text.replace("▁", " ")
    starts = [(0, 0)] if begin is None else across(model, text, begin)
    ends = [(len(text), len(text))] if end is None else across(model, text, end)
    row, column = {x: i for i, x in enumerate(starts)}, {x: i for i, x in enumerate(ends)}
    froms, tos = sorted({a for a, _ in starts}), sorted({b for _, b in ends})
    low, high = begin or 0, len(text) if end is None else end
    begins_word = lambda i: text[i] == " " and text[i - 1] != " "
    first = next(filter(begins_word, range(max(1, low), high)), None)
    last = next(filter(begins_word, range(high - 1, max(0, low - 1), -1)), None)
    if first is None:
        joined = [(a, outer_pieces(model, text, a, b), b) for a in froms for b in tos]
        pairs = [((a, x), (y, b)) for a, (x, y), b in joined]
    else:
        heads = [(a, outer_pieces(model, text, a, first)[0]) for a in froms] if begin is not None else starts
        tails = [(outer_pieces(model, text, last, b)[1], b) for b in tos] if end is not None else ends
        pairs = [(a, b) for a in heads for b in tails]
    score = np.full((len(starts), len(ends)), -np.inf)
    for a, b in pairs:
        a, b = starts[0] if begin is None else a, ends[0] if end is None else b
        if a in row and b in column:
            score[row[a], column[b]] = 0
    return starts, ends, score


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Best score of every way from the rows of ``a`` to the columns of ``b``."""
    return (a[:, :, None] + b[None]).max(1)


def follow(scores: list[np.ndarray]) -> list[int]:
    """Which piece lies across each cut, given the matrices of all parts in order."""
    ahead = [scores[0]]
    for score in scores[1:]:
        ahead.append(max_plus(ahead[-1], score))
    at, chosen = 0, []
    for before, score in zip(ahead[-2::-1], scores[:0:-1]):
        at = int(np.argmax(before[0] + score[:, at]))
        chosen.append(at)
    return chosen[::-1]


def _transfers(model: bytes, part: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, k, count, text in zip(batch["doc_id"], batch["part"], batch["parts"], batch["text"]):
                shift = max(0, k * part - _REACH)
                _, ends, score = transfer(model, text, None if k == 0 else k * part - shift, None if k == count - 1 else (k + 1) * part - shift)
                rows.append((doc, k, [b + shift for _, b in ends], score.shape[0], score.ravel()))
            yield pd.DataFrame(rows, columns=["doc_id", "part", "ends", "rows", "score"])

    return run


def _spans(group: pd.DataFrame) -> pd.DataFrame:
    """Where each part of one document begins and ends, from the matrices of its parts."""
    group = group.sort_values("part")
    chosen = follow([s.reshape(n, -1) for s, n in zip(group["score"], group["rows"])])
    stops = [int(e[i]) for e, i in zip(group["ends"], [*chosen, 0])]
    return pd.DataFrame({"doc_id": group["doc_id"], "part": group["part"], "start": [0, *stops[:-1]], "stop": stops})


def parted(docs: DataFrame, model: bytes, part: int = PART) -> DataFrame:
    """Cut texts of more than ``part`` characters between pieces: (doc_id, part, inside, text)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    giant = docs.where(F.length("text") > part)
    count = F.ceil(F.length("text") / part)
    at = lambda k: F.greatest(k * part - _REACH, F.lit(0))
    slices = F.transform(F.sequence(F.lit(0).cast("long"), count - 1), lambda k: F.col("text").substr((at(k) + 1).cast("int"), ((k + 1) * part + _REACH - at(k)).cast("int")))
    cut = giant.select("doc_id", count.alias("parts"), F.posexplode(slices).alias("part", "text"))
    scores = cut.mapInPandas(_transfers(model, part), "doc_id long, part long, ends array<long>, rows int, score array<double>")
    spans = scores.groupBy("doc_id").applyInPandas(_spans, "doc_id long, part long, start long, stop long")
    own = F.transform("spans", lambda s: F.struct(s.part.alias("part"), F.col("text").substr((s.start + 1).cast("int"), (s.stop - s.start).cast("int")).alias("text")))
    joined = giant.join(spans.groupBy("doc_id").agg(F.collect_list(F.struct("part", "start", "stop")).alias("spans")), "doc_id")
    parts = joined.select("doc_id", F.explode(own).alias("own")).select("doc_id", "own.part", F.col("own.part") > 0, "own.text")
    return docs.where(F.length("text") <= part).select("doc_id", F.lit(0).cast("long").alias("part"), F.lit(False).alias("inside"), "text").union(parts)


def encode_documents(docs: DataFrame, model: bytes, part: int = PART) -> DataFrame:
    """Ids of every text: (doc_id, part, ids, decodes).

    Texts of up to ``part`` characters have one part; the ids of all parts in
    order are those of the text. Null texts count as empty and have no ids.
    ``decodes`` tells whether decoding gives back the text of the part; the one
    character that does not come back is U+2581, which the model reads as a space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = encode_texts(model, ["\n"])[0]
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                some = batch.slice(lo, 500)
                inside, texts = some.column("inside").to_pylist(), some.column("text").to_pylist()
                ids = encode_texts(model, ["\n" * own + x for own, x in zip(inside, texts)])
                ids = [x[2 * own :] for own, x in zip(inside, ids)]
                back = decode_texts(model, [first * own + x for own, x in zip(inside, ids)])
                back = [x[own:] for own, x in zip(inside, back)]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("part"), pa.array(ids, pa.list_(pa.int32())), pa.array([a == b for a, b in zip(back, texts)], pa.bool_())], ["doc_id", "part", "ids", "decodes"])

    return parted(docs, model, part).mapInArrow(run, "doc_id long, part long, ids array<int>, decodes boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Texts of documents from the parts that :func:`encode_documents` returns: (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [[i for own in sorted(x, key=lambda p: p["part"]) for i in own["ids"]] for x in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(decode_texts(model, ids), pa.string())], ["doc_id", "text"])

    return encoded.groupBy("doc_id").agg(F.collect_list(F.struct("part", "ids")).alias("parts")).mapInArrow(run, "doc_id long, text string")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of all documents, checked by decoding them."""
    return encode_documents(read_table(spark, tables_dir, "documents"), piece_model(tokenizer_dir))
