"""Byte-level BPE over a whole corpus that encodes every distinct word once.

Texts are split into pre-tokens, here called words, and a portion of texts keeps
two things: its distinct words, and for every place in its texts the number of
the word that stands there. The words of all portions are shuffled so that equal
ones meet, each is encoded once, and the ids return to the portions that asked.
There they are put in the places of the words. A portion sends a word once
however often it occurs, so a very common word is no heavier than another.

Decoding looks ids up in the table of token bytes, which has a row for each entry
of the vocabulary.
"""

from __future__ import annotations

import functools
import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.llm.text import portions
from incomelens.llm.tokens import encoder, vocabulary
from incomelens.sources.tables import read_table

_SPACE, _LETTER, _NUMBER, _OTHER, _END = range(5)
#: Stands between texts that are split together; no valid text holds it.
_BETWEEN = "\ud800"
_SPLIT = 1 << 20
_PORTION = 1 << 24
_BUCKET = 1 << 23


@functools.lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Kind of every code point, asked from the tokenizer library so that both know the same characters."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_SPACE, r"\s"), (_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
        only = tiktoken.Encoding("one kind", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        kinds[np.frombuffer(only.decode(only.encode_ordinary(every)).encode("utf-32-le"), np.uint32)] = kind
    kinds[ord(_BETWEEN)] = _END
    return kinds


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokens of several texts in UTF-8, and how many each text has.

    The rule is that of ``tokens.PATTERN``: runs of letters, of numbers and of
    other signs, each with one space before it if there is one; an apostrophe
    with s, t, re, ve, m, ll or d; and white space, of which the last character
    before a run stands alone unless it is the space that goes with the run.
    """
    joined = _BETWEEN.join([*texts, ""])
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_kinds()[chars]
    starts = np.append(True, kinds[1:] != kinds[:-1]) | (kinds == _END)
    last = np.flatnonzero((kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & (kinds[1:] != _END))
    starts[last] = True
    starts[last[chars[last] == ord(" ")] + 1] = False
    quote = np.flatnonzero(starts & (chars == ord("'")))
    quote = quote[kinds[quote + 1] == _LETTER]
    size = np.isin(chars[quote + 1], [ord(x) for x in "stmd"]).astype(int)
    for first, second in ("re", "ve", "ll"):
        size[(chars[quote + 1] == ord(first)) & (chars[quote + 2] == ord(second))] = 2
    quote, size = quote[size > 0], size[size > 0]
    starts[quote + 1] = False
    starts[quote + 1 + size] = True
    at = np.flatnonzero(starts)
    width = 1 + (chars >= 0x80).astype(np.int8) + (chars >= 0x800) + (chars >= 0x10000)
    offsets = np.append(0, np.cumsum(width, dtype=np.int32))[np.append(at, len(chars))].astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode("utf-8", "surrogatepass"))])
    ends = kinds[at] == _END
    return words.filter(pa.array(~ends)), np.diff(np.flatnonzero(ends), prepend=-1) - 1


def _lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def _numbered(texts: pa.Array, buckets: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words ordered by bucket, the buckets' starts, the number of the word at every place, places of each text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    split = [split_words([x or "" for x in texts.slice(a, b - a).to_pylist()]) for a, b in portions([x + 1 for x in sizes], _SPLIT)]
    coded = pa.concat_arrays([x for x, _ in split]).dictionary_encode()
    bucket = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    number = np.empty(len(order), np.uint32)
    number[order] = np.arange(len(order), dtype=np.uint32)
    held, starts = np.unique(bucket[order], return_index=True)
    return coded.dictionary.take(pa.array(order)), np.stack([held.astype(np.int64), starts]), number[coded.indices.to_numpy()], np.concatenate([x for _, x in split])


def _portions(docs: DataFrame, buckets: int, places: bool) -> DataFrame:
    """The places, or else the distinct words, of every portion of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.columns
            for a, b in portions(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), _PORTION):
                words, (held, starts), numbers, counts = _numbered(texts.slice(a, b - a), buckets)
                key = [portion, zlib.crc32(numbers)]
                if places:
                    packed = zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes())
                    columns = [pa.array([x]) for x in key] + [_lists(np.array([0, b - a]), ids.slice(a, b - a)), _lists(np.array([0, b - a]), counts), pa.array([packed])]
                    yield pa.RecordBatch.from_arrays(columns, ["portion", "digest", "ids", "counts", "places"])
                elif len(held):
                    columns = [pa.array(held), *(pa.array(np.full(len(held), x)) for x in key), pa.array(starts), _lists(np.append(starts, len(words)), words)]
                    yield pa.RecordBatch.from_arrays(columns, ["bucket", "portion", "digest", "start", "words"])
                portion += 1
                pa.default_memory_pool().release_unused()

    schema = "ids array<long>, counts array<long>, places binary" if places else "start long, words array<binary>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ("" if places else "bucket long, ") + "portion long, digest long, " + schema)


def encode_texts(docs: DataFrame, ranks: bytes, finish: Callable[[pa.Table], pa.Table] | None = None, schema: str = "doc_id long, ids array<int>") -> DataFrame:
    """Ids of every whole text, without special tokens: (doc_id, ids).

    Null and empty texts have no ids; a repeated doc_id keeps a row for each of
    its texts; other columns are ignored. ``docs`` is read twice and has to give
    the same rows in the same order, as files and checkpoints do: if it does not,
    the job stops with an error. ``finish`` can turn the rows of a portion into
    others, of the given ``schema``, before they leave the task that made them.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(rows: pa.Table) -> pa.Table:
        lists = rows["words"].combine_chunks()
        coded = lists.flatten().dictionary_encode()
        coder = encoder(ranks)
        found = pa.array([coder.encode_ordinary(x.decode()) for x in coded.dictionary.to_pylist()], pa.list_(pa.int32())).take(coded.indices)
        at = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        sizes = pc.list_value_length(found)
        ends = np.append(0, np.cumsum(sizes.to_numpy()))
        return rows.select(["portion", "digest", "start"]).append_column("sizes", _lists(at, sizes)).append_column("ids", _lists(ends[at], found.flatten()))

    def assemble(places: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("start")
        sizes, ids = (pc.list_flatten(words[x]).combine_chunks() for x in ("sizes", "ids"))
        if places.num_rows != 1 or (not len(sizes) and sum(places["counts"][0].as_py())):
            raise RuntimeError("the texts changed between two reads; write them to a table first")
        counts = places["counts"].combine_chunks().flatten().to_numpy()
        numbers = np.frombuffer(zstandard.decompress(places["places"][0].as_py()), np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()
        found = _lists(np.append(0, np.cumsum(sizes.to_numpy())), ids).take(pa.array(numbers))
        ends = np.append(0, np.cumsum(pc.list_value_length(found).to_numpy()))
        rows = pa.table({"doc_id": places["ids"].combine_chunks().flatten(), "ids": _lists(ends[np.append(0, np.cumsum(counts))], found.flatten())})
        return finish(rows) if finish else rows

    buckets = 1 + size // _BUCKET
    words = _portions(docs, buckets, places=False).groupBy("bucket").applyInArrow(encode, "portion long, digest long, start long, sizes array<int>, ids array<int>")
    keys = ["portion", "digest"]
    return _portions(docs, buckets, places=True).groupBy(keys).cogroup(words.groupBy(keys)).applyInArrow(assemble, schema)


@functools.lru_cache(maxsize=2)
def token_table(ranks: bytes) -> pa.Array:
    """Bytes of every id of a vocabulary, by position."""
    coder = encoder(ranks)
    return pa.array([coder.decode_single_token_bytes(i) for i in range(coder.n_vocab)], pa.binary())


def decode_lists(ids: pa.Array, ranks: bytes) -> Iterator[pa.Array]:
    """Bytes of every list of ids, some lists at a time. A null list has no bytes; an unknown id is an error."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    for a, b in portions(sizes.tolist(), _SPLIT):
        found = token_table(ranks).take(ids.slice(a, b - a).flatten())
        ends = np.append(0, np.cumsum(pc.binary_length(found).to_numpy()))[np.append(0, np.cumsum(sizes[a:b]))]
        yield pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends.astype(np.int32)), found.buffers()[2]])


def decode_ids(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Add the bytes that the ``ids`` of every row stand for: (doc_id, ids, data)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data in decode_lists(batch.column(1), ranks):
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(data)).columns, data], ["doc_id", "ids", "data"])
                at += len(data)

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")


def document_word_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode the ids again: number of tokens and digests of ids and decoded text."""
    ranks = vocabulary(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")

    def digest(rows: pa.Table) -> pa.Table:
        lists = rows["ids"].combine_chunks()
        ids, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
        tokens = [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
        texts = [hashlib.sha256(x.as_buffer()).hexdigest() for data in decode_lists(lists, ranks) for x in data]
        return pa.table({"doc_id": rows["doc_id"], "n_tokens": np.diff(ends).astype(np.int64), "ids_sha256": pa.array(tokens, pa.string()), "decoded_sha256": pa.array(texts, pa.string())})

    return encode_texts(read_table(spark, tables_dir, "documents"), ranks, digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
