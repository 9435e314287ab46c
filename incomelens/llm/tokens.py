"""Byte-level BPE tokens of whole documents, attributed to sections, and cut for packing."""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.llm.text import portions
from incomelens.sources.tables import read_table

#: How the vocabulary splits a text before merging, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
_PORTION = 1 << 20


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Read a rank file on the driver; its content, about a megabyte, travels with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, made once for each Python worker."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL)


@functools.lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> np.ndarray:
    """Number of bytes of every token."""
    coder = encoder(ranks)
    return np.array([len(coder.decode_single_token_bytes(i)) for i in range(coder.n_vocab)])


def encode(ranks: bytes, text: str | None) -> np.ndarray:
    return encoder(ranks).encode_to_numpy(text or "", allowed_special="all")


def line_starts(text: str) -> list[int]:
    """Sections of a text that are its lines, each with its line break: where they start."""
    starts, at = [0], text.find("\n")
    while 0 <= at < len(text) - 1:
        starts.append(at + 1)
        at = text.find("\n", at + 1)
    return starts


def share_tokens(ends: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section.

    ``ends`` are the bytes where the tokens of a text end and ``starts`` those
    where its sections start, the first at 0. A token that crosses a boundary
    goes, by ``rule``, to the section of its "first" byte, of its "last" byte,
    or to the one with "most" of its bytes (the earlier of equals).
    """
    begins = np.append(0, ends[:-1])
    of = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(starts, ends - 1, "right") - 1
    if rule == "last":
        of = last
    elif rule == "most":
        edges = np.append(starts, ends[-1:])
        for i in np.flatnonzero(of != last):
            cut = np.clip(edges[of[i] : last[i] + 2], begins[i], ends[i])
            of[i] += int(np.argmax(np.diff(cut)))
    elif rule != "first":
        raise ValueError(f"unknown rule {rule!r}")
    return np.bincount(of, minlength=len(starts))


def tokens_by_section(docs: DataFrame, ranks: bytes, rule: str = "most", sections: Callable[[str], list[int]] = line_starts) -> DataFrame:
    """Count the tokens of every section of every text: (doc_id, section, start, stop, n_tokens).

    A text is encoded once and whole, so the counts of its sections add up to
    the tokens of the text. ``sections`` gives the character offsets at which
    the sections of a text start, the first at 0; start and stop are character
    offsets too. An empty text has one empty section; a null text counts as
    empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column(0).to_numpy(), []
            for text in batch.column(1).to_pylist():
                text = text or ""
                chars = np.array(sections(text))
                raw = np.frombuffer(text.encode(), np.uint8)
                starts = chars if len(raw) == len(text) else np.flatnonzero((raw & 0xC0) != 0x80)[chars]
                tokens = encode(ranks, text)
                counts = share_tokens(np.cumsum(token_bytes(ranks)[tokens]), starts, rule) if len(tokens) else np.zeros(len(chars), int)
                out.append((chars, np.append(chars[1:], len(text)), counts))
            if not out:
                continue
            sizes = [len(x[0]) for x in out]
            section = np.concatenate([np.arange(n) for n in sizes])
            start, stop, count = (np.concatenate(x).astype(np.int64) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(ids, sizes), section.astype(np.int64), start, stop, count)], ["doc_id", "section", "start", "stop", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, section long, start long, stop long, n_tokens long")


def token_pieces(docs: DataFrame, ranks: bytes, size: int, end: int, digest: bool = False) -> DataFrame:
    """Encode every text, close it with the id ``end`` and cut it into pieces of at most ``size`` ids.

    Returns doc_id, start, length, doc_tokens and the piece itself: ids, or with
    ``digest`` only ids_crc32, the CRC-32 of the ids as little-endian 32-bit
    integers. A null or empty text is one piece that holds ``end`` alone. A
    repeated doc_id has the pieces of each of its texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(a, b - a) for batch in batches for a, b in portions(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist(), _PORTION)):
            rows = []
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids = np.append(encode(ranks, text), end).astype("<u4")
                for at in range(0, len(ids), size):
                    piece = ids[at : at + size]
                    rows.append((doc, at, len(piece), len(ids), zlib.crc32(piece) if digest else piece.view("<i4")))
            kinds = [pa.int64()] * 4 + [pa.int64() if digest else pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], ["doc_id", "start", "length", "doc_tokens", "piece"])
            pa.default_memory_pool().release_unused()

    kind, name = ("long", "ids_crc32") if digest else ("array<int>", "ids")
    cut = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, start long, length long, doc_tokens long, piece {kind}")
    return cut.withColumnRenamed("piece", name)


def tokens_per_line(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens every line of every document takes, a crossing token going to the line with most of it."""
    return tokens_by_section(read_table(spark, tables_dir, "documents"), vocabulary(tokenizer_dir))
