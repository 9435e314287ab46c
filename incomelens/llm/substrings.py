"""Removal of passages that an earlier document already holds, window by window.

A window is a fixed number of consecutive words. Every window has a minimiser:
the smallest hash among its runs of a few words. Consecutive windows with the
same minimiser travel together, as one packed string, to the bucket that the
minimiser names, so equal windows meet in one bucket while a word travels
about three times and not once per window. Each bucket finds the windows that
an earlier document holds by sorting them and comparing their words. Runs that
several documents of one task hold travel once, and crowded buckets are split.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from incomelens.llm.text import plain, portions, rolling, word_hashes
from incomelens.sources.tables import read_table

WINDOW = 13
_RUN = 2
_CHUNK = 2 << 20
_LONGEST = 200
_BUCKET_BYTES = 8 << 20
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def super_windows(data: bytes, first_words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows sharing a minimiser.

    ``data`` holds texts joined by a space and ``first_words`` the number of
    words before each text and, last, in all. Returns minimiser, first word,
    number of windows, and first and last byte of each run.
    """
    starts, ends, hashes = word_hashes(data)
    count = len(hashes) - window + 1
    if count <= 0:
        return (np.empty(0, np.int64),) * 5
    key = _sliding_min(rolling(hashes, _RUN), window - _RUN + 1)
    text_of = np.repeat(np.arange(len(first_words) - 1), np.diff(first_words))
    inside = text_of[:count] == text_of[window - 1 :]
    fresh = np.ones(count, bool)
    fresh[1:] = (key[1:] != key[:-1]) | ~inside[:-1]
    begin = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
    fresh |= (np.arange(count) - begin) % _LONGEST == 0
    first = np.flatnonzero(fresh & inside)
    ending = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True))
    return key[first], first, ending - first + 1, starts[first], ends[ending + window - 1]


def held_earlier(texts: list[bytes], docs: list[int], known: dict[bytes, int]) -> np.ndarray:
    """Which of ``texts`` a document with a smaller id holds as well, as far as this task has seen.

    ``known`` remembers, from call to call, the texts that several documents
    hold, each with its smallest document.
    """
    least: dict[bytes, int] = {}
    shared = set()
    for text, doc in zip(texts, docs):
        first = least.setdefault(text, doc)
        if first != doc:
            shared.add(text)
            least[text] = min(first, doc)
    for text in shared:
        known[text] = min(known.get(text, least[text]), least[text])
    return np.array([known.get(text, doc) < doc for text, doc in zip(texts, docs)], bool)


def _merge(doc: np.ndarray, first: np.ndarray, stop: np.ndarray) -> pd.DataFrame:
    """Spans as rows, those of one document that touch or overlap their predecessor joined to it."""
    order = np.lexsort((first, doc))
    doc, first, stop = doc[order], first[order], stop[order]
    fresh = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (first[1:] > stop[:-1]))[: len(doc)])
    last = np.append(fresh[1:], len(doc))[: len(fresh)] - 1
    return pd.DataFrame({"doc_id": doc[fresh], "first": first[fresh], "stop": stop[last]})


def _runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Runs of windows that have to travel, and spans that an earlier document of the same task covers.

    Yields minimisers, documents, first words and texts of runs, and the spans.
    A run that many documents hold leaves a task about once, not once per document.
    """
    known: dict[bytes, int] = {}
    for batch in batches:
        ids = batch.column(0).to_numpy()
        texts = [plain(x) for x in batch.column(1).to_pylist()]
        for a, b in portions([len(x) for x in texts], _CHUNK):
            some = [i for i in range(a, b) if texts[i].count(b" ") >= window - 1]
            if not some:
                continue
            data = b" ".join(texts[i] for i in some)
            words = np.cumsum([0] + [texts[i].count(b" ") + 1 for i in some])
            key, first, n, left, right = super_windows(data, words, window)
            text_of = np.searchsorted(words, first, "right") - 1
            doc, at = ids[some][text_of], first - words[text_of]
            runs = [data[x:y] for x, y in zip(left.tolist(), right.tolist())]
            held = held_earlier(runs, doc.tolist(), known)
            spans = _merge(doc[held], at[held], (at + n + window - 1)[held])
            go = np.flatnonzero(~held)
            yield key[go], doc[go], at[go], [runs[i] for i in go.tolist()], spans


def _weigh(window: int, buckets: int):
    """Map batches of (doc_id, text) to the bytes that each bucket will get from them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, _, runs, _ in _runs(batches, window):
            bucket, of = np.unique((key % np.uint64(buckets)).astype(np.int64), return_inverse=True)
            size = np.bincount(of, [len(x) for x in runs], len(bucket)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(size)], ["bucket", "size"])

    return run


def _bundles(bucket: np.ndarray, doc: np.ndarray, at: np.ndarray, runs: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """One packed string of runs for each bucket."""
    press = zstandard.ZstdCompressor(level=3)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for own in np.split(order, cuts[1:]) if len(order) else ():
        head = np.array([len(own)], "<i8").tobytes() + doc[own].astype("<i8").tobytes() + at[own].astype("<i4").tobytes()
        yield int(bucket[own[0]]), press.compress(head + b"\n".join([runs[i] for i in own.tolist()]))


def _windows(doc: np.ndarray, at: np.ndarray, body: bytes, window: int) -> tuple:
    """Windows of the runs in ``body``, one run a line: run, document, first word, hash, first and last byte."""
    starts, ends, words = word_hashes(body.replace(b"\n", b" "))
    run_of = np.searchsorted(np.flatnonzero(np.frombuffer(body, np.uint8) == 10), starts)
    hashes = rolling(words, window)
    keep = np.flatnonzero(run_of[: len(hashes)] == run_of[window - 1 :])
    of = run_of[keep]
    return of, doc[of], at[of] + keep - np.searchsorted(run_of, of), hashes[keep], starts[keep], ends[keep + window - 1]


def _pack(window: int, buckets: int, crowded: np.ndarray, parts: np.ndarray):
    """Map batches of (doc_id, text) to one packed string per bucket and portion, and to spans found already.

    Windows of ``crowded`` buckets travel one by one, to one of the bucket's ``parts`` by their own hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for key, doc, at, runs, spans in _runs(batches, window):
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            full = np.isin(bucket, crowded)
            if full.any():
                alone, rest = np.flatnonzero(full), np.flatnonzero(~full)
                body = b"\n".join([runs[i] for i in alone.tolist()])
                of, who, word, hashes, left, right = _windows(doc[alone], at[alone], body, window)
                texts = [body[x:y] for x, y in zip(left.tolist(), right.tolist())]
                held = held_earlier(texts, who.tolist(), known)
                spans = pd.concat([spans, _merge(who[held], word[held], word[held] + window)])
                go, home = np.flatnonzero(~held), bucket[alone][of]
                part = (hashes % parts[np.searchsorted(crowded, home)].astype(np.uint64)).astype(np.int64)
                bucket = np.append(bucket[rest], (home + buckets * (1 + part))[go])
                doc, at = np.append(doc[rest], who[go]), np.append(at[rest], word[go])
                runs = [runs[i] for i in rest.tolist()] + [texts[i] for i in go.tolist()]
            made = list(_bundles(bucket, doc, at, runs))
            none = [0] * len(made)
            # Spans found already go to any bucket, since nothing is compared with them.
            columns = {
                "bucket": pa.array([b for b, _ in made] + (spans["doc_id"] % buckets).tolist(), pa.int64()),
                "packed": pa.array([x for _, x in made] + [None] * len(spans), pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns | {c: pa.array(none + spans[c].tolist(), pa.int64()) for c in spans.columns})

    return run


def _earlier(window: int):
    """Find, in one bucket, the words covered by windows that start in an earlier document."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        done = group.loc[group["packed"].isna(), ["doc_id", "first", "stop"]]
        found, bodies = [], []
        for packed in group["packed"].dropna():
            raw = zstandard.decompress(packed)
            n = int(np.frombuffer(raw, "<i8", 1)[0])
            bodies.append(raw[8 + 12 * n :])
            found.append(_windows(np.frombuffer(raw, "<i8", n, 8), np.frombuffer(raw, "<i4", n, 8 + 8 * n).astype(np.int64), bodies[-1], window)[1:])
        if not found:
            return done
        part = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
        doc, at, h, left, right = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((doc, h))
        same = h[order][1:] == h[order][:-1]
        again = order[np.append(same, False) | np.append(False, same)]
        seen: dict[bytes, int] = {}
        hit = np.zeros(len(again), bool)
        last = None
        for i, (x, k, lo, hi, d) in enumerate(zip(*(y[again].tolist() for y in (h, part, left, right, doc)))):
            if x != last:
                seen, last = {}, x
            hit[i] = seen.setdefault(bodies[k][lo:hi], d) < d
        hits = again[hit]
        return pd.concat([done, _merge(doc[hits], at[hits], at[hits] + window)])

    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW, bucket_bytes: int = _BUCKET_BYTES) -> DataFrame:
    """Word spans (doc_id, first, stop) that windows of earlier documents cover.

    Earlier means a smaller ``doc_id``, which has to be unique. Null texts have
    no words and texts shorter than a window have no spans. Spans of one
    document can touch or overlap.

    Buckets get about ``bucket_bytes`` each. Common words can make one minimiser
    much more frequent than others; a bucket that would get over four times as
    much is split by the hash of the whole window. Every task knows the crowded
    buckets; as each holds over a four-millionth of all bytes, they are at most
    a few million numbers.
    """
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * spread, 3 * size // bucket_bytes)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    crowded = (
        texts.mapInArrow(_weigh(window, buckets), "bucket long, size long").groupBy("bucket").agg(F.sum("size").alias("size"))
        .where(F.col("size") > max(4 * bucket_bytes, 3 * size >> 22)).toPandas().sort_values("bucket")
    )
    parts = -(-4 * crowded["size"].to_numpy() // bucket_bytes)
    packed = texts.mapInArrow(_pack(window, buckets, crowded["bucket"].to_numpy(), parts), "bucket long, packed binary, doc_id long, first long, stop long")
    return packed.groupBy("bucket").applyInPandas(_earlier(window), "doc_id long, first long, stop long")


def _left_over(text: str, spans: list[dict]) -> tuple[str, int]:
    """A text without the words of ``spans``, which can overlap, and the number of words removed.

    The white space between words that stay together is left as it is.
    """
    words = [m.span() for m in _WORD.finditer(text)]
    gone = np.zeros(len(words) + 1, int)
    for span in spans:
        gone[span["first"]] += 1
        gone[span["stop"]] -= 1
    stays = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
    breaks = np.flatnonzero(np.diff(stays, prepend=-2) != 1)
    runs = zip(stays[breaks], stays[np.append(breaks[1:], len(stays)) - 1]) if len(stays) else ()
    return " ".join(text[words[a][0] : words[b][1]] for a, b in runs), len(words) - len(stays)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop every word that a window of an earlier document covers.

    Returns all columns of ``docs``, ``text`` being what is left, with n_words
    and n_removed, which replace columns of that name. A text that repeats
    nothing stays as it is, and null stays null, without words. Every document
    keeps its row, also where nothing is left.
    """
    docs = docs.drop("n_words", "n_removed", "repeated_spans")
    names = docs.columns
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "stop")).alias("repeated_spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n, gone = batch.column("text").to_pylist(), [], []
            for i, spans in enumerate(batch.column("repeated_spans").to_pylist()):
                n.append(len((texts[i] or "").encode("utf-8", "surrogatepass").split()))
                gone.append(0)
                if spans:
                    texts[i], gone[i] = _left_over(texts[i], spans)
            columns = {c: pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names}
            yield pa.RecordBatch.from_pydict(columns | {"n_words": pa.array(n, pa.int64()), "n_removed": pa.array(gone, pa.int64())})

    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return docs.join(spans, "doc_id", "left").select(*names, "repeated_spans").mapInArrow(run, schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document, and a digest of the rest."""
    left = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
