"""Secrets in documents: known forms, and strings that compress badly where a secret is expected.

Known forms are assignments to a telling name, access key ids and long
hexadecimal strings. Beyond these, a candidate is every long string near a word
such as "credential", and every string of a list that has one near it, on
whatever line. It is compressed together with the text around it,
by a compressor that already knows common identifiers; the bytes it adds are
its novelty. Words and identifiers repeat something and add little, random
strings add nearly all of their entropy. A string that reads as joined words is
taken for a name and not measured. Every copy of a random string counts as
a finding, wherever it stands in the document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")
#: On lower-cased bytes; the value may hold letters in either case.
_ASSIGN = re.compile(rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
_NAMES = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_SENSITIVE = re.compile(rb"passw|pwd|secret|token|key|auth|bearer|credential|private|signature|session|cookie")
#: Bytes between a sensitive word and a list of long strings, and between two strings of a list.
_NEAR = 64
_LONG = 16
_STRING = re.compile(rb"[a-z0-9+/_=-]{%d,}" % _LONG)
#: What to look for in a string that is not random as a whole: a value behind a name, then parts between any signs.
_PARTS = [re.compile(rb"[%s]{%d,}=*" % (signs, _LONG)) for signs in (b"a-z0-9+/_-", b"a-z0-9")]
_WORD, _DIGIT, _VOWEL = re.compile(rb"[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), re.compile(rb"[0-9]"), re.compile(rb"[aeiouyAEIOUY]")
_KEY_EDGE = re.compile(rb"-----(begin|end) [a-z0-9 ]{0,40}private key(?: block)?-----")
_IDENTIFIERS = b" ".join(
    b"username password passwd secret token api_key access_key private_key public_key client_id client_secret "
    b"authorization bearer session_id cookie signature certificate credentials connection_string database_url "
    b"localhost example.com http://www. https://api. /usr/local/lib /home/user/.config application/json "
    b"self.assertEqual getElementById addEventListener toString() undefined function return import export class "
    b"0123456789 00000000 11111111 12345678 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ xxxxxxxx XXXXXXXX".split()
)
_AROUND = 1024
#: Compressed bytes for each byte from which a string counts as random.
NOVELTY = 0.7


def novelty(press: zstandard.ZstdCompressor, before: bytes, candidate: bytes, after: bytes) -> float:
    """Compressed bytes that a candidate adds to the text around it, for each of its own bytes.

    Copies of the candidate are taken out of that text, as a second one adds next to nothing.
    """
    around = before.replace(candidate, b"") + after.replace(candidate, b"")
    return (len(press.compress(around + candidate)) - len(press.compress(around))) / len(candidate)


def is_name(candidate: bytes) -> bool:
    """Whether a string reads as words joined by case or signs, as identifiers do.

    Such a string has no digits, its words have four letters on average, and those
    of four and more have a vowel. Few random strings look like that.
    """
    words = _WORD.findall(candidate)
    return not _DIGIT.search(candidate) and 0 < 4 * len(words) <= sum(map(len, words)) and all(len(w) < 4 or len(w) < 16 and _VOWEL.search(w) for w in words)


def copies(random: set[bytes], raw: bytes, places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where strings of ``random`` occur within ``places`` of a text; those that overlap are one."""
    sizes: dict[bytes, set[int]] = {}
    for own in random:
        sizes.setdefault(own[:_LONG], set()).add(len(own))
    found: list[tuple[int, int]] = []
    for a, b in places if random else []:
        for i in range(a, b - _LONG + 1):
            stop = max((i + n for n in sizes.get(raw[i : i + _LONG], ()) if i + n <= b and raw[i : i + n] in random), default=0)
            if stop and found and i < found[-1][1]:
                found[-1] = found[-1][0], max(stop, found[-1][1])
            elif stop:
                found.append((i, stop))
    return found


def lists(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Strings in groups, each at most ``_NEAR`` bytes behind the one before."""
    first = 0
    for i in range(1, len(places) + 1):
        if i == len(places) or places[i][0] - places[i - 1][1] > _NEAR:
            if places:
                yield places[first:i]
            first = i


def with_key_blocks(found: list[tuple[int, int]], low: bytes, rest: bytes) -> list[tuple[int, int]]:
    """Findings in order, those in the body of a private key replaced by the whole body."""
    edges = [(m.start(), m.end(), m[1]) for m in _KEY_EDGE.finditer(low)]
    for (_, a, opens), (b, _, closes) in zip(edges, edges[1:]):
        first, stop = bisect_left(found, (a, 0)), bisect_left(found, (b, 0))
        if opens == b"begin" and closes == b"end" and first < stop and b"\0" not in rest[a:b]:
            found[first:stop] = [(a, b)]
    return found


def find_secrets(text: str | None, least_novelty: float, press: zstandard.ZstdCompressor) -> list[tuple[int, int, int]]:
    """Start, kind (an index of KINDS) and end of each finding, in characters, in that order."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    low = raw.lower()
    spans = []
    if any(name in low for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(low) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(raw)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(raw)]
    rest = bytearray(low)
    for a, _, b in spans:
        rest[a:b] = bytes(b - a)
    words = [m.start() for m in _SENSITIVE.finditer(low)]
    places = [m.span() for m in _STRING.finditer(rest)] if words else []
    random: set[bytes] = set()

    def measure(a: int, b: int, parts: list[re.Pattern[bytes]]) -> None:
        own = raw[a:b]
        if own in random or own.isalpha() and own.lower() == own or is_name(own):
            return
        if novelty(press, raw[max(0, a - _AROUND) : a], own, raw[b : b + _AROUND]) >= least_novelty:
            random.add(own)
            return
        for i, part in enumerate(parts):
            inner = [m.span() for m in part.finditer(low, a, b)]
            if inner != [(a, b)]:
                for x, y in inner:
                    measure(x, y, parts[i + 1 :])
                return

    for listed in lists(places):
        at = bisect_left(words, listed[0][0] - _NEAR)
        if at < len(words) and words[at] <= listed[-1][1] + _NEAR:
            for a, b in listed:
                measure(a, b, _PARTS)
    if random:
        spans += [(a, 3, b) for a, b in with_key_blocks(copies(random, raw, places), low, rest)]
    if len(raw) != len(text or ""):
        place, at, chars = {}, 0, 0
        for cut in sorted({x for s, _, e in spans for x in (s, e)}):
            chars += len(raw[at:cut].decode("utf-8", "surrogatepass"))
            place[cut], at = chars, cut
        spans = [(place[s], k, place[e]) for s, k, e in spans]
    return sorted(spans)


def compressor() -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(_IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=known)


def secret_spans(docs: DataFrame, least_novelty: float = NOVELTY) -> DataFrame:
    """Findings of every document: (doc_id, spans), spans an array of (kind, start, stop).

    Offsets count characters, the end is exclusive, and spans come by start and
    then by kind. Findings of different kinds can overlap, except that a
    "novel" one never overlaps another. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = compressor()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": s, "stop": e} for s, k, e in find_secrets(x, least_novelty, press)] for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, stop: long>>")


def redact_secrets(docs: DataFrame, mask: str = "[secret]", least_novelty: float = NOVELTY) -> DataFrame:
    """The same rows and columns with every finding in ``text`` replaced by ``mask``; overlapping ones by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = compressor()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, text in enumerate(texts):
                parts, at = [], 0
                for start, _, stop in find_secrets(text, least_novelty, press):
                    if start >= at:
                        parts += [text[at:start], mask]
                    at = max(at, stop)
                if at:
                    texts[i] = "".join([*parts, text[at:]])
            yield batch.set_column(batch.schema.names.index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of findings of each known form and where all findings lie."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return secret_spans(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *[count(k) for k in KINDS if k != "novel"],
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "novel")), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
        count("novel"),
    )
