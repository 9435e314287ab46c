"""Hashing the words of many texts at once, for the operators on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SEGMENT = 1 << 20
_TABLE = np.random.default_rng(20260109).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def plain(text: str | None) -> bytes:
    """The words of a text in UTF-8, joined by one space; words end at ASCII white space only."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").split())


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word of ``data``, which :func:`plain` made."""
    if not data:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    found, at = [], 0
    while at < len(data):
        stop = data.find(b" ", at + _SEGMENT) if len(data) - at > _SEGMENT else -1
        stop = len(data) if stop < 0 else stop
        part = np.frombuffer(data, np.uint8, stop - at, at)
        ends = np.append(np.flatnonzero(part == 32), len(part))
        starts = np.append(0, ends[:-1] + 1)
        lengths = ends - starts
        powers = np.cumprod(np.full(int(lengths.max()) + 1, _BASE))
        within = np.arange(len(part)) - np.repeat(starts, lengths + 1)[: len(part)]
        value = _TABLE[part] * powers[within]
        value[ends[:-1]] = 0
        found.append((starts + at, ends + at, mix(np.add.reduceat(value, starts) + lengths.astype(np.uint64))))
        at = stop + 1
    return tuple(np.concatenate(x) for x in zip(*found))


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every run of ``n`` consecutive words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * _BASE + hashes[k : k + count]
    return mix(total)


def portions(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items whose sizes add up to about ``most``."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        total += size
        if total >= most:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(sizes):
        yield first, len(sizes)
