"""Texts of an Arrow batch as flat numpy arrays: bytes, words, lines and their hashes.

Every function works on a whole slice of documents at once.  A slice holds a few
megabytes of text, or one document when that document is longer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Two hashes modulo a prime.  Modulo a power of two, some different strings always agree.
_PRIME = (1 << 31) - 1
_BASES = 1_640_531_527, 805_459_861
_powers = [(np.ones(1, np.uint32), np.ones(1, np.uint32)) for _ in _BASES]


@dataclass
class Texts:
    """Documents laid end to end: document ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text; null is empty."""
    for batch in batches:
        values = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        n = len(values)
        if not n:
            continue
        _, ends, data = values.buffers()
        ends = np.frombuffer(ends, np.int64)[values.offset:values.offset + n + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), n)
            bounds = ends[first:last + 1]
            yield batch.slice(first, last - first), Texts(data[bounds[0]:bounds[-1]], bounds - bounds[0])
            first = last
    # The process stays for later tasks, so it gives back what Arrow has set aside.
    pa.default_memory_pool().release_unused()


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased; all other bytes unchanged."""
    return _LOWER[data]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of a common 64-bit generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    found = np.ones(1, np.uint64)
    while len(found) < n:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), _PRIME)) % np.uint64(_PRIME)])
    return found[:n].astype(np.uint32)


def _power_tables(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers of each base and of its inverse, at least ``n`` of each."""
    global _powers
    if len(_powers[0][0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers = [(_powers_of(b, size), _powers_of(pow(b, -1, _PRIME), size)) for b in _BASES]
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """62-bit hash of each ``data[start:end]``, spread over 64 bits; equal bytes give equal hashes."""
    prime, found = np.uint64(_PRIME), (ends - starts).astype(np.uint64) << np.uint64(62)
    sums = np.zeros(len(data) + 1, np.uint64)
    for k, (up, down) in enumerate(_power_tables(len(data) + 1)):
        values = data.astype(np.uint64)  # changed in place: these arrays are eight times the text
        values += np.uint64(1)
        values *= up[:len(data)]
        values %= prime
        np.cumsum(values, out=sums[1:])
        del values
        found |= (sums[ends] - sums[starts]) % prime * down[starts] % prime << np.uint64(31 * k)
    return mix(found)


@dataclass
class Words:
    """Words of a slice in text order; document ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """The row of the slice that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(texts: Texts) -> Words:
    """Runs of bytes other than ASCII white space."""
    n = len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(texts) + 1, np.int64))
    inside = ~_SPACE[texts.data]
    edge = np.zeros(n + 1, bool)
    edge[texts.bounds] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.bounds))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words within a document, and the word each starts at."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(3) + hashes[at + k] + np.uint64(k + 1))
    return out, at


def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``bounds``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur twice or more, and is it a later occurrence?"""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later
