"""How many documents hold a hash, roughly: a table of fixed size over a whole corpus.

Hashes are counted exactly up to their leading FINE_BITS bits, in parts, and the counts
are then folded into one bitmap for each of STEPS.  A count is never taken for too low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placepulse.session import stored

STEPS = (2, 8, 64)
PARTS = 256
FINE_BITS = 34


def _packed(values: np.ndarray) -> bytes:
    """Sorted values as differences, byte plane by byte plane: the upper ones are nearly all zero and compress well."""
    return np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(blob: pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(blob, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def by_part(hashes: np.ndarray) -> pa.RecordBatch:
    """Hashes to count, one for each document that holds it, as a row for each part."""
    hashes = np.sort(hashes)
    ends = np.searchsorted(hashes >> np.uint64(56), np.arange(PARTS + 1))
    values = ((hashes >> np.uint64(64 - FINE_BITS)) & np.uint64((1 << (FINE_BITS - 8)) - 1)).astype(np.uint32)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(PARTS, dtype=np.int32)),
         pa.array([_packed(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.binary())],
        ["part", "hashes"])


def _bitmaps(bits: int):
    """From rows sorted by part: which values of ``bits`` bits reach each of STEPS."""
    def row(part: int, seen: np.ndarray) -> pa.RecordBatch:
        most = seen.reshape(-1, 1 << (FINE_BITS - bits)).max(1)
        maps = np.concatenate([np.packbits(most >= step) for step in STEPS])
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([maps.tobytes()])], ["part", "maps"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = None, None
        for batch in batches:
            for own, blob in zip(batch.column("part").to_pylist(), batch.column("hashes"), strict=True):
                if own != part:
                    if part is not None:
                        yield row(part, seen)
                    part, seen = own, np.zeros(1 << (FINE_BITS - 8), np.uint8)
                values = _unpacked(blob.as_buffer())
                if len(values):
                    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
                    values, counts = values[first], np.diff(np.append(first, len(values)))
                    seen[values] = np.minimum(seen[values] + counts, STEPS[-1])
        if part is not None:
            yield row(part, seen)
    return work


def bitmaps(hashes: DataFrame, bits: int) -> np.ndarray:
    """One bitmap of 2**bits bits for each of STEPS, from rows made by ``by_part``.

    Their size does not depend on the corpus.  On a corpus with more shared hashes than
    bits, counts come out too high more often.
    """
    rows = stored(hashes.repartition("part").sortWithinPartitions("part")
                  .mapInArrow(_bitmaps(bits), "part int, maps binary"), "hash-frequencies").collect()
    table = np.zeros((len(STEPS), PARTS, (1 << bits) // 8 // PARTS), np.uint8)
    for r in rows:
        table[:, r.part] = np.frombuffer(r.maps, np.uint8).reshape(len(STEPS), -1)
    return table.reshape(len(STEPS), -1)


def levels(maps: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Number of STEPS that each hash reaches; 0 means that only one document holds it."""
    place = hashes >> np.uint64(64 - (maps.shape[1] * 8).bit_length() + 1)
    at, bit = (place >> np.uint64(3)).astype(np.int64), np.uint8(7) - (place & np.uint64(7)).astype(np.uint8)
    return sum(((m[at] >> bit) & 1 for m in maps), np.zeros(len(hashes), np.uint8))
