"""A set of 64-bit hashes as bits, small enough for every task to hold.

Such a filter may have a hash that was not put in, but misses none. Its size is bounded: beyond
that it lets more through, which costs work but changes no result of an operator that checks what passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Bits of a filter at most, and bits for each hash up to there.
MAX_BITS, BITS_PER_HASH = 1 << 28, 16

_PART = 1 << 19


def _places(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """The two bits of each hash in a filter of `size` bits."""
    return [hashes % np.uint64(size), (hashes >> np.uint64(32)) % np.uint64(size)]


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes (unsigned) may be in the filter."""
    found = np.ones(len(hashes), bool)
    for at in _places(hashes, 8 * len(bits)):
        found &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).view(bool)
    return found


def filter_of(hashes: DataFrame) -> Broadcast:
    """A broadcast filter of the hashes in the only column, a bigint. Tasks set bits, which are joined part by part."""
    size = min(MAX_BITS, _PART * -(-hashes.count() * BITS_PER_HASH // _PART) or _PART)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size // 8, np.uint8)
        for batch in batches:
            for at in _places(batch.column(0).to_numpy().view(np.uint64), size):
                np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        parts = bits.reshape(-1, _PART // 8)
        for i in np.flatnonzero(parts.any(axis=1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([parts[i].tobytes()])], ["part", "bits"])

    def join_bits(parts: pa.Table) -> pa.Table:
        joined = np.bitwise_or.reduce([np.frombuffer(b, np.uint8) for b in parts["bits"].to_pylist()])
        return pa.table({"part": parts["part"][:1], "bits": [joined.tobytes()]})

    schema = "part bigint, bits binary"
    bits = np.zeros((size // _PART, _PART // 8), np.uint8)
    for row in hashes.mapInArrow(set_bits, schema).groupBy("part").applyInArrow(join_bits, schema).collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bits.ravel())
