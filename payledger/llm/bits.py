"""Bit sets that tasks fill together and every task can then ask.

A set has a fixed number of bits, so its size never follows the data. Tasks
send the positions they found; these meet by slice, are merged, and only the
finished slices reach Spark's driver. More data than a set can tell apart makes
its answers less selective, never wrong: a value that was added is always found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BITS = 1 << 20
POSITIONS_SCHEMA = "slice int, once binary, again binary"
_SLICES_SCHEMA = "slice int, bits binary"


def position_rows(positions: np.ndarray) -> pa.RecordBatch:
    """Rows of ``POSITIONS_SCHEMA`` for the bits that one task saw once or again."""
    found, counts = np.unique(positions, return_counts=True)
    slices = (found // SLICE_BITS).astype(np.int32)
    inner = (found % SLICE_BITS).astype(np.int32)
    present, first = np.unique(slices, return_index=True)
    parts = list(zip(np.split(inner, first[1:]), np.split(counts > 1, first[1:]), strict=True))
    if not len(present):
        parts = []
    return pa.RecordBatch.from_arrays(
        [
            pa.array(present, pa.int32()),
            pa.array([p[~more].tobytes() for p, more in parts], pa.binary()),
            pa.array([p[more].tobytes() for p, more in parts], pa.binary()),
        ],
        names=["slice", "once", "again"],
    )


def shared_bits(rows: DataFrame, n_bits: int, least: int) -> np.ndarray:
    """Packed bits of the positions seen at least ``least`` (1 or 2) times overall."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for key, once, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key not in seen:
                    seen[key] = np.zeros(SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
                some, more = seen[key]
                first = np.frombuffer(once, np.int32)
                more[first] |= some[first]
                some[first] = True
                repeated = np.frombuffer(again, np.int32)
                some[repeated] = more[repeated] = True
        for key, found in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([key], pa.int32()), pa.array([np.packbits(found[least - 1]).tobytes()])],
                names=["slice", "bits"],
            )

    packed = np.zeros(n_bits // 8, dtype=np.uint8)
    for row in rows.repartition("slice").mapInArrow(merge, _SLICES_SCHEMA).toLocalIterator():
        at = row["slice"] * SLICE_BITS // 8
        packed[at : at + SLICE_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return packed


def has_bits(packed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether each position's bit is set."""
    return (packed[positions >> 3] >> (7 - (positions & 7)).astype(np.uint8)) & 1 == 1
