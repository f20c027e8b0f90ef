"""Whitening of embeddings from exact second moments.

Vectors are rounded down to multiples of 1/256 and kept as whole numbers, whose
covariance is exact: each dimension's values are shifted to start at zero and cut
into bit planes, packed across rows into words. The cross-product of two dimensions
is then the number of ones that each pair of their planes shares, weighted by the
planes' powers of two. Sums are centred as whole numbers before the eigenvectors
are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 256
_BLOCK_ROWS = 1 << 16
# Totals in two parts, which keeps their sums within Spark's decimals.
_MOMENTS_SCHEMA = "i int, j int, high decimal(38,0), low decimal(38,0)"
_LONG = float(1 << 63)


@dataclass
class Whitening:
    """Number of different vectors, their sums, and the components by falling variance."""

    n: int
    sums: list[int]
    axes: np.ndarray  # a column for each component
    variances: np.ndarray
    explained: np.ndarray  # each component's share of the whole variance
    identity_error: float


def _whole_rows(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of (id, vector) with a whole, finite vector of ``size``: places and x."""
    vectors = batch.column(1)
    counts = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(counts == size)
    # A null entry reads as NaN here.
    entries = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    entries = entries.reshape(len(rows), size)
    finite = np.isfinite(entries).all(axis=1)
    scaled = np.floor(entries[finite] * STEPS)
    return rows[finite], np.clip(scaled, -_LONG, np.nextafter(_LONG, 0)).astype(np.int64)


def _vector_size(vectors: DataFrame) -> int:
    """The commonest length of a vector, the greater of equals; 0 without vectors."""
    counts = vectors.where("vector is not null").groupBy(F.size("vector").alias("size")).count()
    row = counts.orderBy(F.desc("count"), F.desc("size")).first()
    return row["size"] if row else 0


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact x.T @ x of whole numbers, as Python ints, from shared bits of planes."""
    low = x.min(axis=0)
    shifted = x.view(np.uint64) - low.view(np.uint64)
    widths = [max(int(v).bit_length(), 1) for v in shifted.max(axis=0)]
    padded = np.zeros((-(-len(x) // 64) * 64, x.shape[1]), np.uint64)
    padded[: len(x)] = shifted
    planes = np.stack([
        np.packbits(((padded[:, d] >> np.uint64(b)) & np.uint64(1)).astype(bool)).view(np.uint64)
        for d, width in enumerate(widths)
        for b in range(width)
    ])
    shared = np.zeros((len(planes), len(planes)), np.int64)
    for p in range(len(planes)):
        shared[p, p:] = shared[p:, p] = np.bitwise_count(planes[p:] & planes[p]).sum(axis=1, dtype=np.int64)
    # Whole numbers of any size where 64 bits might not do.
    wide = 2 * max(widths) + len(x).bit_length() > 62
    powers = np.array([1 << b for width in widths for b in range(width)], dtype=object if wide else np.int64)
    heads = np.cumsum([0, *widths[:-1]])
    weighted = np.add.reduceat(shared * powers, heads, axis=1)
    products = np.add.reduceat(weighted * powers[:, None], heads, axis=0).astype(object)
    ones = np.add.reduceat(shared.diagonal() * powers, heads).astype(object)
    base = low.astype(object)
    cross = np.outer(base, ones)
    return products + cross + cross.T + len(x) * np.outer(base, base)


def _moments(size: int):
    """Each task's number of rows (0, 0), sums (0, j) and cross-products (i, j), from 1."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        waiting: list[np.ndarray] = []

        def settle() -> None:
            x = np.concatenate(waiting)
            waiting.clear()
            total[0, 0] += len(x)
            total[0, 1:] += x.astype(object).sum(axis=0)
            total[1:, 1:] += cross_products(x)

        for batch in batches:
            for x in batch.column(0):
                waiting.append(np.frombuffer(x.as_py(), np.int64).reshape(1, size))
                if len(waiting) == _BLOCK_ROWS:
                    settle()
        if waiting:
            settle()
        i, j = np.triu_indices(size + 1)
        parts = zip(*(divmod(int(v), 1 << 64) for v in total[i, j]), strict=True)
        high, low = (pa.array([Decimal(v) for v in part], pa.decimal128(38, 0)) for part in parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), high, low], names=["i", "j", "high", "low"]
        )

    return add


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """The whitening of ``vectors`` (vector), of which equal ones count once.

    Vectors that are null, hold null or non-finite entries, or have another length
    than most are left out. Components without variance don't exist, so there may be
    fewer than ``components``, and none where all vectors are equal or missing.
    """
    vectors = vectors.select(F.lit(0).alias("id"), "vector")
    size = _vector_size(vectors)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = _whole_rows(batch, size)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary())], names=["x"])

    different = vectors.mapInArrow(whole, "x binary").distinct()
    moments = different.mapInArrow(_moments(size), _MOMENTS_SCHEMA).groupBy("i", "j").agg(F.sum("high"), F.sum("low"))
    total = np.zeros((size + 1, size + 1), dtype=object)
    for i, j, high, low in moments.collect():  # one row for each pair of dimensions
        total[i, j] = total[j, i] = (int(high) << 64) + int(low)
    n, sums = total[0, 0], total[0, 1:]
    if not n or not size:
        return Whitening(0, [0] * size, np.zeros((size, 0)), np.zeros(0), np.zeros(0), 0.0)
    centred = n * total[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / n**2).astype(np.float64)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    kept = np.flatnonzero(values > max(values[0], 0) * size * np.finfo(float).eps)[:components]
    values, axes = values[kept], axes[:, kept]
    scaled = axes / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max(initial=0)
    return Whitening(n, [int(s) for s in sums], axes, values, values / np.trace(covariance), float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Every usable row of ``vectors`` (vec_id, vector) on the components of ``model``.

    Columns: vec_id, ``deviation`` (sum of the squares of n * x - sums, null beyond 64
    bits) and ``whitened``, an array with a value for each component. Rows that can't
    be used, as in ``fit_whitening``, are left out; repeated rows are kept. Other
    columns are ignored.
    """
    size, n = len(model.sums), model.n
    low_sums = np.array([s % (1 << 64) for s in model.sums], dtype=np.uint64)
    mean = np.array([s / n for s in model.sums]) if n else np.zeros(size)
    scaled = model.axes / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = _whole_rows(batch, size)
            centred = x - mean
            # Exact modulo 2 ** 64, and so exact where the sum is smaller.
            apart = x.view(np.uint64) * np.uint64(n % (1 << 64)) - low_sums
            deviation = (apart * apart).sum(axis=1, dtype=np.uint64).view(np.int64)
            fits = ((centred * n) ** 2).sum(axis=1) < _LONG * (1 - 1e-9)
            on_axes = centred @ scaled
            offsets = np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(deviation, mask=~fits),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(on_axes.ravel())),
                ],
                names=["vec_id", "deviation", "whitened"],
            )

    schema = "vec_id long, deviation long, whitened array<double>"
    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(project, schema)
