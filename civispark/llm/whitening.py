"""Whitening of quantised embeddings: uncorrelated components of unit variance.

The leading eigenvectors of the covariance come from Chebyshev-filtered subspace
iteration. The covariance is never formed: a pass over the vectors multiplies it
with a narrow block of directions, and only that product, of fixed size, reaches
the driver. A three-term recurrence over such passes applies a polynomial that
damps the unwanted part of the spectrum; QR and Rayleigh-Ritz then sharpen the
block, until the residuals certify the wanted eigenvectors.

Vectors are whole numbers, so counts, sums and deviations are exact and do not
depend on how the rows are partitioned, however far the vectors lie from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

from civispark.llm.text import slices
from civispark.llm.workspace import stored

COMPONENTS = 16
#: Largest residual of a certified eigenvector, as a share of the largest eigenvalue.
TOLERANCE = 1e-12
#: Passes that look for the lower end of the spectrum, and the most that a fit may take.
BOUND_PASSES, PASSES = 10, 2000
#: Largest gain of a filter; above it the first directions would drown the last in rounding.
_GAIN = 1e8
_DECIMAL = pa.decimal128(38, 0)


def quantised(vector: Column, steps: int) -> Column:
    """Each entry in whole steps of ``1 / steps``, rounded down.

    Null for a vector that is null or holds an entry that is null, not finite or
    too large to count in steps.
    """
    scaled = F.transform(vector, lambda v: v.cast("double") * steps)
    fine = F.forall(scaled, lambda v: F.coalesce(F.abs(v) < float(1 << 61), F.lit(False)) & ~F.isnan(F.coalesce(v, F.lit(0.0))))
    return F.when(fine, F.transform(scaled, lambda v: F.floor(v).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _packed(vectors: DataFrame, width: int) -> DataFrame:
    """Vectors as blocks of bytes, which every pass reads without taking arrays apart."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0), width).tobytes()], pa.binary())], ["block"])

    return vectors.select("vector").mapInArrow(packed, "block binary")


def _total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], exact: bool = False) -> list:
    """The sum of ``part``, an array of fixed size, over blocks of vectors.

    Each task adds up its own blocks; the sums of the tasks are added by place in a
    shuffle, so the driver receives one array however many tasks there are.
    """
    kind = _DECIMAL if exact else pa.float64()

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)) for batch in batches for block in batch.column(0)]
        if sums:
            total = reduce(np.add, sums)
            values = pa.array([Decimal(int(v)) for v in total] if exact else total, kind)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), values], ["place", "value"])

    parts = blocks.mapInArrow(added, f"place int, value {'decimal(38,0)' if exact else 'double'}")
    return [r["value"] for r in sorted(parts.groupBy("place").agg(F.sum("value").alias("value")).collect())]


def _count_and_sums(x: np.ndarray) -> np.ndarray:
    """Number of vectors and exact sums by dimension, in halves that cannot overflow."""
    high, low = ((h.sum(axis=0).astype(object)) for h in (x >> 32, x & 0xFFFFFFFF))
    return np.concatenate([[len(x)], high * (1 << 32) + low])


def _differences(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, exact: as 64-bit integers where they suffice, else as Python's."""
    if n * int(np.abs(x).max(initial=0)) < 1 << 61 and max(map(abs, sums), default=0) < 1 << 61:
        return x * n - sums.astype(np.int64)
    return x.astype(object) * n - sums


def _lower_bound(times: Callable[[np.ndarray], np.ndarray], width: int) -> float:
    """A value that the smallest eigenvalue hardly lies below, from a short Lanczos run."""
    basis = [np.random.default_rng(5).normal(size=width)]
    basis[0] /= np.linalg.norm(basis[0])
    diagonal, beside = [], []
    for _ in range(min(BOUND_PASSES, width)):
        w = times(basis[-1][:, None])[:, 0]
        diagonal.append(w @ basis[-1])
        q = np.array(basis)
        for _ in range(2):
            w = w - q.T @ (q @ w)
        beside.append(np.linalg.norm(w))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(w / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(eigenvalues, eigenvectors, products)`` of a symmetric matrix without negative eigenvalues.

    ``times`` multiplies the matrix with a block of columns. At most ``count``
    are returned, largest first, and none whose eigenvalue is zero but for rounding.
    """
    size = min(width, 3 * count)
    low = _lower_bound(times, width) if size < width else 0.0
    block, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(width, size)))
    passes = 0
    while passes < PASSES:
        product = times(block)
        passes += 1
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * values, axis=0)[:count]
        if residual.max() <= TOLERANCE * values[0] or size == width:
            real = np.flatnonzero(values[:count] > max(values[0], 0.0) * width * 1e-14)
            return values[real], block[:, real], product[:, real]
        # the unwanted eigenvalues lie between the lower bound and the smallest value of the block
        high = max(values[-1], 1e-6 * values[0])
        half = max(high - min(low, high), 1e-6 * values[0]) / 2
        middle = high - half
        degree = max(1, int(np.arccosh(_GAIN) / np.arccosh(max(1 + 1e-9, (values[0] - middle) / half))))
        before, block = block, (product - middle * block) / half
        for _ in range(min(degree, 20) - 1):
            before, block = block, 2 / half * (times(block) - middle * block) - before
            passes += 1
        block, _ = np.linalg.qr(block)
    raise RuntimeError(f"eigenvectors not certified after {passes} passes: residual {residual.max() / values[0]:.1e} of the largest eigenvalue")


def _whitened(vectors: DataFrame, distinct: DataFrame, width: int, components: int, schema: StructType) -> DataFrame:
    """Result for all vectors of one length; ``distinct`` has each of them once, in blocks."""
    n, *sums = map(int, _total(distinct, width, _count_and_sums, exact=True))
    sums = np.array(sums, object)

    def centred(x: np.ndarray) -> np.ndarray:
        return _differences(x, n, sums).astype(float) / n

    def times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return (c.T @ (c @ block)).reshape(-1) / n

        return np.array(_total(distinct, width, product)).reshape(block.shape)

    trace = _total(distinct, width, lambda x: np.array([np.square(centred(x)).sum() / n]))[0]
    values, basis, product = leading_eigenvectors(times, width, min(components, width)) if trace > 0 else (np.zeros(0), np.zeros((width, 0)), np.zeros((width, 0)))
    scaled = basis / np.sqrt(values)
    error = float(np.abs(scaled.T @ (product / np.sqrt(values)) - np.eye(len(values))).max(initial=0.0))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = _differences(_matrix(batch.column(1), width), n, sums)
            if off.dtype != object and float(np.abs(off).max(initial=0)) ** 2 * width >= 2.0**62:
                off = off.astype(object)
            squares = (off * off).sum(axis=1)
            if off.dtype == object:
                squares = pa.array([Decimal(v) if v < 10**38 else None for v in squares], _DECIMAL)
            else:
                squares = pa.array(squares).cast(_DECIMAL)
            k, rows = len(values), np.repeat(np.arange(len(off)), len(values))
            columns = [
                batch.column(0).take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(off))),
                pa.array(np.full(len(rows), n)),
                squares.take(pa.array(rows)),
                pa.array(((off.astype(float) / n) @ scaled).reshape(-1)),
                pa.array(np.tile(values / trace if k else values, len(off))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return vectors.mapInArrow(projected, schema)


def whiten(spark: SparkSession, vectors: DataFrame, id_column: str, vector_column: str, components: int = COMPONENTS) -> DataFrame:
    """``(<id_column>, component, n, deviation, whitened, explained, identity_error)``, one row per vector and component.

    Vectors are arrays of whole numbers (see ``quantised``); those that are null or
    hold a null, and empty ones, are left out. The fit takes each distinct vector once: ``n`` is
    their number and all covariances are theirs. ``component`` counts from 1, by
    falling eigenvalue; there are fewer than ``components`` where the vectors span
    fewer directions, and none where all are equal. ``whitened`` is the centred
    vector's coordinate along the component in standard deviations, ``explained``
    the component's share of the total variance, and ``identity_error`` how far the
    covariance of all whitened components is from the identity at most.
    ``deviation`` is the exact sum of squares of ``n * x`` minus the sum of all x;
    null beyond 38 digits. Vectors of another length are another table: each length
    is fitted on its own.
    """
    rows = vectors.select(F.col(id_column), F.col(vector_column).cast("array<long>").alias("vector"))
    rows = rows.where(F.forall("vector", lambda v: v.isNotNull()) & (F.size("vector") > 0))
    rows = stored(spark, rows, "quantised")
    distinct = rows.select("vector").distinct()
    extra = [("component", IntegerType()), ("n", LongType()), ("deviation", DecimalType(38, 0)), ("whitened", DoubleType()), ("explained", DoubleType()), ("identity_error", DoubleType())]
    schema = StructType([rows.schema[id_column], *[StructField(name, kind) for name, kind in extra]])
    widths = sorted(r["width"] for r in rows.select(F.size("vector").alias("width")).distinct().collect())
    found = []
    for width in widths:
        blocks = stored(spark, _packed(distinct.where(F.size("vector") == width), width), "distinct")
        found.append(_whitened(rows.where(F.size("vector") == width), blocks, width, components, schema))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)
