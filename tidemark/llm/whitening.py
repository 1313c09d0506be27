"""Whitened embeddings: leading principal components, each scaled to unit variance.

The components come from subspace iteration. Every step multiplies the covariance of all
vectors with a narrow block of columns, as one pass over the stored vectors whose tasks
return sums of a fixed size; the covariance itself is never formed. A Chebyshev polynomial
of these products damps the part of the spectrum below the block, then the block is made
orthonormal and rotated to the best eigenvectors it holds, until their residuals certify
them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

#: Vectors are held as integers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
LARGEST = float(1 << 40)
COLUMNS_PER_COMPONENT = 6
MAX_DEGREE = 12
#: Most that one filter amplifies the first component over the damped ones: little while the block is
#: still random, and more once its columns are close to eigenvectors, which the QR step then keeps apart.
FIRST_GAIN, MAX_GAIN = 1e12, 1e24
#: Residual of an eigenvector, relative to the largest eigenvalue: wanted, and accepted once it stops falling.
RESIDUAL, LAST_RESIDUAL = 1e-13, 1e-10
MAX_ROUNDS = 200


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(vectors: DataFrame, size: int, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of `product` over all blocks of vectors, a matrix of a fixed size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(product(_rows(batch, size)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"entry": np.arange(total.size), "value": total.ravel()})

    entries = vectors.select("x").mapInArrow(add, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    entries = entries.toPandas().sort_values("entry")
    return entries["value"].to_numpy()


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a positive semidefinite matrix and their unit eigenvectors as columns.

    `multiply` returns the matrix times a block of columns. Eigenvalues that are zero to
    rounding are left out.
    """
    start = np.random.default_rng(12).standard_normal((size, min(size, COLUMNS_PER_COMPONENT * wanted)))
    block = np.linalg.qr(start)[0]
    image, before = multiply(block), np.inf
    gain = FIRST_GAIN
    for _ in range(MAX_ROUNDS):
        values, turn = np.linalg.eigh(block.T @ image)
        values, block, image = values[::-1], block @ turn[:, ::-1], image @ turn[:, ::-1]
        if values[0] <= 0:
            return values[:0], block[:, :0]
        residual = np.linalg.norm(image[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max() / values[0]
        if residual < RESIDUAL or (residual < LAST_RESIDUAL and residual > before / 2):
            kept = np.flatnonzero(values[:wanted] > 1e-12 * values[0])
            return values[kept], block[:, kept]
        before = residual
        # The polynomial stays within -1 and 1 from 0 to the smallest value of the block and grows fast above it.
        half = max(values[-1], 1e-8 * values[0]) / 2
        degree = int(np.clip(np.log(2 * gain) / np.arccosh(max(values[0] / half - 1, 1.001)), 1, MAX_DEGREE))
        last, filtered = block, image / half - block
        for _ in range(degree - 1):
            last, filtered = filtered, 2 * (multiply(filtered) / half - filtered) - last
        block = np.linalg.qr(filtered)[0]
        image, gain = multiply(block), MAX_GAIN
    raise ArithmeticError(f"eigenvectors not certified after {MAX_ROUNDS} rounds, residual {residual:.1e}")


def squared_deviation(x: np.ndarray, sums: list[int], n: int) -> list[int]:
    """Exact sum of (n * x - sum)^2 over the entries of each row."""
    whole = np.array([s // n for s in sums])
    rest = [s % n for s in sums]
    near = x - whole
    exact = near if float(np.abs(near).max(initial=0)) ** 2 * len(sums) < 2**62 else near.astype(object)
    squares = (exact * exact).sum(axis=1).tolist()
    mixed = near.astype(object) @ np.array(rest, object) if n * float(np.abs(near).max(initial=0)) * len(sums) >= 2**62 else near @ np.array(rest)
    constant = sum(r * r for r in rest)
    return [n * n * s - 2 * n * m + constant for s, m in zip(squares, mixed.tolist(), strict=True)]


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """`vec_id` and `x`, the integer form of every vector without null or non-finite entries."""
    entry = lambda c: F.least(F.greatest(c.cast("double"), F.lit(-LARGEST / SCALE)), F.lit(LARGEST / SCALE))
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(finite).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(entry(c) * SCALE).cast("long") + SHIFT).alias("x"))


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Project all vectors on the leading components of their covariance, at unit variance.

    Reads `vec_id` and `embedding`. Vectors that are null or hold null or non-finite
    entries get no rows; neither do those of another length than most, if lengths differ.
    Entries beyond 2^30 count as that. Returns per vector and component `vec_id`,
    `component` (from 1), `n` (vectors), `deviation` (exact squared distance from the
    mean, times n squared; null beyond 38 digits), `whitened`, `explained` (share of the
    variance) and `identity_error` (largest difference between the covariance of the
    whitened vectors and the identity). Components without variance are left out, so
    equal vectors and an empty table give no rows.
    """
    columns = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = stored(integer_vectors(embeddings), "integer_vectors")
    common = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not common or not common["size"]:
        return embeddings.sparkSession.createDataFrame([], columns)
    size, n = common["size"], common["count"]
    vectors = vectors.where(F.size("x") == size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"entry": np.arange(size), "value": _rows(batch, size).sum(axis=0)})

    sums = vectors.select("x").mapInArrow(add, "entry long, value long").groupBy("entry").agg(F.sum(F.col("value").cast("decimal(38,0)")))
    sums = [int(total) for _, total in sorted(sums.collect())]
    # Whole parts are subtracted as integers, so large means cost no digits.
    whole, rest = np.array([s // n for s in sums]), np.array([s % n / n for s in sums])
    centred = lambda x: (x - whole) - rest

    def multiply(block: np.ndarray) -> np.ndarray:
        product = lambda x: centred(x).T @ (centred(x) @ block)
        return _total(vectors, size, product).reshape(block.shape) / n

    values, axes = leading_eigenvectors(multiply, size, components)
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], columns)
    axes = axes / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        whitened = centred(x) @ axes
        return np.concatenate([(whitened.T @ whitened).ravel(), whitened.sum(axis=0), [(centred(x) ** 2).sum()]])

    found = _total(vectors, size, moments) / n
    width = len(values)
    mean, variance = found[width * width : -1], found[-1]
    error = float(np.abs(found[: width * width].reshape(width, width) - np.outer(mean, mean) - np.eye(width)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch, size)
            deviation = [d if d < 10**38 else None for d in squared_deviation(x, sums, n)]
            each = np.repeat(np.arange(len(x)), width)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(each)),
                "component": np.tile(np.arange(1, width + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), n),
                "deviation": pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)),
                "whitened": (centred(x) @ axes).ravel(),
                "explained": np.tile(values / variance, len(x)),
                "identity_error": np.full(len(each), error),
            })

    return vectors.mapInArrow(project, columns)


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened vectors of the `embeddings` table; a deviation too large for a long is null."""
    whitened = whiten(read_table(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
