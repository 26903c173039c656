"""Embeddings projected on their main directions, with unit variance along each.

The directions are the eigenvectors of the covariance with the largest eigenvalues. A block of
vectors is turned towards them by a Chebyshev polynomial of the covariance, which damps
the rest of the spectrum. Each degree costs one pass over the data, in which every task multiplies its own
centred rows, XᵀXQ; the covariance itself is never built. After each polynomial the block is made
orthogonal and rotated to its best approximations (Rayleigh-Ritz), until the remaining error of every
wanted direction is certified by its residual.

Components become whole numbers (``SCALE`` times the entry, rounded down), so that sums over
all rows are exact in any order. Each distinct vector counts once.

Defined results for odd rows: vectors that are null, empty or hold null or non-finite components take no
part, and neither do those of another length than most (the longer at a tie). Rows that repeat a vec_id, or lack one, each get
results. Directions without variance do not exist, so a table whose vectors are all equal gives no rows, like
an empty one. A deviation beyond 64 bits is null. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.sources.storage import run_folder, write_parquet

SCALE = 256
COMPONENTS = 4
#: Vectors in the block for each wanted one; the further ones keep close eigenvalues apart.
BLOCK = 8
#: Degree of the polynomial, which is the number of passes between two rotations.
DEGREE = 8
#: The error of a direction that is good enough, unless rounding allows no better.
TOLERANCE = 1e-13
MAX_ROTATIONS = 100
BLOCK_BYTES = 1 << 20


@dataclass
class Whitening:
    n: int                      # distinct vectors
    sums: list[int]             # of each dimension over them
    values: np.ndarray          # the largest eigenvalues of the covariance, falling
    directions: np.ndarray      # their unit eigenvectors, one per column
    trace: float                # of the covariance
    identity_error: float       # largest entry of the whitened covariance minus the identity

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def whole(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the components as whole numbers, of every usable vector."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    found = vectors.filter(usable & (F.size("embedding") > 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long")).alias("x"))
    usual = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return found.filter(F.size("x") == (usual["size"] if usual else 0))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """The vectors as matrices of whole numbers, many rows to a ``block``, which tasks read without taking rows apart."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("x").flatten().to_numpy().reshape(-1, size)
            per_block = max(1, BLOCK_BYTES // (8 * size))
            blocks = [rows[i:i + per_block].tobytes() for i in range(0, len(rows), per_block)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    return vectors.select("x").mapInArrow(packed, "block binary")


def _summed(blocks: DataFrame, mean: np.ndarray, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``product`` of the centred rows, which has one shape for any number of rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = product(np.zeros((0, len(mean))))
        for batch in batches:
            for block in batch.column("block"):
                total = total + product(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, len(mean)) - mean)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = blocks.mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    sums = product(np.zeros((0, len(mean))))
    for cell, value in cells.collect():
        sums.flat[cell] = value
    return sums


def spectrum_floor(multiply: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 10) -> float:
    """A number just below the smallest eigenvalue of a symmetric positive matrix, from a few Lanczos steps."""
    vector = np.random.default_rng(3).standard_normal((size, 1))
    basis = [vector / np.linalg.norm(vector)]
    diagonal, beside = [], []
    for _ in range(min(steps, size)):
        image = multiply(basis[-1])
        diagonal.append(float((basis[-1].T @ image)[0, 0]))
        for known in basis:
            image = image - known * (known.T @ image)
        beside.append(float(np.linalg.norm(image)))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(image / beside[-1])
    inner = np.diag(diagonal) + np.diag(beside[:len(diagonal) - 1], 1) + np.diag(beside[:len(diagonal) - 1], -1)
    return max(0.0, float(np.linalg.eigvalsh(inner)[0]) - beside[-1])


def leading(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
            seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive matrix.

    ``multiply`` gives its product with a block of columns. Fewer come back if the matrix has a lower rank.
    """
    block, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, BLOCK * wanted))))
    low = spectrum_floor(multiply, size) if block.shape[1] < size else 0.0
    for _ in range(MAX_ROTATIONS):
        image = multiply(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = max(values[0], 0.0)
        found = min(wanted, int((values > top * 1e-12).sum()))
        if not found or block.shape[1] == size:
            break
        left = np.linalg.norm(image - block * values, axis=0)[:found]
        # Distance of each value to its neighbours, of which the next one may lie as much higher as its residual.
        gaps = np.minimum(np.r_[np.inf, -np.diff(values)][:found], -np.diff(values)[:found])
        rounding = 64 * np.finfo(float).eps * top
        if (left <= np.maximum(TOLERANCE * gaps, rounding)).all():
            break
        # Damp everything up to the smallest value of the block.
        high = max(values[-1], low + top * 1e-12)
        centre, half = (high + low) / 2, (high - low) / 2
        last, block = block, (image - centre * block) / half
        for _ in range(DEGREE - 1):
            last, block = block, 2 * (multiply(block) - centre * block) / half - last
        block, _ = np.linalg.qr(block / np.linalg.norm(block, axis=0))
    else:
        raise ArithmeticError(f"directions are not certain after {MAX_ROTATIONS} rotations")
    return values[:found], block[:, :found]


def fit(vectors: DataFrame, folder: str, components: int = COMPONENTS) -> Whitening | None:
    """What whitens the vectors that ``whole`` gives; None if there are none."""
    distinct = write_parquet(vectors.select("x").distinct(), f"{folder}/distinct")
    first = distinct.first()
    if first is None:
        return None
    size = len(first.x)
    exact = [F.sum(F.get("x", F.lit(i)).cast("decimal(38,0)")) for i in range(size)]
    n, *sums = distinct.agg(F.count("*"), *exact).first()
    fitted = Whitening(n, [int(s) for s in sums], np.zeros(0), np.zeros((size, 0)), 0.0, 0.0)
    mean = fitted.mean
    blocks = write_parquet(_blocks(distinct, size), f"{folder}/blocks")
    fitted.trace = float(_summed(blocks, mean, lambda rows: np.array([(rows * rows).sum()]))[0]) / n
    if fitted.trace > 0:
        fitted.values, fitted.directions = leading(
            lambda block: _summed(blocks, mean, lambda rows: rows.T @ (rows @ block)) / n, size, min(components, size))
        scaled = fitted.directions / np.sqrt(fitted.values)
        covariance = _summed(blocks, mean, lambda rows: (rows @ scaled).T @ (rows @ scaled)) / n
        fitted.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return fitted


def transform(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Per vector ``vec_id``, its whole components ``x`` and ``whitened``, a number per direction."""
    mean, scaled = fitted.mean, fitted.directions / np.sqrt(fitted.values)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("x").flatten().to_numpy().reshape(-1, len(mean)) - mean
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(rows @ scaled), pa.list_(pa.float64()))],
                                             [*batch.schema.names, "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(projected, f"vec_id {kind}, x array<long>, whitened array<double>")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per vector and component ``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``
    and ``identity_error``.

    ``deviation`` is the exact squared distance from the mean, times the square of the ``n`` distinct vectors;
    ``explained`` is the component's share of the variance.
    """
    folder = run_folder(vectors.sparkSession, "whitening")
    usable = write_parquet(whole(vectors), f"{folder}/whole")
    fitted = fit(usable, folder, components)
    if fitted is None or not len(fitted.values):
        kind = vectors.schema["vec_id"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], (
            f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"))
    sums = F.split(F.lit(",".join(map(str, fitted.sums))), ",").cast("array<decimal(38,0)>")
    off = F.zip_with("x", sums, lambda x, s: x * F.lit(fitted.n).cast("decimal(19,0)") - s)
    squares = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda a, d: F.try_add(a, F.try_multiply(d, d)).cast("decimal(38,0)"))
    shares = F.array(*[F.lit(float(x / fitted.trace)) for x in fitted.values])
    return transform(usable, fitted).select(
        "vec_id", squares.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
