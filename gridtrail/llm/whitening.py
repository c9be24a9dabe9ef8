"""Whiten embeddings along their leading principal components.

Vectors are first laid on a grid of whole numbers, so their sums are exact.  The
mean and the covariance come from two passes over all vectors, in which each task
sends one total per entry.  Everything after that works on the covariance, whose
size depends on the number of dimensions only.

Its leading eigenvalues are found by slicing the spectrum.  The factorisation
``L D L'`` of the covariance minus a shift has as many positive pivots as there are
eigenvalues above the shift.  Such counts cut the axis until an interval holds one
eigenvalue; Rayleigh quotient iteration then finds it with its vector, and two more
counts certify its number.

Vectors that are null, empty or hold null or non-finite entries take no part, nor do
those of another length than most have (of equally common lengths, the larger counts).
Repeated rows count and return as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
# An entry c lies on the grid at floor(GRID_STEPS * c) + GRID_ORIGIN.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
# Entries further out than this lie at the edge of the grid.
GRID_EDGE = 2.0**40
# Vectors that a task holds as whole numbers at a time.
BLOCK = 4096

_EPSILON = np.finfo(np.float64).eps
# From this ratio to the largest other entry on, a diagonal entry is a stable pivot.
_PIVOT_RATIO = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``.

    They are the positive pivots of the matrix minus the shift.  Where no diagonal
    entry is a stable pivot, a block of two is taken, which has one of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = len(rest)
        diagonal = np.abs(rest.diagonal())
        p = int(diagonal.argmax())
        others = np.abs(np.triu(rest, 1))
        i, j = divmod(int(others.argmax()), size)
        if diagonal[p] >= _PIVOT_RATIO * others[i, j]:
            pivots = [p]
            above += int(rest[p, p] > 0)
        else:
            pivots = [i, j]
            above += 1
        if not diagonal[p] and not others[i, j]:
            break
        left = np.delete(np.arange(size), pivots)
        beside = rest[np.ix_(left, pivots)]
        rest = rest[np.ix_(left, left)] - beside @ np.linalg.solve(rest[np.ix_(pivots, pivots)], beside.T)
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    ``matrix`` is symmetric without negative eigenvalues.  Those that rounding can't
    tell from zero are left out.  Eigenvalues too close to be told apart share an
    interval and get orthogonal vectors of their common space.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    near = size * _EPSILON * bound
    counts = {-near - 1: size, bound + near: 0}
    random = np.random.default_rng(5)

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(matrix, shift)
        return counts[shift]

    values, vectors = [], np.empty((size, 0))
    while len(values) < min(count, size) and above(near) > len(values):
        found = len(values)
        low = max(s for s, c in counts.items() if c > found)
        high = min(s for s, c in counts.items() if c <= found)
        while True:
            if above(low) - found > 1 and high - low > 4 * near:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) > found else (low, middle)
                continue
            value, vector = _iterate(matrix, (low + high) / 2, vectors, random, near)
            certain = above(value - 4 * near) > found >= above(value + 4 * near)
            if certain or high - low <= 4 * near:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) > found else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _iterate(
    matrix: np.ndarray, shift: float, known: np.ndarray, random: np.random.Generator, near: float
) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept orthogonal to the vectors already known."""
    vector = random.standard_normal(len(matrix))
    identity = np.eye(len(matrix))
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * identity, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (shift + near) * identity, vector)
        for _ in range(2):
            vector = vector - known @ (known.T @ vector)
            vector /= np.sqrt(vector @ vector)
        value = float(vector @ matrix @ vector)
        wrong = matrix @ vector - value * vector
        if step and np.sqrt(wrong @ wrong) <= near:
            break
        if step:  # the first two solves stay at the shift, to settle on what lies nearest to it
            shift = value
    return value, vector


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of all vectors."""

    n: int
    sums: np.ndarray  # exact, of Python integers
    mean_floor: np.ndarray  # whole part of the mean
    mean_rest: np.ndarray
    values: np.ndarray  # leading eigenvalues, falling
    directions: np.ndarray  # their vectors, one a column
    trace: float

    @property
    def size(self) -> int:
        return len(self.sums)

    def centred(self, levels: np.ndarray) -> np.ndarray:
        return (levels - self.mean_floor) - self.mean_rest

    def project(self, levels: np.ndarray) -> np.ndarray:
        return self.centred(levels) @ self.directions / np.sqrt(self.values)

    def deviations(self, levels: np.ndarray) -> list[int | None]:
        """Sum over dimensions of ``(n * x - sum)**2``, exact; None if that exceeds a long."""
        largest = self.n * (np.abs(self.centred(levels)).max(initial=0) + 1.0)
        kind = np.int64 if largest**2 * self.size < 2**62 else object
        away = self.n * levels.astype(kind) - self.sums.astype(kind)
        return [s if s < 2**63 else None for s in map(int, (away * away).sum(axis=1))]


def complete_vector(vector: str) -> Column:
    """Whether a vector has entries, all of them finite."""
    finite = f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return F.expr(f"coalesce(size({vector}) > 0 and {finite}, false)")


def _levels(vectors: pa.Array, size: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.clip(np.floor(GRID_STEPS * entries), -GRID_EDGE, GRID_EDGE).astype(np.int64) + GRID_ORIGIN


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield batch.slice(start, BLOCK)


def _total(rows: DataFrame, size: int, statistic: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum of ``statistic`` over all blocks of vectors; each task sends one number per entry."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [statistic(_levels(block["vector"], size)) for block in _blocks(batches)]
        if found:
            total = np.sum(found, axis=0).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "total"])

    sent = rows.select("vector").mapInArrow(totals, f"entry long, total {kind}")
    exact = F.col("total").cast("decimal(38,0)") if kind == "long" else F.col("total")
    summed = sent.groupBy("entry").agg(F.sum(exact).alias("total")).toArrow().sort_by("entry")
    return summed["total"].to_pylist()


def _complete(vectors: DataFrame) -> DataFrame:
    return vectors.where(complete_vector("embedding")).select("vec_id", F.col("embedding").alias("vector"))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the mean and the leading components of a table with ``embedding``; None without vectors."""
    rows = _complete(vectors.select(F.lit(0).alias("vec_id"), "embedding"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most["size"], most["count"]
    rows = rows.where(F.size("vector") == size)
    sums = [int(s) for s in _total(rows, size, lambda x: x.sum(axis=0), "long")]
    mean_floor = np.array([s // n for s in sums], dtype=np.int64)
    mean_rest = np.array([s % n / n for s in sums])
    above_diagonal = np.triu_indices(size)

    def products(levels: np.ndarray) -> np.ndarray:
        centred = (levels - mean_floor) - mean_rest
        return (centred.T @ centred)[above_diagonal]

    covariance = np.zeros((size, size))
    covariance[above_diagonal] = np.array(_total(rows, size, products, "double")) / n
    covariance += np.triu(covariance, 1).T
    values, directions = leading_eigenpairs(covariance, components)
    return Whitening(
        n, np.array(sums, dtype=object), mean_floor, mean_rest, values, directions, float(covariance.trace())
    )


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    rows = _complete(vectors.select(F.lit(0).alias("vec_id"), "embedding")).where(F.size("vector") == model.size)
    width = len(model.values)

    def moments(levels: np.ndarray) -> np.ndarray:
        whitened = model.project(levels)
        return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])

    total = np.array(_total(rows, model.size, moments, "double")).reshape(width + 1, width) / model.n
    covariance = total[1:] - np.outer(total[0], total[0])
    return float(np.abs(covariance - np.eye(width)).max())


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per vector and component of ``model``, numbered from 1 by falling variance.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    ``whitened`` has mean 0 and variance 1 over the vectors learnt from,
    ``explained`` is the component's share of all variance, and ``deviation`` tells how
    far the vector lies from the mean: the squared distance on the grid times ``n`` squared.
    It is null beyond the range of a long.  Without a model or without any variance there are no rows.
    """
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    width = len(model.values)
    shares = model.values / model.trace

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            levels, rows = _levels(block["vector"], model.size), np.repeat(np.arange(block.num_rows), width)
            components = np.tile(np.arange(1, width + 1, dtype=np.int32), block.num_rows)
            yield pa.RecordBatch.from_arrays(
                [block["vec_id"].take(pa.array(rows)), pa.array(components),
                 pa.array(np.full(len(rows), model.n)), pa.array(model.deviations(levels), pa.int64()).take(pa.array(rows)),
                 pa.array(model.project(levels).ravel()), pa.array(np.tile(shares, block.num_rows))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"],
            )

    complete = _complete(vectors).where(F.size("vector") == model.size)
    return complete.select(F.col("vec_id").cast("long"), "vector").mapInArrow(rows_of, WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 leading components, each scaled to variance 1.

    ``identity_error`` repeats one number on all rows: how far the covariance measured
    on the whitened vectors is from the identity.
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    wrong = identity_error(vectors, model) if model and len(model.values) else 0.0
    return whiten(vectors, model).withColumn("identity_error", F.lit(wrong))
