"""Column builders for grid cells and sectors.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and constant-folds the grid bounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_GRID, Grid


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell_index(value: Column | str, scale: float = DEFAULT_GRID.scale) -> Column:
    """Cell index of a coordinate: ``value * scale`` truncated toward zero.

    The product is taken in double precision and cast to int, which truncates
    (``-0.5 -> 0``, ``-1.5 -> -1``); it is never rounded.  Values whose product
    does not fit an int give null instead of failing the job.
    """
    return (_col(value) * F.lit(float(scale))).try_cast("int")


def cell_degrees(cell: Column | str, scale: float = DEFAULT_GRID.scale) -> Column:
    """Degrees of a cell's lower corner (``cell / scale`` as a double)."""
    return _col(cell) / F.lit(float(scale))


def in_grid(y: Column | str, x: Column | str, grid: Grid = DEFAULT_GRID) -> Column:
    """True where the cell ``(y, x)`` lies inside the grid, all bounds inclusive."""
    return _col(y).between(grid.min_y, grid.max_y) & _col(x).between(grid.min_x, grid.max_x)


def sector(y: Column | str, x: Column | str, grid: Grid = DEFAULT_GRID) -> Column:
    """Row-major sector number ``(y - min_y) * stride + (x - min_x)``, unchecked.

    Null for cells so far off that the number does not fit an int.
    """
    row, column = (_col(c).cast("long") - F.lit(low) for c, low in ((y, grid.min_y), (x, grid.min_x)))
    return (row * F.lit(grid.stride) + column).try_cast("int")


def is_finite(value: Column | str) -> Column:
    """True for a set, finite double; false (never null) otherwise.

    Spark orders NaN above positive infinity, so two range comparisons reject
    NaN and both infinities; the explicit null check makes the result false
    rather than null for a missing value, so the predicate can be negated,
    and it lets Spark push ``IsNotNull`` into the Parquet reader.
    """
    c = _col(value)
    return c.isNotNull() & (c > F.lit(float("-inf"))) & (c < F.lit(float("inf")))
