"""Approximate summaries with bounded error and bounded memory.

Quantiles use Spark's Greenwald-Khanna style ``percentile_approx`` and
distinct counts its HyperLogLog++ ``approx_count_distinct``; both merge
partial sketches across tasks, so no task ever sees all values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_GRID, Grid
from gridtrail.functions.grid import in_grid
from gridtrail.operators import trips

# Quantiles reported for trip lengths.
LENGTH_QUANTILES = (0.5, 0.9, 0.99)

# percentile_approx accuracy: the rank error is at most N / accuracy.
QUANTILE_ACCURACY = 10_000

# The distinct-trip sketch of a cell has two to this power of registers.
DISTINCT_LG_REGISTERS = 14

# A heavy-hitter cell holds at least this share of all clean fixes.
HEAVY_HITTER_SHARE = 0.0003


def length_quantiles(
    lengths: DataFrame,
    probabilities: tuple[float, ...] = LENGTH_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """``p, length``: approximate quantiles of trip length (null without trips)."""
    q = lengths.agg(
        F.percentile_approx("length", [float(p) for p in probabilities], accuracy).alias("q")
    )
    rows = F.array(
        *[
            F.struct(F.lit(float(p)).alias("p"), F.col("q")[i].cast("int").alias("length"))
            for i, p in enumerate(probabilities)
        ]
    )
    return q.select(F.inline(rows))


def approx_cell_trips(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, lg_registers: int = DISTINCT_LG_REGISTERS
) -> DataFrame:
    """``y, x, approx_trips``: sketch of distinct trips through each in-grid cell."""
    cells = trips.with_cells(fixes, grid).where(in_grid("y", "x", grid))
    return cells.groupBy("y", "x").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", lg_registers)).alias("approx_trips")
    )


def heavy_hitter_cells(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """``y, x, n_fixes`` for cells holding at least ``share`` of all clean fixes.

    Counting per cell combines on the map side, so the shuffle carries one
    partial count per cell and task; the total comes from a scalar subquery
    over the same counts.  The reported counts are exact.
    """
    counts = (
        trips.with_cells(fixes, grid).groupBy("y", "x").agg(F.count(F.lit(1)).alias("n_fixes"))
    )
    total = counts.agg(F.sum("n_fixes")).scalar()
    return counts.where(F.col("n_fixes") >= total * F.lit(share))
