"""Column builders over trips already held as coordinate arrays.

For a row with parallel ``lat`` and ``lon`` arrays in trip order, these
builders compress the trip to the cells it enters and measure it, as native
array expressions (no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_GRID, Grid
from gridtrail.functions.grid import cell_index, sector


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cells(lat: Column | str, lon: Column | str, grid: Grid = DEFAULT_GRID) -> Column:
    """``array<struct<y, x>>``: the grid cell of every point."""
    return F.transform(
        F.arrays_zip(_col(lat).alias("lat"), _col(lon).alias("lon")),
        lambda p: F.struct(
            cell_index(p["lat"], grid.scale).alias("y"), cell_index(p["lon"], grid.scale).alias("x")
        ),
    )


def compress_cells(lat: Column | str, lon: Column | str, grid: Grid = DEFAULT_GRID) -> Column:
    """Cells entered along the trip: each point after the first whose cell differs from the previous one."""
    c = cells(lat, lon, grid)
    return F.filter(c, lambda e, i: (i > 0) & ~e.eqNullSafe(F.get(c, i - 1)))


def compressed_axis(compressed: Column, axis: str, grid: Grid = DEFAULT_GRID) -> Column:
    """One axis of a compressed path as cell corners in degrees (``axis`` is 'lat' or 'lon')."""
    field = "y" if axis == "lat" else "x"
    return F.transform(compressed, lambda e: e[field] / F.lit(float(grid.scale)))


def path_length(compressed: Column) -> Column:
    """Number of entries of a compressed path."""
    return F.size(compressed)


def label_sector(lat: Column | str, lon: Column | str, grid: Grid = DEFAULT_GRID) -> Column:
    """Sector of a point, without a bounds check."""
    return sector(cell_index(lat, grid.scale), cell_index(lon, grid.scale), grid)
