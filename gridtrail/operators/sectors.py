"""Sectors: numbered grid cells, sector sequences and traffic counts.

A sector is the row-major number ``(y - min_y) * stride + (x - min_x)`` of a
cell.  With the default stride of 90 two cells per row boundary share a
number; ``Grid.with_stride(91)`` numbers every in-grid cell uniquely.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrail.config import CHUNK_SECONDS, DEFAULT_GRID, Grid
from gridtrail.functions.grid import cell_index, in_grid, sector
from gridtrail.operators import trips
from gridtrail.sources.pings import FIX_ORDER, fix_order_key

# Size of the destination ranking report.
TOP_SECTORS = 10

# A drop-off cell is busy if it has this many times the trips of an average cell.
BUSY_TIMES = 2


def _endpoint_cells(fixes: DataFrame, grid: Grid) -> DataFrame:
    """Per trip: cells of the first and last fix (``oy, ox, dy, dx``)."""
    point = F.struct("lat", "lon")
    ends = fixes.groupBy("trip_id").agg(
        F.min_by(point, fix_order_key()).alias("o"), F.max_by(point, fix_order_key()).alias("d")
    )
    return ends.select(
        "trip_id",
        cell_index("o.lat", grid.scale).alias("oy"),
        cell_index("o.lon", grid.scale).alias("ox"),
        cell_index("d.lat", grid.scale).alias("dy"),
        cell_index("d.lon", grid.scale).alias("dx"),
    )


def destination_sectors(fixes: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``trip_id, sector, in_grid`` of each trip's last fix, without a bounds check."""
    ends = _endpoint_cells(fixes, grid)
    return ends.select(
        "trip_id",
        sector("dy", "dx", grid).alias("sector"),
        in_grid("dy", "dx", grid).alias("in_grid"),
    )


def destination_sector_counts(fixes: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``sector, n_trips`` for trips whose last fix lies inside the grid."""
    dest = destination_sectors(fixes, grid).where("in_grid")
    return dest.groupBy("sector").agg(F.count(F.lit(1)).alias("n_trips"))


def top_destination_sectors(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, top: int = TOP_SECTORS
) -> DataFrame:
    """The ``top`` destination sectors by trips, ties to the smaller sector.

    The ranking runs over the per-sector counts, whose size is bounded by the
    number of cells in the grid.
    """
    counts = destination_sector_counts(fixes, grid)
    ranked = counts.orderBy(F.desc("n_trips"), F.asc("sector")).limit(top)
    w = Window.orderBy(F.desc("n_trips"), F.asc("sector"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "sector", "n_trips"
    )


def origin_destination_counts(fixes: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``origin_sector, dest_sector, n_trips`` for trips starting and ending in the grid."""
    ends = _endpoint_cells(fixes, grid).where(in_grid("oy", "ox", grid) & in_grid("dy", "dx", grid))
    return ends.groupBy(
        sector("oy", "ox", grid).alias("origin_sector"),
        sector("dy", "dx", grid).alias("dest_sector"),
    ).agg(F.count(F.lit(1)).alias("n_trips"))


def sector_sequences(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """``trip_id, sectors``: sectors of a trip's in-grid fixes in order, repeats kept."""
    cells = trips.with_cells(fixes, grid).withColumn("sector", sector("y", "x", grid))
    assembled = trips.assemble_trips(
        cells, payload=["sector"], chunk_seconds=chunk_seconds, keep=in_grid("y", "x", grid)
    )
    return assembled.select("trip_id", F.transform("points", lambda p: p["sector"]).alias("sectors"))


def _in_grid_entries(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """``trip_id, chunk, entries``: cell changes between consecutive in-grid fixes.

    One pass over all fixes: within a time chunk, each fix sees the last
    in-grid cell before it (a running ``last(..., ignorenulls)``); across
    chunks, the last in-grid cell of earlier chunks links in the same way.
    Every time chunk gets a row; those without an in-grid change have no entries.
    """
    cells = trips.with_cells(fixes, grid).withColumn("chunk", trips.chunk_id(chunk_seconds))
    inside = in_grid("y", "x", grid)
    cell = F.when(inside, F.struct(F.col("y").alias("y"), F.col("x").alias("x")))
    entry = F.when(inside, F.struct(*FIX_ORDER, "y", "x"))
    before = (
        Window.partitionBy("trip_id", "chunk")
        .orderBy(*FIX_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev = F.last(cell, ignorenulls=True).over(before)
    marked = cells.withColumn("changed", inside & prev.isNotNull() & ~prev.eqNullSafe(cell))
    in_order = F.when(inside, fix_order_key())
    chunks = marked.groupBy("trip_id", "chunk").agg(
        F.min_by(entry, in_order).alias("first"),
        F.max_by(entry, in_order).alias("last"),
        F.sort_array(F.collect_list(F.when(F.col("changed"), entry))).alias("inner"),
    )
    earlier = Window.partitionBy("trip_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)

    def cell_of(c: str):
        return F.when(F.col(c).isNotNull(), F.struct(F.col(f"{c}.y").alias("y"), F.col(f"{c}.x").alias("x")))

    prev_last = F.last(cell_of("last"), ignorenulls=True).over(earlier)
    boundary = F.col("first").isNotNull() & prev_last.isNotNull() & ~prev_last.eqNullSafe(cell_of("first"))
    entries = F.when(boundary, F.concat(F.array(F.col("first")), F.col("inner")))
    return chunks.select("trip_id", "chunk", entries.otherwise(F.col("inner")).alias("entries"))


def _entry_sectors(entries: DataFrame, grid: Grid) -> DataFrame:
    numbered = F.transform("entries", lambda e: sector(e["y"], e["x"], grid))
    return entries.select("trip_id", "chunk", numbered.alias("sectors"))


def compressed_sector_sequences(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """``trip_id, sectors``: in-grid fixes reduced to cell changes, as sectors.

    Consecutive in-grid fixes are compared by cell, not by sector number, so
    two distinct cells sharing a number both count.  Every trip gets a row;
    trips without an in-grid change have an empty array.
    """
    entries = _entry_sectors(_in_grid_entries(fixes, grid, chunk_seconds), grid)
    ordered = F.sort_array(F.collect_list(F.struct("chunk", "sectors")))
    return entries.groupBy("trip_id").agg(
        F.flatten(F.transform(ordered, lambda c: c["sectors"])).alias("sectors")
    )


def sector_transition_counts(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """``from_sector, to_sector, n_moves`` over adjacent compressed in-grid sectors.

    Moves are counted within each time chunk, to which the last sector of the
    chunks before it is carried on, so no trip is ever gathered whole.
    """
    chunks = _entry_sectors(_in_grid_entries(fixes, grid, chunk_seconds), grid).where(
        F.size("sectors") > 0
    )
    before = F.lag(F.element_at("sectors", -1)).over(Window.partitionBy("trip_id").orderBy("chunk"))
    seen = chunks.select(F.array_compact(F.concat(F.array(before), "sectors")).alias("seen"))
    n = F.size("seen") - 1
    moves = seen.select(
        F.inline(F.arrays_zip(F.slice("seen", 1, n).alias("from_sector"), F.slice("seen", 2, n).alias("to_sector")))
    )
    return moves.groupBy("from_sector", "to_sector").agg(F.count(F.lit(1)).alias("n_moves"))


def cell_visit_counts(fixes: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``y, x, n_fixes, n_trips`` for in-grid cells holding at least one fix."""
    cells = trips.with_cells(fixes, grid).where(in_grid("y", "x", grid))
    return cells.groupBy("y", "x").agg(
        F.count(F.lit(1)).alias("n_fixes"), F.countDistinct("trip_id").alias("n_trips")
    )


def touching_zones(busy: np.ndarray) -> np.ndarray:
    """Number of the zone of each busy cell: the least row-major number in it.

    Busy cells that touch at a side or a corner share a zone.  Every turn takes
    the least number among a cell's neighbours and then that cell's own number,
    so long chains settle in few turns.
    """
    rows, columns = busy.shape
    none = busy.size
    zone = np.where(busy, np.arange(none).reshape(busy.shape), none)
    while True:
        framed = np.pad(zone, 1, constant_values=none)
        around = [framed[r : r + rows, c : c + columns] for r in range(3) for c in range(3)]
        lowest = np.where(busy, np.minimum.reduce(around), none)
        lowest[busy] = lowest.ravel()[lowest[busy]]
        if (lowest == zone).all():
            return zone
        zone = lowest


def destination_zones(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, busy_times: int = BUSY_TIMES
) -> DataFrame:
    """``y, x, n_trips, zone, zone_trips`` of busy drop-off cells, merged where they touch.

    One task merges the cells, as many as the grid has at most; trips are
    counted before.
    """
    rows, columns = grid.max_y - grid.min_y + 1, grid.max_x - grid.min_x + 1
    ends = _endpoint_cells(fixes, grid).where(in_grid("dy", "dx", grid))
    cells = ends.groupBy(F.col("dy").alias("y"), F.col("dx").alias("x")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )

    def merge(cells: pd.DataFrame) -> pd.DataFrame:
        least = busy_times * cells["n_trips"].sum()
        cells = cells[cells["n_trips"] * rows * columns >= least]
        at = (cells["y"].to_numpy() - grid.min_y, cells["x"].to_numpy() - grid.min_x)
        busy = np.zeros((rows, columns), dtype=bool)
        busy[at] = True
        cells = cells.assign(zone=touching_zones(busy)[at])
        return cells.assign(zone_trips=cells.groupby("zone")["n_trips"].transform("sum"))

    return cells.groupBy().applyInPandas(merge, "y int, x int, n_trips long, zone int, zone_trips long")
