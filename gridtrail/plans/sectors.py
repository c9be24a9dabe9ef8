"""Sector and traffic jobs over the fix table; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtrail.config import DEFAULT_GRID
from gridtrail.operators import sectors, sketches, trips
from gridtrail.plans.trips import load_fixes


def destination_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector of each trip's destination cell, computed even outside the grid."""
    return sectors.destination_sectors(load_fixes(spark, tables_dir))


def sector_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sectors of each trip's in-grid fixes in time order, repeats kept."""
    return sectors.sector_sequences(load_fixes(spark, tables_dir))


def collision_free_sector_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector sequences numbered with stride 91, one number per in-grid cell."""
    grid = DEFAULT_GRID.with_stride(DEFAULT_GRID.collision_free_stride)
    return sectors.sector_sequences(load_fixes(spark, tables_dir), grid)


def sector_sequence_compress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector sequences reduced to cell changes between consecutive in-grid fixes."""
    return sectors.compressed_sector_sequences(load_fixes(spark, tables_dir))


def sector_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between consecutive compressed in-grid sectors over all trips."""
    return sectors.sector_transition_counts(load_fixes(spark, tables_dir))


def cell_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes and distinct trips per in-grid cell."""
    return sectors.cell_visit_counts(load_fixes(spark, tables_dir))


def origin_destination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per origin and destination sector, both inside the grid."""
    return sectors.origin_destination_counts(load_fixes(spark, tables_dir))


def destination_sector_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips ending in each in-grid sector (the sector classes' balance)."""
    return sectors.destination_sector_counts(load_fixes(spark, tables_dir))


def top_destination_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten in-grid destination sectors where most trips end."""
    return sectors.top_destination_sectors(load_fixes(spark, tables_dir))


def destination_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy drop-off cells, merged into zones where they touch."""
    return sectors.destination_zones(load_fixes(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of compressed trip length."""
    return sketches.length_quantiles(trips.trip_lengths(load_fixes(spark, tables_dir)))


def approx_cell_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trips through each in-grid cell."""
    return sketches.approx_cell_trips(load_fixes(spark, tables_dir))


def heavy_hitter_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells holding at least 0.03% of all clean fixes."""
    return sketches.heavy_hitter_cells(load_fixes(spark, tables_dir))
