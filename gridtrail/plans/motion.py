"""Motion jobs over the fix table; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtrail.operators import activity, cell_moves, companions, motion
from gridtrail.operators import stop_clusters as stops
from gridtrail.plans.trips import load_fixes


def trip_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring-fix pairs per implied speed band: teleports and swapped axes show as 70+ m/s."""
    return motion.speed_profile(load_fixes(spark, tables_dir))


def dwell_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time trips spend in each in-grid cell, from each fix to the trip's next fix."""
    return motion.dwell_cells(load_fixes(spark, tables_dir))


def detour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distance each trip drove against what is typical between the same two zones."""
    return motion.detours(load_fixes(spark, tables_dir))


def companion_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of trips whose vehicles were close together for two minutes or more."""
    return companions.companion_trips(load_fixes(spark, tables_dir))


def cell_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driving time from every cell to each of the ten busiest destinations, along observed moves."""
    fixes = load_fixes(spark, tables_dir)
    return cell_moves.travel_times(cell_moves.cell_links(fixes), cell_moves.busiest_destinations(fixes))


def next_cell_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the last cells of an evaluation trip tell its next one."""
    return cell_moves.next_cell_forecasts(load_fixes(spark, tables_dir))


def active_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under way, started and ended in every minute."""
    return activity.active_trips(load_fixes(spark, tables_dir))


def stop_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where vehicles of many trips wait, whatever their shape."""
    return stops.stop_clusters(load_fixes(spark, tables_dir))
