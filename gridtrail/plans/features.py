"""Feature-window jobs over compressed trips; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_BACK, DEFAULT_FRONT, DEFAULT_MIDDLE
from gridtrail.functions import windows
from gridtrail.operators import trips
from gridtrail.plans.trips import load_fixes

# Window sizes of the per-axis window reports.
FRONT_QUANTITY = 3
BACK_QUANTITY = 2
MIDDLE_SIZE = 6


def _windows(spark: SparkSession, tables_dir: str, positions) -> DataFrame:
    return trips.windowed_trips(load_fixes(spark, tables_dir), positions)


def _per_axis(spark: SparkSession, tables_dir: str, positions) -> DataFrame:
    found = _windows(spark, tables_dir, positions)
    return found.select(*windows.per_axis("trip_id", F.col("path_lat"), F.col("path_lon")))


def front_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three compressed entries per trip and axis."""
    return _per_axis(spark, tables_dir, lambda n: windows.front_positions(n, 0, FRONT_QUANTITY))


def back_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last two compressed entries per trip and axis, in forward order."""
    return _per_axis(spark, tables_dir, lambda n: windows.back_positions(n, BACK_QUANTITY))


def middle_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries around the path midpoint, with the repeated centre of the default middle window."""
    return _per_axis(spark, tables_dir, lambda n: windows.middle_positions(n, MIDDLE_SIZE))


def centred_middle_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2q+1 consecutive entries around the path midpoint."""
    return _per_axis(spark, tables_dir, lambda n: windows.centred_middle_positions(n, MIDDLE_SIZE))


def fixed_length_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Front, middle and back windows per trip and axis, empty for short paths."""
    found = _windows(
        spark,
        tables_dir,
        lambda n: windows.feature_positions(n, DEFAULT_FRONT, DEFAULT_BACK, DEFAULT_MIDDLE),
    )
    return found.select(
        "trip_id", F.col("path_lat").alias("features_lat"), F.col("path_lon").alias("features_lon")
    )
