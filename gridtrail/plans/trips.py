"""Trip jobs over the fix table: each takes ``(spark, tables_dir)``.

``tables_dir`` is the folder that holds ``pings.parquet``.  Every job reads
the fix table with its declared schema, drops unclean fixes right above the
scan (so the null checks reach the Parquet reader) and builds its result
from the operators in ``gridtrail.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_GRID, MIN_TRAINING_LENGTH
from gridtrail.operators import profile, simplify, trips
from gridtrail.sources import tables
from gridtrail.sources.pings import clean_fixes, project_fixes, read_pings


def pings_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/pings.parquet"


def load_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean fixes of the fix table in ``tables_dir``."""
    return clean_fixes(read_pings(spark, pings_path(tables_dir)))


def ping_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed reduced to trip id, time, tie-breaker and coordinates; nothing dropped."""
    return project_fixes(read_pings(spark, pings_path(tables_dir)))


def trip_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip with its time-ordered ``lat`` and ``lon`` arrays."""
    return trips.trip_arrays(load_fixes(spark, tables_dir))


def trip_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last clean fix of every trip."""
    return trips.trip_endpoints(load_fixes(spark, tables_dir))


def destination_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw coordinates of each trip's last clean fix."""
    return trips.destination_labels(load_fixes(spark, tables_dir))


def grid_quantize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean fix with its grid cell and the cell's corner in degrees."""
    return trips.quantize(load_fixes(spark, tables_dir))


def bounding_box_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean fixes whose cell lies inside the analysis grid."""
    return trips.inside_grid(load_fixes(spark, tables_dir))


def ping_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean fixes numbered by their position in time within their trip."""
    return trips.rank_in_trip(load_fixes(spark, tables_dir))


def trajectory_compress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip compressed to the grid cells it enters, per axis."""
    return trips.compressed_trips(load_fixes(spark, tables_dir)).select(
        "trip_id", "path_lat", "path_lon"
    )


def trip_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compressed length of every trip."""
    return trips.trip_lengths(load_fixes(spark, tables_dir))


def max_trip_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest compressed trip length (0 without trips)."""
    return profile.max_length(trips.trip_lengths(load_fixes(spark, tables_dir)))


def length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per compressed length, every length from 0 to the maximum."""
    return profile.length_distribution(trips.trip_lengths(load_fixes(spark, tables_dir)))


def length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins of compressed trip lengths."""
    return profile.length_histogram(trips.trip_lengths(load_fixes(spark, tables_dir)))


def length_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length distribution split into bands of 30 lengths."""
    return profile.length_bands(length_distribution(spark, tables_dir))


def length_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins over the per-length trip counts."""
    return profile.length_count_histogram(length_distribution(spark, tables_dir))


def coarse_grid_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length distribution on a ten-times coarser grid (0.01-degree cells)."""
    coarse = DEFAULT_GRID.with_scale(DEFAULT_GRID.scale / 10)
    return profile.length_distribution(trips.trip_lengths(load_fixes(spark, tables_dir), coarse))


def trip_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length profile of the fix table, written as a table and read back.

    One pass: clean fixes, one shuffle on ``(trip_id, chunk)``, chunk
    summaries, lengths, one small ``groupBy(length)``.
    """
    dist = length_distribution(spark, tables_dir)
    return tables.replace_table(dist, tables.table_dir(spark, "trip_length_profile"))


def compressed_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialise the compressed trips (paths, labels, lengths) as a table."""
    trips_df = trips.compressed_trips(load_fixes(spark, tables_dir))
    return tables.replace_table(trips_df, tables.table_dir(spark, "compressed_trips"))


def min_length_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compressed trips of length at least 50, with paths and labels."""
    return trips.compressed_trips(load_fixes(spark, tables_dir)).where(
        F.col("length") >= MIN_TRAINING_LENGTH
    )


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip: fixes, time span, length, in-grid fixes and destination."""
    return summarize_trips(load_fixes(spark, tables_dir))


def summarize_trips(fixes: DataFrame) -> DataFrame:
    """Per-trip summary of a set of clean fixes."""
    return trips.trip_summaries(trips.summary_chunks(fixes))


def trajectory_simplify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The few fixes of each trip that keep its course within about 20 metres."""
    return simplify.simplify_trips(load_fixes(spark, tables_dir))
