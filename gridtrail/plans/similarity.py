"""Route-similarity jobs over the fix and route tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtrail.operators import map_matching, plan_deviations, similarity, trips
from gridtrail.plans.trips import load_fixes
from gridtrail.sources.routes import read_route_plans, read_routes


def _paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.compressed_trips(load_fixes(spark, tables_dir)).select(
        "trip_id", "path_lat", "path_lon"
    )


def _routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_routes(spark, f"{tables_dir.rstrip('/')}/routes.parquet")


def dtw_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warping distance of every trip's compressed path to every route, per axis."""
    return similarity.dtw_distances(_paths(spark, tables_dir), _routes(spark, tables_dir))


def route_nearest_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route each trip follows most closely (least summed warping distance)."""
    return similarity.nearest_routes(_paths(spark, tables_dir), _routes(spark, tables_dir))


def dtw_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warping path aligning each trip with its nearest route, per axis."""
    routes = _routes(spark, tables_dir)
    paths = _paths(spark, tables_dir).checkpoint(eager=True)
    matches = similarity.nearest_routes(paths, routes)
    return similarity.alignments(paths, matches, routes)


def route_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trips each reference route is the nearest match for, and how closely."""
    routes = _routes(spark, tables_dir)
    matches = similarity.nearest_routes(_paths(spark, tables_dir), routes)
    return similarity.route_usage(matches, routes)


def route_map_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches on which each trip follows one reference route."""
    return map_matching.follow_routes(load_fixes(spark, tables_dir), _routes(spark, tables_dir))


def planned_route_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when vehicles left the route planned for their order."""
    plans = read_route_plans(spark, f"{tables_dir.rstrip('/')}/route_plans.parquet")
    return plan_deviations.plan_deviations(load_fixes(spark, tables_dir), plans)
