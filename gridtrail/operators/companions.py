"""Pairs of trips whose vehicles stayed close together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_GRID, Grid
from gridtrail.functions.time import epoch_seconds
from gridtrail.operators.motion import EARTH_RADIUS_M, great_circle_m
from gridtrail.operators.trips import inside_grid
from gridtrail.sources.csv_lines import epoch_to_timestamp_ntz

NEAR_METRES = 100.0
LEAST_MINUTES = 2

# A fix is compared with fixes of its own square and of these neighbours; the other four
# neighbours compare themselves with it, so each pair of squares is looked at once.
HALF_OF_NEIGHBOURS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def square_degrees(metres: float, grid: Grid = DEFAULT_GRID) -> tuple[float, float]:
    """Height and width in degrees of a square that is at least ``metres`` wide all over the grid."""
    height = math.degrees(metres / EARTH_RADIUS_M) * (1 + 1e-6)
    furthest = math.radians(max(abs(grid.min_y), abs(grid.max_y) + 1) / grid.scale)
    return height, height / math.cos(furthest)


def companion_trips(
    fixes: DataFrame, near: float = NEAR_METRES, least_minutes: int = LEAST_MINUTES, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """``trip_a, trip_b, n_minutes, first_minute, last_minute`` of trips together for some minutes.

    Two trips are together in a calendar minute if fixes of both within it lie at most ``near`` metres
    apart, inside the grid.  The fixes that a trip has within a minute in a square as wide as that distance
    make one row, and these rows meet in a join on minute and square; where a square is crowded, adaptive execution splits its partition.  Every pair of trips is
    reduced to its minutes before the next shuffle.
    """
    height, width = square_degrees(near, grid)

    def whole(value: Column) -> Column:
        # Fixes are clean, so nothing is null; said so, both sides of the join have one plan and share its shuffle.
        return F.coalesce(F.floor(value), F.lit(0))

    places = inside_grid(fixes, grid).groupBy(
        "trip_id", whole(epoch_seconds("ts") / 60).alias("minute"),
        whole(F.col("lat") / height).alias("row"), whole(F.col("lon") / width).alias("column"),
    ).agg(F.collect_set(F.struct("lat", "lon")).alias("points"))
    steps = F.explode(F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y, x in HALF_OF_NEIGHBOURS]))
    asking = places.select("*", steps.alias("step")).select(
        "minute", (F.col("row") + F.col("step.y")).alias("row"), (F.col("column") + F.col("step.x")).alias("column"),
        F.col("trip_id").alias("other"), F.col("points").alias("other_points"),
        ((F.col("step.y") == 0) & (F.col("step.x") == 0)).alias("same_square"),
    )
    once = F.when(F.col("same_square"), F.col("trip_id") < F.col("other")).otherwise(F.col("trip_id") != F.col("other"))
    close = great_circle_m(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")) <= near
    together = (
        places.join(asking, ["minute", "row", "column"]).where(once)
        .select("trip_id", "other", "minute", "other_points", F.explode("points").alias("a"))
        .select("trip_id", "other", "minute", "a", F.explode("other_points").alias("b"))
        .where(close)
        .select(F.least("trip_id", "other").alias("trip_a"), F.greatest("trip_id", "other").alias("trip_b"), "minute")
        .distinct()
    )
    pairs = together.groupBy("trip_a", "trip_b").agg(
        F.count(F.lit(1)).alias("n_minutes"), F.min("minute").alias("first"), F.max("minute").alias("last")
    )
    return pairs.where(F.col("n_minutes") >= least_minutes).select(
        "trip_a", "trip_b", "n_minutes", epoch_to_timestamp_ntz(F.col("first") * 60).alias("first_minute"),
        epoch_to_timestamp_ntz(F.col("last") * 60).alias("last_minute"),
    )
