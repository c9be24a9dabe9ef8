"""Places where many vehicles wait: stops of trips, grouped where they lie densely together.

Stops are grouped by density: a stop with enough other trips' stops around it is dense, dense stops
near each other share a cluster, and the remaining stops join the nearest dense one.

The area is laid out in squares so small that all stops in one are near each other.  A square
with enough trips therefore has dense stops only, and dense stops of one square always share a
cluster.  Stops are compared one by one only where that leaves a question open, and clusters
are joined between squares, of which there are only as many as fit on the grid.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrail.config import CHUNK_SECONDS, DEFAULT_GRID, Grid
from gridtrail.functions.time import seconds_between
from gridtrail.operators.motion import EARTH_RADIUS_M, great_circle_m
from gridtrail.operators.trips import chunk_id, inside_grid, with_cells
from gridtrail.sources.pings import FIX_ORDER

LEAST_SECONDS = 60
NEAR_METRES = 100.0
LEAST_TRIPS = 4
# Dense stops also need this share of all trips around them.
LEAST_SHARE = 1000  # one in a thousand

# Squares up to this many rows and columns away can hold stops that are near.
REACH = 2


def trip_stops(
    fixes: DataFrame, least_seconds: float = LEAST_SECONDS, grid: Grid = DEFAULT_GRID, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """``trip_id, started, seconds, lat, lon`` of every stop inside the grid.

    A stop is a longest run of neighbouring fixes in one cell that lasts ``least_seconds`` or more; it
    lies at their mean position.  Runs are found per time chunk; only those at the border of a chunk
    are compared with their neighbours across it.
    """
    chunked = with_cells(inside_grid(fixes, grid), grid).withColumn("chunk", chunk_id(chunk_seconds))
    in_order = Window.partitionBy("trip_id", "chunk").orderBy(*FIX_ORDER)
    cell = F.struct("y", "x")
    begins = (~cell.eqNullSafe(F.lag(cell).over(in_order))).cast("int")
    runs = (
        chunked.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
        .groupBy("trip_id", "chunk", "run")
        .agg(
            F.first("y").alias("y"), F.first("x").alias("x"), F.min("ts").alias("started"), F.max("ts").alias("ended"),
            F.count(F.lit(1)).alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"),
        )
        .withColumn("last_run", F.max("run").over(Window.partitionBy("trip_id", "chunk")))
    )
    at_border = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))
    in_trip = Window.partitionBy("trip_id").orderBy("chunk", "run")
    earlier = F.lag(F.struct("chunk", "y", "x")).over(in_trip)
    opens = earlier.isNull() | (earlier["chunk"] == F.col("chunk")) | ~cell.eqNullSafe(F.struct(earlier["y"], earlier["x"]))
    joined = (
        runs.where(at_border).withColumn("opens", opens.cast("int")).withColumn("part", F.sum("opens").over(in_trip))
        .groupBy("trip_id", "part")
        .agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"),
            *[F.sum(c).alias(c) for c in ("n", "lat", "lon")],
        )
    )
    columns = ["trip_id", "started", "ended", "n", "lat", "lon"]
    whole = runs.where(~at_border).select(*columns).unionByName(joined.select(*columns))
    return whole.withColumn("seconds", seconds_between("started", "ended")).where(
        F.col("seconds") >= least_seconds
    ).select("trip_id", "started", "seconds", (F.col("lat") / F.col("n")).alias("lat"), (F.col("lon") / F.col("n")).alias("lon"))


def _squares(near: float, grid: Grid) -> tuple[Column, Column]:
    """Row and column of a stop's square, whose diagonal is ``near`` metres at most."""
    height = math.degrees(near / math.sqrt(2) / EARTH_RADIUS_M) * (1 - 1e-6)
    nearest = math.radians(min(abs(grid.min_y), abs(grid.max_y)) / grid.scale)
    return F.floor(F.col("lat") / height).alias("row"), F.floor(F.col("lon") * math.cos(nearest) / height).alias("column")


def _near(left: DataFrame, right: DataFrame, near: float) -> DataFrame:
    """``a`` and ``b``: every row of ``left`` with every row of ``right`` near it, and their distance."""
    steps = F.sequence(F.lit(-REACH), F.lit(REACH))
    asking = left.select(F.struct("*").alias("a"), F.explode(steps).alias("up")).select("*", F.explode(steps).alias("aside"))
    asking = asking.select("a", (F.col("a.row") + F.col("up")).alias("row"), (F.col("a.column") + F.col("aside")).alias("column"))
    held = right.select("row", "column", F.struct("*").alias("b"))
    metres = great_circle_m(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    return asking.join(held, ["row", "column"]).select("a", "b", metres.alias("metres")).where(F.col("metres") <= near)


def _square_links(dense: DataFrame, near: float) -> DataFrame:
    """Pairs of squares that hold dense stops near each other, as ``a_row, a_column, b_row, b_column``.

    The outermost stops of two squares mostly show that they are linked; all stops are
    compared only for pairs of squares where those don't.
    """
    ways = [(y, x) for y in (-1, 0, 1) for x in (-1, 0, 1) if (y, x) != (0, 0)]
    outermost = [F.max_by(F.struct("lat", "lon"), y * F.col("lat") + x * F.col("lon")) for y, x in ways]
    corners = dense.groupBy("row", "column").agg(F.array_distinct(F.array(*outermost)).alias("stops"))
    corners = corners.select("row", "column", F.inline("stops"))
    pair = [F.col(f"{side}.{axis}").alias(f"{side}_{axis}") for side in "ab" for axis in ("row", "column")]
    names = ["a_row", "a_column", "b_row", "b_column"]
    shown = _near(corners, corners, near).select(*pair).distinct()
    squares = dense.select("row", "column").distinct()
    steps = F.sequence(F.lit(-REACH), F.lit(REACH))
    around = squares.select("row", "column", F.explode(steps).alias("up")).select("*", F.explode(steps).alias("aside")).select(
        F.col("row").alias("a_row"), F.col("column").alias("a_column"),
        (F.col("row") + F.col("up")).alias("b_row"), (F.col("column") + F.col("aside")).alias("b_column"),
    )
    open_pairs = around.where("(a_row, a_column) < (b_row, b_column)").join(shown, names, "left_anti")
    left = dense.select(*[F.col(c).alias(f"a_{c}") for c in ("row", "column", "lat", "lon")])
    right = dense.select(*[F.col(c).alias(f"b_{c}") for c in ("row", "column", "lat", "lon")])
    compared = open_pairs.join(left, names[:2]).join(right, names[2:])
    close = great_circle_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= near
    return shown.unionByName(compared.where(close).select(*names).distinct())


def _join_squares(links: pd.DataFrame) -> pd.DataFrame:
    """The cluster of every square: the least number among all squares linked with it, also through others."""
    ends = np.concatenate([links[["a_row", "a_column"]].to_numpy(), links[["b_row", "b_column"]].to_numpy()])
    squares, number = np.unique(ends, axis=0, return_inverse=True)
    a, b = np.split(number.ravel(), 2)
    cluster = np.arange(len(squares))
    while True:
        lowest = cluster.copy()
        np.minimum.at(lowest, a, cluster[b])
        np.minimum.at(lowest, b, cluster[a])
        lowest = lowest[lowest]
        if (lowest == cluster).all():
            return pd.DataFrame({"row": squares[:, 0], "column": squares[:, 1], "cluster": cluster})
        cluster = lowest


def stop_clusters(
    fixes: DataFrame, near: float = NEAR_METRES, least_trips: int = LEAST_TRIPS, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """``n_stops, n_trips, wait_s, lat, lon`` of every cluster of stops.

    A stop is dense if the stops at most ``near`` metres away, itself included, come from at least
    ``least_trips`` trips and from a thousandth of all trips with stops.  Of equally near
    dense stops, a stop that isn't dense itself joins the one of the smaller cluster number.
    """
    stops = trip_stops(fixes, grid=grid).select("*", *_squares(near, grid)).checkpoint()
    n_trips = stops.select(F.countDistinct("trip_id")).first()[0]
    needed = max(least_trips, math.ceil(n_trips / LEAST_SHARE))
    in_square = stops.groupBy("row", "column").agg(F.countDistinct("trip_id").alias("around"))
    marked = stops.join(in_square.where(F.col("around") >= needed), ["row", "column"], "left")
    crowded, others = marked.where("around is not null").drop("around"), marked.where("around is null").drop("around")
    counted = _near(others, stops, near).groupBy("a").agg(F.countDistinct("b.trip_id").alias("around"))
    judged = counted.select("a.*", (F.col("around") >= needed).alias("dense")).checkpoint()
    dense = crowded.unionByName(judged.where("dense").drop("dense")).checkpoint()
    # One task joins the squares: as many as fit on the grid, each with its neighbours.
    clusters = _square_links(dense, near).groupBy().applyInPandas(_join_squares, "row long, column long, cluster long")
    clustered = dense.join(clusters, ["row", "column"])
    nearest = F.min(F.struct("metres", "b.cluster")).alias("nearest")
    joined = _near(judged.where("not dense").drop("dense"), clustered, near).groupBy("a").agg(nearest)
    members = clustered.select("trip_id", "seconds", "lat", "lon", "cluster").unionByName(
        joined.select("a.trip_id", "a.seconds", "a.lat", "a.lon", "nearest.cluster")
    )
    return members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_stops"), F.countDistinct("trip_id").alias("n_trips"),
        F.sum("seconds").alias("wait_s"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
    ).drop("cluster")
