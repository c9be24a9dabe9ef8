"""Stretches on which vehicles were off the route planned for their order.

A fix is measured against the latest plan made for its order up to then.  Both the comparison and
the search for unbroken stretches run per time chunk of a trip, so many tasks share a long trip;
stretches that go on in the next chunk are joined afterwards, from one small row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrail.config import CHUNK_SECONDS, DEFAULT_GRID, Grid
from gridtrail.operators.trips import chunk_id, inside_grid, with_cells
from gridtrail.sources.pings import FIX_ORDER

# A vehicle this many cells away from all points of its plan has left it.
OFF_PLAN_CELLS = 2
# Bits that hold the longitude of a planned point; its latitude lies above them.
_BITS = 20
_MIDDLE = 1 << (_BITS - 1)


def planned_points(plans: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``trip_id, from_ts, until_ts, points``: the periods in which plans hold, and their distinct points.

    Of plans made for an order at the same time, that with the largest ``route_id`` holds.  Points
    without both coordinates, or with one outside -180 to 180, are left out; a plan may have none.
    """
    def packed(point: Column) -> Column:
        y, x = (F.round(point[axis] * grid.scale).cast("long") for axis in ("lat", "lon"))
        return F.shiftleft(y, _BITS) + x + _MIDDLE

    usable = F.filter(
        F.arrays_zip("lat", "lon"), lambda p: p["lat"].between(-180, 180) & p["lon"].between(-180, 180)
    )
    made = (
        plans.where("order_id is not null and plan_ts is not null")
        .select("order_id", "plan_ts", "route_id", F.array_distinct(F.transform(usable, packed)).alias("points"))
        .groupBy(F.col("order_id").alias("trip_id"), F.col("plan_ts").alias("from_ts"))
        .agg(F.max(F.struct("route_id", "points")).alias("plan"))
    )
    later = F.lead("from_ts").over(Window.partitionBy("trip_id").orderBy("from_ts"))
    return made.select("trip_id", "from_ts", later.alias("until_ts"), "plan.points")


def _cells_away(points: Column) -> Column:
    """The larger of the distances in latitude and longitude from cell ``y, x`` to the nearest point."""
    return F.array_min(F.transform(points, lambda p: F.greatest(
        F.abs(F.shiftright(p, _BITS) - F.col("y")),
        F.abs(p.bitwiseAND((1 << _BITS) - 1) - _MIDDLE - F.col("x")),
    )))


def plan_distances(
    fixes: DataFrame, plans: DataFrame, grid: Grid = DEFAULT_GRID, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """In-grid fixes with their ``chunk`` and ``cells_away`` from their plan, null without a plan or points.

    Fixes in the same cell and chunk are compared with a plan once.
    """
    cells = with_cells(inside_grid(fixes, grid), grid).withColumn("chunk", chunk_id(chunk_seconds))
    spans = cells.groupBy("trip_id", "chunk").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    holds = (F.col("from_ts") <= F.col("last_ts")) & (
        F.col("until_ts").isNull() | (F.col("until_ts") > F.col("first_ts"))
    )
    choices = spans.join(planned_points(plans, grid), "trip_id").where(holds).groupBy("trip_id", "chunk").agg(
        F.collect_list(F.struct("from_ts", "points")).alias("plans")
    )
    measured = (
        cells.groupBy("trip_id", "chunk", "y", "x").agg(F.collect_list(F.struct(*FIX_ORDER)).alias("fixes"))
        .join(choices, ["trip_id", "chunk"], "left")
        .select("trip_id", "chunk", "fixes", F.transform("plans", lambda p: F.struct(
            p["from_ts"].alias("from_ts"), _cells_away(p["points"]).cast("int").alias("cells_away")
        )).alias("plans"))
    )
    single = measured.select("trip_id", "chunk", "plans", F.explode("fixes").alias("fix"))
    latest = F.array_max(F.filter("plans", lambda p: p["from_ts"] <= F.col("fix.ts")))
    return single.select("trip_id", "chunk", "fix.*", latest["cells_away"].alias("cells_away"))


def plan_deviations(
    fixes: DataFrame, plans: DataFrame, off_cells: int = OFF_PLAN_CELLS, grid: Grid = DEFAULT_GRID,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """One row per unbroken run of fixes at least ``off_cells`` from the plan, numbered from 1 per trip.

    A fix nearer to its plan ends a run, as does one without a plan or whose plan has no points; a
    new plan alone doesn't.
    """
    in_order = Window.partitionBy("trip_id", "chunk").orderBy(*FIX_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    off = F.coalesce(F.col("cells_away") >= off_cells, F.lit(False))
    runs = (
        plan_distances(fixes, plans, grid, chunk_seconds)
        .select("trip_id", "chunk", *FIX_ORDER, "cells_away", off.alias("off"))
        .withColumn("ends", F.count_if(~F.col("off")).over(in_order))
        .groupBy("trip_id", "chunk", "ends")
        .agg(
            F.min(F.when(F.col("off"), F.col("ts"))).alias("from_ts"),
            F.max(F.when(F.col("off"), F.col("ts"))).alias("to_ts"),
            F.count_if("off").alias("n_fixes"),
            F.max(F.when(F.col("off"), F.col("cells_away"))).alias("max_cells"),
        )
    )
    run = F.struct("ends", "from_ts", "to_ts", "n_fixes", "max_cells")
    chunks = runs.groupBy("trip_id", "chunk").agg(
        F.sort_array(F.collect_list(F.when(F.col("n_fixes") > 0, run))).alias("runs"), F.max("ends").alias("ends")
    )
    trip = Window.partitionBy("trip_id").orderBy("chunk")
    goes_on = F.coalesce(F.get("runs", F.size("runs") - 1)["ends"] == F.col("ends"), F.lit(False))
    continued = F.coalesce(F.get("runs", F.lit(0))["ends"] == 0, F.lit(False)) & F.lag("goes_on", 1, False).over(trip)
    numbered = (
        chunks.withColumn("goes_on", goes_on)
        .withColumn("continued", continued.cast("int"))
        .withColumn("begun", F.size("runs") - F.col("continued"))
        .withColumn("before", F.sum("begun").over(trip) - F.col("begun") - F.col("continued"))
        .select("trip_id", "before", F.posexplode("runs").alias("at", "run"))
    )
    return numbered.groupBy("trip_id", (F.col("before") + F.col("at") + 1).cast("int").alias("deviation")).agg(
        F.min("run.from_ts").alias("from_ts"),
        F.max("run.to_ts").alias("to_ts"),
        F.sum("run.n_fixes").alias("n_fixes"),
        F.max("run.max_cells").alias("max_cells"),
    )
