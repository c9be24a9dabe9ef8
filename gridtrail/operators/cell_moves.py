"""What trips tell about moves between cells: driving times and the next cell to expect."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_GRID, Grid
from gridtrail.functions.grid import cell_index, in_grid
from gridtrail.functions.time import seconds_between
from gridtrail.models.examples import EVAL, TRAIN, long_trips, with_split
from gridtrail.operators.medians import group_medians
from gridtrail.operators.path_entries import path_entries, with_previous
from gridtrail.operators.trips import trip_endpoints

BUSIEST = 10
CONTEXT_CELLS = 3
# Rows and columns of cells whose links are relaxed together.
REGION_CELLS = 16


def cell_links(fixes: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``y, x, to_y, to_x, seconds``: the median time of all moves between two cells inside the grid."""
    last = F.get("previous", F.lit(0))
    moves = with_previous(path_entries(fixes, grid), 1).select(
        last["y"].alias("y"), last["x"].alias("x"), F.col("y").alias("to_y"), F.col("x").alias("to_x"),
        seconds_between(last["ts"], "ts").alias("seconds"),
    )
    inside = moves.where(in_grid("y", "x", grid) & in_grid("to_y", "to_x", grid)).checkpoint()
    return group_medians(inside, ["y", "x", "to_y", "to_x"], "seconds").drop("size").withColumnRenamed("median", "seconds")


def busiest_destinations(fixes: DataFrame, count: int = BUSIEST, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``y, x`` of the cells inside the grid where most trips end; ties go to the smaller cell."""
    ends = trip_endpoints(fixes).select(
        cell_index("last_lat", grid.scale).alias("y"), cell_index("last_lon", grid.scale).alias("x")
    )
    return ends.where(in_grid("y", "x", grid)).groupBy("y", "x").count().orderBy(F.desc("count"), "y", "x").limit(count)


def travel_times(links: DataFrame, destinations: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``y, x, dest_y, dest_x, seconds``: the fastest chain of links from every cell to each destination.

    Each task holds the links of some regions of the grid.  In a round it shortens the times
    of its cells until nothing changes there, and the best times of all tasks start the next round;
    rounds end when no time changes.  One round carries times across a whole region, so there are
    about as many as the longest chain has regions.  What goes around is one number per cell of the grid
    and destination, however many trips there are.
    """
    spark = links.sparkSession
    width = grid.max_x - grid.min_x + 1
    size = (grid.max_y - grid.min_y + 1) * width

    def cell(y: Column | str, x: Column | str) -> Column:
        return (F.col(y) - grid.min_y) * width + F.col(x) - grid.min_x

    ends = [r[0] for r in destinations.select(cell("y", "x")).collect()]
    region = [F.floor(F.col(axis) / REGION_CELLS) for axis in ("y", "x")]
    dealt = links.repartition(*region).select(cell("y", "x").alias("a"), cell("to_y", "to_x").alias("b"), "seconds")
    dealt = dealt.checkpoint()
    times = np.full((size, len(ends)), np.inf)
    times[ends, range(len(ends))] = 0.0
    while True:
        known = spark.sparkContext.broadcast(times)

        def shorten(batches: Iterator[pd.DataFrame], known=known) -> Iterator[pd.DataFrame]:
            rows = pd.concat([*batches, pd.DataFrame({"a": [], "b": [], "seconds": []})])
            a, b, seconds = rows["a"].to_numpy(int), rows["b"].to_numpy(int), rows["seconds"].to_numpy(float)[:, None]
            best, before = known.value.copy(), None
            while before is None or (best < before).any():
                before = best.copy()
                np.minimum.at(best, a, seconds + best[b])
            cells, to = np.nonzero(best < known.value)
            yield pd.DataFrame({"cell": cells, "to": to, "seconds": best[cells, to]})

        shorter = dealt.mapInPandas(shorten, "cell int, to int, seconds double")
        found = shorter.groupBy("cell", "to").agg(F.min("seconds").alias("seconds")).toPandas()
        if found.empty:
            break
        times = times.copy()
        times[found["cell"], found["to"]] = found["seconds"]
    cells, to = np.nonzero(np.isfinite(times))
    ends = np.array(ends, dtype=int)
    table = pd.DataFrame({
        "y": cells // width + grid.min_y, "x": cells % width + grid.min_x,
        "dest_y": ends[to] // width + grid.min_y, "dest_x": ends[to] % width + grid.min_x, "seconds": times[cells, to],
    })
    return spark.createDataFrame(table, "y int, x int, dest_y int, dest_x int, seconds double")


def _contexts(count: int) -> Column:
    """The last 1 to ``count`` cells before an entry, as arrays."""
    cells = F.transform("previous", lambda e: F.struct(e["y"].alias("y"), e["x"].alias("x")))
    held = F.sequence(F.lit(1), F.least(F.size("previous"), F.lit(count)))
    return F.transform(held, lambda k: F.slice(cells, -k, k))


def next_cell_forecasts(fixes: DataFrame, count: int = CONTEXT_CELLS, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``trip_id, context_length, n_entries, n_right`` of forecasts on evaluation trips.

    The train trips tell which cell follows the last cells of a path most often, ties to the smaller
    cell.  Each entry of an evaluation trip but the first is forecast from the longest context, of up
    to ``count`` cells, that the train trips continue; length 0 counts entries without any.
    """
    entries = with_split(with_previous(long_trips(path_entries(fixes, grid)), count)).where(F.size("previous") > 0)
    entries = entries.select("trip_id", "split", "position", "y", "x", _contexts(count).alias("contexts")).where(
        F.col("split").isin(TRAIN, EVAL)
    ).checkpoint()
    seen = entries.where(F.col("split") == TRAIN).select("y", "x", F.explode("contexts").alias("context"))
    followers = seen.groupBy("context", "y", "x").agg(F.count(F.lit(1)).alias("n"))
    most = F.min(F.struct((-F.col("n")).alias("less"), "y", "x"))
    forecasts = followers.groupBy("context").agg(most.alias("best"))
    # Equal contexts are looked up once, however many evaluation entries have them.
    asked = entries.where(F.col("split") == EVAL)
    known = asked.select(F.explode("contexts").alias("context")).distinct().join(forecasts, "context")
    found = (
        asked.select("trip_id", "position", "y", "x", F.explode("contexts").alias("context")).join(known, "context", "left")
        .withColumn("held", F.when(F.col("best").isNotNull(), F.size("context")).otherwise(0))
        .groupBy("trip_id", "position", "y", "x").agg(F.max(F.struct("held", "best.y", "best.x")).alias("best"))
    )
    right = (F.col("best.y") == F.col("y")) & (F.col("best.x") == F.col("x"))
    return found.groupBy("trip_id", F.col("best.held").alias("context_length")).agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_if(right).alias("n_right")
    )
