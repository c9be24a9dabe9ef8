"""Split paths into the stretches on which they follow one reference route.

Every entry of a path gets a route.  An entry costs the squared distance to the nearest point
of its route, and each change of route costs a fixed amount more; the assignment of least
total cost counts.  That is the most likely sequence of a hidden Markov model with the
routes as its states, which Viterbi's algorithm finds: a sweep forward keeps the least cost of
ending on each route, and the way back reads off the choices.

A long path is cut into pieces that different tasks sweep.  What a piece does to the costs is
a matrix, the least cost from each route before it to each route at its end.  The matrices
of a trip, joined by taking minima of sums, give the costs with which each piece begins.
Each piece then tells which route before it each choice at its end leads back to, and these
links, followed from the end of the trip, fix where every piece ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_GRID
from gridtrail.operators.path_entries import path_entries

CHANGE_COST = 100
# Entries of a path that one task sweeps.
PIECE_ENTRIES = 10_000
# All route points go to every task, so their number has a limit.
MAX_ROUTE_POINTS = 1_000_000
# Entries of paths swept side by side, shorter ones counted as long as the longest.
SIDE_BY_SIDE = 200_000

# More than any path costs, and small enough to add to.
_UNREACHABLE = np.int64(1) << 60

STRETCHES = "trip_id string, first_entry long, last_entry long, route_id long, continues boolean"


def route_points(routes: DataFrame, limit: int = MAX_ROUTE_POINTS) -> pd.DataFrame:
    """``route_id, y, x`` of every usable route point, in whole thousandths of a degree.

    A point needs both coordinates, from -180 to 180.  The points are counted before they are
    collected; more than ``limit`` is an error.
    """
    both = F.arrays_zip("lat", "lon")
    points = routes.select("route_id", F.explode(both).alias("point")).where(
        "point.lat between -180 and 180 and point.lon between -180 and 180"
    )
    cells = [F.round(F.col(f"point.{axis}") * DEFAULT_GRID.scale).cast("long") for axis in ("lat", "lon")]
    distinct = points.select("route_id", cells[0].alias("y"), cells[1].alias("x")).distinct().limit(limit + 1)
    found = distinct.toPandas().sort_values("route_id", kind="stable", ignore_index=True)
    if len(found) > limit:
        raise ValueError(f"the reference routes have more than {limit} points")
    return found


@dataclass(frozen=True)
class RouteSweep:
    """The routes as states, in order of their ids."""

    ids: np.ndarray
    starts: np.ndarray  # of each route's points
    points: np.ndarray
    change: int = CHANGE_COST

    @classmethod
    def over(cls, points: pd.DataFrame, change: int = CHANGE_COST) -> RouteSweep:
        ids, starts = np.unique(points["route_id"].to_numpy(), return_index=True)
        return cls(ids, starts, points[["y", "x"]].to_numpy(np.int64), change)

    def costs(self, cells: np.ndarray) -> np.ndarray:
        """Squared distance from every cell to the nearest point of every route."""
        distinct, place = np.unique(cells, axis=0, return_inverse=True)
        step = max(1, 4_000_000 // len(self.points))
        nearest = [
            np.minimum.reduceat(((part[:, None] - self.points) ** 2).sum(axis=2), self.starts, axis=1)
            for part in np.split(distinct, range(step, len(distinct), step))
        ]
        return np.concatenate(nearest)[place.ravel()]

    def forward(
        self, costs: np.ndarray, lengths: np.ndarray, before: np.ndarray, trace: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Least cost of ending on each route, and the route before each entry that leads there.

        ``costs`` is entries x paths x routes, the longest path first; ``before`` holds the costs with
        which the paths begin.  Of equally cheap choices the smallest route counts.  Without ``trace``
        only the costs are found.
        """
        routes = np.arange(len(self.ids), dtype=np.int32)
        total = before.copy()
        back = np.empty((len(costs) if trace else 0, *total.shape), dtype=np.int32)
        for at, entry in enumerate(costs):
            going = np.count_nonzero(lengths > at)
            known = total[:going]
            changed = known.min(axis=1)[:, None] + self.change
            if trace:
                cheapest = known.argmin(axis=1)[:, None].astype(np.int32)
                back[at, :going] = np.where(
                    known < changed, routes, np.where(known > changed, cheapest, np.minimum(routes, cheapest))
                )
            total[:going] = np.minimum(known, changed) + entry[:going]
        return total, back

    def transfer(self, cells: np.ndarray) -> np.ndarray:
        """Least cost through a piece, from each route before it to each route at its end."""
        size = len(self.ids)
        before = np.where(np.eye(size, dtype=bool), 0, _UNREACHABLE)
        costs = np.broadcast_to(self.costs(cells)[:, None], (len(cells), size, size))
        return self.forward(costs, np.full(size, len(cells)), before, trace=False)[0]

    def origins(self, cells: np.ndarray, before: np.ndarray) -> np.ndarray:
        """For each route at the end of a piece, the route before the piece on the best way there."""
        _, back = self.forward(self.costs(cells)[:, None], np.array([len(cells)]), before[None])
        route = np.arange(len(self.ids))
        for choices in back[::-1, 0]:
            route = choices[route]
        return route

    def choose(self, paths: list[np.ndarray], before: np.ndarray, ends: list[int | None]) -> list[tuple[np.ndarray, int]]:
        """The route of every entry of some paths, and the one before their first entry."""
        order = sorted(range(len(paths)), key=lambda i: -len(paths[i]))
        lengths = np.array([len(paths[i]) for i in order])
        costs = np.zeros((lengths[0], len(paths), len(self.ids)), dtype=np.int64)
        split = np.split(self.costs(np.concatenate([paths[i] for i in order])), np.cumsum(lengths)[:-1])
        for place, part in enumerate(split):
            costs[: len(part), place] = part
        total, back = self.forward(costs, lengths, before[order])
        chosen = [None] * len(paths)
        for place, i in enumerate(order):
            route = int(total[place].argmin()) if ends[i] is None else ends[i]
            routes = np.empty(lengths[place], dtype=np.int64)
            for at in range(lengths[place] - 1, -1, -1):
                routes[at] = route
                route = int(back[at, place, route])
            chosen[i] = routes, route
        return chosen


def _cells(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.column_stack([y, x]).astype(np.int64) for y, x in zip(rows["ys"], rows["xs"])]


def _stretches(sweep: RouteSweep, rows: pd.DataFrame) -> pd.DataFrame:
    """The stretches of some pieces; the first may continue the last of the piece before."""
    begin = [np.zeros(len(sweep.ids), np.int64) if b is None else np.asarray(b, np.int64) for b in rows["before"]]
    ends = [None if pd.isna(e) else int(e) for e in rows["end"]]
    parts = []
    chosen = sweep.choose(_cells(rows), np.array(begin), ends)
    for trip_id, piece, start, (routes, earlier) in zip(rows["trip_id"], rows["piece"], rows["start"], chosen):
        first = np.flatnonzero(np.diff(routes, prepend=-1))
        parts.append(pd.DataFrame({
            "trip_id": trip_id, "first_entry": start + first, "last_entry": start + np.append(first[1:], len(routes)) - 1,
            "route_id": sweep.ids[routes[first]], "continues": (first == 0) & (piece > 0) & (routes[0] == earlier),
        }))
    return pd.concat(parts)


def follow_routes(
    fixes: DataFrame, routes: DataFrame, change: int = CHANGE_COST, piece_entries: int = PIECE_ENTRIES
) -> DataFrame:
    """``trip_id, first_entry, last_entry, route_id`` for every stretch of every path.

    Of equally cheap assignments, the one with the smaller ``route_id`` at the last entry where
    they differ wins.  Trips without path entries are absent; without any usable route point the
    result is empty.
    """
    spark = fixes.sparkSession
    points = route_points(routes)
    if points.empty:
        return spark.createDataFrame([], "trip_id string, first_entry int, last_entry int, route_id long")
    sweep = RouteSweep.over(points, change)
    piece = F.floor(F.col("position") / piece_entries).cast("int").alias("piece")
    entry = F.sort_array(F.collect_list(F.struct("position", "y", "x")))
    pieces = (
        path_entries(fixes).groupBy("trip_id", piece, F.floor((F.col("length") - 1) / piece_entries).alias("last_piece"))
        .agg(entry.alias("path"))
        .select(
            "trip_id", "piece", "last_piece", (F.col("piece").cast("long") * piece_entries).alias("start"),
            F.col("path.y").alias("ys"), F.col("path.x").alias("xs"),
        ).checkpoint()
    )
    cut = pieces.where("last_piece > 0")

    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            crossed = [sweep.transfer(cells).ravel() for cells in _cells(rows)]
            yield rows[["trip_id", "piece"]].assign(crossed=crossed)

    def begin(rows: pd.DataFrame) -> pd.DataFrame:
        """The costs before every piece of a trip."""
        rows, total, before = rows.sort_values("piece"), np.zeros(len(sweep.ids), np.int64), []
        for crossed in rows["crossed"]:
            before.append(total)
            total = (total[:, None] + np.asarray(crossed).reshape(len(total), -1)).min(axis=0)
        last = [None] * (len(rows) - 1) + [int(total.argmin())]
        return rows[["trip_id", "piece"]].assign(before=before, last=pd.array(last, dtype="Int64"))

    def lead_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            origins = [sweep.origins(c, np.asarray(b, np.int64)) for c, b in zip(_cells(rows), rows["before"])]
            yield rows[["trip_id", "piece", "before", "last"]].assign(origins=origins)

    def end(rows: pd.DataFrame) -> pd.DataFrame:
        """The route on which every piece of a trip ends."""
        rows = rows.sort_values("piece", ascending=False)
        route, ends = int(rows["last"].iloc[0]), []
        for origins in rows["origins"]:
            ends.append(route)
            route = int(origins[route])
        return rows[["trip_id", "piece", "before"]].assign(end=ends)

    key = "trip_id string, piece int"
    begun = cut.mapInPandas(transfers, f"{key}, crossed array<long>").groupBy("trip_id").applyInPandas(
        begin, f"{key}, before array<long>, last long"
    )
    led = cut.join(begun, ["trip_id", "piece"]).mapInPandas(
        lead_back, f"{key}, before array<long>, last long, origins array<long>"
    )
    ended = led.groupBy("trip_id").applyInPandas(end, f"{key}, before array<long>, end long")

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows, at = rows.iloc[np.argsort([-len(ys) for ys in rows["ys"]], kind="stable")], 0
            while at < len(rows):
                count = max(1, SIDE_BY_SIDE // len(rows["ys"].iloc[at]))
                yield _stretches(sweep, rows.iloc[at : at + count])
                at += count

    columns = ["trip_id", "piece", "start", "ys", "xs", "before", "end"]
    whole = pieces.where("last_piece = 0").withColumns(
        {"before": F.lit(None).cast("array<long>"), "end": F.lit(None).cast("long")}
    )
    found = whole.select(*columns).mapInPandas(stretches, STRETCHES)
    joined = cut.join(ended, ["trip_id", "piece"]).select(*columns).mapInPandas(stretches, STRETCHES)
    return found.drop("continues").unionByName(_join_stretches(joined, piece_entries)).select(
        "trip_id", F.col("first_entry").cast("int"), F.col("last_entry").cast("int"), "route_id"
    )


def _join_stretches(stretches: DataFrame, piece_entries: int) -> DataFrame:
    """Stretches that run on into the next piece become one; only one row per piece is put in order."""
    marked = stretches.withColumn("piece", F.floor(F.col("first_entry") / piece_entries)).withColumn(
        "opened", F.when(~F.col("continues"), F.col("first_entry"))
    )
    earlier = Window.partitionBy("trip_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    running = marked.groupBy("trip_id", "piece").agg(F.max("opened").alias("latest")).select(
        "trip_id", "piece", F.last("latest", ignorenulls=True).over(earlier).alias("running")
    )
    begun = F.coalesce("opened", "running").alias("first_entry")
    return marked.join(running, ["trip_id", "piece"]).groupBy("trip_id", begun, "route_id").agg(
        F.max("last_entry").alias("last_entry")
    )
