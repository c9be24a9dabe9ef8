"""Trip-to-route similarity by dynamic time warping.

Every trip's compressed path is compared, per axis, with every reference
route.  The route table is small by nature (a curated list of routes), so
it is collected once, after checking its size, and broadcast; trips stay
distributed and each task scores its trips against all broadcast routes in
an Arrow-batched ``mapInPandas``.  A route table above ``MAX_BROADCAST_POINTS``
is processed in hash chunks, each of them under the bound, and the results
are unioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.functions.dtw import distances_for_trips, warping_path

# Most route points broadcast to tasks at once (values of both axes).
MAX_BROADCAST_POINTS = 2_000_000

# Paths of more entries are compared with the routes in several parts, each by a task of its own.
LONG_PATH = 10_000
ROUTE_PARTS = 8

# Rows of an alignment that a task hands on at a time.
ALIGNED_ROWS = 100_000

AXES = ("lat", "lon")

DISTANCE_SCHEMA = "trip_id string, route_id long, axis string, distance double"
ROUTES_SCHEMA = "trip_id string, part int, axis string, route_ids array<long>, distances array<double>"
ALIGNMENT_SCHEMA = "trip_id string, route_id long, axis string, step int, i int, j int"


def _route_points(routes: DataFrame) -> DataFrame:
    return routes.select(
        "route_id",
        F.coalesce(F.size("lat"), F.lit(0)).alias("n_lat"),
        F.coalesce(F.size("lon"), F.lit(0)).alias("n_lon"),
    )


def route_chunks(routes: DataFrame, max_points: int = MAX_BROADCAST_POINTS) -> Iterator[list]:
    """Collect the routes in chunks whose point count stays under ``max_points``.

    Chunks are read one at a time, as the caller asks for them.  Yields lists of
    ``(route_id, lat, lon)`` tuples.  The size is measured with a distributed
    aggregate before anything is collected.
    """
    stats = _route_points(routes).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.greatest("n_lat", "n_lon") + 1), F.lit(0)).alias("points"),
    ).first()
    if stats["n"] == 0:
        return
    n_chunks = max(1, math.ceil(2 * stats["points"] / max_points))
    keyed = routes.select(
        "route_id", "lat", "lon", F.pmod(F.xxhash64("route_id"), F.lit(n_chunks)).alias("chunk")
    )
    for c in range(n_chunks):
        rows = keyed.where(F.col("chunk") == c).select("route_id", "lat", "lon").collect()
        if rows:
            yield [(r["route_id"], r["lat"], r["lon"]) for r in rows]


def _padded(values: list) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(v) if v is not None else 0 for v in values], dtype=np.int64)
    width = int(lengths.max()) if len(lengths) else 0
    mat = np.zeros((len(values), width))
    for k, v in enumerate(values):
        if v:
            mat[k, : len(v)] = np.asarray(v, dtype=float)
    return mat, lengths


def _distance_batches(chunk_bc):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = chunk_bc.value
        ids = np.array([r[0] for r in chunk], dtype=np.int64)
        axes = {"lat": _padded([r[1] for r in chunk]), "lon": _padded([r[2] for r in chunk])}
        for batch in batches:
            frames = []
            for (axis, part, parts), rows in batch.groupby(["axis", "part", "parts"], sort=False):
                trip_ids, compared = rows["trip_id"].tolist(), ids[part::parts]
                paths = [np.asarray(p if p is not None else [], dtype=float) for p in rows["path"]]
                flat = distances_for_trips(paths, *(x[part::parts] for x in axes[axis])).reshape(-1)
                frames.append(
                    pd.DataFrame(
                        {
                            "trip_id": np.repeat(np.array(trip_ids, dtype=object), len(compared)),
                            "route_id": pd.array(np.tile(compared, len(trip_ids)), dtype="int64"),
                            "axis": axis,
                            "distance": pd.array(
                                np.where(np.isnan(flat), None, flat).tolist(), dtype="float64"
                            ),
                        }
                    )
                )
            if frames:
                yield pd.concat(frames, ignore_index=True)

    return score


def _path_rows(paths: DataFrame) -> DataFrame:
    """The paths by axis, and long ones once for each part of the routes.

    A row is compared with every ``parts``-th route from the ``part``-th on, so many
    tasks share the work of a long trip.
    """
    parts = F.when(F.size("path") > LONG_PATH, ROUTE_PARTS).otherwise(1)
    rows = _by_axis(paths, "trip_id").withColumn("parts", parts)
    return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))


def _by_axis(paths: DataFrame, *keep: str) -> DataFrame:
    """One row per trip and axis, so the two axes of a long trip run in different tasks."""
    return paths.select(
        *keep,
        F.inline(
            F.array(
                F.struct(F.lit("lat").alias("axis"), F.col("path_lat").alias("path")),
                F.struct(F.lit("lon").alias("axis"), F.col("path_lon").alias("path")),
            )
        ),
    )


def _spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots before a CPU-bound Python stage.

    Adaptive execution packs a small trip table into few partitions, which
    would leave most cores idle while the warping kernels run.  Large tables
    get as many partitions as the session shuffles into, the setting that
    users size by their data.
    """
    spark = df.sparkSession
    slots = spark.sparkContext.defaultParallelism
    return df.repartition(max(2 * slots, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def dtw_distances(
    paths: DataFrame, routes: DataFrame, max_points: int = MAX_BROADCAST_POINTS
) -> DataFrame:
    """``trip_id, route_id, axis, distance`` for every trip, route and axis.

    ``paths`` has ``trip_id, path_lat, path_lon``; ``routes`` has
    ``route_id, lat, lon``.  The distance is null when either sequence is
    empty or null.
    """
    spark = paths.sparkSession
    spread = _spread(_path_rows(paths))
    parts = []
    for chunk in route_chunks(routes, max_points):
        bc = spark.sparkContext.broadcast(chunk)
        parts.append(spread.mapInPandas(_distance_batches(bc), DISTANCE_SCHEMA))
    if not parts:
        return spark.createDataFrame([], DISTANCE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _route_batches(chunk_bc):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = chunk_bc.value
        ids = [r[0] for r in chunk]
        axes = {"lat": _padded([r[1] for r in chunk]), "lon": _padded([r[2] for r in chunk])}
        for batch in batches:
            for (axis, part, parts), rows in batch.groupby(["axis", "part", "parts"], sort=False):
                paths = [np.asarray(p, dtype=float) for p in rows["path"]]
                distances = distances_for_trips(paths, *(x[part::parts] for x in axes[axis]))
                yield pd.DataFrame(
                    {
                        "trip_id": rows["trip_id"],
                        "part": part,
                        "axis": axis,
                        "route_ids": [ids[part::parts]] * len(rows),
                        "distances": list(distances),
                    }
                )

    return score


def nearest_routes(
    paths: DataFrame, routes: DataFrame, max_points: int = MAX_BROADCAST_POINTS
) -> DataFrame:
    """``trip_id, route_id, distance``: the candidate route with the least total.

    Candidates have non-empty latitude and longitude arrays; the total is the
    sum of both axes' distances, ties go to the smaller route id.  Trips with
    an empty path have no match.  Each trip and axis gives one row with its
    distances to all broadcast routes (a long trip one for each part of them), so
    two small rows per trip are shuffled instead of one per route.
    """
    spark = paths.sparkSession
    usable = routes.where((F.size("lat") > 0) & (F.size("lon") > 0))
    spread = _spread(_path_rows(paths).where(F.size("path") > 0))
    parts = []
    for chunk in route_chunks(usable, max_points):
        bc = spark.sparkContext.broadcast(chunk)
        by_axis = (
            spread.mapInPandas(_route_batches(bc), ROUTES_SCHEMA)
            .groupBy("trip_id", "part")
            .agg(
                F.first("route_ids").alias("route_ids"),
                *[
                    F.first(F.when(F.col("axis") == a, F.col("distances")), ignorenulls=True).alias(a)
                    for a in AXES
                ],
            )
        )
        totals = F.zip_with("lat", "lon", lambda a, b: a + b).alias("total")
        zipped = F.arrays_zip(totals, F.col("route_ids").alias("route_id"))
        parts.append(by_axis.where("lat IS NOT NULL AND lon IS NOT NULL").select(
            "trip_id", F.array_min(zipped).alias("best")
        ))
    if not parts:
        return spark.createDataFrame([], "trip_id string, route_id long, distance double")
    best = reduce(DataFrame.unionByName, parts).groupBy("trip_id").agg(F.min("best").alias("best"))
    return best.select(
        "trip_id", F.col("best.route_id").alias("route_id"), F.col("best.total").alias("distance")
    )


def _aligned_rows(parts: list[tuple[list, int, np.ndarray]]) -> pd.DataFrame:
    """Parts of alignments, each with its trip, route and axis and its first step, as one table."""
    rows = np.repeat(np.arange(len(parts)), [len(cells) for _, _, cells in parts])
    found = pd.DataFrame([p[0] for p in parts], columns=["trip_id", "route_id", "axis"]).iloc[rows]
    steps = np.concatenate([np.arange(start, start + len(cells), dtype=np.int32) for _, start, cells in parts])
    i, j = np.concatenate([cells for _, _, cells in parts]).T
    return found.assign(step=steps, i=i, j=j)


def _alignment_batches(chunk_bc):
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = {r[0]: (r[1], r[2]) for r in chunk_bc.value}
        for batch in batches:
            held, n_held = [], 0
            for *found, path in zip(batch["trip_id"], batch["route_id"], batch["axis"], batch["path"]):
                route = chunk[found[1]][AXES.index(found[2])]
                a, b = (np.asarray(p if p is not None else [], dtype=float) for p in (path, route))
                cells = warping_path(a, b)
                for start in range(0, len(cells), ALIGNED_ROWS):
                    held.append((found, start, cells[start : start + ALIGNED_ROWS]))
                    n_held += len(held[-1][2])
                    if n_held >= ALIGNED_ROWS:
                        yield _aligned_rows(held)
                        held, n_held = [], 0
            if held:
                yield _aligned_rows(held)

    return align


def alignments(
    paths: DataFrame,
    matches: DataFrame,
    routes: DataFrame,
    max_points: int = MAX_BROADCAST_POINTS,
) -> DataFrame:
    """``trip_id, route_id, axis, step, i, j``: the warping path to the matched route."""
    spark = paths.sparkSession
    pairs = paths.join(matches.select("trip_id", "route_id"), "trip_id")
    parts = []
    for chunk in route_chunks(routes, max_points):
        bc = spark.sparkContext.broadcast(chunk)
        ids = [r[0] for r in chunk]
        parts.append(
            _spread(
                _by_axis(pairs.where(F.col("route_id").isin(ids)), "trip_id", "route_id")
            ).mapInPandas(_alignment_batches(bc), ALIGNMENT_SCHEMA)
        )
    if not parts:
        return spark.createDataFrame([], ALIGNMENT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def route_usage(matches: DataFrame, routes: DataFrame) -> DataFrame:
    """``route_id, n_trips, mean_distance`` for every route, unmatched routes at 0.

    Counts come from the per-trip matches with a map-side combined
    aggregation; the route table is small, so joining it keeps every route.
    """
    per_route = matches.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("distance").alias("mean_distance")
    )
    return routes.select("route_id").join(per_route, "route_id", "left").select(
        "route_id",
        F.coalesce(F.col("n_trips"), F.lit(0)).cast("long").alias("n_trips"),
        "mean_distance",
    )
