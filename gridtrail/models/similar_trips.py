"""Forecast where a trip ends from the past trips that began most like it.

Trips are compared by the warping distance of their first path entries, summed
over both axes.  Asking trips and past trips are dealt into blocks of bounded
size, and each task compares one block with another.  Two lower bounds spare most
pairs the warping: first and last entries alone rule out nearly all past trips, the
ranges of both paths most of the others.  The neighbours found are exactly the
nearest ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrail.functions.dtw import paired_distances

NEIGHBOURS = 5
PAST_TRIPS = 32_768
ASKING_TRIPS = 4096
# Asking trips that are served at a time, and past trips that are warped at a time for each of them.
TOGETHER = 64
STEP = 16
# Past trips, nearest by their ends, that tell how far away neighbours can be.
LIKELY = 256


def end_distances(path: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A lower bound of the warping distance of ``path`` to each of ``others`` that is quick to compute.

    Paths have the shape (axes, entries) and ``others`` (axes, entries, paths).  First
    entries are matched with each other, and so are the last ones.
    """
    ends = {0, path.shape[1] - 1}
    return sum((theirs[end] - ours[end]) ** 2 for ours, theirs in zip(path, others) for end in ends)


def least_distances(path: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A closer lower bound than :func:`end_distances`.

    Every entry between the ends is matched with some entry of the other path, so it
    costs at least its distance to that path's range.  This holds for either path.
    """
    def apart(entries: np.ndarray, path: np.ndarray) -> np.ndarray:
        low, high = path.min(axis=1, keepdims=True), path.max(axis=1, keepdims=True)
        return ((entries - np.clip(entries, low, high)) ** 2).sum(axis=1)

    path = path[:, :, None]
    inner = np.maximum(apart(path[:, 1:-1], others), apart(others[:, 1:-1], path))
    return end_distances(path, others) + inner.sum(axis=0)


def _nearest_among(paths: np.ndarray, others: np.ndarray, rows: list, limits: np.ndarray, k: int) -> list:
    """For each path the ``k`` nearest of its ``rows`` of ``others``, none of them beyond its limit."""
    queues = []
    for path, near in zip(paths, rows):
        bounds = least_distances(path, others[:, :, near])
        order = np.argsort(bounds, kind="stable")
        queues.append((near[order], bounds[order]))
    limits, found = limits.copy(), [(np.empty(0, dtype=np.int64), np.empty(0))] * len(paths)
    for start in range(0, max(map(len, rows)), STEP):
        part = slice(start, start + STEP)
        turns = [near[part][bounds[part] <= limit] for (near, bounds), limit in zip(queues, limits)]
        sizes = [len(turn) for turn in turns]
        if not any(sizes):
            break
        asking, past = np.repeat(np.arange(len(paths)), sizes), np.concatenate(turns)
        warped = sum(paired_distances(paths[asking, axis].T, others[axis][:, past]) for axis in range(len(others)))
        for n, distances in enumerate(np.split(warped, np.cumsum(sizes)[:-1])):
            near, distances = np.append(found[n][0], turns[n]), np.append(found[n][1], distances)
            best = np.lexsort((near, distances))[:k]
            found[n] = near[best], distances[best]
            if len(best) == k:
                limits[n] = distances[best[-1]]
    return found


def nearest_paths(paths: np.ndarray, others: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each path the rows and distances of the ``k`` nearest of ``others``, ties to the earlier row."""
    ends = [end_distances(path, others) for path in paths]
    likely = min(max(k, LIKELY), others.shape[2])
    rows = [np.argpartition(bounds, likely - 1)[:likely] for bounds in ends]
    found = _nearest_among(paths, others, rows, np.full(len(paths), np.inf), k)
    if likely == others.shape[2]:
        return found
    limits = np.array([distances[-1] for _, distances in found])
    rows = [np.flatnonzero(bounds <= limit) for bounds, limit in zip(ends, limits)]
    return _nearest_among(paths, others, rows, limits, k)


def _paths(trips: pd.DataFrame) -> np.ndarray:
    return np.stack([np.stack(trips[c].to_numpy()) for c in ("cells_lat", "cells_lon")], axis=1).astype(float)


def similar_trips(asking: DataFrame, past: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``trip_id, rank, past_id, distance, label_lat, label_lon``: the ``k`` nearest past trips.

    Both tables have ``trip_id, cells_lat, cells_lon``, with as many entries in
    every path, and are read more than once; ``past`` also has the labels.  Ties
    go to the smaller id.
    """
    n_asking, slots = asking.count(), asking.sparkSession.sparkContext.defaultParallelism
    shards = max(1, math.ceil(past.count() / PAST_TRIPS))
    blocks = max(1, math.ceil(n_asking / ASKING_TRIPS), min(n_asking, math.ceil(4 * slots / shards)))

    def dealt(name: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("trip_id"), F.lit(parts)).cast("int").alias(name)

    def every(name: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)

    def compare(asking: pd.DataFrame, past: pd.DataFrame) -> pd.DataFrame:
        found = [past.iloc[:0].assign(past_id="", distance=0)]
        if len(asking) and len(past):
            past = past.sort_values("trip_id", ignore_index=True)
            others, paths = np.ascontiguousarray(_paths(past).transpose(1, 2, 0)), _paths(asking)
            for start in range(0, len(paths), TOGETHER):
                nearest = nearest_paths(paths[start : start + TOGETHER], others, k)
                for trip_id, (rows, distances) in zip(asking["trip_id"][start : start + TOGETHER], nearest):
                    near = past.iloc[rows]
                    found.append(near.assign(past_id=near["trip_id"], trip_id=trip_id, distance=distances))
        return pd.concat(found)[["trip_id", "past_id", "distance", "label_lat", "label_lon"]]

    asked = asking.select("trip_id", "cells_lat", "cells_lon", dealt("block", blocks), every("shard", shards))
    held = past.select(
        "trip_id", "cells_lat", "cells_lon", "label_lat", "label_lon",
        dealt("shard", shards), every("block", blocks),
    )
    # Set apart by number, small blocks are not merged into one task.
    asked, held = (t.repartition(4 * shards * blocks, "shard", "block") for t in (asked, held))
    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInPandas(
        compare, "trip_id string, past_id string, distance long, label_lat double, label_lon double"
    )
    nearest = Window.partitionBy("trip_id").orderBy("distance", "past_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def forecast_from_similar(asking: DataFrame, past: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``asking`` trips with the mean destination of their ``k`` most similar past trips.

    Returns ``trip_id, label_lat, label_lon, pred_lat, pred_lon, nearest_trip_id,
    distance``; the last four are null without past trips.
    """
    first = F.col("rank") == 1
    forecast = similar_trips(asking, past, k).groupBy("trip_id").agg(
        F.avg("label_lat").alias("pred_lat"),
        F.avg("label_lon").alias("pred_lon"),
        F.max(F.when(first, F.col("past_id"))).alias("nearest_trip_id"),
        F.max(F.when(first, F.col("distance"))).alias("distance"),
    )
    return asking.select("trip_id", "label_lat", "label_lon").join(forecast, "trip_id", "left")
