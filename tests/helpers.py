"""Small builders for hand-made test inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gridtrail.sources.pings import PINGS_SCHEMA

BASE = dt.datetime(2026, 9, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def pings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw fix rows ``(order_id, t_seconds, lat, lon[, seq[, recv_seconds]])``.

    ``t_seconds`` is an offset from a fixed start (None for a missing time);
    ``seq`` defaults to the row's position and ``recv`` to the fix time.
    """
    out = []
    for k, r in enumerate(rows):
        order_id, t, lat, lon = r[:4]
        seq = r[4] if len(r) > 4 else k
        recv = r[5] if len(r) > 5 else (t if t is not None else 0)
        out.append((order_id, None if t is None else at(t), lat, lon, seq, at(recv)))
    return spark.createDataFrame(out, PINGS_SCHEMA)


def trip_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Clean fixes ``trip_id, ts, seq, lat, lon`` from ``(trip, t, lat, lon[, seq])``."""
    from gridtrail.sources.pings import clean_fixes

    return clean_fixes(pings(spark, rows))


def cost_matrix(a, b) -> np.ndarray:
    """Least cost of warping ``a`` to ``b`` up to every cell, filled cell by cell."""
    full = np.full((len(b) + 1, len(a) + 1), np.inf)
    full[0, 0] = 0
    for i, value in enumerate(b):
        for j, other in enumerate(a):
            full[i + 1, j + 1] = (value - other) ** 2 + min(full[i, j], full[i, j + 1], full[i + 1, j])
    return full[1:, 1:]


# The four hand-made trips: rows deliberately out of time order.
FOUR_TRIPS = [
    ("A", 3, 34.2015, 108.9105),
    ("A", 1, 34.2001, 108.9101),
    ("A", 6, 34.2005, 108.9105),
    ("A", 2, 34.2004, 108.9105),
    ("A", 5, 34.2019, 108.9119),
    ("A", 4, 34.2015, 108.9115),
    ("B", 1, 34.2505, 108.9505),
    ("C", 1, 34.2501, 108.9501),
    ("C", 2, 34.2509, 108.9509),
    ("D", 2, 34.2505, 108.9505),
    ("D", 1, 34.1995, 108.9505),
]
