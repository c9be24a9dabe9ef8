"""Consecutive fix pairs, speeds and dwell times against brute force."""

from __future__ import annotations

import math
import random

import pytest

from gridtrail.operators import motion
from tests.helpers import at, trip_rows


@pytest.mark.parametrize("chunk_seconds", [1, 13, 600])
def test_pairs_equal_sorted_neighbours(spark, chunk_seconds):
    rnd = random.Random(chunk_seconds)
    rows = [
        (trip, rnd.randint(0, 500), round(34.2 + rnd.random() * 0.01, 6), 108.95, k)
        for k, trip in enumerate(rnd.choice(["hot", "hot", "hot", "a", "b"]) for _ in range(300))
    ]
    expected = []
    for trip in {r[0] for r in rows}:
        fixes = sorted((at(t), seq, lat, lon) for tr, t, lat, lon, seq in rows if tr == trip)
        expected += [(trip, p, c) for p, c in zip(fixes, fixes[1:])]
    got = [
        (r["trip_id"], tuple(r["prev"]), tuple(r["cur"]))
        for r in motion.consecutive_pairs(trip_rows(spark, rows), chunk_seconds).collect()
    ]
    assert sorted(got) == sorted(expected)


def test_speed_bands_and_dwell(spark):
    rows = [
        ("a", 0, 34.2005, 108.9105),
        ("a", 10, 34.2005, 108.9105),   # still: 0 m/s
        ("a", 10, 34.2006, 108.9105),   # same time
        ("a", 20, 34.2105, 108.9105),   # ~110 m/s: a jump
        ("b", 0, 34.2505, 108.9505),
    ]
    fixes = trip_rows(spark, rows)
    bands = {r["band"]: r["n_pairs"] for r in motion.speed_profile(fixes).collect()}
    assert bands == {"same_time": 1, "0-1": 1, "1-5": 0, "5-15": 0, "15-35": 0, "35-70": 0, "70+": 1}
    dwell = {(r["y"], r["x"]): (r["dwell_seconds"], r["n_intervals"]) for r in motion.dwell_cells(fixes).collect()}
    assert dwell == {(34200, 108910): (20.0, 3)}
    metres = 2 * 6371000.0 * math.asin(math.sin(math.radians(0.0099) / 2))
    assert 105 < metres / 10 < 115
