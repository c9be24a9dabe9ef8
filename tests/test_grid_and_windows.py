"""Grid cells, sectors and feature windows on hand-derived cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_GRID
from gridtrail.functions import windows
from gridtrail.functions.grid import cell_index, in_grid, sector
from gridtrail.operators.sectors import touching_zones


@pytest.mark.parametrize(
    "lat, lon, expected_sector, expected_in_grid",
    [
        (34.2005, 108.9105, 0, True),
        (34.2005, 109.0005, 90, True),
        (34.2015, 108.9105, 90, True),
        (34.2905, 109.0005, 8190, True),
        (34.1995, 108.9105, -90, False),
        (34.2909, 109.0009, 8190, True),
    ],
)
def test_sectors_and_bounds(spark, lat, lon, expected_sector, expected_in_grid):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    y, x = cell_index("lat"), cell_index("lon")
    row = df.select(sector(y, x).alias("s"), in_grid(y, x).alias("g")).first()
    assert (row["s"], row["g"]) == (expected_sector, expected_in_grid)


def test_truncation_is_toward_zero(spark):
    df = spark.createDataFrame([(-0.0005,), (-0.0015,), (0.0019,)], "v double")
    assert [r[0] for r in df.select(cell_index("v")).collect()] == [0, -1, 1]


def test_collision_free_stride_numbers_cells_uniquely(spark):
    grid = DEFAULT_GRID.with_stride(DEFAULT_GRID.collision_free_stride)
    df = spark.createDataFrame([(34200, 109000), (34201, 108910)], "y int, x int")
    assert [r[0] for r in df.select(sector("y", "x", grid)).collect()] == [90, 91]


WINDOW_CASES = [
    (3, 0, 0, [0, 1, 2]),
    (2, 2, 4, [0, 1, 3, 4, 5, 8, 9]),
    (6, 5, 0, []),
]


@pytest.mark.parametrize("front, back, middle, expected", WINDOW_CASES)
def test_fixed_length_features(spark, front, back, middle, expected):
    df = spark.createDataFrame([([float(v) for v in range(10)],)], "a array<double>")
    got = df.select(windows.fixed_length_features("a", front, back, middle)).first()[0]
    assert got == [float(v) for v in expected]


@pytest.mark.parametrize(
    "middle, expected",
    [(1, [4]), (3, [4]), (4, [3, 4, 5]), (6, [2, 3, 4, 4, 5])],
)
def test_middle_window_keeps_the_repeated_centre(spark, middle, expected):
    df = spark.createDataFrame([([float(v) for v in range(10)],)], "a array<double>")
    assert df.select(windows.middle_window("a", middle)).first()[0] == [float(v) for v in expected]


def test_centred_window_and_short_paths(spark):
    df = spark.createDataFrame(
        [([float(v) for v in range(10)],), ([1.0, 2.0],), ([],)], "a array<double>"
    )
    rows = df.select(
        windows.centred_middle_window("a", 6).alias("c"),
        windows.front_window("a", 0, 3).alias("f"),
        windows.back_window("a", 2).alias("b"),
    ).collect()
    assert rows[0]["c"] == [2.0, 3.0, 4.0, 5.0, 6.0]
    assert rows[0]["b"] == [8.0, 9.0]
    assert (rows[1]["c"], rows[1]["f"], rows[1]["b"]) == ([], [1.0, 2.0], [1.0, 2.0])
    assert (rows[2]["c"], rows[2]["f"], rows[2]["b"]) == ([], [], [])


def test_windows_never_fail_on_any_length(spark):
    df = spark.range(0, 15).select(
        F.transform(F.sequence(F.lit(1), F.col("id").cast("int") + 1), lambda v: v.cast("double")).alias("a")
    ).select(F.slice("a", 1, F.size("a") - 1).alias("a"))
    out = df.select(
        windows.middle_window("a", 6),
        windows.centred_middle_window("a", 6),
        windows.fixed_length_features("a", 2, 2, 4),
        windows.back_window("a", 2),
    )
    assert out.count() == 15


def test_touching_cells_share_a_zone_however_long_the_chain():
    # Made-up cells: a spiral around a lone cell, and two that touch at a corner.
    cells = ["#######.", "......#.", "####..#.", "#.....#.", "#..#..#.", "#.....#.", "#######.", ".......#"]
    zones = touching_zones(np.array([[c == "#" for c in row] for row in cells]))
    assert set(zones.ravel()) == {0, 4 * 8 + 3, 64}
    assert (zones == 35).sum() == 1 and zones[7, 7] == 0
