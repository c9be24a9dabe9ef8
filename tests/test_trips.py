"""Trip assembly, compression and lengths on hand-made trips and random ones."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from gridtrail.functions import windows
from gridtrail.operators import profile, sectors, trips
from gridtrail.plans.trips import load_fixes
from tests.helpers import FOUR_TRIPS, pings, trip_rows


def _by_trip(df, *cols):
    return {r["trip_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_four_trips_compress_to_the_expected_paths(spark):
    got = _by_trip(
        trips.compressed_trips(trip_rows(spark, FOUR_TRIPS)),
        "path_lat", "path_lon", "length", "label_lat", "label_lon",
    )
    assert got["A"] == ([34.201, 34.201, 34.2], [108.91, 108.911, 108.91], 3, 34.2005, 108.9105)
    assert got["B"] == ([], [], 0, 34.2505, 108.9505)
    assert got["C"] == ([], [], 0, 34.2509, 108.9509)
    assert got["D"] == ([34.25], [108.95], 1, 34.2505, 108.9505)


def test_four_trips_length_distribution_keeps_zero_counts(spark):
    dist = profile.length_distribution(trips.trip_lengths(trip_rows(spark, FOUR_TRIPS)))
    assert sorted((r["length"], r["n_trips"]) for r in dist.collect()) == [(0, 2), (1, 1), (2, 0), (3, 1)]


def test_four_trips_sector_sequences(spark):
    got = _by_trip(sectors.sector_sequences(trip_rows(spark, FOUR_TRIPS)), "sectors")
    assert got["A"] == ([0, 0, 90, 91, 91, 0],)
    assert got["B"] == ([4540],)
    assert got["C"] == ([4540, 4540],)
    assert got["D"] == ([4540],)


def test_no_trips_give_a_single_zero_row(spark):
    empty = trip_rows(spark, [("A", None, 34.2, 108.9)])
    dist = profile.length_distribution(trips.trip_lengths(empty))
    assert [(r["length"], r["n_trips"]) for r in dist.collect()] == [(0, 0)]
    assert profile.max_length(trips.trip_lengths(empty)).first()["max_length"] == 0


def test_unclean_rows_are_ignored_and_ids_compare_exactly(spark):
    rows = [
        ("X", 1, 34.2001, 108.9101),
        ("X", 2, float("nan"), 108.9201),
        ("X", 3, None, 108.9301),
        (None, 4, 34.2401, 108.9401),
        ("X", None, 34.2501, 108.9501),
        ("X ", 5, 34.2601, 108.9601),  # trailing blank: a different trip
        ("X", 6, 34.2011, 108.9111),
        ("X", 6, 34.2011, 108.9111),  # repeated row
    ]
    arrays = _by_trip(trips.trip_arrays(trip_rows(spark, rows)), "lat", "lon")
    assert arrays["X"] == ([34.2001, 34.2011, 34.2011], [108.9101, 108.9111, 108.9111])
    assert arrays["X "] == ([34.2601], [108.9601])
    lengths = _by_trip(trips.trip_lengths(trip_rows(spark, rows)), "length")
    assert lengths == {"X": (1,), "X ": (0,)}


def test_tied_times_are_ordered_by_sequence_then_position(spark):
    rows = [
        ("T", 1, 34.2101, 108.9101, 2),
        ("T", 1, 34.2001, 108.9101, 1),
        ("T", 1, 34.2001, 108.9001, 1),
    ]
    arrays = _by_trip(trips.trip_arrays(trip_rows(spark, rows)), "lat", "lon")
    assert arrays["T"] == ([34.2001, 34.2001, 34.2101], [108.9001, 108.9101, 108.9101])
    ranks = trips.rank_in_trip(trip_rows(spark, rows)).orderBy("rank").collect()
    assert [(r["lat"], r["lon"], r["rank"]) for r in ranks] == [
        (34.2001, 108.9001, 1), (34.2001, 108.9101, 2), (34.2101, 108.9101, 3)
    ]


def _brute_force(rows):
    """Compressed paths by sorting each trip and comparing neighbours."""
    by_trip = {}
    for trip, t, lat, lon, seq in rows:
        by_trip.setdefault(trip, []).append((t, seq, lat, lon))
    out = {}
    for trip, fixes in by_trip.items():
        fixes.sort()
        cells = [(math.trunc(lat * 1000), math.trunc(lon * 1000)) for _, _, lat, lon in fixes]
        path = [c for prev, c in zip(cells, cells[1:]) if c != prev]
        out[trip] = ([c[0] / 1000 for c in path], [c[1] / 1000 for c in path])
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chunking_matches_brute_force_across_chunk_boundaries(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for trip in ("hot", "a", "b"):
        n = 400 if trip == "hot" else rnd.randint(1, 30)
        for k in range(n):
            t = rnd.randint(0, 3000)
            rows.append(
                (trip, t, 34.2 + rnd.randint(0, 3) * 0.001 + 0.0005, 108.95 + rnd.randint(0, 2) * 0.001 + 0.0005, k)
            )
    expected = _brute_force(rows)
    fixes = trip_rows(spark, rows)
    for chunk_seconds in (1, 7, 600, 100000):
        got = _by_trip(trips.compressed_trips(fixes, chunk_seconds=chunk_seconds), "path_lat", "path_lon")
        got = {k: (list(v[0]), list(v[1])) for k, v in got.items()}
        assert got == {k: (list(v[0]), list(v[1])) for k, v in expected.items()}, chunk_seconds


def test_input_order_and_partitioning_do_not_change_results(spark):
    rows = FOUR_TRIPS + [("E", k, 34.2 + (k % 5) * 0.001, 108.95, k) for k in range(50)]
    base = trip_rows(spark, rows)
    shuffled = trip_rows(spark, list(reversed(rows))).repartition(7)
    for fn in (trips.trip_arrays, trips.compressed_trips, trips.trip_endpoints):
        a = sorted(map(tuple, fn(base).collect()))
        b = sorted(map(tuple, fn(shuffled).collect()))
        assert a == b


def test_rank_is_dense_over_chunks(spark):
    rows = [("R", k * 37 % 5000, 34.2, 108.95, k) for k in range(300)]
    ranked = trips.rank_in_trip(trip_rows(spark, rows), chunk_seconds=60)
    ranks = [r["rank"] for r in ranked.orderBy("ts", "seq").collect()]
    assert ranks == list(range(1, 301))


def test_trip_lengths_sum_in_distribution(spark):
    rows = [(f"t{k % 9}", k, 34.2 + (k % 4) * 0.001, 108.95, k) for k in range(200)]
    lengths = trips.trip_lengths(trip_rows(spark, rows))
    dist = profile.length_distribution(lengths)
    assert dist.agg(F.sum("n_trips")).first()[0] == 9


@pytest.mark.parametrize("chunk_seconds", [1, 9, 600])
def test_in_grid_compression_matches_brute_force(spark, chunk_seconds):
    rnd = random.Random(chunk_seconds)
    rows = []
    for k in range(400):
        trip = rnd.choice(["hot", "hot", "a", "b", "out"])
        # Latitudes straddle the grid's lower edge, so some fixes fall outside.
        lat = 34.1985 + rnd.randint(0, 4) * 0.001 if trip != "out" else 30.0
        rows.append((trip, rnd.randint(0, 400), lat, 108.9505 + rnd.randint(0, 1) * 0.001, k))
    expected = {}
    for trip in {r[0] for r in rows}:
        fixes = sorted((t, seq, lat, lon) for tr, t, lat, lon, seq in rows if tr == trip)
        cells = [(math.trunc(lat * 1000), math.trunc(lon * 1000)) for _, _, lat, lon in fixes]
        inside = [c for c in cells if 34200 <= c[0] <= 34290 and 108910 <= c[1] <= 109000]
        expected[trip] = [
            (c[0] - 34200) * 90 + (c[1] - 108910) for p, c in zip(inside, inside[1:]) if c != p
        ]
    got = sectors.compressed_sector_sequences(trip_rows(spark, rows), chunk_seconds=chunk_seconds)
    assert {r["trip_id"]: list(r["sectors"]) for r in got.collect()} == expected


def test_windowed_trips_hold_what_full_paths_hold(spark, odd_tables):
    fixes = load_fixes(spark, odd_tables)
    times = fixes.groupBy("trip_id").agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    whole = trips.compressed_trips(fixes).join(times, "trip_id")
    for positions, window in (
        (windows.back_positions, windows.back_window),
        (windows.middle_positions, windows.middle_window),
        (lambda n: windows.feature_positions(n, 3, 2, 6), lambda a: windows.fixed_length_features(a, 3, 2, 6)),
    ):
        expected = whole.select(
            "trip_id", window("path_lat"), window("path_lon"), "label_lat", "label_lon", "length",
            "start_ts", "end_ts",
        )
        for chunk_seconds in (60, 86400):
            found = trips.windowed_trips(fixes, positions, chunk_seconds=chunk_seconds)
            assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_length_distribution_fills_wide_gaps(spark):
    lengths = spark.createDataFrame([(3,), (25_001,), (3,)], "length int")
    rows = [tuple(r) for r in profile.length_distribution(lengths).orderBy("length").collect()]
    assert [r[0] for r in rows] == list(range(25_002))
    assert {k: n for k, n in rows if n} == {3: 2, 25_001: 1}
    assert [tuple(r) for r in profile.length_distribution(lengths.where("false")).collect()] == [(0, 0)]
