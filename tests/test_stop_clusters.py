"""Stops and their clusters, compared with plain loops over small made-up trips."""

from __future__ import annotations

import math
import random

import pytest

from gridtrail.operators.stop_clusters import stop_clusters, trip_stops
from tests.helpers import trip_rows


def waiting(seed, n_trips=40):
    """Made-up trips that wait along a street, at a far rank or somewhere alone, with moves between."""
    rng, rows = random.Random(seed), []
    for trip in range(n_trips):
        t = rng.uniform(0, 5000)
        for _ in range(3):
            place = rng.random()
            if place < 0.6:
                lat, lon = 34.2305 + rng.uniform(0, 0.006), 108.9305 + rng.gauss(0, 2e-4)
            elif place < 0.8:
                lat, lon = 34.2605 + rng.gauss(0, 3e-4), 108.9705 + rng.gauss(0, 3e-4)
            else:
                lat, lon = rng.uniform(34.2, 34.29), rng.uniform(108.91, 109.0)
            for _ in range(rng.randrange(2, 6)):
                rows.append((f"t{trip}", t, lat, lon))
                t += rng.uniform(5, 60)
            if rng.random() < 0.3:
                rows.append((f"t{trip}", t, 34.1, 108.95))  # outside the grid, which ends no stop
            t += rng.uniform(0, 900)
    return rows


def stops_of(rows):
    """``(trip, seconds, lat, lon)`` of every longest run of at least a minute in one cell."""
    found, trips = [], {}
    for trip, t, lat, lon in sorted(rows):
        if 34200 <= int(lat * 1000) <= 34290 and 108910 <= int(lon * 1000) <= 109000:
            trips.setdefault(trip, []).append((t, lat, lon))
    for trip, fixes in trips.items():
        run = []
        for fix in [*fixes, None]:
            cell = fix and (int(fix[1] * 1000), int(fix[2] * 1000))
            if run and cell != (int(run[0][1] * 1000), int(run[0][2] * 1000)):
                if run[-1][0] - run[0][0] >= 60:
                    mean = [sum(f[axis] for f in run) / len(run) for axis in (1, 2)]
                    found.append((trip, run[-1][0] - run[0][0], *mean))
                run = []
            run.append(fix)
    return found


def metres(a, b):
    p, q = math.radians(a[2]), math.radians(b[2])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def clusters_of(stops, least_trips):
    near = [[j for j, b in enumerate(stops) if metres(a, b) <= 100] for a in stops]
    dense = {i for i, others in enumerate(near) if len({stops[j][0] for j in others}) >= least_trips}
    cluster = {}
    for start in dense:
        waiting_for = [start] if start not in cluster else []
        while waiting_for:
            i = waiting_for.pop()
            if i not in cluster:
                cluster[i] = start
                waiting_for += [j for j in near[i] if j in dense]
    for i, others in enumerate(near):
        around = [(metres(stops[i], stops[j]), cluster[j]) for j in others if j in dense]
        if i not in dense and around:
            cluster[i] = min(around)[1]
    found = []
    for name in set(cluster.values()):
        held = [stops[i] for i, c in cluster.items() if c == name]
        found.append((
            len(held), len({s[0] for s in held}), sum(s[1] for s in held),
            *[sum(s[axis] for s in held) / len(held) for axis in (2, 3)],
        ))
    return sorted(found)


def same(found, expected):
    assert len(found) == len(expected)
    for a, b in zip(sorted(found), sorted(expected)):
        assert a == pytest.approx(b, rel=1e-9)


@pytest.mark.parametrize("chunk_seconds", [30, 600, 100_000])
def test_stops_are_found_across_time_chunks(spark, chunk_seconds):
    rows = waiting(seed=1)
    rows = [(trip, round(t, 3), *place) for trip, t, *place in rows]
    found = trip_stops(trip_rows(spark, rows), chunk_seconds=chunk_seconds).collect()
    expected = sorted(stops_of(rows))
    assert len(expected) > 30
    assert [r["trip_id"] for r in sorted(found, key=tuple)] == [s[0] for s in sorted(expected)]
    same([(r["seconds"], r["lat"], r["lon"]) for r in found], [s[1:] for s in expected])


@pytest.mark.parametrize("seed, least_trips", [(1, 4), (2, 3), (3, 8)])
def test_clusters_equal_a_search_by_density(spark, seed, least_trips):
    rows = [(trip, round(t, 3), *place) for trip, t, *place in waiting(seed, n_trips=60)]
    expected = clusters_of(stops_of(rows), least_trips)
    assert expected
    same([tuple(r) for r in stop_clusters(trip_rows(spark, rows), least_trips=least_trips).collect()], expected)


def test_without_dense_stops_there_are_no_clusters(spark):
    alone = [("a", 0, 34.25, 108.95), ("a", 70, 34.25, 108.95)]
    assert stop_clusters(trip_rows(spark, alone)).count() == 0
    assert stop_clusters(trip_rows(spark, alone[:1])).count() == 0
