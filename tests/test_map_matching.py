"""Map matching equals a plain search over all assignments of routes, however paths are cut."""

from __future__ import annotations

import itertools
import random

import pytest

from gridtrail.operators import map_matching
from gridtrail.operators.path_entries import path_entries, with_previous
from gridtrail.plans import similarity
from gridtrail.sources.routes import ROUTES_SCHEMA
from tests.helpers import trip_rows

# Made-up routes in cells: two that cross, one equal to the first, and ones without usable points.
ROUTES = {
    3: [(k, k) for k in range(12)], 7: [(k, 11 - k) for k in range(12)], 9: [(k, k) for k in range(12)],
    5: [(4, k) for k in range(12)], 1: [], 2: [(None, 3)], 4: [(400_000, 3)],
}


def routes_of(spark):
    rows = []
    for route_id, cells in ROUTES.items():
        lat = [None if y is None else 34.2 + y / 1000 for y, _ in cells]
        rows.append((route_id, None, lat, [108.91 + x / 1000 for _, x in cells] + [108.95], None))
    return spark.createDataFrame([*rows, (6, None, None, None, None)], ROUTES_SCHEMA)


def made_up_trips(lengths, seed=2):
    rng, rows = random.Random(seed), []
    for trip, length in lengths.items():
        y = x = 5
        for t in range(length + 1):
            rows.append((trip, t, 34.20005 + y / 1000, 108.91005 + x / 1000))
            step = rng.choice([(0, 1), (1, 0), (0, -1), (-1, 0), (1, 1), (2, -2)])
            y, x = y + step[0], x + step[1]
            if rng.random() < 0.1:
                y, x = rng.randrange(12), (x + 1) % 12 if rng.random() < 0.5 else rng.randrange(20, 30)
    return rows


def paths_of(rows):
    paths = {}
    cells = {}
    for trip, _, lat, lon in rows:
        cell = int(lat * 1000), int(lon * 1000)
        if trip in cells and cells[trip] != cell:
            paths.setdefault(trip, []).append(cell)
        cells[trip] = cell
    return paths


def stretches_of(routes):
    found, at = [], 0
    for route, run in itertools.groupby(routes):
        n = len(list(run))
        found.append((at, at + n - 1, route))
        at += n
    return found


def route_costs(path, change):
    usable = {r: [(34200 + y, 108910 + x) for y, x in c] for r, c in ROUTES.items() if r in (3, 5, 7, 9)}
    return [{r: min((y - a) ** 2 + (x - b) ** 2 for a, b in c) for r, c in usable.items()} for y, x in path]


def best_of_all(path, change):
    """Every assignment is tried; ties go to the smaller route at the last entry that differs."""
    costs = route_costs(path, change)
    return min(
        itertools.product(*[sorted(c) for c in costs]),
        key=lambda r: (sum(c[k] for c, k in zip(costs, r)) + change * sum(a != b for a, b in zip(r, r[1:])), r[::-1]),
    )


def plain_viterbi(path, change):
    """One sweep that keeps, for each last route, the cost and the whole assignment."""
    best = None
    for costs in route_costs(path, change):
        best = {
            r: min(
                (total + c + change * (r != last), (r, *backwards)) for last, (total, backwards) in best.items()
            ) if best else (c, (r,))
            for r, c in costs.items()
        }
    return min(best.values())[1][::-1]


@pytest.mark.parametrize("change", [1, 3, 100])
def test_short_paths_equal_a_search_over_all_assignments(spark, change):
    rows = made_up_trips({f"t{k}": k % 7 for k in range(20)}, seed=change)
    found = map_matching.follow_routes(trip_rows(spark, rows), routes_of(spark), change).collect()
    expected = {
        (trip, *stretch) for trip, path in paths_of(rows).items() for stretch in stretches_of(best_of_all(path, change))
    }
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("piece_entries", [1, 7, 64])
def test_cutting_long_paths_changes_nothing(spark, piece_entries):
    rows = made_up_trips({"long": 200, "short": 5, "middle": 64}, seed=8)
    found = map_matching.follow_routes(trip_rows(spark, rows), routes_of(spark), 6, piece_entries).collect()
    expected = {
        (trip, *stretch) for trip, path in paths_of(rows).items() for stretch in stretches_of(plain_viterbi(path, 6))
    }
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert len(expected) > 20


def test_job_covers_every_entry_once(spark, small_tables):
    stretches = similarity.route_map_matching(spark, small_tables).toPandas()
    held = (stretches["last_entry"] - stretches["first_entry"] + 1).groupby(stretches["trip_id"]).sum()
    lengths = path_entries(similarity.load_fixes(spark, small_tables)).groupBy("trip_id").count().toPandas()
    assert held.to_dict() == dict(zip(lengths["trip_id"], lengths["count"]))


@pytest.mark.parametrize("block", [3, 4, 1000])
def test_entries_before_each_entry(spark, block):
    rows = made_up_trips({"a": 40, "b": 2})
    found = with_previous(path_entries(trip_rows(spark, rows), chunk_seconds=10), 3, block).collect()
    paths = paths_of(rows)
    assert len(found) == sum(map(len, paths.values()))
    for r in found:
        path = paths[r["trip_id"]]
        assert (r["y"], r["x"]) == path[r["position"]]
        assert [(p["y"], p["x"]) for p in r["previous"]] == path[max(0, r["position"] - 3) : r["position"]]
