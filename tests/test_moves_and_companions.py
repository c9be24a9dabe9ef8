"""Companions, driving times and activity on small made-up trips, compared with plain computations."""

from __future__ import annotations

import heapq
import random
import statistics

from gridtrail.operators import activity, cell_moves, companions
from gridtrail.operators.path_entries import path_entries
from gridtrail.testing import duckdb_rows, first_difference, spark_rows
from tests.helpers import at, pings, trip_rows
from gridtrail.plans.reference_sql import reference_sql


def wandering(n_trips, n_fixes, span, seed):
    """Made-up vehicles that jitter around a few places."""
    rng = random.Random(seed)
    return [
        (f"t{k}", rng.uniform(0, span), 34.25 + 0.001 * (k % 3) + rng.gauss(0, 6e-4), 108.95 + rng.gauss(0, 9e-4))
        for k in range(n_trips) for _ in range(n_fixes)
    ]


def test_companions_equal_a_comparison_of_all_fixes(spark, scratch_dir):
    rows = wandering(12, 40, 900, seed=3) + [("t0 ", 10, 34.25, 108.95), ("out", 10, 34.1, 108.95), ("out", 70, 34.1, 108.95)]
    pings(spark, rows + rows[:30]).toPandas().to_parquet(f"{scratch_dir}/pings.parquet")
    found = companions.companion_trips(trip_rows(spark, rows + rows[:30]))
    expected = duckdb_rows(reference_sql("companion_trips"), scratch_dir, found.columns)
    assert len(expected) > 20
    assert first_difference(spark_rows(found), expected) is None


def test_travel_times_equal_a_search_from_every_destination(spark):
    fixes = trip_rows(spark, wandering(30, 60, 600, seed=5) + [("far", 1, 34.2, 108.91), ("far", 9, 34.2, 108.92), ("far", 12, 34.2899, 108.91)])
    moves = {}
    paths = {}
    for r in sorted(path_entries(fixes).collect(), key=lambda r: (r["trip_id"], r["position"])):
        paths.setdefault(r["trip_id"], []).append(r)
    for path in paths.values():
        for a, b in zip(path, path[1:]):
            inside = all(34200 <= e["y"] <= 34290 and 108910 <= e["x"] <= 109000 for e in (a, b))
            if inside:
                moves.setdefault(((b["y"], b["x"]), (a["y"], a["x"])), []).append((b["ts"] - a["ts"]).total_seconds())
    into = {}
    for (to, start), seconds in moves.items():
        into.setdefault(to, []).append((start, statistics.median(seconds)))
    ends = [(r["y"], r["x"]) for r in cell_moves.busiest_destinations(fixes, 4).collect()]
    expected = {}
    for end in ends:
        waiting, done = [(0.0, end)], {}
        while waiting:
            so_far, cell = heapq.heappop(waiting)
            if cell not in done:
                done[cell] = so_far
                for start, seconds in into.get(cell, []):
                    heapq.heappush(waiting, (so_far + seconds, start))
        expected |= {(*cell, *end): seconds for cell, seconds in done.items()}
    table = cell_moves.travel_times(cell_moves.cell_links(fixes), cell_moves.busiest_destinations(fixes, 4)).collect()
    found = {tuple(r)[:4]: r["seconds"] for r in table}
    assert len(table) == len(found) and found.keys() == expected.keys() and len(found) > 50
    assert max(abs(found[k] - expected[k]) for k in found) < 1e-6


def test_tables_without_trips(spark):
    none = trip_rows(spark, [(None, 1, 34.2, 108.91)])
    assert activity.active_trips(none).count() == 0
    assert companions.companion_trips(none).count() == 0
    assert cell_moves.next_cell_forecasts(none).count() == 0
    assert cell_moves.travel_times(cell_moves.cell_links(none), cell_moves.busiest_destinations(none)).count() == 0


def test_trips_go_on_over_days_without_starts_or_ends(spark):
    day = 86400
    rows = [("long", 60, 34.2, 108.91), ("long", 3 * day + 30, 34.2, 108.91), ("a", 70, 34.2, 108.91), ("b", 9 * day, 34.2, 108.91)]
    found = {r["minute"]: tuple(r)[1:] for r in activity.active_trips(trip_rows(spark, rows)).collect()}
    assert len(found) == 3 * 1440 + 1
    assert found[at(60)] == (2, 2, 1)
    assert found[at(day + 600)] == (1, 0, 0)
    assert found[at(3 * day)] == (1, 0, 1)
    assert found[at(9 * day)] == (1, 1, 1)


def test_companions_shuffle_the_fixes_of_a_minute_and_square_once_as_one_row(spark):
    # Made-up fixes: two vehicles side by side, with many fixes a minute.
    fixes = trip_rows(spark, [(trip, 3 * k, 34.25, 108.95) for trip in "ab" for k in range(60)])
    found = companions.companion_trips(fixes)
    assert [(r["trip_a"], r["trip_b"], r["n_minutes"]) for r in found.collect()] == [("a", "b", 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "collect_set" in plan
