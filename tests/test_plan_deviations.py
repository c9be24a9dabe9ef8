"""Deviations from planned routes against a walk through each trip."""

from __future__ import annotations

import random

import pytest

from gridtrail.operators.plan_deviations import plan_deviations
from gridtrail.sources.routes import ROUTE_PLANS_SCHEMA
from tests.helpers import at, trip_rows


def walked(rows, plans):
    """Deviations found fix by fix; coordinates are whole cells."""
    found = []
    for trip in sorted({r[0] for r in rows}):
        run, number = [], 0
        for _, t, y, x, _ in sorted((r for r in rows if r[0] == trip), key=lambda r: (r[1], r[4])):
            held = [p for p in plans if p[1] == trip and p[2] <= t]
            points = max(held, key=lambda p: (p[2], p[0]))[3] if held else []
            away = min((max(abs(y - a), abs(x - b)) for a, b in points), default=0)
            if away >= 2:
                number += not run
                run.append((t, away))
                found = found[: len(found) - (len(run) > 1)]
                found.append((trip, number, at(run[0][0]), at(t), len(run), max(a for _, a in run)))
            else:
                run = []
    return found


@pytest.mark.parametrize("chunk_seconds", [1, 17, 600])
def test_deviations_equal_a_walk_through_each_trip(spark, chunk_seconds):
    chance = random.Random(5)
    rows, plans = [], []
    for trip in ("a", "b", "c"):
        y = x = 5
        for seq in range(200):
            y, x = (min(9, max(0, v + chance.choice([-1, 0, 0, 1]))) for v in (y, x))
            rows.append((trip, chance.randrange(seq, seq + 2), 34210 + y, 108920 + x, seq))
    for route_id, (trip, start) in enumerate([("a", 20), ("a", 90), ("a", 90), ("b", -5), ("b", 60), ("b", 120)]):
        points = [(34210 + chance.randrange(10), 108920 + chance.randrange(10)) for _ in range(4)]
        plans.append((route_id, trip, start, [] if (trip, start) == ("b", 60) else points))
    table = [
        (i, trip, at(start), [a / 1000 for a, _ in points] + [34.2], [b / 1000 for _, b in points])
        for i, trip, start, points in plans
    ]
    table += [(90, None, at(0), [34.21], [108.92]), (91, "c", at(0), None, None), (92, "c", None, [34.2], [108.9])]
    fixes = trip_rows(spark, [(trip, t, y / 1000 + 0.0005, x / 1000 + 0.0005, seq) for trip, t, y, x, seq in rows])
    found = plan_deviations(fixes, spark.createDataFrame(table, ROUTE_PLANS_SCHEMA), chunk_seconds=chunk_seconds)
    expected = walked(rows, plans)
    assert len(expected) > 5
    assert sorted(map(tuple, found.collect())) == expected
