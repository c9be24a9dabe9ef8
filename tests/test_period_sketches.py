"""Periods answered from merged daily summaries stay within the stated error of exact counts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from gridtrail.operators.period_sketches import daily_summaries, period_report
from tests.helpers import pings

DAY = 86_400


def test_merged_summaries_stay_close_to_exact_results(spark):
    # Made-up feed over 40 days, of which some have no fixes; delays can be negative.
    rng = random.Random(3)
    days = [d for d in range(40) if d % 9 != 4]
    rows = []
    for k in range(12_000):
        t = rng.choice(days) * DAY + rng.randrange(DAY)
        rows.append((f"t{rng.randrange(4000)}", t, 34.2, 108.9, k, t + round(rng.lognormvariate(1, 2) - 1)))
    rows += [(None, 5, 34.2, 108.9), ("x", 4 * DAY, float("nan"), 108.9)]
    found = period_report(daily_summaries(pings(spark, rows))).collect()
    start = dt.date(2026, 9, 1)
    assert {(r["end_day"], r["days"]) for r in found} == {(start + dt.timedelta(d), n) for d in days for n in (1, 7, 30)}
    for r in found:
        last = (r["end_day"] - start).days
        held = [x for x in rows[:12_000] if last - r["days"] < x[1] // DAY <= last]
        n_trips = len({x[0] for x in held})
        assert r["n_fixes"] == len(held)
        assert abs(r["approx_trips"] - n_trips) <= max(1, 0.05 * n_trips)
        for name, q in (("delay_p50", 0.5), ("delay_p95", 0.95)):
            delays = [x[5] - x[1] for x in held]
            assert sum(d < r[name] for d in delays) <= (q + 0.01) * len(delays)
            assert sum(d <= r[name] for d in delays) >= (q - 0.01) * len(delays)


def test_without_clean_fixes_there_are_no_periods(spark):
    assert period_report(daily_summaries(pings(spark, [(None, 1, 34.2, 108.9)]))).count() == 0


@pytest.mark.parametrize("sizes", [(3,), (2, 5)])
def test_other_periods(spark, sizes):
    rows = [("a", 0, 34.2, 108.9), ("b", DAY, 34.2, 108.9), ("a", 2 * DAY, 34.2, 108.9)]
    found = period_report(daily_summaries(pings(spark, rows)), sizes).collect()
    last = {r["days"]: (r["n_fixes"], r["approx_trips"]) for r in found if r["end_day"] == dt.date(2026, 9, 3)}
    assert last == {n: (min(n, 3), 2) for n in sizes}
