"""Sessions from a stream equal those of all fixes at once, late fixes and stops included."""

from __future__ import annotations

import random

import pytest

from gridtrail.operators.sessions import trip_sessions
from tests.helpers import at, trip_rows


@pytest.mark.parametrize("chunk_seconds", [7, 600, 10**6])
def test_only_longer_pauses_end_a_session(spark, chunk_seconds):
    times = [0, 300, 600, 600, 900.000001, 1200.000002, 5000]
    rows = [("a", t, 34.2, 108.9) for t in times] + [("b", 100, 34.2, 108.9)]
    found = sorted(tuple(r) for r in trip_sessions(trip_rows(spark, rows), chunk_seconds=chunk_seconds).collect())
    assert found == [
        ("a", at(0), at(600), 4), ("a", at(900.000001), at(900.000001), 1), ("a", at(1200.000002), at(1200.000002), 1),
        ("a", at(5000), at(5000), 1), ("b", at(100), at(100), 1),
    ]
