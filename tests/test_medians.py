"""Exact medians of groups, by slices of values."""

from __future__ import annotations

import random
import statistics

import pytest

from gridtrail.operators.medians import group_medians


@pytest.mark.parametrize("width", [0.01, 3.0, 1e6])
def test_medians_equal_sorted_middle(spark, width):
    rnd = random.Random(4)
    groups = {"hot": 401, "even": 40, "two": 2, "one": 1}
    rows = [(g, rnd.choice([0.0, 2.5, round(rnd.random() * 50, 2)])) for g, n in groups.items() for _ in range(n)]
    found = group_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", width).collect()
    expected = {g: (statistics.median(v for k, v in rows if k == g), n) for g, n in groups.items()}
    assert {r["g"]: (r["median"], r["size"]) for r in found} == expected
