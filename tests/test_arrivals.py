"""Forecasts of the time still to drive: plain labels and features, and nothing from after the forecast."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridtrail.models.arrivals import arrival_examples, forecast_arrivals
from tests.helpers import at, trip_rows


def straight(n_trips, n_fixes=60):
    """Made-up trips that enter a new cell with every fix, each at its own pace."""
    rng, rows = random.Random(7), []
    for trip in range(n_trips):
        pace = rng.choice([10, 20, 40])
        rows += [(f"t{trip}", 3600 * (trip % 20) + pace * k, 34.20005 + 0.001 * k, 108.95005) for k in range(n_fixes)]
    return rows


def test_examples_know_only_the_first_three_cells(spark):
    rows = straight(1) + [("short", k, 34.2 + 0.001 * k, 108.95) for k in range(40)]
    (example,) = arrival_examples(trip_rows(spark, rows)).collect()
    pace = rows[1][1]
    assert example["at_ts"] == at(3 * pace) and example["label"] == 56 * pace
    assert example["features"] == pytest.approx([34.201, 34.202, 34.203, 108.95, 108.95, 108.95, 3 * pace, 0])


def test_forecasts_follow_the_pace_and_stay_within_train_labels(spark):
    examples = arrival_examples(trip_rows(spark, straight(120))).checkpoint()
    found = forecast_arrivals(examples).collect()
    labels = [r["label"] for r in examples.where("split = 'train'").collect()]
    assert len(found) == examples.where("split = 'eval'").count() > 3
    assert all(min(labels) <= r["pred_s"] <= max(labels) for r in found)
    mean = sum(labels) / len(labels)
    assert sum(abs(r["pred_s"] - r["remaining_s"]) for r in found) < sum(abs(mean - r["remaining_s"]) for r in found) / 2
    untrained = forecast_arrivals(examples.where(F.col("split") == "eval")).collect()
    assert {r["pred_s"] for r in untrained} == {None} and len(untrained) == len(found)
