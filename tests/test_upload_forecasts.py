"""Forecasts of uploaded trips: equal to a batch run, revised by later files, safe across stops."""

from __future__ import annotations

import random

import pytest

from gridtrail.models import destinations
from gridtrail.sources import csv_lines
from gridtrail.streaming import upload_forecasts
from tests.streams import AVAILABLE_NOW, failing_at_write


def made_up_uploads():
    """Six files of made-up fixes; trips 0 to 7 are spread over them, and trip "short" never leaves its cell."""
    rng = random.Random(4)
    files = {k: ["OrderID,TimeStamp,lat,lon"] for k in range(6)}
    for trip in range(8):
        for t in range(30):
            lat, lon = 34.2 + 0.001 * (t // 3) + 0.0001 * trip, 108.91 + 0.002 * (t // 5)
            files[rng.randrange(6)].append(f"t{trip},{1000 * trip + 10 * t},{lat:.6f},{lon:.6f}")
    files[2] += ["short,5,34.2,108.91", "short,6,34.2,108.91", "t1,oops,34.2,108.91"]
    return files


def lines_of(spark, files):
    rows = [(f"f{k}.csv", n + 1, line) for k, lines in files.items() for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, csv_lines.PING_LINES_SCHEMA)


@pytest.fixture(scope="module")
def forests(spark):
    rows = [
        (f"m{i}", "train", axis, [base + 0.001 * (i % 7 + k) for k in range(3)], base + 0.002 * (i % 7))
        for i in range(40) for axis, base in (("lat", 34.2), ("lon", 108.91))
    ]
    examples = spark.createDataFrame(rows, "trip_id string, split string, axis string, features array<double>, label double")
    return destinations.fit_axis_forests(examples)


def test_forecasts_follow_every_file_and_survive_stops(spark, scratch_dir, monkeypatch, forests):
    files, landing = made_up_uploads(), f"{scratch_dir}/landing"
    upload_forecasts.store_models(forests, f"{scratch_dir}/models")

    def run():
        stream = upload_forecasts.read_upload_stream(spark, landing)
        upload_forecasts.start_upload_forecasts(
            stream, f"{scratch_dir}/models", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", AVAILABLE_NOW, parts=4
        ).awaitTermination()

    def expected(some):
        valid = csv_lines.parse_fixes(lines_of(spark, some))
        return sorted(map(tuple, upload_forecasts.forecast_trips(forests, valid).collect()))

    def current():
        return sorted(map(tuple, upload_forecasts.read_forecasts(spark, f"{scratch_dir}/out").collect()))

    first = {k: files[k] for k in (4, 1)}
    lines_of(spark, first).coalesce(1).write.mode("append").parquet(landing)
    run()
    early = current()
    assert early == expected(first)
    for k in (0, 5, 2, 3):
        lines_of(spark, {k: files[k]}).coalesce(1).write.mode("append").parquet(landing)
    for write in (1, 2):  # before a batch's fixes are stored, and before its forecasts are
        with failing_at_write(monkeypatch, write):
            run()
    run()
    assert current() == expected(files)
    assert len(current()) == 8 and current() != early
    run()
    assert current() == expected(files)


def test_without_train_trips_forecasts_are_null(spark, scratch_dir):
    assert upload_forecasts.load_models(spark, f"{scratch_dir}/none") == {}
    valid = csv_lines.parse_fixes(lines_of(spark, made_up_uploads()))
    found = upload_forecasts.forecast_trips({}, valid).collect()
    assert len(found) == 8
    assert {(r["pred_lat"], r["pred_lon"]) for r in found} == {(None, None)}
