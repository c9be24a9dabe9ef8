"""Input that must not stop a job or get lost."""

import datetime as dt

from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_GRID
from gridtrail.functions.grid import in_grid
from gridtrail.models import destinations
from gridtrail.operators import sectors, sketches, trips
from gridtrail.sources import csv_lines
from gridtrail.sources.pings import PINGS_SCHEMA, clean_fixes, read_pings
from gridtrail.streaming import incremental

NOON = dt.datetime(2026, 9, 3, 12)


def pings(spark, *rows):
    """Fixes ``(trip, minute, lat, lon)`` that arrive a minute later, on the same day."""
    minute = dt.timedelta(minutes=1)
    return spark.createDataFrame(
        [(t, NOON + m * minute, lat, lon, m, NOON + (m + 1) * minute) for t, m, lat, lon in rows], PINGS_SCHEMA
    )


def test_a_fix_far_off_the_grid_does_not_stop_the_sectors(spark):
    fixes = clean_fixes(pings(spark, ("a", 1, 34.2015, 108.9115), ("a", 2, 34200.5, 108.9115), ("b", 1, 1e300, 0.0)))
    found = {r["trip_id"]: r["sectors"] for r in sectors.sector_sequences(fixes).collect()}
    assert len(found["a"]) == 1
    assert {r["trip_id"] for r in sectors.destination_sectors(fixes).collect()} == {"a", "b"}


def test_distinct_trips_per_cell_are_close_to_exact(spark, data_root):
    fixes = clean_fixes(read_pings(spark, f"{data_root}/sf0.01/pings.parquet"))
    exact = trips.with_cells(fixes, DEFAULT_GRID).where(in_grid("y", "x")).groupBy("y", "x").agg(
        F.count_distinct("trip_id").alias("n")
    )
    both = sketches.approx_cell_trips(fixes).join(exact, ["y", "x"])
    assert both.count() == exact.count()
    assert both.where(F.abs(F.col("approx_trips") - F.col("n")) > 0.1 * F.col("n")).count() == 0


def test_times_in_milliseconds_stay_in_order(spark):
    seconds = [(1_790_000_000,), (1_790_000_000_000,), (10**17,), (-1,)]
    table = spark.createDataFrame(seconds, "s long")
    rows = table.select(csv_lines.epoch_to_timestamp_ntz("s").cast("string").alias("t")).collect()
    assert rows[0]["t"].startswith("2026-09-21") and rows[2]["t"] is None and rows[3]["t"] == "1969-12-31 23:59:59"


def test_rows_that_land_on_an_applied_day_are_applied(spark, scratch_dir):
    first = pings(spark, ("a", 1, 34.25, 108.95))
    later = pings(spark, ("a", 1, 34.25, 108.95), ("a", 2, 34.26, 108.96), ("b", 1, 34.25, 108.95))
    incremental.upsert_daily_summaries(first, scratch_dir)
    found = incremental.upsert_daily_summaries(later, scratch_dir)
    assert {(r["trip_id"], r["n_fixes"]) for r in found.collect()} == {("a", 2), ("b", 1)}
    again = incremental.upsert_daily_summaries(later, scratch_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found.collect()))


def test_scoring_without_training_trips_is_empty(spark):
    schema = "trip_id string, split string, axis string, features array<double>, label double"
    models = destinations.fit_axis_forests(spark.createDataFrame([], schema))
    features = spark.createDataFrame([("a", [1.0], [2.0])], "trip_id string, features_lat array<double>, features_lon array<double>")
    assert models == {} and destinations.score_trips(models, features).columns == ["trip_id", "pred_lat", "pred_lon"]
