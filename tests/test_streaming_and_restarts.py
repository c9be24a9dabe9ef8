"""Streaming jobs and restartable loads: late data, restarts and reruns."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridtrail.operators import trips
from gridtrail.plans.trips import summarize_trips
from gridtrail.sources import csv_lines
from gridtrail.sources.pings import clean_fixes
from gridtrail.streaming import incremental
from tests.helpers import pings

AVAILABLE_NOW = {"availableNow": True}

# Made-up feed for the test: trip "a" gets a fix that arrives a day late but
# is the latest in time, and one that arrives late but is earliest.
FEED = [
    [("a", 10, 34.2005, 108.9105, 1, 11), ("a", 20, 34.2015, 108.9105, 2, 21), (None, 5, 34.2, 108.9, 9, 6)],
    [("b", 30, 34.2505, 108.9505, 1, 31), ("a", 30, 34.2025, 108.9115, 3, 31), ("a", 40, float("nan"), 1.0, 4, 41)],
    [("a", 90000, 34.2105, 108.9205, 5, 90001), ("a", 1, 34.2305, 108.9305, 0, 90002)],
]


@contextmanager
def stopped_at_write(monkeypatch, number):
    """Let the given Parquet write fail, as if the job was stopped there."""
    write, seen = DataFrameWriter.parquet, []

    def parquet(self, *args, **kwargs):
        seen.append(args)
        if len(seen) == number:
            raise KeyboardInterrupt
        return write(self, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(DataFrameWriter, "parquet", parquet)
        yield


def _land(spark, root, batches):
    for k, rows in enumerate(batches):
        pings(spark, rows).coalesce(1).write.parquet(f"{root}/day={k:05d}")


def _expected_arrays(spark, batches):
    all_rows = [r for b in batches for r in b]
    return sorted(map(tuple, trips.trip_arrays(clean_fixes(pings(spark, all_rows))).collect()))


def test_upload_ingest_resumes_after_a_stop_and_skips_loaded_files(spark, scratch_dir, monkeypatch):
    # Made-up uploads for the test.
    rows = []
    for f in range(12):
        rows.append((f"up-{f}.csv", 1, "OrderID,TimeStamp,lat,lon"))
        for k in range(5):
            rows.append((f"up-{f}.csv", k + 2, f"t{f},{100 + k},34.2{k},108.9{k}"))
        rows.append((f"up-{f}.csv", 7, "broken"))
    lines = spark.createDataFrame(rows, csv_lines.PING_LINES_SCHEMA)
    table = f"{scratch_dir}/fixes"
    early = lines.where("file_name < 'up-4'")
    loaded = incremental.ingest_uploads(early, table).count()
    assert 0 < loaded < 60
    # Lines are written, but the ledger does not list their files yet.
    with stopped_at_write(monkeypatch, 2):
        incremental.ingest_uploads(lines, table)
    assert incremental.read_ingested(spark, table).count() == loaded
    full = incremental.ingest_uploads(lines, table)
    again = incremental.ingest_uploads(lines, table)
    expected = csv_lines.parse_fixes(lines).count()
    assert full.count() == again.count() == expected == 60
    assert full.select("file_name", "line_no").distinct().count() == 60
    assert incremental.read_ingested(spark, table, accepted=False).count() == 12


def test_daily_upserts_resume_and_match_a_full_summary(spark, scratch_dir, monkeypatch):
    day = 86400
    raw = pings(
        spark,
        [
            ("a", 10, 34.2005, 108.9105, 1, 20),
            ("a", 20, 34.2015, 108.9105, 2, 30),
            ("b", 15, 34.2505, 108.9505, 1, 16),
            ("a", 30, 34.2025, 108.9115, 3, day + 5),
            ("a", 5, 34.2035, 108.9125, 0, 2 * day + 5),
            ("c", 40, None, 108.9, 1, 2 * day + 9),
        ],
    )
    table = f"{scratch_dir}/summary"
    # A run writes the fixes of all days, and then for each day chunks, summaries and its ledger row.
    for write in (2, 7, 4, 3):
        with stopped_at_write(monkeypatch, write):
            incremental.upsert_daily_summaries(raw, table, chunk_seconds=60)
    first = incremental.upsert_daily_summaries(raw, table, chunk_seconds=60)
    second = incremental.upsert_daily_summaries(raw, table, chunk_seconds=60)
    expected = sorted(map(tuple, summarize_trips(clean_fixes(raw)).collect()))
    assert sorted(map(tuple, first.collect())) == expected == sorted(map(tuple, second.collect()))
    assert first.where(F.col("trip_id") == "a").first()["n_fixes"] == 4


def test_a_feed_is_stored_in_one_pass_and_may_have_days_without_clean_fixes(spark, scratch_dir):
    day = 86400
    rows = [("a", 10, 34.2005, 108.9105, 1, 20), (None, 15, 34.2, 108.9, 2, day), ("a", 9, 34.2015, 108.9105, 0, 2 * day)]
    raw, table = pings(spark, rows), f"{scratch_dir}/summary"
    found = incremental.upsert_daily_summaries(raw, table, chunk_seconds=60)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, summarize_trips(clean_fixes(raw)).collect()))
    stored = spark.read.parquet(f"{table}/fixes")
    assert stored.count() == 2
    assert stored.select(F.substring_index("batch", "-", -1)).distinct().count() == 1
