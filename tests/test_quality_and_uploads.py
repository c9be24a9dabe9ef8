"""Data-quality reports and CSV upload parsing on hand-made odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridtrail.operators import quality, sketches, trips
from gridtrail.sources import csv_lines
from tests.helpers import pings, trip_rows


def test_validation_checks_and_quarantine_reasons(spark):
    raw = pings(
        spark,
        [
            ("a", 1, 34.25, 108.95, 1, 2),
            ("a", 1, 34.25, 108.95, 1, 2),  # exact repeat
            (None, 2, 34.25, 108.95, 2, 3),
            ("a", None, 34.25, 108.95, 3, 3),
            ("a", 3, None, 108.95, 4, 4),
            ("a", 4, float("nan"), 108.95, 5, 5),
            ("a", 5, 0.0, 0.0, 6, 6),
            ("a", 6, 108.95, 34.25, 7, 7),  # swapped axes
            ("a", 7, 34.25, 108.95, 8, 1),  # arrived before its time
        ],
    )
    report = {r["check"]: r["n_rows"] for r in quality.validation_report(raw).collect()}
    assert report == {
        "null_order_id": 1, "null_ts": 1, "null_coordinate": 1, "non_finite_coordinate": 1,
        "zero_fix": 1, "swapped_axes": 1, "outside_grid": 2, "arrived_before_fix": 1, "exact_repeat": 1,
    }
    accepted, rejected = quality.split_by_validity(raw)
    assert sorted(r["reason"] for r in rejected.collect()) == [
        "non_finite_coordinate", "null_coordinate", "null_order_id", "null_ts"
    ]
    assert accepted.count() + rejected.count() == raw.count()


def test_lateness_bands_and_dedup(spark):
    raw = pings(
        spark,
        [
            ("a", 100, 34.2, 108.9, 1, 99),
            ("a", 100, 34.2, 108.9, 1, 105),
            ("a", 100, 34.2, 108.9, 1, 130),
            ("a", 100, 34.2, 108.9, 2, 100 + 86400),
            ("a", None, 34.2, 108.9, 3, 5),
        ],
    )
    bands = {r["band"]: r["n_rows"] for r in quality.late_arrival_report(raw).collect()}
    assert bands == {
        "unknown": 1, "early": 1, "0s-10s": 1, "10s-1m": 1, "1m-10m": 0, "10m-1h": 0, "1h-1d": 0, "1d+": 1
    }
    dedup = quality.deduplicate(raw).orderBy("seq").collect()
    assert [(r["seq"], r["recv_ts"].second) for r in dedup] == [(1, 39), (2, 40), (3, 5)]


def test_tied_fixes(spark):
    fixes = trip_rows(
        spark,
        [("a", 1, 34.2, 108.9), ("a", 1, 34.2, 108.9), ("b", 1, 34.2, 108.9), ("b", 1, 34.3, 108.9)],
    )
    assert [(r["trip_id"], r["n_tied_ts"]) for r in quality.tied_fixes(fixes).collect()] == [("b", 1)]


def _lines(spark, files):
    rows = [(name, k + 1, line) for name, lines in files.items() for k, line in enumerate(lines)]
    return spark.createDataFrame(rows, csv_lines.PING_LINES_SCHEMA)


def test_each_upload_is_read_by_its_own_header(spark):
    # Made-up uploads for the test, one per header variant and defect.
    lines = _lines(
        spark,
        {
            "plain.csv": ["OrderID,TimeStamp,lat,lon", "a1,100,34.25,108.95", "", "a1,101,NaN,108.95"],
            "swapped.csv": ["TimeStamp,OrderID,lon,lat", "200,0042,108.95,34.25", "TimeStamp,OrderID,lon,lat"],
            "bom.csv": ["\ufeffOrderID,TimeStamp,lat,lon,accuracy\r", "\"q1\",300,34.2,108.9,\r", "q1,30x,34.2,108.9,1\r"],
            "short.csv": ["OrderID,TimeStamp,lat,lon", "a2,400,34.2", ",401,34.2,108.9", "a2,402,34.2o,108.9"],
        },
    )
    fixes = {(r["file_name"], r["line_no"]): r for r in csv_lines.parse_fixes(lines).collect()}
    assert set(fixes) == {("plain.csv", 2), ("swapped.csv", 2), ("bom.csv", 2)}
    assert fixes[("swapped.csv", 2)]["trip_id"] == "0042" and fixes[("swapped.csv", 2)]["lat"] == 34.25
    assert fixes[("bom.csv", 2)]["trip_id"] == "q1"
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in csv_lines.rejected_lines(lines).collect()}
    assert reasons == {
        ("plain.csv", 3): "blank",
        ("plain.csv", 4): "bad_coordinate",
        ("swapped.csv", 3): "repeated_header",
        ("bom.csv", 3): "bad_timestamp",
        ("short.csv", 2): "field_count",
        ("short.csv", 3): "missing_id",
        ("short.csv", 4): "bad_coordinate",
    }
    report = {r["file_name"]: r for r in csv_lines.header_report(lines).collect()}
    assert report["bom.csv"]["has_bom"] and report["bom.csv"]["crlf"]
    assert report["bom.csv"]["columns"] == ["OrderID", "TimeStamp", "lat", "lon", "accuracy"]
    for name, row in report.items():
        n_rejected = sum(1 for k in reasons if k[0] == name)
        assert row["n_valid"] + n_rejected + 1 == row["n_lines"]


def test_only_one_carriage_return_belongs_to_the_line_end(spark):
    # Made-up lines that end in one and in two carriage returns.
    data = ["a,100,34.2,108.9\r", "a,100,34.2,108.9\r\r"]
    by_last = {
        "lon.csv": ["OrderID,TimeStamp,lat,lon\r", *data],
        "time.csv": ["OrderID,lat,lon,TimeStamp\r", "a,34.2,108.9,100\r", "a,34.2,108.9,100\r\r"],
    }
    judged = csv_lines.judge_lines(_lines(spark, by_last)).orderBy("file_name", "line_no").collect()
    assert [r["reason"] for r in judged] == [None, "bad_coordinate", None, "bad_timestamp"]


def test_upload_times_become_utc_wall_clock(spark):
    df = spark.createDataFrame([(0,), (1788635482,)], "s long")
    got = [r[0] for r in df.select(csv_lines.epoch_to_timestamp_ntz("s")).collect()]
    assert [t.isoformat() for t in got] == ["1970-01-01T00:00:00", "2026-09-05T19:11:22"]


def test_sketches_stay_within_their_bounds(spark):
    rows = [(f"t{k}", k, 34.2005 + (k % 7) * 0.001, 108.9105, k) for k in range(3000)]
    rows += [(f"t{k % 50}", 5000 + k, 34.2105, 108.9205, k) for k in range(2000)]
    fixes = trip_rows(spark, rows)
    lengths = trips.trip_lengths(fixes)
    values = sorted(r["length"] for r in lengths.collect())
    n = len(values)
    for row in sketches.length_quantiles(lengths).collect():
        ranks = [k + 1 for k, v in enumerate(values) if v == row["length"]]
        assert any(abs(r - row["p"] * n) <= 0.01 * n + 1 for r in ranks)
    exact = {
        (r["y"], r["x"]): r["n"]
        for r in trips.with_cells(fixes).groupBy("y", "x").agg(F.countDistinct("trip_id").alias("n")).collect()
    }
    for r in sketches.approx_cell_trips(fixes).collect():
        assert abs(r["approx_trips"] - exact[(r["y"], r["x"])]) <= 0.1 * exact[(r["y"], r["x"])]
    heavy = {(r["y"], r["x"]) for r in sketches.heavy_hitter_cells(fixes, share=0.05).collect()}
    assert (34210, 108920) in heavy
