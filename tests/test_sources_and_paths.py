"""CSV file readers and array-level path builders."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridtrail.functions import paths
from gridtrail.operators import trips
from gridtrail.sources import csv_files, csv_lines
from tests.helpers import FOUR_TRIPS, trip_rows


def test_read_ping_csv_and_upload_lines(spark, scratch_dir):
    # Made-up CSV files for the test.
    with open(f"{scratch_dir}/a.csv", "w") as f:
        f.write("OrderID,TimeStamp,lat,lon,accuracy\n0042,100,34.2005,108.9105,3\nx,101,bad,108.9,1\n")
    with open(f"{scratch_dir}/b.csv", "w") as f:
        f.write("OrderID,TimeStamp,lat,lon,accuracy\r\nq,200,34.2105,108.9205,\r\n")
    fixes = csv_files.read_ping_csv(spark, f"{scratch_dir}/a.csv").collect()
    assert [(r["trip_id"], r["ts"].isoformat(), r["lat"]) for r in fixes] == [
        ("0042", "1970-01-01T00:01:40", 34.2005), ("x", "1970-01-01T00:01:41", None)
    ]
    lines = csv_files.read_upload_lines(spark, f"{scratch_dir}/*.csv")
    got = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [
        ("a.csv", 1, "OrderID,TimeStamp,lat,lon,accuracy"),
        ("a.csv", 2, "0042,100,34.2005,108.9105,3"),
        ("a.csv", 3, "x,101,bad,108.9,1"),
        ("b.csv", 1, "OrderID,TimeStamp,lat,lon,accuracy\r"),
        ("b.csv", 2, "q,200,34.2105,108.9205,\r"),
    ]
    parsed = sorted((r["trip_id"], r["ts_epoch"]) for r in csv_lines.parse_fixes(lines).collect())
    assert parsed == [("0042", 100), ("q", 200)]


def test_array_compression_matches_the_distributed_operator(spark):
    fixes = trip_rows(spark, FOUR_TRIPS + [("E", k, 34.2 + (k % 3) * 0.001, 108.95, k) for k in range(40)])
    arrays = trips.trip_arrays(fixes)
    compressed = arrays.select(
        "trip_id", paths.compress_cells("lat", "lon").alias("c")
    ).select(
        "trip_id",
        paths.compressed_axis(F.col("c"), "lat").alias("path_lat"),
        paths.compressed_axis(F.col("c"), "lon").alias("path_lon"),
        paths.path_length(F.col("c")).alias("length"),
    )
    expected = trips.compressed_trips(fixes).select("trip_id", "path_lat", "path_lon", "length")
    assert sorted(map(tuple, compressed.collect())) == sorted(map(tuple, expected.collect()))
    sector = spark.createDataFrame([(34.2015, 108.9105)], "lat double, lon double").select(
        paths.label_sector("lat", "lon")
    )
    assert sector.first()[0] == 90
