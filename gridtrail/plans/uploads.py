"""Jobs over raw CSV uploads (``ping_lines.parquet``); each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.operators import profile, trips
from gridtrail.sources import csv_lines, tables


def lines_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/ping_lines.parquet"


def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.read_ping_lines(spark, lines_path(tables_dir))


def csv_ping_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fixes parsed from every upload by its own header; malformed lines dropped."""
    return csv_lines.parse_fixes(load_lines(spark, tables_dir))


def csv_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that cannot become a fix, with its first failed rule, written as a table."""
    rejected = csv_lines.rejected_lines(load_lines(spark, tables_dir))
    return tables.replace_table(rejected, tables.table_dir(spark, "csv_line_quarantine"))


def csv_header_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: header columns, encoding marks, line count and valid-line count."""
    return csv_lines.header_report(load_lines(spark, tables_dir))


def csv_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip length profile of the uploads: parse, quarantine, assemble, compress, count.

    Malformed lines go to a quarantine table; the profile is written as a
    table and returned as written.
    """
    lines = load_lines(spark, tables_dir)
    judged = csv_lines.judge_lines(lines).withColumn("accepted", F.col("reason").isNull())
    # Parse once: the judged lines are written a single time, split into
    # accepted fixes and quarantined lines, and the profile reads them back.
    parsed_dir = tables.write_version(
        judged,
        tables.table_dir(spark, "csv_judged_lines"),
        partition_by=["accepted"],
    )
    valid = spark.read.schema(judged.schema).parquet(parsed_dir).where("accepted")
    fixes = csv_lines.fixes_from_uploads(valid)
    dist = profile.length_distribution(trips.trip_lengths(fixes))
    return tables.replace_table(dist, tables.table_dir(spark, "csv_length_profile"))
