"""Data-quality jobs over the raw fix feed; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtrail.operators import lateness, period_sketches as period_summaries, quality
from gridtrail.plans.trips import load_fixes, pings_path
from gridtrail.sources import tables
from gridtrail.sources.pings import read_pings


def ping_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw feed failing each of nine data-quality checks."""
    return quality.validation_report(read_pings(spark, pings_path(tables_dir)))


def ping_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted rows to a clean table and rejected rows, with a reason, to a quarantine.

    Returns the quarantine as written.
    """
    accepted, rejected = quality.split_by_validity(read_pings(spark, pings_path(tables_dir)))
    tables.replace_table(accepted, tables.table_dir(spark, "clean_pings"))
    return tables.replace_table(rejected, tables.table_dir(spark, "ping_quarantine"))


def ping_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fixes, each with its earliest arrival time."""
    return quality.deduplicate(read_pings(spark, pings_path(tables_dir)))


def late_ping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per lateness band of arrival after the fix time."""
    return quality.late_arrival_report(read_pings(spark, pings_path(tables_dir)))


def tied_fix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with fix times shared by different positions."""
    return quality.tied_fixes(load_fixes(spark, tables_dir))


def late_cutoff_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips lost or changed if fixes later than each of six waits are dropped."""
    return lateness.cutoff_impact(read_pings(spark, pings_path(tables_dir)))


def period_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and delays of the last 1, 7 and 30 days of every day, from stored daily summaries."""
    daily = period_summaries.daily_summaries(read_pings(spark, pings_path(tables_dir)))
    stored = tables.replace_table(daily, tables.table_dir(spark, "daily_summaries"))
    return period_summaries.period_report(stored)
