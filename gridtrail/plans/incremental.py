"""Restartable load jobs; each takes ``(spark, tables_dir)``.

Their output tables live under the session's shared storage folder, keyed
by the input folder, so re-running a job over the same input resumes or
skips work instead of loading twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from gridtrail.plans.trips import pings_path
from gridtrail.plans.uploads import load_lines
from gridtrail.sources import tables
from gridtrail.sources.pings import read_pings
from gridtrail.streaming import incremental

# Bumped when the layout of the loaded tables changes.
LAYOUT = "v3"


def _input_key(tables_dir: str) -> str:
    return hashlib.sha1(f"{LAYOUT}:{tables_dir.rstrip('/')}".encode()).hexdigest()[:16]


def csv_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV uploads into a typed fix table, each file once, restart-safe."""
    table = tables.table_dir(spark, f"csv_fixes/{_input_key(tables_dir)}")
    return incremental.ingest_uploads(load_lines(spark, tables_dir), table)


def incremental_trip_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert a stored trip summary table with each arrival day's fixes, restart-safe."""
    table = tables.table_dir(spark, f"trip_summary_daily/{_input_key(tables_dir)}")
    pings = read_pings(spark, pings_path(tables_dir))
    return incremental.upsert_daily_summaries(pings, table)
