"""Sessions of a trip: stretches of fixes without a long pause between them.

Sessions of any parts of a trip's fixes can be merged into those of the whole, so fixes are first
reduced per time chunk, and stored sessions take up later fixes without those seen before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrail.config import CHUNK_SECONDS
from gridtrail.functions.time import elapsed, seconds
from gridtrail.operators.trips import chunk_id

PAUSE_SECONDS = 300


def _joined(rows: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Join sessions of one key that lie at most ``pause`` seconds apart; sessions may overlap."""
    in_order = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    earlier = F.max("end_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = earlier.isNull() | (elapsed(earlier, "start_ts") > seconds(pause))
    numbered = rows.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy(*keys, "session").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_fixes").alias("n_fixes")
    ).drop("session")


def merge_sessions(sessions: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """The sessions of whole trips from those of their parts: ``trip_id, start_ts, end_ts, n_fixes``."""
    return _joined(sessions, ["trip_id"], pause)


def chunk_sessions(fixes: DataFrame, pause: int = PAUSE_SECONDS, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Sessions within each time chunk of a trip, which many tasks find for a long trip."""
    alone = fixes.select(
        "trip_id", chunk_id(chunk_seconds).alias("chunk"), F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"),
        F.lit(1).cast("long").alias("n_fixes"),
    )
    return _joined(alone, ["trip_id", "chunk"], pause).drop("chunk")


def trip_sessions(fixes: DataFrame, pause: int = PAUSE_SECONDS, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """All sessions of all trips.  A pause of exactly ``pause`` seconds ends none, and repeats count."""
    return merge_sessions(chunk_sessions(fixes, pause, chunk_seconds), pause)
