"""Sessions of trips from the live feed.

Stored sessions are all the state there is: a batch merges the sessions of its own fixes into
them, whether these extend a session, join two or open one, and however late they are.  Sessions
lie in parts by a hash of the trip id, and a batch writes only the parts it touches.  It starts
from what earlier batches left, so a batch that is repeated after a stop counts its fixes once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtrail.functions.time import elapsed, seconds
from gridtrail.operators.sessions import PAUSE_SECONDS, chunk_sessions, merge_sessions
from gridtrail.sources import tables
from gridtrail.sources.pings import clean_fixes

SESSION_PARTS = 32
SESSION_SCHEMA = "trip_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, n_fixes long"


def start_trip_sessions(
    pings: DataFrame, table: str, checkpoint: str, trigger: dict, pause: int = PAUSE_SECONDS, parts: int = SESSION_PARTS
) -> StreamingQuery:
    """Keep the sessions of every trip current while its fixes stream in."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        part = F.pmod(F.xxhash64("trip_id"), F.lit(parts)).cast("int").alias("part")
        fresh = chunk_sessions(clean_fixes(batch), pause).persist()
        try:
            touched = [r["part"] for r in fresh.select(part).distinct().collect()]
            known = tables.read_partitions(batch.sparkSession, table, "part", SESSION_SCHEMA, touched, before=batch_id)
            merged = merge_sessions(known.unionByName(fresh), pause)
            tables.write_partitions(merged.select("*", part), table, "part", order=batch_id)
        finally:
            fresh.unpersist()

    return pings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish).trigger(**trigger).start()


def ended_sessions(
    spark: SparkSession, table: str, now: dt.datetime | None = None, pause: int = PAUSE_SECONDS
) -> DataFrame:
    """The sessions that have ended by ``now``: their pause has passed, whether or not the trip sent more.

    Without ``now`` the feed is over, and every trip's last session has ended too.
    """
    sessions = tables.read_partitions(spark, table, "part", SESSION_SCHEMA)
    if now is None:
        return sessions
    return sessions.where(elapsed("end_ts", F.lit(now).cast("timestamp_ntz")) > seconds(pause))
