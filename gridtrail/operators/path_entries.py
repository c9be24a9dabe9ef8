"""The entries of compressed paths as rows, with what comes before each.

A path can be as long as its trip's share of all fixes, so no step here holds a whole path:
entries are numbered by adding up counts per time chunk, and looked at in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrail.config import CHUNK_SECONDS, DEFAULT_GRID, Grid
from gridtrail.operators import trips

# Entries of one path that a task puts in order at a time.
BLOCK_ENTRIES = 4096


def path_entries(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """``trip_id, position, length, ts, y, x`` for every entry of every compressed path.

    ``position`` counts from 0, ``length`` is that of the whole path, and ``ts`` is the time of the
    fix that made the entry.
    """
    chunks = trips.chunk_summaries(trips.with_cells(fixes, grid), chunk_seconds, with_entries=True)
    trip = Window.partitionBy("trip_id")
    numbered = (
        trips.link_chunks(chunks)
        .withColumn("held", F.size("entries").cast("long"))
        .select(
            "trip_id", "entries",
            (F.sum("held").over(trip.orderBy("chunk")) - F.col("held")).alias("before"),
            F.sum("held").over(trip).alias("length"),
        )
    )
    rows = numbered.select("trip_id", "before", "length", F.posexplode("entries").alias("at", "entry"))
    return rows.select(
        "trip_id", (F.col("before") + F.col("at")).alias("position"), "length", "entry.ts", "entry.y", "entry.x"
    )


def with_previous(entries: DataFrame, count: int, block: int = BLOCK_ENTRIES) -> DataFrame:
    """Add ``previous``: up to ``count`` entries right before each, as ``ts, y, x`` in path order.

    Each block of a path is looked at alone; the last entries of a block go to the next as well.
    """
    own = F.floor(F.col("position") / block)
    lent = F.when(F.col("position") % block >= block - count, F.array(own, own + 1)).otherwise(F.array(own))
    before = Window.partitionBy("trip_id", "block").orderBy("position").rowsBetween(-count, -1)
    seen = entries.select("*", F.explode(lent).alias("block")).withColumn(
        "previous", F.collect_list(F.struct("ts", "y", "x")).over(before)
    )
    return seen.where(F.col("block") == own).drop("block")
