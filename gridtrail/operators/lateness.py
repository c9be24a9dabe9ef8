"""What dropping late fixes does to trips, for choosing how long a stream waits.

Every trip is computed once from all its fixes and once per wait from those that
arrived in time.  All of these run side by side in the same windows, so the
fixes are shuffled once however many waits are compared, and a hot trip is
spread over its time chunks as in :mod:`gridtrail.operators.trips`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtrail.config import CHUNK_SECONDS, DEFAULT_GRID, Grid
from gridtrail.functions.time import elapsed, seconds
from gridtrail.operators.trips import chunk_id, with_cells
from gridtrail.sources.pings import FIX_ORDER, clean_fix_condition, fix_order_key

# Waits to choose from, in seconds: 1 and 10 minutes, 1 and 6 hours, 1 and 3 days.
CUTOFF_WAITS = (60, 600, 3600, 21600, 86400, 259200)


def _last_before(column: str, window: WindowSpec) -> Column:
    """The latest value before the current row that is not null."""
    return F.last(column, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _moved(previous: Column, cell: Column) -> Column:
    return previous.isNotNull() & cell.isNotNull() & ~previous.eqNullSafe(cell)


def cutoff_impact(
    pings: DataFrame,
    waits: tuple[int, ...] = CUTOFF_WAITS,
    grid: Grid = DEFAULT_GRID,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Per wait, the fixes that come too late and the trips that differ without them.

    Columns: ``wait_seconds, n_late_fixes, n_lost_trips, n_changed_lengths,
    n_changed_labels``.  A clean fix is late if it arrives more than
    ``wait_seconds`` after its time.  Trips with no other fixes are lost; only
    the rest are compared by length and destination.  A trip does not change
    if a late fix has a copy that arrived in time.
    """
    fixes = pings.where(clean_fix_condition()).select(
        F.col("order_id").alias("trip_id"), *FIX_ORDER, elapsed("ts", "recv_ts").alias("lateness")
    )
    # Version 0 of a trip has all its fixes, version k those within the k-th wait.
    in_time = [F.lit(True)] + [
        F.coalesce(F.col("lateness") <= seconds(wait), F.lit(True)) for wait in waits
    ]
    versions = range(len(in_time))

    cells = with_cells(fixes, grid).withColumn("chunk", chunk_id(chunk_seconds))
    cells = cells.withColumns({f"cell_{k}": F.when(in_time[k], F.struct("y", "x")) for k in versions})
    in_chunk = Window.partitionBy("trip_id", "chunk").orderBy(*FIX_ORDER)
    marked = cells.withColumns(
        {f"moved_{k}": _moved(_last_before(f"cell_{k}", in_chunk), F.col(f"cell_{k}")) for k in versions}
    )
    chunks = marked.groupBy("trip_id", "chunk").agg(
        *[
            column
            for k in versions
            for key in [F.when(F.col(f"cell_{k}").isNotNull(), fix_order_key())]
            for column in (
                F.count(f"cell_{k}").alias(f"fixes_{k}"),
                F.count_if(f"moved_{k}").alias(f"moves_{k}"),
                F.min_by(f"cell_{k}", key).alias(f"first_{k}"),
                F.max_by(f"cell_{k}", key).alias(f"last_{k}"),
                F.max_by(F.struct("lat", "lon"), key).alias(f"end_{k}"),
            )
        ]
    )
    in_trip = Window.partitionBy("trip_id").orderBy("chunk")
    linked = chunks.withColumns(
        {f"linked_{k}": _moved(_last_before(f"last_{k}", in_trip), F.col(f"first_{k}")) for k in versions}
    )
    trips = linked.groupBy("trip_id").agg(
        *[
            column
            for k in versions
            for column in (
                F.sum(f"fixes_{k}").alias(f"fixes_{k}"),
                (F.sum(f"moves_{k}") + F.count_if(f"linked_{k}")).alias(f"length_{k}"),
                F.max_by(f"end_{k}", F.when(F.col(f"fixes_{k}") > 0, F.col("chunk"))).alias(f"end_{k}"),
            )
        ]
    )
    counts = [
        F.struct(
            F.lit(wait).cast("long").alias("wait_seconds"),
            F.coalesce(F.sum(F.col("fixes_0") - F.col(f"fixes_{k}")), F.lit(0)).alias("n_late_fixes"),
            F.count_if(F.col(f"fixes_{k}") == 0).alias("n_lost_trips"),
            F.count_if(
                (F.col(f"fixes_{k}") > 0) & (F.col(f"length_{k}") != F.col("length_0"))
            ).alias("n_changed_lengths"),
            F.count_if((F.col(f"fixes_{k}") > 0) & (F.col(f"end_{k}") != F.col("end_0"))).alias(
                "n_changed_labels"
            ),
        )
        for k, wait in enumerate(waits, start=1)
    ]
    return trips.agg(F.array(*counts).alias("waits")).select(F.inline("waits"))
