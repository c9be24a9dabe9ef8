"""Motion between consecutive fixes: pairs, implied speeds and dwell times.

``consecutive_pairs`` yields every pair of neighbouring fixes of a trip in
trip order, without ever ordering a whole trip in one task: pairs inside a
time chunk come from a window partitioned by ``(trip_id, chunk)``, and the
pair that straddles two chunks from a small window over chunk summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrail.config import CHUNK_SECONDS, DEFAULT_GRID, Grid
from gridtrail.functions.grid import cell_index, in_grid
from gridtrail.functions.time import seconds_between
from gridtrail.operators.medians import group_medians
from gridtrail.operators.trips import chunk_id, inside_grid
from gridtrail.sources.pings import FIX_ORDER, fix_order_key

# Mean Earth radius in metres, for great-circle distances.
EARTH_RADIUS_M = 6_371_000.0

# Implied speed bands in metres per second: name and lower bound; each band
# runs to the next bound.  Pairs with no time between them are 'same_time'.
SPEED_BANDS = (
    ("0-1", 0.0),
    ("1-5", 1.0),
    ("5-15", 5.0),
    ("15-35", 15.0),
    ("35-70", 35.0),
    ("70+", 70.0),
)

# Detours are told by zones of 1/100 degree, from this many trips between two of them.
ZONE_SCALE = 100
TYPICAL_FROM_TRIPS = 5


def consecutive_pairs(fixes: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``trip_id, prev, cur`` for every pair of neighbouring fixes in trip order.

    ``prev`` and ``cur`` are structs ``ts, seq, lat, lon``.  A trip of ``n``
    fixes gives ``n - 1`` pairs; repeated fixes pair with each other.
    """
    point = F.struct(*FIX_ORDER)
    w = Window.partitionBy("trip_id", "chunk").orderBy(*FIX_ORDER)
    marked = (
        fixes.withColumn("chunk", chunk_id(chunk_seconds))
        .withColumn("cur", point)
        .withColumn("prev", F.lag(point).over(w))
    )
    inner = marked.where(F.col("prev").isNotNull()).select("trip_id", "prev", "cur")
    # Chunk ends come from the numbered rows, which share the window's shuffle.
    ends = marked.groupBy("trip_id", "chunk").agg(
        F.min_by("cur", fix_order_key()).alias("first"), F.max_by("cur", fix_order_key()).alias("last")
    )
    wt = Window.partitionBy("trip_id").orderBy("chunk")
    boundary = ends.select(
        "trip_id", F.lag("last").over(wt).alias("prev"), F.col("first").alias("cur")
    ).where(F.col("prev").isNotNull())
    return inner.unionByName(boundary)


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def pair_motion(pairs: DataFrame) -> DataFrame:
    """Add ``seconds`` (time from ``prev`` to ``cur``) and ``metres`` between them."""
    return pairs.withColumn("seconds", seconds_between("prev.ts", "cur.ts")).withColumn(
        "metres",
        great_circle_m(F.col("prev.lat"), F.col("prev.lon"), F.col("cur.lat"), F.col("cur.lon")),
    )


def speed_band() -> Column:
    speed = F.col("metres") / F.col("seconds")
    band = F.when(F.col("seconds") == 0, F.lit("same_time"))
    for (name, _), (_, upper) in zip(SPEED_BANDS, SPEED_BANDS[1:]):
        band = band.when(speed < F.lit(upper), F.lit(name))
    return band.otherwise(F.lit(SPEED_BANDS[-1][0]))


def speed_profile(fixes: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``band, n_pairs``: neighbouring-fix pairs per implied speed band, all bands listed."""
    names = ("same_time",) + tuple(name for name, _ in SPEED_BANDS)
    bands = pair_motion(consecutive_pairs(fixes, chunk_seconds)).select(speed_band().alias("band"))
    row = bands.agg(*[F.count_if(F.col("band") == F.lit(n)).alias(n) for n in names])
    return row.unpivot([], list(names), "band", "n_pairs").select(
        "band", F.col("n_pairs").cast("long").alias("n_pairs")
    )


def dwell_cells(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """``y, x, dwell_seconds, n_intervals`` per in-grid cell.

    Each interval from a fix to the trip's next fix is credited to the cell
    of the earlier fix; cells without an interval are absent.
    """
    timed = pair_motion(consecutive_pairs(fixes, chunk_seconds)).select(
        cell_index("prev.lat", grid.scale).alias("y"),
        cell_index("prev.lon", grid.scale).alias("x"),
        "seconds",
    )
    return (
        timed.where(in_grid("y", "x", grid))
        .groupBy("y", "x")
        .agg(F.sum("seconds").alias("dwell_seconds"), F.count(F.lit(1)).alias("n_intervals"))
    )


def detours(
    fixes: DataFrame,
    grid: Grid = DEFAULT_GRID,
    zone_scale: float = ZONE_SCALE,
    least_trips: int = TYPICAL_FROM_TRIPS,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """What each trip drove inside the grid against the median between the same two zones.

    Returns ``trip_id, from_y, from_x, to_y, to_x, driven_km, typical_km, ratio``
    for trips with fixes at two times or more.  ``typical_km`` is null for
    fewer than ``least_trips`` trips between two zones.
    """
    pairs = pair_motion(consecutive_pairs(inside_grid(fixes, grid), chunk_seconds))
    driven = pairs.groupBy("trip_id").agg(
        F.min("prev").alias("first"),
        F.max("cur").alias("last"),
        (F.sum("metres") / 1000).alias("driven_km"),
    )
    zones = {
        name: cell_index(f"{fix}.{axis}", zone_scale).alias(name)
        for name, fix, axis in (
            ("from_y", "first", "lat"), ("from_x", "first", "lon"), ("to_y", "last", "lat"), ("to_x", "last", "lon")
        )
    }
    trips = driven.where(F.col("first.ts") < F.col("last.ts")).select("trip_id", *zones.values(), "driven_km").checkpoint()
    medians = group_medians(trips, list(zones), "driven_km")
    typical = medians.where(F.col("size") >= least_trips).withColumnRenamed("median", "typical_km").drop("size")
    # One row for two zones of the grid, however many trips there are.
    return trips.join(F.broadcast(typical), list(zones), "left").select(
        "trip_id", *zones, "driven_km", "typical_km",
        F.when(F.col("typical_km") > 0, F.col("driven_km") / F.col("typical_km")).alias("ratio"),
    )
