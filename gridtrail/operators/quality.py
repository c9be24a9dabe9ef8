"""Data-quality operators over the raw fix feed.

All counts are computed in a single aggregation pass with ``count_if``, which
Spark combines partially on the map side; the only extra shuffle is the exact
duplicate count, which groups by all six columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_GRID, Grid
from gridtrail.functions.grid import cell_index, in_grid, is_finite
from gridtrail.functions.time import elapsed, seconds
from gridtrail.sources.pings import PING_COLUMNS, clean_fix_condition

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ("null_order_id", "null_ts", "null_coordinate", "non_finite_coordinate")

# The validation checks, in report order.
VALIDATION_CHECKS = (
    "null_order_id",
    "null_ts",
    "null_coordinate",
    "non_finite_coordinate",
    "zero_fix",
    "swapped_axes",
    "outside_grid",
    "arrived_before_fix",
    "exact_repeat",
)

# Lateness bands (recv_ts - ts): name and lower bound in seconds; each band
# runs to the next band's bound.  'unknown' is for rows without ts and
# 'early' for negative lateness.
LATENESS_BANDS = (
    ("0s-10s", 0),
    ("10s-1m", 10),
    ("1m-10m", 60),
    ("10m-1h", 600),
    ("1h-1d", 3600),
    ("1d+", 86400),
)


def reject_reason() -> Column:
    """The first failed clean-fix rule of a raw row, or null for a clean row."""
    both_set = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return (
        F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
        .when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(~both_set, F.lit("null_coordinate"))
        .when(~(is_finite("lat") & is_finite("lon")), F.lit("non_finite_coordinate"))
    )


def split_by_validity(pings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: the raw rows that form fixes, and the rest with a reason."""
    accepted = pings.where(clean_fix_condition()).select(*PING_COLUMNS)
    rejected = pings.where(~clean_fix_condition()).select(
        *PING_COLUMNS, reject_reason().alias("reason")
    )
    return accepted, rejected


def _unpivot_row(row: DataFrame, names: tuple[str, ...], key: str, value: str) -> DataFrame:
    return row.unpivot([], list(names), key, value)


def validation_report(pings: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``check, n_rows``: rows failing each of the nine checks (checks overlap).

    One pass: rows are grouped by all six columns (copies collapse on the map
    side), and every check is then counted over the distinct rows weighted by
    their multiplicity, which also yields the number of exact repeats.
    """
    distinct = pings.groupBy(*PING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    lat, lon = F.col("lat"), F.col("lon")
    finite = is_finite("lat") & is_finite("lon")
    zero = (lat == 0) & (lon == 0)
    y, x = cell_index("lat", grid.scale), cell_index("lon", grid.scale)
    checks = {
        "null_order_id": F.col("order_id").isNull(),
        "null_ts": F.col("ts").isNull(),
        "null_coordinate": lat.isNull() | lon.isNull(),
        "non_finite_coordinate": (lat.isNotNull() & ~is_finite("lat"))
        | (lon.isNotNull() & ~is_finite("lon")),
        "zero_fix": F.coalesce(zero, F.lit(False)),
        "swapped_axes": finite & ~zero & ((lat > 90) | (lon < 90)),
        "outside_grid": clean_fix_condition() & ~F.coalesce(in_grid(y, x, grid), F.lit(False)),
        "arrived_before_fix": F.coalesce(F.col("recv_ts") < F.col("ts"), F.lit(False)),
    }
    copies = F.col("copies")
    counts = [
        F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).alias(name) for name, cond in checks.items()
    ]
    counts.append(F.coalesce(F.sum(copies - 1), F.lit(0)).alias("exact_repeat"))
    row = distinct.agg(*counts)
    out = _unpivot_row(row, VALIDATION_CHECKS, "check", "n_rows")
    return out.select("check", F.col("n_rows").cast("long").alias("n_rows"))


def deduplicate(pings: DataFrame) -> DataFrame:
    """One row per distinct fix, keeping the earliest arrival.

    Fixes are equal when ``order_id, ts, seq, lat, lon`` are; Spark's grouping
    treats nulls as equal and normalises NaN, so both compare equal to
    themselves.  Map-side partial aggregation collapses copies before the
    shuffle.
    """
    return pings.groupBy("order_id", "ts", "lat", "lon", "seq").agg(
        F.min("recv_ts").alias("recv_ts")
    )


def lateness_band() -> Column:
    """The lateness band of a raw row."""
    lateness = elapsed("ts", "recv_ts")
    bounds = [seconds(upper) for _, upper in LATENESS_BANDS[1:]]
    # Index of the band: 0 for early, then one more per bound passed.
    passed = sum((F.when(lateness >= b, 1).otherwise(0) for b in bounds), F.lit(0))
    names = F.array(*[F.lit(name) for name, _ in LATENESS_BANDS])
    return (
        F.when(F.col("ts").isNull(), F.lit("unknown"))
        .when(lateness < seconds(0), F.lit("early"))
        .otherwise(F.element_at(names, passed + 1))
    )


def late_arrival_report(pings: DataFrame) -> DataFrame:
    """``band, n_rows`` for all eight lateness bands, empty bands at 0."""
    names = ("unknown", "early") + tuple(name for name, _ in LATENESS_BANDS)
    bands = pings.select(lateness_band().alias("band"))
    row = bands.agg(*[F.count_if(F.col("band") == F.lit(n)).alias(n) for n in names])
    out = _unpivot_row(row, names, "band", "n_rows")
    return out.select("band", F.col("n_rows").cast("long").alias("n_rows"))


def tied_fixes(fixes: DataFrame) -> DataFrame:
    """``trip_id, n_tied_ts``: times held by fixes at two or more positions.

    Grouping by ``(trip_id, ts)`` spreads a hot trip over many keys; identical
    copies of one fix have equal min and max positions and never tie.
    """
    pos = F.struct("lat", "lon")
    per_ts = fixes.groupBy("trip_id", "ts").agg((F.min(pos) != F.max(pos)).alias("tied"))
    return (
        per_ts.where("tied")
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("n_tied_ts"))
    )
