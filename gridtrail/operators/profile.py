"""Length profiles: distribution, equal-width histograms and bands.

Each profile reduces the trips to one row per distinct value first (a
map-side combined ``groupBy``), so everything after that step works on a
table whose size is bounded by the longest trip, not by the data.  That
small table is then gathered into one row and expanded with array
functions, so each profile reads its input once: no join with a one-row
table and no subquery that would recompute the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bands of the length distribution: 0-29, 30-59, 60-89, 90-119 and 120+.
BAND_WIDTH = 30
LAST_BAND = 4

# Number of bins of the length histograms.
HISTOGRAM_BINS = 30

# Lengths that one row expands to when a distribution lists unused lengths.
LENGTH_BLOCK = 10_000


def value_counts(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """``column, count_name``: how many rows hold each value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def max_length(lengths: DataFrame) -> DataFrame:
    """One row ``max_length``: the longest length, 0 without trips."""
    return lengths.agg(F.coalesce(F.max("length"), F.lit(0)).cast("int").alias("max_length"))


def length_distribution(lengths: DataFrame) -> DataFrame:
    """``length, n_trips`` for every length from 0 to the maximum, zeros included.

    The trips are counted per length in one map-side combined aggregation.
    Each length then also answers for the unused lengths below it, which are
    generated in blocks of ``LENGTH_BLOCK`` over many tasks, since one very
    long trip can leave a wide gap.  Only the sort of the distinct lengths
    runs in one task, and they are few: ``k`` of them take ``k * k / 2`` fixes.
    With no trips the result is the single row ``(0, 0)``.
    """
    none = lengths.sparkSession.range(1).select(
        F.lit(0).alias("length"), F.lit(0).cast("long").alias("n_trips")
    )
    counts = (
        value_counts(lengths, "length", "n_trips")
        .unionByName(none)
        .groupBy("length")
        .agg(F.sum("n_trips").alias("n_trips"))
    )
    block = F.lit(LENGTH_BLOCK)
    below = F.coalesce(F.lag("length").over(Window.orderBy("length")) + 1, F.lit(0))
    blocks = (
        counts.withColumn("low", below)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    F.floor(F.col("low") / block).cast("int"), F.floor(F.col("length") / block).cast("int")
                )
            ),
        )
        .repartition("block")
    )
    first = F.greatest("low", F.col("block") * block)
    last = F.least("length", F.col("block") * block + block - 1)
    return blocks.select(
        F.explode(F.sequence(first, last)).alias("value"), "length", "n_trips"
    ).select(
        F.col("value").cast("int").alias("length"),
        F.when(F.col("value") == F.col("length"), F.col("n_trips")).otherwise(0).cast("long").alias("n_trips"),
    )


def length_bands(distribution: DataFrame) -> DataFrame:
    """Add ``band = min(length div 30, 4)`` and ``offset = length - 30 * band``."""
    band = F.least(F.floor(F.col("length") / F.lit(BAND_WIDTH)), F.lit(LAST_BAND)).cast("int")
    return distribution.select(
        "length",
        band.alias("band"),
        (F.col("length") - F.lit(BAND_WIDTH) * band).cast("int").alias("offset"),
        "n_trips",
    )


def equal_width_histogram(
    df: DataFrame,
    column: str,
    count_name: str,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Equal-width bins ``1..bins`` over ``column``, the last bin closed.

    A value ``v`` goes to bin ``min(floor(bins * (v - lo) / (hi - lo)) + 1, bins)``;
    when ``hi == lo`` every value is in bin 1.  Columns:
    ``bin, bin_lo, bin_hi, <count_name>``, one row per bin with empty bins
    at 0.  Without values the result is empty.

    Values are first counted per distinct value (map-side combined); the
    distinct values and their counts are gathered into one row, binned with
    array functions, and expanded to the bins, so the input is read once.
    """
    v = F.col(column)
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("w"))
    row = counts.agg(
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
        F.collect_list(F.struct(v.alias("v"), F.col("w"))).alias("vals"),
    ).where(F.col("lo").isNotNull())
    lo, hi = F.col("lo"), F.col("hi")
    diff = (hi - lo).cast("double")

    def bin_of(value):
        raw = F.floor((value - lo).cast("double") * F.lit(float(bins)) / diff) + F.lit(1)
        return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))

    per_bin = row.select("lo", "hi", "vals", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    in_bin = F.filter("vals", lambda e: bin_of(e["v"]) == F.col("bin"))
    total = F.aggregate(in_bin, F.lit(0).cast("long"), lambda acc, e: acc + e["w"])

    def edge(k):
        return lo.cast("double") + k * diff / F.lit(float(bins))

    return per_bin.select(
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin") - 1).alias("bin_lo"),
        edge(F.col("bin")).alias("bin_hi"),
        total.cast("long").alias(count_name),
    )


def length_histogram(lengths: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Histogram of trip lengths: ``bin, bin_lo, bin_hi, n_trips``."""
    return equal_width_histogram(lengths, "length", "n_trips", bins)


def length_count_histogram(distribution: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Histogram of the per-length trip counts: ``bin, bin_lo, bin_hi, n_values``.

    The series is the ``n_trips`` column of a length distribution, one value
    per length including zeros.
    """
    return equal_width_histogram(distribution, "n_trips", "n_values", bins)
