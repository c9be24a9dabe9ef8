"""The raw fix feed: schema, reader and the clean-fix rule.

A fix is *clean* when its order id and time are set and both coordinates are
set and finite.  Only clean fixes form trips; everything else is reported by
the quality operators.  Order ids compare exactly, so ``"abc "`` and
``"abc"`` are different trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gridtrail.functions.grid import is_finite

# The fix feed as the collector stores it, in arrival order.
PINGS_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("seq", LongType()),
        StructField("recv_ts", TimestampNTZType()),
    ]
)

PING_COLUMNS = [f.name for f in PINGS_SCHEMA.fields]

# The order of fixes within a trip: time, then device sequence, then position.
FIX_ORDER = ("ts", "seq", "lat", "lon")


def read_pings(spark: SparkSession, path: str) -> DataFrame:
    """Read the fix table with its declared schema (no inference pass)."""
    return spark.read.schema(PINGS_SCHEMA).parquet(path)


def clean_fix_condition() -> Column:
    """The clean-fix predicate over the raw feed's columns."""
    return (
        F.col("order_id").isNotNull()
        & F.col("ts").isNotNull()
        & is_finite("lat")
        & is_finite("lon")
    )


def project_fixes(pings: DataFrame, *keep: str) -> DataFrame:
    """Keep the columns trip work needs and those to ``keep``, renaming the order id to ``trip_id``."""
    return pings.select(
        F.col("order_id").cast("string").alias("trip_id"),
        "ts",
        "seq",
        "lat",
        "lon",
        *keep,
    )


def clean_fixes(pings: DataFrame, *keep: str) -> DataFrame:
    """Clean fixes as ``trip_id, ts, seq, lat, lon`` and columns to ``keep``; repeats are kept.

    The filter sits directly above the scan, so Spark pushes the null checks
    into the Parquet reader and only the needed columns are read.
    """
    return project_fixes(pings.where(clean_fix_condition()), *keep)


def fix_order_key() -> Column:
    """A struct whose natural ordering is the order of fixes within a trip."""
    return F.struct(*FIX_ORDER)
