"""Training examples and the seeded train / unused / evaluation split.

An example is a compressed trip of at least ``MIN_TRAINING_LENGTH`` entries:
its first entries per axis are the features and the raw coordinates of its
last fix are the labels.  The split hashes the trip id, so it depends on
nothing but the id: not on partitioning, run or the other trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrail.config import MIN_TRAINING_LENGTH, SPLIT_BOUNDS, SPLIT_SEED

TRAIN, UNUSED, EVAL = "train", "unused", "eval"


def split_bucket(trip_id: Column | str, seed: int = SPLIT_SEED) -> Column:
    """Bucket 0..99 of a trip: the first 8 hex digits of ``md5('<seed>:' || id)`` mod 100."""
    t = F.col(trip_id) if isinstance(trip_id, str) else trip_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), t))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(100)).cast("int")


def split_name(bucket: Column | str, bounds: tuple[int, int] = SPLIT_BOUNDS) -> Column:
    """``train`` below the first bound, ``unused`` below the second, else ``eval``."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return (
        F.when(b < F.lit(bounds[0]), F.lit(TRAIN))
        .when(b < F.lit(bounds[1]), F.lit(UNUSED))
        .otherwise(F.lit(EVAL))
    )


def with_split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``bucket`` and ``split`` to a table keyed by ``trip_id``."""
    return df.withColumn("bucket", split_bucket("trip_id", seed)).withColumn(
        "split", split_name("bucket")
    )


def long_trips(compressed: DataFrame, min_length: int = MIN_TRAINING_LENGTH) -> DataFrame:
    return compressed.where(F.col("length") >= F.lit(min_length))


def training_examples(windowed: DataFrame, min_length: int = MIN_TRAINING_LENGTH) -> DataFrame:
    """``trip_id, features_lat, features_lon, label_lat, label_lon`` for long trips.

    ``windowed`` holds trips whose paths are already reduced to the feature
    windows; columns that it has beside those are kept.
    """
    return long_trips(windowed, min_length).withColumnsRenamed(
        {"path_lat": "features_lat", "path_lon": "features_lon"}
    ).drop("length")


def per_axis_examples(examples: DataFrame) -> DataFrame:
    """One row per trip and axis: ``trip_id, axis, features, label`` (plus other columns)."""
    keep = [c for c in examples.columns if c not in ("features_lat", "features_lon", "label_lat", "label_lon")]
    rows = F.array(
        F.struct(
            F.lit("lat").alias("axis"),
            F.col("features_lat").alias("features"),
            F.col("label_lat").alias("label"),
        ),
        F.struct(
            F.lit("lon").alias("axis"),
            F.col("features_lon").alias("features"),
            F.col("label_lon").alias("label"),
        ),
    )
    return examples.select(*keep, F.inline(rows))
