"""Reference routes: one row per route with its points per axis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A reference route; the two arrays are read independently, per axis.
ROUTES_SCHEMA = StructType(
    [
        StructField("route_id", LongType()),
        StructField("route_name", StringType()),
        StructField("lat", ArrayType(DoubleType())),
        StructField("lon", ArrayType(DoubleType())),
        StructField("updated_ts", TimestampNTZType()),
    ]
)

# The route planned for an order, which holds from ``plan_ts`` on.
ROUTE_PLANS_SCHEMA = StructType(
    [
        StructField("route_id", LongType()),
        StructField("order_id", StringType()),
        StructField("plan_ts", TimestampNTZType()),
        StructField("lat", ArrayType(DoubleType())),
        StructField("lon", ArrayType(DoubleType())),
    ]
)


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROUTES_SCHEMA).parquet(path)


def read_route_plans(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROUTE_PLANS_SCHEMA).parquet(path)
