"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are counted in slices of this width before any are put in order.
SLICE_WIDTH = 0.01


def group_medians(rows: DataFrame, keys: list[str], value: str, width: float = SLICE_WIDTH) -> DataFrame:
    """``*keys, median, size`` of a column's values; of an even number, the mean of the middle two.

    Counts per slice of values tell which slice holds the middle, and only that
    slice is put in order.  A group with a large share of all rows is thereby
    counted by many tasks, and none of them sorts the group.
    """
    counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "slice", F.floor(F.col(value) / width)
    )
    group = Window.partitionBy(*keys)
    slices = (
        counted.groupBy(*keys, "slice")
        .agg(F.sum("n").alias("held"))
        .withColumn("size", F.sum("held").over(group))
        .withColumn("before", F.sum("held").over(group.orderBy("slice")) - F.col("held"))
        .withColumn("lower", F.floor((F.col("size") - 1) / 2))
        .withColumn("upper", F.floor(F.col("size") / 2))
    )
    middle = slices.where("before <= upper AND before + held > lower")
    in_order = Window.partitionBy(*keys, "slice").orderBy(value)
    ranked = counted.join(middle, [*keys, "slice"]).withColumn(
        "upto", F.col("before") + F.sum("n").over(in_order)
    )
    halves = [F.min(F.when(F.col("upto") > F.col(side), F.col(value))) for side in ("lower", "upper")]
    return ranked.groupBy(*keys).agg(((halves[0] + halves[1]) / 2).alias("median"), F.max("size").alias("size"))
