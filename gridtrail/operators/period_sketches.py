"""Trips and delays of any period, from one small stored summary per day.

A summary holds the day's number of fixes, a HyperLogLog sketch of its trips and a KLL sketch of
the delays with which its fixes arrived.  Sketches of several days merge into that of the
period, so no period is ever counted from its fixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.functions.time import seconds_between
from gridtrail.sources.pings import clean_fix_condition

PERIOD_DAYS = (1, 7, 30)

# 2**14 registers count trips to within 5% far more surely than the usual 2**12.
TRIP_SKETCH_LOG_SIZE = 14
# Keeps the rank of a delay within half a percent, well inside one percent.
DELAY_SKETCH_SIZE = 800
QUANTILES = {"delay_p50": 0.5, "delay_p95": 0.95}


def daily_summaries(pings: DataFrame) -> DataFrame:
    """``day, n_fixes, trips, delays`` for every calendar day with clean fixes; the last two are sketches."""
    clean = pings.where(clean_fix_condition())
    return clean.groupBy(F.col("ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.hll_sketch_agg("order_id", TRIP_SKETCH_LOG_SIZE).alias("trips"),
        F.kll_sketch_agg_double(seconds_between("ts", "recv_ts"), DELAY_SKETCH_SIZE).alias("delays"),
    )


def period_report(summaries: DataFrame, periods: tuple[int, ...] = PERIOD_DAYS) -> DataFrame:
    """``end_day, days, n_fixes, approx_trips, delay_p50, delay_p95`` of the periods that end on each summarised day.

    Every summary goes to the periods it belongs to; those that end on a day without fixes are left out.
    """
    spans = F.explode(F.array(*[F.lit(days) for days in periods])).alias("days")
    given = summaries.select("*", spans).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("later")
    ).withColumn("end_day", F.date_add("day", F.col("later")))
    held = given.join(summaries.select(F.col("day").alias("end_day")), "end_day", "left_semi")
    merged = held.groupBy("end_day", "days").agg(
        F.sum("n_fixes").alias("n_fixes"), F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("approx_trips"),
        F.kll_merge_agg_double("delays", DELAY_SKETCH_SIZE).alias("delays"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("end_day", "days", "n_fixes", "approx_trips", *quantiles)
