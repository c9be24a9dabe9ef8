"""How many trips are under way, minute by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrail.functions.time import epoch_seconds
from gridtrail.sources.csv_lines import epoch_to_timestamp_ntz

DAY_MINUTES = 1440


def active_trips(fixes: DataFrame) -> DataFrame:
    """``minute, n_active, n_started, n_ended`` for every calendar minute with a trip under way.

    A trip is under way from its first to its last fix.  Starts and ends are counted per minute;
    every day sums up its own minutes, and a table with one row per day carries the trips that
    are still under way over midnight.
    """
    spans = fixes.groupBy("trip_id").agg(F.min("ts").alias("started"), F.max("ts").alias("ended"))
    minutes = [F.floor(epoch_seconds(c) / 60) for c in ("started", "ended")]
    events = spans.select(
        F.inline(F.array(
            F.struct(minutes[0].alias("minute"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
            F.struct(minutes[1].alias("minute"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
        ))
    )
    day = F.floor(F.col("minute") / DAY_MINUTES).alias("day")
    counted = events.groupBy("minute").agg(F.sum("started").alias("n_started"), F.sum("ended").alias("n_ended"))
    counted = counted.select("*", day)
    changes = counted.groupBy("day").agg(F.sum(F.col("n_started") - F.col("n_ended")).alias("change"))
    # One row per day with starts or ends; days between them have the trips that go on.
    in_order = Window.orderBy("day")
    carried = changes.select(
        "day", (F.sum("change").over(in_order) - F.col("change")).alias("carried"),
        F.sum("change").over(in_order).alias("going_on"), F.lead("day").over(in_order).alias("next"),
    )
    between = carried.where("going_on > 0 AND next > day + 1").select(
        F.explode(F.sequence(F.col("day") + 1, F.col("next") - 1)).alias("day"), F.col("going_on").alias("carried")
    )
    days = carried.select("day", "carried").unionByName(between)
    clock = days.select(
        "day", "carried", F.explode(F.sequence(F.lit(0), F.lit(DAY_MINUTES - 1))).alias("at")
    ).select("day", "carried", (F.col("day") * DAY_MINUTES + F.col("at")).alias("minute"))
    joined = clock.join(counted.drop("day"), "minute", "left").fillna(0, ["n_started", "n_ended"])
    so_far = Window.partitionBy("day").orderBy("minute")
    running = F.sum(F.col("n_started") - F.col("n_ended")).over(so_far)
    return joined.withColumn("n_active", F.col("carried") + running + F.col("n_ended")).where("n_active > 0").select(
        epoch_to_timestamp_ntz(F.col("minute") * 60).alias("minute"), "n_active", "n_started", "n_ended"
    )
