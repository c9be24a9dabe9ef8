"""How long a trip will still take, told from its beginning."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_FRONT, DEFAULT_GRID, Grid
from gridtrail.functions.time import seconds_between
from gridtrail.models.destinations import MODEL_SEED, make_regressor
from gridtrail.models.examples import EVAL, TRAIN, long_trips, with_split
from gridtrail.operators.path_entries import path_entries


def arrival_examples(fixes: DataFrame, front: int = DEFAULT_FRONT, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``trip_id, split, at_ts, features, label`` of long trips.

    ``at_ts`` is when the trip enters the last of its first ``front`` cells.  The features are these cells
    per axis, the seconds driven so far and the hour of day; the label is the seconds still to drive.
    """
    begun = long_trips(path_entries(fixes, grid)).where(F.col("position") < front)
    cells = F.sort_array(F.collect_list(F.struct("position", "y", "x")))
    starts = begun.groupBy("trip_id").agg(cells.alias("cells"), F.max("ts").alias("at_ts"))
    spans = fixes.groupBy("trip_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    known = [F.transform(F.col(f"cells.{axis}"), lambda v: v / F.lit(grid.scale)) for axis in ("y", "x")]
    so_far = F.array(seconds_between("first_ts", "at_ts"), F.hour("at_ts").cast("double"))
    return with_split(starts.join(spans, "trip_id")).select(
        "trip_id", "split", "at_ts", F.concat(*known, so_far).alias("features"),
        seconds_between("at_ts", "last_ts").alias("label"),
    )


def forecast_arrivals(examples: DataFrame, seed: int = MODEL_SEED) -> DataFrame:
    """``trip_id, at_ts, remaining_s, pred_s`` of evaluation trips, from a forest fitted on train trips.

    Without train trips the forecasts are null.
    """
    vectors = examples.withColumn("features_vec", array_to_vector("features"))
    train, asked = (vectors.where(F.col("split") == part) for part in (TRAIN, EVAL))
    if train.isEmpty():
        scored = asked.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = make_regressor("forest", seed).fit(train).transform(asked)
    return scored.select("trip_id", "at_ts", F.col("label").alias("remaining_s"), F.col("prediction").alias("pred_s"))
