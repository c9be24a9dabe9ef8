"""Destination-prediction jobs; each takes ``(spark, tables_dir)``.

The pipeline: clean fixes -> compressed trips -> trips of length >= 50 ->
seeded split -> per-axis features and labels -> Spark ML tree ensembles ->
metrics.  The long-trip table is checkpointed once per job, so every model
fit reads a small materialised table instead of recomputing the trips.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.config import (
    DEFAULT_BACK,
    DEFAULT_FRONT,
    DEFAULT_GRID,
    DEFAULT_MIDDLE,
    MIN_TRAINING_LENGTH,
    Grid,
)
from gridtrail.functions.grid import cell_index, in_grid, sector
from gridtrail.functions.windows import feature_positions
from gridtrail.models import arrivals, destinations, similar_trips
from gridtrail.models.metrics import metrics_for_groups
from gridtrail.models.examples import (
    EVAL,
    TRAIN,
    long_trips,
    per_axis_examples,
    training_examples as build_examples,
    with_split,
)
from gridtrail.operators import trips
from gridtrail.plans.trips import load_fixes
from gridtrail.sources import tables

# Prefix lengths of the sweep: the first 1 to 49 compressed entries.
SWEEP_FRONTS = range(1, 50)

# Windows that are compared with each other: 3 front entries, a middle window of
# size 6 (5 values) and 2 back entries.  Each has its first position (from 1) and
# its size within the values of all three joined.
COMPARED_SIZES = {"front": 3, "middle": 6, "back": 2}
COMPARED_WINDOWS = {"front": (1, 3), "middle": (4, 5), "back": (9, 2), "all": (1, 10)}

# Scales of the grids that are compared as classes of destinations.
COMPARED_SCALES = (1000, 500, 200, 100)

# Depths of the trees that are compared with each other.
COMPARED_DEPTHS = (2, 5, 10)

# Path entries by which the beginnings of two trips are compared.
COMPARED_ENTRIES = 49


def _compressed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.compressed_trips(load_fixes(spark, tables_dir))


def _windowed(
    spark: SparkSession,
    tables_dir: str,
    front: int = DEFAULT_FRONT,
    back: int = DEFAULT_BACK,
    middle: int = DEFAULT_MIDDLE,
) -> DataFrame:
    """Trips whose paths hold the entries of the feature windows and no others."""
    return trips.windowed_trips(
        load_fixes(spark, tables_dir), lambda n: feature_positions(n, front, back, middle)
    )


def _long_trips_with_split(spark: SparkSession, tables_dir: str, **windows: int) -> DataFrame:
    """Feature windows of long trips with their split, checkpointed for repeated model fits."""
    trips_df = with_split(long_trips(_windowed(spark, tables_dir, **windows)))
    return trips_df.checkpoint(eager=True)


def _examples(long_split: DataFrame) -> DataFrame:
    return build_examples(long_split).drop("bucket")


def training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First three compressed entries per axis and the raw destination, long trips only."""
    return build_examples(_windowed(spark, tables_dir)).select(
        "trip_id", "features_lat", "features_lon", "label_lat", "label_lon"
    )


def three_way_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, unused or eval part of every long trip, by a seeded hash of its id."""
    return with_split(long_trips(_compressed(spark, tables_dir))).select("trip_id", "bucket", "split")


def mean_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of predicting each axis as the mean train label: the floor to beat."""
    long = with_split(long_trips(_compressed(spark, tables_dir))).select(
        "split",
        F.inline(
            F.array(
                F.struct(F.lit("lat").alias("axis"), F.col("label_lat").alias("label")),
                F.struct(F.lit("lon").alias("axis"), F.col("label_lon").alias("label")),
            )
        ),
    )
    means = {
        a: long.agg(F.avg(F.when((F.col("split") == TRAIN) & (F.col("axis") == a), F.col("label")))).scalar()
        for a in destinations.AXES
    }
    rows = []
    aggs = []
    for a in destinations.AXES:
        is_train = (F.col("split") == TRAIN) & (F.col("axis") == a)
        is_eval = (F.col("split") == EVAL) & (F.col("axis") == a)
        e = F.when(is_eval, F.col("label") - means[a])
        lab = F.when(is_eval, F.col("label"))
        aggs += [
            F.count_if(is_train).alias(f"n_train_{a}"),
            F.count_if(is_eval).alias(f"n_eval_{a}"),
            F.avg(F.when(is_train, F.col("label"))).alias(f"mean_{a}"),
            F.sqrt(F.avg(e * e)).alias(f"rmse_{a}"),
            F.when(F.var_pop(lab) > 0, F.lit(1.0) - F.avg(e * e) / F.var_pop(lab)).alias(f"r2_{a}"),
        ]
        rows.append(
            F.struct(
                F.lit(a).alias("axis"),
                F.col(f"n_train_{a}").cast("long").alias("n_train"),
                F.col(f"n_eval_{a}").cast("long").alias("n_eval"),
                F.col(f"mean_{a}").alias("mean_train"),
                F.col(f"rmse_{a}").alias("rmse"),
                F.col(f"r2_{a}").alias("r2"),
            )
        )
    return long.agg(*aggs).select(F.inline(F.array(*rows)))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and R-squared of the trip's origin as a stand-in destination prediction."""
    rolled = trips.trip_rollup(load_fixes(spark, tables_dir))
    evaluation = with_split(rolled.where(F.col("length") >= MIN_TRAINING_LENGTH)).where(
        F.col("split") == EVAL
    )
    long = evaluation.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("lat").alias("axis"),
                    F.col("last.lat").alias("label"),
                    F.col("first.lat").alias("prediction"),
                ),
                F.struct(
                    F.lit("lon").alias("axis"),
                    F.col("last.lon").alias("label"),
                    F.col("first.lon").alias("prediction"),
                ),
            )
        )
    )
    return metrics_for_groups(long, [{"axis": a} for a in destinations.AXES], count_name="n")


def _predictions(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    long = per_axis_examples(_examples(_long_trips_with_split(spark, tables_dir)))
    preds = destinations.fit_and_predict(long, kinds=(kind,))
    return preds.select("trip_id", "axis", "label", "prediction")


def forest_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-axis 20-tree forests fitted on train trips, predicting eval destinations."""
    return _predictions(spark, tables_dir, "forest")


def gbt_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-axis 20-round boosted trees fitted on train trips, predicting eval destinations."""
    return _predictions(spark, tables_dir, "gbt")


def destination_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a destination for every trip with at least three compressed entries."""
    windowed = _windowed(spark, tables_dir).checkpoint(eager=True)
    long_split = with_split(long_trips(windowed))
    models = destinations.fit_axis_forests(per_axis_examples(_examples(long_split)))
    scorable = build_examples(windowed, min_length=DEFAULT_FRONT)
    return destinations.score_trips(models, scorable)


def fit_destination_forests(spark: SparkSession, tables_dir: str) -> dict:
    """The forests of :func:`forest_destination` by axis; none without train trips."""
    return destinations.fit_axis_forests(per_axis_examples(_examples(_long_trips_with_split(spark, tables_dir))))


def _experiment_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = per_axis_examples(_examples(_long_trips_with_split(spark, tables_dir)))
    return destinations.compare_models(long)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest and GBT per axis, fitted and evaluated on one shared split."""
    return _experiment_metrics(spark, tables_dir)


def destination_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest and GBT per axis on one held-out split, written as a metrics table."""
    metrics = _experiment_metrics(spark, tables_dir)
    return tables.replace_table(metrics, tables.table_dir(spark, "destination_metrics"))


def prefix_length_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-model comparison for prefix lengths 1 to 49, written as a series table."""
    long_split = _long_trips_with_split(spark, tables_dir, front=max(SWEEP_FRONTS))
    metrics = destinations.prefix_sweep(long_split, SWEEP_FRONTS)
    return tables.replace_table(metrics, tables.table_dir(spark, "prefix_sweep_metrics"))


def window_position_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models trained on the start, the middle, the end or all of these, as a metrics table.

    The back window holds the truncated destination itself: its error is a floor
    to compare the others with.
    """
    examples = _examples(_long_trips_with_split(spark, tables_dir, **COMPARED_SIZES))
    parts = []
    for window, (start, size) in COMPARED_WINDOWS.items():
        part = per_axis_examples(examples).withColumn("features", F.slice("features", start, size))
        parts.append(
            destinations.compare_models(part).select(
                F.lit(window).alias("window"),
                "model",
                "axis",
                F.lit(size).alias("n_features"),
                "n_train",
                "n_eval",
                "rmse",
                "r2",
            )
        )
    metrics = reduce(DataFrame.unionByName, parts)
    return tables.replace_table(metrics, tables.table_dir(spark, "window_position_metrics"))


def destination_model_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree depth of the destination forests, chosen on trips kept out of training and evaluation."""
    long = per_axis_examples(_examples(_long_trips_with_split(spark, tables_dir)))
    return destinations.tune_depth(long, COMPARED_DEPTHS)


def destination_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of destination forests on each week's trips, learning from earlier trips only."""
    long = per_axis_examples(build_examples(_windowed(spark, tables_dir)))
    start = F.col("start_ts").cast("date")
    dated = long.select(
        "axis",
        "features",
        "label",
        F.date_sub(start, F.weekday(start)).alias("week_start"),
        F.col("end_ts").cast("date").alias("end_date"),
    )
    return destinations.backtest(dated.checkpoint())


def similar_trip_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations of evaluation trips, from the train trips that began most like them."""
    long_split = _long_trips_with_split(spark, tables_dir, front=COMPARED_ENTRIES)
    cells = [
        F.transform(f"path_{axis}", lambda v: F.round(v * DEFAULT_GRID.scale).cast("int")).alias(f"cells_{axis}")
        for axis in destinations.AXES
    ]
    begun = long_split.select("trip_id", "split", "label_lat", "label_lon", *cells)
    return similar_trips.forecast_from_similar(
        begun.where(F.col("split") == EVAL), begun.where(F.col("split") == TRAIN)
    )


def arrival_time_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds that evaluation trips will still take, forecast when they enter their third cell."""
    return arrivals.forecast_arrivals(arrivals.arrival_examples(load_fixes(spark, tables_dir)).checkpoint())


def metric_series(metrics: DataFrame, front: int) -> DataFrame:
    """Long series ``metric, model, axis, front, value`` from model metrics."""
    return metrics.select(
        "model",
        "axis",
        F.inline(
            F.array(
                F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
                F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("value")),
            )
        ),
    ).select("metric", "model", "axis", F.lit(front).cast("int").alias("front"), "value")


def metric_series_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination-model metrics written as a long metric series table and read back."""
    series = metric_series(_experiment_metrics(spark, tables_dir), DEFAULT_FRONT)
    return tables.replace_table(series, tables.table_dir(spark, "metric_series"))


def _sector_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_sectors(_examples(_long_trips_with_split(spark, tables_dir)), DEFAULT_GRID)


def _with_sectors(examples: DataFrame, grid: Grid) -> DataFrame:
    """Examples that end inside the grid, with the sector they end in."""
    y = cell_index("label_lat", grid.scale)
    x = cell_index("label_lon", grid.scale)
    return examples.where(in_grid(y, x, grid)).withColumn(
        "label_sector", sector(y, x, grid).cast("int")
    )


def sector_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination sector of eval trips from a 20-tree forest classifier."""
    return destinations.classify_sectors(_sector_examples(spark, tables_dir))


def sector_classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the destination-sector classifier."""
    examples = _sector_examples(spark, tables_dir)
    preds = destinations.classify_sectors(examples)
    train = examples.where(F.col("split") == TRAIN)
    n_train = train.agg(F.count(F.lit(1))).scalar()
    n_classes = train.agg(F.countDistinct("label_sector")).scalar()
    return preds.agg(
        F.count(F.lit(1)).alias("n_eval"),
        F.avg((F.col("predicted_sector") == F.col("label_sector")).cast("double")).alias("accuracy"),
    ).select(
        n_train.cast("long").alias("n_train"),
        F.col("n_eval").cast("long"),
        n_classes.cast("long").alias("n_classes"),
        "accuracy",
    )


def sector_grid_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the sector classifier on ever coarser grids.

    Fewer classes are easier to learn: ``n_unseen`` counts evaluation trips that
    end in a sector where no train trip does, which no model can get right.
    """
    examples = _examples(_long_trips_with_split(spark, tables_dir))
    rows = [
        (scale, *destinations.sector_scores(_with_sectors(examples, DEFAULT_GRID.with_scale(scale))))
        for scale in COMPARED_SCALES
    ]
    return spark.createDataFrame(
        rows,
        "scale int, n_train long, n_eval long, n_classes long, n_unseen long, accuracy double",
    )


def sector_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric destination sector of eval trips from a 20-tree forest regressor."""
    return destinations.regress_sectors(_sector_examples(spark, tables_dir))
