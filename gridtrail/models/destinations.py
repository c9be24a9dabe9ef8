"""Destination models: per-axis tree ensembles that predict where a trip ends.

Each axis is modelled alone: latitude features predict the latitude label,
longitude features the longitude label.  Models are Spark ML estimators, so
fitting is distributed; the example table is checkpointed once (to the
shared ``spark.checkpoint.dir``) and every fit reads it from there, which
also cuts the lineage back to the raw fixes.  Independent fits run
concurrently from a small thread pool, the way Spark ML's own tuning runs
candidate models in parallel.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.config import GBT_ROUNDS, NUM_TREES
from gridtrail.models.examples import EVAL, TRAIN, UNUSED, per_axis_examples
from gridtrail.models.metrics import metrics_for_groups, r2, rmse

MODEL_SEED = 42
AXES = ("lat", "lon")
MODEL_KINDS = ("forest", "gbt")

# Fits that run at once.  A fit on few examples is a chain of short jobs whose
# time is mostly scheduling latency, so many in flight keep the cluster busy.
# Lower it where single fits fill the cluster: each caches its own training data.
FIT_PARALLELISM = 32

# Trips that one task of a sweep's fit reads.  A fit runs a hundred short jobs, and
# starting a task takes longer than a pass over thousands of trips.
TRIPS_PER_TASK = 100_000


# Splits from the root of a tree to its leaves, at most.
TREE_DEPTH = 5


def make_regressor(kind: str, seed: int = MODEL_SEED, depth: int = TREE_DEPTH):
    """A 20-tree random forest or 20-round squared-loss boosted-tree regressor."""
    if kind == "forest":
        return RandomForestRegressor(
            numTrees=NUM_TREES,
            maxDepth=depth,
            seed=seed,
            featuresCol="features_vec",
            labelCol="label",
        )
    if kind == "gbt":
        # The example table is already checkpointed, so the boosting loop does
        # not checkpoint its intermediate predictions again.
        return GBTRegressor(
            maxIter=GBT_ROUNDS,
            maxDepth=depth,
            lossType="squared",
            seed=seed,
            checkpointInterval=-1,
            featuresCol="features_vec",
            labelCol="label",
        )
    raise ValueError(f"unknown model kind {kind!r}")


def vectorize(df: DataFrame, column: str = "features") -> DataFrame:
    return df.withColumn("features_vec", array_to_vector(F.col(column)))


@dataclass(frozen=True)
class FitTask:
    kind: str
    axis: str
    front: int | None = None


def _run(tasks, fn, parallelism: int = FIT_PARALLELISM):
    if len(tasks) <= 1 or parallelism <= 1:
        return [fn(t) for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(fn, tasks))


def fit_and_predict(
    long_examples: DataFrame,
    kinds: tuple[str, ...] = MODEL_KINDS,
    axes: tuple[str, ...] = AXES,
    seed: int = MODEL_SEED,
) -> DataFrame:
    """Fit each kind per axis on ``train`` rows and predict the ``eval`` rows.

    ``long_examples`` has ``trip_id, split, axis, features, label``.  Returns
    ``trip_id, model, axis, label, prediction`` for the evaluation rows.
    With no training rows for an axis that axis has no predictions.
    """
    vec = vectorize(long_examples)
    tasks = [FitTask(k, a) for k in kinds for a in axes]

    def run(task: FitTask):
        train = vec.where((F.col("split") == TRAIN) & (F.col("axis") == task.axis))
        if train.isEmpty():
            return None
        model = make_regressor(task.kind, seed).fit(train)
        evaluation = vec.where((F.col("split") == EVAL) & (F.col("axis") == task.axis))
        return model.transform(evaluation).select(
            "trip_id", F.lit(task.kind).alias("model"), "axis", "label", "prediction"
        )

    parts = [p for p in _run(tasks, run) if p is not None]
    if not parts:
        return long_examples.sparkSession.createDataFrame(
            [], "trip_id string, model string, axis string, label double, prediction double"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_counts(long_examples: DataFrame) -> DataFrame:
    """Per axis: ``n_train`` and ``n_eval`` example counts (one row per axis)."""
    return long_examples.agg(
        *[
            F.count_if((F.col("axis") == a) & (F.col("split") == s)).alias(f"{s}_{a}")
            for a in AXES
            for s in (TRAIN, EVAL)
        ]
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("axis"),
                        F.col(f"{TRAIN}_{a}").cast("long").alias("n_train"),
                        F.col(f"{EVAL}_{a}").cast("long").alias("n_eval"),
                    )
                    for a in AXES
                ]
            )
        )
    )


def compare_models(long_examples: DataFrame, seed: int = MODEL_SEED) -> DataFrame:
    """``model, axis, n_train, n_eval, rmse, r2`` for forest and GBT per axis."""
    predictions = fit_and_predict(long_examples, seed=seed)
    groups = [{"model": k, "axis": a} for k in MODEL_KINDS for a in AXES]
    metrics = metrics_for_groups(predictions, groups, count_name="n_scored")
    counts = split_counts(long_examples)
    return metrics.join(counts, "axis").select(
        "model", "axis", "n_train", "n_eval", "rmse", "r2"
    )


def prefix_sweep(
    trips_with_split: DataFrame,
    fronts: range,
    seed: int = MODEL_SEED,
    parallelism: int = FIT_PARALLELISM,
    trips_per_task: int = TRIPS_PER_TASK,
) -> DataFrame:
    """Repeat the four-model comparison for every prefix length in ``fronts``.

    ``trips_with_split`` has ``trip_id, split, path_lat, path_lon, label_lat,
    label_lon`` for the long trips (already checkpointed by the caller).  One
    split serves every prefix length.  The examples of each axis are checkpointed
    in as few parts as ``trips_per_task`` allows; cached ones would draw the tasks
    of all fits to the executors that hold them.  Each fit is scored by a one-row
    distributed aggregate over its evaluation predictions, computed in the
    fitting thread; the result is ``front, model, axis, n_train, n_eval,
    rmse, r2``.
    """
    known = trips_with_split.where(F.col("split").isin(TRAIN, EVAL))
    counts = {r["split"]: r["count"] for r in known.groupBy("split").count().collect()}
    n_train, n_eval = counts.get(TRAIN, 0), counts.get(EVAL, 0)
    parts = math.ceil((n_train + n_eval) / trips_per_task) or 1
    examples = {
        axis: known.select("split", F.col(f"path_{axis}").alias("path"), F.col(f"label_{axis}").alias("label"))
        .repartition(parts)
        .checkpoint()
        for axis in AXES
    }
    tasks = [FitTask(k, a, f) for f in fronts for k in MODEL_KINDS for a in AXES]

    def run(task: FitTask):
        row = (task.front, task.kind, task.axis, n_train, n_eval)
        if n_train == 0 or n_eval == 0:
            return *row, None, None
        data = examples[task.axis].select(
            "split", "label", array_to_vector(F.slice("path", 1, task.front)).alias("features_vec")
        )
        model = make_regressor(task.kind, seed).fit(data.where(F.col("split") == TRAIN))
        scored = model.transform(data.where(F.col("split") == EVAL))
        e = F.col("prediction") - F.col("label")
        return *row, *scored.agg(rmse(e), r2(e, F.col("label"))).first()

    rows = _run(tasks, run, parallelism)
    return trips_with_split.sparkSession.createDataFrame(
        rows,
        "front int, model string, axis string, n_train long, n_eval long, rmse double, r2 double",
    )


def tune_depth(
    long_examples: DataFrame, depths: tuple[int, ...], seed: int = MODEL_SEED
) -> DataFrame:
    """Forests of several depths, of which the part of the split named ``unused`` chooses one per axis.

    Returns ``axis, max_depth, n_train, n_valid, n_eval, valid_rmse, chosen,
    eval_rmse``.  Only the chosen forests see evaluation trips.  Ties go to the
    smaller depth; without train or validation trips none is chosen.
    """
    vec = vectorize(long_examples)
    counts = {
        (r["axis"], r["split"]): r["count"] for r in vec.groupBy("axis", "split").count().collect()
    }

    def error(model, axis: str, split: str) -> float | None:
        part = vec.where((F.col("split") == split) & (F.col("axis") == axis))
        return model.transform(part).agg(rmse(F.col("prediction") - F.col("label"))).first()[0]

    def fit(task: tuple[str, int]):
        axis, depth = task
        if not (counts.get((axis, TRAIN)) and counts.get((axis, UNUSED))):
            return None, None
        train = vec.where((F.col("split") == TRAIN) & (F.col("axis") == axis))
        model = make_regressor("forest", seed, depth).fit(train)
        return model, error(model, axis, UNUSED)

    tasks = [(axis, depth) for axis in AXES for depth in depths]
    fitted = dict(zip(tasks, _run(tasks, fit)))
    rows = []
    for axis in AXES:
        tried = [(fitted[axis, depth][1], depth) for depth in depths if fitted[axis, depth][0]]
        best = min(tried)[1] if tried else None
        sizes = [counts.get((axis, split), 0) for split in (TRAIN, UNUSED, EVAL)]
        for depth in depths:
            model, valid = fitted[axis, depth]
            held_out = error(model, axis, EVAL) if depth == best else None
            rows.append((axis, depth, *sizes, valid, depth == best, held_out))
    return long_examples.sparkSession.createDataFrame(
        rows,
        "axis string, max_depth int, n_train long, n_valid long, n_eval long, valid_rmse double, "
        "chosen boolean, eval_rmse double",
    )


def backtest(long_examples: DataFrame, seed: int = MODEL_SEED) -> DataFrame:
    """Each week's trips forecast by forests fitted on the trips that ended before the week.

    ``long_examples`` has ``axis, features, label, week_start`` (the Monday of
    the week in which the trip starts) and ``end_date``.  Returns ``week_start,
    axis, n_train, n_eval, rmse, baseline_rmse`` for every week with trips but
    the first; the baseline predicts the mean label of the train trips.  Both
    errors are null without train trips.
    """
    vec = vectorize(long_examples)
    weeks = sorted(r[0] for r in vec.select("week_start").distinct().collect())

    def run(task):
        week, axis = task
        of_axis = vec.where(F.col("axis") == axis)
        train = of_axis.where(F.col("end_date") < F.lit(week))
        evaluation = of_axis.where(F.col("week_start") == F.lit(week))
        n_train, mean = train.agg(F.count(F.lit(1)), F.avg("label")).first()
        if not n_train:
            return week, axis, 0, evaluation.count(), None, None
        scored = make_regressor("forest", seed).fit(train).transform(evaluation)
        errors = [rmse(F.lit(p) - F.col("label")) for p in (F.col("prediction"), mean)]
        return week, axis, n_train, *scored.agg(F.count(F.lit(1)), *errors).first()

    rows = _run([(week, axis) for week in weeks[1:] for axis in AXES], run)
    return long_examples.sparkSession.createDataFrame(
        rows,
        "week_start date, axis string, n_train long, n_eval long, rmse double, baseline_rmse double",
    )


def fit_axis_forests(long_examples: DataFrame, seed: int = MODEL_SEED) -> dict:
    """One fitted forest per axis, trained on the ``train`` rows; none without such rows."""
    vec = vectorize(long_examples)
    if vec.where(F.col("split") == TRAIN).isEmpty():
        return {}

    def run(axis: str):
        train = vec.where((F.col("split") == TRAIN) & (F.col("axis") == axis))
        return axis, make_regressor("forest", seed).fit(train)

    return dict(_run(list(AXES), run))


def score_trips(models: dict, features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``trip_id``, columns to ``keep``, ``pred_lat, pred_lon`` for trips with ``features_lat``/``features_lon``."""
    if not models:
        empty = [F.lit(None).cast("double").alias(f"pred_{axis}") for axis in AXES]
        return features.select("trip_id", *keep, *empty).limit(0)
    out = features
    for axis in AXES:
        vec = out.withColumn("features_vec", array_to_vector(F.col(f"features_{axis}")))
        out = (
            models[axis]
            .transform(vec)
            .withColumnRenamed("prediction", f"pred_{axis}")
            .drop("features_vec")
        )
    return out.select("trip_id", *keep, "pred_lat", "pred_lon")


def sector_examples(examples: DataFrame, label_sector: str = "label_sector") -> DataFrame:
    """Examples with one 6-value feature vector: first 3 lat then first 3 lon entries."""
    return examples.withColumn(
        "features_vec", array_to_vector(F.concat("features_lat", "features_lon"))
    )


def classify_sectors(examples: DataFrame, seed: int = MODEL_SEED) -> DataFrame:
    """Fit a 20-tree forest classifier on train trips and predict eval trips.

    ``examples`` has ``trip_id, split, features_lat, features_lon,
    label_sector``.  Labels are indexed from the train trips only, so the
    classes are exactly the sectors seen in training, however many.
    Returns ``trip_id, label_sector, predicted_sector``.
    """
    vec = sector_examples(examples).withColumn("label_str", F.col("label_sector").cast("string"))
    train = vec.where(F.col("split") == TRAIN)
    evaluation = vec.where(F.col("split") == EVAL)
    spark = examples.sparkSession
    if train.isEmpty():
        return spark.createDataFrame([], "trip_id string, label_sector int, predicted_sector int")
    indexer = StringIndexer(inputCol="label_str", outputCol="label_idx").fit(train)
    forest = RandomForestClassifier(
        numTrees=NUM_TREES, seed=seed, featuresCol="features_vec", labelCol="label_idx"
    ).fit(indexer.transform(train))
    to_label = IndexToString(
        inputCol="prediction", outputCol="predicted_str", labels=indexer.labels
    )
    scored = to_label.transform(forest.transform(evaluation))
    return scored.select(
        "trip_id",
        F.col("label_sector").cast("int").alias("label_sector"),
        F.col("predicted_str").cast("int").alias("predicted_sector"),
    )


def sector_scores(examples: DataFrame, seed: int = MODEL_SEED) -> tuple:
    """``n_train, n_eval, n_classes, n_unseen, accuracy`` of the sector classifier.

    The accuracy is null without train or evaluation trips.
    """
    classes = examples.groupBy("label_sector").agg(
        F.count_if(F.col("split") == TRAIN).alias("n_train"),
        F.count_if(F.col("split") == EVAL).alias("n_eval"),
    )
    unseen = F.when(F.col("n_train") == 0, F.col("n_eval")).otherwise(0)
    counts = classes.agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_train", "n_eval")],
        F.count_if(F.col("n_train") > 0),
        F.coalesce(F.sum(unseen), F.lit(0)),
    ).first()
    right = (F.col("predicted_sector") == F.col("label_sector")).cast("double")
    return *counts, classify_sectors(examples, seed).agg(F.avg(right)).first()[0]


def regress_sectors(examples: DataFrame, seed: int = MODEL_SEED) -> DataFrame:
    """Regress the sector number with a 20-tree forest; ``trip_id, label, prediction``."""
    vec = sector_examples(examples).withColumn("label", F.col("label_sector").cast("double"))
    train = vec.where(F.col("split") == TRAIN)
    spark = examples.sparkSession
    if train.isEmpty():
        return spark.createDataFrame([], "trip_id string, label double, prediction double")
    model = make_regressor("forest", seed).fit(train)
    return model.transform(vec.where(F.col("split") == EVAL)).select(
        "trip_id", "label", "prediction"
    )


def long_format(examples: DataFrame) -> DataFrame:
    return per_axis_examples(examples)
