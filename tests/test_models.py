"""Metrics, the seeded split and model sanity on examples the tests build."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtrail.config import DEFAULT_GRID
from gridtrail.functions.dtw import paired_distances
from gridtrail.models import destinations, similar_trips
from gridtrail.models.examples import split_bucket, with_split
from gridtrail.models.metrics import metrics_for_groups, regression_metrics
from gridtrail.plans import models as model_jobs
from gridtrail.plans import trips as trip_jobs
from gridtrail.sources import tables
from tests.helpers import cost_matrix


def test_metrics_example_and_constant_labels(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1.0), ("a", 2.0, 2.0), ("a", 3.0, 3.0), ("a", 4.0, 6.0), ("b", 5.0, 4.0), ("b", 5.0, 6.0)],
        "g string, label double, prediction double",
    )
    rows = {r["g"]: r for r in regression_metrics(df, ["g"]).collect()}
    assert math.isclose(rows["a"]["rmse"], 1.0) and math.isclose(rows["a"]["r2"], 0.2)
    assert rows["b"]["r2"] is None
    empty = metrics_for_groups(df.where("false"), [{"g": "a"}])
    assert [(r["g"], r["n"], r["rmse"], r["r2"]) for r in empty.collect()] == [("a", 0, None, None)]


def test_split_is_a_pure_function_of_the_id(spark):
    ids = spark.range(2000).select(F.concat(F.lit("trip-"), F.col("id").cast("string")).alias("trip_id"))
    a = {r["trip_id"]: (r["bucket"], r["split"]) for r in with_split(ids).collect()}
    b = {r["trip_id"]: (r["bucket"], r["split"]) for r in with_split(ids.repartition(5)).collect()}
    assert a == b
    shares = {s: sum(1 for v in a.values() if v[1] == s) / len(a) for s in ("train", "unused", "eval")}
    assert 0.6 < shares["train"] < 0.8 and 0.12 < shares["unused"] < 0.28 and 0.05 < shares["eval"] < 0.15
    bucket = spark.createDataFrame([("abc",)], "t string").select(split_bucket("t")).first()[0]
    assert bucket == int("7461d5e0", 16) % 100


def _made_up_examples(spark, n=240, seed=7):
    # Made-up trips for the test: the destination is a noisy function of the features.
    rnd = random.Random(seed)
    rows = []
    for k in range(n):
        f_lat = [34.2 + rnd.random() * 0.09 for _ in range(3)]
        f_lon = [108.91 + rnd.random() * 0.09 for _ in range(3)]
        rows.append(
            (f"trip-{k}", f_lat, f_lon, f_lat[-1] + 0.002 * rnd.random(), f_lon[-1] + 0.002 * rnd.random())
        )
    df = spark.createDataFrame(
        rows,
        "trip_id string, features_lat array<double>, features_lon array<double>, label_lat double, label_lon double",
    )
    return with_split(df)


def test_models_beat_the_mean_and_stay_in_range(spark):
    examples = _made_up_examples(spark)
    long = destinations.long_format(examples)
    preds = destinations.fit_and_predict(long)
    assert preds.where(~F.isnan("prediction")).count() == preds.count() > 0
    train_ids = {r["trip_id"] for r in examples.where("split = 'train'").collect()}
    assert not train_ids & {r["trip_id"] for r in preds.collect()}
    metrics = {(r["model"], r["axis"]): r for r in destinations.compare_models(long).collect()}
    for axis in ("lat", "lon"):
        train = long.where((F.col("split") == "train") & (F.col("axis") == axis))
        mean = train.agg(F.avg("label")).first()[0]
        lo, hi = train.agg(F.min("label"), F.max("label")).first()
        evals = long.where((F.col("split") == "eval") & (F.col("axis") == axis))
        base = math.sqrt(evals.agg(F.avg((F.col("label") - mean) ** 2)).first()[0])
        for model in ("forest", "gbt"):
            assert metrics[(model, axis)]["rmse"] < base
        forest = preds.where((F.col("model") == "forest") & (F.col("axis") == axis))
        assert forest.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_sector_classifier_predicts_train_sectors(spark):
    examples = _made_up_examples(spark, n=160).withColumn(
        "label_sector", (F.floor((F.col("label_lat") - 34.2) * 100) * 90).cast("int")
    )
    preds = destinations.classify_sectors(examples)
    train_sectors = {r[0] for r in examples.where("split = 'train'").select("label_sector").collect()}
    assert preds.count() == examples.where("split = 'eval'").count()
    assert {r["predicted_sector"] for r in preds.collect()} <= train_sectors


def test_sweep_has_one_row_per_front_model_and_axis(spark):
    trips_df = _made_up_examples(spark, n=120).select(
        "trip_id", "split",
        F.col("features_lat").alias("path_lat"), F.col("features_lon").alias("path_lon"),
        "label_lat", "label_lon",
    )
    out = destinations.prefix_sweep(trips_df, range(1, 3), parallelism=4).collect()
    assert len(out) == 2 * 2 * 2
    assert len({(r["n_train"], r["n_eval"]) for r in out if r["axis"] == "lat"}) == 1
    assert all(r["rmse"] is not None and r["rmse"] >= 0 for r in out)


def test_sweep_fits_read_few_trips_in_one_task_and_more_in_several(spark, monkeypatch):
    trips_df = _made_up_examples(spark, n=120).withColumnsRenamed({"features_lat": "path_lat", "features_lon": "path_lon"})
    tasks = []

    class Mean:
        """Stands in for a regressor and notes how many tasks read its train trips."""

        def fit(self, train):
            tasks.append(train.rdd.getNumPartitions())
            return self

        def transform(self, trips):
            return trips.withColumn("prediction", F.lit(34.2))

    monkeypatch.setattr(destinations, "make_regressor", lambda *_: Mean())
    known = trips_df.where("split != 'unused'").count()
    for most, parts in ((known, 1), (known // 3, 4 if known % 3 else 3)):
        tasks.clear()
        rows = destinations.prefix_sweep(trips_df.repartition(6), range(1, 2), trips_per_task=most).collect()
        assert tasks == [parts] * 4 and all(r["n_train"] + r["n_eval"] == known for r in rows)


def test_grid_bounds_follow_the_scale():
    coarse = DEFAULT_GRID.with_scale(100)
    assert (coarse.min_y, coarse.max_y, coarse.min_x, coarse.max_x) == (3420, 3429, 10891, 10900)
    assert coarse.stride == 9 and DEFAULT_GRID.with_stride(91).with_scale(100).stride == 10


def test_coarser_grids_have_fewer_classes(spark, mid_tables):
    rows = model_jobs.sector_grid_experiment(spark, mid_tables).orderBy(F.desc("scale")).collect()
    assert [r["scale"] for r in rows] == [1000, 500, 200, 100]
    assert rows[-1]["n_classes"] < rows[0]["n_classes"]
    for r in rows:
        assert r["n_train"] > 0 and r["n_eval"] > 0
        assert 0 <= r["accuracy"] <= 1 - r["n_unseen"] / r["n_eval"]


def test_the_end_of_a_trip_tells_most_about_its_destination(spark, mid_tables):
    rows = {
        (r["window"], r["model"], r["axis"]): r
        for r in model_jobs.window_position_experiment(spark, mid_tables).collect()
    }
    assert len(rows) == 16
    assert {(k[0], r["n_features"]) for k, r in rows.items()} == {
        ("front", 3), ("middle", 5), ("back", 2), ("all", 10)
    }
    assert len({(r["n_train"], r["n_eval"]) for r in rows.values()}) == 1
    for axis in ("lat", "lon"):
        assert rows["back", "forest", axis]["rmse"] < rows["front", "forest", axis]["rmse"]


def test_scoring_and_sector_models_run_on_stored_fixes(spark, mid_tables):
    scored = model_jobs.destination_scoring(spark, mid_tables)
    assert scored.where("pred_lat IS NULL OR pred_lon IS NULL").isEmpty()
    long_enough = trip_jobs.trip_length(spark, mid_tables).where("length >= 3")
    assert scored.count() == long_enough.count() > 0
    regressed = model_jobs.sector_regressor(spark, mid_tables)
    accuracy = model_jobs.sector_classifier_accuracy(spark, mid_tables).first()
    assert accuracy["n_eval"] == regressed.count() > 0 and 0 <= accuracy["accuracy"] <= 1


def test_depth_is_chosen_without_evaluation_trips(spark):
    examples = destinations.long_format(_made_up_examples(spark))
    rows = destinations.tune_depth(examples, (1, 4)).collect()
    assert len(rows) == 4
    for axis in destinations.AXES:
        tried = sorted((r["valid_rmse"], r["max_depth"], r["chosen"]) for r in rows if r["axis"] == axis)
        assert [chosen for _, _, chosen in tried] == [True, False]
    assert all((r["eval_rmse"] is not None) == r["chosen"] for r in rows)
    without = destinations.tune_depth(examples.where("split <> 'unused'"), (1, 4)).collect()
    assert not any(r["chosen"] or r["valid_rmse"] or r["eval_rmse"] for r in without)
    assert all(r["n_valid"] == 0 and r["n_train"] > 0 for r in without)


def test_backtest_learns_from_trips_that_ended_before_the_week(spark):
    monday = dt.date(2026, 8, 31)
    later = [monday + dt.timedelta(days=7 * k) for k in range(4)]
    # Made-up trips: in the first week one ends late, on the second Monday.
    trips = [(later[0], later[0], 1.0), (later[0], later[1], 3.0), (later[1], later[1], 2.0), (later[3], later[3], 2.0)]
    rows = [(axis, [label] * 3, label, week, end) for axis in ("lat", "lon") for week, end, label in trips]
    examples = spark.createDataFrame(
        rows, "axis string, features array<double>, label double, week_start date, end_date date"
    )
    found = {(r["week_start"], r["axis"]): r for r in destinations.backtest(examples).collect()}
    assert set(found) == {(week, axis) for week in (later[1], later[3]) for axis in ("lat", "lon")}
    second, last = found[later[1], "lat"], found[later[3], "lon"]
    assert (second["n_train"], second["n_eval"], second["baseline_rmse"]) == (1, 1, 1.0)
    assert (last["n_train"], last["n_eval"], last["baseline_rmse"]) == (3, 1, 0.0)
    never_ended = destinations.backtest(examples.withColumn("end_date", F.lit(later[3]))).collect()
    assert {(r["n_train"], r["rmse"], r["baseline_rmse"]) for r in never_ended} == {(0, None, None)}


def test_backtest_on_stored_fixes(spark, mid_tables):
    rows = model_jobs.destination_backtest(spark, mid_tables).orderBy("axis", "week_start").collect()
    assert rows and all(r["week_start"].weekday() == 0 and r["n_eval"] > 0 for r in rows)
    for a, b in zip(rows, rows[1:]):
        assert a["axis"] != b["axis"] or a["n_train"] <= b["n_train"]


@pytest.mark.parametrize("past_trips, asking_trips", [(16_384, 1024), (17, 5)])
def test_similar_trips_match_brute_force(spark, monkeypatch, past_trips, asking_trips):
    monkeypatch.setattr(similar_trips, "PAST_TRIPS", past_trips)
    monkeypatch.setattr(similar_trips, "ASKING_TRIPS", asking_trips)
    monkeypatch.setattr(similar_trips, "STEP", 8)
    random_ = np.random.default_rng(3)
    steps = random_.integers(-1, 2, (90, 2, 12))
    paths = random_.integers(0, 12, (90, 2, 1)) + steps.cumsum(axis=2)
    paths[40:50] = paths[30:40]  # equal beginnings tie
    rows = [(f"t{k:02}", *p.tolist(), float(k), float(-k)) for k, p in enumerate(paths)]
    schema = "trip_id string, cells_lat array<int>, cells_lon array<int>, label_lat double, label_lon double"
    past, asking = spark.createDataFrame(rows[:70], schema), spark.createDataFrame(rows[70:], schema)
    got = {r["trip_id"]: r for r in similar_trips.forecast_from_similar(asking, past).collect()}
    assert len(got) == 20
    for trip_id, *path, _, _ in rows[70:]:
        near = sorted(
            (sum(cost_matrix(a, b)[-1, -1] for a, b in zip(path, other[1:3])), other[0], other[3])
            for other in rows[:70]
        )[:5]
        row = got[trip_id]
        assert (row["distance"], row["nearest_trip_id"]) == near[0][:2]
        assert math.isclose(row["pred_lat"], sum(n[2] for n in near) / 5) and row["pred_lon"] == -row["pred_lat"]
    alone = similar_trips.forecast_from_similar(asking, past.where("false")).collect()
    assert len(alone) == 20 and {(r["pred_lat"], r["distance"]) for r in alone} == {(None, None)}


def test_metric_series_table_holds_both_metrics_of_every_model(spark, mid_tables):
    model_jobs.metric_series_sink(spark, mid_tables)
    stored = tables.read_table(spark, tables.table_dir(spark, "metric_series")).collect()
    metrics = {(r["model"], r["axis"]): r for r in model_jobs.destination_experiment(spark, mid_tables).collect()}
    assert len(stored) == 8 and len(metrics) == 4
    found = {(r["metric"], r["model"], r["axis"], r["front"]): r["value"] for r in stored}
    expected = {(m, *key, 3): row[m] for key, row in metrics.items() for m in ("rmse", "r2")}
    assert found == pytest.approx(expected, rel=1e-9)


def test_few_past_trips_are_warped_to_find_the_nearest(monkeypatch):
    random_ = np.random.default_rng(5)
    walks = random_.integers(0, 90, (3020, 2, 1)) + random_.integers(-1, 2, (3020, 2, 20)).cumsum(axis=2)
    asking, past = walks[:20].astype(float), walks[20:].transpose(1, 2, 0).astype(float)
    warped = []

    def counted(a, b):
        warped.append(a.shape[1])
        return paired_distances(a, b)

    monkeypatch.setattr(similar_trips, "paired_distances", counted)
    for path, (rows, distances) in zip(asking, similar_trips.nearest_paths(asking, past, 5)):
        every = sum(paired_distances(np.repeat(p[:, None], 3000, axis=1), other) for p, other in zip(path, past))
        assert rows.tolist() == np.argsort(every, kind="stable")[:5].tolist()
        assert distances.tolist() == every[rows].tolist()
    assert sum(warped) < 2 * 20 * 3000 / 20
