"""Forecast destinations of uploaded trips with stored models, as the uploads arrive.

The models are fitted once, on the fix feed, and stored; every stream reads them back from
there, so forecasts don't change with a restart and need no training data.

An upload trip can be spread over several files that arrive in any order.  The stream
therefore keeps every valid fix in a table that is split by a hash of the trip id.  A batch
adds its fixes, then forms the trips it touched anew from the parts that hold them, and
replaces their forecasts.  Every table is written under the number of the batch: a batch that is
repeated after a stop takes the place of its first attempt, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtrail.config import DEFAULT_FRONT
from gridtrail.functions.windows import feature_positions
from gridtrail.models import destinations
from gridtrail.models.examples import training_examples
from gridtrail.operators import trips
from gridtrail.sources import csv_lines, tables
from gridtrail.streaming.fix_streams import read_trips, upsert_trips

# Parts of the table of fixes.  A batch reads the parts of the trips it touches.
FIX_PARTS = 256

FIX_SCHEMA = "trip_id string, ts_epoch long, lat double, lon double, part int"
FORECAST_SCHEMA = (
    "trip_id string, label_lat double, label_lon double, pred_lat double, pred_lon double"
)


def store_models(models: dict, folder: str) -> None:
    """Write one forest per axis to a new folder; without train trips there are none."""
    for axis, model in models.items():
        model.save(f"{folder}/{axis}")


def load_models(spark: SparkSession, folder: str) -> dict:
    """The stored forests by axis."""
    return {
        axis: RandomForestRegressionModel.load(f"{folder}/{axis}")
        for axis in destinations.AXES
        if tables.path_exists(spark, f"{folder}/{axis}")
    }


def read_upload_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Uploaded lines as a stream of Parquet files, each of which holds whole uploads."""
    return (
        spark.readStream.schema(csv_lines.PING_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def forecast_trips(models: dict, valid: DataFrame) -> DataFrame:
    """Label and forecast of every upload trip with enough path entries for the features.

    ``valid`` holds all valid fixes of these trips.  Without models the forecasts are null.
    """
    windowed = trips.windowed_trips(
        csv_lines.fixes_from_uploads(valid), lambda n: feature_positions(n, DEFAULT_FRONT, 0, 0)
    )
    examples = training_examples(windowed, min_length=DEFAULT_FRONT)
    labels = examples.select("trip_id", "label_lat", "label_lon")
    if not models:
        empty = [F.lit(None).cast("double").alias(f"pred_{axis}") for axis in destinations.AXES]
        return labels.select("*", *empty)
    return destinations.score_trips(models, examples, keep=("label_lat", "label_lon"))


def _stored_fixes(spark: SparkSession, table: str, parts: list[int]) -> DataFrame:
    """The fixes of some parts from all batches; of a repeated batch, its last attempt."""
    attempts = {version.split("-")[0]: version for version in tables.committed_versions(spark, table)}
    paths = [f"{table}/{version}" for version in attempts.values()]
    stored = spark.read.schema(FIX_SCHEMA).option("basePath", table).parquet(*paths)
    return stored.where(F.col("part").isin(parts))


def start_upload_forecasts(
    lines: DataFrame, model_folder: str, table: str, checkpoint: str, trigger: dict, parts: int = FIX_PARTS
) -> StreamingQuery:
    """Keep the forecasts of all upload trips current; read them with :func:`read_forecasts`.

    ``lines`` streams whole uploads.  A file that adds fixes to a known trip revises its forecast.
    """
    models = load_models(lines.sparkSession, model_folder)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = F.pmod(F.xxhash64("trip_id"), F.lit(parts)).cast("int").alias("part")
        valid = csv_lines.parse_fixes(batch).select("trip_id", "ts_epoch", "lat", "lon", part)
        written = tables.write_partitions(valid, f"{table}/fixes", "part", order=batch_id)
        landed = spark.read.schema(FIX_SCHEMA).parquet(written)
        touched = [r["part"] for r in landed.select("part").distinct().collect()]
        if not touched:
            return
        fixes = _stored_fixes(spark, f"{table}/fixes", touched)
        of_trips = fixes.join(landed.select("trip_id").distinct(), "trip_id", "left_semi")
        forecasts = forecast_trips(models, of_trips).persist()
        try:
            upsert_trips(forecasts, f"{table}/forecasts", batch_id)
        finally:
            forecasts.unpersist()

    return (
        lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish).trigger(**trigger).start()
    )


def read_forecasts(spark: SparkSession, table: str) -> DataFrame:
    """``trip_id, label_lat, label_lon, pred_lat, pred_lon`` of all upload trips so far."""
    return read_trips(spark, f"{table}/forecasts", FORECAST_SCHEMA)
