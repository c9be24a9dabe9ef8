"""Restartable batch loads: CSV uploads into a fix table, daily trip upserts.

Both jobs keep a *ledger* next to their output: a small Parquet table that
records what has been committed.  Output is written first, to a fresh
folder; the ledger row that makes it visible is appended afterwards.  A run
that stops between the two leaves an orphan folder that readers ignore, and
the next run redoes that unit of work; a unit already in the ledger is
never redone.  So re-running, or resuming after a stop, converges to the
same final table.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.config import CHUNK_SECONDS
from gridtrail.operators import trips
from gridtrail.sources import csv_lines, tables
from gridtrail.sources.pings import clean_fixes
from gridtrail.streaming.fix_streams import read_trips, upsert_chunk_days, upsert_trips

UPLOAD_LEDGER_SCHEMA = "file_name string, batch string"
FIX_TABLE_SCHEMA = (
    "file_name string, line_no long, trip_id string, ts timestamp_ntz, lat double, lon double"
)


def _ledger(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    if not tables.path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


# --- CSV uploads -------------------------------------------------------------------


def ingest_uploads(lines: DataFrame, table: str) -> DataFrame:
    """Load every not-yet-loaded upload into the fix table at ``table``.

    One pass parses the files that the ledger does not list and writes their
    lines, partitioned into accepted fixes and quarantined lines with their
    reason; then their names are appended to the ledger.  Returns the fix table.
    """
    spark = lines.sparkSession
    ledger = _ledger(spark, f"{table}/_ledger", UPLOAD_LEDGER_SCHEMA)
    todo = lines
    if ledger is not None:
        todo = lines.join(ledger.select("file_name"), "file_name", "left_anti")
    # The list is stored first, so that lines and ledger agree if uploads land meanwhile.
    files = todo.select("file_name").distinct().checkpoint()
    if not files.isEmpty():
        batch = tables.new_version_name().split("=", 1)[1]
        judged = csv_lines.judge_lines(lines.join(files, "file_name", "left_semi")).select(
            "file_name",
            "line_no",
            "line",
            "reason",
            "trip_id",
            csv_lines.epoch_to_timestamp_ntz("ts_epoch").alias("ts"),
            "lat",
            "lon",
            F.col("reason").isNull().alias("accepted"),
        )
        judged.write.partitionBy("accepted").parquet(f"{table}/batches/batch={batch}")
        files.select("file_name", F.lit(batch).alias("batch")).write.mode("append").parquet(
            f"{table}/_ledger"
        )
    return read_ingested(spark, table)


def _committed_batches(spark: SparkSession, table: str) -> list[str]:
    ledger = _ledger(spark, f"{table}/_ledger", UPLOAD_LEDGER_SCHEMA)
    if ledger is None:
        return []
    return sorted(r["batch"] for r in ledger.select("batch").distinct().collect())


def read_ingested(spark: SparkSession, table: str, accepted: bool = True) -> DataFrame:
    """The committed fix table (or, with ``accepted=False``, the quarantine)."""
    paths = [f"{table}/batches/batch={b}/accepted={str(accepted).lower()}" for b in _committed_batches(spark, table)]
    paths = [p for p in paths if tables.path_exists(spark, p)]
    if not paths:
        if accepted:
            return spark.createDataFrame([], FIX_TABLE_SCHEMA)
        return spark.createDataFrame([], "file_name string, line_no long, line string, reason string")
    df = spark.read.parquet(*paths)
    if accepted:
        return df.select("file_name", "line_no", "trip_id", "ts", "lat", "lon")
    return df.select("file_name", "line_no", "line", "reason")


# --- daily trip summary upserts ----------------------------------------------------------


def arrival_days(pings: DataFrame) -> dict[dt.date, tuple[int, int]]:
    """Calendar days of ``recv_ts`` in the feed, oldest first, each with the state of its rows.

    The state is their number and a checksum, so it changes when rows land on a
    day later on.  The days are bounded by the feed's time span, not by its size.
    """
    state = pings.groupBy(F.to_date("recv_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*pings.columns)).alias("checksum")
    )
    found = state.where("day is not null").orderBy("day").collect()
    return {r["day"]: (r["rows"], r["checksum"]) for r in found}


SUMMARY_SCHEMA = (
    "trip_id string, n_fixes long, first_ts timestamp_ntz, last_ts timestamp_ntz, length int, "
    "in_grid_fixes long, label_lat double, label_lon double"
)
# Files that share the fixes of a day.
DAY_SHARES = 8
FIX_STORE_SCHEMA = "trip_id string, ts timestamp_ntz, seq bigint, lat double, lon double, chunk bigint"


def _stored_fix_paths(spark: SparkSession, store: str, batches: set[str], days: set[int]) -> list[str]:
    """Folders of stored fixes for the given fix days, from the given batches only."""
    out = []
    for path in tables._glob_paths(spark, f"{store}/batch=*/fix_day=*"):
        batch, day = (name.split("=", 1)[1] for name in path.split("/")[-2:])
        if batch in batches and int(day) in days:
            out.append(f"{store}/batch={batch}/fix_day={day}")
    return sorted(out)


def _store_arrivals(pings: DataFrame, store: str, days: list[dt.date], run: str, chunk_seconds: int) -> None:
    """Add the clean fixes of some arrival days to the store, as one batch for each day."""
    arrived = F.to_date("recv_ts")
    clean = clean_fixes(pings.where(arrived.isin(days)), "recv_ts").select(
        "*", F.concat_ws("-", arrived, F.lit(run)).alias("batch"), trips.chunk_id(chunk_seconds).alias("chunk")
    ).drop("recv_ts").withColumn("fix_day", trips.chunk_day(chunk_seconds))
    share = F.pmod(F.xxhash64("trip_id", "chunk"), F.lit(DAY_SHARES))
    clean.repartition("batch", "fix_day", share).write.mode("append").partitionBy("batch", "fix_day").parquet(store)


def _apply_arrivals(
    spark: SparkSession, table: str, batch: str, batches: set[str], order: int, chunk_seconds: int
) -> None:
    """Summarise the trips anew that a stored batch has fixes of; ``batches`` are all that count, this one included."""
    store = f"{table}/fixes"
    landed = spark.read.schema(f"{FIX_STORE_SCHEMA}, fix_day bigint").parquet(f"{store}/batch={batch}")
    fix_days = {r["fix_day"] for r in landed.select("fix_day").distinct().collect()}
    touched_chunks = landed.select("trip_id", "chunk").distinct()
    paths = _stored_fix_paths(spark, store, batches, fix_days)
    fixes = spark.read.schema(FIX_STORE_SCHEMA).parquet(*paths).join(
        touched_chunks, ["trip_id", "chunk"], "left_semi"
    )
    summaries = trips.summary_chunks(fixes.drop("chunk"), chunk_seconds=chunk_seconds).persist()
    upsert_chunk_days(summaries, f"{table}/chunks", ["trip_id", "chunk"], order, chunk_seconds)
    summaries.unpersist()
    touched = touched_chunks.select("trip_id").distinct()
    current = tables.read_partitions(spark, f"{table}/chunks", "day", summaries.schema)
    fresh = trips.trip_summaries(current.join(touched, "trip_id", "left_semi")).persist()
    try:
        upsert_trips(fresh, f"{table}/data", order)
    finally:
        fresh.unpersist()


def upsert_daily_summaries(
    pings: DataFrame, table: str, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Apply each arrival day to the trip summary table at ``table``, oldest first.

    The clean fixes of all days to apply are stored in one pass over the feed, each arrival
    day (found by ``recv_ts``) apart and partitioned by the day of the fix time.  A day's
    further work grows with that day's arrivals, not with the history:

    1. the fix days and time chunks that its fixes fall into are looked up;
    2. the time chunks they fall into are re-summarised from the stored
       fixes of just those fix days;
    3. the chunk summaries (a few values per chunk) are upserted, and the
       touched trips are re-rolled from their chunk summaries and replace
       their rows in the parts of the summary table that hold them.

    The ledger row for a day is written last.  Days whose rows are as the ledger
    says are skipped.  A day that gained rows since is applied again as a whole,
    its new batch taking the place of the old one, and so is an interrupted day;
    a rerun or a resumed run therefore produces the same table.
    """
    spark = pings.sparkSession
    ledger_path = f"{table}/_ledger"
    ledger_schema = "day date, batch string, rows long, checksum long, written long"
    store = f"{table}/fixes"
    done_rows = _ledger(spark, ledger_path, ledger_schema)
    entries = [] if done_rows is None else sorted(done_rows.collect(), key=lambda r: r["written"])
    done = {r["day"]: r["batch"] for r in entries}
    applied_state = {r["day"]: (r["rows"], r["checksum"]) for r in entries}
    todo = {day: state for day, state in arrival_days(pings).items() if applied_state.get(day) != state}
    if todo:
        run = uuid.uuid4().hex[:8]
        _store_arrivals(pings, store, list(todo), run, chunk_seconds)
    for day, state in todo.items():
        batch, order = f"{day.isoformat()}-{run}", time.time_ns()  # later writes must sort after earlier ones
        if tables.path_exists(spark, f"{store}/batch={batch}"):  # a day may have no clean fixes
            _apply_arrivals(spark, table, batch, {*(done | {day: batch}).values()}, order, chunk_seconds)
        spark.createDataFrame([(day, batch, *state, order)], ledger_schema).write.mode("append").parquet(ledger_path)
        done[day] = batch
    return read_summaries(spark, table)


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    return read_trips(spark, f"{table}/data", SUMMARY_SCHEMA)
