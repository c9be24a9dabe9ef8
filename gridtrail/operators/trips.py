"""Trips: assembly, endpoints, grid snapping, compression and lengths.

A trip is the clean fixes of one order id, ordered by ``(ts, seq, lat, lon)``.
Its *compressed path* has one entry per fix (after the first) whose grid cell
differs from the previous fix's cell; the first fix's cell is never emitted,
and a cell visited again later is emitted again.  The *length* of a trip is
the number of entries in its path.

Skew
----
One order can hold a large share of all fixes (a test vehicle that drives all
month).  A plain ``Window.partitionBy(trip_id)`` would put that whole order in
one task.  Instead every fix is tagged with a *chunk*: its trip plus a fixed
time slice (``CHUNK_SECONDS``).  Chunks are contiguous in trip order, so

* the per-fix comparison with the previous fix runs in a window partitioned by
  ``(trip_id, chunk)``, which spreads a hot order over all tasks;
* each chunk is reduced to a small summary (first and last fix, number of
  inner cell changes, optionally its sorted entries);
* a second window over the chunk summaries of a trip compares the last cell
  of one chunk with the first cell of the next.  A trip has at most
  ``time span / CHUNK_SECONDS`` chunks, however many fixes it holds.

Both the window and the chunk aggregation require the same hash partitioning
on ``(trip_id, chunk)``, so Spark plans a single shuffle of the fix rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrail.config import CHUNK_SECONDS, DEFAULT_GRID, Grid
from gridtrail.functions.grid import cell_degrees, cell_index, in_grid
from gridtrail.functions.time import epoch_seconds
from gridtrail.sources.pings import FIX_ORDER, fix_order_key


def with_cells(fixes: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add the grid cell ``y`` (latitude) and ``x`` (longitude) of every fix."""
    return fixes.withColumn("y", cell_index("lat", grid.scale)).withColumn(
        "x", cell_index("lon", grid.scale)
    )


def quantize(fixes: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every fix with its cell and the cell's corner in degrees; no filtering."""
    return with_cells(fixes, grid).select(
        "trip_id",
        "ts",
        "seq",
        "lat",
        "lon",
        "y",
        "x",
        cell_degrees("y", grid.scale).alias("cell_lat"),
        cell_degrees("x", grid.scale).alias("cell_lon"),
    )


def inside_grid(fixes: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Keep fixes whose cell lies inside the grid (all bounds inclusive)."""
    cells = with_cells(fixes, grid)
    return cells.where(in_grid("y", "x", grid)).select(*fixes.columns)


def chunk_id(chunk_seconds: int = CHUNK_SECONDS) -> Column:
    """Time slice of a fix, non-decreasing in ``ts`` and independent of time zones.

    Built from the calendar date and clock fields of the zone-less timestamp,
    so daylight-saving rules of the session time zone cannot reorder slices.
    """
    chunk = F.floor(epoch_seconds("ts") / F.lit(int(chunk_seconds))).cast("long")
    # Trips only hold fixes with a time; a non-null chunk keeps the optimizer
    # from adding null checks to one side of a self-join, which would stop
    # Spark from reusing the shared shuffle.
    return F.coalesce(chunk, F.lit(0).cast("long"))


def _entry() -> Column:
    """A path entry: the fix's order key plus its cell; sorts in trip order."""
    return F.struct(*FIX_ORDER, "y", "x")


def _cell(prefix: str | None = None) -> Column:
    if prefix is None:
        return F.struct(F.col("y").alias("y"), F.col("x").alias("x"))
    return F.struct(F.col(f"{prefix}.y").alias("y"), F.col(f"{prefix}.x").alias("x"))


def chunk_summaries(
    cells: DataFrame,
    chunk_seconds: int = CHUNK_SECONDS,
    with_entries: bool = False,
    extra_aggs: list[Column] | None = None,
) -> DataFrame:
    """Summarise each ``(trip_id, chunk)`` of fixes that carry ``y`` and ``x``.

    Columns: ``trip_id, chunk, first, last, n_fixes, inner_changes`` where
    ``first`` and ``last`` are the chunk's first and last entries
    (``ts, seq, lat, lon, y, x``) and ``inner_changes`` counts fixes after the
    chunk's first whose cell differs from their predecessor's.  With
    ``with_entries`` the sorted list of those changing entries is kept as
    ``inner_entries``.  ``extra_aggs`` are further aggregates per chunk.
    """
    w = Window.partitionBy("trip_id", "chunk").orderBy(*FIX_ORDER)
    prev = F.lag(_cell()).over(w)
    marked = cells.withColumn("chunk", chunk_id(chunk_seconds)).withColumn(
        "changed", prev.isNotNull() & ~prev.eqNullSafe(_cell())
    )
    aggs = [
        F.min_by(_entry(), fix_order_key()).alias("first"),
        F.max_by(_entry(), fix_order_key()).alias("last"),
        F.count(F.lit(1)).alias("n_fixes"),
        F.count_if("changed").alias("inner_changes"),
    ]
    if with_entries:
        aggs.append(
            F.sort_array(F.collect_list(F.when(F.col("changed"), _entry()))).alias("inner_entries")
        )
    aggs.extend(extra_aggs or [])
    return marked.groupBy("trip_id", "chunk").agg(*aggs)


def link_chunks(summaries: DataFrame) -> DataFrame:
    """Flag chunks whose first cell differs from the previous chunk's last cell.

    Adds ``boundary_change`` (boolean); with ``inner_entries`` present, also
    ``entries``: the chunk's path entries including a boundary entry.
    """
    w = Window.partitionBy("trip_id").orderBy("chunk")
    prev_last = F.lag(_cell("last")).over(w)
    out = summaries.withColumn(
        "boundary_change", prev_last.isNotNull() & ~prev_last.eqNullSafe(_cell("first"))
    )
    if "inner_entries" in summaries.columns:
        out = out.withColumn(
            "entries",
            F.when(
                F.col("boundary_change"), F.concat(F.array(F.col("first")), F.col("inner_entries"))
            ).otherwise(F.col("inner_entries")),
        )
    return out


def trip_rollup(
    fixes: DataFrame,
    grid: Grid = DEFAULT_GRID,
    chunk_seconds: int = CHUNK_SECONDS,
    with_path: bool = False,
    extra_chunk_aggs: list[Column] | None = None,
    extra_trip_aggs: list[Column] | None = None,
) -> DataFrame:
    """One row per trip with its endpoints, fix count and compressed length.

    Columns: ``trip_id, first, last, n_fixes, length`` (``first``/``last`` are
    entries ``ts, seq, lat, lon, y, x``), plus ``path`` (the sorted array of
    path entries) when ``with_path`` is set.  Unused columns are pruned by
    the optimizer, so callers select only what they need.
    """
    cells = with_cells(fixes, grid)
    summaries = chunk_summaries(
        cells, chunk_seconds, with_entries=with_path, extra_aggs=extra_chunk_aggs
    )
    return rollup_chunks(summaries, extra_trip_aggs)


def rollup_chunks(summaries: DataFrame, extra_trip_aggs: list[Column] | None = None) -> DataFrame:
    """Trips from their chunk summaries (see :func:`trip_rollup` for the columns).

    The summaries of a trip must all be present; they may come from a
    stored table, so a trip can be re-rolled after some of its chunks change
    without touching its fixes.
    """
    linked = link_chunks(summaries)
    aggs = [
        F.min_by(F.col("first"), F.col("chunk")).alias("first"),
        F.max_by(F.col("last"), F.col("chunk")).alias("last"),
        F.sum("n_fixes").alias("n_fixes"),
        (F.sum("inner_changes") + F.count_if("boundary_change")).cast("int").alias("length"),
    ]
    if "entries" in linked.columns:
        chunks = F.sort_array(F.collect_list(F.struct("chunk", "entries")))
        aggs.append(F.flatten(F.transform(chunks, lambda c: c["entries"])).alias("path"))
    aggs.extend(extra_trip_aggs or [])
    return linked.groupBy("trip_id").agg(*aggs)


def chunk_day(chunk_seconds: int = CHUNK_SECONDS) -> Column:
    """The calendar day (days since 1970-01-01) a chunk starts in."""
    return F.floor(F.col("chunk") * F.lit(int(chunk_seconds)) / F.lit(86400)).cast("long")


def summary_chunks(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Chunk summaries carrying what a trip summary needs (adds ``in_grid_fixes``)."""
    return chunk_summaries(
        with_cells(fixes, grid),
        chunk_seconds,
        extra_aggs=[F.count_if(in_grid("y", "x", grid)).cast("long").alias("in_grid_fixes")],
    )


def trip_summaries(summaries: DataFrame) -> DataFrame:
    """One summary row per trip from :func:`summary_chunks` rows.

    Columns: ``trip_id, n_fixes, first_ts, last_ts, length, in_grid_fixes,
    label_lat, label_lon``.
    """
    rolled = rollup_chunks(summaries, [F.sum("in_grid_fixes").alias("in_grid_fixes")])
    return rolled.select(
        "trip_id",
        F.col("n_fixes").cast("long").alias("n_fixes"),
        F.col("first.ts").alias("first_ts"),
        F.col("last.ts").alias("last_ts"),
        "length",
        F.col("in_grid_fixes").cast("long").alias("in_grid_fixes"),
        F.col("last.lat").alias("label_lat"),
        F.col("last.lon").alias("label_lon"),
    )


def path_axes(path: Column | str, grid: Grid = DEFAULT_GRID) -> tuple[Column, Column]:
    """Project a path of entries onto per-axis arrays of cell corners in degrees."""
    p = F.col(path) if isinstance(path, str) else path
    scale = F.lit(float(grid.scale))
    return (
        F.transform(p, lambda e: e["y"] / scale),
        F.transform(p, lambda e: e["x"] / scale),
    )


def compressed_trips(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Compressed trips: ``trip_id, path_lat, path_lon, label_lat, label_lon, length``.

    The labels are the raw, untruncated coordinates of the trip's last fix.
    """
    trips = trip_rollup(fixes, grid, chunk_seconds, with_path=True)
    plat, plon = path_axes("path", grid)
    return trips.select(
        "trip_id",
        plat.alias("path_lat"),
        plon.alias("path_lon"),
        F.col("last.lat").alias("label_lat"),
        F.col("last.lon").alias("label_lon"),
        "length",
    )


def windowed_trips(
    fixes: DataFrame,
    positions: Callable[[Column], Column],
    grid: Grid = DEFAULT_GRID,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """:func:`compressed_trips` with only the wanted entries of each path.

    ``start_ts`` and ``end_ts``, the times of the first and last fix, are added.

    ``positions`` maps a path's number of entries to the array of 0-based
    positions to return, in output order (see ``gridtrail.functions.windows``).
    Entries are first counted per chunk; only chunks that hold a wanted
    position then give up entries, so a trip of any length costs no more than
    its window.  Counts and entries share one shuffle of the fixes.
    """
    chunks = chunk_summaries(with_cells(fixes, grid), chunk_seconds, with_entries=True)
    trip = Window.partitionBy("trip_id")
    ordered = trip.orderBy("chunk")
    counted = (
        link_chunks(chunks.drop("inner_entries"))
        .withColumn("n_entries", F.col("inner_changes") + F.col("boundary_change").cast("int"))
        .select(
            "trip_id",
            "chunk",
            "boundary_change",
            "n_entries",
            F.col("last.lat").alias("last_lat"),
            F.col("last.lon").alias("last_lon"),
            F.min("first.ts").over(trip).alias("start_ts"),
            F.max("last.ts").over(trip).alias("end_ts"),
            F.lead("chunk").over(ordered).isNull().alias("ends_trip"),
            (F.sum("n_entries").over(ordered) - F.col("n_entries")).alias("before"),
            F.sum("n_entries").over(trip).cast("int").alias("length"),
        )
    )
    wanted = F.transform(
        positions(F.col("length")),
        lambda p, k: F.struct(k.alias("k"), (p - F.col("before")).cast("int").alias("at")),
    )
    needed = counted.withColumn(
        "wanted", F.filter(wanted, lambda e: (e["at"] >= 0) & (e["at"] < F.col("n_entries")))
    ).where((F.size("wanted") > 0) | F.col("ends_trip"))
    entries = F.when(
        F.col("boundary_change"), F.concat(F.array("first"), F.col("inner_entries"))
    ).otherwise(F.col("inner_entries"))
    found = needed.join(
        chunks.select("trip_id", "chunk", "first", "inner_entries"), ["trip_id", "chunk"]
    ).withColumn("entries", entries)
    picked = F.transform(
        "wanted",
        lambda e: F.struct(
            e["k"].alias("k"),
            F.get("entries", e["at"])["y"].alias("y"),
            F.get("entries", e["at"])["x"].alias("x"),
        ),
    )
    windows = found.groupBy("trip_id", "length").agg(
        F.sort_array(F.flatten(F.collect_list(picked))).alias("path"),
        F.max(F.when(F.col("ends_trip"), F.col("last_lat"))).alias("label_lat"),
        F.max(F.when(F.col("ends_trip"), F.col("last_lon"))).alias("label_lon"),
        F.max("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
    )
    plat, plon = path_axes("path", grid)
    return windows.select(
        "trip_id",
        plat.alias("path_lat"),
        plon.alias("path_lon"),
        "label_lat",
        "label_lon",
        "length",
        "start_ts",
        "end_ts",
    )


def trip_lengths(
    fixes: DataFrame, grid: Grid = DEFAULT_GRID, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """``trip_id, length``: the number of cell changes along each trip."""
    return trip_rollup(fixes, grid, chunk_seconds).select("trip_id", "length")


def trip_endpoints(fixes: DataFrame) -> DataFrame:
    """First and last fix of each trip, raw coordinates.

    ``min_by``/``max_by`` over the order key aggregate partially on the map
    side, so a hot order costs one small partial row per task.
    """
    point = F.struct("lat", "lon")
    return (
        fixes.groupBy("trip_id")
        .agg(
            F.min_by(point, fix_order_key()).alias("f"),
            F.max_by(point, fix_order_key()).alias("l"),
        )
        .select(
            "trip_id",
            F.col("f.lat").alias("first_lat"),
            F.col("f.lon").alias("first_lon"),
            F.col("l.lat").alias("last_lat"),
            F.col("l.lon").alias("last_lon"),
        )
    )


def destination_labels(fixes: DataFrame) -> DataFrame:
    """``trip_id, label_lat, label_lon``: raw coordinates of each trip's last fix."""
    return trip_endpoints(fixes).select(
        "trip_id", F.col("last_lat").alias("label_lat"), F.col("last_lon").alias("label_lon")
    )


def assemble_trips(
    fixes: DataFrame,
    payload: list[str] | None = None,
    chunk_seconds: int = CHUNK_SECONDS,
    keep: Column | None = None,
) -> DataFrame:
    """One row per trip with the time-ordered array ``points`` of its fixes.

    Each element holds the order key and the ``payload`` columns (default
    ``lat, lon``); repeated fixes stay as repeated elements.  With ``keep``,
    only fixes meeting it become elements, but every trip still gets a row
    (possibly with an empty array).  Sorting happens per time chunk first, so
    a hot trip is sorted by many tasks and the final step only concatenates
    already-sorted chunks.
    """
    payload = payload or ["lat", "lon"]
    keyed = list(FIX_ORDER) + [c for c in payload if c not in FIX_ORDER]
    point = F.struct(*keyed)
    if keep is not None:
        point = F.when(keep, point)
    per_chunk = (
        fixes.withColumn("chunk", chunk_id(chunk_seconds))
        .groupBy("trip_id", "chunk")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
    )
    return per_chunk.groupBy("trip_id").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("chunk", "points"))), lambda c: c["points"]
            )
        ).alias("points")
    )


def trip_arrays(fixes: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``trip_id, lat, lon``: parallel coordinate arrays in trip order."""
    trips = assemble_trips(fixes, chunk_seconds=chunk_seconds)
    return trips.select(
        "trip_id",
        F.transform("points", lambda p: p["lat"]).alias("lat"),
        F.transform("points", lambda p: p["lon"]).alias("lon"),
    )


def rank_in_trip(fixes: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Number every fix by its 1-based position in its trip (column ``rank``).

    The rank is the position within the fix's time chunk plus the number of
    fixes in earlier chunks of the same trip, so no task ever holds a whole
    trip.  Identical fixes take consecutive ranks in arbitrary order.
    """
    chunked = fixes.withColumn("chunk", chunk_id(chunk_seconds))
    local = chunked.withColumn(
        "local_rank",
        F.row_number().over(Window.partitionBy("trip_id", "chunk").orderBy(*FIX_ORDER)),
    )
    before = Window.partitionBy("trip_id").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Chunk sizes come from the numbered rows themselves: they are already
    # partitioned by (trip_id, chunk), so this needs no second scan or shuffle.
    offsets = (
        local.groupBy("trip_id", "chunk")
        .agg(F.max("local_rank").alias("count"))
        .select("trip_id", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    return local.join(offsets, ["trip_id", "chunk"]).select(
        *fixes.columns, (F.col("local_rank") + F.col("offset")).cast("long").alias("rank")
    )
