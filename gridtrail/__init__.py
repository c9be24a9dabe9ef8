"""gridtrail: GPS trajectory analytics and destination prediction on Spark.

The package turns tables of raw GPS fixes into time-ordered trips, snaps them
to a fixed 0.001-degree analysis grid, compresses them to the cells they
enter, profiles trip lengths, scores trips against reference routes with
dynamic time warping, and trains per-axis tree ensembles that predict where a
trip ends from how it begins.

Layout:

* ``gridtrail.sources``   -- readers and parsers for fix tables, CSV uploads and routes
* ``gridtrail.functions`` -- Column builders (grid cells, sectors, feature windows)
* ``gridtrail.operators`` -- DataFrame -> DataFrame operators (trips, profiles, sectors, ...)
* ``gridtrail.models``    -- features, splits, Spark ML estimators and metrics
* ``gridtrail.plans``     -- complete jobs of ``(spark, tables_dir)`` that read the tables
* ``gridtrail.streaming`` -- Structured Streaming and incremental jobs
"""

from gridtrail.config import DEFAULT_GRID, Grid

__all__ = ["DEFAULT_GRID", "Grid"]
