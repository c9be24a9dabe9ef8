"""Reading GPS fixes straight from CSV files.

Two layouts are supported:

* ``read_ping_csv`` -- files that share one header naming ``OrderID``,
  ``TimeStamp`` (epoch seconds), ``lat`` and ``lon`` (other columns are
  ignored).  Spark's CSV reader splits the files across tasks; fields are
  read as text and converted with explicit casts instead of a separate
  schema-inference pass, and unparsable values become nulls that the
  clean-fix rule drops.
* ``read_upload_lines`` -- many small uploads whose headers may differ in
  order, extra columns, byte-order marks or line endings.  Each file
  becomes one row, is split into numbered lines, and the result has the
  ``file_name, line_no, line`` layout that ``csv_lines`` parses by each
  file's own header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.sources.csv_lines import (
    ID_FIELD,
    LAT_FIELD,
    LON_FIELD,
    TIME_FIELD,
    epoch_to_timestamp_ntz,
)


def read_ping_csv(spark: SparkSession, path: str) -> DataFrame:
    """Fixes ``trip_id, ts, seq, lat, lon`` from CSV files with one shared header.

    ``seq`` is 0: such files carry no sequence number, so trips are ordered
    by time and then position.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(
        F.col(ID_FIELD).alias("trip_id"),
        epoch_to_timestamp_ntz(F.col(TIME_FIELD).try_cast("long")).alias("ts"),
        F.lit(0).cast("long").alias("seq"),
        F.col(LAT_FIELD).try_cast("double").alias("lat"),
        F.col(LON_FIELD).try_cast("double").alias("lon"),
    )


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` for every line of every file under ``path``.

    Each file is read whole, so this suits uploads of modest size; a file's
    last line without a newline is kept, and a trailing newline adds no
    empty line.  Carriage returns stay on the lines, as stored.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value")
    )
    body = F.regexp_replace("value", "\\n\\z", "")
    return files.select("file_name", F.posexplode(F.split(body, "\\n", -1)).alias("k", "line")).select(
        "file_name", (F.col("k") + 1).cast("long").alias("line_no"), "line"
    )
