"""Raw CSV uploads stored one text line per row: parsing and validation.

Each uploaded file is read by its *own* header: line 1 names the columns, so
files may order them differently or carry extra columns.  Lines are parsed
with native string functions; a file's header reaches its lines through a
join on ``file_name`` (Spark broadcasts the header table when it is small
and falls back to a shuffle join when it is not, and adaptive execution
splits a very large file's lines across tasks).

Rules, per file:

* one trailing carriage return is removed from every line, and a leading
  byte-order mark from the header;
* a later line is data unless it is empty (``blank``) or equals the header
  (``repeated_header``);
* fields split at commas, and a field wholly inside double quotes loses them;
* a data line is valid when it has as many fields as the header
  (``field_count``), a non-empty ``OrderID`` (``missing_id``), a
  ``TimeStamp`` of decimal digits (``bad_timestamp``) and ``lat``/``lon``
  that are finite decimal numbers (``bad_coordinate``).  The first failed
  rule, in this order, is the line's rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# The upload table: one row per text line of an uploaded file.
PING_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Header names of the fields a fix needs.
ID_FIELD = "OrderID"
TIME_FIELD = "TimeStamp"
LAT_FIELD = "lat"
LON_FIELD = "lon"

BYTE_ORDER_MARK = "\ufeff"

# A plain decimal number: optional sign, digits with an optional fraction.  ``\z`` is the very
# end, where ``$`` would also match before a last carriage return.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DIGITS_PATTERN = r"^[0-9]+\z"

REJECT_ORDER = (
    "blank",
    "repeated_header",
    "field_count",
    "missing_id",
    "bad_timestamp",
    "bad_coordinate",
)


def read_ping_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PING_LINES_SCHEMA).parquet(path)


def _strip_cr(c: Column) -> Column:
    """Remove one trailing carriage return (``\\z`` anchors at the very end)."""
    return F.regexp_replace(c, "\r\\z", "")


def _strip_quotes(c: Column) -> Column:
    """A field without the double quotes that wholly enclose it."""
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text, column names and field positions.

    Columns: ``file_name, header, columns, has_bom, crlf, pos_id, pos_ts,
    pos_lat, pos_lon`` (0-based positions, -1 when a name is missing).
    """
    # One header row per file; grouping gives adaptive execution the header
    # table's real size, so it broadcasts it when small and shuffles otherwise.
    first = (
        lines.where(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.min("line").alias("line"))
    )
    text = _strip_cr(F.col("line"))
    has_bom = F.col("line").startswith(BYTE_ORDER_MARK)
    base = first.select(
        "file_name",
        has_bom.alias("has_bom"),
        F.col("line").endswith("\r").alias("crlf"),
        F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "").alias("header"),
    )
    cols = F.split(F.col("header"), ",", -1)
    names = F.transform(cols, _strip_quotes)

    def pos(name: str) -> Column:
        return (F.array_position(names, name) - 1).cast("int")

    return base.select(
        "file_name",
        "header",
        cols.alias("columns"),
        "has_bom",
        "crlf",
        pos(ID_FIELD).alias("pos_id"),
        pos(TIME_FIELD).alias("pos_ts"),
        pos(LAT_FIELD).alias("pos_lat"),
        pos(LON_FIELD).alias("pos_lon"),
    )


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header, parsed and judged.

    Columns: ``file_name, line_no, line, reason`` (null for a valid line),
    ``trip_id, ts_epoch, lat, lon`` (set for valid lines).
    """
    headers = file_headers(lines)
    # Split and unquote every line once, before the join, so later
    # expressions only index an array column.
    split_lines = (
        lines.where(F.col("line_no") > 1)
        .withColumn("text", _strip_cr(F.col("line")))
        .withColumn("fields", F.transform(F.split("text", ",", -1), _strip_quotes))
    )
    data = split_lines.join(headers, "file_name")

    def field(pos: str) -> Column:
        return F.get(F.col("fields"), F.col(pos))

    parsed = data.select(
        "file_name",
        "line_no",
        "line",
        "text",
        "header",
        F.size("fields").alias("n_fields"),
        F.size("columns").alias("n_columns"),
        field("pos_id").alias("f_id"),
        field("pos_ts").alias("f_ts"),
        field("pos_lat").alias("f_lat"),
        field("pos_lon").alias("f_lon"),
    )
    lat = F.when(F.col("f_lat").rlike(DECIMAL_PATTERN), F.col("f_lat").try_cast("double"))
    lon = F.when(F.col("f_lon").rlike(DECIMAL_PATTERN), F.col("f_lon").try_cast("double"))
    ts = F.when(F.col("f_ts").rlike(DIGITS_PATTERN), F.col("f_ts").try_cast("long"))
    finite = (
        lat.isNotNull()
        & lon.isNotNull()
        & (F.abs(lat) < F.lit(float("inf")))
        & (F.abs(lon) < F.lit(float("inf")))
    )
    reason = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(F.col("text") == F.col("header"), F.lit("repeated_header"))
        .when(F.col("n_fields") != F.col("n_columns"), F.lit("field_count"))
        .when(F.coalesce(F.col("f_id"), F.lit("")) == "", F.lit("missing_id"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(~finite, F.lit("bad_coordinate"))
    )
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        F.col("f_id").alias("trip_id"),
        ts.alias("ts_epoch"),
        lat.alias("lat"),
        lon.alias("lon"),
    )


def parse_fixes(lines: DataFrame) -> DataFrame:
    """Valid lines as ``file_name, line_no, trip_id, ts_epoch, lat, lon``."""
    return (
        judge_lines(lines)
        .where(F.col("reason").isNull())
        .select("file_name", "line_no", "trip_id", "ts_epoch", "lat", "lon")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become fixes: ``file_name, line_no, line, reason``."""
    return (
        judge_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def header_report(lines: DataFrame) -> DataFrame:
    """Per file: header columns, byte-order mark, CRLF, line and valid counts."""
    headers = file_headers(lines).select("file_name", "columns", "has_bom", "crlf")
    n_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    n_valid = parse_fixes(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_valid"))
    return (
        headers.join(n_lines, "file_name")
        .join(n_valid, "file_name", "left")
        .select(
            "file_name",
            "columns",
            "has_bom",
            "crlf",
            "n_lines",
            F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
        )
    )


# Microseconds since the epoch must fit 64 bits.
MAX_EPOCH_SECONDS = 9_000_000_000_000


def epoch_to_timestamp_ntz(seconds: Column | str) -> Column:
    """Epoch seconds as a zone-less timestamp of the UTC wall clock.

    Null for times that a timestamp can't hold, which is far beyond those given
    in milliseconds by mistake.
    """
    s = (F.col(seconds) if isinstance(seconds, str) else seconds).cast("long")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    since = F.make_dt_interval(F.floor(s / 86400).cast("int"), secs=F.pmod(s, F.lit(86400)).cast("decimal(18,6)"))
    return F.when(F.abs(s) < MAX_EPOCH_SECONDS, epoch + since)


def fixes_from_uploads(valid: DataFrame) -> DataFrame:
    """Valid upload rows as fixes ``trip_id, ts, seq, lat, lon`` for trip operators.

    Upload trips are ordered by time, then position; ``seq`` repeats the time.
    """
    return valid.select(
        "trip_id",
        epoch_to_timestamp_ntz("ts_epoch").alias("ts"),
        F.col("ts_epoch").cast("long").alias("seq"),
        "lat",
        "lon",
    )
