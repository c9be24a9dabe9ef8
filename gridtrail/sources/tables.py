"""Where jobs write their tables, and how a table is replaced safely.

Output lives under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster).  A table is a folder of *versions*:
every write goes to a fresh ``version=...`` subfolder and becomes visible
when Spark's job commit writes its ``_SUCCESS`` marker.  Readers take the
newest committed version, so a rerun replaces the table for readers, and a
job that dies mid-write leaves an ignored, uncommitted folder behind instead
of a half-written table.  Nothing is ever deleted here; pruning old versions
is a retention task outside the jobs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ROOT_NAME = "gridtrail"
SUCCESS_MARKER = "_SUCCESS"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables and stream checkpoints of this library."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return f"{configured.rstrip('/')}/{ROOT_NAME}"


def table_dir(spark: SparkSession, name: str) -> str:
    return f"{storage_root(spark)}/tables/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def new_version_name(order: int | None = None) -> str:
    """A version folder name that sorts after all earlier ones."""
    stamp = order if order is not None else time.time_ns()
    return f"version={stamp:020d}-{uuid.uuid4().hex[:8]}"


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, jpath = _fs(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(jpath) or ()]


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Committed version folders of a table, oldest first (one listing call)."""
    markers = _glob_paths(spark, f"{table}/version=*/{SUCCESS_MARKER}")
    return sorted(path.split("/")[-2] for path in markers)


def latest_version(spark: SparkSession, table: str) -> str | None:
    versions = committed_versions(spark, table)
    return f"{table}/{versions[-1]}" if versions else None


def write_version(
    df: DataFrame, table: str, order: int | None = None, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as a new version of ``table`` and return its folder."""
    path = f"{table}/{new_version_name(order)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The newest committed version of ``table``, or None when there is none."""
    path = latest_version(spark, table)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Publish ``df`` as the new content of ``table`` and return it read back."""
    path = write_version(df, table)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(
    df: DataFrame, table: str, column: str, order: int | None = None, spread: str | None = None
) -> str:
    """Write ``df`` as a new version holding only the ``column`` partitions it has rows for.

    Rows are hashed on the partition column (and ``spread``, so one large
    partition still spreads over many tasks); adaptive execution merges
    small results, so a small batch writes one file per partition.
    """
    keys = [column] + ([spread] if spread else [])
    return write_version(df.repartition(*keys), table, order=order, partition_by=[column])


def partition_paths(
    spark: SparkSession, table: str, column: str, values=None, before: int | None = None
) -> list[str]:
    """Folders of the newest committed version of each partition of ``table``.

    A table written with :func:`write_partitions` is the union, per
    partition value, of that value's latest version; ``values`` restricts the
    result to some partition values, and ``before`` to versions of a lower order.
    """
    wanted = None if values is None else {f"{column}={v}" for v in values}
    committed = set(committed_versions(spark, table))
    if before is not None:
        committed = {v for v in committed if v < f"version={before:020d}"}
    latest: dict[str, tuple[str, str]] = {}
    for path in _glob_paths(spark, f"{table}/version=*/{column}=*"):
        version, part = path.split("/")[-2:]
        if version not in committed or (wanted is not None and part not in wanted):
            continue
        if part not in latest or version > latest[part][0]:
            latest[part] = (version, f"{table}/{version}/{part}")
    return [latest[k][1] for k in sorted(latest)]


def read_partitions(
    spark: SparkSession, table: str, column: str, schema, values=None, before: int | None = None
) -> DataFrame:
    """The current rows of a partitioned table (without the partition column)."""
    paths = partition_paths(spark, table, column, values, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
