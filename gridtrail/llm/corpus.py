"""Readers and small helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows handled at a time inside a task, so that long texts do not pile up.
SLICE_ROWS = 512


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def reference_sql(name: str) -> str:
    """DuckDB SQL that states the result of a job, from the file beside its module."""
    return (Path(__file__).parent / f"{name}.sql").read_text()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column | str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    fold = F.crc32(column.cast("string").cast("binary")) % folds == 0
    return F.coalesce(fold, F.lit(False))


def sliced(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class Remembered(dict):
    """A cache of ``compute(key)`` that holds ``limit`` entries at most.

    When half the entries are new since the last turn, those not used since
    then are dropped.
    """

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.half, self.older = compute, limit // 2, {}

    def __missing__(self, key):
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value
