"""Ways to stop a stream in the middle of a batch."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

AVAILABLE_NOW = {"availableNow": True}


@contextmanager
def failing_at_write(monkeypatch, number, after=False):
    """Let the given Parquet write of a batch fail, or what follows ``after`` it, which ends the stream there."""
    write, seen = DataFrameWriter.parquet, []

    def parquet(self, *args, **kwargs):
        seen.append(args)
        if after or len(seen) != number:
            write(self, *args, **kwargs)
        if len(seen) == number:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(DataFrameWriter, "parquet", parquet)
        yield
