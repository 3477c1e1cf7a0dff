"""Helpers for operators that read Arrow batches: bytes of text columns, in slices of bounded size, and small tables to join."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tracklab.operators.joins import materialise, small_side

__all__ = ["limit_batches", "materialise", "release_memory", "slices", "small_side", "text_bytes", "unused"]

#: Bytes of text that one slice holds, unless a single text is longer.
SLICE_BYTES = 4 << 20
#: Bytes of rows that Spark hands to a Python worker at once, unless the session was started with a limit of its own.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Bound what travels between Spark and a Python worker at once. With long texts, a batch of the default size fills much of what an executor has beside its heap."""
    if not spark.sparkContext.getConf().contains(BATCH_SETTING):
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, NULL as empty."""
    return [b"" if b is None else b for b in column.cast(pa.binary()).to_pylist()]


def release_memory() -> None:
    """Give freed memory back to the system. Workers live on after a task, and what their allocators keep for later use adds up over those of an executor."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of a few megabytes of text, so that memory depends on no batch's size."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
        del batch
        release_memory()


def unused(df: DataFrame, name: str) -> str:
    """A column name that df does not have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
