"""Broadcasts behind a check of the size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.sources import fs

#: Lookup tables of at most this many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 10_000


def materialise(df: DataFrame) -> DataFrame:
    """Write df to the shared checkpoint folder once and read it from there."""
    fs.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """df, marked for broadcast if its counted rows are few (at most ``rows``). df should be materialised.

    Beyond that the join shuffles, and as df is materialised, the adaptive
    planner can split the other side's hot keys.
    """
    few = df.limit(rows + 1).count() <= rows
    return F.broadcast(df) if few else df
