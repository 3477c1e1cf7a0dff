"""Gap-free positions over a total order, overall or within groups, computed in parallel.

A plain ``row_number()`` moves all rows of its window into one task. Instead
Spark deals the rows into key ranges and sorts each range, so that the ranges
follow each other; how many rows the earlier ranges hold is then added to a
row's place in its own. The sorted rows are written to the session's
``spark.checkpoint.dir`` once, which freezes the ranges for the passes that
count them and that number them. It is the same at every size, also for one
group that holds most rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.sources import fs

#: Bits that hold a row's place in its range, in what monotonically_increasing_id() returns.
PLACE_BITS = 33


def with_position(
    df: DataFrame, order: Sequence[str], position: str = "position", total: str | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based, gap-free ``position`` following ``order`` (ascending, NULLs last).

    With ``within``, every group of equal values in these columns is numbered
    for itself (NULLs form a group). ``order`` must be a total order inside
    them for the positions to be deterministic. With ``total`` a column of
    that name holds the number of all rows. Columns of these names are replaced.
    """
    fs.ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_last() for c in (*within, *order)]
    sorted_ = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = sorted_.withColumn("_place", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = placed.withColumn("_range", F.shiftright("_place", PLACE_BITS))
    # One row per range, and per group in it: never more than ranges and groups together.
    counts = placed.groupBy("_range", *within).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col("_range").alias("_r"), *(F.col(c).alias(f"_w{i}") for i, c in enumerate(within)),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(within):
        same = same & F.col(c).eqNullSafe(F.col(f"_w{i}"))
    numbered = placed.join(counts if within else F.broadcast(counts), same)
    out = numbered.select(*(c for c in df.columns if c != position), (F.col("_place") + F.col("_shift")).alias(position))
    return out.withColumn(total, F.lit(placed.count()).cast("long")) if total else out
