"""The keyed audio-features table: upserts as new table versions.

Plain Parquet has no MERGE, so an upsert writes a complete new version
folder next to the old ones and readers take the newest version that has a
``_SUCCESS`` marker. Every write attempt gets a folder of its own
(``v=<n>-<attempt>``), so nothing is ever overwritten or deleted: a failed
attempt leaves an uncommitted folder that readers ignore, and the table is as
it was.

Rows folded in from responses keep where they came from (``src_received_at``,
``src_batch_id``, ``src_position``); rows as first stored have none. That is
what makes folding order-independent: a response only replaces a row that
came from an older response, or an originally stored row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.schemas import AUDIO_FEATURES, FEATURE_COLUMNS, MEASURE_NAMES
from tracklab.sources import fs
from tracklab.sources.ingest import read_features

PROVENANCE = ["src_received_at", "src_batch_id", "src_position"]


def with_provenance(stored: DataFrame) -> DataFrame:
    """Stored feature rows with empty provenance, unless they already carry it."""
    cols = stored.columns
    extra = [F.col(c) if c in cols else F.lit(None).cast(t).alias(c) for c, t in zip(PROVENANCE, ["timestamp_ntz", "long", "int"])]
    return stored.select(*FEATURE_COLUMNS, *extra)


def responses_as_rows(batches: DataFrame) -> DataFrame:
    """Usable response records as feature rows with provenance; fetched_at is the receive time."""
    r = read_features(batches)
    return r.select(
        "track_id",
        *MEASURE_NAMES,
        F.col("received_at").alias("fetched_at"),
        F.col("received_at").alias("src_received_at"),
        F.col("batch_id").alias("src_batch_id"),
        F.col("position").alias("src_position"),
    )


def upsert_features(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Fold feature responses into the stored table: one row per track id.

    For an id with usable responses, the newest (received_at, then batch_id,
    then position) replaces the row as a whole, NULL measures included.
    Applying the same batches twice equals applying them once. The result
    keeps the provenance columns; ``public_columns`` drops them.

    Planned as one aggregation per track id (``max_by`` over the ranking
    key), which Spark combines map-side, so an id requested in many batches
    costs one row per map task in the shuffle.
    """
    current = with_provenance(stored).withColumn("_from_response", F.col("src_batch_id").isNotNull())
    incoming = responses_as_rows(batches).withColumn("_from_response", F.lit(True))
    both = current.unionByName(incoming)
    rank = F.struct("_from_response", "src_received_at", "src_batch_id", "src_position")
    payload = [c for c in both.columns if c not in ("track_id", "_from_response")]
    best = both.groupBy("track_id").agg(F.max_by(F.struct(*payload), rank).alias("_r"))
    return best.select("track_id", *[F.col("_r")[c].alias(c) for c in payload])


def public_columns(df: DataFrame) -> DataFrame:
    """The stored features schema, without provenance."""
    return df.select(*FEATURE_COLUMNS)


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Version number -> folder name of its first committed attempt."""
    out: dict[int, str] = {}
    for name in sorted(fs.list_dirs(spark, root)):
        if not name.startswith("v="):
            continue
        number = name[2:].split("-", 1)[0]
        if number.isdigit() and int(number) not in out and fs.exists(spark, f"{root}/{name}/_SUCCESS"):
            out[int(number)] = name
    return out


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions of a versioned table, ascending."""
    return sorted(_committed(spark, root))


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """A version of the table (the newest committed one by default)."""
    committed = _committed(spark, root)
    if not committed:
        raise FileNotFoundError(f"no committed version under {root}")
    v = max(committed) if version is None else version
    return spark.read.parquet(f"{root}/{committed[v]}")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write one complete version into a fresh attempt folder (never over an existing one)."""
    df.write.parquet(f"{root}/v={version:08d}-{uuid.uuid4().hex}")


def init_table(stored: DataFrame, root: str) -> None:
    """Version 0: the stored table as it is, with empty provenance (skipped when present)."""
    spark = stored.sparkSession
    if 0 not in versions(spark, root):
        write_version(with_provenance(stored), root, 0)


def upsert_to_new_version(stored_root: str, batches: DataFrame, stored: DataFrame | None = None) -> int:
    """Fold the batches into the newest version and write the next one; returns its number.

    When the table has no version yet, ``stored`` (the table as first
    stored, read from its own place) is the base and the result is version 1.
    """
    spark = batches.sparkSession
    vs = versions(spark, stored_root)
    if vs:
        base, number = read_version(spark, stored_root, vs[-1]), vs[-1] + 1
    elif stored is not None:
        base, number = stored, 1
    else:
        raise FileNotFoundError(f"no committed version under {stored_root} and no stored table given")
    write_version(upsert_features(base, batches), stored_root, number)
    return number


def empty_features(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], AUDIO_FEATURES)


def _upsert_sql() -> str:
    from tracklab.sources.ingest import READ_FEATURES_SQL

    cols = ", ".join(MEASURE_NAMES)
    return f"""
WITH r AS ({READ_FEATURES_SQL}),
w AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY received_at DESC, batch_id DESC, position DESC) AS rn FROM r)
SELECT track_id, {cols}, received_at AS fetched_at FROM w WHERE rn = 1
UNION ALL
SELECT track_id, {cols}, fetched_at FROM track_features WHERE track_id NOT IN (SELECT track_id FROM r)
"""


# Oracle SQL (DuckDB): all landed responses folded into the stored features at once.
UPSERT_FEATURES_SQL = _upsert_sql()
