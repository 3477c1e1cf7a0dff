"""Restartable feature enrichment: fold each landed response batch into the keyed table.

Every micro-batch becomes one new version of the versioned features table
(see ``tracklab.sources.store``): version ``k + 1`` is version ``k`` with
micro-batch ``k`` folded in. A micro-batch replayed after a failure finds its
version already committed and does nothing, or recomputes it from the same
predecessor, so every batch counts exactly once. Because each folded row
remembers its response's receive time, batches arriving out of order still
give the newest record per track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklab.schemas import FEATURE_BATCH
from tracklab.sources import store


def fold_batch(table_root: str):
    """The foreachBatch function folding one micro-batch into the next table version."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = batch_id + 1
        if target in store.versions(spark, table_root):
            return
        base = store.read_version(spark, table_root, batch_id)
        store.write_version(store.upsert_features(base, batch), table_root, target)

    return run


def incremental_features(
    spark: SparkSession,
    stored: DataFrame,
    batches_dir: str,
    table_root: str,
    checkpoint: str,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
):
    """Fold every landed response file into the features table, one version per micro-batch."""
    store.init_table(stored, table_root)
    reader = spark.readStream.schema(FEATURE_BATCH)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.format(fmt).load(batches_dir)
    q = (
        stream.writeStream.foreachBatch(fold_batch(table_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        q.awaitTermination()
    return q


def current_features(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest committed version, in the stored features schema."""
    return store.public_columns(store.read_version(spark, table_root))
