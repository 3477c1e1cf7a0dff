"""Session settings that suit these jobs on a cluster.

The jobs rely on the adaptive planner: it coalesces small shuffle
partitions, broadcasts join sides whose measured size is small, and splits
skewed join partitions (a track or artist holding a large share of the
rows). Streaming state (per-page de-duplication, per-track counts) is kept in
RocksDB so it can exceed executor memory.
"""

from __future__ import annotations

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """The settings above, plus a shuffle partition count if given (about 2-3 per core)."""
    conf = dict(RECOMMENDED)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def apply(builder, shuffle_partitions: int | None = None):
    """Apply the recommended settings to a SparkSession builder."""
    for k, v in recommended_conf(shuffle_partitions).items():
        builder = builder.config(k, v)
    return builder
