"""Recording clusters: track ids linked transitively through shared ISRCs.

A report only; the merge never joins ids on ISRC. Every id is linked to the
smallest id of each of its ISRCs, and the connected components of these links
are the clusters, found in a number of rounds that grows with the logarithm
of the longest chain.

Most ids have one ISRC that no other id shares; those form a component of
their own and skip the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.operators.components import connected_components
from tracklab.sources import fs


def isrc_edges(entries: DataFrame) -> DataFrame:
    """Distinct (id, isrc) links of entries with an ISRC."""
    return entries.filter(F.col("isrc").isNotNull()).select("id", "isrc").distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """(id, label) where label is the smallest id of the id's component."""
    fs.ensure_checkpoint_dir(edges.sparkSession)
    # Written first, so that the join can split an ISRC with very many ids.
    hubs = edges.groupBy("isrc").agg(F.min("id").alias("hub")).checkpoint(eager=True)
    components, _ = connected_components(edges.join(hubs, "isrc"), "id", "hub")
    ids = edges.select("id").distinct().join(components.withColumnRenamed("node", "id"), "id", "left")
    return ids.select("id", F.coalesce("component", "id").alias("label")).checkpoint(eager=True)


def recording_clusters(entries: DataFrame) -> DataFrame:
    """Per id with an ISRC: its cluster (smallest id), the ids and ISRCs in the cluster."""
    edges = isrc_edges(entries)
    isrc_ids = edges.groupBy("isrc").agg(F.count(F.lit(1)).alias("ids"))
    id_isrcs = edges.groupBy("id").agg(F.count(F.lit(1)).alias("isrcs"))
    flagged = edges.join(isrc_ids, "isrc").join(id_isrcs, "id")
    alone = (F.col("ids") == 1) & (F.col("isrcs") == 1)
    fs.ensure_checkpoint_dir(entries.sparkSession)
    flagged = flagged.withColumn("alone", alone).checkpoint(eager=True)
    single = flagged.filter("alone").select(
        "id", F.col("id").alias("cluster_id"), F.lit(1).cast("long").alias("cluster_size"), F.lit(1).cast("long").alias("isrcs")
    )
    linked = flagged.filter(~F.col("alone")).select("id", "isrc")
    labels = connected_labels(linked)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    isrcs = linked.join(labels, "id").select("label", "isrc").distinct().groupBy("label").agg(F.count(F.lit(1)).alias("isrcs"))
    grouped = labels.join(sizes, "label").join(isrcs, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size", "isrcs")
    return single.unionByName(grouped)
