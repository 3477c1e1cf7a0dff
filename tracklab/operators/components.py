"""Connected components of a graph given as a table of edges.

Every round makes each node's larger neighbours point to its smallest
neighbour, and then its smaller neighbours too. Long chains fold in half
again and again, so the rounds grow with the logarithm of the longest chain,
in whatever order its nodes are named. The edges of a round are written to the
session's checkpoint folder, so a plan never spans more than one round. Rounds
end once every node points to the smallest of its component; none is run to see
that nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.sources import fs


def _settled(links: DataFrame) -> bool:
    """Whether each node of distinct links (u, v), v being smaller, points to one other, or is pointed to, but not both. Then every v is the smallest of its component."""
    ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return not nodes.agg(F.max((F.col("ups") > 1) | ((F.col("ups") == 1) & (F.col("least") == 0)))).first()[0]


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Join each (u, v) to the smallest node around u. The minima are written first, so a node with very many edges can be split in the join."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint(eager=True)
    moved = edges.join(smallest, "u").filter(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved if keep == "v > u" else moved.union(smallest.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame, a: str, b: str) -> tuple[DataFrame, int]:
    """(node, component) for every node with an edge to another, and the number of rounds.

    component is the smallest node that can be reached. Edges have no
    direction; repeated edges, loops and edges with a NULL end change nothing.
    """
    fs.ensure_checkpoint_dir(edges.sparkSession)
    links = (
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct().checkpoint(eager=True)
    )
    rounds = 0
    while not _settled(links):
        rounds += 1
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        outward = _to_smallest(both, "v > u").distinct().checkpoint(eager=True)
        links = _to_smallest(outward, "v > m").filter("u != v").distinct().checkpoint(eager=True)
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots), rounds
