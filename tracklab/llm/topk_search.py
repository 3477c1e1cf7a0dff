"""Exact top-k search by inner product over sorted lists, without random access.

Every component has a list of the candidates sorted by its value. A query
reads all lists from its better end, to the same depth. What it has read of a
candidate, and the values at the reading positions for the rest, bound the
candidate's score from both sides. Reading goes on in steps until few
candidates can still reach the k-th best lower bound; only their scores are
then resolved in full.

The lists are those of a block of candidates, and a task reads them for a
block of queries at once, so the bounds of a step are a few matrix products.
In many dimensions the bounds close late: most of each list is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of queries and of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
#: Queries a task scores at once.
AT_ONCE = 256
#: Part of the lists left unread after the first step and the factor by which each step shrinks it, and the share of candidates resolved at once.
UNREAD, STEP, FEW = 0.4, 0.5, 0.02


def _number_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The smallest type in which every inner product is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


def could_qualify(queries: np.ndarray, vectors: np.ndarray, lists: np.ndarray, k: int) -> np.ndarray:
    """For each query, which candidates can still be among its k best after reading the sorted lists in turn."""
    open_ = np.ones((len(queries), len(vectors)), bool)
    gains, losses = np.maximum(queries, 0), np.minimum(queries, 0)
    unread = int(UNREAD * len(lists))
    while k <= len(lists) - unread and unread and open_.mean() > FEW:
        top, bottom = lists[unread], lists[-unread - 1]
        upper = gains @ np.maximum(vectors, top).T + losses @ np.minimum(vectors, bottom).T
        lower = gains @ np.where(vectors >= top, vectors, lists[0]).T + losses @ np.where(vectors <= bottom, vectors, lists[-1]).T
        open_ &= upper >= np.partition(lower, -k, axis=1)[:, -k, None]
        unread = int(STEP * unread)
    return open_


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, candidate id, score) of each query's k best among the candidates, ties to the smaller id."""
    kind = _number_type(queries, vectors)
    order = np.argsort(ids, kind="stable")
    ids, vectors, queries = ids[order], vectors[order].astype(kind), queries.astype(kind)
    lists = np.sort(vectors, axis=0)
    found = []
    for at in range(0, len(queries), AT_ONCE):
        # One more, as the query itself may be among them.
        for row, open_ in enumerate(could_qualify(queries[at : at + AT_ONCE], vectors, lists, k + 1), at):
            kept = np.flatnonzero(open_ & (ids != query_ids[row]))
            scores = (vectors[kept] @ queries[row]).astype(np.int64)
            best = np.lexsort((kept, -scores))[:k]
            found.append((np.full(len(best), row), ids[kept[best]], scores[best]))
    return tuple(np.concatenate(c) for c in zip(*found))


def quantized(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x). Rows without id or vector, or with a NULL or non-finite component, are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter("vec_id is not null and embedding is not null").filter(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")
    )


def search(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """Each query's k candidates of highest inner product: query_id, rank (from 1), vec_id, score.

    Both tables hold (vec_id, vector of whole numbers). A candidate with the
    query's own id does not count, nor one of another length. Ties go to the
    smaller id. A repeated query row counts once; a repeated candidate is
    found as often as it occurs. Fewer than k candidates are all returned.

    Every block of queries meets every block of candidates in a task of its
    own, which keeps k rows for each query.
    """
    queries = queries.dropDuplicates(["vec_id", "vector"])
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    candidate_blocks = max(1, -(-candidates.count() // CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select(
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), "vec_id", "vector",
        ).groupBy("length", "q", "c")

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("vector").combine_chunks()
        flat = flat.flatten().to_numpy(zero_copy_only=False)
        return table.column("vec_id").to_numpy(), flat.reshape(table.num_rows, -1)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vector_hash", "vec_id", "score"]
        if not left.num_rows or not right.num_rows or not left.column("length")[0].as_py():
            return pa.table([pa.array([], pa.int64())] * 4, names=names)
        query_ids, vectors = arrays(left)
        row, ids, scores = best_of_block(query_ids, vectors, *arrays(right), k)
        with np.errstate(over="ignore"):
            hashes = (vectors * (2 * np.arange(vectors.shape[1]) + 0x9E3779B97F4A7C15 % (1 << 62))).sum(axis=1)
        return pa.table([query_ids[row], hashes[row], ids, scores], names=names)

    blocks = dealt(queries, "q", query_blocks, "c", candidate_blocks).cogroup(dealt(candidates, "c", candidate_blocks, "q", query_blocks))
    best = blocks.applyInArrow(run, "query_id long, vector_hash long, vec_id long, score long")
    place = Window.partitionBy("query_id", "vector_hash").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
