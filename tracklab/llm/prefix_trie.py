"""The trie of what conversations begin with: which turns they share, and what a cache of shared prefixes saves.

Conversations are dealt into shards of a few thousand. A shard is indexed
vertically: for each turn at each position, a bitmap of the conversations that
have it there. Going down from the root, the conversations of a child are
those of its parent that are in the bitmap of the child's turn; counting bits
gives the node's size. A node of one conversation needs no more bitmaps: the
rest of that conversation follows it.

Nodes of all shards meet by a key, a hash of the turns that lead to them.
Sums over the subtrees are taken of nodes with several conversations only,
over twice as many levels in each round.

Very long conversations are cut into bands of positions, which are shards of
their own, so no task has to hold a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklab.llm.batches import materialise, small_side
from tracklab.plans.positions import with_position

#: Conversations of a shard, on average, and positions of a band.
SHARD = 4096
BAND = 256

_NODE = "key long, parent long, depth long, n long, first long, words long, ends array<long>"


def keyed_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, step, words): numbered turns with a hash of position, role and text, and the number of words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    light = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").isNotNull().alias("known"), "turn",
        F.xxhash64(role, text).alias("said"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    numbered = with_position(light, ["known", "turn", "said"], within=["conv_id"])
    return numbered.select("conv_id", "position", F.xxhash64("said", "position").alias("step"), F.col("words").cast("long").alias("words"))


def _bits(places: np.ndarray, size: int) -> int:
    """A bitmap as a whole number, with a bit for each place."""
    if len(places) < 8:
        return sum(1 << int(p) for p in places)
    flags = np.zeros(size, bool)
    flags[places] = True
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _places(bits: int, size: int) -> np.ndarray:
    """The places of a bitmap's bits."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits.to_bytes(-(-size // 8), "little"), np.uint8), bitorder="little"))


def shard_trie(turns: pa.Table) -> pa.Table:
    """The nodes of one shard: key, parent's key, depth, size, smallest conversation, words of the last turn, conversations ending there.

    turns has conv_id, position, step and words, of one band; entry, the key
    of the node where the band starts for a conversation; and more, whether
    the conversation goes on behind the band. Position 0 stands for a
    conversation without turns.
    """
    conv, position, step, words, entry, more = (turns.column(c).to_numpy() for c in ("conv_id", "position", "step", "words", "entry", "more"))
    order = np.lexsort((position, conv))
    conv, position, step, words, entry, more = (a[order] for a in (conv, position, step, words, entry, more))
    starts = np.flatnonzero(np.diff(conv, prepend=conv[0] - 1))
    ids, size = conv[starts], len(starts)
    lengths = np.where(position[starts] == 0, 0, np.diff(starts, append=len(conv)))
    running = np.bitwise_xor.accumulate(step)
    before = np.repeat(np.concatenate([[0], running[starts[1:] - 1]]), np.diff(starts, append=len(conv)))
    key = running ^ before ^ entry

    found, first, place, counts = np.unique(step, return_index=True, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(size), np.diff(starts, append=len(conv)))
    grouped = np.split(owner[np.argsort(place, kind="stable")], np.cumsum(counts)[:-1])
    shared = {int(found[i]): _bits(grouped[i], size) for i in np.flatnonzero(counts > 1)}
    reach = int(lengths.max())
    over = [_bits(np.flatnonzero(lengths <= i), size) for i in range(reach + 1)]
    ended = [_bits(np.flatnonzero((lengths == i) & ~more[starts]), size) for i in range(reach + 1)]

    rows, sizes, ends, alone = [], [], [], np.zeros(len(conv), bool)
    everyone = np.arange(size)
    stack = [(_bits(everyone[entry[starts] == e], size), 0) for e in np.unique(entry[starts])]
    while stack:
        members, depth = stack.pop()
        left = members & ~over[depth]
        while left:
            lowest = (left & -left).bit_length() - 1
            row = int(starts[lowest]) + depth
            child = left & shared.get(int(step[row]), 1 << lowest)
            left ^= child
            if child.bit_count() == 1:
                alone[row : starts[lowest] + lengths[lowest]] = True
                continue
            rows.append(row)
            sizes.append(child.bit_count())
            ends.append(ids[_places(child & ended[depth + 1], size)])
            stack.append((child, depth + 1))

    single = np.flatnonzero(alone)
    last = np.zeros(len(conv), bool)
    last[(starts + lengths - 1)[lengths > 0]] = True
    last &= ~more
    ends += [conv[r : r + 1] if last[r] else conv[:0] for r in single]
    at = np.concatenate([np.array(rows, np.int64), single])
    columns = [key[at], key[at] ^ step[at], position[at], np.array([*sizes, *[1] * len(single)], np.int64), conv[at], words[at]]
    if position[0] <= 1:
        # The root, where conversations without turns end.
        columns = [np.append(c, v) for c, v in zip(columns, (0, 0, 0, size, ids[0], 0))]
        ends.append(ids[lengths == 0])
    offsets = np.concatenate([[0], np.cumsum([len(e) for e in ends])]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ends, conv[:0]])))
    return pa.table([*(pa.array(c.astype(np.int64)) for c in columns), lists], names=["key", "parent", "depth", "n", "first", "words", "ends"])


def _banded(turns: DataFrame) -> DataFrame:
    """Add band, entry and more; see shard_trie. Only conversations longer than a band need their earlier turns summed up."""
    banded = turns.withColumn("band", F.floor(F.greatest(F.col("position") - 1, F.lit(0)) / BAND))
    long_ = banded.join(small_side(materialise(banded.filter("band > 0").select("conv_id").distinct())), "conv_id", "left_semi")
    sums = long_.groupBy("conv_id", "band").agg(F.bit_xor("step").alias("sum"))
    by_band = Window.partitionBy("conv_id").orderBy("band")
    entries = sums.select(
        "conv_id", "band", F.bit_xor("sum").over(by_band.rowsBetween(Window.unboundedPreceding, -1)).alias("entry"), F.lead("band").over(by_band).isNotNull().alias("more")
    )
    joined = banded.join(small_side(materialise(entries)), ["conv_id", "band"], "left")
    return joined.withColumn("entry", F.coalesce("entry", F.lit(0))).withColumn("more", F.coalesce("more", F.lit(False)))


def _end_hashes(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256) of (key, conv_id): the ids in order, joined by commas. They stream through the hash, however many a node has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, ids = (batch.column(i).to_numpy() for i in (0, 1))
            done = []
            for part in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(keys)) + 1) if len(keys) else ():
                text = ",".join(map(str, ids[part].tolist())).encode()
                if digest is not None and keys[part[0]] == current:
                    digest.update(b"," + text)
                    continue
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = int(keys[part[0]]), hashlib.sha256(text)
            yield pa.record_batch([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], names=["key", "ends_sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])

    return ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(run, "key long, ends_sha256 string")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """(key, leaves, saved) summed over each node's subtree, from (key, parent, leaves, saved).

    Each node first knows its own values and its parent. In each round it adds
    what those nodes have summed up that lie as many levels below as it has
    summed, and then looks twice as far up.
    """
    sums = materialise(nodes.select("key", F.col("parent").alias("up"), "leaves", "saved"))
    while not sums.filter("up is not null").isEmpty():
        below = sums.filter("up is not null").groupBy(F.col("up").alias("key")).agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
        above = sums.select(F.col("key").alias("up"), F.col("up").alias("next"))
        # Leaving out the nodes that reach the root already keeps them from meeting in one task.
        far = sums.filter("up is not null").join(small_side(above), "up").select("key", F.col("next").alias("up"))
        added = sums.drop("up").join(small_side(materialise(below)), "key", "left").join(far, "key", "left")
        sums = materialise(added.select(
            "key", "up", (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"), (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved")
        ))
    return sums.drop("up")


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and ends_sha256.

    conversations has conv_id, turn, role and text. Turns follow ``turn``,
    NULL first, repeated ones by a hash of what is said; a NULL role or text
    is empty. Rows without a conv_id are left out, other columns ignored.
    members (conv_id) may name conversations that have no turns: they count
    at the root. Without any conversation there are no nodes.

    A node is a distinct sequence of first turns, and the root the empty one.
    It is named by its smallest conversation. saved_tokens sums, over its
    subtree, the words of a node's last turn times the conversations beyond
    the first; ends_sha256 hashes the ids of those that end at the node.
    Sequences are told apart by 64-bit hashes.
    """
    turns = keyed_turns(conversations)
    if members is not None:
        turns = materialise(turns)
        empty = members.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct().join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
        turns = turns.unionByName(empty.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("position", "step", "words"))))
    turns = materialise(_banded(turns))
    shards = -(-turns.filter("position <= 1").count() // SHARD) or 1
    sharded = turns.withColumn("shard", F.pmod(F.xxhash64("conv_id"), F.lit(shards)))
    parts = materialise(sharded.groupBy("shard", "band").applyInArrow(shard_trie, _NODE))

    merged = parts.groupBy("key", "parent", "depth", "words").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.sum(F.size("ends")).alias("n_ends"))
    nodes = materialise(merged.withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))))
    shared = nodes.filter("n > 1 or depth = 0")
    # What a node of several conversations has below it: all children, and those of one conversation, each with one leaf.
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n") == 1).alias("ending"))
    shared = materialise(shared.join(children, "key", "left").na.fill(0, ["n_children", "ending"]))
    own = shared.select("key", "parent", (F.col("ending") + (F.col("n_children") == 0).cast("long")).alias("leaves"), ((F.col("n") - 1) * F.col("words")).alias("saved"))
    hashes = _end_hashes(parts.select("key", F.explode("ends").alias("conv_id")).join(small_side(shared.select("key")), "key"))

    names = small_side(shared.select(F.col("key").alias("parent"), F.col("first").alias("parent_first")))
    nothing = F.lit(hashlib.sha256().hexdigest())
    inner = shared.join(_subtree_sums(own), "key").join(hashes, "key", "left").join(names, "parent", "left").select(
        F.col("first").alias("conv_id"), "depth", F.col("parent_first").alias("parent_conv_id"), F.col("n").alias("n_convs"), "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
    # A node of one conversation lies below another of the same one, unless its parent is shared.
    single = nodes.filter("n = 1 and depth > 0").join(names, "parent", "left").select(
        F.col("first").alias("conv_id"), "depth", F.coalesce("parent_first", "first").alias("parent_conv_id"), F.col("n").alias("n_convs"), (1 - F.col("n_ends")).alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("n_ends") == 1, F.sha2(F.col("first").cast("string").cast("binary"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    return inner.unionByName(single)
