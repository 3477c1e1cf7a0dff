"""Exact Jaccard similarity join over word shingles, in regions around pivots.

Documents are sets of shingles (runs of five words), and 1 - Jaccard is a
metric. Most documents have no shingle in common with any given other, so they
lie at distance 1 from every document that could serve as a pivot, and regions
around documents alone would have to hold them all. So regions are laid out in
two steps.

1. Around single shingles: a document belongs to the region of each of its
   rarest shingles, as many as it takes for two linked documents to meet in at
   least one (a quarter of the set and one more). Shingles in one document only
   give no region, and those in the very same documents give one together.
   Phrases that unlike documents have in common are more crowded the larger the
   corpus is. So a document names some shingles more than it needs, and then
   leaves the most crowded of its regions.
2. Inside a region, the document that shares most shingles with others is the
   pivot: of a group of near copies that is their original, which they are all
   nearer to than to each other. The distance of every other to it is
   computed, unless sketches show it out of reach and the region is small.
   Those within reach are linked to it.

What the pivots have not connected is joined again, in smaller regions. The
distances of two linked documents to their pivot differ by no more than the
reach (triangle inequality). And unless both share more with the pivot than
they need to share with each other, they must share a shingle that the pivot
lacks: such shingles are the next regions.

A large group of near copies is thus joined by one comparison for each copy.
Equal sets count as one from the start. Sketches of a bit for each shingle tell
most pairs apart that have little in common. To be compared, a document travels as
its compressed text, which takes a fraction of the room that its shingles do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklab.llm.batches import limit_batches, materialise, release_memory, slices, small_side, text_bytes
from tracklab.llm.hashing import mixed, word_hashes
from tracklab.operators.components import connected_components

SHINGLE_WORDS = 5
#: Documents link from this similarity, in percent.
LINKED = 75
#: Bits of a shingle's hash that choose its place in the table of frequencies, whose size is thus fixed.
TABLE_BITS = 20
#: A shingle in this many documents of one block is reported as frequent. A block has this many shingles, at least.
REPORTED = 3
BLOCK_SHINGLES = 1 << 20
#: Shingles from which one part of the search for shared ones is made, on average.
PART_SHINGLES = 1 << 21
#: A set names one in so many of its shingles beyond those it needs to meet every linked set.
SPARE = 16
#: In regions of so many documents at most, those out of the pivot's reach are paired with each other at once, without their distance to it.
FEW_MEMBERS = 8
#: Bits of the table that marks documents to compare.
MARKS = 1 << 23

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACES = np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F], np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """The distinct shingle hashes of a UTF-8 text, sorted. A text of fewer than five words is one shingle, one without words none."""
    data = np.frombuffer(text.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    if not len(edges):
        return np.zeros(0, np.uint64)
    words = word_hashes(data, edges[::2], edges[1::2])
    width = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs += words[i : len(words) - width + 1 + i] * _PLACES[i]
    return np.unique(mixed(runs))


def _set_id(hashes: np.ndarray) -> int:
    """A key for the set as a whole, equal for equal sets."""
    return int(mixed(np.add.reduce(mixed(hashes + np.uint64(1)), keepdims=True) + np.uint64(len(hashes)))[0].astype(np.int64))


def _sketch(hashes: np.ndarray) -> bytes:
    """For each value of the hashes' last bits, whether an odd number of them has it: a bit or less for each shingle."""
    width = 1 << max(6, (len(hashes) - 1).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1, bitorder="little").tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """Shingles that two sets do not share, at least: every bit in which their sketches differ takes one. The longer sketch is folded."""
    a, b = sorted((a, b), key=len)
    short, long_, width = int.from_bytes(a, "little"), int.from_bytes(b, "little"), 8 * len(b)
    while width > 8 * len(a):
        width //= 2
        long_ = (long_ >> width) ^ (long_ & ((1 << width) - 1))
    return (short ^ long_).bit_count()


def _with_close(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add sizes to pairs (a, b, ...) of sets, and close: false if their sketches prove that they do not link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            apart = [_least_difference(a, b) for a, b in zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())]
            # Linked sets differ in no more than this share of their sizes together.
            close = np.array(apart, np.int64) * (100 + LINKED) <= sizes * (100 - LINKED)
            yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(close)], names=[*columns, "close"])

    sketched = pairs
    for end in ("a", "b"):
        sketched = sketched.join(sets.select(F.col("set_id").alias(end), F.col("size").alias(f"size_{end}"), F.col("sketch").alias(f"sketch_{end}")), end)
    columns = [c for c in sketched.columns if not c.startswith("sketch_")]
    return sketched.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in sketched.select(columns).dtypes) + ", close boolean")


def _signatures(documents: DataFrame) -> DataFrame:
    """Per document its set's size, key and sketch; besides (set_id NULL), table places of frequent shingles with their documents."""

    def frequent(sets: dict[int, np.ndarray], like: pa.RecordBatch) -> pa.RecordBatch:
        once = np.sort(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]))
        first = np.flatnonzero(np.diff(once, prepend=once[:1] + np.uint64(1)))
        counts = np.diff(first, append=len(once))
        often = counts >= REPORTED
        most = np.zeros(1 << TABLE_BITS, np.int64)
        np.maximum.at(most, (once[first[often]] >> np.uint64(64 - TABLE_BITS)).astype(np.int64), counts[often])
        place = np.flatnonzero(most)
        empty = pa.nulls(len(place), pa.int64())
        columns = [pa.nulls(len(place), like.column(0).type), empty, pa.array(most[place]), empty, pa.nulls(len(place), pa.binary()), pa.array(place)]
        return pa.record_batch(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: dict[int, np.ndarray] = {}
        part = None
        for part in slices(batches):
            sets = [shingles(t) for t in text_bytes(part.column("text"))]
            keys = [_set_id(s) for s in sets]
            sizes, place = pa.array(map(len, sets), pa.int64()), pa.nulls(len(sets), pa.int64())
            sketches = pa.array(map(_sketch, sets), pa.binary())
            yield pa.record_batch([part.column("doc_id"), part.column("owner"), sizes, pa.array(keys, pa.int64()), sketches, place], names=names)
            block |= zip(keys, sets)
            if sum(map(len, block.values())) >= BLOCK_SHINGLES:
                yield frequent(block, part)
                block = {}
        if block:
            yield frequent(block, part)

    names = ["doc_id", "owner", "n_shingles", "set_id", "sketch", "place"]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc_id {id_type}, owner long, n_shingles long, set_id long, sketch binary, place long")


def _frequencies(signatures: DataFrame) -> np.ndarray:
    """For every place of the table, the logarithm of how many documents were reported there: 2^TABLE_BITS bytes, whatever the input."""
    rows = signatures.filter("place is not null").groupBy("place").agg(F.log2(F.sum("n_shingles")).cast("int").alias("level")).toPandas()
    table = np.zeros(1 << TABLE_BITS, np.uint8)
    table[rows["place"].to_numpy(np.int64)] = rows["level"].to_numpy(np.uint8) + 1
    del rows
    release_memory()
    return table


BLOCK_NAMES = ["part", "known", "high", "low", "sets", "lengths", "components"]


def _dealt(regions: np.ndarray, owners: np.ndarray, known: np.ndarray, parts: int, components: np.ndarray | None = None) -> pa.RecordBatch:
    """Pairs of a region (40 bits) and an owner as blocks, dealt by region. Those of regions known to be shared are dealt by both, so no task gets all of one.

    components has that of each owner; without it, every owner is one of its own.
    """
    part = (np.where(known, mixed(regions ^ owners.view(np.uint64)), regions) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((owners, known, part))
    rows = []
    for at in np.split(order, np.flatnonzero(np.diff(part[order] * 2 + known[order])) + 1) if len(order) else ():
        first = np.flatnonzero(np.diff(owners[at], prepend=owners[at[0]] ^ 1))
        lengths = np.diff(first, append=len(at)).astype(np.int32)
        high, low = (regions[at] >> np.uint64(8)).astype(np.uint32), regions[at].astype(np.uint8)
        rows.append((part[at[0]], known[at[0]], high.tobytes(), low.tobytes(), owners[at[first]].tobytes(), lengths.tobytes(), b"" if components is None else components[at[first]].tobytes()))
    kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * 5)
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, kinds)], names=BLOCK_NAMES)


def _met(blocks: DataFrame) -> DataFrame:
    """(shingle, known, owners, components, n) of the dealt regions that have several components, or are known to be shared.

    Near copies share many shingles, so many regions have the same owners: n of
    them are returned as one. components is empty if none were dealt. A region
    known to be shared comes in several rows.
    """

    def shared(table: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        regions = column("high", np.uint32).astype(np.int64) << 8 | column("low", np.uint8)
        sets, lengths = column("sets", np.int64), column("lengths", np.int32)
        apart = not any(table.column("components").to_pylist())
        owners, components = np.repeat(sets, lengths), np.repeat(sets if apart else column("components", np.int64), lengths)
        known = np.repeat(table.column("known").to_numpy(), [len(b) for b in table.column("low").to_pylist()])
        order = np.lexsort((owners, regions))
        regions, owners, known, components = regions[order], owners[order], known[order], components[order]
        fresh = np.ones(len(regions), bool)
        fresh[1:] = (regions[1:] != regions[:-1]) | (owners[1:] != owners[:-1])
        regions, owners, known, components = regions[fresh], owners[fresh], known[fresh], components[fresh]
        first = np.flatnonzero(np.diff(regions, prepend=-1))
        several = np.minimum.reduceat(components, first) != np.maximum.reduceat(components, first)
        met = known | np.repeat(several, np.diff(first, append=len(regions)))
        regions, owners, known, components = regions[met], owners[met], known[met], components[met]
        first = np.flatnonzero(np.diff(regions, prepend=-1))
        lengths = np.diff(first, append=len(regions))
        together = np.add.reduceat(mixed(owners.view(np.uint64)), first) if len(first) else np.zeros(0, np.uint64)
        names, at, n = np.unique(np.where(known[first], regions[first], mixed(together).view(np.int64)), return_index=True, return_counts=True)
        ends = np.concatenate([[0], np.cumsum(lengths[at])])
        rows = np.arange(ends[-1]) + np.repeat(first[at] - ends[:-1], lengths[at])
        lists = [pa.ListArray.from_arrays(pa.array(e, pa.int32()), pa.array(c)) for e, c in ((ends, owners[rows]), (ends * (not apart), components[rows[: 0 if apart else None]]))]
        return pa.table([pa.array(names), pa.array(known[first[at]]), *lists, pa.array(n)], names=["shingle", "known", "owners", "components", "n"])

    found = blocks.groupBy("part").applyInArrow(shared, "shingle long, known boolean, owners array<long>, components array<long>, n long")
    return found.groupBy("shingle", "known", "owners", "components").agg(F.sum("n").alias("n"))


_BLOCKS = "part int, known boolean, high binary, low binary, sets binary, lengths binary, components binary"


def _regions(documents: DataFrame, frequencies: np.ndarray, parts: int) -> DataFrame:
    """(shingle, set_id, n, crowd) for the rarest shingles of each set, if another set has the shingle among its rarest too; n shingles in the same sets are one row.

    crowd is the number of these sets, or NULL for shingles known to be frequent.

    Hashes are cut to 40 bits: two shingles taken for one only make a
    comparison more.
    """
    table = documents.sparkSession.sparkContext.broadcast(frequencies)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = {}
            for own in map(shingles, text_bytes(part.column("text"))):
                if len(own):
                    level = table.value[own >> np.uint64(64 - TABLE_BITS)]
                    rarest = np.lexsort((own, level))[: len(own) - -(-LINKED * len(own) // 100) + 1 + len(own) // SPARE]
                    found[_set_id(own)] = own[rarest], level[rarest] > 0
            if found:
                owners = np.repeat(np.array(list(found), np.int64), [len(own) for own, _ in found.values()])
                hashes, known = (np.concatenate(c) for c in zip(*found.values()))
                yield _dealt(hashes >> np.uint64(24), owners, known, parts)

    crowd = F.when(~F.col("known"), F.size("owners")).alias("crowd")
    return _met(documents.mapInArrow(deal, _BLOCKS)).select("shingle", F.explode("owners").alias("set_id"), "n", crowd)


def _uncrowded(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """(shingle, a, size_a, often): the regions of each set without its most crowded ones. often counts the set's shingles in all its regions.

    Two linked sets have one shingle more in common, among those they name, than
    the smaller one names beyond its need. Each leaves no more regions than that,
    by an order that is the same for all sets, so the least crowded region that
    both are in keeps both.
    """
    own = Window.partitionBy("set_id")
    crowded = own.orderBy(F.desc_nulls_first("crowd"), "shingle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = regions.select("shingle", "set_id", F.sum("n").over(crowded).alias("left"), F.sum("n").over(own).alias("often"))
    # A linked set may be smaller, and then names fewer.
    kept = ranked.join(sets.select("set_id", "size"), "set_id").filter(F.col("left") > F.floor(F.col("size") * LINKED / (100 * SPARE)))
    return kept.select("shingle", F.col("set_id").alias("a"), F.col("size").alias("size_a"), "often")


def _around_pivots(near: DataFrame, frequencies: np.ndarray, parts: int) -> DataFrame:
    """(shingle, pair) of the shingles that a pivot lacks, if documents of two components around it have them. near has pair, b, outside and component."""
    table = near.sparkSession.sparkContext.broadcast(frequencies)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(o) for o in batch.column("outside")]
            outside = batch.column("outside").flatten().to_numpy().view(np.uint32).astype(np.uint64)
            pairs, pivots, components = (np.repeat(batch.column(c).to_numpy(), lengths) for c in ("pair", "b", "component"))
            known = table.value[outside >> np.uint64(32 - TABLE_BITS)] > 0
            yield _dealt(mixed(pivots.view(np.uint64) ^ mixed(outside)) >> np.uint64(24), pairs, known, parts, components)

    met = _met(near.select("pair", "b", "outside", "component").mapInArrow(deal, _BLOCKS)).select("shingle", F.explode(F.arrays_zip("owners", "components")).alias("met"))
    met = materialise(met.select("shingle", F.col("met.owners").alias("pair"), F.col("met.components").alias("component")))
    # Regions known to be shared were dealt to several tasks, so only now it shows which lie within one component.
    split = met.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most")
    return met.drop("component").join(small_side(materialise(split.select("shingle"))), "shingle")


def _packed(documents: DataFrame, owners: DataFrame) -> DataFrame:
    """(owner, packed): compressed texts of the documents to compare, and of a few others that a table of fixed size cannot tell from them."""
    bits = owners.select(F.pmod("owner", F.lit(MARKS)).alias("p")).groupBy(F.shiftright("p", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(p & 63 as int)))").alias("bits"))
    found = bits.toPandas()
    marks = np.zeros(MARKS // 64, np.uint64)
    marks[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    known = documents.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(3).compress
        for part in slices(batches):
            place = part.column("owner").to_numpy() % MARKS
            part = part.take(pa.array(np.flatnonzero(known.value[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1))))
            yield pa.record_batch([part.column("owner"), pa.array([pack(t.lower()) for t in text_bytes(part.column("text"))], pa.binary())], names=["owner", "packed"])

    return documents.select("text", "owner").mapInArrow(run, "owner long, packed binary").dropDuplicates(["owner"])


def _similarities(pairs: DataFrame, documents: DataFrame, sets: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Add shared (size of the intersection) and outside to distinct pairs (a, b, size_a, size_b) of set keys.

    outside holds the rarest shingles of a that b lacks: as many as it takes
    for a to meet, in one of them, every set that it links to by more than
    what both share with b. They are cut to 32 bits, as they only lead to
    comparisons.
    """
    owned = pairs
    for end in ("a", "b"):
        owned = owned.join(sets.select(F.col("set_id").alias(end), F.col("owner").alias(f"owner_{end}")), end)
    owned = materialise(owned)
    texts = _packed(documents, owned.select(F.explode(F.array("owner_a", "owner_b")).alias("owner")))
    for end in ("a", "b"):
        owned = owned.join(texts.toDF(f"owner_{end}", f"packed_{end}"), f"owner_{end}")
    table = documents.sparkSession.sparkContext.broadcast(frequencies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        pivots: dict[int, np.ndarray] = {}
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
            counts, outside = [], []
            for size, b, packed_a, packed_b in zip(*(batch.column(c).to_pylist() for c in ("size_a", "b", "packed_a", "packed_b"))):
                if b not in pivots:
                    # Pairs arrive by pivot, so few are needed at a time.
                    if len(pivots) >= 16:
                        pivots.clear()
                    pivots[b] = shingles(unpack(packed_b))
                own = shingles(unpack(packed_a))
                lacking = own[~np.isin(own, pivots[b], assume_unique=True)]
                counts.append(len(own) - len(lacking))
                level = table.value[lacking >> np.uint64(64 - TABLE_BITS)]
                first = lacking[np.argsort(level, kind="stable")[: size - -(-LINKED * size // 100) + 1]]
                outside.append((first >> np.uint64(32)).astype(np.uint32).view(np.int32))
            columns = [*(batch.column(c) for c in ("a", "b", "size_a", "size_b")), pa.array(counts, pa.int64()), pa.array(outside, pa.list_(pa.int32()))]
            yield pa.record_batch(columns, names=["a", "b", "size_a", "size_b", "shared", "outside"])

    return owned.select("a", "b", "size_a", "size_b", "packed_a", "packed_b").mapInArrow(run, "a long, b long, size_a long, size_b long, shared long, outside array<int>")


def _may_link(a: str, b: str):
    """Sets whose sizes differ too much cannot link."""
    return (F.col(a) * 100 >= F.col(b) * LINKED) & (F.col(b) * 100 >= F.col(a) * LINKED)


def _links(measured: DataFrame) -> DataFrame:
    return measured.filter(F.col("shared") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("shared")) * LINKED).select("a", "b")


def _across(members: DataFrame, region: list[str], condition: Column) -> DataFrame:
    """Pairs (a, b, size_a, size_b) of members of a region that are in different components and may link.

    members has a, size_a, shared (with the region's pivot, of size_b; NULL if
    unknown) and component. Regions within one component are left out first.
    """
    split = members.groupBy(*region).agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most")
    open_ = materialise(members.join(split.select(*region), region).select(*region, "a", "size_a", "shared", "component"))
    x, y = (open_.select(*region, *(F.col(c).alias(f"{c[:-2] if c == 'size_a' else c}_{side}") for c in ("a", "size_a", "shared", "component"))) for side in "xy")
    distance = {s: 1 - F.col(f"shared_{s}") / (F.col(f"size_{s}") + F.col("size_b") - F.col(f"shared_{s}")) for s in "xy"}
    window = F.coalesce(F.abs(distance["x"] - distance["y"]) <= 1 - LINKED / 100 + 1e-9, F.lit(True))
    met = x.join(y, region).filter("a_x < a_y and component_x != component_y").filter(_may_link("size_x", "size_y") & window & condition)
    return met.select(F.col("a_x").alias("a"), F.col("a_y").alias("b"), F.col("size_x").alias("size_a"), F.col("size_y").alias("size_b"))


def similar_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document, linked ones sharing a component.

    Words are runs of anything but ASCII white space, A-Z count as a-z. Two
    documents link if they share at least 75% of their joint shingles; a
    component holds all that links reach, and is named by its smallest doc_id.
    A document without words, or with a NULL text, has no shingles and no
    links. Rows that repeat are returned each. Other columns are ignored.
    Shingles are told apart by 64-bit hashes.
    """
    limit_batches(documents.sparkSession)
    documents = documents.select("doc_id", "text", F.xxhash64(F.col("doc_id").cast("string"), "text").alias("owner"))
    signatures = materialise(_signatures(documents))
    per_document = signatures.filter("place is null").drop("place")
    totals = per_document.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    frequencies = _frequencies(signatures)
    parts = max(1, -(-totals // 4 // PART_SHINGLES))
    regions = materialise(_regions(documents, frequencies, parts))
    sets = materialise(per_document.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("owner").alias("owner"), F.min("n_shingles").alias("size"), F.min("sketch").alias("sketch")))

    # The pivot of each region, and every member's distance to it.
    regions = materialise(_uncrowded(regions, sets))
    pivots = regions.groupBy("shingle").agg(F.max(F.struct("often", "a", "size_a")).alias("pivot"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    pivots = materialise(pivots.select("shingle", "members", F.col("pivot.a").alias("b"), F.col("pivot.size_a").alias("size_b")))
    members = regions.drop("often").join(pivots, "shingle").filter("a != b")
    to_pivot = members.filter(_may_link("size_a", "size_b")).groupBy("a", "b").agg(F.max("members").alias("most"))
    # In small regions it is enough to know that a document and the pivot are apart.
    to_pivot = _with_close(to_pivot, sets).filter(F.col("close") | (F.col("most") > FEW_MEMBERS)).drop("close", "most")
    measured = materialise(_similarities(to_pivot, documents, sets, frequencies))
    links = _links(measured)
    joined, _ = connected_components(links, "a", "b")
    component = materialise(joined.withColumnRenamed("node", "a"))

    # What pivots have not connected: members of regions, and around pivots, that are in different components. Few regions have any.
    own = F.coalesce("component", "a").alias("component")
    tagged = regions.join(component, "a", "left").select("shingle", own)
    open_ = tagged.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("n")).filter("least != most and n > 2")
    distances = measured.drop("outside")
    in_region = materialise(
        members.join(small_side(materialise(open_.select("shingle"))), "shingle").join(distances.select("a", "b", "shared"), ["a", "b"], "left")
        .join(component, "a", "left").withColumn("component", own)
    )
    near = distances.join(component, "a", "left").select("a", "b", own)
    mixed_ = near.groupBy("b").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most").select("b")
    around = measured.withColumn("pair", F.xxhash64("a", "b")).join(small_side(materialise(mixed_)), "b")
    around = materialise(around.join(component, "a", "left").withColumn("component", own))
    beyond = _around_pivots(around, frequencies, parts).join(around.drop("outside"), "pair")
    needed = (F.col("size_x") + F.col("size_y")) * LINKED / (100 + LINKED)
    unmeasured = F.col("shared_x").isNull() | F.col("shared_y").isNull()
    pairs = (
        _across(in_region, ["shingle", "b", "size_b"], unmeasured | (needed <= F.least("shared_x", "shared_y")))
        .union(_across(beyond, ["b", "shingle", "size_b"], F.lit(True))).select("a", "b").distinct()
    )
    pairs = materialise(_with_close(pairs, sets).filter("close").drop("close"))
    named = sets.join(component.withColumnRenamed("a", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    if not pairs.isEmpty():
        # Links found now are few, and join whole components, so the search for connected ones need not see all links again.
        further = _links(_similarities(pairs, documents, sets, frequencies))
        for end in ("a", "b"):
            further = further.join(component.select(F.col("a").alias(end), F.col("component").alias(f"component_{end}")), end, "left").withColumn(end, F.coalesce(f"component_{end}", end))
        joined, _ = connected_components(further, "a", "b")
        joined = small_side(materialise(joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))))
        named = named.join(joined, "component", "left").withColumn("component", F.coalesce("joined", "component"))

    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = materialise(named.join(smallest, "component").select("set_id", "component_id"))
    return per_document.join(groups, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
