"""Phrases whose words stand together more often than their parts would by chance.

Word pairs are counted in tiles. Words are ranked by how often they occur, and
the rank is a word's number: the frequent pairs then lie close together, in
the first tiles of a matrix of numbers. A tile that many pairs of a block of
text fall into is counted as a dense array, addressed by the two numbers. All
other pairs are sorted and counted as coordinates.

Longer phrases come from the same step: the frequent pairs are ranked in their
turn, and each is one number that the next word is paired with.

Only the most frequent words have a rank; the others are numbered within the
block. So what every task needs to know has a fixed size, and no pair is left
out: Spark adds up the counts of all blocks by the words themselves. A table
of marks, of fixed size too, tells which words are too rare to be in any
frequent phrase. It never misses a frequent one. In a corpus with very many
words it lets more of the rare ones through, which costs time but changes no
count.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.llm.batches import SLICE_BYTES, materialise, slices, small_side, text_bytes
from tracklab.llm.hashing import chained, word_hashes

#: Words, or phrases, that are numbered by rank.
RANKED = 1 << 16
#: Width of a tile, and the pairs from which it is counted as a dense array.
TILE = 1 << 10
DENSE = 1 << 17
#: Bits of the table of marks.
MARKS = 1 << 25
#: Words that a task gathers before it counts.
BLOCK_WORDS = 1 << 21
#: Language of documents without one.
NO_LANGUAGE = "und"

_PIECE_ENDS = b".,;:!?\n\v\f\r"
_PIECE_END = re.compile(b"[" + re.escape(_PIECE_ENDS) + b"]")
_CLASS = np.zeros(256, np.uint8)
_CLASS[list(b" \t")], _CLASS[list(_PIECE_ENDS)] = 1, 2


class Ranking(NamedTuple):
    """The numbers of the most frequent words or phrases of one length, by key, and marks of all frequent ones."""

    keys: np.ndarray
    ranks: np.ndarray
    marks: np.ndarray

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(MARKS - 1)
        return (self.marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Ranks, and for keys without one a number of their own from RANKED on."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        numbers = np.empty(len(keys), np.int64)
        numbers[known] = self.ranks[at[known]]
        numbers[~known] = RANKED + np.unique(keys[~known], return_inverse=True)[1]
        return numbers


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of a few megabytes, cut between pieces."""
    at = 0
    while len(text) - at > SLICE_BYTES:
        end = max(text.rfind(bytes([s]), at, at + SLICE_BYTES) for s in _PIECE_ENDS)
        if end < at:
            following = _PIECE_END.search(text, at + SLICE_BYTES)
            if following is None:
                break
            end = following.start()
        yield text[at : end + 1]
        at = end + 1
    yield text[at:]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts in lower case, those of one language joined."""
    for part in slices(batches):
        by_language: dict[str, list[bytes]] = {}
        for language, text in zip(part.column("lang").to_pylist(), text_bytes(part.column("text"))):
            by_language.setdefault(NO_LANGUAGE if language is None else language, []).append(text)
        for language, texts in by_language.items():
            yield from ((language, p) for p in _parts(b"\n".join(texts).lower()))


def _words(language: str, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key of each word, which is its own in each language, where it starts and ends, and the piece it is in."""
    data = np.frombuffer(text, np.uint8)
    kind = _CLASS[data]
    edges = np.flatnonzero(np.diff(kind > 0, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    own = np.frombuffer(hashlib.blake2b(language.encode(), digest_size=8).digest(), np.uint64)
    keys = chained(own, word_hashes(data, starts, ends)) if len(starts) else np.zeros(0, np.uint64)
    return keys, starts, ends, np.cumsum(kind == 2, dtype=np.int64)[starts]


def _count_words(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in _texts(batches):
            keys, starts, ends, _ = _words(language, text)
            keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
            words = [text[a:b].decode() for a, b in zip(starts[first], ends[first])]
            yield pa.record_batch([pa.array([language] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(words, pa.string()), pa.array(counts, pa.int64())], names=["lang", "key", "word", "n"])

    return documents.mapInArrow(run, "lang string, key long, word string, n long").groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def count_tiles(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the different pairs of numbers, a place where each stands and how often it occurs."""
    side = RANKED // TILE
    tiles = np.where((left < RANKED) & (right < RANKED), left // TILE * side + right // TILE, side * side).astype(np.uint16)
    order = np.argsort(tiles, kind="stable")
    ends = np.cumsum(np.bincount(tiles, minlength=side * side + 1))
    starts = np.concatenate([[0], ends[:-1]])
    dense = ends - starts >= DENSE
    dense[side * side] = False
    for tile in np.flatnonzero(dense):
        rows = order[starts[tile] : ends[tile]]
        cells = left[rows] % TILE * TILE + right[rows] % TILE
        counts = np.bincount(cells, minlength=TILE * TILE)
        places = np.empty(TILE * TILE, np.int64)
        places[cells] = rows
        met = np.flatnonzero(counts)
        yield places[met], counts[met]
    rows = order[~dense[tiles[order]]]
    _, first, counts = np.unique(left[rows] << 32 | right[rows], return_index=True, return_counts=True)
    yield rows[first], counts


def _count_phrases(documents: DataFrame, length: int, words: Ranking, shorter: Ranking) -> DataFrame:
    """Counts of all phrases of a length whose two shorter ones may both be frequent, as word keys w0, w1, ... and n."""
    known = documents.sparkSession.sparkContext.broadcast((words, shorter))
    columns = [f"w{i}" for i in range(length)]

    def count(keys: np.ndarray, pieces: np.ndarray) -> Iterator[pa.RecordBatch]:
        words, shorter = known.value
        last = len(keys) - length + 1
        if last < 1:
            return
        starts = keys
        for i in range(1, length - 1):
            starts = chained(starts[:-1], keys[i:])
        open_ = shorter.frequent(starts)
        places = np.flatnonzero((pieces[:last] == pieces[length - 1 :]) & open_[:last] & open_[1 : last + 1])
        for chosen, counts in count_tiles(shorter.numbers(starts[places]), words.numbers(keys[places + length - 1])):
            at = places[chosen]
            yield pa.record_batch([*(pa.array(keys[at + i].view(np.int64)) for i in range(length)), pa.array(counts, pa.int64())], names=[*columns, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size, piece = [], 0, 0
        for language, text in _texts(batches):
            keys, _, _, pieces = _words(language, text)
            if len(keys):
                gathered.append((keys, pieces + piece))
                size, piece = size + len(keys), piece + int(pieces[-1]) + 1
            if size >= BLOCK_WORDS:
                yield from count(*(np.concatenate(c) for c in zip(*gathered)))
                gathered, size = [], 0
        if gathered:
            yield from count(*(np.concatenate(c) for c in zip(*gathered)))

    found = documents.mapInArrow(run, ", ".join(f"{c} long" for c in columns) + ", n long")
    return found.groupBy(*columns).agg(F.sum("n").alias("n"))


def _with_keys(phrases: DataFrame, length: int) -> DataFrame:
    """Add the key of each phrase, as the tasks that read texts make it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, *rest = (batch.column(i).to_numpy().view(np.uint64) for i in range(length))
            for then in rest:
                key = chained(key, then)
            yield pa.record_batch([pa.array(key.view(np.int64)), batch.column(length)], names=["key", "n"])

    return phrases.select(*(f"w{i}" for i in range(length)), "n").mapInArrow(run, "key long, n long")


def _rank(frequent: DataFrame) -> Ranking:
    """Ranking of frequent keys (key, n). What reaches the driver has a fixed size: RANKED keys and MARKS bits."""
    top = frequent.orderBy(F.col("n").desc(), "key").limit(RANKED).select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64)
    place = frequent.select(F.col("key").bitwiseAND(F.lit(MARKS - 1)).alias("place"))
    bits = place.groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toPandas()
    marks = np.zeros(MARKS // 64, np.uint64)
    marks[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(top)
    return Ranking(top[order], order, marks)


def _with_count(phrases: DataFrame, counts: dict[int, DataFrame], start: int, length: int, name: str) -> DataFrame:
    """Add how often the words from start on occur as a phrase of their own."""
    keys = [f"w{start + i}" for i in range(length)]
    return phrases.join(small_side(counts[length]).select(*(F.col(f"w{i}").alias(k) for i, k in enumerate(keys)), F.col("n").alias(name)), keys)


def _scored(counts: dict[int, DataFrame], length: int, contained: int) -> DataFrame:
    """Phrases of a length that no longer one accounts for: w0, w1, ..., a, l, r and score by their weakest cut."""
    words = [f"w{i}" for i in range(length)]
    rows = counts[length].withColumnRenamed("n", "a")
    longer = [
        counts[more].select(*(F.col(f"w{at + i}").alias(w) for i, w in enumerate(words)), "n")
        for more in counts if more > length for at in range(more - length + 1)
    ]
    if longer:
        every = longer[0]
        for part in longer[1:]:
            every = every.unionByName(part)
        around = small_side(materialise(every.groupBy(*words).agg(F.max("n").alias("longer"))))
        rows = rows.join(around, words, "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a"))).drop("longer")
    cuts = []
    for k in range(1, length):
        rows = _with_count(_with_count(rows, counts, 0, k, f"l{k}"), counts, k, length - k, f"r{k}")
        # In whole numbers of up to 38 digits: floor(1000000 * a * a / (l * r)).
        a, l, r = (f"cast({c} as decimal(19, 0))" for c in ("a", f"l{k}", f"r{k}"))
        score = F.expr(f"cast(1000000 as decimal(7, 0)) * {a} * {a} div ({l} * {r})")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    weakest = F.array_min(F.array(*cuts))
    return rows.select(*words, "a", weakest.alias("cut")).select(*words, "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, top: int = 2000, longest: int = 3, least: int = 10, contained: int = 50) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line
    breaks, and these into words at spaces and tabs. A phrase of 2 to
    ``longest`` words that occurs a >= ``least`` times in pieces scores
    floor(1000000 * a * a / (l * r)) at its weakest cut, into parts that occur
    l and r times. It is dropped if a longer such phrase around it has
    ``contained`` percent of its occurrences. n counts all words of the
    language. Ties go to the higher a, then to the phrase that sorts first.

    Documents without a language count as ``und``; those with a NULL or empty
    text add nothing, repeated rows count each. Other columns are ignored.
    Words are told apart by 64-bit hashes.
    """
    documents = documents.select("lang", "text")
    words = materialise(_count_words(documents))
    frequent = materialise(words.filter(F.col("n") >= least).select(F.col("key").alias("w0"), "n"))
    counts = {1: frequent}
    ranked = shorter = _rank(frequent.withColumnRenamed("w0", "key"))
    for length in range(2, longest + 1):
        counts[length] = materialise(_count_phrases(documents, length, ranked, shorter).filter(F.col("n") >= least))
        if length < longest:
            shorter = _rank(_with_keys(counts[length], length))

    scored = _scored(counts, 2, contained)
    for length in range(3, longest + 1):
        scored = scored.unionByName(_scored(counts, length, contained), allowMissingColumns=True)
    language = words.filter(F.col("n") >= least).select(F.col("key").alias("w0"), "lang")
    scored = materialise(scored.join(language, "w0"))
    # Ranks with ties, in slices first, so that no task orders a whole language.
    best = [F.col("score").desc(), F.col("a").desc()]
    sliced = scored.withColumn("_slice", F.pmod(F.hash("w0", "w1"), F.lit(64)))
    for part in (["lang", "_slice"], ["lang"]):
        sliced = sliced.withColumn("_rank", F.rank().over(Window.partitionBy(*part).orderBy(*best))).filter(F.col("_rank") <= top)
    chosen = materialise(sliced.drop("_slice", "_rank"))

    keys = [f"w{i}" for i in range(longest)]
    needed = chosen.select(F.explode(F.array(*keys)).alias("key")).filter("key is not null").distinct()
    texts = small_side(materialise(words.join(small_side(materialise(needed)), "key").select("key", "word")))
    for k in keys:
        chosen = chosen.join(texts.select(F.col("key").alias(k), F.col("word").alias(f"word_{k}")), k, "left")
    phrased = chosen.withColumn("phrase", F.concat_ws(" ", *(f"word_{k}" for k in keys)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return phrased.withColumn("rank", place.cast("long")).filter(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
