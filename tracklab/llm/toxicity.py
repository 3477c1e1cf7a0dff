"""Toxicity by compression distance: which of two Zstandard dictionaries shortens a text more.

One dictionary is trained on toxic and one on ordinary text; each is filled
with the words that set its texts apart from the others. Texts are compared in
windows of one word, repeated: a word that a dictionary holds is a short
reference there, and one that neither holds costs the same in both. A window
counts as toxic if the toxic dictionary saves enough and the whole word is
about as short as those it was trained on. A logistic calibration on labelled
texts turns the toxic windows of a text into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.llm.batches import materialise, text_bytes
from tracklab.llm.linear import LogisticModel, fit_logistic

#: Labelled documents of each class used to fit. Scoring has no such bound.
FIT_DOCUMENTS = 1200
DICTIONARY_BYTES = 4 << 10
#: A word is telling if this many of a thousand texts hold it, at least three, and so many times more than of the others.
COMMON, DISTINCTIVE = 15, 8
#: Words whose saving a task remembers; then its memory starts afresh.
REMEMBERED = 500_000
#: Stands between words. A part of a known word costs a reference more than the whole, since the edge is not next to it.
EDGE = bytes([0, 1, 2])
#: Bytes of a saving that count as clear.
CLEAR = 2
#: Shorter words are below what a reference can save.
WORD = re.compile(rb"[a-z\x80-\xff]{4,}")


@dataclass
class ToxicityModel:
    """Dictionary contents, the length to which known words shrink, and the calibration of the window figures."""

    toxic: bytes
    ordinary: bytes
    known: int
    calibration: LogisticModel


def count_words(text: bytes) -> Counter:
    return Counter(WORD.findall(text.lower()))


def smallest_runs(text: bytes) -> list[int]:
    """The 16 smallest hashes of runs of three words."""
    words = text.lower().split()
    return sorted({crc32(b" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2))})[:16]


def without_copies(texts: list) -> list:
    """texts, each with its smallest runs, but for near copies: those that share a quarter of their runs with earlier ones."""
    seen: set[int] = set()
    kept = []
    for text in texts:
        smallest = set(text.runs)
        if 4 * len(smallest & seen) < max(1, len(smallest)):
            kept.append(text)
        seen |= smallest
    return kept


def least_texts(texts: int) -> float:
    """How many of so many texts must hold a word that tells them apart."""
    return max(3, COMMON * texts / 1000)


def train_dictionary(here: dict[bytes, int], there: dict[bytes, int], texts: int, others: int) -> bytes:
    """Dictionary content: the words that far more of the texts hold (here) than of the others (there), the most telling last."""
    ratio = texts / max(1, others)
    telling = {w: n / (there[w] + 1) / ratio for w, n in here.items() if n >= least_texts(texts)}
    chosen, size = [], 0
    for word in sorted((w for w, r in telling.items() if r >= DISTINCTIVE), key=lambda w: (-telling[w], w)):
        size += len(word) + 1
        if size > DICTIONARY_BYTES:
            break
        chosen.append(word)
    return EDGE + b"".join(w + EDGE for w in reversed(chosen))


class Windows:
    """Compares words by the bytes they take with either dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes, known: int):
        import zstandard

        # Small tables: a window has a few dozen bytes.
        small = zstandard.ZstdCompressionParameters(
            window_log=13, chain_log=10, hash_log=10, search_log=6, min_match=5, strategy=zstandard.STRATEGY_LAZY2,
            write_content_size=0, write_dict_id=0, write_checksum=0,
        )

        def compressor(content: bytes):
            dictionary = zstandard.ZstdCompressionDict(content or EDGE * 3, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=small)
            return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=small).compress

        self.toxic, self.ordinary = compressor(toxic), compressor(ordinary)
        self.plain = compressor(b"")
        self.known = known
        self.gains: dict[bytes, int] = {}

    def lengths(self, word: bytes) -> tuple[int, int]:
        """Bytes of the word's window with the toxic dictionary, and with the ordinary or none."""
        window = EDGE + (word + EDGE) * 3
        short = len(self.toxic(window))
        return short, short if short > self.known else min(len(self.ordinary(window)), len(self.plain(window)))

    def gain(self, word: bytes) -> int:
        short, long = self.lengths(word)
        return long - short if long - short >= CLEAR else 0

    def figures(self, counts: Counter) -> list[float]:
        """What the calibration sees of a text's words: toxic windows, their share, and the largest saving."""
        if len(self.gains) > REMEMBERED:
            self.gains.clear()
        for word in counts:
            if word not in self.gains:
                self.gains[word] = self.gain(word)
        toxic = [(self.gains[w], n) for w, n in counts.items() if self.gains[w]]
        hits = sum(n for _, n in toxic)
        return [float(np.log1p(hits)), float(hits > 0), hits / max(1, counts.total()), float(max(toxic, default=(0, 0))[0])]


def labelled_words(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Words of the whole texts to fit on, of at most FIT_DOCUMENTS of each class: doc_id, toxic, runs, words, counts.

    labels has doc_id and toxic. Rows without either do not count, nor do
    documents labelled both ways. The sample follows a hash of the id.
    """
    sure = (
        labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).filter("toxic = most").drop("most")
    )
    shuffled = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = sure.filter("toxic = 1").orderBy(*shuffled).limit(FIT_DOCUMENTS).union(sure.filter("toxic = 0").orderBy(*shuffled).limit(FIT_DOCUMENTS))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(2))
            words = [count_words(t) for t in texts]
            yield pa.record_batch(
                [
                    batch.column(0), batch.column(1).cast(pa.int32()), pa.array([smallest_runs(t) for t in texts], pa.list_(pa.int64())),
                    pa.array([list(w) for w in words], pa.list_(pa.binary())), pa.array([list(w.values()) for w in words], pa.list_(pa.int64())),
                ],
                names=["doc_id", "toxic", "runs", "words", "counts"],
            )

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(measure, f"doc_id {id_type}, toxic int, runs array<long>, words array<binary>, counts array<long>")


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the dictionaries on every other labelled text of each class and calibrate on the rest.

    Texts are read whole where they are; only the words that many of them hold
    and the figures of each text are gathered.
    """
    measured = materialise(labelled_words(documents, labels).withColumn("row", F.monotonically_increasing_id()))
    texts = sorted(measured.select("doc_id", "runs", "toxic", "row").collect())
    toxic, ordinary = (without_copies([t for t in texts if t.toxic == label]) for label in (1, 0))
    n_toxic, n_ordinary = len(toxic[::2]), len(ordinary[::2])

    def rows_of(chosen: list) -> DataFrame:
        return measured.join(F.broadcast(documents.sparkSession.createDataFrame([(t.row,) for t in chosen], "row long")), "row")

    held = (
        rows_of(toxic[::2] + ordinary[::2]).select("toxic", F.explode("words").alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
        .filter((F.col("toxic") >= least_texts(n_toxic)) | (F.col("ordinary") >= least_texts(n_ordinary))).collect()
    )
    in_toxic, in_ordinary = ({bytes(r.word): r[c] for r in held} for c in ("toxic", "ordinary"))
    special = train_dictionary(in_toxic, in_ordinary, n_toxic, n_ordinary)
    common = train_dictionary(in_ordinary, in_toxic, n_ordinary, n_toxic)
    trained = [Windows(special, common, 1 << 30).lengths(w)[0] for w in special.split(EDGE) if w]
    known = int(np.median(trained)) if trained else 0

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compared = Windows(special, common, known)
        for batch in batches:
            counts = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            figures = [compared.figures(Counter(dict(zip(*c)))) for c in counts]
            yield pa.record_batch([batch.column(0), pa.array(figures, pa.list_(pa.float64()))], names=["row", "figures"])

    rest = toxic[1::2] + ordinary[1::2]
    figures = {r.row: r.figures for r in rows_of(rest).select("row", "words", "counts").mapInArrow(compare, "row long, figures array<double>").collect()}
    seen = np.array([figures[t.row] for t in rest] or [Windows(special, common, known).figures(Counter())])
    return ToxicityModel(special, common, known, fit_logistic(seen, np.arange(len(seen)) < len(toxic[1::2])))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: id_col, score (0 to 1), predicted (1 from a score of 0.5).

    A NULL text counts as empty, and an empty text has a score as well. Other
    columns are ignored; repeated rows are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compared = Windows(model.toxic, model.ordinary, model.known)
        for batch in batches:
            figures = [compared.figures(count_words(t)) for t in text_bytes(batch.column(1))]
            scores = model.calibration.probability(np.array(figures)) if figures else np.zeros(0)
            yield pa.record_batch(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))], names=[id_col, "score", "predicted"]
            )

    rows = documents.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, score double, predicted int")
