"""Quality classification by co-training on two views of a document.

One classifier sees the content of a text, as hashed runs of characters; the
other sees metadata of the page: language, length and layout. Both start from
the labelled documents. In each round, either view labels the unlabelled
documents it is most sure of, and the other view learns from them. In the end
both are calibrated on labelled documents kept aside, and their calibrated
log odds are combined to score all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tracklab.llm.batches import limit_batches, release_memory, slices, text_bytes
from tracklab.llm.linear import LogisticModel, fit_logistic

#: Labelled documents used to fit. Scoring has no such bound, nor has the search for unlabelled ones to learn from.
FIT_LABELLED = 6000
#: Hashed runs of three characters, by their share of a text.
BUCKETS = 256
ROUNDS = 3
#: Documents a view labels for the other in each round, by each class, and how sure it must be.
EXCHANGED, SURE = 300, 0.95
SLICES = 64
LANGUAGES = ("de", "en", "es", "fr")
#: Documents whose chance of being good is lower are rejected.
THRESHOLD = 0.5

_KIND = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((b"0123456789", bytes(range(65, 91)), b" \t\r", b"\n", b".,;:'\"?()-!", bytes(set(range(33, 127)) - set(b".,;:'\"?()-!") - {b for b in range(127) if chr(b).isalnum()})), 1):
    _KIND[list(_bytes)] = _kind


def content_view(text: bytes) -> np.ndarray:
    """Share of each hashed run of three bytes, as square roots."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(BUCKETS, np.float32)
    runs = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    runs ^= runs >> np.uint32(15)
    counts = np.bincount((runs * np.uint32(0x27D4EB2F)) >> np.uint32(24), minlength=BUCKETS)
    return np.sqrt(counts / len(runs)).astype(np.float32)


def metadata_view(text: bytes, lang: str | None) -> np.ndarray:
    """Language, length, and what a page's layout is made of."""
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=7)
    size = max(1, len(text))
    layout = [np.log1p(len(text)), np.log1p(kinds[4]), np.log1p(size / (kinds[4] + 1)), size / (kinds[3] + kinds[4] + 1) / 10, len(text) == 0]
    return np.array([*layout, *np.sqrt(kinds[[1, 2, 3, 5, 6]] / size), *(lang == known for known in LANGUAGES)], np.float32)


@dataclass
class QualityModel:
    """Both views, and the calibration that combines their log odds."""

    content: LogisticModel
    metadata: LogisticModel
    combined: LogisticModel

    def probability(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return self.combined.probability(log_odds(self.content.probability(content), self.metadata.probability(metadata)))


def log_odds(*chances: np.ndarray) -> np.ndarray:
    bounded = np.clip(np.column_stack(chances), 1e-4, 1 - 1e-4)
    return np.log(bounded / (1 - bounded))


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, most_sure: Callable[[list[LogisticModel]], list[tuple]]) -> QualityModel:
    """Fit both views on labelled rows and on what the other view is most sure of.

    most_sure gives, for each view's model, unlabelled rows as (content,
    metadata, labels), each row once. Every fifth labelled row is kept aside
    for the calibration.
    """
    every = np.arange(len(labels))
    aside, known = every[::5], np.setdiff1d(every, every[::5])
    if len(known) == 0:
        known = aside
    own = [(x[known], labels[known]) for x in views]
    models = [fit_logistic(*o) for o in own]
    for _ in range(ROUNDS):
        found = most_sure(models)
        if not any(len(f[-1]) for f in found):
            break
        for view, (*learnt, given) in enumerate(reversed(found)):
            own[view] = (np.vstack([own[view][0], learnt[view]]), np.concatenate([own[view][1], given]))
        models = [fit_logistic(*o) for o in own]
    odds = log_odds(*(m.probability(x[aside]) for m, x in zip(models, views)))
    return QualityModel(*models, fit_logistic(odds, labels[aside], penalty=0.1))


def _views(texts: list[bytes], langs: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([content_view(t) for t in texts]).reshape(-1, BUCKETS), np.array([metadata_view(t, g) for t, g in zip(texts, langs)]).reshape(len(texts), -1)


def _measured(rows: DataFrame) -> DataFrame:
    """Both views of rows (key, label, text, lang), as key, label, content, metadata."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            content, metadata = _views(text_bytes(batch.column(2)), batch.column(3).to_pylist())
            yield pa.record_batch(
                [batch.column(0), batch.column(1).cast(pa.int32()), pa.array(list(content), pa.list_(pa.float32())), pa.array(list(metadata), pa.list_(pa.float32()))],
                names=["key", "label", "content", "metadata"],
            )

    return rows.mapInArrow(measure, f"key {rows.schema['key'].dataType.simpleString()}, label int, content array<float>, metadata array<float>")


class Unlabelled:
    """All documents without a sure label, as a pool from which each one is taken at most once.

    Documents equal in text and language look the same to both views and count as one.
    """

    def __init__(self, documents: DataFrame, labelled: DataFrame):
        text = F.coalesce("text", F.lit(""))
        self.documents = documents.select("doc_id", F.xxhash64(text, "lang").alias("key"), text.alias("text"), "lang")
        self.labelled = labelled.select("doc_id")
        self.taken: set[int] = set()

    def most_sure(self, models: list[LogisticModel]) -> list[tuple]:
        """For each view, the EXCHANGED documents of each class of which it is most sure: content, metadata and labels."""
        taken = np.array(sorted(self.taken), np.int64)

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                batch = batch.filter(pa.array(~np.isin(batch.column(1).to_numpy(), taken)))
                if not len(batch):
                    continue
                views = _views(text_bytes(batch.column(2)), batch.column(3).to_pylist())
                for view, (model, x) in enumerate(zip(models, views)):
                    good = model.probability(x)
                    for label, chance in enumerate((1 - good, good)):
                        sure = np.flatnonzero(chance >= SURE)
                        kept = batch.take(pa.array(sure))
                        yield pa.record_batch(
                            [kept.column(0), kept.column(1), pa.array(np.full(len(sure), view, np.int32)), pa.array(np.full(len(sure), label, np.int32)), pa.array(chance[sure].round(9))],
                            names=["doc_id", "key", "view", "label", "chance"],
                        )

        id_type = self.documents.schema["doc_id"].dataType.simpleString()
        judged = self.documents.mapInArrow(judge, f"doc_id {id_type}, key long, view int, label int, chance double")
        best = judged.join(self.labelled, "doc_id", "left_anti").groupBy("view", "label", "key").agg(F.max("chance").alias("chance"))
        # Ranked in slices of the keys first, so that no task gets all documents of a class.
        best = best.withColumn("slice", F.pmod("key", F.lit(SLICES)))
        for part in (["view", "label", "slice"], ["view", "label"]):
            place = F.row_number().over(Window.partitionBy(*part).orderBy(F.col("chance").desc(), "key"))
            best = best.withColumn("place", place).filter(F.col("place") <= EXCHANGED)
        best = best.select("view", "label", "key").collect()
        keys = sorted({r.key for r in best})
        self.taken.update(keys)
        wanted = self.documents.sparkSession.createDataFrame([(k,) for k in keys], "key long")
        found = self.documents.join(F.broadcast(wanted), "key").select("key", F.lit(1).alias("label"), "text", "lang")
        seen = {r.key: r for r in _measured(found).groupBy("key").agg(F.first("content").alias("content"), F.first("metadata").alias("metadata")).collect()} if keys else {}
        chosen = [sorted((r.key, r.label) for r in best if r.view == view) for view in range(len(models))]
        sizes = [len(m.mean) for m in models]
        return [
            (*(np.array([seen[k][name] for k, _ in rows], np.float32).reshape(-1, n) for name, n in zip(("content", "metadata"), sizes)), np.array([y for _, y in rows], int))
            for rows in chosen
        ]


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of labels (doc_id, quality) and on all unlabelled documents (doc_id, text, lang).

    Rows without id or label do not count, nor do documents labelled both
    ways. The sample follows a hash of the id. Without any label every
    document counts as good.
    """
    limit_batches(documents.sparkSession)
    sure = (
        labels.filter("doc_id is not null and quality is not null").groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("most")).filter("label = most").drop("most")
    )
    known = sure.orderBy(F.xxhash64("doc_id"), F.col("doc_id")).limit(FIT_LABELLED)
    chosen = documents.select("doc_id", "text", "lang").join(F.broadcast(known), "doc_id").select(F.col("doc_id").alias("key"), "label", "text", "lang")
    rows = _measured(chosen).toPandas().sort_values("key", kind="stable")
    if rows.empty:
        flat = [LogisticModel(np.zeros(n), np.ones(n), np.zeros(n), 5.0) for n in (BUCKETS, len(metadata_view(b"", None)), 2)]
        return QualityModel(*flat)
    model = co_train((np.vstack(rows["content"]), np.vstack(rows["metadata"])), rows["label"].to_numpy(), Unlabelled(documents, sure).most_sure)
    del rows
    release_memory()
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """documents with quality_score, the chance that a document is good.

    Every whole text is read; NULL counts as empty. Columns of documents pass
    through, but for one named quality_score, which is replaced.
    """
    limit_batches(documents.sparkSession)
    rows = documents.drop("quality_score")
    text, lang = rows.columns.index("text"), rows.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.probability(*_views(text_bytes(batch.column(text)), batch.column(lang).to_pylist())) if len(batch) else np.zeros(0)
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "quality_score"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("quality_score", DoubleType())]))
