"""Quartile bucket digests: short fingerprints whose difference grows with that of the texts.

The bytes of a text are taken in triplets, each hashed into one of 256
buckets. A digest says for every bucket in which quartile of all buckets its
count lies, and how long the text is. Two digests are compared by how much
closer their quartiles are than those of unrelated texts would be.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.llm.batches import materialise

BUCKETS = 256
#: Places of a triplet's bytes from its first. Wide triplets depend less on the language than on the text.
SPREAD = (0, 5, 11)
#: Length classes of a factor of about 1.19; each class of difference costs LENGTH_STEP, at most LENGTH_MOST.
LENGTH_CLASSES = 4
LENGTH_STEP, LENGTH_MOST = 0.01, 0.2
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_APART = np.abs(np.subtract.outer(np.arange(4), np.arange(4)))


def bucket_quartiles(text: bytes) -> np.ndarray:
    """For every bucket, how many of the three quartile borders its count exceeds."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= SPREAD[2]:
        data = np.concatenate([data, np.zeros(SPREAD[2] + (len(data) > 0), np.uint8)])
    wide = data.astype(np.uint32)
    n = max(0, len(wide) - SPREAD[2])
    mixed = wide[:n] * _FACTORS[0] + wide[SPREAD[1] : SPREAD[1] + n] * _FACTORS[1]
    mixed += wide[SPREAD[2] : SPREAD[2] + n] * _FACTORS[2]
    mixed ^= mixed >> np.uint32(15)
    mixed *= _FACTORS[1]
    counts = np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    borders = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    return (counts > borders[:, None]).sum(axis=0).astype(np.uint8)


def fingerprint(text: bytes) -> str:
    """Length class (2 hex digits) and quartiles (4 buckets a byte) of a UTF-8 text."""
    quartiles = bucket_quartiles(text).reshape(-1, 4)
    packed = (quartiles << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1).astype(np.uint8)
    return f"{min(255, round(LENGTH_CLASSES * np.log2(len(text) + 1))):02x}{packed.tobytes().hex()}"


def _unpack(digest: str) -> tuple[int, np.ndarray]:
    packed = np.frombuffer(bytes.fromhex(digest[2:]), np.uint8)
    return int(digest[:2], 16), ((packed[:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3).ravel()


def likeness(a: str, b: str) -> float:
    """1 for equal digests, about 0 for those of unrelated texts.

    The difference is the mean distance of the quartiles over the distance
    that the same quartiles would have in a random order, plus a little for
    different lengths, bounded by 1.
    """
    if a == b:
        return 1.0
    (size_a, one), (size_b, two) = _unpack(a), _unpack(b)
    both = np.bincount(one * 4 + two, minlength=16).reshape(4, 4)
    by_chance = float((np.outer(both.sum(axis=1), both.sum(axis=0)) * _APART).sum()) / BUCKETS
    difference = float((both * _APART).sum()) / by_chance if by_chance else 0.0
    return max(0.0, 1.0 - difference - min(LENGTH_MOST, LENGTH_STEP * abs(size_a - size_b)))


def replace_end(text: str, following: str) -> str:
    """text with its last half replaced by as many characters from the start of following."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_ROW = [
    ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
    ("near_edited", pa.float64()), ("near_next", pa.float64()), ("task", pa.int32()), ("edge", pa.string()), ("edge_text", pa.string()),
]
_RESULT = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _compared(text: str, own: str, following: str, next_own: str) -> tuple:
    edited = replace_end(text, following).encode()
    edited_own = fingerprint(edited)
    return len(text), hashlib.sha256(edited).hexdigest(), own, edited_own, likeness(own, edited_own), likeness(own, next_own)


def fingerprint_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text, and how near it is to an edited form of itself and to the next text.

    The next document is the one with the next smaller id (NULL ids come last,
    equal ids in the order of their texts); the first follows the last. The
    edited form has its last half replaced by the start of the next text. A
    NULL text counts as empty; other columns are ignored; an empty table gives
    an empty result.

    Documents are sorted once into ranges of ids and each range is read in
    turn, so only the last document of a range waits for the first of the next.
    """
    rows = documents.select(id_col, F.coalesce(text_col, F.lit("")).alias("text"))
    order = [F.col(id_col).desc_nulls_last(), F.col("text")]
    sorted_rows = rows.repartitionByRange(F.col(id_col).desc_nulls_last()).sortWithinPartitions(*order)
    id_type = rows.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        last = None
        for batch in batches:
            ids, found = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = fingerprint(text.encode())
                if last is None:
                    ids.append(key)
                    found.append((None,) * 6 + (task, "head", text))
                else:
                    ids.append(last[0])
                    found.append(_compared(last[1], last[2], text, own) + (None, None, None))
                last = key, text, own
            yield to_batch(ids, found, batch.column(0).type)
            kind = batch.column(0).type
        if last is not None:
            yield to_batch([last[0]], [(None,) * 6 + (task, "tail", last[1])], kind)

    def to_batch(ids: list, found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, (_, t) in zip(zip(*found), _ROW)] if found else [pa.array([], t) for _, t in _ROW]
        return pa.record_batch([pa.array(ids, kind), *columns], names=[id_col, *(n for n, _ in _ROW)])

    done = materialise(
        sorted_rows.mapInArrow(
            run,
            f"`{id_col}` {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double, task int, edge string, edge_text string",
        )
    )
    # At most one head a task: their numbers are few, whatever the size of the input.
    tasks = sorted(r.task for r in done.filter("edge = 'head'").select("task").collect())
    if not tasks:
        return done.select(id_col, *_RESULT)
    following = F.create_map(*(F.lit(x) for pair in zip(tasks, tasks[1:] + tasks[:1]) for x in pair))
    tails = done.filter("edge = 'tail'").select(id_col, "edge_text", following[F.col("task")].alias("task"))
    heads = done.filter("edge = 'head'").select("task", F.col("edge_text").alias("head_text"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, head in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found.append(_compared(text, fingerprint(text.encode()), head, fingerprint(head.encode())) + (None, None, None))
            yield to_batch(batch.column(0).to_pylist(), found, batch.column(0).type).select([id_col, *_RESULT])

    ends = tails.join(heads, "task").select(id_col, "edge_text", "head_text").mapInArrow(
        finish,
        f"`{id_col}` {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
    return done.filter("edge is null").select(id_col, *_RESULT).unionByName(ends)
