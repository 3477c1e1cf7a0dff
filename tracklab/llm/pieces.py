"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protobuf. Its pieces, scores and normaliser settings are
read here and rebuilt as a tokenizers pipeline: the normaliser with the
metaspace marker in place of spaces, a unigram model with the pieces' scores
or a byte-pair model whose merges follow from them, and byte fallback for
characters without a piece. Batches are encoded by the library's own threads.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracklab.llm.batches import limit_batches, release_memory, slices

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
#: Appended to a model, this sets add_dummy_prefix and remove_extra_whitespaces to false.
NO_NORMALIZING = bytes([0x1A, 4, 0x18, 0, 0x20, 0])
#: Bytes of text handed to the encoder at once.
BATCH_BYTES = 1 << 20


@dataclass
class PieceModel:
    """What a SentencePiece model file says, as far as encoding needs it."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field number and raw value of each entry of a protobuf message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 0x7F) << shift
            at, shift = at + 1, shift + 7
            if byte < 0x80:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        wire = key & 7
        if wire == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if wire == 2 else ({1: 8, 5: 4}[wire], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def parse_model(data: bytes) -> PieceModel:
    """Read a serialised SentencePiece ModelProto."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = {1: b"", 2: struct.pack("<f", 0.0), 3: NORMAL} | dict(_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
        elif number == 2:
            model.kind = dict(_fields(value)).get(3, UNIGRAM)
        elif number == 3:
            normalizer = dict(_fields(value))
            model.charsmap = normalizer.get(2, b"")
            model.add_dummy_prefix = bool(normalizer.get(3, 1))
            model.remove_extra_whitespaces = bool(normalizer.get(4, 1))
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to build a piece from two others, best piece first."""
    known = {p for p, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
    ids = {p: i for i, (p, _, _) in enumerate(model.pieces)}
    found = []
    for piece, score, kind in model.pieces:
        if kind == NORMAL:
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in known and right in known:
                    found.append((-score, ids[left], ids[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def _normalizer(model: PieceModel):
    from tokenizers import Regex, normalizers

    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])


def build_tokenizer(model: PieceModel):
    """The tokenizers pipeline that encodes and decodes as the model does."""
    from tokenizers import Tokenizer, decoders, models

    unknown = next((i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), 0)
    fallback = any(kind == BYTE for _, _, kind in model.pieces)
    if model.kind == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unk_id=unknown, byte_fallback=fallback)
    elif model.kind == BPE:
        vocab = {p: i for i, (p, _, _) in enumerate(model.pieces)}
        core = models.BPE(vocab, _merges(model), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError(f"SentencePiece model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = _normalizer(model)
    strip = [decoders.Strip(" ", 1, 0)] if model.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


def _word_pattern(model: PieceModel) -> str:
    """A pattern that cuts a normalised text only where no piece can reach across.

    Words are runs of letters or of signs, with the markers before them. Signs
    that some piece joins to a letter count as letters. A model whose pieces
    hold a marker inside, or that has no byte fallback, gets whole texts.
    """
    texts = [p.lstrip(MARK) for p, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)]
    if model.kind != BPE or not any(kind == BYTE for _, _, kind in model.pieces) or any(MARK in t for t in texts):
        return r"(?s).+"
    signs = {c for t in texts for c in t if not (c.isalpha() or c.isdecimal())} | {"\n"}
    while joined := {c for t in texts if not signs.isdisjoint(t) and not signs.issuperset(t) for c in t} & signs:
        signs -= joined
    some = "".join(map(re.escape, sorted(signs)))
    return f"{MARK}*[^{MARK}{some}]+|{MARK}*[{some}]+|{MARK}+" if signs else f"{MARK}*[^{MARK}]+|{MARK}+"


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    That gives the ids of the whole text, since no piece reaches over the start
    of a word. Every new word is also encoded by the sentencepiece library, and
    put together again from its pieces.
    """

    #: Words remembered at most; then the memory starts afresh.
    WORDS = 200_000
    #: Characters of new words that the libraries encode at once. What they return takes far more room than the ids kept of it.
    LEARNED = 1 << 16

    def __init__(self, data: bytes, threads: int):
        import sentencepiece

        model = parse_model(data)
        self.plain = not model.charsmap and not model.remove_extra_whitespaces
        self.prefix = MARK if model.add_dummy_prefix else ""
        self.normalizer = _normalizer(model)
        self.tokenizer = build_tokenizer(model)
        self.tokenizer.normalizer = None
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data + NO_NORMALIZING)
        self.threads = threads
        self.bytes = [bytes([int(p[3:-1], 16)]) if kind == BYTE else p.encode() for p, _, kind in model.pieces]
        self.words = re.compile(_word_pattern(model)).findall
        #: Packed as 32-bit numbers.
        self.ids: dict[str, bytes] = {}
        self.odd: dict[str, tuple[bool, bool]] = {}

    def normalize(self, text: str) -> str:
        if not text:
            return ""
        return self.prefix + text.replace(" ", MARK) if self.plain else self.normalizer.normalize_str(text)

    def _learn(self, words: list[str]) -> None:
        for word, encoding, same in zip(
            words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), self.reference.encode(words, num_threads=self.threads)
        ):
            ids = encoding.ids
            self.ids[word] = array("i", ids).tobytes()
            back = b"".join(map(self.bytes.__getitem__, ids)) == word.encode()
            if not back or ids != same:
                self.odd[word] = (back, ids == same)

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bool, bool]]:
        """Ids of each text, packed as 32-bit numbers, whether they decode to it, and whether sentencepiece agrees."""
        split = [self.words(self.normalize(t)) for t in texts]
        if len(self.ids) > self.WORDS:
            self.ids.clear()
            self.odd.clear()
        for new in _chunks([w for w in set(chain.from_iterable(split)) if w not in self.ids], self.LEARNED):
            self._learn(new)
        for text, words in zip(texts, split):
            odd = [self.odd[w] for w in words if w in self.odd] if self.odd else []
            back = (not self.plain or MARK not in text) and all(o[0] for o in odd)
            yield b"".join(map(self.ids.__getitem__, words)), back, all(o[1] for o in odd)


def _chunks(texts: list[str], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Consecutive texts of up to so many characters together; a longer text is a chunk of its own."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > most:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def encode_documents(documents: DataFrame, model_file: str, threads: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: id_col, n_tokens, token_ids, decoded_equal, parity.

    decoded_equal says that decoding the ids gives the normalised text back
    (not so if the text holds the metaspace marker itself); parity that the
    sentencepiece library finds the same ids. A NULL or empty text has no
    tokens. Rows that repeat are encoded each; other columns are ignored. The
    model file is read where the job starts and travels with the tasks.
    """
    limit_batches(documents.sparkSession)
    with open(model_file, "rb") as f:
        data = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        encoder = WordEncoder(data, threads)
        for batch in slices(batches, text_col):
            at = 0
            for chunk in _chunks(["" if t is None else t for t in batch.column(1).to_pylist()]):
                ids, back, same = zip(*encoder.encode(chunk))
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.record_batch(
                    [
                        batch.column(0).slice(at, len(chunk)),
                        pa.array(np.diff(ends), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))),
                        pa.array(back, pa.bool_()),
                        pa.array(same, pa.bool_()),
                    ],
                    names=[id_col, "n_tokens", "token_ids", "decoded_equal", "parity"],
                )
                at += len(chunk)
        del encoder
        release_memory()

    rows = documents.select(id_col, text_col)
    id_type = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, n_tokens long, token_ids array<int>, decoded_equal boolean, parity boolean")


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """The texts (id_col, text) of rows of token_ids; NULL ids give an empty text."""
    with open(model_file, "rb") as f:
        data = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build_tokenizer(parse_model(data))
        for batch in batches:
            texts = tokenizer.decode_batch([ids or [] for ids in batch.column(1).to_pylist()], skip_special_tokens=False)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    rows = encoded.select(id_col, "token_ids")
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, text string")
