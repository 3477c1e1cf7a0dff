"""Phrase mining against a plain count in Python. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tracklab.llm import batches, collocations


def plain(rows: list[tuple], top: int, longest: int = 3, least: int = 10) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    out = []
    for lang, own in counts.items():
        n = sum(c for w, c in own.items() if len(w) == 1)
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        accounted = {p[i : i + m] for p, f in candidates.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * f >= 50 * own[p[i : i + m]]}
        found = []
        for p, a in candidates.items():
            if p not in accounted:
                score, _, l, r = min((1000000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    words = ["of", "the", "New", "york", "é", "état", "ß", "Ⅷ", "a-b", "x\x0b", "STATE", "united", "united states", "of America", " ", "it's"] + [f"w{i}" for i in range(60)]
    weights = [30, 30, 9, 9] + [3] * 12 + [1] * 60
    ends = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "!"]
    texts = ["".join(w + rnd.choice(ends) for w in rnd.choices(words, weights, k=rnd.randrange(60))) for _ in range(700)]
    texts += ["", None, "  .. ", "the the the the the the the the the the the the the the", " ".join(rnd.choices(words, weights, k=60_000))]
    return [(t, rnd.choice(["en", "en", "de", None, "und", ""])) for t in [*texts, texts[0], texts[1]]]


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_match_a_plain_count(spark, rows, top):
    table = spark.createDataFrame([(t, g, 1, 2, "clash") for t, g in rows], "text string, lang string, n int, w0 int, phrase string").repartition(5)
    assert sorted(map(tuple, collocations.collocations(table, top).collect())) == sorted(plain(rows, top))
    assert collocations.collocations(table.limit(0)).count() == 0


def test_phrases_of_four_words(spark, rows):
    table = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations.collocations(table, 500, longest=4).collect())) == sorted(plain(rows, 500, 4))


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_019, 5_000_000_029, 4_000_000_007
    counts = {1: spark.createDataFrame([(1, l), (2, r)], "w0 long, n long"), 2: spark.createDataFrame([(1, 2, a)], "w0 long, w1 long, n long")}
    assert collocations._scored(counts, 2, 50).first()["score"] == 1000000 * a * a // (l * r)


def test_dense_and_sparse_tiles_agree(monkeypatch):
    rng = np.random.default_rng(1)
    left, right = (np.where(rng.random(50_000) < 0.9, rng.zipf(1.3, 50_000) % 3000, collocations.RANKED + rng.integers(0, 9, 50_000)) for _ in range(2))
    expected = Counter(zip(left.tolist(), right.tolist()))
    for dense in (1, 1000, 1 << 30):
        monkeypatch.setattr(collocations, "DENSE", dense)
        found = {(int(left[p]), int(right[p])): int(c) for places, counts in collocations.count_tiles(left, right) for p, c in zip(places, counts)}
        assert found == expected


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 40)
    text = b"one two three. four five\nsix seven eight nine ten eleven twelve thirteen fourteen fifteen, end of it" + b" x" * 60
    parts = list(collocations._parts(text))
    assert b"".join(parts) == text and len(parts) > 2 and all(p[-1] in b".\n," for p in parts[:-1])
    assert batches.SLICE_BYTES > 40
