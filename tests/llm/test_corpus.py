"""The corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import re
import subprocess
import sys
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tracklab.llm import fingerprints, jaccard_join, licenses, mixing, pieces, pseudonyms, quality, topk_search, toxicity, warc
from tracklab.llm.batches import BATCH_BYTES, limit_batches
from tracklab.llm.jobs import piece_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score double"
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru") for b in ("ten", "sal", "por") for c in ("a", "e", "is", "on")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def documents(spark):
    """Prose, copies, near copies, repeated rows, NULLs, empty and long texts, and columns with clashing names."""
    base = prose(1, 200)
    texts = [base, base, base.replace(WORDS[0], "other", 1), base.upper(), prose(2, 200), prose(3, 3), "", None, "  \n ", prose(4, 30_000), "añ b c", "a b c d e"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 4 else f"s{i % 3}", None, 7, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, prose(5, 50), None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(texts: dict) -> tuple[dict, dict]:
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    name = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            old, new = max(name[a], name[b]), min(name[a], name[b])
            name = {i: new if n == old else n for i, n in name.items()}
    return name, {i: len(s) for i, s in sets.items()}


def test_similar_groups_match_all_pairs(spark, documents, empty):
    edited = []
    for group in range(4):
        words = prose(10 + group, 120).split()
        for copy in range(12):
            own = list(words)
            for place in np.random.default_rng(100 * group + copy).integers(0, 120, copy % 6):
                own[place] = f"x{copy}"
            edited.append((100 + 20 * group + copy, " ".join(own[copy // 4 :])))
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(edited, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in rows.collect() if r.doc_id is not None}
    names, sizes = components(texts)
    found = jaccard_join.similar_groups(rows).collect()
    assert len(found) == rows.count()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found if r.doc_id is not None} == {i: (names[i], sizes[i]) for i in texts}
    assert jaccard_join.similar_groups(empty).count() == 0


def test_later_links_join_components_without_earlier_ones(spark, monkeypatch):
    # Made-up texts, each of which goes on a little further than the one before, and copies of the first with another end.
    words = [f"w{i}" for i in range(1000)]
    texts = [words[20 * i : 20 * i + 200] for i in range(30)] + [[*words[:199], f"end{i}"] for i in range(40)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    searched = []

    def noted(edges, a, b, search=jaccard_join.connected_components):
        searched.append({frozenset(r) for r in edges.select(a, b).collect()})
        return search(edges, a, b)

    monkeypatch.setattr(jaccard_join, "connected_components", noted)
    assert {r.component_id for r in jaccard_join.similar_groups(rows).collect()} == {0}
    first, later = searched
    assert later and not first & later


def test_shingles_of_the_same_documents_give_one_region(spark):
    rows = [(2 * i + copy, prose(60 + i, 400) + " end" * copy, 2 * i + copy) for i in range(5) for copy in range(2)]
    signatures = jaccard_join._signatures(spark.createDataFrame(rows, "doc_id long, text string, owner long")).cache()
    regions = jaccard_join._regions(spark.createDataFrame(rows, "doc_id long, text string, owner long"), jaccard_join._frequencies(signatures), 3).collect()
    assert len(regions) == len(rows) and {r.set_id for r in regions} == {r.set_id for r in signatures.filter("place is null").collect()}
    assert min(r.n for r in regions) > 90


def test_unlike_documents_with_a_common_passage_are_not_compared(spark, monkeypatch):
    # Made-up texts with a passage in common that no part of the corpus shows to be frequent. Every fifth has a near copy, barely similar enough.
    passage = " ".join(f"common{i}" for i in range(24))
    texts = {i: f"{passage} {' '.join(f'w{i}x{j}' for j in range(400))}" for i in range(40)}
    texts |= {100 + i: " ".join([*texts[i].split()[:368], *(f"end{i}x{j}" for j in range(54))]) for i in range(0, 40, 5)}
    compared = []

    def noted(pairs, *others, search=jaccard_join._similarities):
        compared.extend(pairs.select("a", "b").collect())
        return search(pairs, *others)

    monkeypatch.setattr(jaccard_join, "_frequencies", lambda signatures: np.zeros(1 << jaccard_join.TABLE_BITS, np.uint8))
    monkeypatch.setattr(jaccard_join, "_similarities", noted)
    found = jaccard_join.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    names, _ = components(texts)
    assert {r.doc_id: r.component_id for r in found} == names and len(set(names.values())) == 40
    assert len(compared) == 8


def test_long_texts_reach_workers_in_bounded_batches(spark):
    limit_batches(spark)
    rows = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    sizes = rows.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.nbytes])], names=["n"]) for b in batches), "n long").collect()
    assert len(sizes) > 5 and max(r.n for r in sizes) < 2 * BATCH_BYTES


def test_one_of_each_group_of_copies_stays_whatever_the_ids(spark):
    a, b, c, d, e = (prose(50 + i, 80) for i in range(5))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (4, d + " end"), (5, None), (None, a), (None, e), (None, e), (None, e + " end"), (6, b), (6, b)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    named = sorted((r.doc_id, r.text or "") for r in kept if r.doc_id is not None)
    assert named == sorted([(1, a), (2, b), (3, c), (3, d), (5, "")])
    assert [r.text.removesuffix(" end") for r in kept if r.doc_id is None] == [e]


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.1, 16).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [None] * 16), (303, [float("nan")] * 16), (None, rows[1][1])]
    vectors = topk_search.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    kept = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    assert set(kept) == set(range(301))
    expected = set()
    for q in range(0, 301, 20):
        best = sorted((-int(kept[q] @ v), i) for i, v in kept.items() if i != q)[:5]
        expected |= {(q, place, i, -score) for place, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in topk_search.search(vectors.filter("vec_id % 20 = 0"), vectors, 5).collect()} == expected
    assert topk_search.search(vectors.limit(0), vectors).count() == 0


def test_bounds_keep_the_best():
    rng = np.random.default_rng(5)
    vectors = (rng.integers(-3, 4, (2000, 4)) ** 3).astype(np.float32)
    queries = rng.integers(-9, 9, (3, 4)).astype(np.float32)
    open_ = topk_search.could_qualify(queries, vectors, np.sort(vectors, axis=0), 10)
    assert open_.mean() < 0.2
    for kept, scores in zip(open_, queries @ vectors.T):
        assert kept[scores > np.sort(scores)[-10]].all()


def test_bounds_decide_for_embeddings(spark, sf001):
    rows = topk_search.quantized(spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/embeddings.parquet")).collect()
    vectors = np.array([r.vector for r in rows], np.float32)
    queries = vectors[[r.vec_id % 20 == 0 for r in rows]]
    open_ = topk_search.could_qualify(queries, vectors, np.sort(vectors, axis=0), 21)
    assert open_.mean() < 0.1


def test_pieces_match_the_sentencepiece_library(documents, empty):
    import sentencepiece

    reference = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    encoded = pieces.encode_documents(documents, piece_model())
    for r in encoded.collect():
        assert r.token_ids == reference.encode(texts[r.doc_id]) and r.parity and r.decoded_equal
    assert {r.doc_id: r.text for r in pieces.decode_documents(encoded, piece_model()).collect()} == texts
    assert pieces.encode_documents(empty, piece_model()).count() == 0


def test_encoding_many_new_words_takes_little_memory():
    code = """
import re, sys
from tracklab.llm import pieces

def peak():
    return int(re.search(r"VmHWM:\\s+(\\d+)", open("/proc/self/status").read())[1]) / 1024

with open(sys.argv[1], "rb") as f:
    encoder = pieces.WordEncoder(f.read(), 2)
encoder._learn(["warm"])
before = peak()
text = " ".join(f"w{i * 7919:x}" for i in range(150_000))  # made-up words
assert all(same for _, _, same in encoder.encode([text]))
print(peak() - before)
"""
    done = subprocess.run([sys.executable, "-c", code, piece_model()], capture_output=True, text=True, check=True, env={"PYTHONPATH": ":".join(sys.path), "PATH": ""})
    assert float(done.stdout) < 130


def test_fingerprints_follow_the_order_of_ids(documents, empty):
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is None, -(r.doc_id or 0), r.text or ""))
    found = {}
    for r in fingerprints.fingerprint_documents(documents).collect():
        found.setdefault(r.doc_id, []).append((r.n_chars, r.edited_sha256, r.fingerprint))
    import hashlib

    expected = {}
    for r, following in zip(rows, rows[1:] + rows[:1]):
        text = r.text or ""
        edited = fingerprints.replace_end(text, following.text or "").encode()
        expected.setdefault(r.doc_id, []).append((len(text), hashlib.sha256(edited).hexdigest(), fingerprints.fingerprint(text.encode())))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_likeness_is_bounded_and_orders_edits():
    one, other = (fingerprints.fingerprint(prose(i, 400).encode()) for i in (1, 2))
    half = fingerprints.fingerprint(fingerprints.replace_end(prose(1, 400), prose(2, 400)).encode())
    assert fingerprints.likeness(one, one) == 1 and 0 <= fingerprints.likeness(one, other) < fingerprints.likeness(one, half) < 1


def test_pseudonyms_keep_format_and_link_values(spark, documents):
    texts = ["pay 4417744280351547 or 4417 7442 8035 1547.", "no card 4417744280351548, no date 1999-02-30", "seen 1980-02-29 at 10.0.0.1", "Ann.9@mail.example ANN.9@mail.example", None, ""]
    rows = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    first, second = re.findall(r"\d[\d ]{14,}\d", rows[0])
    assert first == second.replace(" ", "") != "4417744280351547"
    assert sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(first)))) % 10 == 0
    assert rows[1] == texts[1] and rows[4:] == [None, ""]
    assert re.fullmatch(r"seen (19|20)\d\d-[01]\d-[0-3]\d at \d+\.\d+\.\d+\.\d+", rows[2]) and "1980-02-29" not in rows[2]
    low, high = rows[3].split()
    assert low.lower() == high.lower() != "ann.9@mail.example"
    days = spark.range(72684).select(pseudonyms.permute_number(F.col("id"), pseudonyms.DATE_SIDES, "key", "date").alias("n"))
    assert days.distinct().count() == 72684
    assert pseudonyms.pseudonymize(documents, "key").schema == documents.schema


def test_pseudonyms_of_further_formats(spark):
    """Values made up for the test; those that fail their check are ordinary text."""
    values = ["\u0436\u0443\u043a@mail.example", "m\u00fcller@mail.example", "826-555-4081", "123 45 6789", "3/7/1980", "7.3.1980", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "2001:db8::8a2e:370:7334"]
    plain = ["12:30:45", "std::vector", "DE88 3704 0044 0532 0130 00", "000 45 6789", "31/31/1980", "123 45 6789 11", "1826-555-4081"]
    table = spark.createDataFrame([(i, f"see {v} there") for i, v in enumerate([*values, *plain, "m\u00e4ller@mail.example", *values])], "doc_id long, text string")
    hidden = [r.text.removeprefix("see ").removesuffix(" there") for r in pseudonyms.pseudonymize(table, "key").orderBy("doc_id").collect()]
    n = len(values)
    assert all(h != v for h, v in zip(hidden, values)) and hidden[n : n + len(plain)] == plain and hidden[-n:] == hidden[:n]
    assert hidden[0].endswith("@mail.example") and re.fullmatch("[a-z]{3}", hidden[0].split("@")[0]) and hidden[1] != hidden[n + len(plain)]
    assert [re.sub("[0-9]", "9", h) for h in hidden[2:4]] == ["999-999-9999", "999 99 9999"] and re.fullmatch(r"\d\d?/\d\d?/\d{4}", hidden[4])
    for h, v in zip(hidden[6:8], values[6:8]):
        signs = h.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1 and re.sub("[0-9]", "9", h[:2] + h[4:7]) [:2] == v[:2]


def test_stages_keep_columns_named_like_their_own(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    names = ["quality_score", "document_key", "rank", "copy", "size", "draw", "target", "others", "copies", "owner", "set_id"]
    docs = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names)).cache()
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_near_copies, corpus_pipeline.hide_personal_values, corpus_pipeline.mix_sources):
        kept = stage(spark, docs, sf0001)
        assert set(kept.columns) == set(docs.columns) and kept.count() > 0
        assert all(r[n] == f"{n}{r.doc_id}" for r in kept.collect() for n in names)
        assert stage(spark, docs.limit(0), sf0001).count() == 0
        odd = docs.filter("doc_id < 5").withColumn("text", F.when(F.col("doc_id") < 3, F.col("text"))).withColumn("source", F.lit(None).cast("string"))
        assert set(stage(spark, odd.union(odd), sf0001).columns) == set(docs.columns)
    assert corpus_pipeline.encode(spark, docs, sf0001).count() == docs.count()


def test_pseudonyms_do_not_depend_on_numbers_beside_them(spark):
    """Card and phone numbers made up for the test, alone and with other numbers before and after."""
    cards = ["4417744280351547", "4417 7442 8035 1547", "4417-7442-8035-1547", "3782 822463 10005", "378282246310005"]
    phones = ["+1 (826) 555-4081", "+18265554081", "(826) 555-4081", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "+493012345678"]
    around = [("", ""), *((f"{n} ", "") for n in ("7", "12", "123", "2024", "1999 2000")), *(("", f" {n}") for n in ("7", "12", "123", "0527", "05/27", "12 345")),
              ("1 ", " 123"), ("", "-"), ("-", ""), ("no.", "."), ("12-", "-123"), ("", " 3rd")]
    cases = [(v, before, after) for v in cards + phones for before, after in around if v in cards or not before.endswith("-")]
    table = spark.createDataFrame([(i, b + v + a) for i, (v, b, a) in enumerate(cases)], "doc_id long, text string")
    hidden = [r.text for r in pseudonyms.pseudonymize(table, "key").orderBy("doc_id").collect()]
    alone = {v: t for (v, b, a), t in zip(cases, hidden) if not b + a}
    assert all(t != v and re.sub(r"\d", "9", t) == re.sub(r"\d", "9", v) for v, t in alone.items())
    assert hidden == [b + alone[v] + a for v, b, a in cases]
    one, other = "4417744280351547", "378282246310005"
    mixed = [f"{one} {other}", f"{one} 44177 44280 351547", f"{one} 10.0.0.1", f"{one} 1980-02-29", f"{one} 123-45-6789", f"{one} 12ab34cd56ef78ab12ab34cd56ef78ab", "0.4417744280351547", "1999 2000 2001 2002 2003"]
    rows = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    assert rows[0] == f"{alone[one]} {alone[other]}" and rows[1].replace(" ", "") == 2 * alone[one]
    assert all(r.startswith(f"{alone[one]} ") and r.split(" ")[1] != m.split(" ")[1] for r, m in zip(rows[2:6], mixed[2:6]))
    assert rows[6:] == mixed[6:]


def test_licence_scan_and_expressions(documents, empty):
    text = b"CC-BY x cc.by! General Public\nLicense\n// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND ISC the rest"
    found = licenses.scan_text(licenses.build_automaton(), text)
    assert (found["n_base"], found["first_word"], found["last_word"], found["base_labels"]) == (3, 0, 5, "cc-by,gpl")
    assert {"mit", "gpl-2.0-only", "isc"} <= set(found["labels"].split(","))
    assert licenses.parse_expression("a or b and c with d") == ["a", "b", "c", "d", "with", "and", "or"]
    assert licenses.parse_expression("(a or") == ["a"] and licenses.evaluate([]) == (set(), None)
    assert licenses.scan_licenses(documents).count() == documents.count() and licenses.scan_licenses(empty).count() == 0


def test_archives_give_every_page_back(spark, tmp_out):
    same = "<html>" + prose(1, 500)
    rows = [(3, "http://a/ b", same), (1, None, same), (2, "u", None), (5, "u", ""), (1, "v", same), (None, "u", same)] + [(10 + i, f"http://a/{i}", prose(i, 900)) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archives(pages, f"file://{tmp_out}")
    back = warc.read_archives(manifest, f"file://{tmp_out}").collect()
    assert sorted((r.page_id or 0, r.payload_bytes) for r in back) == sorted((i or 0, len((h or "").encode())) for i, _, h in rows)
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in back if (r.page_id or 0) < 10) == [
        (0, "revisit", 1), (1, "response", None), (1, "revisit", 1), (2, "response", None), (3, "revisit", 1), (5, "revisit", 2)]
    assert {r.html for r in back if r.record_type == "response"} == {h or "" for _, _, h in rows}
    assert warc.write_archives(pages.limit(0), f"file://{tmp_out}").count() == 0


def test_mix_reaches_targets(spark, documents, empty):
    rows = [(i, prose(i, int(np.random.default_rng(i).integers(1, 80))), ["b", "a", None, "c"][i % 7 % 4]) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(table, keep_text=False).collect()
    assert set(found) == set(mixing.mix(table.repartition(5), keep_text=False).collect())
    taken, targets = {}, {}
    for r in found:
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        targets[r.source] = (r.target, r.source_size)
        assert 0 <= r.copies <= 2
    weights, open_, rest = dict(zip(["a", "b", "c", None], [3, 1, 2, 3])), {"a", "b", "c", None}, 1.5 * sum(s for _, s in targets.values())
    while full := {s for s in open_ if weights[s] * rest / sum(weights[o] for o in open_) > 2 * targets[s][1]}:
        rest -= sum(2 * targets[s][1] for s in full)
        open_ -= full
    for source, (target, size) in targets.items():
        assert target == pytest.approx(weights[source] * rest / sum(weights[o] for o in open_) if source in open_ else 2 * size)
        assert taken[source] == pytest.approx(target, rel=0.01)
    assert mixing.mix(documents).count() == documents.count() and mixing.mix(empty).count() == 0


def test_mix_takes_documents_by_their_size(spark):
    sizes = {i: 400 if i == 0 else 40 if i % 2 else 10 for i in range(3000)}
    table = spark.createDataFrame([(i, prose(i, n), "a") for i, n in sizes.items()], "doc_id long, text string, source string")
    copies = {r.doc_id: r.copies for r in mixing.mix(table, weights=(1.0,), share=0.4, max_repeat=1.0, keep_text=False).collect()}
    # On average 0.4 * (10 + 40) words of each pair: chances of 10 and 40 times 20 / (10 ** 2 + 40 ** 2).
    for size, chance in ((10, 0.118), (40, 0.471), (400, 1)):
        assert np.mean([copies[i] for i, n in sizes.items() if n == size]) == pytest.approx(chance, abs=0.05)


def labelled(spark, sf_dir: str, column: str):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return docs, labels.filter(~held), {r.doc_id: r[column] for r in labels.filter(held).collect()}


def rank_quality(scores: dict, truth: dict) -> float:
    good, bad = ([scores[i] for i, y in truth.items() if y == k] for k in (1, 0))
    return float(np.mean([[(g > b) + 0.5 * (g == b) for b in bad] for g in good]))


def test_quality_on_held_out_documents(spark, sf001, documents, empty):
    docs, known, truth = labelled(spark, sf001.replace("sf0.01", "sf0.1"), "quality")
    model = quality.fit_quality(docs, known)
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(docs, model).select("doc_id", "quality_score").collect()}
    assert rank_quality(scores, truth) > 0.95
    assert np.mean([scores[i] >= quality.THRESHOLD for i, y in truth.items() if y == 1]) > 0.97
    assert quality.score_quality(documents, model).count() == documents.count()
    assert quality.score_quality(empty, quality.fit_quality(empty, known.limit(0))).count() == 0


def test_quality_learns_from_rare_unlabelled_documents(spark):
    plain = [(i, prose(i, 60) if i % 2 else "#" * (i % 90 + 30), "en") for i in range(6000)]
    rare = [(6000 + i, f"{i} " * 400, "fr") for i in range(3)]
    docs = spark.createDataFrame([*plain, *rare], "doc_id long, text string, lang string")
    known = docs.filter("doc_id < 200")
    pool = quality.Unlabelled(docs, known)
    languages = quality.LogisticModel(np.zeros(14), np.ones(14), np.eye(14)[-1] * 20, -10.0)
    undecided = quality.LogisticModel(np.zeros(quality.BUCKETS), np.ones(quality.BUCKETS), np.zeros(quality.BUCKETS), 0.0)
    (_, _, none), (content, metadata, labels) = pool.most_sure([undecided, languages])
    assert len(none) == 0 and labels.sum() == 3 and (labels == 0).sum() == quality.EXCHANGED
    assert {tuple(c) for c in content[labels == 1]} == {tuple(quality.content_view(t.encode())) for _, t, _ in rare}
    assert (pool.most_sure([undecided, languages])[1][2] == 0).all()


def test_toxicity_on_held_out_documents(spark, sf001, documents, empty):
    docs, known, truth = labelled(spark, sf001.replace("sf0.01", "sf0.1"), "toxic")
    model = toxicity.fit_toxicity(docs, known)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert rank_quality(scores, truth) > 0.9
    assert toxicity.score_toxicity(documents, model).count() == documents.count()
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, known.limit(0))).count() == 0


def test_toxicity_learns_from_the_end_of_long_texts(spark):
    # Made-up insult, always past the first 9000 characters.
    texts = [(i, prose(1000 + i, 1800) + (" grubblewort" if i % 2 else " thanks")) for i in range(80)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs.filter("doc_id < 60"), docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic").filter("doc_id < 60"))
    scores = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs.filter("doc_id >= 60"), model).collect()}
    assert b"grubblewort" in model.toxic and scores == {i: i % 2 for i in range(60, 80)}


def test_checksum_of_ids_is_that_of_zlib(spark):
    row = spark.range(5).select((F.crc32(F.col("id").cast("string").cast("binary")) % 5).alias("m")).collect()
    assert [r.m for r in row] == [zlib.crc32(str(i).encode()) % 5 for i in range(5)]
