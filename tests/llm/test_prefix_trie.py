"""The trie of shared prefixes against a plain one. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from tracklab.llm import prefix_trie


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children: dict[tuple, list[tuple]] = {n: [] for n in members}
    for n in members:
        if n:
            children[n[:-1]].append(n)
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[k] for k in children[n]) or 1
        saved[n] = (len(members[n]) - 1) * (len(n[-1][1].split()) if n else 0) + sum(saved[k] for k in children[n])
    rows = []
    for n, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(n))
        parent = min(members[n[:-1]]) if n else None
        rows.append((min(own), len(n), parent, len(own), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def conversations():
    rnd = random.Random(6)
    found: dict[int, list[tuple[str, str]]] = {}
    for c in rnd.sample(range(-50, 5000), 400):
        start = found[rnd.choice(list(found))] if found and rnd.random() < 0.8 else []
        more = [(rnd.choice(["user", "assistant", ""]), rnd.choice(["", "yes", "tell me  more", "é\tb", "no way\n"])) for _ in range(rnd.randrange(5))]
        found[c] = start[: rnd.randrange(len(start) + 1)] + more
    found[7000] = found[7001] = [("user", "again and again")] * 45
    found[7002] = found[7000][:30] + [("assistant", "stop")]
    return found


@pytest.mark.parametrize(("shard", "band"), [(4096, 256), (50, 7), (3, 1)])
def test_nodes_match_a_plain_trie(spark, conversations, monkeypatch, shard, band):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    monkeypatch.setattr(prefix_trie, "BAND", band)
    rows = [(c, None if i == 0 else i * 3, r or None, t or None, 1, "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "clash")], "conv_id long, turn int, role string, text string, depth int, key string").repartition(4)
    members = spark.createDataFrame([(c,) for c in [*conversations, 7000]], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_trie(table, members).collect()), key=str) == plain(conversations)


def test_conversations_without_turns_and_none(spark, conversations):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(table).count() == 0
    members = spark.createDataFrame([(5,), (12,)], "conv_id long")
    assert list(map(tuple, prefix_trie.prefix_trie(table, members).collect())) == plain({5: [], 12: []})


def test_repeated_rows_are_repeated_turns(spark):
    table = spark.createDataFrame([(1, 0, "user", "a b"), (1, 0, "user", "a b"), (2, 0, "user", "a b")], "conv_id long, turn int, role string, text string")
    said = ("user", "a b")
    assert sorted(map(tuple, prefix_trie.prefix_trie(table).collect()), key=str) == plain({1: [said, said], 2: [said]})
