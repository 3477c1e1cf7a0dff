"""Connected components, strict JSON and exact means on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tracklab.operators import profile
from tracklab.operators.components import connected_components
from tracklab.sources import ingest


def test_shuffled_chain_needs_few_rounds(spark):
    order = list(range(1000))
    random.Random(4).shuffle(order)
    edges = spark.createDataFrame([*zip(order, order[1:]), (2000, 2001), (3000, 3000), (4000, None)], "a long, b long")
    found, rounds = connected_components(edges, "a", "b")
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1000)} | {(2000, 2000), (2001, 2000)}
    assert rounds <= 15


def test_groups_around_their_smallest_node_need_no_round(spark):
    edges = spark.createDataFrame([(i, i % 2) for i in range(2, 40)], "a long, b long")
    found, rounds = connected_components(edges, "a", "b")
    assert {tuple(r) for r in found.collect()} == {(i, i % 2) for i in range(40)} and rounds == 0
    one_more, rounds = connected_components(edges.union(spark.createDataFrame([(0, 1)], edges.schema)), "a", "b")
    assert {tuple(r) for r in one_more.collect()} == {(i, 0) for i in range(40)} and rounds == 1


def test_text_beside_json_is_refused(spark):
    track = '{"track":{"id":"a"}}'
    texts = [track, f" {track}\n", f"{track} trailing", f"{track},1", f"{track}{track}", "null", "[1]", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, raw_json string").withColumns(
        {"playlist_source": F.lit("s"), "fetched_at": F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")})
    good, bad = ingest.extract_raw(rows)
    assert sorted(r.raw_id for r in good.collect()) == [0, 1]
    assert {r.raw_id: r.reason for r in bad.collect()} == {2: "unparseable", 3: "unparseable", 4: "unparseable", 5: "not_an_object", 6: "not_an_object", 7: "unparseable"}
    assert ingest.json_key_profile(rows).first().items == 2


def test_mean_minutes_exactly_on_a_half_round_up(spark):
    rows = [(str(i), "a", "b", "s", d, 1, "1999", False) for i, d in enumerate((130911, 229875, 299481, 149733))]
    entries = spark.createDataFrame(rows, "id string, artist string, album string, playlist_source string, duration_ms int, popularity int, release_date string, explicit boolean")
    assert profile.basic_stats(entries).first().avg_duration_min == 3.38
    assert profile.source_profile(entries).first().avg_duration_minutes == 3.38
    assert profile.decade_distribution(entries).first().avg_duration_min == 3.38
