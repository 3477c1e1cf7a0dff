"""Operators on the hand-checked ten-row library."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from handmade import hand_entries
from tracklab.functions import format_duration, format_total_duration
from tracklab.operators import dedup, overlap, profile, weights
from tracklab.plans import merge


@pytest.fixture(scope="module")
def entries(spark):
    return hand_entries(spark)


def test_source_summary(entries):
    got = {r[0]: tuple(r[1:]) for r in dedup.source_summary(entries).collect()}
    assert got == {
        "playlist_1": (5, 3, 2, 40.0),
        "playlist_2": (5, 4, 1, 20.0),
        "TOTAL": (10, 6, 4, 40.0),
    }


def test_source_summary_empty(spark, entries):
    got = dedup.source_summary(entries.limit(0)).collect()
    assert [tuple(r) for r in got] == [("TOTAL", 0, 0, 0, 0.0)]


def test_ingest_totals(entries):
    assert tuple(dedup.ingest_totals(entries).first()) == (2, 10, 7)


def test_dedup_order_and_survivor(entries):
    rows = dedup.dedup_tracks(entries).orderBy("position").collect()
    assert [r["id"] for r in rows] == ["t1", "t6", "t3", "t2", "t5", "t4"]
    assert [r["position"] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert rows[0]["popularity"] == 52


def test_dedup_is_idempotent(spark, entries):
    once = dedup.dedup_tracks(entries)
    again = dedup.dedup_tracks(once.withColumn("fetched_at", F.lit(None).cast("timestamp_ntz")))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_parts_with_limit_4(entries):
    plan = merge.merge_library(entries, limit=4, base_name="Mix").orderBy("position").collect()
    assert [(r["part"], r["id"]) for r in plan] == [(1, "t1"), (1, "t6"), (1, "t3"), (1, "t2"), (2, "t5"), (2, "t4")]
    assert {r["part_name"] for r in plan} == {"Mix (Part 1)", "Mix (Part 2)"}
    parts = {r["part"]: (r["tracks"], r["first_position"], r["last_position"]) for r in merge.assign_parts(entries, 4, "Mix").collect()}
    assert parts == {1: (4, 1, 4), 2: (2, 5, 6)}


def test_single_part_has_plain_name(entries):
    names = {r["part_name"] for r in merge.merge_library(entries, base_name="Mix").collect()}
    assert names == {"Mix"}


def test_duplicated_tracks(entries):
    got = {r["id"]: r["weight"] for r in weights.duplicated_tracks(entries).collect()}
    assert got == {"t1": 4, "t4": 2}


def test_weight_stats_one_list(entries):
    assert tuple(weights.weight_stats(entries, "playlist_1").first()) == (3, 1.67, 1)
    assert tuple(weights.weight_stats(entries, "nope").first()) == (0, 0.0, 0)


def test_overlap_pair(entries):
    assert tuple(overlap.overlap_pair(entries, "playlist_1", "playlist_2").first()) == (2, 3, 1)


def test_library_stats(entries):
    r = profile.library_stats(entries).first()
    assert (r["unique_tracks"], r["artists"], r["albums"], r["total_duration_ms"], r["explicit_tracks"]) == (6, 2, 4, 5106000, 2)
    assert r["total_duration"] == "1h 25m"


def test_quick_stats(entries):
    r = profile.quick_stats(entries).first()
    assert (r["total_hours"], r["avg_popularity"]) == (2.6, 50.3)


def test_release_years(entries):
    assert dict(map(tuple, profile.release_years(entries).collect())) == {"2011": 1, "1999": 1, "1985": 2, "0000": 1}
    assert dict(map(tuple, profile.release_years_since(entries).collect())) == {1999: 1, 2011: 1}


def test_duration_histogram(entries):
    rows = {r["bin"]: r["tracks"] for r in profile.duration_histogram(entries).collect()}
    assert len(rows) == 60
    assert {k: v for k, v in rows.items() if v} == {18: 2, 24: 1, 59: 1}


def test_dedup_audit_counts_entries(entries):
    r = dedup.dedup_audit(entries, "playlist_1", "playlist_2").first()
    assert r["cross_playlist_overlap"] == 3
    assert r["duplicates_removed"] == 10 - r["unique_tracks"]


def test_isrc_variants(entries):
    rows = {r["isrc"]: r["id_count"] for r in dedup.isrc_variants(entries).collect()}
    assert rows == {"X1": 2}


def test_format_duration(spark):
    df = spark.createDataFrame([(180000,), (3725000,), (None,)], "ms int")
    got = [r[0] for r in df.select(format_duration("ms")).collect()]
    assert got == ["3:00", "1:02:05", None]
    assert df.select(format_total_duration(F.lit(5106000))).first()[0] == "1h 25m"


def test_default_pair_ties_by_smaller_id(entries):
    assert dedup.default_pair(entries) == ("playlist_1", "playlist_2")
