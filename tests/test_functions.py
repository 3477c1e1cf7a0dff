"""Scalar column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from handmade import hand_entries
from tracklab import functions as tf
from tracklab.operators import dedup
from tracklab.sources import catalog


def _one(spark, col):
    return spark.range(1).select(col).first()[0]


def test_urls_and_uris(spark):
    df = spark.createDataFrame([("abc",), ("spotify:track:xyz",), (None,)], "id string")
    assert [r[0] for r in df.select(tf.track_uri("id")).collect()] == ["spotify:track:abc", "spotify:track:xyz", None]
    assert [r[0] for r in df.select(tf.entity_url("https://open.example/track/", "id")).collect()][0] == "https://open.example/track/abc"


def test_default_names_and_ellipsize(spark):
    name, desc = tf.default_names("2024-03-05")
    assert _one(spark, name) == "Master Library 2024-03-05"
    assert "2024-03-05" in _one(spark, desc)
    assert _one(spark, tf.ellipsize(F.lit("abcdef"), 3)) == "abc..."
    assert _one(spark, tf.ellipsize(F.lit("abc"), 3)) == "abc"


def test_years_keys_labels_rounding(spark):
    df = spark.createDataFrame([("1999-12-01",), ("0000",), ("19x9",), (None,)], "d string")
    assert [r[0] for r in df.select(tf.release_year_int("d")).collect()] == [1999, None, None, None]
    assert [r[0] for r in df.select(tf.release_year("d")).collect()] == ["1999", "0000", "19x9", None]
    assert _one(spark, tf.decade(F.lit(1999))) == 1990
    keys = spark.createDataFrame([(0,), (11,), (-1,), (None,)], "k int")
    assert [r[0] for r in keys.select(tf.key_name("k")).collect()] == ["C", "B", "Unknown", "Unknown"]
    assert _one(spark, tf.overlap_label(F.lit(2), F.lit(2))) == "In ALL playlists"
    assert _one(spark, tf.overlap_label(F.lit(2), F.lit(3))) == "In 2 playlists"
    assert _one(spark, tf.overlap_label(F.lit(1), F.lit(1))) == "Only in one playlist"
    assert _one(spark, tf.round_half_up(F.lit(2.25), 1)) == 2.3
    assert _one(spark, tf.percent(F.lit(1), F.lit(0), 1)) == 0.0
    assert _one(spark, tf.trim_space(F.lit("\t a b \n"))) == "a b"


def test_share_of_total(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3)], "k string, n long")
    assert dict(map(tuple, df.select("k", tf.share_of_total("n")).collect())) == {"a": 25.0, "b": 75.0}


def test_union_sources_and_merge_order(spark):
    e = hand_entries(spark)
    u = catalog.union_sources({"x": e, "y": e.limit(2)}, fetched_at=dt.datetime(2020, 1, 1))
    assert u.count() == e.count() + 2
    assert {r[0] for r in u.select("playlist_source").distinct().collect()} == {"x", "y"}
    ids = [r["id"] for r in dedup.survivors(e).orderBy(*dedup.merge_order()).collect()]
    assert ids == ["t1", "t6", "t3", "t2", "t5", "t4"]
