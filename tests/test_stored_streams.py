"""Streaming jobs over stored tables, whether a table is one file or a folder of part files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from handmade import hand_entries
from tracklab import jobs
from tracklab.operators import dedup, weights
from tracklab.schemas import FEATURE_BATCH, PAGE
from tracklab.sources import store


def _store(df, folder: str, name: str, as_folder: bool) -> None:
    """Write df as two part files in a folder, or as a single file, with another table beside it."""
    df.sparkSession.range(3).write.parquet(f"{folder}/other.parquet")
    if as_folder:
        df.repartition(2).write.parquet(f"{folder}/{name}.parquet")
        return
    df.coalesce(1).write.parquet(f"{folder}/parts")
    part = next(f for f in os.listdir(f"{folder}/parts") if f.endswith(".parquet"))
    os.link(f"{folder}/parts/{part}", f"{folder}/{name}.parquet")


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.mark.parametrize("as_folder", [False, True])
def test_ingest_of_stored_pages(spark, tmp_out, as_folder):
    # Two made-up pages of one list.
    rows = [(f"p{o}", f"https://api.example.invalid/v1/playlists/Q1/tracks?offset={o}", o, f"q{o}") for o in (0, 1)]
    pages = spark.createDataFrame(rows, "file_name string, href string, offset int, _id string").withColumn(
        "items", F.from_json(F.format_string('[{"track": {"id": "%s"}}]', "_id"), PAGE["items"].dataType)
    )
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in PAGE if f.name not in pages.columns]
    _store(pages.select("*", *missing).select(*PAGE.fieldNames()), tmp_out, "landed_pages", as_folder)
    got = jobs.run_incremental_ingest(spark, tmp_out)
    assert _rows(got, ["playlist_source", "position", "id"]) == [("Q1", 0, "q0"), ("Q1", 1, "q1")]


@pytest.mark.parametrize("as_folder", [False, True])
def test_folding_of_stored_batches(spark, sf0001, tmp_out, as_folder):
    stored = jobs._features(spark, sf0001).limit(5)
    batches = spark.read.schema(FEATURE_BATCH).parquet(f"{sf0001}/feature_batches.parquet")
    stored.write.parquet(f"{tmp_out}/track_features.parquet")
    _store(batches, tmp_out, "feature_batches", as_folder)
    got = jobs.run_incremental_features(spark, tmp_out)
    expect = store.public_columns(store.upsert_features(jobs._features(spark, tmp_out), batches))
    assert got.count() > 5
    assert _rows(got, expect.columns) == _rows(expect, expect.columns)


@pytest.mark.parametrize("as_folder", [False, True])
def test_timeline_of_stored_entries(spark, tmp_out, as_folder):
    entries = hand_entries(spark)
    _store(entries, tmp_out, "playlist_entries", as_folder)
    got, expect = jobs.run_streaming_duplication_timeline(spark, tmp_out), weights.duplication_timeline(entries)
    assert _rows(got, expect.columns) == _rows(expect, expect.columns)


@pytest.mark.parametrize("as_folder", [False, True])
def test_summary_of_stored_entries(spark, tmp_out, as_folder):
    entries = hand_entries(spark)
    _store(entries, tmp_out, "playlist_entries", as_folder)
    got, expect = jobs.run_streaming_source_summary(spark, tmp_out), dedup.source_summary(entries)
    assert _rows(got, expect.columns) == _rows(expect, expect.columns)
