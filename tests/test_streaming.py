"""Restartable jobs: stopped and rerun, they equal the batch result."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from tracklab.operators import weights
from tracklab.sources import ingest, store
from tracklab.sources.catalog import read_table
from tracklab.streaming import features as sfeatures
from tracklab.streaming import ingest as singest


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_incremental_ingest_resumes_without_loss_or_repeats(spark, sf001, tmp_out):
    pages = read_table(spark, sf001, "landed_pages")
    landing = f"{tmp_out}/landing"
    files = pages.select("file_name").distinct().orderBy("file_name").collect()
    half = len(files) // 2
    first = [r[0] for r in files[:half]]
    # Land the first half of the page files as JSON lines.
    pages.filter(F.col("file_name").isin(first)).repartition(half, "file_name").write.json(f"{landing}/round1")
    singest.incremental_ingest(spark, f"{landing}/*", f"{tmp_out}/entries", f"{tmp_out}/ck", fmt="json", one_page_per_file=False)
    mid = spark.read.parquet(f"{tmp_out}/entries").count()
    # Then the rest, plus the first half again (replayed pages).
    pages.filter(~F.col("file_name").isin(first)).write.json(f"{landing}/round2")
    pages.filter(F.col("file_name").isin(first)).write.json(f"{landing}/round3")
    singest.incremental_ingest(spark, f"{landing}/*", f"{tmp_out}/entries", f"{tmp_out}/ck", fmt="json", one_page_per_file=False)
    singest.incremental_ingest(spark, f"{landing}/*", f"{tmp_out}/entries", f"{tmp_out}/ck", fmt="json", one_page_per_file=False)
    got = spark.read.parquet(f"{tmp_out}/entries")
    batch = ingest.entries_from_pages(pages)
    cols = ["playlist_source", "position", "id", "added_at"]
    assert 0 < mid < got.count()
    assert _rows(got, cols) == _rows(batch, cols)


def test_incremental_features_in_any_order(spark, sf001, tmp_out):
    stored = read_table(spark, sf001, "track_features")
    batches = read_table(spark, sf001, "feature_batches")
    expect = store.public_columns(store.upsert_features(stored, batches))
    ids = [r[0] for r in batches.select("batch_id").orderBy(F.col("received_at").desc()).collect()]
    land = f"{tmp_out}/land"
    for i, b in enumerate(ids):
        batches.filter(F.col("batch_id") == b).coalesce(1).write.parquet(f"{land}/n={i:03d}")
        if i % 3 == 0:
            sfeatures.incremental_features(spark, stored, land, f"{tmp_out}/table", f"{tmp_out}/ck", max_files_per_trigger=1)
    sfeatures.incremental_features(spark, stored, land, f"{tmp_out}/table", f"{tmp_out}/ck", max_files_per_trigger=1)
    got = sfeatures.current_features(spark, f"{tmp_out}/table")
    assert _rows(got, got.columns) == _rows(expect, expect.columns)
    assert len(store.versions(spark, f"{tmp_out}/table")) == len(ids) + 1


def test_page_stream_names_files(spark, tmp_out):
    # A made-up landed page as the API sends it: no file name, no landing time.
    page = {"href": "https://api.example.invalid/v1/playlists/Q1/tracks?offset=0", "offset": 0, "total": 1,
            "items": [{"added_at": "2020-01-01T00:00:00Z", "track": {"id": "q1", "name": "Made up"}}]}
    os.makedirs(f"{tmp_out}/land", exist_ok=True)
    with open(f"{tmp_out}/land/page_0.json", "w") as f:
        json.dump(page, f)
    singest.incremental_ingest(spark, f"{tmp_out}/land", f"{tmp_out}/t", f"{tmp_out}/ck")
    rows = spark.read.parquet(f"{tmp_out}/t").collect()
    assert [(r["playlist_source"], r["position"], r["id"]) for r in rows] == [("Q1", 0, "q1")]
    q = singest.page_stream(spark, f"{tmp_out}/land").writeStream.format("memory").queryName("named_pages").trigger(availableNow=True).start()
    q.awaitTermination()
    names = [r[0] for r in spark.sql("SELECT file_name FROM named_pages").collect()]
    assert len(names) == 1 and names[0].endswith("page_0.json")
