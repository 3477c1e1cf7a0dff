"""A two-list library with known counts reproduces its totals: entries, unique tracks, overlap, parts, batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracklab.operators import dedup, overlap
from tracklab.plans import merge


def published_library(spark):
    """Made-up entries: two lists of 9,487 and 10,027 entries with 6,963 and 7,206 distinct ids, 75 of them shared."""
    def side(source, entries, distinct, first_id):
        ids = spark.range(distinct).select((F.col("id") + first_id).alias("k"))
        extra = spark.range(entries - distinct).select((F.col("id") % distinct + first_id).alias("k"))
        rows = ids.unionByName(extra)
        return rows.select(
            F.format_string("t%06d", "k").alias("id"),
            F.format_string("Song %d", "k").alias("name"),
            F.lit("Artist").alias("artist"),
            F.lit(source).alias("playlist_source"),
        )

    a = side("playlist_1", 9487, 6963, 0)
    b = side("playlist_2", 10027, 7206, 6963 - 75)
    cols = ["artist_id", "album", "album_id", "release_date", "duration_ms", "popularity", "explicit", "isrc", "added_at", "fetched_at"]
    types = ["string", "string", "string", "string", "int", "int", "boolean", "string", "timestamp_ntz", "timestamp_ntz"]
    out = a.unionByName(b)
    for c, t in zip(cols, types):
        out = out.withColumn(c, F.lit(None).cast(t))
    return out


def test_published_totals(spark):
    e = published_library(spark)
    total = {r["playlist_source"]: tuple(r[1:4]) for r in dedup.source_summary(e).collect()}
    assert total["TOTAL"] == (19514, 14094, 5420)
    assert total["playlist_1"] == (9487, 6963, 2524)
    assert total["playlist_2"] == (10027, 7206, 2821)
    assert tuple(dedup.ingest_totals(e).first()) == (2, 19514, 14169)
    assert tuple(overlap.overlap_pair(e, "playlist_1", "playlist_2").first()) == (6888, 7131, 75)
    parts = sorted((r["part"], r["tracks"]) for r in merge.assign_parts(e, 10000, "M").collect())
    assert parts == [(1, 10000), (2, 4094)]
    batches = merge.assign_batches(e).count()
    assert batches == 141
