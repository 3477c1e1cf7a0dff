"""Schemas of the stored tables and of the payloads the ingest jobs read.

Every field is nullable: the web API omits fields freely and the jobs decide
what a missing value means, rather than failing a whole load.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One row per list entry. A track id recurs once per time it was added.
TRACKS = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("artist", StringType()),
        StructField("artist_id", StringType()),
        StructField("album", StringType()),
        StructField("album_id", StringType()),
        StructField("release_date", StringType()),
        StructField("duration_ms", IntegerType()),
        StructField("popularity", IntegerType()),
        StructField("explicit", BooleanType()),
        StructField("isrc", StringType()),
        StructField("added_at", TimestampNTZType()),
        StructField("playlist_source", StringType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
)

TRACK_COLUMNS = [f.name for f in TRACKS.fields]

# The 13 audio measures, in stored column order.
FEATURE_MEASURES = [
    ("danceability", DoubleType()),
    ("energy", DoubleType()),
    ("key", IntegerType()),
    ("loudness", DoubleType()),
    ("mode", IntegerType()),
    ("speechiness", DoubleType()),
    ("acousticness", DoubleType()),
    ("instrumentalness", DoubleType()),
    ("liveness", DoubleType()),
    ("valence", DoubleType()),
    ("tempo", DoubleType()),
    ("duration_ms", IntegerType()),
    ("time_signature", IntegerType()),
]
MEASURE_NAMES = [name for name, _ in FEATURE_MEASURES]

# One row per track id.
AUDIO_FEATURES = StructType(
    [StructField("track_id", StringType())]
    + [StructField(n, t) for n, t in FEATURE_MEASURES]
    + [StructField("fetched_at", TimestampNTZType())]
)
FEATURE_COLUMNS = [f.name for f in AUDIO_FEATURES.fields]

# One feature record as the API returns it.
FEATURE = StructType([StructField("id", StringType())] + [StructField(n, t) for n, t in FEATURE_MEASURES])

ARTIST_REF = StructType([StructField("id", StringType()), StructField("name", StringType())])

ALBUM = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("release_date", StringType()),
        StructField("release_date_precision", StringType()),
        StructField("total_tracks", IntegerType()),
    ]
)

TRACK_OBJECT = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("artists", ArrayType(ARTIST_REF)),
        StructField("album", ALBUM),
        StructField("duration_ms", IntegerType()),
        StructField("popularity", IntegerType()),
        StructField("explicit", BooleanType()),
        StructField("is_local", BooleanType()),
        StructField("external_ids", StructType([StructField("isrc", StringType())])),
        StructField("preview_url", StringType()),
    ]
)

# One list entry as the API sends it.
ITEM = StructType(
    [
        StructField("added_at", StringType()),
        StructField("added_by", StructType([StructField("id", StringType())])),
        StructField("track", TRACK_OBJECT),
    ]
)

# One landed page file of up to 100 items.
PAGE = StructType(
    [
        StructField("file_name", StringType()),
        StructField("href", StringType()),
        StructField("items", ArrayType(ITEM)),
        StructField("limit", IntegerType()),
        StructField("next", StringType()),
        StructField("offset", IntegerType()),
        StructField("previous", StringType()),
        StructField("total", IntegerType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

# One saved fetch state of a list.
SNAPSHOT = StructType(
    [
        StructField("file_name", StringType()),
        StructField("tracks", ArrayType(ITEM)),
        StructField("next_offset", IntegerType()),
        StructField("timestamp", StringType()),
        StructField("complete", BooleanType()),
        StructField("error", StringType()),
    ]
)

# One feature request and the response, aligned by position.
FEATURE_BATCH = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("requested_ids", ArrayType(StringType())),
        StructField("audio_features", ArrayType(FEATURE)),
        StructField("received_at", TimestampNTZType()),
    ]
)

RAW_ITEMS = StructType(
    [
        StructField("id", LongType()),
        StructField("playlist_source", StringType()),
        StructField("raw_json", StringType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
)

SOURCE_LINES = StructType([StructField("line_no", LongType()), StructField("line", StringType())])

ARTISTS = StructType(
    [
        StructField("artist_id", StringType()),
        StructField("name", StringType()),
        StructField("genres", ArrayType(StringType())),
        StructField("followers", LongType()),
        StructField("popularity", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
)

# One row per list as its owner named it.
PLAYLISTS = StructType([StructField(n, StringType()) for n in ("playlist_id", "name", "owner_id", "owner_name")])

WRITE_PROGRESS = StructType(
    [
        StructField("target_name", StringType()),
        StructField("part", IntegerType()),
        StructField("tracks_added", IntegerType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("complete", BooleanType()),
        StructField("error", StringType()),
    ]
)

# Stored tables by name, as the library folder holds them.
TABLES = {
    "playlist_entries": TRACKS,
    "track_features": AUDIO_FEATURES,
    "landed_pages": PAGE,
    "fetch_snapshots": SNAPSHOT,
    "feature_batches": FEATURE_BATCH,
    "raw_items": RAW_ITEMS,
    "source_lines": SOURCE_LINES,
    "artists": ARTISTS,
    "playlists": PLAYLISTS,
    "write_progress": WRITE_PROGRESS,
}
