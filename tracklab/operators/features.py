"""Audio features: enrichment progress and the musical profile of the library.

Two grains again: ``feature_summary`` and the band counts are per stored
feature row (one per track), ``feature_profile`` is per entry joined to its
track's features, so a track added five times weighs five times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.functions import key_name, percent, round_half_up, share_of_total
from tracklab.operators.profile import equal_bins, equal_bins_sql
from tracklab.schemas import MEASURE_NAMES

# Tempo bands: label and lowest BPM, half-open, the last one open-ended.
TEMPO_BANDS = [
    ("Very Slow (<80 BPM)", None),
    ("Slow (80-99 BPM)", 80),
    ("Moderate (100-119 BPM)", 100),
    ("Upbeat (120-139 BPM)", 120),
    ("Fast (140-159 BPM)", 140),
    ("Very Fast (160+ BPM)", 160),
]


def missing_features(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Listed track ids that have no stored features yet."""
    ids = entries.select("id").distinct()
    return ids.join(features.select(F.col("track_id").alias("id")), "id", "left_anti")


MISSING_FEATURES_SQL = """
SELECT DISTINCT id FROM playlist_entries WHERE id NOT IN (SELECT track_id FROM track_features WHERE track_id IS NOT NULL)
"""


def feature_coverage(entries: DataFrame, features: DataFrame, batch_size: int = 100) -> DataFrame:
    """Listed tracks, those with features, the rest, and request batches needed (ceiling)."""
    ids = entries.select("id").distinct()
    have = features.select(F.col("track_id").alias("id"), F.lit(True).alias("_has")).distinct()
    s = ids.join(have, "id", "left").agg(
        F.count(F.lit(1)).alias("unique_tracks"), F.count_if(F.col("_has").isNotNull()).alias("existing")
    )
    remaining = F.col("unique_tracks") - F.col("existing")
    return s.select(
        "unique_tracks", "existing", remaining.alias("remaining"), F.ceil(remaining / F.lit(batch_size)).cast("long").alias("batches")
    )


FEATURE_COVERAGE_SQL = """
WITH u AS (SELECT DISTINCT id FROM playlist_entries),
c AS (SELECT count(*) AS unique_tracks, count(*) FILTER (WHERE id IN (SELECT track_id FROM track_features)) AS existing FROM u)
SELECT unique_tracks, existing, unique_tracks - existing AS remaining,
       CAST(ceil((unique_tracks - existing) / 100.0) AS BIGINT) AS batches
FROM c
"""


def feature_request_batches(entries: DataFrame, features: DataFrame, batch_size: int = 100) -> DataFrame:
    """Missing ids in code-point order, numbered into batches of batch_size."""
    from tracklab.plans.positions import with_position

    ids = with_position(missing_features(entries, features), ["id"], position="_pos")
    n = F.col("_pos") - 1
    return ids.select("id", F.floor(n / batch_size).cast("long").alias("batch"), (n % batch_size).cast("int").alias("batch_position"))


FEATURE_REQUEST_BATCHES_SQL = """
WITH m AS (SELECT DISTINCT id FROM playlist_entries WHERE id NOT IN (SELECT track_id FROM track_features WHERE track_id IS NOT NULL)),
r AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS n FROM m)
SELECT id, n // 100 AS batch, CAST(n % 100 AS INTEGER) AS batch_position FROM r
"""


def tracks_with_features(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Entries joined to their track's features; entries without features left out.

    An equi-join on the track id: the adaptive planner broadcasts the
    features when they are small and otherwise sort-merges, splitting a
    heavily repeated id on the entries side.
    """
    f = features.select(F.col("track_id").alias("id"), *MEASURE_NAMES)
    return entries.select("id", "playlist_source", "added_at").join(f, "id")


TRACKS_WITH_FEATURES_SQL = """
SELECT e.id, e.playlist_source, e.added_at, f.danceability, f.energy, f.key, f.loudness, f.mode, f.speechiness,
       f.acousticness, f.instrumentalness, f.liveness, f.valence, f.tempo, f.duration_ms, f.time_signature
FROM playlist_entries e JOIN track_features f ON e.id = f.track_id
"""


def feature_summary(features: DataFrame) -> DataFrame:
    """Means of the features over stored rows, the tempo range and the row count."""
    means = ["tempo", "energy", "danceability", "valence", "acousticness", "instrumentalness", "speechiness", "liveness"]
    return features.agg(
        *[F.avg(c).alias(f"avg_{c}") for c in means],
        F.min("tempo").alias("min_tempo"),
        F.max("tempo").alias("max_tempo"),
        F.count(F.lit(1)).alias("tracks_with_features"),
    )


FEATURE_SUMMARY_SQL = """
SELECT avg(tempo) AS avg_tempo, avg(energy) AS avg_energy, avg(danceability) AS avg_danceability, avg(valence) AS avg_valence,
       avg(acousticness) AS avg_acousticness, avg(instrumentalness) AS avg_instrumentalness, avg(speechiness) AS avg_speechiness,
       avg(liveness) AS avg_liveness, min(tempo) AS min_tempo, max(tempo) AS max_tempo, count(*) AS tracks_with_features
FROM track_features
"""


def feature_profile(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Entry-weighted audio profile: tempo statistics, means, threshold shares, common key, major share.

    Entries are counted per id before the join, so the joined rows carry a
    weight instead of being repeated; every statistic is weighted by it.
    """
    weights = entries.groupBy("id").agg(F.count(F.lit(1)).alias("w"))
    f = features.select(F.col("track_id").alias("id"), *MEASURE_NAMES)
    j = weights.join(f, "id")
    w = F.col("w")

    def wavg(c):
        return F.sum(F.col(c) * w) / F.sum(F.when(F.col(c).isNotNull(), w))

    def share(cond):
        return percent(F.sum(F.when(cond, w).otherwise(0)), F.sum(w), 1)

    tempo_counts = j.filter(F.col("tempo").isNotNull()).groupBy("tempo").agg(F.sum("w").alias("c"))
    median = tempo_counts.agg(F.percentile(F.col("tempo"), F.lit(0.5), F.col("c")).alias("median_bpm"))
    key_counts = j.filter(F.col("key").isNotNull()).groupBy("key").agg(F.sum("w").alias("c"))
    top_key = key_counts.orderBy(F.col("c").desc(), F.col("key").asc()).limit(1).select(F.col("key").alias("most_common_key"))
    main = j.agg(
        round_half_up(wavg("tempo"), 1).alias("avg_bpm"),
        F.min("tempo").alias("min_bpm"),
        F.max("tempo").alias("max_bpm"),
        round_half_up(wavg("energy"), 3).alias("avg_energy"),
        share(F.col("energy") > 0.7).alias("high_energy_percent"),
        round_half_up(wavg("danceability"), 3).alias("avg_danceability"),
        share(F.col("danceability") > 0.7).alias("danceable_percent"),
        round_half_up(wavg("valence"), 3).alias("avg_valence"),
        share(F.col("valence") > 0.6).alias("happy_percent"),
        share(F.col("valence") < 0.4).alias("sad_percent"),
        round_half_up(wavg("acousticness"), 3).alias("avg_acousticness"),
        share(F.col("acousticness") > 0.7).alias("acoustic_percent"),
        round_half_up(wavg("instrumentalness"), 3).alias("avg_instrumentalness"),
        share(F.col("instrumentalness") > 0.5).alias("instrumental_percent"),
        share(F.col("mode") == 1).alias("major_key_percent"),
    )
    return main.select(
        "avg_bpm",
        round_half_up(median.scalar(), 1).alias("median_bpm"),
        "min_bpm",
        "max_bpm",
        "avg_energy",
        "high_energy_percent",
        "avg_danceability",
        "danceable_percent",
        "avg_valence",
        "happy_percent",
        "sad_percent",
        "avg_acousticness",
        "acoustic_percent",
        "avg_instrumentalness",
        "instrumental_percent",
        top_key.scalar().cast("int").alias("most_common_key"),
        "major_key_percent",
    )


FEATURE_PROFILE_SQL = """
WITH j AS (SELECT f.* FROM playlist_entries e JOIN track_features f ON e.id = f.track_id),
k AS (SELECT key FROM j WHERE key IS NOT NULL GROUP BY key ORDER BY count(*) DESC, key ASC LIMIT 1)
SELECT floor(avg(tempo) * 10 + 0.5) / 10 AS avg_bpm, floor(quantile_cont(tempo, 0.5) * 10 + 0.5) / 10 AS median_bpm,
       min(tempo) AS min_bpm, max(tempo) AS max_bpm,
       floor(avg(energy) * 1000 + 0.5) / 1000 AS avg_energy,
       floor(100.0 * count(*) FILTER (WHERE energy > 0.7) / count(*) * 10 + 0.5) / 10 AS high_energy_percent,
       floor(avg(danceability) * 1000 + 0.5) / 1000 AS avg_danceability,
       floor(100.0 * count(*) FILTER (WHERE danceability > 0.7) / count(*) * 10 + 0.5) / 10 AS danceable_percent,
       floor(avg(valence) * 1000 + 0.5) / 1000 AS avg_valence,
       floor(100.0 * count(*) FILTER (WHERE valence > 0.6) / count(*) * 10 + 0.5) / 10 AS happy_percent,
       floor(100.0 * count(*) FILTER (WHERE valence < 0.4) / count(*) * 10 + 0.5) / 10 AS sad_percent,
       floor(avg(acousticness) * 1000 + 0.5) / 1000 AS avg_acousticness,
       floor(100.0 * count(*) FILTER (WHERE acousticness > 0.7) / count(*) * 10 + 0.5) / 10 AS acoustic_percent,
       floor(avg(instrumentalness) * 1000 + 0.5) / 1000 AS avg_instrumentalness,
       floor(100.0 * count(*) FILTER (WHERE instrumentalness > 0.5) / count(*) * 10 + 0.5) / 10 AS instrumental_percent,
       (SELECT key FROM k) AS most_common_key,
       floor(100.0 * count(*) FILTER (WHERE mode = 1) / count(*) * 10 + 0.5) / 10 AS major_key_percent
FROM j
"""


def _band_share(labelled: DataFrame, label: str) -> DataFrame:
    g = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("track_count"))
    return g.select(label, "track_count", share_of_total("track_count").alias("percentage"))


def tempo_band(c="tempo"):
    """Label of the half-open BPM band holding a tempo; NULL is 'Unknown'."""
    t = F.col(c)
    expr = F.when(t.isNull(), F.lit("Unknown"))
    for name, lo in reversed(TEMPO_BANDS):
        expr = expr.when(t >= lo, F.lit(name)) if lo is not None else expr.otherwise(F.lit(name))
    return expr


def tempo_buckets(features: DataFrame) -> DataFrame:
    """Tracks per tempo band and their share of all feature rows."""
    return _band_share(features.select(tempo_band().alias("tempo_category")), "tempo_category")


TEMPO_BUCKETS_SQL = """
WITH b AS (SELECT CASE WHEN tempo IS NULL THEN 'Unknown' WHEN tempo >= 160 THEN 'Very Fast (160+ BPM)'
                       WHEN tempo >= 140 THEN 'Fast (140-159 BPM)' WHEN tempo >= 120 THEN 'Upbeat (120-139 BPM)'
                       WHEN tempo >= 100 THEN 'Moderate (100-119 BPM)' WHEN tempo >= 80 THEN 'Slow (80-99 BPM)'
                       ELSE 'Very Slow (<80 BPM)' END AS tempo_category FROM track_features)
SELECT tempo_category, count(*) AS track_count,
       floor(100.0 * count(*) / (SELECT count(*) FROM track_features) * 10 + 0.5) / 10 AS percentage
FROM b GROUP BY tempo_category
"""


def mood_quadrant(energy="energy", valence="valence"):
    """Mood quadrant of energy against valence, split at 0.5 (0.5 is low)."""
    e, v = F.col(energy), F.col(valence)
    return (
        F.when(e.isNull() | v.isNull(), F.lit("Unknown"))
        .when((e > 0.5) & (v > 0.5), F.lit("Happy & Energetic"))
        .when(e > 0.5, F.lit("Angry & Intense"))
        .when(v > 0.5, F.lit("Chill & Happy"))
        .otherwise(F.lit("Sad & Calm"))
    )


def mood_quadrants(features: DataFrame) -> DataFrame:
    """Tracks per mood quadrant, their share, and the mean tempo of the quadrant."""
    g = features.groupBy(mood_quadrant().alias("mood_quadrant")).agg(
        F.count(F.lit(1)).alias("track_count"), round_half_up(F.avg("tempo"), 1).alias("avg_bpm")
    )
    return g.select("mood_quadrant", "track_count", share_of_total("track_count").alias("percentage"), "avg_bpm")


MOOD_QUADRANTS_SQL = """
WITH b AS (SELECT CASE WHEN energy IS NULL OR valence IS NULL THEN 'Unknown'
                       WHEN energy > 0.5 AND valence > 0.5 THEN 'Happy & Energetic'
                       WHEN energy > 0.5 THEN 'Angry & Intense' WHEN valence > 0.5 THEN 'Chill & Happy'
                       ELSE 'Sad & Calm' END AS mood_quadrant, tempo FROM track_features)
SELECT mood_quadrant, count(*) AS track_count,
       floor(100.0 * count(*) / (SELECT count(*) FROM track_features) * 10 + 0.5) / 10 AS percentage,
       floor(avg(tempo) * 10 + 0.5) / 10 AS avg_bpm
FROM b GROUP BY mood_quadrant
"""


def key_distribution(features: DataFrame) -> DataFrame:
    """Tracks per key value (NULL included), with the pitch-class name and share."""
    g = features.groupBy("key").agg(F.count(F.lit(1)).alias("tracks"))
    return g.select("key", key_name("key").alias("key_name"), "tracks", share_of_total("tracks").alias("percentage"))


KEY_DISTRIBUTION_SQL = """
SELECT key, CASE WHEN key BETWEEN 0 AND 11 THEN ['C','C#','D','D#','E','F','F#','G','G#','A','A#','B'][key + 1] ELSE 'Unknown' END AS key_name,
       count(*) AS tracks, floor(100.0 * count(*) / (SELECT count(*) FROM track_features) * 10 + 0.5) / 10 AS percentage
FROM track_features GROUP BY key
"""


def tempo_histogram(features: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histogram of non-NULL tempo over the observed range."""
    return equal_bins(features.select("tempo").filter(F.col("tempo").isNotNull()), "tempo", bins)


TEMPO_HISTOGRAM_SQL = equal_bins_sql("SELECT tempo AS v FROM track_features WHERE tempo IS NOT NULL", 40)
