"""Weights: how often each track was added, and how repeat-adding spread over time.

The weight of a track is its number of entries. Each operator keeps its own
grouping keys, because (id), (id, name, artist) and (id, name, artist,
album) give different answers once a track was renamed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.functions import asc_last, round_half_up
from tracklab.operators.joins import materialise, small_side

WEIGHT_KEYS = ["id", "name", "artist", "album"]
DUPLICATE_KEYS = ["id", "name", "artist"]

# Weight bands: label and lowest weight, the last band open-ended.
WEIGHT_BANDS = [("1 (unique)", 1), ("2-3", 2), ("4-6", 4), ("7-10", 7), ("11-20", 11), ("20+", 21)]


def filter_source(entries: DataFrame, source: str | None = None) -> DataFrame:
    """Entries of one list (exact id); None or '' means all lists."""
    if source is None or source == "":
        return entries
    return entries.filter(F.col("playlist_source") == F.lit(source))


def track_weights(entries: DataFrame, source: str | None = None, keys: list[str] | None = None) -> DataFrame:
    """Weight with first and last add time per group (default id, name, artist, album)."""
    keys = keys or WEIGHT_KEYS
    return (
        filter_source(entries, source)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("weight"),
            F.min("added_at").alias("first_added"),
            F.max("added_at").alias("last_added"),
        )
    )


TRACK_WEIGHTS_SQL = """
SELECT id, name, artist, album, count(*) AS weight, min(added_at) AS first_added, max(added_at) AS last_added
FROM playlist_entries GROUP BY id, name, artist, album
"""


def duplicated_tracks(entries: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Groups (default id, name, artist) with more than one entry, with their weight."""
    keys = keys or DUPLICATE_KEYS
    return entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("weight")).filter(F.col("weight") > 1)


DUPLICATED_TRACKS_SQL = """
SELECT id, name, artist, count(*) AS weight FROM playlist_entries GROUP BY id, name, artist HAVING count(*) > 1
"""


def weight_stats(entries: DataFrame, source: str | None = None) -> DataFrame:
    """Highest and mean weight and groups with duplicates; zeros when empty."""
    w = track_weights(entries, source)
    return w.agg(
        F.coalesce(F.max("weight"), F.lit(0)).cast("long").alias("highest_weight"),
        F.coalesce(round_half_up(F.avg("weight"), 2), F.lit(0.0)).alias("avg_weight"),
        F.count_if(F.col("weight") > 1).alias("tracks_with_duplicates"),
    )


WEIGHT_STATS_SQL = """
SELECT coalesce(max(weight), 0) AS highest_weight,
       coalesce(floor(avg(weight) * 100 + 0.5) / 100, 0.0) AS avg_weight,
       count(*) FILTER (WHERE weight > 1) AS tracks_with_duplicates
FROM (SELECT count(*) AS weight FROM playlist_entries GROUP BY id, name, artist, album)
"""


def id_weights(entries: DataFrame, source: str | None = None) -> DataFrame:
    """Weight per distinct id."""
    return filter_source(entries, source).groupBy("id").agg(F.count(F.lit(1)).alias("weight"))


def weight_counts(entries: DataFrame, source: str | None = None) -> DataFrame:
    """Count of ids per weight value: the small table behind every weight distribution."""
    return id_weights(entries, source).groupBy("weight").agg(F.count(F.lit(1)).alias("tracks"))


def weight_band(weight, bands=WEIGHT_BANDS):
    """Label and lower bound of the band holding a weight."""
    label = F.lit(None).cast("string")
    low = F.lit(None).cast("int")
    for name, lo in bands:
        label = F.when(F.col(weight) >= lo, F.lit(name)).otherwise(label)
        low = F.when(F.col(weight) >= lo, F.lit(lo)).otherwise(low)
    return label, low


def weight_buckets(entries: DataFrame, source: str | None = None, bands=WEIGHT_BANDS) -> DataFrame:
    """Tracks and total occurrences per weight band."""
    counts = weight_counts(entries, source)
    label, low = weight_band("weight", bands)
    return (
        counts.select(label.alias("weight_range"), low.alias("min_weight"), "tracks", (F.col("weight") * F.col("tracks")).alias("occ"))
        .groupBy("weight_range", "min_weight")
        .agg(F.sum("tracks").cast("long").alias("tracks"), F.sum("occ").cast("long").alias("total_occurrences"))
    )


WEIGHT_BUCKETS_SQL = """
WITH w AS (SELECT count(*) AS weight FROM playlist_entries GROUP BY id)
SELECT CASE WHEN weight >= 21 THEN '20+' WHEN weight >= 11 THEN '11-20' WHEN weight >= 7 THEN '7-10'
            WHEN weight >= 4 THEN '4-6' WHEN weight >= 2 THEN '2-3' ELSE '1 (unique)' END AS weight_range,
       CAST(CASE WHEN weight >= 21 THEN 21 WHEN weight >= 11 THEN 11 WHEN weight >= 7 THEN 7
            WHEN weight >= 4 THEN 4 WHEN weight >= 2 THEN 2 ELSE 1 END AS INTEGER) AS min_weight,
       count(*) AS tracks, sum(weight) AS total_occurrences
FROM w GROUP BY 1, 2
"""


def weight_histogram(entries: DataFrame, source: str | None = None) -> DataFrame:
    """Ids per weight value, and the median per-id weight in every row.

    The median is an exact percentile over the count-of-counts table (one row
    per distinct weight), weighted by frequency, so it never sorts the ids.
    """
    counts = weight_counts(entries, source)
    everything = Window.partitionBy()
    return counts.select(
        F.col("weight").cast("long").alias("weight"),
        "tracks",
        F.percentile(F.col("weight"), F.lit(0.5), F.col("tracks")).over(everything).cast("double").alias("median"),
    )


WEIGHT_HISTOGRAM_SQL = """
WITH w AS (SELECT count(*) AS weight FROM playlist_entries GROUP BY id)
SELECT weight, count(*) AS tracks, (SELECT median(weight) FROM w) AS median FROM w GROUP BY weight
"""


def artist_weights(entries: DataFrame, source: str | None = None, k: int = 50) -> DataFrame:
    """Artists by total weight: distinct tracks, entries, weight per track, highest weight."""
    grain = filter_source(entries, source).groupBy("artist", "id").agg(F.count(F.lit(1)).alias("n"))
    g = grain.groupBy("artist").agg(
        F.count(F.lit(1)).alias("unique_tracks"),
        F.sum("n").cast("long").alias("total_weighted_entries"),
        F.max("n").cast("long").alias("highest_weight"),
    )
    return (
        g.filter(F.col("unique_tracks") > 1)
        .select(
            "artist",
            "unique_tracks",
            "total_weighted_entries",
            round_half_up(F.col("total_weighted_entries") / F.col("unique_tracks"), 2).alias("avg_weight_per_track"),
            "highest_weight",
        )
        .orderBy(F.col("total_weighted_entries").desc(), asc_last("artist"))
        .limit(k)
    )


ARTIST_WEIGHTS_SQL = """
WITH g AS (SELECT artist, id, count(*) AS n FROM playlist_entries GROUP BY artist, id)
SELECT artist, count(*) AS unique_tracks, sum(n) AS total_weighted_entries,
       floor(sum(n) / count(*) * 100 + 0.5) / 100 AS avg_weight_per_track, max(n) AS highest_weight
FROM g GROUP BY artist HAVING count(*) > 1
ORDER BY total_weighted_entries DESC, artist ASC NULLS LAST LIMIT 50
"""


def add_month(c="added_at"):
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(F.col(c)), "month")


def monthly_counts(entries: DataFrame) -> DataFrame:
    """Entries and distinct ids per (month of adding, list); NULL months included."""
    grain = entries.groupBy(add_month().alias("month"), "playlist_source", "id").agg(F.count(F.lit(1)).alias("n"))
    return grain.groupBy("month", "playlist_source").agg(
        F.sum("n").cast("long").alias("entries"), F.count(F.lit(1)).alias("unique_tracks")
    )


def duplication_timeline(entries: DataFrame) -> DataFrame:
    """Per month and list: entries, distinct ids and their ratio."""
    m = monthly_counts(entries.filter(F.col("added_at").isNotNull()))
    return m.select(
        "month",
        "playlist_source",
        "entries",
        "unique_tracks",
        round_half_up(F.col("entries") / F.col("unique_tracks"), 2).alias("duplication_ratio"),
    )


DUPLICATION_TIMELINE_SQL = """
SELECT CAST(date_trunc('month', added_at) AS DATE) AS month, playlist_source, count(*) AS entries,
       count(DISTINCT id) AS unique_tracks,
       floor(count(*) / count(DISTINCT id) * 100 + 0.5) / 100 AS duplication_ratio
FROM playlist_entries WHERE added_at IS NOT NULL GROUP BY 1, 2
"""


def duplication_cutoff(entries: DataFrame, threshold: float = 1.05) -> DataFrame:
    """Per list, the month after the last month whose entries / distinct ids exceeds the threshold.

    NULL when no month exceeds it, or when that month is the list's last one.
    """
    m = monthly_counts(entries)
    ratio = F.col("entries") / F.col("unique_tracks")
    per_source = m.groupBy("playlist_source").agg(
        F.max(F.when(F.col("month").isNotNull() & (ratio > threshold), F.col("month"))).alias("last_high"),
        F.max("month").alias("last_month"),
    )
    return per_source.select(
        "playlist_source",
        F.when(F.col("last_high") < F.col("last_month"), F.add_months("last_high", 1)).alias("cutoff_month"),
    )


DUPLICATION_CUTOFF_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', added_at) AS DATE) AS month, playlist_source,
         count(*) * 1.0 / count(DISTINCT id) AS ratio
  FROM playlist_entries GROUP BY 1, 2
), s AS (
  SELECT playlist_source, max(month) FILTER (WHERE month IS NOT NULL AND ratio > 1.05) AS last_high,
         max(month) AS last_month
  FROM m GROUP BY playlist_source
)
SELECT playlist_source,
       CASE WHEN last_high < last_month THEN CAST(last_high + INTERVAL 1 MONTH AS DATE) END AS cutoff_month
FROM s
"""


def era_weights(entries: DataFrame, threshold: float = 1.05) -> DataFrame:
    """Weights counted only over entries added before their list's duplication cutoff.

    The cutoffs are one row per list. They are written first: few of them are
    broadcast, and else the join splits a very long list.
    """
    cut = small_side(materialise(duplication_cutoff(entries, threshold).filter(F.col("cutoff_month").isNotNull())))
    before = entries.join(cut, "playlist_source").filter(
        F.col("added_at") < F.col("cutoff_month").cast("timestamp_ntz")
    )
    return before.groupBy(*WEIGHT_KEYS).agg(F.count(F.lit(1)).alias("weight"))


ERA_WEIGHTS_SQL = (
    "WITH c AS ("
    + DUPLICATION_CUTOFF_SQL
    + """)
SELECT e.id, e.name, e.artist, e.album, count(*) AS weight
FROM playlist_entries e JOIN c ON e.playlist_source = c.playlist_source
WHERE c.cutoff_month IS NOT NULL AND e.added_at < CAST(c.cutoff_month AS TIMESTAMP)
GROUP BY e.id, e.name, e.artist, e.album
"""
)


def weight_outliers(entries: DataFrame, source: str | None = None) -> DataFrame:
    """Ids whose weight exceeds q3 + 1.5 * IQR of the per-id weights.

    The quartiles are exact, computed over the count-of-counts table, and
    joined back by weight value, so the per-id table is scanned once more.
    """
    w = id_weights(entries, source)
    counts = w.groupBy("weight").agg(F.count(F.lit(1)).alias("tracks"))
    everything = Window.partitionBy()
    q = F.percentile(F.col("weight"), F.array(F.lit(0.25), F.lit(0.75)), F.col("tracks")).over(everything)
    thresholds = counts.select("weight", q.alias("q")).select(
        "weight", (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("threshold")
    ).filter(F.col("weight") > F.col("threshold"))
    # One row per distinct weight value: k distinct weights need at least k(k+1)/2 entries,
    # so this side has at most sqrt(2 * entries) rows (about 1.4 million for 10^12 entries).
    return w.join(F.broadcast(thresholds), "weight").select("id", F.col("weight").cast("long").alias("weight"), "threshold")


WEIGHT_OUTLIERS_SQL = """
WITH w AS (SELECT id, count(*) AS weight FROM playlist_entries GROUP BY id),
q AS (SELECT quantile_cont(weight, 0.25) AS q1, quantile_cont(weight, 0.75) AS q3 FROM w)
SELECT id, weight, q3 + 1.5 * (q3 - q1) AS threshold FROM w, q WHERE weight > q3 + 1.5 * (q3 - q1)
"""


def top_weighted(entries: DataFrame, k: int = 30) -> DataFrame:
    """The k most repeated (id, name, artist) groups, ranked 1..k."""
    order = [F.col("weight").desc(), asc_last("name"), asc_last("artist"), asc_last("id")]
    top = duplicated_tracks(entries).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "name", "artist", "weight")


TOP_WEIGHTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY weight DESC, name ASC NULLS LAST, artist ASC NULLS LAST, id ASC NULLS LAST) AS INTEGER) AS rank,
       id, name, artist, weight
FROM (SELECT id, name, artist, count(*) AS weight FROM playlist_entries GROUP BY id, name, artist HAVING count(*) > 1)
ORDER BY rank LIMIT 30
"""


def approx_weight_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of per-id weight within each list.

    Uses Spark's mergeable quantile sketch, whose rank error is 1 / accuracy.
    """
    grain = entries.groupBy("playlist_source", "id").agg(F.count(F.lit(1)).alias("weight"))
    g = grain.groupBy("playlist_source").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.percentile_approx("weight", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "playlist_source",
        "tracks",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
