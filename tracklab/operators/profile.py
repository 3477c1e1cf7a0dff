"""Library profile: counts, artists, release years, popularity and durations.

Grains differ on purpose: some statistics are over entries (a repeated track
counts each time), some over distinct tracks, some over distinct tuples of
track attributes. Each docstring names its grain. Distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklab.functions import (
    asc_last,
    decade,
    format_total_duration,
    percent,
    release_year,
    release_year_int,
    round_half_up,
    trim_space,
)
from tracklab.operators.joins import materialise, small_side


def library_stats(entries: DataFrame) -> DataFrame:
    """Headline statistics over distinct (id, artist_id, album_id, duration_ms, popularity, explicit)."""
    tuples = entries.select("id", "artist_id", "album_id", "duration_ms", "popularity", "explicit").distinct()
    s = tuples.agg(
        F.count_distinct("id").alias("unique_tracks"),
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct("album_id").alias("albums"),
        F.sum("duration_ms").cast("long").alias("total_duration_ms"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.min("duration_ms").alias("min_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.avg("popularity").alias("avg_popularity"),
        F.count_if(F.col("explicit")).alias("explicit_tracks"),
    )
    return s.select(
        "*",
        percent("explicit_tracks", "unique_tracks", 1).alias("explicit_pct"),
        format_total_duration("total_duration_ms").alias("total_duration"),
    )


LIBRARY_STATS_SQL = """
WITH t AS (SELECT DISTINCT id, artist_id, album_id, duration_ms, popularity, explicit FROM playlist_entries)
SELECT count(DISTINCT id) AS unique_tracks, count(DISTINCT artist_id) AS artists, count(DISTINCT album_id) AS albums,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, avg(duration_ms) AS avg_duration_ms,
       min(duration_ms) AS min_duration_ms, max(duration_ms) AS max_duration_ms, avg(popularity) AS avg_popularity,
       count(*) FILTER (WHERE explicit) AS explicit_tracks,
       CASE WHEN count(DISTINCT id) = 0 THEN 0.0
            ELSE floor(100.0 * count(*) FILTER (WHERE explicit) / count(DISTINCT id) * 10 + 0.5) / 10 END AS explicit_pct,
       CAST(sum(duration_ms) // 3600000 AS VARCHAR) || 'h ' || CAST((sum(duration_ms) // 60000) % 60 AS VARCHAR) || 'm' AS total_duration
FROM t
"""


def quick_stats(entries: DataFrame) -> DataFrame:
    """Counts, total hours and mean popularity over all entries (not deduplicated)."""
    return entries.agg(
        F.count(F.lit(1)).alias("total_entries"),
        F.count_distinct("id").alias("unique_tracks"),
        F.count_distinct("artist_id").alias("unique_artists"),
        F.count_distinct("album_id").alias("unique_albums"),
        round_half_up(F.sum("duration_ms") / 3_600_000.0, 1).alias("total_hours"),
        round_half_up(F.avg("popularity"), 1).alias("avg_popularity"),
    )


QUICK_STATS_SQL = """
SELECT count(*) AS total_entries, count(DISTINCT id) AS unique_tracks, count(DISTINCT artist_id) AS unique_artists,
       count(DISTINCT album_id) AS unique_albums,
       floor(sum(duration_ms) / 3600000.0 * 10 + 0.5) / 10 AS total_hours,
       floor(avg(popularity) * 10 + 0.5) / 10 AS avg_popularity
FROM playlist_entries
"""


def _artist_grain(entries: DataFrame, *keys: str) -> DataFrame:
    """One row per (keys..., id) with entry count and popularity and duration sums."""
    return entries.groupBy(*keys, "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("popularity").alias("pop_sum"),
        F.count("popularity").alias("pop_n"),
        F.sum("duration_ms").alias("dur_sum"),
        F.count("duration_ms").alias("dur_n"),
    )


def repeat_artists(entries: DataFrame) -> DataFrame:
    """(artist, artist_id) groups with at least two distinct tracks."""
    g = _artist_grain(entries, "artist", "artist_id").groupBy("artist", "artist_id").agg(
        F.count(F.lit(1)).alias("unique_tracks"), F.sum("n").cast("long").alias("total_entries")
    )
    return g.filter(F.col("unique_tracks") >= 2)


REPEAT_ARTISTS_SQL = """
SELECT artist, artist_id, count(DISTINCT id) AS unique_tracks, count(*) AS total_entries
FROM playlist_entries GROUP BY artist, artist_id HAVING count(DISTINCT id) >= 2
"""


def artist_profile(entries: DataFrame, min_tracks: int = 10, k: int = 20) -> DataFrame:
    """Artist names with at least min_tracks distinct tracks, by mean popularity (entry-weighted)."""
    g = _artist_grain(entries, "artist").groupBy("artist").agg(
        F.count(F.lit(1)).alias("tracks"),
        (F.sum("pop_sum") / F.sum("pop_n")).alias("pop"),
        (F.sum("dur_sum") / F.sum("dur_n") / 60000.0).alias("mins"),
    )
    return (
        g.filter(F.col("tracks") >= min_tracks)
        .select(
            "artist",
            "tracks",
            round_half_up("pop", 1).alias("avg_popularity"),
            round_half_up("mins", 2).alias("avg_duration_min"),
        )
        .orderBy(F.col("avg_popularity").desc_nulls_last(), asc_last("artist"))
        .limit(k)
    )


ARTIST_PROFILE_SQL = """
SELECT artist, count(DISTINCT id) AS tracks, floor(avg(popularity) * 10 + 0.5) / 10 AS avg_popularity,
       floor(sum(duration_ms) / count(duration_ms) / 60000.0 * 100 + 0.5) / 100 AS avg_duration_min
FROM playlist_entries GROUP BY artist HAVING count(DISTINCT id) >= 10
ORDER BY avg_popularity DESC NULLS LAST, artist ASC NULLS LAST LIMIT 20
"""


def release_years(entries: DataFrame) -> DataFrame:
    """Distinct tracks per four-character release year; '0000' kept, NULL dropped."""
    return (
        entries.filter(F.col("release_date").isNotNull())
        .groupBy(release_year().alias("year"))
        .agg(F.count_distinct("id").alias("tracks"))
    )


RELEASE_YEARS_SQL = """
SELECT substr(release_date, 1, 4) AS year, count(DISTINCT id) AS tracks
FROM playlist_entries WHERE release_date IS NOT NULL GROUP BY 1
"""


def release_years_since(entries: DataFrame, min_year: int = 1990) -> DataFrame:
    """Distinct tracks per integer release year from min_year on."""
    y = release_year_int()
    return entries.filter(y >= min_year).groupBy(y.alias("year")).agg(F.count_distinct("id").alias("tracks"))


RELEASE_YEARS_SINCE_SQL = """
SELECT TRY_CAST(substr(release_date, 1, 4) AS INTEGER) AS year, count(DISTINCT id) AS tracks
FROM playlist_entries WHERE TRY_CAST(substr(release_date, 1, 4) AS INTEGER) >= 1990 GROUP BY 1
"""


def release_year_bars(entries: DataFrame, width: int = 30, mark: str = "█") -> DataFrame:
    """Release years with a text bar scaled to the largest year (one row per year, so small)."""
    years = release_years(entries)
    top = F.max("tracks").over(Window.partitionBy())
    bar_len = F.floor(F.col("tracks") / top * width).cast("int")
    return years.select("year", F.col("tracks").alias("track_count"), bar_len.alias("bar_len")).withColumn(
        "bar", F.repeat(F.lit(mark), F.col("bar_len"))
    )


RELEASE_YEAR_BARS_SQL = """
WITH y AS (SELECT substr(release_date, 1, 4) AS year, count(DISTINCT id) AS track_count
           FROM playlist_entries WHERE release_date IS NOT NULL GROUP BY 1)
SELECT year, track_count, CAST(floor(track_count * 1.0 / (SELECT max(track_count) FROM y) * 30) AS INTEGER) AS bar_len,
       repeat('█', CAST(floor(track_count * 1.0 / (SELECT max(track_count) FROM y) * 30) AS INTEGER)) AS bar
FROM y
"""


def equal_bins(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width histogram over the observed range, empty bins included.

    Half-open bins [lo, hi), the last one also taking the maximum; a constant
    column is widened by 0.5 each way. The range is a one-row aggregate read
    as scalar subqueries. No values, no rows.
    """
    stats = values.agg(
        F.min(value).cast("double").alias("v_min"),
        F.max(value).cast("double").alias("v_max"),
        F.avg(value).alias("mean"),
        F.count(value).alias("n"),
    ).filter(F.col("n") > 0)
    same = F.col("v_min") == F.col("v_max")
    stats = stats.select(
        F.when(same, F.col("v_min") - 0.5).otherwise(F.col("v_min")).alias("lo0"),
        F.when(same, F.col("v_max") + 0.5).otherwise(F.col("v_max")).alias("hi0"),
        "mean",
    ).withColumn("width", (F.col("hi0") - F.col("lo0")) / bins)
    lo0 = stats.select("lo0").scalar()
    width = stats.select("width").scalar()
    v = F.col(value).cast("double")

    def edge(k):
        return lo0 + k * width

    k0 = F.floor((v - lo0) / width)
    k1 = F.when(v < edge(k0), k0 - 1).when(v >= edge(k0 + 1), k0 + 1).otherwise(k0)
    k = F.least(F.greatest(k1, F.lit(0)), F.lit(bins - 1)).cast("int")
    counted = values.filter(F.col(value).isNotNull()).groupBy(k.alias("bin")).agg(F.count(F.lit(1)).alias("tracks"))
    frame = stats.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo0", "hi0", "width", "mean")
    return (
        frame.join(counted, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo0") + F.col("bin") * F.col("width")).alias("lo"),
            F.when(F.col("bin") == bins - 1, F.col("hi0")).otherwise(F.col("lo0") + (F.col("bin") + 1) * F.col("width")).alias("hi"),
            F.coalesce(F.col("tracks"), F.lit(0)).cast("long").alias("tracks"),
            F.col("mean").cast("double").alias("mean"),
        )
    )


def popularity_histogram(entries: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of distinct (id, popularity) values over the observed range."""
    values = entries.filter(F.col("popularity").isNotNull()).select("id", "popularity").distinct()
    return equal_bins(values, "popularity", bins)


def duration_histogram(entries: DataFrame, bins: int = 60, max_minutes: float = 10.0) -> DataFrame:
    """Histogram of distinct (id, minutes) over [0, max_minutes]; longer tracks count in the mean only.

    Bin k holds k * max / bins <= minutes < (k + 1) * max / bins, the last bin
    also the maximum itself.
    """
    values = (
        entries.filter(F.col("duration_ms") > 0)
        .select("id", "duration_ms")
        .distinct()
        .select((F.col("duration_ms") / 60000.0).alias("minutes"))
    )

    def edge(k):
        return k * F.lit(float(max_minutes)) / bins

    m = F.col("minutes")
    k = F.floor(m * bins / max_minutes)
    k = F.when(m < edge(k), k - 1).when(m >= edge(k + 1), k + 1).otherwise(k)
    k = F.when(m == max_minutes, F.lit(bins - 1)).otherwise(k)
    counted = values.filter(m <= max_minutes).groupBy(k.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("tracks"))
    mean = values.agg(F.avg("minutes").alias("mean_minutes"))
    frame = mean.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "mean_minutes")
    return frame.join(counted, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lo"),
        edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.col("tracks"), F.lit(0)).cast("long").alias("tracks"),
        "mean_minutes",
    )


def _mean_minutes() -> Column:
    """Mean of whole milliseconds, divided once, so that a mean exactly between two roundings stays there."""
    return F.sum("duration_ms") / F.count("duration_ms") / 60000.0


def source_profile(entries: DataFrame) -> DataFrame:
    """Per list: counts, popularity mean and exact median, minutes, release span, explicit percent."""
    g = entries.groupBy("playlist_source").agg(
        F.count(F.lit(1)).alias("total_entries"),
        F.count_distinct("id").alias("unique_tracks"),
        F.count_distinct("artist").alias("unique_artists"),
        F.count_distinct("album").alias("unique_albums"),
        round_half_up(F.avg("popularity"), 2).alias("avg_popularity"),
        F.percentile(F.col("popularity"), F.lit(0.5)).cast("double").alias("median_popularity"),
        round_half_up(_mean_minutes(), 2).alias("avg_duration_minutes"),
        F.min("release_date").alias("oldest_release"),
        F.max("release_date").alias("newest_release"),
        F.count_if(F.col("explicit")).alias("_explicit"),
    )
    return g.withColumn("explicit_percentage", percent("_explicit", "total_entries", 2)).drop("_explicit")


SOURCE_PROFILE_SQL = """
SELECT playlist_source, count(*) AS total_entries, count(DISTINCT id) AS unique_tracks,
       count(DISTINCT artist) AS unique_artists, count(DISTINCT album) AS unique_albums,
       floor(avg(popularity) * 100 + 0.5) / 100 AS avg_popularity,
       quantile_cont(popularity, 0.5) AS median_popularity,
       floor(sum(duration_ms) / count(duration_ms) / 60000.0 * 100 + 0.5) / 100 AS avg_duration_minutes,
       min(release_date) AS oldest_release, max(release_date) AS newest_release,
       floor(100.0 * count(*) FILTER (WHERE explicit) / count(*) * 100 + 0.5) / 100 AS explicit_percentage
FROM playlist_entries GROUP BY playlist_source
"""


def source_comparison(entries: DataFrame) -> DataFrame:
    """Side-by-side lists: entries, unique tracks and artist names, mean popularity, explicit percent."""
    g = entries.groupBy("playlist_source").agg(
        F.count(F.lit(1)).alias("total_entries"),
        F.count_distinct("id").alias("unique_tracks"),
        F.count_distinct("artist").alias("unique_artists"),
        round_half_up(F.avg("popularity"), 2).alias("avg_popularity"),
        F.count_if(F.col("explicit")).alias("_explicit"),
    )
    return g.withColumn("explicit_percentage", percent("_explicit", "total_entries", 2)).drop("_explicit")


SOURCE_COMPARISON_SQL = """
SELECT playlist_source, count(*) AS total_entries, count(DISTINCT id) AS unique_tracks,
       count(DISTINCT artist) AS unique_artists, floor(avg(popularity) * 100 + 0.5) / 100 AS avg_popularity,
       floor(100.0 * count(*) FILTER (WHERE explicit) / count(*) * 100 + 0.5) / 100 AS explicit_percentage
FROM playlist_entries GROUP BY playlist_source
"""


def basic_stats(entries: DataFrame) -> DataFrame:
    """Distinct tracks, artist and album names; entry-weighted mean popularity and minutes."""
    return entries.agg(
        F.count_distinct("id").alias("total_unique_tracks"),
        F.count_distinct("artist").alias("total_unique_artists"),
        F.count_distinct("album").alias("total_unique_albums"),
        round_half_up(F.avg("popularity"), 2).alias("avg_popularity"),
        round_half_up(_mean_minutes(), 2).alias("avg_duration_min"),
    )


BASIC_STATS_SQL = """
SELECT count(DISTINCT id) AS total_unique_tracks, count(DISTINCT artist) AS total_unique_artists,
       count(DISTINCT album) AS total_unique_albums, floor(avg(popularity) * 100 + 0.5) / 100 AS avg_popularity,
       floor(sum(duration_ms) / count(duration_ms) / 60000.0 * 100 + 0.5) / 100 AS avg_duration_min
FROM playlist_entries
"""

# Integer release year as DuckDB SQL: NULL for NULL, '0000' or non-numeric.
_YEAR_SQL = "CASE WHEN TRY_CAST(substr(release_date, 1, 4) AS INTEGER) > 0 THEN TRY_CAST(substr(release_date, 1, 4) AS INTEGER) END"


def decade_distribution(entries: DataFrame) -> DataFrame:
    """Per release decade: distinct tracks, entries, mean popularity and minutes."""
    y = release_year_int()
    return (
        entries.filter(y.isNotNull())
        .groupBy(decade(y).alias("decade"))
        .agg(
            F.count_distinct("id").alias("unique_tracks"),
            F.count(F.lit(1)).alias("total_occurrences"),
            round_half_up(F.avg("popularity"), 2).alias("avg_popularity"),
            round_half_up(_mean_minutes(), 2).alias("avg_duration_min"),
        )
    )


DECADE_DISTRIBUTION_SQL = f"""
SELECT CAST(floor(({_YEAR_SQL}) / 10) * 10 AS INTEGER) AS decade, count(DISTINCT id) AS unique_tracks,
       count(*) AS total_occurrences, floor(avg(popularity) * 100 + 0.5) / 100 AS avg_popularity,
       floor(sum(duration_ms) / count(duration_ms) / 60000.0 * 100 + 0.5) / 100 AS avg_duration_min
FROM playlist_entries WHERE ({_YEAR_SQL}) IS NOT NULL GROUP BY 1
"""


def yearly_trend(entries: DataFrame) -> DataFrame:
    """Per integer release year: entries, mean popularity and mean minutes (unrounded)."""
    y = release_year_int()
    return (
        entries.filter(y.isNotNull())
        .groupBy(y.alias("year"))
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.avg("popularity").alias("avg_pop"),
            F.avg(F.col("duration_ms") / 60000.0).alias("avg_minutes"),
        )
    )


YEARLY_TREND_SQL = f"""
SELECT {_YEAR_SQL} AS year, count(*) AS tracks, avg(popularity) AS avg_pop, avg(duration_ms / 60000.0) AS avg_minutes
FROM playlist_entries WHERE ({_YEAR_SQL}) IS NOT NULL GROUP BY 1
"""


def duration_by_decade(entries: DataFrame) -> DataFrame:
    """Box-plot statistics of entry minutes per release decade.

    Entries are first counted per (decade, duration), so the exact quartiles
    work on distinct values with frequencies; the whiskers and outliers are
    then one more pass over that small table.
    """
    y = release_year_int()
    counts = (
        entries.filter(y.isNotNull() & F.col("duration_ms").isNotNull())
        .groupBy(decade(y).alias("decade"), "duration_ms")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("v", F.col("duration_ms") / 60000.0)
    )
    q = counts.groupBy("decade").agg(
        F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("c")).alias("q")
    ).select("decade", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    j = counts.join(q, "decade")
    w = j.groupBy("decade", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("lo_fence"), F.col("v"))).alias("whisker_lo"),
        F.max(F.when(F.col("v") <= F.col("hi_fence"), F.col("v"))).alias("whisker_hi"),
    )
    outl = j.join(w.select("decade", "whisker_lo", "whisker_hi"), "decade").groupBy("decade").agg(
        F.sum(F.when((F.col("v") < F.col("whisker_lo")) | (F.col("v") > F.col("whisker_hi")), F.col("c")).otherwise(0))
        .cast("long")
        .alias("outliers")
    )
    decades = entries.filter(y.isNotNull()).select(decade(y).alias("decade")).distinct()
    return decades.join(w.join(outl, "decade"), "decade", "left").select(
        "decade", "q1", "median", "q3", "whisker_lo", "whisker_hi", F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers")
    )


DURATION_BY_DECADE_SQL = f"""
WITH v AS (SELECT CAST(floor(({_YEAR_SQL}) / 10) * 10 AS INTEGER) AS decade, duration_ms / 60000.0 AS v
           FROM playlist_entries WHERE ({_YEAR_SQL}) IS NOT NULL AND duration_ms IS NOT NULL),
q AS (SELECT decade, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v GROUP BY decade),
w AS (SELECT q.decade, q1, median, q3, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
      FROM v JOIN q ON v.decade = q.decade GROUP BY q.decade, q1, median, q3)
SELECT d.decade, q1, median, q3, whisker_lo, whisker_hi,
       count(*) FILTER (WHERE v < whisker_lo OR v > whisker_hi) AS outliers
FROM (SELECT DISTINCT CAST(floor(({_YEAR_SQL}) / 10) * 10 AS INTEGER) AS decade FROM playlist_entries WHERE ({_YEAR_SQL}) IS NOT NULL) d
LEFT JOIN w ON w.decade = d.decade LEFT JOIN v ON v.decade = w.decade GROUP BY d.decade, q1, median, q3, whisker_lo, whisker_hi
"""


def latest_artists(artists: DataFrame) -> DataFrame:
    """One artist record per id: the latest fetch wins (identical repeats are one)."""
    w = Window.partitionBy("artist_id").orderBy(F.col("fetched_at").desc())
    return artists.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def artist_genres(artists: DataFrame) -> DataFrame:
    """(artist_id, genres): the distinct genres of each artist's latest record, trimmed and in lower case; artists without any are left out.

    The table is written, one row per artist, so a join with it can be a
    broadcast if it is small, and else split an artist with very many tracks.
    """
    names = F.filter(F.transform("genres", lambda g: F.lower(trim_space(g))), lambda g: g != "")
    genres = latest_artists(artists).select("artist_id", F.array_distinct(names).alias("genres")).filter(F.size("genres") > 0)
    return small_side(materialise(genres))


def genre_distribution(entries: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct tracks and entries per normalised genre, through each entry's artist.

    Entries are reduced to (artist_id, id) counts before the join.
    """
    grain = entries.filter(F.col("artist_id").isNotNull()).groupBy("artist_id", "id").agg(F.count(F.lit(1)).alias("n"))
    tagged = grain.join(artist_genres(artists), "artist_id").select(F.explode("genres").alias("genre"), "id", "n")
    per_track = tagged.groupBy("genre", "id").agg(F.sum("n").alias("n"))
    return per_track.groupBy("genre").agg(F.count(F.lit(1)).alias("tracks"), F.sum("n").cast("long").alias("entries"))


GENRE_DISTRIBUTION_SQL = r"""
WITH la AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC) AS rn FROM artists) WHERE rn = 1
), g AS (
  SELECT DISTINCT artist_id, lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) AS genre FROM (SELECT artist_id, unnest(genres) AS x FROM la)
  WHERE regexp_replace(x, '^\s+|\s+$', '', 'g') <> ''
)
SELECT g.genre, count(DISTINCT e.id) AS tracks, count(*) AS entries
FROM playlist_entries e JOIN g ON e.artist_id = g.artist_id GROUP BY g.genre
"""


def artist_gini(entries: DataFrame) -> DataFrame:
    """Gini coefficient of distinct tracks per artist id.

    Works on the count-of-counts table (artists per track count): artists
    sharing a count x occupy consecutive ranks, whose sum is closed-form, so
    only the small table needs ordering.
    """
    per_artist = entries.filter(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(F.count_distinct("id").alias("x"))
    cc = per_artist.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    before = F.coalesce(F.sum("c").over(Window.orderBy("x").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = cc.withColumn("r", before)
    term = F.col("x") * (F.col("c") * F.col("r") + F.col("c") * (F.col("c") + 1) / 2.0)
    s = ranked.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("artists"),
        F.sum(term).alias("s_ix"),
        F.sum(F.col("x") * F.col("c")).alias("s_x"),
    )
    n = F.col("artists")
    return s.select(
        "artists",
        F.when(n > 0, 2.0 * F.col("s_ix") / (n * F.col("s_x")) - (n + 1) / n).cast("double").alias("gini"),
    )


ARTIST_GINI_SQL = """
WITH x AS (SELECT count(DISTINCT id) AS x FROM playlist_entries WHERE artist_id IS NOT NULL GROUP BY artist_id),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS i FROM x)
SELECT count(*) AS artists,
       CASE WHEN count(*) > 0 THEN 2.0 * sum(i * x) / (count(*) * sum(x)) - (count(*) + 1.0) / count(*) END AS gini
FROM r
"""


def album_patterns(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Per album: distinct tracks listed, entries, per-track weight range, and coverage of the album."""
    grain = entries.filter(F.col("album_id").isNotNull()).groupBy("album_id", "id").agg(F.count(F.lit(1)).alias("n"))
    g = grain.groupBy("album_id").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.sum("n").cast("long").alias("weighted_tracks"),
        F.min("n").cast("long").alias("min_weight"),
        F.max("n").cast("long").alias("max_weight"),
    )
    sizes = (
        pages.select(F.explode("items").alias("it"))
        .select(F.col("it.track.album.id").alias("album_id"), F.col("it.track.album.total_tracks").alias("tt"))
        .filter(F.col("album_id").isNotNull())
        .groupBy("album_id")
        .agg(F.max("tt").alias("total_tracks"))
    )
    return g.join(sizes, "album_id", "left").select(
        "album_id",
        "tracks",
        "weighted_tracks",
        "min_weight",
        "max_weight",
        F.col("total_tracks").cast("int").alias("total_tracks"),
        F.when(F.col("total_tracks") > 0, F.col("tracks") / F.col("total_tracks")).cast("double").alias("coverage"),
    )


def artist_concentration(entries: DataFrame, k: int = 50) -> DataFrame:
    """Running share of all distinct tracks held by the top k artist names.

    Tied artists share a percent (the running sum is over all artists with a
    count at least as large), computed on the count-of-counts table; only the
    top k artists are ranked.
    """
    per_artist = entries.groupBy("artist").agg(F.count_distinct("id").alias("track_count"))
    cc = per_artist.groupBy("track_count").agg(F.sum("track_count").alias("mass"))
    everything = Window.partitionBy()
    running = Window.orderBy(F.col("track_count").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = cc.select(
        "track_count",
        round_half_up(F.sum("mass").over(running) * 100.0 / F.sum("mass").over(everything), 2).alias("cumulative_percent"),
    )
    order = [F.col("track_count").desc(), asc_last("artist")]
    top = per_artist.orderBy(*order).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "artist", "track_count")
    return ranked.join(shares, "track_count").select("rank", "artist", "track_count", "cumulative_percent")


ARTIST_CONCENTRATION_SQL = """
WITH a AS (SELECT artist, count(DISTINCT id) AS track_count FROM playlist_entries GROUP BY artist),
t AS (SELECT sum(track_count) AS total FROM a)
SELECT CAST(row_number() OVER (ORDER BY track_count DESC, artist ASC NULLS LAST) AS INTEGER) AS rank, artist, track_count,
       floor(100.0 * (SELECT sum(b.track_count) FROM a b WHERE b.track_count >= a.track_count) / (SELECT total FROM t) * 100 + 0.5) / 100
         AS cumulative_percent
FROM a ORDER BY rank LIMIT 50
"""


def top_artists(entries: DataFrame, k: int = 20) -> DataFrame:
    """(artist, artist_id) groups with the most distinct tracks, ranked 1..k."""
    g = _artist_grain(entries, "artist", "artist_id").groupBy("artist", "artist_id").agg(
        F.count(F.lit(1)).alias("unique_tracks"), F.sum("n").cast("long").alias("total_entries")
    )
    order = [F.col("unique_tracks").desc(), asc_last("artist"), asc_last("artist_id")]
    top = g.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "artist", "artist_id", "unique_tracks", "total_entries"
    )


TOP_ARTISTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT id) DESC, artist ASC NULLS LAST, artist_id ASC NULLS LAST) AS INTEGER) AS rank,
       artist, artist_id, count(DISTINCT id) AS unique_tracks, count(*) AS total_entries
FROM playlist_entries GROUP BY artist, artist_id ORDER BY rank LIMIT 20
"""


def top_artists_popularity(entries: DataFrame, k: int = 20) -> DataFrame:
    """Top artist names by distinct tracks, with entry-weighted mean popularity."""
    g = _artist_grain(entries, "artist").groupBy("artist").agg(
        F.count(F.lit(1)).alias("tracks"), (F.sum("pop_sum") / F.sum("pop_n")).cast("double").alias("avg_pop")
    )
    return g.orderBy(F.col("tracks").desc(), asc_last("artist")).limit(k)


TOP_ARTISTS_POPULARITY_SQL = """
SELECT artist, count(DISTINCT id) AS tracks, avg(popularity) AS avg_pop
FROM playlist_entries GROUP BY artist ORDER BY tracks DESC, artist ASC NULLS LAST LIMIT 20
"""


def search_tracks(entries: DataFrame, term: str, k: int = 50) -> DataFrame:
    """Distinct (name, artist, album, year) whose name or artist contains term, ignoring case.

    The term is a literal: '%', '_' and quotes are plain characters.
    """
    t = F.lower(F.lit(term))
    hit = F.lower(F.col("name")).contains(t) | F.lower(F.col("artist")).contains(t)
    rows = entries.filter(F.coalesce(hit, F.lit(False))).select("name", "artist", "album", release_year().alias("year")).distinct()
    order = [asc_last("artist"), asc_last("name"), asc_last("album"), asc_last("year")]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "name", "artist", "album", "year")


def lookup_tracks(entries: DataFrame, ids) -> DataFrame:
    """Every entry whose id is among ids (exact match), repeats kept.

    A list of ids becomes an IN filter pushed to the Parquet scan; a
    DataFrame of ids (column ``id``), for long lists, becomes a semi-join.
    """
    if isinstance(ids, DataFrame):
        return entries.join(ids.select("id").distinct(), "id", "left_semi")
    if not ids:
        return entries.filter(F.lit(False))
    return entries.filter(F.col("id").isin(list(ids)))


def approx_source_counts(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact entries and a HyperLogLog++ estimate of distinct ids per list."""
    return entries.groupBy("playlist_source").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_unique_tracks"),
    )


LATEST_ARTISTS_SQL = """
SELECT artist_id, name, genres, followers, popularity, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC) AS rn FROM artists) WHERE rn = 1
"""

ALBUM_PATTERNS_SQL = """
WITH g AS (SELECT album_id, id, count(*) AS n FROM playlist_entries WHERE album_id IS NOT NULL GROUP BY album_id, id),
a AS (SELECT album_id, count(*) AS tracks, sum(n) AS weighted_tracks, min(n) AS min_weight, max(n) AS max_weight FROM g GROUP BY album_id),
s AS (SELECT it.track.album.id AS album_id, max(it.track.album.total_tracks) AS total_tracks
      FROM (SELECT unnest(items) AS it FROM landed_pages) WHERE it.track.album.id IS NOT NULL GROUP BY 1)
SELECT a.*, s.total_tracks, CASE WHEN s.total_tracks > 0 THEN a.tracks / s.total_tracks END AS coverage
FROM a LEFT JOIN s ON a.album_id = s.album_id
"""


def equal_bins_sql(values_sql: str, bins: int) -> str:
    """Brute-force histogram SQL: each bin counts the values inside its own edges."""
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo0,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi0, avg(v) AS mean, count(*) AS n FROM v),
b AS (SELECT CAST(unnest(range({bins})) AS INTEGER) AS bin, lo0, hi0, (hi0 - lo0) / {bins} AS w, mean FROM s WHERE n > 0),
e AS (SELECT bin, lo0 + bin * w AS lo, CASE WHEN bin = {bins - 1} THEN hi0 ELSE lo0 + (bin + 1) * w END AS hi, hi0, mean FROM b)
SELECT bin, lo, hi,
       (SELECT count(*) FROM v WHERE v.v >= e.lo AND (v.v < e.hi OR (e.bin = {bins - 1} AND v.v <= e.hi0))) AS tracks, mean
FROM e
"""


POPULARITY_HISTOGRAM_SQL = equal_bins_sql(
    "SELECT DISTINCT id, CAST(popularity AS DOUBLE) AS v FROM playlist_entries WHERE popularity IS NOT NULL", 50
)

DURATION_HISTOGRAM_SQL = """
WITH v AS (SELECT DISTINCT id, duration_ms / 60000.0 AS m FROM playlist_entries WHERE duration_ms > 0),
b AS (SELECT CAST(unnest(range(60)) AS INTEGER) AS bin)
SELECT bin, bin * 10.0 / 60 AS lo, (bin + 1) * 10.0 / 60 AS hi,
       (SELECT count(*) FROM v WHERE v.m >= bin * 10.0 / 60 AND (v.m < (bin + 1) * 10.0 / 60 OR (bin = 59 AND v.m <= 10))) AS tracks,
       (SELECT avg(m) FROM v) AS mean_minutes
FROM b
"""

SEARCH_TRACKS_SQL = """
WITH m AS (SELECT DISTINCT name, artist, album, substr(release_date, 1, 4) AS year FROM playlist_entries
           WHERE contains(lower(name), 'la') OR contains(lower(artist), 'la'))
SELECT CAST(row_number() OVER (ORDER BY artist ASC NULLS LAST, name ASC NULLS LAST, album ASC NULLS LAST, year ASC NULLS LAST) AS INTEGER) AS rank,
       name, artist, album, year
FROM m ORDER BY rank LIMIT 50
"""

LOOKUP_TRACKS_SQL = """
SELECT * FROM playlist_entries
WHERE id IN (SELECT id FROM playlist_entries GROUP BY id ORDER BY count(*) DESC, id ASC LIMIT 3) OR id = 'no-such-track-id'
"""


def list_growth(entries: DataFrame) -> DataFrame:
    """Per list and month of adding: entries and the running total of the list's entries.

    The running total is a window per list over its months, so each task
    holds one list's months, never the entries.
    """
    from tracklab.operators.weights import add_month

    m = entries.filter(F.col("added_at").isNotNull()).groupBy("playlist_source", add_month().alias("month")).agg(
        F.count(F.lit(1)).alias("entries")
    )
    w = Window.partitionBy("playlist_source").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.withColumn("cumulative_entries", F.sum("entries").over(w).cast("long"))


LIST_GROWTH_SQL = """
SELECT playlist_source, CAST(date_trunc('month', added_at) AS DATE) AS month, count(*) AS entries,
       CAST(sum(count(*)) OVER (PARTITION BY playlist_source ORDER BY CAST(date_trunc('month', added_at) AS DATE)
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_entries
FROM playlist_entries WHERE added_at IS NOT NULL GROUP BY 1, 2
"""


def artist_reach(entries: DataFrame, artists: DataFrame) -> DataFrame:
    """Per listed artist id: distinct tracks and entries beside the latest artist record's reach."""
    grain = entries.filter(F.col("artist_id").isNotNull()).groupBy("artist_id", "id").agg(F.count(F.lit(1)).alias("n"))
    listed = grain.groupBy("artist_id").agg(F.count(F.lit(1)).alias("tracks"), F.sum("n").cast("long").alias("entries"))
    latest = latest_artists(artists).select(
        "artist_id", F.col("name").alias("artist_name"), "followers", F.col("popularity").alias("artist_popularity"),
        F.size(F.coalesce(F.col("genres"), F.array().cast("array<string>"))).cast("int").alias("genres"),
    )
    return listed.join(latest, "artist_id", "left")


ARTIST_REACH_SQL = """
WITH g AS (SELECT artist_id, count(DISTINCT id) AS tracks, count(*) AS entries FROM playlist_entries
           WHERE artist_id IS NOT NULL GROUP BY artist_id),
la AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC) AS rn FROM artists) WHERE rn = 1)
SELECT g.artist_id, g.tracks, g.entries, la.name AS artist_name, la.followers, la.popularity AS artist_popularity,
       CAST(CASE WHEN la.artist_id IS NULL THEN NULL ELSE len(coalesce(la.genres, [])) END AS INTEGER) AS genres
FROM g LEFT JOIN la ON g.artist_id = la.artist_id
"""
