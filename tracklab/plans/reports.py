"""Composite reports: the dry run of a two-list merge and the whole library profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.functions import percent, round_half_up
from tracklab.operators import dedup, overlap, profile, weights


def dry_run_report(entries: DataFrame, source_a: str | None = None, source_b: str | None = None) -> DataFrame:
    """Before-and-after counts of merging two lists, in one row; zeros when empty."""
    a, b = dedup._resolve_pair(entries, source_a, source_b)
    wanted = [s for s in (a, b) if s is not None]
    two = entries.filter(F.col("playlist_source").isin(wanted)) if wanted else entries.filter(F.lit(False))
    per_id = two.groupBy("id").agg(
        F.count_if(F.col("playlist_source") == F.lit(a)).alias("a_n"),
        F.count_if(F.col("playlist_source") == F.lit(b)).alias("b_n"),
    ).withColumn("w", F.col("a_n") + F.col("b_n"))
    s = per_id.agg(
        F.coalesce(F.sum("a_n"), F.lit(0)).cast("long").alias("a_entries"),
        F.coalesce(F.sum("b_n"), F.lit(0)).cast("long").alias("b_entries"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("total_entries"),
        F.count(F.lit(1)).alias("unique_tracks"),
        F.count_if((F.col("a_n") > 0) & (F.col("b_n") == 0)).alias("only_a"),
        F.count_if((F.col("b_n") > 0) & (F.col("a_n") == 0)).alias("only_b"),
        F.count_if((F.col("a_n") > 0) & (F.col("b_n") > 0)).alias("in_both"),
        F.coalesce(F.max("w"), F.lit(0)).cast("long").alias("highest_weight"),
        F.coalesce(round_half_up(F.avg("w"), 2), F.lit(0.0)).alias("avg_weight"),
        F.count_if(F.col("w") > 1).alias("tracks_with_duplicates"),
    )
    removed = F.col("total_entries") - F.col("unique_tracks")
    return s.select(
        "a_entries",
        "b_entries",
        "total_entries",
        "unique_tracks",
        removed.alias("removed"),
        percent(removed, "total_entries", 1).alias("pct_reduction"),
        "only_a",
        "only_b",
        "in_both",
        "highest_weight",
        "avg_weight",
        "tracks_with_duplicates",
    )


DRY_RUN_REPORT_SQL = (
    "WITH "
    + dedup.DEFAULT_PAIR_SQL
    + """,
w AS (
  SELECT id, count(*) FILTER (WHERE playlist_source = (SELECT a FROM pair)) AS a_n,
         count(*) FILTER (WHERE playlist_source = (SELECT b FROM pair)) AS b_n, count(*) AS w
  FROM playlist_entries WHERE playlist_source IN ((SELECT a FROM pair), (SELECT b FROM pair)) GROUP BY id
)
SELECT coalesce(sum(a_n), 0) AS a_entries, coalesce(sum(b_n), 0) AS b_entries, coalesce(sum(w), 0) AS total_entries,
       count(*) AS unique_tracks, coalesce(sum(w), 0) - count(*) AS removed,
       CASE WHEN coalesce(sum(w), 0) = 0 THEN 0.0 ELSE floor(100.0 * (sum(w) - count(*)) / sum(w) * 10 + 0.5) / 10 END AS pct_reduction,
       count(*) FILTER (WHERE a_n > 0 AND b_n = 0) AS only_a, count(*) FILTER (WHERE b_n > 0 AND a_n = 0) AS only_b,
       count(*) FILTER (WHERE a_n > 0 AND b_n > 0) AS in_both, coalesce(max(w), 0) AS highest_weight,
       coalesce(floor(avg(w) * 100 + 0.5) / 100, 0.0) AS avg_weight, count(*) FILTER (WHERE w > 1) AS tracks_with_duplicates
FROM w
"""
)


def to_long(df: DataFrame, section: str, key_cols: list[str]) -> DataFrame:
    """A report section as (section, item, metric, value) rows, values as text."""
    metrics = [c for c in df.columns if c not in key_cols]
    item = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in key_cols]) if key_cols else F.lit("")
    pairs = F.map_from_arrays(
        F.array(*[F.lit(m) for m in metrics]), F.array(*[F.col(m).cast("string") for m in metrics])
    )
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(pairs).alias("metric", "value"))


def profile_sections(entries: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """The sections of the library profile with their key columns, as lazy DataFrames."""
    return {
        "source_summary": (dedup.source_summary(entries), ["playlist_source"]),
        "library_stats": (profile.library_stats(entries), []),
        "overlap": (overlap.overlap_histogram(entries), ["playlist_count"]),
        "shared_tracks": (overlap.shared_tracks(entries), ["id", "name", "artist"]),
        "duplicated_tracks": (weights.duplicated_tracks(entries), ["id", "name", "artist"]),
        "repeat_artists": (profile.repeat_artists(entries), ["artist", "artist_id"]),
        "release_years": (profile.release_year_bars(entries), ["year"]),
    }


def profile_report(entries: DataFrame) -> DataFrame:
    """The whole profile in one long table: section, item, metric, value."""
    out = None
    for name, (df, keys) in profile_sections(entries).items():
        part = to_long(df, name, keys)
        out = part if out is None else out.unionByName(part)
    return out
