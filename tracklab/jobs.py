"""Ready-to-run jobs: each reads the stored tables from a folder and returns its result.

Every job has the signature ``(spark, tables_dir) -> DataFrame``, so a
scheduler (or a notebook) can run any of them by name. Jobs that write an
output of their own (CSV, JSON, merged parts, new table versions, streaming
state) put it in a fresh folder under the session's ``spark.checkpoint.dir``
and return the result read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.operators import dedup, discovery, features, markets, overlap, profile, sound, weights
from tracklab.operators.clusters import recording_clusters
from tracklab.plans import merge
from tracklab.plans.reports import dry_run_report, profile_report
from tracklab.sources import export, ingest, lists, store
from tracklab.sources.catalog import LIST_ENERGY_SQL, read_table, sql, table_files
from tracklab.sources.fs import ensure_checkpoint_dir, scratch_dir
from tracklab.streaming import summaries
from tracklab.streaming.features import current_features, incremental_features
from tracklab.streaming.ingest import incremental_ingest, read_ingested


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "playlist_entries")


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "track_features")


# Deduplication and counts


def run_dedup_tracks(spark, tables_dir):
    return dedup.dedup_tracks(_entries(spark, tables_dir))


def run_distinct_track_ids(spark, tables_dir):
    return dedup.distinct_ids(_entries(spark, tables_dir))


def run_source_counts(spark, tables_dir):
    return dedup.source_counts(_entries(spark, tables_dir))


def run_source_summary(spark, tables_dir):
    return dedup.source_summary(_entries(spark, tables_dir))


def run_ingest_totals(spark, tables_dir):
    return dedup.ingest_totals(_entries(spark, tables_dir))


def run_dedup_with_provenance(spark, tables_dir):
    return dedup.dedup_with_provenance(_entries(spark, tables_dir))


def run_dedup_audit(spark, tables_dir):
    return dedup.dedup_audit(_entries(spark, tables_dir))


def run_dedup_preview(spark, tables_dir):
    return dedup.dedup_preview(_entries(spark, tables_dir))


def run_isrc_variants(spark, tables_dir):
    return dedup.isrc_variants(_entries(spark, tables_dir))


def run_duplicate_rows(spark, tables_dir):
    return dedup.duplicate_rows(_entries(spark, tables_dir))


def run_normalize_entities(spark, tables_dir):
    return dedup.normalize_entities(_entries(spark, tables_dir))["tracks"]


def run_duplicates_from_entities(spark, tables_dir):
    return dedup.duplicates_from_entities(dedup.normalize_entities(_entries(spark, tables_dir)))


# Weights


def run_track_weights(spark, tables_dir):
    return weights.track_weights(_entries(spark, tables_dir))


def run_duplicated_tracks(spark, tables_dir):
    return weights.duplicated_tracks(_entries(spark, tables_dir))


def run_weight_stats(spark, tables_dir):
    return weights.weight_stats(_entries(spark, tables_dir))


def run_weight_buckets(spark, tables_dir):
    return weights.weight_buckets(_entries(spark, tables_dir))


def run_weight_histogram(spark, tables_dir):
    return weights.weight_histogram(_entries(spark, tables_dir))


def run_artist_weights(spark, tables_dir):
    return weights.artist_weights(_entries(spark, tables_dir))


def run_duplication_timeline(spark, tables_dir):
    return weights.duplication_timeline(_entries(spark, tables_dir))


def run_duplication_cutoff(spark, tables_dir):
    return weights.duplication_cutoff(_entries(spark, tables_dir))


def run_era_weights(spark, tables_dir):
    return weights.era_weights(_entries(spark, tables_dir))


def run_weight_outliers(spark, tables_dir):
    return weights.weight_outliers(_entries(spark, tables_dir))


def run_top_weighted(spark, tables_dir):
    return weights.top_weighted(_entries(spark, tables_dir))


def run_approx_weight_quantiles(spark, tables_dir):
    return weights.approx_weight_quantiles(_entries(spark, tables_dir))


# Overlap


def run_overlap_pair(spark, tables_dir):
    return overlap.overlap_pair(_entries(spark, tables_dir))


def run_overlap_histogram(spark, tables_dir):
    return overlap.overlap_histogram(_entries(spark, tables_dir))


def run_shared_tracks(spark, tables_dir):
    return overlap.shared_tracks(_entries(spark, tables_dir))


def run_overlap_share(spark, tables_dir):
    return overlap.overlap_share(_entries(spark, tables_dir))


def run_weights_with_membership(spark, tables_dir):
    return overlap.weights_with_membership(_entries(spark, tables_dir))


def run_cross_source_counts(spark, tables_dir):
    return overlap.cross_source_counts(_entries(spark, tables_dir))


def run_exclusive_favorites(spark, tables_dir):
    return overlap.exclusive_favorites(_entries(spark, tables_dir))


def run_ids_in_both(spark, tables_dir):
    return overlap.ids_in_both(_entries(spark, tables_dir))


def run_ids_only_in(spark, tables_dir):
    return overlap.ids_only_in(_entries(spark, tables_dir))


# Profile


def run_library_stats(spark, tables_dir):
    return profile.library_stats(_entries(spark, tables_dir))


def run_quick_stats(spark, tables_dir):
    return profile.quick_stats(_entries(spark, tables_dir))


def run_repeat_artists(spark, tables_dir):
    return profile.repeat_artists(_entries(spark, tables_dir))


def run_artist_profile(spark, tables_dir):
    return profile.artist_profile(_entries(spark, tables_dir))


def run_release_years(spark, tables_dir):
    return profile.release_years(_entries(spark, tables_dir))


def run_release_years_since(spark, tables_dir):
    return profile.release_years_since(_entries(spark, tables_dir))


def run_release_year_bars(spark, tables_dir):
    return profile.release_year_bars(_entries(spark, tables_dir))


def run_popularity_histogram(spark, tables_dir):
    return profile.popularity_histogram(_entries(spark, tables_dir))


def run_duration_histogram(spark, tables_dir):
    return profile.duration_histogram(_entries(spark, tables_dir))


def run_source_profile(spark, tables_dir):
    return profile.source_profile(_entries(spark, tables_dir))


def run_source_comparison(spark, tables_dir):
    return profile.source_comparison(_entries(spark, tables_dir))


def run_basic_stats(spark, tables_dir):
    return profile.basic_stats(_entries(spark, tables_dir))


def run_decade_distribution(spark, tables_dir):
    return profile.decade_distribution(_entries(spark, tables_dir))


def run_yearly_trend(spark, tables_dir):
    return profile.yearly_trend(_entries(spark, tables_dir))


def run_duration_by_decade(spark, tables_dir):
    return profile.duration_by_decade(_entries(spark, tables_dir))


def run_genre_distribution(spark, tables_dir):
    return profile.genre_distribution(_entries(spark, tables_dir), read_table(spark, tables_dir, "artists"))


def run_latest_artists(spark, tables_dir):
    return profile.latest_artists(read_table(spark, tables_dir, "artists"))


def run_artist_gini(spark, tables_dir):
    return profile.artist_gini(_entries(spark, tables_dir))


def run_album_patterns(spark, tables_dir):
    return profile.album_patterns(_entries(spark, tables_dir), read_table(spark, tables_dir, "landed_pages"))


def run_artist_concentration(spark, tables_dir):
    return profile.artist_concentration(_entries(spark, tables_dir))


def run_top_artists(spark, tables_dir):
    return profile.top_artists(_entries(spark, tables_dir))


def run_top_artists_popularity(spark, tables_dir):
    return profile.top_artists_popularity(_entries(spark, tables_dir))


def run_search_tracks(spark, tables_dir, term: str = "la"):
    return profile.search_tracks(_entries(spark, tables_dir), term)


def run_lookup_tracks(spark, tables_dir, ids: list[str] | None = None):
    """Point and list lookups; by default the ids of the three most repeated tracks and one unknown id."""
    entries = _entries(spark, tables_dir)
    if ids is None:
        top = weights.id_weights(entries).orderBy(F.col("weight").desc(), F.col("id")).limit(3).collect()
        ids = [r["id"] for r in top] + ["no-such-track-id"]
    return profile.lookup_tracks(entries, ids)


def run_approx_source_counts(spark, tables_dir):
    return profile.approx_source_counts(_entries(spark, tables_dir))


# Features


def run_missing_features(spark, tables_dir):
    return features.missing_features(_entries(spark, tables_dir), _features(spark, tables_dir))


def run_feature_coverage(spark, tables_dir):
    return features.feature_coverage(_entries(spark, tables_dir), _features(spark, tables_dir))


def run_feature_request_batches(spark, tables_dir):
    return features.feature_request_batches(_entries(spark, tables_dir), _features(spark, tables_dir))


def run_tracks_with_features(spark, tables_dir):
    return features.tracks_with_features(_entries(spark, tables_dir), _features(spark, tables_dir))


def run_feature_summary(spark, tables_dir):
    return features.feature_summary(_features(spark, tables_dir))


def run_feature_profile(spark, tables_dir):
    return features.feature_profile(_entries(spark, tables_dir), _features(spark, tables_dir))


def run_tempo_buckets(spark, tables_dir):
    return features.tempo_buckets(_features(spark, tables_dir))


def run_mood_quadrants(spark, tables_dir):
    return features.mood_quadrants(_features(spark, tables_dir))


def run_key_distribution(spark, tables_dir):
    return features.key_distribution(_features(spark, tables_dir))


def run_tempo_histogram(spark, tables_dir):
    return features.tempo_histogram(_features(spark, tables_dir))


# Clusters and reports


def run_recording_clusters(spark, tables_dir):
    return recording_clusters(_entries(spark, tables_dir))


def run_dry_run_report(spark, tables_dir):
    return dry_run_report(_entries(spark, tables_dir))


def run_profile_report(spark, tables_dir):
    return profile_report(_entries(spark, tables_dir))


# The merge plan and its delivery


def run_merge_library(spark, tables_dir, dry_run: bool = False):
    """The merged library; unless a dry run, written as one folder per part, with a report of the parts, and read back."""
    plan = merge.merge_library(_entries(spark, tables_dir))
    if dry_run:
        return plan
    out = scratch_dir(spark, "merged-parts")
    merge.write_parts(plan, f"{out}/parts").write.parquet(f"{out}/report")
    return merge.read_parts(spark, f"{out}/parts")


def run_assign_parts(spark, tables_dir):
    return merge.assign_parts(_entries(spark, tables_dir))


def run_assign_batches(spark, tables_dir):
    return merge.assign_batches(_entries(spark, tables_dir))


def run_dedup_sample(spark, tables_dir):
    return merge.dedup_sample(_entries(spark, tables_dir))


def run_pending_writes(spark, tables_dir, target_name: str | None = None):
    """Delivery state of a merged list; by default the target updated last in the progress log."""
    progress = read_table(spark, tables_dir, "write_progress")
    target = target_name if target_name is not None else merge.default_target(progress)
    return merge.pending_writes(_entries(spark, tables_dir), progress, target)


def run_resumable_export(spark, tables_dir, target_name: str | None = None):
    """Rows still to deliver to a target; they are delivered to a fresh target folder with a progress log."""
    progress = read_table(spark, tables_dir, "write_progress")
    target = target_name if target_name is not None else merge.default_target(progress)
    ensure_checkpoint_dir(spark)
    pending = merge.resumable_export(_entries(spark, tables_dir), progress, target).checkpoint(eager=True)
    out = scratch_dir(spark, "delivery")
    merge.deliver(pending, f"{out}/target", f"{out}/progress")
    return pending


# Ingest


def run_read_source_list(spark, tables_dir):
    return ingest.read_source_list(read_table(spark, tables_dir, "source_lines"))


def run_read_snapshots(spark, tables_dir):
    return ingest.read_snapshots(read_table(spark, tables_dir, "fetch_snapshots"))


def run_pending_pages(spark, tables_dir):
    return ingest.pending_pages(read_table(spark, tables_dir, "landed_pages"))


def run_read_features(spark, tables_dir):
    return ingest.read_features(read_table(spark, tables_dir, "feature_batches"))


def run_rejected_items(spark, tables_dir):
    """Dropped landed items, written as a quarantine table and read back."""
    out = scratch_dir(spark, "rejected-items")
    ingest.rejected_items(read_table(spark, tables_dir, "landed_pages")).write.parquet(out)
    return spark.read.parquet(out)


def run_extract_raw(spark, tables_dir):
    """Typed entries from raw JSON; rows that are not entries are written to a quarantine."""
    good, _ = ingest.extract_raw_to(read_table(spark, tables_dir, "raw_items"), scratch_dir(spark, "raw-extracted"))
    return good


def run_explode_artists(spark, tables_dir):
    return ingest.explode_artists(read_table(spark, tables_dir, "landed_pages"))


def run_json_key_profile(spark, tables_dir):
    return ingest.json_key_profile(read_table(spark, tables_dir, "raw_items"))


def run_land_raw(spark, tables_dir):
    """Every landed item as JSON, appended to a raw items table and read back."""
    out = scratch_dir(spark, "raw-items")
    ingest.append_raw(ingest.land_raw(read_table(spark, tables_dir, "landed_pages")), out)
    return spark.read.parquet(out).select("playlist_source", "position", "raw_json")


def run_ingest_playlists(spark, tables_dir):
    """Full refresh of an entries table from the source list and landed pages.

    The dropped items and the report per source are written beside the table.
    """
    out = scratch_dir(spark, "library")
    res = ingest.ingest_playlists(
        read_table(spark, tables_dir, "source_lines"), read_table(spark, tables_dir, "landed_pages"), table=f"{out}/entries"
    )
    for name in ("rejected", "report"):
        res[name].write.parquet(f"{out}/{name}")
    return res["entries"]


def run_csv_export(spark, tables_dir):
    """Deduplicated tracks written as CSV with a header and read back."""
    out = scratch_dir(spark, "tracks-csv")
    export.write_csv(dedup.survivors(_entries(spark, tables_dir)), out)
    return export.read_csv(spark, out)


def run_export_reports(spark, tables_dir):
    """Weights, deduplicated tracks, the source comparison and a nested summary as JSON folders."""
    entries = _entries(spark, tables_dir)
    summary = export.nested_summary(
        spark,
        {
            "library": profile.library_stats(entries),
            "weights": weights.weight_stats(entries),
            "dry_run": dry_run_report(entries),
        },
    )
    reports = {
        "track_weights": weights.track_weights(entries),
        "deduplicated_tracks": dedup.dedup_tracks(entries),
        "source_comparison": profile.source_comparison(entries),
        "summary": summary,
    }
    out = scratch_dir(spark, "reports")
    paths = export.export_json(reports, out)
    rows = [(name, path, spark.read.json(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "report string, path string, rows long")


def run_upsert_features(spark, tables_dir):
    """Fold all landed responses into the stored features, as a new table version."""
    root = scratch_dir(spark, "features")
    store.upsert_to_new_version(root, read_table(spark, tables_dir, "feature_batches"), stored=_features(spark, tables_dir))
    return store.public_columns(store.read_version(spark, root))


def run_ad_hoc_sql(spark, tables_dir, query: str | None = None):
    """User SQL over the entries and features tables; by default, entries and mean energy per list."""
    tables = {"playlist_entries": _entries(spark, tables_dir), "track_features": _features(spark, tables_dir)}
    return sql(spark, query or LIST_ENERGY_SQL, tables)


# Streaming


def run_incremental_ingest(spark, tables_dir):
    """Restartable ingest of landed pages, drained with an available-now trigger."""
    out = scratch_dir(spark, "incremental-ingest")
    landing, names = table_files(spark, tables_dir, "landed_pages")
    incremental_ingest(spark, landing, f"{out}/entries", f"{out}/checkpoint", fmt="parquet", file_glob=names)
    return read_ingested(spark, f"{out}/entries").drop("fetched_at")


def run_incremental_features(spark, tables_dir):
    """Restartable folding of landed feature responses into the keyed features table."""
    out = scratch_dir(spark, "incremental-features")
    landing, names = table_files(spark, tables_dir, "feature_batches")
    incremental_features(spark, _features(spark, tables_dir), landing, f"{out}/table", f"{out}/checkpoint", file_glob=names)
    return current_features(spark, f"{out}/table")


def run_streaming_source_summary(spark, tables_dir):
    out = scratch_dir(spark, "stream-summary")
    stream = summaries.entry_stream(spark, *table_files(spark, tables_dir, "playlist_entries"))
    summaries.streaming_source_summary(spark, stream, f"{out}/state", f"{out}/checkpoint")
    return summaries.current_source_summary(spark, f"{out}/state")


def run_streaming_duplication_timeline(spark, tables_dir):
    out = scratch_dir(spark, "stream-timeline")
    stream = summaries.entry_stream(spark, *table_files(spark, tables_dir, "playlist_entries"))
    summaries.streaming_duplication_timeline(spark, stream, f"{out}/state", f"{out}/checkpoint")
    return summaries.current_timeline(spark, f"{out}/state")


# Further reports


def run_list_growth(spark, tables_dir):
    return profile.list_growth(_entries(spark, tables_dir))


def run_artist_reach(spark, tables_dir):
    return profile.artist_reach(_entries(spark, tables_dir), read_table(spark, tables_dir, "artists"))


def run_snapshot_progress(spark, tables_dir):
    return ingest.snapshot_progress(read_table(spark, tables_dir, "fetch_snapshots"), read_table(spark, tables_dir, "landed_pages"))


def run_list_similarity(spark, tables_dir):
    return overlap.list_similarity(_entries(spark, tables_dir))


# The normalised library


def run_artist_table(spark, tables_dir):
    return dedup.artist_table(_entries(spark, tables_dir))


def run_album_table(spark, tables_dir):
    return dedup.album_table(_entries(spark, tables_dir))


def run_membership_table(spark, tables_dir):
    return dedup.membership_table(_entries(spark, tables_dir))


# Upkeep of the lists


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_pages")


def run_assemble_lists(spark, tables_dir):
    """Entries of the resumed lists; lists that are now whole are saved as complete snapshots."""
    snapshots, pages = read_table(spark, tables_dir, "fetch_snapshots"), _pages(spark, tables_dir)
    lists.whole_snapshots(snapshots, pages).write.parquet(scratch_dir(spark, "whole-snapshots"))
    return lists.assemble_lists(snapshots, pages)


def run_ingest_report(spark, tables_dir):
    return lists.ingest_report(read_table(spark, tables_dir, "source_lines"), _pages(spark, tables_dir), read_table(spark, tables_dir, "playlists"))


def run_list_contributors(spark, tables_dir):
    return lists.list_contributors(_pages(spark, tables_dir), read_table(spark, tables_dir, "playlists"))


def run_removal_plan(spark, tables_dir):
    return lists.removal_plan(_pages(spark, tables_dir))


def run_append_new_tracks(spark, tables_dir):
    """New tracks of landed lists, written as one folder per part and read back."""
    out = scratch_dir(spark, "appended-parts")
    new = merge.append_new_tracks(_entries(spark, tables_dir), _pages(spark, tables_dir))
    merge.write_parts(new, f"{out}/parts").write.parquet(f"{out}/report")
    return merge.read_parts(spark, f"{out}/parts", merge.APPENDED_SCHEMA)


def run_match_lost_items(spark, tables_dir):
    return discovery.match_lost_items(_pages(spark, tables_dir), _entries(spark, tables_dir))


# Discovery


def run_weighted_shuffle(spark, tables_dir, seed: int = 1):
    return merge.weighted_shuffle(_entries(spark, tables_dir), seed)


def run_sound_groups(spark, tables_dir, k: int = 8):
    return sound.sound_groups(_entries(spark, tables_dir), _features(spark, tables_dir), k)


def run_complete_features(spark, tables_dir):
    """The features with gaps filled from other ids of the same recording, as a new table version."""
    root = scratch_dir(spark, "completed-features")
    store.write_version(sound.complete_features(_entries(spark, tables_dir), _features(spark, tables_dir)), root, 0)
    return store.read_version(spark, root)


def run_genre_profile(spark, tables_dir):
    return discovery.genre_profile(_entries(spark, tables_dir), read_table(spark, tables_dir, "artists"), _features(spark, tables_dir))


def run_year_in_review(spark, tables_dir):
    return discovery.year_in_review(_entries(spark, tables_dir), read_table(spark, tables_dir, "artists"))


def run_suggest_tracks(spark, tables_dir):
    return discovery.suggest_tracks(_entries(spark, tables_dir))


def run_market_playability(spark, tables_dir):
    return markets.market_playability(read_table(spark, tables_dir, "raw_items"))


def run_replace_unplayable(spark, tables_dir):
    return markets.replace_unplayable(read_table(spark, tables_dir, "raw_items"))
