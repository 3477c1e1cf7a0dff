"""Queries whose result SQL does not fix: the weighted shuffle and the groups of similar sound; and topping up the library."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from tracklab import jobs
from tracklab.operators import overlap, sound
from tracklab.plans import merge
from tracklab.sources import ingest, lists
from tracklab.sources.catalog import read_table


def test_heavier_tracks_tend_to_come_first(spark, sf001):
    entries = read_table(spark, sf001, "playlist_entries")
    order = merge.weighted_shuffle(entries, seed=5).collect()
    assert sorted(r["position"] for r in order) == list(range(1, len(order) + 1))
    places = {}
    for r in order:
        places.setdefault(r["weight"], []).append(r["position"])
    for w, own in places.items():
        for v, others in places.items():
            n = min(len(own), len(others))
            if w > v and n >= 30:
                first = np.mean(np.array(own)[:, None] < np.array(others)[None, :])
                assert abs(first - w / (w + v)) <= 2 / np.sqrt(n)
    again = {r["id"]: r["position"] for r in merge.weighted_shuffle(entries.repartition(7), seed=5).collect()}
    assert again == {r["id"]: r["position"] for r in order}
    assert again != {r["id"]: r["position"] for r in merge.weighted_shuffle(entries, seed=6).collect()}


def misplaced(points: np.ndarray, groups: np.ndarray) -> float:
    """Share of points nearer to another group's mean than to their own's."""
    centres = np.array([points[groups == g].mean(axis=0) for g in sorted(set(groups))])
    far = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    own = far[np.arange(len(points)), np.searchsorted(sorted(set(groups)), groups)]
    return float(np.mean(far.min(axis=1) < own - 1e-9))


def test_sound_groups_are_around_their_centres(spark, sf001):
    entries, features = (read_table(spark, sf001, t) for t in ("playlist_entries", "track_features"))
    found = {r["id"]: r["group_no"] for r in sound.sound_groups(entries, features).collect()}
    listed = entries.select(F.col("id").alias("track_id")).distinct()
    rows = features.join(listed, "track_id", "left_semi").select("track_id", *sound.SOUND).toPandas().set_index("track_id")
    assert set(found) == set(rows.index) and set(found.values()) == set(range(1, 9))
    points = ((rows - rows.mean()) / rows.std(ddof=0)).fillna(0)
    assert misplaced(points.to_numpy(), np.array([found[i] for i in points.index])) <= 0.01


def test_sound_groups_of_few_different_points(spark, sf0001):
    features = read_table(spark, sf0001, "track_features").limit(40)
    same = features.withColumn("tempo", F.when(F.crc32("track_id") % 3 == 0, 90.0).otherwise(120.0))
    for m in sound.SOUND[1:]:
        same = same.withColumn(m, F.lit(None).cast("double"))
    same = same.cache()
    entries = same.select(F.col("track_id").alias("id"))
    groups = {(r["tempo"], r["group_no"]) for r in sound.sound_groups(entries, same).join(same, F.col("id") == F.col("track_id")).collect()}
    assert len(groups) == 2 and {g for _, g in groups} == {1, 2}
    assert sound.sound_groups(entries.limit(0), same).count() == 0


def test_new_tracks_fill_the_last_part_and_come_once(spark, sf0001):
    entries, pages = (read_table(spark, sf0001, t) for t in ("playlist_entries", "landed_pages"))
    merged = entries.select("id").distinct().count()
    new = merge.append_new_tracks(entries, pages, limit=merged + 3)
    rows = sorted((r["position"], r["part"], r["part_position"]) for r in new.collect())
    assert rows[:4] == [(merged + 1, 1, merged), (merged + 2, 1, merged + 1), (merged + 3, 1, merged + 2), (merged + 4, 2, 0)]
    added = new.select("id").join(entries.limit(1).drop("id"))
    assert merge.append_new_tracks(entries.unionByName(added), pages).count() == 0


def test_whole_lists_can_be_read_as_snapshots(spark, sf001):
    snapshots, pages = (read_table(spark, sf001, t) for t in ("fetch_snapshots", "landed_pages"))
    saved = lists.whole_snapshots(snapshots, pages)
    assert saved.schema.names == snapshots.schema.names and saved.count() > 0
    back = ingest.read_snapshots(saved)
    assembled = lists.assemble_lists(snapshots, pages).join(back.select("playlist_source").distinct(), "playlist_source", "left_semi")
    columns = ingest.ENTRY_COLUMNS
    assert sorted(map(str, back.select(columns).collect())) == sorted(map(str, assembled.select(columns).collect()))
    totals = {r["s"]: r["t"] for r in pages.groupBy(ingest.list_id_from_href(F.col("href")).alias("s")).agg(F.max("total").alias("t")).collect()}
    assert all(r["next_offset"] >= totals[r["file_name"][9:-5]] for r in saved.collect())


def test_parts_are_reported(spark, sf0001, tmp_out):
    plan = merge.merge_library(read_table(spark, sf0001, "playlist_entries"), limit=50, base_name="M")
    report = {r["part"]: r for r in merge.write_parts(plan, f"{tmp_out}/parts").collect()}
    assert sum(r["tracks"] for r in report.values()) == plan.count() and report[1]["part_name"] == "M (Part 1)"
    assert spark.read.parquet(report[2]["folder"]).count() == report[2]["tracks"] == 50


def test_jobs_of_empty_results_keep_their_columns(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs, "_entries", lambda s, d: read_table(s, d, "playlist_entries").limit(0))
    assert jobs.run_merge_library(spark, sf0001).count() == 0


def test_pairs_of_lists_are_counted_where_they_are_expanded(spark):
    rows = [(i, f"list_{s}") for i, lists in (("a", (1, 2, 3)), ("b", (1, 2, 3)), ("c", (2, 3)), ("d", (4,))) for s in lists]
    pairs = overlap._shared_pairs(spark.createDataFrame(rows, "id string, playlist_source string"))
    got = {(r["source_a"][-1], r["source_b"][-1]): r["shared"] for r in pairs.collect()}
    assert got == {("1", "2"): 2, ("2", "1"): 2, ("1", "3"): 2, ("3", "1"): 2, ("2", "3"): 3, ("3", "2"): 3}
    # Only sets of lists are shuffled, not the pairs made of them.
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_group" in plan
    assert not re.search(r"hashpartitioning\([^)]*source_a", plan)
