"""Physical plans: no Python in the hot path, filters reach the scan, no unpartitioned window on entry grain."""

from __future__ import annotations

import pytest

from tracklab import jobs

JOBS = [
    "source_summary",
    "dedup_tracks",
    "duplicate_rows",
    "genre_distribution",
    "feature_profile",
    "overlap_share",
    "weight_histogram",
    "duration_by_decade",
    "lookup_tracks",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf(spark, sf0001, name):
    text = plan_text(getattr(jobs, f"run_{name}")(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_lookup_pushes_filter_to_scan(spark, sf0001):
    text = plan_text(jobs.run_lookup_tracks(spark, sf0001, ids=["x", "y"]))
    assert "PushedFilters: [In(id" in text or "PushedFilters: [IsNotNull(id), In(id" in text


def test_survivor_window_is_limited_before_the_shuffle(spark, sf0001):
    from tracklab.operators.dedup import survivors
    from tracklab.sources.catalog import read_table

    text = plan_text(survivors(read_table(spark, sf0001, "playlist_entries")))
    assert "WindowGroupLimit" in text


def test_projection_is_pruned(spark, sf0001):
    text = plan_text(jobs.run_source_counts(spark, sf0001))
    assert "ReadSchema: struct<id:string,playlist_source:string>" in text


def test_numbering_never_gathers_all_rows(spark, sf0001):
    from tracklab.operators.dedup import dedup_tracks
    from tracklab.sources.catalog import read_table

    text = plan_text(dedup_tracks(read_table(spark, sf0001, "playlist_entries")))
    # Only the table of ranges, one row for each, is gathered; the rows are read where they were sorted.
    assert text.count("SinglePartition") <= 1 and "hashpartitioning" not in text.split("BroadcastExchange")[0]
