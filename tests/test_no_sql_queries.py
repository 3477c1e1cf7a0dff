"""Queries without a SQL statement of their result, checked against exact or round-trip versions."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from tracklab import jobs
from tracklab.operators import dedup, profile, weights
from tracklab.plans import reports
from tracklab.sources import export, ingest
from tracklab.sources.catalog import read_table


def test_approx_source_counts_within_five_percent(spark, sf001):
    approx = {r[0]: (r[1], r[2]) for r in jobs.run_approx_source_counts(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2]) for r in jobs.run_source_counts(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, (entries, est) in approx.items():
        assert entries == exact[k][0]
        assert abs(est - exact[k][1]) <= 0.05 * exact[k][1]


def test_approx_weight_quantiles_rank_error(spark, sf001):
    e = read_table(spark, sf001, "playlist_entries")
    got = {r["playlist_source"]: r for r in weights.approx_weight_quantiles(e).collect()}
    per = e.groupBy("playlist_source", "id").count().collect()
    lists = {}
    for r in per:
        lists.setdefault(r[0], []).append(r[2])
    for src, ws in lists.items():
        ws.sort()
        n = len(ws)
        assert got[src]["tracks"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[src][col]
            lo = ws.index(v) + 1
            hi = n - ws[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_read_json_glob_matches_typed_pages(spark, sf0001, tmp_out):
    pages = read_table(spark, sf0001, "landed_pages")
    pages.drop("file_name", "landed_at").write.json(f"{tmp_out}/pages")
    got = ingest.read_json_glob(spark, f"{tmp_out}/pages/*.json", one_document_per_file=False)
    typed = pages.withColumn("playlist_source", ingest.list_id_from_href(F.col("href"))).select(
        "playlist_source", "offset", F.posexplode("items").alias("i", "item")
    ).select("playlist_source", (F.col("offset") + F.col("i")).cast("int").alias("position"), F.col("item.track.id").alias("id"))
    assert sorted(map(tuple, got.select("playlist_source", "position", "id").collect())) == sorted(map(tuple, typed.collect()))


def test_read_json_glob_one_document_per_file(spark, tmp_out):
    # Two made-up landed page files, one pretty-printed JSON document each.
    for off in (0, 100):
        page = {"href": f"https://api.example.invalid/v1/playlists/P1/tracks?offset={off}", "offset": off,
                "items": [{"track": {"id": f"x{off}", "name": "N"}}, {"track": {"id": f"y{off}"}}]}
        with open(f"{tmp_out}/page_{off}.json", "w") as f:
            json.dump(page, f, indent=2)
    got = sorted((r["position"], r["id"]) for r in ingest.read_json_glob(spark, f"{tmp_out}/page_*.json").collect())
    assert got == [(0, "x0"), (1, "y0"), (100, "x100"), (101, "y100")]


def test_profile_report_sections_equal_operators(spark, sf0001):
    e = read_table(spark, sf0001, "playlist_entries")
    rep = reports.profile_report(e)
    summary = {(r["item"], r["metric"]): r["value"] for r in rep.filter("section = 'source_summary'").collect()}
    for r in dedup.source_summary(e).collect():
        assert summary[(r["playlist_source"], "entries")] == str(r["entries"])
        assert summary[(r["playlist_source"], "unique_tracks")] == str(r["unique_tracks"])
    assert rep.filter("section = 'duplicated_tracks' AND metric = 'weight'").count() == weights.duplicated_tracks(e).count()
    assert rep.filter("section = 'release_years' AND metric = 'track_count'").count() == profile.release_years(e).count()


def test_export_json_round_trip(spark, sf0001, tmp_out):
    e = read_table(spark, sf0001, "playlist_entries")
    src = profile.source_comparison(e)
    summary = export.nested_summary(spark, {"weights": weights.weight_stats(e)})
    paths = export.export_json({"source_comparison": src, "summary": summary}, tmp_out)
    back = spark.read.schema(src.schema).json(paths["source_comparison"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
    text = spark.read.text(paths["summary"]).first()[0]
    nested = json.loads(text)
    w = weights.weight_stats(e).first()
    assert nested["weights"]["highest_weight"] == w["highest_weight"]
    assert "generated_at" in nested
