"""The stored library: opening, appending, describing, user SQL, snapshot and text sources."""

from __future__ import annotations

import datetime as dt
import json

from handmade import hand_entries
from tracklab.schemas import TRACKS
from tracklab.sources import catalog, ingest


def test_open_library_reads_and_registers(spark, sf0001):
    tables = catalog.open_library(spark, sf0001)
    assert tables["playlist_entries"].schema == TRACKS
    n = spark.sql("SELECT count(*) FROM tracks").first()[0]
    assert n == tables["playlist_entries"].count() > 0


def test_open_library_missing_tables_are_empty(spark, tmp_out):
    tables = catalog.open_library(spark, tmp_out, register_views=False)
    assert tables["playlist_entries"].count() == 0 and tables["track_features"].count() == 0


def test_append_keeps_duplicates_and_stamps(spark, tmp_out):
    e = hand_entries(spark)
    stamp = dt.datetime(2022, 2, 2)
    catalog.append_tracks(e, f"{tmp_out}/t", fetched_at=stamp)
    catalog.append_tracks(e, f"{tmp_out}/t", fetched_at=stamp)
    back = spark.read.parquet(f"{tmp_out}/t")
    assert back.count() == 2 * e.count()
    assert {r[0] for r in back.select("fetched_at").distinct().collect()} == {stamp}


def test_describe_and_sql_with_parameters(spark):
    e = hand_entries(spark)
    d = {r["col_name"]: r["data_type"] for r in catalog.describe_table(spark, e).collect()}
    assert d["added_at"] == "timestamp_ntz" and d["duration_ms"] == "int"
    # A search text with a quote and a wildcard, bound as a parameter.
    q = "SELECT count(*) AS n FROM tracks WHERE name = :name OR name LIKE :pattern"
    n = catalog.sql(spark, q, {"tracks": e}, {"name": "it's", "pattern": "Alpha%"}).first()[0]
    assert n == 6


def test_source_text_file(spark, tmp_out):
    with open(f"{tmp_out}/lists.txt", "w") as f:
        f.write("# sources\n\nL1\n  L2\t\nL1\n")
    lines = ingest.read_source_text(spark, f"{tmp_out}/lists.txt")
    got = {r[0]: r[2] for r in ingest.read_source_list(lines).collect()}
    assert got == {"L1": 2, "L2": 1}


def test_snapshot_files_and_feature_snapshot(spark, tmp_out):
    # A made-up saved snapshot of a list, stopped after two of three items.
    snap = {"tracks": [{"added_at": "2020-01-01T00:00:00Z", "track": {"id": "s1", "name": "One"}}, {"track": None}],
            "next_offset": 2, "timestamp": "2020-01-01T00:00:00", "complete": None}
    with open(f"{tmp_out}/playlist_ABC.json", "w") as f:
        json.dump(snap, f)
    rows = ingest.read_snapshots(ingest.read_snapshot_files(spark, f"{tmp_out}/playlist_*.json")).collect()
    assert [(r["playlist_source"], r["position"], r["id"], r["complete"], r["next_offset"]) for r in rows] == [("ABC", 0, "s1", False, 2)]
    feats = spark.createDataFrame(
        [({"a": {"id": "a", "energy": 0.5}, "b": None, "c": {"id": "c"}},)],
        "features map<string, struct<id:string,danceability:double,energy:double,key:int,loudness:double,mode:int,"
        "speechiness:double,acousticness:double,instrumentalness:double,liveness:double,valence:double,tempo:double,"
        "duration_ms:int,time_signature:int>>",
    )
    got = [(r["track_id"], r["energy"]) for r in ingest.features_from_snapshot(feats).collect()]
    assert got == [("a", 0.5)]


def test_lookup_by_list_and_by_frame(spark):
    from tracklab.operators.profile import lookup_tracks

    e = hand_entries(spark)
    assert lookup_tracks(e, ["t1", "t4", "zz"]).count() == 6
    assert lookup_tracks(e, spark.createDataFrame([("t1",), ("t1",), ("t4",)], "id string")).count() == 6
    assert lookup_tracks(e, []).count() == 0


def test_command_line_runs_a_job(spark, sf0001, tmp_out):
    from tracklab.__main__ import job_names, main

    assert "source_summary" in job_names() and "merge_library" in job_names()
    assert main(["source_summary", sf0001, f"{tmp_out}/out"]) == 0
    assert spark.read.parquet(f"{tmp_out}/out").filter("playlist_source = 'TOTAL'").count() == 1
