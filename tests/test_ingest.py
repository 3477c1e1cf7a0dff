"""Ingest of landed payloads: validation, flattening, replays, quarantine."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tracklab.schemas import PAGE
from tracklab.sources import export, ingest

# Made-up API items covering the payload cases: null track, missing and empty
# ids, empty and several artists, missing album, null explicit and ISRC.
ITEMS = [
    {"added_at": "2020-01-01T00:00:00Z", "track": None},
    {"added_at": "2020-01-02T00:00:00Z", "track": {"id": None, "name": "local file", "is_local": True}},
    {"added_at": "2020-01-03T00:00:00Z", "track": {"id": "", "name": "empty id", "is_local": True}},
    {"added_at": "2020-01-04T00:00:00Z", "track": {"id": "k1", "name": "No Artists", "artists": [], "explicit": None}},
    {
        "added_at": "2020-01-05T00:00:00Z",
        "track": {
            "id": "k2",
            "name": "Two Artists",
            "artists": [{"id": "x1", "name": "First"}, {"id": None, "name": "Second"}],
            "album": {"id": "al", "name": "Album", "release_date": "1999", "total_tracks": 9},
            "duration_ms": 1000,
            "popularity": 5,
            "explicit": True,
            "external_ids": {"isrc": "IS1"},
        },
    },
    {"added_at": "not a time", "track": {"id": "k3", "name": "No Album", "external_ids": None}},
]


def _pages(spark, copies=1):
    rows = []
    for c in range(copies):
        rows.append(
            {
                "file_name": f"L1/page_000000{'_retry' if c else ''}.json",
                "href": "https://api.example.invalid/v1/playlists/L1/tracks?offset=0&limit=100",
                "items": ITEMS,
                "limit": 100,
                "next": None,
                "offset": 0,
                "previous": None,
                "total": 250,
                "landed_at": dt.datetime(2020, 2, 1, 0, 0, c),
            }
        )
    return spark.createDataFrame(rows, PAGE)


def test_valid_items_flatten(spark):
    got = {r["id"]: r for r in ingest.entries_from_pages(_pages(spark)).collect()}
    assert set(got) == {"k1", "k2", "k3"}
    assert got["k1"]["artist"] is None and got["k1"]["artist_id"] is None and got["k1"]["explicit"] is False
    assert (got["k2"]["artist"], got["k2"]["artist_id"], got["k2"]["album"], got["k2"]["isrc"]) == ("First", "x1", "Album", "IS1")
    assert got["k3"]["album"] is None and got["k3"]["release_date"] is None and got["k3"]["isrc"] is None
    assert got["k3"]["added_at"] is None
    assert got["k2"]["added_at"] == dt.datetime(2020, 1, 5)
    assert [got[k]["position"] for k in ("k1", "k2", "k3")] == [3, 4, 5]


def test_replayed_page_counts_once(spark):
    once = ingest.entries_from_pages(_pages(spark)).count()
    twice = ingest.entries_from_pages(_pages(spark, copies=2)).count()
    assert once == twice == 3


def test_rejected_items(spark):
    got = {r["position"]: (r["reason"], r["is_local"]) for r in ingest.rejected_items(_pages(spark)).collect()}
    assert got == {0: ("no_track", None), 1: ("no_id", True), 2: ("no_id", True)}


def test_pending_pages(spark):
    got = sorted(r["offset"] for r in ingest.pending_pages(_pages(spark)).collect())
    assert got == [100, 200]


def test_explode_artists(spark):
    got = sorted((r["track_id"], r["artist_pos"], r["artist_name"]) for r in ingest.explode_artists(_pages(spark)).collect())
    assert got == [("k2", 0, "First"), ("k2", 1, "Second")]


def _drop_nulls(v):
    if isinstance(v, dict):
        return {k: _drop_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_drop_nulls(x) for x in v]
    return v


def test_land_raw_round_trip(spark):
    raw = ingest.land_raw(_pages(spark)).orderBy("position").collect()
    assert len(raw) == len(ITEMS)
    for r, item in zip(raw, ITEMS):
        assert _drop_nulls(json.loads(r["raw_json"])) == _drop_nulls(item)


def test_source_list(spark):
    # Made-up source file lines: comments, blanks, tabs and a repeated id.
    lines = spark.createDataFrame(
        [(1, "# lists"), (2, ""), (3, "  \t "), (4, "\tA1 "), (5, "B2"), (6, "A1"), (7, "#B3"), (8, "a1")], "line_no long, line string"
    )
    got = {r[0]: (r[1], r[2]) for r in ingest.read_source_list(lines).collect()}
    assert got == {"A1": (4, 2), "B2": (5, 1), "a1": (8, 1)}


def test_extract_raw_quarantine(spark):
    # Made-up raw JSON text: good, padded, escaped, truncated, non-object, no id, numeric id.
    good = json.dumps({"added_at": "2020-01-01T00:00:00Z", "track": {"id": "r1", "name": "Café", "extra": [1, 2]}})
    rows = [
        (1, "L", "  " + good + "\n", dt.datetime(2020, 1, 1)),
        (2, "L", json.dumps({"track": {"id": "r2", "name": "Café"}}, ensure_ascii=True), dt.datetime(2020, 1, 1)),
        (3, "L", good[:25], dt.datetime(2020, 1, 1)),
        (4, "L", "[1, 2]", dt.datetime(2020, 1, 1)),
        (5, "L", json.dumps({"track": None}), dt.datetime(2020, 1, 1)),
        (6, "L", json.dumps({"track": {"id": 7}}), dt.datetime(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id long, playlist_source string, raw_json string, fetched_at timestamp_ntz")
    ok, bad = ingest.extract_raw(df)
    got = {r["raw_id"]: r for r in ok.collect()}
    assert set(got) == {1, 2}
    assert got[1]["name"] == "Café" and got[2]["name"] == "Café" and got[1]["explicit"] is False
    assert {r["raw_id"]: r["reason"] for r in bad.collect()} == {3: "unparseable", 4: "not_an_object", 5: "no_track_id", 6: "no_track_id"}
    assert ok.count() + bad.count() == df.count()


def test_json_key_profile(spark):
    rows = [(1, json.dumps({"track": {"b": 1, "a": 2}})), (2, json.dumps({"track": {"a": 1, "b": None}})), (3, json.dumps({"track": [1]}))]
    df = spark.createDataFrame(rows, "id long, raw_json string")
    got = [(tuple(r[0]), r[1]) for r in ingest.json_key_profile(df).collect()]
    assert got == [(("a", "b"), 2)]


def test_csv_round_trip_keeps_odd_text(spark, tmp_out):
    # Made-up titles with commas, quotes, line breaks, spaces, accents, CJK and emoji.
    rows = [
        ("i1", 'He said "hi", then left', " lead", "a\nb", "2020", 1, 2, True),
        ("i2", "  spaced  ", "Zoë 東京 🎵", None, None, None, None, None),
        ("i3", "100% _wild_", "back\\slash", "tab\there", "0000", 0, 100, False),
    ]
    df = spark.createDataFrame(rows, export.CSV_TRACK)
    export.write_csv(df, f"{tmp_out}/csv")
    back = export.read_csv(spark, f"{tmp_out}/csv")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_ingest_playlists_listed_sources_only(spark, tmp_out):
    lines = spark.createDataFrame([(1, "L1")], "line_no long, line string")
    other = _pages(spark).withColumn("href", F.lit("https://api.example.invalid/v1/playlists/ZZ/tracks?offset=0"))
    res = ingest.ingest_playlists(lines, _pages(spark).unionByName(other), table=f"{tmp_out}/entries")
    assert res["entries"].count() == 3
    assert {r["playlist_source"] for r in res["entries"].collect()} == {"L1"}
    rep = res["report"].first()
    assert (rep["entries"], rep["unique_tracks"], rep["dropped_items"]) == (3, 3, 3)
    stored = spark.read.parquet(f"{tmp_out}/entries")
    assert stored.select("fetched_at").distinct().count() == 1


def test_unparseable_page_file_is_rejected(spark, tmp_out):
    page = {"href": "https://api.example.invalid/v1/playlists/L9/tracks?offset=0", "items": ITEMS, "limit": 100, "offset": 0, "total": 6}
    with open(f"{tmp_out}/good.json", "w") as f:
        json.dump(page, f)
    with open(f"{tmp_out}/bad.json", "w") as f:
        f.write(json.dumps(page)[:40])
    good, bad = ingest.read_page_files(spark, f"{tmp_out}/*.json")
    assert good.count() == 1
    assert [r[0].endswith("bad.json") for r in bad.collect()] == [True]
    assert ingest.entries_from_pages(good).count() == 3


def test_pending_pages_in_chunks(spark):
    # A made-up list of 1,050 items with pages at offsets 0 and 500 landed, generated 3 pages per chunk.
    rows = []
    for off in (0, 500):
        rows.append({"file_name": f"f{off}", "href": f"https://api.example.invalid/v1/playlists/L7/tracks?offset={off}",
                     "items": [], "limit": 100, "offset": off, "total": 1050, "landed_at": dt.datetime(2020, 1, 1)})
    got = sorted(r["offset"] for r in ingest.pending_pages(spark.createDataFrame(rows, PAGE), pages_per_chunk=3).collect())
    assert got == [100, 200, 300, 400, 600, 700, 800, 900, 1000]


def test_landed_files_keep_unknown_fields(spark, tmp_out):
    import json

    # Made-up pages; the second file landed again, the third is cut off.
    item = {"track": {"id": "t1", "available_markets": ["DE"], "disc_number": 2}, "video": None}
    page = json.dumps({"href": "https://api/playlists/L1/tracks?offset=100", "offset": 100, "items": [item, {"track": None}]})
    for name, text in (("a", page), ("b", page), ("c", page[:50])):
        with open(f"{tmp_out}/{name}.json", "w") as f:
            f.write(text)
    landed = ingest.land_raw_files(spark, f"{tmp_out}/*.json").collect()
    assert sorted((r["playlist_source"], r["position"]) for r in landed) == [("L1", 100), ("L1", 101)]
    assert json.loads(min(landed, key=lambda r: r["position"])["raw_json"]) == item
