"""Properties checked against brute-force versions on small generated rows."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracklab.operators import clusters, dedup, overlap, weights
from tracklab.operators.components import connected_components
from tracklab.plans import positions
from tracklab.schemas import FEATURE_BATCH, TRACKS
from tracklab.sources import store

NAMES = ["a", "A", "b", " b", "é", "東", None]


def random_entries(spark, seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        tid = f"t{rnd.randint(0, 60):03d}"
        rows.append(
            (
                tid,
                rnd.choice(NAMES),
                rnd.choice(NAMES),
                None,
                None,
                None,
                rnd.choice(["1999", "2001-02", None]),
                rnd.randint(0, 5),
                rnd.choice([None, 1, 2]),
                rnd.choice([True, False, None]),
                rnd.choice([f"I{rnd.randint(0, 40)}", None]),
                rnd.choice([dt.datetime(2020, rnd.randint(1, 12), 1), None]),
                rnd.choice(["L1", "L2", "L3"]),
                dt.datetime(2021, 1, 1),
            )
        )
    return spark.createDataFrame(rows, TRACKS), rows


def _key(v):
    return (v is None, v if v is not None else "")


def test_positions_match_a_sort(spark):
    df, rows = random_entries(spark, 1, 500)
    surv = dedup.survivors(df)
    ranged = positions.with_position(surv, ["name", "artist", "id"], total="n").collect()
    got = sorted(ranged, key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, len(got) + 1)) and {r["n"] for r in got} == {len(got)}
    expect = sorted(((r["name"], r["artist"], r["id"]) for r in surv.collect()), key=lambda t: (_key(t[0]), _key(t[1]), t[2]))
    assert [r["id"] for r in got] == [t[2] for t in expect]
    assert positions.with_position(surv.limit(0), ["id"], total="n").count() == 0


def test_positions_within_groups_when_one_holds_most_rows(spark):
    rows = [("hot" if i % 5 else None if i % 10 else "small", (i * 7919) % 3000) for i in range(3000)]
    numbered = positions.with_position(spark.createDataFrame(rows, "g string, v int"), ["v"], within=["g"]).collect()
    for group in ("hot", "small", None):
        own = sorted(v for g, v in rows if g == group)
        assert sorted((r["position"], r["v"]) for r in numbered if r["g"] == group) == list(enumerate(own, 1))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000))
def test_weights_sum_to_entries_and_dedup_is_partition_independent(spark, seed):
    df, rows = random_entries(spark, seed, 200)
    assert weights.track_weights(df).agg(F.sum("weight")).first()[0] == len(rows)
    a = sorted(map(tuple, dedup.survivors(df).collect()))
    b = sorted(map(tuple, dedup.survivors(df.repartition(7)).collect()))
    assert a == b
    classes = overlap.overlap_pair(df, "L1", "L2").first()
    distinct = df.filter(F.col("playlist_source").isin("L1", "L2")).select("id").distinct().count()
    assert classes["only_a"] + classes["only_b"] + classes["in_both"] == distinct


# Add times around daylight-saving changes in America/New_York, one with microseconds.
CLOCK_CHANGE_TIMES = [
    dt.datetime(2020, 3, 8, 2, 30),
    dt.datetime(2020, 3, 8, 3, 10),
    dt.datetime(2020, 11, 1, 1, 30, 0, 5),
    dt.datetime(2020, 11, 1, 1, 30),
    dt.datetime(1960, 1, 1),
    None,
]


def _brute_survivors(rows):
    """The first row of each id under SURVIVOR_KEYS, by sorting in Python."""
    idx = {f.name: i for i, f in enumerate(TRACKS.fields)}
    epoch = dt.datetime(1970, 1, 1)

    def key(r):
        out = []
        for c, d in dedup.SURVIVOR_KEYS:
            v = r[idx[c]]
            if d == "desc":
                out.append((v is None, -(v - epoch) if v is not None else dt.timedelta(0)))
            else:
                out.append(_key(v))
        return out

    best = {}
    for r in rows:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return best


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000))
def test_survivors_match_brute_force_in_any_session_time_zone(spark, seed):
    rnd = random.Random(seed)
    _, base = random_entries(spark, seed, 200)
    # One name and artist, so the add time decides between the entries of an id.
    rows = [r[:1] + ("a", "a") + r[3:11] + (rnd.choice(CLOCK_CHANGE_TIMES),) + r[12:] for r in base]
    df = spark.createDataFrame(rows, TRACKS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r["id"]: tuple(r) for r in dedup.survivors(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == _brute_survivors(rows)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("i", a)), find(("s", b))
        if ra != rb:
            parent[ra] = rb
    comp = {}
    for a, b in edges:
        comp.setdefault(find(("i", a)), set()).update({("i", a), ("s", b)})
    out = {}
    for members in comp.values():
        ids = sorted(m[1] for m in members if m[0] == "i")
        isrcs = {m[1] for m in members if m[0] == "s"}
        for i in ids:
            out[i] = (ids[0], len(ids), len(isrcs))
    return out


def test_recording_clusters_match_union_find(spark):
    df, rows = random_entries(spark, 3, 400)
    edges = {(r[0], r[10]) for r in rows if r[10] is not None}
    got = {r["id"]: (r["cluster_id"], r["cluster_size"], r["isrcs"]) for r in clusters.recording_clusters(df).collect()}
    assert got == _union_find(edges)


def test_recording_clusters_follow_long_chains(spark):
    # Made-up chain t0 - I0 - t1 - I1 - ... linking twelve ids transitively.
    rows = []
    for i in range(12):
        for isrc in (f"I{i}", f"I{i + 1}"):
            rows.append((f"t{i:02d}", isrc))
    df = spark.createDataFrame(rows, "id string, isrc string")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"], r["isrcs"]) for r in clusters.recording_clusters(df).collect()}
    assert set(got.values()) == {("t00", 12, 13)}


def _batches(spark):
    m = dict(danceability=0.5, energy=0.5, key=1, loudness=-5.0, mode=1, speechiness=0.1, acousticness=0.1,
             instrumentalness=0.0, liveness=0.1, valence=0.5, tempo=120.0, duration_ms=1000, time_signature=4)
    def rec(i, **kw):
        d = dict(m, id=i)
        d.update(kw)
        return d
    rows = [
        (1, ["a", "b", "c"], [rec("a", energy=0.1), None, rec("c", tempo=None)], dt.datetime(2021, 1, 2)),
        (2, ["a", "d"], [rec("a", energy=0.9), {"id": "d"}], dt.datetime(2021, 1, 1)),
        (3, ["a"], [rec("a", energy=0.3)], dt.datetime(2021, 1, 2)),
    ]
    return spark.createDataFrame(rows, FEATURE_BATCH)


def test_upsert_newest_wins_and_is_idempotent(spark):
    stored = spark.createDataFrame(
        [("a", *([None] * 13), dt.datetime(2022, 1, 1)), ("z", *([0.0, 0.0, 0, 0.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0]), dt.datetime(2020, 1, 1))],
        "track_id string, danceability double, energy double, key int, loudness double, mode int, speechiness double, "
        "acousticness double, instrumentalness double, liveness double, valence double, tempo double, duration_ms int, "
        "time_signature int, fetched_at timestamp_ntz",
    )
    b = _batches(spark)
    once = store.upsert_features(stored, b)
    twice = store.upsert_features(once, b)
    got = {r["track_id"]: r for r in store.public_columns(once).collect()}
    assert set(got) == {"a", "c", "z"}
    assert got["a"]["energy"] == 0.3
    assert got["a"]["fetched_at"] == dt.datetime(2021, 1, 2)
    assert got["c"]["tempo"] is None
    assert sorted(map(tuple, store.public_columns(once).collect())) == sorted(map(tuple, store.public_columns(twice).collect()))
    by_order = store.upsert_features(store.upsert_features(stored, b.filter("batch_id = 3")), b.filter("batch_id < 3"))
    assert sorted(map(tuple, store.public_columns(by_order).collect())) == sorted(map(tuple, store.public_columns(once).collect()))


def test_long_chain_converges_in_few_rounds(spark):
    from tracklab.operators import clusters as c

    # Made-up chain of 64 ids linked one after another by shared ISRCs, listed in reverse.
    rows = [(f"t{i:03d}", f"I{i}") for i in range(64)] + [(f"t{i:03d}", f"I{i + 1}") for i in range(63)]
    edges = spark.createDataFrame(rows, "id string, isrc string")
    labels = {r["id"]: r["label"] for r in c.connected_labels(edges).collect()}
    links = spark.createDataFrame([(f"t{i:03d}", f"t{i + 1:03d}") for i in reversed(range(63))], "a string, b string")
    assert connected_components(links, "a", "b")[1] <= 12
    assert set(labels.values()) == {"t000"} and len(labels) == 64
