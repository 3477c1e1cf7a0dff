"""Deduplication: one survivor per track id, and the counts that reconcile it.

A repeated entry is a signal (how often a track was added), so nothing here
drops rows from the stored table; these operators derive deduplicated views.
Identity is the track id alone: remasters and renames with their own ids stay
separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.functions import asc_last, desc_last, percent
from tracklab.operators.joins import materialise, small_side
from tracklab.plans.positions import with_position

# Which entry of an id survives: first by name, artist, newest added_at, then
# every other column ascending; NULLs last throughout.
SURVIVOR_KEYS = [
    ("name", "asc"),
    ("artist", "asc"),
    ("added_at", "desc"),
    ("artist_id", "asc"),
    ("album", "asc"),
    ("album_id", "asc"),
    ("release_date", "asc"),
    ("duration_ms", "asc"),
    ("popularity", "asc"),
    ("explicit", "asc"),
    ("isrc", "asc"),
    ("playlist_source", "asc"),
    ("fetched_at", "asc"),
]


def survivor_order():
    """The survivor sort as Spark sort expressions."""
    return [asc_last(c) if d == "asc" else desc_last(c) for c, d in SURVIVOR_KEYS]

# The total order of the merged library.
MERGE_ORDER = ["name", "artist", "id"]


def merge_order():
    """The merge order as Spark sort expressions: name, artist, id, NULLs last."""
    return [asc_last(c) for c in MERGE_ORDER]

DEDUP_COLUMNS = [
    "position",
    "id",
    "name",
    "artist",
    "artist_id",
    "album",
    "album_id",
    "release_date",
    "duration_ms",
    "popularity",
    "explicit",
    "isrc",
    "added_at",
    "playlist_source",
]


def survivors(entries: DataFrame, key: str = "id") -> DataFrame:
    """One entry per track id, chosen by SURVIVOR_KEYS.

    Planned as a per-key top-1 window; Spark applies the limit on both sides
    of the shuffle, so a heavily repeated id sends at most one row per map
    task across the network.
    """
    w = Window.partitionBy(key).orderBy(*survivor_order())
    return entries.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_tracks(entries: DataFrame) -> DataFrame:
    """Survivors numbered 1.. in merge order (name, artist, id; NULLs last)."""
    return with_position(survivors(entries), MERGE_ORDER).select(*DEDUP_COLUMNS)


DEDUP_TRACKS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS LAST, artist ASC NULLS LAST,
      added_at DESC NULLS LAST, artist_id ASC NULLS LAST, album ASC NULLS LAST, album_id ASC NULLS LAST,
      release_date ASC NULLS LAST, duration_ms ASC NULLS LAST, popularity ASC NULLS LAST,
      explicit ASC NULLS LAST, isrc ASC NULLS LAST, playlist_source ASC NULLS LAST,
      fetched_at ASC NULLS LAST) AS rn
  FROM playlist_entries
)
SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, artist ASC NULLS LAST, id ASC) AS position,
       id, name, artist, artist_id, album, album_id, release_date, duration_ms, popularity, explicit,
       isrc, added_at, playlist_source
FROM ranked WHERE rn = 1
"""


def distinct_ids(entries: DataFrame) -> DataFrame:
    """The distinct track ids."""
    return entries.select("id").distinct()


DISTINCT_TRACK_IDS_SQL = "SELECT DISTINCT id FROM playlist_entries"


def _track_grain(entries: DataFrame, *keys: str) -> DataFrame:
    """Entries reduced to one row per (keys..., id) with its count, map-side combined."""
    return entries.groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("n"))


def source_counts(entries: DataFrame) -> DataFrame:
    """Entries and distinct ids per list."""
    grain = _track_grain(entries, "playlist_source")
    return grain.groupBy("playlist_source").agg(
        F.sum("n").cast("long").alias("entries"), F.count(F.lit(1)).alias("unique_tracks")
    )


SOURCE_COUNTS_SQL = """
SELECT playlist_source, count(*) AS entries, count(DISTINCT id) AS unique_tracks
FROM playlist_entries GROUP BY playlist_source
"""


def source_summary(entries: DataFrame, total_label: str = "TOTAL") -> DataFrame:
    """Per list: entries, unique tracks, duplicates and their percent; plus a total row.

    The total's unique count is over the whole library (a track in two lists
    counts once). The total row is a global aggregate, so it exists even for
    an empty table.
    """
    grain = _track_grain(entries, "playlist_source")
    per_source = grain.groupBy("playlist_source").agg(
        F.sum("n").cast("long").alias("entries"), F.count(F.lit(1)).alias("unique_tracks")
    )
    total = grain.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("entries"),
        F.count_distinct("id").alias("unique_tracks"),
    ).select(F.lit(total_label).alias("playlist_source"), "entries", "unique_tracks")
    both = per_source.unionByName(total)
    return both.select(
        "playlist_source",
        "entries",
        "unique_tracks",
        (F.col("entries") - F.col("unique_tracks")).alias("duplicates"),
        percent(F.col("entries") - F.col("unique_tracks"), "entries", 1).alias("dup_pct"),
    )


SOURCE_SUMMARY_SQL = """
WITH s AS (
  SELECT playlist_source, count(*) AS entries, count(DISTINCT id) AS unique_tracks
  FROM playlist_entries GROUP BY playlist_source
  UNION ALL
  SELECT 'TOTAL', count(*), count(DISTINCT id) FROM playlist_entries
)
SELECT playlist_source, entries, unique_tracks, entries - unique_tracks AS duplicates,
       CASE WHEN entries = 0 THEN 0.0
            ELSE floor(100.0 * (entries - unique_tracks) / entries * 10 + 0.5) / 10 END AS dup_pct
FROM s
"""


def ingest_totals(entries: DataFrame) -> DataFrame:
    """Lists, entries, and the sum of per-list distinct ids (a shared track counts per list)."""
    grain = _track_grain(entries, "playlist_source")
    return grain.agg(
        F.count_distinct("playlist_source").alias("playlists"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_entries"),
        F.count(F.lit(1)).alias("total_unique"),
    )


INGEST_TOTALS_SQL = """
SELECT count(*) AS playlists, coalesce(sum(entries), 0) AS total_entries, coalesce(sum(u), 0) AS total_unique
FROM (SELECT playlist_source, count(*) AS entries, count(DISTINCT id) AS u
      FROM playlist_entries GROUP BY playlist_source)
"""


def default_pair(entries: DataFrame) -> tuple[str | None, str | None]:
    """The two lists with the most entries (ties by smaller id), the larger first."""
    top = (
        entries.groupBy("playlist_source")
        .count()
        .orderBy(F.col("count").desc(), F.col("playlist_source").asc())
        .limit(2)
        .collect()
    )
    ids = [r["playlist_source"] for r in top] + [None, None]
    return ids[0], ids[1]


# The same default, as a SQL fragment for the oracles: a one-row table (a, b).
DEFAULT_PAIR_SQL = """
pair AS (
  SELECT max(CASE WHEN r = 1 THEN playlist_source END) AS a, max(CASE WHEN r = 2 THEN playlist_source END) AS b
  FROM (SELECT playlist_source, row_number() OVER (ORDER BY count(*) DESC, playlist_source ASC) AS r
        FROM playlist_entries GROUP BY playlist_source)
)
"""


def _resolve_pair(entries: DataFrame, source_a: str | None, source_b: str | None) -> tuple[str | None, str | None]:
    if source_a is None or source_b is None:
        da, db = default_pair(entries)
        source_a = source_a if source_a is not None else da
        source_b = source_b if source_b is not None else db
    return source_a, source_b


def _first_nonnull(col: str):
    """Value of the earliest entry (by added_at) holding a non-NULL value; ties by value."""
    c = F.col(col)
    return F.min(F.when(c.isNotNull(), F.struct(F.col("added_at").isNull().alias("z"), F.col("added_at").alias("t"), c.alias("v"))))


PROVENANCE_ATTRS = ["artist", "album", "release_date", "duration_ms", "popularity", "isrc"]


def dedup_with_provenance(entries: DataFrame) -> DataFrame:
    """One row per (id, name) with representative attributes and per-list counts.

    Two levels: first per (id, name, list), which also gives the per-list
    counts, then per (id, name); the map of counts is bounded by the number
    of lists.
    """
    level1 = entries.groupBy("id", "name", "playlist_source").agg(
        *[_first_nonnull(c).alias(c) for c in PROVENANCE_ATTRS],
        F.min("added_at").alias("first_added"),
        F.max("added_at").alias("last_added"),
        F.count(F.lit(1)).alias("n"),
    )
    level2 = level1.groupBy("id", "name").agg(
        *[F.min(c).alias(c) for c in PROVENANCE_ATTRS],
        F.min("first_added").alias("first_added"),
        F.max("last_added").alias("last_added"),
        F.map_from_entries(F.collect_list(F.struct("playlist_source", "n"))).alias("source_counts"),
        F.sum("n").cast("long").alias("total_weight"),
    )
    return level2.select(
        "id",
        "name",
        *[F.col(c)["v"].alias(c) for c in PROVENANCE_ATTRS],
        "first_added",
        "last_added",
        "source_counts",
        "total_weight",
    )


def dedup_audit(entries: DataFrame, source_a: str | None = None, source_b: str | None = None) -> DataFrame:
    """Counts before and after deduplication by (id, name), for two lists."""
    a, b = _resolve_pair(entries, source_a, source_b)
    groups = entries.groupBy("id", "name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("playlist_source") == F.lit(a)).alias("a_n"),
        F.count_if(F.col("playlist_source") == F.lit(b)).alias("b_n"),
    )
    out = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("original_entries"),
        F.count(F.lit(1)).alias("unique_tracks"),
        F.coalesce(F.sum("a_n"), F.lit(0)).cast("long").alias("p1_entries"),
        F.coalesce(F.sum("b_n"), F.lit(0)).cast("long").alias("p2_entries"),
        F.coalesce(F.sum(F.when(F.col("b_n") > 0, F.col("a_n")).otherwise(0)), F.lit(0)).cast("long").alias("cross_playlist_overlap"),
    )
    return out.withColumn("duplicates_removed", F.col("original_entries") - F.col("unique_tracks"))


DEDUP_AUDIT_SQL = (
    "WITH "
    + DEFAULT_PAIR_SQL
    + """,
g AS (
  SELECT id, name, count(*) AS n,
         count(*) FILTER (WHERE playlist_source = (SELECT a FROM pair)) AS a_n,
         count(*) FILTER (WHERE playlist_source = (SELECT b FROM pair)) AS b_n
  FROM playlist_entries GROUP BY id, name
)
SELECT coalesce(sum(n), 0) AS original_entries, count(*) AS unique_tracks,
       coalesce(sum(a_n), 0) AS p1_entries, coalesce(sum(b_n), 0) AS p2_entries,
       coalesce(sum(CASE WHEN b_n > 0 THEN a_n ELSE 0 END), 0) AS cross_playlist_overlap,
       coalesce(sum(n), 0) - count(*) AS duplicates_removed
FROM g
"""
)


def dedup_preview(entries: DataFrame, source_a: str | None = None, source_b: str | None = None) -> DataFrame:
    """Each (id, name, artist) with several entries: counts, sorted add times, lists.

    Entries are first counted per (group, add time, list), so repeats at the
    same time travel as one row with a count; the sorted times are expanded
    again only in the final row.
    """
    a, b = _resolve_pair(entries, source_a, source_b)
    keys = ["id", "name", "artist"]
    fine = entries.groupBy(*keys, "added_at", "playlist_source").agg(F.count(F.lit(1)).alias("c"))
    g = fine.groupBy(*keys).agg(
        F.sum("c").cast("long").alias("duplicate_count"),
        F.sum(F.when(F.col("playlist_source") == F.lit(a), F.col("c")).otherwise(0)).cast("long").alias("in_p1"),
        F.sum(F.when(F.col("playlist_source") == F.lit(b), F.col("c")).otherwise(0)).cast("long").alias("in_p2"),
        F.collect_list(F.struct(F.col("added_at").isNull().alias("z"), F.col("added_at").alias("t"), F.col("c").alias("c"))).alias("_times"),
        F.collect_set("playlist_source").alias("_sources"),
    )
    times = F.flatten(F.transform(F.array_sort("_times"), lambda x: F.array_repeat(x["t"], x["c"].cast("int"))))
    return g.filter(F.col("duplicate_count") > 1).select(
        *keys,
        "duplicate_count",
        "in_p1",
        "in_p2",
        times.alias("addition_dates"),
        F.array_sort("_sources").alias("source_playlists"),
    )


def isrc_variants(entries: DataFrame, k: int = 20) -> DataFrame:
    """ISRCs shared by several track ids, with their names and albums; top k by ids."""
    with_isrc = entries.filter(F.col("isrc").isNotNull()).select("isrc", "id", "name", "album").distinct()
    g = with_isrc.groupBy("isrc").agg(
        F.count_distinct("id").alias("id_count"),
        F.array_sort(F.collect_set("name")).alias("track_names"),
        F.array_sort(F.collect_set("album")).alias("albums"),
    )
    return g.filter(F.col("id_count") >= 2).orderBy(F.col("id_count").desc(), F.col("isrc").asc()).limit(k)


def duplicate_rows(entries: DataFrame) -> DataFrame:
    """Every entry of an id that occurs at least twice, with the id's count.

    Counted by an aggregate, written and joined back: not a window over the id.
    A small table of counts is broadcast; else the join splits a heavily
    repeated id.
    """
    counts = entries.groupBy("id").agg(F.count(F.lit(1)).alias("duplicate_count")).filter(F.col("duplicate_count") >= 2)
    return entries.join(small_side(materialise(counts)), "id").select(
        "id", "name", F.col("artist").alias("primary_artist"), "playlist_source", "added_at", "duplicate_count"
    )


DUPLICATE_ROWS_SQL = """
SELECT e.id, e.name, e.artist AS primary_artist, e.playlist_source, e.added_at, c.duplicate_count
FROM playlist_entries e
JOIN (SELECT id, count(*) AS duplicate_count FROM playlist_entries GROUP BY id HAVING count(*) >= 2) c
  ON e.id = c.id
"""


def artist_table(entries: DataFrame) -> DataFrame:
    """One row per artist id, with the name that its surviving entry gives."""
    return survivors(entries.filter(F.col("artist_id").isNotNull()), "artist_id").select("artist_id", F.col("artist").alias("name"))


def album_table(entries: DataFrame) -> DataFrame:
    """One row per album id, all its values from one entry, the survivor among the album's."""
    chosen = survivors(entries.filter(F.col("album_id").isNotNull()), "album_id")
    return chosen.select("album_id", F.col("album").alias("name"), "release_date", "artist_id")


def membership_table(entries: DataFrame) -> DataFrame:
    """Which track was added to which list and when: one row per entry, so weights stay derivable."""
    return entries.select(F.col("playlist_source").alias("playlist_id"), F.col("id").alias("track_id"), "added_at")


def normalize_entities(entries: DataFrame) -> dict[str, DataFrame]:
    """Split flat entries into keyed artists, albums, tracks and memberships.

    Tracks are the survivors (one per id) and carry their artist's id and name.
    """
    tracks = survivors(entries).select(
        "id", "name", "artist_id", "artist", "album_id", "release_date", "duration_ms", "popularity", "explicit", "isrc"
    )
    return {"artists": artist_table(entries), "albums": album_table(entries), "tracks": tracks, "memberships": membership_table(entries)}


def duplicates_from_entities(entities: dict[str, DataFrame]) -> DataFrame:
    """Duplicate counts per id from the normalised tables.

    Memberships are aggregated before the join, so the join sees one row per
    duplicated track; the artist name is the one carried on the track.
    """
    dup = (
        entities["memberships"]
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )
    t = entities["tracks"].select("id", "name", "artist")
    return dup.join(t, dup["track_id"] == t["id"]).select("id", "name", "artist", "duplicate_count")


DUPLICATES_FROM_ENTITIES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS LAST, artist ASC NULLS LAST,
      added_at DESC NULLS LAST, artist_id ASC NULLS LAST, album ASC NULLS LAST, album_id ASC NULLS LAST,
      release_date ASC NULLS LAST, duration_ms ASC NULLS LAST, popularity ASC NULLS LAST,
      explicit ASC NULLS LAST, isrc ASC NULLS LAST, playlist_source ASC NULLS LAST,
      fetched_at ASC NULLS LAST) AS rn
  FROM playlist_entries
)
SELECT r.id, r.name, r.artist, c.n AS duplicate_count
FROM ranked r JOIN (SELECT id, count(*) AS n FROM playlist_entries GROUP BY id HAVING count(*) > 1) c ON r.id = c.id
WHERE r.rn = 1
"""


def _provenance_sql() -> str:
    picks = ",\n       ".join(
        f"first({c} ORDER BY added_at ASC NULLS LAST, {c} ASC) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in PROVENANCE_ATTRS
    )
    return f"""
WITH c AS (SELECT id, name, playlist_source, count(*) AS n FROM playlist_entries GROUP BY id, name, playlist_source),
m AS (SELECT id, name, map_from_entries(list(struct_pack(k := playlist_source, v := n))) AS source_counts, sum(n) AS total_weight
      FROM c GROUP BY id, name)
SELECT e.id, e.name,
       {picks},
       min(added_at) AS first_added, max(added_at) AS last_added, any_value(m.source_counts) AS source_counts,
       any_value(m.total_weight) AS total_weight
FROM playlist_entries e JOIN m ON e.id = m.id AND e.name IS NOT DISTINCT FROM m.name
GROUP BY e.id, e.name
"""


DEDUP_WITH_PROVENANCE_SQL = _provenance_sql()

DEDUP_PREVIEW_SQL = (
    "WITH "
    + DEFAULT_PAIR_SQL
    + """
SELECT id, name, artist, count(*) AS duplicate_count,
       count(*) FILTER (WHERE playlist_source = (SELECT a FROM pair)) AS in_p1,
       count(*) FILTER (WHERE playlist_source = (SELECT b FROM pair)) AS in_p2,
       list(added_at ORDER BY added_at ASC NULLS LAST) AS addition_dates,
       list_sort(list(DISTINCT playlist_source)) AS source_playlists
FROM playlist_entries GROUP BY id, name, artist HAVING count(*) > 1
"""
)

ISRC_VARIANTS_SQL = """
SELECT isrc, count(DISTINCT id) AS id_count,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS track_names,
       coalesce(list_sort(list(DISTINCT album) FILTER (WHERE album IS NOT NULL)), []) AS albums
FROM playlist_entries WHERE isrc IS NOT NULL GROUP BY isrc HAVING count(DISTINCT id) >= 2
ORDER BY id_count DESC, isrc ASC LIMIT 20
"""

NORMALIZE_ENTITIES_SQL = (
    DEDUP_TRACKS_SQL.split("SELECT row_number()")[0]
    + """SELECT id, name, artist_id, artist, album_id, release_date, duration_ms, popularity, explicit, isrc
FROM ranked WHERE rn = 1
"""
)

CSV_EXPORT_SQL = (
    DEDUP_TRACKS_SQL.split("SELECT row_number()")[0]
    + """SELECT id, name, artist, album, release_date, duration_ms, popularity, explicit FROM ranked WHERE rn = 1
"""
)

_ENTITY_ORDER_SQL = "ORDER BY " + ", ".join(f"{c} {'DESC' if d == 'desc' else 'ASC'} NULLS LAST" for c, d in SURVIVOR_KEYS)

ARTIST_TABLE_SQL = f"""
SELECT artist_id, artist AS name
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id {_ENTITY_ORDER_SQL}) AS rn FROM playlist_entries WHERE artist_id IS NOT NULL)
WHERE rn = 1
"""

ALBUM_TABLE_SQL = f"""
SELECT album_id, album AS name, release_date, artist_id
FROM (SELECT *, row_number() OVER (PARTITION BY album_id {_ENTITY_ORDER_SQL}) AS rn FROM playlist_entries WHERE album_id IS NOT NULL)
WHERE rn = 1
"""

MEMBERSHIP_TABLE_SQL = "SELECT playlist_source AS playlist_id, id AS track_id, added_at FROM playlist_entries"
