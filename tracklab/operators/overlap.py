"""Overlap: how the tracks of several lists intersect.

Two-list operators take ``source_a`` and ``source_b``; by default the two
lists with the most entries, the larger first. Every operator first reduces
entries to one row per (id, list) or per id with flags, which Spark combines
map-side before any shuffle, so a track repeated many times costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklab.functions import overlap_label, percent
from tracklab.operators.dedup import DEFAULT_PAIR_SQL, _resolve_pair

#: Groups that lists are dealt into when pairs of them are counted. More groups need less memory each and more copies of the sets.
LIST_GROUPS = 32


def _id_flags(entries: DataFrame, a: str | None, b: str | None) -> DataFrame:
    """Per id of the two lists: whether it occurs in a and in b."""
    wanted = [s for s in (a, b) if s is not None]
    two = entries.filter(F.col("playlist_source").isin(wanted)) if wanted else entries.filter(F.lit(False))
    return two.groupBy("id").agg(
        F.bool_or(F.col("playlist_source") == F.lit(a)).alias("in_a"),
        F.bool_or(F.col("playlist_source") == F.lit(b)).alias("in_b"),
    )


def overlap_pair(entries: DataFrame, source_a: str | None = None, source_b: str | None = None) -> DataFrame:
    """Distinct ids only in a, only in b, in both; absent classes are 0."""
    a, b = _resolve_pair(entries, source_a, source_b)
    f = _id_flags(entries, a, b)
    return f.agg(
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("only_a"),
        F.count_if(~F.col("in_a") & F.col("in_b")).alias("only_b"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("in_both"),
    )


OVERLAP_PAIR_SQL = (
    "WITH "
    + DEFAULT_PAIR_SQL
    + """,
f AS (
  SELECT id, bool_or(playlist_source = (SELECT a FROM pair)) AS in_a, bool_or(playlist_source = (SELECT b FROM pair)) AS in_b
  FROM playlist_entries WHERE playlist_source IN ((SELECT a FROM pair), (SELECT b FROM pair)) GROUP BY id
)
SELECT count(*) FILTER (WHERE in_a AND NOT in_b) AS only_a, count(*) FILTER (WHERE in_b AND NOT in_a) AS only_b,
       count(*) FILTER (WHERE in_a AND in_b) AS in_both
FROM f
"""
)


def cross_source_counts(entries: DataFrame, source_a: str | None = None, source_b: str | None = None) -> DataFrame:
    """Distinct ids of a and of b, their overlap and the two differences, in one row."""
    a, b = _resolve_pair(entries, source_a, source_b)
    f = _id_flags(entries, a, b)
    out = f.agg(
        F.count_if(F.col("in_a")).alias("p1_unique"),
        F.count_if(F.col("in_b")).alias("p2_unique"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("in_both"),
    )
    return out.select(
        "*",
        (F.col("p1_unique") - F.col("in_both")).alias("only_p1"),
        (F.col("p2_unique") - F.col("in_both")).alias("only_p2"),
    )


CROSS_SOURCE_COUNTS_SQL = (
    "WITH "
    + DEFAULT_PAIR_SQL
    + """,
f AS (
  SELECT id, bool_or(playlist_source = (SELECT a FROM pair)) AS in_a, bool_or(playlist_source = (SELECT b FROM pair)) AS in_b
  FROM playlist_entries WHERE playlist_source IN ((SELECT a FROM pair), (SELECT b FROM pair)) GROUP BY id
)
SELECT count(*) FILTER (WHERE in_a) AS p1_unique, count(*) FILTER (WHERE in_b) AS p2_unique,
       count(*) FILTER (WHERE in_a AND in_b) AS in_both,
       count(*) FILTER (WHERE in_a) - count(*) FILTER (WHERE in_a AND in_b) AS only_p1,
       count(*) FILTER (WHERE in_b) - count(*) FILTER (WHERE in_a AND in_b) AS only_p2
FROM f
"""
)


def ids_in_both(entries: DataFrame, source_a: str | None = None, source_b: str | None = None) -> DataFrame:
    """Ids with entries in both lists."""
    a, b = _resolve_pair(entries, source_a, source_b)
    f = _id_flags(entries, a, b)
    return f.filter(F.col("in_a") & F.col("in_b")).select("id")


IDS_IN_BOTH_SQL = (
    "WITH "
    + DEFAULT_PAIR_SQL
    + """
SELECT id FROM playlist_entries WHERE playlist_source = (SELECT a FROM pair)
INTERSECT
SELECT id FROM playlist_entries WHERE playlist_source = (SELECT b FROM pair)
"""
)


def ids_only_in(entries: DataFrame, source_a: str | None = None, source_b: str | None = None) -> DataFrame:
    """Ids in exactly one of the two lists, with the side ('a' or 'b')."""
    a, b = _resolve_pair(entries, source_a, source_b)
    f = _id_flags(entries, a, b)
    return f.filter(F.col("in_a") != F.col("in_b")).select(
        "id", F.when(F.col("in_a"), F.lit("a")).otherwise(F.lit("b")).alias("side")
    )


IDS_ONLY_IN_SQL = (
    "WITH "
    + DEFAULT_PAIR_SQL
    + """,
a AS (SELECT id FROM playlist_entries WHERE playlist_source = (SELECT a FROM pair)),
b AS (SELECT id FROM playlist_entries WHERE playlist_source = (SELECT b FROM pair))
SELECT id, 'a' AS side FROM (SELECT id FROM a EXCEPT SELECT id FROM b)
UNION ALL
SELECT id, 'b' AS side FROM (SELECT id FROM b EXCEPT SELECT id FROM a)
"""
)


def weights_with_membership(entries: DataFrame, source_a: str | None = None, source_b: str | None = None) -> DataFrame:
    """Weights of a's (id, name, artist) groups, flagged 'Yes' when the id is also in b."""
    a, b = _resolve_pair(entries, source_a, source_b)
    wa = entries.filter(F.col("playlist_source") == F.lit(a)).groupBy("id", "name", "artist").agg(F.count(F.lit(1)).alias("weight"))
    ib = entries.filter(F.col("playlist_source") == F.lit(b)).select("id").distinct().withColumn("_hit", F.lit(True))
    return wa.join(ib, "id", "left").select(
        "id", "name", "artist", "weight", F.when(F.col("_hit"), F.lit("Yes")).otherwise(F.lit("No")).alias("in_b")
    )


WEIGHTS_WITH_MEMBERSHIP_SQL = (
    "WITH "
    + DEFAULT_PAIR_SQL
    + """
SELECT id, name, artist, count(*) AS weight,
       CASE WHEN id IN (SELECT id FROM playlist_entries WHERE playlist_source = (SELECT b FROM pair)) THEN 'Yes' ELSE 'No' END AS in_b
FROM playlist_entries WHERE playlist_source = (SELECT a FROM pair)
GROUP BY id, name, artist
"""
)


def exclusive_favorites(entries: DataFrame, source_a: str | None = None, source_b: str | None = None) -> DataFrame:
    """a's repeated (id, name, artist) groups whose id never occurs in b."""
    a, b = _resolve_pair(entries, source_a, source_b)
    wa = (
        entries.filter(F.col("playlist_source") == F.lit(a))
        .groupBy("id", "name", "artist")
        .agg(F.count(F.lit(1)).alias("weight"))
        .filter(F.col("weight") > 1)
    )
    ib = entries.filter(F.col("playlist_source") == F.lit(b)).select("id")
    return wa.join(ib, "id", "left_anti").select("id", "name", "artist", "weight")


EXCLUSIVE_FAVORITES_SQL = (
    "WITH "
    + DEFAULT_PAIR_SQL
    + """
SELECT id, name, artist, count(*) AS weight
FROM playlist_entries WHERE playlist_source = (SELECT a FROM pair)
  AND id NOT IN (SELECT id FROM playlist_entries WHERE playlist_source = (SELECT b FROM pair))
GROUP BY id, name, artist HAVING count(*) > 1
"""
)


def overlap_histogram(entries: DataFrame) -> DataFrame:
    """Number of (id, name, artist) groups found in exactly n lists, with a label.

    The total number of lists is a scalar subquery.
    """
    per_group = entries.groupBy("id", "name", "artist").agg(F.count_distinct("playlist_source").alias("n"))
    hist = per_group.groupBy("n").agg(F.count(F.lit(1)).alias("track_count"))
    total = entries.agg(F.count_distinct("playlist_source").alias("s")).scalar()
    return hist.select(
        F.col("n").cast("long").alias("playlist_count"), "track_count", overlap_label(F.col("n"), total).alias("description")
    )


OVERLAP_HISTOGRAM_SQL = """
WITH g AS (SELECT count(DISTINCT playlist_source) AS n FROM playlist_entries GROUP BY id, name, artist),
s AS (SELECT count(DISTINCT playlist_source) AS s FROM playlist_entries)
SELECT n AS playlist_count, count(*) AS track_count,
       CASE WHEN n = 1 THEN 'Only in one playlist' WHEN n = (SELECT s FROM s) THEN 'In ALL playlists'
            ELSE 'In ' || CAST(n AS VARCHAR) || ' playlists' END AS description
FROM g GROUP BY n
"""


def shared_tracks(entries: DataFrame) -> DataFrame:
    """(id, name, artist) groups whose entries span more than one list."""
    g = entries.groupBy("id", "name", "artist").agg(F.count_distinct("playlist_source").alias("playlists"))
    return g.filter(F.col("playlists") > 1)


SHARED_TRACKS_SQL = """
SELECT id, name, artist, count(DISTINCT playlist_source) AS playlists
FROM playlist_entries GROUP BY id, name, artist HAVING count(DISTINCT playlist_source) > 1
"""


def _group(source: Column) -> Column:
    return F.pmod(F.hash(source), F.lit(LIST_GROUPS))


def _shared_pairs(entries: DataFrame) -> DataFrame:
    """(source_a, source_b, shared) for ordered pairs of different lists sharing ids.

    Ids are first grouped by their exact set of lists, so a set is paid for
    once, not once per id. A set then goes to every group of lists that it
    touches and is expanded there into the pairs that begin in that group.
    All sets that hold a pair thus meet where they are expanded, and what is
    shuffled are sets, never pairs, of which there may be as many as the
    square of the lists.
    """
    per_id = entries.groupBy("id").agg(F.array_sort(F.collect_set("playlist_source")).alias("lists"))
    sets = per_id.filter(F.size("lists") > 1).groupBy("lists").agg(F.count(F.lit(1)).alias("ids"))
    dealt = sets.select("lists", "ids", F.explode(F.array_distinct(F.transform("lists", _group))).alias("_group"))
    return (
        dealt.repartition(2 * LIST_GROUPS, "_group")
        .select("_group", F.explode(F.filter("lists", lambda source: _group(source) == F.col("_group"))).alias("source_a"), "lists", "ids")
        .select("_group", "source_a", F.explode("lists").alias("source_b"), "ids")
        .filter(F.col("source_a") != F.col("source_b"))
        .groupBy("_group", "source_a", "source_b")
        .agg(F.sum("ids").cast("long").alias("shared"))
        .drop("_group")
    )


def _list_sizes(entries: DataFrame) -> DataFrame:
    return entries.groupBy("playlist_source").agg(F.count_distinct("id").alias("ids"))


def overlap_share(entries: DataFrame) -> DataFrame:
    """For each ordered pair of lists sharing ids: shared distinct ids and percent of a's ids."""
    pairs = _shared_pairs(entries)
    sizes = _list_sizes(entries).withColumnRenamed("ids", "a_ids")
    return pairs.join(sizes, pairs["source_a"] == sizes["playlist_source"]).select(
        "source_a", "source_b", "shared", percent("shared", "a_ids", 1).alias("pct_of_a")
    )


def list_similarity(entries: DataFrame) -> DataFrame:
    """Jaccard similarity of the distinct-id sets of every pair of lists that share ids (source_a < source_b)."""
    pairs = _shared_pairs(entries).filter(F.col("source_a") < F.col("source_b"))
    sizes = _list_sizes(entries)
    a = sizes.select(F.col("playlist_source").alias("source_a"), F.col("ids").alias("a_ids"))
    b = sizes.select(F.col("playlist_source").alias("source_b"), F.col("ids").alias("b_ids"))
    j = pairs.join(a, "source_a").join(b, "source_b")
    union = F.col("a_ids") + F.col("b_ids") - F.col("shared")
    return j.select(
        "source_a", "source_b", "shared", union.cast("long").alias("union_ids"), (F.col("shared") / union).cast("double").alias("jaccard")
    )


LIST_SIMILARITY_SQL = """
WITH d AS (SELECT DISTINCT id, playlist_source FROM playlist_entries),
sz AS (SELECT playlist_source, count(*) AS n FROM d GROUP BY playlist_source),
p AS (SELECT x.playlist_source AS source_a, y.playlist_source AS source_b, count(*) AS shared
      FROM d x JOIN d y ON x.id = y.id AND x.playlist_source < y.playlist_source GROUP BY 1, 2)
SELECT p.source_a, p.source_b, p.shared, a.n + b.n - p.shared AS union_ids, p.shared / (a.n + b.n - p.shared) AS jaccard
FROM p JOIN sz a ON a.playlist_source = p.source_a JOIN sz b ON b.playlist_source = p.source_b
"""


OVERLAP_SHARE_SQL = """
WITH d AS (SELECT DISTINCT id, playlist_source FROM playlist_entries),
sz AS (SELECT playlist_source, count(*) AS n FROM d GROUP BY playlist_source)
SELECT x.playlist_source AS source_a, y.playlist_source AS source_b, count(*) AS shared,
       floor(100.0 * count(*) / max(sz.n) * 10 + 0.5) / 10 AS pct_of_a
FROM d x JOIN d y ON x.id = y.id AND x.playlist_source <> y.playlist_source
JOIN sz ON sz.playlist_source = x.playlist_source
GROUP BY 1, 2
"""
