"""Where tracks can be played, from market codes that only the raw item JSON keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.functions import percent
from tracklab.operators.joins import materialise
from tracklab.sources.ingest import RAW_SQL, json_value


def market_items(raw_items: DataFrame) -> DataFrame:
    """(playlist_source, track_id, markets, isrc) of the raw items that name a track and its markets, if only an empty list of them."""
    parsed = raw_items.select("playlist_source", json_value(F.col("raw_json")).alias("v"))
    markets = F.try_variant_get("v", "$.track.available_markets", "array<variant>")
    found = parsed.filter(F.schema_of_variant(F.try_variant_get("v", "$.track.id", "variant")) == "STRING").select(
        "playlist_source",
        F.try_variant_get("v", "$.track.id", "string").alias("track_id"),
        F.filter(F.transform(markets, lambda m: F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))), lambda m: m.isNotNull()).alias("markets"),
        F.when(F.schema_of_variant(F.try_variant_get("v", "$.track.external_ids.isrc", "variant")) == "STRING", F.try_variant_get("v", "$.track.external_ids.isrc", "string")).alias("isrc"),
    )
    return found.filter((F.col("track_id") != "") & F.col("markets").isNotNull())


def market_playability(raw_items: DataFrame) -> DataFrame:
    """For every list and market: the list's tracks whose markets are known, how many can be played there, and their percent.

    A track is playable where any of its items in the list says so. The
    markets of a track are merged before they are counted, and every list
    counts all markets that any item names, also those where it has nothing.
    """
    per_track = materialise(
        market_items(raw_items).groupBy("playlist_source", "track_id", "markets").count()
        .groupBy("playlist_source", "track_id").agg(F.array_distinct(F.flatten(F.collect_list("markets"))).alias("markets"))
    )
    named = per_track.select(F.explode("markets").alias("market")).distinct().agg(F.collect_list("market").alias("markets"))
    known = per_track.groupBy("playlist_source").agg(F.count(F.lit(1)).alias("known_tracks"))
    grid = known.select("playlist_source", "known_tracks", F.explode(named.scalar()).alias("market"))
    playable = per_track.select("playlist_source", F.explode("markets").alias("market")).groupBy("playlist_source", "market").agg(F.count(F.lit(1)).alias("playable"))
    both = grid.join(playable, ["playlist_source", "market"], "left").withColumn("playable", F.coalesce("playable", F.lit(0)))
    return both.select("playlist_source", "market", "known_tracks", F.col("playable").cast("long").alias("playable"), percent("playable", "known_tracks", 1).alias("playable_pct"))


def replace_unplayable(raw_items: DataFrame) -> DataFrame:
    """For each track and market where it cannot be played, another id of the same recording that can (the smallest).

    Tracks are the same recording if their items share a recording code. Of
    each code only one playable id per market is kept before tracks meet it,
    so a code with very many tracks costs each of them one row.
    """
    tracks = materialise(
        market_items(raw_items).groupBy("track_id", "markets", "isrc").count().groupBy("track_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("markets"))).alias("markets"), F.collect_set(F.when(F.col("isrc") != "", F.col("isrc"))).alias("codes"))
        .select("track_id", "markets", F.explode("codes").alias("isrc"))
    )
    playable = (
        tracks.select("isrc", F.explode("markets").alias("market"), "track_id").groupBy("isrc", "market").agg(F.min("track_id").alias("replacement_id"))
        .groupBy("isrc").agg(F.collect_list(F.struct("market", "replacement_id")).alias("playable"))
    )
    offers = tracks.join(materialise(playable), "isrc").select("track_id", "markets", F.explode("playable").alias("offer"))
    open_ = offers.filter(~F.array_contains("markets", F.col("offer.market")))
    return open_.groupBy("track_id", F.col("offer.market").alias("market")).agg(F.min("offer.replacement_id").alias("replacement_id"))


# Oracle SQL (DuckDB). Raw items with a track id and an array of markets.
_MARKET_ITEMS_SQL = (
    RAW_SQL
    + """, m AS (
  SELECT playlist_source, v->>'$.track.id' AS track_id, CAST(v->'$.track.available_markets' AS VARCHAR[]) AS markets,
         v->>'$.track.external_ids.isrc' AS isrc
  FROM j
  WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.track.id') = 'VARCHAR' AND v->>'$.track.id' <> ''
    AND json_type(v, '$.track.available_markets') = 'ARRAY'
), x AS (SELECT playlist_source, track_id, isrc, unnest(markets) AS market FROM m)
"""
)

MARKET_PLAYABILITY_SQL = (
    "WITH "
    + _MARKET_ITEMS_SQL
    + """, k AS (SELECT playlist_source, count(DISTINCT track_id) AS known_tracks FROM m GROUP BY 1),
p AS (SELECT playlist_source, market, count(DISTINCT track_id) AS playable FROM x GROUP BY 1, 2)
SELECT k.playlist_source, a.market, known_tracks, coalesce(playable, 0) AS playable,
       floor(100.0 * coalesce(playable, 0) / known_tracks * 10 + 0.5) / 10 AS playable_pct
FROM k CROSS JOIN (SELECT DISTINCT market FROM x) a
LEFT JOIN p ON p.playlist_source = k.playlist_source AND p.market = a.market
"""
)

REPLACE_UNPLAYABLE_SQL = (
    "WITH "
    + _MARKET_ITEMS_SQL
    + """, c AS (SELECT DISTINCT track_id, isrc FROM m WHERE isrc <> ''),
pm AS (SELECT DISTINCT track_id, market FROM x),
o AS (SELECT isrc, market, min(track_id) AS replacement_id FROM c JOIN pm USING (track_id) GROUP BY ALL)
SELECT c.track_id, o.market, min(replacement_id) AS replacement_id
FROM c JOIN o USING (isrc) LEFT JOIN pm ON pm.track_id = c.track_id AND pm.market = o.market
WHERE pm.track_id IS NULL GROUP BY ALL
"""
)
