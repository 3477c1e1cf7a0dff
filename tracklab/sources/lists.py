"""Upkeep of the source lists: completing fetches, load reports, contributors and clean-up.

A page of a list may land again. What these jobs say of a list follows the
copy that landed last, and an item's position is the page's offset plus its
place in the page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.operators.joins import materialise, small_side
from tracklab.plans.positions import with_position
from tracklab.sources.ingest import (
    ENTRY_FIELDS_SQL,
    LATEST_PAGE_ITEMS_SQL,
    READ_SOURCE_LIST_SQL,
    VALID_ITEM_SQL,
    distinct_pages,
    flatten_item,
    is_valid_item,
    list_id_from_href,
    page_items,
    parse_added_at,
    read_source_list,
)

PAGE_SIZE = 100


def resumed_items(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """All items of each list as (playlist_source, position, origin, item): its saved snapshot, then the pages that follow.

    A complete snapshot stands alone; of any other the pages from its
    ``next_offset`` on are read. Lists without a snapshot come from pages.
    """
    list_id = F.regexp_extract("file_name", r"^playlist_(.*)\.json$", 1).alias("playlist_source")
    saved = snapshots.select(list_id, F.posexplode("tracks").alias("position", "item"))
    state = snapshots.select(list_id, F.when(F.col("complete"), F.lit(1 << 31)).otherwise(F.col("next_offset").cast("long")).alias("from_page"))
    landed = page_items(pages, latest=True).join(small_side(materialise(state)), "playlist_source", "left")
    following = landed.filter(F.col("position") >= F.coalesce("from_page", F.lit(0)))
    columns = ["playlist_source", "position"]
    return saved.select(*columns, F.lit("snapshot").alias("origin"), "item").unionByName(
        following.select(*columns, F.lit("page").alias("origin"), "item")
    )


def assemble_lists(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """The resumed lists as entries ready to load: items without a track id are dropped, repeats kept."""
    items = resumed_items(snapshots, pages).filter(is_valid_item(F.col("item")))
    return items.select("playlist_source", "position", "origin", *flatten_item(F.col("item")))


def whole_snapshots(snapshots: DataFrame, pages: DataFrame, saved_at: dt.datetime | None = None) -> DataFrame:
    """Lists that the landed pages complete, as complete snapshots in the stored form; ``read_snapshots`` reads them.

    A list is whole if it has an item at each position below its total. Lists
    already saved as complete are left out. A snapshot is one row with all
    items of a list, of which the service allows 10,000.
    """
    items = resumed_items(snapshots, pages)
    totals = pages.groupBy(list_id_from_href(F.col("href")).alias("playlist_source")).agg(F.max("total").alias("total"))
    places = items.groupBy("playlist_source").agg(F.count_distinct("position").alias("places"), F.bool_or(F.col("origin") == "page").alias("resumed"))
    whole = places.join(totals, "playlist_source").filter("resumed and places >= total").select("playlist_source")
    stamp = (saved_at or dt.datetime.now()).replace(microsecond=0).isoformat()
    rows = items.join(small_side(materialise(whole)), "playlist_source").groupBy("playlist_source").agg(
        F.sort_array(F.collect_list(F.struct("position", "item"))).alias("items")
    )
    return rows.select(
        F.concat(F.lit("playlist_"), "playlist_source", F.lit(".json")).alias("file_name"),
        F.col("items.item").alias("tracks"), F.size("items").alias("next_offset"), F.lit(stamp).alias("timestamp"),
        F.lit(True).alias("complete"), F.lit(None).cast("string").alias("error"),
    )


def ingest_report(source_lines: DataFrame, pages: DataFrame, playlists: DataFrame) -> DataFrame:
    """Per wanted list: its name, entries, distinct tracks, dropped items and missing pages; failed if no page landed."""
    wanted = small_side(materialise(read_source_list(source_lines).select("playlist_source")))
    listed = pages.withColumn("playlist_source", list_id_from_href(F.col("href"))).join(wanted, "playlist_source", "left_semi")
    total = listed.groupBy("playlist_source").agg(F.max("total").alias("total"))
    offsets = listed.select("playlist_source", "offset").distinct().join(small_side(materialise(total)), "playlist_source")
    expected = (F.col("offset") % PAGE_SIZE == 0) & (F.col("offset") >= 0) & (F.col("offset") < F.col("total"))
    covered = offsets.groupBy("playlist_source").agg(
        (F.ceil(F.greatest(F.max("total"), F.lit(0)) / PAGE_SIZE) - F.count_if(expected)).alias("missing_pages")
    )
    item = F.explode("items").alias("item")
    track = F.when(is_valid_item(F.col("item")), F.col("item.track.id")).alias("id")
    tracks = distinct_pages(listed, latest=True).select("playlist_source", item).groupBy("playlist_source", track).agg(F.count(F.lit(1)).alias("n"))
    counts = tracks.groupBy("playlist_source").agg(
        F.sum(F.when(F.col("id").isNotNull(), F.col("n"))).alias("entries"),
        F.count("id").alias("unique_tracks"),
        F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("dropped"),
    )
    names = playlists.select(F.col("playlist_id").alias("playlist_source"), "name")
    report = wanted.join(covered, "playlist_source", "left").join(counts, "playlist_source", "left").join(names, "playlist_source", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("entries", "unique_tracks", "dropped")]
    return report.select("playlist_source", "name", F.col("missing_pages").isNull().alias("failed"), *numbers, F.col("missing_pages").cast("long").alias("missing_pages"))


def list_contributors(pages: DataFrame, playlists: DataFrame) -> DataFrame:
    """Entries, distinct tracks and active period of each user in each list, and whether the user owns it.

    Entries without a user form one group with a NULL user. Tracks are
    counted per user first, so a user who filled most of a list is combined
    before the shuffle.
    """
    item = F.col("item")
    added = page_items(pages, latest=True).filter(is_valid_item(item)).select(
        "playlist_source", item["added_by"]["id"].alias("user_id"), item["track"]["id"].alias("track_id"), parse_added_at(item["added_at"]).alias("t")
    )
    per_track = added.groupBy("playlist_source", "user_id", "track_id").agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last"))
    per_user = per_track.groupBy("playlist_source", "user_id").agg(
        F.sum("n").alias("entries"), F.count(F.lit(1)).alias("unique_tracks"), F.min("first").alias("first_added"), F.max("last").alias("last_added")
    )
    owners = playlists.select(F.col("playlist_id").alias("playlist_source"), F.col("name").alias("list_name"), "owner_id")
    return per_user.join(owners, "playlist_source", "left").select(
        "playlist_source", "user_id", "list_name", (F.col("user_id") == F.col("owner_id")).alias("is_owner"),
        "entries", "unique_tracks", "first_added", "last_added",
    )


def removal_plan(pages: DataFrame, batch_size: int = 100) -> DataFrame:
    """Positions to remove so that each list keeps every track once, at its first position.

    A list is cleaned from its end, so that no removal shifts one still to
    come; batches of requests are numbered in that order.
    """
    item = F.col("item")
    placed = page_items(pages, latest=True).filter(is_valid_item(item)).select("playlist_source", "position", item["track"]["id"].alias("track_id"))
    placed = materialise(placed)
    kept = placed.groupBy("playlist_source", "track_id").agg(F.min("position").alias("kept_position"), F.count(F.lit(1)).alias("n"))
    repeated = small_side(materialise(kept.filter("n > 1").drop("n")))
    surplus = placed.join(repeated, ["playlist_source", "track_id"]).filter("position > kept_position")
    numbered = with_position(surplus.withColumn("_back", -F.col("position")), ["_back"], "_turn", within=["playlist_source"])
    return numbered.select("playlist_source", "position", "track_id", "kept_position", F.floor((F.col("_turn") - 1) / batch_size).cast("int").alias("batch"))


# Oracle SQL (DuckDB), over views named as the stored tables.

ASSEMBLE_LISTS_SQL = (
    "WITH "
    + LATEST_PAGE_ITEMS_SQL
    + rf""", s AS (
  SELECT regexp_extract(file_name, '^playlist_(.*)\.json$', 1) AS playlist_source, coalesce(complete, false) AS complete, next_offset, tracks
  FROM fetch_snapshots
), a AS (
  SELECT playlist_source, position, 'snapshot' AS origin, item
  FROM (SELECT playlist_source, unnest(tracks) AS item, CAST(unnest(range(len(tracks))) AS INTEGER) AS position FROM s)
  UNION ALL
  SELECT it.playlist_source, position, 'page', item FROM it LEFT JOIN s ON it.playlist_source = s.playlist_source
  WHERE s.playlist_source IS NULL OR (NOT s.complete AND position >= s.next_offset)
)
SELECT playlist_source, position, origin, {ENTRY_FIELDS_SQL} FROM a WHERE {VALID_ITEM_SQL}
"""
)

INGEST_REPORT_SQL = (
    "WITH "
    + LATEST_PAGE_ITEMS_SQL
    + rf""", w AS (SELECT playlist_source FROM ({READ_SOURCE_LIST_SQL})),
p AS (SELECT regexp_extract(href, '/playlists/([^/?#]+)', 1) AS s, "offset" AS o, total FROM landed_pages),
t AS (SELECT s, max(total) AS total FROM p GROUP BY s),
e AS (SELECT s, unnest(range(0, total, 100)) AS o FROM t),
m AS (SELECT s, count(*) AS missing FROM (SELECT s, o FROM e EXCEPT SELECT s, o FROM p) GROUP BY s),
c AS (
  SELECT playlist_source, count(*) FILTER ({VALID_ITEM_SQL}) AS entries, count(DISTINCT item.track.id) FILTER ({VALID_ITEM_SQL}) AS unique_tracks,
         count(*) AS items
  FROM it GROUP BY playlist_source
)
SELECT w.playlist_source, playlists.name, t.s IS NULL AS failed, coalesce(c.entries, 0) AS entries, coalesce(c.unique_tracks, 0) AS unique_tracks,
       coalesce(c.items - c.entries, 0) AS dropped, CASE WHEN t.s IS NOT NULL THEN coalesce(m.missing, 0) END AS missing_pages
FROM w LEFT JOIN t ON t.s = w.playlist_source LEFT JOIN m ON m.s = w.playlist_source
LEFT JOIN c ON c.playlist_source = w.playlist_source LEFT JOIN playlists ON playlist_id = w.playlist_source
"""
)

LIST_CONTRIBUTORS_SQL = (
    "WITH "
    + LATEST_PAGE_ITEMS_SQL
    + f""", c AS (
  SELECT playlist_source, item.added_by.id AS user_id, count(*) AS entries, count(DISTINCT item.track.id) AS unique_tracks,
         min(TRY_CAST(item.added_at AS TIMESTAMP)) AS first_added, max(TRY_CAST(item.added_at AS TIMESTAMP)) AS last_added
  FROM it WHERE {VALID_ITEM_SQL} GROUP BY ALL
)
SELECT playlist_source, user_id, name AS list_name, user_id = owner_id AS is_owner, entries, unique_tracks, first_added, last_added
FROM c LEFT JOIN playlists ON playlist_id = playlist_source
"""
)

REMOVAL_PLAN_SQL = (
    "WITH "
    + LATEST_PAGE_ITEMS_SQL
    + f""", k AS (
  SELECT playlist_source, position, item.track.id AS track_id,
         min(position) OVER (PARTITION BY playlist_source, item.track.id) AS kept_position
  FROM it WHERE {VALID_ITEM_SQL}
)
SELECT *, CAST((row_number() OVER (PARTITION BY playlist_source ORDER BY position DESC) - 1) // 100 AS INTEGER) AS batch
FROM k WHERE position > kept_position
"""
)
