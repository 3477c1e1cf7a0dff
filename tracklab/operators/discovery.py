"""What the lists have in common, and what could be added to them: suggestions, lost items, genres and years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklab.operators.joins import materialise, small_side
from tracklab.operators.overlap import list_similarity
from tracklab.operators.profile import artist_genres
from tracklab.sources.ingest import LATEST_PAGE_ITEMS_SQL, page_items

#: Add times that stand for an unknown one.
UNKNOWN_TIME = "1970-01-01 00:00:00"
#: Up to so many pairs of a list and a neighbour are sent to every task; more are joined by a shuffle.
NEIGHBOUR_ROWS = 1_000_000
#: Scores of a track for a list that one task adds up, at most about so many, so that they fit its memory.
SCORES_PER_TASK = 4_000_000
GENRE_MEASURES = ["tempo", "energy", "danceability", "valence", "acousticness"]


def suggest_tracks(entries: DataFrame, neighbours: int = 20, k: int = 50) -> DataFrame:
    """Per list the k best tracks that it lacks and the lists most like it hold.

    Closeness is the share of common tracks in millionths. A track scores the
    closeness of each neighbour holding it, times its entries there. Ties go
    to the smaller list id and the smaller track id.
    """
    pairs = list_similarity(entries).select("source_a", "source_b", F.expr("1000000 * shared div union_ids").alias("closeness"))
    both = pairs.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("_back")).select(
        F.when(F.col("_back"), F.col("source_b")).otherwise(F.col("source_a")).alias("for_list"),
        F.when(F.col("_back"), F.col("source_a")).otherwise(F.col("source_b")).alias("playlist_source"), "closeness",
    )
    nearest = Window.partitionBy("for_list").orderBy(F.col("closeness").desc(), "playlist_source")
    near = materialise(both.filter("closeness > 0").withColumn("_rn", F.row_number().over(nearest)).filter(F.col("_rn") <= neighbours).drop("_rn"))
    # A list beside its neighbours, without closeness, marks the tracks that it has.
    own = near.select("for_list", F.col("for_list").alias("playlist_source"), F.lit(None).cast("long").alias("closeness")).distinct()
    near = small_side(materialise(near.unionByName(own)), NEIGHBOUR_ROWS)
    held = entries.groupBy("playlist_source", "id").agg(F.count(F.lit(1)).alias("n"))
    # All lists holding a track meet in one task, where its scores are summed up; only each task's best go on.
    tasks = 1 + entries.count() * neighbours // SCORES_PER_TASK
    scores = held.repartition(tasks, "id").join(near, "playlist_source").groupBy("id", "for_list").agg(
        F.sum(F.col("closeness") * F.col("n")).alias("score"), F.bool_or(F.col("closeness").isNull()).alias("_has")
    )
    lacking = scores.filter(~F.col("_has")).select(F.col("for_list").alias("playlist_source"), "id", "score")
    best = Window.partitionBy("playlist_source").orderBy(F.col("score").desc(), "id")
    return lacking.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("playlist_source", "rank", "id", "score")


def _plain(text: Column) -> Column:
    """Text as names are compared: lower case, no spaces around it and single ones inside."""
    return F.nullif(F.regexp_replace(F.trim(F.lower(text)), " +", " "), F.lit(""))


def match_lost_items(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """A library track for every landed item that has a track without an id: by recording code, else by name and artist.

    Of several candidates the one with most entries is taken, then the
    smallest id. Each code and each name keeps one candidate before the
    items meet them.
    """
    track = F.col("item")["track"]
    lost = page_items(pages, latest=True).filter(track.isNotNull() & (F.coalesce(track["id"], F.lit("")) == "")).select(
        "playlist_source", "position", track["name"].alias("name"), F.get(track["artists"], 0)["name"].alias("artist"), track["external_ids"]["isrc"].alias("isrc")
    )
    grain = entries.groupBy("id", "isrc", "name", "artist").agg(F.count(F.lit(1)).alias("n"))
    grain = materialise(grain.select("id", "isrc", _plain(F.col("name")).alias("plain_name"), _plain(F.col("artist")).alias("plain_artist"), "n"))
    weights = materialise(grain.groupBy("id").agg((-F.sum("n")).alias("less")))

    def candidates(keys: list[str], found: str) -> DataFrame:
        known = grain.filter(" and ".join(f"{k} is not null and {k} != ''" for k in keys)).select(*keys, "id").distinct()
        best = known.join(weights, "id").groupBy(*keys).agg(F.min(F.struct("less", "id"))["id"].alias(found))
        return small_side(materialise(best))

    named = lost.withColumn("plain_name", _plain(F.col("name"))).withColumn("plain_artist", _plain(F.col("artist")))
    matched = named.join(candidates(["isrc"], "_by_code"), "isrc", "left").join(candidates(["plain_name", "plain_artist"], "_by_name"), ["plain_name", "plain_artist"], "left")
    return matched.select(
        "playlist_source", "position", "name", "artist", F.coalesce("_by_code", "_by_name").alias("track_id"),
        F.when(F.col("_by_code").isNotNull(), "isrc").when(F.col("_by_name").isNotNull(), "name").alias("matched_by"),
    )


def genre_profile(entries: DataFrame, artists: DataFrame, features: DataFrame) -> DataFrame:
    """Per genre: its tracks, their mean tempo, energy, danceability, mood and acousticness, and median release year.

    A track has the genres of all artists it is listed under and counts once
    in each. Its year is the earliest that its entries give. The median comes
    from counts per year.
    """
    digits = F.substring("release_date", 1, 4)
    year = F.when(digits.rlike("^[0-9]+$") & (digits != "0000"), digits.cast("int"))
    grain = materialise(entries.groupBy("id", "artist_id").agg(F.min(year).alias("year")))
    tagged = grain.filter("artist_id is not null").join(artist_genres(artists), "artist_id").select("id", F.explode("genres").alias("genre")).distinct()
    measured = features.select(F.col("track_id").alias("id"), "track_id", *GENRE_MEASURES)
    tracks = grain.groupBy("id").agg(F.min("year").alias("year")).join(measured, "id", "left")
    sums = tagged.join(tracks, "id").groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("tracks"), F.count("track_id").alias("with_features"),
        *(a(m).alias(f"{p}_{m}") for m in GENRE_MEASURES for p, a in (("sum", F.sum), ("n", F.count))),
    )
    return sums.groupBy("genre").agg(
        F.sum("tracks").alias("tracks"), F.sum("with_features").alias("with_features"),
        *(F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(f"avg_{m}") for m in GENRE_MEASURES),
        F.percentile("year", F.lit(0.5), F.col("tracks")).alias("median_year"),
    )


def year_in_review(entries: DataFrame, artists: DataFrame) -> DataFrame:
    """Per year of adding: entries, distinct tracks, tracks new to the library, and the track, artist and genre added most.

    Entries without a known add time are left out. Ties go to the smallest
    id or genre; the names are the smallest that any entry gives.
    """
    known = entries.filter(F.col("added_at").isNotNull() & (F.col("added_at") != F.lit(UNKNOWN_TIME).cast("timestamp_ntz")))
    grain = materialise(known.groupBy(F.year("added_at").alias("year"), "id", "artist_id").agg(F.count(F.lit(1)).alias("n")))

    def most(counted: DataFrame, key: str, found: str) -> DataFrame:
        """The value of key with most entries in each year."""
        sums = counted.filter(F.col(key).isNotNull()).groupBy("year", key).agg((-F.sum("n")).alias("less"))
        return sums.groupBy("year").agg(F.min(F.struct("less", key))[key].alias(found))

    def names(top: DataFrame, key: str, found: str, name: str) -> DataFrame:
        """The winners, of which there is one a year, with a name from any entry."""
        chosen = small_side(materialise(top.select(F.col(found).alias(key)).distinct()))
        return entries.join(chosen, key).groupBy(F.col(key).alias(found)).agg(F.min(name).alias(found.replace("_id", "_name")))

    per_track = grain.groupBy("year", "id").agg(F.sum("n").alias("n"))
    totals = per_track.groupBy("year").agg(F.sum("n").alias("entries"), F.count(F.lit(1)).alias("unique_tracks"))
    new = grain.groupBy("id").agg(F.min("year").alias("year")).groupBy("year").agg(F.count(F.lit(1)).alias("new_tracks"))
    tracks, singers = materialise(most(grain, "id", "top_track_id")), materialise(most(grain, "artist_id", "top_artist_id"))
    per_artist = grain.filter("artist_id is not null").groupBy("year", "artist_id").agg(F.sum("n").alias("n"))
    genres = most(per_artist.join(artist_genres(artists), "artist_id").select("year", "n", F.explode("genres").alias("genre")), "genre", "top_genre")
    out = totals.join(new, "year", "left").join(tracks, "year", "left").join(singers, "year", "left").join(genres, "year", "left")
    out = out.join(names(tracks, "id", "top_track_id", "name"), "top_track_id", "left").join(names(singers, "artist_id", "top_artist_id", "artist"), "top_artist_id", "left")
    return out.select(
        "year", "entries", "unique_tracks", F.coalesce("new_tracks", F.lit(0)).cast("long").alias("new_tracks"),
        "top_track_id", "top_track_name", "top_artist_id", "top_artist_name", "top_genre",
    )


# Oracle SQL (DuckDB), over views named as the stored tables.

_GENRES_SQL = r"""
la AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC) AS rn FROM artists) WHERE rn = 1),
g AS (
  SELECT DISTINCT artist_id, lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) AS genre FROM (SELECT artist_id, unnest(genres) AS x FROM la)
  WHERE regexp_replace(x, '^\s+|\s+$', '', 'g') <> ''
)
"""

SUGGEST_TRACKS_SQL = """
WITH c AS (SELECT playlist_source AS s, id, count(*) AS n FROM playlist_entries GROUP BY 1, 2),
z AS (SELECT s, count(*) AS ids FROM c GROUP BY s),
p AS (SELECT x.s AS a, y.s AS b, count(*) AS shared FROM c x JOIN c y ON x.id = y.id AND x.s <> y.s GROUP BY 1, 2),
q AS (SELECT a, b, 1000000 * shared // (za.ids + zb.ids - shared) AS closeness FROM p JOIN z za ON za.s = a JOIN z zb ON zb.s = b),
near AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY closeness DESC, b) AS r FROM q WHERE closeness > 0) WHERE r <= 20),
v AS (SELECT near.a AS s, c.id, CAST(sum(closeness * n) AS BIGINT) AS score FROM near JOIN c ON c.s = near.b GROUP BY 1, 2),
l AS (SELECT v.* FROM v LEFT JOIN c ON c.s = v.s AND c.id = v.id WHERE c.id IS NULL)
SELECT s AS playlist_source, rank, id, score
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY s ORDER BY score DESC, id) AS INTEGER) AS rank FROM l) WHERE rank <= 50
"""

_PLAIN_SQL = "nullif(regexp_replace(trim(lower({0}), ' '), ' +', ' ', 'g'), '')"

MATCH_LOST_ITEMS_SQL = (
    "WITH "
    + LATEST_PAGE_ITEMS_SQL
    + f""", lost AS (
  SELECT playlist_source, position, item.track.name AS name, item.track.artists[1].name AS artist, nullif(item.track.external_ids.isrc, '') AS isrc
  FROM it WHERE item.track IS NOT NULL AND coalesce(item.track.id, '') = ''
), w AS (SELECT id, count(*) AS n FROM playlist_entries GROUP BY id),
e AS (SELECT DISTINCT id, isrc, {_PLAIN_SQL.format("name")} AS pn, {_PLAIN_SQL.format("artist")} AS pa FROM playlist_entries),
bi AS (SELECT isrc, first(id ORDER BY n DESC, id) AS id FROM e JOIN w USING (id) WHERE isrc IS NOT NULL GROUP BY isrc),
bn AS (SELECT pn, pa, first(id ORDER BY n DESC, id) AS id FROM e JOIN w USING (id) WHERE pn IS NOT NULL AND pa IS NOT NULL GROUP BY pn, pa)
SELECT playlist_source, position, name, artist, coalesce(bi.id, bn.id) AS track_id,
       CASE WHEN bi.id IS NOT NULL THEN 'isrc' WHEN bn.id IS NOT NULL THEN 'name' END AS matched_by
FROM lost LEFT JOIN bi ON bi.isrc = lost.isrc
LEFT JOIN bn ON pn = {_PLAIN_SQL.format("lost.name")} AND pa = {_PLAIN_SQL.format("lost.artist")}
"""
)

GENRE_PROFILE_SQL = (
    "WITH "
    + _GENRES_SQL
    + f""", y AS (
  SELECT id, min(CASE WHEN regexp_full_match(release_date[:4], '[0-9]+') AND release_date[:4] <> '0000' THEN CAST(release_date[:4] AS INTEGER) END) AS year
  FROM playlist_entries GROUP BY id
), t AS (SELECT DISTINCT genre, id FROM playlist_entries JOIN g USING (artist_id))
SELECT genre, count(*) AS tracks, count(f.track_id) AS with_features,
       {", ".join(f"avg(f.{m}) AS avg_{m}" for m in GENRE_MEASURES)}, quantile_cont(year, 0.5) AS median_year
FROM t JOIN y USING (id) LEFT JOIN track_features f ON f.track_id = t.id GROUP BY genre
"""
)

YEAR_IN_REVIEW_SQL = (
    "WITH "
    + _GENRES_SQL
    + f""", e AS (SELECT CAST(year(added_at) AS INTEGER) AS year, id, artist_id FROM playlist_entries WHERE added_at <> TIMESTAMP '{UNKNOWN_TIME}'),
a AS (SELECT year, count(*) AS entries, count(DISTINCT id) AS unique_tracks FROM e GROUP BY year),
f AS (SELECT year, count(*) AS new_tracks FROM (SELECT id, min(year) AS year FROM e GROUP BY id) GROUP BY year),
tt AS (SELECT year, first(id ORDER BY n DESC, id) AS id FROM (SELECT year, id, count(*) AS n FROM e GROUP BY 1, 2) GROUP BY year),
ta AS (SELECT year, first(artist_id ORDER BY n DESC, artist_id) AS id
       FROM (SELECT year, artist_id, count(*) AS n FROM e WHERE artist_id IS NOT NULL GROUP BY 1, 2) GROUP BY year),
tg AS (SELECT year, first(genre ORDER BY n DESC, genre) AS genre FROM (SELECT year, genre, count(*) AS n FROM e JOIN g USING (artist_id) GROUP BY 1, 2) GROUP BY year)
SELECT a.year, entries, unique_tracks, coalesce(new_tracks, 0) AS new_tracks,
       tt.id AS top_track_id, (SELECT min(name) FROM playlist_entries p WHERE p.id = tt.id) AS top_track_name,
       ta.id AS top_artist_id, (SELECT min(artist) FROM playlist_entries p WHERE p.artist_id = ta.id) AS top_artist_name, tg.genre AS top_genre
FROM a LEFT JOIN f USING (year) LEFT JOIN tt USING (year) LEFT JOIN ta USING (year) LEFT JOIN tg USING (year)
"""
)
