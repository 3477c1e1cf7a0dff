"""Ingest: from landed API payloads to typed entry rows.

Pages, snapshots and feature responses are read with explicit schemas and
flattened with column expressions; nothing is parsed in Python. Items that
cannot become entries are not silently lost: ``rejected_items`` and the
quarantine of ``extract_raw`` keep them with a reason.

A repeated track id is data (its weight) and is always kept. A page that
landed twice is not: pages are deduplicated on (list id, offset) before
their items are exploded, never on the track id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklab.functions import trim_space
from tracklab.operators.joins import materialise, small_side
from tracklab.schemas import FEATURE_MEASURES, PAGE

ENTRY_COLUMNS = [
    "playlist_source",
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
]


def trim_blanks(c: Column) -> Column:
    """Trim spaces and tabs at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def read_source_list(lines: DataFrame) -> DataFrame:
    """Distinct list ids from (line_no, line): trimmed, blanks and '#' comments skipped."""
    t = lines.select("line_no", trim_blanks(F.col("line")).alias("playlist_source"))
    kept = t.filter((F.col("playlist_source") != "") & ~F.col("playlist_source").startswith("#"))
    return kept.groupBy("playlist_source").agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("occurrences")
    )


def read_source_text(spark: SparkSession, path: str) -> DataFrame:
    """A source list kept as a text file, one id per line, as (line_no, line).

    ``line_no`` follows file order (it increases down the file) without
    being gap-free, which is all ``read_source_list`` needs.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def list_id_from_href(c: Column) -> Column:
    """The path segment after /playlists/ in a request URL."""
    return F.regexp_extract(c, r"/playlists/([^/?#]+)", 1)


def distinct_pages(pages: DataFrame, latest: bool = False) -> DataFrame:
    """One page per (list id, offset): the earliest landed copy, or the latest (ties by file name).

    Which pages landed again is found from the key columns alone. Only those
    are shuffled with their items; all others stay where they are read.
    """
    with_id = pages.withColumn("playlist_source", list_id_from_href(F.col("href")))
    key = ["playlist_source", "offset"]
    repeated = materialise(with_id.groupBy(*key).count().filter("count > 1").select(*key))
    if repeated.isEmpty():
        return with_id
    repeated = small_side(repeated)
    order = [F.col(c).desc_nulls_last() if latest else F.col(c).asc_nulls_last() for c in ("landed_at", "file_name")]
    again = with_id.join(repeated, key, "left_semi").withColumn("_rn", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    return with_id.join(repeated, key, "left_anti").unionByName(again.filter("_rn = 1").drop("_rn"))


def page_items(pages: DataFrame, latest: bool = False) -> DataFrame:
    """Items of the distinct pages with their list id and position (offset + index)."""
    d = distinct_pages(pages, latest)
    return d.select(
        "playlist_source", "offset", F.posexplode("items").alias("_i", "item")
    ).select("playlist_source", (F.col("offset") + F.col("_i")).cast("int").alias("position"), "item")


def is_valid_item(item: Column) -> Column:
    """An item becomes an entry when it has a track with a non-empty id."""
    return F.coalesce(item["track"]["id"] != F.lit(""), F.lit(False))


def parse_added_at(c: Column) -> Column:
    """ISO-8601 text to a wall-clock timestamp (the API's times are UTC); NULL if unparseable."""
    return c.try_cast("timestamp_ntz")


def flatten_item(item: Column) -> list[Column]:
    """The entry columns of one item: first artist, album fields, defaults for missing flags."""
    t = item["track"]
    first = F.get(t["artists"], 0)
    return [
        t["id"].alias("id"),
        t["name"].alias("name"),
        first["name"].alias("artist"),
        first["id"].alias("artist_id"),
        t["album"]["name"].alias("album"),
        t["album"]["id"].alias("album_id"),
        t["album"]["release_date"].alias("release_date"),
        t["duration_ms"].cast("int").alias("duration_ms"),
        t["popularity"].cast("int").alias("popularity"),
        F.coalesce(t["explicit"], F.lit(False)).alias("explicit"),
        t["external_ids"]["isrc"].alias("isrc"),
        parse_added_at(item["added_at"]).alias("added_at"),
    ]


def entries_from_pages(pages: DataFrame) -> DataFrame:
    """Validated, flattened entries of landed pages; every repeat of a track kept."""
    items = page_items(pages)
    return items.filter(is_valid_item(F.col("item"))).select("playlist_source", "position", *flatten_item(F.col("item")))


def rejected_items(pages: DataFrame) -> DataFrame:
    """Items of the distinct pages that ingest drops, with the reason."""
    items = page_items(pages)
    t = F.col("item")["track"]
    return items.filter(~is_valid_item(F.col("item"))).select(
        "playlist_source",
        "position",
        F.when(t.isNull(), F.lit("no_track")).otherwise(F.lit("no_id")).alias("reason"),
        t["is_local"].alias("is_local"),
    )


def explode_artists(pages: DataFrame) -> DataFrame:
    """One row per credited artist of each valid item, with its 0-based credit order."""
    items = page_items(pages).filter(is_valid_item(F.col("item")))
    return items.select(
        "playlist_source",
        "position",
        F.col("item")["track"]["id"].alias("track_id"),
        F.posexplode(F.col("item")["track"]["artists"]).alias("artist_pos", "a"),
    ).select(
        "playlist_source",
        "position",
        "track_id",
        F.col("artist_pos").cast("int").alias("artist_pos"),
        F.col("a")["id"].alias("artist_id"),
        F.col("a")["name"].alias("artist_name"),
    )


def pending_pages(pages: DataFrame, page_size: int = 100, pages_per_chunk: int = 1000) -> DataFrame:
    """Offsets (0, 100, ...) below each list's total that have no landed page.

    Expected offsets are generated in chunks of ``pages_per_chunk`` pages,
    each chunk its own row, so one very long list spreads over many tasks
    and no row holds more than one chunk of offsets.
    """
    with_id = pages.withColumn("playlist_source", list_id_from_href(F.col("href")))
    totals = with_id.groupBy("playlist_source").agg(F.max("total").alias("total")).filter(F.col("total") > 0)
    step = page_size * pages_per_chunk
    chunks = totals.select("playlist_source", "total", F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(step))).alias("start"))
    stop = F.least(F.col("start") + step, F.col("total")) - 1
    expected = chunks.repartition("playlist_source", "start").select(
        "playlist_source", F.explode(F.sequence(F.col("start"), stop, F.lit(page_size))).alias("offset")
    )
    landed = with_id.select("playlist_source", "offset").distinct()
    return expected.join(landed, ["playlist_source", "offset"], "left_anti").select(
        "playlist_source", F.col("offset").cast("int").alias("offset")
    )


def land_raw(pages: DataFrame) -> DataFrame:
    """Every item of the distinct pages, valid or not, as its full JSON text."""
    return page_items(pages).select("playlist_source", "position", F.to_json(F.col("item")).alias("raw_json"))


def land_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Every item of landed page files (one JSON page each) as its full JSON text, fields unknown to the page schema included.

    Files that do not parse give no items; ``read_page_files`` names them.
    """
    page = spark.read.text(path, wholetext=True).select(F.try_parse_json("value").alias("v"), F.col("_metadata.file_path").alias("file_name"),
                                                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"))
    pages = page.select(
        _vget(F.col("v"), "$.href", "string").alias("href"), _vget(F.col("v"), "$.offset", "int").alias("offset"),
        _vget(F.col("v"), "$.items", "array<variant>").alias("items"), "file_name", "landed_at",
    ).filter("items is not null")
    return page_items(pages).select("playlist_source", "position", F.to_json("item").alias("raw_json"))


def append_raw(raw: DataFrame, table: str, fetched_at: dt.datetime | None = None) -> None:
    """Append landed raw items to the raw items table, stamped with one fetch time."""
    stamp = fetched_at or dt.datetime.now().replace(microsecond=0)
    raw.withColumn("fetched_at", F.lit(stamp).cast("timestamp_ntz")).write.mode("append").parquet(table)


def read_snapshots(snapshots: DataFrame) -> DataFrame:
    """Saved fetch snapshots as entries, flagged complete (NULL read as false) or prefix."""
    s = snapshots.select(
        F.regexp_extract(F.col("file_name"), r"^playlist_(.*)\.json$", 1).alias("playlist_source"),
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
        F.col("next_offset").cast("int").alias("next_offset"),
        F.posexplode("tracks").alias("position", "item"),
    )
    return s.filter(is_valid_item(F.col("item"))).select(
        "playlist_source", F.col("position").cast("int").alias("position"), "complete", "next_offset", *flatten_item(F.col("item"))
    )


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot files ``playlist_<id>.json`` (one JSON document each) as snapshot rows."""
    from tracklab.schemas import SNAPSHOT

    df = spark.read.schema(SNAPSHOT).option("multiLine", True).json(path)
    return df.withColumn("file_name", F.col("_metadata.file_name"))


def read_features(batches: DataFrame) -> DataFrame:
    """Requested ids paired with their response elements by position; usable records only."""
    z = batches.select(
        "batch_id", "received_at", F.posexplode(F.arrays_zip("requested_ids", "audio_features")).alias("position", "p")
    )
    measures = [F.col("p")["audio_features"][n].alias(n) for n, _ in FEATURE_MEASURES]
    any_measure = F.lit(False)
    for n, _ in FEATURE_MEASURES:
        any_measure = any_measure | F.col("p")["audio_features"][n].isNotNull()
    return z.filter(F.col("p")["audio_features"].isNotNull() & any_measure).select(
        "batch_id",
        F.col("position").cast("int").alias("position"),
        F.col("p")["requested_ids"].alias("track_id"),
        *measures,
        "received_at",
    )


def features_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """A feature snapshot (``features`` map of id to record) as keyed feature rows; empty records skipped."""
    e = snapshot.select(F.explode("features").alias("track_id", "f"))
    keep = F.lit(False)
    for n, _ in FEATURE_MEASURES:
        keep = keep | F.col("f")[n].isNotNull()
    return e.filter(F.col("f").isNotNull() & keep).select("track_id", *[F.col("f")[n].alias(n) for n, _ in FEATURE_MEASURES])


# Raw JSON items


def json_value(raw: Column) -> Column:
    """The JSON value that raw consists of; NULL if anything else stands beside it.

    The reader stops after the first value. Text that is one value is also the
    only element of a list and the only member of an object: a comma would
    make two elements, and a bracket that closes the one leaves the other open.
    """
    text = trim_space(raw)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(member, "$.v", "variant"))


def _vget(v: Column, path: str, t: str) -> Column:
    return F.try_variant_get(v, path, t)


QUARANTINE_COLUMNS = ["raw_id", "playlist_source", "reason", "raw_json", "fetched_at"]


def parsed_items(raw_items: DataFrame) -> DataFrame:
    """Every raw item with its outcome: ``entry`` with typed entry columns, or ``quarantine`` with the reason and the text.

    Parsing is Spark's own JSON-to-variant reader; fields are pulled by path
    with typed, failure-tolerant extraction, so unknown fields are ignored
    and a wrongly typed field reads as NULL.
    """
    parsed = raw_items.select(F.col("id").alias("raw_id"), "playlist_source", "fetched_at", "raw_json", json_value(F.col("raw_json")).alias("v"))
    v = F.col("v")
    typed = parsed.select(
        "raw_id",
        "playlist_source",
        F.when(F.schema_of_variant(_vget(v, "$.track.id", "variant")) == "STRING", _vget(v, "$.track.id", "string")).alias("id"),
        _vget(v, "$.track.name", "string").alias("name"),
        _vget(v, "$.track.artists[0].name", "string").alias("artist"),
        _vget(v, "$.track.artists[0].id", "string").alias("artist_id"),
        _vget(v, "$.track.album.name", "string").alias("album"),
        _vget(v, "$.track.album.id", "string").alias("album_id"),
        _vget(v, "$.track.album.release_date", "string").alias("release_date"),
        _vget(v, "$.track.duration_ms", "int").alias("duration_ms"),
        _vget(v, "$.track.popularity", "int").alias("popularity"),
        F.coalesce(_vget(v, "$.track.explicit", "boolean"), F.lit(False)).alias("explicit"),
        _vget(v, "$.track.external_ids.isrc", "string").alias("isrc"),
        parse_added_at(_vget(v, "$.added_at", "string")).alias("added_at"),
        "fetched_at",
        F.when(v.isNull(), F.lit("unparseable"))
        .when(_vget(v, "$", "map<string,variant>").isNull(), F.lit("not_an_object"))
        .otherwise(F.lit("no_track_id")).alias("reason"),
        "raw_json",
    )
    is_entry = F.coalesce(F.col("id") != "", F.lit(False))
    return typed.select(
        *(c for c in typed.columns if c not in ("reason", "raw_json")),
        *(F.when(~is_entry, F.col(c)).alias(c) for c in ("reason", "raw_json")),
        F.when(is_entry, F.lit("entry")).otherwise(F.lit("quarantine")).alias("outcome"),
    )


def _outcomes(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = items.filter(F.col("outcome") == "entry").select(*(c for c in items.columns if c not in ("reason", "raw_json", "outcome")))
    return good, items.filter(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)


def extract_raw(raw_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed entry columns from raw item JSON, and a quarantine of rows that are not entries."""
    return _outcomes(parsed_items(raw_items))


def extract_raw_to(raw_items: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw items once and write entries and quarantine side by side (``outcome=entry|quarantine``); returns both read back."""
    parsed_items(raw_items).write.partitionBy("outcome").parquet(out_dir)
    return _outcomes(raw_items.sparkSession.read.parquet(out_dir))


def json_key_profile(raw_items: DataFrame) -> DataFrame:
    """Distinct sorted key sets of the track objects in raw JSON, with how many items carry each."""
    v = json_value(F.col("raw_json"))
    track = _vget(v, "$.track", "map<string,variant>")
    objects = raw_items.select(track.alias("t")).filter(F.col("t").isNotNull())
    return objects.groupBy(F.array_sort(F.map_keys("t")).alias("key_set")).agg(F.count(F.lit(1)).alias("items"))


def read_page_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Landed page files (one JSON page each) with their file name; unparseable files apart.

    Returns (pages, rejected files). Each file is one multi-line JSON
    document, read with the PAGE schema; a file that does not parse is
    reported with its name and does not stop the others.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    fields = [f for f in PAGE.fields if f.name not in ("file_name", "landed_at")]
    schema = StructType(fields + [StructField("_corrupt_record", StringType())])
    df = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
        .withColumn("file_name", F.col("_metadata.file_path"))
        .withColumn("landed_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
        .cache()
    )
    bad = df.filter(F.col("_corrupt_record").isNotNull() | F.col("href").isNull()).select("file_name")
    good = df.filter(F.col("_corrupt_record").isNull() & F.col("href").isNotNull()).select(*[f.name for f in PAGE.fields])
    return good, bad


def read_json_glob(spark: SparkSession, pattern: str, one_document_per_file: bool = True) -> DataFrame:
    """Read many landed JSON page files with a schema inferred from the data and unnest their items.

    Files hold one JSON document each (as landed), or one page per line.
    Inference costs one extra pass over the files; it is the exploratory path
    for payloads whose shape is not pinned yet. The typed ingest uses PAGE.
    """
    df = spark.read.option("multiLine", one_document_per_file).json(pattern)
    cols = df.columns
    src = list_id_from_href(F.col("href")) if "href" in cols else F.lit(None).cast("string")
    off = F.col("offset") if "offset" in cols else F.lit(0)
    items = df.select(src.alias("playlist_source"), off.alias("offset"), F.posexplode("items").alias("index", "item"))
    item_type = items.schema["item"].dataType

    def field(*path):
        t, c = item_type, F.col("item")
        for name in path:
            if not hasattr(t, "fieldNames") or name not in t.fieldNames():
                return F.lit(None).cast("string")
            t, c = t[name].dataType, c[name]
        return c

    return items.select(
        "playlist_source",
        (F.col("offset") + F.col("index")).cast("int").alias("position"),
        field("track", "id").alias("id"),
        field("track", "name").alias("name"),
        field("added_at").alias("added_at"),
        field("track").alias("track"),
    )


def ingest_playlists(
    source_lines: DataFrame,
    pages: DataFrame,
    table: str | None = None,
    fetched_at: dt.datetime | None = None,
) -> dict[str, DataFrame]:
    """Full refresh: listed sources, their distinct pages, validated and flattened entries.

    With ``table`` (a versioned table folder) the entries become its new
    version, which replaces the whole stored table for every reader, stamped
    with one fetch time for the whole run; earlier versions stay untouched.
    Returns the entries, the dropped items, and a per-source report (entries,
    distinct ids, dropped items).
    """
    sources = read_source_list(source_lines).select("playlist_source")
    with_id = pages.withColumn("_src", list_id_from_href(F.col("href")))
    listed = with_id.join(sources, with_id["_src"] == sources["playlist_source"], "left_semi").drop("_src")
    entries = entries_from_pages(listed)
    dropped = rejected_items(listed)
    stamp = fetched_at or dt.datetime.now().replace(microsecond=0)
    if table is not None:
        from tracklab.sources import store

        spark = entries.sparkSession
        stored = entries.withColumn("fetched_at", F.lit(stamp).cast("timestamp_ntz")).select(*ENTRY_COLUMNS, "fetched_at")
        existing = store.versions(spark, table)
        store.write_version(stored, table, (existing[-1] + 1) if existing else 0)
        entries = store.read_version(spark, table).select(*ENTRY_COLUMNS)
    counts = entries.groupBy("playlist_source").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("id").alias("unique_tracks")
    )
    drops = dropped.groupBy("playlist_source").agg(F.count(F.lit(1)).alias("dropped_items"))
    report = sources.join(counts, "playlist_source", "left").join(drops, "playlist_source", "left").na.fill(
        0, ["entries", "unique_tracks", "dropped_items"]
    )
    return {"entries": entries, "rejected": dropped, "report": report}


# Oracle SQL (DuckDB) for the ingest operators, over views named as the stored tables.

# Distinct pages and their items with list id and position; the latest landed copy of each, or the earliest.
LATEST_PAGE_ITEMS_SQL = r"""
dp AS (
  SELECT * FROM (
    SELECT *, regexp_extract(href, '/playlists/([^/?#]+)', 1) AS playlist_source,
           row_number() OVER (PARTITION BY regexp_extract(href, '/playlists/([^/?#]+)', 1), "offset"
                              ORDER BY landed_at DESC, file_name DESC) AS rn
    FROM landed_pages) WHERE rn = 1
), it AS (
  SELECT playlist_source, CAST("offset" + idx AS INTEGER) AS position, item
  FROM (SELECT playlist_source, "offset", unnest(items) AS item, unnest(range(len(items))) AS idx FROM dp)
)
"""

PAGE_ITEMS_SQL = r"""
dp AS (
  SELECT * FROM (
    SELECT *, regexp_extract(href, '/playlists/([^/?#]+)', 1) AS playlist_source,
           row_number() OVER (PARTITION BY regexp_extract(href, '/playlists/([^/?#]+)', 1), "offset"
                              ORDER BY landed_at NULLS LAST, file_name NULLS LAST) AS rn
    FROM landed_pages) WHERE rn = 1
), it AS (
  SELECT playlist_source, CAST("offset" + idx AS INTEGER) AS position, item
  FROM (SELECT playlist_source, "offset", unnest(items) AS item, unnest(range(len(items))) AS idx FROM dp)
)
"""

VALID_ITEM_SQL = "item.track.id IS NOT NULL AND item.track.id <> ''"

ENTRY_FIELDS_SQL = """
item.track.id AS id, item.track.name AS name, item.track.artists[1].name AS artist, item.track.artists[1].id AS artist_id,
item.track.album.name AS album, item.track.album.id AS album_id, item.track.album.release_date AS release_date,
item.track.duration_ms AS duration_ms, item.track.popularity AS popularity, coalesce(item.track.explicit, false) AS explicit,
item.track.external_ids.isrc AS isrc, TRY_CAST(item.added_at AS TIMESTAMP) AS added_at
"""

READ_SOURCE_LIST_SQL = r"""
SELECT playlist_source, min(line_no) AS first_line, count(*) AS occurrences
FROM (SELECT line_no, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS playlist_source FROM source_lines)
WHERE playlist_source <> '' AND NOT starts_with(playlist_source, '#')
GROUP BY playlist_source
"""

PENDING_PAGES_SQL = r"""
WITH p AS (SELECT regexp_extract(href, '/playlists/([^/?#]+)', 1) AS s, "offset" AS o, total FROM landed_pages),
t AS (SELECT s, max(total) AS total FROM p GROUP BY s HAVING max(total) > 0),
e AS (SELECT s, unnest(range(0, total, 100)) AS o FROM t)
SELECT s AS playlist_source, CAST(o AS INTEGER) AS "offset" FROM (SELECT s, o FROM e EXCEPT SELECT s, o FROM p)
"""

EXPLODE_ARTISTS_SQL = (
    "WITH "
    + PAGE_ITEMS_SQL
    + f"""
SELECT playlist_source, position, track_id, CAST(artist_pos AS INTEGER) AS artist_pos, a.id AS artist_id, a.name AS artist_name
FROM (SELECT playlist_source, position, item.track.id AS track_id, unnest(item.track.artists) AS a,
             unnest(range(len(item.track.artists))) AS artist_pos
      FROM it WHERE {VALID_ITEM_SQL})
"""
)

REJECTED_ITEMS_SQL = (
    "WITH "
    + PAGE_ITEMS_SQL
    + f"""
SELECT playlist_source, position, CASE WHEN item.track IS NULL THEN 'no_track' ELSE 'no_id' END AS reason,
       item.track.is_local AS is_local
FROM it WHERE NOT ({VALID_ITEM_SQL}) OR item.track.id IS NULL
"""
)

INCREMENTAL_INGEST_SQL = (
    "WITH "
    + PAGE_ITEMS_SQL
    + f"""
SELECT playlist_source, position, {ENTRY_FIELDS_SQL} FROM it WHERE {VALID_ITEM_SQL}
"""
)

INGEST_PLAYLISTS_SQL = (
    "WITH "
    + PAGE_ITEMS_SQL
    + f""", src AS ({READ_SOURCE_LIST_SQL})
SELECT playlist_source, position, {ENTRY_FIELDS_SQL} FROM it
WHERE {VALID_ITEM_SQL} AND playlist_source IN (SELECT playlist_source FROM src)
"""
)

READ_SNAPSHOTS_SQL = f"""
SELECT playlist_source, CAST(position AS INTEGER) AS position, complete, next_offset, {ENTRY_FIELDS_SQL}
FROM (SELECT regexp_extract(file_name, '^playlist_(.*)\\.json$', 1) AS playlist_source, coalesce(complete, false) AS complete,
             next_offset, unnest(tracks) AS item, unnest(range(len(tracks))) AS position
      FROM fetch_snapshots)
WHERE {VALID_ITEM_SQL}
"""

_MEASURES = [n for n, _ in FEATURE_MEASURES]

READ_FEATURES_SQL = f"""
SELECT batch_id, CAST(idx AS INTEGER) AS position, requested_ids[idx + 1] AS track_id,
       {", ".join(f"audio_features[idx + 1].{n} AS {n}" for n in _MEASURES)}, received_at
FROM (SELECT *, unnest(range(greatest(len(requested_ids), len(audio_features)))) AS idx FROM feature_batches)
WHERE audio_features[idx + 1] IS NOT NULL AND ({" OR ".join(f"audio_features[idx + 1].{n} IS NOT NULL" for n in _MEASURES)})
"""

RAW_SQL = r"""
j AS (
  SELECT id AS raw_id, playlist_source, fetched_at,
         CASE WHEN json_valid(regexp_replace(raw_json, '^\s+|\s+$', '', 'g'))
              THEN CAST(regexp_replace(raw_json, '^\s+|\s+$', '', 'g') AS JSON) END AS v
  FROM raw_items
)
"""

EXTRACT_RAW_SQL = (
    "WITH "
    + RAW_SQL
    + """
SELECT raw_id, playlist_source, v->>'$.track.id' AS id, v->>'$.track.name' AS name,
       v->>'$.track.artists[0].name' AS artist, v->>'$.track.artists[0].id' AS artist_id,
       v->>'$.track.album.name' AS album, v->>'$.track.album.id' AS album_id,
       v->>'$.track.album.release_date' AS release_date,
       TRY_CAST(v->>'$.track.duration_ms' AS INTEGER) AS duration_ms, TRY_CAST(v->>'$.track.popularity' AS INTEGER) AS popularity,
       coalesce(TRY_CAST(v->>'$.track.explicit' AS BOOLEAN), false) AS explicit,
       v->>'$.track.external_ids.isrc' AS isrc, TRY_CAST(v->>'$.added_at' AS TIMESTAMP) AS added_at, fetched_at
FROM j
WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.track.id') = 'VARCHAR' AND v->>'$.track.id' <> ''
"""
)

JSON_KEY_PROFILE_SQL = (
    "WITH "
    + RAW_SQL
    + """
SELECT list_sort(json_keys(v, '$.track')) AS key_set, count(*) AS items
FROM j WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.track') = 'OBJECT'
GROUP BY 1
"""
)


def snapshot_progress(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """Per list with a saved snapshot: how far the fetch got, against the landed pages.

    items = items in the snapshot, valid_items = those that become entries,
    remaining = the list total (largest total of its landed pages) minus
    next_offset, NULL when no page landed.
    """
    snaps = snapshots.select(
        F.regexp_extract(F.col("file_name"), r"^playlist_(.*)\.json$", 1).alias("playlist_source"),
        F.size("tracks").cast("long").alias("items"),
        F.size(F.filter("tracks", lambda it: is_valid_item(it))).cast("long").alias("valid_items"),
        F.col("next_offset").cast("int").alias("next_offset"),
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
        F.col("error"),
    )
    with_id = pages.withColumn("playlist_source", list_id_from_href(F.col("href")))
    landed = with_id.groupBy("playlist_source").agg(
        F.count_distinct("offset").alias("landed_pages"), F.max("total").alias("total")
    )
    return snaps.join(landed, "playlist_source", "left").select(
        "playlist_source", "items", "valid_items", "next_offset", "complete", "error",
        F.coalesce(F.col("landed_pages"), F.lit(0)).cast("long").alias("landed_pages"),
        F.col("total").cast("int").alias("total"),
        (F.col("total") - F.col("next_offset")).cast("int").alias("remaining"),
    )


SNAPSHOT_PROGRESS_SQL = r"""
WITH s AS (
  SELECT regexp_extract(file_name, '^playlist_(.*)\.json$', 1) AS playlist_source, CAST(len(tracks) AS BIGINT) AS items,
         CAST(len(list_filter(tracks, lambda x: x.track.id IS NOT NULL AND x.track.id <> '')) AS BIGINT) AS valid_items,
         next_offset, coalesce(complete, false) AS complete, error
  FROM fetch_snapshots
), l AS (
  SELECT regexp_extract(href, '/playlists/([^/?#]+)', 1) AS playlist_source, count(DISTINCT "offset") AS landed_pages, max(total) AS total
  FROM landed_pages GROUP BY 1
)
SELECT s.*, coalesce(l.landed_pages, 0) AS landed_pages, l.total, l.total - s.next_offset AS remaining
FROM s LEFT JOIN l ON s.playlist_source = l.playlist_source
"""
