"""The merge: every list folded into one deduplicated, ordered library.

The survivors of deduplication are numbered in merge order (name, artist,
id), cut into parts of at most ``limit`` tracks and, within a part, into
batches of ``batch_size``. The plan is an ordinary DataFrame: a dry run is
looking at it; writing is a separate step.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklab.functions import asc_last, default_names
from tracklab.operators.dedup import DEDUP_COLUMNS, MERGE_ORDER, survivors
from tracklab.operators.joins import materialise, small_side
from tracklab.plans.positions import with_position
from tracklab.sources.fs import scratch_dir

PLAN_SCHEMA = "position long, part int, part_name string, part_position int, batch int, id string, name string, artist string, album string"
PLAN_COLUMNS = [c.split(" ")[0] for c in PLAN_SCHEMA.split(", ")]


def _base_name(base_name: str | None) -> Column:
    return default_names()[0] if base_name is None else F.lit(base_name)


def part_name(part: Column, total: Column, limit: int, base_name: str | None = None) -> Column:
    """The base name, plus ' (Part k)' only when the plan has several parts."""
    base = _base_name(base_name)
    return F.when(total > limit, F.concat(base, F.lit(" (Part "), part.cast("string"), F.lit(")"))).otherwise(base)


def merge_plan(entries: DataFrame, limit: int = 10000, batch_size: int = 100, base_name: str | None = None) -> DataFrame:
    """The full plan: one row per track id with position, part, batch and the survivor's columns."""
    numbered = with_position(survivors(entries), MERGE_ORDER, total="_n")
    zero = F.col("position") - 1
    part = (F.floor(zero / limit) + 1).cast("int")
    part_position = (zero % limit).cast("int")
    return numbered.select(
        *DEDUP_COLUMNS,
        part.alias("part"),
        part_position.alias("part_position"),
        F.floor(part_position / batch_size).cast("int").alias("batch"),
        part_name(part, F.col("_n"), limit, base_name).alias("part_name"),
    )


def merge_library(
    entries: DataFrame, limit: int = 10000, batch_size: int = 100, base_name: str | None = None
) -> DataFrame:
    """The merged library: position, part, part name, position in part, batch, and track columns."""
    return merge_plan(entries, limit, batch_size, base_name).select(*PLAN_COLUMNS)


def write_parts(plan: DataFrame, out_dir: str) -> DataFrame:
    """Write each part as its own folder (``part=k``) of a new output folder, rows in position order.

    A part holds at most ``limit`` rows, so one task per part is bounded.
    Returns the report of what was written: part, name if the plan has one,
    tracks and folder.
    """
    plan.repartition("part").sortWithinPartitions("part", "position").write.partitionBy("part").parquet(out_dir)
    name = [c for c in ("part_name",) if c in plan.columns]
    written = plan.sparkSession.read.schema(plan.select("part", *name).schema).parquet(out_dir)
    counts = written.groupBy("part", *name).agg(F.count(F.lit(1)).alias("tracks"))
    return counts.withColumn("folder", F.concat(F.lit(f"{out_dir}/part="), F.col("part").cast("string")))


def read_parts(spark, out_dir: str, schema: str = PLAN_SCHEMA) -> DataFrame:
    """Read written parts back; no rows if none were written."""
    return spark.read.schema(schema).parquet(out_dir).select(*(c.split(" ")[0] for c in schema.split(", ")))


APPENDED_SCHEMA = "position long, part int, part_position int, id string, name string, artist string"


def append_new_tracks(entries: DataFrame, pages: DataFrame, limit: int = 10000) -> DataFrame:
    """Tracks of landed pages that the merged library lacks, placed after its last track; its last part is filled up first.

    A new track takes name and first artist from its item that sorts first.
    Nothing already merged moves.
    """
    merged = entries.select("id").distinct()
    track = F.explode("items.track").alias("t")
    first = F.struct(*(c for n in ("name", "artist") for c in (F.col(n).isNull().alias(f"no_{n}"), F.col(n))))
    landed = pages.select(track).select("t.id", "t.name", F.get("t.artists", F.lit(0))["name"].alias("artist")).filter("id != ''")
    fresh = landed.groupBy("id").agg(F.min(first).alias("f")).join(merged, "id", "left_anti").select("id", "f.name", "f.artist")
    numbered = with_position(fresh, MERGE_ORDER).withColumn("position", F.col("position") + F.lit(merged.count()))
    zero = F.col("position") - 1
    return numbered.select(
        "position", (F.floor(zero / limit) + 1).cast("int").alias("part"), (zero % limit).cast("int").alias("part_position"), "id", "name", "artist"
    )


def weighted_shuffle(entries: DataFrame, seed: int = 1) -> DataFrame:
    """The library in random order, in which a track comes next with a chance in proportion to its entries.

    Each id draws a waiting time that is exponential with its weight as the
    rate, from a hash of id and seed; the order of these times is the
    shuffle. The same seed and rows give the same order.
    """
    weighted = entries.groupBy("id").agg(F.count(F.lit(1)).alias("weight"))
    even = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    waiting = weighted.withColumn("_wait", -F.log(even) / F.col("weight"))
    return with_position(waiting, ["_wait", "id"]).select("position", "id", "weight")


def assign_parts(entries: DataFrame, limit: int = 10000, base_name: str | None = None) -> DataFrame:
    """One row per part: name, size and first and last position.

    Part sizes follow from the number of distinct ids alone, so this needs a
    distinct count, not the ordering.
    """
    n = entries.agg(F.count_distinct("id").alias("n"))
    k = F.explode(F.sequence(F.lit(1), F.ceil(F.col("n") / limit).cast("int")))
    parts = n.filter(F.col("n") > 0).select("n", k.alias("part"))
    first = (F.col("part") - 1) * limit + 1
    last = F.least(F.col("part") * limit, F.col("n"))
    multi = F.col("n") > limit
    base = _base_name(base_name)
    name = F.when(multi, F.concat(base, F.lit(" (Part "), F.col("part").cast("string"), F.lit(")"))).otherwise(base)
    return parts.select(
        F.col("part").cast("int").alias("part"),
        name.alias("part_name"),
        (last - first + 1).cast("long").alias("tracks"),
        first.cast("long").alias("first_position"),
        last.cast("long").alias("last_position"),
    )


def assign_batches(entries: DataFrame, limit: int = 10000, batch_size: int = 100) -> DataFrame:
    """Ordered batches of track ids within each part; each batch holds at most batch_size ids."""
    plan = merge_plan(entries, limit, batch_size, base_name="")
    g = plan.groupBy("part", "batch").agg(F.array_sort(F.collect_list(F.struct("position", "id"))).alias("_b"))
    return g.select(
        "part", "batch", F.transform("_b", lambda x: x["id"]).alias("ids"), F.size("_b").cast("int").alias("size")
    )


def dedup_sample(entries: DataFrame, k: int = 20) -> DataFrame:
    """The first k survivors in merge order, for a preview; a top-k, no full sort."""
    order = [asc_last(c) for c in MERGE_ORDER]
    top = survivors(entries).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), "id", "name", "artist")


def latest_progress(progress: DataFrame, target_name: str) -> DataFrame:
    """The newest progress row of each part of one target (exact name)."""
    w = Window.partitionBy("part").orderBy(F.col("updated_at").desc())
    mine = progress.filter(F.col("target_name") == F.lit(target_name))
    return mine.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def default_target(progress: DataFrame) -> str | None:
    """The target whose progress was updated last (ties by name)."""
    row = progress.orderBy(F.col("updated_at").desc(), F.col("target_name")).select("target_name").limit(1).collect()
    return row[0][0] if row else None


def _delivered(planned: Column) -> Column:
    return (
        F.when(F.col("complete") == F.lit(True), planned)
        .when(F.col("tracks_added").isNotNull(), F.least(F.col("tracks_added").cast("long"), planned))
        .otherwise(F.lit(0).cast("long"))
    )


def pending_writes(entries: DataFrame, progress: DataFrame, target_name: str, limit: int = 10000) -> DataFrame:
    """Per part of the plan: tracks planned, delivered per the progress log, and remaining."""
    parts = assign_parts(entries, limit, base_name="").select("part", F.col("tracks").alias("planned"))
    p = latest_progress(progress, target_name).select("part", "tracks_added", "complete")
    j = parts.join(p, "part", "left")
    delivered = _delivered(F.col("planned"))
    return j.select("part", "planned", delivered.alias("delivered"), (F.col("planned") - delivered).alias("remaining"))


def resumable_export(
    entries: DataFrame, progress: DataFrame, target_name: str, limit: int = 10000, batch_size: int = 100
) -> DataFrame:
    """Plan rows still to deliver to a target, given its progress log.

    A part marked complete is done; otherwise its first ``tracks_added``
    rows (by position in the part) are delivered already.
    """
    plan = merge_plan(entries, limit, batch_size, base_name="")
    p = latest_progress(progress, target_name).select("part", "tracks_added", "complete")
    j = plan.join(p, "part", "left")
    done = F.when(F.col("complete") == F.lit(True), F.lit(limit)).otherwise(F.coalesce(F.col("tracks_added"), F.lit(0)))
    return j.filter(F.col("part_position") >= done).select(
        F.lit(target_name).alias("target_name"), "part", "part_position", "batch", "id"
    )


def deliver(pending: DataFrame, target_dir: str, progress_dir: str, updated_at: dt.datetime | None = None, run_id: str | None = None) -> str:
    """Send pending rows batch by batch, logging progress after each; returns the run id.

    All parts send their first batch side by side, then their second, and so
    on, so there are as many steps as a part has batches, however many parts
    there are. Once a step's rows are written, a progress row for each part
    follows, with the run id and batch. The last batch of a part marks it
    complete. Each run writes a folder of its own (``run=<id>/part=k/batch=b``):
    rows whose progress was never logged are ignored by ``delivered_rows``. A
    run stopped midway has logged all steps but the last, and a rerun computes
    ``pending`` from the log and so sends only the rest.

    ``updated_at`` sets the clock at the start, by default to the present.
    """
    spark = pending.sparkSession
    run, started = run_id or uuid.uuid4().hex, dt.datetime.now()
    ends = small_side(materialise(pending.groupBy("part").agg(F.max("batch").alias("last_batch"))))
    staged = scratch_dir(spark, "staged-batches")
    rows = pending.select("target_name", "part", "batch", "part_position", "id")
    rows.repartition("batch").write.partitionBy("batch").parquet(staged)
    batches = sorted(r["batch"] for r in rows.select("batch").distinct().collect())
    # Each part gets a file of its own in each step; all cores write them side by side.
    tasks = spark.sparkContext.defaultParallelism
    for batch in batches:
        step = spark.read.schema(rows.drop("batch").schema).parquet(f"{staged}/batch={batch}").withColumn("batch", F.lit(batch).cast("int"))
        step.repartition(tasks, "part").sortWithinPartitions("part", "part_position").write.mode("append").partitionBy("part", "batch").parquet(f"{target_dir}/run={run}")
        stamp = (updated_at or started) + (dt.datetime.now() - started)
        sent = step.groupBy("target_name", "part", "batch").agg((F.max("part_position") + 1).cast("int").alias("tracks_added"))
        sent.join(ends, "part").select(
            "target_name", F.col("part").cast("int").alias("part"), "tracks_added", F.lit(stamp).cast("timestamp_ntz").alias("updated_at"),
            (F.col("batch") == F.col("last_batch")).alias("complete"), F.lit(None).cast("string").alias("error"), F.lit(run).alias("run_id"), "batch",
        ).coalesce(1).write.mode("append").parquet(progress_dir)
    return run


def delivered_rows(spark, target_dir: str, progress_dir: str) -> DataFrame:
    """The rows delivered to a target: per (part, batch) those of the first run whose progress was logged."""
    target = spark.read.parquet(target_dir)
    log = spark.read.parquet(progress_dir)
    w = Window.partitionBy("part", "batch").orderBy(F.col("updated_at").asc(), F.col("run_id").asc())
    first = log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(
        F.col("run_id").alias("run"), "part", "batch"
    )
    return target.join(first, ["run", "part", "batch"], "left_semi").select("target_name", "part", "batch", "part_position", "id")


# Oracle SQL (DuckDB). The plan as a CTE: survivors numbered in merge order.
_PLAN_SQL = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS LAST, artist ASC NULLS LAST,
      added_at DESC NULLS LAST, artist_id ASC NULLS LAST, album ASC NULLS LAST, album_id ASC NULLS LAST,
      release_date ASC NULLS LAST, duration_ms ASC NULLS LAST, popularity ASC NULLS LAST,
      explicit ASC NULLS LAST, isrc ASC NULLS LAST, playlist_source ASC NULLS LAST, fetched_at ASC NULLS LAST) AS rn
  FROM playlist_entries
), plan AS (
  SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, artist ASC NULLS LAST, id ASC) AS position, id, name, artist, album
  FROM ranked WHERE rn = 1
), planned AS (
  SELECT *, CAST((position - 1) // 10000 + 1 AS INTEGER) AS part, CAST((position - 1) % 10000 AS INTEGER) AS part_position,
         CAST(((position - 1) % 10000) // 100 AS INTEGER) AS batch
  FROM plan
)
"""

_BASE_NAME_SQL = "'Master Library ' || strftime(current_date, '%Y-%m-%d')"

MERGE_LIBRARY_SQL = (
    "WITH "
    + _PLAN_SQL
    + f"""
SELECT position, part,
       CASE WHEN (SELECT count(*) FROM plan) > 10000 THEN {_BASE_NAME_SQL} || ' (Part ' || CAST(part AS VARCHAR) || ')'
            ELSE {_BASE_NAME_SQL} END AS part_name,
       part_position, batch, id, name, artist, album
FROM planned
"""
)

ASSIGN_PARTS_SQL = (
    "WITH "
    + _PLAN_SQL
    + f"""
SELECT part,
       CASE WHEN (SELECT count(*) FROM plan) > 10000 THEN {_BASE_NAME_SQL} || ' (Part ' || CAST(part AS VARCHAR) || ')'
            ELSE {_BASE_NAME_SQL} END AS part_name,
       count(*) AS tracks, min(position) AS first_position, max(position) AS last_position
FROM planned GROUP BY part
"""
)

ASSIGN_BATCHES_SQL = (
    "WITH "
    + _PLAN_SQL
    + """
SELECT part, batch, list(id ORDER BY position) AS ids, CAST(count(*) AS INTEGER) AS size FROM planned GROUP BY part, batch
"""
)

DEDUP_SAMPLE_SQL = "WITH " + _PLAN_SQL + "SELECT position, id, name, artist FROM plan WHERE position <= 20"

# The target of the progress log updated last, and the newest row per part of it.
_PROGRESS_SQL = """
tgt AS (SELECT target_name FROM write_progress ORDER BY updated_at DESC, target_name ASC LIMIT 1),
prog AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY updated_at DESC) AS r
                 FROM write_progress WHERE target_name = (SELECT target_name FROM tgt)) WHERE r = 1
)
"""

PENDING_WRITES_SQL = (
    "WITH "
    + _PLAN_SQL
    + ","
    + _PROGRESS_SQL
    + """,
parts AS (SELECT part, count(*) AS planned FROM planned GROUP BY part),
d AS (
  SELECT parts.part, planned,
         CASE WHEN prog.complete THEN planned WHEN prog.tracks_added IS NOT NULL THEN least(prog.tracks_added, planned) ELSE 0 END AS delivered
  FROM parts LEFT JOIN prog ON parts.part = prog.part
)
SELECT part, planned, delivered, planned - delivered AS remaining FROM d
"""
)

RESUMABLE_EXPORT_SQL = (
    "WITH "
    + _PLAN_SQL
    + ","
    + _PROGRESS_SQL
    + """
SELECT (SELECT target_name FROM tgt) AS target_name, p.part, p.part_position, p.batch, p.id
FROM planned p LEFT JOIN prog ON p.part = prog.part
WHERE coalesce(prog.complete, false) = false AND p.part_position >= coalesce(prog.tracks_added, 0)
"""
)

APPEND_NEW_TRACKS_SQL = """
WITH t AS (SELECT item.track.id AS id, item.track.name AS name, item.track.artists[1].name AS artist FROM (SELECT unnest(items) AS item FROM landed_pages)),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, artist NULLS LAST) AS rn FROM t
      WHERE id <> '' AND id NOT IN (SELECT id FROM playlist_entries)),
p AS (SELECT (SELECT count(DISTINCT id) FROM playlist_entries) + row_number() OVER (ORDER BY name NULLS LAST, artist NULLS LAST, id) AS position, id, name, artist
      FROM r WHERE rn = 1)
SELECT position, CAST((position - 1) // 10000 + 1 AS INTEGER) AS part, CAST((position - 1) % 10000 AS INTEGER) AS part_position, id, name, artist FROM p
"""
