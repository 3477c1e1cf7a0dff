"""Groups of tracks that sound alike, and features that a track can take from the same recording."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklab.operators.clusters import connected_labels, isrc_edges
from tracklab.operators.joins import materialise
from tracklab.schemas import FEATURE_COLUMNS

SOUND = ["tempo", "energy", "danceability", "valence", "acousticness", "instrumentalness"]
#: Share of tracks that may be nearer to another group's centre than to their own.
ALLOWED = 0.009


def _points(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Each listed track with features as a point, its measures scaled to mean 0 and deviation 1, unknown ones 0."""
    tracks = materialise(features.select(F.col("track_id").alias("id"), *SOUND).join(entries.select("id").distinct(), "id", "left_semi"))
    scale = tracks.agg(*(f(m).alias(f"{p}_{m}") for m in SOUND for p, f in (("mean", F.avg), ("dev", F.stddev_pop)))).first()
    scaled = [((F.col(m) - scale[f"mean_{m}"]) / scale[f"dev_{m}"] if scale[f"dev_{m}"] else F.lit(0.0)).alias(m) for m in SOUND]
    return materialise(tracks.select("id", *scaled).na.fill(0.0))


def _nearest(centres: list[list[float]]) -> Column:
    """(distance squared, group) of the nearest centre, ties to the smaller group."""
    squares = [sum(((F.col(m) - F.lit(c)) * (F.col(m) - F.lit(c)) for m, c in zip(SOUND, centre)), F.lit(0.0)) for centre in centres]
    return F.array_min(F.array(*(F.struct(s.alias("far"), F.lit(i).alias("group_no")) for i, s in enumerate(squares, 1))))


def _farthest(points: DataFrame, centres: list[list[float]]) -> list[float]:
    """The point that is farthest from its nearest centre."""
    row = points.agg(F.max(F.struct(_nearest(centres)["far"].alias("far"), *SOUND)).alias("p")).first()
    return [row["p"][m] for m in SOUND]


def sound_groups(entries: DataFrame, features: DataFrame, k: int = 8, seed: int = 1) -> DataFrame:
    """Split the library into k groups of similar sound: id and group_no, from 1.

    Spark's k-means finds the centres. They then move to the mean of their
    group until hardly a track is nearer to another's; each such round is one
    aggregation to at most k rows for each group. With no more than k
    different points each of these is a group.
    """
    points = _points(entries, features)
    different = [list(r) for r in points.select(*SOUND).distinct().limit(k + 1).collect()]
    if len(different) <= k:
        return points.select("id", (_nearest(different)["group_no"] if different else F.lit(1)).alias("group_no"))
    vectors = VectorAssembler(inputCols=SOUND, outputCol="features").transform(points)
    centres = [[float(x) for x in c] for c in KMeans(k=k, seed=seed, maxIter=100).fit(vectors).clusterCenters()]
    while len(centres) < k:
        centres.append(_farthest(points, centres))
    before, settled = centres, False
    while True:
        both = points.withColumn("old", _nearest(before)["group_no"]).withColumn("new", _nearest(centres)["group_no"])
        rows = both.groupBy("old", "new").agg(F.count(F.lit(1)).alias("n"), *(F.sum(m).alias(m) for m in SOUND)).collect()
        moved = sum(r["n"] for r in rows if r["old"] != r["new"])
        if settled and moved <= ALLOWED * sum(r["n"] for r in rows):
            return points.select("id", _nearest(before)["group_no"].alias("group_no"))
        sizes = {g: sum(r["n"] for r in rows if r["new"] == g) for g in range(1, k + 1)}
        # The centres of the groups as they are now. A group that lost all its points starts again far from the others.
        settled = all(sizes.values())
        means = [[sum(r[m] for r in rows if r["new"] == g) / n for m in SOUND] for g, n in sizes.items() if n]
        while len(means) < k:
            means.append(_farthest(points, means))
        before, centres = centres, means


def complete_features(entries: DataFrame, features: DataFrame) -> DataFrame:
    """The stored features, and those that listed tracks without any take from the same recording under another id.

    Ids are the same recording if recording codes link them, directly or
    through further ids. The relative fetched last gives its measures (ties:
    the smallest id); ``copied_from`` names it and is NULL in stored rows.
    """
    labels = connected_labels(isrc_edges(entries.filter("isrc != ''")))
    stored = features.select(*FEATURE_COLUMNS)
    latest = Window.partitionBy("label").orderBy(F.col("fetched_at").desc_nulls_last(), "track_id")
    donors = stored.join(labels.withColumnRenamed("id", "track_id"), "track_id").withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1")
    lacking = labels.join(stored.select(F.col("track_id").alias("id")), "id", "left_anti")
    copied = lacking.join(materialise(donors.withColumnRenamed("track_id", "copied_from").drop("_rn")), "label")
    return stored.withColumn("copied_from", F.lit(None).cast("string")).unionByName(copied.withColumnRenamed("id", "track_id").drop("label"))


# Oracle SQL (DuckDB): components of the codes by following links until nothing changes.
COMPLETE_FEATURES_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT id, isrc FROM playlist_entries WHERE isrc <> ''),
l AS (SELECT DISTINCT x.id AS a, y.id AS b FROM e x JOIN e y USING (isrc)),
r(a, b) AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b),
d AS (
  SELECT r.a, f.*, row_number() OVER (PARTITION BY r.a ORDER BY f.fetched_at DESC, f.track_id) AS rn
  FROM r JOIN track_features f ON f.track_id = r.b WHERE r.a NOT IN (SELECT track_id FROM track_features)
)
SELECT {", ".join(FEATURE_COLUMNS)}, NULL AS copied_from FROM track_features
UNION ALL SELECT a, {", ".join(FEATURE_COLUMNS[1:])}, track_id FROM d WHERE rn = 1
"""
