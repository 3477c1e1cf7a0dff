"""The stored library: typed tables in one folder, read with their declared schemas.

A table named ``t`` lives at ``<folder>/t.parquet`` (a file or a folder of
part files) or ``<folder>/t``. Reading with the declared schema means no
inference pass and a stable result type; Parquet column pruning and filter
pushdown then apply to every operator built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklab.schemas import AUDIO_FEATURES, TABLES, TRACKS
from tracklab.sources import fs


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    base = folder.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if fs.exists(spark, candidate):
            return candidate
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    path = table_path(spark, folder, name)
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a file stream finds a stored table: a folder, and the pattern its files' names match, if only some belong to the table.

    Streams watch folders, so a table that is a single file is named by the pattern.
    """
    path = table_path(spark, folder, name)
    if fs.is_dir(spark, path):
        return path, None
    parent, _, file = path.rpartition("/")
    return parent, file


def open_library(spark: SparkSession, folder: str, register_views: bool = True) -> dict[str, DataFrame]:
    """Open the entries and features tables; an absent table reads as empty.

    With ``register_views`` the two are also temporary views named
    ``tracks`` and ``audio_features`` (and by their stored names), for SQL.
    """
    out = {}
    for name, schema, view in (("playlist_entries", TRACKS, "tracks"), ("track_features", AUDIO_FEATURES, "audio_features")):
        path = table_path(spark, folder, name)
        df = spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], schema)
        out[name] = df
        if register_views:
            df.createOrReplaceTempView(view)
            df.createOrReplaceTempView(name)
    return out


def append_tracks(entries: DataFrame, table: str, fetched_at=None) -> None:
    """Append entries to the stored table, duplicates kept, stamping fetched_at."""
    from pyspark.sql import functions as F

    stamp = F.localtimestamp() if fetched_at is None else F.lit(fetched_at).cast("timestamp_ntz")
    cols = [c for c in TRACKS.fieldNames() if c != "fetched_at"]
    entries.select(*cols).withColumn("fetched_at", stamp).write.mode("append").parquet(table)


def union_sources(lists: dict[str, DataFrame], fetched_at=None) -> DataFrame:
    """Bag union of several lists' entries, each row tagged with its list id; repeats kept."""
    from pyspark.sql import functions as F

    stamp = F.localtimestamp() if fetched_at is None else F.lit(fetched_at).cast("timestamp_ntz")
    cols = [c for c in TRACKS.fieldNames() if c not in ("playlist_source", "fetched_at")]
    out = None
    for source, df in lists.items():
        tagged = df.select(*cols).withColumn("playlist_source", F.lit(source)).withColumn("fetched_at", stamp)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def describe_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names and types of a table, like DESCRIBE."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return spark.createDataFrame(rows, "col_name string, data_type string, nullable boolean")


def sql(spark: SparkSession, query: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run user SQL over the given tables, registered as views under their names.

    Values are bound as named parameters (``:name``), never pasted into the
    text, so quotes and wildcards in them are safe.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})


# An example of user SQL over both tables: entries, entries with features and mean energy per list.
LIST_ENERGY_SQL = """
SELECT e.playlist_source, count(*) AS entries, count(f.track_id) AS with_features, avg(f.energy) AS avg_energy
FROM playlist_entries e LEFT JOIN track_features f ON e.id = f.track_id
GROUP BY e.playlist_source
"""
