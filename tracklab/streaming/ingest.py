"""Restartable ingest of landed page files.

Each page file is read once (the file source's log in the checkpoint), a
page landed again under another name is dropped by a streaming
de-duplication on (list id, offset) whose state is checkpointed too, and the
flattened entries are appended to the entries table by the Parquet file
sink, which commits each micro-batch exactly once. Stopping the query at any
point and starting it again from the same checkpoint therefore gives the
same rows, none lost and none twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.schemas import PAGE
from tracklab.sources.ingest import ENTRY_COLUMNS, flatten_item, is_valid_item, list_id_from_href


def page_stream(
    spark: SparkSession,
    landing_dir: str,
    fmt: str = "json",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    one_page_per_file: bool = True,
) -> DataFrame:
    """A stream of landed page files: JSON documents (one page each, or JSON lines), or Parquet rows of pages.

    JSON pages as the API sends them carry no file name or landing time; they
    are taken from the file's own metadata.
    """
    reader = spark.readStream.schema(PAGE)
    if fmt == "json":
        reader = reader.option("multiLine", one_page_per_file)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.format(fmt).load(landing_dir)
    if fmt == "json":
        meta = F.col("_metadata")
        pages = pages.withColumn("file_name", F.coalesce(F.col("file_name"), meta["file_path"])).withColumn(
            "landed_at", F.coalesce(F.col("landed_at"), meta["file_modification_time"].cast("timestamp_ntz"))
        )
    return pages


def stream_entries(pages: DataFrame) -> DataFrame:
    """Streaming transformation: replayed pages dropped, items validated and flattened."""
    with_id = pages.withColumn("playlist_source", list_id_from_href(F.col("href")))
    distinct = with_id.dropDuplicates(["playlist_source", "offset"])
    items = distinct.select("playlist_source", "offset", F.posexplode("items").alias("_i", "item")).select(
        "playlist_source", (F.col("offset") + F.col("_i")).cast("int").alias("position"), "item"
    )
    entries = items.filter(is_valid_item(F.col("item"))).select("playlist_source", "position", *flatten_item(F.col("item")))
    return entries.withColumn("fetched_at", F.current_timestamp().cast("timestamp_ntz"))


def incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    fmt: str = "json",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    one_page_per_file: bool = True,
):
    """Process every page file landed so far (and only those), appending entries to ``table``.

    Runs with an available-now trigger: it drains what has landed and
    stops, so it can be scheduled like a batch job and resumes where it left
    off. Returns the streaming query.
    """
    entries = stream_entries(page_stream(spark, landing_dir, fmt, file_glob, max_files_per_trigger, one_page_per_file))
    q = (
        entries.select(*ENTRY_COLUMNS, "fetched_at")
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        q.awaitTermination()
    return q


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The entries appended so far (only committed micro-batches are visible)."""
    return spark.read.parquet(table)
