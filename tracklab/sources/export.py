"""Exports: deduplicated tracks as CSV, and the JSON report bundle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

# The flat track shape of the CSV export.
CSV_TRACK = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("artist", StringType()),
        StructField("album", StringType()),
        StructField("release_date", StringType()),
        StructField("duration_ms", IntegerType()),
        StructField("popularity", IntegerType()),
        StructField("explicit", BooleanType()),
    ]
)

# Quote with '"', escape quotes by doubling, keep surrounding spaces, allow line breaks in values.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(tracks: DataFrame, path: str) -> None:
    """Write the eight flat columns as a new CSV folder with a header; quotes, commas and line breaks are escaped."""
    tracks.select(*[f.name for f in CSV_TRACK.fields]).write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV folder back with the same types."""
    return spark.read.schema(CSV_TRACK).options(**_CSV_OPTIONS).csv(path)


def export_json(reports: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each report as a new JSON-lines folder under out_dir (NULL fields kept); returns name -> path."""
    paths = {}
    for name, df in reports.items():
        p = f"{out_dir}/{name}"
        df.write.option("ignoreNullFields", "false").json(p)
        paths[name] = p
    return paths


def nested_summary(spark: SparkSession, sections: dict[str, DataFrame], generated_at: dt.datetime | None = None) -> DataFrame:
    """One row whose fields are the one-row sections, as structs (scalar subqueries), plus the generation time."""
    stamp = generated_at or dt.datetime.now().replace(microsecond=0)
    fields = [df.select(F.struct(*df.columns)).scalar().alias(name) for name, df in sections.items()]
    return spark.range(1).select(*fields, F.lit(stamp.isoformat()).alias("generated_at"))
