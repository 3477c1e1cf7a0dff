"""Prepare a corpus for training: keep good documents, one of each group of near copies, without
personal values, mixed to target weights, as token ids.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written and read again as
the next one's docs. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.llm import jaccard_join, jobs, mixing, pieces, pseudonyms, quality
from tracklab.llm.batches import unused
from tracklab.sources import fs
from tracklab.sources.catalog import read_table

#: Bits of the table that marks documents with copies.
MARKS = 1 << 23


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    own = unused(docs, "own_quality_score")
    scored = quality.score_quality(docs.withColumnRenamed("quality_score", own), model)
    return scored.filter(F.col("quality_score") >= quality.THRESHOLD).drop("quality_score").withColumnRenamed(own, "quality_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id, or one without an id if none has any.

    A document is an id with a text: other texts under the same id are documents of their own, and of rows that repeat both, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    name = unused(docs, "document_key")
    groups = jaccard_join.similar_groups(docs.select(key.alias("doc_id"), "text")).withColumnRenamed("doc_id", name).checkpoint()
    surplus = groups.filter(F.col(name) != F.col("component_id")).select(name).distinct().checkpoint()
    repeated = groups.groupBy(name).count().filter("count > 1").select(name)
    # Most documents are neither, as a small table of marks shows, and stay where they are.
    bit, at, marks = F.pmod(F.xxhash64(name), F.lit(MARKS)), unused(docs, "marks_at"), unused(docs, "marks")
    place, shift = F.floor(bit / 64), (bit % 64).cast("int")
    marked = surplus.union(repeated).groupBy(place.alias(at)).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), shift)).alias(marks))
    named = docs.withColumn(name, key)
    named = named.withColumn(at, place).join(F.broadcast(marked.checkpoint()), at, "left")
    in_doubt = F.coalesce(F.call_function("shiftright", F.col(marks), shift) % 2 != 0, F.lit(False))
    once = named.filter(in_doubt).select(*docs.columns, name).join(surplus, name, "left_anti").dropDuplicates([name])
    return named.filter(~in_doubt).select(docs.columns).union(once.select(docs.columns))


def hide_personal_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    hidden = pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources does."""
    whole = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    return mixing.repeat_documents(mixing.mix(whole)).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_documents(docs, jobs.piece_model())


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("personal values", hide_personal_values),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one makes."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fs.scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
