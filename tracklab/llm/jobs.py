"""Ready-to-run jobs over the corpus tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.llm import (
    collocations,
    fingerprints,
    jaccard_join,
    licenses,
    mixing,
    pieces,
    pseudonyms,
    quality,
    secrets,
    topk_search,
    toxicity,
    warc,
)
from tracklab.sources import fs
from tracklab.sources.catalog import read_table

#: Session setting that holds the secret of the pseudonyms. Set one of your own: who knows it can undo them.
KEY_SETTING = "spark.tracklab.pseudonym.key"
#: Piece model in the folder named by the environment variable TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, "tracklab")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def run_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymize(read_table(spark, tables_dir, "documents"), pseudonym_key(spark))


def run_topk_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors most like every twentieth vector, by exact integer inner product."""
    vectors = topk_search.quantized(read_table(spark, tables_dir, "embeddings"))
    return topk_search.search(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def run_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, with a check of decoding and of parity with the sentencepiece library."""
    return pieces.encode_documents(read_table(spark, tables_dir, "documents"), piece_model())


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near they are to an edited form and to the next document."""
    return fingerprints.fingerprint_documents(read_table(spark, tables_dir, "documents"))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of all documents and whether they are kept."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = quality.fit_quality(documents, read_table(spark, tables_dir, "labels"))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= quality.THRESHOLD).alias("kept"))


def run_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and expressions of all documents."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def run_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.75 of their runs of five words."""
    return jaccard_join.similar_groups(read_table(spark, tables_dir, "documents"))


def run_warc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: what each page's record says of its payload."""
    folder = fs.scratch_dir(spark, "warc")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    manifest = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of all documents. A fifth of them, by a checksum of the id, is never used to fit."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity(documents, labels)
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def run_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with weights 3, 1 and 2 takes of each document."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"), keep_text=False)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts, places and a digest."""
    return secrets.span_digests(secrets.scan_secrets(read_table(spark, tables_dir, "documents")))


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of two or three words in each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
