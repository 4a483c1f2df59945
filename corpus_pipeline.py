"""From raw documents to token ids: five stages, each written as Parquet and read by the next.

Documents in no known language go, one document of each group of near copies stays, documents
that repeat benchmark passages go, secrets are blotted out, and what is left is encoded.
Each stage takes ``(spark, docs, sf_dir)``; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm import decontaminate, id_filter, jobs, language_id, piece_encoding, secret_scan, set_join
from spokes.sources.tables import read_table
from spokes.workspace import Scratch, run_folder, write_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the documents whose id is in ``dropped``; rows without an id stay."""
    ids = dropped.select(F.col("doc_id").cast("long").alias("doc_id")).dropna().distinct()
    return id_filter.without(docs, Scratch(docs.sparkSession, "dropped").write(ids, "ids"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text or letters, and those whose n-grams no known language has.
    Texts too short to have n-grams stay."""
    found = language_id.predict(docs, jobs.fit_language_filters(docs))
    return _without(docs, found.where((F.col("lang_pred") == "und") | ((F.col("score") == 0) & (F.col("n_grams") > 0))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return _without(docs, set_join.similar_groups(docs).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which 5% or more stands in benchmark items."""
    hits = decontaminate.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, hits.where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret in the texts by a mark, and counts their characters anew."""
    redacted = secret_scan.redact_secrets(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the text's SentencePiece ids."""
    return piece_encoding.encode(docs, piece_encoding.load_pieces()).select("doc_id", "piece_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the last one's result."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
