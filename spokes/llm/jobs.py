"""Corpus jobs over a data folder: each reads whole tables and returns one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm import decontaminate, language_id, license_scan, line_rules, personal_data, piece_encoding, rule_classifier, secret_scan, set_join, suffix_dedup, vector_codes
from spokes.sources.tables import read_table


def _held_out() -> Column:
    """Rows that no model learns from: a fixed quarter of the documents."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of distinct 5-word shingles and the smallest document of its
    group of near copies (Jaccard similarity of 0.75 or more, directly or through others)."""
    return set_join.similar_groups(read_table(spark, sf_dir, "documents"))


def fit_language_filters(documents: DataFrame) -> language_id.LanguageFilters:
    return language_id.fit(documents.where(F.col("doc_id").isNotNull() & ~_held_out()))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from the labelled documents outside the held-out quarter."""
    documents = read_table(spark, sf_dir, "documents")
    found = language_id.predict(documents, fit_language_filters(documents))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats 13-word windows of benchmark items, and which items."""
    hits = decontaminate.benchmark_hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return hits.select(
        "doc_id",
        F.col("n_words"),
        F.col("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _joined(spans: Column, kinds: tuple[str, ...]) -> Column:
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's secrets by kind and position, with a digest of those of a known form."""
    found = secret_scan.find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    number = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] < 3), secret_scan.KINDS), 256).alias("base_sha256"),
        _joined(F.col("secrets"), secret_scan.KINDS).alias("spans"),
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to the document's text."""
    pieces = piece_encoding.load_pieces()
    both = piece_encoding.decode(piece_encoding.encode(read_table(spark, sf_dir, "documents"), pieces), pieces)
    text = F.coalesce(F.replace("text", F.lit("▁"), F.lit(" ")), F.lit(""))
    return both.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", (F.col("decoded") == text).alias("restored"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in each document: exact places, and labels also of mistyped ones."""
    found = license_scan.find_notices(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_places").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("exact_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether its lines pass."""
    judged = line_rules.judge_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "n_lost_words")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality score, learned from the labels outside the held-out quarter."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~_held_out())
    scored = rule_classifier.predict(documents, rule_classifier.fit(documents, labels))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document by kind and position, with a digest of the known forms."""
    documents = read_table(spark, sf_dir, "documents")
    found = personal_data.find_personal_data(documents, *personal_data.fit_shapes(documents))
    known = F.filter("personal", lambda s: s["known"])
    number = lambda k: F.size(F.filter(known, lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[number(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)],
        F.sha2(_joined(known, personal_data.KINDS), 256).alias("base_sha256"),
        _joined(F.col("personal"), personal_data.KINDS).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without passages that earlier documents have."""
    cut = suffix_dedup.remove_repeats(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def vector_code_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector as eight one-byte codes in hexadecimal, with its own squared error, that of
    all vectors of its label, and a fingerprint of the codebooks."""
    coded, books = vector_codes.compress(read_table(spark, sf_dir, "embeddings"))
    # Errors are summed by label before they meet the vectors again.
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256")
    )
