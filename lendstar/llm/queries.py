"""The text operators over a folder of tables.

Each function takes (spark, tables), reads ``documents`` and, where it learns,
``labels``, and returns one table over all documents.  Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.llm import (
    best_fit, divergence, filter_audit, jaccard, language, licenses, piece_counts, quality, sampled_pieces, simhash, token_matrices, toxicity, versions,
)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(parts: int) -> F.Column:
    """The part of the rows that a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def sampled_segmentation(spark: SparkSession, tables: str) -> DataFrame:
    """Sampled SentencePiece ids of each document, and whether they decode to its exact text.

    Columns: doc_id, piece_ids, n_pieces, exact.
    """
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    return sampled_pieces.encode_sampled(read(spark, tables, "documents"), model, check=True)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Documents packed into sequences of at most 1,024 ids, as one row per piece."""
    return best_fit.pack_documents(read(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json").read_text())


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, base rules and the learned verdict on each document's quality."""
    documents, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    return quality.judge_quality(documents, quality.fit_quality(documents, labels))


def license_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and fuzzily matched notices in each document."""
    return licenses.scan_licenses(read(spark, tables, "documents"))


def token_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as binary rows of 2,048 token ids with cumulative piece lengths."""
    return token_matrices.token_matrix_rows(read(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json").read_text())


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from two thirds of them.

    Columns: doc_id, held_out (not learned from), lang_pred, score.
    """
    documents = read(spark, tables, "documents")
    model = language.fit_language(documents.where(fold(3) != 1))
    found = language.identify_language(documents, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of each document, learned from three quarters of the labels.

    Columns: doc_id, held_out (not learned from), score, predicted.
    """
    documents = read(spark, tables, "documents")
    model = toxicity.fit_toxicity(documents, read(spark, tables, "labels").where(fold(4) != 2))
    found = toxicity.score_toxicity(documents, model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its group of near duplicates."""
    found = simhash.near_duplicates(read(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def piece_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The exact number of unigram pieces in each document."""
    return piece_counts.count_pieces(read(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model").read_bytes())


def version_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document and of a version with its second half replaced."""
    return versions.fingerprint_versions(read(spark, tables, "documents"))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far each source's wording lies from the other sources of its language, and its 200 most typical terms."""
    return divergence.divergence(read(spark, tables, "documents"))


def similar_text_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's number of distinct shingles of three words and the smallest
    doc_id of its group of texts that share 90 percent of theirs."""
    return jaccard.similar_sets(read(spark, tables, "documents"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five text filters removes per source, in all 120 orders."""
    return filter_audit.audit_filters(read(spark, tables, "documents"), read(spark, tables, "labels"))
