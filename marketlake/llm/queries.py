"""Runnable jobs over a folder of corpus tables, one per operator.

Each takes a session and a folder that holds ``documents.parquet`` (and, where
a model is learned from ratings, ``labels.parquet``). Tokeniser files are read
from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (bpe, credentials, exact_dedup, language, licenses, line_quality,
                            near_dedup, packing, personal_data, quality, suffix_tree)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to train on."""
    return quality.graded_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise documents and pack them into training sequences with little padding."""
    return packing.packed_documents(table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return licenses.license_labels(table(spark, folder, "documents"))


def deduplicate_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which of each stays."""
    return exact_dedup.mark_copies(table(spark, folder, "documents"), columns=["doc_id"])


def scan_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return credentials.credential_report(table(spark, folder, "documents"))


def filter_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's lines and words, and whether it is mostly content."""
    return line_quality.filtered_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with a quarter of them held out of training."""
    return language.identify_languages(table(spark, folder, "documents"))


def deduplicate_nearly(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of word pairs are at least 80 % alike."""
    return near_dedup.near_duplicate_report(table(spark, folder, "documents"))


def scan_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(table(spark, folder, "documents"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again, with digests of both results."""
    return bpe.tokenized_documents(table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a suffix tree learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return suffix_tree.scored_documents(table(spark, folder, "documents"), held_out)
