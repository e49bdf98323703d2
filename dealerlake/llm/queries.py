"""One job per operator over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealerlake.llm import (bpe, chats, decontaminate, near_dups, packing, quality, secret_scan, shards, source_audit,
                            substrings, warc, wordpiece)
from dealerlake.session import read_table


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training text for every logged conversation that no longer one continues."""
    return chats.chat_texts(read_table(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.document_quality(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, and which of them one owner alone has."""
    return secret_scan.document_secrets(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat an earlier passage, and what is left."""
    return substrings.passage_digests(read_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all pages, archived, normalised and read back."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"))


def word_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pieces of every document, counted."""
    return wordpiece.piece_counts(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document shares with benchmark items."""
    return decontaminate.document_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, 16 shards."""
    return shards.shard_documents(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_dups.document_groups(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return bpe.token_digests(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document in the training sequences that they fill."""
    return packing.piece_digests(read_table(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and in which terms."""
    return source_audit.audit_sources(read_table(spark, data_dir, "documents"))
