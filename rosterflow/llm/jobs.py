"""Corpus jobs: each takes a session and the folder that holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import (brown, decontaminate, exact_dedup, language, line_dedup, near_dedup, packing,
                            quality, substring_dedup, tokens)
from rosterflow.llm.token_files import read_token_files, write_token_files
from rosterflow.llm.whitening import whiten
from rosterflow.sources.store import new_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a class-based language model of the corpus."""
    return brown.score_texts(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of at most 4096 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_file(), capacity=4096)
    return packing.pack(pieces, capacity=4096)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    return tokens.count_tokens(_table(spark, folder, "documents"), tokenizer_file(), limit=2048)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text up to white space."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned from the labelled documents."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word runs."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle=4, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in 200-byte strings that also start elsewhere in the corpus."""
    return substring_dedup.remove_repeats(_table(spark, folder, "documents"), length=200).drop("kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item."""
    return decontaminate.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and web page; ``doc_id`` or ``page_id`` tells which it is."""
    none = F.lit(None)
    docs = _table(spark, folder, "documents").select(
        "doc_id", none.cast("long").alias("page_id"), "text", F.col("lang").alias("declared"),
        none.cast("string").alias("suffix"), F.col("source").alias("host"))
    pages = language.page_evidence(_table(spark, folder, "pages")).select(
        none.cast("long").alias("doc_id"), "page_id", "text", "declared", "suffix", "host")
    return language.identify(docs.unionByName(pages), ["doc_id", "page_id"])


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus, at least nearly."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as files, and tell from these where each document lies."""
    files = new_path(spark, "token_files")
    write_token_files(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), files, end_id=0)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the four directions in which the embeddings vary most, scaled to variance one."""
    return whiten(_table(spark, folder, "embeddings"), components=4)
