"""Prepare a document corpus for training: five stages from raw documents to packed sequences.

Every stage takes what the one before kept. All but the last return the columns of ``documents``.
Stages decide by ``doc_id``: where rows share one, they go only if all of them are to go. Rows
without an id stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import jobs
from rosterflow.llm.decontaminate import contained_items
from rosterflow.llm.exact_dedup import exact_groups
from rosterflow.llm.language import identify
from rosterflow.llm.near_dedup import near_duplicates
from rosterflow.llm.packing import pack, token_pieces
from rosterflow.session import materialize


def _keep(docs: DataFrame, decisions: DataFrame, kept: str) -> DataFrame:
    """``docs`` without those for which no decision is true. Only the ids to drop are joined."""
    gone = decisions.groupBy("doc_id").agg(F.max(kept).alias("kept")).where("not kept").select("doc_id")
    return docs.join(materialize(gone), "doc_id", "left_anti").select(docs.columns)


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, such as those without any letters."""
    evidence = docs.select("doc_id", "text", F.col("lang").alias("declared"),
                           F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    return _keep(docs, identify(evidence, ["doc_id"]), "accepted")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with the same text up to white space.

    Rows repeated with the same id and text become one.
    """
    decisions = materialize(exact_groups(docs).select("doc_id", "kept"))
    once = _keep(docs, decisions, "kept")
    again = materialize(decisions.where("doc_id is not null").groupBy("doc_id").count().where("count > 1"))
    if again.isEmpty():
        return once
    repeated = once.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.join(again, "doc_id", "left_anti").unionByName(repeated)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _keep(docs, near_duplicates(docs), "kept")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = contained_items(docs, items).select("doc_id", F.lit(False).alias("kept"))
    return _keep(docs, found, "kept")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of at most 4096 tokens."""
    return pack(token_pieces(docs, jobs.tokenizer_file(), capacity=4096), capacity=4096)


STAGES = [
    ("language", in_known_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over ``documents``, storing each one's result for the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
