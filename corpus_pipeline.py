"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and returns documents
again; the last one returns where each piece of text lies in the sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millpond.llm.jobs import tokenizer_file
from millpond.llm.near_duplicates import find_near_duplicates
from millpond.llm.packing import pack_documents
from millpond.llm.quality import judge_quality
from millpond.llm.repeated_passages import remove_repeated_passages
from millpond.session import store_result
from millpond.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    verdict = judge_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(verdict.where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word shingles."""
    groups = find_near_duplicates(docs)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds; the character counts follow.  Repeated rows stay."""
    cut = remove_repeated_passages(docs).select("doc_id", "text").dropDuplicates(["doc_id"])
    return docs.drop("text", "n_chars").join(cut, "doc_id") \
        .selectExpr("doc_id", "text", "lang", "source", "cast(char_length(text) as bigint) as n_chars")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored, and its own copies deleted, before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_result(spark, lambda: stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
