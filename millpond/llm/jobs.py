"""The corpus jobs: each applies one operator to a whole table and returns one row per item.

Every job takes ``(spark, data_dir)``; texts and token ids come back as digests,
so that results stay small and can be compared.  Tokenizer files are looked up
in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.llm import (near_duplicates, near_vectors, packing, piece_encoding, piece_lengths, quality, repeated_passages,
                          repeated_strings, secrets, sequences, source_divergence, spelling_variants)
from millpond.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Arrow token sequences, read them back and fingerprint each document."""
    files = sequences.write_token_files(read_table(spark, data_dir, "documents"),
                                        tokenizer_file("byte_bpe_50k.json"))
    return sequences.read_token_documents(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that an earlier document holds; kept words are fingerprinted."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    kept_words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "), F.lit(" "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256"))


def string_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte strings that also start earlier; the remaining bytes are fingerprinted."""
    return repeated_strings.remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their two-word shingles."""
    return near_duplicates.find_near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count text features of all documents and apply the base rules and the certified cutoffs."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedy word pieces of all documents."""
    return piece_lengths.count_word_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to SentencePiece ids and fingerprint the ids and the text they decode to."""
    return piece_encoding.encode_documents(read_table(spark, data_dir, "documents"),
                                           tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of equal label with a cosine of at least 0.93."""
    return near_vectors.link_near_vectors(read_table(spark, data_dir, "embeddings"))


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the words of all sources of a language with each other and with the whole language."""
    return source_divergence.audit_sources(read_table(spark, data_dir, "documents"))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rare spellings in all documents to frequent words; one word in 199 loses a letter first, as a test of recall."""
    return spelling_variants.group_spellings(read_table(spark, data_dir, "documents"), drop_letter_in=199)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of all documents: counts by kind, and where they are."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    place = "s -> concat_ws(':', s.kind, s.start, s.end)"
    return found.selectExpr(
        "doc_id", *[f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as bigint) as n_{kind}" for kind in secrets.KINDS[:3]],
        f"sha2(array_join(transform(filter(secrets, s -> s.kind <> 'guess'), {place}), ','), 256) as base_sha256",
        f"array_join(transform(secrets, {place}), ',') as spans")
