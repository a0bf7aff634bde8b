"""Each preparation step applied to the whole tables of one folder.

Every function takes ``(spark, source_dir)``. Results identify documents by ``doc_id`` and describe
what is left of a text by its length and SHA-256 digest, so that they stay small; the operators
themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontaminate import find_leaks
from starmart.llm.licenses import find_licenses
from starmart.llm.line_dedup import drop_frequent_lines
from starmart.llm.lm_score import score_documents
from starmart.llm.minhash import near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.piece_tokens import encode_documents
from starmart.llm.quality import score_quality
from starmart.llm.source_divergence import audit_sources
from starmart.llm.substring_dedup import drop_repeated_passages
from starmart.llm.suffix_dedup import drop_repeated_strings
from starmart.llm.token_alignment import align_tokens
from starmart.llm.vector_dedup import linked_vectors


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def digest(text: str, name: str = "kept_sha256") -> Column:
    return F.sha2(F.col(text).cast("binary"), 256).alias(name)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that documents name, with the line and the similarity to the customary notice."""
    return find_licenses(read(spark, source_dir, "documents"))


def documents_without_shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document when long lines found in five or more are kept in one only."""
    kept = drop_frequent_lines(read(spark, source_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", digest("text"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_documents(read(spark, source_dir, "documents"), vocabulary("word_bpe_49k.json"), capacity=4096, with_ids=False)


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain at least half of a benchmark item's words in shared passages."""
    return find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"), min_match=5, min_coverage=0.5)


def documents_of_good_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that the trained filter takes for neither junk nor abuse, with their score."""
    scored = score_quality(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"), train_docs=20_000)
    return scored.where(F.col("reject_score") < 0.5).select("doc_id", "reject_score")


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each document's words fit their surroundings, by a network trained on all documents."""
    return score_documents(read(spark, source_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without runs of 50 words that an earlier one has."""
    kept = drop_repeated_passages(read(spark, source_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", digest("text"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents of which 80 % of all four-word runs are common."""
    return near_duplicates(read(spark, source_dir, "documents"), shingle=4, percent=80)


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    kept = drop_repeated_strings(read(spark, source_dir, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", digest("text"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9 between neighbours."""
    return linked_vectors(read(spark, source_dir, "embeddings"), cosine=0.9)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = encode_documents(read(spark, source_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return encoded.select("doc_id", "n_tokens", digest("ids", "ids_sha256"), digest("decoded", "decoded_sha256"), "agrees")


def divergent_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each source of each language, the sources that differ most from it and its most typical terms."""
    return audit_sources(read(spark, source_dir, "documents"), min_docs=3, top=200)


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in each document."""
    return align_tokens(read(spark, source_dir, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
