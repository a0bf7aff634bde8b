"""Turns raw documents into packed training sequences: filter, deduplicate, decontaminate, pack.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, source_dir)`` and returns the
documents it keeps, with the columns of ``documents``; the last returns packed pieces. ``run``
writes each stage's result as Parquet and reads it back as the next one's input, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontaminate import drop_leaks
from starmart.llm.joins import stored
from starmart.llm.line_dedup import drop_frequent_lines
from starmart.llm.minhash import drop_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.quality import keep_good


def drop_bad(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes documents that the trained filter takes for junk or abuse."""
    return keep_good(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes long lines that five or more documents share from all but one of them."""
    return drop_frequent_lines(docs, replace=True).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of which 80 % of all five-word runs are common."""
    return drop_near_duplicates(docs, shingle=5, percent=80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes documents that contain at least half of a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the remaining documents into sequences of 4096 tokens, with their token ids. Workers keep the
    memory of all stages, so fewer words are remembered than where packing runs alone."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), known_words=300_000)


STAGES = [
    ("quality filter", drop_bad),
    ("line deduplication", drop_shared_lines),
    ("near duplicates", drop_copies),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in turn, from the table ``documents`` to packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
