"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and returns what it keeps of ``docs``; all but the last return
the columns of the documents table. ``run`` applies them in order and writes each result, so a later
stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meshlake.llm import benchmark_leaks, language, near_text, packing, personal_data
from meshlake.plans.storage import scratch_path

# Least similarity, in percent, of two documents of which only one is trained on.
NEAR_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every language of the corpus."""
    return language.in_known_languages(docs, language.fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, linked by a similarity of 0.8 or more."""
    copies = near_text.near_duplicates(docs, NEAR_PERCENT).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.without_personal_data(docs, personal_data.fit_candidates(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into training sequences: one row per piece, with its token ids."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
