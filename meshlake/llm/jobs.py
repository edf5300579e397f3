"""Corpus jobs over whole tables: each takes (spark, base_dir) and returns its result.

``base_dir`` holds the tables as ``<name>.parquet``; the tokenizer folder is named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.llm import (
    benchmark_leaks, language, licences, near_text, near_vectors, packing, personal_data, sharding, token_alignment, token_files, warc, word_model,
)
from meshlake.plans.storage import scratch_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the given one of several folds; one without an id does not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token-id files and read every document back by its key."""
    docs, folder = _table(spark, base_dir, "documents"), scratch_path(spark, "token-files")
    files = token_files.write_token_files(docs, folder, os.environ["TOKENIZER_DIR"])
    return token_files.read_token_files(files, folder, docs.select("doc_id"), with_ids=False).drop("ids")


def duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_vectors.near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, base_dir, "documents")
    held_out = _in_fold(3, 1)
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives and read their records back."""
    pages, folder = _table(spark, base_dir, "pages"), scratch_path(spark, "archives")
    archives = warc.write_archives(warc.mark_revisits(pages), folder, warc.train_dictionary(pages))
    return warc.read_archives(archives, folder, with_html=False).drop("html")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"], with_ids=False).drop("ids")


def personal_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the base spans, and all spans."""
    found = personal_data.with_personal_data(_table(spark, base_dir, "documents"), personal_data.fit_candidates(spark))

    def number(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, personal_data.KINDS),
        F.sha2(personal_data.spans_text(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        personal_data.spans_text(F.concat("base_spans", "added_spans")).alias("spans"),
    )


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_text.near_duplicates(_table(spark, base_dir, "documents"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known licences in every document."""
    return licences.find_licences(_table(spark, base_dir, "documents"), licences.known_licences(spark))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document under word statistics of six sevenths of them."""
    docs = _table(spark, base_dir, "documents")
    held_out = _in_fold(7, 2)
    scored = word_model.score_words(docs, word_model.learn_words(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def leaked_benchmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_leaks.benchmark_matches(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def token_correspondence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return token_alignment.align_tokens(_table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"])[0]


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to eight shards and read their places back, with the shard of each if there were nine."""
    docs, folder, tree = _table(spark, base_dir, "documents").select("doc_id", "text"), scratch_path(spark, "shards"), sharding.even_tree(8)
    sharding.write_shards(docs, tree, folder)
    text = F.coalesce(F.col("document.text"), F.lit("")).cast("binary")
    key = sharding.document_key(F.col("document.doc_id"), F.col("document.text"))
    return sharding.read_shards(
        spark, folder, docs.schema, F.col("document.doc_id").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), sharding.shard_of(key, sharding.add_shard(tree)).alias("grown_shard"),
    )
