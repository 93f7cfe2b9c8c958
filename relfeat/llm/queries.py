"""Corpus jobs over a folder of Parquet tables.

Each function reads whole tables of ``data_dir`` and returns one row for each
document. Texts themselves are replaced by what the job finds out about them,
except where the job's result is a text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.llm import (alignment, collocations, decontamination, language_id, mixing, near_duplicates, quality, sharding,
                         simhash, surrogates, token_counts, toxicity)
from relfeat.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
ALIGNED_VOCABULARIES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOXIC_FROM = 0.7
SHARDS = 16


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Tokens of each document under a public vocabulary, to plan training budgets.

    The vocabulary file lies in ``vocabulary_dir``, by default the folder that
    TOKENIZER_DIR names.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a grammar learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    grammar = toxicity.train(docs.where(~held_out()).join(labels, "doc_id"))
    scored = toxicity.with_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), grammar)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    trees = language_id.train(docs.where(~held_out()))
    return language_id.with_language(docs.select("doc_id", held_out().alias("held_out"), "text"), trees)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mixture takes of each document, repetitions included, and where its copies stand in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    timed = mixing.with_training_times(docs).select("doc_id", "size", "source_size", "target", "times")
    return mixing.with_training_places(timed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"), "times", "places")


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str = "example key") -> DataFrame:
    """All documents with surrogates in place of personal data. Production runs pass a secret key."""
    return surrogates.with_surrogates(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return sharding.with_shard(docs, "doc_id", [1.0] * SHARDS).withColumn(
        "grown_shard", sharding.rendezvous_shard("doc_id", [1.0] * (SHARDS + 1)))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of each document and its number of links to other documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.with_duplicate_class(docs).select("doc_id", "class_id", "links")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.strongest_collocations(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """How two public tokenizers cut each document, to carry token statistics from one over to the other.

    The vocabulary files lie in ``vocabulary_dir``, by default the folder that TOKENIZER_DIR names.
    """
    paths = [os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_VOCABULARIES]
    return alignment.align_tokens(read_table(spark, data_dir, "documents"), *paths)


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document, and the documents it hangs together with."""
    return simhash.near_duplicate_components(read_table(spark, data_dir, "documents"))
