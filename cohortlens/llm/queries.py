"""The corpus operators applied to whole tables of a folder; each function takes ``(spark, folder)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (decontaminate, divergence, language, mixing, quality, sharding, simhash, surrogates, tokens,
                            toxicity)
from cohortlens.session import checkpoint_dir
from cohortlens.sources.tables import read_table

DOCUMENTS, BENCHMARK = "documents", "benchmark"
SHARDS = 8


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word and line counts, and whether the rules and the line labelling keep it."""
    docs = read_table(spark, folder, DOCUMENTS)
    return quality.judge(docs, quality.learn(docs, read_table(spark, folder, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the mix takes of it and the target of its source."""
    return mixing.mix_sources(read_table(spark, folder, DOCUMENTS)).select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every region of a document that repeats a benchmark passage, with the edits between the two."""
    return decontaminate.benchmark_matches(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, BENCHMARK))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard by its id, its place there, and its shard if one more were added."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, folder, DOCUMENTS).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    return sharding.assign_shards(sized, SHARDS)


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in the token files written from all documents.

    ``tokenizer`` is a tokenizer's path; without it, the default file in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(checkpoint_dir(spark), "token-files", uuid.uuid4().hex)
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    tokens.write_tokens(read_table(spark, folder, DOCUMENTS), path, tokenizer)
    return tokens.token_digests(tokens.read_tokens(spark, path))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the ids is held out from learning."""
    docs = read_table(spark, folder, DOCUMENTS).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language.learn(docs.filter("NOT held_out"))
    return language.identify(docs, model, carried=["doc_id", "held_out"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest document id of its near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, folder, DOCUMENTS))


def documents_with_surrogates(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document's text with its personal data replaced.

    ``key`` is the secret that the surrogates are drawn with; without it, the session's setting
    spark.cohortlens.surrogateKey, or else a key that anyone can look up here.
    """
    key = key or spark.conf.get("spark.cohortlens.surrogateKey", "cohortlens")
    return surrogates.replace_personal_data(read_table(spark, folder, DOCUMENTS), key)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that each of them prefers."""
    return divergence.audit_sources(read_table(spark, folder, DOCUMENTS))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the ids is held out from learning."""
    def held_out(table: DataFrame) -> DataFrame:
        return table.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)

    docs = held_out(read_table(spark, folder, DOCUMENTS))
    labels = held_out(read_table(spark, folder, "labels")).filter("NOT held_out")
    model = toxicity.learn(docs, labels, toxicity.learn_characters(docs))
    return toxicity.score_texts(docs, model, carried=["doc_id", "held_out"])
