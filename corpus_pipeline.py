"""From raw documents to shards for training, one stage after the other.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps; ``folder`` holds the side
tables. The last stage adds the shard and place of each document.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import decontaminate, language, mixing, sharding, simhash
from cohortlens.session import checkpoint_dir
from cohortlens.sources.tables import read_table

SHARDS = 8


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose words are in no known language, or without a letter if no language is known."""
    return language.drop_unidentified(docs, language.learn(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.take_mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents into shards by their ids."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written to the shared folder and read by the next."""
    out = os.path.join(checkpoint_dir(spark), "corpus-pipeline", uuid.uuid4().hex)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = os.path.join(out, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
