"""Prepare a corpus for training: from raw documents to token sequences, in five stages.

Each stage takes the documents that the one before kept. `run` writes every
stage's result as Parquet in the cluster's shared folder and reads it back, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from hsaflow.llm.pair_bpe import encode
from hsaflow.llm.quality_rules import kept_documents
from hsaflow.llm.simhash_groups import one_per_group
from hsaflow.llm.source_mix import mixed_documents
from hsaflow.llm.suffix_repeats import without_repeated_bytes
from hsaflow.session import job_dir


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return kept_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs, shingle_words=4, bits=4)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes and more that occur earlier in the corpus."""
    return without_repeated_bytes(docs, length=100)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources reach their target shares; a document may come twice."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    encoded = encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select("document.doc_id", "document.lang", "document.source", "ids")


STAGES = [
    ("quality rules", reject_poor),
    ("near-duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the token sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{job_dir(spark, 'corpus_pipeline')}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
