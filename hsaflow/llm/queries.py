"""Whole-table runs of the corpus operators: each reads the tables of a folder and returns one row per document.

Texts are reported as digests, so that results stay small and comparable.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hsaflow.llm import (benchmark_overlap, byte_digest, license_scan, pair_bpe, passage_attention, simhash_groups, source_mix,
                         suffix_repeats, tokenizer_alignment, toxic_terms, word_repeats)
from hsaflow.llm import quality_rules as rules
from hsaflow.llm.labelled import held_out
from hsaflow.session import job_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because a 20-word passage over them occurs earlier in the corpus."""
    cut = word_repeats.remove_repeated_words(documents(spark, data_dir), window=20)
    return cut.select("document.doc_id", "n_words", "n_removed",
                      F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because a 100-byte string over them occurs earlier in the corpus."""
    cut = suffix_repeats.remove_repeated_bytes(documents(spark, data_dir), length=100)
    return cut.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's BPE tokens, and a digest of the text they decode to.

    The vocabulary ``byte_bpe_50k.json`` is read from the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = pair_bpe.decode(pair_bpe.encode(documents(spark, data_dir), vocabulary), vocabulary)
    return decoded.select("document.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint over 4-word shingles and its group at 4 or fewer differing bits."""
    return simhash_groups.group_documents(documents(spark, data_dir), shingle_words=4, bits=4)


def source_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, with its source's target."""
    mixed = source_mix.mix(documents(spark, data_dir))
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def byte_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy and of the next document."""
    return byte_digest.edited_likeness(documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted properties of each document and whether it passes the quality rules."""
    table = documents(spark, data_dir)
    model = rules.fit(table, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return rules.judged(table, model).select("document.doc_id", *rules.COUNTS, "base_failed", "kept", "quality")


def passage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score from its passages; a fifth of the documents is held out from learning."""
    table = documents(spark, data_dir)
    net = passage_attention.fit(table, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return passage_attention.score_documents(table, net).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score from abusive terms; a fifth of the documents is held out from learning."""
    table = documents(spark, data_dir)
    model = toxic_terms.fit(table, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxic_terms.score_documents(table, model).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in the documents, one row per document and license."""
    return license_scan.find_notices(documents(spark, data_dir)).select("document.doc_id", "license", "first_word", "containment")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in a 10-word passage of a benchmark item, and the items they come from."""
    marked = benchmark_overlap.mark_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), window=10)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["first"])
    return marked.select("document.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                         (F.size("hits") > 0).alias("contaminated"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their pairs are in the corpus.

    The vocabularies ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` are read from the folder that TOKENIZER_DIR names.
    """
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    path = f"{job_dir(spark, 'token_links')}/{uuid.uuid4().hex}"
    aligned = tokenizer_alignment.align(documents(spark, data_dir).select("doc_id", "text"), a_path, b_path)
    digest = F.when(F.size("links") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned.select("document.doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links").write.parquet(path)
    counted = tokenizer_alignment.link_statistics(spark.read.parquet(path), tokenizer_alignment.pieces(b_path))
    links = F.size("links").cast("long")  # every group ends with one link
    return counted.select("doc_id", "n_a", "n_b", links.alias("n_groups"), links.alias("n_links"), "n_best", "count_sum", "groups_sha256")
