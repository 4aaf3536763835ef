"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtally.llm import (alignment, decontamination, license_scan, line_dedup, lm_scoring, merkle, mixing, packing,
                          quality_classifier, quality_rules, simhash, substring_dedup, token_counts)
from jobtally.llm.tables import read_table

# Grades of a document, worst first, read from its labels.
ABUSIVE, POOR, GOOD = range(3)
LEAST_CHANCE = 0.5  # of a good grade, for a document to be selected


def grades(labels: DataFrame) -> DataFrame:
    """Ratings ``doc_id, grade`` from the labels ``quality`` and ``toxic`` (0 or 1)."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, ABUSIVE).when(F.col("quality") == 0, POOR)
                         .when(F.col("quality") == 1, GOOD).alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the chance that it is good, and whether it is selected."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.train(docs, grades(read_table(spark, data_dir, "labels")), 3)
    return quality_classifier.score(docs, model, GOOD).withColumn("kept", F.col("tail_probability") >= LEAST_CHANCE)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat a line of an earlier document, and the rest's digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.clean(line_dedup.build_index(docs), docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    return simhash.simhash_components(read_table(spark, data_dir, "documents"), shingle_words=4, radius=4)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside passages of ten words or more shared with the benchmark, and items shared but for an edit."""
    found = decontamination.benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        "n_edited_items", F.sha2(F.array_join("edited_items", ","), 256).alias("edited_items_sha256"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024."""
    return packing.pack(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it passes its group's limits."""
    return quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document; a token across a line break counts where it begins."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], "first")
    return counted.withColumn("n_tokens", F.col("n_tokens").cast("long"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document beside its word-frequency score."""
    return lm_scoring.score_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat a passage of an earlier one, and the rest's digest."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, tried on a copy in which every other document lost its line breaks."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proved = merkle.build_manifest(read_table(spark, data_dir, "documents"), found=altered)
    return proved.withColumn("folded_root", merkle.folded_root("found_leaf")).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.translate("proof", ",;", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


SOURCE_WEIGHTS = (1, 2, 3)  # in turn, for the sources in order
MOST_REPEATS = 3


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Give the sources, in code point order with null last, the SOURCE_WEIGHTS in turn."""
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(SOURCE_WEIGHTS)
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), turn))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of the sources by weight takes, repeats counted."""
    docs = mixing.sized(read_table(spark, data_dir, "documents"))
    shares = mixing.targets(cycled_weights(mixing.source_sizes(docs)), MOST_REPEATS).checkpoint()
    return mixing.plan_copies(docs, shares).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and links between the tokens of two vocabularies in every document."""
    return alignment.align_tokens(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
