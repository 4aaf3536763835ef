"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage before it
kept; all but the last return the columns of ``documents``. ``run`` writes each stage's result as
Parquet in the shared folder that ``spark.checkpoint.dir`` names and reads it again, so a lost
executor or a failed stage never repeats the stages before it.

Documents need ``doc_id`` and ``text``; other columns pass through all stages but the last. An empty
table stays empty, and repeated rows, null texts and null ids are treated as each operator says.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtally.llm import decontamination, line_dedup, packing, quality_classifier, queries, simhash
from jobtally.llm.tables import read_table
from jobtally.session import remove_dir, run_dir

LEAST_ITEM_WORDS = 8  # shorter benchmark items are phrases that any document may hold


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, doesn't expect to be good."""
    model = quality_classifier.train(docs, queries.grades(read_table(spark, data_dir, "labels")), 3)
    return quality_classifier.keep(docs, model, queries.GOOD, queries.LEAST_CHANCE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents that lose their whole text by it.

    Null and empty texts lose nothing and stay. ``n_chars``, where there is one, follows the text.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    cleaned = line_dedup.clean(line_dedup.build_index(docs), docs.select("doc_id", "text", others))
    left = cleaned.where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    kept = {c: F.col("others")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in kept:
        kept["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*[kept[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with SimHash fingerprints at most four bits apart."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or all but one of them.

    An item of eight or nine words must stand there as a whole; shorter ones drop nothing.
    """
    items = read_table(spark, data_dir, "benchmark").where(F.size(decontamination.words()) >= LEAST_ITEM_WORDS)
    found = decontamination.benchmark_matches(docs, items)
    return docs.join(found.where("contaminated or n_edited_items > 0").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay out the remaining documents' tokens in sequences of 1024."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences' pieces.

    Each stage's copy of the corpus is removed as soon as the next stage's is written.
    """
    docs, before = read_table(spark, data_dir, "documents"), None
    for _, stage in STAGES:
        folder = run_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before:
            remove_dir(spark, before)
        before = folder
    return docs
