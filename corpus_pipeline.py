"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each is written as a table that the next one reads, so a
stage starts from finished work and can be run again alone.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds import workspace
from riskfeeds.llm import edit_windows, pattern_packing, pu_quality, secret_ownership, simhash_pivots, tables, tokens


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model scores under 0.5."""
    model = pu_quality.train(docs, tables.read(spark, sf_dir, "labels"))
    return docs.filter(pu_quality.quality(F.col("text"), model) >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash_pivots.keep_one_of_each(docs, workspace.new_folder(spark, "simhash"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return edit_windows.without_leaks(docs, tables.read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces live credentials in texts by a mark."""
    clean = secret_ownership.redact_secrets(docs, workspace.new_folder(spark, "secrets"))
    return clean.withColumn("n_chars", F.char_length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fills sequences of 2048 tokens with the documents."""
    return pattern_packing.fill_sequences(docs, tokens.default_tokenizer(), workspace.new_folder(spark, "packing"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, folder = tables.read(spark, sf_dir, "documents"), workspace.new_folder(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        docs = tables.written(stage(spark, docs, sf_dir), os.path.join(folder, f"{k}-{name.replace(' ', '-')}"))
    return docs
