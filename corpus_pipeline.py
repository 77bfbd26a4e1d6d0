"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask and mix.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table. Each stage's result is
written as Parquet and read again before the next, so a lost executor never costs more than the
stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfold.llm import decontamination, mixing, near_duplicates, quality, sanitise
from sparkfold.llm.text import shared_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; cutoffs come from the ``labels`` table."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs, shingle=3, max_bits=2)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def personal_data_masking(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data and the words that reveal it."""
    return sanitise.mask_personal_data(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source, whole and repeated if need be, up to its target."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data masking", personal_data_masking),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = shared_table(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
