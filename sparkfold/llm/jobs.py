"""Corpus jobs over the ``documents`` table: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import (
    chat,
    decontamination,
    licenses,
    manifest,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeats,
    sanitise,
    search,
    secrets,
    tokens,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    labels = _table(spark, tables_dir, "labels")
    judged = quality.judge(_table(spark, tables_dir, "documents"), labels)
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    benchmark = _table(spark, tables_dir, "benchmark")
    return decontamination.leaked_documents(_table(spark, tables_dir, "documents"), benchmark)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, and its source's target."""
    return mixing.describe_mix(_table(spark, tables_dir, "documents"))


def _listed(spans: Column, kinds: list[str]) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
    )


def _count_kind(spans: Column, number: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans to mask."""
    found = sanitise.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [
        _count_kind(F.col("entities"), number).alias(f"n_{kind}")
        for number, kind in enumerate(sanitise.PATTERNS)
    ]
    both = F.array_sort(F.concat("entities", "revealing"))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.col("entities"), sanitise.KINDS), 256).alias("base_sha256"),
        _listed(both, sanitise.KINDS).alias("spans"),
    )


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    counts = [
        _count_kind(F.col("known"), number).alias(f"n_{kind}")
        for number, kind in enumerate(secrets.KINDS[:3])
    ]
    both = F.array_sort(F.concat("known", "random"))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.col("known"), secrets.KINDS), 256).alias("base_sha256"),
        _listed(both, secrets.KINDS).alias("spans"),
    )


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def count_tokens(
    spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json"
) -> DataFrame:
    """Tokens of every document, with a tokenizer from the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    return tokens.count_tokens(_table(spark, tables_dir, "documents"), path)


def describe_formatted(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what is read back from the result, one row each."""
    read = chat.read_back(chat.format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = _table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates.group_near_duplicates(docs).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def pack_sequences(
    spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json", size: int = 4096
) -> DataFrame:
    """Where every piece of every document lies in the training sequences, and a checksum of its tokens.

    Each document is followed by the token 1. The tokenizer is a file in the folder that
    TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    pieces = packing.tokenize(_table(spark, tables_dir, "documents"), path, end_id=1, size=size)
    described = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(described, size)


def audit_documents(docs: DataFrame, received: Column) -> DataFrame:
    """The Merkle manifest of ``docs``, with a digest of each proof, and whether ``received`` fits it."""
    siblings = F.zip_with("before", "after", lambda before, after: F.concat(before, after))
    return manifest.audit(docs, received).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
