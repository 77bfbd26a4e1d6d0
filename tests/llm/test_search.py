"""Ranked search against scores computed text by text."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from sparkfold.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def rank(docs, items, top):
    """(item, rank, doc, score) by definition; items and docs are lists of (id, text)."""
    found = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    joined = {}
    for item, text in items:
        joined.setdefault(item, set()).update(terms(text))
    for item, wanted in joined.items():
        scores = []
        for doc, present in found:
            m = 50 + (50 * len(present) * n_docs) // max(n_terms, 1)
            score = 0
            for term in wanted & set(present):
                df, tf = sum(term in t for _, t in found), present.count(term)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * ((1_000_000_000 * tf) // (1000 * tf + 20 * m))
            if score:
                scores.append((-score, doc is None, doc))
        for place, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1):
            yield item, place, doc, -score


@pytest.mark.parametrize("per_scan", [2000, 3])
def test_ranks(spark, monkeypatch, per_scan):
    monkeypatch.setattr(search, "ITEMS_PER_SCAN", per_scan)
    chance = random.Random(3)
    vocabulary = ["a", "b1", "The", "the", "tHE", "é", "É", "ab", "abc", "c", "日本", "x" * 500, "2024"]

    def text(n):
        return "".join(chance.choice(vocabulary) + chance.choice([" ", "-", "\n", "_", ", ", "\x7f", "[]"]) for _ in range(n))

    docs = [(i, text(chance.randint(0, 40))) for i in range(300)]
    docs += docs[:40] + [(None, "the é"), (None, None), (-5, ""), (2**62 + 1, "the é"), (2**62, "the é")]
    docs += [(400 + i, "copied text of the 日本") for i in range(60)] + [(999, "abc " * 50_000)]
    items = [(i, text(chance.randint(0, 6))) for i in range(8)]
    items += [(3, "abc the"), (None, "日本 é"), (20, None), (21, "unseen"), (22, "copied 日本")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x"))
    found = search.search(frame.repartition(5), spark.createDataFrame(items, "item_id long, text string"), top=20)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rank(docs, items, 20), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs, items).collect() == []
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert search.search(docs, items.limit(0)).collect() == []
