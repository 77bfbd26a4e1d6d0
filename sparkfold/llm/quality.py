"""Quality rules whose cutoff is chosen from labelled documents under a bounded risk.

A document's junk level is the worst of its ratios (symbols per word, repeated lines, ...). A
stricter cutoff rejects more junk, but also more good documents. Cutoffs are therefore tested on
documents labelled as good: a cutoff is accepted only if an exact binomial test shows that it
rejects less than the allowed share of good documents. One level for all ratios needs one test
per stratum, so a few hundred labels are enough to show that.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from sparkfold.llm.text import BLANKS, shared_table

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
]
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Ratios are compared in steps of 1/LEVELS; ratios of 1 and more share the last level.
LEVELS = 50
MIN_WORDS = 50


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``; all zero for NULL or blank texts."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(triples)) < len(triples):
        counts = Counter(triples)
        covered = 0
        for start, triple in enumerate(triples):
            if counts[triple] > 1:
                repeated += start + 3 - max(start, covered)
                covered = start + 3
    return (
        len(words),
        len(text) - _occurrences(data, BLANKS.encode()),
        _occurrences(data, SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        _occurrences(data, CAPITALS),
    )


def _occurrences(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


@pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(text: pd.Series) -> pd.DataFrame:
    """``measure`` for a text column, as a struct."""
    return pd.DataFrame([measure(t) for t in text], columns=MEASURES)


def failed_base(m: Column) -> Column:
    """Too short, or more than half of the words stand in repeated three-word windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def junk_level(m: Column) -> Column:
    """The level (0 to LEVELS) of a document's worst ratio.

    0 for documents that fail the base rules: no cutoff rejects them, as they are rejected anyway.
    """
    ratios = [
        (m["n_symbols"], m["n_words"]),
        (m["n_dup_lines"], m["n_lines"]),
        (m["n_repeat_words"], m["n_words"]),
        (m["n_capitals"], m["word_chars"]),
    ]
    worst = F.greatest(
        *(
            F.when(whole > 0, F.least(F.floor(part * LEVELS / whole), F.lit(LEVELS)))
            .otherwise(0)
            .cast("int")
            for part, whole in ratios
        )
    )
    return F.when(failed_base(m), 0).otherwise(worst)


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in log space."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1, dtype=float)
    steps = np.log((n - i + 1) / i) + math.log(p / (1 - p))
    logs = n * math.log1p(-p) + np.concatenate([[0.0], np.cumsum(steps)])
    top = logs.max()
    return min(1.0, float(np.exp(logs - top).sum() * math.exp(top)))


def strictest_level(counts: dict[int, int], max_share: float, error: float) -> int:
    """The lowest cutoff that is shown to reject at most ``max_share`` of the good documents.

    ``counts`` holds good documents by level. Cutoffs are tested from lenient to strict, and
    testing stops at the first that isn't significant, so the whole sequence keeps the error
    probability ``error`` without a further correction. LEVELS (nothing is rejected) if none is.
    """
    n, rejected, accepted = sum(counts.values()), 0, LEVELS
    for cutoff in range(LEVELS - 1, -1, -1):
        rejected += counts.get(cutoff + 1, 0)
        if rejected > n * max_share or binomial_cdf(rejected, n, max_share) > error:
            break
        accepted = cutoff
    return accepted


def choose_cutoffs(
    levels: DataFrame,
    labels: DataFrame,
    *,
    max_false_rejection: float = 0.02,
    error: float = 0.05,
) -> dict[str | None, int]:
    """The highest accepted junk level of every stratum, chosen from labelled good documents.

    ``levels`` has doc_id, stratum and the ``junk_level`` as level; ``labels`` has doc_id and
    quality (1 is good; a document with contradicting labels isn't used, nor are NULLs). With
    probability 1 - ``error``, the cutoff rejects at most ``max_false_rejection`` of the good
    documents of every stratum, NULL being one of them: the error is divided among the strata with labels.
    Strata whose labels can't show that for any cutoff are left out.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("q")).where("q = 1").select("doc_id")
    histogram = levels.join(good, "doc_id").groupBy("stratum", "level").count().collect()
    counts: dict[str | None, dict[int, int]] = defaultdict(dict)
    for row in histogram:
        counts[row["stratum"]][row["level"]] = row["count"]
    chosen = {
        s: strictest_level(c, max_false_rejection, error / len(counts)) for s, c in counts.items()
    }
    return {s: level for s, level in chosen.items() if level < LEVELS}


def passes(level: Column, stratum: Column, cutoffs: dict[str | None, int]) -> Column:
    """Whether the level isn't above the cutoff of the row's stratum, if it has one."""
    most = F.when(stratum.isNull(), F.lit(cutoffs.get(None, LEVELS)))
    entries = [F.lit(x) for s, c in cutoffs.items() if s is not None for x in (s, c)]
    if entries:
        most = most.otherwise(F.try_element_at(F.create_map(*entries), stratum))
    return level <= F.coalesce(most, F.lit(LEVELS))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, its measures, base_failed and kept.

    ``docs`` has doc_id, text and lang (the stratum). The texts are read once; the cutoffs are
    chosen from the stored measures. An empty table gives an empty result.
    """
    measured = shared_table(
        docs.select("doc_id", F.col("lang").alias("stratum"), measures("text").alias("m")),
        "quality-measures",
    )
    level = junk_level(F.col("m"))
    cutoffs = choose_cutoffs(measured.select("doc_id", "stratum", level.alias("level")), labels)
    return measured.select(
        "doc_id",
        "stratum",
        "m.*",
        failed_base(F.col("m")).alias("base_failed"),
        (~failed_base(F.col("m")) & passes(level, F.col("stratum"), cutoffs)).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns.

    The verdict needs only the row's own text and stratum, so the second pass measures the texts
    again instead of shuffling them into a join.
    """
    m = measures(F.col("text"))
    levels = docs.select("doc_id", F.col("lang").alias("stratum"), junk_level(m).alias("level"))
    cutoffs = choose_cutoffs(shared_table(levels, "quality-levels"), labels)
    return docs.where(~failed_base(m) & passes(junk_level(m), F.col("lang"), cutoffs))
