"""Find secrets in texts: by pattern, and by how random a string looks.

Two character-level Markov models, one of random strings and one of ordinary identifiers, score
every long string. The logarithm of the ratio of the two likelihoods decides. Both are trained on
labelled strings; by default, the strings that the patterns find are the random ones and all other
long strings of the corpus the ordinary ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sparkfold.llm.text import shared_table

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ["assign", "access", "hex", "random"]
ASSIGNMENT = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIN_VALUE = 8

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
START = len(ALPHABET)
CODES = np.full(128, START, np.int64)
CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(START)

Span = tuple[int, int, int, str]


def known_secrets(text: str) -> list[Span]:
    """Start, kind, end and secret string of each pattern's matches, in code points."""
    found = []
    if "=" in text or ":" in text:
        found += [
            (m.start(), 0, m.end(), m[1]) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= MIN_VALUE
        ]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def other_strings(text: str, known: list[Span]) -> list[Span]:
    """Long strings that no known secret overlaps; ``known`` is sorted."""
    found, reached, i = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while i < len(known) and known[i][0] < m.end():
            reached = max(reached, known[i][2])
            i += 1
        if reached <= m.start():
            found.append((m.start(), 3, m.end(), m[0]))
    return found


SPANS = ArrayType(
    StructType(
        [
            StructField("start", IntegerType()),
            StructField("kind", IntegerType()),
            StructField("end", IntegerType()),
            StructField("value", StringType()),
        ]
    )
)


@pandas_udf(StructType([StructField("known", SPANS), StructField("others", SPANS)]))
def scan(text: pd.Series) -> pd.DataFrame:
    """The known secrets and the other long strings of a text."""
    rows = []
    for t in text:
        known = known_secrets(t or "")
        others = other_strings(t or "", known)
        rows.append(([_named(s) for s in known], [_named(s) for s in others]))
    return pd.DataFrame(rows, columns=["known", "others"])


def _named(span: Span) -> dict:
    return dict(zip(("start", "kind", "end", "value"), span, strict=True))


def transitions(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Previous and next character of every position in all strings, and the string's number."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    data = np.frombuffer("".join(strings).encode("ascii", "replace"), np.uint8)
    after = CODES[np.minimum(data, 127)]
    before = np.concatenate([[START], after[:-1]])[: len(after)]
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = START
    return before, after, np.repeat(np.arange(len(strings)), lengths)


@dataclass
class RandomnessModel:
    """``ratios[a, b]``: log of how much likelier b follows a in random strings than in others."""

    ratios: np.ndarray

    def score(self, strings: list[str]) -> np.ndarray:
        """The log-likelihood ratio of each string; positive if it looks random."""
        before, after, owner = transitions(strings)
        return np.bincount(owner, self.ratios[before, after], minlength=len(strings))


def train(samples: DataFrame, smoothing: float = 20.0) -> RandomnessModel:
    """Fit both Markov models to ``samples`` (value, is_random).

    Character pairs are counted on the executors; the driver gets at most one count for each pair
    and label. What follows a rarely seen character is estimated with ``smoothing`` more
    observations: in random strings every character is as likely, in ordinary ones each is as
    likely as in all of them. Without samples a model is uniform. NULLs are ignored.
    """

    def count(batches):
        for batch in batches:
            batch = batch.dropna()
            for label, strings in batch.groupby("is_random")["value"]:
                before, after, _ = transitions(list(strings))
                pairs, n = np.unique(before * (START + 1) + after, return_counts=True)
                yield pd.DataFrame({"is_random": bool(label), "pair": pairs, "n": n})

    counted = samples.select("value", "is_random").mapInPandas(count, "is_random boolean, pair long, n long")
    counts = np.zeros((2, (START + 1) ** 2))
    for row in counted.groupBy("is_random", "pair").agg(F.sum("n").alias("n")).collect():
        counts[int(row["is_random"]), row["pair"]] = row["n"]
    ordinary, random = counts.reshape(2, START + 1, START + 1)
    uniform = np.full(START + 1, 1 / (START + 1))
    overall = ordinary.sum(axis=0) + uniform
    return RandomnessModel(
        _log_transitions(random, uniform, smoothing)
        - _log_transitions(ordinary, overall / overall.sum(), smoothing)
    )


def _log_transitions(counts: np.ndarray, expected: np.ndarray, smoothing: float) -> np.ndarray:
    return np.log((counts + smoothing * expected) / (counts.sum(axis=1, keepdims=True) + smoothing))


def random_strings(spans: Column, model: RandomnessModel, min_ratio: float) -> Column:
    """Those of the spans whose log-likelihood ratio is at least ``min_ratio``."""

    @pandas_udf(SPANS)
    def choose(column: pd.Series) -> pd.Series:
        sizes = [len(c) for c in column]
        values = [s["value"] for c in column for s in c]
        ratios = np.split(model.score(values), np.cumsum(sizes)[:-1]) if values else column
        return pd.Series(
            [[s for s, r in zip(c, rs, strict=True) if r >= min_ratio] for c, rs in zip(column, ratios, strict=True)]
        )

    return choose(spans)


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, min_ratio: float = 10.0) -> DataFrame:
    """One row per document: doc_id, ``known`` (by pattern) and ``random`` (by likelihood) spans.

    A span has start, kind (index in KINDS), end and value; positions are code points. NULL and
    empty texts have none. The texts are read once. ``min_ratio`` is the evidence asked for before
    a string counts as random: 10 means e**10 times likelier.
    """
    scanned = shared_table(docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*"), "secret-strings")
    if samples is None:
        values = F.flatten(
            F.array(
                F.transform("known", lambda s: F.struct(s["value"].alias("value"), F.lit(True).alias("is_random"))),
                F.transform("others", lambda s: F.struct(s["value"].alias("value"), F.lit(False).alias("is_random"))),
            )
        )
        samples = scanned.select(F.inline(values))
    model = train(samples)
    return scanned.select("doc_id", "known", random_strings(F.col("others"), model, min_ratio).alias("random"))
