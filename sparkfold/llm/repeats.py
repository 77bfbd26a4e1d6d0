"""Remove passages that repeat word for word in documents with smaller ids.

A repeat is a window of ``WINDOW`` words. Windows of half that length are tried first: a passage
can only repeat if its halves do, so only the halves that stand in several documents are doubled
and compared again at full length. At the first level, a few windows of each document are enough:
those with the smallest hash in their neighbourhood. Equal passages choose equal windows, and
every full window holds one of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sparkfold.llm.text import shared_table

WINDOW = 50
HALF = WINDOW // 2

#: Odd multipliers of the two rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def window_hashes(words: list[bytes], length: int, base: int) -> np.ndarray:
    """The hash of every window of ``length`` words, from sums of powers modulo 2**64."""
    n = len(words)
    if n < length:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    powers, inverses = (
        np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b, np.uint64).cumprod()])
        for b in (base, pow(base, -1, 1 << 64))
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers, dtype=np.uint64)])
    return (sums[length:] - sums[:-length]) * inverses[: n - length + 1]


def anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the half windows that are the smallest in some full window."""
    if len(words) < WINDOW:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    hashes = window_hashes(words, HALF, BASES[0])
    near = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW - HALF + 1)
    starts = np.unique(near.argmin(axis=1) + np.arange(len(near)))
    return starts.astype(np.int32), hashes[starts].view(np.int64)


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


@pandas_udf(
    StructType(
        [
            StructField("n_words", LongType()),
            StructField("sha256", StringType()),
            StructField("hashes", ArrayType(LongType())),
            StructField("starts", ArrayType(IntegerType())),
        ]
    )
)
def outline(text: pd.Series) -> pd.DataFrame:
    """Number and digest of a text's words, and its anchors."""
    rows = []
    for words in map(split_words, text):
        starts, hashes = anchors(words)
        rows.append((len(words), digest(words), hashes, starts))
    return pd.DataFrame(rows, columns=["n_words", "sha256", "hashes", "starts"])


@pandas_udf(
    StructType([StructField(name, ArrayType(LongType())) for name in ("starts", "h1", "h2")])
)
def doubled(text: pd.Series, halves: pd.Series) -> pd.DataFrame:
    """Starts and two hashes of all full windows that hold one of the given half windows."""
    rows = []
    for words, starts in zip(map(split_words, text), halves, strict=True):
        last = len(words) - WINDOW
        around = np.asarray(starts)[:, None] - np.arange(WINDOW - HALF + 1)
        places = np.unique(around[(around >= 0) & (around <= last)]).astype(np.int64)
        rows.append((places, *(window_hashes(words, WINDOW, b)[places].view(np.int64) for b in BASES)))
    return pd.DataFrame(rows, columns=["starts", "h1", "h2"])


@pandas_udf(StructType([StructField("n_removed", LongType()), StructField("kept", StringType())]))
def without(text: pd.Series, windows: pd.Series) -> pd.DataFrame:
    """The text without the words that the full windows at the given starts cover."""
    rows = []
    for words, starts in zip(map(split_words, text), windows, strict=True):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, np.asarray(starts), 1)
        np.add.at(change, np.asarray(starts) + WINDOW, -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        rows.append((len(words) - len(kept), b" ".join(words[i] for i in kept).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=["n_removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and kept.

    A word is removed if it stands in a window of WINDOW words that also starts in a document with
    a smaller doc_id. ``kept`` holds the rest, joined by single spaces, where anything was removed,
    else NULL. A NULL text has no words; rows with a NULL doc_id are kept whole and remove nothing.
    """
    row_id = ["doc_id", "key"]
    # The key tells rows with one doc_id apart; a short one keeps the many window rows small.
    texts = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    outlines = shared_table(texts.select(*row_id, outline("text").alias("o")).select(*row_id, "o.*"), "repeats-outlines")

    # Of documents with equal words, the first stands for all; the others go as a whole.
    firsts = shared_table(
        outlines.where(F.col("n_words") >= WINDOW).groupBy("sha256").agg(F.min("doc_id").alias("first_id")),
        "repeats-firsts",
    )
    distinct = outlines.join(firsts.hint("merge"), "sha256").where("doc_id = first_id").dropDuplicates(row_id)
    halves = distinct.select(*row_id, F.inline(F.arrays_zip("hashes", "starts"))).withColumnRenamed("hashes", "h")
    several = _in_several_documents(halves, ["h"])
    spots = halves.join(several.hint("merge"), "h").groupBy(*row_id).agg(F.collect_list("starts").alias("halves"))
    candidates = shared_table(texts.join(spots.hint("merge"), row_id), "repeats-candidates")

    windows = shared_table(candidates.select(*row_id, doubled("text", "halves").alias("w")).select(*row_id, "w.*"), "repeats-windows")
    windows = windows.select(*row_id, F.inline(F.arrays_zip("starts", "h1", "h2")))
    several = _in_several_documents(windows, ["h1", "h2"])
    covered = (
        windows.join(several.hint("merge"), ["h1", "h2"])
        .where(F.col("doc_id") > F.col("smallest"))
        .groupBy(*row_id)
        .agg(F.collect_list("starts").alias("windows"))
    )
    cut = candidates.join(covered.hint("merge"), row_id).select(*row_id, without("text", "windows").alias("c"))
    cut = cut.dropDuplicates(row_id)

    is_copy = F.col("doc_id") > F.col("first_id")
    return (
        outlines.drop("hashes", "starts")
        .join(firsts, "sha256", "left")
        .join(cut, row_id, "left")
        .select(
            "doc_id",
            "n_words",
            F.when(is_copy, F.col("n_words")).otherwise(F.coalesce("c.n_removed", F.lit(0))).alias("n_removed"),
            F.when(is_copy, F.sha2(F.lit(""), 256))
            .otherwise(F.coalesce(F.sha2("c.kept", 256), "sha256"))
            .alias("kept_sha256"),
            F.when(is_copy, "").otherwise(F.col("c.kept")).alias("kept"),
        )
    )


def _in_several_documents(windows: DataFrame, by: list[str]) -> DataFrame:
    """The windows that stand in more than one document, with the smallest doc_id."""
    ends = windows.groupBy(*by).agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"))
    return ends.where("smallest < largest").drop("largest")
