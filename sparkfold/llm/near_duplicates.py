"""Near-duplicate texts by SimHash fingerprints, found with pigeonring filtering.

A 64-bit fingerprint is cut into ``max_bits + 1`` segments that stand in a ring. If two
fingerprints differ in at most ``max_bits`` bits, then some segment starts a chain in which the
first segment is equal, and the first l segments together differ in at most
``l * max_bits / (max_bits + 1)`` bits, for every l. Chains give long join keys (an equal segment
and an equal half of the next, which may differ in one bit only) and reject most pairs that share
a key before the whole fingerprints are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sparkfold.llm.components import connected_components
from sparkfold.llm.text import content_key, shared_table

BITS = 64
HASH_SEED = 42

#: Keys shared by more fingerprints than this are linked by clearing bits instead of by pairs.
CROWDED = 1000


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's lower-case (A-Z) word shingles, repeats included.

    A text with fewer words than ``shingle`` is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    digests = b"".join(xxhash.xxh64_digest(s, HASH_SEED) for s in shingles)
    rows = np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8)
    counts = np.zeros(BITS, np.uint64)
    for start in range(0, len(rows), 1 << 16):  # bounds the memory for very long texts
        counts += np.unpackbits(rows[start : start + (1 << 16)], axis=1).sum(axis=0)
    return int.from_bytes(np.packbits(2 * counts > len(rows)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    """``simhash`` of a text column as a long that holds the 64 bits."""

    @pandas_udf("long")
    def simhashes(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return simhashes(text)


def _segments(max_bits: int) -> list[list[int]]:
    """The bit positions of each segment of the ring."""
    return [list(map(int, part)) for part in np.array_split(np.arange(BITS), max_bits + 1)]


def _mask(positions: list[int]) -> int:
    """The signed long with these bits set."""
    value = sum(1 << p for p in positions)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _bands(max_bits: int) -> list[tuple[int, list[int]]]:
    """The join keys: (start of the chain, bits that are equal)."""
    ring = _segments(max_bits)
    if max_bits == 0:
        return [(0, ring[0])]
    bands = []
    for i, segment in enumerate(ring):
        after = ring[(i + 1) % len(ring)]
        half = len(after) // 2
        bands += [(i, segment + after[:half]), (i, segment + after[half:])]
    return bands


def _within_budgets(difference: Column, band: Column, max_bits: int) -> Column:
    """Whether the chain that the band starts keeps every cumulative budget."""
    ring, checks = _segments(max_bits), F.lit(False)
    for number, (start, _) in enumerate(_bands(max_bits)):
        chain, kept = [], band == number
        for length in range(1, len(ring) + 1):
            chain += ring[(start + length - 1) % len(ring)]
            budget = length * max_bits // len(ring)
            kept &= F.bit_count(difference.bitwiseAND(F.lit(_mask(chain)))) <= budget
        checks |= kept
    return checks


def similar_texts(fingerprints: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` between the ids of all distinct ``fp`` values within ``max_bits`` bits.

    Keys shared by up to ``crowded`` fingerprints give every pair within the distance. For larger
    groups the number of pairs would grow with the square: there, each fingerprint is linked to
    the smallest one that is equal after clearing the same ``max_bits`` bits outside the key.
    That reaches the same components with a number of rows in proportion to the group.
    """
    bands = _bands(max_bits)
    values = F.array(*(F.col("fp").bitwiseAND(F.lit(_mask(bits))) for _, bits in bands))
    keys = fingerprints.select("fp", "id", F.posexplode(values).alias("band", "key"))
    sizes = keys.groupBy("band", "key").count().where("count > 1")
    shared = shared_table(keys.join(sizes, ["band", "key"]), "simhash-keys")
    few, many = shared.where(F.col("count") <= crowded), shared.where(F.col("count") > crowded)

    other = few.select("band", "key", F.col("fp").alias("other_fp"), F.col("id").alias("b"))
    difference = F.col("fp").bitwiseXOR(F.col("other_fp"))
    links = (
        few.join(other, ["band", "key"])
        .where((F.col("fp") < F.col("other_fp")) & _within_budgets(difference, F.col("band"), max_bits))
        .select(F.col("id").alias("a"), "b")
    )
    if many.isEmpty():
        return links
    cleared = [
        (number, _mask(list(bits)))
        for number, (_, key) in enumerate(bands)
        for bits in combinations(sorted(set(range(BITS)) - set(key)), max_bits)
    ]
    masks = fingerprints.sparkSession.createDataFrame(cleared, "band int, mask long")
    rest = F.col("fp").bitwiseAND(F.bitwise_not("mask")).alias("rest")
    spread = many.join(F.broadcast(masks), "band").select("id", "mask", rest)
    stars = spread.groupBy("mask", "rest").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n"))
    return links.union(spread.join(stars.where("n > 1"), ["mask", "rest"]).select("a", F.col("id").alias("b")))


def group_near_duplicates(docs: DataFrame, *, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Each row's id, fingerprint and component: the smallest id reachable over similar texts.

    ``docs`` has ``id`` (any orderable type) and ``text``. Texts are similar if their fingerprints
    differ in at most ``max_bits`` bits; texts without words share the fingerprint 0 and are
    linked like any other. Ids should be unique: texts that share the smallest id of their
    fingerprint are grouped. A row without an id gets the
    component of the texts with its fingerprint, and links no others.
    """
    prints = shared_table(docs.select("id", fingerprint(F.col("text"), shingle).alias("fp")), "simhash")
    firsts = prints.groupBy("fp").agg(F.min("id").alias("id"))
    distinct = shared_table(firsts, "simhash-distinct")
    parts = connected_components(similar_texts(distinct, max_bits))
    groups = distinct.join(parts, distinct["id"] == parts["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fp").select("id", F.col("fp").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, *, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the smallest doc_id stays.

    Among equal doc_ids the text's digest decides, and of fully repeated (doc_id, text) rows one
    stays. NULL doc_ids come last. All columns are kept.
    """
    row_id = F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", content_key(F.col("text")).alias("digest")
    )
    groups = group_near_duplicates(
        docs.select(row_id.alias("id"), "text"), shingle=shingle, max_bits=max_bits
    )
    first = groups.where("id = component_id").select("id").distinct()
    return _one_row_each(docs, row_id, first)


def _one_row_each(docs: DataFrame, row_id: Column, ids: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of ``ids``; the row is packed, so no column name can clash."""
    rows = docs.select(row_id.alias("id"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return rows.join(ids, "id", "left_semi").dropDuplicates(["id"]).select("row.*")
