"""Rank documents for search items (such as benchmark questions) by their words, without an index.

The terms of all items form one Aho-Corasick automaton. Each term stands between blanks in it, so it
only matches whole terms of a text whose separators were replaced by blanks. One scan of the texts
counts how many documents hold each term; a second scores every document for every item that its
terms map to, and keeps each task's best documents of every item.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items that one scan looks for. More items are searched in several scans.
ITEMS_PER_SCAN = 2000
#: Documents whose scores for all items are held at once, and candidates held between cleanings.
DOCUMENTS_AT_ONCE, CANDIDATES = 200, 200_000
#: Parts in which an item's candidates are ranked first.
PARTS = 32

#: ASCII letters in lower case, digits and all bytes of other characters; a blank for the rest.
TERM_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)


def terms_between_blanks(text: str) -> str:
    """The terms of a text in lower case (A-Z only), with blanks around each."""
    return f" {text.encode().translate(TERM_BYTES).decode()} "


@dataclass
class Items:
    """The items of one scan: their ids, their distinct terms, and the places of each term's items."""

    ids: list
    terms: list[str]
    places: list[list[int]]

    @classmethod
    def of(cls, rows: Iterable[tuple[object, str | None]]) -> Items:
        found: dict[str, set[int]] = {}
        places: dict[object, int] = {}
        for item, text in rows:
            place = places.setdefault(item, len(places))
            for term in terms_between_blanks(text or "").split():
                found.setdefault(term, set()).add(place)
        return cls(list(places), list(found), list(map(sorted, found.values())))

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in ("ids", "terms", "places")}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        return automaton

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of terms of each text; and text, term and frequency of each item term found."""
        sizes, owners, terms, counts = [], [], [], []
        for owner, text in enumerate(texts):
            text = terms_between_blanks(text or "")
            sizes.append(len(text.split()))
            if self.terms:
                hits = np.fromiter(map(itemgetter(1), self.automaton.iter(text)), np.int64)
                term, count = np.unique(hits, return_counts=True)
                owners.append(np.full(len(term), owner))
                terms.append(term)
                counts.append(count)
        joined = [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (owners, terms, counts)]
        return np.array(sizes, np.int64), *joined


def _count_documents(docs: DataFrame, items: Items) -> dict[int, int]:
    """How many documents hold each item term; at -1 those with any term, at -2 all their terms."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, some, every = np.zeros(len(items.terms), np.int64), 0, 0
        for batch in batches:
            sizes, _, terms, _ = items.count(batch.column(0).to_pylist())
            holding += np.bincount(terms, minlength=len(holding))
            some += int((sizes > 0).sum())
            every += int(sizes.sum())
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, -2, *found.tolist()], pa.int64()), pa.array([some, every, *holding[found].tolist()], pa.int64())],
            names=["term", "n"],
        )

    counted = docs.select("text").mapInArrow(count, "term long, n long")
    return {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}


class BestDocuments:
    """The best documents of every item so far: highest score first, then smallest id, NULL ids last."""

    def __init__(self, n_items: int, top: int):
        self.top = top
        #: The lowest score that can still enter each item's list.
        self.lowest = np.ones(n_items, np.int64)
        self.parts: list[tuple[np.ndarray, ...]] = [tuple(np.zeros(0, np.int64) for _ in range(4))]

    def add(self, item: np.ndarray, score: np.ndarray, ids: pa.Array) -> None:
        known = ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
        self.parts.append((item, score, ids.fill_null(0).to_numpy(), known))
        if sum(len(part[0]) for part in self.parts) > CANDIDATES:
            self.sort()

    def sort(self) -> tuple[np.ndarray, ...]:
        """Keep the best; returns item, score, id and whether there is an id."""
        item, score, ids, known = map(np.concatenate, zip(*self.parts, strict=True))
        order = np.lexsort((ids, -known, -score, item))
        starts = np.flatnonzero(np.diff(item[order], prepend=-1))
        rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
        last = order[rank == self.top - 1]
        self.lowest[item[last]] = score[last]
        kept = order[rank < self.top]
        self.parts = [(item[kept], score[kept], ids[kept], known[kept])]
        return self.parts[0]


def _scan(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """Each task's best documents of every item: item_id, doc_id and score."""
    known = _count_documents(docs, items)
    n_docs, n_terms = known.get(-1, 0), known.get(-2, 0)
    rarity = [(2 * n_docs + 2) / (2 * known.get(term, 0) + 1) for term in range(len(items.terms))]
    weights = [math.floor(1000 * math.log(r)) for r in rarity]
    n_items = len(items.ids)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, reach = np.array(weights, np.int64), np.array([len(p) for p in items.places], np.int64)
        targets, first = np.fromiter(chain.from_iterable(items.places), np.int64), np.cumsum(reach) - reach
        best = BestDocuments(n_items, top)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                some = batch.slice(start, DOCUMENTS_AT_ONCE)
                sizes, owner, term, count = items.count(some.column(1).to_pylist())
                length = 50 + (50 * sizes * n_docs) // max(n_terms, 1)
                part = weight[term] * ((1_000_000_000 * count) // (1000 * count + 20 * length[owner]))
                # One entry for each item of each term found.
                n = reach[term]
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                cell = np.repeat(owner, n) * n_items + targets[np.repeat(first[term], n) + within]
                # Sums of whole numbers below 2 ** 53 are exact as doubles.
                total = np.bincount(cell, np.repeat(part, n), len(some) * n_items).astype(np.int64)
                good = np.flatnonzero(total >= np.tile(best.lowest, len(some)))
                best.add(good % n_items, total[good], some.column(0).take(pa.array(good // n_items)))
        item, points, ids, known = best.sort()
        item_ids = pa.array(items.ids, pa.int64()).take(pa.array(item))
        yield pa.RecordBatch.from_arrays([item_ids, pa.array(ids, mask=known == 0), pa.array(points)], ["item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of every item: item_id, rank (from 1), doc_id and score.

    Scores are whole numbers above 0 from the frequency of the item's terms in a document, their
    rarity and the document's length (BM25 with k1 = 1 and b = 0.5). Equal scores are ranked by
    ascending doc_id, NULL last. Both ids are long. A NULL text has no terms. Rows that share an
    item_id are one item; rows that share a doc_id are separate documents.
    """
    items = items.select("item_id", "text").distinct()
    scans = max(1, math.ceil(items.count() / ITEMS_PER_SCAN))
    found = []
    for number in range(scans):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(scans)) == number).collect()
        found.append(_scan(docs, Items.of(map(tuple, rows)), top))
    best = reduce(DataFrame.union, found).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    for keys in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.select("item_id", "rank", "doc_id", "score")
