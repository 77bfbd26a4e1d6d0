"""Packing against exhaustive search, and the packed tokens against the tokenizer."""

import math
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkfold.llm import packing


def fewest_bins(lengths, size):
    """The best number of bins, by trying everything."""
    best = len(lengths)

    def place(rest, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        n, *rest = rest
        for room in {r for r in rooms if r >= n}:
            left = list(rooms)
            left[left.index(room)] -= n
            place(rest, left)
        place(rest, [*rooms, size - n])

    place(sorted(lengths, reverse=True), [])
    return best


def test_bins_are_as_few_as_possible():
    chance = random.Random(5)
    for _ in range(150):
        size = chance.choice([10, 30, 100])
        lengths = [chance.randint(1, size) if chance.random() < 0.5 else chance.randint(1, size // 2) for _ in range(9)]
        bins = packing.complete_bins(lengths, size)
        assert sorted(n for b in bins for n in b) == sorted(lengths)
        assert all(sum(b) <= size for b in bins)
        assert len(bins) == fewest_bins(lengths, size)


@pytest.mark.parametrize(
    "lengths", [[53, 47, 42, 31, 31, 29, 28, 21, 16], [57, 49, 43, 35, 23, 23, 21, 17, 17]]
)
def test_search_improves_on_best_fit(lengths):
    assert len(packing.best_fit(lengths, 100)) == 4
    assert len(packing.complete_bins(lengths, 100)) == 3


def test_many_short_lengths_leave_one_bin_open():
    chance = random.Random(6)
    lengths = [min(4095, int(chance.lognormvariate(5.5, 1.2)) + 1) for _ in range(20_000)]
    bins = packing.complete_bins(lengths, 4096)
    assert sum(map(len, bins)) == len(lengths)
    assert len(bins) == math.ceil(sum(lengths) / 4096)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = [
    (1, "Some words, it's 2024; and ÉCOLE école ΣΑΣ\tΟΔΟΣ \x1cx\x85y <|endoftext|> z"),
    (2, None),
    (2, ""),
    (None, " \n\t "),
    (None, "again and again " * 3000),
    (5, "xyz" * 20_000),
    (6, "a b c <|start<|startoftext|>oftext|> d\r\ne"),
]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_hold_every_document(spark, monkeypatch, file):
    monkeypatch.setattr(packing, "GROUP_ROWS", 4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in TEXTS], "doc_id long, text string, ids string, length int")
    packed = packing.pack(packing.tokenize(docs, path, end_id=1, size=64), size=64).cache()
    sequences = {r.sequence_id: r for r in packing.join_sequences(packed).collect()}
    rows = packed.collect()
    for row in rows:
        whole = sequences[row.sequence_id]
        assert len(whole.ids) == 4 * sum(whole.lengths) <= 4 * 64
        assert whole.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert row.start == 64 * row.piece
    tokenizer = Tokenizer.from_file(path)
    expected = sorted(
        (str(i), piece, np.array(ids[at : at + 64], "<u4").tobytes())
        for i, text in TEXTS
        for ids in [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]]
        for piece, at in enumerate(range(0, len(ids), 64))
    )
    assert sorted((str(r.doc_id), r.piece, bytes(r.ids)) for r in rows) == expected


def test_no_documents(spark, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    packed = packing.pack(packing.tokenize(docs, tokenizer_path, end_id=1))
    assert packed.collect() == []
    assert packing.join_sequences(packed).collect() == []
