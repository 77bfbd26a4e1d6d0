"""Count the tokens of texts under a byte-pair vocabulary, many words at a time.

The distinct words of a batch are held as one array of symbols with each symbol's word. In every
step, each word's lowest-ranked pair is merged in all words at once, until no word has a known
pair left. The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Words whose counts a worker remembers before it starts anew.
REMEMBERED = 1_000_000
NEVER = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _normal(part: str) -> str:
    """Composed and lower-cased letter by letter, so that no letter depends on its neighbours."""
    if part.isascii():
        return part.lower()
    part = unicodedata.normalize("NFC", part)
    return "".join(map(str.lower, part)) if "\N{GREEK CAPITAL LETTER SIGMA}" in part else part.lower()


class TokenCounter:
    """Counts tokens for a ``tokenizers`` file of a byte-level BPE model with a word-end suffix.

    The file's texts are composed (NFC), lower-cased and split by its pattern, without white space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        self.words = regex.compile(split["pattern"]["Regex"])
        special = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters])
        self.final = np.array([vocab[c + end] for c in characters])
        self.size = len(vocab)
        left, right, merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        ).T
        pairs = left * self.size + right
        self.order = np.argsort(pairs, kind="stable")
        self.pairs, self.merged = pairs[self.order], merged
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special tokens in a text count one each.

        No token spans white space, so the counts of the parts between blanks are remembered.
        """
        split, specials = [], []
        for text in texts:
            pieces = self.special.split(text) if self.special else [text]
            specials.append(len(pieces) - 1)
            split.append(" ".join(pieces).replace("\n", " ").split(" "))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({part for parts in split for part in parts}.difference(self.known))
        for start in range(0, len(new), 100_000):
            some = new[start : start + 100_000]
            self.known.update(zip(some, self._count_parts(some), strict=True))
        look_up = self.known.__getitem__
        return [n + sum(map(look_up, parts)) for n, parts in zip(specials, split, strict=True)]

    def _count_parts(self, parts: list[str]) -> list[int]:
        words = [self.words.findall(_normal(part)) for part in parts]
        distinct = list({w for found in words for w in found})
        tokens = dict(zip(distinct, self.merge(distinct).tolist(), strict=True))
        return [sum(map(tokens.__getitem__, found)) for found in words]

    def merge(self, words: list[str]) -> np.ndarray:
        """Tokens of each (non-empty) word."""
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols, last = self.inner[data], np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        owner = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        while len(symbols) > 1:
            rank = self._ranks(symbols, owner)
            lowest = np.full(len(words), NEVER)
            np.minimum.at(lowest, owner[:-1], rank)
            chosen = np.flatnonzero((rank == lowest[owner[:-1]]) & (rank != NEVER))
            if not len(chosen):
                break
            # In a run of equal symbols the matches overlap: every other one is merged.
            breaks = np.concatenate([[True], np.diff(chosen) > 1])
            first = np.maximum.accumulate(np.where(breaks, chosen, 0))
            chosen = chosen[(chosen - first) % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            np.subtract.at(counts, owner[chosen], 1)
            # Words without a known pair are done and leave the arrays.
            stays = lowest[owner] != NEVER
            stays[chosen + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return counts

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The rank of each neighbouring pair; NEVER if it isn't one or spans two words."""
        pairs = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (owner[:-1] == owner[1:]), self.order[at], NEVER)


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter per worker process and file."""
    return TokenCounter(path)


def n_tokens(text: Column, tokenizer_path: str) -> Column:
    """Tokens of a text column. ``tokenizer_path`` must exist on every executor."""

    @pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series(counter(tokenizer_path).count(list(texts)), dtype="int64")

    return counts(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit. NULL counts as empty."""
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        n_tokens(F.col("text"), tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
