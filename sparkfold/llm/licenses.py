"""Name the licences that texts state.

A notice counts only if its key phrase stands in the text word for word. Texts are first searched for
the rarest word of each key phrase, rarity being measured on the corpus. Around every place of a key
phrase, the notice is then compared in full at each position that would cover the phrase.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, key phrase and wording of common notices.
NOTICES = [
    ("mit", "permission is hereby granted free of charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("apache", "compliance with the license", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "gnu general public license", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "gnu lesser general public license", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "gnu affero general public license", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("mpl", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("bsd", "redistribution and use in source and binary forms", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "free and unencumbered software", "This is free and unencumbered software released into the public domain"),
    ("cc", "creative commons attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]

#: Share of a notice's words that must be in place.
MIN_SHARE = 0.6

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a blank.
_TABLE = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


def places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the words of a phrase stand consecutively."""
    found, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at : at + len(phrase)] == phrase:
                found.append(at)
    except ValueError:
        return found


class NoticeIndex:
    """The notices, each with the word of its key phrase that is rarest in a corpus."""

    def __init__(self, texts_with: dict[bytes, int] | None = None, n_texts: int = 0):
        known = texts_with or {}
        notices = [(label, split_words(key), split_words(text)) for label, key, text in NOTICES]
        self.vocabulary = {word for _, key, _ in notices for word in key}
        rarity = {w: math.log((n_texts + 1) / (known.get(w, 0) + 1)) for w in self.vocabulary}
        self.notices = [(max(key, key=rarity.__getitem__), *notice) for notice in notices for key in [notice[1]]]

    def find(self, words: list[bytes]) -> dict[str, float]:
        """The labels of the notices in a text, each with the share of its words in place."""
        present = self.vocabulary.intersection(words)
        found: dict[str, float] = {}
        for rarest, label, key, notice in self.notices:
            if rarest not in present:
                continue
            last = len(key) - len(notice)
            starts = {start for at in places(words, key) for start in range(at + last, at + 1)}
            for start in starts:
                there = words[max(start, 0) : start + len(notice)]
                expected = notice[max(-start, 0) :]
                share = sum(a == b for a, b in zip(there, expected, strict=False)) / len(notice)
                if share >= MIN_SHARE and share > found.get(label, 0.0):
                    found[label] = share
        return found


RESULT = StructType(
    [
        StructField("n_words", LongType()),
        StructField("n_base", LongType()),
        StructField("first_word", LongType()),
        StructField("last_word", LongType()),
        StructField("base_labels", StringType()),
        StructField("labels", StringType()),
        StructField("score", DoubleType()),
    ]
)


def describe(text: str | None, index: NoticeIndex) -> tuple:
    """The ``RESULT`` of one text."""
    words = split_words(text)
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        if at := places(words, phrase.encode().split()):
            starts += at
            base.add(label)
    notices = index.find(words)
    score = max([1.0 if base else 0.0, *notices.values()])
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | notices.keys())),
        score,
    )


def word_rarity(docs: DataFrame) -> NoticeIndex:
    """The index with document counts of the licence words over all of ``docs``."""
    vocabulary = NoticeIndex().vocabulary

    def count(batches):
        seen, n = Counter(), 0
        for batch in batches:
            n += len(batch)
            for text in batch["text"]:
                seen.update(vocabulary.intersection(split_words(text)))
        yield pd.DataFrame({"word": ["", *(w.decode() for w in seen)], "n": [n, *seen.values()]})

    counted = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    totals = {row["word"].encode(): row["n"] for row in counted.collect()}  # one row per word of a key phrase
    return NoticeIndex(totals, totals.pop(b"", 0))


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, the phrases' places, labels and score.

    ``score`` is 1 for a phrase that names a licence, else the best notice's share of words in
    place, else 0. Texts that are NULL or have no words have no labels (an empty string).
    """
    index = word_rarity(docs)

    @pandas_udf(RESULT)
    def described(text: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([describe(t, index) for t in text], columns=RESULT.names, dtype=object)
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", described("text").alias("d")).select("doc_id", "d.*")
