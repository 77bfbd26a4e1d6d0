"""Pack tokenized documents into as few training sequences of a fixed size as possible.

Documents longer than a sequence are cut into pieces; full pieces are sequences of their own. The
others are dealt evenly to groups of bounded size, and each group is packed by bin completion: a
branch-and-bound search that fills one sequence at a time around the largest piece left. It starts
from the best-fit solution and only looks for fillings whose waste still allows fewer sequences.
"""

from __future__ import annotations

import math
import os
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkfold.llm.text import shared_table

#: Pieces that are packed together. A group leaves about one sequence partly empty.
GROUP_ROWS = 20_000
#: Words whose tokens a worker remembers before it forgets those not seen since, texts that are split
#: at once, and words that are encoded at once.
REMEMBERED, TEXTS_AT_ONCE, WORDS_AT_ONCE = 400_000, 2000, 5000
#: Fillings that the search looks at for one sequence; it looks no further after so many exact ones.
LOOKS, EXACT = 200, 3


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, remembering the tokens of each word.

    That needs a tokenizer whose tokens never reach across a blank; with any other, whole texts are
    encoded.
    """

    def __init__(self, path: str):
        # Each task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        one, other, both = self._encode(["one", "other", " one  other "])
        self.by_word = both == one + other
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            # Words that come again move back from the older ones.
            self.known, self.older = {}, self.known
        new = [word for word in words if word not in self.known]
        self.known |= {word: self.older[word] for word in new if word in self.older}
        unseen = [word for word in new if word not in self.older]
        for start in range(0, len(unseen), WORDS_AT_ONCE):
            some = unseen[start : start + WORDS_AT_ONCE]
            self.known.update(zip(some, self._encode(some), strict=True))
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        if not self.by_word:
            yield from self._encode(texts.to_pylist())
            return
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        place = words.indices.to_numpy()
        encoded = self._encode_words(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        firsts, tokens = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(encoded), "<u4")
        # The tokens of all texts in a row: for each word, as many places in ``tokens`` as it has.
        size = sizes[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        found = tokens[np.repeat(firsts[place] - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        for start, end in pairwise(bounds.tolist()):
            yield found[start:end].tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(path)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 4096) -> DataFrame:
    """The tokens of every document, cut into pieces of ``size`` tokens.

    One row per piece: doc_id, piece (from 0), start (tokens before it), length and ids (unsigned
    32-bit numbers, little-endian). ``end_id`` follows the last token of each document, so a NULL
    or empty text is one piece of one token. Rows that repeat a doc_id are separate documents.
    ``tokenizer_path`` must exist on every executor.
    """
    schema = StructType(
        [docs.schema["doc_id"], *StructType.fromDDL("piece int, start long, length long, ids binary")]
    )
    end, width = np.array([end_id], "<u4").tobytes(), 4 * size

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, pieces = [], [], []
            texts = batch.column(1).fill_null("")
            some = (texts.slice(at, TEXTS_AT_ONCE) for at in range(0, len(texts), TEXTS_AT_ONCE))
            for row, ids in enumerate(chain.from_iterable(map(encoder(tokenizer_path).encode, some))):
                ids += end
                for number, at in enumerate(range(0, len(ids), width)):
                    rows.append(row)
                    numbers.append(number)
                    pieces.append(ids[at : at + width])
            piece = np.array(numbers, "int32")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(piece),
                    pa.array(piece.astype("int64") * size),
                    pa.array([len(ids) // 4 for ids in pieces], pa.int64()),
                    pa.array(pieces, pa.binary()),
                ],
                names=schema.names,
            )

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class Stock:
    """Lengths still to be packed: how many of each, and which there are, as bits of one number."""

    def __init__(self, lengths: Iterable[int]):
        self.count = Counter(lengths)
        self.present = sum(1 << n for n in self.count)

    def take(self, lengths: Iterable[int]) -> None:
        for n in lengths:
            self.count[n] -= 1
            if not self.count[n]:
                self.present ^= 1 << n

    def put_back(self, lengths: Iterable[int]) -> None:
        for n in lengths:
            if not self.count[n]:
                self.present ^= 1 << n
            self.count[n] += 1

    def largest(self, most: int) -> int:
        """The largest length up to ``most``; -1 if there is none."""
        return (self.present & ((2 << most) - 1)).bit_length() - 1 if most >= 0 else -1


def best_fit(lengths: Iterable[int], size: int) -> list[list[int]]:
    """Each length, the largest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    with_room: dict[int, list[list[int]]] = defaultdict(list)
    rooms = 0
    for n in sorted(lengths, reverse=True):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = size, []
            bins.append(chosen)
        chosen.append(n)
        with_room[room - n].append(chosen)
        rooms |= 1 << (room - n)
    return bins


def _dominated(filling: tuple[int, ...], waste: int, stock: Stock) -> bool:
    """Whether one piece left over could replace one or two pieces of a filling and waste less.

    What it replaces then fits into the place that it would have taken elsewhere.
    """
    window = (2 << waste) - 1
    if any((stock.present >> n) & window & ~1 for n in set(filling)):
        return True
    pairs = {a + b for i, a in enumerate(filling[:8]) for b in filling[i + 1 : 8]}
    return any((stock.present >> n) & window for n in pairs)


def fillings(stock: Stock, room: int, most_waste: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room``, the most wasteful first; at most LOOKS are looked at."""
    found: list[tuple[int, tuple[int, ...]]] = []
    looks, exact = LOOKS, 0
    open_ends = [((), room, room)]
    while open_ends and looks and exact < EXACT:
        looks -= 1
        chosen, left, most = open_ends.pop()
        stock.take(chosen)
        largest = stock.largest(left)
        if largest < 0:
            if left <= most_waste and not _dominated(chosen, left, stock):
                found.append((left, chosen))
        elif largest == left:
            # It fills the room alone, so nothing else is better here.
            if left <= most and not _dominated((*chosen, left), 0, stock):
                found.append((0, (*chosen, left)))
                exact += 1
        else:
            further, n = [], stock.largest(min(left, most))
            while n >= 0 and len(further) < looks:
                further.append(((*chosen, n), left - n, n))
                n = stock.largest(n - 1)
            open_ends += reversed(further)
        stock.put_back(chosen)
    found.sort(key=lambda f: f[0], reverse=True)
    return [chosen for _, chosen in found]


def complete_bins(lengths: list[int], size: int) -> list[list[int]]:
    """Pack lengths (0 to ``size``) into few bins.

    Starts from the best-fit solution. While that isn't known to be the best, sequences are filled
    one after the other around the largest length left, the least wasteful filling first. A branch
    ends when its waste leaves no solution with fewer bins. The search stops after a number of steps
    in proportion to the bins; the best solution so far holds every length either way.
    """
    best = best_fit(lengths, size)
    total = sum(lengths)
    fewest = max(math.ceil(total / size), sum(2 * n > size for n in lengths))
    steps = len(best) + 1000
    stock, waste = Stock(lengths), 0
    # Per bin: its largest length, the fillings not tried yet, and the one in use.
    branch: list[tuple[int, list[tuple[int, ...]], list[tuple[int, ...]]]] = []
    while len(best) > fewest and steps:
        steps -= 1
        spare = (len(best) - 1) * size - total - waste
        if spare >= 0 and stock.present:
            first = stock.largest(size)
            stock.take([first])
            branch.append((first, fillings(stock, size - first, spare), []))
        elif spare >= 0:
            best = [[first, *used[0]] for first, _, used in branch]
        while branch:
            first, untried, used = branch[-1]
            if used:
                stock.put_back(used[0])
                waste -= size - first - sum(used.pop())
            if untried:
                used.append(untried.pop())
                stock.take(used[0])
                waste += size - first - sum(used[0])
                break
            stock.put_back([first])
            branch.pop()
        else:
            break
    return best


def pack(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """Add sequence_id and offset (its place there, without gaps) to every row of ``pieces``.

    ``pieces`` has a column length, from 0 to ``size``; the other columns stay as they are. Which of
    several equally long pieces goes where is open. No row gives no sequences.
    """
    pieces = shared_table(pieces, "pieces")
    schema = StructType(
        [*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())]
    )
    full, short = pieces.where(F.col("length") == size), pieces.where(F.col("length") < size)
    groups = max(1, math.ceil(short.count() / GROUP_ROWS))

    def fill(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        places = defaultdict(list)
        for row, n in enumerate(lengths.tolist()):
            places[n].append(row)
        sequence, offset = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
        for number, chosen in enumerate(complete_bins(lengths.tolist(), size)):
            at = 0
            for n in chosen:
                row = places[n].pop()
                sequence[row], offset[row] = number * groups + key[0].as_py(), at
                at += n
        return pa.Table.from_arrays([*rows.columns, pa.array(sequence), pa.array(offset)], schema.names)

    number = F.monotonically_increasing_id()
    packed = short.groupBy((number % groups).alias("group")).applyInArrow(fill, schema)
    return packed.union(full.select("*", -1 - number, F.lit(0).cast("long")))


def join_sequences(packed: DataFrame) -> DataFrame:
    """The training rows: sequence_id, ids (joined in order) and the length of each piece."""
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) within group (order by offset)").alias("ids"),
        F.transform(F.sort_array(F.collect_list(F.struct("offset", "length"))), lambda p: p["length"]).alias(
            "lengths"
        ),
    )
