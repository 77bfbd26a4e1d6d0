"""Merkle manifest of a dataset: one root digest, and a proof for every document.

Each document is a leaf. The leaves of a language, in the order of their ids, form a tree whose
nodes are digests of up to eight nodes below, and the languages' own roots form a tree in the same
way. Whoever knows the root can check a single document with the digests beside its path.

Trees are cut into blocks of four levels. A first pass reduces every block to its top node, and the
top nodes are leaves of the next pass, until one node is left. On the way back, each block meets the
nodes outside it that its leaves need (a cogroup by block), so no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.llm.text import shared_table

#: Nodes under one node, and levels in a block.
FAN, LEVELS = 8, 4
BLOCK = FAN**LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

NODES = "tree string, position long, size long, hash string, below string, below_block long"
OUTER = "tree string, block long, before array<string>, after array<string>"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values: Column) -> Column:
    """The digest of a row: each value's length in bytes and the value, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    parts = [
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]
    return F.sha2(F.concat(*parts), 256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add position (from 0) and size of each row's tree, in the given order within a tree.

    Rows are sorted over all tasks at once; each task's rows of a tree are then numbered by
    themselves, from the number of rows that earlier tasks hold.
    """
    dealt = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    dealt = shared_table(dealt, "tree-order")
    tree = Window.partitionBy("tree")
    until = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select(
        "tree", "part", (F.sum("n").over(until) - F.col("n")).alias("first"), F.sum("n").over(tree).alias("size")
    )
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    numbered = dealt.withColumn("place", place).join(parts, ["tree", "part"])
    return numbered.withColumn("position", F.col("first") + F.col("place")).drop("part", "place", "first")


def _levels(hashes: list[str], size: int) -> list[list[str]]:
    """The nodes of a block, level by level from below. ``size`` is the number of leaves of its tree."""
    levels = [hashes]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of every block, as a node of the tree above it."""

    def reduce(key: tuple[str, int], block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = _levels(block.sort_values("position")["hash"].tolist(), size)[-1][0]
        tree, number = key
        above = max(1, -(-size // BLOCK))
        return pd.DataFrame([(tree, number, above, top, tree, number)], columns=_names(NODES))

    thin = nodes.select("tree", "position", "size", "hash")
    return thin.groupBy("tree", _block()).applyInPandas(reduce, NODES)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _paths(block: pd.DataFrame, outer: pd.DataFrame) -> Iterator[tuple[list[str], list[str]]]:
    """For each node of a block, in order, the digests before and after its path on every level."""
    levels = _levels(block["hash"].tolist(), int(block["size"].iloc[0]))
    above = [list(outer[side].iloc[0]) if len(outer) else [] for side in ("before", "after")]
    for at in range(len(block)):
        before, after = [], []
        for nodes in levels[:-1]:
            first = at - at % FAN
            before.append("".join(nodes[first:at]))
            after.append("".join(nodes[at + 1 : first + FAN]))
            at //= FAN
        yield before + above[0], after + above[1]


def _outer(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """For the block below each node, the nodes outside it that its leaves need."""

    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        paths = _paths(block, outer)
        rows = [(*below, *path) for below, path in zip(block[["below", "below_block"]].values, paths, strict=True)]
        return pd.DataFrame(rows, columns=_names(OUTER))

    blocks = nodes.groupBy("tree", _block())
    return blocks.cogroup(outer.groupBy("tree", "block")).applyInPandas(join, OUTER)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The top nodes of a forest's blocks, the top nodes of those, and so on to one per tree."""
    tiers = [shared_table(_tops(nodes), "tree-tops")]
    while not tiers[-1].where("size > 1").isEmpty():
        tiers.append(shared_table(_tops(tiers[-1]), "tree-tops"))
    return tiers


def audit(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """The manifest of ``docs``, and whether each document's text as received still fits it.

    One row per document: doc_id, leaf, subroot (of its language), root, before and after (its
    proof: the digests to the left and right of its path on each level, from below), folded_root
    (the root that follows from the text as received and the proof) and verified.

    ``received`` is the text to verify, by default the column text itself. A NULL language is a
    language of its own, the first. Rows that share a doc_id are ordered by their digest, and equal
    rows are leaves of their own. No documents give no rows.
    """
    values = {name: docs[name] for name in COLUMNS}
    claimed = values | {"text": docs["text"] if received is None else received}
    leaves = docs.select(
        # A name for each language that is never NULL and sorts like the language, NULL first.
        F.coalesce(F.concat(F.lit("="), docs["lang"]), F.lit("-")).alias("tree"),
        docs["doc_id"],
        leaf(*values.values()).alias("hash"),
        leaf(*claimed.values()).alias("received"),
    )
    leaves = shared_table(_placed(shared_table(leaves, "leaves"), "doc_id", "hash"), "placed-leaves")

    tiers = _climb(leaves)
    languages = tiers[-1].select(
        F.lit("").alias("tree"), "hash", F.col("tree").alias("below"), F.lit(0).cast("long").alias("below_block")
    )
    languages = shared_table(_placed(languages, "below"), "languages")
    top = _climb(languages)
    first = top[-1].first()
    root = first["hash"] if first else None

    outer = docs.sparkSession.createDataFrame([], OUTER)
    for nodes in [*reversed(top[:-1]), languages, *reversed(tiers[:-1])]:
        outer = shared_table(_outer(nodes, outer), "outer-nodes")

    schema = (
        "doc_id string, leaf string, subroot string, root string, before array<string>, after array<string>, "
        "folded_root string, verified boolean"
    )

    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        before, after = zip(*_paths(block, outer), strict=True)
        folded = []
        for node, left, right in zip(block["received"], before, after, strict=True):
            for a, b in zip(left, right, strict=True):
                node = _digest(a + node + b)
            folded.append(node)
        columns = {
            "doc_id": block["doc_id"],
            "leaf": block["hash"],
            "subroot": block["subroot"],
            "root": root,
            "before": before,
            "after": after,
            "folded_root": folded,
            "verified": [node == root for node in folded],
        }
        return pd.DataFrame(columns)

    subroots = tiers[-1].select("tree", F.col("hash").alias("subroot"))
    # As text, since pandas would round large ids next to NULL ones.
    blocks = leaves.withColumn("doc_id", F.col("doc_id").cast("string")).join(subroots, "tree")
    proven = blocks.groupBy("tree", _block()).cogroup(outer.groupBy("tree", "block")).applyInPandas(prove, schema)
    return proven.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
