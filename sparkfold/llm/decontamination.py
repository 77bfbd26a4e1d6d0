"""Find passages of benchmark items in documents.

Every benchmark item is compared with the document windows of its own size. Windows and items get
SimHash fingerprints; fingerprints are cut into ``MAX_BITS + 1`` blocks, and as two of them within
MAX_BITS bits agree in at least one block, a join on the blocks finds all of them. What it finds is
then verified by the exact similarity of the five-word shingles, weighted by how often they occur.

Similarity ignores the order of the shingles, so an item whose parts were moved around is found too.
Only windows that can pass are fingerprinted, which loses none:

* Of a similar window's shingles, 8 in 9 stand in the item. So a text without a shared shingle among
  every few of its own has no similar window, and neither has a window with too few shared ones.
* Moving a window forward to its first shared shingle never makes it less similar. So it's enough to
  look at windows that start with one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.text import content_key, let, shared_table, words

SHINGLE = 5
MIN_SIMILARITY = 0.8

#: Fingerprint distance up to which windows are verified. At a similarity of 0.8, 64-bit
#: fingerprints differ in about 10 bits, with a standard deviation of 3: one in 2,000 is further apart.
MAX_BITS = 19
BITS = 64


def shingles(text_words: Column, step: int = 1) -> Column:
    """Hashes of every ``step``-th run of SHINGLE words; of all words if there are fewer."""
    return let(
        text_words,
        lambda w: F.when(
            F.size(w) > 0,
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE + 1, F.lit(1)), F.lit(step)),
                lambda i: F.xxhash64(F.slice(w, i, F.lit(SHINGLE))),
            ),
        ).otherwise(F.array().cast("array<long>")),
    )


def lower_words(text: Column) -> Column:
    return words(F.lower(text))


def simhash(hashes: Column) -> Column:
    """The 64-bit SimHash of an array of hashes: each bit's majority."""
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(BITS - 1)),
        F.lit(0).cast("long"),
        lambda value, bit: F.when(
            2 * F.size(F.filter(hashes, lambda h: F.getbit(h, bit) == 1)) > F.size(hashes),
            value.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)),
        ).otherwise(value),
    )


def _blocks(fingerprint: Column) -> Column:
    """The values of the MAX_BITS + 1 blocks, each in its place."""
    width = BITS // (MAX_BITS + 1)
    return F.array(
        *(
            F.shiftrightunsigned(fingerprint, width * i).bitwiseAND(F.lit((1 << width) - 1))
            for i in range(MAX_BITS + 1)
        )
    )


def _fewest_shared(n: Column, size: Column) -> Column:
    """How many shingles a window of ``size`` must share with a similar item of ``n``."""
    return F.ceil((n + size) * (MIN_SIMILARITY / (1 + MIN_SIMILARITY)) - 1e-9).cast("int")


def _step(fewest: int) -> int:
    """The widest step at which every similar window still has a shared shingle under the step."""
    missing = (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)
    return max(1, min(fewest, math.ceil((1 / missing + 1) / 2) - 1))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs`` (text).

    One row per distinct text and item: key (the text's ``content_key``), item_id, similarity,
    first_word (from 0) and n_words of the most similar window. Case and white space don't
    matter. Texts and items without words match nothing; items are told apart by item_id and text.
    """
    items = shared_table(
        benchmark.select("item_id", shingles(lower_words(F.col("text"))).alias("s"))
        .where("size(s) > 0")
        .distinct()
        .select("item_id", "s", F.size("s").alias("n"), simhash(F.col("s")).alias("fp")),
        "benchmark-items",
    )
    fewest = items.agg(F.min("n")).first()[0]
    windows = shared_table(_windows(docs, items, _step(fewest or 1)), "benchmark-windows")
    pairs = _similar_windows(windows, items)
    best = F.max_by(
        F.struct("similarity", F.col("start") - 1, F.col("n") + SHINGLE - 1),
        F.struct("similarity", -F.col("start")),
    )
    found = pairs.groupBy("key", "item_id").agg(best.alias("best"))
    return found.select(
        "key",
        "item_id",
        F.col("best.similarity").alias("similarity"),
        F.col("best")["col2"].alias("first_word"),
        F.col("best")["col3"].alias("n_words"),
    )


def _windows(docs: DataFrame, items: DataFrame, step: int) -> DataFrame:
    """Item-sized windows that may be similar to an item: key, start (from 1), n, s, fp."""
    places = items.select("n", F.explode("s").alias("h")).distinct()
    keyed = docs.select(content_key(F.col("text")).alias("key"), "text")
    sampled = keyed.select("key", F.explode(shingles(lower_words(F.col("text")), step)).alias("h"))
    # Every step-th shingle of the shortest similar window, less those that the item may lack.
    fewest = F.floor(F.col("n") * MIN_SIMILARITY / step) - F.floor(F.col("n") * (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY))
    sharing = sampled.join(places, "h").groupBy("key", "n").count().where(F.col("count") >= fewest)
    sharing = shared_table(sharing.select("key").distinct(), "benchmark-keys")
    texts = keyed.join(sharing, "key", "left_semi").dropDuplicates(["key"])
    texts = shared_table(texts.select("key", shingles(lower_words(F.col("text"))).alias("s")), "benchmark-texts")

    shared = texts.select("key", F.size("s").alias("total"), F.posexplode("s").alias("i", "h")).join(places, "h")
    shared = shared.groupBy("key", "n", "total").agg(F.sort_array(F.collect_list("i")).alias("at"))

    def may_be_similar(start: Column, number: Column) -> Column:
        needed = _fewest_shared(F.col("n"), F.least(F.col("n"), F.col("total") - start))
        return F.get("at", number + needed - 1) < start + F.col("n")

    starts = shared.select("key", "n", F.explode(F.filter("at", may_be_similar)).alias("start"))
    spans = starts.groupBy("key").agg(F.collect_list(F.struct(F.col("start") + 1, "n")).alias("spans"))
    cut = F.transform(
        "spans",
        lambda w: F.struct(
            w["col1"].alias("start"), w["n"].alias("n"), F.slice("s", w["col1"], w["n"]).alias("s")
        ),
    )
    return texts.join(spans, "key").select("key", F.inline(cut)).withColumn("fp", simhash(F.col("s")))


def _similar_windows(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of windows and items of one size that are similar: key, start, n, item_id, similarity."""
    own = items.select(
        "n", "item_id", F.col("fp").alias("item_fp"), F.posexplode(_blocks(F.col("fp"))).alias("block", "value")
    )
    candidates = (
        windows.select("key", "start", "n", "fp", F.posexplode(_blocks(F.col("fp"))).alias("block", "value"))
        .join(own, ["n", "block", "value"])
        .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= MAX_BITS)
        .select("key", "start", "n", "item_id", "item_fp")
        .distinct()
    )
    id_of = ["key", "start", "n", "item_id", "item_fp"]
    in_window = (
        candidates.join(windows.select("key", "start", "n", "s"), ["key", "start", "n"])
        .select(*id_of, F.size("s").alias("size"), F.explode("s").alias("h"))
        .groupBy(*id_of, "size", "h")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    in_item = (
        items.select("item_id", F.col("fp").alias("item_fp"), F.explode("s").alias("h"))
        .groupBy("item_id", "item_fp", "h")
        .agg(F.count(F.lit(1)).alias("item_times"))
    )
    same_item = (
        in_window["item_id"].eqNullSafe(in_item["item_id"])
        & (in_window["item_fp"] == in_item["item_fp"])
        & (in_window["h"] == in_item["h"])
    )
    shared = F.sum(F.least("times", "item_times"))
    return (
        in_window.join(in_item, same_item)
        .groupBy(*(in_window[c] for c in id_of), "size")
        .agg(shared.alias("shared"))
        .select("key", "start", "n", "item_id", (F.col("shared") / (F.col("n") + F.col("size") - F.col("shared"))).alias("similarity"))
        .where(F.col("similarity") >= MIN_SIMILARITY)
    )


def leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The leaks of every document: doc_id, item_id, similarity, first_word, n_words."""
    ids = docs.select("doc_id", content_key(F.col("text")).alias("key"))
    return ids.join(find_leaks(docs, benchmark), "key").drop("key")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    leaked = shared_table(find_leaks(docs, benchmark).select("key").distinct(), "leaked-texts")
    return docs.join(leaked, content_key(docs["text"]) == leaked["key"], "left_anti")
