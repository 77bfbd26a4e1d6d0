"""Mix the sources of a corpus to target weights by Pareto order sampling.

Each source has a target, in words. A document of a source whose target is c times its size is
taken floor(c) times for certain. The rest of the target is filled by a sample: documents are
ranked by the odds of a random number divided by the odds of their inclusion, and taken in that
order until the rest is reached. Long documents are included more often than short ones, as they
teach a model to use a long context. The ranks come from a hash of the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.llm.text import BLANKS, content_key, shared_table

#: Weights of the sources in code point order, repeated.
CYCLE = (5, 2, 1)
MAX_REPEATS = 3

#: A document of this many words lies halfway between the shortest and the longest ones.
TYPICAL_SIZE = 500.0

#: Ranks are summed in this many buckets, and only one bucket of a source is put in exact order.
BUCKETS = 4096


def n_words(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """``sizes`` (one row per source: source, source_size and any others) with each source's target.

    The targets share the sum of all sizes by weight and stop at MAX_REPEATS times the source's
    size; what they leave is shared among the others. So there is a level at which every target
    is either weight * level or its limit. With sources in the order of limit / weight, the first
    k are at their limit, for the smallest k that leaves a level below the limit of the next.
    The windows run over one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(ordered) - 1) % len(cycle)
    weighted = sizes.withColumn("weight", F.array(*map(F.lit, cycle))[place]).withColumn(
        "most", F.col("source_size") * MAX_REPEATS
    )
    everything = Window.partitionBy(F.lit(0))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levels = weighted.withColumn("candidate", left / F.sum("weight").over(after)).withColumn(
        "number", F.row_number().over(by_limit)
    )
    fits = F.col("candidate") * F.col("weight") <= F.col("most")
    level = F.coalesce(F.min_by("candidate", F.when(fits, F.col("number"))).over(everything), F.lit(0.0))
    return levels.withColumn("level", level).select(
        *sizes.columns,
        F.least(F.col("level") * F.col("weight"), F.col("most").cast("double")).alias("target"),
    )


def _longness(size: Column) -> Column:
    """0 for a document without words, towards 1 for very long ones."""
    return size / (size + TYPICAL_SIZE)


def _inclusion(size: Column, share: Column, mean_longness: Column) -> Column:
    """The chance to include a document of a source of whose words ``share`` is wanted.

    ``mean_longness`` is weighted by size, so the words expected of the source are still its share.
    The chance stays between 0 and 1, and is ``share`` itself where that is 0.
    """
    return share + F.least(share, 1 - share) / 2 * (_longness(size) - mean_longness)


def _rank(doc_id: Column, text_key: Column, inclusion: Column, seed: int) -> Column:
    """The Pareto rank q = (u / (1 - u)) / (p / (1 - p)), as q / (1 + q), which lies between 0 and 1."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text_key), 11) + 0.5) / float(1 << 53)
    random_odds, odds = u / (1 - u), inclusion / (1 - inclusion)
    return F.when(inclusion > 0, random_odds / (random_odds + odds))


def plan_mix(docs: DataFrame, cycle: tuple[int, ...] = CYCLE, seed: int = 7) -> DataFrame:
    """What to take from every source: source, source_size, target, copies, share, mean_longness and cut.

    ``docs`` has doc_id, source, size and text_key. Every document is taken ``copies`` times, and
    once more if its rank is at most ``cut``, the rank at which the words taken come nearest to
    the target. The seed fixes the sample; rows that repeat a doc_id and text share a rank.
    """
    mean_longness = F.coalesce(F.try_divide(F.sum(F.col("size") * _longness(F.col("size"))), F.sum("size")), F.lit(0.0))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), mean_longness.alias("mean_longness"))
    targets = source_targets(shared_table(sizes, "source-sizes"), cycle)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A ratio that is whole but for rounding leaves nothing to sample.
    copies = F.floor(times + 1e-9)
    shares = targets.withColumn("copies", copies).withColumn("share", F.greatest(times - copies, F.lit(0.0)))
    shares = shared_table(shares, "source-shares")

    sampled = shares.where("share > 0").withColumn(
        "rest", F.col("target") - F.col("copies") * F.col("source_size")
    )
    ranked = docs.join(sampled, docs["source"].eqNullSafe(sampled["source"])).select(
        sampled["source"],
        "rest",
        "size",
        _rank(F.col("doc_id"), F.col("text_key"), _inclusion(F.col("size"), sampled["share"], sampled["mean_longness"]), seed).alias("rank"),
    )
    ranked = ranked.withColumn("bucket", F.floor(F.col("rank") * BUCKETS))
    sums = ranked.groupBy("source", "rest", "bucket").agg(F.sum("size").alias("words"))
    until = Window.partitionBy("source").orderBy("bucket")
    sums = sums.withColumn("reached", F.sum("words").over(until))
    edge = sums.where("reached >= rest and reached - words < rest").select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), (F.col("reached") - F.col("words")).alias("before")
    )
    in_edge = ranked.join(edge, ranked["source"].eqNullSafe(edge["s"]) & (ranked["bucket"] == edge["b"]))
    exact = in_edge.withColumn(
        "reached", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    )
    cuts = exact.groupBy("source", "b", "before", "rest").agg(
        F.min_by(F.struct("rank", "reached"), F.abs(F.col("reached") - F.col("rest"))).alias("nearest")
    )
    start = F.col("b") / BUCKETS  # nothing of this bucket
    nearer = F.abs(F.col("nearest.reached") - F.col("rest")) < F.abs(F.col("before") - F.col("rest"))
    cuts = cuts.select(F.col("source").alias("s"), F.when(nearer, F.col("nearest.rank")).otherwise(start).alias("cut"))
    return shares.join(cuts, shares["source"].eqNullSafe(cuts["s"]), "left").select(shares["*"], "cut")


def _times_taken(doc: Column, plan: Column, seed: int) -> Column:
    """How often a document (doc_id, text_key, size) is taken under its source's plan."""
    inclusion = _inclusion(doc["size"], plan["share"], plan["mean_longness"])
    rank = _rank(doc["doc_id"], doc["text_key"], inclusion, seed)
    return (plan["copies"] + F.when(rank <= plan["cut"], 1).otherwise(0)).cast("int")


def describe_mix(docs: DataFrame, cycle: tuple[int, ...] = CYCLE, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken (words, with repeats).

    NULL texts have no words. A NULL source is a source of its own, the last.
    """
    sized = shared_table(_sized(docs), "document-sizes")
    plan = shared_table(plan_mix(sized, cycle, seed), "mix-plan")
    doc, own = F.struct(*(sized[c] for c in sized.columns)), F.struct(*(plan[c] for c in plan.columns))
    return sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(
        sized["doc_id"], "size", "source_size", "target", (F.col("size") * _times_taken(doc, own, seed)).alias("taken")
    )


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", *_measures(F.col("text")))


def _measures(text: Column) -> list[Column]:
    return [n_words(text).alias("size"), F.xxhash64(content_key(text)).alias("text_key")]


def mix(docs: DataFrame, cycle: tuple[int, ...] = CYCLE, seed: int = 7) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, with all its columns.

    NULL texts and sources count as in ``describe_mix``; an empty table gives an empty mix.
    """
    plan = shared_table(plan_mix(shared_table(_sized(docs), "document-sizes"), cycle, seed), "mix-plan")
    plan = plan.select(F.struct(*(plan[c] for c in plan.columns)).alias("plan"))
    # Packed rows: no column of the documents can clash with the plan.
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        F.struct(docs["doc_id"], *_measures(docs["text"])).alias("doc"),
    )
    rows = rows.join(plan, F.col("row.source").eqNullSafe(F.col("plan.source")))
    times = _times_taken(F.col("doc"), F.col("plan"), seed)
    return rows.select(F.explode(F.array_repeat("row", times)).alias("row")).select("row.*")
