"""Column functions over classifier score arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkfold.functions.vectors import with_scalar

# Label names of the motion classifier, in score order.
MOTION_LABELS = ("idle", "shake", "tap", "wave")


def softmax(p: Column) -> Column:
    e = with_scalar(p, F.array_max(p), lambda v, m: F.exp(v - m))
    total = F.aggregate(e, F.lit(0.0), lambda s, v: s + v)
    return with_scalar(e, total, lambda v, t: v / t)


def label_scores(scores: Column, labels: Sequence[str] = MOTION_LABELS, use_softmax: bool = False) -> Column:
    """``struct(predictions, best_label, best_score)``: labels paired with scores
    (optionally through a softmax); the best is the largest, ties to the lower index."""
    p = F.transform(scores, lambda v: v.cast("double"))
    if use_softmax:
        p = softmax(p)
    names = F.array(*[F.lit(x) for x in labels])
    pairs = F.transform(names, lambda name, i: F.struct(name.alias("label"), F.element_at(p, i + 1).alias("score")))
    ranked = F.transform(names, lambda name, i: F.struct(F.element_at(p, i + 1).alias("s"), (-i).alias("o"), name.alias("label")))
    best = F.array_max(ranked)
    return F.struct(pairs.alias("predictions"), best["label"].alias("best_label"), best["s"].alias("best_score"))


def quantize(values: Column, scale: float, zero_point: int, lo: int = -128, hi: int = 127) -> Column:
    """``clamp(round(x / scale) + zero_point)``, rounding half away from zero."""
    return F.transform(values, lambda v: F.least(F.lit(float(hi)), F.greatest(
        F.lit(float(lo)), F.round(v.cast("double") / F.lit(scale)) + F.lit(zero_point))).cast("int"))


def dequantize(q: Column, scale: float, zero_point: int) -> Column:
    return F.transform(q, lambda v: (v - F.lit(zero_point)).cast("double") * F.lit(scale))


def entropy(p: Column) -> Column:
    """``-sum p ln p`` (0 ln 0 = 0); NULL when any value is negative."""
    terms = F.transform(p, lambda v: F.when(v > 0, -v * F.log(v)).otherwise(F.lit(0.0)))
    return F.when(~F.exists(p, lambda v: v < 0), F.aggregate(terms, F.lit(0.0), lambda s, v: s + v))


def kl_from_uniform(p: Column) -> Column:
    n = F.size(p).cast("double")
    terms = F.transform(p, lambda v: F.when(v > 0, v * F.log(v * n)).otherwise(F.lit(0.0)))
    return F.when(~F.exists(p, lambda v: v < 0), F.aggregate(terms, F.lit(0.0), lambda s, v: s + v))


def logsumexp(p: Column) -> Column:
    m = F.array_max(p)
    return m + F.log(F.aggregate(p, F.lit(0.0), lambda s, v: s + F.exp(v - m)))


def fixed5(x: Column) -> Column:
    """A number written with exactly five digits after the decimal point."""
    return F.format_string("%.5f", x)


def map_labels(col: Column, mapping: dict, default=None, strict: bool = False) -> Column:
    """Recode values through ``mapping``; unmapped values become ``default``, or
    fail the job when ``strict``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(m, col)
    if strict:
        return F.when(found.isNotNull(), found).otherwise(
            F.raise_error(F.concat(F.lit("unmapped label: "), col.cast("string"))))
    return F.coalesce(found, F.lit(default)) if default is not None else found
