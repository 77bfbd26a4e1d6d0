"""Model operators: bag-of-words features, folds, logistic regression and
linear SVM through MLlib, confusion metrics, threshold sweeps, Gaussian naive
Bayes, and kernel SVM scoring with a given support set.

Only model parameters reach the driver; scoring stays a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.sequence import with_position
from sparkfold.operators.text import token_array
from sparkfold.session import stored

# Decision thresholds 0.02, 0.03, ..., 0.99 of the admission sweep.
SWEEP_THRESHOLDS = tuple(round(0.02 + 0.01 * i, 2) for i in range(98))

#: Numbers of a sum over all rows that one task adds up.
SLICE = 8192

#: Tokens and rows that one task of a cross-validation holds at a time, on average.
BLOCK = 500_000


def bag_of_words(docs: DataFrame, key: str = "line_id", col: str = "text",
                 binary: bool = False) -> DataFrame:
    """Sparse matrix ``(key, token, term_id, value)`` of white-space tokens.

    ``term_id`` numbers the distinct tokens densely from 0 in code-point order; the
    numbering is computed in token-prefix buckets, not in a single task.
    """
    tokens = docs.select(key, F.explode(token_array(F.col(col), "whitespace")).alias("token"))
    counts = tokens.groupBy(key, "token").agg(F.count(F.lit(1)).alias("n"))
    vocab = with_position(
        counts.select("token").distinct().withColumn("_k", F.lit(0)),
        ["_k"], [F.col("token")], F.substring("token", 1, 2), pos="term_id",
    ).select("token", F.col("term_id").cast("int"))
    value = F.lit(1.0) if binary else F.col("n").cast("double")
    return counts.join(vocab, "token").select(key, "token", "term_id", value.alias("value"))


def assign_folds(df: DataFrame, key: str, folds: int, seed: int = 42) -> DataFrame:
    """Add ``fold``: a seeded random permutation cut round-robin into ``folds``
    parts whose sizes differ by at most one."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    ranked = with_position(
        df.withColumn("_h", h).withColumn("_k", F.lit(0)), ["_k"],
        [F.col("_h"), F.col(key)], F.floor(F.col("_h") / F.lit(float(1 << 52))), pos="_pos",
    )
    return ranked.withColumn("fold", (F.col("_pos") % folds).cast("int")).drop("_h", "_k", "_pos")


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(batch)``, a vector of fixed length, over all batches of ``rows``.

    Tasks add up what the others found, slice by slice, so the driver gets the vector once,
    however many tasks there are.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            found = measure(batch)
            total = found if total is None else total + found
        for number, start in enumerate(range(0, 0 if total is None else len(total), SLICE)):
            values = pa.array([total[start:start + SLICE]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), values], ["slice", "total"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": parts["slice"].iloc[:1], "total": [np.sum(np.stack(parts["total"]), axis=0)]})

    schema = "slice int, total array<double>"
    found = rows.mapInArrow(part, schema).groupBy("slice").applyInPandas(add, schema).collect()
    return np.concatenate([row.total for row in sorted(found, key=lambda row: row.slice)])


def minimize(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], bends: np.ndarray, tol: float = 1e-8,
             steps: int = 1000, memory: int = 10) -> np.ndarray:
    """Where a smooth convex function, given as its value and slope, is smallest (L-BFGS, from zero).

    ``bends`` is about how strongly it curves along each axis. Stops when no slope exceeds ``tol``.
    """
    at, past, scale = np.zeros(len(bends)), [], 1.0
    value, slope = loss(at)
    for _ in range(steps):
        if np.abs(slope).max() <= tol:
            break
        move, shares = slope.copy(), []
        for moved, turned in reversed(past):
            shares.append(moved @ move / (moved @ turned))
            move -= shares[-1] * turned
        move *= scale / bends
        for (moved, turned), share in zip(past, reversed(shares), strict=True):
            move += (share - turned @ move / (moved @ turned)) * moved
        reach = 1.0
        while True:
            there = at - reach * move
            new_value, new_slope = loss(there)
            # Near the minimum, rounding hides how much the value falls.
            if new_value <= value - 1e-4 * reach * (slope @ move) + 1e-13 * abs(value) or reach < 1e-6:
                break
            reach /= 2
        moved, turned = there - at, new_slope - slope
        if moved @ turned <= 0:
            break
        past = [*past, (moved, turned)][-memory:]
        scale = moved @ turned / (turned @ (turned / bends))
        at, value, slope = there, new_value, new_slope
    return at


def fit_logistic(rows: DataFrame, size: int, l2: float) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimize the mean logistic loss plus ``l2 / 2`` times the squared weights.

    ``rows`` has ``label`` (0 or 1) and the arrays ``terms`` (numbers below ``size``) and ``values``
    (at least 0). With one label only, the intercept is infinite.
    """
    n, ones = rows.agg(F.count("label"), F.sum("label")).first()
    if not n:
        raise ValueError("there are no labelled rows to train on")
    if ones in (0, n):
        return np.zeros(size), math.inf if ones else -math.inf

    def cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = batch.column("terms")
        row = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
        return row, terms.flatten().to_numpy(), batch.column("values").flatten().to_numpy()

    def curvature(batch: pa.RecordBatch) -> np.ndarray:
        row, term, value = cells(batch)
        length = np.bincount(row, value, batch.num_rows) + 1
        return np.append(np.bincount(term, value * length[row], size), length.sum()) / 4

    def loss(at: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = at[:-1], at[-1]

        def measure(batch: pa.RecordBatch) -> np.ndarray:
            row, term, value = cells(batch)
            label = batch.column("label").to_numpy()
            z = np.bincount(row, value * weights[term], batch.num_rows) + intercept
            error = np.exp(-np.logaddexp(0, -z)) - label
            return np.concatenate([np.bincount(term, value * error[row], size), [error.sum(), (np.logaddexp(0, z) - label * z).sum()]])

        total = summed(rows, measure) / n
        return total[-1] + l2 / 2 * weights @ weights, total[:-1] + l2 * np.append(weights, 0.0)

    found = minimize(loss, summed(rows, curvature) / n + np.append(np.full(size, l2), 0.0))
    return found[:-1], float(found[-1])


def cross_validate(cells: DataFrame, rows: DataFrame, folds: int, epochs: int = 10,
                   l2: float = 0.01) -> tuple[list[float], list[float]]:
    """Held-out and training accuracy per fold of an L2-penalized logistic model on sparse rows.

    ``cells`` is the matrix ``(row, term, value)`` with values of at least 0; ``rows`` has ``row``,
    ``y`` (0 or 1) and ``fold``. All folds train at once: the weights are a table with one row per
    term and an array over the folds, so each epoch is one pass over the matrix, and the driver only
    holds one intercept per fold. An epoch moves every weight to the minimum of a parabola that lies
    above the loss, so the loss never rises.

    Rows are dealt into blocks. A block gets the weights of its own terms and returns one slope for
    each, so a term moves between tasks once for each block, not for each row that holds it.
    """
    def each(value) -> Column:
        return F.array(*[value(k) for k in range(folds)])

    sizes = cells.groupBy("row").agg((F.sum("value") + 1).alias("size"))
    rows = stored(rows.join(sizes, "row", "left").fillna(1.0, ["size"]), "fold-rows")
    per_fold = {r.fold: (r.n, r.size) for r in rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).collect()}
    n_all, size_all = (sum(part[i] for part in per_fold.values()) for i in (0, 1))
    trained = [n_all - per_fold.get(k, (0, 0))[0] for k in range(folds)]
    curve = [(size_all - per_fold.get(k, (0, 0))[1]) / 4 for k in range(folds)]
    intercept = [0.0] * folds

    # The parabola's curvature for each term and fold, times the number of training rows.
    bends = each(lambda k: F.sum(F.when(F.col("fold") != k, F.col("value") * F.col("size") / 4).otherwise(0.0)))
    weights = cells.join(rows.select("row", "fold", "size"), "row").groupBy("term").agg(bends.alias("bend"))
    weights = stored(weights.withColumn("weight", each(lambda k: F.lit(0.0))), "fold-weights")

    block = F.pmod(F.xxhash64("row"), F.lit(int((size_all or 0) // BLOCK) + 1)).alias("block")
    dealt = rows.join(cells.groupBy("row").agg(F.collect_list("term").alias("terms"), F.collect_list("value").alias("values")),
                      "row", "left").select(block, "y", "fold", "terms", "values")
    dealt = stored(dealt, "fold-blocks")
    needed = stored(dealt.select("block", F.explode("terms").alias("term")).distinct(), "fold-terms")

    def pass_over(measure: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
        """``measure`` of each block: its distances to every fold's boundary, and what they belong to."""
        start = np.array(intercept)

        def run(part: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
            known = known.sort_values("term")
            terms = known["term"].to_numpy()
            held = part["terms"].map(lambda found: 0 if found is None else len(found)).to_numpy()
            row = np.repeat(np.arange(len(part)), held)
            full = part[held > 0]
            term = np.searchsorted(terms, np.concatenate([*full["terms"], terms[:0]]))
            value = np.concatenate([*full["values"], np.zeros(0)])
            weight = np.stack([*known["weight"], np.zeros(folds)])
            z = np.stack([np.bincount(row, value * weight[term, k], len(part)) for k in range(folds)], axis=1) + start
            return measure(z, part["y"].to_numpy()[:, None], part["fold"].to_numpy()[:, None] == np.arange(folds), row, term, value, terms)

        return dealt.groupBy("block").cogroup(needed.join(weights.select("term", "weight"), "term").groupBy("block")).applyInPandas(run, schema)

    def slopes(z, y, held_out, row, term, value, terms) -> pd.DataFrame:
        """The slope for each term, and under no term that for the intercepts."""
        error = np.where(held_out, 0.0, np.exp(-np.logaddexp(0, -z)) - y)
        found = np.stack([np.bincount(term, value * error[row, k], len(terms)) for k in range(folds)], axis=1)
        return pd.DataFrame({"term": pd.array([*terms, None], "Int64"), "error": [*found, error.sum(axis=0)]})

    def hits(z, y, held_out, *_) -> pd.DataFrame:
        right = (z > 0) == (y == 1)
        return pd.DataFrame({"own": [(right & ~held_out).sum(axis=0)], "held": [(right & held_out).sum(axis=0)]})

    for _ in range(epochs):
        found = stored(pass_over(slopes, "term bigint, error array<double>").groupBy("term").agg(
            each(lambda k: F.sum(F.get("error", k))).alias("error")), "fold-slopes")
        total = found.where("term is null").first()
        totals = total.error if total else intercept
        moved = each(lambda k: F.get("weight", k) - (F.get("error", k) + l2 * trained[k] * F.get("weight", k))
                     / (F.get("bend", k) + l2 * trained[k]))
        weights = stored(weights.join(found, "term").select("term", "bend", moved.alias("weight")), "fold-weights")
        intercept = [b - total / c if c else b for b, total, c in zip(intercept, totals, curve, strict=True)]

    right = pass_over(hits, "own array<bigint>, held array<bigint>").agg(
        *[F.sum(F.get(part, k)) for part in ("held", "own") for k in range(folds)]).first()
    sizes = [per_fold.get(k, (0, 0))[0] for k in range(folds)] + trained
    accuracy = [count / size if size else None for count, size in zip(right, sizes, strict=True)]
    return accuracy[:folds], accuracy[folds:]


def confusion_metrics(df: DataFrame, label: str, prediction: str, positive=1,
                      group: Sequence[str] = ()) -> DataFrame:
    """Confusion counts, accuracy, precision and recall, per ``group``."""
    lab = F.col(label) == F.lit(positive)
    pre = F.col(prediction) == F.lit(positive)
    agg = df.groupBy(*group).agg(
        F.count_if(pre & lab).alias("tp"), F.count_if(pre & ~lab).alias("fp"),
        F.count_if(~pre & ~lab).alias("tn"), F.count_if(~pre & lab).alias("fn"),
    )
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return agg.select(
        *group, "tp", "fp", "tn", "fn",
        ((F.col("tp") + F.col("tn")) / total).alias("accuracy"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
    )


def threshold_sweep(scored: DataFrame, prob: str, label: str,
                    thresholds: Sequence[float] = SWEEP_THRESHOLDS, positive=1) -> DataFrame:
    """Accuracy, precision and recall at each threshold (predict positive when
    ``prob >= threshold``), with ``is_best`` on the smallest most accurate one.

    Each row is binned once by how many thresholds it reaches; the metrics come from
    cumulative counts over the at most ``len(thresholds) + 1`` bins, so the cost does
    not grow with the number of thresholds and only the bin counts leave the cluster.
    """
    ts = sorted(float(t) for t in thresholds)
    arr = F.array(*[F.lit(t) for t in ts])
    bins = scored.select(
        F.size(F.filter(arr, lambda t: t <= F.col(prob))).alias("bin"),
        (F.col(label) == F.lit(positive)).cast("int").alias("pos"),
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.sum("pos").alias("p")).collect()
    n_at = {r.bin: (r.n, r.p) for r in bins}
    total = sum(n for n, _ in n_at.values())
    ap = sum(p for _, p in n_at.values())
    rows = []
    for i, t in enumerate(ts, start=1):
        pp = sum(n for b, (n, _) in n_at.items() if b >= i)
        tp = sum(p for b, (_, p) in n_at.items() if b >= i)
        tn = total - ap - (pp - tp)
        rows.append((t, (tp + tn) / total if total else None, tp / pp if pp else None, tp / ap if ap else None))
    accs = [r[1] for r in rows if r[1] is not None]
    best = min((r[0] for r in rows if r[1] == max(accs)), default=None) if accs else None
    out = [(t, a, pr, rc, t == best) for t, a, pr, rc in rows]
    return scored.sparkSession.createDataFrame(
        out, "threshold double, accuracy double, precision double, recall double, is_best boolean")


def fit_gaussian_nb(train: DataFrame, features: Sequence[str], label: str,
                    classes: Sequence[int] = (0, 1), var_smoothing: float = 1e-9) -> DataFrame:
    """One-row table of priors, means and smoothed variances per class."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        aggs.append(F.var_pop(f).alias(f"_v_{f}"))
    for c in classes:
        in_c = F.col(label) == F.lit(c)
        aggs.append(F.count_if(in_c).alias(f"n_{c}"))
        for f in features:
            aggs.append(F.avg(F.when(in_c, F.col(f))).alias(f"m_{c}_{f}"))
            aggs.append(F.var_pop(F.when(in_c, F.col(f))).alias(f"v_{c}_{f}"))
    stats = train.agg(*aggs)
    eps = F.lit(var_smoothing) * F.greatest(*[F.col(f"_v_{f}") for f in features])
    cols = [F.col("_n")]
    for c in classes:
        cols.append((F.col(f"n_{c}") / F.col("_n")).alias(f"prior_{c}"))
        for f in features:
            cols.append(F.col(f"m_{c}_{f}"))
            cols.append((F.col(f"v_{c}_{f}") + eps).alias(f"v_{c}_{f}"))
    return stats.select(*cols)


def naive_bayes_score(df: DataFrame, model: DataFrame, features: Sequence[str],
                      classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Add ``ll_<c>`` (log prior plus Gaussian log-likelihood) and ``predicted``;
    ties go to the first class. The model is one row of parameters, collected and
    inlined into the scoring expression."""
    params = model.first().asDict()
    lls = []
    for c in classes:
        ll = F.log(F.lit(params[f"prior_{c}"]))
        for f in features:
            v = F.lit(params[f"v_{c}_{f}"])
            ll = ll + (F.lit(-0.5) * F.log(F.lit(2 * math.pi) * v)
                       - F.pow(F.col(f) - F.lit(params[f"m_{c}_{f}"]), 2) / (F.lit(2.0) * v))
        lls.append(ll.alias(f"ll_{c}"))
    out = df.select(*df.columns, *lls)
    best = F.lit(classes[0])
    best_ll = F.col(f"ll_{classes[0]}")
    for c in classes[1:]:
        better = F.col(f"ll_{c}") > best_ll
        best = F.when(better, F.lit(c)).otherwise(best)
        best_ll = F.when(better, F.col(f"ll_{c}")).otherwise(best_ll)
    return out.withColumn("predicted", best.cast("int"))


def _kernel(x: Column, sv: Column, kernel: str, gamma: float, coef0: float, degree: int) -> Column:
    dot = F.aggregate(F.zip_with(x, sv, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    if kernel == "linear":
        return dot
    if kernel == "polynomial":
        return F.pow(F.lit(gamma) * dot + F.lit(coef0), F.lit(float(degree)))
    if kernel == "rbf":
        sq = F.aggregate(F.zip_with(x, sv, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
        return F.exp(F.lit(-gamma) * sq)
    if kernel == "sigmoid":
        return F.tanh(F.lit(gamma) * dot + F.lit(coef0))
    raise ValueError(f"unknown kernel {kernel!r}")


def svm_score(df: DataFrame, support: Sequence[tuple[Sequence[float], float]], intercept: float,
              kernel: str = "linear", gamma: float = 1.0, coef0: float = 0.0, degree: int = 3,
              features: str = "features", classes: tuple[int, int] = (0, 1)) -> DataFrame:
    """Add ``decision = intercept + sum(dual * K(x, sv))`` over the support set and
    ``predicted``: the second class when the decision is positive.

    The support set is a trained model's parameters; it is inlined into the
    expression, so scoring is a projection with no join and no shuffle.
    """
    svs = F.array(*[
        F.struct(F.array(*[F.lit(float(v)) for v in sv]).alias("sv"), F.lit(float(d)).alias("dual"))
        for sv, d in support
    ])
    x = F.col(features)
    decision = F.aggregate(
        svs, F.lit(float(intercept)),
        lambda acc, s: acc + s["dual"] * _kernel(x, s["sv"], kernel, gamma, coef0, degree),
    )
    return df.withColumn("decision", decision).withColumn(
        "predicted", F.when(F.col("decision") > 0, F.lit(classes[1])).otherwise(F.lit(classes[0])).cast("int"))


def svm_decisions(df: DataFrame, kernel: str, gamma: float = 1.0, coef0: float = 0.0, degree: int = 3) -> DataFrame:
    """Add ``decision`` for rows that carry their model: ``x``, ``intercept`` and ``support``."""
    return df.withColumn("decision", F.aggregate(
        "support", F.col("intercept"),
        lambda acc, s: acc + s["dual"] * _kernel(F.col("x"), s["sv"], kernel, gamma, coef0, degree)))


def dataset_profile(matrix: DataFrame, key: str = "line_id", term: str = "term_id") -> DataFrame:
    """Rows, distinct features and non-zero entries of a long sparse matrix."""
    return matrix.agg(F.count_distinct(key).alias("n_rows"), F.count_distinct(term).alias("n_features"),
                      F.count(F.lit(1)).alias("nnz"))


def assemble_features(blocks: Sequence[DataFrame], keys: Sequence[str], col: str = "features") -> DataFrame:
    """Concatenate feature blocks, in the given order, into one vector per key;
    keys missing from any block give no row."""
    out = None
    for i, b in enumerate(blocks):
        part = b.select(*keys, F.col(col).alias(f"_b{i}"))
        out = part if out is None else out.join(part, list(keys))
    return out.select(*keys, F.concat(*[F.col(f"_b{i}") for i in range(len(blocks))]).alias(col))
