"""Embedding operators: gallery enrolment and pruning, best-match search,
pairwise similarity and distance joins, barycenters and standardization.

Pairwise work runs on blocks of vectors: each side is cut into blocks of at most
``BLOCK`` vectors (a hot camera or a large gallery becomes many blocks), block
pairs are formed by an equi-join on block ids, and numpy compares two blocks at a
time inside Arrow batches, emitting only the pairs that pass. No task ever holds a
whole group and no all-pairs row set is materialized.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.functions.vectors import as_double, l2_normalize, mean_of
from sparkfold.operators.sequence import with_position
from sparkfold.session import cut_lineage

BLOCK = 512

#: Probe blocks, and gallery blocks, that ``match_gallery`` sends to one place together.
PROBES_TOGETHER = ENTRIES_TOGETHER = 16


def usable(df: DataFrame, vec: str = "vector") -> DataFrame:
    """Rows with a non-NULL, non-zero vector, plus ``unit`` (the unit vector)."""
    return df.withColumn("unit", l2_normalize(F.col(vec))).filter(F.col("unit").isNotNull())


def enroll_gallery(samples: DataFrame, identity: str = "person",
                   order: Sequence[str] = ("captured_at", "vec_id"), confirm: int = 5) -> DataFrame:
    """Per identity, each complete run of ``confirm`` consecutive unit vectors
    becomes one entry: the element-wise mean (not renormalized). Incomplete last
    runs are not enrolled."""
    ts, key = order
    pos = with_position(
        samples, [identity], [F.col(ts), F.col(key)],
        F.floor(F.unix_seconds(F.col(ts)) / 86400), pos="_pos",
    )
    runs = pos.withColumn("_run", F.floor(F.col("_pos") / confirm)).groupBy(identity, "_run").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(F.struct(
            F.col("_pos"), F.col(key).alias("id"), F.col("camera_id"), F.col(ts).alias("ts"), F.col("unit")
        ))).alias("_items"),
    ).filter(F.col("_n") == confirm)
    last = F.element_at("_items", -1)
    return runs.select(
        identity,
        (F.col("_run") + 1).cast("int").alias("enrolled_seq"),
        F.element_at("_items", 1)["id"].alias("first_vec_id"),
        last["id"].alias("last_vec_id"),
        last["camera_id"].alias("camera_id"),
        last["ts"].alias("enrolled_at"),
        mean_of(F.transform("_items", lambda x: x["unit"])).alias("centroid"),
    )


def prune_gallery(gallery: DataFrame, mode: str = "capacity", capacity: int = 7,
                  name: str | None = None) -> DataFrame:
    """Keep each camera's gallery within bounds: the newest ``capacity`` entries,
    everything but the oldest entry, or everything but a person's earliest entry."""
    age = F.struct("enrolled_at", "person", "enrolled_seq")
    if mode == "capacity":
        newest = with_position(
            gallery, ["camera_id"],
            [F.col("enrolled_at").desc(), F.col("person").desc(), F.col("enrolled_seq").desc()],
            -F.floor(F.unix_seconds("enrolled_at") / 86400), pos="_rank",
        )
        return newest.filter(F.col("_rank") < capacity).drop("_rank")
    if mode == "drop_oldest":
        doomed = gallery.groupBy("camera_id").agg(F.min(age).alias("_a"))
    elif mode == "delete_name":
        doomed = gallery.filter(F.col("person") == F.lit(name)).groupBy("camera_id").agg(F.min(age).alias("_a"))
    else:
        raise ValueError(f"unknown prune mode {mode!r}")
    doomed = doomed.select("camera_id", F.col("_a.person").alias("person"),
                           F.col("_a.enrolled_seq").alias("enrolled_seq"))
    return gallery.join(doomed, ["camera_id", "person", "enrolled_seq"], "left_anti")


def _pivots(df: DataFrame, key: str, space: str, count: int) -> np.ndarray:
    """The origin and up to ``count`` vectors of the table, one from each of as many parts of it."""
    part = F.pmod(F.xxhash64(F.lit(1), key), F.lit(max(count, 1)))
    chosen = df.groupBy(part.alias("part")).agg(F.min_by(space, F.xxhash64(key)).alias("pivot")).orderBy("part").collect()
    found = np.array([row["pivot"] for row in chosen], dtype=np.float64)
    return np.vstack([np.zeros(found.shape[1:]), found[:count]]) if len(found) else found


def _with_away(df: DataFrame, space: str, pivots: np.ndarray) -> DataFrame:
    """Add ``away``: each vector's distances to the pivots, the first of which is its length."""
    @F.pandas_udf("array<double>")
    def distances(vectors: pd.Series) -> pd.Series:
        v = _stack(vectors)
        squares = (v * v).sum(1)[:, None] + (pivots * pivots).sum(1)[None, :] - 2 * v @ pivots.T
        return pd.Series(list(np.sqrt(np.maximum(squares, 0.0))))

    return df.withColumn("away", distances(space))


def _blocks(df: DataFrame, group: Sequence[str], key: str, cols: Sequence[str],
            pivots: int | None = None, block: int | None = None) -> DataFrame:
    """Cut each group into blocks of about BLOCK rows; one row per block with ``ids``,
    one array per column in ``cols``, and with ``pivots`` the block's least and greatest
    distance to each of them, ``lo`` and ``hi``.

    Blocks are hash blocks, or with ``pivots`` consecutive runs of rows sorted by their
    nearest pivot and the distance to it (numbered with bucketed prefix sums). A block then
    covers a narrow range of places, and whole block pairs can be ruled out.
    """
    group, block = list(group), block or BLOCK
    if group:
        sizes = df.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block).alias("_nb"))
        tagged = df.join(sizes, group)
    else:
        tagged = df.withColumn("_nb", F.lit(max(1, -(-df.count() // block))))
    ranges = []
    if pivots is None:
        tagged = tagged.withColumn("blk", F.pmod(F.xxhash64(F.col(key)), F.col("_nb")))
    else:
        near = F.array_min("away")
        tagged = tagged.withColumn("_cell", F.array_position("away", near)).withColumn("_near", near)
        bucket = F.col("_cell") * (1 << 30) + F.least(F.floor(F.col("_near") * 64), F.lit((1 << 30) - 1))
        tagged = with_position(tagged, group or ["_nb"], [F.col("_cell"), F.col("_near"), F.col(key)], bucket,
                               pos="_p").withColumn("blk", F.floor(F.col("_p") / block))
        ranges = [F.array(*[f(F.get("away", k)) for k in range(pivots)]).alias(name)
                  for f, name in ((F.min, "lo"), (F.max, "hi"))]
    return tagged.groupBy(*group, "blk", "_nb").agg(
        F.collect_list(key).alias("ids"), *[F.collect_list(c).alias(c) for c in cols], *ranges)


def _block_pairs(df: DataFrame, group: Sequence[str], key: str, cols: Sequence[str],
                 pivots: int | None = None, keep=None) -> DataFrame:
    """Pairs of blocks (a, b) with a.blk <= b.blk inside each group;
    ``keep(lo_a, hi_a, lo_b, hi_b)`` drops block pairs that their distances to the pivots
    prove cannot hold a passing pair. Block numbers and ranges are paired first, and only
    the pairs that stay are joined with the vectors."""
    group = list(group)
    blocks = cut_lineage(_blocks(df, group, key, cols, pivots))
    bounds = [] if keep is None else ["lo", "hi"]
    ranges = blocks.select(*group, "blk", "_nb", *bounds)
    partners = ranges.select(*group, F.col("blk").alias("pblk"), *[F.col(c).alias(f"{c}_b") for c in bounds])
    pairs = ranges.withColumn("pblk", F.explode(F.sequence(F.col("blk"), F.col("_nb") - 1))).join(
        partners, [*group, "pblk"])
    if keep is not None:
        pairs = pairs.filter(keep(F.col("lo"), F.col("hi"), F.col("lo_b"), F.col("hi_b")))
    pairs = pairs.select(*group, "blk", "pblk")
    for side, number in (("a", "blk"), ("b", "pblk")):
        vectors = blocks.select(*group, F.col("blk").alias(number), F.col("ids").alias(f"ids_{side}"),
                                *[F.col(c).alias(f"{c}_{side}") for c in cols])
        pairs = pairs.join(vectors, [*group, number])
    return pairs.withColumn("same", F.col("blk") == F.col("pblk")).drop(*group, "blk", "pblk")


def _within(radius: float):
    """Keeps block pairs that may hold two vectors at most ``radius`` apart: by the triangle
    inequality, these are equally far from every pivot, give or take ``radius``."""
    def keep(lo_a, hi_a, lo_b, hi_b):
        gaps = F.zip_with(F.zip_with(lo_b, hi_a, lambda lo, hi: lo - hi),
                          F.zip_with(lo_a, hi_b, lambda lo, hi: lo - hi), lambda a, b: F.greatest(a, b))
        return F.array_max(gaps) <= F.lit(float(radius)) + ROUNDING * (F.get(hi_a, 0) + F.get(hi_b, 0))
    return keep


def _emit(ids_a, ids_b, values, same, keep):
    ia = np.asarray(ids_a, dtype=np.int64)
    ib = np.asarray(ids_b, dtype=np.int64)
    mask = keep & ~np.isnan(values)
    mask &= ia[:, None] < ib[None, :] if same else ia[:, None] != ib[None, :]
    r, c = np.nonzero(mask)
    a, b = ia[r], ib[c]
    return np.minimum(a, b), np.maximum(a, b), values[r, c]


def _stack(arrays) -> np.ndarray:
    return np.array([np.asarray(a, dtype=np.float64) for a in arrays])


def _compare(batches: Iterator[pd.DataFrame], col: str, metric_fn, out: str) -> Iterator[pd.DataFrame]:
    """The passing pairs of each pair of blocks. They leave block pair by block pair, since a batch
    of blocks can have far more pairs than vectors."""
    for pdf in batches:
        for same, ia, va, ib, vb in zip(pdf["same"], pdf["ids_a"], pdf[f"{col}_a"], pdf["ids_b"], pdf[f"{col}_b"]):
            values, keep = metric_fn(_stack(va), _stack(vb))
            a, b, v = _emit(ia, ib, values, bool(same), keep)
            yield pd.DataFrame({"a_id": a, "b_id": b, out: v})


def _pair_join(df: DataFrame, group: Sequence[str], key: str, col: str, metric_fn, out: str,
               keep=None, radius=None, space: str | None = None) -> DataFrame:
    """Compare all pairs of a group but those that ``keep`` or ``radius`` rule out.

    ``radius(n)`` is the Euclidean distance that passing vectors of n elements can have at
    most, measured in the column ``space``.
    """
    columns = dict.fromkeys([*group, key, col, space or col])
    rows, count = df.select(*columns), None
    if keep or radius:
        pivots = _pivots(rows, key, space or col, PIVOTS if radius else 0)
        if len(pivots):
            count, rows = len(pivots), _with_away(rows, space or col, pivots)
            keep = _within(radius(pivots.shape[1])) if radius else keep
    pairs = _block_pairs(rows, group, key, [col], count, keep if count else None)

    return pairs.mapInPandas(lambda batches: _compare(batches, col, metric_fn, out), f"a_id long, b_id long, {out} double")


#: Relative error allowed for in distances to pivots, so that no pair exactly at a bound is pruned.
ROUNDING = 1e-6
#: Vectors of the table that all vectors are compared with, to tell which blocks lie far apart.
PIVOTS = 31

SIMILARITY_METRICS = ("cosine", "dot", "sq_distance")


def similarity_join(vectors: DataFrame, metric: str = "cosine", bound: float = 0.9,
                    group: Sequence[str] = ("camera_id",), key: str = "vec_id",
                    vec: str = "vector") -> DataFrame:
    """Pairs ``a_id < b_id`` of one group whose cosine similarity or raw dot product
    is ``>= bound``, or whose squared distance between unit vectors is ``<= bound``."""
    if metric not in SIMILARITY_METRICS:
        raise ValueError(f"metric must be one of {SIMILARITY_METRICS}")
    col = vec if metric == "dot" else "unit"
    base = usable(vectors, vec)

    def fn(a, b):
        if metric == "sq_distance":
            v = np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0.0)
            return v, v <= bound
        v = a @ b.T
        return v, v >= bound

    if metric == "dot":
        # a . b <= |a| |b|: a block pair whose largest norms cannot reach the bound holds no pair
        def keep(lo_a, hi_a, lo_b, hi_b):
            return F.get(hi_a, 0) * F.get(hi_b, 0) * (1 + ROUNDING) >= F.lit(float(bound))
        return _pair_join(base, group, key, col, fn, "value", keep)
    # between unit vectors, the squared distance is 2 - 2 * cosine
    squared = max(2 - 2 * bound if metric == "cosine" else bound, 0.0)
    return _pair_join(base, group, key, col, fn, "value", radius=lambda n: squared ** 0.5)


DISTANCE_METRICS = ("euclidean", "cityblock", "chebyshev", "minkowski", "cosine",
                    "correlation", "canberra", "braycurtis", "jensenshannon")


def _row_distances(a: np.ndarray, b: np.ndarray, metric: str, p: float) -> np.ndarray:
    out = np.empty((a.shape[0], b.shape[0]))
    with np.errstate(divide="ignore", invalid="ignore"):
        if metric in ("cosine", "correlation"):
            if metric == "correlation":
                a = a - a.mean(1, keepdims=True)
                b = b - b.mean(1, keepdims=True)
            na, nb = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
            den = na[:, None] * nb[None, :]
            return np.where(den > 0, 1.0 - (a @ b.T) / np.where(den > 0, den, 1.0), np.nan)
        for i, x in enumerate(a):
            d = np.abs(x - b)
            if metric == "euclidean":
                out[i] = np.sqrt((d * d).sum(1))
            elif metric == "cityblock":
                out[i] = d.sum(1)
            elif metric == "chebyshev":
                out[i] = d.max(1)
            elif metric == "minkowski":
                out[i] = (d ** p).sum(1) ** (1.0 / p)
            elif metric == "canberra":
                den = np.abs(x) + np.abs(b)
                out[i] = np.where(den > 0, d / np.where(den > 0, den, 1.0), 0.0).sum(1)
            elif metric == "braycurtis":
                den = np.abs(x + b).sum(1)
                out[i] = np.where(den > 0, d.sum(1) / np.where(den > 0, den, 1.0), np.nan)
            elif metric == "jensenshannon":
                m = (x + b) / 2.0

                def kl(u, w):
                    safe = (u > 0) & (w > 0)
                    return np.where(safe, u * np.log(np.where(safe, u, 1.0) / np.where(safe, w, 1.0)), 0.0).sum(1)

                js = np.sqrt(np.maximum((kl(np.broadcast_to(x, b.shape), m) + kl(b, m)) / 2.0, 0.0))
                bad = (x < 0).any() | (b < 0).any(1)
                out[i] = np.where(bad, np.nan, js)
            else:
                raise ValueError(f"metric must be one of {DISTANCE_METRICS}")
    return out


def distance_join(vectors: DataFrame, metric: str = "euclidean", bound: float = 8.0, p: float = 3.0,
                  group: Sequence[str] = ("camera_id",), key: str = "vec_id",
                  vec: str = "vector") -> DataFrame:
    """Pairs ``a_id < b_id`` of one group with ``distance <= bound`` under one of
    ``DISTANCE_METRICS``; undefined distances are left out."""
    if metric not in DISTANCE_METRICS:
        raise ValueError(f"metric must be one of {DISTANCE_METRICS}")
    base = vectors.filter(F.col(vec).isNotNull())

    def fn(a, b):
        d = _row_distances(a, b, metric, p)
        return d, d <= bound

    if metric == "cosine" and bound >= 0:
        return _pair_join(usable(vectors, vec), group, key, vec, fn, "distance",
                          radius=lambda n: (2 * bound) ** 0.5, space="unit")
    # How far apart in Euclidean terms n elements can be at a distance of 1.
    reach = {"euclidean": lambda n: 1.0, "cityblock": lambda n: 1.0, "chebyshev": lambda n: n ** 0.5,
             "minkowski": (lambda n: n ** max(0.5 - 1 / p, 0.0)) if p >= 1 else None}.get(metric)
    return _pair_join(base, group, key, vec, fn, "distance", radius=reach and (lambda n: bound * reach(n)))


BINARY_METRICS = ("hamming", "jaccard", "dice", "kulsinski", "rogerstanimoto", "sokalmichener",
                  "russellrao", "sokalsneath", "yule")


def binary_distance(tt, tf, ft, ff, n, metric):
    d = tf + ft
    with np.errstate(divide="ignore", invalid="ignore"):
        num, den = {
            "hamming": (d, n + 0 * d),
            "jaccard": (d, tt + d),
            "dice": (d, 2 * tt + d),
            "kulsinski": (d - tt + n, d + n),
            "rogerstanimoto": (2 * d, 2 * d + tt + ff),
            "sokalmichener": (2 * d, 2 * d + tt + ff),
            "russellrao": (n - tt, n + 0 * d),
            "sokalsneath": (2 * d, 2 * d + tt),
            "yule": (2 * tf * ft, tf * ft + tt * ff),
        }[metric]
        return np.where(den != 0, num / np.where(den != 0, den, 1), np.nan)


def binary_distance_join(vectors: DataFrame, metric: str = "hamming", bound: float = 0.3,
                         group: Sequence[str] = ("camera_id",), key: str = "vec_id",
                         vec: str = "vector") -> DataFrame:
    """Pairs of binarized vectors (``value > 0``) of one group within ``bound``."""
    if metric not in BINARY_METRICS:
        raise ValueError(f"metric must be one of {BINARY_METRICS}")
    base = vectors.filter(F.col(vec).isNotNull())

    def fn(a, b):
        x, y = (a > 0).astype(np.float64), (b > 0).astype(np.float64)
        n = float(a.shape[1])
        tt = x @ y.T
        tf = x.sum(1)[:, None] - tt
        ft = y.sum(1)[None, :] - tt
        ff = n - tt - tf - ft
        dist = binary_distance(tt, tf, ft, ff, n, metric)
        return dist, dist <= bound

    return _pair_join(base, group, key, vec, fn, "distance")


def match_gallery(probes: DataFrame, gallery: DataFrame, threshold: float = 0.55,
                  key: str = "vec_id") -> DataFrame:
    """Best gallery entry of each probe by dot product of unit vectors.

    Probes and gallery are cut into blocks; every probe block meets every gallery
    block once, numpy finds each probe's best entry per block, and a final aggregate
    keeps the best over blocks. PROBES_TOGETHER probe blocks form a group, as do
    ENTRIES_TOGETHER gallery blocks, and each pair of groups is joined by a shuffle: a probe is sent once for each gallery group
    and an entry once for each probe group, and neither side is gathered in one place.
    Ties go to the oldest entry (earliest enrolled_at, then person, then enrolled_seq).
    ``person`` and ``enrolled_seq`` are NULL below ``threshold``; ``score`` is the
    best score either way (NULL when the gallery is empty).
    """
    entries = gallery.select(
        F.struct(F.unix_micros("enrolled_at").alias("t"), "person", "enrolled_seq").alias("entry"),
        F.col("centroid"),
    )
    n_blocks = max(1, -(-entries.count() // BLOCK))
    gblocks = entries.withColumn("gblk", F.pmod(F.xxhash64("entry"), F.lit(n_blocks))).groupBy("gblk").agg(
        F.collect_list("entry").alias("entries"), F.collect_list("centroid").alias("centroids"))
    n_probe_blocks = max(1, -(-probes.count() // BLOCK))

    def groups(blocks: int, together: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit((blocks - 1) // together)).cast("array<long>"))

    pblocks = _probe_blocks(probes, key, n_probe_blocks).withColumn(
        "pgroup", F.floor(F.col("pb") / PROBES_TOGETHER)).withColumn("ggroup", groups(n_blocks, ENTRIES_TOGETHER))
    gblocks = gblocks.withColumn("ggroup", F.floor(F.col("gblk") / ENTRIES_TOGETHER)).withColumn(
        "pgroup", groups(n_probe_blocks, PROBES_TOGETHER))
    # Without the hint, Spark may broadcast the gallery's copies: it takes them for one.
    pairs = pblocks.join(gblocks.hint("merge"), ["pgroup", "ggroup"])

    def run(batches):
        for pdf in batches:
            out_ids, best_t, best_p, best_s, scores = [], [], [], [], []
            for ids, units, ents, cents in zip(pdf["ids"], pdf["units"], pdf["entries"], pdf["centroids"]):
                P, G = _stack(units), _stack(cents)
                S = P @ G.T
                order = sorted(range(len(ents)), key=lambda j: (ents[j]["t"], ents[j]["person"], ents[j]["enrolled_seq"]))
                S = S[:, order]
                j = np.argmax(S, axis=1)  # first maximum = oldest entry among ties
                for i, pid in enumerate(ids):
                    e = ents[order[j[i]]]
                    out_ids.append(pid), best_t.append(e["t"]), best_p.append(e["person"])
                    best_s.append(e["enrolled_seq"]), scores.append(S[i, j[i]])
            if out_ids:
                yield pd.DataFrame({key: out_ids, "t": best_t, "person": best_p,
                                    "enrolled_seq": best_s, "score": scores})

    cand = pairs.select("ids", "units", "entries", "centroids").mapInPandas(
        run, f"{key} long, t long, person string, enrolled_seq int, score double")
    best = cand.groupBy(key).agg(F.min_by(
        F.struct("person", "enrolled_seq", "score"),
        F.struct((-F.col("score")).alias("s"), "t", "person", "enrolled_seq")).alias("b"))
    hit = F.col("b.score") >= F.lit(threshold)
    matched = best.select(key, F.when(hit, F.col("b.person")).alias("person"),
                          F.when(hit, F.col("b.enrolled_seq")).alias("enrolled_seq"),
                          F.col("b.score").alias("score"))
    return probes.select(key).join(matched, key, "left")


def _probe_blocks(probes: DataFrame, key: str, n_blocks: int) -> DataFrame:
    return probes.select(key, "unit").groupBy(F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("pb")).agg(
        F.collect_list(key).alias("ids"), F.collect_list("unit").alias("units"))


def weighted_mean(vectors: DataFrame, keys: Sequence[str], vec: str = "vector") -> DataFrame:
    """Per key, ``sum(w * unit) / sum(w)`` with ``w`` the vector length, that is
    ``sum(x) / sum(|x|)`` element-wise. Elements are summed by (key, position)
    with map-side partial sums, so a hot key is spread over many tasks."""
    keys = list(keys)
    base = vectors.withColumn("_w", F.sqrt(F.aggregate(F.col(vec), F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))).filter(F.col("_w") > 0)
    totals = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("_w").alias("total_weight"))
    elems = base.select(*keys, F.posexplode(as_double(F.col(vec))).alias("i", "x")).groupBy(*keys, "i").agg(
        F.sum("x").alias("sx"))
    packed = elems.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("i", "sx"))).alias("_e"))
    return totals.join(packed, keys).select(
        *keys, "n", "total_weight",
        F.transform("_e", lambda e: e["sx"] / F.col("total_weight")).alias("mean"))


def fit_standardizer(vectors: DataFrame, vec: str = "vector") -> DataFrame:
    """One row: per-position ``mean`` and population ``std`` arrays."""
    stats = vectors.filter(F.col(vec).isNotNull()).select(
        F.posexplode(as_double(F.col(vec))).alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
    return stats.agg(F.sort_array(F.collect_list(F.struct("i", "m", "s"))).alias("_st")).select(
        F.transform("_st", lambda e: e["m"]).alias("mean"), F.transform("_st", lambda e: e["s"]).alias("std"))


def standardize(vectors: DataFrame, stats: DataFrame, vec: str = "vector", out: str = "z") -> DataFrame:
    """``(x - mean) / std`` per position, NULL where ``std`` is 0. ``stats`` is the
    one-row fit of ``fit_standardizer``; its arrays (one value per dimension) are
    collected and inlined as literals."""
    row = stats.first()
    mean = F.array(*[F.lit(float(v)) for v in row["mean"]])
    std = F.array(*[F.lit(float(v)) for v in row["std"]])
    z = F.zip_with(F.zip_with(as_double(F.col(vec)), mean, lambda x, m: x - m), std,
                   lambda d, s: F.when(s != 0, d / s))
    return vectors.filter(F.col(vec).isNotNull()).withColumn(out, z)


def anomaly_scores(z: DataFrame, centers: Sequence[Sequence[float]], max_errors: Sequence[float],
                   col: str = "z", cap: float = 1000.0) -> DataFrame:
    """``min over clusters of (distance - max_error)``, capped at ``cap``. The
    clusters are model parameters and are inlined into the expression."""
    clusters = F.array(*[
        F.struct(F.array(*[F.lit(float(v)) for v in c]).alias("c"), F.lit(float(e)).alias("e"))
        for c, e in zip(centers, max_errors)])
    x = F.transform(F.col(col), lambda v: F.coalesce(v, F.lit(0.0)))
    dist = F.transform(clusters, lambda k: F.sqrt(F.aggregate(
        F.zip_with(x, k["c"], lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)) - k["e"])
    return z.withColumn("anomaly", F.least(F.array_min(dist), F.lit(cap)))
