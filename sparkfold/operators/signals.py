"""Signal operators over long series tables ``(keys..., seq, value)``.

Series are positioned with bucketed prefix sums and processed in (series, block)
partitions with halos, so a device holding a tenth of all samples is still cut
into many bounded tasks. Aggregates use Spark's partial aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.functions.vectors import with_scalar
from sparkfold.operators.sequence import BLOCK_ROWS, with_halo, with_position

SEQ_BUCKET = 4096


def valid_samples(samples: DataFrame) -> DataFrame:
    """Each sample once, with a non-NULL, non-NaN value.

    Rows with one ``sample_id`` are copies, so filters on ``samples`` give the same result before
    this step as after it; before it, they reach the scan and fewer rows are shuffled.
    """
    return samples.filter(F.col("value").isNotNull() & ~F.isnan("value")).dropDuplicates(["sample_id"])


def position_series(df: DataFrame, keys: Sequence[str], order: str = "seq", tiebreak: str = "sample_id") -> DataFrame:
    """Add ``pos`` (0-based) within each series in ``(order, tiebreak)`` order."""
    return with_position(df, keys, [F.col(order), F.col(tiebreak)], F.floor(F.col(order) / SEQ_BUCKET))


def moments(value: str = "value") -> list[Column]:
    """count, mean, min, max, RMS, population deviation, skewness and excess
    kurtosis (NULL when the variance is 0)."""
    v = F.col(value)
    return [
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.sqrt(F.avg(v * v)).alias("rms"), F.stddev_pop(v).alias("std"),
        F.skewness(v).alias("skewness"), F.kurtosis(v).alias("kurtosis"),
    ]


def signal_stats(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    return samples.groupBy(*keys).agg(*moments())


def energy_stats(samples: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Sum of squares, sample variance, and the ``order`` value of the smallest and
    largest sample (the smallest ``order`` wins ties)."""
    v = F.col("value")
    return samples.groupBy(*keys).agg(
        F.sum(v * v).alias("energy"), F.var_samp(v).alias("var_samp"),
        F.min_by(order, F.struct(v, F.col(order))).alias("min_seq"),
        F.min_by(order, F.struct(-v, F.col(order))).alias("max_seq"),
    )


def select_signal(samples: DataFrame, axes: Sequence[str], start: int, end: int, scale: float = 1.0,
                  axis_col: str = "metric", order: str = "seq") -> DataFrame:
    """Chosen axes and samples ``start <= seq < end``, multiplied by ``scale``."""
    return samples.filter(F.col(axis_col).isin(list(axes)) & (F.col(order) >= start) & (F.col(order) < end)).withColumn(
        "value", F.col("value") * F.lit(float(scale)))


def frame_count(n: Column, length: int, stride: int, version: int = 2, pad: bool = False) -> Column:
    q = (n - F.lit(length)) / F.lit(stride)
    base = F.ceil(q) if pad else F.floor(q)
    return base + F.lit(1 if version >= 2 else 0)


def frame_signal(positioned: DataFrame, keys: Sequence[str], length: int = 100, stride: int = 50,
                 version: int = 2, pad: bool = False, order: str = "seq") -> DataFrame:
    """Overlapping frames ``(keys, frame_no, start_seq, values)``; frame f holds
    positions ``f*stride .. f*stride + length - 1``. Every sample is sent to the at
    most ``ceil(length / stride)`` frames that hold it, so groups are bounded by
    ``length``."""
    keys = list(keys)
    counts = positioned.groupBy(*keys).agg(frame_count(F.count(F.lit(1)), length, stride, version, pad).alias("_nf"))
    pos = F.col("pos")
    lo = F.greatest(F.lit(0), F.ceil((pos - F.lit(length - 1)) / F.lit(stride)))
    hi = F.least(F.col("_nf") - 1, F.floor(pos / F.lit(stride)))
    members = positioned.join(counts.filter(F.col("_nf") >= 1), keys).filter(lo <= hi).select(
        *keys, pos, F.col(order), F.col("value"), F.explode(F.sequence(lo, hi)).alias("frame_no"))
    frames = members.groupBy(*keys, "frame_no").agg(
        F.sort_array(F.collect_list(F.struct(pos.alias("p"), F.col(order).alias("s"), F.col("value").alias("v")))).alias("_m"))
    values = F.transform("_m", lambda m: m["v"])
    if pad:
        values = F.concat(values, F.array_repeat(F.lit(0.0), F.lit(length) - F.size("_m")))
    return frames.select(*keys, F.col("frame_no").cast("int"), F.element_at("_m", 1)["s"].alias("start_seq"),
                         values.alias("values"))


def array_stats(values: Column) -> list[Column]:
    """mean, min, max, RMS and population deviation of an array column."""
    n = F.size(values).cast("double")
    mean = F.aggregate(values, F.lit(0.0), lambda s, v: s + v) / n
    rms = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, v: s + v * v) / n)
    dev = with_scalar(values, mean, lambda v, m: (v - m) * (v - m))
    std = F.sqrt(F.aggregate(dev, F.lit(0.0), lambda s, v: s + v) / n)
    return [mean, F.array_min(values), F.array_max(values), rms, std]


def preemphasis(positioned: DataFrame, keys: Sequence[str], shift: int = 1, coef: float = 0.98) -> DataFrame:
    """``x[i] - coef * x[(i - shift) mod N]`` for a ``shift`` of 0 or more: a lag in (series, block)
    windows. The last samples of a series also stand before its first one, at positions below 0."""
    keys = list(keys)
    n = positioned.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    i, length = F.col("pos"), F.col("_n")
    places = F.transform(F.sequence(F.lit(0).cast("long"), F.floor((i + shift) / length)), lambda k: i - k * length)
    circular = positioned.join(n, keys).withColumn("_at", F.explode(places)).drop("pos", "_n").withColumnRenamed("_at", "pos")
    earlier = F.lag("value", shift).over(Window.partitionBy(*keys, "block").orderBy("pos"))
    return with_halo(circular, "pos", before=shift).withColumn("value", F.col("value") - F.lit(coef) * earlier).filter(
        ~F.col("is_halo")).drop("block", "is_halo")


def fir_filter(positioned: DataFrame, keys: Sequence[str], taps: Sequence[float], every: int = 1) -> DataFrame:
    """Causal FIR ``y[i] = sum_k h[k] x[i-k]`` with zero history; positions with
    ``i mod every = 0`` are kept. Runs as lag terms in (series, block) windows."""
    keys = list(keys)
    m = len(taps)
    h = with_halo(positioned, "pos", before=m - 1)
    w = Window.partitionBy(*keys, "block").orderBy("pos")
    y = None
    for k, tap in enumerate(taps):
        term = F.lit(float(tap)) * F.coalesce(F.lag("value", k).over(w), F.lit(0.0))
        y = term if y is None else y + term
    out = h.withColumn("_y", y).filter(~F.col("is_halo")).drop("block", "is_halo")
    if every > 1:
        out = out.filter(F.col("pos") % every == 0)
    return out.withColumn("value", F.col("_y")).drop("_y")


def design_fir(n_taps: int, cutoff: float, fs: float, kind: str = "low") -> list[float]:
    """Hamming-windowed sinc taps with unit gain at DC (low) or Nyquist (high)."""
    fc = cutoff / fs
    mid = (n_taps - 1) / 2.0
    taps = []
    for i in range(n_taps):
        x = i - mid
        s = 2 * fc if x == 0 else math.sin(2 * math.pi * fc * x) / (math.pi * x)
        taps.append(s * (0.54 - 0.46 * math.cos(2 * math.pi * i / (n_taps - 1))))
    total = sum(taps)
    taps = [t / total for t in taps]
    if kind == "high":
        taps = [-t for t in taps]
        taps[int(mid)] += 1.0
    return taps


def butterworth_sections(kind: str, fs: float, cutoff: float, poles: int) -> list[tuple[list[float], list[float]]]:
    """Second-order sections ``(b, a)`` of a Butterworth low- or high-pass."""
    if poles % 2:
        raise ValueError("poles must be even")
    a_ = math.tan(math.pi * cutoff / fs)
    out = []
    for i in range(poles // 2):
        r = math.sin(math.pi * (2 * i + 1) / (2 * poles))
        s = a_ * a_ + 2 * a_ * r + 1
        den = [1.0, -2 * (1 - a_ * a_) / s, (a_ * a_ - 2 * a_ * r + 1) / s]
        num = [a_ * a_ / s, 2 * a_ * a_ / s, a_ * a_ / s] if kind == "low" else [1 / s, -2 / s, 1 / s]
        out.append((num, den))
    return out


def run_sections(x: np.ndarray, sections) -> np.ndarray:
    """Apply the cascade to ``x`` with zero initial state."""
    y = np.asarray(x, dtype=np.float64)
    for b, a in sections:
        out = np.zeros_like(y)
        x1 = x2 = y1 = y2 = 0.0
        for i, xi in enumerate(y):
            yi = b[0] * xi + b[1] * x1 + b[2] * x2 - a[1] * y1 - a[2] * y2
            out[i] = yi
            x2, x1, y2, y1 = x1, xi, y1, yi
        y = out
    return y


def impulse_response(sections, tol: float = 1e-18) -> np.ndarray:
    """The cascade's impulse response, cut where it has decayed below ``tol``
    relative to its peak (an IIR response of a stable filter decays geometrically).
    The length is doubled until the second half lies below."""
    length = 1 << 12
    while True:
        imp = np.zeros(length)
        imp[0] = 1.0
        h = run_sections(imp, sections)
        last = np.nonzero(np.abs(h) > tol * np.abs(h).max())[0][-1]
        if last < length // 2:
            return h[: last + 1]
        length *= 2


def butterworth_filter(positioned: DataFrame, keys: Sequence[str], kind: str = "low", fs: float = 50.0,
                       cutoff: float = 5.0, poles: int = 4) -> DataFrame:
    """Causal Butterworth filter with zero initial state.

    The cascade's impulse response decays below double precision after ``K``
    samples, so each block is convolved (numpy) with that response over the block
    plus a halo of ``K - 1`` earlier samples: the same numbers as running the
    recursion from the series start, computed block by block in parallel.
    """
    keys = list(keys)
    h = impulse_response(butterworth_sections(kind, fs, cutoff, poles))
    k = len(h)
    block = max(BLOCK_ROWS, 4 * k)
    halo = with_halo(positioned.select(*keys, "pos", "seq", "value"), "pos", before=k - 1, block_rows=block)
    schema = ", ".join([f"{c} string" for c in keys] + ["seq long", "value double"])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        x = pdf["value"].to_numpy(dtype=np.float64)
        y = np.convolve(x, h)[: len(x)]
        keep = ~pdf["is_halo"].to_numpy()
        out = pdf.loc[keep, keys + ["seq"]].copy()
        out["value"] = y[keep]
        return out

    return halo.groupBy(*keys, "block").applyInPandas(run, schema)


def cross_correlate(x: DataFrame, y: DataFrame, key: str, max_lag: int = 10, convolve: bool = False) -> DataFrame:
    """Per key, ``sum_i x[i+lag] * y[i]`` for lags ``-max_lag..max_lag`` (or
    ``sum_i x[i] * y[lag-i]`` for lags ``0..max_lag`` with ``convolve``), over
    positions 0..N-1 of the samples where both series are valid."""
    both = x.select(key, "seq", F.col("value").alias("xv")).join(
        y.select(key, "seq", F.col("value").alias("yv")), [key, "seq"])
    pos = with_position(both, [key], [F.col("seq")], F.floor(F.col("seq") / SEQ_BUCKET))
    lags = list(range(0, max_lag + 1)) if convolve else list(range(-max_lag, max_lag + 1))
    xs = pos.select(key, F.col("pos").alias("i"), "xv", F.explode(F.array(*[F.lit(v) for v in lags])).alias("lag"))
    if convolve:
        xs = xs.filter(F.col("i") <= F.col("lag")).withColumn("j", F.col("lag") - F.col("i"))
    else:
        xs = xs.withColumn("j", F.col("i") - F.col("lag"))
    ys = pos.select(key, F.col("pos").alias("j"), "yv")
    sums = xs.join(ys, [key, "j"]).groupBy(key, "lag").agg(F.sum(F.col("xv") * F.col("yv")).alias("value"))
    grid = pos.select(key).distinct().withColumn("lag", F.explode(F.array(*[F.lit(v) for v in lags])))
    return grid.join(sums, [key, "lag"], "left").select(
        key, F.col("lag").cast("int"), F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))


def sliding_normalize(positioned: DataFrame, keys: Sequence[str], win: int = 301, variance: bool = False) -> DataFrame:
    """Subtract the centred mean over ``win`` samples with mirrored edges, then
    optionally divide by the centred population deviation of the result plus 1e-10.

    Window sums are differences of running sums inside (series, block) windows, so
    each output costs O(1) whatever ``win`` is.
    """
    keys = list(keys)
    p = (win - 1) // 2
    n = positioned.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("value").alias("_low"))
    base = positioned.join(n.filter(F.col("_n") >= p), keys)
    # The result doesn't depend on the series' level; without it, rounding errors are smaller,
    # and a constant series gives exact zeros.
    base = base.withColumn("value", F.col("value") - F.col("_low")).drop("_low")

    def padded(df: DataFrame, col: str) -> DataFrame:
        # each sample at its own place, plus its mirror copies near either end
        i, nn = F.col("pos"), F.col("_n")
        copies = F.array(
            F.struct(i.alias("q"), F.lit(True).alias("own")),
            F.when(i < p, F.struct((-i - 1).alias("q"), F.lit(False).alias("own"))),
            F.when(i >= nn - p, F.struct((F.lit(2) * nn - 1 - i).alias("q"), F.lit(False).alias("own"))),
        )
        return df.select(*keys, "_n", "pos", "seq", col, F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_c")).select(
            *keys, "_n", "pos", "seq", col, (F.col("_c.q") + p).alias("qp"), F.col("_c.own").alias("own"))

    def window_sums(df: DataFrame, col: str, out: str, sq: bool = False) -> DataFrame:
        h = with_halo(df, "qp", before=p + 1, after=p)
        w = Window.partitionBy(*keys, "block").orderBy("qp")
        v = F.col(col) * F.col(col) if sq else F.col(col)
        run = h.withColumn("_s", F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        total = F.lead("_s", p).over(w) - F.coalesce(F.lag("_s", p + 1).over(w), F.lit(0.0))
        return run.withColumn(out, total / F.lit(float(win))).filter(~F.col("is_halo") & F.col("own")).drop(
            "block", "is_halo", "_s")

    m = window_sums(padded(base, "value"), "value", "_m")
    z = m.select(*keys, "_n", "pos", "seq", (F.col("value") - F.col("_m")).alias("z"))
    if not variance:
        return z.select(*keys, "seq", F.col("z").alias("value"))
    zp = padded(z, "z")
    mean = window_sums(zp, "z", "_zm")
    sq = window_sums(zp, "z", "_zq", sq=True).select(*keys, "pos", "_zq")
    both = mean.join(sq, [*keys, "pos"])
    s = F.sqrt(F.greatest(F.col("_zq") - F.col("_zm") * F.col("_zm"), F.lit(0.0)))
    return both.select(*keys, "seq", (F.col("z") / (s + F.lit(1e-10))).alias("value"))


def subtract_moving_mean(df: DataFrame, keys: Sequence[str], pos: str, values: str, size: int, win: int) -> DataFrame:
    """Subtract from each array element its mean over the ``win`` rows centred on the row.

    ``pos`` numbers a series' rows from 0. Beyond its ends the series is mirrored, edge row repeated,
    as often as the window needs. Window sums are differences of running sums inside blocks.
    """
    p = (win - 1) // 2
    n = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    i, length = F.col(pos).cast("long"), F.col("_n")
    turns = F.floor(F.lit(p) / (2 * length)) + 1
    places = F.flatten(F.transform(F.sequence(-turns, turns), lambda k: F.array(i + 2 * length * k, 2 * length * k - 1 - i)))
    near = F.filter(places, lambda q: (q >= -p) & (q < length + p))
    rows = df.join(n, list(keys)).select(*keys, pos, values, "_n", F.explode(near).alias("_q")).withColumn("_qp", F.col("_q") + p)
    halo = with_halo(rows, "_qp", before=p + 1, after=p)
    w = Window.partitionBy(*keys, "block").orderBy("_qp")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    sums = halo.withColumn("_s", F.array(*[F.sum(F.col(values)[e]).over(running) for e in range(size)]))
    ends = sums.withColumn("_last", F.lead("_s", p).over(w)).withColumn("_before", F.lag("_s", p + 1).over(w))
    own = ends.filter(~F.col("is_halo") & (F.col("_q") == i))
    nothing = F.array_repeat(F.lit(0.0), size)
    total = F.zip_with("_last", F.coalesce("_before", nothing), lambda a, b: a - b)
    return own.select(*keys, pos, F.zip_with(values, total, lambda v, t: v - t / F.lit(float(win))).alias(values))


def interpolate_linear(points: DataFrame, grid: DataFrame, x: str = "x", keys: Sequence[str] = ()) -> DataFrame:
    """Linear interpolation in a uniform grid ``(keys, i, y)`` with ``x0`` and ``dx``
    per key (columns ``x0``, ``dx``); values outside the grid clamp to the ends.
    Points find their cell by an equi-join on the cell index."""
    keys = list(keys)
    last = grid.groupBy(*keys).agg(F.max("i").alias("_last"), F.first("x0").alias("x0"), F.first("dx").alias("dx"))
    cells = grid.select(*keys, "i", F.col("y").alias("y0")).join(
        grid.select(*keys, (F.col("i") - 1).alias("i"), F.col("y").alias("y1")), [*keys, "i"], "left")
    if keys:
        p = points.join(last, keys)
    else:
        # a single grid: its geometry is three numbers, inlined as literals
        g = last.first()
        p = points.withColumn("_last", F.lit(g["_last"])).withColumn("x0", F.lit(g["x0"])).withColumn(
            "dx", F.lit(g["dx"]))
    pos = (F.col(x) - F.col("x0")) / F.col("dx")
    p = p.withColumn("_u", F.least(F.greatest(pos, F.lit(0.0)), F.col("_last").cast("double"))).withColumn(
        "i", F.least(F.floor("_u"), F.greatest(F.col("_last") - 1, F.lit(0))).cast("long"))
    j = p.join(cells, [*keys, "i"], "left")
    frac = F.col("_u") - F.col("i")
    value = F.when(F.col("y1").isNull(), F.col("y0")).otherwise(F.col("y0") + (F.col("y1") - F.col("y0")) * frac)
    return j.withColumn("interpolated", value).drop("_u", "i", "y0", "y1", "_last", "x0", "dx")


def interpolate_bilinear(points: DataFrame, grid: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Bilinear interpolation in a unit-spaced grid ``(col, row, z)``; points
    outside the grid get 0. The four corners come from equi-joins on cell indices."""
    size = grid.agg(F.max("col").alias("_mc"), F.max("row").alias("_mr")).first()
    p = points.withColumn("_mc", F.lit(size["_mc"])).withColumn("_mr", F.lit(size["_mr"])).withColumn(
        "c0", F.floor(F.col(x)).cast("long")).withColumn(
        "r0", F.floor(F.col(y)).cast("long"))
    inside = (F.col(x) >= 0) & (F.col(y) >= 0) & (F.col(x) <= F.col("_mc")) & (F.col(y) <= F.col("_mr"))
    p = p.withColumn("c0", F.least(F.col("c0"), F.greatest(F.col("_mc") - 1, F.lit(0)))).withColumn(
        "r0", F.least(F.col("r0"), F.greatest(F.col("_mr") - 1, F.lit(0))))
    g = grid.select("col", "row", "z")
    for name, dc, dr in (("z00", 0, 0), ("z10", 1, 0), ("z01", 0, 1), ("z11", 1, 1)):
        corner = g.select((F.col("col") - dc).alias("c0"), (F.col("row") - dr).alias("r0"), F.col("z").alias(name))
        p = p.join(corner, ["c0", "r0"], "left")
    fx, fy = F.col(x) - F.col("c0"), F.col(y) - F.col("r0")
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    val = (z("z00") * (1 - fx) * (1 - fy) + z("z10") * fx * (1 - fy) + z("z01") * (1 - fx) * fy + z("z11") * fx * fy)
    return p.withColumn("interpolated", F.when(inside, val).otherwise(F.lit(0.0))).drop(
        "_mc", "_mr", "c0", "r0", "z00", "z10", "z01", "z11")
