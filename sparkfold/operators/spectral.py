"""Spectral operators on framed signals ``(keys..., frame_no, values array)``.

FFTs run in numpy over Arrow batches (one matrix per batch, no per-row Python
loop); peak picking, band averages and rescaling are array expressions on the
JVM side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.functions.vectors import with_scalar

POWER_FLOOR = 1e-10

_SPEC = T.StructType([T.StructField("magnitude", T.ArrayType(T.DoubleType())),
                      T.StructField("power", T.ArrayType(T.DoubleType()))])


def _matrix(values: pd.Series, n_fft: int) -> np.ndarray:
    out = np.zeros((len(values), n_fft))
    for r, v in enumerate(values):
        v = np.asarray(v, dtype=np.float64)[:n_fft]
        out[r, : len(v)] = v
    return out


def spectrum(values: Column, n_fft: int) -> Column:
    """``struct(magnitude, power)`` of the frame cut or zero-padded to ``n_fft``,
    no taper; ``power = |X|^2 / n_fft`` floored at 1e-10."""

    @F.pandas_udf(_SPEC)
    def run(v: pd.Series) -> pd.DataFrame:
        x = np.fft.rfft(_matrix(v, n_fft), axis=1)
        mag = np.abs(x)
        power = np.maximum(mag * mag / n_fft, POWER_FLOOR)
        return pd.DataFrame({"magnitude": list(mag), "power": list(power)})

    return run(values)


def psd(values: Column, fs: float, n_fft: int) -> Column:
    """One-sided power spectral density of the first ``min(len, n_fft)`` samples
    after removing their mean: ``|X|^2 / (fs * m)``, doubled except at n_fft/2."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(v: pd.Series) -> pd.Series:
        rows = []
        for frame in v:
            x = np.asarray(frame, dtype=np.float64)
            m = min(len(x), n_fft)
            seg = np.zeros(n_fft)
            seg[:m] = x[:m] - x[:m].mean()
            p = np.abs(np.fft.rfft(seg)) ** 2 / (fs * m)
            p[: n_fft // 2] *= 2.0
            rows.append(p)
        return pd.Series(rows)

    return run(values)


def explode_bins(df: DataFrame, keys: Sequence[str], arrays: dict[str, str]) -> DataFrame:
    """One row per bin of equally long array columns."""
    first = next(iter(arrays))
    return df.select(*keys, F.posexplode(first).alias("bin", "_v0"), *[F.col(c) for c in arrays]).select(
        *keys, F.col("bin").cast("int"), *[F.element_at(c, F.col("bin") + 1).alias(name) for c, name in arrays.items()])


def spectral_peaks(psd_col: Column, fs: float, n_fft: int, k: int = 3, threshold: float = 0.0) -> Column:
    """Array of ``k`` structs ``(peak_no, bin, peak_freq, psd_freq, value)``: the
    strongest of the first ``10k`` strict local maxima above ``threshold``, padded
    with ``(NULL, 0, 0, 0)`` places."""
    half = n_fft // 2
    bins = F.sequence(F.lit(1), F.lit(half - 1))
    def at(b: Column) -> Column:
        return F.element_at(psd_col, b + 1)

    peaks = F.filter(bins, lambda b: (at(b) > at(b - 1)) & (at(b) > at(b + 1)))
    first = F.slice(peaks, 1, 10 * k)
    strong = F.filter(first, lambda b: at(b) > F.lit(threshold))
    ranked = F.array_sort(F.transform(strong, lambda b: F.struct((-at(b)).alias("o"), b.alias("b"))))
    top = F.slice(ranked, 1, k)
    pad = F.struct(F.lit(0.0).alias("o"), F.lit(None).cast("int").alias("b"))
    padded = F.concat(top, F.array_repeat(pad, F.lit(k) - F.size(top)))
    peak_scale = (fs / 2.0) / (half - 1)
    return F.transform(padded, lambda e, i: F.struct(
        (i + 1).alias("peak_no"), e["b"].alias("bin"),
        F.coalesce(e["b"] * F.lit(peak_scale), F.lit(0.0)).alias("peak_freq"),
        F.coalesce(e["b"] * F.lit(fs / n_fft), F.lit(0.0)).alias("psd_freq"),
        (F.lit(0.0) - e["o"]).alias("value")))


def band_power(psd_col: Column, fs: float, n_fft: int, edges: Sequence[tuple[float, float]]) -> Column:
    """Array of structs ``(band_no, low, high, power)``: mean PSD over bins with
    ``low <= freq < high``, 0 for an empty band."""
    freqs = F.transform(psd_col, lambda v, i: F.struct((i * F.lit(fs / n_fft)).alias("f"), v.alias("p")))
    out = []
    for b, (lo, hi) in enumerate(edges):
        inside = F.filter(freqs, lambda e: (e["f"] >= F.lit(float(lo))) & (e["f"] < F.lit(float(hi))))
        total = F.aggregate(inside, F.lit(0.0), lambda s, e: s + e["p"])
        mean = F.when(F.size(inside) > 0, total / F.size(inside)).otherwise(F.lit(0.0))
        out.append(F.struct(F.lit(b).alias("band_no"), F.lit(float(lo)).alias("low"), F.lit(float(hi)).alias("high"),
                            mean.alias("power")))
    return F.array(*out)


def rescale_minmax(x: Column) -> Column:
    lo, hi = F.array_min(x), F.array_max(x)
    span = F.when(hi - lo < 0.001, F.lit(1.0)).otherwise(hi - lo)
    return with_scalar(x, F.struct(lo.alias("lo"), span.alias("span")), lambda v, r: (v - r["lo"]) / r["span"])


def rescale_db(x: Column, noise_floor_db: float) -> Column:
    f = float(noise_floor_db)
    return F.transform(x, lambda v: F.least(F.lit(1.0), F.greatest(F.lit(0.0), (
        F.lit(10.0) * F.log10(F.greatest(v, F.lit(1e-30))) - F.lit(f)) / F.lit(12.0 - f))))


def mel_filterbank(fs: float, n_fft: int, filters: int = 32, low: float = 0.0, high: float = 0.0) -> np.ndarray:
    """Triangular mel filters as a ``(filters, n_fft/2 + 1)`` matrix. A ``low`` of 0
    means 300 Hz and a ``high`` of 0 means fs/2; the top edge is lowered by 0.001 Hz;
    an edge maps to bin ``floor((n_fft/2 + 2) * hz / fs)``."""
    low = 300.0 if low == 0 else low
    high = fs / 2.0 if high == 0 else high
    high -= 0.001
    def to_mel(f: float) -> float:
        return 1127.0 * math.log(1 + f / 700.0)

    def to_hz(m: float) -> float:
        return 700.0 * (math.exp(m / 1127.0) - 1)

    lo_m, hi_m = to_mel(low), to_mel(high)
    edges = [to_hz(lo_m + (hi_m - lo_m) * i / (filters + 1)) for i in range(filters + 2)]
    bins = [int(math.floor((n_fft // 2 + 2) * e / fs)) for e in edges]
    bank = np.zeros((filters, n_fft // 2 + 1))
    for j in range(filters):
        left, centre, right = bins[j], bins[j + 1], bins[j + 2]
        for b in range(left, centre):
            if 0 <= b < bank.shape[1] and centre > left:
                bank[j, b] = (b - left) / (centre - left)
        for b in range(centre, right):
            if 0 <= b < bank.shape[1] and right > centre:
                bank[j, b] = (right - b) / (right - centre)
    return bank


def mel_energies(power: Column, bank: np.ndarray) -> Column:
    """``struct(energies, total)``: filter-bank energies (floored at 1e-10) and
    the frame's total power."""
    rows = [F.array(*[F.lit(float(w)) for w in row]) for row in bank]
    energies = F.array(*[F.greatest(F.aggregate(F.zip_with(power, r, lambda p, w: p * w), F.lit(0.0),
                                                lambda s, v: s + v), F.lit(POWER_FLOOR)) for r in rows])
    total = F.aggregate(power, F.lit(0.0), lambda s, v: s + v)
    return F.struct(energies.alias("energies"), total.alias("total"))


def dct_ortho(x: Column, n_in: int, n_out: int) -> Column:
    """Orthonormal DCT-II, first ``n_out`` coefficients."""
    coefs = []
    for k in range(n_out):
        scale = math.sqrt(1.0 / n_in) if k == 0 else math.sqrt(2.0 / n_in)
        basis = F.array(*[F.lit(scale * math.cos(math.pi * k * (2 * j + 1) / (2 * n_in))) for j in range(n_in)])
        coefs.append(F.aggregate(F.zip_with(x, basis, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v))
    return F.array(*coefs)
