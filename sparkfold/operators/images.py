"""Image-table operators: decode raw frames to RGB, and per-frame statistics
(channel histograms, Otsu threshold, Lab colour coverage, motion, model input).

Each frame is a bounded array in one row; numpy works on it inside Arrow batches
of a pandas UDF, so no pixel ever becomes a row and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BYTES_PER_PIXEL = {"GRAYSCALE": 1, "RGB565": 2, "YUV422": 2, "RGB888": 3}

#: Frames that a task decodes, or whose histograms it holds, at once; decoding makes a frame up to 12 times as large.
FRAMES_TOGETHER = 64

_DECODED = T.StructType([T.StructField("rgb", T.ArrayType(T.IntegerType())),
                         T.StructField("reason", T.StringType())])


def decode_pixels(data: bytes | None, fmt: str, width: int, height: int) -> tuple[np.ndarray | None, str | None]:
    """Decode one frame to a flat ``r, g, b`` uint8 array, or give a reason."""
    if data is None:
        return None, "null_data"
    if fmt not in BYTES_PER_PIXEL:
        return None, "unsupported_format"
    if len(data) != width * height * BYTES_PER_PIXEL[fmt]:
        return None, "bad_length"
    b = np.frombuffer(data, dtype=np.uint8)
    if fmt == "GRAYSCALE":
        return np.repeat(b, 3), None
    if fmt == "RGB888":
        return b.copy(), None
    if fmt == "RGB565":
        w = (b[0::2].astype(np.int64) << 8) | b[1::2]
        rgb = np.stack([(w >> 11) << 3, ((w >> 5) & 63) << 2, (w & 31) << 3], axis=1)
        return rgb.ravel().astype(np.uint8), None
    if (width * height) % 2:
        return None, "bad_length"
    q = b.astype(np.int64).reshape(-1, 4)
    y = np.stack([q[:, 0], q[:, 2]], axis=1).ravel() - 16
    u = np.repeat(q[:, 1], 2) - 128
    v = np.repeat(q[:, 3], 2) - 128
    r = (298 * y + 409 * v + 128) >> 8
    g = (298 * y - 100 * u - 208 * v + 128) >> 8
    bl = (298 * y + 516 * u + 128) >> 8
    rgb = np.clip(np.stack([r, g, bl], axis=1), 0, 255)
    return rgb.ravel().astype(np.uint8), None


def _decoded(data: pa.Array, fmt: pa.Array, width: pa.Array, height: pa.Array) -> pa.Array:
    frames = [decode_pixels(*frame) for frame in zip(*(c.to_pylist() for c in (data, fmt, width, height)))]
    pixels = [np.empty(0, np.uint8) if rgb is None else rgb for rgb, _ in frames]
    offsets = np.cumsum([0, *map(len, pixels)], dtype=np.int32)
    missing = pa.array([rgb is None for rgb, _ in frames], pa.bool_())
    rgb = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pixels).astype(np.int32)), mask=missing)
    return pa.StructArray.from_arrays([rgb, pa.array([reason for _, reason in frames], pa.string())], ["rgb", "reason"])


def _decode(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for columns in batches:
        for start in range(0, len(columns[0]), FRAMES_TOGETHER):
            yield _decoded(*(column.slice(start, FRAMES_TOGETHER) for column in columns))


def decode(data: Column, fmt: Column, width: Column, height: Column) -> Column:
    """``struct(rgb array<int>, reason string)``; ``reason`` is NULL when decoded."""
    # Marked so that Spark doesn't decode each frame once more for a filter on the reason.
    return F.arrow_udf(_decode, _DECODED).asNondeterministic()(data, fmt, width, height)


def gray(rgb: np.ndarray) -> np.ndarray:
    p = np.asarray(rgb, dtype=np.int64).reshape(-1, 3)
    return (19595 * p[:, 0] + 38469 * p[:, 1] + 7472 * p[:, 2]) >> 16


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def brightness_at(data: pd.Series, fmt: pd.Series, width: pd.Series, height: pd.Series,
                  xs: pd.Series, ys: pd.Series) -> pd.Series:
    """Gray level at each point of a raw frame by bilinear lookup, 0 outside the pixel grid; NULL
    for a frame that can't be decoded."""
    out = []
    for d, f, w, h, x, y in zip(data, fmt, width, height, xs, ys):
        rgb, _ = decode_pixels(d, f, int(w), int(h))
        if rgb is None:
            out.append(None)
            continue
        g = gray(rgb).reshape(int(h), int(w))
        x, y = np.asarray(x, dtype=np.float64), np.asarray(y, dtype=np.float64)
        inside = (x >= 0) & (y >= 0) & (x < w - 1) & (y < h - 1)
        x, y = x[inside], y[inside]
        i, j = x.astype(np.int64), y.astype(np.int64)
        a, b = x - i, y - j
        levels = np.zeros(len(inside))
        levels[inside] = ((1 - b) * ((1 - a) * g[j, i] + a * g[j, i + 1])
                          + b * ((1 - a) * g[j + 1, i] + a * g[j + 1, i + 1]))
        out.append(levels)
    return pd.Series(out, dtype=object)


_CHANNEL = T.ArrayType(T.StructType([
    T.StructField("channel", T.StringType()), T.StructField("histogram", T.ArrayType(T.LongType())),
    T.StructField("mode", T.IntegerType()), T.StructField("mean", T.DoubleType()), T.StructField("std", T.DoubleType())]))


def _frame_stats(px: np.ndarray, w: int, h: int, region: Sequence[float]) -> list[dict]:
    x0, y0, x1, y1 = region
    img = np.asarray(px).reshape(int(h), int(w), 3)
    c0, c1 = int(np.floor(x0 * w)), int(np.floor(x1 * w))
    r0, r1 = int(np.floor(y0 * h)), int(np.floor(y1 * h))
    part = img[r0:r1, c0:c1].reshape(-1, 3).astype(np.int64)
    row = []
    for i, name in enumerate("rgb"):
        vals = part[:, i]
        hist = np.bincount(vals, minlength=256)
        if len(vals):
            row.append({"channel": name, "histogram": hist, "mode": int(np.argmax(hist)),
                        "mean": float(vals.mean()), "std": float(vals.std())})
        else:
            row.append({"channel": name, "histogram": hist, "mode": None, "mean": None, "std": None})
    return row


def _channel_stats(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]],
                   region: Sequence[float]) -> Iterator[pd.Series]:
    """Histograms can be as large as their frames, so they leave the task a few frames at a time."""
    for columns in batches:
        for start in range(0, len(columns[0]), FRAMES_TOGETHER):
            some = (column.iloc[start:start + FRAMES_TOGETHER] for column in columns)
            yield pd.Series([_frame_stats(*frame, region) for frame in zip(*some)])


def channel_stats(rgb: Column, width: Column, height: Column, region: Sequence[float] = (0, 0, 1, 1)) -> Column:
    """Per channel inside the fractional rectangle: 256-bin histogram, mode (lowest
    on ties), mean and population deviation; NULLs for an empty region."""

    @F.pandas_udf(_CHANNEL)
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        yield from _channel_stats(batches, region)

    return run(rgb, width, height)


@F.pandas_udf(T.IntegerType())
def otsu_threshold(rgb: pd.Series) -> pd.Series:
    """Smallest gray level maximizing ``q1 * q2 * (m1 - m2)^2``; 0 for a constant frame."""
    out = []
    for px in rgb:
        g = gray(px)
        hist = np.bincount(g, minlength=256).astype(np.float64)
        levels = np.arange(256, dtype=np.float64)
        n1 = np.cumsum(hist)
        s1 = np.cumsum(hist * levels)
        total, stotal = n1[-1], s1[-1]
        n2, s2 = total - n1, stotal - s1
        with np.errstate(divide="ignore", invalid="ignore"):
            m1 = np.where(n1 > 0, s1 / np.where(n1 > 0, n1, 1), 0.0)
            m2 = np.where(n2 > 0, s2 / np.where(n2 > 0, n2, 1), 0.0)
        score = np.where((n1 > 0) & (n2 > 0), (n1 / total) * (n2 / total) * (m1 - m2) ** 2, 0.0)
        out.append(int(np.argmax(score)))
    return pd.Series(out, dtype="int32")


def lab(rgb: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    p = np.asarray(rgb, dtype=np.int64).reshape(-1, 3)
    r, g, b = p[:, 0], p[:, 1], p[:, 2]
    L = (13933 * r + 46871 * g + 4732 * b) >> 16
    A = ((5467631 * r - 8376186 * g + 2908178 * b) >> 24) + 128
    B = ((2043680 * r + 6351200 * g - 8394880 * b) >> 24) + 128
    return L, A, B


def color_coverage(rgb: Column, bounds: Sequence[tuple[float, float]]) -> Column:
    """Number of pixels strictly inside the (L, A, B) open ranges."""
    (l0, l1), (a0, a1), (b0, b1) = bounds

    @F.pandas_udf(T.LongType())
    def run(rgb: pd.Series) -> pd.Series:
        out = []
        for px in rgb:
            L, A, B = lab(px)
            out.append(int(((L > l0) & (L < l1) & (A > a0) & (A < a1) & (B > b0) & (B < b1)).sum()))
        return pd.Series(out, dtype="int64")

    return run(rgb)


def motion_changed(rgb: Column, prev_rgb: Column, width: Column, height: Column, prev_width: Column,
                   prev_height: Column, threshold: int = 20) -> Column:
    """Pixels whose gray level moved more than ``threshold`` since the previous
    frame, after a 3x3 erosion clipped at the borders; NULL without a comparable
    previous frame."""

    @F.pandas_udf(T.LongType())
    def run(cur: pd.Series, prev: pd.Series, w: pd.Series, h: pd.Series, pw: pd.Series, ph: pd.Series) -> pd.Series:
        out = []
        for a, b, wi, hi, pwi, phi in zip(cur, prev, w, h, pw, ph):
            if b is None or a is None or pwi != wi or phi != hi or pd.isna(pwi):
                out.append(None)
                continue
            wi, hi = int(wi), int(hi)
            mask = (np.abs(gray(a) - gray(b)) > threshold).reshape(hi, wi)
            padded = np.pad(mask, 1, constant_values=True)
            keep = np.ones_like(mask)
            for dy in (0, 1, 2):
                for dx in (0, 1, 2):
                    keep &= padded[dy:dy + hi, dx:dx + wi]
            out.append(int(keep.sum()))
        return pd.Series(out, dtype="Int64")

    return run(rgb, prev_rgb, width, height, prev_width, prev_height)


def prepare_image(rgb: Column, width: Column, height: Column, size: tuple[int, int] = (8, 8),
                  color: str = "gray") -> Column:
    """Model input: centre crop to the target aspect, bilinear resize (pixel centres
    aligned), RGB or gray, scaled to 0-1, as a flat array."""
    tw, th = size

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(rgb: pd.Series, width: pd.Series, height: pd.Series) -> pd.Series:
        out = []
        for px, w, h in zip(rgb, width, height):
            w, h = int(w), int(h)
            img = np.asarray(px, dtype=np.float64).reshape(h, w, 3)
            if w * th > h * tw:
                cw = h * tw // th
                x0 = (w - cw) // 2
                img = img[:, x0:x0 + cw]
            elif w * th < h * tw:
                ch = w * th // tw
                y0 = (h - ch) // 2
                img = img[y0:y0 + ch]
            ih, iw = img.shape[:2]
            ys = np.clip((np.arange(th) + 0.5) * ih / th - 0.5, 0, ih - 1)
            xs = np.clip((np.arange(tw) + 0.5) * iw / tw - 0.5, 0, iw - 1)
            y0i, x0i = np.floor(ys).astype(int), np.floor(xs).astype(int)
            y1i, x1i = np.minimum(y0i + 1, ih - 1), np.minimum(x0i + 1, iw - 1)
            fy, fx = (ys - y0i)[:, None, None], (xs - x0i)[None, :, None]
            top = img[y0i][:, x0i] * (1 - fx) + img[y0i][:, x1i] * fx
            bot = img[y1i][:, x0i] * (1 - fx) + img[y1i][:, x1i] * fx
            res = top * (1 - fy) + bot * fy
            if color == "gray":
                res = (0.299 * res[..., 0] + 0.587 * res[..., 1] + 0.114 * res[..., 2])
            out.append((res / 255.0).ravel())
        return pd.Series(out)

    return run(rgb, width, height)
