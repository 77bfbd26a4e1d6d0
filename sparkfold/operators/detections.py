"""Detection post-processing on per-frame candidate arrays: numbering and
filtering, greedy non-maximum suppression (a fold over the score-sorted array on
the JVM), multi-level and multi-class variants, box squaring and clipping,
frontal-face checks and landmark alignment.

A frame's candidates live in one row, so every step is a projection: no shuffle,
and the quadratic suppression is bounded by the candidates of one frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIELDS = ("level", "class_id", "score", "x1", "y1", "x2", "y2", "landmarks")

# Five-point face template (eyes, nose, mouth corners) of a 112x112 aligned crop.
FACE_TEMPLATE = ((38.2946, 51.6963), (73.5318, 51.5014), (56.0252, 71.7366),
                 (41.5493, 92.3655), (70.7299, 92.2041))


def numbered(candidates: Column) -> Column:
    """Candidates with ``cand_no`` (array index from 0), inverted boxes dropped,
    sorted by score descending then ``cand_no``."""
    tagged = F.transform(candidates, lambda c, i: F.struct(
        (-c["score"]).alias("neg"), i.alias("cand_no"), *[c[f].alias(f) for f in _FIELDS]))
    ok = F.filter(tagged, lambda c: (c["x2"] >= c["x1"]) & (c["y2"] >= c["y1"]))
    return F.array_sort(ok)


def iou(a: Column, b: Column, inclusive: bool = False) -> Column:
    one = F.lit(1.0 if inclusive else 0.0)
    ax1, ay1, ax2, ay2 = [a[f].cast("double") for f in ("x1", "y1", "x2", "y2")]
    bx1, by1, bx2, by2 = [b[f].cast("double") for f in ("x1", "y1", "x2", "y2")]
    iw = F.greatest(F.lit(0.0), F.least(ax2, bx2) - F.greatest(ax1, bx1) + one)
    ih = F.greatest(F.lit(0.0), F.least(ay2, by2) - F.greatest(ay1, by1) + one)
    inter = iw * ih
    union = (ax2 - ax1 + one) * (ay2 - ay1 + one) + (bx2 - bx1 + one) * (by2 - by1 + one) - inter
    return F.when(union != 0, inter / union).otherwise(F.lit(0.0))


def suppress(sorted_boxes: Column, threshold: float, inclusive: bool = False, k: int | None = None,
             same: Sequence[str] = ()) -> Column:
    """Greedy NMS: walk the sorted boxes and keep a box unless its IoU with a kept
    box (of the same ``same`` fields) exceeds ``threshold``; stop after ``k``."""
    empty = F.filter(sorted_boxes, lambda c: F.lit(False))

    def clash(kept: Column, c: Column) -> Column:
        def hit(kb: Column) -> Column:
            cond = iou(kb, c, inclusive) > F.lit(threshold)
            for f in same:
                cond = cond & (kb[f] == c[f])
            return cond
        return F.exists(kept, hit)

    def step(kept: Column, c: Column) -> Column:
        full = F.size(kept) >= F.lit(k) if k is not None else F.lit(False)
        return F.when(full | clash(kept, c), kept).otherwise(F.concat(kept, F.array(c)))

    return F.aggregate(sorted_boxes, empty, step)


def explode_ranked(df: DataFrame, keys: Sequence[str], kept: Column, rank: str) -> DataFrame:
    return df.select(*keys, F.posexplode(kept).alias("_r", "_b")).select(
        *keys, F.col("_b.*"), (F.col("_r") + 1).cast("int").alias(rank)).drop("neg")


def suppress_overlaps(frames: DataFrame, threshold: float = 0.3, inclusive: bool = False,
                      k: int | None = None) -> DataFrame:
    kept = suppress(numbered(F.col("candidates")), threshold, inclusive, k)
    return explode_ranked(frames, ["frame_id"], kept, "keep_rank").select(
        "frame_id", "cand_no", "score", "x1", "y1", "x2", "y2", "keep_rank")


def multiclass_detections(frames: DataFrame, mode: str = "per_class", threshold: float = 0.5,
                          k: int = 10) -> DataFrame:
    boxes = numbered(F.col("candidates"))
    if mode == "per_class":
        kept = F.slice(suppress(boxes, threshold, False, None, same=("class_id",)), 1, k)
    elif mode == "best_class":
        kept = suppress(boxes, threshold, False, k)
    else:
        raise ValueError("mode must be 'per_class' or 'best_class'")
    return explode_ranked(frames, ["frame_id"], kept, "rank").select("frame_id", "cand_no", "class_id", "score", "rank")


def merge_scales(frames: DataFrame, within: float = 0.5, across: float = 0.7, k: int = 20) -> DataFrame:
    """Suppression inside each pyramid level, then across levels, then the ``k`` best."""
    kept = best_across_levels(numbered(F.col("candidates")), within, across, k)
    return explode_ranked(frames, ["frame_id"], kept, "rank").select(
        "frame_id", "cand_no", "level", "score", "x1", "y1", "x2", "y2", "rank")


def best_across_levels(boxes: Column, within: float, across: float, k: int) -> Column:
    per_level = suppress(boxes, within, True, None, same=("level",))
    return F.slice(suppress(per_level, across, True, None), 1, k)


def grid_faces(cells: DataFrame, frame_sizes: DataFrame, within: float = 0.5, across: float = 0.7, k: int = 20,
               stride: float = 2.0, size: float = 12.0, shrink: float = 0.707) -> DataFrame:
    """The ``k`` best faces of each frame from raw detector cells.

    A cell of pyramid level l stands for a box of ``size / shrink^l`` pixels at ``stride`` times its
    place in the grid. After suppression (ties by cell_id), landmarks are placed in the box, and its
    edges are moved by the cell's offsets. ``frame_sizes`` has frame_id, width and height.
    """
    scale = F.pow(F.lit(shrink), F.col("level"))
    x1, y1 = F.lit(stride) * F.col("grid_x") / scale, F.lit(stride) * F.col("grid_y") / scale
    box = F.struct((-F.col("score")).alias("neg"), "cell_id", "level", "score", x1.alias("x1"), y1.alias("y1"),
                   (x1 + F.lit(size) / scale).alias("x2"), (y1 + F.lit(size) / scale).alias("y2"), "landmarks", "offsets")
    boxes = cells.select("frame_id", box.alias("box")).groupBy("frame_id").agg(
        F.array_sort(F.collect_list("box")).alias("boxes"))
    kept = explode_ranked(boxes.join(frame_sizes, "frame_id"), ["frame_id", "width", "height"],
                          best_across_levels(F.col("boxes"), within, across, k), "rank")
    kept = kept.withColumn("w", F.col("x2") - F.col("x1") + 1).withColumn("h", F.col("y2") - F.col("y1") + 1)
    placed = F.transform("landmarks", lambda v, i: F.when(i % 2 == 0, F.col("x1") + v * F.col("w")).otherwise(
        F.col("y1") + v * F.col("h")))
    kept = kept.withColumn("landmarks", placed)  # before the edges move

    def moved(low: str, high: str, length: str, limit: str, first: int) -> tuple[Column, Column]:
        start = F.greatest(F.lit(0.0), F.col(low) + F.col("offsets")[first] * F.col(length))
        end = F.col(high) + F.col("offsets")[first + 2] * F.col(length)
        return (F.when(end > F.col(limit), F.col(limit) - F.col(length)).otherwise(start).alias(low),
                F.when(end > F.col(limit), F.col(limit) - 1.0).otherwise(end).alias(high))

    (left, right), (top, bottom) = moved("x1", "x2", "w", "width", 0), moved("y1", "y2", "h", "height", 1)
    return kept.select("frame_id", "cell_id", "level", "score", left, top, right, bottom, "landmarks", "rank")


def square_and_clip(c: Column, width: Column, height: Column) -> Column:
    """Square a box about its centre in whole pixels; a box passing the far border
    slides back inside at its size."""
    a1, b1, a2, b2 = [F.round(c[f].cast("double")) for f in ("x1", "y1", "x2", "y2")]
    w, h = a2 - a1 + 1, b2 - b1 + 1
    side = F.greatest(w, h)
    nx1 = F.greatest(F.round(F.greatest(F.lit(0.0), a1) + F.lit(0.5) * (w - side)), F.lit(0.0))
    ny1 = F.greatest(F.round(F.greatest(F.lit(0.0), b1) + F.lit(0.5) * (h - side)), F.lit(0.0))
    nx2, ny2 = nx1 + side - 1, ny1 + side - 1
    wd, hd = width.cast("double"), height.cast("double")
    return F.struct(
        F.when(nx2 > wd, wd - side).otherwise(nx1).alias("x1"),
        F.when(ny2 > hd, hd - side).otherwise(ny1).alias("y1"),
        F.when(nx2 > wd, wd - 1).otherwise(nx2).alias("x2"),
        F.when(ny2 > hd, hd - 1).otherwise(ny2).alias("y2"),
    )


def all_candidates(frames: DataFrame, keys: Sequence[str] = ("frame_id",)) -> DataFrame:
    """One row per candidate with ``cand_no`` (array index); no filtering."""
    return frames.select(*keys, F.posexplode("candidates").alias("cand_no", "c")).withColumn(
        "cand_no", F.col("cand_no").cast("int"))


def frontal(landmarks: Column, low: float = 0.49, high: float = 2.04) -> Column:
    """``struct(ratio, angle, scale, keep)`` from the eye and nose landmarks."""
    def lm(i: int) -> Column:
        return F.element_at(landmarks, i + 1).cast("double")

    lex, ley, rex, rey, nox, noy = (lm(i) for i in range(6))
    num = (nox - lex) * (nox - lex) + (noy - ley) * (noy - ley)
    den = (nox - rex) * (nox - rex) + (noy - rey) * (noy - rey)
    ratio = F.when(den != 0, num / den)
    angle = F.when(rex != lex, -F.atan((rey - ley) / (rex - lex)))
    scale = F.sqrt((rex - lex) * (rex - lex) + (rey - ley) * (rey - ley)) / F.lit(16.5)
    keep = ratio.isNotNull() & (ratio > F.lit(low)) & (ratio < F.lit(high))
    return F.struct(ratio.alias("ratio"), angle.alias("angle"), scale.alias("scale"), keep.alias("keep"))


def fit_similarity(landmarks: Column, template: Sequence[tuple[float, float]] = FACE_TEMPLATE) -> Column:
    """Least-squares similarity ``(a, b, tx, ty)`` mapping the five landmarks onto
    ``template``: closed-form 2-D Umeyama from means, variances and covariances;
    NULLs when the points do not spread (``var(x) + var(y) = 0``)."""
    n = len(template)
    xs = [F.element_at(landmarks, 2 * i + 1).cast("double") for i in range(n)]
    ys = [F.element_at(landmarks, 2 * i + 2).cast("double") for i in range(n)]
    us = [float(u) for u, _ in template]
    vs = [float(v) for _, v in template]
    mx = sum(xs[1:], xs[0]) / n
    my = sum(ys[1:], ys[0]) / n
    mu, mv = sum(us) / n, sum(vs) / n

    def total(terms):
        return sum(terms[1:], terms[0])

    var = total([(x - mx) * (x - mx) + (y - my) * (y - my) for x, y in zip(xs, ys)]) / n
    cxu = total([(x - mx) * (u - mu) for x, u in zip(xs, us)]) / n
    cyv = total([(y - my) * (v - mv) for y, v in zip(ys, vs)]) / n
    cxv = total([(x - mx) * (v - mv) for x, v in zip(xs, vs)]) / n
    cyu = total([(y - my) * (u - mu) for y, u in zip(ys, us)]) / n
    ok = var != 0
    a = F.when(ok, (cxu + cyv) / var)
    b = F.when(ok, (cxv - cyu) / var)
    tx = F.lit(mu) - a * mx + b * my
    ty = F.lit(mv) - b * mx - a * my
    return F.struct(a.alias("a"), b.alias("b"), tx.alias("tx"), ty.alias("ty"))


def decode_center_size(codes: Column, anchor: Column, scales: tuple[float, float, float, float] = (10.0, 10.0, 5.0, 5.0)) -> Column:
    """Anchor-relative centre-size codes ``(ty, tx, th, tw)`` to corner boxes:
    centre ``code / scale * anchor_size + anchor_centre``, size
    ``exp(code / scale) * anchor_size``."""
    ys, xs, hs, ws = scales
    cy = codes["ty"] / F.lit(ys) * anchor["h"] + anchor["cy"]
    cx = codes["tx"] / F.lit(xs) * anchor["w"] + anchor["cx"]
    h = F.exp(codes["th"] / F.lit(hs)) * anchor["h"]
    w = F.exp(codes["tw"] / F.lit(ws)) * anchor["w"]
    return F.struct((cx - w / 2).alias("x1"), (cy - h / 2).alias("y1"), (cx + w / 2).alias("x2"), (cy + h / 2).alias("y2"))


def encode_center_size(box: Column, anchor: Column, scales: tuple[float, float, float, float] = (10.0, 10.0, 5.0, 5.0)) -> Column:
    """Inverse of ``decode_center_size``."""
    ys, xs, hs, ws = scales
    w = box["x2"].cast("double") - box["x1"].cast("double")
    h = box["y2"].cast("double") - box["y1"].cast("double")
    cx = box["x1"].cast("double") + w / 2
    cy = box["y1"].cast("double") + h / 2
    return F.struct(((cy - anchor["cy"]) / anchor["h"] * F.lit(ys)).alias("ty"),
                    ((cx - anchor["cx"]) / anchor["w"] * F.lit(xs)).alias("tx"),
                    (F.log(h / anchor["h"]) * F.lit(hs)).alias("th"),
                    (F.log(w / anchor["w"]) * F.lit(ws)).alias("tw"))




def decode_boxes(raw: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Rows ``(frame_id, cand_no, score, anchor, codes)`` to corner boxes, keeping
    candidates with ``score >= min_score`` (centre-size anchors)."""
    box = decode_center_size(F.col("codes"), F.col("anchor"))
    return raw.filter(F.col("score") >= F.lit(min_score)).select(
        "frame_id", "cand_no", "score", box["x1"].alias("x1"), box["y1"].alias("y1"),
        box["x2"].alias("x2"), box["y2"].alias("y2"))


def decode_grid(cand: Column, cell_x: Column, cell_y: Column, size: float, stride: float, scale: float,
                min_score: float) -> Column:
    """Grid-offset box: per axis ``(offset1 * size + cell * stride) / scale`` to
    ``(offset2 * size + cell * stride + size - 1) / scale``; NULL unless
    ``score > min_score``. ``cand`` holds ``score, x1, y1, x2, y2`` as offsets."""
    def edge(off, cell, extra):
        return (off * F.lit(size) + cell * F.lit(stride) + F.lit(extra)) / F.lit(scale)
    box = F.struct(edge(cand["x1"], cell_x, 0.0).alias("x1"), edge(cand["y1"], cell_y, 0.0).alias("y1"),
                   edge(cand["x2"], cell_x, size - 1).alias("x2"), edge(cand["y2"], cell_y, size - 1).alias("y2"))
    return F.when(cand["score"] > F.lit(min_score), box)
