"""Camera jobs against straightforward Python versions over the same frames."""

import numpy as np
from pyspark.sql import functions as F

from sparkfold.operators import images as img
from sparkfold.plans import camera_jobs as cj
from sparkfold.plans import ml_jobs


def _iou(a, b, inc):
    o = 1.0 if inc else 0.0
    iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]) + o)
    ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]) + o)
    i = iw * ih
    u = (a[2] - a[0] + o) * (a[3] - a[1] + o) + (b[2] - b[0] + o) * (b[3] - b[1] + o) - i
    return i / u if u else 0.0


def _nms(items, thr, inc, same=None):
    kept = []
    for i, c in items:
        b = (float(c.x1), float(c.y1), float(c.x2), float(c.y2))
        if all(_iou(kb, b, inc) <= thr for j, kc, kb in kept if same is None or getattr(kc, same) == getattr(c, same)):
            kept.append((i, c, b))
    return [(i, c) for i, c, _ in kept]


def _sorted_cands(fr):
    items = [(i, c) for i, c in enumerate(fr.candidates) if c.x2 >= c.x1 and c.y2 >= c.y1]
    return sorted(items, key=lambda t: (-t[1].score, t[0]))


def test_multiclass_and_faces_match_brute_force(spark, sf001):
    frames = cj.frames(spark, sf001).select("frame_id", "candidates").collect()
    want_pc, want_faces = set(), set()
    for fr in frames:
        items = _sorted_cands(fr)
        kept = _nms(items, 0.5, False, same="class_id")[:10]
        want_pc |= {(fr.frame_id, i, r + 1) for r, (i, _) in enumerate(kept)}
        lvl = _nms(items, 0.5, True, same="level")
        faces = _nms(lvl, 0.7, True)[:20]
        want_faces |= {(fr.frame_id, i, r + 1) for r, (i, _) in enumerate(faces)}
    got_pc = {(r.frame_id, r.cand_no, r.rank) for r in cj.multiclass_detections(spark, sf001).collect()}
    got_faces = {(r.frame_id, r.cand_no, r.rank) for r in cj.detect_faces(spark, sf001).collect()}
    assert got_pc == want_pc
    assert got_faces == want_faces


def _decoded(spark, sf001):
    return {r.frame_id: (r.width, r.height, r.rgb) for r in cj.read_frames(spark, sf001).collect()}


def test_image_statistics_match_brute_force(spark, sf001):
    frames = _decoded(spark, sf001)
    otsu = {r.frame_id: r.threshold for r in cj.otsu_threshold(spark, sf001).collect()}
    cover = {r.frame_id: r.pixels_in for r in cj.color_coverage(spark, sf001).collect()}
    stats = {(r.frame_id, r.channel): r for r in cj.channel_stats(spark, sf001, (0.25, 0.0, 0.75, 0.5)).collect()}
    (l0, l1), (a0, a1), (b0, b1) = cj.SKIN_BOUNDS
    for fid, (w, h, rgb) in frames.items():
        px = [tuple(rgb[3 * i:3 * i + 3]) for i in range(w * h)]
        gray = [(19595 * r + 38469 * g + 7472 * b) >> 16 for r, g, b in px]
        best, best_t = -1.0, 0
        for t in range(256):
            c1 = [v for v in gray if v <= t]
            c2 = [v for v in gray if v > t]
            s = 0.0
            if c1 and c2:
                s = (len(c1) / len(gray)) * (len(c2) / len(gray)) * (sum(c1) / len(c1) - sum(c2) / len(c2)) ** 2
            if s > best:
                best, best_t = s, t
        assert otsu[fid] == best_t
        n = 0
        for r, g, b in px:
            L = (13933 * r + 46871 * g + 4732 * b) >> 16
            A = ((5467631 * r - 8376186 * g + 2908178 * b) >> 24) + 128
            B = ((2043680 * r + 6351200 * g - 8394880 * b) >> 24) + 128
            n += l0 < L < l1 and a0 < A < a1 and b0 < B < b1
        assert cover[fid] == n
        cols = range(int(np.floor(0.25 * w)), int(np.floor(0.75 * w)))
        rows = range(0, int(np.floor(0.5 * h)))
        for ci, ch in enumerate("rgb"):
            vals = [px[y * w + x][ci] for y in rows for x in cols]
            st = stats[(fid, ch)]
            assert st.histogram == [vals.count(v) for v in range(256)]
            assert abs(st.mean - sum(vals) / len(vals)) < 1e-9
            assert st.mode == max(range(256), key=lambda v: (vals.count(v), -v))


def test_decode_matches_formulas_on_rgb565_and_yuv(spark):
    rng = np.random.default_rng(0)
    data = bytes(rng.integers(0, 256, size=8, dtype=np.uint8))
    rgb, _ = img.decode_pixels(data, "RGB565", 2, 2)
    for p in range(4):
        w = data[2 * p] << 8 | data[2 * p + 1]
        assert list(rgb[3 * p:3 * p + 3]) == [(w >> 11) << 3, ((w >> 5) & 63) << 2, (w & 31) << 3]
    rgb, _ = img.decode_pixels(data, "YUV422", 2, 2)
    for p in range(4):
        y = data[4 * (p // 2) + (0 if p % 2 == 0 else 2)] - 16
        u = data[4 * (p // 2) + 1] - 128
        v = data[4 * (p // 2) + 3] - 128
        exp = [(298 * y + 409 * v + 128) >> 8, (298 * y - 100 * u - 208 * v + 128) >> 8, (298 * y + 516 * u + 128) >> 8]
        assert list(rgb[3 * p:3 * p + 3]) == [min(255, max(0, e)) for e in exp]


def test_svm_beats_majority_on_held_out_rows(spark, sf001):
    out = ml_jobs.svm_score(spark, sf001)
    test = spark.read.parquet(f"{sf001}/exam_scores.parquet").filter(
        "split = 'test' and test_1 is not null and test_2 is not null")
    j = out.join(test.select("row_id", "accepted"), "row_id")
    acc = j.agg(F.avg((F.col("predicted") == F.col("accepted")).cast("double"))).first()[0]
    majority = max(test.filter("accepted = 1").count(), test.filter("accepted = 0").count()) / test.count()
    assert acc >= majority
