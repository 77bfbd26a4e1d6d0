"""Feature blocks, stored networks, grid faces, landmark brightness and the search index, compared
with direct computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfold.operators import images as img
from sparkfold.operators import signals as sig
from sparkfold.plans import camera_jobs, model_jobs, post_jobs, signal_jobs
from sparkfold.sources.tables import read_table
from tests.oracle import assert_matches


def test_search_index(spark, sf001):
    assert_matches(post_jobs.post_search_index(spark, sf001), post_jobs.POST_SEARCH_INDEX_SQL, sf001)
    posts = spark.createDataFrame([(1, "Red-red pump", "Pump 2"), (2, "", "--")], "post_id long, title string, body string")
    got = {r.term: (r.title_count, r.body_count, r.posts) for r in post_jobs.search_index(posts).collect()}
    assert got == {"red": (2, 0, 1), "pump": (1, 1, 1), "2": (0, 1, 1)}


def test_landmark_brightness(spark, sf001):
    got = {(r.frame_id, r.cand_no, r.point_no): r.brightness for r in camera_jobs.landmark_brightness(spark, sf001).collect()}
    want = {}
    for f in camera_jobs.frames(spark, sf001).collect():
        rgb, _ = img.decode_pixels(f.data, f.format, f.width, f.height)
        for n, c in enumerate(f.candidates if rgb is not None else []):
            for k in range(5 if c.landmarks else 0):
                x, y = c.landmarks[2 * k], c.landmarks[2 * k + 1]
                i, j = math.floor(x), math.floor(y)
                level = 0.0
                if i >= 0 and j >= 0 and i <= f.width - 2 and j <= f.height - 2:
                    g = img.gray(rgb).reshape(f.height, f.width)
                    corners = [(i, j, 1 - x + i, 1 - y + j), (i + 1, j, x - i, 1 - y + j), (i, j + 1, 1 - x + i, y - j), (i + 1, j + 1, x - i, y - j)]
                    level = sum(a * b * g[row, column] for column, row, a, b in corners)
                want[f.frame_id, n, k] = level
    assert got == pytest.approx(want) and any(want.values())


def _iou(a, b):
    w = max(0.0, min(a[2], b[2]) - max(a[0], b[0]) + 1)
    h = max(0.0, min(a[3], b[3]) - max(a[1], b[1]) + 1)
    areas = [(c[2] - c[0] + 1) * (c[3] - c[1] + 1) for c in (a, b)]
    return w * h / (sum(areas) - w * h)


def test_grid_faces(spark, sf001):
    sizes = {r.frame_id: (r.width, r.height) for r in camera_jobs.frames(spark, sf001).collect()}
    by_frame = {}
    for c in read_table(spark, sf001, "detector_cells").collect():
        if np.float32(c.score) > np.float32(0.6) and c.frame_id in sizes:
            s = 0.707**c.level
            x, y = 2 * c.grid_x / s, 2 * c.grid_y / s
            by_frame.setdefault(c.frame_id, []).append((c, (x, y, x + 12 / s, y + 12 / s)))
    want = {}
    for frame, boxes in by_frame.items():
        boxes.sort(key=lambda e: (-e[0].score, e[0].cell_id))
        for limit, one_level in ((0.5, True), (0.7, False)):
            kept = []
            for c, box in boxes:
                if not any((k.level == c.level or not one_level) and _iou(b, box) > limit for k, b in kept):
                    kept.append((c, box))
            boxes = kept
        for rank, (c, (x1, y1, x2, y2)) in enumerate(boxes[:20], 1):
            (width, height), w, h = sizes[frame], x2 - x1 + 1, y2 - y1 + 1
            a, b, d, e = c.offsets
            marks = [(x1, y1)[i % 2] + v * (w, h)[i % 2] for i, v in enumerate(c.landmarks or [])]
            left, top, right, bottom = max(0, x1 + a * w), max(0, y1 + b * h), x2 + d * w, y2 + e * h
            if right > width:
                left, right = width - w, width - 1
            if bottom > height:
                top, bottom = height - h, height - 1
            want[c.cell_id] = [rank, left, top, right, bottom, *marks]
    rows = camera_jobs.detect_grid_faces(spark, sf001).collect()
    got = {r.cell_id: [r.rank, r.x1, r.y1, r.x2, r.y2, *(r.landmarks or [])] for r in rows}
    assert got.keys() == want.keys() and len(want) > 0
    for cell, values in want.items():
        assert got[cell] == pytest.approx(values)


@pytest.mark.parametrize("n", [1, 4, 23])
def test_moving_mean_mirrors_short_series(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 2))
    rows = spark.createDataFrame([("a", i, row.tolist()) for i, row in enumerate(x)], "k string, i int, x array<double>")
    got = {r.i: r.x for r in sig.subtract_moving_mean(rows, ["k"], "i", "x", 2, 21).collect()}
    mirrored = np.pad(x, ((10, 10), (0, 0)), mode="symmetric")
    for i in range(n):
        assert got[i] == pytest.approx(x[i] - mirrored[i : i + 21].mean(axis=0))


def test_normalized_blocks_span_zero_to_one(spark, sf001):
    rows = signal_jobs.normalized_feature_blocks(spark, sf001)
    spans = rows.groupBy("block", "device_id", "metric").agg(
        F.min(F.array_min("features")).alias("low"), F.max(F.array_max("features")).alias("high"),
        F.count_distinct("frame_no").alias("frames"), F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("size"))
    for r in spans.collect():
        assert (r.low, r.high) == (0.0, 1.0) and r.frames == r.n and r["size"] == {"spectrogram": 33, "mel": 40}[r.block]


def test_classify_by_blocks(spark, sf001):
    rows = model_jobs.classify_windows_by_blocks(spark, sf001).collect()
    spectral = {(r.device_id, r.frame_no): r.features for r in signal_jobs.spectral_features(spark, sf001).collect()}
    weights = read_table(spark, sf001, "model_weights").where("model = 'motion-dense'").collect()
    newest = max(w.version for w in weights)
    layers = {1: np.zeros((49, 16)), 2: np.zeros((17, 4))}
    for w in weights:
        if w.version == newest:
            layers[w.layer][w.row, w.col] += w.value
    assert len(rows) == len(spectral) > 0
    for r in rows:
        assert r.features[15:] == pytest.approx(spectral[r.device_id, r.frame_no])
        hidden = np.maximum(np.array([1.0, *r.features]) @ layers[1], 0)
        out = np.array([1.0, *hidden]) @ layers[2]
        scores = np.exp(out - out.max()) / np.exp(out - out.max()).sum()
        assert r.scores == pytest.approx(scores.tolist(), abs=1e-9)
        assert r.label == ("idle", "shake", "tap", "wave")[int(np.argmax(r.scores))]


def test_user_block_must_fit_the_model(spark, sf001):
    def peak(windows, out):
        return windows.withColumn(out, F.array(F.array_max("values")))

    blocks = [(peak, ["acc_x"])]
    assert {len(r.features) for r in signal_jobs.feature_windows(signal_jobs.spectral_frames(spark, sf001), blocks).collect()} == {1}
    with pytest.raises(Exception, match="48 features, not 1"):
        model_jobs.classify_windows_by_blocks(spark, sf001, blocks).collect()
