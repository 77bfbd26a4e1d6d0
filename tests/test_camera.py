import contextlib
import datetime as dt
import io

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkfold.operators import detections as det
from sparkfold.operators import images as img
from sparkfold.plans import camera_jobs as cj
from tests.oracle import assert_matches

CASES = [
    (cj.refine_boxes, cj.REFINE_BOXES_SQL),
    (cj.filter_frontal, cj.FILTER_FRONTAL_SQL),
    (cj.fit_alignment, cj.FIT_ALIGNMENT_SQL),
    (cj.camera_frame_rate, cj.CAMERA_FRAME_RATE_SQL),
    (cj.running_detections, cj.RUNNING_DETECTIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, fn, sql):
    tables = f"{data_root}/{folder}"
    assert_matches(fn(spark, tables), sql, tables)


def test_decode_formats():
    assert list(img.decode_pixels(bytes([7, 9]), "GRAYSCALE", 2, 1)[0]) == [7, 7, 7, 9, 9, 9]
    rgb565 = img.decode_pixels(bytes([0xF8, 0x1F]), "RGB565", 1, 1)[0]
    assert list(rgb565) == [248, 0, 248]
    yuv = img.decode_pixels(bytes([16, 128, 235, 128]), "YUV422", 2, 1)[0]
    assert list(yuv) == [0, 0, 0, 255, 255, 255]
    assert img.decode_pixels(None, "RGB888", 1, 1)[1] == "null_data"
    assert img.decode_pixels(b"\x00", "RGB888", 1, 1)[1] == "bad_length"
    assert img.decode_pixels(b"\xff\xd8", "JPEG", 1, 1)[1] == "unsupported_format"


def test_otsu_example(spark):
    px = []
    for g in (10, 10, 200, 200):
        px += [g, g, g]
    df = spark.createDataFrame([(px,), ([5] * 12,)], "rgb array<int>")
    assert [r[0] for r in df.select(img.otsu_threshold("rgb")).collect()] == [10, 0]


def _frame(spark, boxes):
    cands = [(0, 0, s, float(x1), 0.0, float(x2), 10.0, None) for s, x1, x2 in boxes]
    return spark.createDataFrame([(1, cands)], "frame_id long, candidates array<struct<level:int,class_id:int,"
                                 "score:float,x1:float,y1:float,x2:float,y2:float,landmarks:array<float>>>")


def test_nms_example(spark):
    f = _frame(spark, [(0.9, 0, 10), (0.8, 4, 14), (0.7, 8, 18)])
    kept = [r.cand_no for r in det.suppress_overlaps(f, 0.3).orderBy("keep_rank").collect()]
    assert kept == [0, 2]


def _iou(a, b, inc):
    o = 1.0 if inc else 0.0
    iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]) + o)
    ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]) + o)
    i = iw * ih
    u = (a[2] - a[0] + o) * (a[3] - a[1] + o) + (b[2] - b[0] + o) * (b[3] - b[1] + o) - i
    return i / u if u else 0.0


def test_nms_matches_brute_force(spark, sf001):
    got = {(r.frame_id, r.cand_no) for r in cj.suppress_overlaps(spark, sf001).collect()}
    want = set()
    for fr in cj.frames(spark, sf001).select("frame_id", "candidates").collect():
        boxes = [(i, c) for i, c in enumerate(fr.candidates) if c.x2 >= c.x1 and c.y2 >= c.y1]
        boxes.sort(key=lambda t: (-t[1].score, t[0]))
        kept = []
        for i, c in boxes:
            b = (float(c.x1), float(c.y1), float(c.x2), float(c.y2))
            if all(_iou(k, b, False) <= 0.3 for _, k in kept):
                kept.append((i, b))
        want |= {(fr.frame_id, i) for i, _ in kept}
    assert got == want


@pytest.mark.parametrize("chunk_seconds", [3600.0, 5.0, 6.0])
def test_doorbell_example(spark, chunk_seconds):
    t0 = dt.datetime(2026, 2, 1)
    rows = [("cam", i, t0 + dt.timedelta(seconds=i), 255) for i in range(13)]
    df = spark.createDataFrame(rows, "camera_id string, frame_id long, ts timestamp, person_score int")
    got = [r.frame_id for r in cj.cooldown_alerts(df, chunk_seconds=chunk_seconds).orderBy("frame_id").collect()]
    assert got == [5, 11]


@pytest.mark.parametrize("chunk_seconds", [3600.0, 5.0, 7.0, 60.0])
def test_doorbell_matches_brute_force(spark, sf001, chunk_seconds):
    frames = cj.frames(spark, sf001)
    got = sorted(r.frame_id for r in cj.cooldown_alerts(frames, chunk_seconds=chunk_seconds).collect())
    fr = cj.frames(spark, sf001).filter("person_score is not null").select(
        "camera_id", "frame_id", F.unix_micros("ts").alias("t"), "person_score").collect()
    want = []
    for cam in {r.camera_id for r in fr}:
        timer = None
        for r in sorted((r for r in fr if r.camera_id == cam), key=lambda r: (r.t, r.frame_id)):
            timer = r.t if timer is None else timer
            if r.person_score > 240 and r.t - timer >= 5_000_000:
                want.append(r.frame_id)
                timer = None
    assert got == sorted(want)


def test_motion_and_images_run(spark, sf001):
    assert cj.motion_scores(spark, sf001).filter("changed is not null").count() > 0
    st = cj.channel_stats(spark, sf001).first()
    assert len(st.histogram) == 256
    assert cj.prepare_images(spark, sf001).filter(F.size("features") != 64).count() == 0


def test_erosion_clips_at_border(spark):
    a = [0] * (3 * 9)
    b = [255] * (3 * 9)
    df = spark.createDataFrame([(b, a, 3, 3, 3, 3)], "c array<int>, p array<int>, w int, h int, pw int, ph int")
    got = df.select(img.motion_changed(F.col("c"), F.col("p"), F.col("w"), F.col("h"), F.col("pw"), F.col("ph"))).first()[0]
    assert got == 9


def test_doorbell_chunks_on_dense_random_frames(spark):
    import random

    rng = random.Random(9)
    t0 = dt.datetime(2026, 2, 1)
    rows, t = [], 0.0
    for i in range(600):
        t += rng.choice([0.2, 0.5, 1.0, 2.5, 0.0])
        rows.append((rng.choice(["a", "b"]), i, t0 + dt.timedelta(seconds=t), rng.choice([10, 241, 255, 240])))
    df = spark.createDataFrame(rows, "camera_id string, frame_id long, ts timestamp, person_score int")
    want = []
    for cam in ("a", "b"):
        timer = None
        for cam_, fid, ts, score in sorted((r for r in rows if r[0] == cam), key=lambda r: (r[2], r[1])):
            us = int((ts - t0).total_seconds() * 1_000_000)
            timer = us if timer is None else timer
            if score > 240 and us - timer >= 5_000_000:
                want.append(fid)
                timer = None
    for chunk in (5.0, 6.5, 11.0, 3600.0):
        got = sorted(r.frame_id for r in cj.cooldown_alerts(df, chunk_seconds=chunk).collect())
        assert got == sorted(want)


def test_frames_are_decoded_in_small_pieces():
    n = 2 * img.FRAMES_TOGETHER + 1
    data = [None if i == 1 else bytes([i % 256, 7]) for i in range(n)]
    columns = pa.array(data), pa.array(["GRAYSCALE"] * n), pa.array([2] * n), pa.array([1] * n)
    parts = list(img._decode(iter([columns])))
    assert max(map(len, parts)) <= img.FRAMES_TOGETHER
    got = [row for part in parts for row in part.to_pylist()]
    assert got == [{"rgb": None, "reason": "null_data"} if d is None else {"rgb": [d[0]] * 3 + [7] * 3, "reason": None}
                   for d in data]


def test_frames_are_decoded_once(spark, sf001):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        cj.otsu_threshold(spark, sf001).explain()
    assert plan.getvalue().count("ArrowEvalPython [_decode") == 1


def test_histograms_leave_in_small_pieces():
    n = 2 * img.FRAMES_TOGETHER + 1
    columns = pd.Series([np.full(12, i % 256) for i in range(n)]), pd.Series([2] * n), pd.Series([2] * n)
    parts = list(img._channel_stats(iter([columns]), (0, 0, 1, 1)))
    assert max(map(len, parts)) <= img.FRAMES_TOGETHER
    assert [row[0]["mode"] for part in parts for row in part] == [i % 256 for i in range(n)]
