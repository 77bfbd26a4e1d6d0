"""Feature jobs against direct numpy / loop versions."""

import numpy as np
from pyspark.sql import functions as F

from sparkfold.operators import images as img
from sparkfold.operators import spectral as spec
from sparkfold.plans import signal_jobs as sj


def test_mel_energies_match_numpy(spark, sf001):
    frames = {(r.device_id, r.metric, r.frame_no): r.values for r in sj.spectral_frames(spark, sf001).collect()}
    got = sj.mel_energies(spark, sf001).collect()
    bank = spec.mel_filterbank(50.0, 64, 8, 1.0, 0.0)
    assert len(got) == len(frames)
    for r in got[:200]:
        x = np.asarray(frames[(r.device_id, r.metric, r.frame_no)])
        power = np.maximum(np.abs(np.fft.rfft(x, 64)) ** 2 / 64, 1e-10)
        assert np.allclose(r.energies, np.maximum(bank @ power, 1e-10), rtol=1e-9)
        assert abs(r.energy - power.sum()) <= 1e-9 * max(1.0, power.sum())


def _mirrored_windows(x, win):
    p = (win - 1) // 2
    return np.lib.stride_tricks.sliding_window_view(np.pad(x, p, mode="symmetric"), win)


def test_mfcc_match_numpy(spark, sf001):
    got = sj.mfcc(spark, sf001).toPandas()
    samples = sj.motion(spark, sf001).where("metric = 'acc_x'").toPandas().sort_values(["seq", "sample_id"])
    bank, n = spec.mel_filterbank(50.0, 64, 8, 1.0, 0.0), np.arange(8)
    dct = np.array([np.sqrt((1 if k == 0 else 2) / 8) * np.cos(np.pi * k * (2 * n + 1) / 16) for k in range(6)])
    compared = 0
    for device, series in samples.groupby("device_id"):
        x = series["value"].to_numpy()
        if len(x) < 64 + 32 * 4:
            continue
        frames = np.lib.stride_tricks.sliding_window_view(x - 0.98 * np.roll(x, 1), 64)[::32]
        power = np.maximum(np.abs(np.fft.rfft(frames, 64)) ** 2 / 64, 1e-10)
        coefficients = np.log(np.maximum(power @ bank.T, 1e-10)) @ dct.T
        coefficients[:, 0] = np.log(power.sum(axis=1))
        mine = got[(got.device_id == device) & (got.metric == "acc_x")].pivot(index="frame_no", columns="coef", values="value")
        assert mine.shape == coefficients.shape
        for k in range(6):
            z = coefficients[:, k] - _mirrored_windows(coefficients[:, k], 5).mean(axis=1)
            want = z / (_mirrored_windows(z, 5).std(axis=1) + 1e-10)
            assert np.allclose(mine[k], want, atol=1e-5)
        compared += 1
    assert compared


def test_filterbank_is_triangular():
    bank = spec.mel_filterbank(16000.0, 512, 20)
    assert bank.shape == (20, 257)
    assert (bank >= 0).all() and (bank <= 1).all()
    assert all(row.max() > 0 for row in bank)


def _bilinear(img3, th, tw):
    h, w, _ = img3.shape
    out = np.zeros((th, tw, 3))
    for i in range(th):
        for j in range(tw):
            y = min(max((i + 0.5) * h / th - 0.5, 0), h - 1)
            x = min(max((j + 0.5) * w / tw - 0.5, 0), w - 1)
            y0, x0 = int(np.floor(y)), int(np.floor(x))
            y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
            fy, fx = y - y0, x - x0
            out[i, j] = (img3[y0, x0] * (1 - fx) * (1 - fy) + img3[y0, x1] * fx * (1 - fy)
                         + img3[y1, x0] * (1 - fx) * fy + img3[y1, x1] * fx * fy)
    return out


def test_prepare_image_matches_loops(spark):
    rng = np.random.default_rng(5)
    w, h = 10, 6
    rgb = rng.integers(0, 256, size=w * h * 3).tolist()
    df = spark.createDataFrame([(rgb, w, h)], "rgb array<int>, width int, height int")
    got = df.select(img.prepare_image(F.col("rgb"), F.col("width"), F.col("height"), (4, 4), "rgb")).first()[0]
    full = np.asarray(rgb, dtype=float).reshape(h, w, 3)
    crop = full[:, 2:8]  # centre crop of a 10x6 frame to a square: 6 columns from column 2
    want = (_bilinear(crop, 4, 4) / 255.0).ravel()
    assert np.allclose(got, want)


def test_mfcc_numbers_the_samples_once(spark, sf001, monkeypatch):
    """The raw table is read for the first stored table only."""
    tables, stored = [], sj.stored
    monkeypatch.setattr(sj, "stored", lambda df, name: tables.append(df.inputFiles()) or stored(df, name))
    found = sj.mfcc(spark, sf001)
    assert [any("sensor_samples" in f for f in files) for files in [*tables, found.inputFiles()]] == [True, False, False, False]
