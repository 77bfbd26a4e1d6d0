import numpy as np
import pytest

from sparkfold.operators import sequence
from sparkfold.operators import signals as sig
from sparkfold.operators import spectral as spec
from sparkfold.plans import signal_jobs as sj
from tests.oracle import assert_matches

CASES = [
    (sj.signal_stats, sj.SIGNAL_STATS_SQL),
    (sj.energy_stats, sj.ENERGY_STATS_SQL),
    (sj.select_signal, sj.SELECT_SIGNAL_SQL),
    (sj.frame_signal, sj.FRAME_SIGNAL_SQL),
    (sj.window_feature_vectors, sj.WINDOW_FEATURE_VECTORS_SQL),
    (sj.preemphasis, sj.PREEMPHASIS_SQL),
    (sj.fir_filter, sj.FIR_FILTER_SQL),
    (sj.cross_correlate, sj.CROSS_CORRELATE_SQL),
    (sj.spectrogram, sj.SPECTROGRAM_SQL),
    (sj.periodogram, sj.PERIODOGRAM_SQL),
    (sj.band_power, sj.BAND_POWER_SQL),
    (sj.rescale_features, sj.RESCALE_FEATURES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, fn, sql):
    tables = f"{data_root}/{folder}"
    assert_matches(fn(spark, tables), sql, tables, digits=5)


def _series(spark, values, key="d"):
    rows = [(i, key, "acc_x", i, float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "sample_id long, device_id string, metric string, seq long, value double")
    return sig.position_series(df, ["device_id", "metric"])


def test_frame_versions(spark):
    s = _series(spark, range(10))
    v1 = [r.start_seq for r in sig.frame_signal(s, ["device_id", "metric"], 4, 2, 1).orderBy("frame_no").collect()]
    v2 = [r.start_seq for r in sig.frame_signal(s, ["device_id", "metric"], 4, 2, 2).orderBy("frame_no").collect()]
    assert v1 == [0, 2, 4] and v2 == [0, 2, 4, 6]


def test_preemphasis_wraps(spark):
    out = sig.preemphasis(_series(spark, [1, 2, 4]), ["device_id", "metric"], 1, 0.5).orderBy("seq").collect()
    assert [r.value for r in out] == [-1.0, 1.5, 3.0]


def test_butterworth_matches_recursion_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(sig, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    x = rng.normal(size=2000)
    got = [r.value for r in sig.butterworth_filter(_series(spark, x), ["device_id", "metric"]).orderBy("seq").collect()]
    want = sig.run_sections(x, sig.butterworth_sections("low", 50.0, 5.0, 4))
    assert np.allclose(got, want, atol=1e-12)


def test_butterworth_gain_at_cutoff():
    h = sig.impulse_response(sig.butterworth_sections("low", 50.0, 5.0, 4))
    gain = abs(np.sum(h * np.exp(-2j * np.pi * 5.0 / 50.0 * np.arange(len(h)))))
    assert abs(gain - 1 / np.sqrt(2)) < 1e-9


def test_sliding_normalize_against_numpy(spark, monkeypatch):
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(2)
    x = rng.normal(size=40)
    win, p = 7, 3
    def pad(v):
        return np.concatenate([v[:p][::-1], v, v[-p:][::-1]])

    m = np.array([pad(x)[i:i + win].mean() for i in range(len(x))])
    z = x - m
    s = np.array([pad(z)[i:i + win].std() for i in range(len(x))])
    for variance, want in ((False, z), (True, z / (s + 1e-10))):
        got = [r.value for r in sig.sliding_normalize(_series(spark, x), ["device_id", "metric"], win, variance)
               .orderBy("seq").collect()]
        assert np.allclose(got, want, atol=1e-9)


def test_spectrum_example(spark):
    df = spark.createDataFrame([([1.0, 0.0, -1.0, 0.0],)], "values array<double>")
    p = df.select(spec.spectrum(df["values"], 4)["power"].alias("p")).first().p
    assert np.allclose(p, [1e-10, 1.0, 1e-10])


def test_spectrum_parseval(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=64)
    df = spark.createDataFrame([([float(v) for v in x],)], "values array<double>")
    mag = np.array(df.select(spec.spectrum(df["values"], 64)["magnitude"].alias("m")).first().m)
    energy = (mag[0] ** 2 + mag[-1] ** 2 + 2 * (mag[1:-1] ** 2).sum()) / 64
    assert abs(energy - (x ** 2).sum()) < 1e-9


def test_peaks_padding(spark):
    df = spark.createDataFrame([([0.0, 1.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0],)], "psd array<double>")
    pk = df.select(spec.spectral_peaks(df["psd"], 50.0, 16, 3)).first()[0]
    assert [(p.bin, p.value) for p in pk] == [(3, 2.0), (1, 1.0), (None, 0.0)]


def test_other_signal_jobs_run(spark, sf001):
    for fn in (sj.butterworth_filter, sj.sliding_normalize, sj.spectral_peaks, sj.mel_energies, sj.mfcc,
               sj.spectral_features, sj.interpolate_join):
        assert fn(spark, sf001).count() > 0


def test_fir_and_frames_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 8)
    monkeypatch.setattr(sig, "SEQ_BUCKET", 5)
    rng = np.random.default_rng(3)
    x = rng.normal(size=61)
    taps = [0.5, -0.25, 0.125, 0.0625]
    got = [r.value for r in sig.fir_filter(_series(spark, x), ["device_id", "metric"], taps).orderBy("seq").collect()]
    assert np.allclose(got, np.convolve(x, taps)[: len(x)])
    fr = sig.frame_signal(_series(spark, x), ["device_id", "metric"], 10, 4, 2).orderBy("frame_no").collect()
    assert [r.start_seq for r in fr] == list(range(0, 52, 4))
    assert all(np.allclose(r.values, x[r.start_seq:r.start_seq + 10]) for r in fr)


@pytest.mark.parametrize("shift", [0, 1, 3, 12])
def test_preemphasis_wraps_around(spark, monkeypatch, shift):
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 8)
    series = {"long": np.arange(30.0) ** 2, "short": np.array([5.0, 7.0, 11.0])}
    rows = [(k, i, float(v)) for k, x in series.items() for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "k string, pos long, value double")
    got = sig.preemphasis(table, ["k"], shift, 0.5).orderBy("k", "pos").collect()
    want = [v for k in ("long", "short") for v in series[k] - 0.5 * np.roll(series[k], shift)]
    assert [r.value for r in got] == pytest.approx(want)


@pytest.mark.parametrize("convolve", [False, True])
def test_cross_correlation_matches_numpy(spark, monkeypatch, convolve):
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(2)
    series = {"long": rng.normal(size=(2, 40)), "short": rng.normal(size=(2, 2))}

    def table(side):
        rows = [(k, i, float(v)) for k, xy in series.items() for i, v in enumerate(xy[side])]
        return spark.createDataFrame(rows, "k string, seq long, value double")

    got = {(r.k, r.lag): r.value for r in sig.cross_correlate(table(0), table(1), "k", 5, convolve).collect()}
    want = {}
    for k, (x, y) in series.items():
        n = len(x)
        for lag in range(0 if convolve else -5, 6):
            pairs = [(i, lag - i) if convolve else (i + lag, i) for i in range(n)]
            want[k, lag] = sum(x[a] * y[b] for a, b in pairs if 0 <= a < n and 0 <= b < n)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
