"""Sensor jobs over the ``sensor_samples`` table: statistics, framing, filters,
correlation, normalization and spectral features of the motion series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.vectors import with_scalar
from sparkfold.operators import signals as sig
from sparkfold.operators import spectral as spec
from sparkfold.session import cut_lineage, stored
from sparkfold.sources.tables import read_table

MOTION_AXES = ("acc_x", "acc_y", "acc_z")
SERIES = ["device_id", "metric"]
DEFAULT_BANDS = ((0.0, 2.0), (2.0, 5.0), (5.0, 10.0), (10.0, 25.0))
# Taps of the default FIR job: 31-tap Hamming-windowed sinc low-pass at 5 Hz of 50 Hz.
DEFAULT_TAPS = tuple(sig.design_fir(31, 5.0, 50.0))


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.valid_samples(read_table(spark, tables_dir, "sensor_samples"))


def motion(spark: SparkSession, tables_dir: str, axes: Sequence[str] = MOTION_AXES) -> DataFrame:
    rows = read_table(spark, tables_dir, "sensor_samples")
    return sig.valid_samples(rows.filter(F.col("metric").isin(list(axes))))


def motion_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.position_series(motion(spark, tables_dir), SERIES)


def signal_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.signal_stats(samples(spark, tables_dir), SERIES)


def energy_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.energy_stats(samples(spark, tables_dir), SERIES)


def select_signal(spark: SparkSession, tables_dir: str, axes: Sequence[str] = MOTION_AXES,
                  start: int = 0, end: int = 500, scale: float = 1.0) -> DataFrame:
    rows = read_table(spark, tables_dir, "sensor_samples")
    return sig.valid_samples(sig.select_signal(rows, axes, start, end, scale)).select(
        "device_id", "metric", "seq", "ts", "value")


def frames(spark: SparkSession, tables_dir: str, length: int = 100, stride: int = 50,
           version: int = 2, pad: bool = False) -> DataFrame:
    return sig.frame_signal(motion_series(spark, tables_dir), SERIES, length, stride, version, pad)


def frame_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frames(spark, tables_dir)


def window_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    fr = frames(spark, tables_dir).withColumn("_st", F.array(*sig.array_stats(F.col("values"))))
    by_axis = fr.groupBy("device_id", "frame_no").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("start_seq").alias("_s"),
        F.min("start_seq").alias("start_seq"),
        *[F.max(F.when(F.col("metric") == a, F.col("_st"))).alias(a) for a in MOTION_AXES])
    return by_axis.filter((F.col("_n") == 3) & (F.col("_s") == 1)).select(
        "device_id", "frame_no", "start_seq", F.concat(*[F.col(a) for a in MOTION_AXES]).alias("features"))


def preemphasis(spark: SparkSession, tables_dir: str, shift: int = 1, coef: float = 0.98) -> DataFrame:
    return sig.preemphasis(motion_series(spark, tables_dir), SERIES, shift, coef).select(
        "device_id", "metric", "seq", "value")


def fir_filter(spark: SparkSession, tables_dir: str, taps: Sequence[float] = DEFAULT_TAPS,
               every: int = 1) -> DataFrame:
    return sig.fir_filter(motion_series(spark, tables_dir), SERIES, taps, every).select(
        "device_id", "metric", "seq", "value")


def butterworth_filter(spark: SparkSession, tables_dir: str, kind: str = "low", fs: float = 50.0,
                       cutoff: float = 5.0, poles: int = 4) -> DataFrame:
    return sig.butterworth_filter(motion_series(spark, tables_dir), SERIES, kind, fs, cutoff, poles)


def cross_correlate(spark: SparkSession, tables_dir: str, max_lag: int = 10, convolve: bool = False) -> DataFrame:
    m = motion(spark, tables_dir)
    return sig.cross_correlate(m.filter(F.col("metric") == "acc_x"), m.filter(F.col("metric") == "acc_y"),
                               "device_id", max_lag, convolve)


def sliding_normalize(spark: SparkSession, tables_dir: str, win: int = 301, variance: bool = False) -> DataFrame:
    return sig.sliding_normalize(motion_series(spark, tables_dir), SERIES, win, variance)


def spectral_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames of 64 samples with stride 32, the input of the spectral jobs."""
    return frames(spark, tables_dir, 64, 32, 2, False)


FRAME_KEYS = ["device_id", "metric", "frame_no"]


def spectrogram(spark: SparkSession, tables_dir: str, n_fft: int = 64) -> DataFrame:
    s = spectral_frames(spark, tables_dir).select(*FRAME_KEYS, spec.spectrum(F.col("values"), n_fft).alias("s"))
    return spec.explode_bins(s.select(*FRAME_KEYS, "s.magnitude", "s.power"), FRAME_KEYS,
                             {"magnitude": "magnitude", "power": "power"})


def psd_frames(spark: SparkSession, tables_dir: str, fs: float = 50.0, n_fft: int = 64) -> DataFrame:
    return spectral_frames(spark, tables_dir).select(*FRAME_KEYS, spec.psd(F.col("values"), fs, n_fft).alias("psd"))


def periodogram(spark: SparkSession, tables_dir: str, fs: float = 50.0, n_fft: int = 64) -> DataFrame:
    rows = spec.explode_bins(psd_frames(spark, tables_dir, fs, n_fft), FRAME_KEYS, {"psd": "psd"})
    return rows.select(*FRAME_KEYS, "bin", (F.col("bin") * F.lit(fs / n_fft)).alias("freq"), "psd")


def spectral_peaks(spark: SparkSession, tables_dir: str, k: int = 3, threshold: float = 0.0,
                   fs: float = 50.0, n_fft: int = 64) -> DataFrame:
    p = psd_frames(spark, tables_dir, fs, n_fft)
    return p.select(*FRAME_KEYS, F.explode(spec.spectral_peaks(F.col("psd"), fs, n_fft, k, threshold)).alias("pk")).select(
        *FRAME_KEYS, F.col("pk.peak_no").cast("int").alias("peak_no"), "pk.bin", "pk.peak_freq", "pk.psd_freq", "pk.value")


def band_power(spark: SparkSession, tables_dir: str, edges=DEFAULT_BANDS, fs: float = 50.0,
               n_fft: int = 64) -> DataFrame:
    p = psd_frames(spark, tables_dir, fs, n_fft)
    return p.select(*FRAME_KEYS, F.explode(spec.band_power(F.col("psd"), fs, n_fft, edges)).alias("b")).select(
        *FRAME_KEYS, F.col("b.band_no").cast("int").alias("band_no"), "b.low", "b.high", "b.power")


def rescale_features(spark: SparkSession, tables_dir: str, mode: str = "minmax",
                     noise_floor_db: float = -52.0, n_fft: int = 64) -> DataFrame:
    s = spectral_frames(spark, tables_dir).select(*FRAME_KEYS, spec.spectrum(F.col("values"), n_fft)["power"].alias("p"))
    scaled = spec.rescale_minmax(F.col("p")) if mode == "minmax" else spec.rescale_db(F.col("p"), noise_floor_db)
    return spec.explode_bins(s.select(*FRAME_KEYS, scaled.alias("value")), FRAME_KEYS, {"value": "value"})


def mel_energies(spark: SparkSession, tables_dir: str, fs: float = 50.0, n_fft: int = 64,
                 filters: int = 8, low: float = 0.0, high: float = 0.0) -> DataFrame:
    """Triangular mel filter-bank energies and total power per 64-sample frame."""
    bank = spec.mel_filterbank(fs, n_fft, filters, low if low else 1.0, high)
    s = spectral_frames(spark, tables_dir).select(*FRAME_KEYS, spec.spectrum(F.col("values"), n_fft)["power"].alias("p"))
    e = s.select(*FRAME_KEYS, spec.mel_energies(F.col("p"), bank).alias("m"))
    return e.select(*FRAME_KEYS, F.col("m.energies").alias("energies"), F.col("m.total").alias("energy"))


def mfcc(spark: SparkSession, tables_dir: str, fs: float = 50.0, n_fft: int = 64, filters: int = 8,
         coefficients: int = 6, win: int = 5) -> DataFrame:
    """Pre-emphasis, 64/32 framing, mel energies, log, orthonormal DCT-II with the
    log frame energy as coefficient 0, then sliding mean and variance
    normalization of each coefficient over ``win`` frames."""
    # the numbered samples and the emphasized ones each feed two passes; store them instead of computing them again
    series = stored(motion_series(spark, tables_dir).select(*SERIES, "pos", "seq", "value"), "mfcc-samples")
    pre = stored(sig.preemphasis(series, SERIES, 1, 0.98).select(*SERIES, "pos", "seq", "value"), "mfcc-emphasized")
    fr = sig.frame_signal(pre, SERIES, 64, 32, 2, False)
    bank = spec.mel_filterbank(fs, n_fft, filters, 1.0, 0.0)
    s = fr.select(*FRAME_KEYS, spec.spectrum(F.col("values"), n_fft)["power"].alias("p"))
    m = s.select(*FRAME_KEYS, spec.mel_energies(F.col("p"), bank).alias("m"))
    logs = F.transform("m.energies", lambda v: F.log(v))
    c = m.select(*FRAME_KEYS, spec.dct_ortho(logs, filters, coefficients).alias("c"),
                 F.log(F.greatest(F.col("m.total"), F.lit(spec.POWER_FLOOR))).alias("e"))
    c = c.select(*FRAME_KEYS, F.concat(F.array("e"), F.slice("c", 2, coefficients - 1)).alias("c"))
    long = c.select(*FRAME_KEYS, F.posexplode("c").alias("coef", "value")).select(
        "device_id", F.concat_ws("/", "metric", F.col("coef").cast("string")).alias("metric"),
        F.col("frame_no").cast("long").alias("seq"), F.col("frame_no").cast("long").alias("pos"), "value")
    # the coefficient table feeds several passes of the normalization; materialize it once
    positioned = stored(long, "mfcc-coefficients")
    norm = sig.sliding_normalize(positioned, SERIES, win, variance=True)
    split = F.split("metric", "/")
    return norm.select("device_id", F.element_at(split, 1).alias("metric"), F.col("seq").cast("int").alias("frame_no"),
                       F.element_at(split, 2).cast("int").alias("coef"), "value")


def spectral_features(spark: SparkSession, tables_dir: str, fs: float = 50.0, n_fft: int = 64,
                      scale: float = 1.0, k: int = 3, edges=DEFAULT_BANDS, filtered: bool = False) -> DataFrame:
    """Per 64-sample window and axis: scale, demean, optional low-pass, then RMS,
    the top ``k`` peaks (frequency and height, magnitudes times 2/n_fft), and band
    powers divided by 10; the three axes concatenated in axis order."""
    series = motion_series(spark, tables_dir).withColumn("value", F.col("value") * F.lit(scale))
    if filtered:
        series = sig.position_series(sig.butterworth_filter(series, SERIES).withColumn(
            "sample_id", F.col("seq")), SERIES)
    fr = sig.frame_signal(series, SERIES, 64, 32, 2, False)
    def block(windows: DataFrame, out: str) -> DataFrame:
        return spectral_block(windows, out, fs, n_fft, k, edges)

    return feature_windows(fr, [(block, MOTION_AXES)])


def statistics_block(windows: DataFrame, out: str) -> DataFrame:
    """Adds ``out``: mean, minimum, maximum, RMS and population deviation of each window's ``values``."""
    return windows.withColumn(out, F.array(*sig.array_stats(F.col("values"))))


def spectral_block(windows: DataFrame, out: str, fs: float = 50.0, n_fft: int = 64, k: int = 3,
                   edges=DEFAULT_BANDS) -> DataFrame:
    """Adds ``out``: RMS, top ``k`` peaks and band powers of each window's ``values`` without their mean."""
    n = F.size("values").cast("double")
    mean = F.aggregate("values", F.lit(0.0), lambda s, v: s + v) / n
    x = windows.withColumn("_x", with_scalar(F.col("values"), mean, lambda v, m: v - m))
    rms = F.sqrt(F.aggregate("_x", F.lit(0.0), lambda s, v: s + v * v) / F.size("_x").cast("double"))
    s = x.select(*windows.columns, rms.alias("_rms"), spec.spectrum(F.col("_x"), n_fft)["magnitude"].alias("_mag"),
                 spec.psd(F.col("_x"), fs, n_fft).alias("_psd"))
    s = s.withColumn("_mag", F.transform("_mag", lambda v: v * F.lit(2.0 / n_fft)))
    peaks = spec.spectral_peaks(F.col("_mag"), fs, n_fft, k, 0.0)
    bands = spec.band_power(F.col("_psd"), fs, n_fft, edges)
    feats = F.concat(F.array("_rms"), F.flatten(F.transform(peaks, lambda p: F.array(p["peak_freq"], p["value"]))),
                     F.transform(bands, lambda b: b["power"] / F.lit(10.0)))
    return s.select(*windows.columns, feats.alias(out))


#: A feature block adds an array column of the given name to windows (device_id, metric, frame_no,
#: start_seq, values).
Block = Callable[[DataFrame, str], DataFrame]
MOTION_BLOCKS = ((statistics_block, MOTION_AXES), (spectral_block, MOTION_AXES))


def feature_windows(windows: DataFrame, blocks: Sequence[tuple[Block, Sequence[str]]]) -> DataFrame:
    """The features of all ``blocks`` (each with its axes) in order, for windows that have every axis."""
    axes = sorted({axis for _, chosen in blocks for axis in chosen})
    rows, features = windows.filter(F.col("metric").isin(axes)), []
    for number, (block, chosen) in enumerate(blocks):
        rows = block(rows, f"_block{number}")
        features += [F.max(F.when(F.col("metric") == a, F.col(f"_block{number}"))).alias(f"_{number}_{a}") for a in chosen]
    names = [f"_{number}_{a}" for number, (_, chosen) in enumerate(blocks) for a in chosen]
    grouped = rows.groupBy("device_id", "frame_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("start_seq").alias("start_seq"), *features)
    return grouped.filter(F.col("_n") == len(axes)).select(
        "device_id", "frame_no", "start_seq", F.concat(*names).alias("features"))


def normalized_feature_blocks(spark: SparkSession, tables_dir: str, fs: float = 50.0, n_fft: int = 64,
                              filters: int = 40, win: int = 301) -> DataFrame:
    """Spectrogram and mel energies of every frame, scaled to 0-1 over each whole series.

    The mel energies first lose their moving mean over ``win`` frames.
    """
    power = cut_lineage(spectral_frames(spark, tables_dir).select(
        *FRAME_KEYS, spec.spectrum(F.col("values"), n_fft)["power"].alias("x")))
    bank = spec.mel_filterbank(fs, n_fft, filters, 1.0, 0.0)
    mel = power.select(*FRAME_KEYS, spec.mel_energies(F.col("x"), bank)["energies"].alias("x"))
    mel = sig.subtract_moving_mean(mel, SERIES, "frame_no", "x", filters, win)
    both = cut_lineage(power.select(F.lit("spectrogram").alias("block"), *FRAME_KEYS, "x").union(
        mel.select(F.lit("mel"), *FRAME_KEYS, "x")))
    span = both.groupBy("block", *SERIES).agg(F.min(F.array_min("x")).alias("low"), F.max(F.array_max("x")).alias("high"))
    width = F.when(F.col("high") - F.col("low") < 0.001, 1.0).otherwise(F.col("high") - F.col("low"))
    return both.join(span.withColumn("width", width), ["block", *SERIES]).select(
        "block", *FRAME_KEYS, F.transform("x", lambda v: (v - F.col("low")) / F.col("width")).alias("features"))


def interpolate_join(spark: SparkSession, tables_dir: str, step: int = 4) -> DataFrame:
    """Resample each motion series on a coarse grid of every ``step``-th sample and
    look every sample up in it by linear interpolation (clamped at the ends): the
    error of a ``step``-times decimated series."""
    series = motion_series(spark, tables_dir)
    grid = series.filter(F.col("pos") % step == 0).select(*SERIES, (F.col("pos") / step).cast("long").alias("cell"),
                                                       F.col("value").alias("y0"))
    nxt = grid.select(*SERIES, (F.col("cell") - 1).alias("cell"), F.col("y0").alias("y1"))
    cells = grid.join(nxt, [*SERIES, "cell"], "left")
    last = grid.groupBy(*SERIES).agg(F.max("cell").alias("_last"))
    pts = series.join(last, SERIES).withColumn("cell", F.least(F.floor(F.col("pos") / step), F.col("_last")))
    out = pts.join(cells, [*SERIES, "cell"]).withColumn("frac", F.least(
        (F.col("pos") - F.col("cell") * step) / F.lit(float(step)), F.lit(1.0)))
    interp = F.when(F.col("y1").isNull(), F.col("y0")).otherwise(
        F.col("y0") + (F.col("y1") - F.col("y0")) * F.col("frac"))
    return out.select(*SERIES, "seq", "value", interp.alias("interpolated"))


# DuckDB statements of the sensor queries at their default parameters.
_VALID = """
WITH s AS (SELECT DISTINCT * FROM sensor_samples WHERE value IS NOT NULL AND NOT isnan(value))
"""

_MOTION = """
WITH s AS (SELECT DISTINCT * FROM sensor_samples
           WHERE metric IN ('acc_x', 'acc_y', 'acc_z') AND value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT *, row_number() OVER (PARTITION BY device_id, metric ORDER BY seq, sample_id) - 1 AS pos,
             count(*) OVER (PARTITION BY device_id, metric) AS n FROM s)
"""


def _frames_sql(length: int, stride: int) -> str:
    return _MOTION + f"""
, fr AS (SELECT d.device_id, d.metric, f.frame_no
         FROM (SELECT DISTINCT device_id, metric, n FROM p) d, range(0, 1000000) f(frame_no)
         WHERE f.frame_no < floor((d.n - {length}) / {float(stride)}) + 1),
frames AS (SELECT fr.device_id, fr.metric, CAST(fr.frame_no AS INTEGER) AS frame_no, min(p.seq) AS start_seq,
                  list(p.value ORDER BY p.pos) AS values
           FROM fr JOIN p ON p.device_id = fr.device_id AND p.metric = fr.metric
                AND p.pos BETWEEN fr.frame_no * {stride} AND fr.frame_no * {stride} + {length - 1}
           GROUP BY fr.device_id, fr.metric, fr.frame_no)
"""


SIGNAL_STATS_SQL = _VALID + """
, m AS (SELECT device_id, metric, count(*) AS n, avg(value) AS mean, min(value) AS min, max(value) AS max,
               sqrt(avg(value * value)) AS rms, stddev_pop(value) AS std FROM s GROUP BY device_id, metric),
c AS (SELECT s.device_id, s.metric, avg(power(value - mean, 2)) AS m2, avg(power(value - mean, 3)) AS m3,
             avg(power(value - mean, 4)) AS m4
      FROM s JOIN m ON m.device_id = s.device_id AND m.metric = s.metric GROUP BY s.device_id, s.metric)
SELECT m.*, CASE WHEN m2 = 0 THEN NULL ELSE m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 = 0 THEN NULL ELSE m4 / (m2 * m2) - 3 END AS kurtosis
FROM m JOIN c ON c.device_id = m.device_id AND c.metric = m.metric
"""

ENERGY_STATS_SQL = _VALID + """
, a AS (SELECT device_id, metric, sum(value * value) AS energy, var_samp(value) AS var_samp,
               min(value) AS lo, max(value) AS hi FROM s GROUP BY device_id, metric)
SELECT a.device_id, a.metric, energy, var_samp,
       min(s.seq) FILTER (WHERE s.value = lo) AS min_seq, min(s.seq) FILTER (WHERE s.value = hi) AS max_seq
FROM a JOIN s ON s.device_id = a.device_id AND s.metric = a.metric
GROUP BY a.device_id, a.metric, energy, var_samp
"""

SELECT_SIGNAL_SQL = _VALID + """
SELECT device_id, metric, seq, ts, value * 1.0 AS value FROM s
WHERE metric IN ('acc_x', 'acc_y', 'acc_z') AND seq >= 0 AND seq < 500
"""

FRAME_SIGNAL_SQL = _frames_sql(100, 50) + "SELECT * FROM frames"

WINDOW_FEATURE_VECTORS_SQL = _frames_sql(100, 50) + """
, st AS (SELECT device_id, metric, frame_no, start_seq,
                [list_avg(values), list_min(values), list_max(values),
                 sqrt(list_avg(list_transform(values, lambda x: x * x))),
                 sqrt(list_avg(list_transform(values, lambda x: (x - list_avg(values)) ^ 2)))] AS f
         FROM frames)
SELECT device_id, frame_no, min(start_seq) AS start_seq,
       list_concat(list_concat(max(f) FILTER (WHERE metric = 'acc_x'), max(f) FILTER (WHERE metric = 'acc_y')),
                   max(f) FILTER (WHERE metric = 'acc_z')) AS features
FROM st GROUP BY device_id, frame_no
HAVING count(*) = 3 AND count(DISTINCT start_seq) = 1
"""

PREEMPHASIS_SQL = _MOTION + """
SELECT a.device_id, a.metric, a.seq, a.value - 0.98 * b.value AS value
FROM p a JOIN p b ON a.device_id = b.device_id AND a.metric = b.metric AND b.pos = (a.pos - 1 + a.n) % a.n
"""

FIR_FILTER_SQL = _MOTION + "SELECT device_id, metric, seq, " + " + ".join(
    f"{tap!r} * coalesce(lag(value, {k}) OVER w, 0)" for k, tap in enumerate(DEFAULT_TAPS)
) + " AS value FROM p WINDOW w AS (PARTITION BY device_id, metric ORDER BY pos)"

CROSS_CORRELATE_SQL = _VALID + """
, b AS (SELECT x.device_id, x.seq, x.value AS xv, y.value AS yv FROM s x JOIN s y
        ON x.device_id = y.device_id AND x.seq = y.seq AND x.metric = 'acc_x' AND y.metric = 'acc_y'),
p AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq) - 1 AS i FROM b),
l AS (SELECT range AS lag FROM range(-10, 11))
SELECT d.device_id, CAST(l.lag AS INTEGER) AS lag, coalesce(sum(px.xv * py.yv), 0) AS value
FROM (SELECT DISTINCT device_id FROM p) d CROSS JOIN l
LEFT JOIN p py ON py.device_id = d.device_id
LEFT JOIN p px ON px.device_id = d.device_id AND px.i = py.i + l.lag
GROUP BY d.device_id, l.lag
"""

_DFT = _frames_sql(64, 32) + """
, xs AS (SELECT device_id, metric, frame_no, unnest(values) AS x, unnest(range(0, 64)) AS j FROM frames),
dm AS (SELECT *, x - avg(x) OVER (PARTITION BY device_id, metric, frame_no) AS xd FROM xs),
k AS (SELECT range AS k FROM range(0, 33)),
dft AS (SELECT device_id, metric, frame_no, k,
               sum(x * cos(2 * pi() * j * k / 64)) AS re, -sum(x * sin(2 * pi() * j * k / 64)) AS im,
               sum(xd * cos(2 * pi() * j * k / 64)) AS dre, -sum(xd * sin(2 * pi() * j * k / 64)) AS dim
        FROM dm, k GROUP BY device_id, metric, frame_no, k)
"""

SPECTROGRAM_SQL = _DFT + """
SELECT device_id, metric, frame_no, CAST(k AS INTEGER) AS bin, sqrt(re * re + im * im) AS magnitude,
       greatest((re * re + im * im) / 64, 1e-10) AS power FROM dft
"""

_PSD = _DFT + """
, psd AS (SELECT device_id, metric, frame_no, CAST(k AS INTEGER) AS bin, k * 50.0 / 64 AS freq,
                 (dre * dre + dim * dim) / (50.0 * 64) * CASE WHEN k = 32 THEN 1 ELSE 2 END AS psd FROM dft)
"""

PERIODOGRAM_SQL = _PSD + "SELECT * FROM psd"

BAND_POWER_SQL = _PSD + """
, bands AS (SELECT * FROM (VALUES (0, 0.0, 2.0), (1, 2.0, 5.0), (2, 5.0, 10.0), (3, 10.0, 25.0)) t(band_no, low, high)),
pf AS (SELECT DISTINCT device_id, metric, frame_no FROM psd)
SELECT pf.device_id, pf.metric, pf.frame_no, band_no, low, high,
       coalesce((SELECT avg(psd) FROM psd q WHERE q.device_id = pf.device_id AND q.metric = pf.metric
                 AND q.frame_no = pf.frame_no AND q.freq >= low AND q.freq < high), 0) AS power
FROM pf, bands
"""

RESCALE_FEATURES_SQL = _DFT + """
, pw AS (SELECT device_id, metric, frame_no, CAST(k AS INTEGER) AS bin,
                greatest((re * re + im * im) / 64, 1e-10) AS p FROM dft),
mm AS (SELECT *, min(p) OVER f AS lo, max(p) OVER f AS hi FROM pw
       WINDOW f AS (PARTITION BY device_id, metric, frame_no))
SELECT device_id, metric, frame_no, bin,
       (p - lo) / CASE WHEN hi - lo < 0.001 THEN 1 ELSE hi - lo END AS value FROM mm
"""
