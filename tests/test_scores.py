import datetime as dt

import pytest

from sparkfold.plans import score_jobs
from tests.oracle import assert_matches

CASES = [
    (score_jobs.smooth_scores, score_jobs.SMOOTH_SCORES_SQL),
    (score_jobs.consensus_label, score_jobs.CONSENSUS_LABEL_SQL),
    (score_jobs.label_scores, score_jobs.LABEL_SCORES_SQL),
    (score_jobs.write_predictions_json, score_jobs.WRITE_PREDICTIONS_JSON_SQL),
    (score_jobs.distribution_stats, score_jobs.DISTRIBUTION_STATS_SQL),
    (score_jobs.quantize_features, score_jobs.QUANTIZE_FEATURES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, fn, sql):
    tables = f"{data_root}/{folder}"
    assert_matches(fn(spark, tables), sql, tables)


def _windows(spark, score_rows, anomaly=None):
    t0 = dt.datetime(2026, 2, 1)
    rows = [(i, "imu-1", t0 + dt.timedelta(milliseconds=250 * i), s, anomaly) for i, s in enumerate(score_rows)]
    return spark.createDataFrame(rows, "score_id long, device_id string, window_end timestamp, scores array<float>, anomaly double")


def test_fixed_divisor_smoothing(spark):
    df = _windows(spark, [[1.0, 0.0, 0.0, 0.0], [1.0, 0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 0.0]])
    got = [r.smoothed[0] for r in score_jobs.smooth(df, 2).orderBy("score_id").collect()]
    assert got == [0.5, 1.0, 0.5]


def test_consensus_needs_seven(spark):
    df = _windows(spark, [[0.9, 0.05, 0.03, 0.02]] * 7)
    got = [r.label for r in score_jobs.label_consensus(df).orderBy("score_id").collect()]
    assert got == ["uncertain"] * 6 + ["idle"]


def test_consensus_across_blocks(spark, monkeypatch):
    from sparkfold.operators import sequence
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 4)
    df = _windows(spark, [[0.9, 0.05, 0.03, 0.02]] * 12)
    got = [r.label for r in score_jobs.label_consensus(df).orderBy("score_id").collect()]
    assert got == ["uncertain"] * 6 + ["idle"] * 6


def test_running_count_and_averages_across_blocks(spark, monkeypatch):
    from sparkfold.operators import sequence, series
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 4)
    t0 = dt.datetime(2026, 2, 1)
    flags = [i % 3 == 0 for i in range(23)]
    gaps = [None] + [float(i % 5) for i in range(1, 23)]
    rows = [("d", i, t0 + dt.timedelta(seconds=i), flags[i], gaps[i]) for i in range(23)]
    df = spark.createDataFrame(rows, "device_id string, score_id long, window_end timestamp, f boolean, g double")
    pos = series.positioned(df, ["device_id"], "window_end", "score_id", bucket_seconds=5)
    got = [r.c for r in series.running_count(pos, ["device_id"], "f", "c").orderBy("pos").collect()]
    assert got == [sum(flags[: i + 1]) for i in range(23)]
    avg = [r.a for r in series.growing_average(pos, ["device_id"], "g", 3, "a").orderBy("pos").collect()]
    want = []
    for i in range(23):
        window = [g for g in gaps[max(0, i - 2): i + 1] if g is not None]
        want.append(int(sum(window) // len(window)) if window else None)
    assert avg == want
