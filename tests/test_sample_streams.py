"""Streams over samples against the batch operators, over several batches and a restart."""

import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkfold.functions.scores import MOTION_LABELS
from sparkfold.operators import signals
from sparkfold.plans.model_jobs import motion_network, score_windows
from sparkfold.sources.tables import SCHEMAS
from sparkfold.streaming import core, frames, jobs
from tests.test_late_rows import same

AXES = ("acc_x", "acc_y", "acc_z")


@pytest.fixture(scope="module")
def samples(spark):
    """Made-up samples of two devices: dense runs, gaps, missing values, and some rows twice."""
    chance, rows = random.Random(5), []
    for device in ("a", "b"):
        at = datetime(2026, 2, 1, 5)
        for seq in range(700):
            at += timedelta(milliseconds=chance.choice([20, 20, 20, 400, 90_000]))
            for axis in AXES:
                value = chance.choice([None, float("nan")]) if device == "b" and chance.random() < 0.01 else chance.gauss(0, 1)
                row = (len(rows), device, axis, seq, at, value, at)
                rows += [row] * chance.choice([1, 1, 1, 2])
    end = datetime(2100, 1, 1)
    return spark.createDataFrame([*rows, (-1, "_end", "_end", 0, end, None, end)], SCHEMAS["sensor_samples"])


def delivered(samples, job, **options):
    """What a job has written after three runs, each but the first from the checkpoint of the one before."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    noon = F.col("ts") < F.lit("2026-02-01 09:00:00").cast("timestamp")
    late = F.col("sample_id") % 7 == 0
    for part in (noon & ~late, ~noon & (F.col("device_id") != "_end") | late, F.col("device_id") == "_end"):
        samples.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/source")
        found = job(samples.sparkSession, f"{folder}/source", f"{folder}/sink", f"{folder}/state", **options)
    return found


def in_batch(samples, length, stride):
    series = signals.position_series(signals.valid_samples(samples.where(F.col("metric").isin(*AXES))), frames.SERIES)
    return signals.frame_signal(series, frames.SERIES, length, stride)


@pytest.mark.parametrize("length, stride", [(20, 10), (5, 12)])
def test_frames(spark, samples, length, stride):
    found = delivered(samples, jobs.signal_frames, length=length, stride=stride)
    same(found, in_batch(samples, length, stride))


def test_window_statistics(spark, samples):
    valid = signals.valid_samples(samples.where(F.col("metric").isin(*AXES)))
    expected = valid.groupBy("device_id", "metric", F.window("ts", "3 seconds", "700 milliseconds").alias("w")).agg(
        *signals.moments()).select("device_id", "metric", "w.start", "n", "mean", "min", "max", "std")
    found = delivered(samples, jobs.window_stats, size="3 seconds", slide="700 milliseconds")
    same(found.withColumnRenamed("window_start", "start"), expected)


def test_labels(spark, samples):
    found = delivered(samples, jobs.continuous_classification, layers=motion_network(), length=20, stride=10, n=4,
                      min_same=2, confidence=0.3).orderBy("device_id", "frame_no").collect()
    stats = in_batch(samples, 20, 10).withColumn("stats", F.array(*signals.array_stats(F.col("values"))))
    whole = stats.groupBy("device_id", "frame_no").pivot("metric", list(AXES)).agg(
        F.first("start_seq").alias("seq"), F.first("stats").alias("stats")).where(
            "acc_x_seq = acc_y_seq and acc_y_seq = acc_z_seq").select(
                "device_id", "frame_no", F.concat(*[f"{a}_stats" for a in AXES]).alias("features"))
    history, expected = {}, []
    for row in score_windows(whole, motion_network()).orderBy("device_id", "frame_no").collect():
        read = row.best_label if row.best_score >= 0.3 else "uncertain"
        last = history.setdefault(row.device_id, [])
        last.append(read)
        expected.append((row.device_id, row.frame_no, row.best_label, read, jobs.vote(last[-4:], 4, 2)))
    assert [(r.device_id, r.frame_no, r.best_label, r.reading, r.label) for r in found] == expected
    assert len({r.label for r in found}) > 1 and {r.best_label for r in found} <= set(MOTION_LABELS)


def test_a_busy_series_waits_in_many_pieces(spark):
    """A task gets a minute of a series at most, however many samples the series holds."""
    rows = spark.range(0, 30_000).select(
        F.lit("a").alias("device_id"), F.lit("acc_x").alias("metric"), F.timestamp_millis(F.col("id") * 20).alias("ts"),
        F.col("id").alias("seq"), F.col("id").alias("sample_id"), F.lit(1.0).alias("value"))
    pieces = core.gather(rows, frames.SERIES, "ts", frames.SAMPLE, "60 seconds").collect()
    assert [p.n for p in pieces] == [3000] * 10 and all(len(p.rows) == p.n for p in pieces)
