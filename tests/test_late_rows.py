"""Streams that correct their results equal the batch jobs for any order of arrival."""

import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkfold.plans import camera_jobs, score_jobs
from sparkfold.sources.tables import SCHEMAS, read_table
from sparkfold.streaming import jobs


def deliver(spark, rows, source, batches, seed):
    """Write the rows in a random order, a file for each batch, some of them twice."""
    order = F.xxhash64(F.lit(seed), *rows.columns[:1])
    for number in range(batches):
        part = rows.where((F.pmod(order, F.lit(batches)) == number) | (F.pmod(order, F.lit(17 * batches)) == number))
        part.coalesce(1).write.mode("append").parquet(source)


def same(found, expected):
    columns = [F.round(c, 9).alias(c) if kind == "double" else F.col(c) for c, kind in expected.dtypes]
    assert sorted(map(repr, found.select(*columns).collect())) == sorted(map(repr, expected.select(*columns).collect()))


@pytest.mark.parametrize("batches", [1, 5])
def test_scores_in_any_order(spark, data_root, batches):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = read_table(spark, f"{data_root}/odd", "window_scores")
    deliver(spark, table, f"{folder}/source", batches, seed=batches)
    smoothed = jobs.score_smoothing(spark, f"{folder}/source", f"{folder}/a", f"{folder}/a-state")
    same(smoothed, score_jobs.smooth_scores(spark, f"{data_root}/odd"))
    labels = jobs.consensus_stream(spark, f"{folder}/source", f"{folder}/b", f"{folder}/b-state")
    same(labels, score_jobs.consensus_label(spark, f"{data_root}/odd"))


def test_alerts_in_any_order_and_after_a_restart(spark):
    """Made-up frames over two days: dense ones, gaps, and runs of high scores across the hours."""
    chance, at, rows = random.Random(4), datetime(2026, 2, 1, 5), []
    for number in range(1500):
        at += timedelta(seconds=chance.choice([0, 1, 1, 2, 3, 400]))
        score = chance.choice([None, 10, 241, 255, 255])
        rows.append((number, f"cam-{number % 2}", at, 1, 1, "GRAYSCALE", None, score, []))
    frames = spark.createDataFrame(rows, SCHEMAS["camera_frames"])
    expected = camera_jobs.cooldown_alerts(frames.where("person_score is not null"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for seed in (1, 2):  # each delivery is a run of its own, from the same state
        part = frames.where(F.col("frame_id") % 3 == 0) if seed == 1 else frames
        deliver(spark, part, f"{folder}/source", 3, seed)
        alerts = jobs.doorbell(spark, f"{folder}/source", f"{folder}/sink", f"{folder}/state")
    same(alerts, expected)
    assert alerts.count() > 50
