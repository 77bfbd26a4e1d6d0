"""Boundary cases of single operators, on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfold.functions.pairs import split_pair
from sparkfold.functions.scores import quantize
from sparkfold.operators import signals, vectors
from sparkfold.plans import ml_jobs, prime_job, signal_jobs, text_jobs


def test_split_pair_rejects_a_trailing_line_feed(spark):
    rows = spark.createDataFrame([("10,20",), ("10,20\n",), ("10\n,20",)], "t string")
    assert [r[0] for r in rows.select(split_pair(F.col("t"), ",")["b"]).collect()] == [20, None, None]


def test_quantize_clamps_large_values(spark):
    rows = spark.createDataFrame([([1e10, -1e300, 0.5],)], "v array<double>")
    assert rows.select(quantize(F.col("v"), 0.5, 0)).first()[0] == [127, -128, 1]


def test_dot_product_exactly_at_the_bound(spark):
    rows = [(1, "c", [1.0, 1.0, 1.0]), (2, "c", [1.0, 1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, camera_id string, vector array<float>")
    assert vectors.similarity_join(table, "dot", 3.0).count() == 1


def test_constant_series_normalizes_to_zero(spark):
    rows = [("d", i, i, 1000.4) for i in range(400)]
    table = spark.createDataFrame(rows, "k string, pos long, seq long, value double")
    out = signals.sliding_normalize(table, ["k"], win=31, variance=True)
    assert out.agg(F.max(F.abs("value"))).first()[0] == 0.0


def test_slow_filters_keep_their_whole_response():
    sections = signals.butterworth_sections("low", 50.0, 0.02, 4)
    response = signals.impulse_response(sections)
    assert abs(response[-1]) < 1e-17 * np.abs(response).max() < math.inf
    assert len(response) > 1 << 14


def test_motion_filters_reach_the_scan(spark, sf001):
    plan = signal_jobs.select_signal(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters") :]
    assert "In(metric" in pushed and "GreaterThanOrEqual(seq,0)" in pushed


def test_both_word_listings(spark, sf001):
    rows = text_jobs.word_count_listings(spark, sf001).collect()
    top, short = (sorted(r[1:] for r in rows if r["listing"] == name) for name in ("top_50", "top_20"))
    assert len(top) == 50 and short == top[:20]


def test_prime_job_writes_its_quarantine(spark, sf001, scratch):
    draws = spark.createDataFrame([(1, 1, 7), (2, 1, 0), (3, 1, None)], "draw_id long, run_id long, n long")
    prime_job.run_primes(draws, f"{scratch}/primes")
    assert sorted(r["draw_id"] for r in spark.read.parquet(f"{scratch}/primes/quarantine").collect()) == [2, 3]


@pytest.mark.parametrize("kernel", ["linear", "polynomial", "rbf", "sigmoid"])
def test_kernel_decisions(spark, sf001, kernel):
    weights = spark.read.parquet(f"{sf001}/model_weights.parquet").where(f"model = 'exam-{kernel}'").toPandas()
    weights = weights[weights.version == weights.version.max()]
    cells = weights.groupby(["layer", "row", "col"])["value"].sum()
    support = cells[1].unstack(fill_value=0.0).reindex(columns=[0, 1, 2], fill_value=0.0).to_numpy()
    exams = spark.read.parquet(f"{sf001}/exam_scores.parquet").dropna(subset=["test_1", "test_2"]).toPandas().head(50)
    x = exams[["test_1", "test_2"]].to_numpy()
    dot = x @ support[:, 1:].T
    gaps = ((x[:, None] - support[None, :, 1:]) ** 2).sum(axis=2)
    values = {"linear": dot, "polynomial": (0.0001 * dot + 1) ** 3, "rbf": np.exp(-0.001 * gaps), "sigmoid": np.tanh(0.0001 * dot - 1)}
    expected = cells.get((0, 0, 0), 0.0) + values[kernel] @ support[:, 0]
    found = {r["row_id"]: r["decision"] for r in ml_jobs.svm_kernel_labels(spark, sf001).where(F.col("kernel") == kernel).collect()}
    assert [found[i] for i in exams["row_id"]] == pytest.approx(list(expected), rel=1e-6, abs=1e-6)
