"""The table-based trainer and the spam filter against the same models computed with numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfold.operators import ml
from sparkfold.plans import ml_jobs


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def test_all_folds_train_at_once(spark):
    chance = np.random.default_rng(3)
    n, terms, folds, epochs, l2 = 90, 12, 3, 6, 0.01
    matrix = chance.poisson(0.4, (n, terms)).astype(float)
    matrix[5] = 0  # a message without tokens
    y = (matrix[:, 0] + chance.random(n) > 1).astype(int)
    fold = np.arange(n) % folds
    cells = [(i, j, float(matrix[i, j])) for i in range(n) for j in range(terms) if matrix[i, j]]
    rows = [(i, int(y[i]), int(fold[i])) for i in range(n)]
    test, train = ml.cross_validate(
        spark.createDataFrame(cells, "row long, term int, value double"),
        spark.createDataFrame(rows, "row long, y int, fold int"), folds, epochs, l2)
    size = matrix.sum(axis=1) + 1
    for k in range(folds):
        own = fold != k
        m, s, t = matrix[own], size[own], y[own]
        bend = (m * s[:, None]).mean(axis=0) / 4 + l2
        w, b, losses = np.zeros(terms), 0.0, []
        for _ in range(epochs):
            z = m @ w + b
            losses.append(np.mean(np.logaddexp(0, z) - t * z) + l2 / 2 * w @ w)
            error = sigmoid(z) - t
            w, b = w - ((m * error[:, None]).mean(axis=0) + l2 * w) / bend, b - error.mean() / (s.mean() / 4)
        assert losses == sorted(losses, reverse=True)
        right = ((matrix @ w + b) > 0) == (y == 1)
        assert test[k] == pytest.approx(right[~own].mean()) and train[k] == pytest.approx(right[own].mean())


def test_cross_validation_beats_the_majority(spark, sf001):
    found = ml_jobs.spam_cross_validation(spark, sf001).first()
    share = ml_jobs.read_labeled_messages(spark, sf001).agg(F.avg("y")).first()[0]
    assert 1 >= found.test_accuracy >= max(share, 1 - share) + 0.02
    assert 1 >= found.train_accuracy >= found.test_accuracy - 0.02


def test_spam_filter_finds_the_minimum(spark):
    """Messages made up for the test. At the minimum, the loss has no slope in any direction."""
    words = ["win", "cash", "now", "lunch", "home", "ok"]
    chance = np.random.default_rng(8)
    texts, y = [], []
    for i in range(60):
        ham = int(chance.random() < 0.7)
        texts.append(" ".join(chance.choice(words[2:] if ham else words[:4], chance.integers(0, 6))))
        y.append(ham)
    labelled = spark.createDataFrame([(i, t, v) for i, (t, v) in enumerate(zip(texts, y))], "line_id long, text string, y int")
    asked = [(100 + i, w) for i, w in enumerate(words)] + [(200, ""), (201, "never seen"), (202, "win  win\tcash never")]
    unlabelled = spark.createDataFrame([(i, "?", t) for i, t in asked], "line_id long, given string, text string")
    found = {r.line_id: r for r in ml_jobs.filter_spam(labelled, unlabelled).collect()}
    z = {i: np.log(r.p_spam / (1 - r.p_spam)) for i, r in found.items()}
    b = z[200]
    w = np.array([z[100 + i] - b for i in range(len(words))])
    counts = np.array([[t.split().count(x) for x in words] for t in texts])
    error = sigmoid(counts @ w + b) - (1 - np.array(y))
    assert np.abs(error.mean()) < 1e-5
    assert np.abs((counts * error[:, None]).mean(axis=0) + 0.01 * w).max() < 1e-5
    assert z[201] == pytest.approx(b) and z[202] == pytest.approx(b + 2 * w[0] + w[1])
    assert all((r.label == "spam") == (r.p_spam >= 0.5) and r.given == "?" for r in found.values())


def test_training_sends_each_slope_to_the_driver_once(spark, monkeypatch):
    """Twenty partitions, a vocabulary longer than one slice: one vector comes back, not one per task."""
    monkeypatch.setattr(ml, "SLICE", 7)
    rows = spark.range(0, 200, 1, 20).selectExpr("cast(id % 2 as double) label", "array(cast(id % 30 as int)) terms", "array(1D) values")
    total = ml.summed(rows, lambda batch: np.bincount(batch.column("terms").flatten().to_numpy(), minlength=30).astype(float))
    assert total.tolist() == [7.0] * 20 + [6.0] * 10
    weights, intercept = ml.fit_logistic(rows, 30, 0.01)
    assert all((w > 0) == (i % 2 == 1) for i, w in enumerate(weights)) and abs(intercept) < 0.1


@pytest.mark.parametrize("y, label", [(0, "spam"), (1, "ham")])
def test_one_label_decides_everything(spark, y, label):
    labelled = spark.createDataFrame([(1, "ok", y), (2, "home", y)], "line_id long, text string, y int")
    asked = spark.createDataFrame([(3, "?", "ok now")], "line_id long, given string, text string")
    assert [(r.p_spam, r.label) for r in ml_jobs.filter_spam(labelled, asked).collect()] == [(1.0 - y, label)]


def test_unusable_labels(spark, data_root):
    for folder in ("odd", "sf0.01"):
        found = ml_jobs.spam_filter(spark, f"{data_root}/{folder}").collect()
        assert found and {r.given for r in found}.isdisjoint({"spam", "ham"})
        assert all(r.p_spam is not None for r in found) and len({r.line_id for r in found}) == len(found)


def test_folds_train_alike_in_many_blocks(spark, monkeypatch):
    """A term's weight goes to a block of rows once, and the number of blocks doesn't change the model."""
    cells = spark.range(0, 600).selectExpr("id % 120 row", "cast(id * id % 23 as int) term", "1D value").distinct()
    rows = spark.range(0, 121).selectExpr("id row", "cast(id % 7 < 3 as int) y", "cast(id % 3 as int) fold")
    whole = ml.cross_validate(cells, rows, 3, epochs=2)
    monkeypatch.setattr(ml, "BLOCK", 100)
    assert ml.cross_validate(cells, rows, 3, epochs=2) == whole
