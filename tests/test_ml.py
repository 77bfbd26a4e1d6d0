import pytest
from pyspark.sql import functions as F

from sparkfold.operators import ml
from sparkfold.plans import ml_jobs
from sparkfold.sources.messages import read_labeled_text
from tests.oracle import assert_matches

CASES = [
    (ml_jobs.read_labeled_messages, ml_jobs.READ_LABELED_MESSAGES_SQL),
    (ml_jobs.bag_of_words, ml_jobs.BAG_OF_WORDS_SQL),
    (ml_jobs.confusion_metrics, ml_jobs.CONFUSION_METRICS_SQL),
    (ml_jobs.threshold_sweep, ml_jobs.THRESHOLD_SWEEP_SQL),
    (ml_jobs.naive_bayes_score, ml_jobs.NAIVE_BAYES_SCORE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, fn, sql):
    tables = f"{data_root}/{folder}"
    assert_matches(fn(spark, tables), sql, tables)


def test_message_rejects_and_strict(spark):
    # made-up message lines for the test
    rows = [(1, "a.zip", "collection.tsv", 1, "spam\tWIN now\r"),
            (2, "a.zip", "collection.tsv", 2, "ham\tsee you\tlater"),
            (3, "a.zip", "collection.tsv", 3, "no tab here"),
            (4, "a.zip", "collection.tsv", 4, "Spam\tshouting"),
            (5, "a.zip", "readme.txt", 1, "ham\tnot a message")]
    lines = spark.createDataFrame(rows, "line_id long, archive string, member string, line_no long, line string")
    valid, rejects = read_labeled_text(lines)
    assert [(r.line_id, r.y, r.text) for r in valid.orderBy("line_id").collect()] == [
        (1, 0, "WIN now"), (2, 1, "see you\tlater")]
    assert {r.line_id: r.reason for r in rejects.collect()} == {3: "no_tab", 4: "bad_label"}
    strict, _ = read_labeled_text(lines, strict=True)
    with pytest.raises(Exception):
        strict.collect()


def test_folds_balanced(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "k")
    sizes = [r["count"] for r in ml.assign_folds(df, "k", 20).groupBy("fold").count().collect()]
    assert len(sizes) == 20 and max(sizes) - min(sizes) <= 1 and sum(sizes) == 1003


def test_spam_cross_validation_beats_majority(spark, sf001):
    row = ml_jobs.spam_cross_validation(spark, sf001).first()
    msgs = ml_jobs.read_labeled_messages(spark, sf001)
    majority = msgs.groupBy("y").count().agg(F.max("count")).first()[0] / msgs.count()
    assert row.folds == 20 and row.n_rows == msgs.count()
    assert 0 <= row.test_accuracy <= 1 and 0 <= row.train_accuracy <= 1
    assert row.test_accuracy >= majority + 0.02
    assert row.train_accuracy >= row.test_accuracy - 0.02


def test_admission_logistic_acceptance(spark, sf001):
    row = ml_jobs.exam_admission_logistic(spark, sf001).first()
    test = spark.read.parquet(f"{sf001}/exam_scores.parquet").filter(
        "split = 'test' and test_1 is not null and test_2 is not null")
    n = test.count()
    majority = max(test.filter("accepted = 1").count(), test.filter("accepted = 0").count()) / n
    assert row.tp + row.fp + row.tn + row.fn == n
    assert row.accuracy >= 0.7 and row.accuracy >= majority + 0.1


def test_svm_scores_every_test_row(spark, sf001):
    out = ml_jobs.svm_score(spark, sf001)
    test = spark.read.parquet(f"{sf001}/exam_scores.parquet").filter(
        "split = 'test' and test_1 is not null and test_2 is not null")
    assert out.count() == test.count()
