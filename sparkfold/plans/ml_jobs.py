"""Classifier jobs: the spam pipeline over ``message_lines`` and the admission
pipeline over ``exam_scores``."""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import ml
from sparkfold.operators.sets import quarantine
from sparkfold.operators.text import token_array
from sparkfold.sources.messages import read_labeled_text
from sparkfold.session import stored, work_dir
from sparkfold.sources.tables import read_table

log = logging.getLogger(__name__)

# Fixed admission scoring rule used by the metric reports.
RULE_INTERCEPT, RULE_W1, RULE_W2 = -10.4, 0.08, 0.08
FEATURES = ("test_1", "test_2")


def read_labeled_messages(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None,
                          strict: bool = False) -> DataFrame:
    """Valid labelled messages; rejects ``(line_id, line, reason)`` go to
    ``quarantine_dir`` when given. ``strict`` fails the job on the first reject."""
    valid, rejects = read_labeled_text(read_table(spark, tables_dir, "message_lines"), strict=strict)
    if quarantine_dir is not None:
        rejects.write.mode("overwrite").parquet(quarantine_dir)
    return valid


def read_labeled_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message parsing with its quarantine written below the checkpoint folder."""
    return read_labeled_messages(spark, tables_dir, quarantine_dir=work_dir(spark, "message-quarantine"))


def bag_of_words(spark: SparkSession, tables_dir: str, binary: bool = False) -> DataFrame:
    valid = read_labeled_messages(spark, tables_dir)
    return ml.bag_of_words(valid, key="line_id", col="text", binary=binary)


def cross_validate_text(messages: DataFrame, folds: int = 20, epochs: int = 10,
                        l2: float = 0.01, seed: int = 42) -> DataFrame:
    """Mean train and test accuracy of an L2 logistic model over ``folds`` folds."""
    spark = messages.sparkSession
    cells = ml.bag_of_words(messages, key="line_id", col="text").select(
        F.col("line_id").alias("row"), F.col("term_id").alias("term"), "value")
    cells = stored(cells, "message-terms")
    sizes = cells.agg(F.count_distinct("term").alias("n_features"), F.count(F.lit(1)).alias("nnz")).first()
    n_rows = messages.count()
    print(f"messages: {n_rows} rows, {sizes.n_features} features, {sizes.nnz} non-zeros")
    started = time.perf_counter()
    rows = ml.assign_folds(messages.select("line_id", "y"), "line_id", folds, seed)
    test_acc, train_acc = ml.cross_validate(cells, rows.withColumnRenamed("line_id", "row"), folds, epochs, l2)
    # A fold is empty when there are fewer messages than folds.
    test, train = (sum(filled) / len(filled) if (filled := [a for a in found if a is not None]) else None
                   for found in (test_acc, train_acc))
    print(f"training took {time.perf_counter() - started:.1f} s; test accuracy {test}, train accuracy {train}")
    return spark.createDataFrame(
        [(n_rows, sizes.n_features, sizes.nnz, folds, test, train)],
        "n_rows long, n_features long, nnz long, folds int, test_accuracy double, train_accuracy double",
    )


def filter_spam(labelled: DataFrame, unlabelled: DataFrame, l2: float = 0.01) -> DataFrame:
    """Train on ``labelled`` (line_id, text, y: spam 0, ham 1) and decide for each row of ``unlabelled``
    (line_id, given, text): p_spam and label. Tokens unseen in training add nothing."""
    bag = stored(ml.bag_of_words(labelled, key="line_id", col="text"), "message-terms")
    vocabulary = bag.select("token", "term_id").distinct()
    size = (vocabulary.agg(F.max("term_id")).first()[0] or 0) + 1
    found = bag.groupBy("line_id").agg(F.collect_list(F.struct("term_id", "value")).alias("cells"))
    train = labelled.join(found, "line_id", "left").select(
        (1.0 - F.col("y")).alias("label"), F.coalesce("cells.term_id", F.array().cast("array<int>")).alias("terms"),
        F.coalesce("cells.value", F.array().cast("array<double>")).alias("values")).persist()
    try:
        weights, intercept = ml.fit_logistic(train, size, l2)
    finally:
        train.unpersist()
    model = labelled.sparkSession.createDataFrame(
        pa.table({"term_id": pa.array(range(size), pa.int32()), "weight": weights}))
    tokens = unlabelled.select("line_id", F.explode(token_array(F.col("text"), "whitespace")).alias("token"))
    sums = tokens.join(vocabulary.join(model, "term_id"), "token").groupBy("line_id").agg(F.sum("weight").alias("z"))
    p_spam = ml.sigmoid(F.coalesce("z", F.lit(0.0)) + F.lit(intercept))
    return unlabelled.join(sums, "line_id", "left").select("line_id", "given", p_spam.alias("p_spam")).withColumn(
        "label", F.when(F.col("p_spam") >= 0.5, "spam").otherwise("ham"))


def spam_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spam or ham for every message that arrived without a usable label."""
    valid, rejects = read_labeled_text(read_table(spark, tables_dir, "message_lines"))
    has_tab = F.instr("line", "\t") > 0
    unlabelled = rejects.select(
        "line_id",
        F.when(has_tab, F.substring_index("line", "\t", 1)).alias("given"),
        F.expr("substr(line, instr(line, '\t') + 1)").alias("text"),
    )
    return filter_spam(valid, unlabelled)


def spam_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = read_labeled_messages(spark, tables_dir, quarantine_dir=work_dir(spark, "spam-quarantine"))
    return cross_validate_text(valid)


def _exams(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    exams = read_table(spark, tables_dir, "exam_scores")
    return quarantine(exams, [("missing_score", F.col("test_1").isNull() | F.col("test_2").isNull())])


def rule_probability() -> F.Column:
    return ml.sigmoid(F.lit(RULE_INTERCEPT) + F.lit(RULE_W1) * F.col("test_1")
                      + F.lit(RULE_W2) * F.col("test_2"))


def confusion_metrics(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
                      positive: int = 1) -> DataFrame:
    valid, _ = _exams(spark, tables_dir)
    pred = valid.withColumn("prediction", (rule_probability() >= threshold).cast("int"))
    return ml.confusion_metrics(pred, "accepted", "prediction", positive, group=["split"])


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = _exams(spark, tables_dir)
    scored = valid.filter(F.col("split") == "valid").withColumn("p", rule_probability())
    return ml.threshold_sweep(scored, "p", "accepted")


def naive_bayes_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = _exams(spark, tables_dir)
    model = ml.fit_gaussian_nb(valid.filter(F.col("split") == "train"), FEATURES, "accepted")
    scored = ml.naive_bayes_score(valid.filter(F.col("split") == "test"), model, FEATURES)
    return scored.select("row_id", "predicted", "ll_0", "ll_1")


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df).withColumn(
        "label", F.col("accepted").cast("double"))


def admission_logistic(exams: DataFrame) -> DataFrame:
    """Fit on ``train``, pick the iteration cap and threshold on ``valid`` (only a
    strict gain replaces the best), report confusion metrics on ``test``."""
    spark = exams.sparkSession
    data = _assembled(exams).persist()
    try:
        print(f"admission rows with both scores: {data.count()}")
        train = data.filter(F.col("split") == "train")
        valid = data.filter(F.col("split") == "valid")

        def prob(model, part):
            return model.transform(part).withColumn("p", vector_to_array("probability")[1])

        base = LogisticRegression(maxIter=100).fit(train)
        base_acc = ml.threshold_sweep(prob(base, valid), "p", "accepted", thresholds=[0.01]).first().accuracy
        best = (base_acc, 100, 0.01, base)

        def fit(cap: int):
            model = LogisticRegression(maxIter=cap, tol=1e-4).fit(train)
            return model, ml.threshold_sweep(prob(model, valid), "p", "accepted").orderBy("threshold").collect()

        # the fits are independent jobs; run them together, then pick in the stated order
        caps = list(range(1000, 5000, 500))
        with ThreadPoolExecutor(max_workers=4) as pool:
            fitted = list(pool.map(fit, caps))
        for cap, (model, sweep) in zip(caps, fitted):
            for row in sweep:
                if row.accuracy > best[0]:
                    best = (row.accuracy, cap, row.threshold, model)
        acc, cap, thr, model = best
        test = prob(model, data.filter(F.col("split") == "test")).withColumn(
            "prediction", (F.col("p") >= thr).cast("int"))
        metrics = ml.confusion_metrics(test, "accepted", "prediction", 1)
        return _materialize(spark, metrics, cap, thr, acc)
    finally:
        data.unpersist()


def _materialize(spark: SparkSession, metrics: DataFrame, cap: int, thr: float, acc: float) -> DataFrame:
    row = metrics.first()
    return spark.createDataFrame(
        [(cap, thr, float(acc), row.tp, row.fp, row.tn, row.fn, row.accuracy, row.precision, row.recall)],
        "best_max_iter int, best_threshold double, valid_accuracy double, tp long, fp long, tn long, "
        "fn long, accuracy double, precision double, recall double",
    )


def exam_admission_logistic(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tuned admission model's report; rows without both scores go to ``out_dir/quarantine``."""
    valid, rejects = _exams(spark, tables_dir)
    rejects.write.parquet(f"{out_dir or work_dir(spark, 'admission')}/quarantine")
    return admission_logistic(valid)


#: Kernel parameters of the stored admission models: gamma, constant term and degree.
ADMISSION_KERNELS = {
    "linear": {},
    "polynomial": {"gamma": 0.0001, "coef0": 1.0, "degree": 3},
    "rbf": {"gamma": 0.001},
    "sigmoid": {"gamma": 0.0001, "coef0": -1.0},
}


def svm_kernel_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exam row's decision and label under the newest stored model of each kernel.

    A model's parameters are one small row (its support vectors as an array), joined by kernel.
    """
    weights = read_table(spark, tables_dir, "model_weights").filter(F.col("model").startswith("exam-"))
    newest = weights.groupBy("model").agg(F.max("version").alias("version"))
    cells = weights.join(newest, ["model", "version"]).groupBy("model", "layer", "row").agg(
        *[F.coalesce(F.sum(F.when(F.col("col") == i, F.col("value"))), F.lit(0.0)).alias(f"c{i}") for i in range(3)])
    support = F.when(F.col("layer") == 1, F.struct(
        F.col("row"), F.array("c1", "c2").alias("sv"), F.col("c0").alias("dual")))
    models = cells.groupBy("model").agg(
        F.coalesce(F.sum(F.when((F.col("layer") == 0) & (F.col("row") == 0), F.col("c0"))), F.lit(0.0)).alias("intercept"),
        F.array_sort(F.collect_list(support)).alias("support"))
    valid, _ = _exams(spark, tables_dir)
    rows = valid.filter(~F.isnan("test_1") & ~F.isnan("test_2")).select("row_id", F.array("test_1", "test_2").alias("x"))
    scored = None
    for kernel, options in ADMISSION_KERNELS.items():
        part = ml.svm_decisions(rows.withColumn("model", F.lit(f"exam-{kernel}")).join(models, "model"), kernel, **options)
        part = part.select("row_id", F.lit(kernel).alias("kernel"), "decision")
        scored = part if scored is None else scored.union(part)
    return scored.withColumn("prediction", (F.col("decision") > 0).cast("int"))


def svm_score(spark: SparkSession, tables_dir: str, kernel: str = "linear") -> DataFrame:
    """Train a linear SVM on ``train`` and label ``test`` rows with it."""
    valid, _ = _exams(spark, tables_dir)
    data = _assembled(valid)
    model = LinearSVC(maxIter=100, regParam=0.0).fit(data.filter(F.col("split") == "train"))
    support = [(list(model.coefficients.toArray()), 1.0)]
    test = data.filter(F.col("split") == "test").withColumn("x", F.array(*[F.col(f) for f in FEATURES]))
    scored = ml.svm_score(test, support, model.intercept, kernel="linear", features="x")
    return scored.select("row_id", "decision", "predicted")


# DuckDB statements of the classifier reports.
_MESSAGES = r"""
WITH l AS (SELECT line_id, archive, line_no, regexp_replace(line, '\r$', '') AS line
           FROM message_lines WHERE member = 'collection.tsv'),
m AS (SELECT line_id, archive, line_no, split_part(line, chr(9), 1) AS label,
             CAST(CASE split_part(line, chr(9), 1) WHEN 'spam' THEN 0 ELSE 1 END AS INTEGER) AS y,
             substr(line, strpos(line, chr(9)) + 1) AS text
      FROM l WHERE strpos(line, chr(9)) > 0 AND split_part(line, chr(9), 1) IN ('spam', 'ham'))
"""

READ_LABELED_MESSAGES_SQL = _MESSAGES + "SELECT * FROM m"

BAG_OF_WORDS_SQL = _MESSAGES + r"""
, t AS (SELECT line_id, unnest(regexp_extract_all(text, '[^\t\n\x0B\f\r\x{85}\p{Z}]+')) AS token FROM m),
c AS (SELECT line_id, token, count(*) AS n FROM t GROUP BY line_id, token)
SELECT line_id, token, CAST(dense_rank() OVER (ORDER BY token) - 1 AS INTEGER) AS term_id,
       CAST(n AS DOUBLE) AS value FROM c
"""

_RULE = "1 / (1 + exp(-(-10.4 + 0.08 * test_1 + 0.08 * test_2)))"

CONFUSION_METRICS_SQL = f"""
WITH s AS (SELECT split, accepted, CASE WHEN {_RULE} >= 0.5 THEN 1 ELSE 0 END AS pred
           FROM exam_scores WHERE test_1 IS NOT NULL AND test_2 IS NOT NULL),
c AS (SELECT split, count(*) FILTER (WHERE pred = 1 AND accepted = 1) AS tp,
             count(*) FILTER (WHERE pred = 1 AND accepted <> 1) AS fp,
             count(*) FILTER (WHERE pred <> 1 AND accepted <> 1) AS tn,
             count(*) FILTER (WHERE pred <> 1 AND accepted = 1) AS fn FROM s GROUP BY split)
SELECT split, tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall
FROM c
"""

THRESHOLD_SWEEP_SQL = f"""
WITH s AS (SELECT accepted, {_RULE} AS p FROM exam_scores
           WHERE split = 'valid' AND test_1 IS NOT NULL AND test_2 IS NOT NULL),
t AS (SELECT CAST(round(0.02 + 0.01 * range, 2) AS DOUBLE) AS threshold FROM range(0, 98)),
m AS (SELECT threshold,
             count(*) FILTER (WHERE (p >= threshold) = (accepted = 1)) / count(*) AS accuracy,
             count(*) FILTER (WHERE p >= threshold AND accepted = 1) AS tp,
             count(*) FILTER (WHERE p >= threshold) AS pp,
             count(*) FILTER (WHERE accepted = 1) AS ap
      FROM s, t GROUP BY threshold)
SELECT threshold, accuracy,
       CASE WHEN pp = 0 THEN NULL ELSE tp / pp END AS precision,
       CASE WHEN ap = 0 THEN NULL ELSE tp / ap END AS recall,
       threshold = (SELECT min(threshold) FROM m WHERE accuracy = (SELECT max(accuracy) FROM m)) AS is_best
FROM m
"""

NAIVE_BAYES_SCORE_SQL = """
WITH tr AS (SELECT * FROM exam_scores WHERE split = 'train' AND test_1 IS NOT NULL AND test_2 IS NOT NULL),
eps AS (SELECT 1e-9 * greatest(var_pop(test_1), var_pop(test_2)) AS e FROM tr),
cls AS (SELECT accepted AS c, count(*) / (SELECT count(*) FROM tr) AS prior,
               avg(test_1) AS m1, avg(test_2) AS m2,
               var_pop(test_1) + (SELECT e FROM eps) AS v1, var_pop(test_2) + (SELECT e FROM eps) AS v2
        FROM tr GROUP BY accepted),
te AS (SELECT * FROM exam_scores WHERE split = 'test' AND test_1 IS NOT NULL AND test_2 IS NOT NULL),
ll AS (SELECT te.row_id, cls.c,
              ln(prior) - 0.5 * ln(2 * pi() * v1) - (test_1 - m1) ^ 2 / (2 * v1)
                        - 0.5 * ln(2 * pi() * v2) - (test_2 - m2) ^ 2 / (2 * v2) AS ll
       FROM te, cls)
SELECT row_id, max(ll) FILTER (WHERE c = 0) AS ll_0, max(ll) FILTER (WHERE c = 1) AS ll_1,
       CAST(CASE WHEN max(ll) FILTER (WHERE c = 1) > max(ll) FILTER (WHERE c = 0) THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM ll GROUP BY row_id
"""
