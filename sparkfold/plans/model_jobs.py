"""Classification jobs that run a user's model: motion windows from sensor
features, and camera frames from prepared images."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions import scores as sc
from sparkfold.operators import models
from sparkfold.operators.vectors import anomaly_scores
from sparkfold.plans import camera_jobs, signal_jobs
from sparkfold.session import cut_lineage, work_dir
from sparkfold.sources.tables import read_table

# Labels of the frame classifier, in output order.
FRAME_LABELS = ("empty", "person", "object")
MOTION_FEATURES = 15


def motion_network(seed: int = 11) -> models.Layers:
    return models.seeded_dense_network([MOTION_FEATURES, 8, len(sc.MOTION_LABELS)], seed)


def frame_network(n_inputs: int = 64, seed: int = 5) -> models.Layers:
    return models.seeded_dense_network([n_inputs, 16, len(FRAME_LABELS)], seed)


def score_windows(features: DataFrame, layers: models.Layers, labels: Sequence[str] = sc.MOTION_LABELS,
                  col: str = "features") -> DataFrame:
    """Model scores, labels paired with them, and the best label per row."""
    n_in = layers[0][0].shape[0]
    scored = features.withColumn("scores", models.score_model(F.col(col), models.dense_predictor(layers), n_in))
    ls = sc.label_scores(F.col("scores"), labels)
    return scored.withColumn("_ls", ls).select(
        *features.columns, F.col("_ls.predictions").alias("predictions"), F.col("_ls.best_label").alias("best_label"),
        F.col("_ls.best_score").alias("best_score"))


def stored_network(weights: DataFrame, sizes: Sequence[int]) -> models.Layers:
    """The newest version of one dense network: ``weights`` has version, layer, row, col and value.

    Row 0 holds the biases. Values at one place add up, and missing places are 0. The driver gets at
    most one value for each place of a network with these layer ``sizes``.
    """
    newest = weights.agg(F.max("version").alias("version"))
    cells = weights.join(newest, "version").groupBy("layer", "row", "col").agg(F.sum("value").alias("value"))
    layers = [np.zeros((n_in + 1, n_out)) for n_in, n_out in zip(sizes[:-1], sizes[1:])]
    for cell in cells.collect():
        layers[cell["layer"] - 1][cell["row"], cell["col"]] = cell["value"]
    return [(matrix[1:], matrix[0]) for matrix in layers]


def classify_windows_by_blocks(spark: SparkSession, tables_dir: str, blocks=signal_jobs.MOTION_BLOCKS,
                               sizes: Sequence[int] = (48, 16, 4)) -> DataFrame:
    """Features of every motion window from a list of blocks, the stored model's scores, and the label.

    ``blocks`` lists feature blocks, also a user's own, each with its axes. The job fails if they
    don't give as many features as the model has inputs.
    """
    weights = read_table(spark, tables_dir, "model_weights").filter(F.col("model") == "motion-dense")
    layers = stored_network(weights, sizes)
    windows = signal_jobs.feature_windows(signal_jobs.spectral_frames(spark, tables_dir), blocks)
    message = F.concat(F.lit(f"the model takes {sizes[0]} features, not "), F.size("features").cast("string"))
    checked = F.when(F.size("features") == sizes[0], F.col("features")).otherwise(F.raise_error(message))
    scored = windows.withColumn("features", checked).withColumn(
        "scores", models.score_model(F.col("features"), models.dense_predictor(layers), sizes[0]))
    return scored.withColumn("label", sc.label_scores(F.col("scores"))["best_label"])


def classify_windows(spark: SparkSession, tables_dir: str, layers: models.Layers | None = None,
                     with_anomaly: bool = True, k: int = 3, seed: int = 7) -> DataFrame:
    """Per motion window: the statistics block (mean, min, max, RMS, deviation per
    axis), a user's model, labels paired with scores, and optionally an anomaly
    score against k-means clusters of the window features."""
    # the features feed both the model and the clustering; materialize them once
    feats = cut_lineage(signal_jobs.window_feature_vectors(spark, tables_dir))
    out = score_windows(feats, layers or motion_network())
    if not with_anomaly:
        return out.drop("features")
    train = feats.withColumn("v", array_to_vector("features"))
    model = KMeans(k=k, seed=seed, featuresCol="v").fit(train)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    dist = F.sqrt(F.aggregate(F.zip_with("features", F.element_at(F.array(*[
        F.array(*[F.lit(v) for v in c]) for c in centers]), F.col("prediction") + 1),
        lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
    errs = {r.prediction: r.e for r in model.transform(train).groupBy("prediction").agg(F.max(dist).alias("e")).collect()}
    scored = anomaly_scores(out, centers, [float(errs.get(i, 0.0)) for i in range(len(centers))], col="features")
    return scored.drop("features")


def score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's network over prepared 8x8 gray frames, loaded once per worker."""
    imgs = camera_jobs.prepare_images(spark, tables_dir)
    layers = frame_network()
    return imgs.select("frame_id", models.score_model(F.col("features"), models.dense_predictor(layers), 64).alias("scores"))


def frame_json(scored: DataFrame, labels: Sequence[str] = FRAME_LABELS) -> DataFrame:
    """``{"frame_id":..,"predictions":[{"label":..,"value":0.12345},..]}`` per frame."""
    names = F.array(*[F.lit(x) for x in labels])
    items = F.transform(names, lambda name, i: F.concat(
        F.lit('{"label":"'), name, F.lit('","value":'), sc.fixed5(F.element_at("scores", i + 1)), F.lit("}")))
    js = F.concat(F.lit('{"frame_id":'), F.col("frame_id").cast("string"), F.lit(',"predictions":['),
                  F.concat_ws(",", items), F.lit('],"best":"'), F.col("best_label"), F.lit('"}'))
    return scored.select("frame_id", "best_label", js.alias("json"))


def image_classification_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    scored = score_model(spark, tables_dir)
    best = sc.label_scores(F.col("scores"), FRAME_LABELS)
    records = frame_json(scored.withColumn("best_label", best["best_label"]))
    out_dir = out_dir or work_dir(spark, "frame-predictions")
    records.select("json").write.mode("overwrite").text(out_dir)
    return records
