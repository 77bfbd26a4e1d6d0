"""Jobs over classifier outputs per motion window (the ``window_scores`` table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions import scores as sc
from sparkfold.operators import series
from sparkfold.session import work_dir
from sparkfold.sources.tables import read_table

CONFIDENCE = 0.8
ANOMALY = 0.3
READING_VALUES = (*sc.MOTION_LABELS, "uncertain", "anomaly")


def windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier windows, each ``score_id`` once."""
    return read_table(spark, tables_dir, "window_scores").dropDuplicates(["score_id"])


def positioned_windows(df: DataFrame) -> DataFrame:
    return series.positioned(df, ["device_id"], "window_end", "score_id")


def smooth(df: DataFrame, n: int = 2) -> DataFrame:
    """Fixed-divisor moving average of every label score over the last ``n`` windows."""
    out = series.fixed_moving_average(positioned_windows(df), ["device_id"], "scores", n,
                                      len(sc.MOTION_LABELS))
    return out.select("score_id", "device_id", "window_end", "smoothed")


def smooth_scores(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return smooth(windows(spark, tables_dir), n)


def reading(scores: Column, anomaly: Column) -> Column:
    """The last label scoring at least 0.8, else ``uncertain``; an anomaly score
    of at least 0.3 overrides it."""
    out = F.lit("uncertain")
    for j, name in enumerate(sc.MOTION_LABELS):
        out = F.when(F.element_at(scores, j + 1).cast("double") >= CONFIDENCE, F.lit(name)).otherwise(out)
    return F.when(anomaly.isNotNull() & (anomaly >= ANOMALY), F.lit("anomaly")).otherwise(out)


def label_consensus(df: DataFrame, n: int = 10, min_same: int = 7) -> DataFrame:
    read = positioned_windows(df).withColumn("reading", reading(F.col("scores"), F.col("anomaly")))
    out = series.consensus(read, ["device_id"], "reading", READING_VALUES, n=n, min_same=min_same)
    return out.select("score_id", "device_id", "window_end", "reading", "label")


def consensus_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_consensus(windows(spark, tables_dir))


def label_scores(spark: SparkSession, tables_dir: str, softmax: bool = False) -> DataFrame:
    s = sc.label_scores(F.col("scores"), use_softmax=softmax)
    return windows(spark, tables_dir).select(
        "score_id", s["predictions"].alias("predictions"), s["best_label"].alias("best_label"),
        s["best_score"].alias("best_score"))


def prediction_json(df: DataFrame) -> DataFrame:
    """One compact JSON object per window with five-decimal values."""
    names = F.array(*[F.lit(x) for x in sc.MOTION_LABELS])
    items = F.transform(names, lambda name, i: F.concat(
        F.lit('{"label":"'), name, F.lit('","value":'),
        sc.fixed5(F.element_at("scores", i + 1).cast("double")), F.lit("}")))
    anomaly = F.when(F.col("anomaly").isNotNull(), F.concat(F.lit(',"anomaly":'), sc.fixed5(F.col("anomaly")))).otherwise(F.lit(""))
    js = F.concat(F.lit('{"score_id":'), F.col("score_id").cast("string"), F.lit(',"predictions":['),
                  F.concat_ws(",", items), F.lit("]"), anomaly, F.lit("}"))
    return df.select("score_id", js.alias("json"))


def write_predictions(df: DataFrame, out_dir: str) -> DataFrame:
    records = prediction_json(df)
    records.select("json").write.mode("overwrite").text(out_dir)
    return records


def write_predictions_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    write_predictions(windows(spark, tables_dir), work_dir(spark, "predictions"))
    return prediction_json(windows(spark, tables_dir))


def distribution_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = F.transform("scores", lambda v: v.cast("double"))
    return windows(spark, tables_dir).select(
        "score_id", sc.entropy(p).alias("entropy"), sc.kl_from_uniform(p).alias("kl_uniform"),
        sc.logsumexp(p).alias("logsumexp"))


def quantize_features(spark: SparkSession, tables_dir: str, scale: float = 1 / 256,
                      zero_point: int = -128) -> DataFrame:
    q = sc.quantize(F.col("scores"), scale, zero_point)
    return windows(spark, tables_dir).select("score_id", q.alias("q")).withColumn(
        "restored", sc.dequantize(F.col("q"), scale, zero_point))


# DuckDB statements of the window-score queries at their default parameters.
_ONCE = """
WITH w AS (SELECT score_id, device_id, window_end, scores::DOUBLE[] AS s, anomaly
           FROM (SELECT *, row_number() OVER (PARTITION BY score_id) AS r FROM window_scores) WHERE r = 1)
"""

SMOOTH_SCORES_SQL = _ONCE + """
SELECT score_id, device_id, window_end,
       [sum(s[1]) OVER f / 2, sum(s[2]) OVER f / 2, sum(s[3]) OVER f / 2, sum(s[4]) OVER f / 2] AS smoothed
FROM w WINDOW f AS (PARTITION BY device_id ORDER BY window_end, score_id ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
"""

CONSENSUS_LABEL_SQL = _ONCE + """
, r AS (SELECT score_id, device_id, window_end,
              CASE WHEN anomaly IS NOT NULL AND anomaly >= 0.3 THEN 'anomaly'
                   WHEN s[4] >= 0.8 THEN 'wave' WHEN s[3] >= 0.8 THEN 'tap'
                   WHEN s[2] >= 0.8 THEN 'shake' WHEN s[1] >= 0.8 THEN 'idle'
                   ELSE 'uncertain' END AS reading FROM w),
c AS (SELECT *, count(*) FILTER (WHERE reading = 'idle') OVER f AS c0,
             count(*) FILTER (WHERE reading = 'shake') OVER f AS c1,
             count(*) FILTER (WHERE reading = 'tap') OVER f AS c2,
             count(*) FILTER (WHERE reading = 'wave') OVER f AS c3,
             10 - count(*) OVER f + count(*) FILTER (WHERE reading = 'uncertain') OVER f AS c4,
             count(*) FILTER (WHERE reading = 'anomaly') OVER f AS c5
      FROM r WINDOW f AS (PARTITION BY device_id ORDER BY window_end, score_id
                          ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
g AS (SELECT *, greatest(c0, c1, c2, c3, c4, c5) AS top FROM c)
SELECT score_id, device_id, window_end, reading,
       CASE WHEN top < 7 THEN 'uncertain' WHEN c0 = top THEN 'idle' WHEN c1 = top THEN 'shake'
            WHEN c2 = top THEN 'tap' WHEN c3 = top THEN 'wave' WHEN c4 = top THEN 'uncertain'
            ELSE 'anomaly' END AS label
FROM g
"""

LABEL_SCORES_SQL = _ONCE + """
SELECT score_id,
       [{'label': 'idle', 'score': s[1]}, {'label': 'shake', 'score': s[2]},
        {'label': 'tap', 'score': s[3]}, {'label': 'wave', 'score': s[4]}] AS predictions,
       CASE list_position(s, list_max(s)) WHEN 1 THEN 'idle' WHEN 2 THEN 'shake' WHEN 3 THEN 'tap'
            ELSE 'wave' END AS best_label,
       list_max(s) AS best_score
FROM w
"""

WRITE_PREDICTIONS_JSON_SQL = _ONCE + """
SELECT score_id,
       '{"score_id":' || score_id || ',"predictions":[' ||
       '{"label":"idle","value":' || printf('%.5f', s[1]) || '},' ||
       '{"label":"shake","value":' || printf('%.5f', s[2]) || '},' ||
       '{"label":"tap","value":' || printf('%.5f', s[3]) || '},' ||
       '{"label":"wave","value":' || printf('%.5f', s[4]) || '}]' ||
       CASE WHEN anomaly IS NULL THEN '' ELSE ',"anomaly":' || printf('%.5f', anomaly) END || '}' AS json
FROM w
"""

DISTRIBUTION_STATS_SQL = _ONCE + """
SELECT score_id,
       CASE WHEN list_min(s) < 0 THEN NULL
            ELSE -list_sum(list_transform(s, lambda p: CASE WHEN p > 0 THEN p * ln(p) ELSE 0 END)) END AS entropy,
       CASE WHEN list_min(s) < 0 THEN NULL
            ELSE list_sum(list_transform(s, lambda p: CASE WHEN p > 0 THEN p * ln(p / 0.25) ELSE 0 END)) END AS kl_uniform,
       list_max(s) + ln(list_sum(list_transform(s, lambda p: exp(p - list_max(s))))) AS logsumexp
FROM w
"""

QUANTIZE_FEATURES_SQL = _ONCE + """
SELECT score_id,
       list_transform(s, lambda v: CAST(least(127, greatest(-128, round(v * 256) - 128)) AS INTEGER)) AS q,
       list_transform(s, lambda v: (least(127, greatest(-128, round(v * 256) - 128)) + 128) / 256.0) AS restored
FROM w
"""
