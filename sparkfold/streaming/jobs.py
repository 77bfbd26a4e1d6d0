"""Streaming jobs. Each takes a source folder of Parquet files (read oldest first,
as arrival order), a sink folder and a checkpoint folder, runs over everything
available now, and returns the sink read back as a batch DataFrame. A micro-batch takes
one file, or ``files_per_batch`` where a job has it.

Late data: jobs over sensor samples declare an event-time watermark whose delay covers
the lateness the feed promises, so a row is judged only once all rows that can belong
with it have arrived; results are emitted once, after the watermark passes them. Score
smoothing, consensus labels and doorbell alerts take rows however late and correct what
they have written (see ``replay``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.operators import vectors as vec
from sparkfold.operators.sequence import with_position
from sparkfold.operators.series import consensus
from sparkfold.operators.signals import array_stats, moments
from sparkfold.plans.model_jobs import score_windows
from sparkfold.plans.score_jobs import READING_VALUES, reading
from sparkfold.sources.tables import SCHEMAS
from sparkfold.streaming import frames, replay
from sparkfold.streaming.core import (
    all_saved,
    gather,
    keep_after_watermark,
    read_stream,
    run_batches,
    run_to_sink,
    save,
    saved,
)

SENSOR_DELAY = "7 hours"
#: Samples of a series wait for the watermark in stretches of about this much time.
STRETCH_MICROS = 60_000_000
#: Time that is evaluated again as a whole when a late window or frame falls in it.
CHUNK_SECONDS, FRAME_CHUNK_SECONDS = 300, 3600
#: A timer set so long ago that its time is up for any frame.
EXPIRED = -(2**62)


def telemetry(spark: SparkSession, source: str, sink: str, checkpoint: str,
              metrics: Sequence[str] = ("humidity", "temperature"), files_per_batch: int = 1) -> DataFrame:
    """Readings ``(device_id, seq, ts)`` with every listed metric present and
    valid, one row per metric; failed readings are dropped whole."""
    metrics = list(metrics)
    s = read_stream(spark, source, SCHEMAS["sensor_samples"], files_per_batch).withWatermark("ts", SENSOR_DELAY)
    s = keep_after_watermark(s, F.col("metric").isin(metrics), "ts")
    grouped = s.groupBy("device_id", "seq", "ts").agg(
        F.sort_array(F.collect_list(F.struct("sample_id", "metric", "value"))).alias("_rows"))
    rows = F.filter("_rows", lambda x, i: (i == 0) | (F.element_at("_rows", i)["sample_id"] != x["sample_id"]))
    def good(x):
        return x["value"].isNotNull() & ~F.isnan(x["value"])

    def has(metric: str):
        return lambda x: x["metric"] == metric

    ok = F.lit(True)
    for m in metrics:
        ok = ok & F.exists(rows, has(m))
    ok = ok & F.forall(rows, good)
    kept = grouped.select("device_id", "seq", "ts", rows.alias("_r")).filter(ok).select(
        "device_id", "seq", "ts", F.explode("_r").alias("x")).select(
        "device_id", "seq", "ts", "x.metric", "x.value")
    run_to_sink(kept, sink, checkpoint)
    return spark.read.parquet(sink)


STATS = ("device_id string, metric string, window_start timestamp, window_end timestamp, n bigint, mean double, "
         "min double, max double, rms double, std double, skewness double, kurtosis double")


def window_stats(spark: SparkSession, source: str, sink: str, checkpoint: str, size: str = "2 seconds",
                 slide: str = "1 second", axes: Sequence[str] = ("acc_x", "acc_y", "acc_z"),
                 files_per_batch: int = 1) -> DataFrame:
    """Sliding-window statistics per device and axis, each window written once after the watermark
    passes its end. Samples wait in stretches of time that hold every window starting in them whole."""
    origin = F.timestamp_seconds(F.lit(0))
    width, step = spark.range(1).select(*[F.unix_micros(origin + F.expr(f"interval '{d}'")) for d in (size, slide)]).first()
    stretch = -(-STRETCH_MICROS // step) * step
    s = read_stream(spark, source, SCHEMAS["sensor_samples"], files_per_batch).withWatermark("ts", SENSOR_DELAY)
    s = keep_after_watermark(s, F.col("metric").isin(list(axes)) & F.col("value").isNotNull() & ~F.isnan("value"), "ts")
    s = gather(s, ["device_id", "metric"], "ts", ["sample_id", "ts", "value"], f"{stretch} microseconds",
               f"{stretch + width - step} microseconds")

    def handle(batch: DataFrame, batch_id: int) -> None:
        samples = batch.select("device_id", "metric", "start", F.inline("rows"))
        windows = samples.select("*", F.window("ts", size, slide).alias("w")).where(
            F.unix_micros("w.start").between(F.col("start"), F.col("start") + stretch - 1))
        stats = windows.groupBy("device_id", "metric", "w").agg(*moments())
        save(spark, stats.select("device_id", "metric", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                 "n", "mean", "min", "max", "rms", "std", "skewness", "kurtosis"), sink, batch_id)

    run_batches(s, handle, checkpoint)
    return all_saved(spark, sink, STATS)


def score_smoothing(spark: SparkSession, source: str, sink: str, checkpoint: str, n: int = 2) -> DataFrame:
    """Moving average of classifier scores per device with a fixed divisor ``n``. Windows may arrive in
    any order, however late and more than once; the averages that one changes are corrected."""

    def smooth(rows, carry, end):
        window, results = carry or [], []
        for t, number, scores in rows:
            window = [*window, scores][-n:]
            results.append((number, t, [sum(map(float, values)) / n for values in zip(*window, strict=True)]))
        return results, window[1 - n :] if n > 1 else []

    s = read_stream(spark, source, SCHEMAS["window_scores"])
    replay.run(s, "device_id", "window_end", "score_id", {"scores": "array<float>"}, smooth, "array<array<float>>",
               "score_id: bigint, t: bigint, smoothed: array<double>", CHUNK_SECONDS, sink, checkpoint)
    return replay.current(spark, sink, "score_id", F.col("key").alias("device_id"),
                          F.timestamp_micros("t").alias("window_end"), "smoothed")


def vote(history: list[str], n: int, min_same: int, default: str = "uncertain") -> str:
    counts = {v: history.count(v) for v in READING_VALUES}
    counts[default] += n - len(history)
    best = max(READING_VALUES, key=lambda v: (counts[v], -READING_VALUES.index(v)))
    return best if counts[best] >= min_same else default


def consensus_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, n: int = 10,
                     min_same: int = 7) -> DataFrame:
    """Consensus labels per device over the last ``n`` readings. Windows may arrive in any order,
    however late and more than once; the labels that one changes are corrected."""

    def label(rows, carry, end):
        history, results = carry or [], []
        for t, number, read in rows:
            history = [*history, read][-n:]
            results.append((number, t, read, vote(history, n, min_same)))
        return results, history[1 - n :] if n > 1 else []

    s = read_stream(spark, source, SCHEMAS["window_scores"])
    s = s.withColumn("reading", reading(F.col("scores"), F.col("anomaly")))
    replay.run(s, "device_id", "window_end", "score_id", {"reading": "string"}, label, "array<string>",
               "score_id: bigint, t: bigint, reading: string, label: string", CHUNK_SECONDS, sink, checkpoint)
    return replay.current(spark, sink, "score_id", F.col("key").alias("device_id"),
                          F.timestamp_micros("t").alias("window_end"), "reading", "label")


FRAMES = "device_id string, metric string, frame_no int, start_seq bigint, values array<double>, ts timestamp"


def _new_frames(spark: SparkSession, batch: DataFrame, batch_id: int, checkpoint: str, length: int,
                stride: int) -> DataFrame:
    """The frames that a batch of gathered samples completes; the samples left over are saved."""
    stretches = save(spark, batch, f"{checkpoint}/samples", batch_id)
    leftover = saved(spark, f"{checkpoint}/leftover", batch_id, frames.LEFTOVER)
    found, left = frames.cut(stretches, leftover, length, stride)
    save(spark, left, f"{checkpoint}/leftover", batch_id)
    return found


def _series_samples(spark: SparkSession, source: str, axes: Sequence[str], files_per_batch: int) -> DataFrame:
    """Valid samples of the listed axes, gathered by series and stretch of time."""
    s = read_stream(spark, source, SCHEMAS["sensor_samples"], files_per_batch).withWatermark("ts", SENSOR_DELAY)
    s = keep_after_watermark(s, F.col("metric").isin(list(axes)) & F.col("value").isNotNull() & ~F.isnan("value"), "ts")
    return gather(s, frames.SERIES, "ts", frames.SAMPLE, f"{STRETCH_MICROS} microseconds")


def signal_frames(spark: SparkSession, source: str, sink: str, checkpoint: str, length: int = 100,
                  stride: int = 50, axes: Sequence[str] = ("acc_x", "acc_y", "acc_z"),
                  files_per_batch: int = 1) -> DataFrame:
    """Complete frames of each motion series (version 2, no padding), each written once, after the
    watermark has passed its samples. The samples that a series' next frames need are saved with each
    batch. ``ts`` is the time of a frame's last sample."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        save(spark, _new_frames(spark, batch, batch_id, checkpoint, length, stride), sink, batch_id)

    run_batches(_series_samples(spark, source, axes, files_per_batch), handle, checkpoint)
    return all_saved(spark, sink, FRAMES)


def match_stream(spark: SparkSession, source: str, gallery: DataFrame, sink: str, checkpoint: str,
                 threshold: float = 0.55, files_per_batch: int = 1) -> DataFrame:
    """Label each arriving probe embedding with a gallery identity or ``unknown``.

    Each micro-batch is matched against the static gallery (block-wise, see
    ``vectors.match_gallery``) and written to ``sink/batch=<id>`` in overwrite
    mode, so a replayed batch replaces its own output instead of adding to it.
    """
    faces = read_stream(spark, source, SCHEMAS["face_vectors"], files_per_batch)
    probes = faces.filter(F.col("person").isNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        p = vec.usable(batch)
        matched = vec.match_gallery(p, gallery, threshold)
        out = p.select("vec_id", "camera_id", "captured_at").join(matched, "vec_id").select(
            "vec_id", "camera_id", "captured_at", F.coalesce("person", F.lit("unknown")).alias("identity"), "score")
        out.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    run_batches(probes, handle, checkpoint)
    return all_saved(spark, sink, "vec_id long, camera_id string, captured_at timestamp, identity string, score double")


AXIS_FRAMES = "device_id string, frame_no int, axes array<struct<metric: string, start_seq: bigint, ts: timestamp, stats: array<double>>>"
READINGS = "device_id string, frame_no int, start_seq bigint, ts timestamp, best_label string, reading string, new boolean"


def continuous_classification(spark: SparkSession, source: str, sink: str, checkpoint: str, layers,
                              length: int = 100, stride: int = 50, n: int = 10, min_same: int = 7,
                              confidence: float = 0.8, axes: Sequence[str] = ("acc_x", "acc_y", "acc_z"),
                              files_per_batch: int = 1) -> DataFrame:
    """Samples in, labels out: per device, frames of each axis (as in
    ``signal_frames``), the statistics block of each complete frame on all axes, the
    model's best label (a reading when it scores at least ``confidence``), and the
    consensus of the last ``n`` readings. Saved with each batch: the samples left over,
    frames that still lack an axis, and each device's last readings."""
    axes = list(axes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = _new_frames(spark, batch, batch_id, checkpoint, length, stride).select(
            "device_id", "frame_no", "metric", "start_seq", "ts", F.array(*array_stats(F.col("values"))).alias("stats"))
        waiting = saved(spark, f"{checkpoint}/frames", batch_id, AXIS_FRAMES).where(F.size("axes") < len(axes))
        parts = found.unionByName(waiting.select("device_id", "frame_no", F.inline("axes")))
        by_frame = save(spark, parts.groupBy("device_id", "frame_no").agg(
            F.collect_list(F.struct("metric", "start_seq", "ts", "stats")).alias("axes")), f"{checkpoint}/frames", batch_id)

        stats = F.map_from_entries(F.transform("axes", lambda x: F.struct(x["metric"], x["stats"])))
        whole = by_frame.where((F.size("axes") == len(axes)) & (F.size(F.array_distinct("axes.start_seq")) == 1)).select(
            "device_id", "frame_no", F.col("axes.start_seq")[0].alias("start_seq"), F.array_max("axes.ts").alias("ts"),
            F.concat(*[stats[axis] for axis in axes]).alias("features"))
        sure = F.when(F.col("best_score") >= confidence, F.col("best_label")).otherwise("uncertain")
        read = score_windows(whole, layers).select(
            "device_id", "frame_no", "start_seq", "ts", "best_label", sure.alias("reading"), F.lit(True).alias("new"))

        latest = Window.partitionBy("device_id").orderBy(F.desc("frame_no"))
        before = saved(spark, f"{checkpoint}/readings", batch_id, READINGS).withColumn("_age", F.row_number().over(latest))
        before = before.where(F.col("_age") < n).drop("_age").withColumn("new", F.lit(False))
        readings = save(spark, read.unionByName(before), f"{checkpoint}/readings", batch_id)
        positioned = with_position(readings, ["device_id"], [F.col("frame_no")], F.floor(F.col("frame_no") / 4096))
        labelled = consensus(positioned, ["device_id"], "reading", READING_VALUES, n, min_same)
        save(spark, labelled.where("new").drop("new", "pos"), sink, batch_id)

    run_batches(_series_samples(spark, source, axes, files_per_batch), handle, checkpoint)
    return all_saved(spark, sink, READINGS.replace("new boolean", "label string"))


def doorbell(spark: SparkSession, source: str, sink: str, checkpoint: str, threshold: int = 240,
             hold_seconds: float = 5.0) -> DataFrame:
    """Cooldown alerts per camera as a stream: an alert is written with the batch that brings its frame.
    The camera's timer is saved with each hour of frames, so a late frame replays its own hour and only
    as many after it as the timer changes; alerts that no longer hold are withdrawn."""
    hold = int(hold_seconds * 1_000_000)

    def watch(rows, timer, end):
        results = []
        for t, number, score in rows:
            timer = t if timer is None else timer
            if score > threshold and t - timer >= hold:
                results.append((number, t, score))
                timer = None
        # Once the time is up for every later frame, it doesn't matter when the timer was set.
        return results, EXPIRED if timer is not None and timer <= end - hold else timer

    s = read_stream(spark, source, SCHEMAS["camera_frames"]).where("person_score is not null")
    replay.run(s, "camera_id", "ts", "frame_id", {"person_score": "int"}, watch, "bigint",
               "frame_id: bigint, t: bigint, person_score: int", FRAME_CHUNK_SECONDS, sink, checkpoint)
    return replay.current(spark, sink, F.col("key").alias("camera_id"), "frame_id",
                          F.timestamp_micros("t").alias("ts"), "person_score")
