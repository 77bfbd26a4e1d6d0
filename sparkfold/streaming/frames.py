"""Frames of sample series that arrive as a stream.

Samples wait in the stream's state in stretches of a series' event time (see ``core.gather``), so a
series that holds many samples is spread over many state rows and tasks. Once the watermark has passed
a stretch, its samples are final. Each micro-batch cuts the frames that they complete; the samples that
later frames still need are saved with the batch, for the next one to take up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.operators.signals import frame_signal

SERIES = ["device_id", "metric"]
#: What is known of a sample, in the order that sorts a series.
SAMPLE = ["ts", "seq", "sample_id", "value"]
STRETCH = "device_id string, metric string, start bigint, n int, rows array<struct<ts: timestamp, seq: bigint, sample_id: bigint, value: double>>"
#: Samples left over from earlier batches, with the number of the frame that they begin and how many
#: samples must pass before it does (only with strides longer than a frame).
LEFTOVER = f"{STRETCH}, frame bigint, gap bigint"
#: Leftover samples stand before every stretch.
FIRST = -(2**62)


def cut(stretches: DataFrame, leftover: DataFrame, length: int, stride: int) -> tuple[DataFrame, DataFrame]:
    """The frames ``(device_id, metric, frame_no, start_seq, values, ts)`` that new ``stretches`` complete, and
    the samples left over. ``ts`` is the time of a frame's last sample."""
    stretches = leftover.unionByName(stretches, allowMissingColumns=True)
    series = Window.partitionBy(*SERIES)
    earlier = series.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.coalesce(F.max("gap").over(series), F.lit(0))
    places = stretches.select(
        *SERIES, "start", F.coalesce(F.max("frame").over(series), F.lit(0)).alias("frame"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - gap).alias("at"), (F.sum("n").over(series) - gap).alias("total"))
    places = places.withColumn("done", F.greatest(F.lit(0), F.floor((F.col("total") - length) / stride) + 1))
    placed = stretches.select(*SERIES, "start", "n", "rows").join(places, [*SERIES, "start"])

    samples = placed.select(*SERIES, "frame", "at", F.posexplode("rows").alias("i", "sample")).select(
        *SERIES, "frame", (F.col("at") + F.col("i")).alias("pos"), "sample.seq", F.struct("sample.value", "sample.ts").alias("value"))
    frames = frame_signal(samples.where("pos >= 0"), [*SERIES, "frame"], length, stride).select(
        *SERIES, (F.col("frame") + F.col("frame_no")).cast("int").alias("frame_no"), "start_seq",
        F.col("values.value").alias("values"), F.element_at("values", -1)["ts"].alias("ts"))

    used = F.greatest(F.lit(0), F.col("done") * stride - F.col("at")).cast("int")
    rest = F.when(used < F.col("n"), F.slice("rows", used + 1, F.col("n"))).otherwise(F.slice("rows", 1, 0))
    left = placed.groupBy(*SERIES).agg(
        F.sort_array(F.flatten(F.collect_list(rest))).alias("rows"), F.max(F.col("frame") + F.col("done")).alias("frame"),
        F.max(F.greatest(F.lit(0), F.col("done") * stride - F.col("total"))).alias("gap"))
    return frames, left.select(*SERIES, F.lit(FIRST).alias("start"), F.size("rows").alias("n"), "rows", "frame", "gap")
