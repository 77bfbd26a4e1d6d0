"""Camera jobs over the ``camera_frames`` table: decoding, image statistics,
motion, frame timing, detections and the doorbell alerts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import detections as det
from sparkfold.operators import images as img
from sparkfold.operators import series
from sparkfold.session import work_dir
from sparkfold.sources.tables import read_table


def frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera frames, each ``frame_id`` once."""
    return read_table(spark, tables_dir, "camera_frames").dropDuplicates(["frame_id"])


def decode_frames(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded frames ``(frame_id, camera_id, ts, width, height, rgb)`` and the
    quarantine ``(frame_id, reason)``."""
    d = df.withColumn("_d", img.decode(F.col("data"), F.col("format"), F.col("width"), F.col("height")))
    ok = d.filter(F.col("_d.reason").isNull()).select(
        "frame_id", "camera_id", "ts", "width", "height", F.col("_d.rgb").alias("rgb"))
    bad = d.filter(F.col("_d.reason").isNotNull()).select("frame_id", F.col("_d.reason").alias("reason"))
    return ok, bad


def read_frames(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Decoded frames; with ``quarantine_dir``, undecodable frames are written
    there as ``(frame_id, reason)``."""
    ok, bad = decode_frames(frames(spark, tables_dir))
    if quarantine_dir is not None:
        bad.write.mode("overwrite").parquet(quarantine_dir)
    return ok


def read_frames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame ingestion with its quarantine table written below the checkpoint folder."""
    return read_frames(spark, tables_dir, quarantine_dir=work_dir(spark, "frame-quarantine"))


def channel_stats(spark: SparkSession, tables_dir: str, region=(0.0, 0.0, 1.0, 1.0)) -> DataFrame:
    ok = read_frames(spark, tables_dir)
    st = ok.select("frame_id", F.explode(img.channel_stats(F.col("rgb"), F.col("width"), F.col("height"), region)).alias("s"))
    return st.select("frame_id", "s.channel", "s.histogram", "s.mode", "s.mean", "s.std")


def otsu_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_frames(spark, tables_dir).select("frame_id", img.otsu_threshold(F.col("rgb")).alias("threshold"))


# Open (L, A, B) ranges of the default colour-coverage job (light, warm tones).
SKIN_BOUNDS = ((60.0, 250.0), (128.0, 170.0), (128.0, 175.0))


def color_coverage(spark: SparkSession, tables_dir: str, bounds=SKIN_BOUNDS) -> DataFrame:
    ok = read_frames(spark, tables_dir)
    n = img.color_coverage(F.col("rgb"), bounds)
    return ok.select("frame_id", n.alias("pixels_in"), "width", "height").select(
        "frame_id", "pixels_in", (F.col("pixels_in") / (F.col("width") * F.col("height"))).alias("share"))


def prepare_images(spark: SparkSession, tables_dir: str, size=(8, 8), color: str = "gray") -> DataFrame:
    ok = read_frames(spark, tables_dir)
    return ok.select("frame_id", "camera_id", img.prepare_image(F.col("rgb"), F.col("width"), F.col("height"),
                                                                size, color).alias("features"))


def motion_scores(spark: SparkSession, tables_dir: str, threshold: int = 20) -> DataFrame:
    ok = series.positioned(read_frames(spark, tables_dir), ["camera_id"], "ts", "frame_id")
    prev = series.with_previous(ok, ["camera_id"], ["rgb", "width", "height"])
    changed = img.motion_changed(F.col("rgb"), F.col("prev_rgb"), F.col("width"), F.col("height"),
                                 F.col("prev_width"), F.col("prev_height"), threshold)
    return prev.select("frame_id", "camera_id", changed.alias("changed"))


def camera_frame_rate(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    f = series.positioned(frames(spark, tables_dir).select("frame_id", "camera_id", "ts"), ["camera_id"], "ts", "frame_id")
    prev = series.with_previous(f, ["camera_id"], ["ts"])
    gap = F.floor((F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1000).cast("long")
    g = prev.withColumn("gap_ms", gap).withColumn(
        "fps", F.when(F.col("gap_ms") != 0, F.lit(1000.0) / F.col("gap_ms")))
    avg = series.growing_average(g, ["camera_id"], "gap_ms", n, "avg_gap_ms")
    return avg.select("frame_id", "camera_id", "ts", "gap_ms", "fps", "avg_gap_ms")


def running_detections(spark: SparkSession, tables_dir: str, min_score: float = 0.5) -> DataFrame:
    f = frames(spark, tables_dir).select(
        "frame_id", "camera_id", "ts",
        F.coalesce(F.exists("candidates", lambda c: c["score"] >= F.lit(min_score)), F.lit(False)).alias("detected"))
    ranked = series.positioned(f, ["camera_id"], "ts", "frame_id")
    out = series.running_count(ranked, ["camera_id"], "detected", "detections_so_far")
    return out.select("frame_id", "camera_id", "ts", "detected", "detections_so_far")


def suppress_overlaps(spark: SparkSession, tables_dir: str, iou: float = 0.3, inclusive: bool = False,
                      k: int | None = None) -> DataFrame:
    return det.suppress_overlaps(frames(spark, tables_dir), iou, inclusive, k)


def multiclass_detections(spark: SparkSession, tables_dir: str, mode: str = "per_class", iou: float = 0.5,
                          k: int = 10) -> DataFrame:
    return det.multiclass_detections(frames(spark, tables_dir), mode, iou, k)


def detect_faces(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept faces per frame, written to a detections table (``out_dir``, by default
    a folder below the checkpoint root) and read back."""
    kept = det.merge_scales(frames(spark, tables_dir))
    out_dir = out_dir or work_dir(spark, "detections")
    kept.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def detect_grid_faces(spark: SparkSession, tables_dir: str, min_score: float = 0.6) -> DataFrame:
    """Faces from the detector's raw grid output, for the frames that exist."""
    cells = read_table(spark, tables_dir, "detector_cells").filter(F.col("score") > F.lit(min_score).cast("float"))
    return det.grid_faces(cells, frames(spark, tables_dir).select("frame_id", "width", "height"))


def landmark_brightness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brightness of the frame under each landmark of every candidate face."""
    def points(c: Column, cand_no: Column) -> Column:
        placed = F.transform(F.sequence(F.lit(0), F.lit(4)), lambda k: F.struct(
            cand_no.alias("cand_no"), k.alias("point_no"), F.get(c["landmarks"], 2 * k).cast("double").alias("x"),
            F.get(c["landmarks"], 2 * k + 1).cast("double").alias("y")))
        return F.when(c["landmarks"].isNotNull(), placed).otherwise(F.slice(placed, 1, 0))

    f = frames(spark, tables_dir).withColumn("p", F.flatten(F.transform("candidates", points))).filter(F.size("p") > 0)
    levels = img.brightness_at(F.col("data"), F.col("format"), F.col("width"), F.col("height"), F.col("p.x"), F.col("p.y"))
    return f.select("frame_id", "p", levels.alias("brightness")).select(
        "frame_id", F.explode(F.arrays_zip("p", "brightness")).alias("z")).select("frame_id", "z.p.*", "z.brightness")


def refine_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = det.all_candidates(frames(spark, tables_dir), ["frame_id", "width", "height"])
    sq = det.square_and_clip(F.col("c"), F.col("width"), F.col("height"))
    return c.select("frame_id", "cand_no", sq["x1"].alias("x1"), sq["y1"].alias("y1"), sq["x2"].alias("x2"),
                    sq["y2"].alias("y2"))


def filter_frontal(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = det.all_candidates(frames(spark, tables_dir)).filter(F.col("c.landmarks").isNotNull())
    fr = c.select("frame_id", "cand_no", det.frontal(F.col("c.landmarks")).alias("f"))
    return fr.filter("f.keep").select("frame_id", "cand_no", "f.ratio", "f.angle", "f.scale")


def fit_alignment(spark: SparkSession, tables_dir: str, template=det.FACE_TEMPLATE) -> DataFrame:
    c = det.all_candidates(frames(spark, tables_dir)).filter(F.col("c.landmarks").isNotNull())
    t = det.fit_similarity(F.col("c.landmarks"), template)
    return c.select("frame_id", "cand_no", t["a"].alias("a"), t["b"].alias("b"), t["tx"].alias("tx"), t["ty"].alias("ty"))


UNSET, EXPIRED = -1, -2


def _simulate(t: np.ndarray, high: np.ndarray, entry: int, hold: int) -> tuple[list[int], int | None]:
    """Run the timer over one chunk from ``entry`` (UNSET, EXPIRED or a timer
    value); return the alert positions and the timer at the end (None = unset)."""
    timer: int | None
    if entry == UNSET:
        timer = None
    elif entry == EXPIRED:
        timer = -(1 << 62)
    else:
        timer = entry
    alerts = []
    for i in range(len(t)):
        if timer is None:
            timer = int(t[i])
        if high[i] and int(t[i]) - timer >= hold:
            alerts.append(i)
            timer = None
    return alerts, timer


def cooldown_alerts(df: DataFrame, threshold: int = 240, hold_seconds: float = 5.0,
                    key: str = "camera_id", chunk_seconds: float = 3600.0) -> DataFrame:
    """Alerts when ``person_score > threshold`` and the key's timer is at least
    ``hold_seconds`` old. The timer starts on the first frame and restarts on the
    frame after an alert, whatever its score.

    Exact and parallel over time chunks: the timer entering a chunk is either
    unset, expired (older than the hold before the chunk starts), or the time of a
    frame from the last ``hold`` before the chunk. Each chunk is solved for all of
    those entry states at once; a scan over the small table of chunk summaries
    picks each chunk's actual entry state; the chunks are then replayed with it.
    """
    hold = int(hold_seconds * 1_000_000)
    size = max(int(chunk_seconds * 1_000_000), hold)
    rows = df.filter(F.col("person_score").isNotNull()).select(
        key, "frame_id", "ts", F.unix_micros("ts").alias("t"), "person_score"
    ).withColumn("chunk", F.floor(F.col("t") / size).cast("long"))
    cands = rows.filter(F.col("t") - F.col("chunk") * size > size - hold).select(
        key, (F.col("chunk") + 1).alias("chunk"), F.col("t").alias("entry"))

    def exit_key(timer, chunk):
        if timer is None:
            return UNSET
        return int(timer) if timer > (chunk + 1) * size - hold else EXPIRED

    def summarize(frames: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if frames.empty:
            return pd.DataFrame(columns=[key, "chunk", "entry", "exit"])
        frames = frames.sort_values(["t", "frame_id"])
        t = frames["t"].to_numpy(dtype=np.int64)
        high = (frames["person_score"] > threshold).to_numpy()
        chunk = int(frames["chunk"].iloc[0])
        states = [UNSET, EXPIRED] + sorted(set(int(e) for e in entries["entry"]))
        out = []
        for e in states:
            _, timer = _simulate(t, high, e, hold)
            out.append((frames[key].iloc[0], chunk, e, exit_key(timer, chunk)))
        return pd.DataFrame(out, columns=[key, "chunk", "entry", "exit"])

    summary_schema = f"{key} string, chunk long, entry long, exit long"
    summaries = rows.groupBy(key, "chunk").cogroup(cands.groupBy(key, "chunk")).applyInPandas(
        summarize, summary_schema)

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        table = {(int(c), int(e)): int(x) for c, e, x in zip(pdf["chunk"], pdf["entry"], pdf["exit"])}
        state, prev, chosen = UNSET, None, []
        for c in sorted(set(int(c) for c in pdf["chunk"])):
            if state >= 0 and ((prev is not None and c != prev + 1) or (c, state) not in table):
                state = EXPIRED
            chosen.append((pdf[key].iloc[0], c, state))
            state, prev = table[(c, state)], c
        return pd.DataFrame(chosen, columns=[key, "chunk", "entry"])

    chosen = summaries.groupBy(key).applyInPandas(walk, f"{key} string, chunk long, entry long")

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["t", "frame_id"])
        alerts, _ = _simulate(pdf["t"].to_numpy(dtype=np.int64), (pdf["person_score"] > threshold).to_numpy(),
                              int(pdf["entry"].iloc[0]), hold)
        return pdf.iloc[alerts][[key, "frame_id", "ts", "person_score"]]

    return rows.join(chosen, [key, "chunk"]).groupBy(key, "chunk").applyInPandas(
        replay, f"{key} string, frame_id long, ts timestamp, person_score int")


def doorbell_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cooldown_alerts(frames(spark, tables_dir))




# DuckDB statements of the camera queries at their default parameters.
_CANDS = """
WITH f AS (SELECT DISTINCT ON (frame_id) * FROM camera_frames),
c AS (SELECT frame_id, width, height, unnest(candidates) AS c,
             unnest(range(0, len(candidates))) AS cand_no FROM f)
"""

REFINE_BOXES_SQL = _CANDS + """
, r AS (SELECT frame_id, CAST(cand_no AS INTEGER) AS cand_no, width, height,
               round(c.x1::DOUBLE) AS a1, round(c.y1::DOUBLE) AS b1,
               round(c.x2::DOUBLE) AS a2, round(c.y2::DOUBLE) AS b2 FROM c),
s AS (SELECT *, a2 - a1 + 1 AS w, b2 - b1 + 1 AS h, greatest(a2 - a1 + 1, b2 - b1 + 1) AS l FROM r),
n AS (SELECT *, greatest(round(greatest(0, a1) + 0.5 * (w - l)), 0) AS nx1,
             greatest(round(greatest(0, b1) + 0.5 * (h - l)), 0) AS ny1 FROM s)
SELECT frame_id, cand_no,
       CASE WHEN nx1 + l - 1 > width THEN width - l ELSE nx1 END AS x1,
       CASE WHEN ny1 + l - 1 > height THEN height - l ELSE ny1 END AS y1,
       CASE WHEN nx1 + l - 1 > width THEN width - 1 ELSE nx1 + l - 1 END AS x2,
       CASE WHEN ny1 + l - 1 > height THEN height - 1 ELSE ny1 + l - 1 END AS y2
FROM n
"""

FILTER_FRONTAL_SQL = _CANDS + """
, l AS (SELECT frame_id, CAST(cand_no AS INTEGER) AS cand_no, c.landmarks::DOUBLE[] AS m FROM c
        WHERE c.landmarks IS NOT NULL),
r AS (SELECT frame_id, cand_no, m,
             ((m[5] - m[1]) ^ 2 + (m[6] - m[2]) ^ 2) AS num, ((m[5] - m[3]) ^ 2 + (m[6] - m[4]) ^ 2) AS den FROM l)
SELECT frame_id, cand_no, num / den AS ratio,
       CASE WHEN m[3] <> m[1] THEN -atan((m[4] - m[2]) / (m[3] - m[1])) END AS angle,
       sqrt((m[3] - m[1]) ^ 2 + (m[4] - m[2]) ^ 2) / 16.5 AS scale
FROM r WHERE den <> 0 AND num / den > 0.49 AND num / den < 2.04
"""


def _alignment_sql(template=det.FACE_TEMPLATE) -> str:
    n = len(template)
    mu = sum(u for u, _ in template) / n
    mv = sum(v for _, v in template) / n
    xs = [f"m[{2 * i + 1}]" for i in range(n)]
    ys = [f"m[{2 * i + 2}]" for i in range(n)]
    mx = "(" + " + ".join(xs) + f") / {n}"
    my = "(" + " + ".join(ys) + f") / {n}"
    var = " + ".join(f"({x} - mx) ^ 2 + ({y} - my) ^ 2" for x, y in zip(xs, ys))
    cxu = " + ".join(f"({x} - mx) * ({u!r} - {mu!r})" for x, (u, _) in zip(xs, template))
    cyv = " + ".join(f"({y} - my) * ({v!r} - {mv!r})" for y, (_, v) in zip(ys, template))
    cxv = " + ".join(f"({x} - mx) * ({v!r} - {mv!r})" for x, (_, v) in zip(xs, template))
    cyu = " + ".join(f"({y} - my) * ({u!r} - {mu!r})" for y, (u, _) in zip(ys, template))
    return _CANDS + f"""
, l AS (SELECT frame_id, CAST(cand_no AS INTEGER) AS cand_no, c.landmarks::DOUBLE[] AS m FROM c
        WHERE c.landmarks IS NOT NULL),
mm AS (SELECT *, {mx} AS mx, {my} AS my FROM l),
st AS (SELECT frame_id, cand_no, mx, my, ({var}) / {n} AS d, ({cxu}) / {n} AS cxu, ({cyv}) / {n} AS cyv,
              ({cxv}) / {n} AS cxv, ({cyu}) / {n} AS cyu FROM mm),
ab AS (SELECT *, CASE WHEN d <> 0 THEN (cxu + cyv) / d END AS a, CASE WHEN d <> 0 THEN (cxv - cyu) / d END AS b FROM st)
SELECT frame_id, cand_no, a, b, {mu!r} - a * mx + b * my AS tx, {mv!r} - b * mx - a * my AS ty FROM ab
"""


FIT_ALIGNMENT_SQL = _alignment_sql()

CAMERA_FRAME_RATE_SQL = """
WITH f AS (SELECT DISTINCT frame_id, camera_id, ts FROM camera_frames),
g AS (SELECT *, CAST(floor((epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1000) AS BIGINT) AS gap_ms
      FROM f WINDOW w AS (PARTITION BY camera_id ORDER BY ts, frame_id))
SELECT frame_id, camera_id, ts, gap_ms, CASE WHEN gap_ms <> 0 THEN 1000.0 / gap_ms END AS fps,
       CAST(floor(sum(gap_ms) OVER w2 / count(gap_ms) OVER w2) AS BIGINT) AS avg_gap_ms
FROM g WINDOW w2 AS (PARTITION BY camera_id ORDER BY ts, frame_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

RUNNING_DETECTIONS_SQL = """
WITH f AS (SELECT DISTINCT ON (frame_id) frame_id, camera_id, ts,
                  coalesce(len(list_filter(candidates, lambda c: c.score >= 0.5)) > 0, false) AS detected
           FROM camera_frames)
SELECT frame_id, camera_id, ts, detected,
       CAST(sum(CASE WHEN detected THEN 1 ELSE 0 END) OVER (PARTITION BY camera_id ORDER BY ts, frame_id
                                                            ROWS UNBOUNDED PRECEDING) AS BIGINT) AS detections_so_far
FROM f
"""
