"""Ordered-series operators over keyed event tables: moving averages with fixed
or growing divisors, vote-based consensus labels, gaps and frame rates, running
counts, and neighbours. All of them run on (key, block) partitions with halos
(see ``sequence``), so one busy device is spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.operators import sequence
from sparkfold.operators.sequence import with_halo, with_position


def positioned(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str,
               bucket_seconds: int = 3600) -> DataFrame:
    """Add ``pos``: the place of each row within its key in ``(ts, tiebreak)`` order."""
    return with_position(df, keys, [F.col(ts), F.col(tiebreak)],
                         F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds))


def _framed(df: DataFrame, keys: Sequence[str], before: int, after: int = 0):
    h = with_halo(df, "pos", before=before, after=after)
    w = Window.partitionBy(*keys, "block").orderBy("pos")
    return h, w


def fixed_moving_average(df: DataFrame, keys: Sequence[str], col: str, n: int, width: int,
                         out: str = "smoothed") -> DataFrame:
    """Element-wise sum of the last ``n`` arrays (this row included) divided by
    ``n``; rows before the first count as zeros. Needs ``pos``."""
    h, w = _framed(df, keys, n - 1)
    frame = w.rowsBetween(-(n - 1), 0)
    parts = [F.sum(F.element_at(col, j + 1).cast("double")).over(frame) / F.lit(float(n)) for j in range(width)]
    return h.withColumn(out, F.array(*parts)).filter(~F.col("is_halo")).drop("block", "is_halo")


def growing_average(df: DataFrame, keys: Sequence[str], col: str, n: int, out: str) -> DataFrame:
    """``floor(sum / count)`` of the non-NULL values among the last ``n`` rows; the
    divisor grows during warm-up. Needs ``pos``."""
    h, w = _framed(df, keys, n - 1)
    frame = w.rowsBetween(-(n - 1), 0)
    avg = F.floor(F.sum(col).over(frame) / F.count(col).over(frame))
    return h.withColumn(out, F.when(F.count(col).over(frame) > 0, avg).cast("long")).filter(
        ~F.col("is_halo")).drop("block", "is_halo")


def with_previous(df: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``cols`` (NULL on a key's first row). Needs ``pos``."""
    h, w = _framed(df, keys, 1)
    for c in cols:
        h = h.withColumn(prefix + c, F.lag(c).over(w))
    return h.filter(~F.col("is_halo")).drop("block", "is_halo")


def consensus(df: DataFrame, keys: Sequence[str], reading: str, values: Sequence[str],
              n: int = 10, min_same: int = 7, default: str = "uncertain", out: str = "label") -> DataFrame:
    """Most frequent of the last ``n`` readings when it occurs ``min_same`` times,
    else ``default``. Missing history counts as ``default``; ties go to the earlier
    entry of ``values``. Needs ``pos``."""
    h, w = _framed(df, keys, n - 1)
    frame = w.rowsBetween(-(n - 1), 0)
    seen = F.count(F.lit(1)).over(frame)
    cands = []
    for i, v in enumerate(values):
        cnt = F.sum((F.col(reading) == F.lit(v)).cast("int")).over(frame)
        if v == default:
            cnt = cnt + (F.lit(n) - seen)
        cands.append(F.struct(cnt.alias("c"), F.lit(-i).alias("o"), F.lit(v).alias("v")))
    top = F.array_max(F.array(*cands))
    label = F.when(top["c"] >= min_same, top["v"]).otherwise(F.lit(default))
    return h.withColumn(out, label).filter(~F.col("is_halo")).drop("block", "is_halo")


def running_count(df: DataFrame, keys: Sequence[str], flag: str, out: str) -> DataFrame:
    """Running number of rows with ``flag`` true, in ``pos`` order, per key.

    Counts per block are prefix-summed over the small block table and added to the
    running count within each block, so the running total never needs one task
    per key.
    """
    blk = F.floor(F.col("pos") / sequence.BLOCK_ROWS)
    b = df.withColumn("_blk", blk)
    per_block = b.groupBy(*keys, "_blk").agg(F.sum(F.col(flag).cast("long")).alias("_bs"))
    prior = per_block.withColumn("_before", F.coalesce(F.sum("_bs").over(
        Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.sum(F.col(flag).cast("long")).over(
        Window.partitionBy(*keys, "_blk").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    return b.withColumn("_within", within).join(prior.drop("_bs"), [*keys, "_blk"]).withColumn(
        out, F.col("_before") + F.col("_within")).drop("_blk", "_within", "_before")


