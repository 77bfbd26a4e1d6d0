"""Positions and neighbourhoods inside ordered series, without one task per series.

A window partitioned only by a series key sends the whole series to one task, and
one device or camera can hold a third of all rows. These helpers number rows and
build sliding neighbourhoods in bounded blocks instead:

* ``with_position`` numbers the rows of each key 0..N-1 in a given order. Rows are
  cut into coarse buckets of the order key, rows are numbered within each
  (key, bucket), and bucket offsets come from a prefix sum over the small table of
  bucket sizes.
* ``with_halo`` assigns every positioned row to a fixed-size block and copies the
  rows that a neighbouring block needs (its halo), so any window of bounded reach can
  run partitioned by (key, block).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16384


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    pos: str = "pos",
) -> DataFrame:
    """Add ``pos``: the 0-based rank of each row within its key group in ``order``.

    ``bucket`` must be non-decreasing in ``order`` (for example ``floor(seq / 4096)``
    or the minute of a timestamp); it only bounds how many rows one task numbers.
    ``order`` must be a total order within a key (add a unique tie-breaker).
    """
    keys = list(keys)
    b = df.withColumn("_bk", bucket)
    sizes = b.groupBy(*keys, "_bk").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        *keys, "_bk", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_boff")
    )
    numbered = b.withColumn(
        "_brn", F.row_number().over(Window.partitionBy(*keys, "_bk").orderBy(*order)) - 1
    )
    return (
        numbered.join(offsets, on=[*keys, "_bk"], how="inner")
        .withColumn(pos, (F.col("_boff") + F.col("_brn")).cast("long"))
        .drop("_bk", "_brn", "_boff")
    )


def with_halo(
    df: DataFrame,
    pos: str,
    before: int,
    after: int = 0,
    block_rows: int | None = None,
) -> DataFrame:
    """Add ``block`` and ``is_halo``; rows near a block edge also appear, as halo
    rows, in the neighbouring blocks that need them.

    A window partitioned by (key, block), ordered by ``pos``, with a frame reaching
    at most ``before`` rows back and ``after`` rows ahead, sees exactly the rows it
    would see over the whole series; keep the rows with ``is_halo`` false.
    """
    block_rows = block_rows or BLOCK_ROWS
    if before >= block_rows or after >= block_rows:
        block_rows = max(before, after) + 1
    blk = F.floor(F.col(pos) / block_rows).cast("long")
    off = F.col(pos) - blk * block_rows
    copies = F.array(
        F.struct(blk.alias("block"), F.lit(False).alias("is_halo")),
        F.when(
            off >= block_rows - before, F.struct((blk + 1).alias("block"), F.lit(True).alias("is_halo"))
        ),
        F.when(off < after, F.struct((blk - 1).alias("block"), F.lit(True).alias("is_halo"))),
    )
    return (
        df.withColumn("_cp", F.explode(F.filter(copies, lambda c: c.isNotNull())))
        .withColumn("block", F.col("_cp.block"))
        .withColumn("is_halo", F.col("_cp.is_halo"))
        .drop("_cp")
        .filter(F.col("block") >= 0)
    )
