"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """A Parquet file stream with a declared schema, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(path))


def run_to_sink(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", fmt: str = "parquet") -> None:
    """Run a stream over everything available now into a file sink. The file sink
    and the checkpoint together make the output exactly-once across restarts."""
    q = (df.writeStream.format(fmt).outputMode(mode).option("path", sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def run_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a stream over everything available now through ``handle(batch, id)``."""
    q = (df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def gather(rows: DataFrame, keys: Sequence[str], time: str, fields: Sequence[str], stretch: str,
           reach: str | None = None) -> DataFrame:
    """The rows of each key and stretch of event time as one row ``(keys, start, n, rows)``, passed on
    once, after the watermark has passed the stretch. Its ``rows`` are sorted by ``fields``; copies of a
    row count once.

    ``start`` is in microseconds. With ``reach``, a stretch also holds what follows it, up to ``reach``
    after its start. A key with many rows is spread over its stretches, so no task gets all of them.
    """
    found = rows.groupBy(*keys, F.window(time, reach or stretch, stretch).alias("_w")).agg(
        F.collect_set(F.struct(*fields)).alias("rows"))
    return found.select(*keys, F.unix_micros("_w.start").alias("start"), F.size("rows").alias("n"),
                        F.sort_array("rows").alias("rows"))


def saved(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` has saved in ``folder``; nothing before the first one."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch={batch_id - 1}")


def save(spark: SparkSession, df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write a batch's rows and read them back. A batch that runs again replaces its own rows."""
    path = f"{folder}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def all_saved(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all batches in ``folder``."""
    try:
        return spark.read.parquet(folder).drop("batch")
    except AnalysisException as error:  # no batch has arrived yet
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def keep_after_watermark(df: DataFrame, cond: F.Column, event_time: str) -> DataFrame:
    """Filter that stays above the watermark: every arriving row, even one the job
    then discards, moves event time forward. (A plain filter on other columns
    would be pushed below the watermark and into the scan.)"""
    return df.filter(F.when(F.col(event_time).isNotNull(), cond).otherwise(F.lit(False)))
