"""Stream state that takes rows in any order and corrects results already written.

Each key's rows are kept in time order, cut into chunks of time. With every chunk the state holds what
the job carries from its last row into the next chunk: the last readings, or a running timer. A late
row is put in its place, its chunk is evaluated again, and so are the chunks after it, until one is
entered with the same carry as before. So no row is ever too late, and a batch costs as much as the
chunks that it touches, however long the key's history.

The results of a chunk are written as a whole with a growing revision; ``current`` reads the latest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sparkfold.streaming.core import run_to_sink

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Takes a chunk's rows in order, the carry and the chunk's end; returns its results and the new carry.
Evaluate = Callable[[list[tuple], Any, int], tuple[list[tuple], Any]]


def _plain(column: pd.Series) -> list:
    """The values without numpy types, which the state can't hold."""
    return [value.tolist() if hasattr(value, "tolist") else value for value in column.tolist()]


class Replay(StatefulProcessor):
    """Rows are (t, id, *fields), with t in microseconds; of rows with the same t and id one counts."""

    def __init__(self, evaluate: Evaluate, size: int, fields: str, carry: str):
        self.evaluate, self.size = evaluate, size
        self.schema = f"rows array<struct<t: bigint, id: bigint, {fields}>>, entry {carry}, exit {carry}, revision bigint"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.chunks = handle.getMapState("chunks", "chunk bigint", self.schema)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        new: dict[int, dict[tuple[int, int], tuple]] = {}
        for frame in rows:
            for row in zip(*(_plain(frame[name]) for name in frame.columns[1:]), strict=True):
                new.setdefault(row[0] // self.size, {})[row[:2]] = row
        known = {chunk for (chunk,) in self.chunks.keys()}
        order = sorted(known | set(new))
        written, before, carry = [], None, None
        for place, chunk in enumerate(order):
            follows = place > 0 and order[place - 1] == before
            if chunk not in new and not follows:
                continue
            stored, entry, leaves, revision = self.chunks.getValue((chunk,)) if chunk in known else ([], None, None, 0)
            if not follows:
                carry = self.chunks.getValue((order[place - 1],))[2] if place else None
            if chunk not in new and entry == carry:
                continue
            merged = {tuple(row)[:2]: tuple(row) for row in stored}
            late = new.get(chunk, {}).keys() - merged.keys()
            if stored and not late and entry == carry:
                continue  # only repeats
            merged |= {at: new[chunk][at] for at in late}
            ordered = [merged[at] for at in sorted(merged)]
            results, leaves = self.evaluate(ordered, carry, (chunk + 1) * self.size)
            self.chunks.updateValue((chunk,), (ordered, carry, leaves, revision + 1))
            written.append((key[0], chunk, revision + 1, results))
            before, carry = chunk, leaves
        if written:
            yield pd.DataFrame(written, columns=["key", "chunk", "revision", "results"])

    def close(self) -> None:
        pass


@contextmanager
def _state_in_rocks_db(spark: SparkSession) -> Iterator[None]:
    """Queries that start inside keep their state in RocksDB, which this kind of state needs."""
    previous = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, previous)


def run(
    rows: DataFrame,
    key: str,
    time: str,
    number: str,
    fields: dict[str, str],
    evaluate: Evaluate,
    carry: str,
    results: str,
    size: int,
    sink: str,
    checkpoint: str,
) -> None:
    """Evaluate a stream per ``key`` in (``time``, ``number``) order over everything available now.

    ``fields`` names the other columns that ``evaluate`` needs, with their types; ``carry`` is the type
    of what it carries on (None at the start), ``results`` the fields of its results, and ``size`` the
    seconds in a chunk. Chunks of results go to the folder ``sink``. After a restart from
    ``checkpoint`` none is lost or written twice.
    """
    declared = ", ".join(f"{name}: {kind}" for name, kind in fields.items())
    processor = Replay(evaluate, size * 1_000_000, declared, carry)
    thin = rows.select(F.col(key).alias("key"), F.unix_micros(time).alias("t"), F.col(number).alias("id"), *fields)
    out = thin.groupBy("key").transformWithStateInPandas(
        processor,
        f"key string, chunk bigint, revision bigint, results array<struct<{results}>>",
        outputMode="Append",
        timeMode="None",
    )
    with _state_in_rocks_db(rows.sparkSession):
        run_to_sink(out, sink, checkpoint)


def current(spark: SparkSession, sink: str, *columns: Column | str) -> DataFrame:
    """The results as they stand: those of each chunk's latest revision. ``columns`` may use ``key``."""
    latest = spark.read.parquet(sink).groupBy("key", "chunk").agg(F.max_by("results", "revision").alias("results"))
    return latest.select("key", F.explode("results").alias("result")).select("key", "result.*").select(*columns)
