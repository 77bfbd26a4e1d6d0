"""Relational queries over question/choice/ballot tables: publish-time filters,
top-n, searches, date facets, parent/child joins, vote tallies and deletes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.sequence import with_position


def utc(value: dt.datetime | str) -> dt.datetime:
    """An aware UTC datetime; naive values and strings are read as UTC."""
    v = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)
    return v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)


def _ts(now: dt.datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.lit(utc(now)).cast("timestamp")


def published_as_of(df: DataFrame, now, ts: str = "pub_date", key: str | None = None,
                    key_value=None) -> DataFrame:
    """Rows with ``ts <= now``; with ``key_value``, only that row (none if it is
    scheduled after ``now`` or unknown)."""
    out = df.filter(F.col(ts) <= _ts(now))
    if key is not None and key_value is not None:
        out = out.filter(F.col(key) == F.lit(key_value))
    return out


def latest_published(df: DataFrame, now, ts: str = "pub_date", k: int = 5,
                     tiebreak: str = "question_id") -> DataFrame:
    """The ``k`` newest rows that are not in the future, newest first."""
    return published_as_of(df, now, ts).orderBy(F.col(ts).desc(), F.col(tiebreak)).limit(k)


def flag_recent(df: DataFrame, now, ts: str = "pub_date",
                span: dt.timedelta = dt.timedelta(days=1), out: str = "recent") -> DataFrame:
    """``now - span <= ts <= now``, both ends inclusive."""
    end = _ts(now)
    start = _ts(utc(now) - span)
    return df.withColumn(out, F.col(ts).between(start, end))


def search_rows(df: DataFrame, cols: Sequence[str], query: str) -> DataFrame:
    """Rows where every white-space separated term of ``query`` occurs in some of
    ``cols``, ignoring case."""
    cond = F.lit(True)
    for term in query.split():
        needle = F.lower(F.lit(term))
        hit = F.lit(False)
        for c in cols:
            hit = hit | F.coalesce(F.instr(F.lower(F.col(c)), needle) > 0, F.lit(False))
        cond = cond & hit
    return df.filter(cond)


PERIODS = ("today", "past_7_days", "this_month", "this_year")


def period_bounds(period: str, now) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC range ``[from, to)`` of a date facet."""
    now = utc(now)
    day = now.replace(hour=0, minute=0, second=0, microsecond=0)
    if period == "today":
        return day, day + dt.timedelta(days=1)
    if period == "past_7_days":
        return day - dt.timedelta(days=7), day + dt.timedelta(days=1)
    if period == "this_month":
        first = day.replace(day=1)
        nxt = (first.replace(year=first.year + 1, month=1) if first.month == 12
               else first.replace(month=first.month + 1))
        return first, nxt
    if period == "this_year":
        first = day.replace(month=1, day=1)
        return first, first.replace(year=first.year + 1)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def filter_period(df: DataFrame, period: str, now, ts: str = "pub_date") -> DataFrame:
    lo, hi = period_bounds(period, now)
    return df.filter((F.col(ts) >= _ts(lo)) & (F.col(ts) < _ts(hi)))


def poll_results(questions: DataFrame, choices: DataFrame) -> DataFrame:
    """Each question with each of its choices; childless questions appear once."""
    return questions.select("question_id", "question_text").join(
        choices.select("question_id", "choice_id", "choice_text", "votes"),
        on="question_id",
        how="left",
    )


BALLOT_REASONS = ("no_choice", "unknown_choice", "wrong_question")


def validate_ballots(choices: DataFrame, ballots: DataFrame) -> DataFrame:
    """Distinct ballots with ``reason`` NULL when valid, else the first failed check."""
    once = ballots.dropDuplicates(["ballot_id"])
    owner = choices.select("choice_id", F.col("question_id").alias("_owner"))
    joined = once.join(owner, on="choice_id", how="left")
    reason = (
        F.when(F.col("choice_id").isNull(), F.lit("no_choice"))
        .when(F.col("_owner").isNull(), F.lit("unknown_choice"))
        .when(F.col("_owner") != F.col("question_id"), F.lit("wrong_question"))
    )
    return joined.withColumn("reason", reason).drop("_owner")


def tally_votes(choices: DataFrame, valid_ballots: DataFrame) -> DataFrame:
    """Stored votes plus one per valid ballot, for every choice."""
    added = valid_ballots.groupBy("choice_id").agg(F.count(F.lit(1)).alias("added"))
    return (
        choices.select("choice_id", "question_id", F.col("votes").alias("votes_before"))
        .join(added, on="choice_id", how="left")
        .withColumn("added", F.coalesce(F.col("added"), F.lit(0)).cast("long"))
        .withColumn("votes", (F.col("votes_before") + F.col("added")).cast("long"))
    )


def cascade_delete(parents: DataFrame, children: DataFrame, doomed: DataFrame,
                   key: str) -> tuple[DataFrame, DataFrame]:
    """Remove the ``doomed`` parents (a frame of ``key``) and their children."""
    gone = doomed.select(key).distinct()
    return (parents.join(gone, on=key, how="left_anti"),
            children.join(gone, on=key, how="left_anti"))


def count_by(df: DataFrame, col: str, distinct: str | None = None) -> DataFrame:
    """Rows (or distinct ``distinct`` values) per category, ranked largest first,
    ties by category. The rank is numbered in bounded buckets, not in one task."""
    n = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    counts = df.groupBy(col).agg(n.alias("n"))
    ranked = with_position(
        counts.withColumn("_k", F.lit(0)), ["_k"], [F.col("n").desc(), F.col(col)],
        F.struct((-F.col("n")).alias("a"), F.floor(F.col(col) / (1 << 20)).alias("b")),
        pos="rank",
    )
    return ranked.select(col, "n", (F.col("rank") + 1).alias("rank"))


def neighbors(df: DataFrame, order: str, key: str, bucket: Column) -> DataFrame:
    """Previous and next row of each row in ``(order, key)`` order, NULL at the ends.

    The order is global, so rows are positioned with bucketed prefix sums and the
    neighbours found by an equi-join on position instead of one global window.
    """
    listed = df.filter(F.col(order).isNotNull()).withColumn("_k", F.lit(0))
    pos = with_position(listed, ["_k"], [F.col(order), F.col(key)], bucket).select(key, "pos")
    prev = pos.select((F.col("pos") + 1).alias("pos"), F.col(key).alias("earlier_id"))
    nxt = pos.select((F.col("pos") - 1).alias("pos"), F.col(key).alias("later_id"))
    return pos.join(prev, "pos", "left").join(nxt, "pos", "left").select(key, "earlier_id", "later_id")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                bucket: Column, out: str = "rank") -> DataFrame:
    """1-based rank inside each key group, numbered in bounded buckets."""
    return with_position(df, keys, order, bucket, pos=out).withColumn(out, F.col(out) + 1)


