"""Poll jobs over the ``questions``, ``choices`` and ``ballots`` tables."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import relational as rel
from sparkfold.session import work_dir
from sparkfold.sources.tables import read_table

# Default "now" of the poll reports; queries never look past it.
DEFAULT_NOW = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def latest_published_questions(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                               k: int = 5) -> DataFrame:
    q = read_table(spark, tables_dir, "questions")
    return rel.latest_published(q, now, k=k).select("question_id", "question_text", "pub_date")


def published_questions(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                        question_id: int | None = None) -> DataFrame:
    q = read_table(spark, tables_dir, "questions")
    return rel.published_as_of(q, now, key="question_id", key_value=question_id).select(
        "question_id", "question_text", "pub_date"
    )


def was_published_recently(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                           span: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    q = read_table(spark, tables_dir, "questions")
    return rel.flag_recent(q, now, span=span).select("question_id", "recent")


def search_questions(spark: SparkSession, tables_dir: str, query: str = "what is") -> DataFrame:
    q = read_table(spark, tables_dir, "questions")
    return rel.search_rows(q, ["question_text"], query).select("question_id", "question_text")


def filter_questions_by_period(spark: SparkSession, tables_dir: str, period: str = "this_month",
                               now=DEFAULT_NOW) -> DataFrame:
    q = read_table(spark, tables_dir, "questions")
    return rel.filter_period(q, period, now).select("question_id", "pub_date")


def poll_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.poll_results(
        read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "choices")
    ).select("question_id", "question_text", "choice_id", "choice_text", "votes")


def count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    ballots = read_table(spark, tables_dir, "ballots")
    return rel.count_by(ballots, "question_id", distinct="ballot_id")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def run_vote_job(spark: SparkSession, choices: DataFrame, ballots: DataFrame,
                 store: str) -> DataFrame:
    """Apply posted ballots to the choice totals kept in ``store``.

    Layout: ``store/v<k>/{choices,applied,rejects}`` and ``store/_commits`` (one
    row per finished version). A run starts from the last committed version,
    skips ballots already applied there, writes version k+1 and commits it last,
    so a rerun adds nothing twice and a run stopped half-way is simply redone.
    """
    commits = _read_or_none(spark, f"{store}/_commits")
    last = commits.agg(F.max("version")).first()[0] if commits is not None else None
    if last is None:
        current, applied, version = choices, None, 1
    else:
        current = spark.read.parquet(f"{store}/v{last}/choices")
        applied = spark.read.parquet(f"{store}/v{last}/applied")
        version = last + 1
    checked = rel.validate_ballots(current, ballots)
    if applied is not None:
        checked = checked.join(applied, on="ballot_id", how="left_anti")
    valid = checked.filter(F.col("reason").isNull())
    totals = rel.tally_votes(current, valid)
    out = f"{store}/v{version}"
    checked.filter(F.col("reason").isNotNull()).select("ballot_id", "reason").write.mode(
        "overwrite").parquet(f"{out}/rejects")
    ids = valid.select("ballot_id")
    if applied is not None:
        ids = ids.unionByName(applied)
    ids.write.mode("overwrite").parquet(f"{out}/applied")
    totals.write.mode("overwrite").parquet(f"{out}/totals")
    written = spark.read.parquet(f"{out}/totals").select("choice_id", F.col("votes").alias("_new"))
    (
        current.join(written, on="choice_id", how="left")
        .select("choice_id", "question_id", "choice_text",
                F.coalesce(F.col("_new"), F.col("votes")).cast("int").alias("votes"))
        .write.mode("overwrite").parquet(f"{out}/choices")
    )
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(
        f"{store}/_commits")
    return spark.read.parquet(f"{out}/totals").select(
        "choice_id", "question_id", "votes_before", "added", "votes")


def apply_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_vote_job(
        spark,
        read_table(spark, tables_dir, "choices"),
        read_table(spark, tables_dir, "ballots"),
        work_dir(spark, "votes"),
    )


def run_cascade_delete(questions: DataFrame, choices: DataFrame, cutoff,
                       out_dir: str) -> DataFrame:
    """Delete questions published before ``cutoff`` and their choices; write both
    tables to ``out_dir`` and return the surviving choices."""
    cut = F.lit(rel.utc(cutoff)).cast("timestamp")
    doomed = questions.filter(F.col("pub_date") < cut)
    kept_q, kept_c = rel.cascade_delete(questions, choices, doomed, "question_id")
    kept_q.write.mode("overwrite").parquet(f"{out_dir}/questions")
    kept_c.write.mode("overwrite").parquet(f"{out_dir}/choices")
    spark = questions.sparkSession
    return spark.read.parquet(f"{out_dir}/choices").select(
        "choice_id", "question_id", "choice_text", "votes")


def cascade_delete_questions(spark: SparkSession, tables_dir: str,
                             cutoff=dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    return run_cascade_delete(
        read_table(spark, tables_dir, "questions"),
        read_table(spark, tables_dir, "choices"),
        cutoff,
        work_dir(spark, "cascade"),
    )


# DuckDB statements of the poll queries at the default parameters.
LATEST_PUBLISHED_QUESTIONS_SQL = """
SELECT question_id, question_text, pub_date FROM questions
WHERE pub_date <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
ORDER BY pub_date DESC, question_id LIMIT 5
"""

PUBLISHED_QUESTIONS_SQL = """
SELECT question_id, question_text, pub_date FROM questions
WHERE pub_date <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

WAS_PUBLISHED_RECENTLY_SQL = """
SELECT question_id,
       pub_date BETWEEN TIMESTAMPTZ '2026-02-28 00:00:00+00'
                    AND TIMESTAMPTZ '2026-03-01 00:00:00+00' AS recent
FROM questions
"""

SEARCH_QUESTIONS_SQL = """
SELECT question_id, question_text FROM questions
WHERE contains(lower(question_text), 'what') AND contains(lower(question_text), 'is')
"""

FILTER_QUESTIONS_BY_PERIOD_SQL = """
SELECT question_id, pub_date FROM questions
WHERE pub_date >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND pub_date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""

POLL_RESULTS_SQL = """
SELECT q.question_id, q.question_text, c.choice_id, c.choice_text, c.votes
FROM questions q LEFT JOIN choices c ON c.question_id = q.question_id
"""

COUNT_BY_CATEGORY_SQL = """
SELECT question_id, count(DISTINCT ballot_id) AS n,
       row_number() OVER (ORDER BY count(DISTINCT ballot_id) DESC, question_id) AS rank
FROM ballots GROUP BY question_id
"""

APPLY_VOTES_SQL = """
WITH b AS (SELECT DISTINCT ballot_id, question_id, choice_id FROM ballots),
valid AS (SELECT b.choice_id FROM b JOIN choices c
          ON b.choice_id = c.choice_id AND b.question_id = c.question_id),
added AS (SELECT choice_id, count(*) AS added FROM valid GROUP BY choice_id)
SELECT c.choice_id, c.question_id, c.votes AS votes_before,
       CAST(coalesce(a.added, 0) AS BIGINT) AS added,
       CAST(c.votes + coalesce(a.added, 0) AS BIGINT) AS votes
FROM choices c LEFT JOIN added a ON a.choice_id = c.choice_id
"""

CASCADE_DELETE_QUESTIONS_SQL = """
SELECT choice_id, question_id, choice_text, votes FROM choices
WHERE question_id NOT IN (SELECT question_id FROM questions
                          WHERE pub_date < TIMESTAMPTZ '2025-12-01 00:00:00+00')
"""
