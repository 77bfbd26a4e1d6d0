"""The prime job over the ``draws`` table: quarantine untestable draws, find the
distinct primes of each run by trial division and by sieve, require both methods
to agree, and export each run's primes as CSV, 40 per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import sets
from sparkfold.session import work_dir
from sparkfold.sources.csv import write_packed_csv
from sparkfold.sources.tables import read_table

def draw_rules():
    """Reasons a draw cannot be tested for primality, in order."""
    return [("null", F.col("n").isNull()), ("zero", F.col("n") == 0)]


def split_draws(draws: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid draws and the quarantine (draw_id, run_id, n, reason)."""
    valid, rejects = sets.quarantine(draws, draw_rules())
    return valid, rejects.select("draw_id", "run_id", "n", "reason")


def quarantine_invalid_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_draws(read_table(spark, tables_dir, "draws"))[1]


def run_primes(draws: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Primes per run, checked by two methods, with optional CSV export and
    quarantine of untestable draws."""
    valid, rejects = split_draws(draws)
    if out_dir is not None:
        rejects.write.parquet(f"{out_dir}/quarantine")
    valid = valid.select("run_id", "n")
    trial = sets.primes_by_trial(valid, "n", keys=["run_id"])
    sieve = sets.primes_by_sieve(valid, "n", keys=["run_id"])
    differ = trial.exceptAll(sieve).union(sieve.exceptAll(trial))
    if differ.limit(1).count() > 0:
        raise AssertionError("sieve and trial division disagree on the primes drawn")
    result = trial.select("run_id", F.col("n").alias("prime"))
    if out_dir is not None:
        write_packed_csv(result, f"{out_dir}/trial", ["run_id"], "prime")
        write_packed_csv(sieve.select("run_id", F.col("n").alias("prime")),
                         f"{out_dir}/sieve", ["run_id"], "prime")
    return result


def random_prime_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    draws = read_table(spark, tables_dir, "draws")
    return run_primes(draws, out_dir=work_dir(spark, "primes"))


# DuckDB statements of the prime job and its quarantine.
QUARANTINE_INVALID_DRAWS_SQL = """
SELECT draw_id, run_id, n, CASE WHEN n IS NULL THEN 'null' ELSE 'zero' END AS reason
FROM draws WHERE n IS NULL OR n = 0
"""

RANDOM_PRIME_NUMBERS_SQL = """
WITH v AS (SELECT DISTINCT run_id, n FROM draws WHERE n >= 2),
d AS (SELECT DISTINCT n FROM v),
dv AS (SELECT range AS x FROM range(2, 10000000) WHERE range * range <= (SELECT max(n) FROM d)),
comp AS (SELECT DISTINCT d.n FROM d JOIN dv ON dv.x * dv.x <= d.n AND d.n % dv.x = 0)
SELECT run_id, n AS prime FROM v WHERE n NOT IN (SELECT n FROM comp)
"""
