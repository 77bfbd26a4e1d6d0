"""Integer-set operators: quarantine of untestable values, primality by trial
division and by sieve, row subtraction that keeps duplicates, and sorted distinct."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIEVE_CHUNK = 1 << 16


def quarantine(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and rejects carrying the first failing rule's
    ``reason``. Nothing fails the job and nothing is counted on the driver, so task
    retries cannot duplicate a reject."""
    reason = F.lit(None).cast("string")
    for name, bad in reversed(list(rules)):
        reason = F.when(bad, F.lit(name)).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejects = tagged.filter(F.col("reason").isNotNull())
    return valid, rejects


def is_prime(n: Column) -> Column:
    """True when ``n`` is an integer >= 2 without a divisor in 2..sqrt(n)."""
    root = F.floor(F.sqrt(n.cast("double"))).cast("long")
    odd_divisor = F.exists(
        F.sequence(F.lit(3).cast("long"), root, F.lit(2).cast("long")), lambda d: n % d == 0
    )
    return (
        F.when(n < 2, F.lit(False))
        .when(n < 4, F.lit(True))
        .when(n % 2 == 0, F.lit(False))
        .when(root < 3, F.lit(True))
        .otherwise(~odd_divisor)
    )


def primes_by_trial(df: DataFrame, col: str = "n", keys: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(keys, col)`` rows whose value is prime, by trial division.

    Each distinct value is tested once and joined back, so repeats cost nothing.
    """
    values = df.select(*keys, col).distinct()
    tested = values.select(col).distinct().filter(is_prime(F.col(col)))
    return values.join(tested, on=col, how="left_semi").select(*keys, col)


def composites(spark: SparkSession, upper: int) -> DataFrame:
    """Every composite ``p * m <= upper`` (``m >= p``), generated in bounded chunks
    so no single task expands a long run of multiples."""
    if upper < 4:
        return spark.createDataFrame([], "c long")
    root = int(upper ** 0.5)
    while (root + 1) * (root + 1) <= upper:
        root += 1
    while root * root > upper:
        root -= 1
    p = F.col("id")
    first = p * p
    count = F.floor((F.lit(upper) - first) / p) + 1
    chunks = F.ceil(count / SIEVE_CHUNK).cast("long")
    base = spark.range(2, root + 1).select(
        p.alias("p"), first.alias("first"), count.alias("count"),
        F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("chunk"),
    )
    start = F.col("first") + F.col("chunk") * SIEVE_CHUNK * F.col("p")
    last_k = F.least(F.col("count") - 1, (F.col("chunk") + 1) * SIEVE_CHUNK - 1)
    stop = F.col("first") + last_k * F.col("p")
    return base.select(F.explode(F.sequence(start, stop, F.col("p"))).alias("c"))


def primes_by_sieve(df: DataFrame, col: str = "n", keys: Sequence[str] = (),
                    upper: int | None = None) -> DataFrame:
    """Distinct ``(keys, col)`` rows that are >= 2 and not composite, where the
    composites are all multiples up to the largest value."""
    spark = df.sparkSession
    values = df.select(*keys, col).filter(F.col(col) >= 2).distinct()
    if upper is None:
        upper = values.agg(F.max(col)).first()[0] or 0
    comp = composites(spark, int(upper)).withColumnRenamed("c", col)
    return subtract_rows(values, comp, on=[col]).select(*keys, col)


def subtract_rows(a: DataFrame, b: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``a`` whose key is not in ``b``; surviving duplicates stay.

    Keys compare null-safe, so a NULL in ``b`` removes the NULLs of ``a``.
    """
    on = list(on or a.columns)
    cond = None
    for c in on:
        term = a[c].eqNullSafe(b[c])
        cond = term if cond is None else cond & term
    return a.join(b.select(*on).distinct(), cond, "left_anti")


def distinct_sorted(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Deduplicate, then sort ascending (the sort runs once, last)."""
    return df.select(*cols).distinct().orderBy(*cols)


def int_range(spark: SparkSession, start: int, end: int, step: int = 1) -> DataFrame:
    """Inclusive stepped range ``start, start + step, ... <= end`` as column ``n``."""
    return spark.range(start, end + 1, step).withColumnRenamed("id", "n")


def random_ints(spark: SparkSession, n: int, seed: int, partitions: int | None = None) -> DataFrame:
    """``n`` draws from ``[0, n)`` with replacement, reproducible from ``seed``
    (a hash of the row id, so a recomputed partition draws the same values)."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    return ids.select(F.col("id").alias("draw_id"), F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(n)).alias("n"))
