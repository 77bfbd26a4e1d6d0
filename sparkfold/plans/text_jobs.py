"""Text jobs over the ``corpus_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import text
from sparkfold.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def word_count(spark: SparkSession, tables_dir: str, min_count: int = 5, k: int = 50) -> DataFrame:
    """Flagship: the ``k`` most frequent space-separated words of all lines."""
    return text.word_count(_lines(spark, tables_dir).select("line"), min_count=min_count, k=k)


def word_count_listings(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Two listings of one ranking: the 50 most frequent words, and its first 20 rows."""
    top = word_count(spark, tables_dir, min_count=min_count, k=50)
    short = F.when(F.col("rank") <= 20, F.array(F.lit("top_50"), F.lit("top_20"))).otherwise(F.array(F.lit("top_50")))
    return top.select(F.explode(short).alias("listing"), "rank", "word", "n")


def tokenize_lines(spark: SparkSession, tables_dir: str, mode: str = "space") -> DataFrame:
    return text.tokenize(_lines(spark, tables_dir), mode=mode).select(
        "line_id", F.col("pos").cast("int"), "token"
    )


def tokenize_lines_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize_lines(spark, tables_dir, mode="whitespace")


def tokenize_lines_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize_lines(spark, tables_dir, mode="word")


def filter_tokens(
    spark: SparkSession, tables_dir: str, fold_case: bool = True, alnum: bool = True
) -> DataFrame:
    toks = tokenize_lines(spark, tables_dir, mode="whitespace")
    return text.filter_tokens(toks, fold_case=fold_case, alnum=alnum)


def grep_lines(spark: SparkSession, tables_dir: str, path: str | None = None,
               pattern: str = "the") -> DataFrame:
    """Lines of one file containing ``pattern``; the file defaults to the first path."""
    lines = _lines(spark, tables_dir)
    if path is None:
        path = lines.agg(F.min("path")).first()[0]
    one = lines.filter(F.col("path") == path)
    if one.limit(1).count() == 0:
        raise FileNotFoundError(f"no such file: {path}")
    return text.grep_lines(one, pattern)


def tag_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tag_tokens(_lines(spark, tables_dir)).select(
        "line_id", F.col("pos").cast("int"), "word", "tag"
    )


def pos_word_count(spark: SparkSession, tables_dir: str, kind: str = "noun",
                   min_count: int = 5, k: int = 25) -> DataFrame:
    tagged = text.tag_tokens(_lines(spark, tables_dir))
    return text.pos_word_count(tagged, kind=kind, min_count=min_count, k=k)


def pos_pair_count(spark: SparkSession, tables_dir: str, kind: str = "noun",
                   min_count: int = 5, pool: int = 500, k: int = 25) -> DataFrame:
    tagged = text.tag_tokens(_lines(spark, tables_dir))
    return text.pos_pair_count(tagged, kind=kind, min_count=min_count, pool=pool, k=k)


# DuckDB statement of the flagship word count over the ``corpus_lines`` table.
WORD_COUNT_SQL = """
WITH words AS (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines),
counts AS (
  SELECT word, count(*) AS n FROM words
  WHERE lower(word) NOT IN ('a', 'and', 'are', 'be', 'for', 'in', 'is', 'it', 'of',
                            'that', 'the', 'this', 'to', 'was', 'were')
  GROUP BY word HAVING count(*) >= 5)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank
FROM counts ORDER BY n DESC, word LIMIT 50
"""

# DuckDB statement of space tokenizing over ``corpus_lines``.
TOKENIZE_LINES_SQL = """
SELECT line_id, CAST(generate_subscripts(string_split(line, ' '), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(line, ' ')) AS token
FROM corpus_lines
"""

# DuckDB statement of the default token filter (white-space tokens, folded stop words, ASCII words).
FILTER_TOKENS_SQL = r"""
WITH t AS (SELECT line_id,
                  unnest(regexp_extract_all(line, '[^\t\n\x0B\f\r\x{85}\p{Z}]+')) AS token,
                  CAST(generate_subscripts(regexp_extract_all(line, '[^\t\n\x0B\f\r\x{85}\p{Z}]+'), 1) - 1 AS INTEGER) AS pos
           FROM corpus_lines)
SELECT line_id, pos, token FROM t
WHERE lower(token) NOT IN ('a', 'and', 'are', 'be', 'for', 'in', 'is', 'it', 'of', 'that', 'the', 'this',
                           'to', 'was', 'were')
  AND regexp_full_match(token, '[0-9a-zA-Z]+')
"""

# DuckDB statement of the default line search (first file, literal 'the').
GREP_LINES_SQL = """
SELECT line_no, line FROM corpus_lines
WHERE path = (SELECT min(path) FROM corpus_lines) AND contains(line, 'the')
"""
