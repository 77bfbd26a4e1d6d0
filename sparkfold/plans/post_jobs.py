"""Blog jobs over the ``posts`` table: index pages, taxonomy pages, neighbour
links and the interactive column filter."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.operators import relational as rel
from sparkfold.sources.tables import read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def paginate(posts: DataFrame, page: int = 1, size: int = 5) -> DataFrame:
    """One page of dated posts, newest first, ties by post_id."""
    start = (page - 1) * size
    order = [F.col("date").desc(), F.col("post_id")]
    rows = posts.filter(F.col("date").isNotNull()).orderBy(*order).offset(start).limit(size)
    return rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)) + start
    ).select(F.col("position").cast("long"), "post_id", "slug", "title", "date")


def paginate_posts(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 5) -> DataFrame:
    return paginate(_posts(spark, tables_dir), page, size)


def post_terms(posts: DataFrame) -> DataFrame:
    """One row per (post, taxonomy, term) carried, each term once per post."""
    return posts.select(
        "post_id", "title", "date", F.explode("taxonomies").alias("taxonomy", "terms")
    ).select(
        "post_id", "title", "date", "taxonomy", F.explode(F.array_distinct("terms")).alias("term")
    )


def taxonomy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = post_terms(_posts(spark, tables_dir))
    per_term = terms.groupBy("taxonomy", "term").agg(F.count(F.lit(1)).alias("posts"))
    per_tax = per_term.groupBy("taxonomy").agg(F.count(F.lit(1)).alias("terms_in_taxonomy"))
    return per_term.join(per_tax, "taxonomy").select("taxonomy", "term", "posts", "terms_in_taxonomy")


def term_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = post_terms(_posts(spark, tables_dir))
    day = F.unix_date("date")
    ranked = rel.rank_within(
        terms, ["taxonomy", "term"],
        [F.col("date").desc_nulls_last(), F.col("post_id")],
        F.coalesce(-F.floor(day / 64), F.lit(1 << 40)),
    )
    return ranked.select(
        "taxonomy", "term", "post_id", "title",
        F.date_format("date", "yyyy-MM-dd").alias("date_text"), F.col("rank").cast("int"),
    )


#: A term of the search index: letters and digits of any script.
TERM = r"[\p{L}\p{Nd}]+"


def search_index(posts: DataFrame) -> DataFrame:
    """One row per term and post that has it: how often in title and body, and in how many posts."""
    def terms(text: str, in_title: bool) -> Column:
        found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM), 0)
        return F.transform(found, lambda t: F.struct(F.lower(t).alias("term"), F.lit(in_title).alias("in_title")))

    found = posts.select("post_id", F.inline(F.concat(terms("title", True), terms("body", False))))
    counts = found.groupBy("term", "post_id").agg(
        F.count_if("in_title").alias("title_count"), F.count_if(~F.col("in_title")).alias("body_count"))
    return counts.join(counts.groupBy("term").agg(F.count(F.lit(1)).alias("posts")), "term")


def post_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_index(_posts(spark, tables_dir))


def post_neighbors(spark: SparkSession, tables_dir: str, by: str = "date") -> DataFrame:
    posts = _posts(spark, tables_dir)
    if by == "date":
        bucket = F.floor(F.unix_date("date") / 32)
    elif by == "weight":
        bucket = F.floor(F.col("weight") / 16)
    else:
        raise ValueError("by must be 'date' or 'weight'")
    return rel.neighbors(posts, by, "post_id", bucket)


def filter_columns(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Keep rows where each column matches its own regular expression somewhere,
    ignoring case; an empty pattern filters nothing."""
    cond = F.lit(True)
    for col, pattern in patterns.items():
        if pattern:
            cond = cond & F.coalesce(F.col(col).rlike(f"(?iu){pattern}"), F.lit(False))
    return df.filter(cond)


def filter_post_columns(spark: SparkSession, tables_dir: str,
                        patterns: Mapping[str, str] | None = None) -> DataFrame:
    patterns = {"slug": "^s", "title": "e"} if patterns is None else patterns
    return filter_columns(_posts(spark, tables_dir), patterns).select("post_id", "slug", "title")


# DuckDB statements of the post queries at the default parameters.
PAGINATE_POSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date DESC, post_id) AS BIGINT) AS position,
       post_id, slug, title, date
FROM posts WHERE date IS NOT NULL ORDER BY date DESC, post_id LIMIT 5
"""

_POST_TERMS = """
WITH t AS (SELECT post_id, unnest(map_keys(taxonomies)) AS taxonomy,
                  unnest(map_values(taxonomies)) AS terms
           FROM posts WHERE taxonomies IS NOT NULL),
pt AS (SELECT DISTINCT post_id, taxonomy, term
       FROM (SELECT post_id, taxonomy, unnest(terms) AS term FROM t))
"""

TAXONOMY_COUNTS_SQL = _POST_TERMS + """
, pc AS (SELECT taxonomy, term, count(*) AS posts FROM pt GROUP BY taxonomy, term)
SELECT taxonomy, term, posts, count(*) OVER (PARTITION BY taxonomy) AS terms_in_taxonomy FROM pc
"""

TERM_LISTING_SQL = _POST_TERMS + """
SELECT pt.taxonomy, pt.term, pt.post_id, p.title, strftime(p.date, '%Y-%m-%d') AS date_text,
       CAST(row_number() OVER (PARTITION BY pt.taxonomy, pt.term
                               ORDER BY p.date DESC NULLS LAST, pt.post_id) AS INTEGER) AS rank
FROM pt JOIN posts p ON p.post_id = pt.post_id
"""

POST_NEIGHBORS_SQL = """
SELECT post_id, lag(post_id) OVER w AS earlier_id, lead(post_id) OVER w AS later_id
FROM posts WHERE date IS NOT NULL WINDOW w AS (ORDER BY date, post_id)
"""

FILTER_POST_COLUMNS_SQL = """
SELECT post_id, slug, title FROM posts
WHERE regexp_matches(slug, '^s', 'i') AND regexp_matches(title, 'e', 'i')
"""

POST_SEARCH_INDEX_SQL = r"""
WITH t AS (SELECT post_id, lower(unnest(regexp_extract_all(title, '[\p{L}\p{Nd}]+'))) AS term, 1 AS t FROM posts
           UNION ALL
           SELECT post_id, lower(unnest(regexp_extract_all(body, '[\p{L}\p{Nd}]+'))) AS term, 0 AS t FROM posts)
SELECT term, post_id, CAST(sum(t) AS BIGINT) AS title_count, CAST(sum(1 - t) AS BIGINT) AS body_count,
       count(*) OVER (PARTITION BY term) AS posts
FROM t GROUP BY term, post_id
"""
