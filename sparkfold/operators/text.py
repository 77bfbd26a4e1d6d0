"""Text operators: tokenizing lines, stop-word and shape filters, word and
part-of-speech frequencies, and literal line search.

All of them are plain column expressions plus one hash aggregate, so tokens never
leave the JVM and the counts combine map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stop words of the flagship word count, compared against lower-cased tokens.
WORD_COUNT_STOP_WORDS = (
    "a", "and", "are", "be", "for", "in", "is", "it", "of", "that", "the", "this",
    "to", "was", "were",
)

# Runs of Unicode white space (Java's UNICODE_CHARACTER_CLASS makes \s cover
# no-break and other Unicode spaces).
_WHITESPACE_TOKEN = r"(?U)\S+"
# A run of letters, digits and underscore, or any other single visible character.
_WORD_TOKEN = r"(?U)[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]"
_ASCII_ALNUM = r"^[0-9a-zA-Z]+$"

TOKEN_MODES = ("space", "whitespace", "word")


def token_array(line: Column, mode: str) -> Column:
    """The tokens of ``line`` as an array column, for one of ``TOKEN_MODES``.

    ``space`` splits on every U+0020 and keeps empty tokens; ``whitespace`` splits on
    runs of Unicode white space and keeps no empty token; ``word`` further separates
    each punctuation character from the letter/digit runs around it.
    """
    if mode == "space":
        return F.split(line, " ", -1)
    if mode == "whitespace":
        return F.regexp_extract_all(line, F.lit(_WHITESPACE_TOKEN), 0)
    if mode == "word":
        return F.regexp_extract_all(line, F.lit(_WORD_TOKEN), 0)
    raise ValueError(f"unknown token mode {mode!r}; expected one of {TOKEN_MODES}")


def tokenize(
    df: DataFrame, col: str = "line", mode: str = "space", keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``token``."""
    return df.select(
        *keep, F.posexplode(token_array(F.col(col), mode)).alias("pos", "token")
    )


def filter_tokens(
    tokens: DataFrame,
    stopwords: Iterable[str] = WORD_COUNT_STOP_WORDS,
    fold_case: bool = True,
    alnum: bool = True,
    col: str = "token",
) -> DataFrame:
    """Drop stop words (after lower-casing when ``fold_case``) and, with ``alnum``,
    every token that is not made only of ASCII letters and digits."""
    stop = sorted(set(stopwords))
    probe = F.lower(F.col(col)) if fold_case else F.col(col)
    cond = ~probe.isin(stop) if stop else F.lit(True)
    if alnum:
        cond = cond & F.col(col).rlike(_ASCII_ALNUM)
    return tokens.filter(cond)


def top_k(df: DataFrame, by: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` first rows in ``by`` order, numbered 1..k in ``rank``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own
    top k, so only k rows per task cross the network.
    """
    top = df.orderBy(*by).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*by)))


def word_count(
    lines: DataFrame,
    min_count: int = 5,
    k: int = 50,
    stopwords: Iterable[str] = WORD_COUNT_STOP_WORDS,
    col: str = "line",
) -> DataFrame:
    """Case-sensitive counts of space-separated tokens; stop words are checked in
    lower case; words with ``n >= min_count``; the ``k`` most frequent, ties by word.

    Blank lines and double spaces give the empty token, which is counted like any word.
    """
    stop = sorted(set(stopwords))
    words = lines.select(F.explode(token_array(F.col(col), "space")).alias("word"))
    counts = (
        words.filter(~F.lower("word").isin(stop))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_count)
    )
    ranked = top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("word", "n", F.col("rank").cast("int").alias("rank"))


def grep_lines(lines: DataFrame, pattern: str, line_col: str = "line") -> DataFrame:
    """Lines containing the literal ``pattern`` (case-sensitive), in line order."""
    hit = F.instr(F.col(line_col), pattern) > 0 if pattern else F.lit(True)
    return lines.filter(hit).select("line_no", line_col).orderBy("line_no")


# ---------------------------------------------------------------------------
# Part-of-speech tagging with a lexicon and suffix rules.

# Closed-class English words and their Penn Treebank tags.
LEXICON = {
    "the": "DT", "a": "DT", "an": "DT", "this": "DT", "that": "DT", "these": "DT",
    "those": "DT", "every": "DT", "some": "DT", "no": "DT", "each": "DT",
    "and": "CC", "or": "CC", "but": "CC", "nor": "CC",
    "of": "IN", "in": "IN", "on": "IN", "at": "IN", "by": "IN", "with": "IN",
    "from": "IN", "for": "IN", "into": "IN", "over": "IN", "under": "IN", "as": "IN",
    "to": "TO",
    "i": "PRP", "you": "PRP", "he": "PRP", "she": "PRP", "it": "PRP", "we": "PRP",
    "they": "PRP", "him": "PRP", "her": "PRP", "them": "PRP", "me": "PRP", "us": "PRP",
    "his": "PRP$", "its": "PRP$", "their": "PRP$", "our": "PRP$", "my": "PRP$",
    "your": "PRP$",
    "is": "VBZ", "are": "VBP", "was": "VBD", "were": "VBD", "be": "VB", "been": "VBN",
    "being": "VBG", "has": "VBZ", "have": "VBP", "had": "VBD", "do": "VBP",
    "does": "VBZ", "did": "VBD",
    "will": "MD", "would": "MD", "can": "MD", "could": "MD", "shall": "MD",
    "should": "MD", "may": "MD", "might": "MD", "must": "MD",
    "not": "RB", "very": "RB", "also": "RB", "then": "RB", "there": "EX",
    "who": "WP", "what": "WP", "which": "WDT", "when": "WRB", "where": "WRB",
}

# Suffix rules tried in order on the lower-cased word; the first match wins.
SUFFIX_RULES = (
    ("ing", "VBG"), ("ed", "VBD"), ("ly", "RB"), ("ous", "JJ"), ("ful", "JJ"),
    ("able", "JJ"), ("ive", "JJ"), ("est", "JJS"), ("ness", "NN"), ("ment", "NN"),
    ("tion", "NN"), ("ity", "NN"), ("ize", "VB"), ("ise", "VB"), ("s", "NNS"),
)


def lexicon_tag(word: Column) -> Column:
    """Tag a token: lexicon first, then number, punctuation, capitalized name,
    suffix rules, and ``NN`` by default."""
    low = F.lower(word)
    lexicon = F.create_map(*[F.lit(x) for kv in LEXICON.items() for x in kv])
    rule = F.when(word.rlike(r"^[0-9]+([.,][0-9]+)*$"), F.lit("CD")).when(
        word.rlike(r"^[^\p{L}\p{N}]+$"), F.lit(".")
    )
    rule = rule.when(word.rlike(r"^\p{Lu}\p{Ll}+$") & (F.length(word) > 1), F.lit("NNP"))
    for suffix, tag in SUFFIX_RULES:
        rule = rule.when(low.endswith(suffix) & (F.length(low) > len(suffix) + 2), F.lit(tag))
    return F.coalesce(F.try_element_at(lexicon, low), rule.otherwise(F.lit("NN")))


def tag_tokens(
    lines: DataFrame,
    col: str = "line",
    tagger=None,
    keep: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Expand lines into ``(pos, word, tag)`` rows.

    ``tagger`` maps a word Column to a tag Column; the default is ``lexicon_tag``.
    A user tagger written in Python can be wrapped as a ``pandas_udf``.
    """
    tagger = tagger or lexicon_tag
    toks = tokenize(lines, col=col, mode="word", keep=keep).withColumnRenamed("token", "word")
    return toks.withColumn("tag", tagger(F.col("word")))


def filter_pos(tagged: DataFrame, kind: str, tag_col: str = "tag") -> DataFrame:
    """Nouns are exactly ``NN``; verbs are ``VERB`` or any ``VB*`` tag."""
    tag = F.col(tag_col)
    if kind == "noun":
        return tagged.filter(tag == "NN")
    if kind == "verb":
        return tagged.filter((tag == "VERB") | tag.startswith("VB"))
    raise ValueError(f"unknown part of speech {kind!r}")


def subtract_by_key(df: DataFrame, stop: DataFrame, on: str) -> DataFrame:
    """Remove rows whose key is in ``stop`` (a bounded list); duplicates of the
    other rows stay. The list is broadcast, so the big side never shuffles."""
    return df.join(F.broadcast(stop), on=on, how="left_anti")


def pos_word_count(
    tagged: DataFrame,
    kind: str = "noun",
    stopwords: Iterable[str] = WORD_COUNT_STOP_WORDS,
    min_count: int = 5,
    k: int = 25,
) -> DataFrame:
    """Stop words and malformed words dropped first, then counts by word (so verb
    tags merge), ``n >= min_count``, top ``k`` by count then word."""
    clean = filter_tokens(tagged, stopwords, fold_case=False, alnum=True, col="word")
    counts = (
        filter_pos(clean, kind)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_count)
    )
    return top_k(counts, [F.col("n").desc(), F.col("word")], k).select(
        "word", "n", F.col("rank").cast("int")
    )


def pos_pair_count(
    tagged: DataFrame,
    kind: str = "noun",
    stopwords: Iterable[str] = WORD_COUNT_STOP_WORDS,
    min_count: int = 5,
    pool: int = 500,
    k: int = 25,
) -> DataFrame:
    """Counts by ``(word, tag)`` after removing stop words, a pool of the ``pool``
    most frequent pairs, and only then the part-of-speech and word-shape filters;
    top ``k``. Punctuation therefore takes up places in the pool."""
    spark = tagged.sparkSession
    stop = spark.createDataFrame([(w,) for w in sorted(set(stopwords))], "word string")
    counts = (
        subtract_by_key(tagged, stop, "word")
        .groupBy("word", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_count)
    )
    order = [F.col("n").desc(), F.col("word"), F.col("tag")]
    pooled = counts.orderBy(*order).limit(pool)
    kept = filter_pos(pooled, kind).filter(F.col("word").rlike(_ASCII_ALNUM))
    return top_k(kept, order, k).select("word", "tag", "n", F.col("rank").cast("int"))
