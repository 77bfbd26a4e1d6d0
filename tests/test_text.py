import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkfold.operators import text
from sparkfold.plans import text_jobs
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_count_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_matches(text_jobs.word_count(spark, tables), text_jobs.WORD_COUNT_SQL, tables)


@pytest.mark.parametrize("fn,sql", [
    (text_jobs.tokenize_lines, text_jobs.TOKENIZE_LINES_SQL),
    (text_jobs.filter_tokens, text_jobs.FILTER_TOKENS_SQL),
    (text_jobs.grep_lines, text_jobs.GREP_LINES_SQL),
], ids=["tokenize_lines", "filter_tokens", "grep_lines"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_jobs_match_sql(spark, data_root, folder, fn, sql):
    tables = f"{data_root}/{folder}"
    assert_matches(fn(spark, tables), sql, tables)


def test_word_count_small(spark):
    lines = spark.createDataFrame([("The cat",), ("",), ("Cat cat",)], "line string")
    got = {r.word: r.n for r in text.word_count(lines, min_count=1).collect()}
    assert got == {"cat": 2, "Cat": 1, "": 1}


def test_tokenize_modes(spark):
    lines = spark.createDataFrame(
        [(1, "a  b\tc"), (2, ""), (3, "end. x y")], "line_id long, line string"
    )
    space = text.tokenize(lines, mode="space").orderBy("line_id", "pos").collect()
    assert [(r.line_id, r.token) for r in space] == [
        (1, "a"), (1, ""), (1, "b\tc"), (2, ""), (3, "end."), (3, "x y")
    ]
    ws = text.tokenize(lines, mode="whitespace").orderBy("line_id", "pos").collect()
    assert [r.token for r in ws] == ["a", "b", "c", "end.", "x", "y"]
    word = text.tokenize(lines, mode="word").filter("line_id = 3").orderBy("pos").collect()
    assert [r.token for r in word] == ["end", ".", "x", "y"]


def test_filter_tokens(spark):
    toks = spark.createDataFrame(
        [(1, 0, "The"), (1, 1, "end."), (1, 2, "cat"), (1, 3, "naïve"), (1, 4, "x1")],
        "line_id long, pos int, token string",
    )
    assert [r.token for r in text.filter_tokens(toks).orderBy("pos").collect()] == ["cat", "x1"]
    kept = text.filter_tokens(toks, fold_case=False, alnum=False).orderBy("pos").collect()
    assert [r.token for r in kept] == ["The", "end.", "cat", "naïve", "x1"]


def test_grep_lines_order_and_literal(spark):
    lines = spark.createDataFrame(
        [(1, "a.b pattern"), (2, "nothing"), (3, "x"), (4, "pattern again")],
        "line_no long, line string",
    )
    got = [r.line_no for r in text.grep_lines(lines, "pattern").collect()]
    assert got == [1, 4]
    assert [r.line_no for r in text.grep_lines(lines, ".").collect()] == [1]


def test_tags_follow_lexicon_shape_and_suffix(spark):
    lines = spark.createDataFrame([(1, "the Paris 3.5 walking quickly table ;")], "line_id long, line string")
    tagger = text.lexicon_tag
    words = lines.select(F.explode(F.split("line", " ")).alias("w")).select("w", tagger(F.col("w")).alias("tag"))
    assert {r.w: r.tag for r in words.collect()} == {
        "the": "DT", "Paris": "NNP", "3.5": "CD", "walking": "VBG", "quickly": "RB", "table": "NN", ";": "."
    }


@pytest.mark.parametrize("kind,is_kind", [("noun", lambda t: t == "NN"), ("verb", lambda t: t.startswith("VB"))])
def test_part_of_speech_counts_match_loops(spark, sf001, kind, is_kind):
    tagged = [(r.word, r.tag) for r in text_jobs.tag_tokens(spark, sf001).collect()]
    useful = [(w, t) for w, t in tagged if w not in text.WORD_COUNT_STOP_WORDS]
    alnum = re.compile("[A-Za-z0-9]+")
    counts = Counter(w for w, t in useful if is_kind(t) and alnum.fullmatch(w))
    want = sorted(((-n, w) for w, n in counts.items() if n >= 5))[:25]
    got = text_jobs.pos_word_count(spark, sf001, kind=kind).orderBy("rank").collect()
    assert [(-r.n, r.word) for r in got] == want

    pool = sorted((-n, w, t) for (w, t), n in Counter(useful).items() if n >= 5)[:500]
    want = [x for x in pool if is_kind(x[2]) and alnum.fullmatch(x[1])][:25]
    got = text_jobs.pos_pair_count(spark, sf001, kind=kind).orderBy("rank").collect()
    assert [(-r.n, r.word, r.tag) for r in got] == want
