import datetime as dt

import pytest

from sparkfold.operators import relational as rel
from sparkfold.operators import sets
from sparkfold.plans import poll_jobs, post_jobs, prime_job
from tests.oracle import assert_matches

CASES = [
    (poll_jobs.latest_published_questions, poll_jobs.LATEST_PUBLISHED_QUESTIONS_SQL),
    (poll_jobs.published_questions, poll_jobs.PUBLISHED_QUESTIONS_SQL),
    (poll_jobs.was_published_recently, poll_jobs.WAS_PUBLISHED_RECENTLY_SQL),
    (poll_jobs.search_questions, poll_jobs.SEARCH_QUESTIONS_SQL),
    (poll_jobs.filter_questions_by_period, poll_jobs.FILTER_QUESTIONS_BY_PERIOD_SQL),
    (poll_jobs.poll_results, poll_jobs.POLL_RESULTS_SQL),
    (poll_jobs.count_by_category, poll_jobs.COUNT_BY_CATEGORY_SQL),
    (poll_jobs.apply_votes, poll_jobs.APPLY_VOTES_SQL),
    (poll_jobs.cascade_delete_questions, poll_jobs.CASCADE_DELETE_QUESTIONS_SQL),
    (post_jobs.paginate_posts, post_jobs.PAGINATE_POSTS_SQL),
    (post_jobs.taxonomy_counts, post_jobs.TAXONOMY_COUNTS_SQL),
    (post_jobs.term_listing, post_jobs.TERM_LISTING_SQL),
    (post_jobs.post_neighbors, post_jobs.POST_NEIGHBORS_SQL),
    (post_jobs.filter_post_columns, post_jobs.FILTER_POST_COLUMNS_SQL),
    (prime_job.quarantine_invalid_draws, prime_job.QUARANTINE_INVALID_DRAWS_SQL),
    (prime_job.random_prime_numbers, prime_job.RANDOM_PRIME_NUMBERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_matches(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, fn, sql):
    assert_matches(fn(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


NOW = dt.datetime(2026, 3, 1)


def _questions(spark, offsets_days):
    rows = [(i, f"q{i}", NOW + dt.timedelta(days=d)) for i, d in enumerate(offsets_days)]
    return spark.createDataFrame(rows, "question_id long, question_text string, pub_date timestamp")


@pytest.mark.parametrize(
    "offsets,expected",
    [([], []), ([-30], [-30]), ([30], []), ([-30, 30], [-30]), ([-30, -5], [-5, -30])],
)
def test_latest_published_cases(spark, offsets, expected):
    got = rel.latest_published(_questions(spark, offsets), NOW).collect()
    assert [(r.pub_date - NOW).days for r in got] == expected


def test_recent_flag_cases(spark):
    rows = [(1, "a", NOW + dt.timedelta(days=30)), (2, "b", NOW - dt.timedelta(days=30)),
            (3, "c", NOW - dt.timedelta(hours=1))]
    q = spark.createDataFrame(rows, "question_id long, question_text string, pub_date timestamp")
    got = {r.question_id: r.recent for r in rel.flag_recent(q, NOW).collect()}
    assert got == {1: False, 2: False, 3: True}


def test_lookup_hides_future(spark):
    q = _questions(spark, [5, -5])
    assert rel.published_as_of(q, NOW, key="question_id", key_value=0).count() == 0
    assert rel.published_as_of(q, NOW, key="question_id", key_value=1).count() == 1


def test_subtract_keeps_duplicates_and_primes_agree(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,)], "n long")
    b = spark.createDataFrame([(2,)], "n long")
    assert sorted(r.n for r in sets.subtract_rows(a, b).collect()) == [1, 1, 3]
    vals = spark.createDataFrame([(v,) for v in [0, 1, 2, 3, 4, 7, 7, 9]], "n long")
    trial = sorted(r.n for r in sets.primes_by_trial(vals.filter("n != 0")).collect())
    sieve = sorted(r.n for r in sets.primes_by_sieve(vals).collect())
    assert trial == sieve == [2, 3, 7]


def test_vote_job_rerun_adds_nothing(spark, scratch):
    choices = spark.createDataFrame([(1, 10, "x", 0), (2, 10, "y", 5), (3, 11, "z", 0)],
                                    "choice_id long, question_id long, choice_text string, votes int")
    ts = dt.datetime(2026, 2, 1)
    ballots = spark.createDataFrame(
        [(1, 10, 1, ts), (1, 10, 1, ts), (2, 10, 2, ts), (3, 10, 3, ts), (4, 10, None, ts),
         (5, 10, 99, ts)],
        "ballot_id long, question_id long, choice_id long, cast_at timestamp")
    store = f"{scratch}/votes"
    first = {r.choice_id: (r.added, r.votes) for r in poll_jobs.run_vote_job(spark, choices, ballots, store).collect()}
    assert first == {1: (1, 1), 2: (1, 6), 3: (0, 0)}
    again = {r.choice_id: (r.added, r.votes) for r in poll_jobs.run_vote_job(spark, choices, ballots, store).collect()}
    assert again == {1: (0, 1), 2: (0, 6), 3: (0, 0)}
    rejects = {r.ballot_id: r.reason for r in spark.read.parquet(f"{store}/v1/rejects").collect()}
    assert rejects == {3: "wrong_question", 4: "no_choice", 5: "unknown_choice"}
