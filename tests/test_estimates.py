"""Tests comparing sketch-based approximate queries with exact results."""

import pytest

from tests.comparing import collect_sorted_rows, fetch_sql_rows
from threadpulse.operators import breakdowns, keywords, users
from threadpulse.plans import sql_parts as sql
from threadpulse.plans.audience import approx_users
from threadpulse.plans.live import stream_approx_users
from threadpulse.plans.topics import approx_sentiment_quantiles
from threadpulse.plans.words import approx_frequent_words


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_finds_heavy_hitters(result, exact_counts):
    total = sum(exact_counts.values())
    reported = {
        word: (estimate, n_total)
        for word, estimate, n_total in collect_sorted_rows(result)
    }
    assert (
        reported.keys()
        >= {word for word in exact_counts if exact_counts[word] * 1000 >= total}
        != set()
    )
    for word, reported_counts in reported.items():
        assert exact_counts[word] * 2000 >= total
        assert reported_counts == (
            pytest.approx(exact_counts[word], abs=total / 2000),
            total,
        )


def test_approx_daily_and_weekly_users_are_within_tolerance(spark, odd_dir):
    exact = fetch_sql_rows(
        f"""WITH dated AS (SELECT *, {sql.EVENT_DATE} AS day FROM stored_comments)
        SELECT d.subreddit, d.day, count(*) FILTER (c.day = d.day),
               {sql.N_USERS} FILTER (c.day = d.day), {sql.N_USERS}
        FROM (SELECT DISTINCT subreddit, day FROM dated) d
        JOIN dated c ON c.subreddit = d.subreddit AND c.day BETWEEN d.day - 6 AND d.day
        GROUP BY 1, 2 ORDER BY 1, 2""",
        odd_dir,
    )
    assert collect_sorted_rows(approx_users(spark, odd_dir)) == [
        (*fields, approx_count(day_users), approx_count(week_users))
        for *fields, day_users, week_users in exact
    ]


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    comments = spark.range(300_000).selectExpr(
        "'news' AS subreddit", "string(id) AS author", "id % 2 * 86400 AS created"
    )
    sketches = users.daily_user_sketches(comments)
    assert max(len(row.sketch) for row in sketches.collect()) < 17_000
    assert collect_sorted_rows(
        users.estimate_users(sketches), "week_users", "day_users"
    ) == [
        (approx_count(150_000), approx_count(150_000)),
        (approx_count(300_000), approx_count(150_000)),
    ]


def test_stream_approx_users_are_within_tolerance(spark, odd_dir):
    exact = fetch_sql_rows(
        f"WITH {sql.VALID_MESSAGES} SELECT subreddit, count(*), {sql.N_USERS} FROM usable"
        " GROUP BY 1 ORDER BY 1",
        odd_dir,
    )
    assert collect_sorted_rows(stream_approx_users(spark, odd_dir)) == [
        (topic, n_messages, approx_count(n_users))
        for topic, n_messages, n_users in exact
    ]


def test_approx_frequent_words_finds_heavy_hitters(spark, odd_dir):
    query = f"WITH {sql.COMMENT_WORDS} SELECT ngram, count(*) FROM words GROUP BY 1"
    exact_counts = dict(fetch_sql_rows(query, odd_dir))
    assert_finds_heavy_hitters(approx_frequent_words(spark, odd_dir), exact_counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, configure, stop_words
):
    configure("spark.sql.adaptive.enabled", "false")
    body_expr = "if(id % 1000 < 5, concat('w', id % 1000), concat('r', hex(xxhash64(id)), 'x')) AS body"
    comments = spark.range(400_000).selectExpr(body_expr)
    exact_counts = {f"w{n}": 400 for n in range(5)} | dict.fromkeys(range(398_000), 1)
    assert_finds_heavy_hitters(
        keywords.find_heavy_hitters(comments, stop_words), exact_counts
    )


def test_approx_quantiles_are_observed_scores_within_rank_error(spark, odd_dir):
    exact = fetch_sql_rows(
        f"WITH {sql.COMMENTS} SELECT subreddit, list(sentiment_score) FROM comments"
        " WHERE sentiment_score IS NOT NULL GROUP BY 1 ORDER BY 1",
        odd_dir,
    )
    actual = collect_sorted_rows(approx_sentiment_quantiles(spark, odd_dir))
    for (topic, n_scored, *estimates), (expected_topic, scores) in zip(
        actual, exact, strict=True
    ):
        assert (topic, n_scored, estimates) == (
            expected_topic,
            len(scores),
            sorted(estimates),
        )
        for quantile, estimate in zip(
            breakdowns.QUANTILES.values(), estimates, strict=True
        ):
            assert estimate in scores
            assert (
                sum(score < estimate for score in scores)
                <= (quantile + 0.01) * n_scored + 1
            )
            assert (
                sum(score <= estimate for score in scores)
                >= (quantile - 0.01) * n_scored - 1
            )
