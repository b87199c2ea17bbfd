"""Tests that compare query results on small synthetic datasets with hand-computed values."""

import pytest
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import collect_sorted_rows
from tests.tables import NOON_EPOCH_SECONDS, make_comment, make_message
from threadpulse.operators.time_series import build_hourly_grid
from threadpulse.plans import audience, sentiment, topics
from threadpulse.sources.dataset import Dataset

# Sentiment scores of the texts "good" and "bad".
GOOD, BAD = 0.4404, -0.5423
SECONDS_PER_DAY = 86_400


@pytest.fixture
def folder_of(tmp_path):
    return lambda **table_rows: tables.write(
        tmp_path, {"lexicon": tables.LEXICON, **table_rows}
    )


def test_topic_effects_sum_to_daily_sentiment_change(spark, folder_of):
    # The mean goes from 0.25 to 0.375.
    scores = [
        (0, "a", 0.5),
        (0, "b", 0.0),
        (1, "a", 1.0),
        (1, "a", 0.5),
        (1, "a", 0.75),
    ]
    scores += [(1, "c", -0.75), (1, "c", None)]
    rows = [
        make_comment(
            str(n),
            NOON_EPOCH_SECONDS + day * SECONDS_PER_DAY,
            subreddit=topic,
            sentiment_score=score,
        )
        for n, (day, topic, score) in enumerate(scores)
    ]
    result = topics.mood_change_sources(spark, folder_of(stored_comments=rows))
    effects = collect_sorted_rows(result, "subreddit", "mood_effect", "volume_effect")
    assert effects == [("a", 0.15625, 0.09375), ("b", 0.0, 0.125), ("c", 0.0, -0.25)]
    assert (
        sum(
            sentiment_effect + volume_effect
            for _, sentiment_effect, volume_effect in effects
        )
        == 0.375 - 0.25
    )


def test_burst_words_returns_words_above_expected_frequency(spark, folder_of):
    # The burst contains half of the topic's comments, so each word's expected count is half its total.
    baseline = [
        make_comment(
            f"c{n}", NOON_EPOCH_SECONDS + (n + 1) * SECONDS_PER_DAY, body="zorp"
        )
        for n in range(4)
    ]
    burst = [
        make_comment(
            f"r{n}", NOON_EPOCH_SECONDS + n, body="zorp quake" if n else "zorp rare"
        )
        for n in range(4)
    ]
    result = topics.burst_words(spark, folder_of(stored_comments=baseline + burst))
    assert collect_sorted_rows(result, "place", "ngram", "n_comments", "expected") == [
        (1, "quake", 3, 1.5)
    ]


def test_lexicon_coverage_distinguishes_unknown_from_neutral_words(spark, folder_of):
    rows = [
        make_comment(str(n), body=body)
        for n, body in enumerate(["good", "meh", "zorp", None])
    ]
    assert collect_sorted_rows(
        sentiment.lexicon_coverage(spark, folder_of(stored_comments=rows))
    ) == [("news", 4, 3, 2, pytest.approx(GOOD / 4), pytest.approx(GOOD / 2))]


def test_bot_detection_flags_duplicate_texts_and_ignores_deleted_comments(
    spark, folder_of
):
    deleted_bodies = [None, "", " \n", "[deleted]", "[removed]"] * 8
    posts = [
        ("person", body, -0.125) for body in [*map(str, range(20)), *deleted_bodies]
    ]
    posts += [
        ("bot", body, 1.0) for body in ["notice"] * 15 + ["rules"] * 5 + [None] * 20
    ]
    rows = [
        make_comment(str(n), author=author, body=body, sentiment_score=score)
        for n, (author, body, score) in enumerate(posts)
    ]
    data_dir = folder_of(stored_comments=rows)
    assert collect_sorted_rows(audience.bot_accounts(spark, data_dir)) == [
        ("bot", 40, 2, 15, 1.0)
    ]
    influence_df = audience.bot_influence(spark, data_dir)
    assert collect_sorted_rows(influence_df) == [("news", 100, 40, 0.325, -0.125, True)]


def test_ten_year_series_spans_partitions_and_forward_fills_smoothed_values(
    spark, folder_of
):
    scores_by_hour = {0: 1.0, 1: 0.0, 87_000: -1.0, 87_600: None}
    rows = [
        make_comment("c", NOON_EPOCH_SECONDS + 3600 * hour, sentiment_score=score)
        for hour, score in scores_by_hour.items()
    ]
    data_dir = folder_of(
        stored_comments=rows, topic_lines=[{"line_no": 1, "line_text": "news"}]
    )
    dataset = Dataset(spark, data_dir)
    partition_counts = (
        build_hourly_grid(dataset.comments, dataset.topics)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts.count() > spark.sparkContext.defaultParallelism / 2
    value_counts = (
        topics.hourly_series_filled(spark, data_dir)
        .groupBy(F.round("smoothed", 9))
        .count()
    )
    assert collect_sorted_rows(value_counts) == [(0.19, 601), (0.7, 86_999), (1.0, 1)]
