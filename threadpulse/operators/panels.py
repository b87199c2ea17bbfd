"""Dashboard panel metrics computed from scored comments and a word table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.counts import n_comments, count_distinct_users
from threadpulse.functions.sentiment import (
    TAGS,
    mean_sentiment,
    count_tags,
    score_to_tag,
)
from threadpulse.functions.times import SECONDS_PER_MINUTE, floor_time, period_number
from threadpulse.operators.ordering import add_row_numbers, top_n_per_group
from threadpulse.operators.words import merge_partials

# Lookback of the two zoomed charts, measured from their latest data point.
ZOOM_SECONDS = 31
ZOOM_MINUTES = 30


def compute_kpis(comments: DataFrame) -> DataFrame:
    """Return one row with raw and rounded mean sentiment, its tag, and comment and user counts."""
    return kpis_from_totals(
        comments.agg(mean_sentiment(), n_comments(), count_distinct_users())
    )


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the KPIs from a row of ``mean_sentiment``, ``n_comments`` and ``n_users``."""
    return totals.select(
        "mean_sentiment",
        F.bround("mean_sentiment", 2).alias("shown_score"),
        score_to_tag("mean_sentiment").alias("overall_tag"),
        "n_comments",
        "n_users",
    )


def compute_topic_kpis(comments: DataFrame, word_table: DataFrame) -> DataFrame:
    """Return each topic's comment and user counts, mean sentiment and top word, if any."""
    topic_top_words = top_n_per_group(
        word_table, ["subreddit"], [F.desc("frequency"), "ngram"], 1
    )
    return (
        comments.groupBy("subreddit")
        .agg(n_comments(), count_distinct_users(), mean_sentiment())
        .join(
            topic_top_words.select("subreddit", F.col("ngram").alias("top_word")),
            "subreddit",
            "left",
        )
    )


def sentiment_per_second(comments: DataFrame) -> DataFrame:
    """Return the comment count and mean sentiment for each second that has comments."""
    event_time = F.timestamp_seconds("created").alias("event_time")
    return comments.groupBy(event_time).agg(n_comments(), mean_sentiment())


def tags_per_minute(comments: DataFrame) -> DataFrame:
    """Count comments by minute and sentiment tag, omitting empty combinations."""
    return comments.groupBy(
        floor_time("created", SECONDS_PER_MINUTE).alias("minute_start"),
        score_to_tag("sentiment_score").alias("sentiment_tag"),
    ).agg(n_comments())


def tag_distribution(comments: DataFrame) -> DataFrame:
    """Return the count and share of all three tags, including tags with no comments."""
    counts = comments.agg(*count_tags(), F.count("*")).toDF(*TAGS, "n_all")
    return counts.unpivot("n_all", list(TAGS), "sentiment_tag", "n_comments").select(
        "sentiment_tag",
        "n_comments",
        F.try_divide("n_comments", "n_all").alias("share"),
    )


def filter_recent_periods(
    comments: DataFrame, lookback: int, period_seconds: int
) -> DataFrame:
    """Keep comments from the latest period and the ``lookback`` periods before it.

    The cutoff is a scalar subquery, which Spark pushes down to the scan to skip older row groups.
    """
    cutoff = (
        period_number(F.max("created"), period_seconds) - lookback
    ) * period_seconds
    return comments.filter(F.col("created") >= comments.select(cutoff).scalar())


def recent_sentiment_per_second(comments: DataFrame) -> DataFrame:
    """Return per-second sentiment for the last half minute of data."""
    return sentiment_per_second(filter_recent_periods(comments, ZOOM_SECONDS, 1))


def recent_tags_per_minute(comments: DataFrame) -> DataFrame:
    """Return per-minute tag counts for the last half hour of data."""
    return tags_per_minute(
        filter_recent_periods(comments, ZOOM_MINUTES, SECONDS_PER_MINUTE)
    )


def feed(comments: DataFrame) -> DataFrame:
    """Return tagged comments, newest first. Apply ``limit`` to get a page without a full sort."""
    return select_feed_columns(comments).orderBy(F.desc("event_time"), "id")


def build_numbered_feed(comments: DataFrame) -> DataFrame:
    """Return the feed with a row number in ``place`` for pagination."""
    feed_df = select_feed_columns(comments)
    return add_row_numbers(feed_df, [F.desc("event_time"), "id"], "place").select(
        "place", *feed_df.columns
    )


def select_feed_columns(comments: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the feed columns and any ``extra_cols``, without sorting."""
    return comments.select(
        "id",
        F.timestamp_seconds("created").alias("event_time"),
        "body",
        score_to_tag("sentiment_score").alias("sentiment_tag"),
        *extra_cols,
    )


def top_words(word_table: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent words across topics and runs, with mean sentiment and tag."""
    order_by = [F.desc("frequency"), "ngram"]
    most_frequent = merge_partials(word_table).orderBy(*order_by).limit(n)
    return most_frequent.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"),
        "ngram",
        "frequency",
        "mean_sentiment",
        score_to_tag("mean_sentiment").alias("sentiment_tag"),
    )
