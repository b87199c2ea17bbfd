"""User analytics: profiles, cohort retention, sessionization and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.counts import n_comments, build_user_sketch
from threadpulse.functions.sentiment import (
    is_negative,
    mean_sentiment_from_totals,
    aggregate_score_totals,
)
from threadpulse.functions.times import SECONDS_PER_DAY, period_number, utc_date
from threadpulse.operators.ordering import add_rolling_aggregates

SESSION_TOTALS = ("n_comments", "n_scored", "score_sum")


def filter_known_authors(comments: DataFrame) -> DataFrame:
    """Keep comments with a non-null author."""
    return comments.filter(F.col("author").isNotNull())


def author_profiles(comments: DataFrame) -> DataFrame:
    """Compute each author's activity, most active topic and sentiment in a single pass."""
    with_day = filter_known_authors(comments).withColumn(
        "day", period_number("created", SECONDS_PER_DAY)
    )
    topic_and_day_stats = with_day.groupingSets(
        [["author", "subreddit"], ["author", "day"]], "author", "subreddit", "day"
    ).agg(
        n_comments(),
        *aggregate_score_totals(),
        F.count_if(is_negative(F.col("sentiment_score"))).alias("n_negative"),
        F.min("created").alias("first"),
        F.max("created").alias("last"),
    )
    is_topic_row = F.col("day").isNull()
    topic_sort_key = F.when(is_topic_row, F.struct(-F.col("n_comments"), "subreddit"))
    total_cols = ("n_comments", "n_negative", "n_scored", "score_sum")
    profiles = topic_and_day_stats.groupBy("author").agg(
        *[F.sum(F.when(is_topic_row, F.col(name))).alias(name) for name in total_cols],
        F.count("subreddit").alias("n_topics"),
        F.count("day").alias("n_days"),
        F.timestamp_seconds(F.min("first")).alias("first_seen"),
        F.timestamp_seconds(F.max("last")).alias("last_seen"),
        F.min(topic_sort_key)["subreddit"].alias("home_topic"),
    )
    return profiles.select(
        "author",
        "n_comments",
        "n_topics",
        "n_days",
        "first_seen",
        "last_seen",
        "home_topic",
        mean_sentiment_from_totals(),
        "n_negative",
    )


def compute_cohort_retention(comments: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts defined by the date of a user's first comment in a topic.

    Both windows have at most one row per calendar day in each partition.
    """
    activity = filter_known_authors(comments).select(
        "subreddit", "author", utc_date("created").alias("day")
    )
    cohort_date = F.min("day").over(Window.partitionBy("subreddit", "author"))
    cohort_size = F.max("n_users").over(Window.partitionBy("subreddit", "cohort_date"))
    return (
        activity.distinct()
        .withColumn("cohort_date", cohort_date)
        .groupBy(
            "subreddit",
            "cohort_date",
            F.datediff("day", "cohort_date").alias("days_later"),
        )
        .agg(F.count("*").alias("n_users"))
        .withColumn("share", F.col("n_users") / cohort_size)
    )


def daily_user_sketches(comments: DataFrame) -> DataFrame:
    """Return ``n_comments`` and a bounded-size HyperLogLog sketch of users per topic and day."""
    return comments.groupBy("subreddit", utc_date("created").alias("event_date")).agg(
        n_comments(), build_user_sketch().alias("sketch")
    )


def estimate_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct users per day and over a trailing window, using only the daily sketches."""
    with_day = sketches.withColumn("day", F.unix_date("event_date"))
    aggregates = {"week_sketch": F.hll_union_agg("sketch")}
    return add_rolling_aggregates(
        with_day, ["subreddit"], "day", window_days - 1, aggregates
    ).select(
        "subreddit",
        "event_date",
        "n_comments",
        F.hll_sketch_estimate("sketch").alias("day_users"),
        F.hll_sketch_estimate("week_sketch").alias("week_users"),
    )


def build_partial_sessions(comments: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate comments by author and time bucket, with their ``first`` and ``last`` times.

    Buckets are ``gap_seconds`` long, so an author's comments in one bucket always belong to the
    same session. Even a high-volume bot therefore produces few partial sessions.
    """
    return (
        filter_known_authors(comments)
        .groupBy("author", period_number("created", gap_seconds).alias("slot"))
        .agg(
            F.min("created").alias("first"),
            F.max("created").alias("last"),
            n_comments(),
            *aggregate_score_totals(),
        )
        .drop("slot")
    )


def assign_session_ids(
    partial_sessions: DataFrame, gap_seconds: int, *partition_cols: str
) -> DataFrame:
    """Assign the same ``session`` id to an author's partial sessions at most ``gap_seconds`` apart.

    Numbering restarts for each combination of author and ``partition_cols``.
    """
    window = Window.partitionBy("author", *partition_cols).orderBy("first", "last")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        partial_sessions.withColumn(
            "_opens",
            F.coalesce(F.col("first") - previous_end > gap_seconds, F.lit(True)),
        )
        .withColumn("session", F.count_if("_opens").over(window))
        .drop("_opens")
    )
