"""Dashboard panels for all topics, built from aggregates stored per day.

Scores are summed as integer ten-thousandths. This makes means independent of comment order and
avoids floating-point errors at tag thresholds and rounding boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.counts import n_comments, count_distinct_users, sum_columns
from threadpulse.functions.sentiment import (
    SCORE_SCALE,
    TAGS,
    scaled_score,
    score_to_tag,
)
from threadpulse.functions.times import SECONDS_PER_MINUTE, period_number, utc_date
from threadpulse.operators.ordering import top_n_per_group
from threadpulse.operators.panels import ZOOM_MINUTES, ZOOM_SECONDS

COMMENT_COLUMNS = (
    *("event_date", "subreddit", "id", "author", "body"),
    *("created", "sentiment_score", "sentiment_tag"),
)

_TOTAL_COLUMNS = ("n_comments", "scaled_sum", "n_scored")


def compute_daily_totals(comments: DataFrame) -> dict[str, DataFrame]:
    """Aggregate each day and topic into ``seconds``, ``minutes`` by tag, ``tags`` and ``authors``.

    ``created`` is the bucket start for seconds and minutes, and the latest comment time for tags
    and authors.
    """
    group_cols = ("event_date", "subreddit")
    max_created = F.max("created").alias("created")
    minute_start = (
        period_number("created", SECONDS_PER_MINUTE) * SECONDS_PER_MINUTE
    ).alias("created")
    aggregates = (
        n_comments(),
        F.sum(scaled_score()).alias("scaled_sum"),
        F.count("sentiment_score").alias("n_scored"),
    )
    return {
        "seconds": comments.groupBy(*group_cols, "created").agg(*aggregates),
        "minutes": comments.groupBy(*group_cols, minute_start, "sentiment_tag").agg(
            *aggregates
        ),
        "tags": comments.groupBy(*group_cols, "sentiment_tag").agg(
            max_created, *aggregates
        ),
        "authors": comments.groupBy(*group_cols, "author").agg(max_created),
    }


def build_summary_panels(tag_totals: DataFrame, authors: DataFrame) -> DataFrame:
    """Build each topic's "kpi" and "tags" panels, including tags with no comments."""
    user_counts = authors.groupBy("subreddit").agg(count_distinct_users())
    topic_totals = (
        tag_totals.groupBy("subreddit")
        .agg(*sum_columns(*_TOTAL_COLUMNS))
        .join(user_counts, "subreddit")
    )
    hundredths = F.rint(
        F.try_divide("scaled_sum", F.col("n_scored") * (SCORE_SCALE // 100))
    )
    kpi = _to_panel_schema(
        topic_totals,
        "kpi",
        n_users=F.col("n_users"),
        shown_score=hundredths.cast("int") / 100,
    )
    all_tags = tag_totals.select(
        "subreddit", F.explode(F.lit(list(TAGS))).alias("sentiment_tag")
    )
    tag_distribution = (
        tag_totals.unionByName(
            all_tags.withColumn("n_comments", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("subreddit", "sentiment_tag")
        .agg(*sum_columns(*_TOTAL_COLUMNS))
    )
    return kpi.union(
        _to_panel_schema(tag_distribution, "tags", sentiment_tag=F.col("sentiment_tag"))
    )


def build_chart_panels(second_totals: DataFrame, minute_totals: DataFrame) -> DataFrame:
    """Build the "seconds" and "minutes" panels, with one output row per input row."""
    bucket_start = F.timestamp_seconds("created")
    tag = F.col("sentiment_tag")
    minute_panel = _to_panel_schema(
        minute_totals, "minutes", bucket_start=bucket_start, sentiment_tag=tag
    )
    return _to_panel_schema(second_totals, "seconds", bucket_start=bucket_start).union(
        minute_panel
    )


def get_zoom_dates(tag_totals: DataFrame) -> DataFrame:
    """Return the one or two ``event_date`` values that each topic's zoomed charts cover."""
    latest = tag_totals.groupBy("subreddit").agg(F.max("created").alias("created"))
    date_bounds = F.array(
        utc_date("created"),
        utc_date(F.col("created") - ZOOM_MINUTES * SECONDS_PER_MINUTE),
    )
    return latest.select(
        "subreddit", F.explode(F.array_distinct(date_bounds)).alias("event_date")
    )


def build_zoom_panels(second_totals: DataFrame, minute_totals: DataFrame) -> DataFrame:
    """Build each topic's zoomed charts from its totals for the dates from :func:`get_zoom_dates`.

    With that input, a window partition has at most as many rows as there are seconds in two days,
    regardless of the topic's comment volume.
    """

    def filter_recent(totals: DataFrame, lookback_seconds: int) -> DataFrame:
        max_created = F.max("created").over(Window.partitionBy("subreddit"))
        return totals.withColumn("age", max_created - F.col("created")).filter(
            F.col("age") <= lookback_seconds
        )

    return build_chart_panels(
        filter_recent(second_totals, ZOOM_SECONDS),
        filter_recent(minute_totals, ZOOM_MINUTES * SECONDS_PER_MINUTE),
    )


def top_words(word_table: DataFrame, n: int = 20) -> DataFrame:
    """Return each topic's most frequent words with their rank (``place``), sentiment and tag."""
    most_frequent = top_n_per_group(
        word_table, ["subreddit"], [F.desc("frequency"), "ngram"], n
    )
    return most_frequent.withColumn("sentiment_tag", score_to_tag("mean_sentiment"))


def _to_panel_schema(
    totals: DataFrame, panel_name: str, **overrides: Column
) -> DataFrame:
    """Project totals onto the shared panel schema. The tag defaults to that of the mean score."""
    mean = F.try_divide("scaled_sum", F.col("n_scored") * SCORE_SCALE)
    defaults = {
        "panel": F.lit(panel_name),
        "bucket_start": F.lit(None).cast("timestamp"),
        "sentiment_tag": score_to_tag(mean),
        "n_comments": F.col("n_comments"),
        "mean_sentiment": mean,
        "n_users": F.lit(None).cast("long"),
        "shown_score": F.lit(None).cast("double"),
    }
    return totals.select(
        "subreddit",
        *[value.alias(name) for name, value in (defaults | overrides).items()],
    )
