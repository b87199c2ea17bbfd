"""Detect bots by their duplicate comments and measure their effect on sentiment metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.counts import n_comments, sum_columns
from threadpulse.functions.sentiment import (
    mean_sentiment_from_totals,
    mean_sentiment,
    aggregate_score_totals,
    score_to_tag,
)
from threadpulse.functions.text import hash_text
from threadpulse.operators.joins import join_lookup
from threadpulse.operators.users import filter_known_authors

# Matches bodies with no authored text: blanks and placeholders for deleted or removed comments.
EMPTY_BODY_PATTERN = r"^(\s*|\[deleted\]|\[removed\])\z"


def find_bots(
    comments: DataFrame, min_comments: int = 20, min_avg_copies: int = 2
) -> DataFrame:
    """Find authors who repeatedly post the same texts.

    A bot has at least ``min_comments`` non-empty comments and averages at least ``min_avg_copies``
    per distinct text. ``n_texts`` counts distinct texts, and ``n_top_text`` the copies of the most
    frequent. Null, blank and deleted bodies count only towards ``n_comments`` and mean sentiment.
    """
    n_copies = F.when(F.col("text").isNotNull(), F.col("n_comments"))
    n_written = F.col("n_written")
    return (
        filter_known_authors(comments)
        .groupBy(
            "author",
            F.when(~F.col("body").rlike(EMPTY_BODY_PATTERN), hash_text("body")).alias(
                "text"
            ),
        )
        .agg(n_comments(), *aggregate_score_totals())
        .groupBy("author")
        .agg(
            *sum_columns("n_comments", "n_scored", "score_sum"),
            F.count("text").alias("n_texts"),
            F.sum(n_copies).alias("n_written"),
            F.max(n_copies).alias("n_top_text"),
        )
        .filter(
            (n_written >= min_comments)
            & (n_written >= F.col("n_texts") * min_avg_copies)
        )
        .select(
            "author",
            "n_comments",
            "n_texts",
            "n_top_text",
            mean_sentiment_from_totals(),
        )
    )


def compute_bot_influence(comments: DataFrame, bots: DataFrame) -> DataFrame:
    """Compute each topic's mean sentiment with and without the authors listed in ``bots``."""
    bot_flags = bots.select("author", F.lit(True).alias("is_bot"))
    comment_scores = comments.select("subreddit", "author", "sentiment_score")
    human_score = F.when(F.col("is_bot").isNull(), F.col("sentiment_score"))
    return (
        join_lookup(comment_scores, bot_flags, ["author"], "left")
        .groupBy("subreddit")
        .agg(
            n_comments(),
            F.count("is_bot").alias("n_bot_comments"),
            mean_sentiment(),
            F.avg(human_score).alias("human_sentiment"),
        )
        .withColumn(
            "tag_changes",
            score_to_tag("mean_sentiment") != score_to_tag("human_sentiment"),
        )
    )
