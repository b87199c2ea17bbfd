"""Sentiment aggregations by topic, day, flair and vote score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.counts import n_comments, sum_columns
from threadpulse.functions.sentiment import (
    mean_sentiment_from_totals,
    aggregate_score_totals,
    count_tags,
    score_to_tag,
)
from threadpulse.functions.times import utc_date
from threadpulse.operators.joins import join_lookup
from threadpulse.operators.ordering import add_cumulative_counts, top_n_per_group
from threadpulse.session import materialize

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Ordered to match Spark's grouping_id for a cube over topic and day.
GRAINS = ("topic_day", "topic", "day", "all")

_TAG_COUNT_COLUMNS = ("n_positive", "n_neutral", "n_negative")


def topic_day_rollup(comments: DataFrame) -> DataFrame:
    """Aggregate summary metrics and tag counts at the topic-day, topic, day and overall grains."""
    metric_cols = ("n_comments", *_TAG_COUNT_COLUMNS, "n_scored", "score_sum")
    group_cols = ["subreddit", "event_date"]
    base_totals = comments.groupBy(
        "author", "subreddit", utc_date("created").alias("event_date")
    ).agg(n_comments(), *count_tags(), *aggregate_score_totals())
    grouping_sets = [
        ["author", *columns]
        for columns in (group_cols, group_cols[:1], group_cols[1:], [])
    ]
    user_totals = base_totals.groupingSets(grouping_sets, "author", *group_cols).agg(
        F.lit(list(GRAINS))[F.grouping_id()].alias("grain"),
        F.lit(1).alias("n_users"),
        *sum_columns(*metric_cols),
    )
    # Add a row of zeros so the grand total row exists even when the input is empty.
    zero_row = comments.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("grain"),
        *[F.lit(0).alias(name) for name in ("n_users", *metric_cols)],
    )
    return (
        user_totals.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("grain", *group_cols)
        .agg(*sum_columns("n_users", *metric_cols))
        .select(
            "grain",
            *group_cols,
            "n_comments",
            "n_users",
            *_TAG_COUNT_COLUMNS,
            mean_sentiment_from_totals(),
        )
    )


def flair_sentiment(comments: DataFrame) -> DataFrame:
    """Return each flair's comment count, topic share and mean sentiment, with the topic mean."""
    flair_totals = materialize(
        comments.groupBy("subreddit", "flair").agg(
            n_comments(), *aggregate_score_totals()
        )
    )
    topic_totals = flair_totals.groupBy("subreddit").agg(
        F.sum("n_comments").alias("n_topic"),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("topic_mean"),
    )
    return join_lookup(flair_totals, topic_totals, ["subreddit"]).select(
        "subreddit",
        "flair",
        "n_comments",
        (F.col("n_comments") / F.col("n_topic")).alias("share"),
        mean_sentiment_from_totals(),
        "topic_mean",
    )


def decompose_sentiment_change(comments: DataFrame) -> DataFrame:
    """Decompose the day-over-day change in overall mean sentiment into per-topic effects.

    ``mood_effect`` is the change in a topic's mean, weighted by its average share over both days.
    ``volume_effect`` is the change in its share, weighted by its deviation from the overall mean.
    A day's effects sum to its total change. Days that follow a day with no scores are omitted.
    """
    current_totals = materialize(
        comments.filter(F.col("sentiment_score").isNotNull())
        .groupBy(utc_date("created").alias("event_date"), "subreddit")
        .agg(*aggregate_score_totals())
    )
    metric_cols = ("n_scored", "score_sum", "n_before", "sum_before")
    prev_totals = current_totals.withColumn(
        "event_date", F.date_add("event_date", 1)
    ).withColumnsRenamed({"n_scored": "n_before", "score_sum": "sum_before"})
    combined = current_totals.unionByName(prev_totals, allowMissingColumns=True)
    topic_totals = (
        combined.groupBy("event_date", "subreddit")
        .agg(*sum_columns(*metric_cols))
        .fillna(0)
    )
    daily_totals = combined.groupBy("event_date").agg(
        *[F.sum(name).alias(f"all_{name}") for name in metric_cols]
    )

    share, prev_share = (
        F.col(name) / F.col(f"all_{name}") for name in ("n_scored", "n_before")
    )
    means = [
        F.try_divide("score_sum", "n_scored"),
        F.try_divide("sum_before", "n_before"),
    ]
    mean = F.coalesce(*means)
    prev_mean = F.coalesce(*reversed(means))
    prev_overall_mean = F.col("all_sum_before") / F.col("all_n_before")
    return join_lookup(topic_totals, daily_totals.dropna(), ["event_date"]).select(
        "event_date",
        "subreddit",
        "n_scored",
        ((share + prev_share) / 2 * (mean - prev_mean)).alias("mood_effect"),
        ((share - prev_share) * ((mean + prev_mean) / 2 - prev_overall_mean)).alias(
            "volume_effect"
        ),
    )


def get_extreme_comments(comments: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most positive and negative comments per topic and day, latest first on ties."""
    group_cols = ["subreddit", "event_date", "sentiment_tag"]
    non_neutral = comments.withColumns(
        {
            "event_date": utc_date("created"),
            "sentiment_tag": score_to_tag("sentiment_score"),
        }
    ).filter(F.col("sentiment_tag") != "neutral")
    order_by = [F.abs("sentiment_score").desc(), F.desc("created"), "id"]
    return top_n_per_group(non_neutral, group_cols, order_by, top_n).select(
        *group_cols, "place", "id", "created", "body", "sentiment_score"
    )


def correlate_votes_and_sentiment(comments: DataFrame) -> DataFrame:
    """Compute each topic's mean and vote-weighted sentiment and its vote-sentiment correlation.

    The correlation is Spearman's. Ranks are derived from histograms of distinct values to avoid
    sorting each topic's comments.
    """
    joint_counts = materialize(
        comments.filter(
            F.col("score").isNotNull() & F.col("sentiment_score").isNotNull()
        )
        .groupBy("subreddit", "score", "sentiment_score")
        .agg(F.count("*").alias("n"))
    )
    ranked = joint_counts
    for column, bucket_width in (("score", 2**16), ("sentiment_score", 2**-8)):
        ranks = _centred_ranks(joint_counts, column, bucket_width)
        ranked = join_lookup(ranked, ranks, ["subreddit", column])

    def weighted_sum(value: Column) -> Column:
        return F.sum(F.col("n") * value)

    sentiment = F.col("sentiment_score")
    votes = F.greatest("score", F.lit(0)).cast("double")
    x = F.col("score_rank")
    y = F.col("sentiment_score_rank")
    return ranked.groupBy("subreddit").agg(
        F.sum("n").alias("n_comments"),
        (weighted_sum(sentiment) / F.sum("n")).alias("mean_sentiment"),
        F.try_divide(weighted_sum(votes * sentiment), weighted_sum(votes)).alias(
            "weighted_sentiment"
        ),
        F.try_divide(
            weighted_sum(x * y), F.sqrt(weighted_sum(x * x) * weighted_sum(y * y))
        ).alias("rank_correlation"),
    )


def _centred_ranks(
    joint_counts: DataFrame, column: str, bucket_width: float
) -> DataFrame:
    """Return each value's average rank within its topic, minus the topic's mean rank."""
    histogram = joint_counts.groupBy("subreddit", column).agg(*sum_columns("n"))
    rank = F.col("n_up_to") - (F.col("n") + F.col("n_in_group")) / 2
    return add_cumulative_counts(histogram, ["subreddit"], column, bucket_width).select(
        "subreddit", column, rank.alias(f"{column}_rank")
    )


def sentiment_quantiles(comments: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate sentiment quantiles per topic using mergeable sketches with bounded rank error."""
    estimates = F.percentile_approx(
        "sentiment_score", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        comments.filter(F.col("sentiment_score").isNotNull())
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("n_scored"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def compute_daily_table_stats(stored_comments: DataFrame) -> DataFrame:
    """Compute the comments table's daily row count, topic count, time range and text length."""
    return stored_comments.groupBy("event_date").agg(
        n_comments(),
        F.count_distinct("subreddit").alias("n_topics"),
        F.min("event_time").alias("oldest"),
        F.max("event_time").alias("newest"),
        F.coalesce(F.sum(F.length("body")), F.lit(0)).alias("body_chars"),
    )
