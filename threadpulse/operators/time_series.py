"""Time series of comment volume and sentiment per topic.

Comments are pre-aggregated by topic and period. Window functions run only on those aggregates,
so their input size depends on the length of the history and not on a topic's comment volume.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.arrays import total
from threadpulse.functions.counts import n_comments, sum_columns
from threadpulse.functions.sentiment import (
    mean_sentiment_from_totals,
    mean_sentiment,
    aggregate_score_totals,
)
from threadpulse.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    period_number,
    period_start,
)
from threadpulse.operators.ordering import add_rolling_aggregates

# Gap-filled hourly series are generated in chunks of this many hours.
HOURS_PER_CHUNK = 1024

# Period length for burst detection, in seconds.
BURST_PERIOD = 10 * SECONDS_PER_MINUTE


def _aggregate_by_period(comments: DataFrame, period_seconds: int) -> DataFrame:
    period = period_number("created", period_seconds).alias("period")
    return comments.groupBy("subreddit", period).agg(
        n_comments(), *aggregate_score_totals()
    )


def rolling_sentiment(comments: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Compute rolling mean sentiment for each topic and minute that has comments.

    The window covers the last ``window_minutes`` clock minutes.
    """
    aggregates = {
        "n_window": F.sum("n_comments"),
        "n_scored": F.sum("n_scored"),
        "score_sum": F.sum("score_sum"),
    }
    series = _aggregate_by_period(comments, SECONDS_PER_MINUTE)
    return add_rolling_aggregates(
        series, ["subreddit"], "period", window_minutes - 1, aggregates
    ).select(
        "subreddit",
        period_start("period", SECONDS_PER_MINUTE).alias("minute_start"),
        "n_comments",
        "n_window",
        mean_sentiment_from_totals(),
    )


def build_hourly_grid(comments: DataFrame, topics: DataFrame) -> DataFrame:
    """Return gap-filled ``n_comments`` and ``mean_sentiment`` per listed topic and ``hour``.

    Hours are numbered from the epoch and span all comments, including those of unlisted topics.
    """
    return _fill_missing_hours(
        _build_time_chunks(comments, topics), _aggregate_by_hour(comments)
    ).drop("stretch")


def _build_time_chunks(comments: DataFrame, topics: DataFrame) -> DataFrame:
    """Return a row per topic and time chunk (``stretch``), with its ``first`` and ``last`` hour."""
    hour = period_number("created", SECONDS_PER_HOUR)
    min_hour, max_hour = comments.agg(F.min(hour), F.max(hour)).first()
    min_hour, max_hour = F.lit(min_hour).cast("long"), F.lit(max_hour).cast("long")
    chunk_ids = F.sequence(
        *(period_number(bound, HOURS_PER_CHUNK) for bound in (min_hour, max_hour))
    )
    start = F.col("stretch") * HOURS_PER_CHUNK
    bounds = {
        "first": F.greatest(start, min_hour),
        "last": F.least(start + HOURS_PER_CHUNK - 1, max_hour),
    }
    return topics.select(
        "subreddit", F.explode(chunk_ids).alias("stretch")
    ).withColumns(bounds)


def _aggregate_by_hour(comments: DataFrame) -> DataFrame:
    hour = period_number("created", SECONDS_PER_HOUR).alias("hour")
    hourly_stats = comments.groupBy("subreddit", hour).agg(
        n_comments(), mean_sentiment()
    )
    return hourly_stats.withColumn("stretch", period_number("hour", HOURS_PER_CHUNK))


def _fill_missing_hours(chunks: DataFrame, hourly_stats: DataFrame) -> DataFrame:
    """Expand chunks to one row per hour and left join the hourly statistics.

    Chunks are repartitioned across all cores before the explode, while the shuffle is still small.
    """
    n_partitions = chunks.sparkSession.sparkContext.defaultParallelism
    return (
        chunks.repartition(n_partitions, "subreddit", "stretch")
        .withColumn("hour", F.explode(F.sequence("first", "last")))
        .drop("first", "last")
        .join(hourly_stats, ["subreddit", "stretch", "hour"], "left")
        .fillna({"n_comments": 0})
    )


def smoothed_hourly_series(
    comments: DataFrame, topics: DataFrame, alpha: float = 0.3
) -> DataFrame:
    """Return the gap-filled hourly series with an exponential moving average (EMA) of sentiment.

    The EMA skips hours with a null mean. Its recurrence is unrolled until older terms fall below
    double precision, so it can be computed with window functions: one within each chunk, and one
    to carry state between chunks.
    """
    lookback = math.ceil(math.log(sys.float_info.epsilon / 4) / math.log(1 - alpha))
    has_mean = F.col("mean_sentiment").isNotNull()

    def compute_ema(means_col: str, initial: Column) -> Column:
        initial = F.coalesce(initial, F.get(means_col, 0))
        return F.aggregate(
            means_col, initial, lambda ema, mean: ema + alpha * (mean - ema)
        )

    hourly_stats = _aggregate_by_hour(comments)
    ordered_means = F.sort_array(F.collect_list(F.struct("hour", "mean_sentiment")))[
        "mean_sentiment"
    ]
    chunk_window = Window.partitionBy("subreddit").orderBy("stretch")
    chunk_tails = F.collect_list("tail").over(chunk_window.rowsBetween(-lookback, 0))
    chunk_end_emas = (
        hourly_stats.filter(has_mean)
        .groupBy("subreddit", "stretch")
        .agg(
            F.slice(
                ordered_means, -F.least(F.count("*"), F.lit(lookback)), lookback
            ).alias("tail")
        )
        .withColumn("means", F.flatten(chunk_tails))
        .select(
            "subreddit", "stretch", compute_ema("means", F.lit(None)).alias("closing")
        )
    )
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        _build_time_chunks(comments, topics)
        .join(chunk_end_emas, ["subreddit", "stretch"], "left")
        .withColumn(
            "opening", F.last("closing", ignorenulls=True).over(preceding_window)
        )
    )

    hour_window = Window.partitionBy("subreddit", "stretch").orderBy("hour")
    lookback_window = hour_window.partitionBy(
        "subreddit", "stretch", has_mean
    ).rowsBetween(-lookback, 0)
    return (
        _fill_missing_hours(chunks, hourly_stats)
        .withColumn("means", F.collect_list("mean_sentiment").over(lookback_window))
        .withColumn("level", F.when(has_mean, compute_ema("means", F.col("opening"))))
        .select(
            "subreddit",
            period_start("hour", SECONDS_PER_HOUR).alias("hour_start"),
            "n_comments",
            "mean_sentiment",
            F.coalesce(F.last("level", True).over(hour_window), "opening").alias(
                "smoothed"
            ),
        )
    )


def detect_sentiment_shifts(
    comments: DataFrame,
    baseline_hours: int = 24,
    min_scored: int = 5,
    min_z: float = 3.0,
) -> DataFrame:
    """Run a z-test of each topic's hourly mean against individual scores from preceding hours."""
    hourly_stats = (
        comments.filter(F.col("sentiment_score").isNotNull())
        .groupBy("subreddit", period_number("created", SECONDS_PER_HOUR).alias("hour"))
        .agg(
            *aggregate_score_totals(),
            F.var_pop("sentiment_score").alias("variance"),
            F.min("sentiment_score").alias("lowest"),
            F.max("sentiment_score").alias("highest"),
        )
        .select("*", mean_sentiment_from_totals())
    )
    baseline_aggs = {
        "baseline_n": F.sum("n_scored"),
        "baseline_sum": F.sum("score_sum"),
        "lowest": F.min("lowest"),
        "highest": F.max("highest"),
        "moments": F.collect_list(F.struct("n_scored", "mean_sentiment", "variance")),
    }

    # Pool central moments to avoid the catastrophic cancellation of a raw sum of squares.
    def sum_squared_deviations(moments: Column) -> Column:
        delta = moments["mean_sentiment"] - F.col("baseline_mean")
        return moments["n_scored"] * (moments["variance"] + delta * delta)

    stddev = F.sqrt(
        total(F.transform("moments", sum_squared_deviations))
        / (F.col("baseline_n") - 1)
    )
    scaled_diff = (F.col("mean_sentiment") - F.col("baseline_mean")) * F.sqrt(
        "n_scored"
    )
    is_anomaly = (F.col("n_scored") >= min_scored) & (F.abs("z_score") >= min_z)
    return (
        add_rolling_aggregates(
            hourly_stats,
            ["subreddit"],
            "hour",
            baseline_hours,
            baseline_aggs,
            include_current=False,
        )
        .withColumn("baseline_mean", F.col("baseline_sum") / F.col("baseline_n"))
        .withColumn(
            "z_score",
            F.when(
                F.col("lowest") < F.col("highest"), F.try_divide(scaled_diff, stddev)
            ),
        )
        .select(
            "subreddit",
            period_start("hour", SECONDS_PER_HOUR).alias("hour_start"),
            "n_scored",
            "mean_sentiment",
            "baseline_mean",
            "z_score",
            F.coalesce(is_anomaly, F.lit(False)).alias("alert"),
        )
    )


def detect_burst_periods(
    comments: DataFrame, min_comments: int = 3, factor: int = 5
) -> DataFrame:
    """Return totals for periods in which a topic has at least ``factor`` times its average volume.

    Consecutive burst periods share a ``run`` id. ``n_topic`` is the topic's total comment count.
    """
    period = period_number("created", BURST_PERIOD)
    n_periods = comments.select(F.max(period) - F.min(period) + 1).scalar()
    topic_window = Window.partitionBy("subreddit")
    count = F.col("n_comments").cast("decimal(19, 0)")
    return (
        _aggregate_by_period(comments, BURST_PERIOD)
        .withColumn("n_topic", F.sum("n_comments").over(topic_window))
        .filter(
            (count >= min_comments) & (count * n_periods >= F.col("n_topic") * factor)
        )
        .withColumn(
            "run", F.col("period") - F.row_number().over(topic_window.orderBy("period"))
        )
    )


def summarise_bursts(burst_periods: DataFrame) -> DataFrame:
    """Summarise each run from :func:`detect_burst_periods`: time range, volume and sentiment."""
    return (
        burst_periods.groupBy("subreddit", "run")
        .agg(
            period_start(F.min("period"), BURST_PERIOD).alias("burst_start"),
            period_start(F.max("period") + 1, BURST_PERIOD).alias("burst_end"),
            F.max("n_comments").alias("peak"),
            *sum_columns("n_comments", "n_scored", "score_sum"),
        )
        .select(
            "subreddit",
            "burst_start",
            "burst_end",
            "n_comments",
            "peak",
            mean_sentiment_from_totals(),
        )
    )
