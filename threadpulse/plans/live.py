"""Streaming queries that replay recorded data into a live table and return its final contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators.dictionaries import WordList
from threadpulse.plans import sql_parts as sql
from threadpulse.session import new_scratch_path
from threadpulse.sources.dataset import Dataset
from threadpulse.streaming import aggregates, corrections, replay, sequences


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "live")


def stream_kpi(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each topic's KPIs and tag counts as comments arrive."""
    table = aggregates.TopicSummaries(spark, _folder(spark, output))
    return table.catch_up(
        replay.as_stream(Dataset(spark, data_dir), "stored_comments")
    ).read()


STREAM_KPI_SQL = f"""
WITH {sql.COMMENTS}
SELECT subreddit, count(*) AS n_comments, {sql.N_USERS} AS n_users,
       avg(sentiment_score) AS mean_sentiment, {sql.sentiment_tag("mean_sentiment")} AS overall_tag,
       {sql.TAG_COUNTS}
FROM comments GROUP BY 1
"""


def stream_sentiment_per_second(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each topic's per-second sentiment series, accepting arbitrarily late comments."""
    table = aggregates.SentimentPerSecond(spark, _folder(spark, output))
    return table.catch_up(
        replay.as_stream(Dataset(spark, data_dir), "stored_comments")
    ).read()


STREAM_SENTIMENT_PER_SECOND_SQL = f"""
WITH {sql.COMMENTS}
SELECT subreddit, {sql.timestamp()} AS event_time, count(*) AS n_comments,
       avg(sentiment_score) AS mean_sentiment
FROM comments GROUP BY 1, 2
"""


def stream_sliding_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate each topic's sentiment over 30-minute sliding windows as comments arrive."""
    table = aggregates.SlidingSentiment(spark, _folder(spark, output))
    return table.catch_up(
        replay.as_stream(Dataset(spark, data_dir), "stored_comments")
    ).read()


STREAM_SLIDING_SENTIMENT_SQL = f"""
WITH {sql.COMMENTS}
SELECT subreddit, {sql.timestamp("(created // 600 - back) * 600")} AS window_start,
       count(*) AS n_comments, count(*) FILTER (sentiment_score <= -0.05) AS n_negative,
       avg(sentiment_score) AS mean_sentiment
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM comments) GROUP BY 1, 2
"""


def stream_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each day's 20 most frequent words as comments arrive."""
    dataset = Dataset(spark, data_dir)
    table = aggregates.DailyTopWords(spark, _folder(spark, output), dataset.stop_words)
    return table.catch_up(replay.as_stream(dataset, "stored_comments")).read()


STREAM_TOP_WORDS_SQL = f"""
WITH {sql.COMMENT_WORDS}, daily AS (
    SELECT {sql.EVENT_DATE} AS event_date, ngram, count(*) AS frequency,
           avg(sentiment_score) AS mean_sentiment
    FROM words GROUP BY 1, 2 HAVING frequency > 1
)
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY frequency DESC, ngram))::INTEGER
           AS place,
       ngram, frequency, mean_sentiment
FROM daily QUALIFY place <= 20
"""


def stream_author_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's comments as they arrive, tracking session length and sentiment."""
    table = sequences.AuthorSessions(spark, _folder(spark, output))
    return table.catch_up(
        replay.as_stream(Dataset(spark, data_dir), "stored_comments")
    ).read()


STREAM_AUTHOR_SESSIONS_SQL = f"""
WITH {sql.COMMENTS}, gaps AS (
    SELECT *, created - lag(created) OVER (PARTITION BY author ORDER BY created) AS gap
    FROM comments WHERE author IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY author ORDER BY created) AS visit
    FROM gaps
)
SELECT author, {sql.timestamp("min(created)")} AS first_time,
       {sql.timestamp("max(created)")} AS last_time, count(*) AS n_comments,
       avg(sentiment_score) AS mean_sentiment
FROM numbered GROUP BY author, visit
"""


def stream_approx_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain approximate distinct user counts from the bus, with fixed-size state per topic."""
    table = aggregates.UserEstimates(spark, _folder(spark, output))
    return table.catch_up(
        replay.as_stream(Dataset(spark, data_dir), "bus_messages")
    ).read()


def stream_tags_per_minute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain per-minute tag counts from the bus, deduplicating redeliveries and applying edits."""
    dataset = Dataset(spark, data_dir)
    table = corrections.MinuteTagCounts(spark, _folder(spark, output), dataset.scorer)
    return table.catch_up(replay.as_stream(dataset, "bus_messages")).read()


STREAM_TAGS_PER_MINUTE_SQL = f"""
WITH {sql.VALID_MESSAGES}, {sql.latest("usable")}, {sql.scored("latest")}
SELECT {sql.MINUTE_START} AS minute_start, {sql.sentiment_tag()} AS sentiment_tag, count(*) AS n_comments
FROM scored GROUP BY 1, 2
"""


def stream_corrected_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain word counts, deduplicating redeliveries and applying edits and deletions."""
    dataset = Dataset(spark, data_dir)
    table = corrections.CorrectedWordStats(
        spark, _folder(spark, output), dataset.scorer, dataset.stop_words
    )
    return table.catch_up(replay.as_stream(dataset, "bus_messages")).read()


STREAM_CORRECTED_WORDS_SQL = f"""
WITH {sql.VALID_MESSAGES}, {sql.latest("usable")}, {sql.scored("latest")}, {sql.words("scored")}
SELECT ngram, count(*) AS frequency, avg(sentiment_score) AS mean_sentiment
FROM words GROUP BY 1 HAVING frequency > 1
"""


def stream_live_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest version of the 100 most recent comments in each subscribed topic."""
    dataset = Dataset(spark, data_dir)
    topics = WordList(dataset.topics, "subreddit")
    table = sequences.LiveFeed(spark, _folder(spark, output), topics, dataset.scorer)
    return table.catch_up(replay.as_stream(dataset, "bus_messages")).read()


STREAM_LIVE_FEED_SQL = f"""
WITH {sql.SUBSCRIBED_MESSAGES}, {sql.latest("kept", key="subreddit, id, created")}, {sql.scored("latest")}
SELECT subreddit,
       (row_number() OVER (PARTITION BY subreddit ORDER BY created DESC, id))::INTEGER AS place,
       id, created, body, {sql.sentiment_tag()} AS sentiment_tag
FROM scored QUALIFY place <= 100
"""


def stream_closed_minutes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each topic's finalized per-minute message counts, using a ten-minute watermark."""
    table = aggregates.FinalizedMinuteCounts(spark, _folder(spark, output))
    return replay.replay_in_order(
        Dataset(spark, data_dir), "bus_messages", "msg_time", table
    )


def stream_negative_streaks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert as soon as a topic receives three consecutive negative messages."""
    dataset = Dataset(spark, data_dir)
    table = sequences.NegativeStreaks(spark, _folder(spark, output), dataset.scorer)
    return replay.replay_in_order(dataset, "bus_messages", "msg_offset", table)


STREAM_NEGATIVE_STREAKS_SQL = f"""
WITH {sql.VALID_MESSAGES}, {sql.scored("usable")}, numbered AS (
    SELECT *, count(*) FILTER (sentiment_score > -0.05)
                  OVER (PARTITION BY subreddit ORDER BY msg_offset) AS streak
    FROM scored
)
SELECT subreddit, min(msg_offset) AS first_offset,
       list(msg_offset ORDER BY msg_offset)[3] AS alert_offset,
       list_avg(list(sentiment_score ORDER BY msg_offset)[1:3]) AS mean_sentiment
FROM numbered WHERE sentiment_score <= -0.05 GROUP BY subreddit, streak HAVING count(*) >= 3
"""
