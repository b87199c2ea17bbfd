"""Queries on topic sentiment by day, flair and votes, and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import breakdowns, keywords, time_series
from threadpulse.plans import sql_parts as sql
from threadpulse.sources.dataset import Dataset


def topic_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate summary metrics and tag counts per topic and day, with all subtotals."""
    return breakdowns.topic_day_rollup(Dataset(spark, data_dir).comments)


TOPIC_DAY_ROLLUP_SQL = f"""
WITH {sql.COMMENTS}
SELECT ['topic_day', 'topic', 'day', 'all'][grouping(subreddit, event_date) + 1] AS grain,
       subreddit, event_date, count(*) AS n_comments, {sql.N_USERS} AS n_users, {sql.TAG_COUNTS},
       avg(sentiment_score) AS mean_sentiment
FROM (SELECT *, {sql.EVENT_DATE} AS event_date FROM comments) GROUP BY CUBE (subreddit, event_date)
"""


def flair_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean sentiment of each post flair with that of its topic."""
    return breakdowns.flair_sentiment(Dataset(spark, data_dir).comments)


FLAIR_SENTIMENT_SQL = f"""
WITH {sql.COMMENTS}, whole AS (
    SELECT subreddit, count(*) AS n, avg(sentiment_score) AS topic_mean FROM comments GROUP BY 1
)
SELECT subreddit, flair, count(*) AS n_comments, n_comments / n AS share,
       avg(sentiment_score) AS mean_sentiment, topic_mean
FROM comments JOIN whole USING (subreddit) GROUP BY subreddit, flair, n, topic_mean
"""


def mood_change_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each day's overall sentiment change into per-topic sentiment and volume effects."""
    return breakdowns.decompose_sentiment_change(Dataset(spark, data_dir).comments)


MOOD_CHANGE_SOURCES_SQL = f"""
WITH {sql.COMMENTS}, cells AS (
    SELECT {sql.EVENT_DATE} AS event_date, subreddit, count(*) AS n, avg(sentiment_score) AS mean,
           n / sum(n) OVER (PARTITION BY event_date) AS share
    FROM comments WHERE sentiment_score IS NOT NULL GROUP BY 1, 2
), earlier AS (
    SELECT event_date + 1 AS event_date, subreddit, mean AS old_mean, share AS old_share FROM cells
), days AS (
    SELECT event_date, sum(old_share * old_mean) AS old_overall
    FROM earlier SEMI JOIN cells USING (event_date) GROUP BY 1
)
SELECT event_date, subreddit, coalesce(n, 0) AS n_scored,
       coalesce((share + old_share) / 2 * (mean - old_mean), 0) AS mood_effect,
       coalesce(share * (mean - old_overall), 0)
           - coalesce(old_share * (old_mean - old_overall), 0) - mood_effect AS volume_effect
FROM cells FULL JOIN earlier USING (event_date, subreddit) JOIN days USING (event_date)
"""


def extreme_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most positive and three most negative comments per topic and day."""
    return breakdowns.get_extreme_comments(Dataset(spark, data_dir).comments)


EXTREME_COMMENTS_SQL = f"""
WITH {sql.COMMENTS}
SELECT subreddit, {sql.EVENT_DATE} AS event_date, {sql.sentiment_tag()} AS sentiment_tag,
       (row_number() OVER (PARTITION BY subreddit, event_date, sentiment_tag
                           ORDER BY abs(sentiment_score) DESC, created DESC, id))::INTEGER AS place,
       id, created, body, sentiment_score
FROM comments WHERE abs(sentiment_score) >= 0.05 QUALIFY place <= 3
"""


def votes_and_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation between comment votes and sentiment in each topic."""
    return breakdowns.correlate_votes_and_sentiment(Dataset(spark, data_dir).comments)


VOTES_AND_SENTIMENT_SQL = f"""
WITH {sql.COMMENTS}, ranked AS (
    SELECT subreddit, sentiment_score, greatest(score, 0) AS votes,
           rank() OVER (PARTITION BY subreddit ORDER BY score)
               + (count(*) OVER (PARTITION BY subreddit, score) - 1) / 2 AS x,
           rank() OVER (PARTITION BY subreddit ORDER BY sentiment_score)
               + (count(*) OVER (PARTITION BY subreddit, sentiment_score) - 1) / 2 AS y
    FROM comments WHERE score IS NOT NULL AND sentiment_score IS NOT NULL
)
SELECT subreddit, count(*) AS n_comments, avg(sentiment_score) AS mean_sentiment,
       sum(votes * sentiment_score) / nullif(sum(votes), 0) AS weighted_sentiment,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM ranked GROUP BY 1
"""


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment quantiles per topic to show the spread that a mean hides."""
    return breakdowns.sentiment_quantiles(Dataset(spark, data_dir).comments)


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-hour rolling mean sentiment per topic and minute."""
    return time_series.rolling_sentiment(Dataset(spark, data_dir).comments)


ROLLING_SENTIMENT_SQL = f"""
WITH {sql.COMMENTS}, minutes AS (
    SELECT subreddit, created // 60 AS minute, count(*) AS n_comments FROM comments GROUP BY 1, 2
)
SELECT m.subreddit, {sql.timestamp("minute * 60")} AS minute_start, n_comments,
       count(*) AS n_window, avg(sentiment_score) AS mean_sentiment
FROM minutes m JOIN comments c
    ON c.subreddit = m.subreddit AND created // 60 BETWEEN minute - 59 AND minute
GROUP BY 1, 2, 3
"""


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly sentiment series per listed topic, with exponential smoothing."""
    dataset = Dataset(spark, data_dir)
    return time_series.smoothed_hourly_series(dataset.comments, dataset.topics)


HOURLY_GRID_SQL = f"""
WITH {sql.COMMENTS}, {sql.TOPICS}, hours AS (
    SELECT unnest(generate_series(min(created) // 3600, max(created) // 3600)) AS hour FROM comments
)
SELECT t.subreddit, hour, count(id) AS n_comments, avg(sentiment_score) AS mean_sentiment
FROM topics t CROSS JOIN hours
LEFT JOIN comments c ON c.subreddit = t.subreddit AND created // 3600 = hour GROUP BY 1, 2
"""

HOURLY_SERIES_FILLED_SQL = f"""
SELECT subreddit, {sql.timestamp("hour * 3600")} AS hour_start, n_comments, mean_sentiment,
       list_reduce(means, lambda level, mean: 0.3 * mean + 0.7 * level) AS smoothed
FROM (SELECT *, list(mean_sentiment) FILTER (mean_sentiment IS NOT NULL)
                    OVER (PARTITION BY subreddit ORDER BY hour) AS means
      FROM ({HOURLY_GRID_SQL}))
"""


def sentiment_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a topic's sentiment deviates sharply from the previous 24 hours."""
    return time_series.detect_sentiment_shifts(Dataset(spark, data_dir).comments)


SENTIMENT_SHIFT_ALERTS_SQL = f"""
WITH {sql.COMMENTS}, hours AS (
    SELECT subreddit, created // 3600 AS hour, count(*) AS n_scored,
           avg(sentiment_score) AS mean_sentiment
    FROM comments WHERE sentiment_score IS NOT NULL GROUP BY 1, 2
)
SELECT h.subreddit, {sql.timestamp("hour * 3600")} AS hour_start, n_scored, mean_sentiment,
       avg(sentiment_score) AS baseline_mean,
       CASE WHEN count(DISTINCT sentiment_score) > 1
            THEN (mean_sentiment - baseline_mean) * sqrt(n_scored) / stddev_samp(sentiment_score)
       END AS z_score,
       coalesce(n_scored >= 5 AND abs(z_score) >= 3, false) AS alert
FROM hours h LEFT JOIN comments c
    ON c.subreddit = h.subreddit AND created // 3600 BETWEEN hour - 24 AND hour - 1
GROUP BY 1, 2, 3, 4
"""


def volume_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each topic's comment volume bursts by time range, peak and mean sentiment."""
    return time_series.summarise_bursts(
        time_series.detect_burst_periods(Dataset(spark, data_dir).comments)
    )


_BURST_CTES = """busy AS (
    SELECT subreddit, created // 600 AS bucket, count(*) AS n,
           sum(n) OVER (PARTITION BY subreddit) AS n_topic
    FROM comments GROUP BY 1, 2
    QUALIFY n >= 3 AND n * (max(bucket) OVER () - min(bucket) OVER () + 1) >= 5 * n_topic
), runs AS (
    SELECT *, bucket - row_number() OVER (PARTITION BY subreddit ORDER BY bucket) AS run FROM busy
)"""

VOLUME_BURSTS_SQL = f"""
WITH {sql.COMMENTS}, {_BURST_CTES}
SELECT r.subreddit, {sql.timestamp("min(bucket) * 600")} AS burst_start,
       {sql.timestamp("max(bucket) * 600 + 600")} AS burst_end, count(*) AS n_comments,
       max(n) AS peak, avg(sentiment_score) AS mean_sentiment
FROM runs r JOIN comments c ON c.subreddit = r.subreddit AND created // 600 = bucket
GROUP BY r.subreddit, run
"""


def burst_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five words that most exceed their expected count in each volume burst."""
    dataset = Dataset(spark, data_dir)
    burst_periods = time_series.detect_burst_periods(dataset.comments)
    return keywords.find_burst_words(
        dataset.comment_texts, burst_periods, dataset.stop_words
    )


BURST_WORDS_SQL = f"""
WITH {sql.COMMENT_WORDS}, {_BURST_CTES}, bursts AS (
    SELECT subreddit, min(bucket) AS opens, max(bucket) AS closes, sum(n) / n_topic AS share
    FROM runs GROUP BY subreddit, run, n_topic
), uses AS (
    SELECT subreddit, ngram, created, count(*) OVER (PARTITION BY subreddit, ngram) AS in_topic
    FROM words GROUP BY subreddit, ngram, created, id
)
SELECT b.subreddit, {sql.timestamp("opens * 600")} AS burst_start,
       (row_number() OVER (PARTITION BY b.subreddit, opens
                           ORDER BY count(*) - in_topic * share DESC, ngram))::INTEGER AS place,
       ngram, count(*) AS n_comments, in_topic * share AS expected
FROM bursts b JOIN uses u ON u.subreddit = b.subreddit AND created // 600 BETWEEN opens AND closes
GROUP BY b.subreddit, opens, share, ngram, in_topic HAVING n_comments > greatest(1, expected)
QUALIFY place <= 5
"""
