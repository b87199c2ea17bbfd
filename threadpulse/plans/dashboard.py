"""Dashboard queries: one per panel, plus a full refresh of all panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.jobs.dashboard import refresh
from threadpulse.operators import panels
from threadpulse.plans import sql_parts as sql
from threadpulse.session import new_scratch_path
from threadpulse.sources.dataset import Dataset


def kpi_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs: overall sentiment and its tag, comment count and user count."""
    return panels.compute_kpis(Dataset(spark, data_dir).comments)


KPI_CARD_SQL = f"""
WITH {sql.COMMENTS}
SELECT avg(sentiment_score) AS mean_sentiment, round_even(mean_sentiment, 2) AS shown_score,
       {sql.sentiment_tag("mean_sentiment")} AS overall_tag, count(*) AS n_comments, {sql.N_USERS} AS n_users
FROM comments
"""


def sentiment_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sentiment per second, newest first."""
    series = panels.sentiment_per_second(Dataset(spark, data_dir).comments)
    return series.orderBy(F.desc("event_time"))


SENTIMENT_PER_SECOND_SQL = f"""
WITH {sql.COMMENTS}
SELECT {sql.timestamp()} AS event_time, count(*) AS n_comments,
       avg(sentiment_score) AS mean_sentiment
FROM comments GROUP BY 1
"""


def trailing_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing half minute of the per-second series, ending at the latest comment."""
    return panels.recent_sentiment_per_second(Dataset(spark, data_dir).comments)


TRAILING_SECONDS_SQL = f"""
SELECT * FROM ({SENTIMENT_PER_SECOND_SQL})
QUALIFY event_time >= max(event_time) OVER () - INTERVAL 31 SECONDS
"""


def tags_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per minute and sentiment tag."""
    return panels.tags_per_minute(Dataset(spark, data_dir).comments)


TAGS_PER_MINUTE_SQL = f"""
WITH {sql.COMMENTS}
SELECT {sql.MINUTE_START} AS minute_start, {sql.sentiment_tag()} AS sentiment_tag, count(*) AS n_comments
FROM comments GROUP BY 1, 2
"""


def trailing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing half hour of per-minute tag counts, ending at the latest comment."""
    return panels.recent_tags_per_minute(Dataset(spark, data_dir).comments)


TRAILING_MINUTES_SQL = f"""
SELECT * FROM ({TAGS_PER_MINUTE_SQL})
QUALIFY minute_start >= max(minute_start) OVER () - INTERVAL 1830 SECONDS
"""


def tag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of positive, neutral and negative comments."""
    return panels.tag_distribution(Dataset(spark, data_dir).comments)


TAG_DISTRIBUTION_SQL = f"""
WITH {sql.COMMENTS}, {sql.ALL_TAGS}
SELECT tag AS sentiment_tag, count(id) AS n_comments,
       n_comments / nullif(sum(n_comments) OVER (), 0) AS share
FROM all_tags LEFT JOIN comments ON tag = {sql.sentiment_tag()} GROUP BY tag
"""


def comment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all comments with their tag, numbered newest first for pagination."""
    return panels.build_numbered_feed(Dataset(spark, data_dir).comments)


COMMENT_FEED_SQL = f"""
WITH {sql.COMMENTS}
SELECT row_number() OVER (ORDER BY created DESC, id) AS place, id,
       {sql.timestamp()} AS event_time, body, {sql.sentiment_tag()} AS sentiment_tag
FROM comments
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words across the word tables, with mean sentiment and tag."""
    return panels.top_words(Dataset(spark, data_dir).table("word_partials"))


TOP_WORDS_SQL = f"""
WITH {sql.MERGED_PARTIALS}
SELECT (row_number() OVER (ORDER BY frequency DESC, ngram))::INTEGER AS place, ngram, frequency,
       mean_sentiment, {sql.sentiment_tag("mean_sentiment")} AS sentiment_tag
FROM merged QUALIFY place <= 20
"""


def refresh_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all panel data and the feed in one refresh, and return the panels."""
    dataset = Dataset(spark, data_dir)
    dashboard = refresh(dataset.comments, dataset.table("word_partials"))
    return dashboard.write(output or new_scratch_path(spark, "dashboard")).panels


REFRESH_DASHBOARD_SQL = f"""
SELECT 'kpi' AS panel, 'comments' AS item, n_comments AS n, mean_sentiment FROM ({KPI_CARD_SQL})
UNION ALL SELECT 'kpi', 'users', n_users, NULL FROM ({KPI_CARD_SQL})
UNION ALL SELECT 'tags', sentiment_tag, n_comments, NULL FROM ({TAG_DISTRIBUTION_SQL})
UNION ALL SELECT 'words', ngram, frequency, mean_sentiment FROM ({TOP_WORDS_SQL})
UNION ALL SELECT 'second', strftime(event_time, '%Y-%m-%d %H:%M:%S'), n_comments, mean_sentiment
    FROM ({SENTIMENT_PER_SECOND_SQL})
UNION ALL SELECT 'minute_' || sentiment_tag, strftime(minute_start, '%Y-%m-%d %H:%M:%S'),
    n_comments, NULL FROM ({TAGS_PER_MINUTE_SQL})
"""
