"""Audience queries: user profiles, retention, overlap between topics and bot detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import audiences, bots, users
from threadpulse.plans import sql_parts as sql
from threadpulse.session import new_scratch_path
from threadpulse.sources.dataset import Dataset
from threadpulse.sources.files import write_table


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's activity metrics, most active topic and sentiment."""
    return users.author_profiles(Dataset(spark, data_dir).comments)


AUTHOR_PROFILES_SQL = f"""
WITH {sql.COMMENTS}
SELECT author, count(*) AS n_comments, count(DISTINCT subreddit) AS n_topics,
       count(DISTINCT created // 86400) AS n_days, {sql.timestamp("min(created)")} AS first_seen,
       {sql.timestamp("max(created)")} AS last_seen,
       first(subreddit ORDER BY n_in_topic DESC, subreddit) AS home_topic,
       avg(sentiment_score) AS mean_sentiment,
       count(*) FILTER (sentiment_score <= -0.05) AS n_negative
FROM (SELECT *, count(*) OVER (PARTITION BY author, subreddit) AS n_in_topic FROM comments)
WHERE author IS NOT NULL GROUP BY author
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cohort retention for each topic's new users."""
    return users.compute_cohort_retention(Dataset(spark, data_dir).comments)


USER_RETENTION_SQL = f"""
WITH visits AS (
    SELECT subreddit, author, {sql.EVENT_DATE} AS day,
           min(day) OVER (PARTITION BY subreddit, author) AS cohort_date
    FROM stored_comments WHERE author IS NOT NULL
), cohorts AS (
    SELECT subreddit, cohort_date, count(DISTINCT author) AS size FROM visits GROUP BY 1, 2
)
SELECT subreddit, cohort_date, (day - cohort_date)::INTEGER AS days_later,
       count(DISTINCT author) AS n_users, n_users / size AS share
FROM visits JOIN cohorts USING (subreddit, cohort_date) GROUP BY 1, 2, 3, size
"""


def approx_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per topic and day, and use them to estimate daily and weekly distinct users."""
    sketches = users.daily_user_sketches(Dataset(spark, data_dir).comments)
    return users.estimate_users(
        write_table(sketches, output or new_scratch_path(spark, "sketches"))
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all topic pairs that share at least two users."""
    return audiences.compute_audience_overlap(Dataset(spark, data_dir).comments)


_OVERLAP_CTES = """members AS (
    SELECT subreddit, author, count(*) OVER (PARTITION BY subreddit) AS size
    FROM stored_comments WHERE author IS NOT NULL GROUP BY 1, 2
), shared AS (
    SELECT a.subreddit AS topic_a, b.subreddit AS topic_b, count(*) AS n_shared,
           a.size + b.size - n_shared AS n_either
    FROM members a JOIN members b USING (author)
    GROUP BY 1, 2, a.size, b.size HAVING n_shared >= 2
)"""

AUDIENCE_OVERLAP_SQL = f"""
WITH {_OVERLAP_CTES}
SELECT topic_a, topic_b, n_shared, n_shared / n_either AS jaccard
FROM shared WHERE topic_a < topic_b
"""


def topic_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topics into communities that are connected through shared users."""
    return audiences.find_communities(Dataset(spark, data_dir).comments)


TOPIC_COMMUNITIES_SQL = f"""
WITH RECURSIVE {_OVERLAP_CTES}, reachable(subreddit, other) AS (
    SELECT subreddit, subreddit FROM stored_comments
    UNION
    SELECT subreddit, topic_b FROM reachable JOIN shared ON topic_a = other
    WHERE 10 * n_shared >= n_either
)
SELECT subreddit, min(other) AS community, count(*) AS n_topics FROM reachable GROUP BY 1
"""


def bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume accounts where at least half the texts duplicate their own earlier ones."""
    return bots.find_bots(Dataset(spark, data_dir).comments)


BOT_ACCOUNTS_SQL = rf"""
WITH {sql.COMMENTS}, texts AS (
    SELECT *, if(regexp_full_match(body, '[\s\x0B]*|\[deleted\]|\[removed\]'), NULL, body) AS text
    FROM comments
)
SELECT author, count(*) AS n_comments, count(DISTINCT text) AS n_texts, max(n) AS n_top_text,
       avg(sentiment_score) AS mean_sentiment
FROM (SELECT *, count(text) OVER (PARTITION BY author, text) AS n FROM texts)
WHERE author IS NOT NULL GROUP BY 1 HAVING count(text) >= greatest(20, 2 * n_texts)
"""


def bot_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's sentiment with and without bots, and flag changes in its overall tag."""
    comments = Dataset(spark, data_dir).comments
    return bots.compute_bot_influence(comments, bots.find_bots(comments))


BOT_INFLUENCE_SQL = f"""
WITH {sql.COMMENTS}
SELECT subreddit, count(*) AS n_comments, count(bot) AS n_bot_comments,
       avg(sentiment_score) AS mean_sentiment,
       avg(sentiment_score) FILTER (bot IS NULL) AS human_sentiment,
       {sql.sentiment_tag("mean_sentiment")} <> {sql.sentiment_tag("human_sentiment")} AS tag_changes
FROM comments LEFT JOIN (SELECT author AS bot FROM ({BOT_ACCOUNTS_SQL})) ON bot = author GROUP BY 1
"""
