"""Producer job that publishes crawled comments to the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.messages import encode, flatten_crawled
from threadpulse.sources.bus import Bus
from threadpulse.sources.topics import read_topics
from threadpulse.streaming.runner import start_batch_query


def to_messages(crawled: DataFrame, topics: WordList) -> DataFrame:
    """Build one message per fetch of each comment that has a timestamp and a topic in ``topics``.

    The fetch id is used as the message offset, so a later fetch supersedes an earlier one.
    """
    comments = topics.keep(flatten_crawled(crawled), "subreddit")
    return (
        comments.filter(F.col("created").isNotNull())
        .distinct()
        .select(
            F.col("fetch_id").alias("msg_offset"),
            F.current_timestamp().alias("msg_time"),
            F.col("id").alias("key"),
            encode().alias("payload"),
        )
    )


def publish(crawled: DataFrame, topic_file: str, bus: Bus) -> None:
    """Publish the crawled comments for the topics in ``topic_file`` to ``bus``."""
    topics = WordList(read_topics(bus.spark, topic_file), "subreddit")
    bus.publish(to_messages(crawled, topics))


def start_publishing(
    crawled: DataFrame,
    topic_file: str,
    bus: Bus,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that publishes crawled comments with at-least-once delivery.

    The topic file is reloaded for each micro-batch, so changes take effect without a restart.
    """
    return start_batch_query(
        crawled,
        checkpoint,
        lambda batch_df, write_id: publish(batch_df, topic_file, bus),
        interval,
    )
