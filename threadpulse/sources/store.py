"""Tables written by the consumer and read by the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.sentiment import score_to_tag
from threadpulse.functions.times import utc_date
from threadpulse.sources.keyed_table import KeyedTable, TableSpec

# A comment is identified by (id, created). event_date is derived from created and is included in
# the key so that date filters can prune partitions.
COMMENTS = TableSpec(
    columns=(
        "id string, author string, body string, score int, created bigint, subreddit string,"
        " flair string, event_time timestamp, sentiment_score double, sentiment_tag string,"
        " cleaned_body array<string>, ng2_body array<string>, msg_offset bigint,"
        " msg_time timestamp, previous_score double, event_date date"
    ),
    key=("event_date", "created", "id"),
    version="msg_offset",
    partition_by="event_date",
    newest_first="created",
)

# Words seen only once are also stored, since they may occur again in a later batch.
WORDS = TableSpec(
    columns="subreddit string, ngram string, frequency bigint, n_scored bigint, score_sum double",
    key=("subreddit", "ngram"),
    added=("frequency", "n_scored", "score_sum"),
)

TRAFFIC = TableSpec(
    columns="subreddit string, n_messages bigint",
    key=("subreddit",),
    added=("n_messages",),
)

# Hourly aggregates of expired comments. Created by the first job that needs the table.
ARCHIVE = TableSpec(
    columns=(
        "subreddit string, hour_start timestamp, n_comments bigint, n_positive bigint,"
        " n_neutral bigint, n_negative bigint, n_scored bigint, score_sum double"
    ),
    key=("subreddit", "hour_start"),
    added=(
        "n_comments",
        "n_positive",
        "n_neutral",
        "n_negative",
        "n_scored",
        "score_sum",
    ),
)

_OPTIONAL_COLUMNS = {
    "cleaned_body": "array<string>",
    "ng2_body": "array<string>",
    "msg_offset": "bigint",
    "msg_time": "timestamp",
    "previous_score": "double",
}


def to_comment_rows(comments_df: DataFrame) -> DataFrame:
    """Add the derived and missing optional columns of the comments table to scored comments.

    Comments that did not come from the bus have a null offset, so any message supersedes them.
    """
    missing_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _OPTIONAL_COLUMNS.items()
        if name not in comments_df.columns
    }
    derived_cols = {
        "event_time": F.timestamp_seconds("created"),
        "event_date": utc_date("created"),
        "sentiment_tag": score_to_tag("sentiment_score"),
    }
    return comments_df.withColumns(missing_cols | derived_cols)


class Store:
    """A directory with the consumer's tables and checkpoint, and the expired comment archive."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.comments = KeyedTable(spark, f"{self.path}/comments", COMMENTS)
        self.words = KeyedTable(spark, f"{self.path}/words", WORDS)
        self.traffic = KeyedTable(spark, f"{self.path}/traffic", TRAFFIC)
        self.tables = (self.comments, self.words, self.traffic)
        self.archive = KeyedTable(spark, f"{self.path}/archive", ARCHIVE)
        self.checkpoint = f"{self.path}/checkpoint"

    def create(self) -> Store:
        """Create any missing consumer tables. Existing tables are unchanged."""
        for table in self.tables:
            table.create()
        return self
