"""Live tables backed by streaming aggregations in Spark's state store.

Except in :class:`FinalizedMinuteCounts`, late comments are counted unless ``late_limit`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadpulse.functions.counts import n_comments, build_user_sketch
from threadpulse.functions.sentiment import (
    is_negative,
    mean_sentiment,
    count_tags,
    score_to_tag,
)
from threadpulse.functions.times import utc_date
from threadpulse.operators import words
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.messages import filter_valid_messages
from threadpulse.operators.ordering import top_n_per_group
from threadpulse.sources.files import Folder
from threadpulse.sources.keyed_table import TableSpec
from threadpulse.streaming import runner
from threadpulse.streaming.live_table import LiveTable, UpsertedTable


class TopicSummaries(UpsertedTable):
    """Comment, tag and exact user counts and mean sentiment per topic, from scored comments.

    Streaming does not support distinct counts, so the state also has a group per topic and author.
    A group is new if all its comments arrived in the current batch, and the table accumulates the
    count of new groups. The cost of a batch is independent of the number of users already seen.
    """

    SPEC = TableSpec(
        columns=(
            "subreddit string, n_comments bigint, n_users bigint, mean_sentiment double,"
            " overall_tag string, n_positive bigint, n_neutral bigint, n_negative bigint"
        ),
        key=("subreddit",),
        added=("n_users",),
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # In a streaming query this is the batch timestamp, which is stable across retries.
        timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
        grouping_sets = [["subreddit"], ["subreddit", "author"]]
        return timestamped_df.groupingSets(grouping_sets, "subreddit", "author").agg(
            (F.grouping("author") == 1).alias("is_topic"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            n_comments(),
            mean_sentiment(),
            *count_tags(),
        )

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        is_topic = F.col("is_topic")
        metric_cols = (
            "n_comments",
            "mean_sentiment",
            "n_positive",
            "n_neutral",
            "n_negative",
        )
        topics_df = batch_df.groupBy("subreddit").agg(
            F.count_if(~is_topic & F.col("is_new")).alias("n_users"),
            *[F.max(F.when(is_topic, F.col(name))).alias(name) for name in metric_cols],
        )
        self.table.upsert(
            topics_df.withColumn("overall_tag", score_to_tag("mean_sentiment")),
            write_id,
        )


class WindowedTable(UpsertedTable):
    """A live table that keeps state per event-time window.

    A ``late_limit`` such as ``"2 days"`` sets the watermark delay. State and late comments are
    dropped for windows behind the watermark, but their existing rows remain in the table.
    """

    def __init__(self, spark: SparkSession, folder: str, late_limit: str | None = None):
        super().__init__(spark, folder)
        self.late_limit = late_limit

    def _timed(self, stream_df: DataFrame) -> DataFrame:
        df = stream_df.withColumn("event_time", F.timestamp_seconds("created"))
        return (
            df.withWatermark("event_time", self.late_limit) if self.late_limit else df
        )


class SentimentPerSecond(WindowedTable):
    """Mean sentiment per topic and second, from scored comments."""

    SPEC = TableSpec(
        columns="subreddit string, event_time timestamp, n_comments bigint, mean_sentiment double",
        key=("subreddit", "event_time"),
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        grouped = self._timed(stream_df).groupBy("subreddit", "event_time")
        return grouped.agg(n_comments(), mean_sentiment())


class SlidingSentiment(WindowedTable):
    """Sentiment per topic over sliding windows, from scored comments."""

    LENGTH = "30 minutes"
    SLIDE = "10 minutes"
    SPEC = TableSpec(
        columns=(
            "subreddit string, window_start timestamp, n_comments bigint, n_negative bigint,"
            " mean_sentiment double"
        ),
        key=("subreddit", "window_start"),
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        n_negative = F.count_if(is_negative(F.col("sentiment_score"))).alias(
            "n_negative"
        )
        return (
            self._timed(stream_df)
            .groupBy("subreddit", F.window("event_time", self.LENGTH, self.SLIDE))
            .agg(n_comments(), n_negative, mean_sentiment())
            .withColumn("window_start", F.col("window.start"))
        )


class UserEstimates(UpsertedTable):
    """Bus message and approximate user counts per topic. State is one HLL sketch per topic."""

    SPEC = TableSpec(
        "subreddit string, n_messages bigint, n_users bigint", key=("subreddit",)
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        n_users = F.hll_sketch_estimate(build_user_sketch()).alias("n_users")
        return (
            filter_valid_messages(stream_df)
            .groupBy("subreddit")
            .agg(F.count("*").alias("n_messages"), n_users)
        )


class DailyTopWords(WindowedTable):
    """The most frequent words per day, from scored comments.

    Counts only increase, so the new top words must be among the previous top words and the words
    updated in the batch. The rest of the vocabulary is never read.
    """

    COUNT = 20
    SPEC = TableSpec(
        columns="event_date date, place int, ngram string, frequency bigint, mean_sentiment double",
        key=("event_date", "place"),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: WordList,
        late_limit: str | None = None,
    ):
        super().__init__(spark, folder, late_limit)
        self.stop_words = stop_words

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        windowed_df = self._timed(stream_df).select(
            "*", F.window("event_time", "1 day")
        )
        totals_df = words.aggregate_word_totals(windowed_df, self.stop_words, "window")
        day = utc_date(F.unix_seconds("window.start"))
        return (
            words.filter_repeated_words(totals_df)
            .withColumn("event_date", day)
            .drop("window")
        )

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        candidates_df = (
            self._leaders(batch_df)
            .unionByName(self.table.read())
            .groupBy("event_date", "ngram")
            .agg(
                F.max("frequency").alias("frequency"),
                F.max_by("mean_sentiment", "frequency").alias("mean_sentiment"),
            )
        )
        self.table.upsert(self._leaders(candidates_df), write_id)

    def _leaders(self, counts_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            counts_df, ["event_date"], [F.desc("frequency"), "ngram"], self.COUNT
        )


class FinalizedMinuteCounts(LiveTable):
    """Message counts per topic and minute, appended once the watermark passes the minute.

    State is kept only for open windows, at the cost of dropping late messages.
    """

    WAIT = "10 minutes"

    # Allowed clock skew: the seconds by which created may exceed msg_time. Without this limit, one
    # far-future timestamp would advance the watermark and finalize every earlier window.
    CLOCK_TOLERANCE = 60

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.path = f"{self.folder}/table"
        Folder(spark, self.path).create()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        minute_counts_df = (
            filter_valid_messages(stream_df)
            .filter(
                F.col("created") <= F.unix_seconds("msg_time") + self.CLOCK_TOLERANCE
            )
            .select("subreddit", F.timestamp_seconds("created").alias("event_time"))
            .withWatermark("event_time", self.WAIT)
            .groupBy("subreddit", F.window("event_time", "1 minute"))
            .agg(F.count("*").alias("n_messages"))
            .select(
                "subreddit", F.col("window.start").alias("minute_start"), "n_messages"
            )
        )
        writer = minute_counts_df.writeStream.outputMode("append").format("parquet")
        return runner.start(
            self.spark, writer.option("path", self.path), self.checkpoint, interval
        )

    def read(self) -> DataFrame:
        schema = "subreddit string, minute_start timestamp, n_messages bigint"
        return self.spark.read.schema(schema).parquet(self.path)
