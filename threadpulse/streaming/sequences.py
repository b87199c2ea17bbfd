"""Live tables that depend on comment order: the feed, author sessions and negative streaks.

Keyed state functions would send all rows for a hot key (a busy topic or a bot) to one task. These
tables instead persist a few rows between batches, and reduce each batch in parallel before merging
it with those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadpulse.functions.arrays import total
from threadpulse.functions.counts import sum_columns
from threadpulse.functions.sentiment import is_negative, mean_sentiment_from_totals
from threadpulse.functions.times import utc_date
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.messages import (
    COMMENT_KEY,
    get_latest_versions,
    filter_valid_messages,
)
from threadpulse.operators.ordering import top_n_per_group, with_preceding_rows
from threadpulse.operators.scoring import Scorer
from threadpulse.operators.users import (
    SESSION_TOTALS,
    assign_session_ids,
    build_partial_sessions,
)
from threadpulse.session import cached
from threadpulse.sources.keyed_table import TableSpec
from threadpulse.streaming.live_table import UpsertedTable


class LiveFeed(UpsertedTable):
    """The most recent bus comments for each tracked topic, deduplicated to their latest version.

    An evicted comment can never re-enter the feed, so the feed is the only state needed.
    Each batch rewrites only the feeds of the topics it contains.
    """

    LENGTH = 100
    SPEC = TableSpec(
        columns=(
            "subreddit string, place int, id string, created bigint, body string,"
            " sentiment_tag string, msg_offset bigint"
        ),
        key=("subreddit", "place"),
    )

    def __init__(
        self, spark: SparkSession, folder: str, topics: WordList, scorer: Scorer
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.scorer = scorer

    def prepare(self, stream: DataFrame) -> DataFrame:
        topic_messages = self.topics.keep(filter_valid_messages(stream), "subreddit")
        return topic_messages.select("subreddit", *COMMENT_KEY, "body", "msg_offset")

    def apply(self, batch: DataFrame, write_id: str) -> None:
        with cached(self._newest(batch).select(batch.columns)) as incoming:
            existing = self.table.look_up(incoming.select("subreddit")).select(
                batch.columns
            )
            self.table.upsert(
                self.scorer(self._newest(incoming.union(existing))), write_id
            )

    def _newest(self, messages: DataFrame) -> DataFrame:
        comments = get_latest_versions(messages, key=("subreddit", *COMMENT_KEY))
        return top_n_per_group(
            comments, ["subreddit"], [F.desc("created"), "id"], self.LENGTH
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("msg_offset")


class AuthorSessions(UpsertedTable):
    """Per-author sessions built from scored comments that may arrive out of order.

    Stored sessions are split at midnight, so a batch reads only its own date partitions.
    Sessions that are extended or bridged by a late comment are rewritten, and the rows they
    supersede are overwritten with tombstones. Sessions split at midnight are merged on read.
    """

    GAP = 1800
    SPEC = TableSpec(
        columns=(
            "author string, first bigint, last bigint, n_comments bigint, n_scored bigint,"
            " score_sum double, event_date date"
        ),
        key=("event_date", "author", "first", "last"),
        partition_by="event_date",
        newest_first="last",
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("author", "created", "sentiment_score")

    def apply(self, batch: DataFrame, write_id: str) -> None:
        partial_sessions = build_partial_sessions(batch, self.GAP).withColumn(
            "event_date", utc_date("first")
        )
        with cached(partial_sessions):
            earliest, latest = partial_sessions.agg(
                F.min("first"), F.max("last")
            ).first()
            if earliest is None:
                return
            candidates = self.table.look_up(
                partial_sessions.select("event_date", "author")
            ).filter(
                (F.col("last") >= earliest - self.GAP)
                & (F.col("first") <= latest + self.GAP)
                & F.col("n_comments").isNotNull()
            )
            self.table.upsert(
                self.table.by_partition(self._changes(partial_sessions, candidates)),
                write_id,
            )

    def _changes(
        self, partial_sessions: DataFrame, stored_sessions: DataFrame
    ) -> DataFrame:
        combined = partial_sessions.withColumn("is_new", F.lit(True)).unionByName(
            stored_sessions.withColumn("is_new", F.lit(False))
        )
        session_window = Window.partitionBy("author", "event_date", "session")
        affected = (
            assign_session_ids(combined, self.GAP, "event_date")
            .withColumn("start", F.min("first").over(session_window))
            .withColumn("end", F.max("last").over(session_window))
            .withColumn("is_touched", F.bool_or("is_new").over(session_window))
            .filter("is_touched")
        )
        merged = affected.groupBy(
            "author",
            "event_date",
            F.col("start").alias("first"),
            F.col("end").alias("last"),
        ).agg(*sum_columns(*SESSION_TOTALS))
        bounds_changed = (F.col("first") != F.col("start")) | (
            F.col("last") != F.col("end")
        )
        tombstones = affected.filter(~F.col("is_new") & bounds_changed).select(
            *self.SPEC.key
        )
        return merged.unionByName(tombstones, allowMissingColumns=True)

    def read(self) -> DataFrame:
        stored_sessions = self.table.read().filter(F.col("n_comments").isNotNull())
        return (
            assign_session_ids(stored_sessions, self.GAP)
            .groupBy("author", "session")
            .agg(
                F.timestamp_seconds(F.min("first")).alias("first_time"),
                F.timestamp_seconds(F.max("last")).alias("last_time"),
                *sum_columns(*SESSION_TOTALS),
            )
            .select(
                "author",
                "first_time",
                "last_time",
                "n_comments",
                mean_sentiment_from_totals(),
            )
        )


class NegativeStreaks(UpsertedTable):
    """Alerts emitted once per streak of ``LENGTH`` or more negative bus messages in a topic.

    Batches must arrive in offset order. Each topic's last ``LENGTH`` messages are kept as state,
    which is enough to tell whether a streak is in progress and whether it was already reported.
    """

    LENGTH = 3
    SPEC = TableSpec(
        columns="subreddit string, first_offset bigint, alert_offset bigint, mean_sentiment double",
        key=("subreddit", "alert_offset"),
    )
    TAILS = TableSpec(
        columns="subreddit string, place int, msg_offset bigint, sentiment_score double",
        key=("subreddit", "place"),
    )

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        self.scorer = scorer
        self.tails = self._open("tails", self.TAILS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        if "partition" in stream.columns:
            error_msg = "streaks need a bus of one partition, or offsets would not tell the order"
            stream = stream.filter(
                F.assert_true(F.col("partition") == 0, error_msg).isNull()
            )
        return filter_valid_messages(stream).select("subreddit", "msg_offset", "body")

    def apply(self, batch: DataFrame, write_id: str) -> None:
        columns = ["subreddit", "msg_offset", "sentiment_score"]
        with cached(self.scorer(batch).select(columns)) as scored:
            previous_tails = self.tails.look_up(scored.select("subreddit").distinct())
            messages = scored.withColumn("is_new", F.lit(True)).unionByName(
                previous_tails.select(*columns, F.lit(False).alias("is_new"))
            )
            # Write alerts first so that a retry still reads the previous batch's tails.
            self.table.upsert(self._alerts(messages), write_id)
            tails = top_n_per_group(
                messages, ["subreddit"], [F.desc("msg_offset")], self.LENGTH
            )
            self.tails.upsert(tails, write_id)

    def _alerts(self, messages: DataFrame) -> DataFrame:
        score = F.col("sentiment_score")
        preceding_scores = F.slice("preceding.sentiment_score", 1, self.LENGTH - 1)
        score_before_streak = F.col("preceding")[self.LENGTH - 1]["sentiment_score"]
        columns = ["msg_offset", "sentiment_score"]
        return (
            with_preceding_rows(
                messages, ["subreddit"], "msg_offset", columns, self.LENGTH
            )
            .filter(
                F.col("is_new")
                & is_negative(score)
                & F.forall(preceding_scores, is_negative)
            )
            .filter(score_before_streak.isNull() | ~is_negative(score_before_streak))
            .select(
                "subreddit",
                F.col("preceding")[self.LENGTH - 2]["msg_offset"].alias("first_offset"),
                F.col("msg_offset").alias("alert_offset"),
                ((total(preceding_scores) + score) / self.LENGTH).alias(
                    "mean_sentiment"
                ),
            )
        )
