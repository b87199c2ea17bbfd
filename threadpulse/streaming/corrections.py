"""Streaming counts from the message bus that ignore redeliveries and account for edits."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.sentiment import SCORE_SCALE, scaled_score
from threadpulse.functions.times import SECONDS_PER_MINUTE, floor_time
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.messages import COMMENT_KEY, filter_valid_messages
from threadpulse.operators.scoring import Scorer, supports_streaming
from threadpulse.operators.words import explode_words
from threadpulse.session import cached
from threadpulse.sources.keyed_table import TableSpec
from threadpulse.streaming.live_table import UpsertedTable


def body_changes(stream: DataFrame) -> DataFrame:
    """Return a changelog of ``created``, ``body`` and ``sign`` (1 to insert, -1 to retract)."""
    return _changes(_select_comment_versions(stream), list(COMMENT_KEY), "body")


def tag_changes(stream: DataFrame, scorer: Scorer) -> DataFrame:
    """Return a changelog of ``created``, ``sentiment_tag`` and ``sign`` (1 insert, -1 retract).

    Messages are scored map-side, so no text is shuffled or kept in the state store. This
    requires a row-wise scorer.
    """
    # This key order makes Spark reject checkpointed body state instead of misreading it as tags.
    return _changes(
        scorer(_select_comment_versions(stream)), ["created", "id"], "sentiment_tag"
    )


def _select_comment_versions(stream: DataFrame) -> DataFrame:
    return (
        filter_valid_messages(stream)
        .select(*COMMENT_KEY, "msg_offset", "body")
        .fillna({"body": ""})
    )


def _changes(messages: DataFrame, key_cols: list[str], value_col: str) -> DataFrame:
    """Return a changelog of ``created``, ``value_col`` and ``sign`` (1 to insert, -1 to retract).

    The state store holds each comment's versions, tagged with their batch timestamp, and a batch
    looks up only its own keys. The latest version overall replaces the latest version from earlier
    batches. Tasks deduplicate before the shuffle, so a hot key adds only one version per Arrow
    batch.
    """

    def drop_superseded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.sort_values("msg_offset").drop_duplicates(key_cols, keep="last")

    # In a streaming query this is the micro-batch's planning time, identical across its tasks.
    batch_ts = F.current_timestamp()
    messages = messages.select(*key_cols, "msg_offset", value_col)
    prior_versions = F.filter("versions", lambda version: version["batch"] != batch_ts)
    updates = (
        messages.mapInPandas(drop_superseded, messages.schema)
        .withColumn("batch", batch_ts)
        .groupBy(key_cols)
        .agg(
            F.collect_list(F.struct("msg_offset", value_col, "batch")).alias("versions")
        )
        .withColumns(
            {
                "new": F.array_max("versions")[value_col],
                "old": F.array_max(prior_versions)[value_col],
            }
        )
        .where(~F.col("new").eqNullSafe(F.col("old")))
    )
    signed_values = F.stack(F.lit(2), "new", F.lit(1), "old", F.lit(-1)).alias(
        value_col, "sign"
    )
    return updates.select("created", signed_values).where(F.col(value_col).isNotNull())


class CorrectedCounts(UpsertedTable):
    """Base class for counts that add each comment's latest version and retract the previous one.

    Old versions are rescored on retraction, so a table must always use the same scorer.
    """

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        self.scorer = scorer

    @abstractmethod
    def count(self, changes: DataFrame) -> DataFrame:
        """Aggregate scored :func:`body_changes` rows into deltas to add to the table."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return body_changes(stream)

    def apply(self, batch: DataFrame, write_id: str) -> None:
        # Cache the batch: a scorer may scan it twice, but the state must be updated only once.
        with cached(batch):
            self.table.upsert(self.count(self.scorer(batch)), write_id)


class MinuteTagCounts(CorrectedCounts):
    """Comment counts per minute and sentiment tag. An edit can change a comment's tag.

    The state store holds only tags, unless the scorer uses a join. Such a scorer cannot run
    before the stateful aggregation, so bodies are stored instead.
    """

    SPEC = TableSpec(
        columns="minute_start timestamp, sentiment_tag string, n_comments bigint",
        key=("minute_start", "sentiment_tag"),
        added=("n_comments",),
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if supports_streaming(self.scorer):
            return tag_changes(stream, self.scorer)
        return super().prepare(stream)

    def apply(self, batch: DataFrame, write_id: str) -> None:
        if supports_streaming(self.scorer):
            self.table.upsert(self.count(batch), write_id)
        else:
            super().apply(batch, write_id)

    def count(self, changes: DataFrame) -> DataFrame:
        minute = floor_time("created", SECONDS_PER_MINUTE).alias("minute_start")
        return changes.groupBy(minute, "sentiment_tag").agg(
            F.sum("sign").alias("n_comments")
        )

    def read(self) -> DataFrame:
        return self.table.read().where(F.col("n_comments") > 0)


class CorrectedWordStats(CorrectedCounts):
    """Frequency and mean sentiment of each word across all topics.

    Scores are summed as integer ten-thousandths, so retractions cause no floating-point drift.
    """

    SPEC = TableSpec(
        columns="ngram string, frequency bigint, scaled_sum bigint",
        key=("ngram",),
        added=("frequency", "scaled_sum"),
    )

    def __init__(
        self, spark: SparkSession, folder: str, scorer: Scorer, stop_words: WordList
    ):
        super().__init__(spark, folder, scorer)
        self.stop_words = stop_words

    def count(self, changes: DataFrame) -> DataFrame:
        signed_score = F.col("sign") * scaled_score()
        return (
            explode_words(
                changes, self.stop_words, "sign", signed_score.alias("scaled")
            )
            .groupBy("ngram")
            .agg(F.sum("sign").alias("frequency"), F.sum("scaled").alias("scaled_sum"))
        )

    def read(self) -> DataFrame:
        mean = F.col("scaled_sum") / F.col("frequency") / SCORE_SCALE
        repeated_words = self.table.read().where(F.col("frequency") > 1)
        return repeated_words.select("ngram", "frequency", mean.alias("mean_sentiment"))
