"""Purge comments deleted on the forum and archive those past their retention period.

Both jobs rewrite only the affected date partitions and apply the totals of the removed rows to a
second table. Run them while the consumer is stopped. A comment that is redelivered afterwards is
treated as new.

Each job returns the obsolete directories left by earlier runs. They are invisible to readers, but
still contain the removed rows until the store's owner deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.counts import n_comments, sum_columns
from threadpulse.functions.sentiment import (
    TAGS,
    mean_sentiment_from_totals,
    aggregate_score_totals,
    count_tags,
)
from threadpulse.functions.times import SECONDS_PER_HOUR, floor_time
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.messages import (
    COMMENT_KEY,
    get_latest_versions,
    filter_valid_messages,
)
from threadpulse.operators.words import aggregate_word_totals
from threadpulse.session import new_scratch_path
from threadpulse.sources.files import Folder, write_table
from threadpulse.sources.keyed_table import KeyedTable
from threadpulse.sources.store import Store

# Placeholder bodies the forum uses for comments deleted by their author or removed by a moderator.
DELETION_MARKERS = ("[deleted]", "[removed]")

_PENDING_TOTALS = "_booked"


def purge_deleted(store: Store, messages: DataFrame, stop_words: WordList) -> list[str]:
    """Delete comments whose latest body is a deletion marker and subtract their word totals.

    The latest body is the one with the highest offset across the store and the recorded
    ``messages``. Only words in the stored body are subtracted; a recount drops those from earlier
    versions.
    """
    table = store.comments
    join_keys = list(COMMENT_KEY)
    transaction = _RemovalTransaction(table, store.words)
    deleted_keys = write_table(
        _find_deleted_comments(table.read(), messages),
        new_scratch_path(store.spark, "deleted"),
    )
    if days := _collect_event_dates(deleted_keys):
        comments = table.read_partitions(days)
        word_totals = aggregate_word_totals(
            comments.join(deleted_keys, join_keys, "left_semi"), stop_words, "subreddit"
        )
        negated_totals = word_totals.withColumns(
            {name: -F.col(name) for name in store.words.spec.added}
        )
        transaction.run(
            days, comments.join(deleted_keys, join_keys, "left_anti"), negated_totals
        )
    return table.delete_own_unused()


def archive_expired_comments(store: Store, cutoff: datetime) -> list[str]:
    """Replace comments created before ``cutoff`` with hourly summaries in the archive.

    Only the cutoff date's partition is rewritten. A naive ``cutoff`` is interpreted as UTC.
    """
    cutoff = cutoff.astimezone(UTC) if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
    table = store.comments
    is_expired = F.col("created") < cutoff.timestamp()
    transaction = _RemovalTransaction(table, store.archive.create())
    candidates = table.every_version().filter(F.col("event_date") <= cutoff.date())
    if days := _collect_event_dates(candidates.filter(is_expired)):
        comments = table.read_partitions(days)
        cutoff_day_comments = comments.filter(F.col("event_date") == cutoff.date())
        transaction.run(
            days,
            cutoff_day_comments.filter(~is_expired),
            build_hourly_summaries(comments.filter(is_expired)),
        )
    return table.delete_own_unused()


def build_hourly_summaries(comments: DataFrame) -> DataFrame:
    """Aggregate comments into totals per topic and hour for the archive, with no personal data."""
    hour = floor_time("created", SECONDS_PER_HOUR).alias("hour_start")
    return comments.groupBy("subreddit", hour).agg(
        n_comments(), *count_tags(), *aggregate_score_totals()
    )


def get_hourly_history(store: Store) -> DataFrame:
    """Return hourly tag counts and mean sentiment per topic, across archived and live comments."""
    tag_columns = [f"n_{tag}" for tag in TAGS]
    archived = (
        store.archive.create().read().withColumnRenamed("n_comments", "n_archived")
    )
    live = build_hourly_summaries(store.comments.read()).withColumnRenamed(
        "n_comments", "n_live"
    )
    return (
        archived.unionByName(live, allowMissingColumns=True)
        .groupBy("subreddit", "hour_start")
        .agg(
            *sum_columns("n_archived", "n_live", *tag_columns, "n_scored", "score_sum")
        )
        .select(
            "subreddit",
            "hour_start",
            "n_archived",
            "n_live",
            *tag_columns,
            mean_sentiment_from_totals(),
        )
        .fillna(0, ["n_archived", "n_live"])
    )


def _find_deleted_comments(comments: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each deleted comment's key and date, reducing bodies to flags before any shuffle."""
    is_marker = F.col("body").isin(*DELETION_MARKERS)
    message_flags = filter_valid_messages(messages).select(
        *COMMENT_KEY, "msg_offset", is_marker.alias("sent_marker")
    )
    message_flags = get_latest_versions(message_flags).withColumnRenamed(
        "msg_offset", "sent_offset"
    )
    is_message_latest = F.col("sent_offset") >= F.coalesce("msg_offset", "sent_offset")
    return (
        comments.select(
            *COMMENT_KEY, "event_date", "msg_offset", is_marker.alias("own_marker")
        )
        .join(message_flags, list(COMMENT_KEY), "left")
        .filter(
            F.when(is_message_latest, F.col("sent_marker")).otherwise(
                F.col("own_marker")
            )
        )
        .select(*COMMENT_KEY, "event_date")
    )


def _collect_event_dates(df: DataFrame) -> list[str]:
    return [
        day
        for (day,) in df.select(F.col("event_date").cast("string")).distinct().collect()
    ]


class _RemovalTransaction:
    """An all-or-nothing update of the comments table and a totals table.

    The totals delta is staged first, and the rewrite of the comments is the commit point. Creating
    a transaction applies the staged delta of any earlier one that failed after its commit point.
    """

    def __init__(self, comments: KeyedTable, totals: KeyedTable):
        self._comments, self._totals = comments, totals
        self._saved = Folder(totals.spark, f"{totals.path}-transfers")
        for write_id in self._saved.names():
            if not self._saved.has(
                f"{write_id}/{_PENDING_TOTALS}"
            ) and comments.has_write(write_id):
                self._book(write_id)

    def run(
        self, days: Collection[str], remaining: DataFrame, totals_delta: DataFrame
    ) -> None:
        """Overwrite the ``days`` partitions with ``remaining``, then apply ``totals_delta``."""
        write_id = uuid.uuid4().hex
        write_table(totals_delta, f"{self._saved.path}/{write_id}")
        self._comments.replace_partitions(
            days, self._comments.by_partition(remaining), write_id
        )
        self._book(write_id)

    def _book(self, write_id: str) -> None:
        reader = self._totals.spark.read.schema(self._totals.schema)
        self._totals.upsert(reader.parquet(f"{self._saved.path}/{write_id}"), write_id)
        self._saved.write_text(f"{write_id}/{_PENDING_TOTALS}", "")
