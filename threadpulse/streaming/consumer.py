"""Streaming consumer that loads bus messages into the comments and words tables.

One streaming query serves all topics and outputs, so each message is read, decoded and scored
once. A batch is committed only after every output has written it. If an output fails, the query
stops; on restart, outputs that already wrote the batch skip it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadpulse.operators.context_rules import PhraseScorer
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.messages import get_latest_versions, filter_valid_messages
from threadpulse.operators.scoring import Scorer
from threadpulse.operators.words import filter_repeated_words, aggregate_word_totals
from threadpulse.session import cached, run_concurrently
from threadpulse.sources.bus import Bus, StartFrom
from threadpulse.sources.mirror import DatabaseMirror
from threadpulse.sources.store import Store, to_comment_rows
from threadpulse.sources.topics import read_topics
from threadpulse.sources.word_lists import (
    default_lexicon,
    default_modifiers,
    default_stop_words,
)
from threadpulse.streaming.runner import await_termination, start_batch_query

OUTPUTS = ("comments", "words", "traffic", "console")


@dataclass
class Consumer:
    """Consumes the topics in ``topic_file`` from ``bus`` and updates the tables in ``store``.

    ``outputs`` selects one or more of:

    - ``comments``: the latest version of each comment, scored and tagged;
    - ``words``: running word totals per topic, including duplicate deliveries;
    - ``traffic``: the number of messages processed per topic;
    - ``console``: a preview of the first scored comments in each batch.

    The topic file is read on every start. Newly added topics begin at the checkpointed offset.
    If set, ``mirror`` receives the current rows for the comments and words updated by each batch.
    ``after_batch`` is called after all outputs have written a batch, and again if it is retried.
    ``scorer`` and ``stop_words`` default to the full rule set and the built-in English lists.
    """

    bus: Bus
    topic_file: str
    store: Store
    scorer: Scorer | None = None
    stop_words: WordList | None = None
    outputs: Sequence[str] = ("comments", "words")
    start_from: StartFrom = "earliest"
    mirror: DatabaseMirror | None = None
    after_batch: Callable[[], object] | None = None

    def __post_init__(self) -> None:
        if not self.outputs or not set(self.outputs) <= set(OUTPUTS):
            raise ValueError(f"outputs must be some of {OUTPUTS}, not {self.outputs!r}")
        if self.start_from not in ("earliest", "latest"):
            raise ValueError(
                f"start_from must be earliest or latest, not {self.start_from!r}"
            )
        spark = self.store.spark
        if self.scorer is None:
            self.scorer = PhraseScorer(default_lexicon(spark), default_modifiers(spark))
        if self.stop_words is None:
            self.stop_words = WordList(default_stop_words(spark), "word")

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Create any missing tables, then start or resume the query."""
        store = self.store.create()
        topics = WordList(read_topics(store.spark, self.topic_file), "subreddit")
        messages_df = self.bus.subscribe(store.checkpoint, self.start_from)
        filtered_df = topics.keep(filter_valid_messages(messages_df), "subreddit")
        return start_batch_query(filtered_df, store.checkpoint, self.apply, interval)

    def run(self, interval: str | None = None) -> Store:
        """Consume all available messages or, given an ``interval``, run until stopped or failed."""
        await_termination(self.start(interval))
        return self.store

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        """Score a batch of decoded messages and write it to each output."""
        scored_df = self.scorer(batch_df)
        writers = {
            "comments": self._write_comments,
            "words": self._write_words,
            "traffic": self._write_traffic,
            "console": self._echo,
        }
        writes = [
            partial(writers[output], scored_df, write_id)
            for output in set(self.outputs)
        ]
        with cached(scored_df) if len(writes) > 1 or self.mirror else nullcontext():
            run_concurrently(batch_df.sparkSession, writes)
        if self.after_batch:
            self.after_batch()

    def _write_comments(self, scored_df: DataFrame, write_id: str) -> None:
        table = self.store.comments
        df = to_comment_rows(get_latest_versions(scored_df))
        table.upsert(df, write_id)
        if self.mirror:
            self.mirror.write("comments", table.look_up(df.select(*table.spec.key)))

    def _write_words(self, scored_df: DataFrame, write_id: str) -> None:
        table = self.store.words
        df = aggregate_word_totals(scored_df, self.stop_words, "subreddit")
        table.upsert(df, write_id)
        if self.mirror:
            self.mirror.write(
                "words",
                filter_repeated_words(table.look_up(df.select(*table.spec.key))),
            )

    def _write_traffic(self, scored_df: DataFrame, write_id: str) -> None:
        counts_df = scored_df.groupBy("subreddit").agg(F.count("*").alias("n_messages"))
        self.store.traffic.upsert(counts_df, write_id)

    @staticmethod
    def _echo(scored_df: DataFrame, write_id: str) -> None:
        print(f"Batch {write_id}")
        preview_df = scored_df.select(
            "subreddit", "id", "sentiment_score", "sentiment_tag", "body"
        )
        preview_df.show(truncate=80)
