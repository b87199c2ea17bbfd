"""Input tables, each stored as a ``NAME.parquet`` file or directory under a common root."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators.context_rules import ContextScorer, PhraseScorer
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.scoring import LexiconScorer
from threadpulse.session import new_scratch_path
from threadpulse.sources import topics
from threadpulse.sources.files import Folder, PathSize

SCHEMAS = {
    "crawled_comments": (
        "fetch_id bigint, id string, author struct<name: string>, body string, score int,"
        " created double, subreddit struct<display_name: string>,"
        " submission struct<link_flair_text: string>"
    ),
    "bus_messages": "msg_offset bigint, msg_time timestamp, payload binary",
    "stored_comments": (
        "id string, author string, body string, score int, created bigint, subreddit string,"
        " flair string, sentiment_score double"
    ),
    "word_partials": (
        "run_id bigint, subreddit string, ngram string, frequency bigint, mean_sentiment double"
    ),
    "comment_labels": "id string, human_tag string",
    "topic_lines": "line_no bigint, line_text string",
    "lexicon": "word string, valence_t int",
    "modifier_words": "word string, kind string, weight double",
    "stop_words": "word string, origin string",
}

# Hash partitioning on a unique key balances rows without the sort a round-robin repartition needs.
_UNIQUE_KEYS = {"bus_messages": ("msg_offset",), "stored_comments": ("id", "created")}

# Approximate number of Parquet bytes read by one scan task.
BYTES_PER_TASK = 128 * 2**20


class Dataset:
    """Reads input tables from a directory using their declared schemas.

    32-bit scores and frequencies are widened to 64 bits on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def size(self, name: str) -> PathSize:
        """Return a table's file count and size in bytes."""
        return Folder(self.spark, self.path(name)).size()

    def spread(self, name: str) -> DataFrame:
        """Read a table partitioned across all cores, for expensive text processing.

        The table is repartitioned only if it is too small to use every core otherwise.
        """
        df, size = self.table(name), self.size(name)
        cores = self.spark.sparkContext.defaultParallelism
        is_small = size.n_files < cores and size.n_bytes < cores * BYTES_PER_TASK
        return df.repartition(cores, *_UNIQUE_KEYS.get(name, ())) if is_small else df

    @property
    def comments(self) -> DataFrame:
        """The stored comments."""
        return self.table("stored_comments")

    @property
    def comment_texts(self) -> DataFrame:
        """The stored comments, partitioned for parallel text processing."""
        return self.spread("stored_comments")

    @property
    def messages(self) -> DataFrame:
        """The message bus log, partitioned for parallel decoding."""
        return self.spread("bus_messages")

    @property
    def crawled_texts(self) -> DataFrame:
        """The ``fetch_id`` and ``body`` of crawled comments, partitioned for parallel scoring."""
        return self.spread("crawled_comments").select("fetch_id", "body")

    @property
    def topics(self) -> DataFrame:
        """The configured topics, with columns ``subreddit`` and ``n_lines``."""
        return topics.parse_lines(self.table("topic_lines"))

    @cached_property
    def scorer(self) -> LexiconScorer:
        """A comment scorer that uses the lexicon."""
        return LexiconScorer(self.table("lexicon"))

    @cached_property
    def context_scorer(self) -> ContextScorer:
        """A comment scorer that uses the lexicon and context rules."""
        return ContextScorer(self.table("lexicon"), self.table("modifier_words"))

    @cached_property
    def phrase_scorer(self) -> PhraseScorer:
        """A comment scorer that uses the lexicon, context rules, idioms and phrases."""
        return PhraseScorer(self.table("lexicon"), self.table("modifier_words"))

    @cached_property
    def stop_words(self) -> WordList:
        """The words excluded from word counts."""
        return WordList(self.table("stop_words"), "word")

    @cached_property
    def topic_file(self) -> str:
        """The path to a text export of the topic lines, read by the producer and consumer."""
        path = new_scratch_path(self.spark, "topics")
        topics.append_lines(self.table("topic_lines"), path)
        return path
