"""Resolve command-line options into the objects that commands use."""

from __future__ import annotations

from argparse import Namespace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators.context_rules import ContextScorer, PhraseScorer
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.scoring import LexiconScorer, Scorer
from threadpulse.session import build_session
from threadpulse.sources import word_lists
from threadpulse.sources.bus import Bus, open_bus
from threadpulse.sources.dataset import SCHEMAS
from threadpulse.sources.mirror import DatabaseMirror
from threadpulse.sources.store import Store
from threadpulse.sources.topics import read_topics

RULE_SCORERS = {"context": ContextScorer, "full": PhraseScorer}


class UsageError(Exception):
    """Raised when command-line options are missing, invalid or incompatible."""


class CommandInputs:
    """Inputs for a CLI command, each loaded lazily on access."""

    def __init__(self, options: Namespace):
        self.options = options

    def required(self, name: str) -> str:
        """Return a conditionally required option, raising ``UsageError`` if it is unset."""
        value = getattr(self.options, name)
        if value is None:
            raise UsageError(f"--{name.replace('_', '-')} is required here")
        return value

    def table(self, option: str, schema_name: str) -> DataFrame:
        """Read the Parquet table at the path given by ``option``, using the named input schema."""
        return self.spark.read.schema(SCHEMAS[schema_name]).parquet(
            self.required(option)
        )

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session."""
        return build_session()

    @property
    def bus(self) -> Bus:
        """The message bus specified by ``--bus``."""
        return open_bus(
            self.spark, self.required("bus"), getattr(self.options, "batch_size", None)
        )

    @property
    def store(self) -> Store:
        """The store specified by ``--store``."""
        return Store(self.spark, self.required("store"))

    @property
    def mirror(self) -> DatabaseMirror | None:
        """The database mirror specified by ``--mirror``, or None if unset."""
        if not self.options.mirror:
            return None
        connector, *settings = self.options.mirror
        if not all("=" in setting for setting in settings):
            raise UsageError("--mirror takes a connector and then KEY=VALUE options")
        return DatabaseMirror(
            connector, dict(setting.split("=", 1) for setting in settings)
        )

    @property
    def late_limit(self) -> str | None:
        """The allowed lateness specified by ``--late-limit``, or None if unset."""
        return self.options.late_limit

    @property
    def topic_file(self) -> str:
        """The ``--topics`` path. An empty file is rejected, as a stream would skip all its input."""
        path = self.required("topics")
        if read_topics(self.spark, path).isEmpty():
            raise UsageError(f"{path} lists no topic")
        return path

    @property
    def topics(self) -> WordList:
        """The topics listed in the ``--topics`` file."""
        return WordList(read_topics(self.spark, self.topic_file), "subreddit")

    @property
    def scorer(self) -> Scorer:
        """The selected ``--scorer``, built from ``--lexicon`` and, if rule-based, ``--modifiers``."""
        if self.options.scorer not in RULE_SCORERS:
            return LexiconScorer(self.lexicon)
        return RULE_SCORERS[self.options.scorer](self.lexicon, self.modifiers)

    @property
    def lexicon(self) -> DataFrame:
        """The lexicon from ``--lexicon``, defaulting to the small built-in English one."""
        if self.options.lexicon is None:
            return word_lists.default_lexicon(self.spark)
        return word_lists.read_lexicon(self.spark, self.options.lexicon)

    @property
    def modifiers(self) -> DataFrame:
        """The modifier words from ``--modifiers``, defaulting to the built-in English list."""
        if self.options.modifiers is None:
            return word_lists.default_modifiers(self.spark)
        return self.table("modifiers", "modifier_words")

    @property
    def stop_words(self) -> WordList:
        """The stop words from ``--stop-words``, defaulting to the built-in English list."""
        if self.options.stop_words is None:
            return WordList(word_lists.default_stop_words(self.spark), "word")
        return WordList(self.table("stop_words", "stop_words"), "word")
