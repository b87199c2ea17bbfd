"""Word tables built on the results of historical runs whose source comments no longer exist."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.joins import join_lookup, size_in_bytes
from threadpulse.operators.words import merge_partials, aggregate_word_totals
from threadpulse.session import materialize
from threadpulse.sources.keyed_table import KeyedTable, TableSpec

_RUN_KEY_SCHEMA = "run_id bigint, ngram string"
_COMMENT_KEY_SCHEMA = "created bigint, id string"


class ProcessedKeyLog:
    """Tracks the keys of the input rows applied to a table, so that no row is counted twice.

    Each increment is logged here first, then upserted into the table with its number in the write
    id. If a job fails in between, the next one completes that increment before starting another.
    """

    def __init__(self, table: KeyedTable, name: str, key: str):
        self._table = table
        self._name = name
        self._key = StructType.fromDDL(key).names
        spec = TableSpec(
            f"{key}, increment bigint", tuple(self._key), newest_first=self._key[0]
        )
        self._entries = KeyedTable(table.spark, f"{table.path}/_{name}", spec).create()

    def add_new(
        self,
        df: DataFrame,
        key_filter: Column | None,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Aggregate and upsert the unprocessed rows whose key matches ``key_filter``, if given."""

        def apply_increment(increment_df: DataFrame, increment_id: int) -> None:
            self._table.upsert(aggregate(increment_df), f"{self._name} {increment_id}")

        last_increment = self._entries.n_writes()
        if last_increment and not self._table.has_write(
            f"{self._name} {last_increment}"
        ):
            pending_keys = self._entries.read().filter(
                F.col("increment") == last_increment
            )
            apply_increment(
                df.join(pending_keys, self._key, "left_semi"), last_increment
            )

        key_filter = F.lit(True) if key_filter is None else key_filter
        df = df.filter(key_filter)
        processed_keys = self._entries.every_version().filter(key_filter)
        if not processed_keys.isEmpty():
            # Anti-join only the keys to avoid shuffling the text of already processed rows.
            new_keys = materialize(
                df.select(self._key).join(processed_keys, self._key, "left_anti")
            )
            df = join_lookup(
                df, new_keys, self._key, "left_semi", size_in_bytes(new_keys)
            )
        if not df.isEmpty():
            self._entries.upsert(df.withColumn("increment", F.lit(last_increment + 1)))
            apply_increment(df, last_increment + 1)


class LatestWordResults:
    """Stores, for each topic and word, the result of the latest run that included it."""

    SPEC = TableSpec(
        columns=(
            "subreddit string, ngram string, run_id bigint, frequency bigint,"
            " mean_sentiment double, n_writes bigint"
        ),
        key=("subreddit", "ngram"),
        version="run_id",
        added=("n_writes",),
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SPEC).create()
        self._applied = ProcessedKeyLog(self.table, "runs", _RUN_KEY_SCHEMA)

    def apply(self, results: DataFrame, key_filter: Column | None = None) -> None:
        """Upsert run results, optionally filtered by run id. Each row is applied only once."""

        def get_latest_results(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.SPEC.key).agg(
                F.max("run_id").alias("run_id"),
                F.max_by("frequency", "run_id").alias("frequency"),
                F.max_by("mean_sentiment", "run_id").alias("mean_sentiment"),
                F.count("*").alias("n_writes"),
            )

        self._applied.add_new(results, key_filter, get_latest_results)

    def read(self) -> DataFrame:
        """Return the latest results with the number of times each key was written."""
        return self.table.read()


class IncrementalWordTotals:
    """Per-word totals across all topics, combining historical runs with comments added since."""

    SPEC = TableSpec(
        columns="ngram string, old_frequency bigint, new_frequency bigint, score_sum double",
        key=("ngram",),
        added=("old_frequency", "new_frequency", "score_sum"),
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SPEC).create()
        self._runs = ProcessedKeyLog(self.table, "runs", _RUN_KEY_SCHEMA)
        self._comments = ProcessedKeyLog(self.table, "comments", _COMMENT_KEY_SCHEMA)

    def add_old_runs(self, partials: DataFrame) -> None:
        """Add the partial word aggregates of historical runs. Each row is counted only once."""

        def compute_totals(df: DataFrame) -> DataFrame:
            return merge_partials(df).select(
                "ngram",
                F.col("frequency").alias("old_frequency"),
                F.lit(0).alias("new_frequency"),
                (F.col("frequency") * F.col("mean_sentiment")).alias("score_sum"),
            )

        self._runs.add_new(partials, None, compute_totals)

    def add_comments(
        self,
        comments: DataFrame,
        stop_words: WordList,
        key_filter: Column | None = None,
    ) -> None:
        """Add the words of scored comments, optionally filtered by time, once per comment."""

        def compute_totals(df: DataFrame) -> DataFrame:
            word_totals = aggregate_word_totals(df, stop_words).withColumnRenamed(
                "frequency", "new_frequency"
            )
            return word_totals.withColumn("old_frequency", F.lit(0))

        self._comments.add_new(
            comments.filter(F.col("sentiment_score").isNotNull()),
            key_filter,
            compute_totals,
        )

    def read(self) -> DataFrame:
        """Return the words that occur more than once, with their mean sentiment."""
        return (
            self.table.read()
            .withColumn("frequency", F.col("old_frequency") + F.col("new_frequency"))
            .filter(F.col("frequency") > 1)
            .withColumn("mean_sentiment", F.col("score_sum") / F.col("frequency"))
            .drop("score_sum")
        )
