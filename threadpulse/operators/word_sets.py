"""Word co-occurrence and label propagation over comments represented as word sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.arrays import explode_symmetric_pairs
from threadpulse.functions.counts import n_comments, sum_columns
from threadpulse.functions.sentiment import (
    mean_sentiment_from_totals,
    aggregate_score_totals,
)
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.joins import join_lookup, repeated_lookup, size_in_bytes
from threadpulse.operators.ordering import add_row_numbers, top_n_per_group
from threadpulse.operators.words import with_words
from threadpulse.session import cached, iterate, estimate_loop_partitions, materialize

# To limit skew, a word's co-occurrences are counted in shards of about this many comments.
COMMENTS_PER_SHARD = 50_000

_TOTAL_COLUMNS = ("n_comments", "n_scored", "score_sum")


def distinct_word_sets(
    comments: DataFrame, stop_words: WordList, *aggregates: Column
) -> DataFrame:
    """Return one row per distinct set of ``words``, with its ``set_id`` and ``n_comments``.

    This deduplicates repeated texts such as copy-pasted comments and bot notices.
    """
    return materialize(
        with_words(comments, stop_words)
        .groupBy(F.sort_array(F.array_distinct("words")).alias("words"))
        .agg(n_comments(), *aggregates)
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def estimate_partition_count(word_sets: DataFrame) -> int:
    """Estimate the partition count for an iterative job over the exploded word sets."""
    n_memberships = word_sets.agg(F.sum(F.size("words"))).first()[0]
    return estimate_loop_partitions(word_sets.sparkSession, n_memberships or 0)


def build_vocabulary(
    word_sets: DataFrame, min_comments: int, *total_columns: str
) -> DataFrame:
    """Sum ``n_comments`` and ``total_columns`` per ``ngram`` in at least ``min_comments`` comments.

    ``word`` is an integer ID assigned in ascending frequency order. Joins and aggregations are
    much faster on integer keys than on strings.
    """
    frequent_words = (
        word_sets.withColumn("ngram", F.explode("words"))
        .groupBy("ngram")
        .agg(*sum_columns("n_comments", *total_columns))
        .filter(F.col("n_comments") >= min_comments)
    )
    return add_row_numbers(frequent_words, ["n_comments", "ngram"], "word")


def build_memberships(
    word_sets: DataFrame, vocabulary: DataFrame, weight: Column
) -> DataFrame:
    """Return one row per set and vocabulary ``word``, partitioned for :func:`sums_over_sets`."""
    word_ids = vocabulary.select("ngram", "word")
    memberships = word_sets.withColumn("set_weight", weight).withColumn(
        "ngram", F.explode("words")
    )
    return (
        join_lookup(
            memberships.drop("words"), word_ids, ["ngram"], size=size_in_bytes(word_ids)
        )
        .select("set_id", "set_weight", "word")
        .repartition(estimate_partition_count(word_sets), "set_id")
        .sortWithinPartitions("set_id")
    )


@contextmanager
def sums_over_sets(
    memberships: DataFrame, size: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for iterative jobs that maps each word's ``value`` to a ``total``.

    The function sums the values within each set, then adds up the weighted set sums per ``word``.
    ``size`` is an upper bound on the size of the values in bytes. The memberships are cached and
    keep their partitioning, so only the sums are shuffled.
    """

    def sum_over_sets(word_values: DataFrame) -> DataFrame:
        set_sums = (
            join_values(word_values.select("word", "value"))
            .groupBy("set_id")
            .agg(F.sum(F.col("value") * F.col("set_weight")).alias("total"))
        )
        return (
            memberships.join(set_sums.hint("merge"), "set_id")
            .groupBy("word")
            .agg(*sum_columns("total"))
        )

    with cached(memberships), repeated_lookup(
        memberships, ["word"], size
    ) as join_values:
        yield sum_over_sets


def propagate_valence(
    comments: DataFrame,
    lexicon: DataFrame,
    stop_words: WordList,
    iterations: int = 10,
    min_comments: int = 5,
) -> DataFrame:
    """Estimate a ``valence`` for words outside the lexicon by label propagation.

    Each iteration assigns every comment the mean value of its words, then every unknown word
    the mean value of its comments. Lexicon words keep their valence throughout.
    """
    word_sets = distinct_word_sets(comments.select("body"), stop_words)
    seed_valences = lexicon.select("word", F.col("valence_t") / 10).toDF(
        "ngram", "known"
    )
    vocabulary = materialize(
        build_vocabulary(word_sets, 1).join(seed_valences, "ngram", "left")
    )
    state = vocabulary.withColumn("value", F.coalesce("known", F.lit(0.0)))
    size = size_in_bytes(state.select("word", "value"))
    memberships = build_memberships(
        word_sets, vocabulary, F.try_divide("n_comments", F.size("words"))
    )

    def propagate_once(word_values: DataFrame) -> DataFrame:
        totals = sum_over_sets(word_values).join(vocabulary.hint("merge"), "word")
        return totals.withColumn(
            "value", F.coalesce("known", F.col("total") / F.col("n_comments"))
        )

    with sums_over_sets(memberships, size) as sum_over_sets:
        state = iterate(state, propagate_once, iterations)
    inferred = state.filter(
        F.col("known").isNull() & (F.col("n_comments") >= min_comments)
    )
    return inferred.select("ngram", "n_comments", F.col("value").alias("valence"))


def find_word_associations(
    comments: DataFrame, stop_words: WordList, top_n: int = 5, min_comments: int = 5
) -> DataFrame:
    """Return each word's ``top_n`` associated words by exact Jaccard similarity of their comments.

    A pair must co-occur in at least ``min_comments`` comments, so rarer words are pruned first.
    """
    texts = comments.select("body", "sentiment_score")
    word_sets = distinct_word_sets(texts, stop_words, *aggregate_score_totals())
    vocabulary = build_vocabulary(word_sets, min_comments).withColumnRenamed(
        "n_comments", "n"
    )
    size = size_in_bytes(vocabulary)

    cooccurrences = _count_cooccurrences(word_sets, vocabulary, size, min_comments)
    pairs = cooccurrences.select(
        explode_symmetric_pairs("word", "other"),
        "n_comments",
        mean_sentiment_from_totals(),
    )
    pairs = join_lookup(pairs, vocabulary, ["word"], size=size)
    pairs = join_lookup(
        pairs, vocabulary.toDF("partner", "n_other", "other"), ["other"], size=size
    )
    union_size = F.col("n") + F.col("n_other") - F.col("n_comments")
    pairs = pairs.withColumn("jaccard", F.col("n_comments") / union_size)
    return top_n_per_group(
        pairs, ["word"], [F.desc("jaccard"), "partner"], top_n
    ).select("ngram", "place", "partner", "n_comments", "jaccard", "mean_sentiment")


def _count_cooccurrences(
    word_sets: DataFrame, vocabulary: DataFrame, size: int, min_comments: int
) -> DataFrame:
    """Aggregate co-occurrence totals for each ``word`` and each more frequent ``other`` word.

    Counting follows parallel FP-growth (Li et al., RecSys 2008). Word IDs ascend with frequency,
    and each word is paired with an array of only the more frequent words in the same comment.
    Each task counts its words' pairs and prunes infrequent ones locally, so they are never
    shuffled as rows. This also limits skew: the most frequent words get near-empty arrays, a long
    comment is distributed across tasks by word, and a word with many comments is salted into shards.
    """
    memberships = word_sets.select(
        "set_id", *_TOTAL_COLUMNS, F.explode("words").alias("ngram")
    )
    entry = F.struct("word", F.ceil(F.col("n") / COMMENTS_PER_SHARD).alias("n_shards"))
    sorted_sets = (
        join_lookup(memberships, vocabulary, ["ngram"], size=size)
        .groupBy("set_id", *_TOTAL_COLUMNS)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("numbers", F.col("entries.word").cast("array<int>"))
    )
    suffixes = sorted_sets.select(
        "*", F.posexplode("entries").alias("index", "entry")
    ).select(
        "entry.*",
        F.pmod(F.xxhash64("set_id"), F.col("entry.n_shards")).alias("shard"),
        F.slice("numbers", F.col("index") + 2, F.size("numbers")).alias("others"),
        *_TOTAL_COLUMNS,
    )
    is_frequent = F.col("n_comments") >= min_comments
    return (
        suffixes.repartition("word", "shard")
        .withColumn("other", F.explode("others"))
        .groupBy("word", "shard", "other")
        .agg(*sum_columns(*_TOTAL_COLUMNS), F.max("n_shards").alias("n_shards"))
        .filter(is_frequent | (F.col("n_shards") > 1))
        .groupBy("word", "other")
        .agg(*sum_columns(*_TOTAL_COLUMNS))
        .filter(is_frequent)
    )
