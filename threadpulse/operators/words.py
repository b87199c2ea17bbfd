"""Tokenize comments and build word frequency tables.

A word is a cleaned token that is neither a stop word nor all digits. Counts are kept as additive
totals (``frequency``, ``n_scored``, ``score_sum``) that can be summed across batches and topics;
:func:`filter_repeated_words` converts them to the final reporting table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.arrays import evaluate_once
from threadpulse.functions.sentiment import (
    mean_sentiment_from_totals,
    mean_sentiment,
    aggregate_score_totals,
)
from threadpulse.functions.text import bigrams, clean_tokens, has_letter
from threadpulse.operators.dictionaries import WordList


def with_token_lists(comments: DataFrame, stop_words: WordList) -> DataFrame:
    """Add ``cleaned_body`` (cleaned tokens without stop words) and ``ng2_body`` (their bigrams)."""
    tokenized = stop_words.drop_from_array(
        comments, clean_tokens(F.col("body")), "cleaned_body"
    )
    return tokenized.withColumn("ng2_body", bigrams(F.col("cleaned_body")))


def with_words(comments: DataFrame, stop_words: WordList) -> DataFrame:
    """Add a ``words`` array with the words of ``body``, preserving order and duplicates."""
    candidates = F.filter(clean_tokens(F.col("body")), has_letter)
    return stop_words.drop_from_array(comments, candidates, "words")


def explode_words(
    comments: DataFrame, stop_words: WordList, *keep_cols: Column | str
) -> DataFrame:
    """Return one row per word occurrence (``ngram``), along with ``keep_cols``."""
    tokens = comments.select(
        *keep_cols, F.explode(clean_tokens(F.col("body"))).alias("ngram")
    )
    return stop_words.drop(tokens, "ngram").filter(has_letter(F.col("ngram")))


def aggregate_word_totals(
    comments: DataFrame, stop_words: WordList, *group_cols: str
) -> DataFrame:
    """Aggregate totals by ``group_cols`` and word, for a batch or streaming DataFrame.

    Each occurrence contributes its comment's score, so a word used twice has twice the weight.
    """
    return (
        explode_words(comments, stop_words, *group_cols, "sentiment_score")
        .groupBy(*group_cols, "ngram")
        .agg(F.count("*").alias("frequency"), *aggregate_score_totals())
    )


def filter_repeated_words(totals: DataFrame) -> DataFrame:
    """Return words used more than once, with ``mean_sentiment``. Apply after merging all totals."""
    repeated = totals.filter(F.col("frequency") > 1)
    return repeated.select("*", mean_sentiment_from_totals()).drop(
        "n_scored", "score_sum"
    )


def vocabulary_sizes(totals: DataFrame) -> DataFrame:
    """Count the words used more than once (``n_words``) and their ``n_occurrences`` per topic."""
    by_topic = filter_repeated_words(totals).groupBy("subreddit")
    return by_topic.agg(
        F.count("*").alias("n_words"), F.sum("frequency").alias("n_occurrences")
    )


def extract_skip_grams(
    comments: DataFrame, stop_words: WordList, window_size: int = 1
) -> DataFrame:
    """Pair each word with each of the next ``window_size`` words in its comment."""
    return explode_skip_grams(
        with_words(comments.select("body"), stop_words), window_size
    )


def explode_skip_grams(tokenized: DataFrame, window_size: int) -> DataFrame:
    """Like :func:`extract_skip_grams`, but for rows that already have a ``words`` column."""
    context_words = F.slice("words", F.col("index") + 2, window_size)
    first_words = tokenized.select(
        "words", F.posexplode_outer("words").alias("index", "first_word")
    )
    return first_words.select(
        "first_word", F.explode(context_words).alias("second_word")
    )


def bigram_frequency(comments: DataFrame, stop_words: WordList) -> DataFrame:
    """Return the frequency, comment count and mean sentiment of bigrams used more than once."""

    # Flag the first occurrence in each comment to count comments without a distinct aggregate.
    def flag_first_occurrences(sorted_bigrams: Column) -> Column:
        return F.transform(
            sorted_bigrams,
            lambda bigram, index: F.struct(
                bigram.alias("ngram"),
                (~bigram.eqNullSafe(F.get(sorted_bigrams, index - 1))).alias(
                    "is_first"
                ),
            ),
        )

    return (
        with_token_lists(comments.select("body", "sentiment_score"), stop_words)
        .select(
            "sentiment_score",
            F.inline(evaluate_once(F.sort_array("ng2_body"), flag_first_occurrences)),
        )
        .filter(has_letter(F.col("ngram")))
        .groupBy("ngram")
        .agg(
            F.count("*").alias("frequency"),
            F.count_if("is_first").alias("n_comments"),
            mean_sentiment(),
        )
        .filter(F.col("frequency") > 1)
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into a ``frequency`` and frequency-weighted ``mean_sentiment`` per word.

    Rows where either value is null are skipped; ``n_partials`` counts the remaining rows.
    """
    frequency = F.sum("frequency")
    weighted_sum = F.sum(F.col("frequency") * F.col("mean_sentiment").cast("double"))
    return (
        partials.filter(
            F.col("frequency").isNotNull() & F.col("mean_sentiment").isNotNull()
        )
        .groupBy("ngram")
        .agg(
            frequency.alias("frequency"),
            F.try_divide(weighted_sum, frequency).alias("mean_sentiment"),
            F.count("*").alias("n_partials"),
        )
    )
