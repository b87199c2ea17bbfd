"""Topic modelling that groups comments into latent themes.

Comments are short, so each is assumed to have one theme: a mixture of unigrams (Nigam et al.,
Machine Learning 2000), fitted by expectation maximisation. The model is a table with a row per
word, and each iteration is a join and two aggregations, so it scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.arrays import evaluate_once, total, vector_sum
from threadpulse.functions.counts import sum_columns
from threadpulse.functions.sentiment import (
    mean_sentiment_from_totals,
    aggregate_score_totals,
)
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.joins import join_lookup, size_in_bytes
from threadpulse.operators.ordering import top_n_per_group
from threadpulse.operators.word_sets import distinct_word_sets, estimate_partition_count
from threadpulse.session import cached, materialize

# Sentinel theme for comments with no words in the model's vocabulary.
NO_THEME = -1

# Share of a comment's words attributed to the background distribution rather than to its theme.
BACKGROUND_WEIGHT = 0.3


def assign_themes(
    comments: DataFrame,
    stop_words: WordList,
    n_themes: int = 10,
    min_texts: int = 5,
    iterations: int = 12,
    seed: int = 1,
) -> DataFrame:
    """Return each distinct set of ``words`` with its comment totals and most likely ``theme``.

    Texts are deduplicated for training so that bot boilerplate does not form themes. Words with
    a document frequency below ``min_texts`` are ignored.
    """
    word_sets = distinct_word_sets(
        comments.select("body", "sentiment_score"),
        stop_words,
        *aggregate_score_totals(),
    )
    initial_theme = F.pmod(F.xxhash64("words", F.lit(seed)), F.lit(n_themes))
    initial_probs = F.array(
        *[(initial_theme == theme).cast("double") for theme in range(n_themes)]
    )
    posteriors = _softmax(F.col("evidence"))
    texts = word_sets.select("set_id", "words").repartition(
        estimate_partition_count(word_sets), "set_id"
    )
    with cached(texts):
        memberships = texts.select("set_id", F.explode("words").alias("ngram"))
        word_counts = _expected_word_counts(
            texts.withColumn("chances", initial_probs), n_themes, min_texts
        )
        lookup_bytes = size_in_bytes(word_counts)
        for _ in range(iterations):
            scored = _log_likelihood_ratios(
                memberships, word_counts, n_themes, lookup_bytes
            ).withColumn("chances", posteriors)
            # Both sides are partitioned by set_id, so this join needs no shuffle.
            weighted_texts = texts.join(scored.hint("merge"), "set_id")
            word_counts = _expected_word_counts(weighted_texts, n_themes, min_texts)
        best_theme = F.array_position("evidence", F.array_max("evidence")) - 1
        return materialize(
            word_sets.join(
                _log_likelihood_ratios(
                    memberships, word_counts, n_themes, lookup_bytes
                ),
                "set_id",
                "left",
            )
            .withColumn("theme", F.coalesce(best_theme, F.lit(NO_THEME)).cast("int"))
            .drop("evidence")
        )


def _expected_word_counts(texts: DataFrame, n_themes: int, min_texts: int) -> DataFrame:
    """Compute each word's document frequency (``n_texts``) and expected count per theme (``uses``).

    Each text is weighted by its theme probabilities (``chances``).
    """
    return materialize(
        texts.select(F.explode("words").alias("ngram"), F.col("chances").alias("uses"))
        .groupBy("ngram")
        .agg(F.count("*").alias("n_texts"), vector_sum("uses", n_themes))
        .filter(F.col("n_texts") >= min_texts)
    )


def _log_likelihood_ratios(
    memberships: DataFrame, word_counts: DataFrame, n_themes: int, lookup_bytes: int
) -> DataFrame:
    """Compute, per word set, each theme's log-likelihood ratio against the background model."""
    theme_sizes = [
        mass or 0.0 for mass in word_counts.agg(vector_sum("uses", n_themes)).first()[0]
    ]
    scales = F.lit([sum(theme_sizes) / max(mass, 1.0) for mass in theme_sizes])

    def log_lift(expected_count: Column, scale: Column) -> Column:
        return F.log(
            BACKGROUND_WEIGHT
            + (1 - BACKGROUND_WEIGHT) * scale * expected_count / F.col("n_texts")
        )

    word_log_ratios = word_counts.select(
        "ngram", F.zip_with("uses", scales, log_lift).alias("evidence")
    )
    return (
        join_lookup(memberships, word_log_ratios, ["ngram"], size=lookup_bytes)
        .groupBy("set_id")
        .agg(vector_sum("evidence", n_themes))
    )


def _softmax(logits: Column) -> Column:
    def normalise(exp_logits: Column) -> Column:
        return evaluate_once(
            total(exp_logits), lambda sum_: F.transform(exp_logits, lambda x: x / sum_)
        )

    exp_logits = evaluate_once(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
    )
    return evaluate_once(exp_logits, normalise)


def describe_themes(assignments: DataFrame, n_words: int = 10) -> DataFrame:
    """Summarise each ``theme``: ``top_words``, ``n_comments``, their ``share`` and mean sentiment.

    Words are ranked by their document frequency in the theme times the log of their lift.
    """
    themes = materialize(
        assignments.groupBy("theme").agg(
            F.count("*").alias("n_texts"),
            *sum_columns("n_comments", "n_scored", "score_sum"),
        )
    )
    total_texts, total_comments = map(
        F.lit, themes.agg(*sum_columns("n_texts", "n_comments")).first()
    )
    word_counts = (
        assignments.filter(F.col("theme") != NO_THEME)
        .select("theme", F.explode("words").alias("ngram"))
        .groupBy("theme", "ngram")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "in_theme", F.col("n") / F.sum("n").over(Window.partitionBy("ngram"))
        )
    )
    word_counts = join_lookup(
        word_counts, themes, ["theme"], size=size_in_bytes(themes)
    )
    relevance = F.col("n") * F.log(F.col("in_theme") * total_texts / F.col("n_texts"))
    top_words = (
        top_n_per_group(word_counts, ["theme"], [relevance.desc(), "ngram"], n_words)
        .groupBy("theme")
        .agg(F.sort_array(F.collect_list(F.struct("place", "ngram"))).alias("top"))
    )
    return themes.join(top_words, "theme", "left").select(
        "theme",
        F.coalesce("top.ngram", F.array()).alias("top_words"),
        "n_comments",
        (F.col("n_comments") / total_comments).alias("share"),
        mean_sentiment_from_totals(),
    )
