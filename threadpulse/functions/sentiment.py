"""Expressions for sentiment scores, tags and aggregates over ``sentiment_score``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.functions.arrays import evaluate_once

TAGS = ("positive", "neutral", "negative")

# Scores with an absolute value below this threshold are neutral.
NEUTRAL_THRESHOLD = 0.05

# Larger values make the score approach -1 and 1 more slowly as valence accumulates.
NORMALIZATION_ALPHA = 15

# Scores have four decimal places, so scaling by this factor gives an integer.
SCORE_SCALE = 10_000


def normalize_valence(valence: Column) -> Column:
    """Normalize a valence sum to a score between -1 and 1, rounded to four decimal places."""
    return evaluate_once(
        valence, lambda x: F.round(x / F.sqrt(x * x + NORMALIZATION_ALPHA), 4)
    )


def is_positive(score: Column) -> Column:
    """Return whether a score is at least ``NEUTRAL_THRESHOLD``, or null for a null score."""
    return score >= NEUTRAL_THRESHOLD


def is_negative(score: Column) -> Column:
    """Return whether a score is at most ``-NEUTRAL_THRESHOLD``, or null for a null score."""
    return score <= -NEUTRAL_THRESHOLD


def score_to_tag(score: Column | str) -> Column:
    """Map a score to its sentiment tag. Null scores are neutral."""
    score = F.col(score) if isinstance(score, str) else score
    return (
        F.when(is_positive(score), "positive")
        .when(is_negative(score), "negative")
        .otherwise("neutral")
    )


def count_tags() -> list[Column]:
    """Count rows per tag as ``n_positive``, ``n_neutral`` and ``n_negative``."""
    tag = score_to_tag("sentiment_score")
    return [F.count_if(tag == name).alias(f"n_{name}") for name in TAGS]


def aggregate_score_totals() -> list[Column]:
    """Return ``n_scored`` and ``score_sum`` aggregates. Unlike a mean, they are additive."""
    return [
        F.count("sentiment_score").alias("n_scored"),
        F.sum("sentiment_score").alias("score_sum"),
    ]


def scaled_score() -> Column:
    """Scale ``sentiment_score`` by ``SCORE_SCALE`` to an integer so that sums are exact."""
    return F.rint(F.col("sentiment_score") * SCORE_SCALE).cast("long")


def mean_sentiment_from_totals() -> Column:
    """Compute ``mean_sentiment`` from :func:`aggregate_score_totals`; null if no rows were scored."""
    return F.try_divide("score_sum", "n_scored").alias("mean_sentiment")


def mean_sentiment() -> Column:
    """Average the non-null scores as ``mean_sentiment``."""
    return F.avg("sentiment_score").alias("mean_sentiment")
