"""Lexicon-based sentiment scoring for comments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.arrays import total
from threadpulse.functions.sentiment import normalize_valence, score_to_tag
from threadpulse.functions.text import raw_tokens
from threadpulse.operators.dictionaries import Dictionary

# Sets sentiment_score and sentiment_tag from the raw body, leaving other columns unchanged.
Scorer = Callable[[DataFrame], DataFrame]


def supports_streaming(scorer: Scorer) -> bool:
    """Return whether the scorer declares itself safe for streaming (no joins or aggregations)."""
    return getattr(scorer, "is_inline", False)


class LexiconScorer:
    """Bag-of-words scorer that sums the valences of a comment's tokens.

    Tokens are matched case-insensitively against the lexicon's ``word`` column. Valences are
    integer tenths (``valence_t``), so their sum is exact. A comment with no matches scores 0.
    """

    def __init__(self, lexicon: DataFrame):
        self._valences = Dictionary(lexicon, F.col("valence_t"))
        self._tokens = raw_tokens(F.col("body"))
        self._figures = {
            "n_hits": F.size(F.array_compact("_valences")).cast("long"),
            "sentiment_score": normalize_valence(total(F.col("_valences")) / 10),
        }
        self._tag = score_to_tag("sentiment_score")

    @property
    def is_inline(self) -> bool:
        """Whether the lexicon is small enough to be applied without a join."""
        return self._valences.is_inline

    def __call__(self, comments: DataFrame) -> DataFrame:
        return self.with_hits(comments).drop("n_hits")

    def with_hits(self, comments: DataFrame) -> DataFrame:
        """Score and tag the comments, and add the lexicon match count ``n_hits``."""
        return (
            self._valences.look_up(comments, self._tokens, "_valences")
            .withColumns(self._figures)
            .withColumn("sentiment_tag", self._tag)
            .drop("_valences")
        )
