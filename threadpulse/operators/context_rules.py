"""Context-aware, rule-based sentiment scoring.

The rules follow the VADER heuristics of Hutto and Gilbert (ICWSM 2014): capitalisation, degree
modifiers, negation, contrastive "but", and punctuation emphasis. They are array expressions over a
comment's tokens, so scoring needs no shuffle and runs in time linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.arrays import evaluate_once, total
from threadpulse.functions.sentiment import normalize_valence, score_to_tag
from threadpulse.functions.text import split_tokens
from threadpulse.operators import phrases
from threadpulse.operators.dictionaries import Dictionary, create_literal_table

# Added to the valence magnitude of an all-caps word in mixed-case text.
CAPITALS_BOOST = 0.733

# Decay factors for a degree modifier at a distance of one, two and three tokens.
DEGREE_DECAY = (1.0, 0.95, 0.9)

# Weights of the words before and after the first "but".
BEFORE_BUT_WEIGHT = 0.5
AFTER_BUT_WEIGHT = 1.5

# Boost per "!" (capped at four), per "?" (for two or three), and in total for more than three "?".
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_BOOST = 0.18
MANY_QUESTIONS_BOOST = 0.96

# Maximum number of multi-word entries, since they are all compiled into a single regex.
MAX_PHRASES = 20_000


class ContextScorer:
    """Scores comments by applying the context rules to single-word tokens.

    ``lexicon`` has ``word`` and ``valence_t``; ``modifiers`` has ``word``, ``kind`` and ``weight``.
    """

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame):
        # Combine the lexicon and modifiers so each token needs only one lookup.
        entries = lexicon.join(modifiers, "word", "full")
        self._meanings = Dictionary(entries, F.struct("valence_t", "kind", "weight"))
        has_punctuation = F.col("word") != _strip_punctuation(F.col("word"))
        self._emoticons = Dictionary(lexicon.filter(has_punctuation), F.lit(True))
        self._pieces = self.split(F.col("body"))
        self._score = _score()

    @property
    def is_inline(self) -> bool:
        """Whether the lookup tables are small enough to be applied without a join."""
        return self._meanings.is_inline and self._emoticons.is_inline

    def __call__(self, comments: DataFrame) -> DataFrame:
        df = comments.withColumn("_piece", self._pieces)
        df = self._emoticons.look_up(df, _lower_all("_piece"), "_is_emoticon")
        tokens = F.zip_with("_piece", "_is_emoticon", _normalise_token)
        df = df.withColumn("_text", F.array_remove(tokens, ""))
        df = df.withColumn("_word", _lower_all("_text"))
        return (
            self._meanings.look_up(df, F.col("_word"), "_meaning")
            .withColumn("sentiment_score", self._score)
            .withColumn("sentiment_tag", score_to_tag("sentiment_score"))
            .drop("_piece", "_is_emoticon", "_text", "_word", "_meaning")
        )

    def split(self, body: Column) -> Column:
        """Split text into tokens, preserving case and punctuation."""
        return split_tokens(body)


class PhraseScorer(ContextScorer):
    """Extends the context rules with idioms, multi-word modifiers and special-case negations.

    Each multi-word entry, in the input tables or in :mod:`threadpulse.operators.phrases`, is one
    token, so its words are not scored separately: "kind of" is a dampener, not the positive "kind".
    Typographic apostrophes are normalised to ASCII. The input tables override built-in entries.
    """

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame):
        idioms = [
            {"word": word, "valence_t": valence_tenths}
            for word, valence_tenths in phrases.IDIOMS.items()
        ]
        default_modifiers = [
            {"word": word, "kind": kind, "weight": weight}
            for kind, weights in (
                ("degree", phrases.DEGREE_MODIFIERS),
                ("negation", phrases.VALENCE_MULTIPLIERS),
            )
            for word, weight in weights.items()
        ]
        custom_phrases = _collect_phrases(
            lexicon.select("word").union(modifiers.select("word"))
        )
        self._pattern = _build_token_pattern(
            {
                *custom_phrases,
                *phrases.IDIOMS,
                *phrases.DEGREE_MODIFIERS,
                *phrases.VALENCE_MULTIPLIERS,
            }
        )
        super().__init__(
            _merge_defaults(lexicon.select("word", "valence_t"), idioms),
            _merge_defaults(
                modifiers.select("word", "kind", "weight"), default_modifiers
            ),
        )

    def split(self, body: Column) -> Column:
        text = F.array_join(split_tokens(F.replace(body, F.lit("’"), F.lit("'"))), " ")
        return F.regexp_extract_all(text, F.lit(self._pattern), 0)


def _collect_phrases(entries: DataFrame) -> list[str]:
    """Collect the multi-word entries to the driver."""
    rows = entries.filter(F.col("word").contains(" ")).take(MAX_PHRASES + 1)
    if len(rows) > MAX_PHRASES:
        raise ValueError(f"the tables have over {MAX_PHRASES} entries of several words")
    return [row.word for row in rows]


def _build_token_pattern(terms: Iterable[str]) -> str:
    """Build a regex that matches the longest multi-word phrase, falling back to a single token.

    Phrases are grouped by first letter to limit the alternatives tried for each token.
    """
    sorted_phrases = sorted((text for text in terms if " " in text), reverse=True)
    alternatives = "|".join(
        f"{re.escape(letter)}(?:{'|'.join(re.escape(text[1:]) for text in texts)})"
        for letter, texts in groupby(sorted_phrases, key=lambda text: text[0])
    )
    return rf"(?iu)(?=\S)(?:\p{{Punct}}*+(?:{alternatives})\p{{Punct}}*+(?!\S)|\S+)"


def _merge_defaults(df: DataFrame, defaults: list[dict]) -> DataFrame:
    defaults_df = create_literal_table(df.sparkSession, defaults, df.schema.toDDL())
    return df.unionByName(defaults_df.join(df, "word", "left_anti"))


def _score() -> Column:
    """Build the sentiment score expression from the ``_text``, ``_word`` and ``_meaning`` arrays."""
    body = F.coalesce("body", F.lit(""))
    comment = F.struct(
        "_text",
        "_meaning",
        (F.array_position("_word", "but") - 1).alias("but_index"),
        body.rlike("[a-z]").alias("has_lower_case"),
    )
    valence = F.round(total(evaluate_once(comment, _score_tokens)), 9)
    return normalize_valence(
        evaluate_once(
            valence, lambda value: value + F.signum(value) * _punctuation_boost(body)
        )
    )


def _lower_all(tokens_col: str) -> Column:
    return F.transform(tokens_col, lambda token: F.lower(token))


def _strip_punctuation(token: Column) -> Column:
    return F.btrim(token, F.lit(string.punctuation))


def _normalise_token(token: Column, is_emoticon: Column) -> Column:
    """Strip leading and trailing punctuation, unless the token is an emoticon in the lexicon."""
    return F.when(is_emoticon, token).otherwise(_strip_punctuation(token))


def _score_tokens(comment: Column) -> Column:
    """Return each token's context-adjusted valence, or null for tokens not in the lexicon."""

    def score_token(entry: Column, index: Column) -> Column:
        token = comment["_text"][index]
        valence_tenths = entry["valence_t"]
        has_caps_emphasis = (
            comment["has_lower_case"] & token.rlike("[A-Z]") & ~token.rlike("[a-z]")
        )
        base_valence = valence_tenths / 10 + F.when(
            has_caps_emphasis, F.signum(valence_tenths) * CAPITALS_BOOST
        ).otherwise(0.0)
        adjusted_valence = F.aggregate(
            F.lit(list(range(len(DEGREE_DECAY)))),
            base_valence,
            lambda acc, gap: _apply_modifier(
                acc, F.get(comment["_meaning"], index - gap - 1), gap
            ),
        )
        return F.when(
            valence_tenths.isNotNull(),
            adjusted_valence * _contrast_weight(index, comment["but_index"]),
        )

    return F.transform(comment["_meaning"], score_token)


def _apply_modifier(valence: Column, modifier: Column, gap: Column) -> Column:
    """Adjust a token's ``valence`` for a preceding modifier with ``gap`` tokens in between."""
    decay = F.lit(list(DEGREE_DECAY))[gap]
    return (
        F.when(
            modifier["kind"] == "degree",
            valence + modifier["weight"] * F.signum(valence) * decay,
        )
        .when(modifier["kind"] == "negation", valence * modifier["weight"])
        .otherwise(valence)
    )


def _contrast_weight(index: Column, but_index: Column) -> Column:
    return (
        F.when((but_index < 0) | (index == but_index), 1.0)
        .when(index < but_index, BEFORE_BUT_WEIGHT)
        .otherwise(AFTER_BUT_WEIGHT)
    )


def _punctuation_boost(body: Column) -> Column:
    def count_char(char: str) -> Column:
        return F.octet_length(body) - F.octet_length(F.replace(body, F.lit(char)))

    n_exclamations = F.least(count_char("!"), F.lit(MAX_EXCLAMATIONS))
    question_boost = evaluate_once(
        count_char("?"),
        lambda n: F.when(n > 3, MANY_QUESTIONS_BOOST)
        .when(n > 1, n * QUESTION_BOOST)
        .otherwise(0),
    )
    return n_exclamations * EXCLAMATION_BOOST + question_boost
