"""Tests for the lexicon, context and phrase scorers. All sentences are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pytest

from tests import tables
from tests.comparing import get_physical_plan, collect_sorted_rows, fetch_sql_rows
from threadpulse.functions.sentiment import score_to_tag
from threadpulse.operators import phrases
from threadpulse.operators.context_rules import ContextScorer, PhraseScorer
from threadpulse.plans import sql_parts as sql
from threadpulse.plans.ingest import INGEST_COMMENTS_SQL, ingest_with_rules
from threadpulse.plans.sentiment import (
    SCORER_AGREEMENT_SQL,
    scorer_comparison,
    sentiment_full_rules,
)
from threadpulse.sources.word_lists import read_lexicon

# Map each text to its expected valence sum before normalization.
BASIC_CASES = {
    "good": 1.9,
    "GOOD good :)": 5.8,
    "good. bad": -2.5,
    "NAÏVE": -1.1,
    "": 0,
    None: 0,
}
CONTEXT_CASES = {
    "(good).": 1.9,
    "GOOD day": 1.9 + 0.733,
    "GOOD DAY": 1.9,
    "NAÏVE day": -1.1 - 0.733,
    "very bad": -2.5 - 0.293,
    "barely x y good": 1.9 - 0.293 * 0.9,
    "not x y z good": 1.9,
    "not ... - x y good": 1.9 * -0.74,
    "not very good": (1.9 + 0.293) * -0.74,
    "very not good": 1.9 * -0.74 - 0.293 * 0.95,
    "good But, bad but kind": 1.9 * 0.5 - 2.5 * 1.5 + 2.4 * 1.5,
    "good!!!!!!": 1.9 + 4 * 0.292,
    "bad?": -2.5,
    "bad? ?": -2.5 - 0.36,
    "bad????": -2.5 - 0.96,
    "very MEH!!!": 0,
    None: 0,
}
PHRASE_CASES = {
    "kind of good": 1.9 - 0.293,
    "kind, of course": 2.4,
    "it is The \n Bomb.": 3.0,
    "not the bomb": 3.0 * -0.74,
    "the bomber": 0,
    "never so good": 1.9 * 1.25,
    "without a doubt good": 1.9,
    "least good": 1.9 * -0.74,
    "at least good": 1.9,
    "isn’t good": 1.9 * -0.74,
    "wouldnt be bad": -2.5 * -0.74,
}


def approx_normalized_score(valence):
    return pytest.approx(valence / math.sqrt(valence**2 + 15), abs=0.0000501)


def assert_scores(spark, scorer, expected_valences):
    comments_df = tables.create_df(
        spark, "stored_comments", [{"body": body} for body in expected_valences]
    )
    scored_df = scorer(comments_df)
    assert scored_df.columns == [*comments_df.columns, "sentiment_tag"]
    expected = {
        body: approx_normalized_score(valence)
        for body, valence in expected_valences.items()
    }
    assert dict(collect_sorted_rows(scored_df, "body", "sentiment_score")) == expected


def make_rule_scorer(spark, scorer_cls):
    lexicon = tables.create_df(spark, "lexicon", tables.LEXICON)
    return scorer_cls(
        lexicon, tables.create_df(spark, "modifier_words", tables.MODIFIERS)
    )


class ReferenceScorer:
    """Pure-Python reference implementation of the full scoring rules for a single text."""

    def __init__(self, lexicon, modifiers):
        self.valences = phrases.IDIOMS | dict(lexicon)
        self.modifiers = {
            **{
                word: ("degree", weight)
                for word, weight in phrases.DEGREE_MODIFIERS.items()
            },
            **{
                word: ("negation", weight)
                for word, weight in phrases.VALENCE_MULTIPLIERS.items()
            },
            **{word: (kind, weight) for word, kind, weight in modifiers},
        }

    def tokens(self, body):
        raw_tokens = re.findall(r"\S+", body.replace("’", "'"), re.ASCII)
        while raw_tokens:
            for length in (3, 2, 1):
                token = " ".join(raw_tokens[:length])
                stripped = token.strip(string.punctuation)
                if (
                    stripped.lower() in self.valences
                    or stripped.lower() in self.modifiers
                ):
                    break
            del raw_tokens[:length]
            yield token if token.lower() in self.valences else stripped

    def valence(self, body):
        body = body or ""
        tokens = [token for token in self.tokens(body) if token]
        words = [token.lower() for token in tokens]
        but_index = words.index("but") if "but" in words else None
        total = 0.0
        for index, token in enumerate(tokens):
            value = self.valences.get(words[index], 0) / 10
            if value == 0:
                continue
            if re.search("[a-z]", body) and re.fullmatch("[^a-z]*[A-Z][^a-z]*", token):
                value += math.copysign(0.733, value)
            for word, decay in zip(
                reversed(words[max(index - 3, 0) : index]), (1, 0.95, 0.9)
            ):
                kind, weight = self.modifiers.get(word, ("negation", 1))
                if kind == "degree":
                    value += weight * decay * math.copysign(1, value)
                else:
                    value *= weight
            total += value * (
                1 if but_index is None else 0.5 if index < but_index else 1.5
            )
        if round(total, 9) == 0:
            return 0
        question_boost = [0, 0, 0.36, 0.54, 0.96][min(body.count("?"), 4)]
        return total + math.copysign(
            min(body.count("!"), 4) * 0.292 + question_boost, total
        )


@pytest.fixture(scope="module")
def by_hand(odd_dir):
    return ReferenceScorer(
        fetch_sql_rows("FROM lexicon", odd_dir),
        fetch_sql_rows("FROM modifier_words", odd_dir),
    )


def test_neutral_score_range_excludes_boundaries(spark):
    tags = {0.05: "positive", 0.0499: "neutral", None: "neutral", -0.05: "negative"}
    scores_df = tables.columns(spark, "score", [(score,) for score in tags])
    assert (
        dict(collect_sorted_rows(scores_df.select("score", score_to_tag("score"))))
        == tags
    )


def test_lexicon_scorer_sums_valences(spark, scorer):
    assert_scores(spark, scorer, BASIC_CASES)


def test_context_rules(spark):
    assert_scores(spark, make_rule_scorer(spark, ContextScorer), CONTEXT_CASES)


def test_phrase_scorer_matches_reference_and_known_cases(spark):
    reference = ReferenceScorer(
        tables.VALENCES, [row.values() for row in tables.MODIFIERS]
    )
    rng = random.Random(3)
    terms = [
        *tables.EDGE_CASE_TOKENS * 3,
        *phrases.IDIOMS,
        *phrases.DEGREE_MODIFIERS,
        *phrases.VALENCE_MULTIPLIERS,
    ]
    formatters = [str, str, str, str.upper, "({})".format, "{}!".format]

    def generate_fragment():
        return rng.choice(formatters)(rng.choice(terms)) + rng.choice(
            tables.TOKEN_SEPARATORS
        )

    sentences = ["".join(generate_fragment() for _ in range(9)) for _ in range(1500)]
    expected = {body: reference.valence(body) for body in sentences}
    assert_scores(
        spark,
        make_rule_scorer(spark, PhraseScorer),
        expected | CONTEXT_CASES | PHRASE_CASES,
    )


def test_phrase_scorer_with_joined_lexicon(spark, nothing_is_small):
    assert_scores(
        spark, make_rule_scorer(spark, PhraseScorer), CONTEXT_CASES | PHRASE_CASES
    )


def test_long_text_is_scored_without_truncation(spark):
    body = "meh so " * 50_000 + "not good"
    assert_scores(spark, make_rule_scorer(spark, PhraseScorer), {body: 1.9 * -0.74})


def test_scoring_plan_has_no_shuffle_or_python_udf(spark, scorer, odd_dir):
    comments_df = spark.read.parquet(f"{odd_dir}/stored_comments.parquet")
    for score_fn in (scorer, make_rule_scorer(spark, PhraseScorer)):
        assert not re.search(
            "Exchange|Python", get_physical_plan(score_fn(comments_df))
        )


def test_full_rules_score_every_fetch(spark, odd_dir, by_hand):
    fetches = fetch_sql_rows(
        f"WITH {sql.FETCHES} SELECT fetch_id, body FROM fetches ORDER BY 1", odd_dir
    )
    assert collect_sorted_rows(
        sentiment_full_rules(spark, odd_dir), "fetch_id", "sentiment_score"
    ) == [
        (fetch_id, approx_normalized_score(by_hand.valence(body)))
        for fetch_id, body in fetches
    ]


def test_ingest_with_rules_matches_reference_scores(spark, odd_dir, by_hand):
    ingested_rows = fetch_sql_rows(
        f"SELECT id, created, body FROM ({INGEST_COMMENTS_SQL}) ORDER BY 1, 2", odd_dir
    )
    assert collect_sorted_rows(
        ingest_with_rules(spark, odd_dir), "id", "created", "sentiment_score"
    ) == [
        (id, created, approx_normalized_score(by_hand.valence(body)))
        for id, created, body in ingested_rows
    ]


def test_scorer_comparison_metrics_match_confusion_matrix(spark, odd_dir):
    cells = [row[:3] for row in fetch_sql_rows(SCORER_AGREEMENT_SQL, odd_dir)]
    label_counts = Counter()
    prediction_counts = Counter()
    for label, prediction, count in cells:
        label_counts[label] += count
        prediction_counts[prediction] += count
    accuracy = (
        sum(count for label, prediction, count in cells if label == prediction)
        / label_counts.total()
    )
    chance_agreement = (
        sum(label_counts[tag] * prediction_counts[tag] for tag in label_counts)
        / label_counts.total() ** 2
    )
    metrics_by_scorer = {
        name: metrics
        for name, *metrics in collect_sorted_rows(scorer_comparison(spark, odd_dir))
    }
    assert metrics_by_scorer.keys() == {"stored", "lexicon", "context", "full"}
    kappa = (accuracy - chance_agreement) / (1 - chance_agreement)
    assert metrics_by_scorer["lexicon"] == pytest.approx(
        [label_counts.total(), accuracy, kappa]
    )


def test_read_lexicon_parses_tsv(spark, tmp_path):
    path = tmp_path / "lexicon.txt"
    path.write_text(
        "Good\t1.9\t0.5\t[2, 2]\n:(\t-1.9\nok\t1.0\nok\t2.0\n\nno valence\n"
    )
    assert collect_sorted_rows(read_lexicon(spark, str(path))) == [
        (":(", -19),
        ("good", 19),
        ("ok", 15),
    ]


def test_matches_multiword_lexicon_and_modifier_entries(spark):
    lexicon = [*tables.LEXICON, {"word": "screwed up", "valence_t": -20}]
    modifiers = [{"word": "by no means", "kind": "negation", "weight": -1.0}]
    scorer = PhraseScorer(
        tables.create_df(spark, "lexicon", lexicon),
        tables.create_df(spark, "modifier_words", modifiers),
    )
    texts = [("by no means good",), ("screwed upright",), ("they Screwed  up.",)]
    scores = collect_sorted_rows(
        scorer(tables.columns(spark, "body", texts)), "body", "sentiment_score"
    )
    assert [value for _, value in scores] == [-0.4404, 0.0, -0.4588]
