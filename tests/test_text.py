"""Tests for text cleaning, tokenization and word counts. The malformed texts are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import collect_sorted_rows
from threadpulse.functions import text
from threadpulse.operators import words

CLEANING_CASES = {
    "sooo good 1000 x": "s good 1 x",
    "a   b": "ab",
    "a ! ! b": "ab",
    "foo.common example.com/path z": "mon path z",
    "see https://x.example/z, ok": "see  ok",
    "xwww.a.com/b http://c.com/d": "b",
    "www. http:// .com": "http com",
    "don't café naïve": "dont caf nave",
    "a\xa0b": "ab",
    "AAa aaa": "AAa",
    "aabbba": "aaa",
    "x\n\n\ny": "x\n\n\ny",
    "\tx ": "\tx",
    "   ": "",
    "": "",
    None: None,
}


def apply_column_function(spark, function, bodies):
    df = tables.create_df(spark, "stored_comments", [{"body": body} for body in bodies])
    return [row[0] for row in df.select(function(F.col("body"))).collect()]


def reference_clean_text(body):
    for pattern in (
        r"www\.\S+|https?://\S+|\S+\.com",
        r"[^\sa-zA-Z0-9]",
        r"([^\r\n])\1\1+",
    ):
        body = re.sub(pattern, "", body, flags=re.ASCII).strip(" ")
    return body


def test_clean_handles_known_cases(spark):
    assert apply_column_function(spark, text.clean, CLEANING_CASES) == list(
        CLEANING_CASES.values()
    )


FRAGMENTS = [
    *"aAw1 \t\n\r\x0b\f./é\xa0K😀",
    "www.",
    ".com",
    "http://",
    "https://",
    "://",
]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=50
    )
)
def test_clean_matches_reference_implementation(spark, bodies):
    assert apply_column_function(spark, text.clean, bodies) == [
        reference_clean_text(body) for body in bodies
    ]


def test_clean_tokens_matches_reference_implementation(spark):
    rng = random.Random(1)
    bodies = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(20))) for _ in range(5000)]
    expected = [reference_clean_text(body).lower().split() for body in bodies]
    assert apply_column_function(spark, text.clean_tokens, bodies) == expected


def test_raw_tokens_preserves_punctuation_and_non_ascii_whitespace(spark):
    tokens = apply_column_function(
        spark, text.raw_tokens, [" Good. :)\x0bÉ\xa0x\r\n", None]
    )
    assert tokens == [["good.", ":)", "é\xa0x"], []]


def test_bigrams_are_built_after_stop_word_removal(spark, stop_words):
    bodies = [None, "The", "one", "one THE two 3"]
    comments = tables.create_df(
        spark, "stored_comments", [{"body": body} for body in bodies]
    )
    assert collect_sorted_rows(
        words.with_token_lists(comments, stop_words), "cleaned_body", "ng2_body"
    ) == [
        ([], []),
        ([], []),
        (["one"], []),
        (["one", "two", "3"], ["one two", "two 3"]),
    ]


def test_word_mean_is_occurrence_weighted_and_null_scores_only_affect_frequency(
    spark, stop_words
):
    rows = [("zorp zorp 42 42 once", 0.9), ("Zorp!", 0.0), ("zorp blim blim", None)]
    comments = tables.columns(spark, "body sentiment_score", rows)
    word_stats = words.filter_repeated_words(
        words.aggregate_word_totals(comments, stop_words)
    )
    assert collect_sorted_rows(word_stats) == [
        ("blim", 2, None),
        ("zorp", 4, pytest.approx(0.6)),
    ]


def test_long_text_is_not_truncated(spark, stop_words):
    body = "zorp blim " * 50_000 + "ab" * 100_000 + " x.com last last"
    comments = tables.columns(spark, "body sentiment_score", [(body, 0.5)])
    word_counts = words.filter_repeated_words(
        words.aggregate_word_totals(comments, stop_words)
    )
    assert collect_sorted_rows(word_counts, "ngram", "frequency") == [
        ("blim", 50000),
        ("last", 2),
        ("zorp", 50000),
    ]
    bigram_counts = words.bigram_frequency(comments, stop_words)
    assert collect_sorted_rows(bigram_counts) == [
        ("blim zorp", 49999, 1, 0.5),
        ("zorp blim", 50000, 1, 0.5),
    ]


def test_merge_partials_is_associative(spark):
    max_int32 = 2**31 - 1
    rows = [
        (1, "w", max_int32, 0.5),
        (1, "w", max_int32, 0.25),
        (2, "w", 2, -1.0),
        (2, "w", 5, None),
    ]
    partials = tables.columns(spark, "run_id ngram frequency mean_sentiment", rows)
    first, second = (
        words.merge_partials(partials.filter(f"run_id = {n}")) for n in (1, 2)
    )
    for merged in (
        words.merge_partials(partials),
        words.merge_partials(first.union(second)),
    ):
        assert collect_sorted_rows(merged, "frequency", "mean_sentiment") == [
            (2**32, pytest.approx(0.375))
        ]
