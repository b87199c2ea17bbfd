"""Cleaning and tokenization of comment text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.functions.arrays import evaluate_once

# Patterns removed during cleaning, in order. In Java, \s is ASCII whitespace, and \p{Alnum} equals
# [a-zA-Z0-9] but is three times as fast. If the ".com" pattern matches anywhere in a token, it also
# matches at the start, so it is anchored there to keep the search linear in the token length.
URL_PATTERN = r"www\.\S+|https?://\S+|(?<!\S)\S+\.com"
SYMBOL_PATTERN = r"[^\p{Alnum}\s]"
REPEATED_CHAR_PATTERN = r"([^\r\n])\1\1+"


def clean(body: Column) -> Column:
    """Remove URLs, symbols and runs of three or more identical characters from ``body``.

    Runs are removed rather than collapsed: "sooo" becomes "s". Case and nulls are preserved.
    """
    may_contain_url = (
        body.contains(".com") | body.contains("www.") | body.contains("://")
    )
    text = F.when(may_contain_url, F.regexp_replace(body, URL_PATTERN, "")).otherwise(
        body
    )
    for pattern in (SYMBOL_PATTERN, REPEATED_CHAR_PATTERN):
        text = F.regexp_replace(text, pattern, "")
    return F.trim(text)


def split_tokens(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens. Null text gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s"), "")


def raw_tokens(body: Column) -> Column:
    """Return lowercase tokens, keeping punctuation to preserve emoticons."""
    return split_tokens(F.lower(body))


def clean_tokens(body: Column) -> Column:
    """Return lowercase tokens from the cleaned text, containing only a-z and 0-9."""
    return split_tokens(F.lower(clean(body)))


def has_letter(cleaned: Column) -> Column:
    """Return whether cleaned, lowercase text contains a letter.

    Nearly all words start with a letter, so the comparison usually short-circuits the regex.
    """
    return (cleaned >= "a") | cleaned.rlike("[a-z]")


def bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens joined by a space, in order."""

    def build_bigrams(token_array: Column) -> Column:
        next_tokens = F.slice(token_array, 2, F.size(token_array))
        return F.transform(
            next_tokens,
            lambda token, index: F.concat_ws(" ", token_array[index], token),
        )

    return evaluate_once(tokens, build_bigrams)


def hash_text(text: Column | str) -> Column:
    """Hash text to compare it without shuffling the full value. Null maps to an empty string."""
    return F.coalesce(F.sha2(text, 256), F.lit(""))
