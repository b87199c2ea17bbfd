"""Lexicon loading, and defaults for users without lexicon, modifier or stop word tables."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators.dictionaries import create_literal_table
from threadpulse.operators.phrases import DEGREE_BOOST, NEGATION_FACTOR

# Forum slang and informal spellings missing from the standard English stop words.
FORUM_STOP_WORDS = ("lol", "cant", "dont", "im", "doesnt")

# Common English modifiers that intensify, diminish or negate the words that follow.
INTENSIFIERS = (
    "absolutely completely deeply especially extremely highly incredibly really so super totally"
    " truly utterly very"
).split()
DIMINISHERS = "almost barely fairly hardly kinda less mildly partly slightly somewhat sorta".split()
NEGATIONS = "cannot can't don't doesn't isn't neither never nor not wasn't without won't".split()

# A starter lexicon of common English words and emoticons, keyed by valence in tenths.
DEFAULT_VALENCES = {
    30: "amazing awesome brilliant excellent fantastic love loved perfect superb wonderful <3",
    25: "beautiful best congrats delighted excited great happy hilarious impressive lovely",
    20: "enjoy enjoyed friendly fun funny glad good helpful nice proud thank thanks win :) :d",
    10: "agree better calm cool fair fine hope interesting okay safe useful welcome ;)",
    -10: "boring confused disagree doubt meh odd problem slow sorry tired weird :/",
    -20: "angry annoying bad broken dumb fail failed poor rude sad scam ugly unfair wrong :(",
    -25: "cruel disappointed disappointing garbage idiot pathetic stupid toxic useless worse",
    -30: "awful disaster disgusting evil hate hated horrible terrible worst",
}


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word`` and ``valence_t`` from a ``.parquet`` table or tab-separated text.

    Each text line has a word and its valence from -4 to 4, as in published social media lexicons.
    Extra fields are ignored, and the valences of duplicate words are averaged.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("word", "valence_t")
    fields = F.split("value", "\t")
    return (
        spark.read.text(path)
        .select(F.lower(F.get(fields, 0)), F.get(fields, 1).try_cast("double"))
        .toDF("word", "valence")
        .dropna()
        .groupBy("word")
        .agg(F.round(F.avg("valence") * 10).cast("int").alias("valence_t"))
    )


def default_lexicon(spark: SparkSession) -> DataFrame:
    """Return a starter lexicon (``word``, ``valence_t``) of about a hundred common words."""
    rows = [
        {"word": word, "valence_t": valence_tenths}
        for valence_tenths, words in DEFAULT_VALENCES.items()
        for word in words.split()
    ]
    return create_literal_table(spark, rows, "word string, valence_t int")


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's English stop words and the forum-specific ones in a ``word`` column."""
    words = [*StopWordsRemover.loadDefaultStopWords("english"), *FORUM_STOP_WORDS]
    return create_literal_table(
        spark, [{"word": word} for word in words], "word string"
    )


def default_modifiers(spark: SparkSession) -> DataFrame:
    """Return ``word``, ``kind`` and ``weight`` for common English degree words and negations."""
    modifier_groups = (
        (INTENSIFIERS, "degree", DEGREE_BOOST),
        (DIMINISHERS, "degree", -DEGREE_BOOST),
        (NEGATIONS, "negation", NEGATION_FACTOR),
    )
    rows = [
        {"word": word, "kind": kind, "weight": weight}
        for words, kind, weight in modifier_groups
        for word in words
    ]
    return create_literal_table(spark, rows, "word string, kind string, weight double")
