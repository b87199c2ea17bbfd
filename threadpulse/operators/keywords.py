"""Keyword extraction by topic, day and burst, plus word polarity and collocations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.counts import n_comments
from threadpulse.functions.sentiment import count_tags
from threadpulse.functions.times import (
    SECONDS_PER_DAY,
    period_number,
    period_start,
    utc_date,
)
from threadpulse.operators import words
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.graphs import page_rank
from threadpulse.operators.joins import join_lookup
from threadpulse.operators.ordering import top_n_per_group, add_rolling_aggregates
from threadpulse.operators.time_series import BURST_PERIOD
from threadpulse.session import materialize

# Number of intermediate sketches that per-task sketches are merged into before the final merge.
SKETCH_MERGE_BUCKETS = 256


def top_words_per_topic(
    comments: DataFrame, stop_words: WordList, top_n: int = 20
) -> DataFrame:
    """Return each topic's most frequent words, with their share of its total word count."""
    word_totals = materialize(
        words.aggregate_word_totals(comments, stop_words, "subreddit")
    )
    topic_totals = word_totals.groupBy("subreddit").agg(
        F.sum("frequency").alias("n_words")
    )
    order_by = [F.desc("frequency"), "ngram"]
    return (
        top_n_per_group(
            words.filter_repeated_words(word_totals), ["subreddit"], order_by, top_n
        )
        .join(topic_totals, "subreddit")
        .withColumn("share", F.col("frequency") / F.col("n_words"))
        .select("subreddit", "place", "ngram", "frequency", "share", "mean_sentiment")
    )


def find_heavy_hitters(
    comments: DataFrame, stop_words: WordList, inverse_support: int = 1000
) -> DataFrame:
    """Find words with a relative frequency of at least ``1 / inverse_support``, in fixed memory.

    Each task builds a frequent-items sketch, and the sketches are merged. Counts are never
    underestimated, but may be overestimated by up to ``3.5 / max_items_tracked`` of all
    occurrences, which here is about a third of the threshold.
    """
    max_items_tracked = 10 * inverse_support
    sketch = F.expr(f"approx_top_k_accumulate(ngram, {max_items_tracked})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * inverse_support})"
    )
    return (
        words.explode_words(comments, stop_words)
        .withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
        # Group by a constant: without a grouping key, Spark's merge fails in a task with no sketch.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("n").alias("n_total"))
        .select(F.inline("top"), "n_total")
        .toDF("ngram", "frequency", "n_total")
        .filter(F.col("frequency") * inverse_support >= F.col("n_total"))
    )


def find_distinctive_words(
    comments: DataFrame, stop_words: WordList, top_n: int = 10
) -> DataFrame:
    """Return each topic's top words by TF-IDF, treating each topic as a document."""
    total_topics = comments.select(F.count_distinct("subreddit")).scalar()
    term_frequencies = materialize(
        words.explode_words(comments, stop_words, "subreddit")
        .groupBy("subreddit", "ngram")
        .agg(F.count("*").alias("frequency"))
    )
    doc_frequencies = (
        term_frequencies.groupBy("ngram")
        .agg(F.count("*").alias("n_topics"), F.max("frequency").alias("most"))
        .filter(F.col("most") > 1)
        .drop("most")
    )
    tfidf = join_lookup(
        term_frequencies.filter(F.col("frequency") > 1), doc_frequencies, ["ngram"]
    ).withColumn("weight", F.col("frequency") * F.log(total_topics / F.col("n_topics")))
    # Round so that weights differing only by floating-point error are treated as ties.
    order_by = [F.round("weight", 6).desc(), "ngram"]
    return top_n_per_group(tfidf, ["subreddit"], order_by, top_n).select(
        "subreddit", "place", "ngram", "frequency", "n_topics", "weight"
    )


def find_trending_words(
    comments: DataFrame, stop_words: WordList, top_n: int = 20
) -> DataFrame:
    """Return the words with the highest day-over-day growth for each day after the first."""
    comments_with_day = comments.withColumn(
        "day", period_number("created", SECONDS_PER_DAY)
    )
    first_day = comments_with_day.select(F.min("day")).scalar()
    daily_totals = words.aggregate_word_totals(comments_with_day, stop_words, "day")
    totals_with_prev = add_rolling_aggregates(
        daily_totals,
        ["ngram"],
        "day",
        1,
        {"previous_frequency": F.sum("frequency")},
        False,
    ).fillna({"previous_frequency": 0})
    trending = (
        words.filter_repeated_words(totals_with_prev)
        .filter(
            (F.col("frequency") > F.col("previous_frequency"))
            & (F.col("day") > first_day)
        )
        .withColumn(
            "growth", (F.col("frequency") + 1) / (F.col("previous_frequency") + 1)
        )
    )
    order_by = [F.desc("growth"), F.desc("frequency"), "ngram"]
    return top_n_per_group(trending, ["day"], order_by, top_n).select(
        utc_date(F.col("day") * SECONDS_PER_DAY).alias("event_date"),
        "place",
        "ngram",
        "frequency",
        "previous_frequency",
        "growth",
        "mean_sentiment",
    )


def find_burst_words(
    comments: DataFrame, burst_periods: DataFrame, stop_words: WordList, top_n: int = 5
) -> DataFrame:
    """Return the most overrepresented repeated words in each run of ``burst_periods``.

    ``n_comments`` counts the burst's comments that contain the word; ``expected`` is the count
    predicted by the topic's baseline rate.
    """
    run_window = Window.partitionBy("subreddit", "run")
    bursts = burst_periods.select(
        "subreddit",
        "period",
        period_start(F.min("period").over(run_window), BURST_PERIOD).alias(
            "burst_start"
        ),
        (F.sum("n_comments").over(run_window) / F.col("n_topic")).alias("share"),
    )
    comment_words = words.with_words(comments, stop_words).select(
        "subreddit",
        period_number("created", BURST_PERIOD).alias("period"),
        F.array_distinct("words").alias("words"),
    )
    # Each (topic, word) partition has one row per burst, plus one for all non-burst periods.
    topic_word_count = F.sum("n_comments").over(
        Window.partitionBy("subreddit", "ngram")
    )
    excess = F.col("n_comments") - F.col("expected")
    overrepresented = (
        join_lookup(comment_words, bursts, ["subreddit", "period"], "left")
        .withColumn("ngram", F.explode_outer("words"))
        .filter(F.col("ngram").isNotNull())
        .groupBy("subreddit", "burst_start", "share", "ngram")
        .agg(n_comments())
        .withColumn("expected", topic_word_count * F.col("share"))
        .filter((F.col("n_comments") > 1) & (excess > 0))
    )
    group_cols = ["subreddit", "burst_start"]
    return top_n_per_group(
        overrepresented, group_cols, [excess.desc(), "ngram"], top_n
    ).select(*group_cols, "place", "ngram", "n_comments", "expected")


def word_polarity(
    comments: DataFrame, stop_words: WordList, min_comments: int = 5
) -> DataFrame:
    """Compute each word's comment counts by sentiment tag and its smoothed log odds ratio."""
    tag_totals = comments.agg(*count_tags()).first()

    def log_odds(count_col: str) -> Column:
        return F.log(
            (F.col(count_col) + 1) / (tag_totals[count_col] - F.col(count_col) + 1)
        )

    return (
        words.with_words(comments.select("body", "sentiment_score"), stop_words)
        .select("sentiment_score", F.explode(F.array_distinct("words")).alias("ngram"))
        .groupBy("ngram")
        .agg(*count_tags())
        .filter(
            F.col("n_positive") + F.col("n_neutral") + F.col("n_negative")
            >= min_comments
        )
        .withColumn("log_odds", log_odds("n_positive") - log_odds("n_negative"))
    )


def find_collocations(
    comments: DataFrame, stop_words: WordList, min_frequency: int = 5
) -> DataFrame:
    """Return frequent bigrams with their pointwise mutual information (PMI)."""
    bigram_counts = materialize(
        words.extract_skip_grams(comments, stop_words)
        .groupBy("first_word", "second_word")
        .agg(F.count("*").alias("frequency"))
    )
    total_bigrams = bigram_counts.select(F.sum("frequency")).scalar()
    frequent_bigrams = bigram_counts.filter(F.col("frequency") >= min_frequency)
    for word_col in ("first_word", "second_word"):
        marginals = bigram_counts.groupBy(word_col).agg(
            F.sum("frequency").alias(f"n_{word_col}")
        )
        frequent_bigrams = join_lookup(
            frequent_bigrams,
            marginals.filter(F.col(f"n_{word_col}") >= min_frequency),
            [word_col],
        )
    # Divide first to avoid overflow when multiplying large counts.
    lift = (
        F.col("frequency")
        / F.col("n_first_word")
        * total_bigrams
        / F.col("n_second_word")
    )
    return frequent_bigrams.select(
        "first_word", "second_word", "frequency", F.log(lift).alias("pmi")
    )


def rank_keywords(
    comments: DataFrame, stop_words: WordList, iterations: int = 20
) -> DataFrame:
    """Rank words with TextRank: PageRank over the co-occurrence graph of adjacent words."""
    word_cols = ("first_word", "second_word")
    links = (
        words.extract_skip_grams(comments, stop_words)
        .filter(F.col("first_word") != F.col("second_word"))
        .groupBy(F.least(*word_cols).alias("a"), F.greatest(*word_cols).alias("b"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(links, iterations).toDF("ngram", "n_links", "centrality")
