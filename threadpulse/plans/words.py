"""Word-level queries on the stored comments: frequencies, keywords, phrases and word graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.text import clean
from threadpulse.operators import keywords, word_sets, words
from threadpulse.plans import sql_parts as sql
from threadpulse.sources.dataset import Dataset


def clean_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs, symbols and runs of repeated characters from each stored comment's text."""
    comments = Dataset(spark, data_dir).comment_texts
    return comments.select("id", "created", clean(F.col("body")).alias("cleaned"))


CLEAN_BODY_SQL = (
    f"SELECT id, created, {sql.clean_text()} AS cleaned FROM stored_comments"
)


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean comment sentiment of each repeated word across all topics."""
    dataset = Dataset(spark, data_dir)
    return words.filter_repeated_words(
        words.aggregate_word_totals(dataset.comment_texts, dataset.stop_words)
    )


WORD_FREQUENCY_SQL = f"""
WITH {sql.COMMENT_WORDS}
SELECT ngram, count(*) AS frequency, avg(sentiment_score) AS mean_sentiment
FROM words GROUP BY 1 HAVING frequency > 1
"""


def bigram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency, comment count and mean sentiment of each repeated bigram."""
    dataset = Dataset(spark, data_dir)
    return words.bigram_frequency(dataset.comment_texts, dataset.stop_words)


BIGRAM_FREQUENCY_SQL = f"""
WITH {sql.COMMENT_WORDS}, {sql.pairs("tokens")}
SELECT ngram, count(*) AS frequency, count(DISTINCT (id, created)) AS n_comments,
       avg(sentiment_score) AS mean_sentiment
FROM (SELECT * REPLACE (ngram || ' ' || follower AS ngram) FROM pairs)
WHERE NOT regexp_full_match(ngram, '[0-9 ]+') GROUP BY 1 HAVING frequency > 1
"""


def merge_word_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial aggregates across runs and topics into a count and weighted mean per word."""
    return words.merge_partials(Dataset(spark, data_dir).table("word_partials"))


MERGE_WORD_PARTIALS_SQL = f"WITH {sql.MERGED_PARTIALS} SELECT * FROM merged"


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.1% of all occurrences, using bounded memory."""
    dataset = Dataset(spark, data_dir)
    return keywords.find_heavy_hitters(dataset.comment_texts, dataset.stop_words)


def top_words_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's 20 most frequent words directly from the stored comments."""
    dataset = Dataset(spark, data_dir)
    return keywords.top_words_per_topic(dataset.comment_texts, dataset.stop_words)


TOP_WORDS_PER_TOPIC_SQL = f"""
WITH {sql.COMMENT_WORDS}, counts AS (
    SELECT subreddit, ngram, count(*) AS frequency, avg(sentiment_score) AS mean_sentiment
    FROM words GROUP BY 1, 2
)
SELECT subreddit, (row_number() OVER (topic ORDER BY frequency DESC, ngram))::INTEGER AS place,
       ngram, frequency, frequency / sum(frequency) OVER topic AS share, mean_sentiment
FROM counts WINDOW topic AS (PARTITION BY subreddit) QUALIFY place <= 20 AND frequency > 1
"""


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's ten most distinctive words by TF-IDF."""
    dataset = Dataset(spark, data_dir)
    return keywords.find_distinctive_words(dataset.comment_texts, dataset.stop_words)


DISTINCTIVE_WORDS_SQL = f"""
WITH {sql.COMMENT_WORDS}, weighted AS (
    SELECT subreddit, ngram, count(*) AS frequency, count(*) OVER (PARTITION BY ngram) AS n_topics,
           frequency * ln((SELECT count(DISTINCT subreddit) FROM comments) / n_topics) AS weight
    FROM words GROUP BY 1, 2
)
SELECT subreddit,
       (row_number() OVER (PARTITION BY subreddit ORDER BY round(weight, 6) DESC, ngram))::INTEGER
           AS place,
       ngram, frequency, n_topics, weight
FROM weighted WHERE frequency > 1 QUALIFY place <= 10
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's top 20 words by day-over-day growth, with their mean sentiment."""
    dataset = Dataset(spark, data_dir)
    return keywords.find_trending_words(dataset.comment_texts, dataset.stop_words)


TRENDING_WORDS_SQL = f"""
WITH {sql.COMMENT_WORDS}, daily AS (
    SELECT {sql.EVENT_DATE} AS event_date, ngram, count(*) AS frequency,
           avg(sentiment_score) AS mean_sentiment
    FROM words GROUP BY 1, 2
), compared AS (
    SELECT d.*, coalesce(p.frequency, 0) AS previous_frequency,
           (d.frequency + 1) / (previous_frequency + 1) AS growth
    FROM daily d LEFT JOIN daily p ON p.ngram = d.ngram AND p.event_date = d.event_date - 1
)
SELECT event_date,
       (row_number() OVER (
           PARTITION BY event_date ORDER BY growth DESC, frequency DESC, ngram))::INTEGER AS place,
       ngram, frequency, previous_frequency, growth, mean_sentiment
FROM compared
WHERE frequency > greatest(1, previous_frequency)
  AND event_date > (SELECT min({sql.EVENT_DATE}) FROM comments)
QUALIFY place <= 20
"""


def word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's tag counts and log odds ratio of positive versus negative usage."""
    dataset = Dataset(spark, data_dir)
    return keywords.word_polarity(dataset.comment_texts, dataset.stop_words)


WORD_POLARITY_SQL = f"""
WITH {sql.WORD_SETS}, overall AS (SELECT {sql.TAG_COUNTS} FROM comments),
per_word AS (SELECT ngram, {sql.TAG_COUNTS} FROM members GROUP BY 1 HAVING count(*) >= 5)
SELECT w.*, ln((w.n_positive + 1) / (o.n_positive - w.n_positive + 1))
          - ln((w.n_negative + 1) / (o.n_negative - w.n_negative + 1)) AS log_odds
FROM per_word w, overall o
"""


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score adjacent word pairs by pointwise mutual information (PMI) to find collocations."""
    dataset = Dataset(spark, data_dir)
    return keywords.find_collocations(dataset.comment_texts, dataset.stop_words)


COLLOCATIONS_SQL = f"""
WITH {sql.COMMENT_WORDS}, {sql.pairs("words")}
SELECT ngram AS first_word, follower AS second_word, count(*) AS frequency,
       ln(frequency * sum(frequency) OVER ()
          / (sum(frequency) OVER (PARTITION BY ngram)
             * sum(frequency) OVER (PARTITION BY follower))) AS pmi
FROM pairs GROUP BY 1, 2 QUALIFY frequency >= 5
"""


def word_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's top five co-occurring words by Jaccard similarity, with mean sentiment."""
    dataset = Dataset(spark, data_dir)
    return word_sets.find_word_associations(dataset.comment_texts, dataset.stop_words)


WORD_ASSOCIATIONS_SQL = f"""
WITH {sql.WORD_SETS}, common AS (
    SELECT *, count(*) OVER (PARTITION BY ngram) AS n FROM members QUALIFY n >= 5
), partners AS (
    SELECT a.ngram, b.ngram AS partner, count(*) AS n_comments,
           n_comments / (a.n + b.n - n_comments) AS jaccard,
           avg(a.sentiment_score) AS mean_sentiment
    FROM common a JOIN common b USING (id, created) WHERE a.ngram <> b.ngram
    GROUP BY a.ngram, b.ngram, a.n, b.n HAVING n_comments >= 5
)
SELECT ngram,
       (row_number() OVER (PARTITION BY ngram ORDER BY jaccard DESC, partner))::INTEGER AS place,
       partner, n_comments, jaccard, mean_sentiment
FROM partners QUALIFY place <= 5
"""


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by PageRank centrality in the word adjacency graph, rather than by frequency."""
    dataset = Dataset(spark, data_dir)
    return keywords.rank_keywords(dataset.comment_texts, dataset.stop_words)


def _rank_step_sql(step: int) -> str:
    return f"""rank{step + 1} AS MATERIALIZED (
    SELECT target AS ngram, count(*) AS n_links,
           0.15 / (SELECT count(*) FROM rank0) + 0.85 * sum(centrality * share) AS centrality
    FROM links JOIN rank{step} ON ngram = source GROUP BY target
)"""


KEYWORD_RANK_SQL = f"""
WITH {sql.COMMENT_WORDS}, {sql.pairs("words")}, links AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (SELECT ngram AS source, follower AS target FROM pairs
          UNION ALL SELECT follower, ngram FROM pairs)
    WHERE source <> target GROUP BY 1, 2
), rank0 AS MATERIALIZED (
    SELECT source AS ngram, 1 / count(*) OVER () AS centrality FROM links GROUP BY 1
), {", ".join(map(_rank_step_sql, range(20)))}
SELECT * FROM rank20
"""


def lexicon_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate valences for words missing from the lexicon, based on co-occurrence in comments."""
    dataset = Dataset(spark, data_dir)
    return word_sets.propagate_valence(
        dataset.comment_texts, dataset.table("lexicon"), dataset.stop_words
    )


def _propagation_step_sql(step: int) -> str:
    return f"""value{step + 1} AS MATERIALIZED (
    SELECT ngram, known, count(*) AS n_comments, coalesce(known, avg(of_comment)) AS valence
    FROM (SELECT ngram, known, avg(valence) OVER (PARTITION BY id, created) AS of_comment
          FROM members JOIN value{step} USING (ngram))
    GROUP BY 1, 2
)"""


LEXICON_PROPAGATION_SQL = f"""
WITH {sql.WORD_SETS}, value0 AS (
    SELECT DISTINCT ngram, valence_t / 10 AS known, coalesce(known, 0) AS valence
    FROM members LEFT JOIN lexicon ON word = ngram
), {", ".join(map(_propagation_step_sql, range(10)))}
SELECT ngram, n_comments, valence FROM value10 WHERE known IS NULL AND n_comments >= 5
"""
