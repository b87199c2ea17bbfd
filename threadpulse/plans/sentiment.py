"""Queries that compute, explain and validate comment sentiment scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import score_reports
from threadpulse.plans import sql_parts as sql
from threadpulse.sources.dataset import Dataset


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fetched comment's raw text with the lexicon and assign a sentiment tag."""
    dataset = Dataset(spark, data_dir)
    scored = dataset.scorer.with_hits(dataset.crawled_texts)
    return scored.select(
        "fetch_id", "n_hits", "sentiment_score", "sentiment_tag"
    ).distinct()


SENTIMENT_SCORE_SQL = f"""
WITH {sql.FETCHES}, {sql.scored("fetches")}
SELECT fetch_id, n_hits, sentiment_score, {sql.sentiment_tag()} AS sentiment_tag FROM scored
"""


def sentiment_context_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fetched comments using negation, degree, all-caps, "but" and punctuation rules."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset.context_scorer(dataset.crawled_texts)
        .select("fetch_id", "sentiment_score")
        .distinct()
    )


def _modifier_step_sql(distance: int, decay: float) -> str:
    return f"""step{distance} AS (
    SELECT * REPLACE (
        CASE lag(kind, {distance}) OVER text
            WHEN 'degree' THEN value + lag(weight, {distance}) OVER text * sign(value) * {decay}
            WHEN 'negation' THEN value * lag(weight, {distance}) OVER text
            ELSE value END AS value)
    FROM step{distance - 1} WINDOW text AS (PARTITION BY fetch_id ORDER BY position)
)"""


SENTIMENT_CONTEXT_RULES_SQL = f"""
WITH {sql.FETCHES}, pieces AS (
    SELECT fetch_id, regexp_matches(body, '[a-z]') AS has_lower_case,
           unnest(list) AS piece, generate_subscripts(list, 1) AS position
    FROM (SELECT *, regexp_split_to_array(body, '{sql.WHITESPACE}') AS list FROM fetches)
), tokens AS (
    SELECT *, if(lower(piece) IN (SELECT word FROM lexicon), piece,
                 regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) AS token
    FROM pieces
), step0 AS (
    SELECT fetch_id, position, kind, weight,
           min(position) FILTER (lower(token) = 'but') OVER (PARTITION BY fetch_id) AS but,
           valence_t / 10 + if(has_lower_case AND regexp_matches(token, '[A-Z]')
                               AND NOT regexp_matches(token, '[a-z]'),
                               sign(valence_t) * 0.733, 0) AS value
    FROM tokens LEFT JOIN lexicon l ON l.word = lower(token)
    LEFT JOIN modifier_words m ON m.word = lower(token) WHERE token <> ''
), {_modifier_step_sql(1, 1)}, {_modifier_step_sql(2, 0.95)}, {_modifier_step_sql(3, 0.9)}, summed AS (
    SELECT fetch_id, round(sum(value * CASE WHEN position < but THEN 0.5
                                            WHEN position > but THEN 1.5 ELSE 1 END), 9) AS total
    FROM step3 GROUP BY 1
), emphasised AS (
    SELECT fetch_id, len(regexp_extract_all(body, '[?]')) AS questions,
           total + sign(total) * (
               least(len(regexp_extract_all(body, '!')), 4) * 0.292
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN questions * 0.18
                      ELSE 0 END) AS x
    FROM fetches LEFT JOIN summed USING (fetch_id)
)
SELECT fetch_id, coalesce(round(x / sqrt(x * x + 15), 4), 0) AS sentiment_score FROM emphasised
"""


def sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fetched comments with context rules plus idioms, phrases and special-case negations."""
    dataset = Dataset(spark, data_dir)
    scored = dataset.phrase_scorer(dataset.crawled_texts)
    return scored.select("fetch_id", "sentiment_score", "sentiment_tag").distinct()


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lexicon words with the largest absolute contribution to each topic's sentiment."""
    dataset = Dataset(spark, data_dir)
    return score_reports.find_sentiment_drivers(
        dataset.comment_texts, dataset.table("lexicon")
    )


SENTIMENT_DRIVERS_SQL = f"""
WITH hits AS (
    SELECT subreddit, word, count(*) AS n_hits, n_hits * valence_t AS total_t
    FROM (SELECT subreddit, unnest(regexp_split_to_array(lower(body), '{sql.WHITESPACE}')) AS word
          FROM stored_comments)
    JOIN lexicon USING (word) WHERE valence_t <> 0 GROUP BY subreddit, word, valence_t
)
SELECT subreddit,
       (row_number() OVER (PARTITION BY subreddit ORDER BY abs(total_t) DESC, word))::INTEGER
           AS place,
       word, n_hits, total_t,
       abs(total_t) / sum(abs(total_t)) OVER (PARTITION BY subreddit) AS share
FROM hits QUALIFY place <= 10
"""


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lexicon coverage to reveal topics that appear neutral only for lack of matches."""
    dataset = Dataset(spark, data_dir)
    return score_reports.compute_lexicon_coverage(dataset.comment_texts, dataset.scorer)


LEXICON_COVERAGE_SQL = f"""
WITH {sql.scored("stored_comments", "new_score")}
SELECT subreddit, count(*) AS n_comments, count(*) FILTER (abs(new_score) < 0.05) AS n_neutral,
       count(*) FILTER (n_hits = 0) AS n_unmatched, avg(new_score) AS mean_sentiment,
       avg(new_score) FILTER (n_hits > 0) AS matched_sentiment
FROM scored GROUP BY 1
"""


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the lexicon scorer's tags against the human labels."""
    dataset = Dataset(spark, data_dir)
    return score_reports.compute_confusion_matrix(
        dataset.comment_texts, dataset.table("comment_labels"), dataset.scorer
    )


SCORER_AGREEMENT_SQL = f"""
WITH labelled AS (SELECT body, human_tag FROM stored_comments JOIN comment_labels USING (id)),
{sql.scored("labelled")}, {sql.ALL_TAGS}, cells AS (
    SELECT h.tag AS human_tag, s.tag AS scorer_tag,
           (SELECT count(*) FROM scored WHERE scored.human_tag = h.tag AND {sql.sentiment_tag()} = s.tag)
               AS n_comments
    FROM all_tags h, all_tags s
)
SELECT *, n_comments / nullif(sum(n_comments) OVER (PARTITION BY human_tag), 0) AS share_of_human,
       n_comments / nullif(sum(n_comments) OVER (PARTITION BY scorer_tag), 0) AS share_of_scorer
FROM cells
"""


def scorer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored scores and the three scorers by agreement with the human labels."""
    dataset = Dataset(spark, data_dir)
    scorers = {
        "lexicon": dataset.scorer,
        "context": dataset.context_scorer,
        "full": dataset.phrase_scorer,
    }
    return score_reports.compare_scorers(
        dataset.comment_texts, dataset.table("comment_labels"), scorers
    )
