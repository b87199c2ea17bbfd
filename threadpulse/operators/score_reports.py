"""Reports that explain sentiment scores and evaluate them against human labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.counts import n_comments, sum_columns
from threadpulse.functions.sentiment import TAGS, mean_sentiment, score_to_tag
from threadpulse.functions.text import raw_tokens
from threadpulse.operators.joins import join_lookup, size_in_bytes
from threadpulse.operators.ordering import top_n_per_group
from threadpulse.operators.scoring import LexiconScorer, Scorer
from threadpulse.session import materialize


def find_sentiment_drivers(
    comments: DataFrame, lexicon: DataFrame, n: int = 10
) -> DataFrame:
    """Return each topic's top ``n`` words by absolute total valence, with their share of it."""
    tokens = comments.select(
        "subreddit", F.explode(raw_tokens(F.col("body"))).alias("word")
    )
    polar_words = lexicon.select("word", "valence_t").filter(F.col("valence_t") != 0)
    word_totals = materialize(
        join_lookup(tokens, polar_words, ["word"], size=size_in_bytes(polar_words))
        .groupBy("subreddit", "word")
        .agg(F.count("*").alias("n_hits"), F.sum("valence_t").alias("total_t"))
    )
    abs_valence = F.abs("total_t")
    topic_totals = word_totals.groupBy("subreddit").agg(
        F.sum(abs_valence).alias("movement")
    )
    return (
        top_n_per_group(word_totals, ["subreddit"], [abs_valence.desc(), "word"], n)
        .join(topic_totals, "subreddit")
        .withColumn("share", abs_valence / F.col("movement"))
        .select("subreddit", "place", "word", "n_hits", "total_t", "share")
    )


def compute_lexicon_coverage(comments: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Count, per topic, the comments that are neutral only because they have no lexicon matches.

    These bias ``mean_sentiment`` towards zero; ``matched_sentiment`` excludes them.
    """
    is_matched = F.col("n_hits") > 0
    return (
        scorer.with_hits(comments)
        .groupBy("subreddit")
        .agg(
            n_comments(),
            F.count_if(F.col("sentiment_tag") == "neutral").alias("n_neutral"),
            F.count_if(~is_matched).alias("n_unmatched"),
            mean_sentiment(),
            F.avg(F.when(is_matched, F.col("sentiment_score"))).alias(
                "matched_sentiment"
            ),
        )
    )


def with_labels(
    comments: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``human_tag`` onto comments by id. A left join keeps unlabelled comments."""
    return comments.join(labels.filter(F.col("human_tag").isNotNull()), "id", how)


def compute_confusion_matrix(
    comments: DataFrame, labels: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return the confusion matrix of human labels against predicted tags, with all nine cells."""
    predictions = scorer(with_labels(comments, labels)).select(
        "human_tag", "sentiment_tag", F.lit(1)
    )
    all_tags = F.explode(F.lit(list(TAGS)))
    zero_counts = (
        comments.sparkSession.range(1, numPartitions=1)
        .select(all_tags.alias("human_tag"))
        .select("*", all_tags.alias("scorer_tag"), F.lit(0).alias("n_comments"))
    )
    shares = {
        f"share_of_{source}": F.try_divide(
            "n_comments", F.sum("n_comments").over(Window.partitionBy(f"{source}_tag"))
        )
        for source in ("human", "scorer")
    }
    matrix = (
        zero_counts.union(predictions)
        .groupBy("human_tag", "scorer_tag")
        .agg(*sum_columns("n_comments"))
    )
    return matrix.withColumns(shares)


def compare_scorers(
    comments: DataFrame, labels: DataFrame, scorers: Mapping[str, Scorer]
) -> DataFrame:
    """Compute the ``accuracy`` of each scorer, and of the stored scores, against human labels.

    ``kappa`` is Cohen's kappa, which corrects for chance agreement.
    """
    labelled = with_labels(comments, labels).withColumn(
        "tag_stored", score_to_tag("sentiment_score")
    )
    for name, scorer in scorers.items():
        labelled = scorer(labelled).withColumnRenamed("sentiment_tag", f"tag_{name}")
    prediction_cols = [
        F.col(f"tag_{name}").alias(name) for name in ("stored", *scorers)
    ]
    actual = F.col("human_tag")
    predicted = F.col("tag")
    count = F.count("*")
    accuracy = F.count_if(actual == predicted) / count
    chance_agreement = sum(
        F.count_if(actual == tag) / count * F.count_if(predicted == tag) / count
        for tag in TAGS
    )
    kappa = F.try_divide(accuracy - chance_agreement, 1 - chance_agreement)
    return (
        labelled.unpivot("human_tag", prediction_cols, "scorer", "tag")
        .groupBy("scorer")
        .agg(n_comments(), accuracy.alias("accuracy"), kappa.alias("kappa"))
    )


def count_tag_transitions(rescored: DataFrame) -> DataFrame:
    """Count rescored comments by topic, old tag (from ``previous_score``) and new tag."""
    old_col = "previous_score"
    new_col = "sentiment_score"
    return rescored.groupBy(
        "subreddit",
        score_to_tag(old_col).alias("old_tag"),
        score_to_tag(new_col).alias("new_tag"),
    ).agg(
        n_comments(), F.avg(old_col).alias("old_mean"), F.avg(new_col).alias("new_mean")
    )
