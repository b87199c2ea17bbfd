"""ML queries on stored comments: classification, valence, clustering, forecasting and embeddings."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.models import (
    classifier,
    embeddings,
    forecast,
    segments,
    themes,
    word_valence,
)
from threadpulse.models.word_neighbours import find_nearest_neighbours
from threadpulse.operators.messages import COMMENT_KEY
from threadpulse.operators.score_reports import with_labels
from threadpulse.session import new_scratch_path
from threadpulse.sources.dataset import Dataset
from threadpulse.sources.files import write_table

log = logging.getLogger(__name__)

# Labelled comments whose ``created`` time is divisible by this are held out to measure accuracy.
HOLD_OUT_EVERY = 5


def _write_metrics(metrics: DataFrame, path: str) -> None:
    """Write and log a single row of model metrics."""
    log.info("%s: %s", path, write_table(metrics, path).first().asDict())


def sentiment_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn the tag from hand-labelled comments, and tag all other comments with the saved model.

    It writes ``model``, ``predictions`` and the held-out ``accuracy`` below ``output``.
    """
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "classifier")
    comments = dataset.comment_texts
    labels = dataset.table("comment_labels")
    is_training = F.col("human_tag").isNotNull() & (
        F.col("created") % HOLD_OUT_EVERY != 0
    )
    classifier.train(with_labels(comments, labels).filter(is_training)).save(
        f"{output}/model"
    )

    # Predict before the join to shuffle tags rather than comment text.
    tagged = classifier.predict(PipelineModel.load(f"{output}/model"), comments)
    unseen = with_labels(tagged, labels, "left").filter(~is_training)
    predictions = write_table(
        unseen.select(*COMMENT_KEY, "human_tag", "predicted_tag"),
        f"{output}/predictions",
    )
    _write_metrics(classifier.evaluate(predictions), f"{output}/accuracy")
    return predictions


def learned_word_valence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn and write a forum-specific lexicon, including slang, from hand-labelled comments."""
    dataset = Dataset(spark, data_dir)
    labelled = with_labels(dataset.comment_texts, dataset.table("comment_labels"))
    lexicon = word_valence.learn_valence(labelled, dataset.stop_words)
    return write_table(lexicon, output or new_scratch_path(spark, "valence"))


def author_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster regular users into four behavioural segments, and write their centroids and sizes."""
    authors = segments.segment_authors(Dataset(spark, data_dir).comments)
    write_table(
        segments.describe_segments(authors),
        output or new_scratch_path(spark, "segments"),
    )
    return authors


def volume_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest one-hour-ahead comment volume forecasts for each subscribed topic on the last day.

    Writes the model coefficients and backtest errors to ``output``.
    """
    dataset = Dataset(spark, data_dir)
    backtest = forecast.run_backtest(dataset.comments, dataset.topics)
    _write_metrics(backtest.report, output or new_scratch_path(spark, "forecast"))
    return backtest.predictions


def discussion_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from the comments, with their top words, size and mean sentiment.

    A word must appear in at least five distinct texts to contribute to a theme.
    """
    dataset = Dataset(spark, data_dir)
    return themes.describe_themes(
        themes.assign_themes(dataset.comment_texts, dataset.stop_words)
    )


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's ten nearest neighbours in embedding space to identify synonyms and slang.

    A word needs at least five occurrences in the deduplicated texts to get an embedding.
    """
    dataset = Dataset(spark, data_dir)
    vectors = embeddings.train_word_vectors(dataset.comment_texts, dataset.stop_words)
    return find_nearest_neighbours(vectors)
