"""A sentiment classifier trained on hand-labelled comments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.sentiment import TAGS
from threadpulse.session import cached

# Matches emoticons and words.
TOKEN_PATTERN = r">?[:;]-?[()/dp](?!\w|/)|</?3|[\p{L}\p{N}']+"

# Number of feature hashing buckets, each with one weight per tag. No token is dropped.
N_FEATURES = 2**18


def _tokens() -> Column:
    """Tokenize ``body``, appending an empty token so that every text has at least one feature."""
    text = F.lower(F.coalesce("body", F.lit("")))
    return F.array_append(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), "")


def train(labelled: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression of ``human_tag`` on the tokens present in ``body``.

    Empty input yields an empty model, which always predicts neutral.
    """
    label = F.array_position(F.lit(list(TAGS)), F.col("human_tag")) - 1
    with cached(labelled.select(label, _tokens()).toDF("label", "_tokens")) as examples:
        n_examples = examples.count()
        if n_examples == 0:
            return PipelineModel([])
        stages = [
            HashingTF(
                inputCol="_tokens",
                outputCol="_seen",
                numFeatures=N_FEATURES,
                binary=True,
            ),
            # Normalise so that long texts do not outweigh short ones.
            Normalizer(inputCol="_seen", outputCol="features"),
            LogisticRegression(
                family="multinomial",
                regParam=1 / n_examples,
                standardization=False,
                maxIter=30,
            ),
        ]
        return Pipeline(stages=stages).fit(examples)


def predict(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Add a ``predicted_tag`` column with each comment's predicted sentiment."""
    if not model.stages:
        return comments.withColumn("predicted_tag", F.lit("neutral"))
    *feature_stages, lr_model = model.stages
    encoded = PipelineModel(feature_stages).transform(
        comments.withColumn("_tokens", _tokens())
    )
    tag = F.lit(list(TAGS))[_predict_sparse_label(lr_model)].alias("predicted_tag")
    return encoded.select(*comments.columns, tag)


def _predict_sparse_label(lr_model: LogisticRegressionModel) -> Column:
    """Predict the label index from sparse ``features``, using only the active features' weights.

    Spark stores mostly-zero weights as a sparse matrix, and its built-in ``transform`` then
    scans the whole matrix for every row, which would cost O(comments * vocabulary size).
    """
    weights = np.ascontiguousarray(lr_model.coefficientMatrix.toArray())
    intercepts = lr_model.interceptVector.toArray()

    @F.arrow_udf("long")
    def predict_label(vectors: pa.Array) -> pa.Array:
        rows = np.arange(len(vectors)).repeat(vectors.field("indices").value_lengths())
        indices, values = (
            vectors.field(name).flatten().to_numpy() for name in ("indices", "values")
        )
        scores = [
            np.bincount(rows, label_weights[indices] * values, len(vectors))
            for label_weights in weights
        ]
        return pa.array((np.column_stack(scores) + intercepts).argmax(axis=1))

    return predict_label(F.unwrap_udt("features"))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``accuracy`` on labelled rows and the majority-class baseline."""
    counts_by_tag = (
        predictions.filter(F.col("human_tag").isNotNull())
        .groupBy("human_tag")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("human_tag") == F.col("predicted_tag")).alias("n_right"),
        )
    )
    return counts_by_tag.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_comments"),
        (F.sum("n_right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("baseline_accuracy"),
    )
