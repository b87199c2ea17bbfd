"""Word embeddings learned from co-occurrence counts.

The vectors factorise a pointwise mutual information (PMI) matrix, which is what skip-gram training
approximates (Levy and Goldberg, NIPS 2014). The factorisation uses randomised subspace iteration
(Halko et al., SIAM Review 2011). Each step is a tiled matrix multiplication, so neither the matrix
nor the vectors ever have to fit on one machine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.arrays import explode_symmetric_pairs, vector_sum
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.joins import join_lookup, size_in_bytes
from threadpulse.operators.matrices import repeated_product
from threadpulse.operators.ordering import add_row_numbers
from threadpulse.operators.words import explode_skip_grams, with_words
from threadpulse.session import materialize, new_scratch_path
from threadpulse.sources.files import write_table

# PMI is weighted by ln(co-occurrence count + offset) to down-weight pairs seen only once.
EVIDENCE_OFFSET = 0.2

# ID shared by all rare words. They get no vector but add to other words' marginal counts.
_RARE_WORD_ID = 0


def train_word_vectors(
    comments: DataFrame,
    stop_words: WordList,
    dimensions: int = 40,
    reach: int = 4,
    min_frequency: int = 5,
    iterations: int = 4,
) -> DataFrame:
    """Train a unit ``vector`` for each ``ngram`` that occurs at least ``min_frequency`` times.

    The context window extends ``reach`` words to either side. Texts are deduplicated so that
    repeated boilerplate does not dominate a word's embedding.
    """
    texts = _materialize_as_parquet(
        with_words(comments.select("body").distinct(), stop_words).select("words")
    )
    frequencies = (
        texts.select(F.explode("words").alias("ngram")).groupBy("ngram").count()
    )
    frequent_words = frequencies.where(F.col("count") >= min_frequency).select("ngram")
    vocabulary = add_row_numbers(frequent_words, ["ngram"], "number")
    cooccurrences = _materialize_as_parquet(_meetings(texts, vocabulary, reach))
    axes = F.sequence(F.lit(1), F.lit(dimensions))
    random_vector = F.transform(axes, lambda axis: F.xxhash64("ngram", axis) / 2.0**63)
    vectors = vocabulary.select("number", random_vector.alias("vector"))
    ppmi_matrix = _build_ppmi_matrix(cooccurrences)
    with repeated_product(
        ppmi_matrix, 2 * cooccurrences.count(), dimensions
    ) as multiply:
        for _ in range(iterations):
            vectors = materialize(multiply(vectors))
    word_vectors = vocabulary.join(vectors.hint("merge"), "number").select(
        "ngram", "vector"
    )
    return _rescale_by_singular_values(word_vectors, dimensions, iterations)


def _materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet.

    A checkpoint would compute it twice and store it row by row.
    """
    return write_table(df, new_scratch_path(df.sparkSession, "embeddings"))


def _meetings(texts: DataFrame, vocabulary: DataFrame, reach: int) -> DataFrame:
    """Count co-occurrences (``n``) of each pair of different words, with the lower ID as ``row``.

    Grouping, shuffling and joining on integer IDs is several times faster than on strings.
    """
    pairs = explode_skip_grams(texts, reach)
    vocabulary_bytes = size_in_bytes(vocabulary)
    for word_col, id_col in (("first_word", "a"), ("second_word", "b")):
        pairs = join_lookup(
            pairs,
            vocabulary.toDF(word_col, id_col),
            [word_col],
            "left",
            vocabulary_bytes,
        )
    return (
        pairs.fillna(_RARE_WORD_ID, ["a", "b"])
        .where(F.col("a") != F.col("b"))
        .groupBy(F.least("a", "b").alias("row"), F.greatest("a", "b").alias("column"))
        .agg(F.count("*").alias("n"))
    )


def _build_ppmi_matrix(cooccurrences: DataFrame) -> DataFrame:
    """Build the weighted positive PMI matrix as ``row``, ``column`` and ``weight`` entries."""
    cooccurrences = cooccurrences.select(explode_symmetric_pairs("row", "column"), "n")
    marginals = materialize(
        cooccurrences.where(F.col("row") != _RARE_WORD_ID)
        .groupBy("row")
        .agg(F.sum("n").alias("n_row"))
    )
    marginals_bytes = size_in_bytes(marginals)
    for key in ("row", "column"):
        cooccurrences = join_lookup(
            cooccurrences, marginals.toDF(key, f"n_{key}"), [key], size=marginals_bytes
        )
    expected_count = (
        F.col("n_row") / marginals.select(F.sum("n_row")).scalar() * F.col("n_column")
    )
    weight = F.log(F.col("n") / expected_count) * F.log(F.col("n") + EVIDENCE_OFFSET)
    return cooccurrences.select("row", "column", weight.alias("weight")).where(
        F.col("weight") > 0
    )


def _rescale_by_singular_values(
    vectors: DataFrame, dimensions: int, iterations: int
) -> DataFrame:
    """Weight each component by the square root of its singular value, then L2-normalise.

    Each iteration multiplied the component by that value, so the largest would otherwise dominate.
    """
    gram = np.zeros((dimensions, dimensions))
    by_axis = vectors.select("vector", F.posexplode("vector").alias("axis", "weight"))
    gram_rows = by_axis.groupBy("axis").agg(vector_sum("vector", dimensions, "weight"))
    for axis, row in gram_rows.collect():
        gram[axis] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > eigenvalues.max() * 1e-12
    scales = np.sqrt(eigenvalues[is_nonzero])
    basis = eigenvectors[:, is_nonzero] / scales * np.sqrt(scales ** (1 / iterations))

    @F.pandas_udf("array<float>")
    def project(batch: pd.Series) -> pd.Series:
        projected = np.stack(batch) @ basis
        norms = np.linalg.norm(projected, axis=1, keepdims=True)
        return pd.Series(
            list((projected / np.where(norms > 0, norms, 1)).astype(np.float32))
        )

    return vectors.withColumn("vector", project("vector"))
