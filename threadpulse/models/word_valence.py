"""A sentiment lexicon learned from hand-labelled comments by ridge regression.

There is one weight per word and the vocabulary is unbounded, so the weights are stored in a
DataFrame rather than a local vector. The normal equations are solved by preconditioned conjugate
gradients, with one pass over the training comments per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.joins import size_in_bytes
from threadpulse.operators.word_sets import (
    distinct_word_sets,
    build_memberships,
    sums_over_sets,
    build_vocabulary,
)
from threadpulse.session import materialize


def learn_valence(
    labelled: DataFrame,
    stop_words: WordList,
    penalty: float = 10.0,
    min_comments: int = 5,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit a sentiment weight for each word that appears in at least ``min_comments`` comments.

    The weights of a comment's distinct words should add up to 1, 0 or -1 for a positive, neutral
    or negative ``human_tag``. The loss is the squared error plus ``penalty`` times the squared
    weights. The solver stops once the loss is provably within a relative ``tolerance`` of its
    minimum. Returns ``ngram``, ``n_comments`` and ``weight``.
    """
    tag = F.col("human_tag")
    target = F.when(tag == "positive", 1.0).when(tag == "negative", -1.0).otherwise(0.0)
    word_sets = distinct_word_sets(
        labelled.select("body", "human_tag"),
        stop_words,
        F.sum(target).alias("residual"),
        F.sum(target * target).alias("loss"),
    )
    word_sets = word_sets.withColumn("n_words", F.col("n_comments") * F.size("words"))
    mean_length_expr = F.sum("n_words") / F.sum("n_comments")
    loss, mean_length = word_sets.agg(F.sum("loss"), mean_length_expr).first()

    # "value" is the search direction. The preconditioner "scale" speeds up convergence by damping
    # words that occur in many or long comments, whose weights are coupled to many others.
    vocabulary = build_vocabulary(word_sets, min_comments, "residual", "n_words")
    state = (
        vocabulary.withColumn("weight", F.lit(0.0))
        .withColumn("scale", F.col("n_words") / F.lit(mean_length) + penalty)
        .withColumn("value", F.col("residual") / F.col("scale"))
    )
    lookup_bytes = size_in_bytes(state.select("word", "value"))
    product = F.col("total") + penalty * F.col("value")
    memberships = build_memberships(word_sets, vocabulary, F.col("n_comments"))
    with sums_over_sets(memberships, lookup_bytes) as sum_over_sets:
        while True:
            state = sum_over_sets(state).join(state.hint("merge"), "word")
            state = materialize(state.withColumn("product", product).drop("total"))
            dots = _dot_products(state)
            if not dots.curvature:
                break
            step_size = dots.scaled_rr / dots.curvature
            loss -= step_size * dots.scaled_rr
            state = _conjugate_gradient_step(state, dots, step_size)
            # The penalty is a lower bound on the curvature, which bounds the optimality gap.
            gap_bound = (
                dots.rr - 2 * step_size * dots.rq + step_size**2 * dots.qq
            ) / penalty
            if gap_bound <= tolerance * (loss - gap_bound):
                break
    return state.select("ngram", "n_comments", "weight")


def _dot_products(state: DataFrame) -> Row:
    """Compute a step's dot products of the residual r and matrix-vector product q in one pass."""
    r, q = F.col("residual"), F.col("product")
    terms = {"rr": r * r, "rq": r * q, "qq": q * q}
    return state.agg(
        F.sum(F.col("value") * q).alias("curvature"),
        *[F.sum(term).alias(name) for name, term in terms.items()],
        *[
            F.sum(term / F.col("scale")).alias(f"scaled_{name}")
            for name, term in terms.items()
        ],
    ).first()


def _conjugate_gradient_step(
    state: DataFrame, dots: Row, step_size: float
) -> DataFrame:
    beta = (
        1
        + (step_size**2 * dots.scaled_qq - 2 * step_size * dots.scaled_rq)
        / dots.scaled_rr
    )
    residual = F.col("residual") - step_size * F.col("product")
    return state.withColumns(
        {
            "weight": F.col("weight") + step_size * F.col("value"),
            "residual": residual,
            "value": residual / F.col("scale") + beta * F.col("value"),
        }
    ).drop("product")
