"""Tests that word embedding and nearest-neighbour optimizations preserve results."""

import numpy as np
import pytest

from tests import tables
from tests.comparing import collect_sorted_rows
from threadpulse.models import embeddings, word_neighbours


def test_out_of_vocabulary_cooccurrences_aggregate_to_one_row_per_word(spark):
    token_rows = [(["x", "rare1", "rare2", "y"],), (["y", "x", "x", "rare3"],), ([],)]
    vocabulary = tables.columns(spark, "ngram number", [("x", 1), ("y", 2)])
    cooccurrences = embeddings._meetings(
        tables.columns(spark, "words", token_rows), vocabulary, reach=2
    )
    assert collect_sorted_rows(cooccurrences) == [(0, 1, 4), (0, 2, 2), (1, 2, 2)]


def test_neighbour_search_prunes_candidates_without_losing_recall(spark, monkeypatch):
    vectors = np.random.default_rng(9).normal(size=(400, 8)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(f"{i:03d}", vector.tolist()) for i, vector in enumerate(vectors)]
    candidate_dfs = []
    original_best = word_neighbours._best
    monkeypatch.setattr(
        word_neighbours,
        "_best",
        lambda df, k: candidate_dfs.append(df) or original_best(df, k),
    )
    monkeypatch.setattr(word_neighbours, "TARGET_RECALL", 1.0)
    neighbours = word_neighbours.find_nearest_neighbours(
        tables.columns(spark, "ngram vector", rows), 3
    )
    expected = np.sort(vectors @ vectors.T)[:, -2:-5:-1].ravel()
    similarities = [
        row[2]
        for row in collect_sorted_rows(neighbours, "ngram", "place", "similarity")
    ]
    assert similarities == pytest.approx(expected, abs=1e-5)
    assert candidate_dfs[-1].count() < 4 * len(expected)
