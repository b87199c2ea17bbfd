"""Tests for nearest-neighbour search, checked against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm import corpus
from threadpulse.llm import neighbours, queries
from threadpulse.llm.neighbours import LearnedIndex
from threadpulse.llm.router import partition_graph

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results_df, vectors, k):
    neighbours_by_query = defaultdict(list)
    for row in results_df.orderBy("rank").collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )
        neighbours_by_query[row.query_id].append(row.vec_id)
    recalls = []
    for query_id, neighbour_ids in neighbours_by_query.items():
        ground_truth = [
            i
            for i in np.argsort(-vectors @ vectors[query_id])[: k + 1]
            if i != query_id
        ]
        assert len(neighbour_ids) == k
        recalls.append(len(set(neighbour_ids) & set(ground_truth[:k])) / k)
    return len(recalls), np.mean(recalls)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_tables(spark, samples, scale):
    sf_dir = f"{samples}/{scale}"
    rows = queries.read_table(spark, sf_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    n_queries, recall = compute_recall(
        queries.nearest_vectors(spark, sf_dir), vectors, 20
    )
    assert n_queries == len(rows) // 20 and recall >= 0.9


def test_unnormalized_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=6000)]
    vectors = (vectors + 0.2 * rng.normal(size=vectors.shape)) * rng.uniform(
        1, 2, (6000, 1)
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).checkpoint()
    index = LearnedIndex(df, sample_rows=1500)
    queries_df = df.filter("vec_id % 5 = 0")
    n_probes = index.probes_for(queries_df, 10)
    assert n_probes <= index.router.n_parts // 8
    n_queries, recall = compute_recall(
        index.search(queries_df, 10, n_probes, cell_rows=60), vectors, 10
    )
    assert n_queries == 1200 and recall >= 0.9


def test_graph_partitions_are_balanced_and_preserve_cliques():
    nodes = np.arange(64)
    cliques = nodes[:, None] // 16 * 16 + np.arange(16)
    partitions = partition_graph(cliques, 2, np.random.default_rng(8)).reshape(4, 16)
    assert (
        sorted(partitions[:, 0]) == [0, 1, 2, 3]
        and (partitions == partitions[:, :1]).all()
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (7, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
    ]
    valid_rows += [(4, [-1.0]), (5, [0.0, 9.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    input_rows = [
        *valid_rows,
        (None, [5.0, 5.0]),
        *((20 * i, v) for i, v in enumerate(invalid_vectors, 1)),
    ]
    df = corpus.add_conflicting_columns(
        spark.createDataFrame(input_rows, SCHEMA), "vector", "part", "score"
    )
    rows = (
        LearnedIndex(df)
        .search(df.filter("vec_id % 20 = 0"), 20)
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (0, 1, 5, 18.0),
        (0, 2, 3, 3.0),
        (0, 3, 3, 3.0),
        (0, 4, 7, 3.0),
        (0, 5, 4, -1.0),
    ]


def test_handles_skew_from_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(9).normal(size=(900, 8))
    vectors[::3] = 5.0
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    results_df = (
        LearnedIndex(df)
        .search(df.filter("vec_id = 6"), 4, cell_rows=50)
        .orderBy("rank")
    )
    assert [row.vec_id for row in results_df.collect()] == [0, 3, 9, 12]


def test_pruning_duplicate_vectors_preserves_results(spark):
    ids = [0] * 50 + [1, 1, *range(2, 300)]
    df = spark.createDataFrame(
        [(vec_id, [1.0, 2.0]) for vec_id in ids], SCHEMA
    ).checkpoint()
    index = LearnedIndex(df)
    candidates = neighbours._prune_duplicate_vectors(index.rows, 3).collect()
    assert sorted(row.vec_id for row in candidates) == [0, 0, 0, 1, 1, 2, 3]
    neighbours_by_query = defaultdict(list)
    for row in index.search(df, 3).orderBy("rank").collect():
        neighbours_by_query[row.query_id].append(row.vec_id)
    assert neighbours_by_query == {
        query_id: [vec_id for vec_id in ids if vec_id != query_id][:3]
        for query_id in ids
    }


@pytest.mark.parametrize("given", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, given):
    df = spark.createDataFrame(given, SCHEMA)
    assert LearnedIndex(df).search(df, 20).collect() == []
