"""Tests for graph and pairwise algorithms against brute-force results on worst-case inputs."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import assert_matches_sql, collect_sorted_rows
from threadpulse.operators import audiences, graphs, word_sets
from threadpulse.plans.words import WORD_ASSOCIATIONS_SQL, word_associations


def test_long_path_and_star_each_form_one_component(spark):
    path_nodes = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        (7, 7),
        (500, 999),
    ]
    result = graphs.connected_components(tables.columns(spark, "a b", edges))
    assert collect_sorted_rows(result) == [
        *[(node, 0) for node in range(200)],
        *[(node, 500) for node in (*range(500, 600), 999)],
    ]


def test_page_rank_matches_power_iteration(spark, nothing_is_small):
    edges = [(0, 1, 5), (0, 2, 1), (0, 3, 1), (1, 2, 2), (4, 5, 1)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    ranks = np.full(6, 1 / 6)
    for _ in range(7):
        ranks = 0.15 / 6 + 0.85 * weights @ (ranks / weights.sum(axis=0))
    result = graphs.page_rank(tables.columns(spark, "a b weight", edges), iterations=7)
    assert [rank for _, _, rank in collect_sorted_rows(result)] == pytest.approx(ranks)


def test_page_rank_broadcast_count_is_independent_of_iterations(spark, monkeypatch):
    edges = tables.columns(spark, "a b weight", [("x", "y", 2), ("y", "z", 1)])
    broadcast_calls = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_calls.append(df) or original_broadcast(df)
    )
    graphs.page_rank(edges, iterations=1)
    baseline_count = len(broadcast_calls)
    graphs.page_rank(edges, iterations=3)
    assert len(broadcast_calls) - baseline_count == baseline_count


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(1, 0), (2, 0), (2, Fraction(1, 5))]
)
def test_audience_overlap_matches_brute_force(
    spark, monkeypatch, min_shared, min_jaccard
):
    monkeypatch.setattr(audiences, "TILE_SIZE", 7)
    rng = random.Random(5)
    memberships = [
        (f"t{rng.randrange(40)}", f"u{rng.randrange(60)}") for _ in range(250)
    ]
    memberships += [(f"t{n}", author) for n in range(45) for author in ("bot", None)]
    memberships += [(f"t{n}", "other bot") for n in range(0, 45, 2)]
    topic_authors = defaultdict(set)
    for topic, author in memberships:
        topic_authors[topic] |= {author} - {None}
    expected = []
    for a, b in combinations(sorted(topic_authors), 2):
        n_shared = len(topic_authors[a] & topic_authors[b])
        n_union = len(topic_authors[a] | topic_authors[b])
        if n_shared >= min_shared and Fraction(n_shared, n_union) >= min_jaccard:
            expected.append((a, b, n_shared, n_shared / n_union))
    comments = tables.columns(spark, "subreddit author", memberships)
    result = audiences.compute_audience_overlap(
        comments, min_shared, Fraction(min_jaccard)
    )
    assert collect_sorted_rows(result) == expected != []


def test_bot_in_every_topic_does_not_cause_quadratic_candidate_pairs(
    spark, monkeypatch
):
    generate_candidates = audiences._meetings
    candidate_counts = []

    def candidates_spy(prefixes):
        candidate_counts.append(generate_candidates(prefixes).count())
        return generate_candidates(prefixes)

    monkeypatch.setattr(audiences, "_meetings", candidates_spy)
    memberships = [
        (f"t{n}", author) for n in range(2000) for author in ("bot", f"u{n // 2}")
    ]
    result = audiences.compute_audience_overlap(
        tables.columns(spark, "subreddit author", memberships)
    )
    assert [result.count()] == candidate_counts == [1000]


def test_two_bots_in_many_topics_do_not_cause_quadratic_edges(spark, monkeypatch):
    original_components = audiences.connected_components
    edge_counts = []

    def components_spy(edges):
        edge_counts.append(edges.count())
        return original_components(edges)

    monkeypatch.setattr(audiences, "connected_components", components_spy)
    memberships = spark.range(20_000).selectExpr(
        "'t' || id AS subreddit",
        "explode(array('bot', 'other bot', 'u' || id, if(id % 2 = 0, 'v' || id, NULL))) AS author",
    )
    result = audiences.find_communities(memberships)
    assert collect_sorted_rows(result.groupBy("community", "n_topics").count()) == [
        ("t0", 20_000, 20_000)
    ]
    assert edge_counts[0] <= 20_001


def test_topics_with_same_shared_authors_but_low_jaccard_connect_only_transitively(
    spark,
):
    def make_topic_rows(topic, shared_authors, n_exclusive):
        return [
            (topic, author)
            for author in (
                *shared_authors,
                *(f"{topic}{n}" for n in range(n_exclusive)),
            )
        ]

    memberships = [
        *make_topic_rows("a", "xy", 12),
        *make_topic_rows("b", "xy", 12),
        *make_topic_rows("c", "xy", 0),
    ]
    memberships += [*make_topic_rows("d", "vw", 12), *make_topic_rows("e", "vw", 12)]
    result = audiences.find_communities(
        tables.columns(spark, "subreddit author", memberships)
    )
    assert [community for _, community, _ in collect_sorted_rows(result)] == list(
        "aaade"
    )


def test_associations_are_exact_when_common_words_are_sharded(
    spark, monkeypatch, odd_dir
):
    monkeypatch.setattr(word_sets, "COMMENTS_PER_SHARD", 20)
    assert assert_matches_sql(
        word_associations(spark, odd_dir), WORD_ASSOCIATIONS_SQL, odd_dir
    )
