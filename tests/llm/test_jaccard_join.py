"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from threadpulse.llm import shingle_lists
from threadpulse.llm.batches import RaggedArray, lengths_to_offsets
from threadpulse.llm.components import components
from threadpulse.llm.divide_skip import IndexSegment
from threadpulse.llm.jaccard_join import JaccardJoin


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def make_rows():
    """Build groups above and below the threshold, a chain of edits, and texts sharing a passage."""
    rng = random.Random(5)
    texts = ["One Two", "one\ttwo", "one two three", "É é", "é é"]
    for seed, n_copies in enumerate([120, 12, 5, 3, 2, 2]):
        base = corpus.words(seed, 150)
        texts += [
            " ".join(apply_random_edits(base, rng, rng.randint(1, 4)))
            for _ in range(n_copies)
        ]
    chain_words = corpus.words(50, 100)
    for _ in range(40):
        chain_words = apply_random_edits(chain_words, rng, 1)
        texts.append(" ".join(chain_words))
    texts += [
        f"{corpus.generate_text(60, 80)} {corpus.generate_text(100 + i, i)}"
        for i in range(60)
    ]
    texts += [corpus.generate_text(70, n) for n in (20, 23, 27)] + [texts[7]] * 30
    rng.shuffle(texts)
    return list(enumerate(texts)) + corpus.make_edge_case_rows()


ROWS = make_rows()


def brute_force_jaccard_join(n_words, threshold):
    """Return each row's shingle set, the similar row pairs, and each row's connected component."""
    shingle_sets = []
    for _, text in ROWS:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n_words + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + n_words]) for start in starts})
    edges = []
    groups = [{i} for i in range(len(ROWS))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and overlap >= threshold * (
            len(a) + len(b) - overlap
        ):
            edges.append((i, j))
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    return shingle_sets, edges, groups


def least_id(group):
    return min({ROWS[i][0] for i in group} - {None}, default=None)


@pytest.mark.parametrize("sizes", [{}, {"segment_sets": 4, "bucket_postings": 2000}])
def test_components_match_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(shingle_lists, "FAN_OUT", 5)
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, ROWS), "n_shingles", "component_id"
    )
    rows = JaccardJoin(docs, 4, 0.85, **sizes).components().collect()
    shingle_sets, _, groups = brute_force_jaccard_join(4, Fraction(85, 100))
    assert corpus.to_multiset(rows, "doc_id", "n_shingles", "component_id") == Counter(
        (row[0], len(shingles), least_id(group))
        for row, shingles, group in zip(ROWS, shingle_sets, groups)
    )


def test_finds_all_similar_pairs_and_keeps_one_row_per_component(spark):
    docs = corpus.add_conflicting_columns(corpus.create_docs_df(spark, ROWS))
    join = JaccardJoin(docs, segment_sets=16)
    shingle_sets, edges, groups = brute_force_jaccard_join(5, Fraction(8, 10))

    set_id_by_doc = {row.doc_id: row.set_id for row in join.membership().collect()}
    pairs = (
        (ROWS[i][0], ROWS[j][0]) for i, j in edges if shingle_sets[i] != shingle_sets[j]
    )
    expected = {tuple(sorted((set_id_by_doc[a], set_id_by_doc[b]))) for a, b in pairs}
    assert sorted(map(tuple, join.links().collect())) == sorted(expected)
    degrees = Counter(node for edge in edges for node in edge)
    assert corpus.to_multiset(
        join.link_counts().collect(), "doc_id", "n_links"
    ) == Counter((doc_id, degrees[i]) for i, (doc_id, _) in enumerate(ROWS))

    rows = join.drop_near_copies().collect()
    assert corpus.conflicting_columns_preserved(rows)
    distinct_groups = set(map(frozenset, groups))
    assert Counter(row.doc_id for row in rows) == Counter(
        map(least_id, distinct_groups)
    )


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=25),
    st.sampled_from([Fraction(1, 4), Fraction(1, 2), Fraction(17, 20), Fraction(1)]),
)
@settings(max_examples=300, deadline=None)
def test_segment_search_matches_brute_force(sets, threshold):
    def weighted_size(list_ids):
        return sum(list_id % 3 + 1 for list_id in list_ids)

    query, *members = sets
    list_ids = np.array([list_id for member in members for list_id in member])
    sizes = np.array(list(map(weighted_size, members)))
    offsets = lengths_to_offsets(list(map(len, members)))
    segment = IndexSegment(
        sizes, RaggedArray(list_ids, offsets), list_ids % 3 + 1, threshold
    )
    query_list_ids = np.array(list(query))
    assert list(
        segment.search(
            weighted_size(query),
            query_list_ids,
            query_list_ids % 3 + 1,
            np.ones(len(members), bool),
        )
    ) == [
        i
        for i, member in enumerate(members)
        if weighted_size(member & query) >= threshold * weighted_size(member | query)
    ]


def test_components_merge_across_partitions(spark):
    nodes = random.Random(6).sample(range(-500, 500), 60)
    chains = [nodes[:45], nodes[45:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components_df = components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=10
    )
    assert dict(components_df.collect()) == {
        node: min(chain) for chain in chains for node in chain
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_empty_texts(spark, rows):
    actual = JaccardJoin(corpus.create_docs_df(spark, rows)).components().collect()
    assert sorted(map(tuple, actual)) == [(doc_id, 0, doc_id) for doc_id, _ in rows]
