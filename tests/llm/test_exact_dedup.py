"""Tests for exact deduplication, checked against a pure-Python group-by."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm import corpus
from threadpulse.llm import exact_dedup

ROWS = [
    *((i, "hot" if i % 3 else f"text {i % 70}") for i in range(600)),
    *[(599, "hot")] * 3,
    (None, "hot"),
    (700, "Hot"),
    (701, "hot "),
    *corpus.make_edge_case_rows(),
]


def get_expected_groups():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    return [
        (max(set(ids) - {None}, default=None), ids, text)
        for text, ids in ids_by_text.items()
    ]


@pytest.mark.parametrize("counters", [1, 5, exact_dedup.DEFAULT_N_COUNTERS])
def test_mark_duplicates_assigns_keep_id_to_every_row(spark, counters):
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, ROWS), "kept", "row_no"
    )
    rows = exact_dedup.mark_duplicates(docs, counters).collect()
    assert corpus.to_multiset(rows, "doc_id", "keep_id", "group_size") == Counter(
        (doc_id, keep_id, len(ids))
        for keep_id, ids, _ in get_expected_groups()
        for doc_id in ids
    )
    assert Counter(row.doc_id for row in rows if row.kept) == Counter(
        keep_id for keep_id, _, _ in get_expected_groups()
    )


@pytest.mark.parametrize("counters", [2, exact_dedup.DEFAULT_N_COUNTERS])
def test_drop_duplicate_docs_keeps_one_full_row_per_text(spark, counters):
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, ROWS), "_keep_id"
    )
    deduped_df = exact_dedup.drop_duplicate_docs(docs, counters)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs.columns and corpus.conflicting_columns_preserved(
        rows
    )
    assert Counter((row.doc_id, row.text or "") for row in rows) == Counter(
        (keep_id, text) for keep_id, _, text in get_expected_groups()
    )


def test_misra_gries_respects_size_and_error_bounds(spark):
    rng, n_counters = random.Random(1), 9
    items = [(i % 7, int(rng.paretovariate(0.6))) for i in range(5000)]
    df = spark.createDataFrame(items, "stretch long, item long")
    summary = dict(exact_dedup.misra_gries(df, n_counters).collect())
    assert 0 < len(summary) <= n_counters
    for item, count in Counter(item for _, item in items).items():
        assert count - len(items) / (n_counters + 1) <= summary.get(item, 0) <= count


def test_plan_uses_broadcast_join_and_no_python_udfs(spark, capsys):
    exact_dedup.drop_duplicate_docs(corpus.create_docs_df(spark, ROWS)).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_empty_input(spark):
    docs = corpus.create_docs_df(spark, [])
    assert (
        exact_dedup.mark_duplicates(docs).collect()
        == exact_dedup.drop_duplicate_docs(docs).collect()
        == []
    )
