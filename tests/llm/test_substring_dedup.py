"""Tests for suffix arrays and substring deduplication against a brute-force Python reference."""

import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from threadpulse.llm.substring_dedup import remove_duplicate_substrings
from threadpulse.llm.suffix_arrays import compute_permuted_lcp, suffix_array


def make_rows():
    passage = corpus.generate_text(1, 150)
    texts = [
        f"{corpus.generate_text(10 + n, n)}{passage}{corpus.generate_text(80 + n, 70 - n)}"
        for n in range(70)
    ]
    texts += [f"<{n}{corpus.generate_text(2, 300)[: 11 * n]}{n}>" for n in range(60)]
    texts += [
        "ab" * 200,
        "xy" * 201,
        "q" * 400,
        "z" * 401,
        "word " * 900,
        "ü" * 230 + "ö",
    ]
    halves = corpus.generate_text(3, 60), corpus.generate_text(4, 60)
    texts += [
        *halves,
        "".join(halves),
        corpus.generate_text(5, 90) * 2,
        "é" + passage,
        "ĩ" + passage + "è",
    ]
    return list(enumerate(texts)) + corpus.make_edge_case_rows()


ROWS = make_rows()


def brute_force_dedup(min_bytes):
    texts = [(text or "").encode() for _, text in ROWS]
    windows = [
        [t[i : i + min_bytes] for i in range(len(t) - min_bytes + 1)] for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(ROWS, texts, windows):
        duplicate_mask = bytearray(len(text))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                duplicate_mask[i : i + min_bytes] = b"\x01" * min_bytes
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, deduped, tuple(
            match.span() for match in re.finditer(b"\x01+", duplicate_mask)
        )


@given(st.lists(st.integers(1, 4), max_size=40), st.integers(1, 4))
@settings(max_examples=300, deadline=None)
def test_suffix_array_and_lcp_match_brute_force(pattern, n_repeats):
    text = [*pattern * n_repeats, 0]
    suffix_order = suffix_array(np.array(text))
    assert suffix_order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    predecessors, lcp_lengths = compute_permuted_lcp(
        np.array(text), suffix_order, separator=1
    )
    for i in range(len(text)):
        common_prefix = [*commonprefix([text[i:-1], text[predecessors[i] : -1]]), 1]
        assert lcp_lengths[i] == common_prefix.index(1)


@pytest.mark.parametrize(
    ("min_bytes", "max_fragments"), [(400, 1024), (400, 3), (30, 10), (1, 5)]
)
def test_substring_dedup_matches_brute_force(spark, min_bytes, max_fragments):
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, ROWS), "kept", "spans"
    )
    rows = remove_duplicate_substrings(
        docs, min_bytes, max_anchor_fragments=max_fragments
    ).collect()
    assert corpus.conflicting_columns_preserved(rows)
    actual = Counter(
        (row.doc_id, bytes(row.kept), tuple(map(tuple, row.spans))) for row in rows
    )
    assert actual == Counter(brute_force_dedup(min_bytes))


def test_whole_characters_respects_utf8_boundaries(spark):
    docs = corpus.create_docs_df(
        spark, [(1, "aé-same words-èb"), (2, "cĩ-same words-êd")]
    )
    rows = (
        remove_duplicate_substrings(docs, 10, whole_characters=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept.decode() for row in rows] == ["ab", "cd"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_or_short_input_has_no_duplicate_spans(spark, rows):
    actual = remove_duplicate_substrings(
        corpus.create_docs_df(spark, rows), 400
    ).collect()
    assert [row.spans for row in actual] == [[]] * len(rows)
