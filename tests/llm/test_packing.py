"""Tests for sequence packing: lossless round trip, harmonic bin packing and padding overhead."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm import corpus
from threadpulse.llm import packing

CAPACITY, END, N_CLASSES = 256, 2, 8
LENGTHS = random.Random(4).choices(range(300), k=400)
ROWS = [
    (i, corpus.generate_text(i, n)) for i, n in enumerate(LENGTHS)
] + corpus.make_edge_case_rows()


@pytest.fixture(scope="module")
def pieces(spark, vocabulary):
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, ROWS), "ids", "offset"
    )
    return packing.pack_documents(
        docs, vocabulary, CAPACITY, END, N_CLASSES
    ).checkpoint()


def test_every_token_is_in_exactly_one_chunk(pieces, library):
    expected, packed = Counter(), Counter()
    for doc_id, text in ROWS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, END]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for row in pieces.collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        packed.update(
            (row.doc_id, row.doc_tokens, *token) for token in enumerate(ids, row.start)
        )
    assert packed == expected


def test_sequences_match_size_class_with_low_padding(pieces):
    sequences = defaultdict(list)
    for row in pieces.coalesce(1).orderBy("offset").collect():
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        if (size_class := chunks[0].size_class) < N_CLASSES:
            assert [CAPACITY // row.length for row in chunks] == [
                size_class
            ] * size_class
    token_counts = [sum(row.length for row in chunks) for chunks in sequences.values()]
    assert max(token_counts) <= CAPACITY and np.mean(token_counts) > 0.98 * CAPACITY


def test_sequences_are_assembled_and_padded(pieces):
    sequences = {
        row.sequence_id: row
        for row in packing.build_padded_sequences(pieces, CAPACITY, 7).collect()
    }
    for row in pieces.collect():
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :]
        assert padding.tolist() == [7] * (CAPACITY - row.n_tokens)


def test_documents_are_split_only_when_over_capacity_or_max_waste():
    def get_chunk_lengths(length, max_waste):
        doc = packing.TokenChunk(1, length, 0, length, bytes(4 * length))
        return [
            chunk.length
            for chunk in packing.split_by_size_class(doc, 4096, 64, max_waste)
        ]

    assert get_chunk_lengths(3000, 0.03) == [2048, 819, 133]
    assert get_chunk_lengths(4096 + 2040, 0.03) == [4096, 2040]
    assert get_chunk_lengths(3000, 1) == [3000]


def test_empty_input(spark, vocabulary):
    assert (
        packing.pack_documents(
            corpus.create_docs_df(spark, []), vocabulary, CAPACITY, END
        ).collect()
        == []
    )
