"""Tests for the report queries on sample and edge-case documents, checked against SQL or Python."""

import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from threadpulse.llm import queries


@pytest.fixture(scope="module")
def folder(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = queries.read_table(spark, sample_dir, "documents")
    docs = docs.unionByName(
        corpus.create_docs_df(spark, corpus.make_edge_case_rows()),
        allowMissingColumns=True,
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = queries.read_table(spark, folder, "documents").collect()
    return [(row.doc_id, (row.text or "").encode()) for row in rows]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.near_copies, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact_copies", "near_copies"],
)
def test_report_matches_reference_sql(spark, folder, query, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = Counter(connection.sql(sql).fetchall())
    assert Counter(map(tuple, query(spark, folder).collect())) == expected


def test_near_duplicate_report_counts_all_edges_in_large_component(spark, tmp_path):
    group = [(i, f"{corpus.generate_text(1, 60)} page{i % 1200}") for i in range(1300)]
    docs = corpus.create_docs_df(
        spark, [*group, (2000, corpus.generate_text(2, 60)), (2001, None)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.near_copies(spark, str(tmp_path)).collect()
    expected = {(0, 1299): 1300, (2000, 0): 1, (2001, 0): 1}
    assert corpus.to_multiset(rows, "component_id", "n_links") == expected


def test_shards_report_sizes_and_checksums(spark, folder, texts):
    rows = queries.balanced_shards(spark, folder).collect()
    assert corpus.to_multiset(
        rows, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    )
    assert {row.shard for row in rows} == set(range(24))


def test_token_reports_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    counts = Counter()
    digests = Counter()
    ids_by_doc = {}
    for doc_id, text in texts:
        ids = tokenizer.encode(text.decode(), add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        doc_digests = (
            sha256(data).hexdigest() for data in (np.array(ids, "<u4"), decoded)
        )
        counts[doc_id, len(text), len(ids), len(ids) > 2048] += 1
        digests[doc_id, len(ids), *doc_digests] += 1
        ids_by_doc[doc_id, len(ids) + 1] = np.array([*ids, 2], "<u4")
    assert (
        Counter(map(tuple, queries.document_tokens(spark, folder).collect())) == counts
    )
    assert (
        Counter(map(tuple, queries.encoded_and_decoded(spark, folder).collect()))
        == digests
    )
    for row in queries.packed_pieces(spark, folder).collect():
        ids = ids_by_doc[row.doc_id, row.doc_tokens][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(ids)


def test_license_findings_aggregate_spans_per_document(spark, tmp_path):
    text = "CC BY-NC, or under the MIT license. All rights reserved; cc by nc"
    corpus.create_docs_df(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(
        map(tuple, queries.license_findings(spark, str(tmp_path)).collect())
    ) == [
        (1, 14, 3, 0, 11, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def remove_repeated_passages(texts):
    """Remove from each text the characters that overlap a duplicate 250-byte or 51-word window."""

    def get_windows(text):
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        word_windows = {
            (start, end) for (start, _), (_, end) in zip(word_spans, word_spans[50:])
        }
        return word_windows | {(i, i + 250) for i in range(len(text) - 249)}

    counts = Counter(hash(text[a:b]) for _, text in texts for a, b in get_windows(text))
    deduped_texts = {}
    for _, text in texts:
        covered = np.zeros(len(text), bool)
        for start, end in get_windows(text):
            if counts[hash(text[start:end])] > 1:
                covered[start:end] = True
        data = np.frombuffer(text, np.uint8)
        char_indices = np.cumsum(data & 0xC0 != 0x80)
        deduped_texts[text] = data[
            ~np.isin(char_indices, char_indices[covered])
        ].tobytes()
    return deduped_texts


def test_repeated_passages_match_brute_force(spark, folder, texts):
    deduped_texts = remove_repeated_passages(texts)
    window_hashes = [
        [hash(t[i : i + 400]) for i in range(len(t) - 399)] for _, t in texts
    ]
    counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    expected = Counter()
    for (doc_id, text), doc_hashes in zip(texts, window_hashes):
        covered = np.zeros(len(text), bool)
        for start in np.flatnonzero([counts[h] > 1 for h in doc_hashes]):
            covered[start : start + 400] = True
        remaining_digest = sha256(np.frombuffer(text, np.uint8)[~covered]).hexdigest()
        n_spans = (np.diff(covered, prepend=False) & covered).sum()
        passage_fields = (
            len(text) - len(deduped_texts[text]),
            deduped_texts[text].decode(),
        )
        expected[
            doc_id, len(text), covered.sum(), n_spans, remaining_digest, *passage_fields
        ] += 1
    assert (
        Counter(map(tuple, queries.repeated_passages(spark, folder).collect()))
        == expected
    )


def test_reports_passages_over_fifty_words_even_under_400_bytes(spark, tmp_path):
    def make_numeric_text(start, n_words):
        return " ".join(map(str, range(start, start + n_words)))

    # Each case is (passage, bytes in duplicate 400-byte windows, bytes in duplicate passages).
    cases = [
        (make_numeric_text(100, 50), 0, 0),
        (make_numeric_text(200, 51), 0, 203),
        (make_numeric_text(10_000, 60), 0, 360),
        (make_numeric_text(20_000, 80), 480, 480),
    ]
    docs, expected = [], []
    for passage, n_removed, n_passage_bytes in cases:
        for suffix in ("left", "right"):
            text = f"{passage} {suffix}"
            expected.append(
                (len(docs), n_removed, n_passage_bytes, text[n_passage_bytes:])
            )
            docs.append((len(docs), text))
    corpus.create_docs_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.repeated_passages(spark, str(tmp_path)).collect()
    assert corpus.to_multiset(
        rows, "doc_id", "n_removed", "n_passage_bytes", "text"
    ) == Counter(expected)
