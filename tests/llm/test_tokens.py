"""Tests for encoding, decoding and token counting against the tokenizers library."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from threadpulse.llm import bpe, token_counts
from threadpulse.llm.batches import from_binary
from threadpulse.llm.vocabulary import Vocabulary

EDGE_CASE_FRAGMENTS = [
    *"aAsé'.,! \n\t\x0b\x1c\x85\xa0 　́Σİß×1²中😀",
    *("<|endoftext|>", "<|startoftext|>", "</w>", "'ll", "aaaaa", "the", "  "),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)
ROWS = [
    (i, corpus.generate_text(i, i).title() + ".") for i in range(40)
] + corpus.make_edge_case_rows()


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
@settings(max_examples=200, deadline=None)
def test_encode_and_decode_match_reference_tokenizer(vocabulary, library, texts):
    encoded = bpe.encode_texts(pa.array(texts), vocabulary)
    expected = [encode_with_reference(library, text) for text in texts]
    assert [
        ids.tolist() for ids in np.split(encoded.values, encoded.offsets[1:-1])
    ] == expected
    decoded = library.decode_batch(expected, skip_special_tokens=False)
    assert bpe.decode_ids(encoded, vocabulary).to_pylist() == decoded


def test_encodes_and_decodes_edge_case_rows(spark, vocabulary, library):
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, ROWS), "ids", "decoded"
    )
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert corpus.to_multiset(rows, "doc_id", "text") == Counter(
        ROWS
    ) and corpus.conflicting_columns_preserved(rows)
    for row in rows:
        ids = encode_with_reference(library, row.text)
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (ids, len(ids))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_decode_handles_null_unknown_and_invalid_ids(spark, vocabulary, library):
    ids = [70, 4_000_000, 160, 71]
    input_df = spark.createDataFrame(
        [(None,), (np.array(ids, "<u4").tobytes(),)], "ids binary"
    )
    decoded = [row.decoded for row in bpe.decode(input_df, vocabulary).collect()]
    assert decoded == ["", library.decode(ids, skip_special_tokens=False)]


def test_fragments_split_words_at_unmergeable_byte_pairs(vocabulary):
    offsets = vocabulary.fragments(from_binary(pa.array([b"the\x01the", b"other"])))
    assert offsets.tolist() == [0, 3, 4, 7, 12]


def test_counts_tokens_in_edge_case_rows(spark, vocabulary, library):
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, ROWS), "n_tokens"
    )
    rows = token_counts.count_tokens(docs, vocabulary).collect()
    assert corpus.conflicting_columns_preserved(rows)
    assert corpus.to_multiset(rows, "doc_id", "n_tokens") == Counter(
        (doc_id, len(encode_with_reference(library, text))) for doc_id, text in ROWS
    )


def write_modified_tokenizer(tokenizer_file, output_dir, modify):
    definition = json.loads(Path(tokenizer_file).read_bytes())
    modify(definition)
    (output_dir / "changed.json").write_text(json.dumps(definition))
    return str(output_dir / "changed.json")


def test_single_token_pre_tokens_exclude_entries_unreachable_by_merges(
    tokenizer_file, tmp_path
):
    def add_unreachable_token(definition):
        model = definition["model"]
        model["vocab"]["thethethe" + (model["end_of_word_suffix"] or "")] = 60_000

    vocabulary = Vocabulary(
        write_modified_tokenizer(tokenizer_file, tmp_path, add_unreachable_token)
    )
    pre_tokens = token_counts.find_single_token_pre_tokens(vocabulary).to_pylist()
    assert b"the" in pre_tokens and b"thethethe" not in pre_tokens


def test_rejects_unsupported_tokenizer_config(tokenizer_file, tmp_path):
    path = write_modified_tokenizer(
        tokenizer_file, tmp_path, lambda d: d.update(normalizer={"type": "NFKD"})
    )
    with pytest.raises(ValueError):
        Vocabulary(path)


def test_empty_input_returns_no_rows(spark, vocabulary):
    docs = corpus.create_docs_df(spark, [])
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect() == []
    assert token_counts.count_tokens(docs, vocabulary).collect() == []
