"""Tests for license scanning: exact matches against pure Python, fuzzy matches against known spans."""

import re
from collections import Counter

import pytest

from tests.llm import corpus
from threadpulse.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from threadpulse.llm.licenses import scan_licenses

BSD_NOTICE = next(template.text for template in NOTICES if template.label == "bsd")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def test_finds_every_phrase_occurrence(spark):
    texts = [
        "CC BY-NC cc_by_nc, cc by cc by nc",
        "Released UNDER the\n(MIT) License.",
        "under the mit licenses, éunder the mit license, under the mİt license",
        "apache license, version 2.0 and Apache License Version 20",
        "cc by nc",
        "cc by",
        corpus.generate_text(1, 50_000) + " cc by nc",
    ]
    input_rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[3]),
        *corpus.make_edge_case_rows(),
    ]
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, input_rows), "licenses", "n_words", "label"
    )
    rows = scan_licenses(docs, BASE_PHRASES).collect()
    assert corpus.to_multiset(rows, "doc_id", "text") == Counter(
        input_rows
    ) and corpus.conflicting_columns_preserved(rows)
    phrases = [split_words(template.text) for template in BASE_PHRASES]
    for row in rows:
        words = split_words(row.text)
        assert row.n_words == len(words)
        assert list(map(tuple, row.licenses)) == [
            (
                start,
                start + len(phrase) - 1,
                template_id,
                BASE_PHRASES[template_id].label,
                1.0,
            )
            for start in range(len(words))
            for template_id, phrase in enumerate(phrases)
            if words[start : start + len(phrase)] == phrase
        ]


def test_matches_modified_notices_but_not_scattered_words(spark):
    words = BSD_NOTICE.split()
    texts = [
        "one two " + BSD_NOTICE.replace("binary forms,", "binary forms of the tool,"),
        BSD_NOTICE.replace("with or without", "with"),
        f"{BSD_NOTICE} {BSD_NOTICE}",
        " ".join(words[:8]),
        f" {corpus.generate_text(2, 20)} ".join(
            " ".join(words[i : i + 4]) for i in range(0, 21, 4)
        ),
        "it was held under the MIT dome",
    ]
    rows = (
        scan_licenses(corpus.create_docs_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    spans = [
        [(s.label, s.first_word, s.last_word, s.score) for s in row.licenses]
        for row in rows
    ]
    assert spans == [
        [("bsd", 2, 25, 21 / 24)],
        [("bsd", 0, 18, 19 / 21)],
        [("bsd", 0, 20, 1.0), ("bsd", 21, 41, 1.0)],
        [],
        [],
        [],
    ]


def test_accepts_empty_input_and_rejects_short_template(spark):
    assert scan_licenses(corpus.create_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(
            corpus.create_docs_df(spark, []), [LicenseTemplate("mit", "MIT License")]
        )
