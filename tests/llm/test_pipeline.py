"""Tests for the corpus pipeline, using sample documents with injected test cases."""

from string import ascii_letters

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpus
from threadpulse.llm.frames import materialize
from threadpulse.llm.queries import read_table


def test_each_stage_removes_expected_content(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    high_quality_docs = docs.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    samples = (
        high_quality_docs.filter(F.length("text") > 3000)
        .orderBy("doc_id")
        .limit(40)
        .collect()
    )
    # Build new texts whose unigrams, and most bigrams, come from high-quality documents.
    ngrams = [row.text.split()[i : i + 4] for i in range(20, 400, 4) for row in samples]
    a, b, c, d, passage = (
        " ".join(sum(ngrams[i : i + 60], [])) for i in range(0, 300, 60)
    )
    injected_rows = [
        (5001, "BUY!! NOW!! " * 90),
        (5002, a),
        (5003, a),
        (5004, b),
        (5005, b + " the"),
    ]
    injected_rows += [(5006, f"{c}\n{passage}"), (5007, f"{passage}\t{d}")]
    docs = docs.union(
        corpus.create_docs_df(spark, injected_rows + corpus.make_edge_case_rows())
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs = corpus.add_conflicting_columns(
        docs, "selected", "kept", "spans", "log_weight"
    )

    input_dtypes, remaining_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir), name)
        rows = (
            docs.filter(F.col("doc_id").between(5000, 5999)).orderBy("doc_id").collect()
        )
        assert docs.dtypes == input_dtypes and corpus.conflicting_columns_preserved(
            rows
        )
        remaining_ids.append([row.doc_id - 5000 for row in rows])
    assert remaining_ids == [
        [2, 3, 4, 5, 6, 7],
        [3, 4, 5, 6, 7],
        [3, 4, 6, 7],
        [3, 4, 6, 7],
    ]
    expected_texts = (a, b, f"{c}\n", f"\t{d}")
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected_texts
    ]

    chunks_df = corpus_pipeline.pack_sequences(spark, docs, sample_dir)
    assert chunks_df.filter("start = 0").count() == docs.count()


def test_removes_duplicate_passages_over_fifty_words_regardless_of_byte_length(spark):
    def make_numeric_text(start, end):
        return " ".join(map(str, range(start, end)))

    letters = " ".join(ascii_letters[:51])
    changed = {f"one {letters} two": "one  two", f"{letters}\nthree": "\nthree"}
    changed[f"{make_numeric_text(100, 155)} and {make_numeric_text(100, 155)}"] = (
        " and "
    )
    fifty_word_overlaps = [
        f"left {make_numeric_text(200, 250)}",
        f"{make_numeric_text(200, 250)} right",
    ]
    partial_overlaps = [
        make_numeric_text(300, 370),
        make_numeric_text(300, 340),
        make_numeric_text(330, 370),
    ]
    expected = changed | {text: text for text in fifty_word_overlaps + partial_overlaps}
    docs = corpus.create_docs_df(spark, list(enumerate(expected)))
    rows = (
        corpus_pipeline.cut_repeated_passages(spark, docs, "")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == list(expected.values())


@pytest.mark.parametrize(("number", "n_left"), [(0, 10), (1, 10), (2, 13), (3, 10)])
def test_each_stage_handles_edge_case_rows(spark, tmp_path, number, n_left):
    labels = spark.createDataFrame([(9005, 1)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, corpus.make_edge_case_rows())
    )
    result_df = corpus_pipeline.STAGES[number][1](spark, docs, str(tmp_path))
    assert result_df.columns == docs.columns and len(result_df.collect()) == n_left


def test_empty_input(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
