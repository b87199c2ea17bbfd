"""Tests for importance resampling: held-out accuracy, sampling distribution and edge cases."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from threadpulse.llm import resampling
from threadpulse.llm.queries import read_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, samples):
    sf_dir = f"{samples}/sf0.1"
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    predictions = resampling.resample_by_quality(
        docs, labels.filter(~is_held_out), columns=["doc_id"]
    )
    by_quality = predictions.join(labels.filter(is_held_out), "doc_id").groupBy(
        "quality"
    )
    selection_rates = dict(
        by_quality.agg(F.avg(F.col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.98 and selection_rates[0] < 0.1


def get_selected_ids(docs, labels):
    predictions = resampling.resample_by_quality(docs, labels, columns=["doc_id"])
    return {row.doc_id for row in predictions.filter("selected").collect()}


@pytest.fixture(scope="module")
def filtered(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sample_dir, "labels")
    return docs, labels, get_selected_ids(docs, labels)


def test_quality_filter_is_idempotent(filtered):
    docs, labels, selected_ids = filtered
    assert (
        get_selected_ids(docs.filter(F.col("doc_id").isin(selected_ids)), labels)
        == selected_ids
    )


@pytest.mark.parametrize("only_clean", [False, True])
def test_unlabelled_spam_does_not_change_selection(spark, filtered, only_clean):
    docs, labels, selected_ids = filtered
    docs = docs.filter(F.col("doc_id").isin(selected_ids)) if only_clean else docs
    # Synthetic spam makes up a third of the combined rows.
    spam_rows = [(10**6 + i, "BUY!! NOW!! " * 90) for i in range(docs.count() // 2)]
    assert (
        get_selected_ids(docs.union(corpus.create_docs_df(spark, spam_rows)), labels)
        == selected_ids
    )


def test_duplicates_count_once_in_both_models(spark):
    def fit_ratios(n_rows, target_ids):
        docs = corpus.create_docs_df(
            spark, [(i, corpus.generate_text(i % 3, 50)) for i in range(n_rows)]
        )
        return resampling.fit_log_ratios(
            docs, docs.filter(F.col("doc_id").isin(target_ids))
        )

    assert (fit_ratios(3, [0]) == fit_ratios(8, [3, 6])).all()


def test_rows_are_sampled_in_proportion_to_weight(spark):
    log_weight = F.when(F.col("id") % 2 == 0, math.log(3)).otherwise(0.0)
    df = spark.range(200_000).select(
        F.col("id").alias("doc_id"), log_weight.alias("log_weight")
    )
    sampled_ids = [
        row.doc_id
        for row in resampling.gumbel_top_k(df, 2000).filter("selected").collect()
    ]
    assert len(sampled_ids) == 2000
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) == pytest.approx(1500, abs=70)
    repartitioned_sample = (
        resampling.gumbel_top_k(df.repartition(5), 2000).filter("selected").collect()
    )
    assert {row.doc_id for row in repartitioned_sample} == set(sampled_ids)


@pytest.mark.parametrize("k", [1, 2, 40, 333, 503, 900])
def test_find_kth_largest_is_exact(spark, k):
    rng = random.Random(3)
    values = [1e12, -1e12, 5e-324, *[0.5] * 100, *(rng.random() for _ in range(400))]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x double")
    assert (
        resampling.find_kth_largest(df, "x", k) == sorted(values, reverse=True)[:k][-1]
    )


@pytest.mark.parametrize(
    "labels", [[], [(9005, 1), (9005, 1), (None, 0), (9006, None), (7, 1)]]
)
def test_rejects_only_blank_texts_without_negative_labels(spark, labels):
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, corpus.make_edge_case_rows()),
        "selected",
        "log_weight",
    )
    rows = resampling.resample_by_quality(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    assert len(rows) == len(
        corpus.make_edge_case_rows()
    ) and corpus.conflicting_columns_preserved(rows)
    assert all(row.selected == bool((row.text or "").split()) for row in rows)


def test_long_texts_are_scored_without_truncation(spark):
    clean_text = corpus.generate_text(1, 5000)
    docs = corpus.create_docs_df(
        spark,
        [(1, clean_text), (2, clean_text), (3, clean_text + " BUY!! NOW!!" * 500)],
    )
    log_ratios = resampling.fit_log_ratios(docs, docs.filter("doc_id = 1"))
    weights = {
        row.doc_id: row.log_weight
        for row in resampling.add_importance_weights(docs, log_ratios).collect()
    }
    assert weights[3] < weights[2] - 50 and weights[1] == pytest.approx(weights[2])


def test_empty_input(spark):
    labels = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    assert (
        resampling.resample_by_quality(
            corpus.create_docs_df(spark, []), labels
        ).collect()
        == []
    )
