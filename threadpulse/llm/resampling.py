"""Quality selection by importance resampling (Xie et al., NeurIPS 2023).

Two generative models over hashed unigrams and bigrams are fitted: one to the target examples, one
to the whole raw corpus. A document's importance weight is the ratio of its likelihoods, and Gumbel
top-k samples documents without replacement in proportion to their weights. Both models are fitted
to deduplicated texts, so duplicates do not affect the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.batches import (
    add_columns,
    from_binary,
    offsets_to_row_indices,
    slice_batches,
    to_lists,
)
from threadpulse.llm.frames import sample_by_hash, materialize, text_or_empty
from threadpulse.llm.hashing import extend_hashes, hash_words

N_BUCKETS = 2**18

# Maximum number of labelled ids broadcast to select target examples. The raw model uses every row.
MAX_LABELS = 200_000

# Weights are normalised to a passage of this many n-grams so that length does not outweigh quality.
PASSAGE_NGRAMS = 256

# Texts with fewer n-grams carry too little evidence to be scaled up to a full passage.
_MIN_EVIDENCE = 16

# Counts are shuffled in stripes of buckets to spread the aggregation across many tasks.
_BUCKETS_PER_STRIPE = 1024

# The search for the k-th key narrows its range by this factor in each pass.
_HISTOGRAM_BINS = 4096

# Maximum size, in 64-bit words, of the broadcast bitmap that flags duplicate texts.
_BITMAP_WORDS = 2**19

# Minimum number of good examples needed to estimate the spread of their weights.
_MIN_EXAMPLES = 30


def _hash_ngrams_to_buckets(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram.

    Case and punctuation are preserved because they are quality signals. All bigrams that repeat
    a word share one bucket, so repetition is detected even for rare words.
    """
    unigrams, offsets = hash_words(from_binary(texts), fold_case=False)
    row_indices = offsets_to_row_indices(offsets)
    bigrams = np.where(
        unigrams[:-1] == unigrams[1:],
        np.uint64(0),
        extend_hashes(unigrams[:-1], unigrams[1:]),
    )
    is_same_text = row_indices[:-1] == row_indices[1:]
    buckets = np.concatenate([unigrams, bigrams[is_same_text]]) % np.uint64(n_buckets)
    return buckets.view(np.int64), np.concatenate(
        [row_indices, row_indices[1:][is_same_text]]
    )


def _count_ngrams_per_bucket(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per bucket for non-target rows (column 0) and target rows (column 1)."""
    n_stripes = -(-n_buckets // _BUCKETS_PER_STRIPE)
    stripe_width = 2 * _BUCKETS_PER_STRIPE
    schema = "stripe long, counts array<long>"

    def to_record_batch(stripes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        lists = to_lists(counts, np.arange(len(stripes) + 1) * stripe_width)
        return pa.record_batch([stripes, lists], ["stripe", "counts"])

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_stripes * stripe_width, np.int64)
        for batch in slice_batches(batches):
            buckets, row_indices = _hash_ngrams_to_buckets(batch["text"], n_buckets)
            is_target = batch["is_target"].to_numpy(zero_copy_only=False)
            counts += np.bincount(
                2 * buckets + is_target[row_indices], minlength=len(counts)
            )
        if counts.any():
            yield to_record_batch(np.arange(n_stripes), counts)

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            counts = batch["counts"].flatten().to_numpy().reshape(-1, stripe_width)
            for stripe, row in zip(batch["stripe"].to_pylist(), counts):
                totals[stripe] = totals.get(stripe, 0) + row
        for stripe, row in totals.items():
            yield to_record_batch(np.array([stripe]), row)

    partial_counts = texts.select("is_target", "text").mapInArrow(count_ngrams, schema)
    total_counts = np.zeros((n_stripes, stripe_width), np.int64)
    for stripe, counts in (
        partial_counts.repartition("stripe").mapInArrow(merge_counts, schema).collect()
    ):
        total_counts[stripe] = counts
    return total_counts.reshape(-1, 2)[:n_buckets]


def _deduplicate_texts(docs: DataFrame, example_ids: DataFrame) -> DataFrame:
    """Deduplicate by ``text``, setting ``is_target`` if any of its ids is in ``example_ids``.

    ``example_ids`` must be distinct. Only texts flagged by a bitmap of duplicate hashes are
    shuffled and compared.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "hash", F.xxhash64("text")
    )
    bitmap_cols = {
        "word": F.pmod(F.shiftright("hash", 6), _BITMAP_WORDS),
        "bit": F.pmod("hash", 64),
    }
    duplicate_hashes = (
        texts.groupBy("hash")
        .count()
        .filter(F.col("count") > 1)
        .withColumns(bitmap_cols)
    )
    bitmap = duplicate_hashes.groupBy("word").agg(
        F.expr("bit_or(shiftleft(1L, int(bit)))").alias("bits")
    )
    flagged_texts = (
        texts.withColumns(bitmap_cols)
        .join(F.broadcast(materialize(bitmap, "repeated-hashes")), "word", "left")
        .join(
            F.broadcast(example_ids.withColumn("listed", F.lit(True))), "doc_id", "left"
        )
        .withColumn("is_target", F.col("listed").isNotNull())
    )
    may_be_duplicate = F.getbit("bits", F.col("bit").cast("int")).eqNullSafe(1)
    deduped_texts = (
        flagged_texts.filter(may_be_duplicate).groupBy("text").agg(F.max("is_target"))
    )
    return (
        flagged_texts.filter(~may_be_duplicate)
        .select("text", "is_target")
        .union(deduped_texts)
    )


def _sample_example_ids(target_ids: DataFrame, max_labels: int) -> DataFrame:
    return sample_by_hash(target_ids.select("doc_id").distinct(), max_labels, "doc_id")


def _compute_log_ratios(counts: np.ndarray) -> np.ndarray:
    target_counts = counts[:, 1]
    raw_counts = counts.sum(axis=1)
    return np.log1p(target_counts) - np.log1p(
        raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    )


def fit_log_ratios(
    docs: DataFrame,
    target_ids: DataFrame,
    n_buckets: int = N_BUCKETS,
    max_labels: int = MAX_LABELS,
) -> np.ndarray:
    """Return each bucket's log probability under the target model minus that under the raw model.

    The target model is fitted to the documents matching a sample of at most ``max_labels`` ids from
    ``target_ids``. Both models get the same proportion of uniform smoothing. If there is no target
    text, all log ratios are zero.
    """
    texts = _deduplicate_texts(docs, _sample_example_ids(target_ids, max_labels))
    return _compute_log_ratios(_count_ngrams_per_bucket(texts, n_buckets))


def _compute_passage_weights(
    row_indices: np.ndarray, log_ratios: np.ndarray, n_texts: int
) -> pa.Array:
    """Compute each text's length-normalised log weight from the log ratios of its n-grams."""
    n_ngrams = np.bincount(row_indices, minlength=n_texts)
    sums = np.bincount(row_indices, log_ratios, minlength=n_texts)
    log_weights = sums * PASSAGE_NGRAMS / np.maximum(n_ngrams, _MIN_EVIDENCE)
    return pa.array(log_weights, mask=n_ngrams == 0)


def add_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``, computed over the whole text. It is null for a text without words."""
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> list[pa.Array]:
        buckets, row_indices = _hash_ngrams_to_buckets(texts, len(log_ratios_bc.value))
        return [
            _compute_passage_weights(
                row_indices, log_ratios_bc.value[buckets], len(texts)
            )
        ]

    return add_columns(docs, "log_weight double", compute_log_weights, text_or_empty())


def _add_leave_one_out_weights(examples: DataFrame, counts: np.ndarray) -> DataFrame:
    """Add each target text's ``log_weight`` under a target model fitted without that text."""
    counts_bc = examples.sparkSession.sparkContext.broadcast(
        (counts[:, 1], counts.sum(axis=1))
    )

    def compute_log_weights(texts: pa.Array) -> list[pa.Array]:
        target_counts, raw_counts = counts_bc.value
        buckets, row_indices = _hash_ngrams_to_buckets(texts, len(raw_counts))
        _, inverse, doc_counts = np.unique(
            row_indices * len(raw_counts) + buckets,
            return_inverse=True,
            return_counts=True,
        )
        scales = (target_counts.sum() - np.bincount(row_indices)) / max(
            raw_counts.sum(), 1
        )
        ratios = np.log1p(target_counts[buckets] - doc_counts[inverse]) - np.log1p(
            raw_counts[buckets] * scales[row_indices]
        )
        return [_compute_passage_weights(row_indices, ratios, len(texts))]

    return add_columns(
        examples, "log_weight double", compute_log_weights, text_or_empty()
    )


def find_kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """Return the exact k-th largest value, the minimum if there are fewer, or None if empty.

    Values must be finite. Histograms narrow the range iteratively, which avoids sorting or
    collecting the values.
    """
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low != high:
        bin_index = F.floor((value - low) / (high - low) * _HISTOGRAM_BINS)
        bins = df.filter(value.between(low, high)).groupBy(bin_index)
        bins = bins.agg(F.count("*"), F.min(value), F.max(value)).collect()
        for _, count, low, high in sorted(bins, reverse=True):
            if k <= count:
                break
            k -= count
        else:
            break
    return low


def gumbel_top_k(weighted_docs: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``sample_key`` (``log_weight`` plus Gumbel noise) and a ``selected`` flag.

    The rows with the ``k`` largest keys are selected; rows with a null weight never are. The noise
    is a hash of the seed, ``doc_id`` and weight, so duplicate rows always get the same result.
    The input is scanned several times, so it should be materialised first.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "log_weight"), 12)
    gumbel_noise = -F.log(-F.log((bits + 0.5) / 2.0**52))
    keyed_docs = weighted_docs.withColumn(
        "sample_key", F.col("log_weight") + gumbel_noise
    )
    threshold = find_kth_largest(keyed_docs, "sample_key", k) if k > 0 else None
    meets_threshold = F.col("sample_key") >= F.lit(threshold).cast("double")
    return keyed_docs.withColumn("selected", F.coalesce(meets_threshold, F.lit(False)))


def _find_decision_threshold(held_out: DataFrame) -> float:
    """Find the ``log_weight`` threshold that minimises classification errors against ``is_good``.

    The threshold is the midpoint of the widest optimal gap. If no split beats keeping all rows, it
    is the minimum weight minus the range of the weights, so only clear outliers fall below it.
    Weights are grouped into unit-width bins, which is finer than the Gumbel noise.
    """
    weight = F.col("log_weight")
    is_good = F.col("is_good")
    bins = held_out.filter(weight.isNotNull()).groupBy(F.floor(weight))
    bins = bins.agg(
        F.min(weight), F.max(weight), F.count_if(is_good), F.count_if(~is_good)
    )
    _, bin_mins, bin_maxes, n_good, n_bad = (
        np.array(sorted(bins.collect()), float).reshape(-1, 5).T
    )
    if not n_good.any():
        return math.inf if n_bad.any() else -math.inf
    # Errors avoided by a threshold above each bin except the last, relative to keeping all rows.
    error_reduction = np.cumsum(n_bad - n_good)[:-1]
    if error_reduction.max(initial=0) == 0:
        return (
            float(2 * bin_mins[0] - bin_maxes[-1])
            if n_good.sum() >= _MIN_EXAMPLES
            else -math.inf
        )
    best_bin = np.where(
        error_reduction == error_reduction.max(), bin_mins[1:] - bin_maxes[:-1], 0
    ).argmax()
    return float(bin_maxes[best_bin] + bin_mins[best_bin + 1]) / 2


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    fraction: float | None = None,
    columns: list[str] | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus towards the documents with a ``quality`` of 1 in ``labels``.

    Returns ``columns`` (all by default; must include ``doc_id``), ``log_weight``, ``sample_key``
    and ``selected``. If no ``fraction`` is given, this acts as a filter: it learns the weight
    threshold that separates good from bad held-out documents, and samples as many documents as
    meet that threshold.

    Labels with a null id or quality are ignored. If no label is bad or no document is labelled,
    every document that has words is selected. Null, empty or blank texts are never selected.
    """
    labels = labels.select("doc_id", (F.col("quality") == 1).alias("is_good")).dropna()
    matched_labels = materialize(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    example_ids = materialize(
        _sample_example_ids(matched_labels.filter("is_good"), max_labels), "examples"
    )
    texts = _deduplicate_texts(docs, example_ids)
    counts = _count_ngrams_per_bucket(texts, N_BUCKETS)
    weighted_docs = add_importance_weights(docs, _compute_log_ratios(counts))
    if columns is not None:
        weighted_docs = weighted_docs.select(*columns, "log_weight")
    weighted_docs = materialize(weighted_docs, "weights")
    if fraction is not None:
        k = round(fraction * weighted_docs.count())
    elif labels.filter(~F.col("is_good")).isEmpty():
        k = weighted_docs.count()
    else:
        held_out = matched_labels.join(example_ids, "doc_id", "left_anti")
        held_out = held_out.join(
            weighted_docs.select("doc_id", "log_weight"), "doc_id"
        ).drop("doc_id")
        examples = _add_leave_one_out_weights(texts.filter("is_target"), counts).drop(
            "text"
        )
        # Duplicates have equal weights, so distinct() counts them once here too.
        threshold = _find_decision_threshold(held_out.union(examples).distinct())
        k = weighted_docs.filter(F.col("log_weight") >= threshold).count()
    return gumbel_top_k(weighted_docs, k, seed)
