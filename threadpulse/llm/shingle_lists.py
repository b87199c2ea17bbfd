"""Corpus-wide inverted index of word shingles.

Shingles and shingle sets are identified by 64-bit hashes, and identical sets are deduplicated.
Three optimizations keep the index small without losing a match or changing an overlap count:

- sets with too many unshared shingles cannot match another set, and are pruned;
- shingles that occur in only one set need no posting list;
- identical posting lists are merged into one, whose ``weight`` is the number of shingles merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.batches import (
    RaggedArray,
    add_columns,
    from_binary,
    lengths_to_offsets,
    build_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    slice_batches,
    take_rows,
    to_binary,
    to_lists,
)
from threadpulse.llm.frames import (
    n_parts,
    hash_partition_id,
    row_key,
    materialize,
    text_or_empty,
)
from threadpulse.llm.hashing import extend_hashes, mix64, sum_row_hashes, hash_words
from threadpulse.operators.joins import join_lookup, size_in_bytes

# Approximate number of postings indexed at a time.
POSTINGS_PER_BUCKET = 2**20

# Maximum number of buckets a task writes to in one shuffle, so that packed rows stay large.
FAN_OUT = 512

# Sample one in this many postings to detect lists that are too long for one bucket. At most
# _MAX_COMMON_SHINGLES such shingles are broadcast. They affect partitioning, never the results.
_SAMPLE_ONE_IN = 2048
_MAX_COMMON_SHINGLES = 2**20

_MIN_PREFILTER_FRACTION = 0.1

_PACKED_POSTINGS_SCHEMA = "bucket long, set_ids binary, shingles binary"
_POSTINGS_SCHEMA = "set_id long, list_id long, list_size long, weight long, least long"


def shingle_sets(texts: pa.Array, n_words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text.

    A text with at least one but fewer than ``n_words`` words yields a single shingle.
    """
    word_hashes, offsets = hash_words(from_binary(texts), fold_case=True)
    word_counts = np.diff(offsets)
    hashes = word_hashes.copy()
    word_hashes = np.append(word_hashes, np.zeros(n_words, np.uint64))
    for shift in range(1, n_words):
        short_text_starts = offsets[:-1][(word_counts > 0) & (word_counts <= shift)]
        extended = extend_hashes(hashes, word_hashes[shift : shift + len(hashes)])
        extended[short_text_starts] = hashes[short_text_starts]
        hashes = extended
    positions, offsets = build_ranges(
        offsets[:-1], np.maximum(word_counts - n_words + 1, word_counts > 0)
    )
    hashes = hashes[positions]
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    unique_indices = find_run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    return RaggedArray(hashes[unique_indices], np.searchsorted(unique_indices, offsets))


def _passes_prefilter(shingles: np.ndarray, fraction: float) -> np.ndarray:
    """Return a mask of the shingles in the lowest ``fraction`` of the hash space."""
    return shingles <= np.uint64(min(int(fraction * 2**64), 2**64 - 1))


def _summarize_shingle_sets(
    docs: DataFrame, n_words: int, prefilter_fraction: float
) -> DataFrame:
    """Add ``set_id`` (null if empty), ``n_shingles``, ``n_screened`` and a sample (``drawn``)."""

    def summarize(texts: pa.Array) -> list:
        shingles, offsets = sets = shingle_sets(texts, n_words)
        set_ids = sum_row_hashes(sets)
        sizes = np.diff(offsets)
        n_screened = np.diff(
            lengths_to_offsets(_passes_prefilter(shingles, prefilter_fraction))[offsets]
        )
        sampling_hashes = mix64(shingles + np.repeat(set_ids, sizes))
        sampled = np.flatnonzero(_passes_prefilter(sampling_hashes, 1 / _SAMPLE_ONE_IN))
        sampled = to_lists(
            shingles[sampled].view(np.int64), np.searchsorted(sampled, offsets)
        )
        return [
            pa.array(set_ids.view(np.int64), mask=sizes == 0),
            sizes,
            n_screened,
            sampled,
        ]

    added_schema = "set_id long, n_shingles long, n_screened long, drawn array<long>"
    return materialize(
        add_columns(docs, added_schema, summarize, text_or_empty()).drop("text"),
        "shingle-sets",
    )


def _find_common_shingles(summaries: DataFrame, bucket_postings: int) -> np.ndarray:
    """Return the sorted shingles whose estimated posting count exceeds 1/16 of a bucket."""
    sample_counts = (
        summaries.select(F.explode("drawn").alias("shingle")).groupBy("shingle").count()
    )
    common_shingles = sample_counts.filter(
        F.col("count") * _SAMPLE_ONE_IN > bucket_postings / 16
    )
    common_shingles = common_shingles.orderBy(F.desc("count"), "shingle").limit(
        _MAX_COMMON_SHINGLES
    )
    return np.sort(common_shingles.toArrow()["shingle"].to_numpy().view(np.uint64))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _pack_postings(
    set_ids: np.ndarray,
    shingles: np.ndarray,
    common_shingles: np.ndarray,
    n_buckets: int,
):
    """Pack postings into one row per bucket. Common shingles are bucketed by set to avoid skew."""
    buckets = np.where(
        _isin_sorted(shingles, common_shingles), set_ids, shingles
    ) % np.uint64(n_buckets)
    sort_keys = np.sort(buckets.view(np.int64) << 32 | np.arange(len(buckets)))
    buckets = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    offsets = find_run_offsets(buckets)
    columns = [
        to_binary(RaggedArray(values[order], offsets)) for values in (set_ids, shingles)
    ]
    return pa.record_batch(
        [buckets[offsets[:-1]], *columns], ["bucket", "set_ids", "shingles"]
    )


def _unpack_postings(packed: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [
        from_binary(packed[name], np.uint64).values for name in ("set_ids", "shingles")
    ]


def _partition_postings(
    docs: DataFrame,
    n_words: int,
    prefilter_fraction: float,
    common_shingles: Broadcast,
    n_buckets: int,
) -> DataFrame:
    """Bucket and pack postings that pass the prefilter, in stages above ``FAN_OUT`` buckets."""
    if n_buckets > FAN_OUT:
        n_coarse = FAN_OUT
        while n_coarse * FAN_OUT < n_buckets:
            n_coarse *= FAN_OUT
        n_fine = n_parts(n_buckets, n_coarse)

        def split_buckets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                yield _pack_postings(
                    *_unpack_postings(batch), common_shingles.value, n_coarse * n_fine
                )

        coarse = _partition_postings(
            docs, n_words, prefilter_fraction, common_shingles, n_coarse
        )
        coarse = coarse.repartition(
            "bucket", hash_partition_id(n_fine, F.spark_partition_id())
        )
        return coarse.sortWithinPartitions("bucket").mapInArrow(
            split_buckets, _PACKED_POSTINGS_SCHEMA
        )

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_ids = np.empty(0, np.uint64)
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], n_words)
            set_ids, rows = np.unique(sum_row_hashes(sets), return_index=True)
            is_new = ~_isin_sorted(set_ids, seen_ids)
            set_ids, rows = set_ids[is_new], rows[is_new]
            seen_ids = np.insert(seen_ids, np.searchsorted(seen_ids, set_ids), set_ids)
            shingles, offsets = take_rows(sets, rows)
            posting_set_ids = np.repeat(set_ids, np.diff(offsets))
            mask = _passes_prefilter(shingles, prefilter_fraction)
            yield _pack_postings(
                posting_set_ids[mask], shingles[mask], common_shingles.value, n_buckets
            )

    return docs.select(text_or_empty().alias("text")).mapInArrow(
        emit_postings, _PACKED_POSTINGS_SCHEMA
    )


def _build_inverted_lists(packed: pa.Table, common_shingles: np.ndarray) -> pa.Table:
    """Build one bucket's posting lists. ``least`` is derived from each list's minimum shingle."""
    set_ids, shingles = _unpack_postings(packed)
    order = np.argsort(shingles)
    offsets = find_run_offsets(shingles[order])
    may_be_shared = (np.diff(offsets) > 1) | _isin_sorted(
        shingles[order[offsets[:-1]]], common_shingles
    )
    order = order[np.repeat(may_be_shared, np.diff(offsets))]
    order = order[np.lexsort((set_ids[order], shingles[order]))]
    order = order[find_run_offsets(shingles[order], set_ids[order])[:-1]]

    lists = RaggedArray(set_ids[order], find_run_offsets(shingles[order]))
    shingles = shingles[order[lists.offsets[:-1]]]
    sizes = np.diff(lists.offsets)
    is_common = _isin_sorted(shingles, common_shingles)
    # A bucket holds only part of a common shingle's posting list, so assign it the maximum size.
    list_ids = np.where(
        is_common,
        shingles,
        sum_row_hashes(RaggedArray(mix64(lists.values), lists.offsets)),
    )
    sizes = np.where(is_common, np.iinfo(np.int64).max, sizes)
    shared_indices = np.flatnonzero(sizes > 1)
    _, unique_indices, weights = np.unique(
        list_ids[shared_indices], return_index=True, return_counts=True
    )
    unique_indices = shared_indices[unique_indices]

    posting_set_ids, offsets = take_rows(lists, unique_indices)
    list_columns = (
        list_ids[unique_indices],
        sizes[unique_indices],
        weights,
        shingles[unique_indices] >> np.uint64(1),
    )
    columns = [
        posting_set_ids,
        *(np.repeat(column, np.diff(offsets)) for column in list_columns),
    ]
    names = ["set_id", "list_id", "list_size", "weight", "least"]
    return pa.table([column.view(np.int64) for column in columns], names)


def index_shingles(
    docs: DataFrame,
    n_words: int,
    threshold: Fraction,
    bucket_postings: int = POSTINGS_PER_BUCKET,
) -> tuple[DataFrame, DataFrame]:
    """Return per-row set summaries and postings for sets that may reach ``threshold`` similarity.

    The summaries have ``key``, ``doc_id``, ``set_id`` and ``n_shingles``. The postings have
    ``set_id``, ``n_shingles``, ``list_id``, ``list_size``, ``weight`` and ``least``, and are
    partitioned by ``set_id``.
    """
    # A matching set has at most 1 - threshold of its shingles unshared. Checking twice that
    # fraction of the hash space rules out most sets. Only the remaining ones are fully indexed.
    num, den = threshold.as_integer_ratio()
    prefilter_fraction = max(2 * float(1 - threshold), _MIN_PREFILTER_FRACTION)
    docs = docs.select(row_key().alias("key"), "doc_id", "text")
    summaries = _summarize_shingle_sets(docs, n_words, prefilter_fraction)
    common_shingles = docs.sparkSession.sparkContext.broadcast(
        _find_common_shingles(summaries, bucket_postings)
    )

    def build_index(
        texts: DataFrame, fraction: float, n_postings: int | None
    ) -> DataFrame:
        packed = _partition_postings(
            texts,
            n_words,
            fraction,
            common_shingles,
            n_parts(n_postings, bucket_postings),
        )
        return packed.groupBy("bucket").applyInArrow(
            lambda bucket: _build_inverted_lists(bucket, common_shingles.value),
            _POSTINGS_SCHEMA,
        )

    prefilter_index = build_index(
        docs, prefilter_fraction, summaries.agg(F.sum("n_screened")).first()[0]
    )
    n_unshared = F.col("n_screened") - F.coalesce("n_shared", F.lit(0))
    candidates = materialize(
        summaries.filter(F.col("set_id").isNotNull())
        .groupBy("set_id")
        .agg(*(F.min(name).alias(name) for name in ("key", "n_shingles", "n_screened")))
        .join(
            prefilter_index.groupBy("set_id").agg(F.sum("weight").alias("n_shared")),
            "set_id",
            "left",
        )
        .filter(den * n_unshared <= (den - num) * F.col("n_shingles")),
        "suspect-sets",
    )
    candidate_keys = candidates.select("key")
    texts = join_lookup(
        docs, candidate_keys, ["key"], "left_semi", size_in_bytes(candidate_keys)
    )
    postings = (
        build_index(texts, 1.0, candidates.agg(F.sum("n_shingles")).first()[0])
        .repartition("set_id")
        .join(candidates.select("set_id", "n_shingles"), "set_id")
        .groupBy("set_id", "n_shingles", "list_id", "list_size")
        .agg(F.sum("weight").alias("weight"), F.min("least").alias("least"))
    )
    return summaries.drop("n_screened", "drawn"), postings
