"""Exact substring deduplication with sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes, and its *anchor* (minimizer) is the minimum hash
of its k-grams. Equal windows have equal anchors, so sharding by anchor co-locates all duplicates.
Consecutive windows with the same anchor are grouped into a *fragment*.

1. Shuffle only fragment positions and hashes at first. Most anchors occur once.
2. Deduplicate identical fragments and mark all their windows as repeated.
3. Send distinct fragments with the same anchor to one shard, and use its suffix array to find
   matching windows.
4. A skewed anchor, such as one in a common footer, would overload its shard. Process its fragments
   recursively as separate texts, with longer anchors.

A passage of many short words may be shorter than a window. Such passages are matched by digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadpulse.llm.batches import (
    RaggedArray,
    add_columns,
    from_binary,
    lengths_to_offsets,
    build_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    slice_batches,
    to_binary,
    to_lists,
)
from threadpulse.llm.frames import (
    join_aggregate,
    n_parts,
    hash_partition_id,
    row_key,
    get_unused_column_name,
    materialize,
    text_or_empty,
)
from threadpulse.llm.hashing import RollingHash, is_space
from threadpulse.llm.suffix_arrays import compute_permuted_lcp, suffix_array

SHARD_BYTES = 2**20
_MIN_SHARDS_PER_CORE = 3

# An anchor with more fragments than this is considered skewed and is split using longer anchors.
MAX_ANCHOR_FRAGMENTS = 1024

_MAX_FRAGMENT_WINDOWS = 1024
_WINDOWS_PER_BATCH = 2**15
_SEPARATOR = 1

_RUNS_SCHEMA = "key binary, start int, n_windows int"


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_runs(data: np.ndarray, min_bytes: int, anchor_bytes: int) -> tuple:
    """Return each run's start and anchor, and a mask of the windows where the anchor recurs."""
    rolling_hash = RollingHash(anchor_bytes, _WINDOWS_PER_BATCH + min_bytes)
    width = min_bytes - anchor_bytes + 1
    run_starts = [np.zeros(1, int)]
    anchors = [rolling_hash(data[:min_bytes]).min(keepdims=True)]
    recurs = np.zeros(len(data) + 1, bool)
    for batch_start in range(0, len(data) - min_bytes, _WINDOWS_PER_BATCH):
        hashes = rolling_hash(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + min_bytes]
        )
        minima = _sliding_minima(hashes, width)
        recurs[batch_start + 1 : batch_start + len(minima)] = (
            hashes[width:] == minima[:-1]
        )
        change_indices = np.flatnonzero(minima[1:] != minima[:-1]) + 1
        run_starts.append(batch_start + change_indices)
        anchors.append(minima[change_indices])
    return np.concatenate(run_starts), np.concatenate(anchors), recurs


def _cut(texts: RaggedArray, min_bytes: int, anchor_bytes: int) -> tuple:
    """Return each fragment's row, start, window count, anchor and anchor recurrence flag."""
    data, offsets = texts
    run_starts, anchors, recurs = _find_anchor_runs(data, min_bytes, anchor_bytes)
    window_ends = offsets[1:] - min_bytes + 1
    boundaries = np.unique(np.concatenate([run_starts, offsets[:-1], window_ends]))
    n_fragments = -(-np.diff(boundaries) // _MAX_FRAGMENT_WINDOWS)
    relative_starts = (
        build_ranges(np.zeros_like(n_fragments), n_fragments).values
        * _MAX_FRAGMENT_WINDOWS
    )
    starts = np.repeat(boundaries[:-1], n_fragments) + relative_starts
    rows = np.searchsorted(offsets, starts, "right") - 1
    columns = (
        rows,
        starts,
        np.diff(starts, append=boundaries[-1]),
        anchors[np.searchsorted(run_starts, starts, "right") - 1].view(np.int64),
        np.logical_or.reduceat(recurs, starts),
    )
    within_text = starts < window_ends[rows]
    return tuple(column[within_text] for column in columns)


def _extract_fragments(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return each fragment's position, ``anchor`` and 128-bit ``digest``, without its bytes."""
    schema = StructType.fromDDL(
        f"{_RUNS_SCHEMA}, anchor long, recurs boolean, digest binary"
    )

    def hash_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = texts = from_binary(batch["data"])
            rows, starts, n_windows, anchors, recurs = _cut(
                texts, min_bytes, anchor_bytes
            )
            view, ends = memoryview(data), starts + n_windows + min_bytes - 1
            bounds = zip(starts.tolist(), ends.tolist())
            digests = pa.array(
                [xxhash.xxh3_128_digest(view[a:b]) for a, b in bounds], pa.binary()
            )
            run_columns = (starts - offsets[rows]).astype(np.int32), n_windows.astype(
                np.int32
            )
            columns = [batch["key"].take(rows), *run_columns, anchors, recurs, digests]
            yield pa.record_batch(columns, schema.names)

    return texts.filter(F.octet_length("data") >= min_bytes).mapInArrow(
        hash_fragments, schema
    )


def _filter_shared_anchors(fragments: DataFrame) -> DataFrame:
    """Keep fragments whose anchor repeats, adding ``n_fragments`` and ``needs_sorting``."""
    digest_hash = F.xxhash64("digest")
    anchor_stats = (
        fragments.groupBy("anchor")
        .agg(
            F.count("*").alias("n_fragments"),
            (F.max("recurs") | (F.min(digest_hash) != F.max(digest_hash))).alias(
                "needs_sorting"
            ),
        )
        .filter((F.col("n_fragments") > 1) | F.col("needs_sorting"))
    )
    return join_aggregate(fragments, anchor_stats, "anchor").drop("recurs")


def _deduplicate_fragments(
    fragments: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Return one row per distinct fragment, keyed by digest, with ``copies`` and ``data``."""
    distinct = fragments.groupBy("digest", "anchor", "n_fragments", "n_windows").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("source")
    )
    metadata = F.struct(
        "digest", "anchor", "n_fragments", "copies", "source.start", "n_windows"
    )
    fragments_by_key = distinct.groupBy(F.col("source.key")).agg(
        F.collect_list(metadata).alias("wanted")
    )
    schema = "key binary, anchor long, n_fragments long, copies long, data binary"
    names = StructType.fromDDL(schema).names

    def extract_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = from_binary(batch["data"])
            *columns, starts, n_windows = batch["wanted"].flatten().flatten()
            starts = (
                offsets[batch["wanted"].value_parent_indices().to_numpy()]
                + starts.to_numpy()
            )
            bounds = zip(
                starts.tolist(),
                (starts + n_windows.to_numpy() + min_bytes - 1).tolist(),
            )
            fragment_data = pa.array(
                [data[a:b].tobytes() for a, b in bounds], pa.binary()
            )
            yield pa.record_batch([*columns, fragment_data], names)

    # Deduplicate the output, since duplicate input rows emit the same fragments more than once.
    return (
        fragments_by_key.join(texts, "key").mapInArrow(extract_bytes, schema).distinct()
    )


def _find_repeats_in_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the runs of windows that occur at more than one position in a shard."""
    data, offsets = from_binary(shard["data"])
    text = np.insert(data.astype(np.uint16) + _SEPARATOR + 1, offsets[1:], _SEPARATOR)
    text[-1] = 0
    predecessors, plcp = compute_permuted_lcp(text, suffix_array(text), _SEPARATOR)
    is_repeat = plcp >= min_bytes
    is_repeat[predecessors[is_repeat]] = True
    starts, ends = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    offsets = offsets + np.arange(len(offsets))
    rows = np.searchsorted(offsets, starts, "right") - 1
    run_columns = (starts - offsets[rows]).astype(np.int32), (ends - starts).astype(
        np.int32
    )
    return pa.table(
        [shard["key"].take(rows), *run_columns], ["key", "start", "n_windows"]
    )


def _merged(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs of windows for each key."""
    end = F.col("start") + F.col("n_windows")
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("key", "run")
        .agg(
            F.min("start").alias("start"),
            (F.max(end) - F.min("start")).alias("n_windows"),
        )
        .drop("run")
    )


def _find_repeated_windows(
    texts: DataFrame, min_bytes: int, anchor_lengths: Sequence[int], max_fragments: int
) -> DataFrame:
    """Return the runs of repeated windows in a DataFrame with ``key`` and ``data`` columns."""
    anchor_bytes, *remaining_lengths = anchor_lengths
    fragments = materialize(
        _extract_fragments(texts, min_bytes, anchor_bytes), "fragments"
    )
    shared = materialize(_filter_shared_anchors(fragments), "shared-fragments")
    candidates = shared.filter("needs_sorting")
    variants = materialize(
        _deduplicate_fragments(candidates, texts, min_bytes), "variants"
    )

    is_skewed = (
        F.col("n_fragments") > max_fragments if remaining_lengths else F.lit(False)
    )
    size = F.octet_length("data")
    n_bytes, n_skewed = variants.agg(F.sum(size), F.count_if(is_skewed)).first()
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = max(n_parts(n_bytes, SHARD_BYTES), _MIN_SHARDS_PER_CORE * n_cores)
    runs = (
        variants.filter(~is_skewed)
        .select(hash_partition_id(n_shards, "anchor").alias("shard"), "key", "data")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_repeats_in_shard(shard, min_bytes), _RUNS_SCHEMA
        )
        .union(
            variants.filter(F.col("copies") > 1).select(
                "key", F.lit(0), size - min_bytes + 1
            )
        )
    )
    if n_skewed:
        skewed = variants.filter(is_skewed).select("key", "data")
        skewed_runs = _find_repeated_windows(
            skewed, min_bytes, remaining_lengths, max_fragments
        )
        runs = runs.union(materialize(skewed_runs, "crowded-repeats"))

    # Merge runs first to limit fan-out: each run is joined to every copy of its fragment.
    runs = materialize(_merged(runs), "fragment-repeats")
    text_runs = candidates.select("digest", "key", F.col("start").alias("origin"))
    text_runs = text_runs.join(runs.withColumnRenamed("key", "digest"), "digest")
    exact_duplicates = shared.filter(~F.col("needs_sorting")).select(
        "key", "start", "n_windows"
    )
    return exact_duplicates.union(
        text_runs.select("key", F.col("origin") + F.col("start"), "n_windows")
    )


def _extract_short_word_windows(
    texts: RaggedArray, n_words: int, min_bytes: int
) -> tuple:
    """Return the row, start and end of each ``n_words``-word passage shorter than ``min_bytes``."""
    data, offsets = texts
    is_word_byte = ~is_space(data)
    is_boundary = np.diff(is_word_byte, prepend=False, append=False)
    is_boundary[offsets] = True
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte)[n_words - 1 :] + 1
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)[: len(ends)]
    is_short = ends - starts < min_bytes
    starts, ends = starts[is_short], ends[is_short]
    rows = np.searchsorted(offsets, starts, "right") - 1
    within_text = ends <= offsets[rows + 1]
    return rows[within_text], starts[within_text], ends[within_text]


def _find_short_repeats(texts: DataFrame, n_words: int, min_bytes: int) -> DataFrame:
    """Return ``key`` and ``span`` of repeated ``n_words``-word passages under ``min_bytes``."""
    schema = StructType.fromDDL("key binary, start int, end int, digest binary")

    def hash_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = texts = from_binary(batch["data"])
            rows, starts, ends = _extract_short_word_windows(texts, n_words, min_bytes)
            view, bounds = memoryview(data), zip(starts.tolist(), ends.tolist())
            digests = pa.array(
                [xxhash.xxh3_128_digest(view[a:b]) for a, b in bounds], pa.binary()
            )
            span_columns = (
                (positions - offsets[rows]).astype(np.int32)
                for positions in (starts, ends)
            )
            yield pa.record_batch(
                [batch["key"].take(rows), *span_columns, digests], schema.names
            )

    passages = materialize(texts.mapInArrow(hash_passages, schema), "short-passages")
    repeated = passages.groupBy("digest").count().filter(F.col("count") > 1)
    span = F.struct("start", "end").alias("span")
    return join_aggregate(passages, repeated, "digest").select("key", span)


def _build_span_mask(
    texts: RaggedArray, spans: pa.Array, whole_characters: bool
) -> np.ndarray:
    """Return a mask of the bytes covered by any span."""
    data, offsets = texts
    text_starts = offsets[spans.value_parent_indices().to_numpy()]
    starts, ends = (
        text_starts + column.to_numpy() for column in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    span_mask = np.zeros(len(data), bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        span_mask[start:end] = True
    return span_mask


def _remove_spans(
    spans: pa.Array, texts: pa.Array, whole_characters: bool
) -> list[pa.Array]:
    """Return each text's remaining bytes and its spans, merging overlapping or adjacent ones."""
    data, offsets = from_binary(texts)
    span_mask = _build_span_mask(RaggedArray(data, offsets), spans, whole_characters)
    boundaries = np.union1d(find_run_offsets(span_mask), offsets)
    is_span = span_mask[boundaries[:-1]]
    starts = boundaries[:-1][is_span]
    ends = boundaries[1:][is_span]
    span_offsets = np.searchsorted(starts, offsets)
    remaining = RaggedArray(
        data[~span_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    text_starts = offsets[offsets_to_row_indices(span_offsets)]
    merged = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return [to_binary(remaining), to_lists(merged, span_offsets)]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int,
    whole_characters: bool = False,
    max_anchor_fragments: int = MAX_ANCHOR_FRAGMENTS,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``kept``, the bytes left after deduplication, and ``spans``, the maximal ranges removed.

    A duplicate is a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position in
    the same or any other row. All occurrences are removed, so identical texts and duplicate rows
    are emptied unless they are shorter than ``min_bytes``. Null text yields no bytes and no spans.
    With ``whole_characters``, a character is removed if any of its bytes is.
    With ``min_words``, that many consecutive whole words also count as a duplicate if they recur
    byte for byte, regardless of byte length. Words are separated by ASCII whitespace.
    """
    if min_bytes < 1:
        raise ValueError("a repeat must have at least one byte")
    if min_words is not None and min_words < 1:
        raise ValueError("a passage must have at least one word")
    data = text_or_empty().cast("binary")
    anchor_lengths = (max(1, min_bytes // 3), min_bytes - min_bytes // 12, min_bytes)
    texts = docs.select(row_key().alias("key"), data.alias("data"))
    runs = _find_repeated_windows(
        texts, min_bytes, anchor_lengths, max_anchor_fragments
    )
    span = F.struct(
        "start", (F.col("start") + F.col("n_windows") + min_bytes - 1).alias("end")
    )
    spans = runs.select("key", span.alias("span"))
    if min_words is not None:
        spans = spans.union(_find_short_repeats(texts, min_words, min_bytes))
    spans = materialize(
        spans.groupBy("key").agg(F.collect_set("span").alias("spans")), "repeats"
    )

    key_col = get_unused_column_name(docs, "key")
    spans_col = get_unused_column_name(docs, "found")
    joined = (
        docs.withColumn(key_col, row_key())
        .join(spans.toDF(key_col, spans_col), key_col, "left")
        .drop(key_col)
    )
    added_schema = "kept binary, spans array<struct<start: long, end: long>>"
    remove_spans = partial(_remove_spans, whole_characters=whole_characters)
    return add_columns(joined, added_schema, remove_spans, F.col(spans_col), data).drop(
        spans_col
    )
