"""Utilities for processing Arrow batches of text within a task, in slices of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from threadpulse.llm.frames import get_unused_column_name

SLICE_BYTES = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Build one row of consecutive integers for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def take_rows(rows: RaggedArray, row_indices: np.ndarray) -> RaggedArray:
    """Return the rows at ``row_indices``, in that order."""
    value_indices, offsets = build_ranges(
        rows.offsets[row_indices], np.diff(rows.offsets)[row_indices]
    )
    return RaggedArray(rows.values[value_indices], offsets)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> RaggedArray:
    """Reinterpret a non-null string or binary column as a ragged array of ``dtype``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)


def to_binary(rows: RaggedArray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    offsets = (rows.offsets * rows.values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(rows.values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert a column of numeric lists without nulls to a ragged array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return RaggedArray(
        column.flatten().to_numpy(),
        lengths_to_offsets(column.value_lengths().to_numpy()),
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` in the last column."""
    for batch in batches:
        byte_offsets = from_binary(batch.columns[-1]).offsets[:-1]
        boundaries = find_run_offsets(byte_offsets // SLICE_BYTES)
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            yield batch.slice(start, end - start)


def add_columns(
    df: DataFrame,
    added_schema: str,
    compute: Callable[..., Sequence],
    *input_columns: Column,
) -> DataFrame:
    """Add columns by applying ``compute`` to each slice of ``input_columns``, without a shuffle.

    ``added_schema`` is the DDL schema of the new columns. The last input column must be non-null
    string or binary. If the session has no Arrow batch byte limit, this sets it to ``SLICE_BYTES``.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        # Each Python worker of a task holds a full batch in memory; larger ones bring no benefit.
        conf.set(_BATCH_BYTES_CONF, str(SLICE_BYTES))
    added_fields = StructType.fromDDL(added_schema)
    input_names = [
        get_unused_column_name(df, f"source{i}") for i in range(len(input_columns))
    ]
    df = df.withColumns(dict(zip(input_names, input_columns))).drop(*added_fields.names)
    passthrough_names = df.columns[: -len(input_columns)]
    # Use positional names because Spark cannot pass a column to Python if its name contains a dot.
    df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    schema = StructType([*df.schema.fields[: len(passthrough_names)], *added_fields])

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = [
                *batch.columns[: len(passthrough_names)],
                *compute(*batch.columns[len(passthrough_names) :]),
            ]
            yield pa.record_batch(columns, schema.names)

    return df.mapInArrow(append_columns, schema).toDF(
        *passthrough_names, *added_fields.names
    )
