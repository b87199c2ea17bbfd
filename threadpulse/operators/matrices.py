"""Repeated multiplication of a sparse matrix by a DataFrame of vectors.

The matrix is partitioned into a square grid of tiles by assigning rows and columns round-robin to
blocks. Tiles are shuffled once and cached. Each iteration sends every tile the vectors for its
columns and aggregates the partial sums by row, so nothing is broadcast and dense rows are spread
across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.arrays import vector_sum
from threadpulse.session import cached, estimate_loop_partitions

# Number of Arrow batches of matrix entries to pack into tiles at a time.
BATCHES_PER_PACK = 50

# A matrix entry with tile-local row and column indices.
_CELL_DTYPE = np.dtype([("row", "<i4"), ("column", "<i4"), ("weight", "<f8")])


@contextmanager
def repeated_product(
    entries: DataFrame, n_entries: int, width: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeatedly multiplying the matrix by (``number``, ``vector``) tables.

    The matrix has up to ``n_entries`` (``row``, ``column``, ``weight``) entries, indexed from 0 or
    1 without large gaps. Each vector has ``width`` doubles, and missing vectors are treated as
    zero. The product has one vector per non-empty matrix row.
    """
    n_blocks = math.ceil(
        math.sqrt(estimate_loop_partitions(entries.sparkSession, n_entries))
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(islice(batches, BATCHES_PER_PACK)):
            yield _pack_tiles(pa.Table.from_batches(batch_group), n_blocks)

    def compute_partial_sums(tile_chunks: pa.Table, vectors: pa.Table) -> pa.Table:
        return _multiply_tile(tile_chunks, vectors, n_blocks, width)

    def multiply(vectors: DataFrame) -> DataFrame:
        tile_ids = F.sequence(
            F.col("number") % n_blocks, F.lit(n_blocks**2 - 1), F.lit(n_blocks)
        )
        replicated_vectors = vectors.select(
            F.explode(tile_ids).alias("tile"), "number", "vector"
        )
        replicated_vectors = replicated_vectors.withColumn(
            "tile", F.col("tile").cast("long")
        )
        cogrouped = tiles.groupBy("tile").cogroup(replicated_vectors.groupBy("tile"))
        partial_sums = cogrouped.applyInArrow(
            compute_partial_sums, "number long, vector array<double>"
        )
        return partial_sums.groupBy("number").agg(vector_sum("vector", width))

    tile_chunks = entries.select("row", "column", "weight").mapInArrow(
        pack_batches, "tile long, cells binary"
    )
    with cached(
        tile_chunks.repartition(n_blocks**2, "tile").sortWithinPartitions("tile")
    ) as tiles:
        yield multiply


def _pack_tiles(entries: pa.Table, n_blocks: int) -> pa.RecordBatch:
    """Pack entries into one binary row per non-empty tile to avoid Spark's per-row overhead."""
    packed = np.empty(len(entries), _CELL_DTYPE)
    packed["row"], row_blocks = np.divmod(entries["row"].to_numpy(), n_blocks)
    packed["column"], column_blocks = np.divmod(entries["column"].to_numpy(), n_blocks)
    packed["weight"] = entries["weight"].fill_null(0).to_numpy()
    tile_ids = (row_blocks * n_blocks + column_blocks).astype(
        np.min_scalar_type(n_blocks**2)
    )
    sort_indices = np.argsort(tile_ids, kind="stable")
    unique_ids, offsets = np.unique(tile_ids[sort_indices], return_index=True)
    chunks = [chunk.tobytes() for chunk in np.split(packed[sort_indices], offsets)[1:]]
    return pa.record_batch(
        {"tile": unique_ids.astype(np.int64), "cells": pa.array(chunks, "binary")}
    )


def _multiply_tile(
    tile_chunks: pa.Table, vectors: pa.Table, n_blocks: int, width: int
) -> pa.Table:
    """Multiply one tile by its input vectors and return a partial sum for each non-empty row."""
    chunks = [
        np.frombuffer(blob.as_buffer(), _CELL_DTYPE) for blob in tile_chunks["cells"]
    ]
    local_indices = vectors["number"].to_numpy() // n_blocks
    max_indices = (chunk[axis].max() for chunk in chunks for axis in ("row", "column"))
    tile_size = max([local_indices.max(initial=0), *max_indices]) + 1
    inputs, sums = np.zeros((2, width, tile_size))
    flat_values = vectors["vector"].combine_chunks().flatten().to_numpy()
    inputs[:, local_indices] = flat_values.reshape(-1, width).T
    has_entry = np.zeros(tile_size, bool)
    for chunk in chunks:
        rows = chunk["row"].astype(np.intp)
        columns = chunk["column"].astype(np.intp)
        weights = chunk["weight"].copy()
        has_entry[rows] = True
        for dim_sums, dim_inputs in zip(sums, inputs):
            np.add.at(dim_sums, rows, weights * dim_inputs[columns])
    rows = np.flatnonzero(has_entry)
    row_block = tile_chunks["tile"][0].as_py() // n_blocks if chunks else 0
    products = pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * width, sums.T[rows].ravel()
    )
    return pa.table({"number": rows * n_blocks + row_block, "vector": products})
