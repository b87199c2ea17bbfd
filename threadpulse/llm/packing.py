"""Harmonic bin packing of documents into training sequences (Lee and Lee, JACM 1985).

A chunk is in size class ``j`` if exactly ``j`` chunks of its length fit in a sequence, and a class
``j`` sequence is closed once it has ``j`` chunks. This needs no sorting or global view of the
chunks, so each task packs its own documents as it encodes them, without shuffling any tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.batches import slice_batches
from threadpulse.llm.bpe import encode_texts
from threadpulse.llm.frames import materialize, text_or_empty
from threadpulse.llm.vocabulary import Vocabulary

N_SIZE_CLASSES = 64
MAX_WASTE_RATIO = 0.03

_ID_BYTES = 4
_CHUNKS_PER_BATCH = 2048
_CHUNKS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "doc_tokens", "start", "length")),
        ("ids", pa.binary()),
        *((name, pa.int64()) for name in ("sequence_id", "offset", "size_class")),
    ]
)


class TokenChunk(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, start: int, length: int) -> TokenChunk:
        """Return a slice of ``length`` tokens, with ``start`` relative to this chunk."""
        ids = self.ids[start * _ID_BYTES : (start + length) * _ID_BYTES]
        return TokenChunk(self.doc_id, self.doc_tokens, self.start + start, length, ids)


def split_by_size_class(
    doc: TokenChunk, capacity: int, n_classes: int, max_waste: float
) -> Iterator[TokenChunk]:
    """Split a document so that no chunk wastes more than ``max_waste`` of its size class's slot."""
    start = 0
    while start < doc.length:
        length = min(doc.length - start, capacity)
        size_class = capacity // length
        if size_class < n_classes and size_class * length < (1 - max_waste) * capacity:
            length = max(1, capacity // (size_class + 1))
        yield doc.part(start, length)
        start += length


def pack_harmonic_bins(
    chunks: Iterable[TokenChunk], capacity: int, n_classes: int
) -> Iterator[tuple[int, list[TokenChunk]]]:
    """Yield the size class and chunks of each sequence, keeping one bin open per class.

    The last class is a mixed bin for all short chunks and, at the end, those left in unfinished
    bins. It is filled to capacity by splitting the chunk that overflows it.
    """
    open_bins: dict[int, list[TokenChunk]] = defaultdict(list)
    mixed_bin, remaining = [], capacity

    def add_to_mixed_bin(chunk: TokenChunk) -> Iterator[tuple[int, list[TokenChunk]]]:
        nonlocal mixed_bin, remaining
        if chunk.length >= remaining:
            yield n_classes, [*mixed_bin, chunk.part(0, remaining)]
            chunk, mixed_bin, remaining = (
                chunk.part(remaining, chunk.length - remaining),
                [],
                capacity,
            )
        if chunk.length:
            mixed_bin.append(chunk)
            remaining -= chunk.length

    for chunk in chunks:
        size_class = capacity // chunk.length
        if size_class >= n_classes:
            yield from add_to_mixed_bin(chunk)
            continue
        open_bins[size_class].append(chunk)
        if len(open_bins[size_class]) == size_class:
            yield size_class, open_bins.pop(size_class)
    for chunk in chain.from_iterable(open_bins.values()):
        yield from add_to_mixed_bin(chunk)
    if mixed_bin:
        yield n_classes, mixed_bin


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    n_classes: int = N_SIZE_CLASSES,
    max_waste: float = MAX_WASTE_RATIO,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each and pack them, returning one row per chunk.

    The columns are ``doc_id``, ``doc_tokens``, ``start``, ``length``, ``ids`` (little-endian 32-bit
    integers), ``sequence_id``, ``offset`` in that sequence, and its ``size_class``. Sequence ids
    are unique but not consecutive. A ``max_waste`` of 1 gives fewer splits but more padding.

    Every row is packed, including duplicates. An empty or null text yields only ``end_id``, and a
    long text yields as many chunks as needed. Only ``doc_id`` and ``text`` are read. Empty input
    produces no sequences.
    """
    if capacity < 1 or n_classes < 1:
        raise ValueError("the capacity and the number of classes must be positive")
    end_bytes = np.array([end_id], "<u4").tobytes()

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenChunk]:
        for batch in slice_batches(batches):
            ids, offsets = encode_texts(batch["text"], vocabulary)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                doc = TokenChunk(
                    doc_id,
                    len(token_ids) + 1,
                    0,
                    len(token_ids) + 1,
                    token_ids.tobytes() + end_bytes,
                )
                yield from split_by_size_class(doc, capacity, n_classes, max_waste)

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for first_batch in batches:
            bins = pack_harmonic_bins(
                encode_chunks(chain([first_batch], batches)), capacity, n_classes
            )
            for sequence_id, (size_class, chunks) in enumerate(
                bins, first_batch["first_id"][0].as_py()
            ):
                offset = 0
                for chunk in chunks:
                    yield *chunk, sequence_id, offset, size_class
                    offset += chunk.length

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = assign_sequences(iter(batches))
        while batch_rows := list(islice(rows, _CHUNKS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=_CHUNKS_SCHEMA
            )

    first_id = F.shiftleft(F.spark_partition_id().cast("long"), 32).alias("first_id")
    texts = docs.select(
        F.col("doc_id").cast("long"), first_id, text_or_empty().alias("text")
    )
    schema = ", ".join(
        f"{name} {'binary' if name == 'ids' else 'long'}"
        for name in _CHUNKS_SCHEMA.names
    )
    return texts.mapInArrow(pack_partition, schema)


def build_padded_sequences(chunks: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return the padded ``ids``, ``n_tokens`` and chunk ``offsets`` for each ``sequence_id``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(sorted_chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array([pad_id], "<u4").tobytes())
    # A recomputed packing task could read its rows in another order and build different sequences.
    materialized_chunks = materialize(chunks, "pieces")
    return materialized_chunks.groupBy("sequence_id").agg(
        F.rpad(ids, capacity * _ID_BYTES, padding).alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_chunks["offset"].alias("offsets"),
    )
