"""Size-balanced sharding that keeps groups together, using Karmarkar-Karp differencing.

Groups are hash-partitioned into blocks, and each block is split into one bundle per shard. The
bundles become the items of the next level, until one block remains. Each task therefore processes
at most a few blocks' worth of items, regardless of the number of groups.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.batches import lengths_to_offsets
from threadpulse.llm.frames import (
    n_parts,
    hash_partition_id,
    get_unused_column_name,
    materialize,
    text_digest,
    text_or_empty,
)

ITEMS_PER_BLOCK = 4096

# Per-record overhead in addition to the text.
HEADER_BYTES = 8

# Blocks passed to the next level unbundled, so their small items can balance the coarse bundles.
_UNBUNDLED_BLOCKS = 2

# Number of salt buckets per group. Rows are numbered independently within each bucket.
_N_SALTS = 1024

_BUNDLED_ITEMS_SCHEMA = (
    "item binary, weight long, n_rows long, block long, part int, offset long"
)


def record_size() -> Column:
    """Return a record's size in bytes: its UTF-8 text plus the header."""
    return F.octet_length(text_or_empty()).cast("long") + HEADER_BYTES


def partition_by_differencing(weights: list[int], n_shards: int) -> np.ndarray:
    """Assign each weight to a part using the largest differencing method. Part 0 is the heaviest.

    Each weight starts as a partial partition with one non-empty part. The two partial partitions
    with the largest spread are merged, pairing heaviest parts with lightest, until one remains.
    """
    parents = np.arange(len(weights))
    # A partial partition holds (load, representative item) per non-empty part, heaviest first.
    heap = [(-weight, item, [(weight, item)]) for item, weight in enumerate(weights)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        for i in range(n_shards - len(second), len(first)):
            (load, root), (other_load, other_root) = first[i], second.pop()
            first[i] = (load + other_load, root)
            parents[other_root] = root
        parts = sorted(first + second, reverse=True)
        min_load = parts[-1][0] if len(parts) == n_shards else 0
        heapq.heappush(heap, (min_load - parts[0][0], tiebreaker, parts))

    while (parents != parents[parents]).any():
        parents = parents[parents]
    part_by_root = np.zeros(len(weights), np.int32)
    for _, _, parts in heap:
        part_by_root[[root for _, root in parts]] = range(len(parts))
    return part_by_root[parents]


def _partition_blocks(items: DataFrame, n_shards: int) -> DataFrame:
    """Add each item's ``part`` within its block and its row ``offset`` within that part."""

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        parts = partition_by_differencing(block["weight"].to_numpy().tolist(), n_shards)
        order = np.argsort(parts, kind="stable")
        block, parts = block.take(order), parts[order]
        starts = lengths_to_offsets(block["n_rows"].to_numpy())[:-1]
        offsets = starts - starts[np.searchsorted(parts, parts)]
        return block.append_column("part", [parts]).append_column("offset", [offsets])

    return items.groupBy("block").applyInArrow(partition_block, _BUNDLED_ITEMS_SCHEMA)


def _assign_items_to_shards(
    items: DataFrame, n_shards: int, block_items: int, level: int = 0
) -> DataFrame:
    """Map rows of (``item``, ``weight``, ``n_rows``) to a ``shard`` and first slot (``offset``)."""
    items = materialize(items, "shard-items")
    n_items, total_weight = items.agg(F.count("*"), F.sum("weight")).first()
    n_blocks = n_parts(n_items, block_items)
    if n_blocks <= 2 * _UNBUNDLED_BLOCKS:
        final_block = _partition_blocks(
            items.withColumn("block", F.lit(0).cast("long")), n_shards
        )
        return final_block.select("item", F.col("part").alias("shard"), "offset")

    items = items.withColumn("block", hash_partition_id(n_blocks, "item", F.lit(level)))
    # Defer items heavier than half an average bundle to a level with items of comparable weight.
    is_heavy = F.col("weight") > total_weight / (2 * n_blocks * n_shards)
    is_deferred = is_heavy | (F.col("block") < _UNBUNDLED_BLOCKS)
    deferred = items.filter(is_deferred).withColumns(
        {"offset": F.lit(0), "bundle": F.col("item")}
    )
    bundle_id = F.concat_ws("/", F.lit(level), "block", "part").cast("binary")
    bundled = _partition_blocks(items.filter(~is_deferred), n_shards).withColumn(
        "bundle", bundle_id
    )
    members = materialize(bundled.drop("part").unionByName(deferred), "shard-bundles")

    bundles = members.groupBy(F.col("bundle").alias("item")).agg(
        F.sum("weight").alias("weight"), F.sum("n_rows").alias("n_rows")
    )
    assignments = _assign_items_to_shards(
        bundles, n_shards, block_items, level + 1
    ).toDF("bundle", "shard", "base")
    return members.join(assignments, "bundle").select(
        "item", "shard", (F.col("base") + F.col("offset")).alias("offset")
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_key: Column | None = None,
    row_size: Column | None = None,
    block_items: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous row index within the shard.

    Rows with the same ``group_key``, including null, get consecutive slots in one shard. By default
    rows are grouped by text, and ``row_size`` is :func:`record_size`. Duplicate rows each get a
    slot, and null ids sort first within their salt bucket. Null text has the same size as empty
    text. A group or text larger than the average shard produces an oversized shard, and with fewer
    groups than shards the trailing shards are empty. Other columns pass through.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    item_col, salt_col, first_slot_col = (
        get_unused_column_name(docs, name) for name in ("item", "salt", "first_slot")
    )
    if group_key is None:
        group_hash = text_digest()
    else:
        group_hash = F.unhex(F.sha2(F.to_json(F.struct(group_key.alias("group"))), 256))
    row_size = (
        record_size()
        if row_size is None
        else F.coalesce(row_size.cast("long"), F.lit(0))
    )
    salted_docs = docs.withColumns(
        {item_col: group_hash, salt_col: hash_partition_id(_N_SALTS, "doc_id")}
    )

    salt_buckets = salted_docs.groupBy(item_col, salt_col).agg(
        F.sum(row_size), F.count("*")
    )
    salt_buckets = materialize(
        salt_buckets.toDF("item", "salt", "weight", "n_rows"), "shard-pieces"
    )
    groups = salt_buckets.groupBy("item").agg(
        F.sum("weight").alias("weight"), F.sum("n_rows").alias("n_rows")
    )
    assignments = _assign_items_to_shards(
        groups, n_shards, max(block_items, 16 * n_shards)
    )
    bucket_offset = F.sum("n_rows").over(
        Window.partitionBy("item").orderBy("salt")
    ) - F.col("n_rows")
    first_slots = salt_buckets.join(assignments, "item").select(
        "item", "salt", "shard", F.col("offset") + bucket_offset
    )

    index_in_bucket = (
        F.row_number().over(Window.partitionBy(item_col, salt_col).orderBy("doc_id"))
        - 1
    )
    return (
        salted_docs.drop("shard")
        .join(
            first_slots.toDF(item_col, salt_col, "shard", first_slot_col),
            [item_col, salt_col],
        )
        .withColumn("slot", F.col(first_slot_col) + index_in_bucket)
        .drop(item_col, salt_col, first_slot_col)
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows with ``shard`` and ``slot`` to new ``shard=S/stretch=N`` Parquet partitions.

    Rows are sorted by slot. Each slot range (``stretch``) is written independently, so a shard
    does not have to fit in a single task.
    """
    rows = sharded.withColumn("stretch", F.floor(F.col("slot") / rows_per_file))
    rows = rows.repartition("shard", "stretch").sortWithinPartitions(
        "shard", "stretch", "slot"
    )
    rows.write.partitionBy("shard", "stretch").parquet(path)
