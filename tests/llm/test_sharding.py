"""Tests for sharding: load balancing, group co-location and contiguous slots."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from threadpulse.llm import sharding


def compute_shard_loads(weights, n_shards):
    return sorted(
        np.bincount(
            sharding.partition_by_differencing(weights, n_shards), weights, n_shards
        )
    )


def assert_groups_contiguous(rows, get_group_key):
    slots_by_shard = defaultdict(list)
    positions_by_group = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        positions_by_group[get_group_key(row)].append((row.shard, row.slot))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    for positions in positions_by_group.values():
        shard, first_slot = min(positions)
        assert sorted(positions) == [
            (shard, first_slot + i) for i in range(len(positions))
        ]


def test_differencing_matches_known_partitions():
    assert compute_shard_loads([8, 7, 6, 5, 4], 2) == [14, 16]
    assert compute_shard_loads([8, 7, 6, 5, 4], 3) == [8, 11, 11]
    assert compute_shard_loads([5, 5], 4) == [0, 0, 5, 5]
    assert compute_shard_loads([3, 1, 2], 1) == [6]


def test_assigns_shard_and_slot_to_all_edge_case_rows(spark):
    input_rows = [
        (i, "hot" if i % 3 == 0 else corpus.generate_text(i, 9)) for i in range(300)
    ]
    input_rows += corpus.make_edge_case_rows()
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, input_rows), "shard", "slot"
    )
    rows = sharding.assign_shards(docs, 4).collect()
    assert corpus.to_multiset(rows, "doc_id", "text") == Counter(
        input_rows
    ) and corpus.conflicting_columns_preserved(rows)
    assert_groups_contiguous(rows, lambda row: row.text or "")


def test_multilevel_partitioning_balances_nearly_shard_sized_group(spark):
    rng = random.Random(2)
    input_rows = [(i, i % 5000 or None, rng.randint(1, 1000)) for i in range(6000)]
    input_rows += [(6000 + i, -1, 900) for i in range(1000)]
    docs = spark.createDataFrame(input_rows, "doc_id long, host long, bytes long")
    rows = sharding.assign_shards(
        docs, 4, F.col("host"), F.col("bytes"), block_items=64
    ).collect()
    assert_groups_contiguous(rows, lambda row: row.host)
    shard_sizes = np.bincount([row.shard for row in rows], [row.bytes for row in rows])
    assert (
        len(rows) == len(input_rows)
        and np.ptp(shard_sizes) < 0.005 * shard_sizes.mean()
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    docs = corpus.create_docs_df(
        spark, [(i, corpus.generate_text(i, 5)) for i in range(40)]
    )
    sharding.write_shards(
        sharding.assign_shards(docs, 2), str(tmp_path / "out"), rows_per_file=8
    )
    second_file_df = spark.read.parquet(str(tmp_path / "out/shard=1/stretch=1"))
    assert [row.slot for row in second_file_df.collect()] == list(range(8, 16))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert sharding.assign_shards(corpus.create_docs_df(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        sharding.assign_shards(corpus.create_docs_df(spark, []), 0)
