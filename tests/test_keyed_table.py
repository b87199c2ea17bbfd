"""Upserts, retries, failed writes and compaction of keyed tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import get_physical_plan, collect_sorted_rows
from threadpulse.sources import keyed_table
from threadpulse.sources.files import Folder
from threadpulse.sources.keyed_table import KeyedTable, TableSpec
from threadpulse.sources.store import Store

SCHEMA = "name string, version bigint, n bigint"


@pytest.fixture
def make_table(spark, tmp_path):
    def create_table(**spec_options):
        spec = TableSpec(SCHEMA, key=("name",), **spec_options)
        return KeyedTable(spark, str(tmp_path / "table"), spec).create()

    return create_table


@pytest.fixture
def batch(spark):
    return lambda *rows: tables.columns(spark, "name version n", rows).coalesce(1)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path)).comments.read()


def test_upsert_overwrites_existing_row_including_nulls(make_table, batch):
    table = make_table()
    table.upsert(batch(("a", 9, 1), ("b", 1, 1)))
    table.upsert(batch(("a", 1, None), ("c", 1, 3)))
    assert collect_sorted_rows(make_table().read()) == [
        ("a", 1, None),
        ("b", 1, 1),
        ("c", 1, 3),
    ]


def test_upsert_keeps_highest_version_and_sums_additive_columns(make_table, batch):
    table = make_table(version="version", added=("n",))
    table.upsert(batch(("a", 9, 1), ("b", None, 1)))
    table.upsert(batch(("a", 1, 2), ("b", -5, 1)))
    assert collect_sorted_rows(table.read()) == [("a", 9, 3), ("b", -5, 2)]


def test_failed_write_is_not_committed_and_retry_is_idempotent(make_table, batch):
    table = make_table(added=("n",))
    table.upsert(batch(("a", 1, 1)), "first")
    failing_df = batch(("a", 1, 5)).withColumn("n", F.raise_error("lost").cast("long"))
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, "second")
    assert collect_sorted_rows(table.read(), "n") == [(1,)]
    for _ in range(2):
        table.upsert(batch(("a", 1, 5)), "second")
    assert collect_sorted_rows(table.read(), "n") == [(6,)]


def test_merge_preserves_rows_snapshots_and_write_ids(make_table, batch, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGE_FACTOR", 2)
    table = make_table(added=("n",))
    table.upsert(batch(("a", 0, 1)), "0")
    snapshot_df = table.read()
    for version in (*range(1, 9), 3):
        table.upsert(batch(("a", version, 1)), str(version))
    assert collect_sorted_rows(table.read()) == [("a", 8, 9)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert collect_sorted_rows(snapshot_df) == [("a", 0, 1)]


def test_compacted_table_is_read_without_shuffle(make_table, batch):
    table = make_table()
    for version in range(3):
        table.upsert(batch(("a", version, 1)))
    table.compact()
    assert "Exchange" not in get_physical_plan(table.read())
    assert collect_sorted_rows(table.read()) == [("a", 2, 1)]
    unused = table.unused_folders()
    assert len(unused) == 3
    assert not [
        file
        for file in table.read().inputFiles()
        for folder in unused
        if folder in file
    ]


def test_replace_removes_stale_keys(make_table, batch):
    table = make_table(added=("n",))
    table.upsert(batch(("a", 1, 1), ("b", 1, 1)))
    table.replace(batch(("b", 1, 5)))
    table.upsert(batch(("b", 1, 1)))
    assert collect_sorted_rows(table.read()) == [("b", 1, 6)]


def test_upsert_listing_cost_does_not_grow_with_write_history(
    make_table, batch, monkeypatch
):
    table = make_table(added=("n",))
    entries = []
    list_names = Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: entries.extend(list_names(self)) or list_names(self),
    )

    def count_listed_entries(n_writes):
        """Simulate ``n_writes`` merged writes, then count entries listed by an upsert, retry and read."""
        for seq_num in range(1, n_writes + 1):
            part = keyed_table._Part(
                f"write={seq_num:012d}-{seq_num:012d}-old", seq_num, seq_num
            )
            Path(table.path, part.path).mkdir(parents=True, exist_ok=True)
        table._write(batch(("a", 0, n_writes)), 1, n_writes)
        entries.clear()
        for _ in range(2):
            table.upsert(batch(("a", 0, 1)), f"after {n_writes}")
        assert collect_sorted_rows(table.read(), "n") == [(n_writes + 1,)]
        return len(entries)

    assert count_listed_entries(100) + 10 > count_listed_entries(100 + 2 * 4096)
