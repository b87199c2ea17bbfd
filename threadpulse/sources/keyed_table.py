"""Merge-on-read upserts on plain Parquet, for clusters without a table format with ``MERGE``.

Each write creates a Parquet directory (a "part") that is committed once Spark writes its
``_SUCCESS`` marker. Reads merge the rows for each key with a window or a sum. Writes are therefore
atomic and safe to retry, and their cost depends only on the rows written. No write modifies
another's files, so a DataFrame read earlier remains a consistent snapshot. A table supports one
writer at a time.

Parts are arranged in a directory tree by sequence number, and each write ID has a marker file
that names its part, so neither reads nor writes have to list the full write history.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadpulse.functions.counts import sum_columns
from threadpulse.sources.files import Folder

# Once this many parts each cover the same number of writes, they are compacted into one. The
# number of parts to read and the write amplification therefore grow only logarithmically.
MERGE_FACTOR = 16

# Lookups that touch more partitions than this skip partition pruning and scan the whole table.
MAX_LISTED_PARTITIONS = 1000

# Number of writes per directory at each level of the tree.
_PARTITION_SPANS = (2**18, 2**12, 2**6)

_SCHEMA_FILE = "_schema.json"
_WRITE_IDS_DIR = "_write_ids"
_REPLACED_PARTITIONS = "_replaced_partitions"
_SPAN_NAME_PATTERN = re.compile(r"span\d+=(?P<first>\d+)")
_PART_NAME_PATTERN = re.compile(r"write=(?P<last>\d+)-(?P<first>\d+)-\w+")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and its rules for merging rows with the same key.

    Columns in ``added`` are summed with the stored values. All other columns come from the row
    with the highest ``version`` if a version column is set, and otherwise from the latest write.
    ``partition_by`` is a non-null key column to partition on, and files are sorted by
    ``newest_first`` in descending order.
    """

    columns: str
    key: tuple[str, ...]
    version: str | None = None
    added: tuple[str, ...] = ()
    partition_by: str | None = None
    newest_first: str | None = None


class _Part(NamedTuple):
    """A directory containing the merged result of the writes numbered ``first`` to ``last``."""

    name: str
    first: int
    last: int

    @property
    def path(self) -> str:
        """The path relative to the table root."""
        spans = (
            f"span{size}={(self.last - 1) // size * size + 1:012d}"
            for size in _PARTITION_SPANS
        )
        return "/".join([*spans, self.name])


def _parse_sorted_parts(names: list[str]) -> list[_Part]:
    """Parse directory names into parts, newest first, breaking ties by widest write range."""
    matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, names))
    parts = [
        _Part(match[0], int(match["first"]), int(match["last"])) for match in matches
    ]
    return sorted(parts, key=lambda part: (-part.last, part.first))


class KeyedTable:
    """A Parquet table that exposes one row per key."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._written: set[_Part] = set()

    def create(self) -> KeyedTable:
        """Create the table if it does not exist. An existing table is unchanged."""
        if not self._folder.has(_SCHEMA_FILE):
            self._folder.write_text(_SCHEMA_FILE, self.schema.json())
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot. Raises ``FileNotFoundError`` if the table was never created.

        Only partitions that span multiple parts are shuffled, so compacted history is not.
        """
        parts = self._current()
        df = self._scan(parts)
        if not self.spec.partition_by or len(parts) < 2:
            return self._combine(df, parts)
        shared_partitions = self._shared_partitions(parts)
        if not shared_partitions:
            return df.select(self.schema.names)
        needs_merge = self._in_partitions(shared_partitions)
        single_part_df = df.filter(~needs_merge).select(self.schema.names)
        return single_part_df.union(self._combine(df.filter(needs_merge), parts))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without opening files from any other partition."""
        return self.read().filter(self._in_partitions(partitions))

    def every_version(self) -> DataFrame:
        """Read the stored rows without merging. Avoids a shuffle but may return duplicate keys."""
        return self._scan(self._current()).select(self.schema.names)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, which contains some or all of the key columns."""
        parts = self._current()
        df = self._scan(parts)
        partition_col = self.spec.partition_by
        if parts and partition_col in keys_df.columns:
            partitions = (
                keys_df.select(partition_col).distinct().take(MAX_LISTED_PARTITIONS + 1)
            )
            if len(partitions) <= MAX_LISTED_PARTITIONS:
                df = df.filter(
                    F.col(partition_col).isin([row[0] for row in partitions])
                )
        return self._combine(df.join(keys_df, keys_df.columns, "left_semi"), parts)

    def upsert(self, df: DataFrame, write_id: str | None = None) -> None:
        """Upsert ``df``, which must have unique keys. No-op if ``write_id`` was committed."""
        self.replace_partitions((), df, write_id)

    def has_write(self, write_id: str) -> bool:
        """Return whether a write with this ID has been committed."""
        return any(
            map(self._is_complete, _parse_sorted_parts(self._notes(write_id).names()))
        )

    def n_writes(self) -> int:
        """Return the number of committed writes."""
        return self._next_number(self._current()) - 1

    def partition_versions(self) -> dict[str, list[str]]:
        """Map each partition to its part names. Its rows change only when those names change."""
        return self._folders_by_partition(self._current())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._write(df, 1, self._next_number(self._current()))

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, write_id: str | None = None
    ) -> None:
        """Atomically drop the existing rows in ``partitions`` and upsert ``df``."""
        if write_id and self.has_write(write_id):
            return
        sequence_number = self._next_number(self._merge_small(self._current()))
        self._write(df, sequence_number, sequence_number, write_id, partitions)

    def by_partition(self, df: DataFrame) -> DataFrame:
        """Rebalance so that each small partition goes to one task and large ones are split.

        Writes do not shuffle, so use this on data spanning many partitions to avoid small files.
        """
        return (
            df.hint("rebalance", self.spec.partition_by)
            if self.spec.partition_by
            else df
        )

    def compact(self) -> None:
        """Rewrite data that spans multiple parts so that reads need no shuffle."""
        parts = self._current()
        if len(parts) > 1 and not self.spec.partition_by:
            self.replace(self.read())
        elif partitions := self._shared_partitions(parts):
            self.replace_partitions(
                partitions, self.by_partition(self.read_partitions(partitions))
            )

    def unused_folders(self) -> list[str]:
        """List superseded directories, which a retention job may delete once older readers finish.

        After a part is deleted, its ``write_id`` no longer counts as committed.
        """
        return sorted(f"{self.path}/{path}" for _, path in self._unused())

    def delete_own_unused(self) -> list[str]:
        """Delete the superseded directories written by this instance and return the rest.

        DataFrames read before those directories were superseded may fail afterwards.
        """
        for part, path in list(self._unused()):
            if part in self._written:
                self._folder.delete(path)
        return self.unused_folders()

    def _unused(self) -> Iterator[tuple[_Part, str]]:
        """Yield the part and relative path of each superseded write and replaced partition."""
        active_parts = self._current()
        parts_by_partition = self._folders_by_partition(active_parts)
        for part in self._walk():
            if part in active_parts:
                for partition, dir_name in self._partitions_in(part).items():
                    if part.name not in parts_by_partition.get(partition, ()):
                        yield part, f"{part.path}/{dir_name}"
            elif part.last < self._next_number(active_parts):
                yield part, part.path

    def _notes(self, write_id: str) -> Folder:
        digest = hashlib.sha256(write_id.encode()).hexdigest()[:24]
        return Folder(self.spark, f"{self.path}/{_WRITE_IDS_DIR}/{digest[:2]}/{digest}")

    def _walk(
        self, skips: Callable[[int], bool] = lambda first: False
    ) -> Iterator[_Part]:
        """Yield parts newest first, pruning spans whose first sequence number matches ``skips``."""

        def walk_dir(path: str, names: list[str]) -> Iterator[_Part]:
            yield from _parse_sorted_parts(names)
            for span in filter(
                None, map(_SPAN_NAME_PATTERN.fullmatch, reversed(names))
            ):
                if not skips(int(span["first"])):
                    folder = Folder(self.spark, f"{path}/{span[0]}")
                    yield from walk_dir(folder.path, folder.names())

        names = self._folder.names()
        if _SCHEMA_FILE not in names:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return walk_dir(self.path, names)

    def _is_complete(self, part: _Part) -> bool:
        return self._folder.has(f"{part.path}/_SUCCESS")

    def _current(self) -> list[_Part]:
        """Return the committed parts that have not been superseded, oldest first."""
        active_parts: list[_Part] = []

        def is_superseded(sequence_number: int) -> bool:
            return bool(active_parts) and sequence_number >= active_parts[0].first

        for part in self._walk(skips=is_superseded):
            if not is_superseded(part.last) and self._is_complete(part):
                active_parts.insert(0, part)
        return active_parts

    @staticmethod
    def _next_number(active_parts: list[_Part]) -> int:
        return active_parts[-1].last + 1 if active_parts else 1

    def _merge_small(self, active_parts: list[_Part]) -> list[_Part]:
        older = active_parts[:-MERGE_FACTOR]
        newest = active_parts[-MERGE_FACTOR:]
        if (
            len(newest) < MERGE_FACTOR
            or len({part.last - part.first for part in newest}) > 1
        ):
            return active_parts
        df = self.by_partition(self._combine(self._scan(newest), newest))
        replaced = {
            partition for part in newest for partition in self._replaced_by(part)
        }
        merged_part = self._write(
            df, newest[0].first, newest[-1].last, replaced=replaced
        )
        return self._merge_small([*older, merged_part])

    def _write(
        self,
        df: DataFrame,
        first: int,
        last: int,
        write_id: str | None = None,
        replaced: Collection[str] = (),
    ) -> _Part:
        part = _Part(
            f"write={last:012d}-{first:012d}-{uuid.uuid4().hex[:12]}", first, last
        )
        if write_id:
            self._notes(write_id).write_text(part.name, write_id)
        if replaced:
            self._folder.write_text(
                f"{part.path}/{_REPLACED_PARTITIONS}", "\n".join(sorted(replaced))
            )
        df = df.select(self.schema.names).to(self.schema)
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        if self.spec.newest_first:
            df = df.sortWithinPartitions(
                *partition_cols, F.desc(self.spec.newest_first)
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_cols).mode("append").parquet(
            f"{self.path}/{part.path}"
        )
        self._written.add(part)
        return part

    def _scan(self, parts: list[_Part]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.spec.columns}, write string")
        paths = [f"{self.path}/{part.path}" for part in parts]
        df = reader.option("basePath", self.path).parquet(*paths)
        for part in parts[1:]:
            if replaced := self._replaced_by(part):
                is_older = F.col("write") < part.name.removeprefix("write=")
                df = df.filter(~(is_older & self._in_partitions(replaced)))
        return df

    def _replaced_by(self, part: _Part) -> list[str]:
        """Return the partitions that ``part`` overwrote."""
        marker_path = f"{part.path}/{_REPLACED_PARTITIONS}"
        has_marker = self.spec.partition_by and self._folder.has(marker_path)
        return self._folder.read_text(marker_path).splitlines() if has_marker else []

    def _partitions_in(self, part: _Part) -> dict[str, str]:
        """Map each partition value in ``part`` to its directory name."""
        prefix = f"{self.spec.partition_by}="
        names = Folder(self.spark, f"{self.path}/{part.path}").names()
        return {
            unquote(name[len(prefix) :]): name
            for name in names
            if name.startswith(prefix)
        }

    def _folders_by_partition(self, parts: list[_Part]) -> dict[str, list[str]]:
        parts_by_partition = defaultdict(list)
        for part in parts:
            for partition in self._replaced_by(part):
                parts_by_partition.pop(partition, None)
            for partition in self._partitions_in(part):
                parts_by_partition[partition].append(part.name)
        return dict(parts_by_partition)

    def _shared_partitions(self, parts: list[_Part]) -> list[str]:
        parts_by_partition = self._folders_by_partition(parts)
        return [
            partition
            for partition, names in parts_by_partition.items()
            if len(names) > 1
        ]

    def _in_partitions(self, partitions: Collection[str]) -> Column:
        return F.col(self.spec.partition_by).cast("string").isin(sorted(partitions))

    def _combine(self, df: DataFrame, parts: list[_Part]) -> DataFrame:
        spec, columns = self.spec, self.schema.names
        if len(parts) < 2:
            return df.select(columns)
        if spec.added and set(columns) == {*spec.key, *spec.added}:
            return df.groupBy(*spec.key).agg(*sum_columns(*spec.added)).select(columns)
        # Each key has at most one row per part, so the window partitions stay small.
        key_window = Window.partitionBy(*spec.key)
        sort_order = [F.desc(name) for name in (spec.version, "write") if name]
        return (
            df.withColumns({name: F.sum(name).over(key_window) for name in spec.added})
            .withColumn("_rank", F.row_number().over(key_window.orderBy(*sort_order)))
            .filter(F.col("_rank") == 1)
            .select(columns)
        )
