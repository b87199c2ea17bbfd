"""Replay recorded tables through streaming queries in multiple micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.session import new_scratch_path
from threadpulse.sources.bus import FolderBus, stream_folder
from threadpulse.sources.dataset import SCHEMAS, BYTES_PER_TASK, Dataset
from threadpulse.sources.files import Folder
from threadpulse.streaming.live_table import LiveTable

MIN_BATCHES = 3

# Caps the micro-batch size: a longer history produces more batches, not larger ones.
MAX_FILES_PER_CORE = 4

# Files below this size do not justify the overhead of a separate task.
MIN_FILE_BYTES = 256 * 2**10


def as_stream(dataset: Dataset, table_name: str) -> DataFrame:
    """Read a table as a stream, with no ordering guarantee."""
    folder, files_per_batch = _prepare_batch_files(dataset, table_name)
    return stream_folder(dataset.spark, folder, SCHEMAS[table_name], files_per_batch)


def as_bus(dataset: Dataset) -> FolderBus:
    """Return the recorded message log as a bus that consumers can subscribe to."""
    return FolderBus(dataset.spark, *_prepare_batch_files(dataset, "bus_messages"))


def replay_in_order(
    dataset: Dataset, table_name: str, order_col: str, sink: LiveTable
) -> DataFrame:
    """Replay batches into ``sink`` in ascending ``order_col`` order and return its contents.

    The file source orders files only by modification time. Rows are therefore range-partitioned
    into one folder per batch, and a single running query receives each folder after it has
    processed the previous one.
    """
    spark = dataset.spark
    df = dataset.table(table_name)
    root = new_scratch_path(spark, "replay")
    staging_dir = Folder(spark, f"{root}/waiting")
    input_dir = Folder(spark, f"{root}/arrived")
    n_files = _target_file_count(dataset, table_name)
    # The hash breaks ties, so rows with the same sort key can span multiple files.
    partitioned = df.repartitionByRange(n_files, order_col, F.hash(*df.columns))
    batch_index = F.floor(F.spark_partition_id() / _files_per_batch(dataset, n_files))
    partitioned = partitioned.withColumn("batch", F.format_string("%09d", batch_index))
    partitioned.write.partitionBy("batch").parquet(staging_dir.path)
    input_dir.create()
    query = sink.start(
        stream_folder(spark, f"{input_dir.path}/*", SCHEMAS[table_name]), "0 seconds"
    )
    try:
        for folder in staging_dir.names():
            if folder.startswith("batch="):
                staging_dir.move(folder, input_dir)
                # The first call may return after a file listing that started before the move.
                query.processAllAvailable()
                query.processAllAvailable()
    finally:
        query.stop()
    return sink.read()


def _prepare_batch_files(dataset: Dataset, table_name: str) -> tuple[str, int]:
    """Return the folder to stream the table from and the number of files per batch.

    Large tables are streamed in place. A table is repartitioned first only if it has too few
    files to keep all cores busy for several batches.
    """
    n_files = dataset.size(table_name).n_files
    folder = dataset.path(table_name)
    if n_files < MIN_BATCHES * _default_parallelism(dataset):
        n_files = _target_file_count(dataset, table_name)
        folder = new_scratch_path(dataset.spark, "replay")
        dataset.table(table_name).repartition(n_files).write.parquet(folder)
    return folder, _files_per_batch(dataset, n_files)


def _target_file_count(dataset: Dataset, table_name: str) -> int:
    """Return the number of files to write: one per core per batch, subject to file size limits."""
    n_bytes = dataset.size(table_name).n_bytes
    files_per_batch = min(
        _default_parallelism(dataset), n_bytes // (MIN_BATCHES * MIN_FILE_BYTES) + 1
    )
    return max(MIN_BATCHES * files_per_batch, math.ceil(n_bytes / BYTES_PER_TASK))


def _files_per_batch(dataset: Dataset, n_files: int) -> int:
    return max(
        1,
        min(
            math.ceil(n_files / MIN_BATCHES),
            MAX_FILES_PER_CORE * _default_parallelism(dataset),
        ),
    )


def _default_parallelism(dataset: Dataset) -> int:
    return dataset.spark.sparkContext.defaultParallelism
