"""Start and supervise streaming queries.

A trigger ``interval`` such as ``"1 second"`` keeps a query running. Without one, the query
processes all available data and stops; restarting with the same checkpoint resumes from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadpulse.session import is_local
from threadpulse.sources.files import Folder

# Takes a micro-batch and a write ID that is stable across retries of that batch.
BatchHandler = Callable[[DataFrame, str], None]

# Keep state on disk and upload only each batch's changelog. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default checkpoint manager spawns several processes for each rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that records its progress in ``checkpoint``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _apply_stream_defaults(spark, checkpoint):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_batch_query(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes the new or updated rows of each micro-batch to ``handler``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with each new checkpoint; the query ID keeps write IDs unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id or checkpoint}/{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(stream.sparkSession, writer, checkpoint, interval)


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, propagating failures and stopping it if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_stream_defaults(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Temporarily apply defaults for unset keys while a query copies the session config."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if Folder(spark, checkpoint).is_on_local_disk():
        defaults |= LOCAL_DISK_SETTINGS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
