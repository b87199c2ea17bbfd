"""The message bus between producer and consumer, backed by a Kafka topic or a shared folder.

Both implementations return rows with ``msg_offset``, ``msg_time`` and ``payload`` columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.sources.dataset import SCHEMAS
from threadpulse.sources.files import Folder
from threadpulse.streaming.runner import start_batch_query

StartFrom = Literal["earliest", "latest"]

_STARTED_FILE = "_started"

# By default, Spark skips files over a week older than the newest, such as a restored backlog.
_MAX_FILE_AGE = "36500d"


class Bus(Protocol):
    """An append-only message log with publish and subscribe operations."""

    spark: SparkSession

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the log."""

    def subscribe(
        self, checkpoint: str, start_from: StartFrom = "earliest"
    ) -> DataFrame:
        """Return the log as a streaming DataFrame for the query that will use ``checkpoint``.

        ``start_from`` applies to the first start only; a restart resumes from the checkpoint.
        """


def stream_folder(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder's existing and newly arriving Parquet files as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass
class FolderBus:
    """A bus backed by a folder of Parquet files. ``files_per_batch`` limits micro-batch size."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        """Append messages, preserving their existing offsets."""
        messages.select("msg_offset", "msg_time", "payload").write.mode(
            "append"
        ).parquet(self.path)

    def read(self) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS["bus_messages"]).parquet(self.path)

    def subscribe(
        self, checkpoint: str, start_from: StartFrom = "earliest"
    ) -> DataFrame:
        """Return the log as a streaming DataFrame for the query that will use ``checkpoint``.

        Starting from ``latest`` commits a no-op batch that marks existing files as processed
        without reading them. This is suitable for stateless queries, such as the consumer.
        """
        bus_dir = Folder(self.spark, self.path)
        checkpoint_dir = Folder(self.spark, checkpoint)
        bus_dir.create()
        schema = SCHEMAS["bus_messages"]
        if not checkpoint_dir.has(_STARTED_FILE):
            # If startup failed after the no-op batch committed, a retry must not skip newer files.
            if (
                start_from == "latest"
                and bus_dir.names()
                and not checkpoint_dir.has("commits/0")
            ):
                backlog = stream_folder(self.spark, self.path, schema)
                start_batch_query(
                    backlog, checkpoint, lambda batch, write_id: None
                ).awaitTermination()
            checkpoint_dir.write_text(_STARTED_FILE, start_from)
        return stream_folder(self.spark, self.path, schema, self.files_per_batch)


@dataclass
class KafkaBus:
    """A bus backed by a Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Messages are keyed by comment id, so all versions of a comment share a partition and the
    highest offset identifies the latest. ``options`` are passed to the connector unchanged.
    """

    spark: SparkSession
    servers: str
    topic: str = "comments"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Publish messages, ordered by ``msg_offset`` within each ``key``."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        self.to_records(messages).write.format("kafka").options(**options).save()

    def subscribe(
        self, checkpoint: str, start_from: StartFrom = "earliest"
    ) -> DataFrame:
        """Read the topic as a stream, skipping offsets that the broker no longer retains."""
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(start_from)
        )
        return self.from_records(reader.load())

    def read_options(self, start_from: StartFrom) -> dict[str, str]:
        """The connector's options. Even a topic of one partition is decoded on all cores."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": start_from,
            "failOnDataLoss": "false",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records, partitioned by key and sorted by offset."""
        ordered = messages.repartition("key").sortWithinPartitions("msg_offset")
        return ordered.select("key", F.col("payload").alias("value"))

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, keeping ``partition`` as offsets are per partition."""
        return records.selectExpr(
            "offset AS msg_offset",
            "timestamp AS msg_time",
            "value AS payload",
            "partition",
        )


def open_bus(spark: SparkSession, address: str, batch_size: int | None = None) -> Bus:
    """Return a Kafka bus for a ``kafka://SERVERS/TOPIC`` address, or a folder bus for any other.

    ``batch_size`` limits micro-batch size, in messages for Kafka and in files for a folder.
    """
    if not address.startswith("kafka://"):
        return FolderBus(spark, address, batch_size)
    servers, _, topic = address.removeprefix("kafka://").partition("/")
    options = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
    return KafkaBus(spark, servers, topic or KafkaBus.topic, options)
