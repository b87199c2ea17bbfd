"""Base classes for result tables maintained by a streaming query."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadpulse.sources.keyed_table import KeyedTable, TableSpec
from threadpulse.streaming.runner import await_termination, start_batch_query


class LiveTable(ABC):
    """A streaming query's output and checkpoint, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.checkpoint = f"{self.folder}/checkpoint"

    @abstractmethod
    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch. Safe from any process at any time."""

    def catch_up(self, stream: DataFrame) -> LiveTable:
        """Process all data currently available in the stream, then stop."""
        await_termination(self.start(stream))
        return self


class UpsertedTable(LiveTable):
    """A live table whose changed rows are upserted into a keyed table after each batch."""

    SPEC: ClassVar[TableSpec]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._open("table", self.SPEC)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan. If it aggregates, each batch contains the updated groups."""

    def apply(self, batch: DataFrame, write_id: str) -> None:
        """Upsert one micro-batch. Idempotent for a given ``write_id``."""
        self.table.upsert(batch, write_id)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_batch_query(
            self.prepare(stream), self.checkpoint, self._handle, interval
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _handle(self, batch: DataFrame, write_id: str) -> None:
        if self.table.has_write(write_id):
            # Spark commits state as a batch is consumed, so a retry must consume it too.
            batch.write.format("noop").mode("append").save()
        self.apply(batch, write_id)

    def _open(self, name: str, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", spec).create()
