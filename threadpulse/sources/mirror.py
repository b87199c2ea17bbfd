"""Replication of the store to a serving database, for front ends that do not read Parquet."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadpulse.operators.messages import FIELDS

COLUMNS = {
    "comments": (*FIELDS, "event_time", "sentiment_score", "sentiment_tag"),
    "words": ("subreddit", "ngram", "frequency", "mean_sentiment"),
}


@dataclass
class DatabaseMirror:
    """A sink for a database that treats inserts as upserts, such as Cassandra.

    ``format`` is the Spark connector name. In the connector's ``options``, ``{table}`` expands to
    ``comments`` (keyed by id and created) or ``words`` (keyed by subreddit and ngram).
    """

    format: str
    options: Mapping[str, str]

    def write(self, table: str, df: DataFrame) -> None:
        """Upsert current rows into ``table``. The write is idempotent."""
        options = {
            key: value.replace("{table}", table) for key, value in self.options.items()
        }
        df.select(*COLUMNS[table]).write.save(
            format=self.format, mode="append", **options
        )
