"""Build dashboards for all topics at once, each panel as one table with a ``subreddit`` column.

The time series, feed, daily totals and daily authors are partitioned by date. A refresh overwrites
the partitions whose comments changed, then derives ``panels`` and ``top_words`` from those tables
and the word table and writes them to a new ``refresh=N`` directory.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.operators import topic_panels
from threadpulse.operators.words import filter_repeated_words
from threadpulse.session import cached, run_concurrently
from threadpulse.sources.files import Folder, write_table
from threadpulse.sources.keyed_table import KeyedTable, TableSpec
from threadpulse.sources.store import Store

_TOTALS_SCHEMA = "n_comments bigint, scaled_sum bigint, n_scored bigint"

# (schema, key columns) for each daily table, in addition to event_date and subreddit.
_DAILY_TABLE_SPECS = {
    "seconds": (f"created bigint, {_TOTALS_SCHEMA}", ["created"]),
    "minutes": (
        f"created bigint, sentiment_tag string, {_TOTALS_SCHEMA}",
        ["created", "sentiment_tag"],
    ),
    "tags": (
        f"created bigint, sentiment_tag string, {_TOTALS_SCHEMA}",
        ["sentiment_tag"],
    ),
    "authors": ("created bigint, author string", ["author"]),
    "feed": (
        "created bigint, id string, body string, sentiment_tag string",
        ["created", "id"],
    ),
}

_VERSIONS_FILE = "_versions.json"
_SUCCESS_MARKER = "_SUCCESS"


class TopicDashboards:
    """Per-topic dashboards stored under ``output``. Supports only one writer at a time."""

    def __init__(self, store: Store, output: str):
        self.spark, self.store = store.spark, store
        self._folder = Folder(self.spark, output)
        self._daily = {
            name: self._open(name, *spec) for name, spec in _DAILY_TABLE_SPECS.items()
        }
        refresh_dirs = [
            name for name in self._folder.names() if name.startswith("refresh=")
        ]
        self._number = (
            int(refresh_dirs[-1].removeprefix("refresh=")) if refresh_dirs else 0
        )
        completed_dirs = (
            name
            for name in reversed(refresh_dirs)
            if self._folder.has(f"{name}/{_SUCCESS_MARKER}")
        )
        self._latest = next(completed_dirs, None)

    def refresh(self) -> str:
        """Refresh the dashboards if the store has changed, and return the latest refresh path."""
        # Capture versions before reading rows, so the next refresh picks up any concurrent write.
        day_versions = self.store.comments.partition_versions()
        versions = {"days": day_versions, "words": self.store.words.n_writes()}
        published_versions = self._shown()
        if versions != published_versions:
            existing_days = {
                day
                for table in self._daily.values()
                for day in table.partition_versions()
            }
            changed_days = {
                day
                for day in day_versions
                if day_versions[day] != published_versions["days"].get(day)
            }
            self._replace_days(changed_days | (existing_days - day_versions.keys()))
            self._publish(versions)
        return f"{self._folder.path}/{self._latest}"

    def panels(self) -> DataFrame:
        """Return the KPI ("kpi"), tag share ("tags") and zoom ("seconds", "minutes") panels."""
        return self._published("panels")

    def top_words(self) -> DataFrame:
        """Return each topic's most frequent words with their mean sentiment."""
        return self._published("top_words")

    def series(self) -> DataFrame:
        """Return the full time series of both charts, with the same schema as :meth:`panels`."""
        return topic_panels.build_chart_panels(
            self._daily["seconds"].read(), self._daily["minutes"].read()
        )

    def feed(self) -> DataFrame:
        """Return all comments with their sentiment tag, newest first within each topic."""
        comments = (
            self._daily["feed"].read().orderBy("subreddit", F.desc("created"), "id")
        )
        event_time = F.timestamp_seconds("created").alias("event_time")
        return comments.select("subreddit", "id", event_time, "body", "sentiment_tag")

    def _replace_days(self, days: Collection[str]) -> None:
        if not days:
            return
        comments = self.store.comments.read_partitions(days).select(
            *topic_panels.COMMENT_COLUMNS
        )
        with cached(comments):
            tables = topic_panels.compute_daily_totals(comments) | {"feed": comments}
            writes = [
                partial(table.replace_partitions, days, tables[name])
                for name, table in self._daily.items()
            ]
            run_concurrently(self.spark, writes)

    def _publish(self, versions: dict) -> None:
        self._number += 1
        refresh_dir = f"refresh={self._number:012d}"
        daily_tables = self._daily
        tag_totals = daily_tables["tags"].read()
        with cached(topic_panels.get_zoom_dates(tag_totals)) as zoom_dates:
            per_second = daily_tables["seconds"].look_up(zoom_dates)
            per_minute = daily_tables["minutes"].look_up(zoom_dates)
            zoom_panels = topic_panels.build_zoom_panels(per_second, per_minute)
            tables = {
                "panels": topic_panels.build_summary_panels(
                    tag_totals, daily_tables["authors"].read()
                ).union(zoom_panels),
                "top_words": topic_panels.top_words(
                    filter_repeated_words(self.store.words.read())
                ),
            }
            writes = [
                partial(
                    write_table, df, f"{self._folder.path}/{refresh_dir}/{table_name}"
                )
                for table_name, df in tables.items()
            ]
            run_concurrently(self.spark, writes)
        self._folder.write_text(f"{refresh_dir}/{_VERSIONS_FILE}", json.dumps(versions))
        self._folder.write_text(f"{refresh_dir}/{_SUCCESS_MARKER}", "")
        self._latest = refresh_dir

    def _shown(self) -> dict:
        """Return the source table versions recorded by the latest refresh."""
        if self._latest is None:
            return {"days": {}}
        return json.loads(self._folder.read_text(f"{self._latest}/{_VERSIONS_FILE}"))

    def _published(self, table_name: str) -> DataFrame:
        if self._latest is None:
            raise FileNotFoundError(f"{self._folder.path} has not been refreshed yet")
        return self.spark.read.parquet(
            f"{self._folder.path}/{self._latest}/{table_name}"
        )

    def _open(self, table_name: str, schema: str, key_columns: list[str]) -> KeyedTable:
        spec = TableSpec(
            columns=f"subreddit string, {schema}, event_date date",
            key=("event_date", "subreddit", *key_columns),
            partition_by="event_date",
            newest_first="created",
        )
        return KeyedTable(
            self.spark, f"{self._folder.path}/{table_name}", spec
        ).create()
