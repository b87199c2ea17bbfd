"""Incrementally refresh a store's dashboard, recomputing only the date partitions that changed.

Each refresh writes a new ``refresh=N`` directory with these tables:

- ``panels`` ("kpi", "tags", "words"), ``headline``, ``last_seconds`` and ``last_minutes``;
- ``feed``: the latest comments, if a feed length is given;
- ``daily_series``, ``daily_feed`` and ``daily_authors``: changed days only, partitioned by
  ``event_date``;
- ``authors``: the number of active days per author;
- ``days``, written last: an index of each day's totals and the refresh that holds its daily tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.counts import sum_columns
from threadpulse.functions.sentiment import mean_sentiment_from_totals
from threadpulse.jobs import dashboard
from threadpulse.jobs.dashboard import TOTAL_COLUMNS, Dashboard
from threadpulse.operators import panels
from threadpulse.operators.dictionaries import create_literal_table
from threadpulse.operators.words import filter_repeated_words
from threadpulse.session import cached, run_concurrently
from threadpulse.sources.files import Folder, write_table
from threadpulse.sources.store import Store

_DAYS_SCHEMA = "day string, version string, refresh string, " + ", ".join(
    f"{name} {'double' if name == 'score_sum' else 'bigint'}" for name in TOTAL_COLUMNS
)
_AUTHORS_SCHEMA = "author string, n_days bigint"
_DAILY_TABLE_SCHEMAS = {
    "daily_series": "panel string, item string, n bigint, mean_sentiment double",
    "daily_feed": "id string, event_time timestamp, body string, sentiment_tag string",
    "daily_authors": "author string",
}


class LiveDashboard:
    """Dashboard for all topics in a store, or a single ``topic``, stored under ``output``."""

    def __init__(self, store: Store, output: str, topic: str | None = None):
        self.spark = store.spark
        self.store = store
        self.topic = topic
        self._folder = Folder(self.spark, output)
        refresh_dirs = [
            name for name in self._folder.names() if name.startswith("refresh=")
        ]
        self._number = (
            int(refresh_dirs[-1].removeprefix("refresh=")) if refresh_dirs else 0
        )
        completed_dirs = (
            name
            for name in reversed(refresh_dirs)
            if self._folder.has(f"{name}/days/_SUCCESS")
        )
        self._latest = next(completed_dirs, None)
        self._days = {
            row.day: row.asDict() for row in self._last("days", _DAYS_SCHEMA).collect()
        }

    def refresh(self, feed_length: int | None = None) -> str:
        """Refresh the dashboard and return the path of the new refresh directory."""
        self._number += 1
        refresh_dir = f"refresh={self._number:012d}"
        path = f"{self._folder.path}/{refresh_dir}"
        # Capture versions before reading rows, so the next refresh picks up any concurrent write.
        versions = {
            day: hashlib.sha256(repr((self.topic, folders)).encode()).hexdigest()
            for day, folders in self.store.comments.partition_versions().items()
        }
        comments = self._of_topic(self.store.comments.read())
        day_index = {
            day: entry
            for day, entry in self._days.items()
            if entry["version"] == versions.get(day)
        }
        changed_days = versions.keys() - day_index.keys()
        stale_days = self._days.keys() - day_index.keys()
        daily_totals = self._write_days(
            _filter_by_days(comments, changed_days), stale_days, path
        )
        for day in changed_days:
            day_index[day] = dict(
                daily_totals.get(day, {}),
                day=day,
                version=versions[day],
                refresh=refresh_dir,
            )

        index_df = create_literal_table(
            self.spark, list(day_index.values()), _DAYS_SCHEMA
        )
        n_users = (
            self.spark.read.schema(_AUTHORS_SCHEMA).parquet(f"{path}/authors").count()
        )
        overall_totals = index_df.agg(
            *sum_columns(*TOTAL_COLUMNS), F.lit(n_users).cast("long").alias("n_users")
        ).fillna(0)
        words = self._of_topic(filter_repeated_words(self.store.words.read()))
        days_desc = _get_days_with_comments(day_index)
        recent_comments = _filter_by_days(comments, days_desc[:2])
        tables = {
            "panels": dashboard.build_summary_panels(overall_totals, words),
            "headline": panels.kpis_from_totals(
                overall_totals.select("*", mean_sentiment_from_totals())
            ),
            "last_seconds": panels.recent_sentiment_per_second(recent_comments),
            "last_minutes": panels.recent_tags_per_minute(recent_comments),
        }
        if feed_length:
            cumulative_counts = accumulate(
                (day_index[day]["n_comments"] for day in days_desc), initial=0
            )
            feed_days = [
                day
                for day, n_newer in zip(days_desc, cumulative_counts)
                if n_newer < feed_length
            ]
            tables["feed"] = panels.feed(_filter_by_days(comments, feed_days)).limit(
                feed_length
            )
        self._write_all(tables, path)
        write_table(index_df, f"{path}/days")
        self._latest, self._days = refresh_dir, day_index
        return path

    def read(self) -> Dashboard:
        """Return all panels and the full feed as of the latest refresh."""
        summary = self._last("panels", _DAILY_TABLE_SCHEMAS["daily_series"])
        feed = self._daily("daily_feed", self._days).orderBy(F.desc("event_time"), "id")
        return Dashboard(summary.union(self._daily("daily_series", self._days)), feed)

    def _write_days(
        self, comments: DataFrame, stale_days: Collection[str], path: str
    ) -> dict:
        """Write the daily tables for ``comments``, update ``authors`` and return totals by day."""
        with cached(
            comments.select(*dashboard.COMMENT_COLUMNS, "event_date")
        ) as comments:
            per_second = dashboard.aggregate_per_second(comments, "event_date")
            feed = panels.select_feed_columns(comments, "event_date")
            daily_authors = comments.select("author", "event_date").distinct()
            tables = {
                "daily_series": dashboard.build_time_series_panels(
                    per_second, "event_date"
                ),
                "daily_feed": feed.orderBy("event_date", F.desc("event_time"), "id"),
                "daily_authors": daily_authors,
            }
            self._write_all(tables, path, "event_date")
            authors = (
                self._last("authors", _AUTHORS_SCHEMA)
                .union(daily_authors.select("author", F.lit(1)))
                .union(
                    self._daily("daily_authors", stale_days).select("author", F.lit(-1))
                )
                .groupBy("author")
                .agg(*sum_columns("n_days"))
            )
            write_table(authors.filter(F.col("n_days") > 0), f"{path}/authors")
            grouped_by_day = per_second.groupBy(
                F.col("event_date").cast("string").alias("day")
            )
            return {
                row.day: row.asDict()
                for row in grouped_by_day.agg(*sum_columns(*TOTAL_COLUMNS)).collect()
            }

    def _write_all(
        self, tables: dict[str, DataFrame], path: str, *partition_by: str
    ) -> None:
        writes = [
            partial(write_table, df, f"{path}/{name}", *partition_by)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def _of_topic(self, df: DataFrame) -> DataFrame:
        return df if self.topic is None else df.filter(F.col("subreddit") == self.topic)

    def _last(self, table_name: str, schema: str) -> DataFrame:
        paths = (
            [f"{self._folder.path}/{self._latest}/{table_name}"] if self._latest else []
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _daily(self, table_name: str, days: Collection[str]) -> DataFrame:
        paths = [
            f"{self._folder.path}/{self._days[day]['refresh']}/{table_name}/event_date={day}"
            for day in _get_days_with_comments(self._days)
            if day in days
        ]
        return self.spark.read.schema(_DAILY_TABLE_SCHEMAS[table_name]).parquet(*paths)


def _get_days_with_comments(day_index: dict[str, dict]) -> list[str]:
    """Return the days on which the topic has comments, newest first."""
    return sorted(
        (day for day, entry in day_index.items() if entry.get("n_comments")),
        reverse=True,
    )


def _filter_by_days(comments: DataFrame, days: Collection[str]) -> DataFrame:
    return comments.filter(F.col("event_date").cast("string").isin(sorted(days)))
