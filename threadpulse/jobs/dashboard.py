"""Compute the data for all dashboard panels in one refresh, independent of the front end."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.counts import n_comments, count_distinct_users, sum_columns
from threadpulse.functions.sentiment import (
    TAGS,
    mean_sentiment_from_totals,
    aggregate_score_totals,
    count_tags,
)
from threadpulse.functions.times import (
    SECONDS_PER_MINUTE,
    period_number,
    format_utc_timestamp,
)
from threadpulse.operators import panels
from threadpulse.session import materialize, run_concurrently
from threadpulse.sources.files import write_table

COMMENT_COLUMNS = ("id", "author", "body", "created", "sentiment_score")
WORD_COLUMNS = ("ngram", "frequency", "mean_sentiment")

_TAG_COUNT_COLUMNS = tuple(f"n_{tag}" for tag in TAGS)
TOTAL_COLUMNS = ("n_comments", "n_scored", "score_sum", *_TAG_COUNT_COLUMNS)


class Dashboard(NamedTuple):
    """``panels`` has a row per ``panel`` and ``item``; ``feed`` has the comments, newest first."""

    panels: DataFrame
    feed: DataFrame

    def write(self, output_dir: str) -> Dashboard:
        """Write both DataFrames under ``output_dir`` and return the written tables."""
        write_tasks = [
            partial(write_table, df, f"{output_dir}/{name}")
            for name, df in self._asdict().items()
        ]
        return Dashboard(*run_concurrently(self.feed.sparkSession, write_tasks))


def refresh(
    comments: DataFrame, word_table: DataFrame, feed_length: int | None = None
) -> Dashboard:
    """Build the dashboard from a comments table and a word table, either of which may be empty.

    The feed is unlimited unless ``feed_length`` is given. Fails fast if a table is unreadable
    or is missing a required column.
    """
    _check_readable(comments, COMMENT_COLUMNS, "comments table")
    _check_readable(word_table, WORD_COLUMNS, "word table")
    per_second_df = materialize(aggregate_per_second(comments))
    totals_df = per_second_df.agg(*sum_columns(*TOTAL_COLUMNS)).fillna(0)
    totals_df = totals_df.withColumn(
        "n_users", comments.agg(count_distinct_users()).scalar()
    )
    panels_df = build_summary_panels(totals_df, word_table).union(
        build_time_series_panels(per_second_df)
    )
    feed = panels.feed(comments)
    return Dashboard(panels_df, feed.limit(feed_length) if feed_length else feed)


def _check_readable(
    df: DataFrame, required_cols: tuple[str, ...], table_name: str
) -> None:
    missing_cols = [column for column in required_cols if column not in df.columns]
    if missing_cols:
        raise ValueError(
            f"the {table_name} lacks the columns {', '.join(missing_cols)}"
        )
    # Read one file directly, since df.take(1) could trigger the shuffle that merges the table's writes.
    sample_file = next(
        (path for path in df.inputFiles() if path.endswith(".parquet")), None
    )
    if sample_file:
        df.sparkSession.read.parquet(sample_file).take(1)


def aggregate_per_second(comments: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``TOTAL_COLUMNS`` per second, the input to all panels except users and words."""
    return comments.groupBy("created", *group_cols).agg(
        n_comments(), *aggregate_score_totals(), *count_tags()
    )


def build_summary_panels(totals_df: DataFrame, word_table: DataFrame) -> DataFrame:
    """Build the "kpi", "tags" and "words" panels, given one row of ``TOTAL_COLUMNS`` and ``n_users``."""
    metrics = F.array(
        _build_panel_item(
            "kpi", F.lit("comments"), "n_comments", mean_sentiment_from_totals()
        ),
        _build_panel_item("kpi", F.lit("users"), "n_users"),
        *[_build_panel_item("tags", F.lit(tag), f"n_{tag}") for tag in TAGS],
    )
    top_words_df = panels.top_words(word_table).select(
        _build_panel_item("words", F.col("ngram"), "frequency", F.col("mean_sentiment"))
    )
    return totals_df.select(F.inline(metrics)).union(top_words_df.select("item.*"))


def build_time_series_panels(per_second_df: DataFrame, *group_cols: str) -> DataFrame:
    """Build the per-second and per-minute time series panels."""
    minute_start = (
        period_number("created", SECONDS_PER_MINUTE) * SECONDS_PER_MINUTE
    ).alias("created")
    per_minute_df = per_second_df.groupBy(minute_start, *group_cols).agg(
        *sum_columns(*_TAG_COUNT_COLUMNS)
    )
    time_label = format_utc_timestamp("created")
    minute_items = F.array(
        *[_build_panel_item(f"minute_{tag}", time_label, f"n_{tag}") for tag in TAGS]
    )
    second_items_df = per_second_df.select(
        _build_panel_item(
            "second", time_label, "n_comments", mean_sentiment_from_totals()
        ),
        *group_cols,
    )
    per_minute_df = per_minute_df.select(F.inline(minute_items), *group_cols).filter(
        F.col("n") > 0
    )
    return second_items_df.select("item.*", *group_cols).union(per_minute_df)


def _build_panel_item(
    panel: str, item: Column, count_col: str, mean: Column | None = None
) -> Column:
    return F.struct(
        F.lit(panel).alias("panel"),
        item.alias("item"),
        F.col(count_col).alias("n"),
        F.lit(mean).cast("double").alias("mean_sentiment"),
    ).alias("item")
