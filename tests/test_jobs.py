"""Tests for batch job output and idempotency."""

from unittest.mock import Mock

import pytest

from tests import tables
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.tables import make_comment, make_message
from threadpulse import session
from threadpulse.jobs.dashboard import refresh
from threadpulse.jobs.word_history import IncrementalWordTotals
from threadpulse.operators.panels import (
    compute_kpis,
    recent_tags_per_minute,
    recent_sentiment_per_second,
)
from threadpulse.operators.words import filter_repeated_words
from threadpulse.plans import dashboard
from threadpulse.sources.dataset import Dataset


def test_failed_incremental_update_recovers_on_next_run(spark, tmp_path, stop_words):
    rows = [
        make_comment(comment_id, body="zorp zorp", sentiment_score=0.5)
        for comment_id in "ab"
    ]
    totals = IncrementalWordTotals(spark, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(totals.table, "upsert", Mock(side_effect=OSError("crashed")))
        with pytest.raises(OSError):
            totals.add_comments(
                tables.create_df(spark, "stored_comments", rows[:1]), stop_words
            )
    totals.add_comments(tables.create_df(spark, "stored_comments", rows), stop_words)
    assert collect_sorted_rows(totals.read(), "ngram", "frequency") == [("zorp", 4)]


def test_dashboard_feed_and_series_are_sorted_newest_first(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    feed = refresh(dataset.comments, dataset.table("word_partials")).feed
    assert feed.count() == dataset.comments.count()
    for series in (feed, dashboard.sentiment_per_second(spark, odd_dir)):
        event_times = [row.event_time for row in series.collect()]
        assert event_times == sorted(event_times, reverse=True)


@pytest.mark.parametrize(
    ("mean", "shown", "tag"),
    [(0.125, 0.12, "positive"), (-0.375, -0.38, "negative"), (0.048, 0.05, "neutral")],
)
def test_kpis_round_half_to_even_and_tag_unrounded_mean(spark, mean, shown, tag):
    comments = tables.create_df(
        spark, "stored_comments", [make_comment("a", sentiment_score=mean)]
    )
    assert collect_sorted_rows(
        compute_kpis(comments), "shown_score", "overall_tag"
    ) == [(shown, tag)]


@pytest.mark.parametrize(
    "panel",
    [dashboard.kpi_card, dashboard.tag_distribution, dashboard.trailing_minutes],
)
def test_non_text_panels_prune_body_column(spark, odd_dir, panel):
    assert "body" not in get_physical_plan(panel(spark, odd_dir))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.new_scratch_path(spark, "x").startswith(f"{checkpoint_dir}/x-")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(spark)
