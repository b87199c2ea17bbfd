"""End-to-end CLI tests, from synthetic crawl data to the dashboard."""

import shlex
import time
from unittest.mock import Mock

import pytest

from tests import tables
from tests.comparing import collect_sorted_rows
from tests.tables import NOON_EPOCH_SECONDS, make_comment, make_crawl_row
from threadpulse.cli import main
from threadpulse.cli.commands import LIVE_BUS_TABLES, LIVE_COMMENT_TABLES
from threadpulse.sources.store import Store
from threadpulse.streaming import aggregates, sequences


@pytest.fixture
def run(spark, tmp_path, topic_file, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""
    crawl_rows = [
        make_crawl_row(1, "a", author="u", body="not good lol", subreddit="News"),
        make_crawl_row(
            2, "b", author="v", body="the good", created=NOON_EPOCH_SECONDS + 1.5
        ),
        make_crawl_row(3, "c", body="bad", subreddit="sport"),
        make_crawl_row(4, "d", body="bad", subreddit="unlisted"),
    ]
    rows_by_table = {
        "crawled_comments": crawl_rows,
        "stored_comments": [make_comment("old", 0, body="bad bad")],
        "bus_messages": [
            tables.make_message(1, "new", body="bad"),
            tables.make_raw_message(2, b"{}"),
        ],
        "lexicon": tables.LEXICON,
        "modifier_words": tables.MODIFIERS,
    }
    tables.write(tmp_path, rows_by_table)

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
        return capsys.readouterr().out.strip()

    return run_command


def test_crawl_to_dashboard_end_to_end(spark, tmp_path, run):
    run("publish --crawl @crawled_comments.parquet --topics @topics.txt --bus @bus")
    stdout = run(
        "consume --bus @bus --topics @topics.txt --store @store --lexicon @lexicon.parquet"
        " --scorer full --echo --mirror json path=@mirror/{table}"
    )
    assert spark.read.json(f"{tmp_path}/mirror/comments").count() == 3
    assert "not good lol" in stdout
    output_dir = run(
        "dashboard --store @store --topic ' News' --feed-length 1 --output @dashboard"
    )
    panels = spark.read.parquet(f"{output_dir}/panels").filter(
        "panel IN ('kpi', 'tags', 'words')"
    )
    assert dict(collect_sorted_rows(panels, "item", "n")) == {
        "comments": 2,
        "users": 2,
        "positive": 1,
        "neutral": 0,
        "negative": 1,
        "good": 2,
    }
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/feed"), "id") == [
        ("b",)
    ]


def test_consume_without_lexicon_option_handles_negation(spark, tmp_path, run):
    run("publish --crawl @crawled_comments.parquet --topics @topics.txt --bus @bus")
    run("consume --bus @bus --topics @topics.txt --store @store")
    tags = collect_sorted_rows(
        Store(spark, str(tmp_path / "store")).comments.read(), "body", "sentiment_tag"
    )
    assert tags == [
        ("bad", "negative"),
        ("not good lol", "negative"),
        ("the good", "positive"),
    ]


def test_store_maintenance_commands(spark, tmp_path, run):
    run("load --store @store --comments @stored_comments.parquet")
    run(
        "merge --store @store --messages @bus_messages.parquet --topics @topics.txt"
        " --lexicon @lexicon.parquet"
    )
    run(
        "rescore --store @store --lexicon @lexicon.parquet --scorer context"
        " --modifiers @modifier_words.parquet"
    )
    run("tokenize --store @store")
    run("recount --store @store")
    assert len(run("compact --store @store").splitlines()) == 3
    store = Store(spark, str(tmp_path / "store"))
    assert collect_sorted_rows(
        store.comments.read(), "id", "sentiment_tag", "ng2_body"
    ) == [
        ("new", "negative", []),
        ("old", "negative", ["bad bad"]),
    ]
    assert collect_sorted_rows(store.words.read(), "ngram", "frequency") == [("bad", 3)]


def test_live_tables_read_bus_and_comment_sources(spark, tmp_path, run):
    run("publish --crawl @crawled_comments.parquet --topics @topics.txt --bus @bus")
    run(
        "live feed --bus @bus --topics @topics.txt --lexicon @lexicon.parquet --output @feed"
    )
    feed = sequences.LiveFeed(spark, tmp_path / "feed", None, None).read()
    assert collect_sorted_rows(feed, "place", "id") == [(1, "b"), (1, "c"), (2, "a")]
    run("live headlines --comments @stored_* --output @headlines")
    summaries = aggregates.TopicSummaries(spark, tmp_path / "headlines").read()
    assert collect_sorted_rows(summaries, "subreddit", "n_comments") == [("news", 1)]


@pytest.mark.parametrize("table", LIVE_COMMENT_TABLES | LIVE_BUS_TABLES)
def test_live_table_starts_on_empty_source(tmp_path, run, table):
    (tmp_path / "source").mkdir()
    run(
        f"live {table} --bus @source --comments @source --topics @topics.txt --output @out"
        " --lexicon @lexicon.parquet --stop-words @stop_words.parquet --late-limit '1 day'"
    )
    assert (tmp_path / "out" / "checkpoint" / "metadata").exists()


def test_dashboard_refreshes_from_parquet_tables_until_interrupted(
    spark, tmp_path, run, monkeypatch
):
    mock_sleep = Mock(side_effect=[None, KeyboardInterrupt])
    monkeypatch.setattr(
        "threadpulse.cli.commands.time", Mock(time_ns=time.time_ns, sleep=mock_sleep)
    )
    with pytest.raises(KeyboardInterrupt):
        run(
            "dashboard --comments @stored_comments.parquet --words @word_partials.parquet"
            " --pause 1 --output @dashboard"
        )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/dashboard/*/feed"), "id")
        == [("old",)] * 2
    )


def test_publish_with_checkpoint_is_idempotent(spark, tmp_path, run):
    for _ in range(2):
        run(
            "publish --crawl @crawled_* --topics @topics.txt --bus @bus --checkpoint @progress"
        )
    assert spark.read.parquet(str(tmp_path / "bus")).count() == 3


def test_quarantine_reports_rejection_reasons(run):
    assert "no_id" in run(
        "quarantine --messages @bus_messages.parquet --output @sorted"
    )


def test_rejects_empty_topic_list_before_reading_bus(tmp_path, run, capsys):
    (tmp_path / "blank.txt").write_text(" \n\n")
    with pytest.raises(SystemExit):
        run(
            "consume --bus @bus --topics @blank.txt --store @store --lexicon @lexicon.parquet"
        )
    assert "lists no topic" in capsys.readouterr().err
    assert not (tmp_path / "store").exists()
