"""Tests for consumer behavior across stops, failures and restarts."""

import dataclasses
import os
import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests import tables
from tests.comparing import collect_sorted_rows
from tests.tables import make_message
from threadpulse.sources.bus import FolderBus
from threadpulse.sources.files import Folder
from threadpulse.sources.mirror import DatabaseMirror
from threadpulse.sources.store import Store
from threadpulse.streaming.consumer import Consumer


@pytest.fixture
def consumer(spark, tmp_path, topic_file, scorer, stop_words):
    bus = FolderBus(spark, str(tmp_path / "bus"))
    store = Store(spark, str(tmp_path / "store"))
    return Consumer(bus, topic_file, store, scorer, stop_words)


def publish_messages(consumer, *messages):
    consumer.bus.publish(
        tables.create_df(consumer.bus.spark, "bus_messages", messages).coalesce(1)
    )


def read_store_contents(consumer):
    store = consumer.store
    comments = store.comments.read()
    words = store.words.read()
    return collect_sorted_rows(comments, "id", "sentiment_tag"), collect_sorted_rows(
        words, "ngram", "frequency"
    )


def test_restart_resumes_from_checkpoint(consumer):
    publish_messages(
        consumer,
        make_message(5, "a", body="good zorp"),
        make_message(6, "b", body="good"),
        make_message(7, "unlisted", subreddit="News", body="good"),
        tables.make_raw_message(9, b"not json"),
    )
    consumer.run()
    publish_messages(
        consumer,
        make_message(1, "a", body="bad zorp"),
        make_message(20, "b", body="the bad"),
    )
    expected = [("a", "positive"), ("b", "negative")], [
        ("bad", 2),
        ("good", 2),
        ("zorp", 2),
    ]
    for _ in range(2):
        consumer.run()
        assert read_store_contents(consumer) == expected


def test_sink_failure_stops_all_outputs_and_retry_does_not_double_count(
    consumer, monkeypatch
):
    consumer.outputs = ("comments", "words", "traffic")
    publish_messages(consumer, make_message(1, "a", body="good"))

    def failing_upsert(rows, write_id):
        raise OSError("disk lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk lost"
    ):
        patch.setattr(consumer.store.traffic, "upsert", failing_upsert)
        consumer.run()
    assert consumer.bus.spark.streams.active == []
    consumer.run()
    assert read_store_contents(consumer) == ([("a", "positive")], [("good", 1)])
    assert collect_sorted_rows(consumer.store.traffic.read()) == [("news", 1)]


@pytest.mark.parametrize("history", [[], [make_message(1, "old")]])
def test_start_from_latest_skips_backlog_on_first_run_only(consumer, history):
    consumer.start_from = "latest"
    if history:
        publish_messages(consumer, *history)
    consumer.run()
    publish_messages(consumer, make_message(2, "while stopped", created=0))
    assert collect_sorted_rows(consumer.run().comments.read(), "id") == [
        ("while stopped",)
    ]


def test_crash_after_skipping_backlog_causes_no_data_loss(consumer):
    consumer.start_from = "latest"
    consumer.store.create()
    publish_messages(consumer, make_message(1, "old"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write_text", Mock(side_effect=OSError("crashed")))
        with pytest.raises(OSError, match="crashed"):
            consumer.run()
    publish_messages(consumer, make_message(2, "after the crash"))
    assert collect_sorted_rows(consumer.run().comments.read(), "id") == [
        ("after the crash",)
    ]


def test_consumes_file_with_old_modification_time(consumer):
    publish_messages(consumer, make_message(1, "recent"))
    consumer.run()
    existing_files = set(Path(consumer.bus.path).iterdir())
    publish_messages(consumer, make_message(2, "restored"))
    for file in set(Path(consumer.bus.path).iterdir()) - existing_files:
        os.utime(file, (time.time() - 30 * 86400,) * 2)
    assert collect_sorted_rows(consumer.run().comments.read(), "id") == [
        ("recent",),
        ("restored",),
    ]


def test_running_consumer_writes_new_messages_to_store_and_console(consumer, capsys):
    consumer.outputs = ("comments", "console")
    query = consumer.start("100 milliseconds")
    try:
        publish_messages(consumer, make_message(1, "a", body="good news"))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert read_store_contents(consumer) == ([("a", "positive")], [])
    assert "good news" in capsys.readouterr().out


def test_run_preserves_session_config(spark, consumer):
    original_conf = spark.conf.getAll
    consumer.run()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "mistake", [{"outputs": ()}, {"outputs": ("x",)}, {"start_from": "now"}]
)
def test_rejects_invalid_options(consumer, mistake):
    with pytest.raises(ValueError):
        dataclasses.replace(consumer, **mistake)


def test_mirror_receives_current_rows_for_keys_in_batch(spark, consumer, tmp_path):
    publish_messages(
        consumer,
        make_message(5, "a", body="good zorp"),
        make_message(6, "b", body="blim blim"),
    )
    consumer.run()
    consumer.mirror = DatabaseMirror("orc", {"path": f"{tmp_path}/mirror/{{table}}"})
    publish_messages(consumer, make_message(1, "a", body="zorp once"))
    consumer.run()
    comments = spark.read.orc(f"{tmp_path}/mirror/comments")
    assert collect_sorted_rows(comments, "id", "body", "sentiment_tag") == [
        ("a", "good zorp", "positive")
    ]
    assert collect_sorted_rows(spark.read.orc(f"{tmp_path}/mirror/words")) == [
        ("news", "zorp", 2, 0.2202)
    ]
