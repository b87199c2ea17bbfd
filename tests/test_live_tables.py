"""Micro-batch tests for live tables. Each upsert fails once after publishing and is retried."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import collect_sorted_rows, fetch_sql_rows
from tests.tables import NOON_EPOCH_SECONDS, make_comment, make_message
from threadpulse.operators.context_rules import ContextScorer, PhraseScorer
from threadpulse.operators.dictionaries import WordList
from threadpulse.operators.scoring import LexiconScorer
from threadpulse.plans import sql_parts as sql
from threadpulse.plans.live import stream_closed_minutes
from threadpulse.sources.bus import stream_folder
from threadpulse.sources.dataset import SCHEMAS
from threadpulse.sources.topics import read_topics
from threadpulse.streaming import aggregates, corrections, sequences
from threadpulse.streaming.live_table import UpsertedTable


def feed(table, *rows):
    """Process ``rows`` as one micro-batch and return the updated table contents."""
    schema_name = "bus_messages" if "payload" in rows[0] else "stored_comments"
    source_path = f"{table.folder}/source"
    tables.create_df(table.spark, schema_name, rows).coalesce(1).write.mode(
        "append"
    ).parquet(source_path)
    stream = stream_folder(table.spark, source_path, SCHEMAS[schema_name])
    if isinstance(table, UpsertedTable):
        publish = table.apply

        def publish_and_crash(batch_df, write_id):
            publish(batch_df, write_id)
            raise OSError("crashed")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(table, "apply", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="crashed"):
                table.catch_up(stream)
    return table.catch_up(stream).read()


def test_counts_distinct_authors_across_batches(spark, tmp_path):
    table = aggregates.TopicSummaries(spark, tmp_path)
    result_df = feed(
        table, make_comment("1", author="a", sentiment_score=0.5), make_comment("2")
    )
    assert collect_sorted_rows(result_df) == [("news", 2, 2, 0.5, "positive", 1, 1, 0)]
    next_batch = [
        make_comment("3", author="a", sentiment_score=-1.0),
        make_comment("4"),
        make_comment("5", author=""),
    ]
    assert collect_sorted_rows(feed(table, *next_batch)) == [
        ("news", 5, 3, -0.25, "negative", 1, 3, 1)
    ]


def test_late_comment_updates_its_event_time_window(spark, tmp_path):
    table = aggregates.SentimentPerSecond(spark, tmp_path)
    feed(
        table,
        make_comment("1", 5, sentiment_score=1.0),
        make_comment("2", NOON_EPOCH_SECONDS),
    )
    result_df = feed(table, make_comment("3", 5, sentiment_score=0.0))
    assert collect_sorted_rows(result_df, "n_comments", "mean_sentiment") == [
        (1, None),
        (2, 0.5),
    ]


@pytest.mark.parametrize("kind", ["seconds", "sliding", "words"])
def test_watermark_evicts_old_state_but_keeps_output_rows(
    spark, tmp_path, stop_words, kind
):
    table = {
        "seconds": aggregates.SentimentPerSecond,
        "sliding": aggregates.SlidingSentiment,
        "words": partial(aggregates.DailyTopWords, stop_words=stop_words),
    }[kind](spark, tmp_path, late_limit="1 hour")
    old, new = (
        make_comment("1", time, body="on on")
        for time in (NOON_EPOCH_SECONDS, NOON_EPOCH_SECONDS + 2 * 86400)
    )
    initial_rows = collect_sorted_rows(feed(table, old, new))
    assert collect_sorted_rows(feed(table, old | {"id": "2"})) == initial_rows
    assert (
        spark.read.format("statestore").load(table.checkpoint).count()
        == len(initial_rows) / 2
    )


def test_top_words_are_reranked_across_batches(spark, tmp_path, stop_words):
    table = aggregates.DailyTopWords(spark, tmp_path, stop_words)
    table.COUNT = 1
    assert collect_sorted_rows(
        feed(table, make_comment("1", body="up up up on on")), "ngram"
    ) == [("up",)]
    assert collect_sorted_rows(
        feed(table, make_comment("2", body="on")), "ngram", "frequency"
    ) == [("on", 3)]


def test_late_comment_merges_adjacent_sessions(spark, tmp_path):
    table = sequences.AuthorSessions(spark, tmp_path)

    def feed_and_get_sessions(*times):
        result_df = feed(
            table,
            *[make_comment(str(time), time, author="a") for time in times],
            make_comment("x"),
        )
        session_bounds = [F.unix_seconds(name) for name in ("first_time", "last_time")]
        return collect_sorted_rows(result_df.select(*session_bounds, "n_comments"))

    assert feed_and_get_sessions(0, 3600, 5401) == [
        (0, 0, 1),
        (3600, 3600, 1),
        (5401, 5401, 1),
    ]
    assert feed_and_get_sessions(1800) == [(0, 3600, 3), (5401, 5401, 1)]
    assert feed_and_get_sessions(7) == [(0, 3600, 4), (5401, 5401, 1)]


def test_sessions_span_midnight_and_batches_prune_date_partitions(spark, tmp_path):
    table = sequences.AuthorSessions(spark, tmp_path)
    times = (86_399, 86_400 + 1799, 5 * 86_400)
    result_df = feed(
        table, *[make_comment(str(time), time, author="a") for time in times]
    )
    assert collect_sorted_rows(result_df, "n_comments") == [(1,), (2,)]
    (pruned_file,) = tmp_path.glob("table/**/event_date=1970-01-02/*.parquet")
    content = pruned_file.read_bytes()
    pruned_file.write_text("unreadable, made up for the test")
    feed(table, *[make_comment(f"late{time}", time, author="a") for time in times[::2]])
    pruned_file.write_bytes(content)
    assert collect_sorted_rows(table.read(), "n_comments") == [(2,), (3,)]


def test_correction_does_not_read_stored_rows(spark, tmp_path, scorer):
    table = corrections.MinuteTagCounts(spark, tmp_path, scorer)
    feed(table, *[make_message(n, f"c{n}", body="good") for n in range(50)])
    backups = {file: file.read_bytes() for file in tmp_path.glob("**/*.parquet")}
    for file in backups:
        file.write_text("unreadable, made up for the test")
    feed(
        table,
        *[make_message(100 + n, "c7", body="bad" if n else "good") for n in range(30)],
    )
    for file, content in backups.items():
        file.write_bytes(content)
    assert collect_sorted_rows(table.read(), "n_comments") == [(1,), (49,)]


def test_streaks_reject_multi_partition_bus(spark, tmp_path, scorer):
    messages_df = tables.create_df(
        spark, "bus_messages", [make_message(0, "a"), make_message(1, "b")]
    )
    table = sequences.NegativeStreaks(spark, tmp_path, scorer)
    assert table.prepare(messages_df.withColumn("partition", F.lit(0))).count() == 2
    with pytest.raises(Exception, match="one partition"):
        table.prepare(
            messages_df.withColumn("partition", F.col("msg_offset"))
        ).collect()


def test_tag_counts_apply_edits_and_ignore_stale_versions(spark, tmp_path, scorer):
    table = corrections.MinuteTagCounts(spark, tmp_path, scorer)
    feed(table, make_message(5, "a", body="good"), make_message(6, "b", body="bad"))
    result_df = feed(
        table, make_message(7, "a", body="bad"), make_message(1, "b", body="good")
    )
    assert collect_sorted_rows(result_df, "sentiment_tag", "n_comments") == [
        ("negative", 2)
    ]


def test_deleted_comment_is_retracted_from_word_stats(
    spark, tmp_path, scorer, stop_words
):
    table = corrections.CorrectedWordStats(spark, tmp_path, scorer, stop_words)
    feed(
        table,
        make_message(1, "a", body="good good zorp"),
        make_message(2, "b", body="zorp zorp"),
    )
    result_df = feed(
        table, make_message(3, "a", body=None), make_message(4, "b", body="zorp zorp")
    )
    assert collect_sorted_rows(result_df) == [("zorp", 2, 0.0)]


def run_and_get_state_operators(table):
    """Process one stale message and return the names of the query's stateful operators."""
    source_path = f"{table.folder}/source"
    stale_df = tables.create_df(
        table.spark, "bus_messages", [make_message(0, "a", body="stale stale")]
    )
    stale_df.write.mode("append").parquet(source_path)
    query = table.start(
        stream_folder(table.spark, source_path, SCHEMAS["bus_messages"])
    )
    query.awaitTermination()
    return [operator.operatorName for operator in query.lastProgress.stateOperators]


def test_word_stats_apply_edits_without_python_state_operator(
    spark, tmp_path, scorer, stop_words
):
    table = corrections.CorrectedWordStats(spark, tmp_path, scorer, stop_words)
    feed(table, make_message(1, "a", body="zorp zorp"))
    feed(
        table,
        make_message(5, "a", body="blip blip"),
        make_message(3, "a", body="lost lost"),
    )
    feed(
        table,
        make_message(4, "a", body="late late"),
        make_message(7, "a", body="zorp zorp"),
    )
    assert run_and_get_state_operators(table) == ["stateStoreSave"]
    assert collect_sorted_rows(table.read()) == [("zorp", 2, 0.0)]


def test_live_feed_returns_latest_version_of_most_recent_comments(
    spark, tmp_path, topic_file, scorer
):
    topics = WordList(read_topics(spark, topic_file), "subreddit")
    table = sequences.LiveFeed(spark, tmp_path, topics, scorer)
    table.LENGTH = 2
    feed(table, *[make_message(n, f"c{n}", created=n, body="good") for n in (1, 2, 3)])
    result_df = feed(
        table, *[make_message(n + 3, f"c{n}", created=n, body="bad") for n in (1, 2)]
    )
    assert collect_sorted_rows(result_df, "place", "id", "sentiment_tag") == [
        (1, "c3", "positive"),
        (2, "c2", "negative"),
    ]


def test_streak_spanning_batches_alerts_once(spark, tmp_path, scorer):
    table = sequences.NegativeStreaks(spark, tmp_path, scorer)

    def feed_and_get_alerts(**bodies):
        rows = [
            make_message(int(comment_id[1:]), comment_id, body=body)
            for comment_id, body in bodies.items()
        ]
        return collect_sorted_rows(feed(table, *rows), "first_offset", "alert_offset")

    assert feed_and_get_alerts(m1="bad", m2="bad") == []
    assert feed_and_get_alerts(m4="bad") == [(1, 4)]
    assert feed_and_get_alerts(m5="bad", m6=None, m7="bad", m8="bad", m9="bad") == [
        (1, 4),
        (7, 9),
    ]


def test_finalized_minute_ignores_late_messages(spark, tmp_path):
    table = aggregates.FinalizedMinuteCounts(spark, tmp_path)
    future_message = make_message(2, "b", created=NOON_EPOCH_SECONDS + 10**6)
    assert collect_sorted_rows(feed(table, make_message(1, "a"), future_message)) == []
    watermark_message = make_message(
        4, "c", sent=NOON_EPOCH_SECONDS + 660, created=NOON_EPOCH_SECONDS + 660
    )
    assert collect_sorted_rows(
        feed(table, make_message(3, "a"), watermark_message), "n_messages"
    ) == [(2,)]
    assert collect_sorted_rows(
        feed(table, make_message(5, "late", sent=NOON_EPOCH_SECONDS + 700)),
        "n_messages",
    ) == [(2,)]


def test_finalized_minutes_count_all_on_time_messages(spark, odd_dir):
    bounds = fetch_sql_rows(
        f"""WITH {sql.VALID_MESSAGES}, counted AS (
            SELECT *, max(created) OVER (ORDER BY msg_time) - created <= 600 AS on_time,
                   max(created) OVER () AS newest
            FROM usable WHERE created <= epoch(msg_time) + 60
        )
        SELECT subreddit, created // 60 * 60, count(*) FILTER (on_time), count(*)
        FROM counted WHERE created // 60 * 60 + 660 <= newest GROUP BY 1, 2""",
        odd_dir,
    )
    result_df = stream_closed_minutes(spark, odd_dir)
    rows = collect_sorted_rows(
        result_df.select("subreddit", F.unix_seconds("minute_start"), "n_messages")
    )
    counts = {(topic, minute): count for topic, minute, count in rows}
    assert len(counts) == len(rows) > 0
    for topic, minute, n_on_time, n_total in bounds:
        assert n_on_time <= counts.pop((topic, minute), 0) <= n_total
    assert counts == {}


def test_tag_counts_retract_only_previously_counted_version(
    spark, tmp_path, scorer, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    table = corrections.MinuteTagCounts(spark, tmp_path, scorer)
    feed(
        table,
        make_message(2, "a", body="good"),
        make_message(1, "a", body="bad"),
        make_message(3, "b"),
    )
    feed(
        table,
        make_message(4, "a", body=None),
        *[make_message(5, "a", body="bad")] * 2,
        make_message(6, "b"),
    )
    assert run_and_get_state_operators(table) == ["stateStoreSave"]
    assert collect_sorted_rows(table.read(), "sentiment_tag", "n_comments") == [
        ("negative", 1),
        ("neutral", 1),
    ]


def get_state_size_bytes(table):
    """Return the total size in bytes of the versions in the table's state store."""
    state_df = table.spark.read.format("statestore").load(table.checkpoint)
    return sum(len(row.value[0]) for row in state_df.collect())


@pytest.mark.parametrize("rules", [None, ContextScorer, PhraseScorer])
def test_tag_state_excludes_comment_bodies(spark, tmp_path, scorer, rules):
    if rules:
        lexicon_df = tables.create_df(spark, "lexicon", tables.LEXICON)
        scorer = rules(
            lexicon_df, tables.create_df(spark, "modifier_words", tables.MODIFIERS)
        )
    table = corrections.MinuteTagCounts(spark, tmp_path, scorer)
    feed(table, make_message(1, "a", body="good" + " zorp" * 1000))
    result_df = feed(table, make_message(2, "a", body="bad" + " blip" * 1000))
    assert collect_sorted_rows(result_df, "sentiment_tag", "n_comments") == [
        ("negative", 1)
    ]
    assert 0 < get_state_size_bytes(table) < 200


def test_tag_counts_apply_edits_with_joined_lexicon(spark, tmp_path, nothing_is_small):
    scorer = LexiconScorer(tables.create_df(spark, "lexicon", tables.LEXICON))
    table = corrections.MinuteTagCounts(spark, tmp_path, scorer)
    feed(table, make_message(5, "a", body="good"), make_message(6, "b", body="bad"))
    result_df = feed(
        table, make_message(7, "a", body="bad"), make_message(1, "b", body="good")
    )
    assert collect_sorted_rows(result_df, "sentiment_tag", "n_comments") == [
        ("negative", 2)
    ]


def test_restoring_body_state_as_tag_state_fails_schema_check(spark, tmp_path, scorer):
    body_state_table = corrections.MinuteTagCounts(
        spark, tmp_path, lambda comments_df: scorer(comments_df)
    )
    feed(body_state_table, make_message(1, "a", body="good"))
    with pytest.raises(StreamingQueryException, match="KEY_SCHEMA_NOT_COMPATIBLE"):
        run_and_get_state_operators(
            corrections.MinuteTagCounts(spark, tmp_path, scorer)
        )
    assert collect_sorted_rows(
        body_state_table.read(), "sentiment_tag", "n_comments"
    ) == [("positive", 1)]
