"""Tests for encoding, decoding and the message bus. The malformed payloads are synthetic."""

import json

from tests import tables
from tests.comparing import get_physical_plan, collect_sorted_rows
from threadpulse.jobs import producer
from threadpulse.jobs.quarantine import route_messages
from threadpulse.operators.messages import (
    FIELDS,
    decode,
    get_latest_versions,
    filter_valid_messages,
)
from threadpulse.plans import sql_parts as sql
from threadpulse.sources.bus import FolderBus, KafkaBus, open_bus, stream_folder
from threadpulse.sources.dataset import SCHEMAS
from threadpulse.sources.topics import read_topics
from threadpulse.streaming.runner import await_termination

# (payload, expected non-null fields, expected rejection reason)
DECODE_CASES = [
    (None, {}, "empty"),
    (b"", {}, "empty"),
    (b" ", {}, "not_object"),
    (b"null", {}, "not_object"),
    (b'"text"', {}, "not_object"),
    (b'[{"id": "a"}]', {}, "not_object"),
    (b'{"id": "a", "body": "cut', {}, "not_object"),
    (b'{"id": "a"} junk', {}, "not_object"),
    (b'{"id": "a"}{"id": "b"}', {}, "not_object"),
    (b'{"id": "a"}, {"id": "b"}', {}, "not_object"),
    (b'{"id": "a"}, null]', {}, "not_object"),
    (b'{"id": "a",}', {}, "not_object"),
    (b"{'id': 'a'}", {}, "not_object"),
    (b'{"id": "a", "score": NaN}', {}, "not_object"),
    (b"{}", {}, "no_id"),
    (b'{"Id": "a", "more": {"id": "b"}}', {}, "no_id"),
    (b'{"id": "a", "id": null}', {}, "no_id"),
    (b'{"id": "\\u00e9\\n\xff"}', {"id": "é\n�"}, "no_subreddit"),
    (b'{"id": 1}', {"id": "1"}, "no_subreddit"),
    (b'{"flair": { "a" : [1, true] }}', {"flair": '{"a":[1,true]}'}, "no_id"),
    (b'{"score": 2147483647}', {"score": 2**31 - 1}, "no_id"),
    (b'{"created": 9223372036854775807}', {"created": 2**63 - 1}, "no_id"),
    (b'{"score": {"a": 1, "a": 2}, "author": "u"}', {"author": "u"}, "no_id"),
    (b'{"score": 1e999, "author": "u"}', {"author": "u"}, "no_id"),
    (b'{"score": 2147483648, "created": 9223372036854775808}', {}, "no_id"),
    (b'{"score": "1", "created": 1.0, "body": false}', {"body": "false"}, "no_id"),
    (b'{"score": [1], "created": 1e3, "author": "u"}', {"author": "u"}, "no_id"),
    (b'{"score": 1, "score": "x"}', {}, "no_id"),
    (b'{"id": "", "subreddit": ""}', {"id": "", "subreddit": ""}, "bad_created"),
    (
        b'{"id": "", "subreddit": "", "created": 0}',
        {"id": "", "subreddit": "", "created": 0},
        None,
    ),
]


def create_messages_df(spark, payloads):
    rows = [
        tables.make_raw_message(offset, payload)
        for offset, payload in enumerate(payloads)
    ]
    return tables.create_df(spark, "bus_messages", rows)


def test_decode_tolerates_malformed_payloads_and_keeps_valid_fields(spark):
    decoded = (
        decode(create_messages_df(spark, [case[0] for case in DECODE_CASES]))
        .orderBy("msg_offset")
        .collect()
    )
    for row, (payload, fields, reason) in zip(decoded, DECODE_CASES, strict=True):
        actual_fields = {name: row[name] for name in FIELDS if row[name] is not None}
        assert (actual_fields, row.reason) == (fields, reason), payload


def test_payload_is_parsed_and_cast_once(spark, odd_dir):
    messages_df = spark.read.parquet(f"{odd_dir}/bus_messages.parquet")
    plan = get_physical_plan(filter_valid_messages(messages_df).filter("score > 1"))
    assert (plan.count("from_json"), plan.count("= BIGINT")) == (1, 2)


def test_deduplication_keeps_entire_row_with_highest_offset(spark):
    rows = [
        tables.make_message(2, "a", sent=1, body=None),
        tables.make_message(1, "a", sent=2, body="old", author="u"),
        tables.make_message(3, "a", created=5, body="other comment"),
    ]
    latest_df = get_latest_versions(
        filter_valid_messages(tables.create_df(spark, "bus_messages", rows))
    )
    assert collect_sorted_rows(latest_df, "msg_offset", "author", "body") == [
        (2, None, None),
        (3, None, "other comment"),
    ]


def test_routing_quarantines_raw_payloads_and_accepts_valid_messages(spark, tmp_path):
    malformed = tables.MALFORMED_PAYLOADS
    valid = tables.EDGE_CASE_PAYLOADS
    routed = route_messages(
        create_messages_df(spark, malformed + valid), str(tmp_path / "sorted")
    )
    assert collect_sorted_rows(routed.quarantined, "msg_offset", "payload") == list(
        enumerate(malformed)
    )
    assert collect_sorted_rows(routed.accepted, "id") == [
        ("7",),
        ("x",),
        ("y",),
        ("z",),
    ]


def test_streaming_producer_publishes_each_crawled_file_once(
    spark, tmp_path, topic_file
):
    crawl_path = str(tmp_path / "crawl")
    bus = FolderBus(spark, str(tmp_path / "bus"))
    for fetch_id in (1, 2):
        crawl_rows = [tables.make_crawl_row(fetch_id, "a", subreddit="NEWS")]
        tables.create_df(spark, "crawled_comments", crawl_rows).write.mode(
            "append"
        ).parquet(crawl_path)
        stream = stream_folder(spark, crawl_path, SCHEMAS["crawled_comments"])
        await_termination(
            producer.start_publishing(
                stream, topic_file, bus, str(tmp_path / "progress")
            )
        )
    assert collect_sorted_rows(bus.read(), "msg_offset") == [(1,), (2,)]


def test_topic_lines_are_stripped_and_lower_cased(spark, topic_file):
    assert collect_sorted_rows(read_topics(spark, topic_file)) == [
        ("news", 2),
        ("sport", 1),
    ]


def test_kafka_url_is_parsed_into_connector_options(spark):
    options = open_bus(spark, "kafka://one:9092,two:9092/talk", 500).read_options(
        "latest"
    )
    assert options.items() >= {
        ("kafka.bootstrap.servers", "one:9092,two:9092"),
        ("subscribe", "talk"),
        ("startingOffsets", "latest"),
        ("failOnDataLoss", "false"),
        ("maxOffsetsPerTrigger", "500"),
    }
    assert open_bus(spark, "kafka://one:9092").topic == "comments"


def test_kafka_records_preserve_comment_version_order(spark):
    rows = [(3, "a", b"third"), (1, "a", b"first"), (2, "a", b"second")]
    records_df = KafkaBus.to_records(
        tables.columns(spark, "msg_offset key payload", rows)
    )
    assert [row.value for row in records_df.collect()] == [
        b"first",
        b"second",
        b"third",
    ]
    consumed_df = records_df.selectExpr(
        "*", "1L AS offset", "now() AS timestamp", "0 AS partition"
    )
    messages_df = KafkaBus.from_records(consumed_df)
    assert messages_df.dtypes == [
        *create_messages_df(spark, []).dtypes,
        ("partition", "int"),
    ]
