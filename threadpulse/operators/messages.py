"""Encode, decode, validate and deduplicate JSON comment messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.times import (
    MAX_EPOCH_SECONDS,
    SECONDS_PER_MINUTE,
    floor_time,
    format_utc_timestamp,
)

FIELDS = ("id", "author", "body", "score", "created", "subreddit", "flair")
COMMENT_KEY = ("id", "created")

# Parse numeric fields as variants to distinguish 12 from "12" and 12.0, and so that a type
# mismatch never fails the whole message.
_WIRE_SCHEMA = (
    "array<struct<id string, author string, body string, score variant, created variant,"
    " subreddit string, flair string>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def flatten_crawled(crawled: DataFrame) -> DataFrame:
    """Flatten nested crawler records into ``fetch_id`` and the seven comment fields."""
    return crawled.select(
        "fetch_id",
        "id",
        F.col("author.name").alias("author"),
        "body",
        "score",
        F.floor("created").alias("created"),
        F.lower("subreddit.display_name").alias("subreddit"),
        F.col("submission.link_flair_text").alias("flair"),
    )


def extract_crawl_timestamps(crawled: DataFrame) -> DataFrame:
    """Return each fetched comment's time as epoch seconds, timestamp, minute and display text."""
    fetches = flatten_crawled(crawled).select("fetch_id", "created").distinct()
    return fetches.select(
        "fetch_id",
        F.col("created").alias("created_second"),
        F.timestamp_seconds("created").alias("event_time"),
        floor_time("created", SECONDS_PER_MINUTE).alias("minute_start"),
        format_utc_timestamp("created").alias("time_text"),
    )


def encode() -> Column:
    """Serialize the seven comment fields as UTF-8 JSON, including null fields."""
    return F.to_json(F.struct(*FIELDS), {"ignoreNullFields": "false"}).cast("binary")


def decode(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` into the seven comment fields and a rejection ``reason`` (null if valid).

    Malformed input never raises. If the payload is not exactly one complete JSON object, all
    seven fields are null. A number with the wrong type or out of range nulls only that field.
    """
    # Spark's parser ignores content after the first value. To detect it, wrap the payload in an
    # array and append a checksum sentinel, which is second only if the payload is a single value.
    payload_text = F.make_valid_utf8(F.col("payload").cast("string"))
    checksum = F.xxhash64("payload").cast("string")
    wrapped_json = F.concat(
        F.lit("["), payload_text, F.lit(',{"id":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(wrapped_json, _WIRE_SCHEMA, _STRICT_JSON_OPTIONS)
    single_record = F.when(F.get("_items", 1)["id"] == checksum, F.get("_items", 0))
    record = F.col("_record")
    fields = {name: record[name] for name in FIELDS}
    fields["score"] = _cast_integer_variant(record["score"], "int")
    fields["created"] = _cast_integer_variant(record["created"], "bigint")
    fields["_is_object"] = record.isNotNull()
    typed_record = F.struct(*[value.alias(name) for name, value in fields.items()])
    # The generator blocks predicate pushdown, so downstream filters never re-parse the payload.
    return (
        messages.withColumn("_items", parsed)
        .withColumn("_record", single_record)
        .select(*messages.drop(*FIELDS).columns, F.inline(F.array(typed_record)))
        .withColumn("reason", _rejection_reason())
        .drop("_is_object")
    )


def _cast_integer_variant(value: Column, data_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def _rejection_reason() -> Column:
    created = F.col("created")
    return (
        F.when(F.coalesce(F.octet_length("payload"), F.lit(0)) == 0, "empty")
        .when(~F.col("_is_object"), "not_object")
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("subreddit").isNull(), "no_subreddit")
        .when(created.isNull() | ~created.between(0, MAX_EPOCH_SECONDS), "bad_created")
    )


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with an id, a topic and a valid creation time."""
    return decode(messages).filter(F.col("reason").isNull()).drop("payload", "reason")


def get_latest_versions(
    messages: DataFrame, *aggregates: Column, key: Sequence[str] = COMMENT_KEY
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``msg_offset``, nulls included.

    Uses an aggregation instead of a window so duplicates are combined before the shuffle.
    Any extra ``aggregates`` are computed over all rows with the same key.
    """
    value_cols = [name for name in messages.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), "msg_offset").alias("_latest")
    deduplicated = messages.groupBy(*key).agg(latest, *aggregates)
    return deduplicated.select(*key, "_latest.*", *deduplicated.columns[len(key) + 1 :])
