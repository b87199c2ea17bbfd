"""Helpers for building input tables. All comments, users and malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# 2024-03-19 12:00 UTC, the point at which the restart simulations stop the consumer.
NOON_EPOCH_SECONDS = 1710849600

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
TABLE_SCHEMAS = {
    "crawled_comments": {
        "fetch_id": _LONG,
        "id": _TEXT,
        "author": pa.struct({"name": _TEXT}),
        "body": _TEXT,
        "score": _INT,
        "created": pa.float64(),
        "subreddit": pa.struct({"display_name": _TEXT}),
        "submission": pa.struct({"link_flair_text": _TEXT}),
    },
    "bus_messages": {
        "msg_offset": _LONG,
        "msg_time": pa.timestamp("us", "UTC"),
        "payload": pa.binary(),
    },
    "stored_comments": {
        "id": _TEXT,
        "author": _TEXT,
        "body": _TEXT,
        "score": _INT,
        "created": _LONG,
        "subreddit": _TEXT,
        "flair": _TEXT,
        "sentiment_score": pa.float64(),
    },
    "word_partials": {
        "run_id": _LONG,
        "subreddit": _TEXT,
        "ngram": _TEXT,
        "frequency": _INT,
        "mean_sentiment": pa.float32(),
    },
    "comment_labels": {"id": _TEXT, "human_tag": _TEXT},
    "topic_lines": {"line_no": _LONG, "line_text": _TEXT},
    "lexicon": {"word": _TEXT, "valence_t": _INT},
    "modifier_words": {"word": _TEXT, "kind": _TEXT, "weight": pa.float64()},
    "stop_words": {"word": _TEXT, "origin": _TEXT},
}

VALENCES = {
    "good": 19,
    "bad": -25,
    "kind": 24,
    "bomb": -22,
    "meh": 0,
    ":)": 20,
    "naïve": -11,
}
LEXICON = [{"word": word, "valence_t": tenths} for word, tenths in VALENCES.items()]
MODIFIERS = [
    {"word": "very", "kind": "degree", "weight": 0.293},
    {"word": "barely", "kind": "degree", "weight": -0.293},
    {"word": "not", "kind": "negation", "weight": -0.74},
    {"word": "never", "kind": "negation", "weight": -0.74},
    {"word": "isn't", "kind": "negation", "weight": -0.74},
]

EDGE_CASE_TOKENS = (
    "good GOOD good. (bad) bad BAD! :) :( but BUT, not isn't very barely the The a zorp zorp blim"
    ' blim quax dren 42 007 x1 sooo aabbba naïve NAÏVE café ß 😀 привет ?? ??? ! !!!!! ... " \\'
    " www.a.example https://b.example/c?d=1 shop.com/path foo.common www. [deleted]"
).split()
TOKEN_SEPARATORS = [" "] * 12 + [
    "  ",
    "   ",
    "\t",
    "\n",
    "\n\n\n",
    "\r\n",
    "\x0b",
    "\f",
    "\xa0",
    "\u2003",
    "",
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"12",
    b"not json",
    b"\xff\xfe",
    b'{"id": "cut", "subreddit": "news", "created": 17108',
    b'[{"id": "a", "subreddit": "news", "created": 1}]',
    b'{"id": "a", "subreddit": "news", "created": 1} more',
    b'{"id": "a", "created": 1}',
    b'{"ID": "a", "subreddit": "news", "created": 1}',
    b'{"id": "a", "subreddit": "news", "created": "1"}',
    b'{"id": "a", "subreddit": "news", "created": 1.0}',
    b'{"id": "a", "subreddit": "news", "created": -1}',
    b'{"id": "a", "subreddit": "news", "created": 1710849600000}',
]
EDGE_CASE_PAYLOADS = [
    b'{"id": 7, "subreddit": "news", "created": 0, "flair": [1, true], "score": "3"}',
    b' {"created":253402300799,"subreddit":"news","id":"z","score":99999999999} ',
    b'{"id": "y", "subreddit": "news", "created": 2147483648, "body": "bad", "body": "good"}',
    b'{"id": "x", "subreddit": "news", "created": 5, "body": "good \xff", "more": {"id": "no"}}',
]


def make_comment(id: str, created: int = NOON_EPOCH_SECONDS, **fields: object) -> dict:
    """Build a comment. The topic is ``news`` unless overridden in ``fields``."""
    return {"id": id, "created": created, "subreddit": "news", **fields}


def make_raw_message(
    offset: int, payload: bytes | None, sent: float = NOON_EPOCH_SECONDS
) -> dict:
    """Build a ``bus_messages`` row with the given payload."""
    return {
        "msg_offset": offset,
        "msg_time": datetime.fromtimestamp(sent, UTC),
        "payload": payload,
    }


def make_message(
    offset: int, id: str, sent: float = NOON_EPOCH_SECONDS, **fields: object
) -> dict:
    """Build a ``bus_messages`` row whose payload is a well-formed JSON comment."""
    return make_raw_message(
        offset, json.dumps(make_comment(id, **fields)).encode(), sent
    )


def make_crawl_row(fetch_id: int, id: str, **fields: object) -> dict:
    """Build a ``crawled_comments`` row. A null author, subreddit or flair produces a null struct."""
    row = make_comment(id, **fields)

    def to_struct(key: str, field: str) -> dict | None:
        return None if row.get(field) is None else {key: row[field]}

    return row | {
        "fetch_id": fetch_id,
        "author": to_struct("name", "author"),
        "subreddit": to_struct("display_name", "subreddit"),
        "submission": to_struct("link_flair_text", "flair"),
    }


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table. Missing values are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def columns(spark: SparkSession, column_names: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and space-separated column names."""
    records = [dict(zip(column_names.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def write(
    output_dir: Path, rows_by_table: Mapping[str, list[dict]], base: str | None = None
) -> str:
    """Write every input table as Parquet, prepending the rows from the ``base`` directory if set."""
    for table_name in TABLE_SCHEMAS:
        table = _to_arrow_table(table_name, rows_by_table.get(table_name, []))
        if base:
            base_table = pq.read_table(f"{base}/{table_name}.parquet")
            table = pa.concat_tables([base_table, table.cast(base_table.schema)])
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def make_edge_case_text(rng: random.Random, token_limit: int = 14) -> str:
    """Generate random text from edge-case tokens and separators."""
    n_tokens = rng.randrange(token_limit)
    return "".join(
        rng.choice(EDGE_CASE_TOKENS) + rng.choice(TOKEN_SEPARATORS)
        for _ in range(n_tokens)
    )


def _make_skewed_comment(rng: random.Random, id: str, created: int) -> dict:
    """Build a random comment, skewed so one topic, author and body each cover about a third of rows."""
    choice = rng.choice
    return make_comment(
        id,
        created,
        author=choice(["bot", choice([None, "", "Bot", "é"]), f"u{rng.randrange(25)}"]),
        body=choice(
            [
                "bad zorp blim",
                make_edge_case_text(rng),
                choice([None, make_edge_case_text(rng, 60)]),
            ]
        ),
        score=choice([None, -3, 0, 1, 1, 7, 2**31 - 1, -(2**31)]),
        subreddit=choice(
            ["news", choice(["News", "", "é", "😀"]), f"t{rng.randrange(9)}"]
        ),
        flair=choice([None, "", " ", "Meta", "meta"]),
    )


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build skewed rows with nulls, ties, duplicates and bad data that still meet table constraints."""
    rng = random.Random(7)
    start = NOON_EPOCH_SECONDS - 5 * 86400
    scores = [None, 0.0, 0.05, -0.05, 0.0499, -0.0499, 1.0, -1.0, 0.5, 0.5, -0.25]
    stored_rows = [
        _make_skewed_comment(
            rng, f"odd{n // 2}", start + 600 * rng.randrange(300) + n % 2
        )
        | {"sentiment_score": rng.choice(scores)}
        for n in range(1200)
    ]
    stored_rows.append(
        make_comment(
            "long", start, body=make_edge_case_text(rng, 5000), subreddit="unscored"
        )
    )

    def make_incoming_comment(n: int) -> dict:
        return _make_skewed_comment(rng, f"odd{n}", NOON_EPOCH_SECONDS + 37 * n - 4000)

    incoming_rows = [
        make_incoming_comment(rng.choice([0, *rng.sample(range(250), 2)]))
        for _ in range(900)
    ]
    incoming_rows += [
        _make_skewed_comment(rng, row["id"], row["created"]) for row in stored_rows[:40]
    ]
    payloads = [
        json.dumps(row, ensure_ascii=rng.random() < 0.5).encode()
        for row in incoming_rows
    ]
    payloads += MALFORMED_PAYLOADS + EDGE_CASE_PAYLOADS
    offsets = rng.sample(range(-1000, 300_000), len(payloads))
    timestamps = [
        None,
        0.0,
        0.999,
        253402300799.0,
        *[NOON_EPOCH_SECONDS + step / 2 for step in range(12)],
    ]
    crawl_rows = [
        make_crawl_row(
            -n, **make_incoming_comment(n % 150) | {"created": rng.choice(timestamps)}
        )
        for n in range(1, 500)
    ]
    return {
        "stored_comments": stored_rows,
        "bus_messages": [
            make_raw_message(
                offset, payload, NOON_EPOCH_SECONDS + rng.randrange(-20, 20) * 150.25
            )
            for offset, payload in zip(offsets, payloads, strict=True)
        ],
        "crawled_comments": crawl_rows
        + crawl_rows[:1] * 250
        + [make_crawl_row(-500, "lost", subreddit=None)],
        "word_partials": [
            {
                "run_id": -run,
                "subreddit": f"t{run % 2}",
                "ngram": word,
                "frequency": rng.choice([None, 2, 2, 2**31 - 1]),
                "mean_sentiment": rng.choice(scores),
            }
            for run in range(1, 9)
            for word in ("zorp", "Zorp", "", "é", "blim")
        ],
        "comment_labels": [
            {
                "id": f"odd{n}",
                "human_tag": rng.choice([None, "positive", "neutral", "negative"]),
            }
            for n in range(550, 650)
        ],
        "topic_lines": [
            {"line_no": -n, "line_text": text}
            for n, text in enumerate(
                ["É", "t1", "t1 ", "silent", "\tNEWS\r", " \t", ""], start=1
            )
        ],
        "lexicon": [
            {"word": "zorp", "valence_t": 0},
            {"word": "привет", "valence_t": 12},
        ],
        "stop_words": [
            {"word": "dren", "origin": origin} for origin in ("standard", "custom")
        ],
    }
