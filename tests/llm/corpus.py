"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key _key digest _digest _place _source data _found _item _salt _stays words hash count"
    " weight set_id _column0 first_id dotted.name"
).split()


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    syllables = "an be co du é fi gu ha ir jo ku lö me ñu or pa".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls, empty and very long texts, duplicate rows and ids, unusual characters."""
    return [
        (9000, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (None, None),
        (None, generate_text(9004, 90)),
        (None, generate_text(9005, 90)),
        (9005, generate_text(9005, 90)),
        (9006, generate_text(9006, 90)),
        (9006, generate_text(9006, 90)),
        (9006, generate_text(9007, 90)),
        (-5, "x"),
        (9008, generate_text(9008, 60_000)),
        (9009, "a" * 30_000),
        (9010, "ΟΔΟΣ İ é 中文 😀 it's <|endoftext|> 12.5,\x00  KK"),
    ]


def create_docs_df(spark, rows: list[tuple], n_partitions: int = 3) -> DataFrame:
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.coalesce(n_partitions).checkpoint()


def add_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def conflicting_columns_preserved(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def to_multiset(rows: list, *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)
