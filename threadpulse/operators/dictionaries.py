"""Lookups and filters backed by word tables such as the lexicon, stop words and topic list.

These tables are usually small enough to inline into the query as literals, so lookups need neither
a shuffle nor a Python worker. Larger tables fall back to a join, with the same results.
"""

from __future__ import annotations

import zlib
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.arrays import evaluate_once, nested_literal
from threadpulse.operators.joins import (
    get_broadcast_limit,
    join_lookup,
    salted_join,
    size_in_bytes,
)

MAX_INLINE_ENTRIES = 20_000
MAX_INLINE_WORDS = 2_000
MAX_INLINE_BYTES = 2 * 2**20


def create_literal_table(
    spark: SparkSession, rows: list[dict], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows that can be read without a Python worker."""
    records = nested_literal(rows, f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))


def _collect_if_small(df: DataFrame, max_rows: int) -> list[dict] | None:
    """Collect ``df``, or return None if it exceeds the row or size limit for inlining."""
    rows = [row.asDict(recursive=True) for row in df.take(max_rows + 1)]
    max_bytes = min(MAX_INLINE_BYTES, get_broadcast_limit(df.sparkSession))
    return rows if len(rows) <= max_rows and len(str(rows)) < max_bytes else None


class Dictionary:
    """Maps each ``word`` in a table to a ``value``. Words must be unique."""

    def __init__(self, table: DataFrame, value: Column):
        self.entries = table.select("word", value.alias("value"))

    @property
    def is_inline(self) -> bool:
        """Whether the entries are inlined into the query, so lookups need no join."""
        return self._buckets is not None

    def look_up(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, an array of the values for ``words``, with null for unknown words."""
        if self._buckets is None:
            return self._look_up_by_join(df, words, output_col)
        hash_table, n_buckets = self._buckets

        def look_up_values(buckets: Column) -> Column:
            return F.transform(
                words, lambda word: buckets[F.crc32(word) % n_buckets][word]
            )

        return df.withColumn(output_col, evaluate_once(hash_table, look_up_values))

    @cached_property
    def _buckets(self) -> tuple[Column, int] | None:
        """The entries bucketed by CRC32 into small maps, as Spark map lookups are linear scans."""
        entries = _collect_if_small(self.entries, MAX_INLINE_ENTRIES)
        if entries is None:
            return None
        n_buckets = len(entries) + 1
        buckets: list[dict] = [{} for _ in range(n_buckets)]
        for entry in entries:
            buckets[zlib.crc32(entry["word"].encode()) % n_buckets][entry["word"]] = (
                entry["value"]
            )
        value_type = self.entries.schema["value"].dataType.simpleString()
        return nested_literal(buckets, f"array<map<string, {value_type}>>"), n_buckets

    @cached_property
    def _size(self) -> int:
        return size_in_bytes(self.entries)

    def _look_up_by_join(
        self, df: DataFrame, words: Column, output_col: str
    ) -> DataFrame:
        """Look up each distinct word array once, then join the values back on the array's hash."""
        keyed = df.withColumn("_words", words)
        keyed = keyed.withColumn("_digest", F.sha2(F.to_json("_words"), 256))
        tokens = (
            keyed.select("_digest", "_words")
            .distinct()
            .select("_digest", F.posexplode("_words").alias("position", "word"))
        )
        values_by_digest = (
            join_lookup(tokens, self.entries, ["word"], "left", self._size)
            .groupBy("_digest")
            .agg(
                F.sort_array(F.collect_list(F.struct("position", "value"))).alias(
                    "_found"
                )
            )
        )
        return (
            salted_join(keyed.drop("_words"), values_by_digest, ["_digest"], "left")
            .withColumn(output_col, F.coalesce("_found.value", F.array()))
            .drop("_digest", "_found")
        )


class WordList:
    """The set of non-null strings in one column of a table."""

    def __init__(self, table: DataFrame, column: str):
        self.words = table.select(F.col(column).alias("word")).dropna()
        self._conditions: dict[str, Column] = {}

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Return the batch or streaming rows whose ``column`` is in the list."""
        if self._inline is None:
            return self._join(df, column, "left_semi")
        return df.filter(self._is_listed(column))

    def drop(self, df: DataFrame, column: str) -> DataFrame:
        """Return the batch or streaming rows whose non-null ``column`` is not in the list."""
        if self._inline is None:
            return self._join(df, column, "left_anti")
        return df.filter(~self._is_listed(column))

    def drop_from_array(
        self, df: DataFrame, words: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, an array of the ``words`` not in the list, preserving their order."""
        if self._inline is not None:
            return df.withColumn(
                output_col, F.filter(words, lambda word: ~word.isin(self._inline))
            )
        membership_lookup = Dictionary(self.words.distinct(), F.lit(True))
        flagged = membership_lookup.look_up(
            df.withColumn(output_col, words), F.col(output_col), "_listed"
        )
        unlisted_words = F.zip_with(
            output_col, "_listed", lambda word, flag: F.when(flag.isNull(), word)
        )
        return flagged.withColumn(output_col, F.array_compact(unlisted_words)).drop(
            "_listed"
        )

    @cached_property
    def _inline(self) -> list[str] | None:
        rows = _collect_if_small(self.words, MAX_INLINE_WORDS)
        return None if rows is None else sorted({row["word"] for row in rows})

    def _is_listed(self, column: str) -> Column:
        """Return the membership predicate, cached because streams reuse it in every micro-batch."""
        if column not in self._conditions:
            self._conditions[column] = F.col(column).isin(self._inline)
        return self._conditions[column]

    @cached_property
    def _size(self) -> int:
        return size_in_bytes(self.words)

    def _join(self, df: DataFrame, column: str, how: str) -> DataFrame:
        joined = join_lookup(df, self.words.toDF(column), [column], how, self._size)
        return joined.select(df.columns)
