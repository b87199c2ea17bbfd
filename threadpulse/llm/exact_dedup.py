"""Exact deduplication with skew handling for heavy hitters. Runs entirely in the JVM.

Misra-Gries summaries identify candidate heavy hitters among the digests. Their exact counts and
canonical rows are broadcast, so very large groups are resolved without a shuffle. Only the
remaining rows are shuffled by digest, and none of those groups exceeds ``1 / (counters + 1)`` of
the input.

Texts must match exactly, with null treated as empty. The row with the largest ``doc_id`` is kept
as the canonical row. Null ids rank last, and exactly one row is kept on a tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.frames import get_unused_column_name, materialize, text_digest

DEFAULT_N_COUNTERS = 4096

# Each summary covers a chunk of at most 2 ** _CHUNK_BITS consecutive rows.
_CHUNK_BITS = 18


def misra_gries(items: DataFrame, counters: int) -> DataFrame:
    """Return at most ``counters`` values of ``item``, each with a lower bound ``n`` on its count.

    Every item that occurs in more than ``1 / (counters + 1)`` of the rows is included. Each chunk
    (the ``stretch`` column) is summarised independently, and the summaries are merged as in
    Agarwal et al. (PODS 2012): sum them, then subtract the ``(counters + 1)``-th largest count
    from all counts.
    """
    by_count = Window.partitionBy("stretch").orderBy(F.desc("n"))
    chunk_window = by_count.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.coalesce(F.nth_value("n", counters + 1).over(chunk_window), F.lit(0))
    summaries = (
        items.groupBy("stretch", "item")
        .agg(F.count("*").alias("n"))
        .select("item", (F.col("n") - decrement).alias("n"))
        .filter(F.col("n") > 0)
    )
    merged = summaries.groupBy("item").agg(F.sum("n").alias("n"))
    top_items = merged.orderBy(F.desc("n"), "item").limit(counters + 1)
    return (
        top_items.agg(
            F.collect_list(F.struct("item", "n")).alias("counts"),
            F.when(F.count("*") > counters, F.min("n")).otherwise(0).alias("decrement"),
        )
        .select(F.inline("counts"), "decrement")
        .select("item", (F.col("n") - F.col("decrement")).alias("n"))
        .filter(F.col("n") > 0)
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``digest`` and a unique ``row_no`` for each document."""
    row_no = F.monotonically_increasing_id().alias("row_no")
    return materialize(
        docs.select("doc_id", text_digest().alias("digest"), row_no), "digests"
    )


def _resolve_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``digest``, exact ``group_size`` and ``winner`` for up to ``counters`` heavy hitters."""
    item = F.xxhash64("digest")
    chunk_id = F.shiftright("row_no", _CHUNK_BITS)
    candidates = misra_gries(
        digests.select(chunk_id.alias("stretch"), item.alias("item")), counters
    )
    verified = (
        digests.join(F.broadcast(candidates), item == F.col("item"), "left_semi")
        .groupBy("digest")
        .agg(
            F.count("*").alias("group_size"),
            F.max(F.struct("doc_id", "row_no")).alias("winner"),
        )
        .filter(F.col("group_size") > 1)
    )
    return materialize(verified, "heavy-digests")


def mark_duplicates(docs: DataFrame, counters: int = DEFAULT_N_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and SHA-256 ``digest`` for each row.

    Digests cover the full text. Only one row per group is ``kept``, even among identical rows.
    Other input columns are not read, and empty input returns no rows.
    """
    digests = _compute_digests(docs)
    heavy_hitters = F.broadcast(_resolve_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    non_skewed = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "group_size": F.count("*").over(digest_window),
            "winner": F.max(F.struct("doc_id", "row_no")).over(digest_window),
        }
    )
    return non_skewed.unionByName(digests.join(heavy_hitters, "digest")).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("winner.row_no")).alias("kept"),
        "digest",
    )


def drop_duplicate_docs(
    docs: DataFrame, counters: int = DEFAULT_N_COUNTERS
) -> DataFrame:
    """Return the canonical row for each text, with columns unchanged. Empty input returns no rows."""
    digest_col, keep_id_col, rank_col = (
        get_unused_column_name(docs, name) for name in ("digest", "keep_id", "place")
    )
    heavy_hitters = _resolve_heavy_hitters(_compute_digests(docs), counters)
    heavy_hitters = heavy_hitters.select("digest", "winner.doc_id").toDF(
        digest_col, keep_id_col
    )
    hashed_docs = docs.withColumn(digest_col, text_digest())
    is_duplicate = (hashed_docs[digest_col] == heavy_hitters[digest_col]) & ~F.col(
        "doc_id"
    ).eqNullSafe(F.col(keep_id_col))
    by_id_desc = Window.partitionBy(digest_col).orderBy(F.desc("doc_id"))
    return (
        hashed_docs.join(F.broadcast(heavy_hitters), is_duplicate, "left_anti")
        .withColumn(rank_col, F.row_number().over(by_id_desc))
        .filter(F.col(rank_col) == 1)
        .drop(digest_col, rank_col)
    )
