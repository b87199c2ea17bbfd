"""DataFrame helpers for the corpus operators: keys, temporary column names and materialization."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.session import new_scratch_path
from threadpulse.sources.files import write_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def row_key() -> Column:
    """Return a 16-byte key for joining results back to documents, even with null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(
        F.substring(F.sha2(F.concat_ws(":", doc_id, text_or_empty()), 256), 1, 32)
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], *extra_cols: str
) -> DataFrame:
    """Apply ``transform`` and return only the original columns of ``docs``.

    The transform sees ``doc_id``, ``text`` and ``extra_cols`` under their own names. All other
    columns are temporarily renamed so that columns it adds cannot overwrite them.
    """
    input_cols = {"doc_id", "text", *extra_cols}
    aliases = [
        name if name in input_cols else f"_column{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def n_parts(total: int | None, partition_size: int) -> int:
    """Return the partition count: ``total / partition_size`` rounded up, and at least 1."""
    return max(1, -(-(total or 0) // partition_size))


def hash_partition_id(n_partitions: int | Column, *keys: str | Column) -> Column:
    """Hash ``keys`` uniformly into ``n_partitions`` partitions. Deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_partitions))


def sample_by_hash(df: DataFrame, n: int, *keys: str | Column) -> DataFrame:
    """Sample approximately ``n`` rows, and never more, by hashing ``keys``.

    Rows are pre-filtered so that each task does not send ``n`` rows to the final limit task.
    """
    bucket = hash_partition_id(max(df.count(), 1), *keys)
    return df.filter(bucket < 2 * n).orderBy(F.xxhash64(*keys)).limit(n)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared scratch directory and read it back.

    The table survives executor loss and gives Spark size statistics. The upstream shuffle files
    are no longer needed, so eager shuffle cleanup is enabled for the write.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_table(df, new_scratch_path(spark, label))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key aggregate on a potentially skewed join key.

    Adaptive query execution can split a skewed partition when joining to a table, but not when
    the join shares its shuffle with the aggregation, so the aggregate is materialized first.
    """
    return df.join(materialize(agg_df, f"by-{key}"), key, how)
