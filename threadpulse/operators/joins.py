"""Skew-tolerant joins between a large DataFrame and a lookup table with unique join keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from threadpulse.functions.arrays import total
from threadpulse.session import cached, materialize

BROADCAST_LIMIT_SETTING = "spark.threadpulse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Broadcasts are collected to the driver first, so cap a loop's total at this multiple of the limit.
LOOP_BROADCAST_FACTOR = 4

# Hash buckets per task for counting keys; enough that few cold keys collide with a hot key.
SLOTS_PER_TASK = 256


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast size limit in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame by scanning its values."""
    row_bytes = sum(_width(F.col(field.name), field.dataType) for field in df.schema)
    return int(df.agg(F.sum(row_bytes)).first()[0] or 0)


def _width(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = total(
            F.transform(value, lambda item: _width(item, data_type.elementType))
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _width(value[field.name], field.dataType) for field in data_type
        )
    else:
        return F.lit(8)
    return 8 + F.coalesce(payload_bytes, F.lit(0))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, broadcasting a small lookup table and salting otherwise.

    ``lookup_df`` is materialized and measured unless the caller passes ``size``, an upper bound
    from :func:`size_in_bytes`. Loops over tables of the same shape can reuse one measurement.
    """
    if size is None:
        lookup_df = materialize(lookup_df)
        size = size_in_bytes(lookup_df)
    if size < get_broadcast_limit(lookup_df.sparkSession):
        return df.join(F.broadcast(lookup_df), on, how)
    return salted_join(df, lookup_df, on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    Lookup rows are replicated only for keys detected as hot. Skew cannot be measured in advance
    for a streaming DataFrame, so it falls back to an unsalted join.
    """
    if df.isStreaming:
        return df.join(lookup_df, on, how)
    n_salts = compute_salt_counts(df, on)
    return (
        _add_salt(df, n_salts)
        .join(_explode_salts(lookup_df, n_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


@contextmanager
def repeated_lookup(
    df: DataFrame, on: list[str], size: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeatedly joining the cached ``df`` to tables of up to ``size`` bytes.

    If the tables are too large to broadcast, or once the cumulative broadcast size reaches its cap,
    ``df`` is repartitioned by salted join key once and reused for the remaining iterations.
    """
    broadcast_limit, salted_keys, total_bytes = (
        get_broadcast_limit(df.sparkSession),
        [*on, "_salt"],
        0,
    )

    @cache
    def repartition_and_cache() -> tuple[DataFrame, Column]:
        n_salts = compute_salt_counts(df, on)
        partitioned_df = (
            _add_salt(df, n_salts)
            .repartition(_get_shuffle_partitions(df), *salted_keys)
            .sortWithinPartitions(*salted_keys)
        )
        return cache_stack.enter_context(cached(partitioned_df)), n_salts

    def look_up(lookup_df: DataFrame) -> DataFrame:
        nonlocal total_bytes
        total_bytes += size
        if (
            size < broadcast_limit
            and total_bytes < LOOP_BROADCAST_FACTOR * broadcast_limit
        ):
            return df.join(F.broadcast(lookup_df), on)
        partitioned_df, n_salts = repartition_and_cache()
        return partitioned_df.join(
            _explode_salts(lookup_df, n_salts).hint("merge"), salted_keys
        ).drop("_salt")

    with ExitStack() as cache_stack:
        yield look_up


def compute_salt_counts(df: DataFrame, on: list[str]) -> Column:
    """Compute each key's salt count so no salted key exceeds half the average rows per task."""
    n_partitions = _get_shuffle_partitions(df)
    join_keys = (F.col(name).cast(df.schema[name].dataType) for name in on)
    bucket = F.pmod(F.xxhash64(*join_keys), F.lit(n_partitions * SLOTS_PER_TASK))
    bucket_counts = df.select(bucket.alias("slot")).rollup("slot").count()
    # The rollup's grand total has a null slot. Fewer than 2 * n_partitions buckets can be hot.
    top_counts = dict(bucket_counts.orderBy(F.desc("count")).take(2 * n_partitions))
    n_rows = top_counts.pop(None, 0)
    buckets_by_exponent = defaultdict(list)
    for bucket_id, count in top_counts.items():
        if 2 * n_partitions * count > n_rows:
            # Round up to a power of two to limit the number of CASE branches.
            buckets_by_exponent[
                math.ceil(math.log2(2 * n_partitions * count / n_rows))
            ].append(bucket_id)
    cases = [
        F.when(bucket.isin(bucket_ids), 2**exponent)
        for exponent, bucket_ids in buckets_by_exponent.items()
    ]
    return F.coalesce(*cases, F.lit(1))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(df: DataFrame, n_salts: Column) -> DataFrame:
    """Add a repeatable salt, hashing the row and its partition ID so duplicates also spread out."""
    return df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *df.columns), n_salts)
    )


def _explode_salts(lookup_df: DataFrame, n_salts: Column) -> DataFrame:
    return lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
