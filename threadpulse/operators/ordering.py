"""Order-dependent operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threadpulse.functions.arrays import nested_literal
from threadpulse.session import materialize

# Partition log positions into blocks of 2**16, then their boundary rows into blocks of 2**32.
LOG_BLOCK_BITS = (16, 32)

# Block size in rolling window lengths. At this size, about 3% of rows are replicated.
WINDOWS_PER_BLOCK = 32


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles few rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. ``order_by`` must have no ties.

    Rows are range-partitioned and numbered within each partition. Only each partition's first id
    and row count are collected to the driver, to compute its offset.
    """
    helper_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(helper_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = nested_literal(offsets, "array<bigint>")[F.col("_range")]
    return sorted_df.withColumn(output_col, F.col("_serial") + offset).drop(
        *helper_cols
    )


def add_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, block_width: float
) -> DataFrame:
    """Add the cumulative count ``n_up_to`` and the group total ``n_in_group`` to a histogram.

    The input has one count ``n`` per group and value. ``n_up_to`` includes the current row.
    Running sums are computed within value blocks of width ``block_width``, so the window over the
    entire group processes only one total per block.
    """
    with_blocks = histogram.withColumn(
        "_block", F.floor(F.col(value_col) / block_width)
    )
    group_window = Window.partitionBy(*group_cols)
    block_offsets = (
        with_blocks.groupBy(*group_cols, "_block")
        .agg(F.sum("n").alias("n"))
        .select(
            *group_cols,
            "_block",
            (F.sum("n").over(group_window.orderBy("_block")) - F.col("n")).alias(
                "_earlier"
            ),
            F.sum("n").over(group_window).alias("n_in_group"),
        )
    )
    block_cumsum = F.sum("n").over(
        Window.partitionBy(*group_cols, "_block").orderBy(value_col)
    )
    return (
        with_blocks.join(block_offsets, [*group_cols, "_block"])
        .withColumn("n_up_to", F.col("_earlier") + block_cumsum)
        .drop("_block", "_earlier")
    )


def with_preceding_rows(
    log_df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    columns: Sequence[str],
    n: int,
) -> DataFrame:
    """Add ``preceding``, an array of ``columns`` from the previous ``n`` rows, nearest first.

    Elements are null where the group has no such row. ``position_col`` must hold unique integers,
    such as offsets. Lags are computed within blocks of positions. Only the first and last ``n``
    rows of each block are reprocessed in a larger block, to fill in the first rows' missing lags.
    """

    def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        lags = [F.lag(F.struct(*columns), i + 1).over(window) for i in range(n)]
        return df.withColumn("preceding", F.array(*lags))

    def add_lags_by_block(df: DataFrame, block_bits: Sequence[int]) -> DataFrame:
        if not block_bits:
            return add_lags(df, Window.partitionBy(*group_cols).orderBy(position_col))
        block_window = Window.partitionBy(*group_cols, "_block").orderBy(position_col)
        is_head_col = f"_opens_{block_bits[0]}"
        flagged = (
            add_lags(
                df.withColumn("_block", F.shiftright(position_col, block_bits[0])),
                block_window,
            )
            .withColumn(is_head_col, F.lag(position_col, n).over(block_window).isNull())
            .withColumn("_closes", F.lead(position_col, n).over(block_window).isNull())
        )
        boundary_rows = add_lags_by_block(
            flagged.filter(F.col(is_head_col) | F.col("_closes")), block_bits[1:]
        )
        return (
            flagged.filter(~F.col(is_head_col))
            .union(boundary_rows.filter(is_head_col))
            .drop(is_head_col)
        )

    return add_lags_by_block(log_df, LOG_BLOCK_BITS).drop("_block", "_closes")


def add_rolling_aggregates(
    series: DataFrame,
    group_cols: Sequence[str],
    step_col: str,
    lookback: int,
    aggregates: Mapping[str, Column],
    include_current: bool = True,
) -> DataFrame:
    """Add rolling ``aggregates`` over the previous ``lookback`` steps within each group.

    ``series`` must have at most one row per group and integer ``step_col``. It is partitioned into
    time blocks, with each block's last rows replicated into the next, so a long series is
    distributed across many tasks.
    """
    block_size = lookback * WINDOWS_PER_BLOCK
    source_block = F.floor(F.col(step_col) / block_size)
    target_blocks = F.sequence(
        source_block, F.floor((F.col(step_col) + lookback) / block_size)
    )
    window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(step_col)
        .rangeBetween(-lookback, 0 if include_current else -1)
    )
    return (
        series.withColumn("_block", F.explode(target_blocks))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )


def build_range_predicates(df: DataFrame, column: str, max_ranges: int) -> list[Column]:
    """Return up to ``max_ranges`` ascending range predicates covering a non-null integer column."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return []
    width = (max_value - min_value) // max_ranges + 1
    lower_bounds = range(min_value, max_value + 1, width)
    return [
        F.col(column).between(low, min(low + width - 1, max_value))
        for low in lower_bounds
    ]
