"""Aggregates that count comments and users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION_BITS = 14


def n_comments() -> Column:
    """Count rows as ``n_comments``."""
    return F.count("*").alias("n_comments")


def count_distinct_users() -> Column:
    """Count distinct authors as ``n_users``, treating all deleted (null) authors as one user."""
    has_null_author = F.count_if(F.col("author").isNull()) > 0
    return (F.count_distinct("author") + has_null_author.cast("long")).alias("n_users")


def build_user_sketch() -> Column:
    """Aggregate authors into a mergeable HyperLogLog sketch.

    Sketches ignore nulls and empty strings, so authors are hashed first to count both.
    """
    return F.hll_sketch_agg(F.xxhash64("author"), SKETCH_PRECISION_BITS)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]
