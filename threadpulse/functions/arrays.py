"""Helpers for expressions over arrays."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and once per array element inside a
    lambda, which would make text processing quadratic in the text length.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def explode_symmetric_pairs(left_col: str, right_col: str) -> Column:
    """Explode a column pair into two rows: the original pair and the swapped pair."""
    swapped = F.struct(
        F.col(right_col).alias(left_col), F.col(left_col).alias(right_col)
    )
    return F.inline(F.array(F.struct(left_col, right_col), swapped))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string and constant-folded there."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def total(values: Column) -> Column:
    """Sum an array as a double, ignoring null elements."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: F.coalesce(acc + x, acc))


def vector_sum(vector_col: str, length: int, weight: str = "1") -> Column:
    """Aggregate an array column into its element-wise sum, scaling each array by ``weight``.

    Using a separate primitive sum per element keeps the aggregate eligible for codegen.
    """
    sum_exprs = ", ".join(
        f"sum({weight} * {vector_col}[{index}])" for index in range(length)
    )
    return F.expr(f"array({sum_exprs})").alias(vector_col)
