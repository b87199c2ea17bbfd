"""Compare order-dependent operators with pure-Python references across block boundaries."""

import random

import pytest
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import get_physical_plan, collect_sorted_rows
from threadpulse.operators import ordering


@pytest.fixture(scope="module")
def points():
    rng = random.Random(2)
    boundaries = [*range(-3 * 2**16, 2**19, 2**16), 2**32, 5 * 2**32]
    positions = [
        boundary + offset for boundary in boundaries for offset in range(-3, 3)
    ]
    return sorted(
        (group, position, rng.randrange(1, 9))
        for group, count in (("busy", 60), ("quiet", 9), ("single", 1))
        for position in rng.sample(positions, count)
    )


@pytest.fixture
def log(spark, points):
    return tables.columns(spark, "group position n", points).repartition(5)


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000).select("id", F.least("id", F.lit(600)).alias("second"))
    numbered_df = ordering.add_row_numbers(df, [F.desc("second"), "id"], "place")
    assert collect_sorted_rows(numbered_df, "place", "id") == list(
        enumerate([*range(600, 1000), *range(599, -1, -1)], start=1)
    )


def test_preceding_rows_are_found_across_blocks(log, points):
    result_df = ordering.with_preceding_rows(
        log, ["group"], "position", ["position"], 3
    )

    def get_preceding_positions(group, position):
        preceding = [
            row_pos
            for row_group, row_pos, _ in points
            if row_group == group and row_pos < position
        ]
        return (preceding[::-1] + [None] * 3)[:3]

    assert collect_sorted_rows(
        result_df, "group", "position", "preceding.position"
    ) == [
        (group, position, get_preceding_positions(group, position))
        for group, position, _ in points
    ]


@pytest.mark.parametrize("include_current", [True, False])
def test_rolling_windows_span_blocks(log, points, include_current):
    result_df = ordering.add_rolling_aggregates(
        log, ["group"], "position", 2, {"sum": F.sum("n")}, include_current
    )

    def get_rolling_sum(group, position):
        window = range(position - 2, position + include_current)
        return (
            sum(
                n
                for row_group, row_pos, n in points
                if row_group == group and row_pos in window
            )
            or None
        )

    assert collect_sorted_rows(result_df, "group", "position", "sum") == [
        (group, position, get_rolling_sum(group, position))
        for group, position, _ in points
    ]


def test_cumulative_counts_carry_across_blocks(log, points):
    result_df = ordering.add_cumulative_counts(
        log, ["group"], "position", block_width=1000
    )

    def get_cumulative_count(group, position):
        return sum(
            n
            for row_group, row_pos, n in points
            if row_group == group and row_pos <= position
        )

    assert collect_sorted_rows(
        result_df, "group", "position", "n_up_to", "n_in_group"
    ) == [
        (
            group,
            position,
            get_cumulative_count(group, position),
            get_cumulative_count(group, 2**40),
        )
        for group, position, _ in points
    ]


def test_top_n_applies_partial_limit_before_shuffle(log):
    assert (
        get_physical_plan(
            ordering.top_n_per_group(log, ["group"], ["position"], 2)
        ).count(", Partial")
        == 1
    )


def test_range_predicates_match_each_row_once(log, points):
    predicates = ordering.build_range_predicates(log, "position", 3)
    assert (
        sorted(
            row
            for predicate in predicates
            for row in collect_sorted_rows(log.filter(predicate))
        )
        == points
    )
