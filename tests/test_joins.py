"""Tests that lookups return the same rows with broadcast and shuffle joins."""

import pytest
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import get_physical_plan, collect_sorted_rows
from threadpulse.operators import dictionaries, joins
from threadpulse.operators.dictionaries import Dictionary, WordList


@pytest.fixture
def rows(spark):
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") > 20, F.col("id"))
    return spark.range(300).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(100).select(
        F.col("id").alias("key"), F.lit("x" * 100).alias("text")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, table, how):
    salted = joins.salted_join(rows, table, ["key"], how)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        rows.join(table, "key", how)
    )


@pytest.mark.parametrize("columns", [["id", "key"], ["key"]])
def test_salted_join_spreads_hot_key_across_partitions(
    rows, table, configure, nothing_is_small, columns
):
    configure("spark.sql.adaptive.enabled", "false")
    rows = rows.repartition(32, "id").select(columns)
    joined = joins.salted_join(rows, table, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_sorted_rows(joined, "key", "task")
                if key == 1
            }
        )
        > 4
    )


@pytest.mark.parametrize(("n_tasks", "n_parts"), [(8, 8), (40, 32)])
def test_only_hot_keys_are_salted_and_salt_count_scales_with_partitions(
    spark, table, configure, n_tasks, n_parts
):
    configure("spark.sql.shuffle.partitions", str(n_tasks))
    skewed_df = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    )
    salt_counts = table.select(
        "key", joins.compute_salt_counts(skewed_df.toDF("key"), ["key"]).alias("n")
    )
    assert collect_sorted_rows(salt_counts.filter("n > 1")) == [(1, n_parts)]


def test_repeated_lookup_shuffles_input_only_once(rows, table, nothing_is_small):
    with joins.repeated_lookup(rows, ["key"], size=1) as look_up:
        joined = look_up(table)
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            rows.join(table, "key")
        )
        plan_above_cache = get_physical_plan(look_up(table)).split("InMemoryTableScan")[
            0
        ]
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_repeated_lookup_stops_broadcasting_in_later_iterations(rows, table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(joins.BROADCAST_LIMIT_SETTING, "12000")
    with joins.repeated_lookup(rows, ["key"], joins.size_in_bytes(table)) as look_up:
        results = [look_up(table) for _ in range(6)]
        assert ["Broadcast" in get_physical_plan(joined) for joined in results] == [
            True
        ] * 4 + [False] * 2
        assert (
            collect_sorted_rows(results[0])
            == collect_sorted_rows(results[-1])
            == collect_sorted_rows(rows.join(table, "key"))
        )


def test_large_lexicon_lookup_does_not_replicate_corpus_rows(spark):
    word = F.concat(F.lit("w"), "id")
    lexicon = Dictionary(spark.range(100_000).withColumn("word", word), F.col("id"))
    plan = get_physical_plan(
        lexicon.look_up(spark.range(5000), F.array(word), "values")
    )
    assert "BroadcastHashJoin" in plan and "sequence" not in plan


def test_join_lookup_broadcasts_only_within_size_limit(rows, table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert joins.size_in_bytes(table) == 100 * (8 + 108)
    for limit, is_broadcast in ((12_000, True), (11_000, False)):
        configure(joins.BROADCAST_LIMIT_SETTING, str(limit))
        assert (
            "Broadcast" in get_physical_plan(joins.join_lookup(rows, table, ["key"]))
        ) == is_broadcast


@pytest.mark.parametrize("size", [10, dictionaries.MAX_INLINE_ENTRIES + 1])
def test_word_lookups_match_below_and_above_inline_limit(spark, size):
    entries = spark.range(size).select(F.concat(F.lit("é"), "id").alias("word"), "id")
    input_rows = [(1, ["é3", "x", "é3", "é0"]), (2, []), (3, ["x"]), (4, ["x"])]
    texts = tables.columns(spark, "number words", input_rows)
    result = Dictionary(entries, F.col("id")).look_up(texts, F.col("words"), "values")
    assert [row[1] for row in collect_sorted_rows(result, "number", "values")] == [
        [3, None, 3, 0],
        [],
        [None],
        [None],
    ]
    word_list = WordList(entries, "word")
    filtered = word_list.drop_from_array(texts, F.col("words"), "rest")
    assert collect_sorted_rows(filtered, "number", "rest") == [
        (1, ["x"]),
        (2, []),
        (3, ["x"]),
        (4, ["x"]),
    ]
    tokens = texts.select(F.explode("words").alias("token"))
    assert collect_sorted_rows(word_list.keep(tokens, "token")) == [
        ("é0",),
        ("é3",),
        ("é3",),
    ]
    assert collect_sorted_rows(word_list.drop(tokens, "token")) == [("x",)] * 3
