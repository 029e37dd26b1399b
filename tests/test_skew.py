"""Test skew-safe windows, ranks and joins against their built-in Spark equivalents."""

import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changewell.analytics.editors import get_wiki_overlap
from changewell.operators.ordered import OrderedRows, with_trailing_sum
from changewell.operators.ranking import with_count_rank
from changewell.operators.skew import salted_join
from tests.builders import make_change, changes, make_df
from tests.compare import assert_same_rows, to_sorted_tuples


@pytest.fixture
def rows(spark):
    """Return skewed data with many small keys, plus a hot key and a null key that each span several partitions.

    The ``mark`` column is mostly null.
    """
    rng = random.Random(3)
    keys = (
        ["hot"] * 400 + [None] * 250 + [f"key{rng.randrange(60)}" for _ in range(150)]
    )
    ticks = rng.sample(range(-2000, 2000), len(keys))
    records = [
        (key, tick, rng.randrange(5), tick if rng.random() < 0.005 else None)
        for key, tick in zip(keys, ticks)
    ]
    return make_df(
        spark, records, key="string", tick="bigint", amount="int", mark="bigint"
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_ordered_rows_matches_builtin_window_functions(
    many_tasks, rows, keys, direction
):
    ordered_rows = (
        OrderedRows.of(rows, keys, [direction("tick")])
        .with_previous("previous", F.col("amount"))
        .with_previous("previous_mark", F.col("mark"))
        .with_last_known("last_mark", F.col("mark"))
        .with_running_sums(total=F.col("amount"), total_before=F.zeroifnull("previous"))
        .with_row_number("number")
    )
    window = Window.partitionBy(*keys).orderBy(direction("tick"))
    expected_df = rows.withColumns(
        {
            "previous": F.lag("amount").over(window),
            "previous_mark": F.lag("mark").over(window),
            "last_mark": F.last("mark", ignorenulls=True).over(window),
            "total": F.sum("amount").over(window),
            "total_before": F.sum("amount").over(window) - F.col("amount"),
            "number": F.row_number().over(window),
        }
    )
    assert_same_rows(ordered_rows.rows, expected_df)


def test_ordered_rows_distributes_hot_key_across_partitions(many_tasks, rows):
    numbered_df = OrderedRows.of(rows, ["key"], ["tick"]).with_row_number("number").rows
    partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("number").alias("rows"), F.max("number")
    )
    assert max(row.rows for row in partition_counts_df.collect()) < 200


@pytest.mark.parametrize("width", [1, 7, 60])
def test_trailing_sum_matches_sliding_window(rows, width):
    sliding_window = (
        Window.partitionBy("key").orderBy("tick").rangeBetween(1 - width, 0)
    )
    expected_df = rows.withColumn("recent", F.sum("amount").over(sliding_window))
    assert_same_rows(
        with_trailing_sum(rows, ["key"], "tick", "amount", width, "recent"), expected_df
    )


def test_count_rank_matches_builtin_rank(rows):
    expected_df = rows.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("amount")))
    )
    assert_same_rows(
        with_count_rank(rows, "amount", "rank").select(expected_df.columns), expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, many_tasks, rows, how):
    lookup_df = make_df(
        spark,
        [("hot", 1), ("key7", 2), ("unused", 3), (None, 4)],
        key="string",
        label="int",
    )
    assert_same_rows(
        salted_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, ["key"], how)
    )


def test_salted_join_matches_keys_of_different_numeric_types(spark, rows):
    lookup_df = make_df(spark, [(1,), (2,), (2**40,)], amount="bigint")
    assert_same_rows(
        salted_join(rows, lookup_df, ["amount"]), rows.join(lookup_df, "amount")
    )


def test_salted_join_distributes_hot_key_across_partitions(many_tasks, rows):
    joined_df = salted_join(rows, rows.groupBy("key").count(), ["key"])
    key_partitions = joined_df.select(
        "key", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in key_partitions if row.key == "hot"}) >= 4


def test_wiki_overlap_counts_editor_of_many_wikis_in_every_pair(spark):
    wikis = [f"wiki{i:03}" for i in range(97)]
    overlap_df = get_wiki_overlap(
        changes(spark, *(make_change("id", wiki=wiki) for wiki in wikis))
    )
    assert to_sorted_tuples(overlap_df) == [
        (*pair, 1, 1.0) for pair in combinations(wikis, 2)
    ]
