from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.rows import make_df, lines, sold
from tests.support import to_multiset
from tests.task_sizes import finished_tasks
from tillproof.operators import groups
from tillproof.operators.groups import (
    SKEW_SAFE_STRATEGY,
    SMALL_GROUP_STRATEGY,
    WINDOW_ROWS_SETTING,
)
from tillproof.operators.joins import join_many_to_one, disable_broadcast
from tillproof.operators.sales_reports import combo_mix

BOTH_STRATEGIES = pytest.mark.parametrize(
    "way", [SMALL_GROUP_STRATEGY, SKEW_SAFE_STRATEGY], ids=["windowed", "spread"]
)

_RANDOM = Random(1)
ROWS = [
    (_RANDOM.choice(["hot"] * 6 + ["a", None]), _RANDOM.randrange(6))
    for _ in range(200)
]
GROUPS = {key: [value for row_key, value in ROWS if row_key == key] for key, _ in ROWS}


@pytest.fixture
def rows(spark, settings):
    settings("spark.sql.shuffle.partitions", 12)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return make_df(spark, ROWS, key="string", value="int")


@BOTH_STRATEGIES
def test_group_totals_are_added_to_every_row(rows, way):
    totals_df = way.with_totals(rows, ["key"], total=F.sum("value"))
    assert to_multiset(totals_df) == to_multiset(
        [(key, value, sum(GROUPS[key])) for key, value in ROWS]
    )


@BOTH_STRATEGIES
def test_running_aggregates_accumulate_row_by_row_across_ties(rows, way):
    input_df = rows.withColumns(
        {"number": lit(1), "sum": col("value"), "max": col("value")}
    )
    running_df = way.accumulate(
        input_df, ["key"], [desc("value")], number=F.sum, sum=F.sum, max=F.max
    )
    expected = []
    for key, values in GROUPS.items():
        sorted_values = sorted(values, reverse=True)
        for row_number, (value, running_sum) in enumerate(
            zip(sorted_values, accumulate(sorted_values)), start=1
        ):
            expected.append((key, value, row_number, running_sum, sorted_values[0]))
    assert to_multiset(running_df) == to_multiset(expected)


@BOTH_STRATEGIES
def test_ties_share_a_rank(rows, way):
    expected = [
        (key, value, 1 + sum(other > value for other in GROUPS[key]))
        for key, value in ROWS
    ]
    assert to_multiset(way.with_rank(rows, ["key"], "value", "rank")) == to_multiset(
        expected
    )


def test_only_hot_groups_use_skew_safe_strategy(rows, settings):
    assert groups.split_hot_groups(rows, ["key"]) == [(rows, SMALL_GROUP_STRATEGY)]

    settings(WINDOW_ROWS_SETTING, 100)
    splits = groups.split_hot_groups(rows, ["key"])
    assert [
        ({row.key for row in split_df.collect()}, strategy)
        for split_df, strategy in splits
    ] == [
        ({"a", None}, SMALL_GROUP_STRATEGY),
        ({"hot"}, SKEW_SAFE_STRATEGY),
    ]


def test_small_groups_use_windows_regardless_of_hot_group_count(spark, settings):
    settings(WINDOW_ROWS_SETTING, 1)
    df = spark.range(3_010).selectExpr("if(id < 3000, id DIV 2, id) AS key")
    splits = groups.split_hot_groups(df, ["key"])
    assert [(split_df.count(), strategy) for split_df, strategy in splits] == [
        (10, SMALL_GROUP_STRATEGY),
        (3_000, SKEW_SAFE_STRATEGY),
    ]


def largest_task_share(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_numbering_identical_rows_is_distributed_across_tasks(spark, rows):
    duplicates_df = spark.range(0, 6_000, 1, 8).selectExpr(
        "'hot' AS key", "0 AS value", "1 AS number"
    )
    ordered_df = SKEW_SAFE_STRATEGY.with_order(
        duplicates_df, ["key"], ["value"], "order"
    )
    numbered_df = SKEW_SAFE_STRATEGY.accumulate(
        ordered_df, ["key"], ["order"], number=F.sum
    )
    assert to_multiset(numbered_df, "number") == to_multiset(
        [(number,) for number in range(1, 6_001)]
    )
    assert largest_task_share(numbered_df) < 0.2


def test_join_to_aggregate_splits_skewed_partition(spark, settings):
    settings("spark.sql.shuffle.partitions", 12)
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    skewed_df = spark.range(0, 24_000, 1, 8).selectExpr(
        "id", "if(id % 8 = 0, id, 1) AS key"
    )
    joined_df = join_many_to_one(
        skewed_df, disable_broadcast(skewed_df.groupBy("key").count()), ["key"]
    )
    assert largest_task_share(joined_df) < 0.2


def test_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint on one side, int on the other"):
        join_many_to_one(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_combo_mix_bounds_shuffle_rows_per_task(spark, settings):
    settings(groups.TASK_ROWS_SETTING, 100)
    combo_rows = (
        sold(n, "MT"[n % 2], ticket_id=n // 10, ticket_seq=n // 2, ticket_sub_seq=n % 2)
        for n in range(1_200)
    )
    with finished_tasks(spark) as tasks:
        actual = to_multiset(combo_mix(lines(spark, *combo_rows)))
    assert actual == to_multiset([("B", "M", "T", 600, 600, 1.0)])
    assert 0 < max(task.rows_from_shuffle for task in tasks) < 200
