"""Skew-aware operators match their standard equivalents and distribute hot keys across tasks."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from platbook.operators.frames import create_literal_df
from platbook.operators.ordered import (
    ChunkedGroups,
    number_rows,
    with_previous_value,
    with_running_total,
)
from platbook.operators.quantiles import quantile, rank_distinct_values
from platbook.operators.skew import (
    HOT_ROWS_CONFIG_KEY,
    HotKeys,
    attach_children,
    salted_join,
    splittable_join,
)
from platbook.operators.versions import latest_row_per_key
from platbook.plans.assessments import build_characteristics
from platbook.plans.panel import build_transactions
from tests.support import (
    assert_same_rows,
    final_plan,
    override_hot_key_threshold,
    collect_sorted_rows,
    settings,
    table,
)

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def facts(spark):
    """Skewed data with two hot keys (one null) and many rare keys. ``day`` has low cardinality; ``value`` is often null."""
    choice = random.Random(1).choice
    keys = ["hot"] * 900 + [None] * 300 + [f"k{i % 100}" for i in range(300)]
    rows = [
        (key, choice([1, 1, 1, 2, None]), seq, choice([None, 1.0, 2.5, 2.5, seq / 7]))
        for seq, key in enumerate(keys)
    ]
    return create_literal_df(spark, rows, "key string, day int, seq int, value double")


@pytest.fixture(scope="module")
def names(spark):
    return create_literal_df(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), ("unused", 4), (None, 5)],
        "key string, name int",
    )


@pytest.fixture(autouse=True)
def small_limit(spark):
    with override_hot_key_threshold(spark, 50):
        yield


def max_rows_per_task(df) -> int:
    """Return the row count of the largest partition."""
    return max(df.rdd.glom().map(len).collect())


def test_only_frequent_keys_are_hot(facts):
    hot_keys = HotKeys.find(facts, ["key"])
    assert collect_sorted_rows(
        facts.filter(hot_keys.match()).select("key").distinct()
    ) == [("hot",), (None,)]
    assert not HotKeys.find(facts, ["key", "seq"])


def test_default_hot_key_threshold_uses_absolute_and_relative_size(spark):
    spark.conf.unset(HOT_ROWS_CONFIG_KEY)
    for size, expected_count in ((30_000, 0), (3_000_000, 1)):
        df = spark.range(size).selectExpr("if(id % 3 = 0, -1, id % 20) AS key")
        assert len(HotKeys.find(df, ["key"]).fingerprints) == expected_count


def test_number_rows_matches_window_row_number(facts):
    window = Window.partitionBy("key")
    expected = facts.select(
        "*",
        F.row_number().over(window.orderBy("day", "seq")),
        F.count("*").over(window),
    )
    assert collect_sorted_rows(
        number_rows(facts, ["key"], ["day", "seq"], "number", size="size")
    ) == collect_sorted_rows(expected)


def test_running_total_matches_window_sum(facts):
    expected = facts.select(
        "*", F.sum("seq").over(Window.partitionBy("key").orderBy("day", "seq"))
    )
    assert collect_sorted_rows(
        with_running_total(
            ChunkedGroups(facts, ["key"], ["day", "seq"]), F.col("seq"), "sum"
        )
    ) == collect_sorted_rows(expected)


def test_previous_value_matches_window_lag_including_nulls(facts):
    expected = facts.select(
        "*", F.lag("value").over(Window.partitionBy("key").orderBy("day", "seq"))
    )
    assert collect_sorted_rows(
        with_previous_value(facts, ["key"], ["day", "seq"], F.col("value"), "previous")
    ) == collect_sorted_rows(expected)


def test_quantiles_match_numpy(facts):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    groups = facts.groupBy("key").agg(F.collect_list("value")).collect()
    expected = [
        (key, *np.quantile(values, probabilities).tolist())
        for key, values in groups
        if values
    ]
    quantiles_df = (
        rank_distinct_values(facts, ["key"], "value")
        .groupBy("key")
        .agg(*map(quantile, probabilities))
    )
    assert_same_rows(collect_sorted_rows(quantiles_df), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [salted_join, splittable_join])
def test_skew_joins_match_standard_join(facts, names, join, how):
    assert collect_sorted_rows(join(facts, names, ["key"], how)) == collect_sorted_rows(
        facts.join(names, "key", how)
    )


def test_salted_join_rejects_right_join(facts, names):
    with pytest.raises(ValueError, match="right"):
        salted_join(facts, names, ["key"], "right")


def test_attach_children_matches_left_join(facts, names):
    assert collect_sorted_rows(
        attach_children(names, facts, ["key"])
    ) == collect_sorted_rows(names.join(facts, "key", "left"))


@pytest.mark.parametrize(
    "operation",
    [
        lambda facts, names: number_rows(facts, ["key"], ["day", "seq"], "number"),
        lambda facts, names: salted_join(
            facts, names.filter("name <> 2"), ["key"], "left"
        ),
        lambda facts, names: attach_children(names.filter("name <> 2"), facts, ["key"]),
        lambda facts, names: HotKeys.find(facts, ["key"]).rebalance(facts, "key"),
    ],
    ids=["number_rows", "salted_join", "attach_children", "rebalance"],
)
def test_each_partition_has_less_than_half_of_hot_key_rows(
    spark, facts, names, operation
):
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        assert max_rows_per_task(operation(facts, names).filter("key = 'hot'")) < 450


def test_aqe_splits_skewed_join_with_aggregate(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    aqe_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, SHUFFLE_JOIN_SETTINGS | aqe_settings):
        counts_df = skewed_df.groupBy("key").count()
        assert "skew=true" not in final_plan(skewed_df.join(counts_df, "key"))
        assert "skew=true" in final_plan(splittable_join(skewed_df, counts_df, ["key"]))


def test_latest_row_per_key_applies_group_limit_before_shuffle(facts):
    plan = final_plan(latest_row_per_key(facts, "key"))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
