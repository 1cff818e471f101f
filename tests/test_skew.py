"""Test that skew-aware joins and windows match native Spark and distribute hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, spark_partition_id, when

from peakpay.limits import BROADCAST_BYTES
from peakpay.operators.joins import lookup_join, bloom_prefilter
from peakpay.operators.matching import with_match_depth
from peakpay.operators.ordered import (
    PRECEDING_ROWS,
    THROUGH_CURRENT_ROW,
    WHOLE_GROUP,
    OrderedGroups,
    running_count,
    cumulative_counts,
    running_max,
    running_sum,
)
from peakpay.sources.scratch import materialize
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    create_df,
    get_physical_plan,
    collect_sorted,
)

ROW_SCHEMA = "key int, time long, tie int"
LEVELS = [["key"], ["time"], ["tie"]]


@pytest.fixture
def unhelped(configure, tight_limits):
    """Disable AQE and automatic broadcast joins to isolate the library's skew handling."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.shuffle.partitions": "16"})


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third with one key, a sixth with another key at a single timestamp, and some duplicates."""
    rng = random.Random(0)
    rows = [(5, rng.randrange(3000), rng.randrange(2)) for _ in range(4000)]
    rows += [(-3, 0, rng.randrange(5000)) for _ in range(2000)]
    rows += [(rng.randrange(-500, 500), rng.randrange(9), 0) for _ in range(6000)]
    rows += [(5, LONG_MIN, 0), (5, LONG_MAX, 0)]
    return materialize(create_df(spark, rows, ROW_SCHEMA), "skewed")


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def assert_matches_native_windows(df):
    sparse_time = when(col("time") % 700 == 1, col("time"))
    groups = (
        OrderedGroups.of(df, "key", ["time", "tie"])
        .with_previous()
        .annotate(
            position=running_count(THROUGH_CURRENT_ROW),
            rare=running_sum(sparse_time, PRECEDING_ROWS),
        )
        .annotate(size=running_max("position", WHOLE_GROUP))
    )
    ordered_window = Window.partitionBy("key").orderBy("time", "tie")
    expected_df = df.distinct().withColumns(
        {
            "time_before": lag("time").over(ordered_window),
            "tie_before": lag("tie").over(ordered_window),
            "position": row_number().over(ordered_window),
            "rare": F.sum(sparse_time).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "size": count("*").over(Window.partitionBy("key")),
        }
    )
    actual_df = groups.rows.withColumns(
        {"time_before": col("previous.time"), "tie_before": col("previous.tie")}
    )
    assert collect_sorted(actual_df, *expected_df.columns) == collect_sorted(
        expected_df
    )


def test_skew_aware_windows_match_native_windows(skewed, any_limits):
    assert_matches_native_windows(skewed)


def test_frequent_duplicates_are_removed_before_shuffle(
    spark, skewed, tight_limits, capsys
):
    df = skewed.union(create_df(spark, [(5, 77, 0)] * 6000, ROW_SCHEMA))
    assert "HashAggregate" in get_physical_plan(
        OrderedGroups.of(df, "key", ["time", "tie"]).rows, capsys
    )
    assert_matches_native_windows(df)


def test_hot_key_is_sorted_across_tasks_with_one_shuffle(skewed, unhelped, capsys):
    lagged_df = OrderedGroups.of(skewed, "key", ["time", "tie"]).with_previous().rows
    assert get_physical_plan(lagged_df, capsys).count("Exchange") == 1
    assert largest_task_share(lagged_df) < 0.15


def test_cumulative_counts_match_native_windows(skewed, tight_limits):
    ordered_window = Window.partitionBy("key").orderBy("time")
    key_window = Window.partitionBy("key")
    counts = [
        count("*").over(window).alias(name)
        for name, window in (("below", ordered_window), ("all", key_window))
    ]
    expected_df = skewed.select("key", "time", *counts).distinct()
    assert collect_sorted(
        cumulative_counts(skewed, "key", "time").drop("count")
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, skewed, any_limits, how):
    df = skewed.union(create_df(spark, [(None, 1, 1)] * 3000, ROW_SCHEMA))
    lookup_df = create_df(
        spark,
        [(key, f"name {key}") for key in (None, *range(0, 500, 5))],
        "key int, name string",
    )
    assert collect_sorted(lookup_join(df, lookup_df, ["key"], how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_tasks(spark, skewed, unhelped):
    lookup_df = spark.range(-500, 500).selectExpr("int(id) AS key", "id AS value")
    assert largest_task_share(skewed.join(lookup_df, "key")) > 0.33
    assert largest_task_share(lookup_join(skewed, lookup_df, ["key"])) < 0.15


def test_lookup_join_distributes_null_keys_across_tasks(spark, skewed, unhelped):
    lookup_df = spark.range(-500, 500).selectExpr("id AS key", "id AS value")
    assert (
        largest_task_share(
            lookup_join(skewed.replace(5, None, ["key"]), lookup_df, ["key"], "left")
        )
        < 0.15
    )


def test_lookup_join_distributes_duplicates_across_tasks(spark, unhelped):
    duplicates_df = spark.range(8000, numPartitions=16).selectExpr(
        "int(id DIV 8000) AS key"
    )
    assert (
        largest_task_share(
            lookup_join(
                duplicates_df, create_df(spark, [(0, 1)], "key int, value int"), ["key"]
            )
        )
        < 0.33
    )


def test_lookup_join_broadcasts_only_within_size_limit(
    spark, skewed, unhelped, configure, capsys
):
    configure({BROADCAST_BYTES.key: "1000"})
    small_df, large_df = (
        create_df(spark, [(5, "x" * length)], "key int, text string")
        for length in (900, 1100)
    )
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(skewed, small_df, ["key"]), capsys
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(skewed, large_df, ["key"]), capsys
    )


def test_bloom_prefilter_keeps_all_matches_and_is_skipped_above_size_limit(
    spark, skewed, configure
):
    keys_df = create_df(spark, [(-3,), (-3,), (LONG_MAX,)], "key long")
    assert collect_sorted(bloom_prefilter(skewed, keys_df, ["key"])) == collect_sorted(
        skewed.filter("key = -3")
    )
    configure({BROADCAST_BYTES.key: "0"})
    assert bloom_prefilter(skewed, keys_df, ["key"]) is skewed


def test_bloom_prefilter_drops_rows_when_keys_exceed_broadcast_limit(spark, configure):
    configure({BROADCAST_BYTES.key: "4000"})
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)
    filtered_rows = collect_sorted(bloom_prefilter(df, keys_df, ["id"]))
    assert (
        set(collect_sorted(keys_df)) <= set(filtered_rows) and len(filtered_rows) < 2000
    )


def test_match_depth_is_exact_with_hot_keys_at_every_level_on_both_sides(
    spark, skewed, any_limits
):
    lookup_rows = (
        collect_sorted(skewed)
        + [(5, 77, 0), (900, 1, 1), (901, None, 1), (902, 1, None), (None, 1, 1)] * 1500
    )
    probe_rows = [
        (key, ts, tie)
        for key in (5, -3, 7, 900, 901, 902, 903)
        for ts in range(80)
        for tie in range(3)
    ]
    probe_rows += [(5, 77, 0), (5, 78, 9), (5, -1, 0), (7, 1, 0), (903, 1, 1)] * 500
    prefixes = {row[:length] for row in lookup_rows for length in (1, 2, 3)}
    expected = sorted(
        (*row, sum(row[:length] in prefixes for length in (1, 2, 3)))
        for row in probe_rows
    )
    assert (
        collect_sorted(
            with_match_depth(
                create_df(spark, probe_rows, ROW_SCHEMA),
                create_df(spark, lookup_rows, ROW_SCHEMA),
                LEVELS,
            )
        )
        == expected
    )


@pytest.mark.parametrize("hot_side", ["rows", "table"])
@pytest.mark.parametrize("key", [5, -3])
def test_match_depth_distributes_hot_key_across_tasks(
    spark, skewed, unhelped, hot_side, key
):
    large_df = skewed.filter(col("key") == key)
    small_df = create_df(spark, collect_sorted(large_df.distinct())[:30], ROW_SCHEMA)
    probe_df, lookup_df = (
        (large_df, small_df) if hot_side == "rows" else (small_df, large_df)
    )
    assert largest_task_share(with_match_depth(probe_df, lookup_df, LEVELS)) < 0.33
