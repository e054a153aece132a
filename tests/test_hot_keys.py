"""Verify that the skew-handling operators, which split hot keys, match their naive equivalents."""

from __future__ import annotations

import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lag,
    lit,
    nullif,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tests.builders import transactions, txn
from tests.compare import assert_rows_equal
from tillwatch.operators.arrivals import with_trailing_activity
from tillwatch.operators.graphs import connected_components
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordering import OrderedGroups, as_of_join, lower_median
from tillwatch.operators.projections import explode_range
from tillwatch.operators.trailing import trailing_sums
from tillwatch.rules import AmountAnomalyRule
from tillwatch.session import temporary_settings
from tillwatch.storage.scratch import materialize

_chance = Random(5)

# (key, time, id, value). One hot key has half of the rows, and most of those share a single timestamp.
ROWS = [
    (
        (
            "hot",
            _chance.choice([7, 7, _chance.randrange(-50, 50)]),
            row_id,
            _chance.randrange(100),
        )
        if row_id % 2
        else (
            f"cold {row_id % 300}",
            _chance.randrange(50),
            row_id,
            _chance.randrange(100),
        )
    )
    for row_id in range(3000)
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        ROWS, "key string, time bigint, id bigint, value bigint"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_plain_window_functions(rows, keys):
    ordered_groups = OrderedGroups.of(rows, keys, ["time", "id"])
    result_df = (
        ordered_groups.with_previous("value")
        .with_running_sum(total="value")
        .with_running_max(include_own=False, best=col("value") * col("previous.value"))
        .rows()
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = (
        rows.withColumn("previous", lag(struct("time", "id", "value")).over(window))
        .withColumn("total", F.sum("value").over(window))
        .withColumn(
            "best", F.max(col("value") * col("previous.value")).over(preceding_window)
        )
    )
    assert_rows_equal(result_df.select(*expected_df.columns), expected_df)


def test_window_partitions_stay_small_with_tied_timestamps(rows):
    partition_sizes_df = (
        OrderedGroups.of(rows, ["key"], ["time", "id"])
        .pieces.groupBy("key", "_piece")
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < len(ROWS) / 8


def test_rows_are_deduplicated_before_windowing(spark, rows):
    duplicates_df = spark.createDataFrame([ROWS[1]] * 2000 + ROWS[:50], rows.schema)
    ordered_groups = OrderedGroups.of(
        rows.union(duplicates_df), ["key"], ["time", "id"]
    )
    assert (
        ordered_groups.pieces.groupBy("key", "_piece")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < len(ROWS) / 8
    )
    assert_rows_equal(ordered_groups.with_previous().rows().select(*rows.columns), ROWS)


def test_trailing_sums_match_brute_force_scan(rows):
    expected = {
        (
            key,
            time,
            sum(
                value
                for row_key, row_time, _, value in ROWS
                if row_key == key and time - 10 < row_time <= time
            ),
        )
        for key, time, *_ in ROWS
    }
    assert_rows_equal(
        trailing_sums(rows, ["key"], "time", 10, {"total": col("value")}),
        list(expected),
    )


def test_large_value_outside_trailing_window_causes_no_precision_loss(spark):
    df = spark.createDataFrame(
        [("a", 1, 1e300), ("a", 9, 0.01), ("a", 12, 0.02)], ["key", "time", "value"]
    )
    sums_df = trailing_sums(df, ["key"], "time", 10, {"total": col("value")})
    assert_rows_equal(sums_df.filter("time = 12").select("total"), [(0.03,)])


def test_long_range_is_exploded_without_gaps_or_duplicates(spark):
    ranges_df = spark.createDataFrame(
        [(3, 75_004), (-9, -9)], "first bigint, last bigint"
    )
    numbers_df = explode_range(ranges_df, "number", "first", "last", 3).select("number")
    assert_rows_equal(numbers_df, [(number,) for number in [-9, *range(3, 75_005, 3)]])


def test_lower_median_returns_lower_middle_value(rows):
    keys = {key for key, *_ in ROWS}
    expected = [
        (
            key,
            statistics.median_low(
                value for row_key, *_, value in ROWS if row_key == key
            ),
        )
        for key in keys
    ]
    assert_rows_equal(lower_median(rows, ["key"], "value", "median"), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_plain_join(
    spark, rows, no_broadcast, how
):
    facts_df = rows.withColumn("key", nullif("key", lit("cold 4")))
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold 2", 3), (None, 4)], "key string, detail int"
    )
    assert_rows_equal(
        lookup(facts_df, lookup_df, ["key"], how), facts_df.join(lookup_df, "key", how)
    )


def test_lookup_too_large_to_broadcast_keeps_hot_key_spread_across_partitions(
    spark, no_broadcast
):
    facts_df = spark.range(90_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup(facts_df, spark.range(90_000).toDF("key"), ["key"], "inner")
    partition_sizes_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert [row["count"] for row in partition_sizes_df.collect()] == [5000] * 6


@pytest.mark.parametrize("query", [with_trailing_activity, AmountAnomalyRule().alerts])
def test_adaptive_execution_splits_skewed_joins(spark, no_broadcast, capsys, query):
    unique_txns = [
        txn(amount=900.0),
        *(txn(card_number="quiet", amount=amount) for amount in (1.0, 1.0, 1.0, 800.0)),
    ]
    copy_index = explode(
        sequence(lit(1), when(col("amount") == 900, 20_000).otherwise(1))
    )
    skewed_df = materialize(
        transactions(spark, unique_txns)
        .withColumn("copy", copy_index)
        .drop("copy")
        .repartition(8)
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, low_skew_thresholds):
        result_df = query(skewed_df)
        result_df.collect()
        result_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_as_of_join_picks_highest_version_written_at_or_before_event_time(
    spark, rows, no_broadcast
):
    writes = [
        ("hot", _chance.randrange(-20, 60), version) for version in range(200)
    ] + [("cold 2", 25, 200)]
    history_df = spark.createDataFrame(
        writes, "key string, written bigint, version bigint"
    )
    joined_df = as_of_join(
        rows,
        history_df,
        "key",
        at="time",
        since="written",
        version="version",
        name="record",
    )
    expected = [
        (
            row_id,
            max(
                (
                    version
                    for write_key, written_at, version in writes
                    if write_key == key and written_at <= time
                ),
                default=None,
            ),
        )
        for key, time, row_id, _ in ROWS
    ]
    assert_rows_equal(joined_df.select("id", "record.version"), expected)


def test_connected_components_of_long_chain_star_and_pair(spark):
    groups = [list(range(300)), list(range(1000, 1200)), [2000, 2001]]
    edges = (
        [(n, n + 1) for n in groups[0][:-1]]
        + [(1100, n) for n in groups[1]]
        + [(2001, 2000), (2000, 2001)]
    )
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in members_df.collect()) == groups
