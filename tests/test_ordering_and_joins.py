"""Running totals and lookup joins stay correct when data spans multiple partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from stopcast.operators.joins import find_hot_keys, join_lookup
from stopcast.operators.ordering import (
    latest_per_key,
    exact_percentiles,
    with_row_numbers,
    with_running_totals,
)
from stopcast.sources.tables import create_local_table
from tests.support import assert_rows_equal, collect_rows, settings


@pytest.fixture
def at_scale(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


def test_running_totals_span_partitions_and_reset_per_group(spark, at_scale):
    groups = {"large": range(-300, 400), "small": range(3)}
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = create_local_table(
        spark, random.Random(0).sample(rows, len(rows)), "name string, value long"
    )
    result = with_running_totals(df, ["value"], {"total": col("value")}, per=["name"])
    totals = [total for values in groups.values() for total in accumulate(values)]
    assert result.select(spark_partition_id()).distinct().count() > 1
    assert_rows_equal(
        result, [(*row, total) for row, total in zip(rows, totals, strict=True)]
    )


def test_with_row_numbers_handles_empty_input(spark):
    assert with_row_numbers(spark.range(0), ["id"], "number").collect() == []


def test_exact_percentiles_use_nearest_rank(spark):
    rows = [
        *(("even", value) for value in range(1, 11)),
        (None, 7),
        *[("hot", 0)] * 99,
        ("hot", 5),
    ]
    df = create_local_table(spark, rows, "name string, value long")
    expected = [("even", 10, 5, 9, 10), (None, 1, 7, 7, 7), ("hot", 100, 0, 0, 0)]
    assert_rows_equal(exact_percentiles(df, "value", ["name"], [50, 90, 99]), expected)


def test_latest_per_key_treats_null_time_as_oldest(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        ("b", None, 1, "z"),
    ]
    df = create_local_table(
        spark, rows, "key string, time int, number int, payload string"
    )
    assert_rows_equal(latest_per_key(df, "key", ["time", "number"]), rows[2:])


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third with key 7, a third with null keys, the rest keyed by id."""
    return spark.range(9_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_standard_join(spark, at_scale, skewed, how):
    lookup_df = spark.range(5_000).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        join_lookup(skewed, lookup_df, "key", how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_join_lookup_avoids_skew_from_hot_and_null_keys(spark, at_scale, skewed):
    assert find_hot_keys(skewed, "key") == [7]
    joined_df = join_lookup(
        skewed.repartition(8, "id"), spark.range(9_000).toDF("key"), "key", "left"
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 6
