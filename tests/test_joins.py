"""Tests for join operators, including that salting changes partitioning but not results."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from milepost.operators import joins
from milepost.operators.columns import MissingColumnError
from milepost.operators.enrichment import enrich_accidents, join_by_place_and_day
from milepost.operators.joins import find_hot_keys, null_safe_join, salted_join
from milepost.plans.roads.matching import compute_match_rate
from milepost.schemas import ACCIDENTS, SURVEYS
from milepost.session import temporary_settings
from milepost.sources.tables import read_road_tables
from tests.awkward import build_loaded_table
from tests.comparing import assert_same_rows, create_dataframe, collect_tuples
from tests.plans import plan_of

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
HOT_KEY_SCHEMA = "key int, _left_slices int, _right_slices int"


def nested_loop_join(left: list[tuple], right: list[tuple], how: str) -> list[tuple]:
    joined_rows = []
    for key, left_value in left:
        matches = [right_value for right_key, right_value in right if right_key == key]
        joined_rows += [
            (key, left_value, right_value)
            for right_value in matches or [None] * (how == "left")
        ]
    return joined_rows


@pytest.fixture(scope="module")
def sides() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    row_counts = {
        None: (60, 50),
        1: (300, 2),
        2: (2, 300),
        3: (200, 0),
        4: (0, 200),
        5: (1, 1),
        6: (1, 0),
    }
    return tuple(
        [
            (key, rng.randrange(40))
            for key, counts in row_counts.items()
            for _ in range(counts[side])
        ]
        for side in (0, 1)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_nested_loop_join(spark, sides, how):
    left = create_dataframe(spark, sides[0], "key int, a int")
    right = create_dataframe(spark, sides[1], "key int, b int")
    hot_keys_df = find_hot_keys(
        left.select("key"), right.select("key"), rows_per_slice=50
    )
    salt_counts = {key: counts for key, *counts in collect_tuples(hot_keys_df)}
    assert (
        min(salt_counts[None]) > 1
        and salt_counts[1][1] == 1
        and salt_counts[2][0] == 1
        and 5 not in salt_counts
    )
    assert_same_rows(
        collect_tuples(salted_join(left, right, ["key"], hot_keys_df, how)),
        nested_loop_join(*sides, how),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_incorrect_hot_key_estimate_does_not_change_results(spark, sides, how):
    left = create_dataframe(spark, sides[0], "key int, a int")
    right = create_dataframe(spark, sides[1], "key int, b int")
    wrong_hot_keys_df = create_dataframe(
        spark, [(3, 2, 9), (5, 7, 7), (6, 1, 5), (99, 3, 3)], HOT_KEY_SCHEMA
    )
    assert_same_rows(
        collect_tuples(salted_join(left, right, ["key"], wrong_hot_keys_df, how)),
        nested_loop_join(*sides, how),
    )


@pytest.mark.parametrize("rows_per_slice", [50, 10**9])
def test_salted_join_with_distinct_deduplicates_inputs(spark, sides, rows_per_slice):
    left = create_dataframe(spark, sides[0], "key int, a int")
    right = create_dataframe(spark, sides[1], "key int, b int")
    hot_keys_df = find_hot_keys(
        left.select("key"), right.select("key"), rows_per_slice=rows_per_slice
    )
    joined_df = salted_join(left, right, ["key"], hot_keys_df, distinct=True)
    assert_same_rows(
        collect_tuples(joined_df), nested_loop_join(*map(set, sides), "left")
    )


@pytest.mark.parametrize("broadcast_keys", [0, 10**6])
def test_salted_join_handles_many_hot_keys(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    left, right = (
        spark.range(36_000).selectExpr("id % 12000 AS key", f"id AS {name}")
        for name in "ab"
    )
    hot_keys_df = find_hot_keys(
        left.select("key"), right.select("key"), rows_per_slice=3
    )
    assert hot_keys_df.filter("_left_slices * _right_slices >= 3").count() == 12_000
    with temporary_settings(spark, NO_BROADCAST):
        counts_df = salted_join(left, right, ["key"], hot_keys_df).selectExpr(
            "count(*)", "count(DISTINCT a, b)"
        )
        assert collect_tuples(counts_df) == [(108_000, 108_000)]


def test_enrichment_shuffles_each_side_once(spark, given_data):
    with temporary_settings(spark, NO_BROADCAST):
        assert (
            plan_of(enrich_accidents(*read_road_tables(spark, given_data))).count(
                "Exchange"
            )
            == 2
        )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left, right = (
        spark.range(600).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    hot_keys_df = find_hot_keys(
        left.select("key"), right.select("key"), rows_per_slice=1000
    )
    with temporary_settings(
        spark,
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        partition_sizes = collect_tuples(
            salted_join(left, right, ["key"], hot_keys_df)
            .groupBy(spark_partition_id())
            .count()
        )
    assert sum(row_count for _, row_count in partition_sizes) == 600 * 600
    assert max(row_count for _, row_count in partition_sizes) < 600 * 600 / 3


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_aqe_splits_skewed_partition_in_join_with_aggregated_lookup(spark, how):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id % 5000, NULL) AS key", "id"
    )
    lookup_df = df.groupBy("key").agg(F.max("id").alias("last"))
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with temporary_settings(spark, NO_BROADCAST | skew_settings):
        joined_df = null_safe_join(df, lookup_df, ["key"], how)
        joined_df.toArrow()
        assert "skew=true" in plan_of(joined_df)


def test_match_rate_is_computed_over_output_rows(spark):
    location = {"latitude": "1,5", "longitude": "2"}
    accidents = build_loaded_table(
        ACCIDENTS,
        [{**location, "data_inversa": day} for day in ("2022-06-03", "2022-06-04")],
    )
    surveys = build_loaded_table(
        SURVEYS, [{**location, "data": "03/06/2022", "icm": icm} for icm in "123"]
    )
    assert collect_tuples(
        compute_match_rate(*map(spark.createDataFrame, (accidents, surveys)))
    ) == [(2, 4, 3, 75.0)]


def test_join_preserves_columns_of_externally_prepared_tables(spark):
    day = date(2022, 6, 3)
    accident = ("x", day, None, 2.000001)
    survey = ("y", "2022-06-03", "?", "2")
    accidents_df = create_dataframe(
        spark,
        [accident],
        "note string, data_inversa date, latitude double, longitude double",
    )
    surveys_df = create_dataframe(
        spark,
        [survey, survey],
        "note string, data string, latitude string, longitude string",
    )
    joined_df = join_by_place_and_day(accidents_df, surveys_df)
    assert joined_df.columns == [*accidents_df.columns, "note_dnit", "data"]
    assert collect_tuples(joined_df) == [("x", day, None, 2.0, "y", day)] * 2
    strict_join_df = join_by_place_and_day(
        accidents_df, surveys_df, match_null_keys=False
    )
    assert collect_tuples(strict_join_df) == [("x", day, None, 2.0, None, None)]


@pytest.mark.parametrize("join", [enrich_accidents, join_by_place_and_day])
def test_missing_join_key_error_names_table_and_reports_accidents_first(spark, join):
    accidents_df, surveys_df = (
        spark.createDataFrame(build_loaded_table(feed, [{}]))
        for feed in (ACCIDENTS, SURVEYS)
    )
    with pytest.raises(
        MissingColumnError, match="the accidents have no column 'longitude'"
    ):
        join(accidents_df.drop("longitude"), surveys_df.drop("latitude"))
    with pytest.raises(KeyError, match="the surveys have no column 'data'"):
        join(accidents_df, surveys_df.drop("data"))
