"""Tests that merges minimize data movement and return the same result on every execution path."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from milepost.operators import partitioning
from milepost.operators.keys import standardize_keys
from milepost.schemas import ACCIDENTS, FEEDS, JOIN_KEY, SURVEYS
from milepost.session import temporary_settings
from milepost.sources.batch_store import BatchStore
from milepost.sources.storage import stage
from milepost.sources.tables import read_road_tables
from milepost.streaming import history, merges, results_sql
from tests.awkward import NEW_YEAR, build_loaded_table, write_data_folder
from tests.bulky import N_ROWS, N_SURVEYED, ROW_BYTES, generate_large_join_inputs
from tests.comparing import assert_matches_sql, collect_tuples
from tests.plans import rows_read, get_shuffle_write_bytes


def test_merge_shuffles_unmatched_rows_once(spark, tmp_path):
    store = BatchStore(spark, tmp_path)
    bytes_before = get_shuffle_write_bytes(spark)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merges.merge_enrichment(store, *generate_large_join_inputs(spark))
        counts = collect_tuples(
            merges.read_enriched(store).selectExpr("count(marca)", "count(data)")
        )
    assert counts == [(N_ROWS, N_SURVEYED)]
    assert (
        1 < (get_shuffle_write_bytes(spark) - bytes_before) / (N_ROWS * ROW_BYTES) < 1.3
    )


def test_batch_over_broadcast_limit_still_filters_late_arriving_months_by_key(
    spark, monkeypatch
):
    def create_keys_df(location_counts_by_day: dict[str, int]):
        rows = [
            (float(latitude), 2.0, day)
            for day, count in location_counts_by_day.items()
            for latitude in range(count)
        ]
        return standardize_keys(spark.createDataFrame(rows, list(JOIN_KEY)), "key_date")

    def count_by_month(df) -> list[tuple]:
        return sorted(
            collect_tuples(df.groupBy(history.to_month_key("key_date")).count())
        )

    monkeypatch.setattr(history, "_MAX_BROADCAST_KEYS", 3)
    footprint = history.Footprint.of(create_keys_df({"1/1/2021": 1, "1/6/2021": 5}))
    stored_df = create_keys_df({"1/1/2021": 10, "1/6/2021": 10})
    assert count_by_month(footprint.narrow(stored_df, JOIN_KEY)) == [
        (202101, 1),
        (202106, 10),
    ]
    assert count_by_month(footprint.left_out(stored_df, JOIN_KEY)) == [(202101, 9)]


def test_merge_matches_sql_with_skewed_keys_and_full_month_scans(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(history, "_MAX_BROADCAST_KEYS", 2)
    monkeypatch.setattr(history, "ROWS_PER_TASK", 2)
    merged_df = merges.incremental_enrichment_merge(spark, awkward_data)
    assert_matches_sql(merged_df, results_sql.ENRICHED_WITH_ARRIVALS, awkward_data)


def test_merge_scans_input_at_most_twice_to_store_and_twice_to_join(spark, tmp_path):
    input_dfs = [stage(df) for df in generate_large_join_inputs(spark)]
    with rows_read(spark) as counts:
        merges.merge_enrichment(BatchStore(spark, tmp_path), *input_dfs)
    assert N_ROWS < sum(counts) <= 4 * (N_ROWS + N_SURVEYED)


def test_partitions_are_balanced_and_span_few_months_with_new_or_stored_hot_key(
    spark, tmp_path, monkeypatch
):
    def repartition_spy(*args, **kwargs):
        repartitioned_df = partitioning.deal_out(*args, **kwargs)
        partition_sizes.append(
            [
                count
                for _, count in collect_tuples(
                    repartitioned_df.groupBy(spark_partition_id()).count()
                )
            ]
        )
        return repartitioned_df

    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(history, "deal_out", repartition_spy)
    hot_rows = [{"id": str(index), ACCIDENTS.date: "1/6/2021"} for index in range(4001)]
    other_rows = [
        {"latitude": str(index), ACCIDENTS.date: f"2/{index % 12 + 1}/2021"}
        for index in range(2400)
    ]
    store = BatchStore(spark, tmp_path)
    partition_sizes = []
    for batch_id, rows in enumerate([hot_rows[1:] + other_rows, hot_rows[:2]]):
        with store.batch(batch_id) as batch:
            history.append_unseen(
                store,
                batch,
                spark.createDataFrame(build_loaded_table(ACCIDENTS, rows)),
                ACCIDENTS,
            )
    assert (
        list(map(len, partition_sizes)) == [16, 11]
        and max(map(max, partition_sizes)) < 500
    )
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert (
        sum(file_row_counts) == len(hot_rows + other_rows)
        and len(file_row_counts) <= 16 + 12
    )


@pytest.mark.parametrize("hot_day", ["0001-01-01", None])
def test_hot_key_detection_skips_days_below_join_pair_threshold(spark, hot_day):
    def create_keys_df(row_counts_by_day: dict):
        rows = [
            {SURVEYS.date: day}
            for day, count in row_counts_by_day.items()
            for _ in range(count)
        ]
        return standardize_keys(
            spark.createDataFrame(build_loaded_table(SURVEYS, rows)), SURVEYS.date
        )

    left_df = create_keys_df({hot_day: 317, "2/1/2021": 2000, "3/1/2021": 2000})
    right_df = create_keys_df({hot_day: 316, "2/1/2021": 1})
    shared_footprint = history.Footprint.shared(
        *(history.get_key_sizes(df, SURVEYS.key) for df in (left_df, right_df))
    )
    assert (
        collect_tuples(
            shared_footprint.on_hot_days(left_df, SURVEYS.date).selectExpr(
                "string(data)"
            )
        )
        == [(hot_day,)] * 317
    )


def test_merge_matches_sql_with_null_keys_duplicates_and_out_of_order_hot_key_rows(
    spark, tmp_path
):
    late = {"received_at": NEW_YEAR}
    early = {"received_at": NEW_YEAR - timedelta(days=1)}
    rows_by_feed = {
        ACCIDENTS: [{"id": "1", "uf": str(index % 400)} for index in range(700)],
        SURVEYS: [{"uf": ""}] * 2,
    }
    tables = {
        feed.table: build_loaded_table(
            feed,
            [{**row, **late} for row in [*rows_by_feed[feed], {}]]
            + [{**rows_by_feed[feed][0], **early}],
        )
        for feed in FEEDS
    }
    data_dir = write_data_folder(tmp_path, tables)
    store = BatchStore(spark, tmp_path / "store")
    for arrival in (late, early):
        is_in_batch = col("received_at") == arrival["received_at"]
        merges.merge_enrichment(
            store, *(df.filter(is_in_batch) for df in read_road_tables(spark, data_dir))
        )
    assert store.appended(merges.OUTDATED_TABLE).count() == 2
    assert_matches_sql(
        merges.read_enriched(store), results_sql.ENRICHED_WITH_ARRIVALS, data_dir
    )
