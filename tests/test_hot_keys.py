"""End-to-end tests that jobs emit each matched pair exactly once when both sides are skewed on one join key."""

from datetime import timedelta

import pytest

from milepost.catalog import get_named_queries
from milepost.operators import partitioning
from milepost.operators.enrichment import find_hot_location_keys
from milepost.plans.roads.accidents import summarize_accidents
from milepost.schemas import ACCIDENTS, SURVEYS
from milepost.session import temporary_settings
from milepost.sources.tables import read_road_tables
from tests.awkward import NEW_YEAR, build_loaded_table, write_data_folder
from tests.comparing import collect_tuples
from tests.plans import plan_of

HOT_ACCIDENTS = 400
HOT_SURVEYS = 900
OTHER_ACCIDENTS = 50


@pytest.fixture(scope="module")
def skewed_data(tmp_path_factory) -> str:
    """Write a dataset with one hot key arriving across a year boundary, plus blank rows that mimic a second hot key."""
    hot_key = {
        "latitude": "1",
        "longitude": "2",
        "data": "1/1/2021",
        "data_inversa": "2021-01-01",
    }

    def build_hot_rows(column: str, count: int) -> list[dict]:
        arrival_times = (
            NEW_YEAR + timedelta(days=index % 3 - 1) for index in range(count)
        )
        return [
            {**hot_key, column: str(index), "received_at": received_at}
            for index, received_at in enumerate(arrival_times)
        ]

    null_key_rows = [{"id": f"keyless {index}"} for index in range(OTHER_ACCIDENTS)]
    tables = {
        ACCIDENTS.table: build_loaded_table(
            ACCIDENTS, build_hot_rows("id", HOT_ACCIDENTS) + null_key_rows + [{}] * 500
        ),
        SURVEYS.table: build_loaded_table(
            SURVEYS, build_hot_rows("arquivo_origem", HOT_SURVEYS) + [{}] * 3000
        ),
    }
    return write_data_folder(tmp_path_factory.mktemp("skewed"), tables)


def test_detects_hot_key_and_ignores_blank_rows(spark, skewed_data):
    hot_keys_df = find_hot_location_keys(*read_road_tables(spark, skewed_data))
    assert set(
        collect_tuples(hot_keys_df.selectExpr("latitude", "_right_slices > 1"))
    ) == {(1.0, True)}


@pytest.mark.parametrize(
    ("name", "survey_file", "unmatched"),
    [
        ("geo_date_left_join", "arquivo_origem", OTHER_ACCIDENTS),
        ("geo_date_join_known_keys", "arquivo_origem", OTHER_ACCIDENTS),
        ("stream_accident_enrichment", "arquivo_origem", OTHER_ACCIDENTS),
        ("incremental_enrichment_merge", "arquivo_origem", OTHER_ACCIDENTS),
        ("stream_accident_survey_matches", "survey_file", 0),
    ],
)
def test_skewed_join_emits_each_pair_and_unmatched_row_once(
    spark, skewed_data, name, survey_file, unmatched
):
    n_pairs = HOT_ACCIDENTS * HOT_SURVEYS
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = get_named_queries()[name](spark, skewed_data)
        counts_df = result_df.selectExpr(
            "count(*)", f"count({survey_file})", f"count(DISTINCT id, {survey_file})"
        )
        assert collect_tuples(counts_df) == [(n_pairs + unmatched, n_pairs, n_pairs)]


@pytest.mark.parametrize("n_rows", [50_000, 200_000], ids=["plain_key", "hot_key"])
def test_summary_partition_count_scales_with_row_count(spark, monkeypatch, n_rows):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 5_000)
    location_exprs = ("'1' AS latitude", "'2' AS longitude")
    accidents_df = (
        spark.range(n_rows)
        .toDF("n")
        .selectExpr(
            *location_exprs,
            "'1/1/2021' AS data_inversa",
            "string(n % 2) AS id",
            "string(n) AS pesid",
            "string(n % 6) AS id_veiculo",
            "string(int(n < 4)) AS mortos",
            "'0' AS feridos_graves",
            "'chuva' AS causa_acidente",
        )
    )
    summary_df = summarize_accidents(
        accidents_df,
        spark.range(3).selectExpr(
            *location_exprs, "'1/1/2021' AS data", "string(id) AS icm"
        ),
    )
    assert f", {n_rows // 5_000}), REPARTITION_BY_NUM" in plan_of(summary_df)
    expected = [
        (accident_id, 3, n_rows // 2, 2, 0, "chuva", 2.0) for accident_id in "01"
    ]
    columns = (
        "id",
        "vehicles",
        "people",
        "killed",
        "badly_hurt",
        "array_join(causes, ',')",
        "max_icm",
    )
    assert sorted(collect_tuples(summary_df.selectExpr(*columns))) == expected
