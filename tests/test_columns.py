"""Tests for column naming, selection, type inference and cleaning."""

from datetime import date

import pytest
from pyspark.sql import Observation

from milepost.functions.names import derive_column_names
from milepost.operators import columns
from milepost.operators.cleaning import clean_rows, count_cleaning
from milepost.operators.inference import infer_types
from milepost.operators.keys import coerce_keys, standardize_keys
from milepost.plans.roads.cleaning import infer_types_and_nulls
from milepost.sources.dialects import LATIN_1, UTF_8
from tests.comparing import assert_same_rows, create_dataframe, run_sql, collect_tuples
from tests.plans import plan_of


def make_mojibake(text: str) -> str:
    """Encode text as UTF-8 and decode it as Latin-1 to produce intentional mojibake."""
    return text.encode().decode("latin-1")


def create_column_index_df(spark, *names: str):
    return spark.range(1).selectExpr(*map(str, range(len(names)))).toDF(*names)


@pytest.mark.parametrize(
    ("cell", "name"),
    [
        (make_mojibake("Extensão (km)"), "extensao_km"),
        ("Extensão (km)", "extenso_km"),
        (make_mojibake("\ufeffUF"), "uf"),
        (make_mojibake("Nº\u00a0ﬁnal²"), "no_final2"),
        ("Km  Inicial", "km_inicial"),
        ("Km-Final", "kmfinal"),
        (" _I.C.C._ - _a\tb ", "icc_ab"),
        ("UNNAMED x", None),
        ("(?)", None),
        ("", None),
    ],
)
def test_header_cells_become_snake_case(cell, name):
    assert derive_column_names([cell], LATIN_1) == [name]
    assert derive_column_names([name or ""], LATIN_1) == [name]


def test_duplicate_column_names_keep_first_occurrence():
    assert derive_column_names(["UF", "Ação", "uf ", ""], UTF_8) == [
        "uf",
        "acao",
        None,
        None,
    ]


def test_normalize_headers_matches_individual_steps(spark):
    df = create_column_index_df(
        spark,
        make_mojibake("\ufeffUF"),
        "_c1",
        "Unnamed: 2",
        make_mojibake("Observação"),
        "I.C.M.",
    )
    named_df = columns.drop_unnamed_columns(df)
    repaired_df = columns.repair_header_encoding(columns.strip_header_bom(named_df))
    assert columns.strip_header_bom(named_df).columns[0] == "UF"
    assert repaired_df.columns == ["UF", "Observação", "I.C.M."]
    for result_df in (
        columns.normalize_column_names(repaired_df),
        columns.normalize_headers(df),
    ):
        assert result_df.first().asDict() == {"uf": 0, "observacao": 3, "icm": 4}


def test_select_existing_preserves_requested_order_and_warns_on_missing_columns(
    spark, caplog
):
    assert columns.select_existing(
        create_column_index_df(spark, "a", "b.c", "D"), ["b.c", "d", "a"]
    ).columns == ["b.c", "a"]
    assert "columns not found: d" in caplog.text


def test_suffix_collisions_produces_unique_names(spark):
    renamed_df = columns.suffix_collisions(
        create_column_index_df(spark, "uf", "uf_x", "km"), ["uf", "id"], "_x"
    )
    assert renamed_df.columns == ["uf_x_x", "uf_x", "km"]


def test_union_by_name_aligns_columns(spark):
    union_df = columns.union_by_name(
        [
            create_column_index_df(spark, "a", "b"),
            create_column_index_df(spark, "b", "a", "c"),
        ]
    )
    assert_same_rows(collect_tuples(union_df), [(0, 1, None), (1, 0, 2)])


def test_clean_rows_counts_dropped_rows_and_is_idempotent(spark):
    expected = [
        ("-23,5", None, "a"),
        ("-23.5", None, "a"),
        ("-23,5", None, "b"),
        (None, " ", "a"),
    ]
    blank_row = (None, None, "a")
    df = create_dataframe(
        spark,
        [*expected, expected[0], blank_row, blank_row],
        "x string, y string, arquivo_origem string",
    )
    observation = Observation()
    assert_same_rows(collect_tuples(clean_rows(df, observation)), expected)
    assert observation.get == {
        "rows_in": 7,
        "blank_rows": 2,
        "repeated_rows": 1,
        "rows_kept": 4,
    }
    assert_same_rows(collect_tuples(clean_rows(clean_rows(df))), expected)


def test_clean_rows_aggregates_in_small_partitions_regardless_of_input_partition_size(
    spark,
):
    cleaned_df = clean_rows(
        spark.range(2_000_000, numPartitions=2).selectExpr("string(id) AS x")
    )
    assert "Aggregate" not in plan_of(cleaned_df).rpartition("Exchange")[2]
    partition_sizes_df = (
        cleaned_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert collect_tuples(
        partition_sizes_df.selectExpr("sum(count)", "max(count) < 120000")
    ) == [(2_000_000, True)]


def test_heavily_duplicated_rows_are_aggregated_before_shuffle_and_still_counted(spark):
    df = spark.range(600_000).selectExpr(
        "CASE WHEN id < 10 THEN string(id) WHEN id % 2 = 0 THEN 'same' END AS x"
    )
    observation = Observation()
    cleaned_df = clean_rows(df, observation)
    assert "partial_count" in plan_of(cleaned_df).rpartition("Exchange")[2]
    assert_same_rows(collect_tuples(cleaned_df), [*zip("0123456789"), ("same",)])
    assert observation.get == {
        "rows_in": 600_000,
        "blank_rows": 299_995,
        "repeated_rows": 299_994,
        "rows_kept": 11,
    }


def test_count_cleaning_distinguishes_rows_with_same_concatenated_value(spark):
    rows = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        (None, "ab"),
        ("ab", None),
        ("þ", "ab"),
        ("aÿb", ""),
        ("a", "bÿ"),
    ]
    assert collect_tuples(
        count_cleaning(create_dataframe(spark, rows * 2, "x string, y string"))
    ) == [(16, 0, 8, 8)]


def test_wide_table_columns_can_be_renamed_after_cleaning(spark):
    wide_df = spark.range(2).selectExpr(
        *(f"nullif(id, 0) + {index} AS c{index}" for index in range(40))
    )
    assert (
        clean_rows(wide_df)
        .toDF(*(f"d{index}" for index in range(40)))
        .filter("d0 > 0")
        .count()
        == 1
    )


def test_standardize_and_coerce_leave_typed_keys_unchanged(spark):
    df = create_dataframe(
        spark,
        [("03/06/2022", "-23,550525", "-46.6")],
        "day string, latitude string, longitude string",
    )
    typed_df = standardize_keys(df, "day")
    for result_df in (
        typed_df,
        standardize_keys(typed_df, "day"),
        coerce_keys(typed_df, "day"),
    ):
        assert collect_tuples(result_df) == [(date(2022, 6, 3), -23.55052, -46.6)]
    assert collect_tuples(coerce_keys(df, "day")) == [(None, None, -46.6)]


def test_infer_types_selects_narrowest_type_that_fits_all_values(spark):
    df = create_dataframe(
        spark,
        [
            (" 35", "1", "TRUE", "1,5", "NA", "1"),
            ("null", "9223372036854775808", " false", "2", "", "true"),
        ],
        "whole string, large string, flag string, comma string, nothing string, mixed string",
    )
    typed_df = infer_types(df)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "string",
    ]
    assert collect_tuples(typed_df) == [
        (35, 1.0, True, "1,5", None, "1"),
        (None, 2.0**63, False, "2", None, "true"),
    ]


def test_type_inference_preserves_accident_table_values(spark, awkward_data):
    typed_df = infer_types_and_nulls(spark, awkward_data).select("id", "idade", "marca")
    expected_sql = "SELECT nullif(id, '')::BIGINT, idade::BIGINT, nullif(nullif(marca, ''), 'NA') FROM accidents"
    assert_same_rows(
        collect_tuples(typed_df), collect_tuples(run_sql(expected_sql, awkward_data))
    )
