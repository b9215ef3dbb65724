"""Check reports on small datasets against hand-computed results that share no constants with the library."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from milepost.plans.customers import (
    analysis,
    engagement,
    preparation,
    satisfaction,
    segmentation,
)
from milepost.plans.roads import accidents, coverage, matching, warehouse
from milepost.schemas import ACCIDENTS, CUSTOMER_COLUMNS, SURVEYS
from milepost.sources.csv_folder import CsvFolder
from milepost.sources.storage import stage
from tests.awkward import NEW_YEAR, build_loaded_table, write_files
from tests.comparing import assert_same_rows, create_dataframe, collect_tuples
from tests.plans import plan_of

CUSTOMERS = """
idade renda_mensal score_credito satisfacao_geral tipo_conta usa_app_mobile numero_transacoes_mes churn
17    100          299           0                Corrente   Não            10                    Sim
18    100          300           6                Corrente   Não            2                     Sim
25    100          850           7                Corrente   Sim            4                     Não
26    100          851           8                Poupança   Sim            6                     Não
35    200          -             9                Poupança   Sim            8                     Não
36    300          500           10               Poupança   Não            6                     -
50    400          600           11               Salário    -              -                     Não
51    500          700           -                -          Não            7                     Não
65    600          -             9                -          Sim            -1                    Sim
66    -0.01        400           6                Salário    Não            1                     Não
"""
ACCIDENT_ROWS = """
id data_inversa uf br  km  latitude longitude pesid id_veiculo mortos causa_acidente
1  3/6/2022     SP 116 1,5 1        2         p     v          1      gelo
1  2022-06-03   SP 116 1,5 1        2         q     w          0      chuva
2  4/6/2022     SP 116 2   1        2         r     v          0      chuva
3  3/6/2023     RJ 40  0   5        6         s     -          1      chuva
4  -            RJ 40  0   -        6         -     -          0      -
"""
SURVEY_ROWS = """
uf rodovia km_inicial km_final data     latitude longitude icm
SP BR-116  1          2        3/6/2022 1        2         39,9
SP BR-116  4          3        3/6/2022 1        2         40
SP BR-116  2          1        3/6/2023 7        8         101
"""
SAMPLE_DATE = date(2022, 6, 3)


def records(table_text: str) -> list[dict]:
    columns, *rows = map(str.split, table_text.strip().splitlines())
    return [
        {column: value for column, value in zip(columns, row) if value != "-"}
        for row in rows
    ]


@pytest.fixture(scope="module")
def customers(spark):
    rows = [
        {**row, "participa_programa_fidelidade": row.get("usa_app_mobile")}
        for row in records(CUSTOMERS)
    ]
    schema = ", ".join(
        ["cliente_id long", *(f"{column} string" for column in CUSTOMER_COLUMNS)]
    )
    raw_df = create_dataframe(
        spark,
        [
            (customer_id, *map(row.get, CUSTOMER_COLUMNS))
            for customer_id, row in enumerate(rows)
        ],
        schema,
    )
    return segmentation.with_financial_segment(
        segmentation.with_age_band(stage(preparation.validate(raw_df)))
    )


@pytest.fixture(scope="module")
def sides(spark):
    tables = ((ACCIDENTS, ACCIDENT_ROWS), (SURVEYS, SURVEY_ROWS))
    return [
        stage(spark.createDataFrame(build_loaded_table(feed, records(table_text))))
        for feed, table_text in tables
    ]


def assert_rows(result_df, *expected: tuple) -> None:
    assert_same_rows(collect_tuples(result_df), expected)


def test_age_band_and_credit_score_boundaries(customers):
    assert_rows(
        segmentation.profile_by(customers, "faixa_etaria").drop("mean_balance"),
        (None, 1, 100.0, None),
        ("18-25", 2, 100.0, 575.0),
        ("26-35", 2, 150.0, None),
        ("36-50", 2, 350.0, 550.0),
        ("51-65", 2, 550.0, 700.0),
        ("65+", 1, None, 400.0),
    )


def test_incomes_on_tertile_boundary_fall_in_lower_segment(customers):
    assert_rows(
        segmentation.profile_segments(customers).select(
            "segmento_financeiro", "customers", "min_income", "max_income"
        ),
        ("Básico", 4, 100, 100),
        ("Intermediário", 2, 200, 300),
        ("Premium", 3, 400, 600),
        (None, 1, None, None),
    )


def test_imputes_nulls_with_lower_median_and_smallest_mode(customers):
    imputed_df = preparation.impute(customers).select(
        "idade", "renda_mensal", "score_credito", "tipo_conta", "cliente_id"
    )
    assert_rows(
        imputed_df.filter("cliente_id IN (0, 8, 9)"),
        (36, Decimal(100), 500, "Corrente", 0),
        (65, Decimal(600), 500, "Corrente", 8),
        (66, Decimal(200), 400, "Salário", 9),
    )


def test_nps_thresholds_and_satisfaction_reports(customers):
    assert_rows(
        satisfaction.compute_nps_by(customers, "tipo_conta"),
        ("Corrente", 3, 0, 2, -200 / 3),
        ("Poupança", 3, 2, 0, 200 / 3),
        ("Salário", 1, 0, 1, -100.0),
        (None, 1, 1, 0, 100.0),
    )
    assert_rows(
        satisfaction.summarize_satisfaction_by(customers, "usa_app_mobile"),
        ("Sim", 4, 8.25, (2.75 / 3) ** 0.5),
        ("Não", 4, 5.5, 17**0.5),
        (None, 0, None, None),
    )
    assert_rows(satisfaction.compare_loyalty(customers), (4, 4, 8.25, 5.5, 2.75))
    credit_score_df = satisfaction.rank_attributes(customers).filter(
        "driver = 'score_credito'"
    )
    assert_rows(
        credit_score_df.select("pairs", "correlation"),
        (4, 287.5 / (171_875 * 10.75) ** 0.5),
    )


def test_app_adoption_and_migration_candidates(customers):
    assert_rows(
        engagement.compute_adoption_by(customers, "tipo_conta"),
        ("Corrente", 1, 2, 100 / 3),
        ("Poupança", 2, 1, 200 / 3),
        ("Salário", 0, 1, 0.0),
        (None, 1, 1, 50.0),
    )
    assert_rows(
        engagement.summarize_transactions_by(customers, "usa_app_mobile"),
        ("Sim", 4, 6.0),
        ("Não", 5, 5.2),
        (None, 1, None),
    )
    assert_rows(
        engagement.correlate_app_with_transactions(customers),
        (8, 1.5 / 120**0.5, 6.0, 5.2),
    )
    assert_rows(
        engagement.find_migration_candidates(customers),
        (0, None, "Corrente", 10, 6.0),
        (7, 51, None, 7, 6.0),
    )


def test_churn_rate_excludes_nulls_and_uses_single_scan(customers):
    rates_df = analysis.compute_churn_rates(customers)
    assert plan_of(rates_df).count("FileScan") == 1
    assert_rows(
        rates_df.filter("label IN ('total', '36-50', 'Corrente')"),
        ("total", "total", 10, 9, 3, 100 / 3),
        ("faixa_etaria", "36-50", 2, 1, 0, 0.0),
        ("tipo_conta", "Corrente", 3, 3, 2, 200 / 3),
    )


def test_only_exact_null_tokens_are_parsed_as_null(spark, tmp_path):
    null_tokens = [
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "<NA>",
        "NULL",
        "null",
        "None",
        "NaN",
        "nan",
        "-NaN",
    ]
    null_tokens += ["-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
    non_null_tokens = ["na", "Null", "none", " NA", "NAN", "-", "0"]
    input_dir = write_files(
        tmp_path,
        {"a.csv": "\n".join(["cell", *null_tokens, *non_null_tokens]).encode()},
    )
    assert_rows(
        CsvFolder.open(spark, input_dir).rows(["cell"]),
        *[(None,)] * 18,
        *zip(non_null_tokens),
    )


def test_accident_reports(sides):
    summary_df = accidents.summarize_accidents(*sides)
    assert plan_of(summary_df).count("FileScan") == 2
    assert_rows(
        summary_df,
        ("1", SAMPLE_DATE, 2, 2, 1, 0, ["chuva", "gelo"], 40.0),
        ("2", date(2022, 6, 4), 1, 1, 0, 0, ["chuva"], None),
        ("3", date(2023, 6, 3), 0, 1, 1, 0, ["chuva"], None),
        ("4", None, 0, 0, 0, 0, [], None),
    )
    assert_rows(
        accidents.summarize_severity_by_condition(*sides),
        (30, 1, 1, 100.0),
        (40, 1, 1, 100.0),
    )
    assert_rows(
        accidents.rollup_by_highway(sides[0]).filter("depth IN (0, 3)"),
        (0, None, None, None, 4, 2),
        (3, "SP", "116", 2022, 2, 1),
        (3, "RJ", "40", 2023, 1, 1),
        (3, "RJ", "40", None, 1, 0),
    )
    assert_rows(
        accidents.rank_places(*sides),
        ("SP", 1, 1.0, 2.0, 2, 1, SAMPLE_DATE),
        ("RJ", 1, 5.0, 6.0, 1, 0, None),
    )
    assert_rows(accidents.find_frequent_places(sides[0], one_in=2), (1.0, 2.0, 3, 4))
    assert_rows(
        accidents.compare_circumstances(sides[0])
        .filter("dimension = 'causa_acidente'")
        .drop("dimension"),
        ("gelo", 1, 1, 100.0, 3.0),
        ("chuva", 3, 2, 200 / 3, None),
        (None, 1, 0, 0.0, 0.0),
    )


def test_matching_reports(sides):
    assert_rows(matching.compute_match_rate(*sides), (5, 7, 4, 57.14))
    assert_rows(matching.find_fanout_keys(*sides), (1.0, 2.0, SAMPLE_DATE, 2, 2, 1, 2))
    assert_rows(matching.find_unmatched_surveys(*sides).select("icm"), ("101",))
    assert_rows(
        matching.explain_unmatched_accidents(*sides).select(
            "id", "reason", "days_apart"
        ),
        ("2", "other_day", -1),
        ("3", "place_not_surveyed", None),
        ("4", "incomplete_key", None),
    )


def test_coverage_reports(sides):
    assert_rows(
        coverage.find_coverage_gaps(*sides),
        ("SP", "116", 2022, 2.0, 3.0, 1),
        ("SP", "116", 2023, 2.0, 4.0, 0),
    )
    assert_rows(coverage.rate_accidents_by_condition(*sides))
    valid_surveys_df = sides[1].replace("101", "100")
    assert_rows(
        coverage.rate_accidents_by_condition(sides[0], valid_surveys_df),
        (30, 1, 365 / 365.25, 1, 365.25 / 365),
    )


def test_warehouse_takes_all_attributes_from_latest_row_and_breaks_ties_by_greatest_value(
    spark, tmp_path
):
    latest_row = {"id": "1", "pesid": "p", "received_at": NEW_YEAR + timedelta(days=1)}
    rows = [
        {"id": "1", "pesid": "p", "uf": "SP", "idade": "99"},
        {**latest_row, "uf": "MG", "sexo": "F"},
        {**latest_row, "uf": "RJ"},
    ]
    tables = warehouse.load_warehouse(
        spark.createDataFrame(build_loaded_table(ACCIDENTS, rows)), str(tmp_path)
    )
    assert_rows(tables["accident"].select("id", "uf"), ("1", "RJ"))
    assert_rows(tables["person"].select("pesid", "idade", "sexo"), ("p", None, "F"))
    assert_rows(tables["vehicle"])
