"""Tests that cell parsers follow their formats regardless of the session's ANSI mode and time zone."""

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from milepost.functions.dates import (
    read_date,
    parse_iso_date,
    parse_timestamp,
    utc_year,
)
from milepost.functions.numbers import (
    parse_coordinate,
    parse_decimal,
    parse_integer,
    parse_number,
)
from milepost.functions.quoting import identifier
from milepost.functions.text import parse_label, repaired_text
from milepost.schemas import MONEY
from milepost.session import temporary_settings

SPECIAL_COLUMN_NAME = "odd `name`.x"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def read(spark, request):
    def evaluate(expression, cells) -> dict:
        df = spark.createDataFrame(pa.table({SPECIAL_COLUMN_NAME: list(cells)}))
        return dict(
            zip(
                cells,
                df.select(expression.alias("value")).toArrow()["value"].to_pylist(),
            )
        )

    settings = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    with temporary_settings(spark, settings):
        yield evaluate


def test_read_date_parses_day_first_and_iso_formats(read):
    expected = {
        **dict.fromkeys(
            ["03/06/2022", "3/6/2022", "2022-06-03", " 2022-6-3\t\r\n"],
            date(2022, 6, 3),
        ),
        "29/02/2024": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            [
                None,
                "",
                "31/02/2022",
                "06/13/2022",
                "0000-01-01",
                "3/6/22",
                "2022",
                "2022-06-03 10:00",
            ]
        ),
    }
    assert read(read_date(SPECIAL_COLUMN_NAME), expected) == expected


def test_accepted_date_formats_are_configurable(read):
    expected = {"03.06.22": date(2022, 6, 3), "3/6/2022": date(2022, 6, 3), "x": None}
    assert read(read_date(SPECIAL_COLUMN_NAME, ["dd.MM.yy"]), expected) == expected
    assert read(parse_iso_date(SPECIAL_COLUMN_NAME), ["2022-6-3", "3/6/2022"]) == {
        "2022-6-3": date(2022, 6, 3),
        "3/6/2022": None,
    }


def test_parse_timestamp_preserves_time_of_day(read):
    expected = {
        "3.6.22": datetime(2022, 6, 3),
        "22-06-03": datetime(2003, 6, 22),
        "2022/6/3T7:05": datetime(2022, 6, 3, 7, 5),
        " 04-11-2018 00:30:59 ": datetime(2018, 11, 4, 0, 30, 59),
        **dict.fromkeys(
            [
                "3/6-2022",
                "3/6/022",
                "3/6/2022 24:00",
                "3/6/2022  1:00",
                "1.1.0000",
                "30.2.22 1:00",
            ]
        ),
    }
    assert read(parse_timestamp(SPECIAL_COLUMN_NAME), expected) == expected


def test_utc_year_ignores_session_time_zone(read):
    expected = {
        datetime(2022, 1, 1, tzinfo=timezone.utc): 2022,
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc): 1969,
    }
    assert read(utc_year(SPECIAL_COLUMN_NAME), expected) == expected


def test_parse_number_accepts_decimal_comma_and_rejects_non_finite_values(read):
    expected = {
        **{" -23,5\t": -23.5, "+.5": 0.5, "5.": 5.0, "1,5E+2": 150.0, "1e-999": 0.0},
        **dict.fromkeys(
            [
                None,
                "",
                ".",
                "1.234,5",
                "1d",
                "1f",
                "0x1p3",
                "NaN",
                "inf",
                "1e999",
                "1 2",
                "٣",
            ]
        ),
    }
    assert read(parse_number(SPECIAL_COLUMN_NAME), expected) == expected


def test_parse_coordinate_rounds_ties_like_numpy(read):
    ties = [f"-23,{digits:05}5" for digits in range(0, 100_000, 37)]
    expected = {
        text: float(np.round(float(text.replace(",", ".")), 5)) for text in ties
    }
    assert read(parse_coordinate(SPECIAL_COLUMN_NAME), ties) == expected


def test_parse_coordinate_never_returns_negative_zero_or_infinity(read):
    actual = read(
        parse_coordinate(SPECIAL_COLUMN_NAME), ["-0,000001", "1e305", "-2664441155"]
    )
    assert math.copysign(1, actual["-0,000001"]) == 1
    assert (actual["1e305"], actual["-2664441155"]) == (None, -2664441155.0)


def test_parse_integer_accepts_zero_fractional_part(read):
    expected = {
        **{
            "035": 35,
            " 35.00\n": 35,
            "+7 ": 7,
            "-2147483648": -(2**31),
            "0" * 40 + "1": 1,
        },
        **dict.fromkeys([None, "", "7.5", "35.", "1e2", "2147483648", "0 51"]),
    }
    assert read(parse_integer(SPECIAL_COLUMN_NAME), expected) == expected


def test_parse_decimal_rounds_half_away_from_zero_and_rejects_overflow(read):
    expected = {
        "10.005": Decimal("10.01"),
        "-10.005\t": Decimal("-10.01"),
        "99999999999999.994": Decimal("99999999999999.99"),
        "0" * 50 + "1": Decimal("1.00"),
        **dict.fromkeys(
            [
                None,
                "7,5",
                ".5",
                "5.",
                "1e3",
                "NaN",
                "R$ 2",
                "99999999999999.995",
                "9" * 60,
            ]
        ),
    }
    assert read(parse_decimal(SPECIAL_COLUMN_NAME, MONEY), expected) == expected


def test_parse_label_ignores_only_padding_case_and_accents(read):
    # "NÃ£o" is intentional mojibake (synthetic test data).
    expected = {
        **dict.fromkeys(["Não", "NAO", " não\t", "Na\u0303o", "ńào"], "Não"),
        **dict.fromkeys(["SIM", "sím"], "Sim"),
        **dict.fromkeys(
            [None, "", "S", "NÃ£o", "N ão", "Sim\u00a0", "Ｓim", "Si\u200bm"]
        ),
    }
    assert read(parse_label(SPECIAL_COLUMN_NAME, ["Sim", "Não"]), expected) == expected


def test_repaired_text_fixes_only_one_layer_of_mojibake(read):
    # These inputs contain intentional mojibake (synthetic test data).
    expected = {
        "SÃ£o": "São",
        "Ã\x83Â£": "Ã£",
        "ð\x9f\x98\x80": "😀",
        **dict.fromkeys([None, "", "plain", "SÃO", "Ã£€", "À\x80", "í\xa0\x80"]),
    }
    assert (
        read(repaired_text(col(identifier(SPECIAL_COLUMN_NAME))), expected) == expected
    )
