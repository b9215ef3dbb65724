"""Parse dates from strings. Dates that start with the year are year-month-day; all others are day-first."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    to_timestamp_ntz,
    try_to_date,
    try_to_timestamp,
    when,
)

from milepost.functions.quoting import identifier, sql_literal, full_match_regex

_WHITESPACE = sql_literal(" \t\r\n")
_YEAR = r"((?!0000)[0-9]{4})"
_DAY_OR_MONTH = r"([0-9]{1,2})"
_TIME = r"((?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?)"

# Map each format's regex to a replacement that puts its capture groups in ISO order (None if already in order).
_YEAR_FIRST_FORMATS = {rf"{_YEAR}-{_DAY_OR_MONTH}-{_DAY_OR_MONTH}": None}
_DAY_FIRST_FORMATS = {rf"{_DAY_OR_MONTH}/{_DAY_OR_MONTH}/{_YEAR}": "$3-$2-$1"}
_COMMON_TIMESTAMP_FORMATS = {
    rf"{_YEAR}-{_DAY_OR_MONTH}-{_DAY_OR_MONTH}{_TIME}": "$1-$2-$3$4",
    rf"{_DAY_OR_MONTH}/{_DAY_OR_MONTH}/{_YEAR}{_TIME}": "$3-$2-$1$4",
}
_TIMESTAMP_FORMATS = {
    rf"{_YEAR}([-/.]){_DAY_OR_MONTH}\2{_DAY_OR_MONTH}{_TIME}": "$1-$3-$4$5",
    rf"{_DAY_OR_MONTH}([-/.]){_DAY_OR_MONTH}\2{_YEAR}{_TIME}": "$4-$3-$1$5",
    rf"{_DAY_OR_MONTH}([-/.]){_DAY_OR_MONTH}\2([0-9][0-9]){_TIME}": "20$4-$3-$1$5",
}


def read_date(column: str, other_formats: Sequence[str] = ()) -> Column:
    """Parse a valid `d/m/yyyy` or `yyyy-m-d` date, falling back to the given Spark datetime formats."""
    parsed_date = _parse_with_formats(
        column, _YEAR_FIRST_FORMATS | _DAY_FIRST_FORMATS, "DATE"
    )
    return coalesce(
        parsed_date,
        *(
            try_to_date(_trim_whitespace(column), date_format)
            for date_format in other_formats
        ),
    )


def read_date_and_time(column: str, other_formats: Sequence[str] = ()) -> Column:
    """Parse like `read_date`, with an optional `H:mm` or `H:mm:ss` time after a space or `T` (default: midnight)."""
    parsed_timestamp = _parse_with_formats(
        column, _COMMON_TIMESTAMP_FORMATS, "TIMESTAMP_NTZ"
    )
    return coalesce(
        parsed_timestamp,
        *(_try_parse_timestamp(column, date_format) for date_format in other_formats),
    )


def parse_iso_date(column: str) -> Column:
    """Parse a valid date in `yyyy-m-d`, the only unambiguous format."""
    return _parse_with_formats(column, _YEAR_FIRST_FORMATS, "DATE")


def parse_timestamp(column: str) -> Column:
    """Parse a date separated by slashes, hyphens or dots, with an optional time. Two-digit years map to 20yy."""
    return _parse_with_formats(column, _TIMESTAMP_FORMATS, "TIMESTAMP_NTZ")


def utc_year(column: str) -> Column:
    """Extract the UTC calendar year from a timestamp, regardless of the session time zone."""
    epoch_days = f"CAST(floor(unix_seconds({identifier(column)}) / 86400) AS INT)"
    return expr(f"year(date_from_unix_date({epoch_days}))")


def _trim_whitespace(column: str) -> Column:
    return expr(f"btrim({identifier(column)}, {_WHITESPACE})")


def _try_parse_timestamp(column: str, date_format: str) -> Column:
    """Parse a TIMESTAMP_NTZ, validating with `try_to_timestamp` first as Spark has no null-on-error NTZ parser."""
    cell = _trim_whitespace(column)
    pattern = lit(date_format)
    return when(
        try_to_timestamp(cell, pattern).isNotNull(), to_timestamp_ntz(cell, pattern)
    )


def _parse_with_formats(
    column: str, formats: Mapping[str, str | None], data_type: str
) -> Column:
    cell = identifier(column)
    branches = []
    for format_regex, replacement in formats.items():
        pattern = full_match_regex(format_regex)
        iso_sql = (
            f"regexp_replace({cell}, {pattern}, '{replacement}')"
            if replacement
            else cell
        )
        branches.append(f"WHEN {cell} RLIKE {pattern} THEN {iso_sql}")
    return expr(f"try_cast(CASE {' '.join(branches)} END AS {data_type})")
