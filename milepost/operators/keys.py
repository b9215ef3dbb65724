"""Convert date and coordinate columns to typed join keys. Unparseable values become null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from milepost.functions.dates import read_date, read_date_and_time, parse_iso_date
from milepost.functions.numbers import parse_coordinate, round_coordinate
from milepost.functions.quoting import identifier
from milepost.schemas import COORDINATE_COLUMNS, Feed


def standardize_keys(
    df: DataFrame,
    date_column: str,
    coordinate_columns: Sequence[str] = COORDINATE_COLUMNS,
    date_formats: Sequence[str] = (),
    *,
    keep_time: bool = False,
) -> DataFrame:
    """Parse day-first dates and decimal-comma coordinates, replacing the original columns. Idempotent.

    With `keep_time`, the date becomes a `timestamp_ntz` that preserves the time of day.
    """
    parser, date_type = (
        (read_date_and_time, "timestamp_ntz") if keep_time else (read_date, "date")
    )
    parsed = {
        date_column: parser(date_column, date_formats),
        **{name: parse_coordinate(name) for name in coordinate_columns},
    }
    return _cast_keys(df, date_column, parsed, date_type)


def coerce_keys(
    df: DataFrame,
    date_column: str,
    coordinate_columns: Sequence[str] = COORDINATE_COLUMNS,
) -> DataFrame:
    """Like `standardize_keys`, but strings must use ISO dates and decimal points."""
    coordinates = {
        name: parse_coordinate(name, decimal_comma=False) for name in coordinate_columns
    }
    return _cast_keys(
        df, date_column, {date_column: parse_iso_date(date_column), **coordinates}
    )


def parse_location() -> list[Column]:
    """Parse the `latitude` and `longitude` string columns, keeping their names."""
    return [parse_coordinate(name).alias(name) for name in COORDINATE_COLUMNS]


def parse_join_key(feed: Feed) -> list[Column]:
    """Parse `latitude`, `longitude` and `key_date` from a feed's string columns."""
    return [*parse_location(), read_date(feed.date).alias("key_date")]


def _cast_keys(
    df: DataFrame, date_column: str, parsed: dict[str, Column], date_type: str = "date"
) -> DataFrame:
    dtypes = dict(df.dtypes)

    def cast_key(name: str) -> Column:
        if dtypes[name] == "string":
            return parsed[name]
        return (
            col(identifier(name)).cast(date_type)
            if name == date_column
            else round_coordinate(name)
        )

    return df.withColumns({name: cast_key(name) for name in parsed})
