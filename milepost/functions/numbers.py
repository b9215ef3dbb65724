"""Parse numbers from strings.

Strings are validated with a regex before casting, because Spark's casts also accept `1d`, `NaN` and `Infinity`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from milepost.functions.quoting import identifier, full_match_regex

COORDINATE_DECIMALS = 5

INTEGER_PATTERN = r"[+-]?[0-9]++"
POINT_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
POINT_OR_COMMA_NUMBER_PATTERN = (
    r"[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?"
)
WHOLE_NUMBER_PATTERN = r"[+-]?[0-9]++(?:\.0++)?"
FIXED_POINT_NUMBER_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"


def parse_number(column: str) -> Column:
    """Parse a finite double with a decimal point or comma. Values such as `1.234,5` return null."""
    cell = identifier(column)
    return _finite_or_null(
        _to_double_sql(cell),
        f"{cell} RLIKE {full_match_regex(POINT_OR_COMMA_NUMBER_PATTERN)}",
    )


def parse_coordinate(column: str, *, decimal_comma: bool = True) -> Column:
    """Parse a coordinate and round it to five decimal places (about one metre). The range is not validated."""
    cell = identifier(column)
    pattern = POINT_OR_COMMA_NUMBER_PATTERN if decimal_comma else POINT_NUMBER_PATTERN
    return _finite_or_null(
        _round_coordinate_sql(_to_double_sql(cell)),
        f"{cell} RLIKE {full_match_regex(pattern)}",
    )


def round_coordinate(column: str) -> Column:
    """Round a numeric column to five decimal places. NaN and infinite values become null."""
    return _finite_or_null(
        _round_coordinate_sql(f"CAST({identifier(column)} AS DOUBLE)")
    )


def parse_integer(column: str) -> Column:
    """Parse a 32-bit integer. Spreadsheet-style `35.0` is accepted as 35, while `7.5` returns null."""
    cell = identifier(column)
    integer_part = f"substring_index({cell}, '.', 1)"
    return expr(
        f"CASE WHEN {cell} RLIKE {full_match_regex(WHOLE_NUMBER_PATTERN)} THEN try_cast({integer_part} AS INT) END"
    )


def parse_decimal(column: str, data_type: str) -> Column:
    """Parse a fixed-point decimal (no comma or exponent), rounding half away from zero to fit `data_type`."""
    cell = identifier(column)
    is_valid = f"{cell} RLIKE {full_match_regex(FIXED_POINT_NUMBER_PATTERN)}"
    return expr(f"CASE WHEN {is_valid} THEN try_cast({cell} AS {data_type}) END")


def _to_double_sql(cell: str) -> str:
    return f"try_cast(replace({cell}, ',', '.') AS DOUBLE)"


def _round_coordinate_sql(value: str) -> str:
    # `rint` rounds half to even on the binary value, whereas `round` and `bround` use the decimal representation.
    # Adding zero normalizes -0.0 to 0.0.
    scale = f"{10**COORDINATE_DECIMALS}D"
    return f"rint({value} * {scale}) / {scale} + 0D"


def _finite_or_null(value: str, condition: str = "true") -> Column:
    return expr(
        f"CASE WHEN {condition} AND abs({value}) < double('inf') THEN {value} END"
    )
