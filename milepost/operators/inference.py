"""Infer the types of string columns from a full scan, never from a sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from milepost.functions.cells import null_if_missing
from milepost.functions.numbers import INTEGER_PATTERN, POINT_NUMBER_PATTERN
from milepost.functions.quoting import identifier, full_match_regex
from milepost.sources.dialects import MISSING_TOKENS

# Inferred types, narrowest first: the bit flag that marks a value as compatible with each, and its Spark type.
_TYPE_FLAGS = {"integer": 1, "float": 2, "boolean": 4}
_SPARK_TYPES = {"integer": "bigint", "float": "double", "boolean": "boolean"}


def inferred_type(column: str) -> Column:
    """Build an aggregate returning the first of `empty`, `integer`, `float`, `boolean`, `string` to fit all values."""
    cell = identifier(column)
    # Fast path: most values are words, single digits or contain a comma, and can be classified without a regex.
    is_word = " AND ".join(
        [f"{cell} >= 'A'", *(f"{cell} NOT LIKE '{letter}%'" for letter in "tTfF")]
    )
    is_digit = f"octet_length({cell}) = 1 AND {cell} >= '0' AND {cell} <= '9'"
    type_mask = f"""bit_and(CASE
        WHEN {is_word} OR contains({cell}, ',') THEN 0
        WHEN {is_digit} OR {cell} RLIKE {full_match_regex(INTEGER_PATTERN)} AND try_cast({cell} AS BIGINT) IS NOT NULL
            THEN {_TYPE_FLAGS["integer"] | _TYPE_FLAGS["float"]}
        WHEN {cell} RLIKE {full_match_regex(POINT_NUMBER_PATTERN)} AND abs(try_cast({cell} AS DOUBLE)) < double('inf')
            THEN {_TYPE_FLAGS["float"]}
        WHEN {cell} RLIKE {full_match_regex("(?i)true|false")} THEN {_TYPE_FLAGS["boolean"]}
        WHEN {cell} IS NOT NULL THEN 0
    END)"""
    when_clauses = " ".join(
        f"WHEN {type_mask} & {flag} > 0 THEN '{name}'"
        for name, flag in _TYPE_FLAGS.items()
    )
    return expr(
        f"CASE WHEN {type_mask} IS NULL THEN 'empty' {when_clauses} ELSE 'string' END"
    )


def nullify_missing(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Replace empty strings and missing-value tokens with null in every string column."""
    return df.withColumns(
        {
            name: expr(null_if_missing(identifier(name), tokens))
            for name in _get_string_columns(df)
        }
    )


def infer_types(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Apply `nullify_missing`, then cast each string column to its inferred type. Requires one pass over the data."""
    columns = _get_string_columns(df)
    if not columns:
        return df
    df = nullify_missing(df, tokens)
    unpivoted = df.unpivot([], [identifier(name) for name in columns], "name", "cell")
    column_types = unpivoted.groupBy("name").agg(inferred_type("cell")).collect()
    return df.withColumns(
        {
            name: col(identifier(name)).cast(_SPARK_TYPES[type_name])
            for name, type_name in column_types
            if type_name in _SPARK_TYPES
        }
    )


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]
