"""Rename, select, validate and align columns. None of these operations causes a shuffle."""

import logging
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.names import (
    is_placeholder,
    derive_column_names,
    repair_name_encoding,
    snake_case,
)
from milepost.functions.quoting import identifier, sql_literal_list
from milepost.sources.dialects import LATIN_1

log = logging.getLogger(__name__)

# Spark's CSV reader names a column with an empty header `_c<position>`.
_EMPTY_HEADER = re.compile(r"_c[0-9]+")
# A byte-order mark, either decoded correctly or misdecoded as Latin-1.
_BYTE_ORDER_MARK = re.compile("\ufeff|ï»¿")


class MissingColumnError(KeyError):
    """Raised when a table is missing a required column."""

    def __init__(self, side: str, column: str):
        super().__init__(side, column)
        self.side = side
        self.column = column

    def __str__(self) -> str:
        return f"the {self.side} have no column {self.column!r}"


def require_columns(
    available: Iterable[str], required: Iterable[str], side: str
) -> None:
    """Raise `MissingColumnError`, naming the side and the column, for the first missing required column."""
    available = set(available)
    for column in required:
        if column not in available:
            raise MissingColumnError(side, column)


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the `columns` that exist, in the given order, and log a warning for any missing ones."""
    available = set(df.columns)
    if missing := [name for name in columns if name not in available]:
        log.warning("columns not found: %s", ", ".join(missing))
    return df.selectExpr(*(identifier(name) for name in columns if name in available))


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop index columns and columns with an empty header."""
    return _rename_by_position(
        df, [None if _is_unnamed(name) else name for name in df.columns]
    )


def repair_header_encoding(df: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Restore column names that are UTF-8 but were decoded with `encoding`."""
    return df.toDF(*(repair_name_encoding(name, encoding) for name in df.columns))


def strip_header_bom(df: DataFrame) -> DataFrame:
    """Strip byte-order marks from column names."""
    return df.toDF(*(_BYTE_ORDER_MARK.sub("", name) for name in df.columns))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to ASCII snake case."""
    return df.toDF(*map(snake_case, df.columns))


def normalize_headers(df: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Apply the folder loader's rules for renaming and dropping columns to a DataFrame from any reader."""
    named_df = drop_unnamed_columns(df)
    return _rename_by_position(
        named_df, derive_column_names(named_df.columns, encoding)
    )


def suffix_collisions(
    df: DataFrame, reserved_names: Iterable[str], suffix: str
) -> DataFrame:
    """Rename each column that collides with `reserved_names` by appending `suffix` until its name is unique."""
    reserved_names = set(reserved_names)
    used_names = reserved_names | set(df.columns)
    renames = {}
    for name in filter(reserved_names.__contains__, df.columns):
        new_name = name
        while new_name in used_names:
            new_name += suffix
        used_names.add(new_name)
        renames[name] = new_name
    return df.withColumnsRenamed(renames)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per name. Union it with a report's input so names without data still appear."""
    array_sql = f"CAST(array({sql_literal_list(names)}) AS array<string>)"
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode({array_sql}) AS {column}"
    )


def _is_unnamed(name: str) -> bool:
    return not name or is_placeholder(name) or _EMPTY_HEADER.fullmatch(name) is not None


def _rename_by_position(df: DataFrame, names: Sequence[str | None]) -> DataFrame:
    """Rename columns by position, so duplicate names are not ambiguous. A name of None drops the column."""
    positional_df = df.toDF(*(f"_{index}" for index in range(len(names))))
    return positional_df.selectExpr(
        *(f"_{index} AS {identifier(name)}" for index, name in enumerate(names) if name)
    )
