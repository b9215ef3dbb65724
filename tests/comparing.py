"""Compare Spark results with DuckDB results or plain Python rows, ignoring row order."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python tasks that a list of rows would launch."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows of a table as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same multiset of rows, comparing floats with a tolerance."""
    actual_counts = Counter(map(_make_hashable, actual))
    expected_counts = Counter(map(_make_hashable, expected))
    actual, expected = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same columns, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_format_type, actual.schema.types)) == list(
        map(_format_type, expected.schema.types)
    )
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _make_hashable(row: tuple) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
