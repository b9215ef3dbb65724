"""Write job outputs. Each output goes to `<folder>/<name>`, and a rerun overwrites only that folder."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.session import run_concurrently
from milepost.sources.storage import (
    child_path,
    glob_literal,
    list_names,
    qualify_path,
    create_scratch_folder,
)

log = logging.getLogger(__name__)

# Cap the size of part files, since most tools cannot split a CSV file with line breaks in its cells.
CSV_ROWS_PER_FILE = 1_000_000
# The partition column of tables stored in numbered partitions.
PARTITION_COLUMN = "part"


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return the given output folder, defaulting to a scratch folder that is deleted when the application exits."""
    return str(output_folder) if output_folder else create_scratch_folder(spark)


def validate_output_paths(
    spark: SparkSession, input_paths: Iterable[str], folder: str, names: Iterable[str]
) -> None:
    """Raise `ValueError` if overwriting an output would delete an input path."""
    output_prefixes = tuple(
        qualify_path(spark, child_path(folder, name)) + "/" for name in names
    )
    for input_path in input_paths:
        if (qualify_path(spark, input_path) + "/").startswith(output_prefixes):
            raise ValueError(
                f"an output in {folder} would replace the input {input_path}"
            )


def write_csv(
    rows: DataFrame, folder: str, name: str, separator: str = ";"
) -> DataFrame:
    """Write UTF-8 CSV part files, each with a header, and read them back.

    Nulls and empty strings are both written as empty cells. Cells are quoted where needed, with inner quotes doubled.
    """
    path = child_path(folder, name)
    options = {
        "sep": separator,
        "header": True,
        "encoding": "UTF-8",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = rows.write.mode("overwrite").option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
    writer.csv(path, emptyValue="", **options)
    log.info("wrote %s", path)
    # Without `charToEscapeQuoteEscaping`, the reader treats a NUL next to a quote as an escape character.
    reader = rows.sparkSession.read.schema(rows.schema)
    return reader.csv(path, multiLine=True, **options, charToEscapeQuoteEscaping='"')


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a Parquet table and read it back."""
    path = child_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    log.info("wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several Parquet tables concurrently and read each one back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def write_partitions(
    rows: DataFrame,
    folder: str,
    partition_expr: Column | None,
    *,
    in_order: bool = False,
) -> list[int]:
    """Write a Parquet table partitioned by an integer expression, or as partition 0, and return the partition values.

    Set `in_order` to skip the rebalance when each task already holds a range of partitions.
    """
    if partition_expr is None:
        rows.write.parquet(partition_path(folder, 0), "overwrite")
        return [0]
    rows = rows.withColumn(PARTITION_COLUMN, partition_expr)
    # Without the rebalance hint, every task would write a small file to every partition.
    (rows if in_order else rows.hint("rebalance", PARTITION_COLUMN)).write.parquet(
        folder, "overwrite", PARTITION_COLUMN
    )
    return list_partitions(rows.sparkSession, folder)


def list_partitions(spark: SparkSession, folder: str) -> list[int]:
    """List the partition values in a folder."""
    return [
        int(name.removeprefix(f"{PARTITION_COLUMN}="))
        for name in list_names(spark, folder)
        if name.startswith(f"{PARTITION_COLUMN}=")
    ]


def partition_path(folder: str, partition: int | str) -> str:
    """Return the path where `write_partitions` writes a partition."""
    return child_path(folder, f"{PARTITION_COLUMN}={partition}")


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet folders into one DataFrame."""
    return spark.read.schema(schema).parquet(*map(glob_literal, folders))
